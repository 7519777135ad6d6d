"""A whole relay run: check settings, plan, deliver, write the ledger, then acknowledge.

Order of commit: the delivery attempts are written to the ledger by one action (the only one
that sends), the ledger is read back, and acknowledgements are derived from it, so a run that
stops after delivering heals on the next run: delivered records are skipped by the plan, and
every acknowledgement that the log doesn't show as accepted is sent again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrelay.operators import acks as A
from feedrelay.operators import delivery as D
from feedrelay.operators.fetch import feed_fetch
from feedrelay.plans import ledger as LG
from feedrelay.plans import relay as RL
from feedrelay.plans.settings import relay_settings_check
from feedrelay.sources.files import read_or_empty, written_once
from feedrelay.sources.landing import land_polls
from feedrelay.sources.tables import DELIVERIES


class MissingSettings(RuntimeError):
    """The relay refuses to start when a required setting is missing."""


@dataclass
class RelayTargets:
    document_url: str
    ack_endpoints: dict[str, str]


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The ledger with its declared schema (extra columns written by runs are ignored)."""
    return read_or_empty(spark, ledger_path, DELIVERIES)


def check_settings(settings: DataFrame, environment: str) -> None:
    """Raise unless the environment's current settings are complete. Only names are reported."""
    row = relay_settings_check(settings).where(F.col("environment") == environment).first()
    if row is None:
        raise MissingSettings(f"no settings for environment {environment!r}")
    if not row.can_run:
        raise MissingSettings(f"missing settings for {environment!r}: {row.missing}")


#: The steps of a whole run, in order.
RUN_STEPS = ("fetch", "land", "plan", "deliver", "acknowledge")


@dataclass
class RunStore:
    """Where a relay keeps its tables. ``runs`` holds what a run has to remember until it is finished."""
    runs: str
    landed: str
    quarantine: str
    ledger: str
    ack_log: str


def fetch_and_relay(spark: SparkSession, accounts: DataFrame, store: RunStore, run_id: int, targets: RelayTargets,
                    feed_transport: Callable[[], D.Transport], transport_factory: Callable[[], D.Transport],
                    account_auth: Callable[[int, str], str], auth_header: Callable[[], str], basic_auth: Callable[[str], str],
                    settings: DataFrame, environment: str, concurrency: int | None = None,
                    done: Callable[[str], None] = lambda step: None) -> DataFrame:
    """One whole run: fetch every account's feed, land the replies, plan what was never delivered, deliver
    it and acknowledge. Returns the plan. ``done`` hears of each finished step.

    A run that stopped is started again with its run_id and goes on at the step where it stopped. The
    replies and the plan are written before they are used, so providers aren't asked again and the same
    records are sent. Landing skips polls that are landed, delivery skips records that the ledger shows as
    tried in this run, and acknowledgements are sent until their log shows them as accepted. Only documents
    posted in a delivery that stopped before its ledger rows were written are posted again, under the same
    idempotency keys."""
    check_settings(settings, environment)
    place = f"{store.runs}/run={run_id}"
    fetched = written_once(spark, f"{place}/fetched", lambda: feed_fetch(accounts, run_id, feed_transport, account_auth, concurrency))
    done("fetch")
    land_polls(fetched, store.landed, store.quarantine)
    done("land")
    ledger = read_ledger(spark, store.ledger)
    plan = written_once(spark, f"{place}/plan", lambda: RL.fetched_send_plan(fetched, ledger))
    done("plan")
    todo = plan.join(ledger.where(F.col("run_id") == run_id), ["feed", "item_key"], "left_anti")
    if not todo.isEmpty():
        D.deliver(todo, targets.document_url, run_id, transport_factory, auth_header, concurrency).write.mode("append").parquet(store.ledger)
    done("deliver")
    _acknowledge(spark, store.ledger, store.ack_log, targets, transport_factory, basic_auth)
    done("acknowledge")
    return plan


def _acknowledge(spark: SparkSession, ledger_path: str, ack_log_path: str, targets: RelayTargets,
                 transport_factory: Callable[[], D.Transport], basic_auth: Callable[[str], str]) -> None:
    """Send every acknowledgement that the ledger owes and the log doesn't show as accepted."""
    acks = A.acks_owed(read_ledger(spark, ledger_path), read_or_empty(spark, ack_log_path, D.ACK_SCHEMA))
    D.send_acks(acks, targets.ack_endpoints, transport_factory, basic_auth).write.mode("append").parquet(ack_log_path)


def run_relay(spark: SparkSession, polls: DataFrame, ledger_path: str, ack_log_path: str, run_id: int,
              targets: RelayTargets, transport_factory: Callable[[], D.Transport],
              auth_header: Callable[[], str], basic_auth: Callable[[str], str],
              concurrency: int | None = None, settings: DataFrame | None = None,
              environment: str | None = None, retry_only: bool = False) -> dict:
    """Deliver every record not yet delivered, append the attempts, then acknowledge.

    With ``settings`` and ``environment`` the run stops before sending when a required setting is
    missing. With ``retry_only`` only records tried before and never delivered are resent, each
    from the latest copy the provider served."""
    if settings is not None:
        check_settings(settings, environment)
    ledger = read_ledger(spark, ledger_path)
    if retry_only:
        plan = RL.retry_plan(polls, ledger)
    else:
        plan = RL.send_plan(polls, ledger, with_record_fields=True)
    attempts = D.deliver(plan, targets.document_url, run_id, transport_factory, auth_header, concurrency, ledger=ledger)
    attempts.write.mode("append").parquet(ledger_path)
    _acknowledge(spark, ledger_path, ack_log_path, targets, transport_factory, basic_auth)
    last = LG.latest_failure(read_ledger(spark, ledger_path)).first()
    return {"run_id": run_id, "last_failure_body": None if last is None else last.body}
