"""The relay's send plans: which records to send (or resend) and with what payload.

All plans are anti- or semi-joins between records and the ledger keyed by (feed, item_key). The
record side is first reduced to one copy per record (a partial aggregation), so both join sides
are hash-partitioned by the same key and the join adds no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrelay.functions import time as TM
from feedrelay.operators import envelopes as E
from feedrelay.operators import ledger as L
from feedrelay.operators import payloads as P
from feedrelay.operators import records as RC
from feedrelay.plans.records import record_dedup

SEND_COLUMNS = ["feed", "item_key", "poll_id", "pos", "payload", "idempotency_key"]


def idempotency_key(feed, item_key):
    """Header value that lets the document service drop a repeated delivery of one record."""
    return F.concat(feed, F.lit(":"), item_key)


def _first_copies(items: DataFrame, extra: list[str]) -> DataFrame:
    keyed = items.where(F.col("item_key").isNotNull())
    first = keyed.groupBy(*L.RECORD).agg(F.min(F.struct("poll_id", "pos", *extra)).alias("_f"))
    return first.select(*L.RECORD, *[F.col(f"_f.{c}").alias(c) for c in ["poll_id", "pos", *extra]])


def send_plan(polls: DataFrame, ledger: DataFrame | None, with_record_fields: bool = False,
              small_batch: bool = False, delivered_lookup=None) -> DataFrame:
    """Records not yet delivered, each once from its first copy by (poll_id, pos), with payload
    and idempotency key. Repeated landings and landing order do not change the plan.
    ``with_record_fields`` adds case_no and folder_id, which the ledger keeps for acknowledgements.
    ``small_batch`` (a micro-batch against a large ledger) looks up only the batch's records in
    the ledger instead of collecting every delivered key. ``delivered_lookup`` (a function from
    record keys to the delivered ones, such as a delivered-key index) replaces the ledger."""
    derive = {"payload": P.payload_json}
    extra = ["payload"]
    if with_record_fields:
        derive.update({"case_no": RC.FIELDS["case_no"], "folder_id": RC.FIELDS["folder"]})
        extra += ["case_no", "folder_id"]
    items = E.feed_union(polls, dedup=False, derive=derive)
    firsts = _first_copies(items, extra)
    if delivered_lookup is not None:
        done = delivered_lookup(firsts.select(*L.RECORD))
    else:
        done = L.delivered_among(ledger, firsts) if small_batch else L.delivered_records(ledger)
    todo = firsts.join(done, L.RECORD, "left_anti")
    todo = todo.withColumn("idempotency_key", idempotency_key(F.col("feed"), F.col("item_key")))
    return todo.select(*SEND_COLUMNS, *(["case_no", "folder_id"] if with_record_fields else []))


def fetched_send_plan(polls: DataFrame, ledger: DataFrame) -> DataFrame:
    """Records of freshly fetched polls that were never delivered, each once from its first copy by
    (account_id, pos), in the shape delivery takes, with the account that served them."""
    fields = ["poll_id", "payload", "case_no", "folder_id"]
    derive = {"payload": P.payload_json, "case_no": RC.FIELDS["case_no"], "folder_id": RC.FIELDS["folder"]}
    items = E.feed_union(polls, keep=("account_id",), dedup=False, derive=derive).where(F.col("item_key").isNotNull())
    first = items.groupBy(*L.RECORD).agg(F.min(F.struct("account_id", "pos", *fields)).alias("first")).select(*L.RECORD, "first.*")
    todo = first.join(L.delivered_records(ledger), L.RECORD, "left_anti")
    return todo.withColumn("idempotency_key", idempotency_key(F.col("feed"), F.col("item_key")))


def pending_items(polls: DataFrame, ledger: DataFrame) -> DataFrame:
    """One copy of each record the ledger does not show delivered, with copy count and whether
    it was ever attempted."""
    items = E.feed_union(polls, dedup=False)
    keyed = items.where(F.col("item_key").isNotNull()).select(*L.RECORD, "poll_id", "pos")
    per = keyed.groupBy(*L.RECORD).agg(F.min(F.struct("poll_id", "pos")).alias("_f"),
                                      F.countDistinct("poll_id", "pos").alias("copies"))
    todo = per.join(L.delivered_records(ledger), L.RECORD, "left_anti")
    tried = L.attempted_records(ledger).withColumn("attempted", F.lit(True))
    out = todo.join(tried, L.RECORD, "left")
    return out.select(*L.RECORD, F.col("_f.poll_id").alias("poll_id"), F.col("_f.pos").alias("pos"), "copies",
                      F.coalesce("attempted", F.lit(False)).alias("attempted"))


def _retry_candidates(polls: DataFrame, ledger: DataFrame) -> DataFrame:
    s = L.record_state(ledger).where(~F.col("delivered")).select(*L.RECORD, F.col("attempts").alias("failed_attempts"))
    derive = {"payload": P.payload_json, "case_no": RC.FIELDS["case_no"], "folder_id": RC.FIELDS["folder"]}
    items = E.feed_union(polls, keep=("polled_at",), dedup=False, derive=derive)
    keyed = items.where(F.col("item_key").isNotNull())
    latest = keyed.groupBy(*L.RECORD).agg(
        F.max(F.struct("polled_at", "poll_id", "pos", "payload", "case_no", "folder_id")).alias("_l"))
    out = latest.join(s, L.RECORD)
    return out.select(*L.RECORD, F.col("_l.poll_id").alias("poll_id"), F.col("_l.pos").alias("pos"),
                      F.col("failed_attempts").cast("long"), F.col("_l.payload").alias("payload"),
                      F.col("_l.case_no").alias("case_no"), F.col("_l.folder_id").alias("folder_id"))


def delivery_retry_run(polls: DataFrame, ledger: DataFrame) -> DataFrame:
    """Records tried but never delivered, from their latest served copy, with failed attempts."""
    return _retry_candidates(polls, ledger).select(*L.RECORD, "poll_id", "pos", "failed_attempts", "payload")


def retry_plan(polls: DataFrame, ledger: DataFrame) -> DataFrame:
    """The resend plan in the shape delivery takes (with idempotency key, case and folder)."""
    out = _retry_candidates(polls, ledger)
    return out.withColumn("idempotency_key", idempotency_key(F.col("feed"), F.col("item_key"))).select(
        *SEND_COLUMNS, "case_no", "folder_id")


def relay_resume_after_stop(polls: DataFrame, ledger: DataFrame,
                            stopped_at: str = "2026-07-01 00:00:00") -> DataFrame:
    """What a relay resumed after ``stopped_at`` sends: records of polls landed after the stop
    (late polls included) not delivered by the ledger as it stood at the stop."""
    stop = TM.ntz(stopped_at)
    resumed = polls.where(F.col("landed_at") > stop)
    at_stop = ledger.where(F.col("sent_at") <= stop)
    items = E.feed_union(resumed, dedup=False, derive={"payload": P.payload_json})
    firsts = _first_copies(items, ["payload"])
    todo = firsts.join(L.delivered_records(at_stop), L.RECORD, "left_anti")
    return todo.select(*L.RECORD, "poll_id", "pos", "payload")


def ledger_orphans(polls: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger rows whose (feed, poll_id, pos, item_key) is not a record of a landed poll, with the
    reason: no_poll, no_record (nothing at pos) or key_mismatch."""
    rows = L.distinct_attempts(ledger.select("attempt_id", "feed", "poll_id", "pos", "item_key"))
    items = E.feed_union(polls).select("feed", "poll_id", "pos", F.col("item_key").alias("_k"),
                                       F.lit(True).alias("_hit"))
    landed = polls.select("poll_id").distinct().withColumn("_landed", F.lit(True))
    j = rows.join(items, ["feed", "poll_id", "pos"], "left").join(landed, "poll_id", "left")
    matched = F.coalesce(F.col("_k") == F.col("item_key"), F.lit(False))
    reason = (F.when(F.col("_landed").isNull(), "no_poll")
              .when(F.col("_hit").isNull(), "no_record")
              .otherwise("key_mismatch"))
    return j.where(~matched).select("attempt_id", "feed", "poll_id", "pos", "item_key", reason.alias("reason"))


def stale_pending(polls: DataFrame, ledger: DataFrame, as_of: str = "2026-12-31 00:00:00",
                  limit_days: int = 7) -> DataFrame:
    """Pending records first served more than ``limit_days`` before ``as_of``, oldest first."""
    asof = TM.ntz(as_of)
    pend = pending_items(polls, ledger).select(*L.RECORD, "attempted")
    first = record_dedup(polls).select(*L.RECORD, "first_polled_at")
    last = L.record_state(ledger).select(*L.RECORD, F.col("last.status").alias("last_status"))
    out = pend.join(first, L.RECORD).where(F.col("first_polled_at") < asof - F.expr(f"INTERVAL {limit_days} DAYS"))
    out = out.join(last, L.RECORD, "left")
    age = F.floor(TM.micros_between(F.col("first_polled_at"), asof) / F.lit(86400 * 1_000_000)).cast("int")
    return out.select(*L.RECORD, "first_polled_at", age.alias("age_days"), "attempted", "last_status") \
        .orderBy("first_polled_at", *L.RECORD)


def time_to_delivery(polls: DataFrame, ledger: DataFrame) -> DataFrame:
    """Wait from first serve to first delivery per feed and month of first serve."""
    first = record_dedup(polls).select(*L.RECORD, "first_polled_at")
    sent = L.record_state(ledger).where("delivered").select(*L.RECORD, "first_delivered_at")
    j = first.join(sent, L.RECORD)
    wait = TM.seconds_between(F.col("first_polled_at"), F.col("first_delivered_at"))
    j = j.withColumn("wait", wait.cast("double"))
    return j.groupBy("feed", TM.month_start(F.col("first_polled_at")).alias("month")).agg(
        F.count("*").alias("records"), F.avg("wait").alias("avg_wait_seconds"),
        F.max("wait").alias("max_wait_seconds"), F.count(F.when(F.col("wait") < 0, 1)).alias("negative_waits"))


def feed_day_reconciliation(polls: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per feed and day of first serve: records served and their delivery state."""
    first = record_dedup(polls).select(*L.RECORD, "first_polled_at")
    st = L.record_state(ledger).select(*L.RECORD, L.state_label(F.col("delivered"), F.col("rejected")).alias("state"))
    j = first.join(st, L.RECORD, "left").withColumn("state", F.coalesce("state", F.lit("unattempted")))
    return j.groupBy("feed", F.to_date("first_polled_at").alias("day")).agg(
        F.count("*").alias("served"),
        *[F.count(F.when(F.col("state") == s, 1)).alias(s) for s in ("delivered", "rejected", "no_reply", "unattempted")])
