"""Acknowledgement messages owed to the feed providers, derived from the ledger.

A provider keeps serving a record until it is acknowledged. Publications are acknowledged per
poll with the list of delivered ids; distributions per case number, once every record of the
case in a relay run was delivered. Messages are derived from the ledger after it is written, so
a run that stopped before acknowledging heals when they are derived again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrelay.functions import json as J
from feedrelay.operators import ledger as L


def ack_batches(ledger: DataFrame) -> DataFrame:
    """One {"Ids":[...]} message per publication poll with delivered records, ids ordered by pos."""
    rows = ledger.where((F.col("feed") == "publication") & L.delivered(F.col("status")))
    firsts = rows.groupBy("poll_id", "item_key").agg(F.min("pos").alias("pos"))
    # A poll holds a bounded page of records, so its id list is small.
    per_poll = firsts.groupBy("poll_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "item_key"))).alias("ids"))
    ids = F.transform("ids", lambda e: e["item_key"].try_cast("decimal(38,0)"))
    return per_poll.select(
        "poll_id",
        F.size("ids").cast("int").alias("id_count"),
        F.to_json(F.struct(ids.alias("Ids"))).alias("message"),
    )


def ack_cases(ledger: DataFrame) -> DataFrame:
    """One {"NumeroProcesso": ...} message per distribution case fully delivered in some run."""
    rows = L.distinct_attempts(
        ledger.where((F.col("feed") == "distribution") & F.col("case_no").isNotNull() & (F.col("case_no") != ""))
        .select("attempt_id", "run_id", "case_no", "status"))
    per_run = rows.groupBy("run_id", "case_no").agg(F.bool_and(L.delivered(F.col("status"))).alias("all_ok"))
    cases = per_run.where("all_ok").select("case_no").distinct()
    return cases.select("case_no", F.to_json(F.struct(F.col("case_no").alias("NumeroProcesso"))).alias("message"))


def ack_dispatch(ledger: DataFrame) -> DataFrame:
    """Every acknowledgement owed, for both feeds: feed, ack_key, message."""
    pubs = ack_batches(ledger).select(
        F.lit("publication").alias("feed"), F.col("poll_id").cast("string").alias("ack_key"), "message")
    dists = ack_cases(ledger).select(F.lit("distribution").alias("feed"), F.col("case_no").alias("ack_key"), "message")
    return pubs.unionByName(dists)


def accepted_messages(ack_log: DataFrame, feed: str) -> DataFrame:
    """Messages of a feed that its provider accepted, parsed; unreadable ones confirm nothing."""
    accepted = ack_log.where((F.col("feed") == feed) & L.delivered(F.col("status")))
    return accepted.select("sent_at", J.parse_json_strict(J.trim_ws(F.col("message"))).alias("said")).where("said IS NOT NULL")


def acks_owed(ledger: DataFrame, ack_log: DataFrame) -> DataFrame:
    """Acknowledgements (feed, ack_key, message) that the log does not show as accepted: per
    publication poll the delivered ids not confirmed yet, and each distribution case that a run
    delivered whole and nobody confirmed since."""
    J.accept_repeated_keys(ledger.sparkSession)
    number = F.col("item_key").try_cast("decimal(38,0)")
    ids = accepted_messages(ack_log, "publication").select(
        F.explode(F.try_variant_get(J.field(F.col("said"), "Ids"), "$", "array<variant>")).alias("id"))
    done = ids.where(J.is_integer(F.col("id"))).select(F.try_variant_get("id", "$", "decimal(38,0)").alias("number")).distinct()
    pubs = ledger.where(F.col("feed") == "publication").withColumn("number", number).join(done, "number", "left_anti")

    rows = L.distinct_attempts(ledger.where((F.col("feed") == "distribution") & F.col("case_no").isNotNull() & (F.col("case_no") != ""))
                               .select("attempt_id", "run_id", "case_no", "status", "sent_at"))
    whole = rows.groupBy("run_id", "case_no").agg(F.bool_and(L.delivered(F.col("status"))).alias("all_ok"), F.max("sent_at").alias("last"))
    latest = whole.where("all_ok").groupBy("case_no").agg(F.max("last").alias("last"))
    said = accepted_messages(ack_log, "distribution").select(J.as_string(J.field(F.col("said"), "NumeroProcesso")).alias("case_no"), "sent_at")
    confirmed = said.groupBy("case_no").agg(F.max("sent_at").alias("confirmed_at"))
    # A confirmation settles every run before it, so the latest of each decide.
    cases = latest.join(confirmed, "case_no", "left").where(F.col("confirmed_at").isNull() | (F.col("confirmed_at") < F.col("last")))
    return ack_batches(pubs).select(F.lit("publication").alias("feed"), F.col("poll_id").cast("string").alias("ack_key"), "message").unionByName(
        cases.select(F.lit("distribution").alias("feed"), F.col("case_no").alias("ack_key"),
                     F.to_json(F.struct(F.col("case_no").alias("NumeroProcesso"))).alias("message")))
