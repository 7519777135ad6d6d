"""Records that a feed provider was told are done: those at risk of loss, and those served again anyway.

A confirmation names publication records by their ids, and distribution records by their case number. The
one that counts for a record is the earliest at or after the time when the record was first served.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrelay.functions import json as J
from feedrelay.functions import records as R
from feedrelay.operators import acks as A
from feedrelay.operators import envelopes as E
from feedrelay.operators import records as RC
from feedrelay.plans.relay import pending_items


def confirmed_names(ack_log: DataFrame) -> DataFrame:
    """(feed, name, sent_at): every record id and every case number's digits that a provider confirmed."""
    ids = A.accepted_messages(ack_log, "publication").select(
        "sent_at", F.explode(F.try_variant_get(J.field(F.col("said"), "Ids"), "$", "array<variant>")).alias("id"))
    cases = A.accepted_messages(ack_log, "distribution").select(
        F.lit("distribution").alias("feed"), R.case_key(F.try_variant_get(J.field(F.col("said"), "NumeroProcesso"), "$", "string")).alias("name"), "sent_at")
    ids = ids.where(J.is_integer(F.col("id"))).select(F.lit("publication").alias("feed"), F.try_variant_get("id", "$", "string").alias("name"), "sent_at")
    return ids.unionByName(cases).where("name IS NOT NULL")


def confirmed_records(copies: DataFrame, ack_log: DataFrame) -> DataFrame:
    """(feed, item_key, first_served_at, last_served_at, confirmed_at) of the records among ``copies`` (feed,
    item_key, poll_id, pos, polled_at, case_no) that a provider confirmed after it had served them.

    Records and confirmations of one name are put in order of time, so that each record finds the next
    confirmation without being paired with all of them."""
    records = copies.groupBy(*RC.RECORD).agg(F.min("polled_at").alias("first_served_at"), F.max("polled_at").alias("last_served_at"),
                                             F.max(F.struct("polled_at", "poll_id", "pos", "case_no"))["case_no"].alias("case_no"))
    name = F.when(F.col("feed") == "publication", F.col("item_key")).otherwise(R.case_key(F.col("case_no")))
    served = records.select("feed", name.alias("name"), "item_key", "first_served_at", "last_served_at", F.col("first_served_at").alias("at")).where("name IS NOT NULL")
    said = confirmed_names(ack_log).select("feed", "name", F.col("sent_at").alias("at"), F.col("sent_at").alias("confirmed"))
    # A confirmation at the very time of serving counts, so it comes after the record.
    onwards = Window.partitionBy("feed", "name").orderBy("at", F.col("confirmed").isNotNull()).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    both = served.unionByName(said, allowMissingColumns=True).withColumn("confirmed_at", F.min("confirmed").over(onwards))
    return both.where("item_key IS NOT NULL AND confirmed_at IS NOT NULL").select(*RC.RECORD, "first_served_at", "last_served_at", "confirmed_at")


def _copies(polls: DataFrame) -> DataFrame:
    return E.feed_union(polls, keep=("polled_at", "account_id"), dedup=False, derive=RC.pick(["case_no"])).where(
        "item_key IS NOT NULL").select(*RC.RECORD, "poll_id", "pos", "polled_at", "account_id", "case_no")


def confirmed_not_delivered(polls: DataFrame, ledger: DataFrame, ack_log: DataFrame) -> DataFrame:
    """Records whose provider was told that they are done, though the document service never took them.
    Unless they are served again, nobody will send them."""
    pending = pending_items(polls, ledger).select(*RC.RECORD, "attempted")
    found = confirmed_records(_copies(polls), ack_log).join(pending, RC.RECORD)
    return found.select(*RC.RECORD, "first_served_at", "confirmed_at", "attempted", (F.col("last_served_at") > F.col("confirmed_at")).alias("served_again"))


def served_after_confirmation(polls: DataFrame, ack_log: DataFrame) -> DataFrame:
    """Per account, the records that its provider confirmed, and how often it served them again since."""
    copies = _copies(polls)
    confirmed = confirmed_records(copies, ack_log).select(*RC.RECORD, "confirmed_at")
    serves = copies.select(*RC.RECORD, "account_id", "poll_id", "polled_at").join(confirmed, RC.RECORD).dropDuplicates([*RC.RECORD, "account_id", "poll_id"])
    late = F.col("polled_at") > F.col("confirmed_at")
    records = serves.groupBy(*RC.RECORD, "account_id").agg(F.count(F.when(late, 1)).alias("extra"), F.max(F.when(late, F.col("polled_at"))).alias("last"))
    return records.groupBy("feed", "account_id").agg(F.count("*").alias("confirmed"), F.count(F.when(F.col("extra") > 0, 1)).alias("served_again"),
                                                     F.sum("extra").alias("extra_serves"), F.max("last").alias("last_served_at"))
