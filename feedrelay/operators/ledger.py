"""The delivery ledger: one row per delivery attempt, possibly appended twice by a replay.

Per-record state is computed with a single shuffle: rows are hash-partitioned by the record
(feed, item_key), replayed copies are dropped inside those partitions, and the aggregation
reuses the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrelay.functions import json as J

RECORD = ["feed", "item_key"]


def delivered(status: Column) -> Column:
    """A delivery succeeded: a reply came with a status below 400."""
    return F.coalesce(status.isNotNull() & (status < 400), F.lit(False))


def rejected(status: Column) -> Column:
    return F.coalesce(status >= 400, F.lit(False))


def failed(status: Column) -> Column:
    """Rejected, or no reply at all."""
    return status.isNull() | (status >= 400)


def distinct_attempts(ledger: DataFrame) -> DataFrame:
    """One row per attempt_id (replayed copies are exact repeats)."""
    return ledger.dropDuplicates(["attempt_id"])


def record_attempts(ledger: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct attempts, hash-partitioned by record so a following per-record step adds no shuffle."""
    cols = list(dict.fromkeys(RECORD + ["attempt_id"] + columns))
    return ledger.select(*cols).repartition(*RECORD).dropDuplicates(RECORD + ["attempt_id"])


def record_state(ledger: DataFrame) -> DataFrame:
    """Per record: attempts, delivered/rejected/no-reply counts, first delivery and the latest and
    first attempts (by sent_at, then attempt_id)."""
    rows = record_attempts(ledger, ["status", "sent_at"])
    ok = delivered(F.col("status"))
    attempt = F.struct("sent_at", "attempt_id", "status")
    return rows.groupBy(*RECORD).agg(
        F.count("*").alias("attempts"),
        F.count(F.when(ok, 1)).alias("deliveries"),
        F.count(F.when(rejected(F.col("status")), 1)).alias("rejected"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("no_reply"),
        F.min(F.when(ok, F.col("sent_at"))).alias("first_delivered_at"),
        F.max(F.when(ok, F.col("sent_at"))).alias("last_delivered_at"),
        F.max(attempt).alias("last"),
        F.min(attempt).alias("first"),
    ).withColumn("delivered", F.col("deliveries") > 0)


def state_label(delivered_col: Column, rejected_col: Column) -> Column:
    return F.when(delivered_col, "delivered").when(rejected_col > 0, "rejected").otherwise("no_reply")


def delivered_records(ledger: DataFrame) -> DataFrame:
    """Distinct (feed, item_key) with at least one delivered attempt."""
    return ledger.where(delivered(F.col("status"))).select(*RECORD).distinct()


def delivered_among(ledger: DataFrame, keys: DataFrame) -> DataFrame:
    """Delivered (feed, item_key) restricted to ``keys`` (a small set, such as one micro-batch).

    The ledger side is only filtered and semi-joined: when ``keys`` is small enough the planner
    broadcasts it (its size is checked at run time), so the ledger is scanned once and never
    shuffled."""
    rows = ledger.where(delivered(F.col("status"))).select(*RECORD)
    return rows.join(keys.select(*RECORD), RECORD, "left_semi").distinct()


def attempted_records(ledger: DataFrame) -> DataFrame:
    return ledger.select(*RECORD).distinct()


def reply_reason(body: Column) -> Column:
    """Why the service refused: its Message text, or '(empty)' / '(non-json)'."""
    message = J.message_of(body)
    return (
        F.when(message.isNotNull(), message)
        .when(body.isNull() | (body == ""), "(empty)")
        .otherwise("(non-json)")
    )


def rank_with_ties(df: DataFrame, value: str, k: int, by: list[str] | None = None) -> DataFrame:
    """Rows whose value ranks within the top ``k`` (SQL ``rank()``, descending), with ``rank``.

    The rank of a value is one plus the number of rows with a greater value in the same group.
    It is computed over the distinct values only, so no window ever spans the rows themselves.
    """
    by = by or []
    counts = df.groupBy(*by, value).agg(F.count("*").alias("_n"))
    w = Window.partitionBy(*by).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.withColumn("rank", (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int"))
    ranks = ranks.where(F.col("rank") <= k).drop("_n")
    return df.join(ranks, [*by, value])
