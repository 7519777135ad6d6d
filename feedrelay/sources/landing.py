"""Writers that land raw inputs as clean tables.

Landed tables are partitioned so later jobs prune what they read: polls by feed and poll date,
the reply archive by save date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrelay.operators import envelopes as E
from feedrelay.sources.files import path_exists

POLL_PARTITIONS = ["feed", "poll_date"]
#: How much text of replies goes into one landed file; on disk it takes about a quarter.
FILE_BYTES = 512 << 20


def land_polls(polls: DataFrame, landed_path: str, quarantine_path: str) -> None:
    """Append one row per poll that is not landed yet (body unchanged, outcome labelled), by feed and
    poll date; rows missing poll_id, feed or polled_at go to the quarantine table with a reason.

    Landed polls stay as they are, so a late poll joins those of its day, and landing the same rows
    again adds nothing to either table."""
    spark = polls.sparkSession
    bad = F.col("poll_id").isNull() | F.col("feed").isNull() | F.col("polled_at").isNull()
    reason = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in ("poll_id", "feed", "polled_at")])
    kept_back = polls.where(bad).withColumn("reason", reason).withColumn("row_hash", F.xxhash64(*polls.columns))
    if path_exists(spark, quarantine_path):
        kept_back = kept_back.join(spark.read.parquet(quarantine_path).select("row_hash"), "row_hash", "left_anti")
    kept_back.dropDuplicates(["row_hash"]).write.mode("append").parquet(quarantine_path)

    new = polls.where(~bad).withColumn("poll_date", F.to_date("polled_at"))
    if path_exists(spark, landed_path):
        landed = spark.read.parquet(landed_path).select(*POLL_PARTITIONS, "poll_id")
        new = new.join(landed, [*POLL_PARTITIONS, "poll_id"], "left_anti")
    classified = E.classify_polls(new, keep_body=True).drop("items_v").dropDuplicates(["poll_id"])
    _dealt_by_size(classified, new).write.mode("append").partitionBy(*POLL_PARTITIONS).parquet(landed_path)


def _dealt_by_size(polls: DataFrame, measured: DataFrame) -> DataFrame:
    """``polls`` dealt so that each feed's day goes to as many tasks as its replies' size calls for: one
    file for a quiet day, many for a busy one. There is one size for each feed and day, which is little."""
    size = F.sum(F.coalesce(F.octet_length("body"), F.lit(0)) + 100)
    parts = measured.groupBy(*POLL_PARTITIONS).agg(F.ceil(size / FILE_BYTES).cast("int").alias("_parts"))
    dealt = polls.join(parts, POLL_PARTITIONS).withColumn("_part", F.pmod(F.xxhash64("poll_id"), "_parts"))
    return dealt.repartition(*POLL_PARTITIONS, "_part").drop("_part", "_parts")


def append_replies(replies: DataFrame, archive_path: str) -> None:
    """Append stored replies (name, seq, content bytes unchanged) to the archive, by save date."""
    replies.withColumn("saved_date", F.to_date("saved_at")).write.mode("append").partitionBy("saved_date").parquet(
        archive_path)
