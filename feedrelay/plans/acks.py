"""Reports over the log of acknowledgements that the relay posted to the feed providers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrelay.operators import ledger as L


def ack_results(ack_log: DataFrame) -> DataFrame:
    """How the providers answered: messages and keys per feed, day, status and error."""
    rows = ack_log.dropDuplicates(["ack_id"])
    status = F.col("status")
    outcome = F.when(status.isNull(), "no_reply").when(status < 400, "confirmed").otherwise("rejected")
    return rows.groupBy("feed", F.to_date("sent_at").alias("day"), "status", "error").agg(
        F.count("*").alias("messages"), F.countDistinct("ack_key").alias("ack_keys")).select(
        "feed", "day", "status", "error", outcome.alias("outcome"), "messages", "ack_keys")


def relay_run_ack_summary(ack_log: DataFrame) -> DataFrame:
    """Per relay run, the acknowledgements it sent and how the providers answered."""
    count = lambda condition: F.count(F.when(condition, 1))
    return ack_log.dropDuplicates(["ack_id"]).groupBy("run_id").agg(
        F.count("*").alias("messages"), count(F.col("feed") == "publication").alias("publications"),
        count(F.col("feed") == "distribution").alias("distributions"), count(L.delivered(F.col("status"))).alias("confirmed"),
        count(L.rejected(F.col("status"))).alias("rejected"), count(F.col("status").isNull()).alias("no_reply"),
        F.min("sent_at").alias("first_sent_at"), F.max("sent_at").alias("last_sent_at"))


def landed_poll_partitions(landing_log: DataFrame) -> DataFrame:
    """Per feed and poll date, the polls landed there and the rows held back for a missing value."""
    names = ("poll_id", "feed", "polled_at")
    missing = [F.col(c).isNull().cast("int").alias(f"no_{c}") for c in names]
    bad = F.greatest(*(F.col(f"no_{c}") for c in names))
    rows = landing_log.select(*names, "landed_at", "landing_id", *missing).withColumn("bad", bad)
    first = rows.where("bad = 0").groupBy("poll_id").agg(F.min(F.struct("landed_at", "landing_id", "feed", "polled_at")).alias("at"))
    landed = first.select("at.feed", "at.polled_at", F.lit(0).alias("bad"), *(F.lit(0).alias(f"no_{c}") for c in names))
    both = landed.unionByName(rows.where("bad = 1").select(landed.columns))
    return both.groupBy("feed", F.to_date("polled_at").alias("poll_date")).agg(
        F.sum(1 - F.col("bad")).alias("polls"), F.sum("bad").alias("quarantined"), *(F.sum(f"no_{c}").alias(f"no_{c}") for c in names))


# Reference SQL (DuckDB, tables registered as views under their names); the tests compare each
# job with it.

ACK_RESULTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM ack_log)
SELECT feed, CAST(sent_at AS DATE) AS day, status, error,
       CASE WHEN status IS NULL THEN 'no_reply' WHEN status < 400 THEN 'confirmed' ELSE 'rejected' END AS outcome,
       count(*) AS messages, count(DISTINCT ack_key) AS ack_keys
FROM a GROUP BY feed, CAST(sent_at AS DATE), status, error
"""

RELAY_RUN_ACK_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT * FROM ack_log)
SELECT run_id, count(*) AS messages, count(*) FILTER (WHERE feed = 'publication') AS publications,
       count(*) FILTER (WHERE feed = 'distribution') AS distributions, count(*) FILTER (WHERE status < 400) AS confirmed,
       count(*) FILTER (WHERE status >= 400) AS rejected, count(*) FILTER (WHERE status IS NULL) AS no_reply,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM a GROUP BY run_id
"""

LANDED_POLL_PARTITIONS_SQL = """
WITH l AS (SELECT *, poll_id IS NULL OR feed IS NULL OR polled_at IS NULL AS bad FROM landing_log),
good AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY landed_at, landing_id) AS n
                        FROM l WHERE NOT bad) AS g WHERE n = 1),
both_kinds AS (SELECT poll_id, feed, polled_at, bad FROM good UNION ALL SELECT poll_id, feed, polled_at, bad FROM l WHERE bad)
SELECT feed, CAST(polled_at AS DATE) AS poll_date, count(*) FILTER (WHERE NOT bad) AS polls,
       count(*) FILTER (WHERE bad) AS quarantined, count(*) FILTER (WHERE poll_id IS NULL) AS no_poll_id,
       count(*) FILTER (WHERE feed IS NULL) AS no_feed, count(*) FILTER (WHERE polled_at IS NULL) AS no_polled_at
FROM both_kinds GROUP BY feed, CAST(polled_at AS DATE)
"""
