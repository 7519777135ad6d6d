"""Jobs over the delivery ledger: failures, state per record, acknowledgements and quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrelay.functions import json as J
from feedrelay.functions import time as TM
from feedrelay.operators import acks as A
from feedrelay.operators import envelopes as E
from feedrelay.operators import ledger as L

ack_batches = A.ack_batches
ack_cases = A.ack_cases
ack_dispatch = A.ack_dispatch


def delivery_failures(ledger: DataFrame) -> DataFrame:
    """Every failed attempt (status >= 400 or no reply) with its body, error and Message."""
    # Copies are identical, so filtering before dropping them lets the scan skip delivered rows.
    rows = L.distinct_attempts(ledger.where(L.failed(F.col("status"))))
    return rows.select("attempt_id", "feed", "poll_id", "pos", "item_key", "status", "body", "error",
                       J.message_of(F.col("body")).alias("message"))


def latest_failure(ledger: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The last rejection in relay order (feed rank, poll_id, pos, attempt_id): the body an
    overwritten error log would hold. ``by`` gives one per group (for example per run_id); the
    default is the single last one. Combined partially per task, so no group is gathered whole."""
    by = by or []
    rows = ledger.where(F.col("status") >= 400)
    key = F.struct(E.feed_rank(F.col("feed")).alias("r"), "poll_id", "pos", "attempt_id", "feed", "status", "body")
    last = rows.groupBy(*by).agg(F.max(key).alias("m"))
    return last.where(F.col("m").isNotNull()).select(*by,
        F.col("m.attempt_id").alias("attempt_id"), F.col("m.feed").alias("feed"), F.col("m.poll_id").alias("poll_id"),
        F.col("m.pos").alias("pos"), F.col("m.status").alias("status"), F.col("m.body").alias("body"))


def ledger_merge_upsert(ledger: DataFrame) -> DataFrame:
    """Current state per record: attempts, delivered, first delivery and the latest attempt."""
    s = L.record_state(ledger)
    return s.select("feed", "item_key", F.col("attempts").cast("long"), "delivered", "first_delivered_at",
                    F.col("last.attempt_id").alias("last_attempt_id"), F.col("last.status").alias("last_status"),
                    F.col("last.sent_at").alias("last_sent_at"))


def delivery_status_current(ledger: DataFrame) -> DataFrame:
    """State per record (delivered, rejected or no_reply) with attempt counts."""
    s = L.record_state(ledger)
    return s.select("feed", "item_key", L.state_label(F.col("delivered"), F.col("rejected")).alias("state"),
                    F.col("attempts").cast("long"), F.col("rejected").cast("long"), F.col("no_reply").cast("long"))


def duplicate_deliveries(ledger: DataFrame) -> DataFrame:
    """Records delivered by two or more distinct attempts."""
    s = L.record_state(ledger).where(F.col("deliveries") >= 2)
    return s.select("feed", "item_key", F.col("deliveries").cast("long").alias("deliveries"),
                    F.col("first_delivered_at").alias("first_sent_at"), F.col("last_delivered_at").alias("last_sent_at"))


def retry_attempt_counts(ledger: DataFrame) -> DataFrame:
    """How many records needed how many attempts, per feed and final outcome."""
    s = L.record_state(ledger)
    return s.groupBy("feed", F.col("attempts").cast("long").alias("attempts"), "delivered").agg(
        F.count("*").alias("records"))


def failure_messages_top(ledger: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent (status, reason) pairs among rejections, ties sharing a rank."""
    rows = L.distinct_attempts(ledger.where(F.col("status") >= 400))
    reasons = rows.select("status", L.reply_reason(F.col("body")).alias("reason"), "feed", "item_key")
    per_reason = reasons.groupBy("status", "reason").agg(
        F.count("*").alias("attempts"), F.countDistinct("feed", "item_key").alias("records"))
    top = L.rank_with_ties(per_reason, "attempts", k)
    return top.select("status", "reason", "attempts", "records", "rank")


def delivery_success_rate_daily(ledger: DataFrame) -> DataFrame:
    """Attempts, deliveries, rejections and no replies per feed and day, with the success share."""
    rows = L.distinct_attempts(ledger.select("attempt_id", "feed", "sent_at", "status"))
    st = F.col("status")
    out = rows.groupBy("feed", F.to_date("sent_at").alias("day")).agg(
        F.count("*").alias("attempts"),
        F.count(F.when(L.delivered(st), 1)).alias("delivered"),
        F.count(F.when(L.rejected(st), 1)).alias("rejected"),
        F.count(F.when(st.isNull(), 1)).alias("no_reply"),
    )
    return out.withColumn("success_rate", (F.col("delivered") / F.col("attempts")).cast("double"))


def failure_rate_by_folder(ledger: DataFrame, min_attempts: int = 20) -> DataFrame:
    """Folders with at least ``min_attempts`` attempts: failures, records and undelivered records.

    Two partial aggregations (per folder and record, then per folder), so a folder holding a large
    share of the rows is combined on the map side instead of landing whole in one task."""
    rows = L.distinct_attempts(ledger.select("attempt_id", "folder_id", "feed", "item_key", "status"))
    per_record = rows.groupBy("folder_id", "feed", "item_key").agg(
        F.count("*").alias("a"),
        F.count(F.when(L.failed(F.col("status")), 1)).alias("f"),
        F.max(L.delivered(F.col("status")).cast("int")).alias("d"),
    )
    out = per_record.groupBy("folder_id").agg(
        F.sum("a").cast("long").alias("attempts"),
        F.sum("f").cast("long").alias("failed"),
        F.count("*").alias("records"),
        F.count(F.when(F.col("d") == 0, 1)).alias("undelivered"),
    ).where(F.col("attempts") >= min_attempts)
    return out.select("folder_id", "attempts", "failed",
                      (F.col("failed") / F.col("attempts")).cast("double").alias("failure_rate"),
                      "records", "undelivered")


def delivery_latency_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 of response time per feed and month (rank error about 1/accuracy)."""
    rows = L.distinct_attempts(ledger.where(F.col("elapsed_ms").isNotNull())
                               .select("attempt_id", "feed", "sent_at", "elapsed_ms"))
    q = F.percentile_approx(F.col("elapsed_ms").cast("double"), [0.5, 0.95, 0.99], accuracy)
    out = rows.groupBy("feed", TM.month_start(F.col("sent_at")).alias("month")).agg(
        F.count("*").alias("attempts"), q.alias("q"))
    return out.select("feed", "month", "attempts", F.col("q")[0].cast("double").alias("p50_ms"),
                      F.col("q")[1].cast("double").alias("p95_ms"), F.col("q")[2].cast("double").alias("p99_ms"))


def _error_kind(body):
    trimmed = J.trim_ws(body)
    parsed = J.parse_json_strict(trimmed)
    message = F.when(J.root_char(trimmed) == "{", J.as_string(J.field(parsed, "Message")))
    kind = (
        F.when(message.isNotNull(), "json_message")
        .when(parsed.isNotNull(), "json_other")
        .when(trimmed.startswith("<"), "html")
        .when(body.isNull() | (body == ""), "empty")
        .otherwise("text")
    )
    return kind, message


def error_body_messages(ledger: DataFrame, polls: DataFrame) -> DataFrame:
    """Error message and body kind of every rejected delivery and every failed poll."""
    d = L.distinct_attempts(ledger.where(F.col("status") >= 400).select("attempt_id", "status", "body"))
    p = polls.where(F.col("status") >= 400).select("poll_id", "status", "body").dropDuplicates(["poll_id"])
    both = d.select(F.lit("delivery").alias("source"), F.col("attempt_id").alias("ref"), "status", "body").unionByName(
        p.select(F.lit("poll").alias("source"), F.col("poll_id").alias("ref"), "status", "body"))
    kind, message = _error_kind(F.col("body"))
    return both.select("source", "ref", "status", kind.alias("kind"), message.alias("message"))


def ack_coverage(ledger: DataFrame) -> DataFrame:
    """Per feed: delivered records, how many an acknowledgement covers, and the share."""
    ok_rows = ledger.where(L.delivered(F.col("status"))).select("feed", "item_key", "case_no")
    delivered = ok_rows.select(*L.RECORD).distinct()
    # A delivered publication record is listed in its poll's message whenever its id is numeric.
    pub_ids = ledger.where((F.col("feed") == "publication") & L.delivered(F.col("status"))).select(
        F.lit("publication").alias("feed"), "item_key").where(F.col("item_key").try_cast("decimal(38,0)").isNotNull())
    cases = A.ack_cases(ledger).select("case_no")
    dist = ok_rows.where(F.col("feed") == "distribution").join(cases, "case_no", "left_semi").select("feed", "item_key")
    covered = pub_ids.unionByName(dist).distinct().withColumn("covered", F.lit(True))
    joined = delivered.join(covered, L.RECORD, "left")
    out = joined.groupBy("feed").agg(
        F.count("*").alias("delivered_records"),
        F.count(F.when(F.col("covered"), 1)).alias("covered"),
    )
    return out.select("feed", "delivered_records", "covered",
                      (F.col("delivered_records") - F.col("covered")).alias("uncovered"),
                      (F.col("covered") / F.col("delivered_records")).cast("double").alias("coverage"))


def relay_run_summary(ledger: DataFrame) -> DataFrame:
    """Per relay run and feed: attempts, records, outcomes and the time span of its sends."""
    rows = L.distinct_attempts(ledger.select("attempt_id", "run_id", "feed", "item_key", "status", "sent_at"))
    st = F.col("status")
    return rows.groupBy("run_id", "feed").agg(
        F.count("*").alias("attempts"),
        F.countDistinct("item_key").alias("records"),
        F.count(F.when(L.delivered(st), 1)).alias("delivered"),
        F.count(F.when(L.rejected(st), 1)).alias("rejected"),
        F.count(F.when(st.isNull(), 1)).alias("no_reply"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )


# Reference SQL (DuckDB, tables registered as views under their names) stating the results of
# the simpler ledger jobs; the tests compare each job with it.

DELIVERY_STATUS_CURRENT_SQL = """
WITH a AS (SELECT DISTINCT * FROM deliveries)
SELECT feed, item_key,
       CASE WHEN bool_or(status IS NOT NULL AND status < 400) THEN 'delivered'
            WHEN bool_or(status >= 400) THEN 'rejected' ELSE 'no_reply' END AS state,
       count(*) AS attempts,
       count(*) FILTER (WHERE status >= 400) AS rejected,
       count(*) FILTER (WHERE status IS NULL) AS no_reply
FROM a GROUP BY feed, item_key
"""

RETRY_ATTEMPT_COUNTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM deliveries),
r AS (SELECT feed, item_key, count(*) AS attempts, coalesce(bool_or(status < 400), false) AS delivered
      FROM a GROUP BY feed, item_key)
SELECT feed, attempts, delivered, count(*) AS records FROM r GROUP BY feed, attempts, delivered
"""

DUPLICATE_DELIVERIES_SQL = """
WITH a AS (SELECT DISTINCT * FROM deliveries WHERE status < 400)
SELECT feed, item_key, count(*) AS deliveries, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM a GROUP BY feed, item_key HAVING count(*) >= 2
"""

DELIVERY_SUCCESS_RATE_DAILY_SQL = """
WITH a AS (SELECT DISTINCT * FROM deliveries)
SELECT feed, CAST(sent_at AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE status < 400) AS delivered,
       count(*) FILTER (WHERE status >= 400) AS rejected,
       count(*) FILTER (WHERE status IS NULL) AS no_reply,
       CAST(count(*) FILTER (WHERE status < 400) AS DOUBLE) / count(*) AS success_rate
FROM a GROUP BY feed, CAST(sent_at AS DATE)
"""

ACK_CASES_SQL = """
WITH a AS (SELECT DISTINCT * FROM deliveries
           WHERE feed = 'distribution' AND case_no IS NOT NULL AND case_no <> ''),
r AS (SELECT run_id, case_no FROM a GROUP BY run_id, case_no HAVING bool_and(coalesce(status < 400, false)))
SELECT DISTINCT case_no, '{"NumeroProcesso":' || to_json(case_no) || '}' AS message FROM r
"""

RELAY_RUN_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT * FROM deliveries)
SELECT run_id, feed, count(*) AS attempts, count(DISTINCT item_key) AS records,
       count(*) FILTER (WHERE status < 400) AS delivered,
       count(*) FILTER (WHERE status >= 400) AS rejected,
       count(*) FILTER (WHERE status IS NULL) AS no_reply,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM a GROUP BY run_id, feed
"""

FAILURE_RATE_BY_FOLDER_SQL = """
WITH a AS (SELECT DISTINCT * FROM deliveries),
r AS (SELECT folder_id, feed, item_key, count(*) AS n,
             count(*) FILTER (WHERE status IS NULL OR status >= 400) AS f,
             coalesce(bool_or(status < 400), false) AS ok
      FROM a GROUP BY folder_id, feed, item_key)
SELECT folder_id, sum(n) AS attempts, sum(f) AS failed, CAST(sum(f) AS DOUBLE) / sum(n) AS failure_rate,
       count(*) AS records, count(*) FILTER (WHERE NOT ok) AS undelivered
FROM r GROUP BY folder_id HAVING sum(n) >= 20
"""

LATEST_FAILURE_SQL = """
SELECT attempt_id, feed, poll_id, pos, status, body FROM deliveries
WHERE status >= 400
ORDER BY CASE feed WHEN 'publication' THEN 0 WHEN 'distribution' THEN 1 END DESC, poll_id DESC, pos DESC,
         attempt_id DESC
LIMIT 1
"""

ACK_BATCHES_SQL = """
WITH d AS (SELECT poll_id, item_key, min(pos) AS pos FROM deliveries
           WHERE feed = 'publication' AND status < 400 GROUP BY poll_id, item_key)
SELECT poll_id, CAST(count(*) AS INTEGER) AS id_count,
       '{"Ids":[' || string_agg(CAST(CAST(item_key AS DECIMAL(38,0)) AS VARCHAR), ',' ORDER BY pos, item_key) || ']}'
         AS message
FROM d GROUP BY poll_id
"""

DELIVERY_FAILURES_SQL = """
WITH a AS (SELECT DISTINCT * FROM deliveries WHERE status IS NULL OR status >= 400)
SELECT attempt_id, feed, poll_id, pos, item_key, status, body, error,
       CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.Message') = 'VARCHAR'
            THEN json_extract_string(body, '$.Message') END AS message
FROM a
"""
