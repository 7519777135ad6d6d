"""Jobs over landed poll replies: outcomes, records, envelopes and polling health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrelay.functions import time as TM
from feedrelay.operators import envelopes as E
from feedrelay.operators import payloads as P
from feedrelay.operators import sequence as S

LATE_AFTER_HOURS = 24


def poll_outcomes(polls: DataFrame) -> DataFrame:
    """One row per poll: poll_id, feed, status, outcome, records."""
    classified = E.classify_polls(polls.select("poll_id", "feed", "status", "body"))
    return E.distinct_polls(classified, ["feed", "status", "outcome", "records"])


def publication_items(polls: DataFrame) -> DataFrame:
    """Records of publication polls: feed, poll_id, pos, item_key, item."""
    return E.unwrap_items(polls, "publication").select("feed", "poll_id", "pos", "item_key", "item")


def distribution_items(polls: DataFrame) -> DataFrame:
    """Records of distribution polls: feed, poll_id, pos, item_key, item."""
    return E.unwrap_items(polls, "distribution").select("feed", "poll_id", "pos", "item_key", "item")


def feed_union(polls: DataFrame) -> DataFrame:
    """Both feeds in relay order (publications, then poll_id, then pos) with a 1-based seq.

    The position is computed without a global sort of the records: records are counted per poll
    (the de-duplicating shuffle of the records is planned once and reused), running offsets are
    taken over polls bucketed by poll_id, and each record adds its position within the poll.
    """
    items = E.feed_union(polls)
    counts = items.groupBy("feed_rank", "poll_id").agg(F.count("*").alias("records"))
    offsets = S.dense_positions(counts, ["feed_rank"], "poll_id", "records").select("feed_rank", "poll_id", "offset")
    out = items.join(offsets, ["feed_rank", "poll_id"], "left")
    return out.select(
        "feed_rank", "feed", "poll_id", "pos", "item_key", "item",
        (F.col("offset") + F.col("pos") + 1).cast("long").alias("seq"))


def document_payloads(polls: DataFrame) -> DataFrame:
    """Every record of both feeds with its document payload."""
    items = E.feed_union(polls, derive={"payload": P.payload_json})
    return items.select("feed", "poll_id", "pos", "item_key", "payload")


def poll_item_counts(polls: DataFrame) -> DataFrame:
    """Per feed: polls, ok polls, empty ok polls, total and largest record counts."""
    per_poll = poll_outcomes(polls)
    return per_poll.groupBy("feed").agg(
        F.count("*").alias("polls"),
        F.count(F.when(F.col("outcome") == "ok", 1)).alias("ok_polls"),
        F.count(F.when((F.col("outcome") == "ok") & (F.col("records") == 0), 1)).alias("empty_polls"),
        F.sum("records").cast("long").alias("records"),
        F.max("records").cast("int").alias("max_records"),
    )


def _status_class(status):
    return F.when(status.isNull(), "none").otherwise(F.concat((status / 100).cast("int").cast("string"), F.lit("xx")))


def envelope_shape_counts(polls: DataFrame) -> DataFrame:
    """Polls per (feed, status class, envelope shape)."""
    classified = E.classify_polls(polls.select("poll_id", "feed", "status", "body"))
    per_poll = E.distinct_polls(classified, ["feed", "status", "shape"])
    return per_poll.groupBy("feed", _status_class(F.col("status")).alias("status_class"), "shape").agg(
        F.count("*").alias("polls"))


def poll_landing(polls: DataFrame) -> DataFrame:
    """The landed view of polls: one row per poll with outcome, record count, size and lateness."""
    clean = polls.where(F.col("poll_id").isNotNull() & F.col("feed").isNotNull() & F.col("polled_at").isNotNull())
    classified = E.classify_polls(
        clean.select("poll_id", "account_id", "feed", "polled_at", "landed_at", "status", "body",
                     F.length("body").cast("int").alias("body_chars")))
    per_poll = E.distinct_polls(
        classified, ["account_id", "feed", "polled_at", "landed_at", "status", "outcome", "records", "body_chars"])
    late = F.col("landed_at") > F.col("polled_at") + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")
    return per_poll.select(
        "poll_id", "account_id", "feed", "polled_at", "landed_at", "status", "outcome",
        F.col("records").alias("record_count"), "body_chars", F.coalesce(late, F.lit(False)).alias("is_late"))


def poll_body_sizes(polls: DataFrame) -> DataFrame:
    """Reply sizes in UTF-8 bytes per (feed, outcome)."""
    classified = E.classify_polls(
        polls.select("poll_id", "feed", "status", "body",
                     F.octet_length("body").cast("long").alias("bytes")))
    per_poll = E.distinct_polls(classified, ["feed", "outcome", "bytes"])
    return per_poll.groupBy("feed", "outcome").agg(
        F.count("*").alias("polls"),
        F.count("bytes").alias("with_body"),
        F.sum("bytes").cast("long").alias("total_bytes"),
        F.max("bytes").cast("long").alias("max_bytes"),
        F.avg("bytes").cast("double").alias("avg_bytes"),
    )


def _outcomes_with_time(polls: DataFrame) -> DataFrame:
    classified = E.classify_polls(polls.select("poll_id", "account_id", "feed", "polled_at", "status", "body"))
    return E.distinct_polls(classified, ["account_id", "feed", "polled_at", "status", "outcome", "records"])


def account_poll_health(polls: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account: polls per outcome, records yielded and the last ok poll time."""
    per_poll = _outcomes_with_time(polls)
    agg = per_poll.groupBy("account_id").agg(
        F.count("*").alias("polls"),
        *[F.count(F.when(F.col("outcome") == o, 1)).alias(o) for o in E.OUTCOMES],
        F.sum("records").cast("long").alias("records"),
        F.max(F.when(F.col("outcome") == "ok", F.col("polled_at"))).alias("last_ok_at"),
    )
    acc = accounts.select("account_id", "active").dropDuplicates(["account_id"])
    out = acc.join(agg, "account_id", "left")
    zeros = ["polls", *E.OUTCOMES, "records"]
    return out.select(
        "account_id", "active",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in zeros],
        "last_ok_at",
    ).select("account_id", "active", "polls", "ok", "unauthorized", "http_error", "transport_error",
             "malformed", "records", "last_ok_at")


def unauthorized_streaks(polls: DataFrame, min_length: int = 3) -> DataFrame:
    """Runs of consecutive unauthorized polls per account (ordered by polled_at, poll_id).

    Each unauthorized poll belongs to the run that follows the latest earlier poll of another
    outcome, so a run is a group keyed by that break point; no window spans a whole account.
    """
    per_poll = _outcomes_with_time(polls).select("poll_id", "account_id", "polled_at", "outcome")
    marked = S.last_marker_before(per_poll, "account_id", "polled_at", "poll_id",
                                  F.col("outcome") != "unauthorized", prefix="brk")
    runs = marked.where(F.col("outcome") == "unauthorized").groupBy("account_id", "brk_ts", "brk_tie").agg(
        F.count("*").alias("polls"),
        F.min(F.struct("polled_at", "poll_id")).alias("first"),
        F.max(F.struct("polled_at", "poll_id")).alias("last"),
    )
    return runs.where(F.col("polls") >= min_length).select(
        "account_id",
        F.col("first.poll_id").alias("start_poll_id"),
        F.col("last.poll_id").alias("end_poll_id"),
        F.col("first.polled_at").alias("started_at"),
        F.col("last.polled_at").alias("ended_at"),
        F.col("polls").cast("long").alias("polls"),
    )


def poll_gaps(polls: DataFrame, limit_hours: float = 72.0) -> DataFrame:
    """Consecutive polls of an account more than ``limit_hours`` apart."""
    per_poll = polls.select("poll_id", "account_id", "polled_at").dropDuplicates(["poll_id"])
    marked = S.last_marker_before(per_poll, "account_id", "polled_at", "poll_id", F.lit(True), prefix="prev")
    hours = TM.hours_between(F.col("prev_ts"), F.col("polled_at"))
    return marked.where(F.col("prev_ts").isNotNull()).select(
        "account_id",
        F.col("prev_tie").alias("before_poll_id"),
        F.col("poll_id").alias("after_poll_id"),
        F.col("prev_ts").alias("gap_start"),
        F.col("polled_at").alias("gap_end"),
        hours.cast("double").alias("gap_hours"),
    ).where(F.col("gap_hours") > limit_hours)


def late_polls(polls: DataFrame, limit_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Polls landed more than ``limit_hours`` after they were made, with how many other polls of
    the same account were made after them but landed before them.

    For a late poll p the count is A - B + C over all polls q of its account:
    A = #(q.landed < p.landed), B = #(q.polled <= p.polled) and
    C = #(q.polled <= p.polled and q.landed >= p.landed); q = p cancels out. A and B are running
    counts (``count_before``, split by day), and any q counted in C spans p's whole delay, so it
    is late itself: C is a join among late polls only, on (account, a day q was in flight).
    """
    per_poll = polls.select("poll_id", "account_id", "feed", "polled_at", "landed_at").dropDuplicates(["poll_id"])
    with_delay = per_poll.withColumn("delay_hours", TM.hours_between(F.col("polled_at"), F.col("landed_at")).cast("double"))
    late = with_delay.where(F.col("delay_hours") > limit_hours)
    a = S.count_before(per_poll, late, "account_id", "landed_at", "poll_id", strict=True).withColumnRenamed("n_before", "a")
    b = S.count_before(per_poll, late, "account_id", "polled_at", "poll_id", strict=False).withColumnRenamed("n_before", "b")
    spans = late.select(F.col("poll_id").alias("q_id"), "account_id", F.col("polled_at").alias("q_polled"),
                        F.col("landed_at").alias("q_landed"),
                        F.explode(F.sequence(F.to_date("polled_at"), F.to_date("landed_at"))).alias("day"))
    points = late.select("poll_id", "account_id", "polled_at", "landed_at", F.to_date("polled_at").alias("day"))
    c = points.join(spans, ["account_id", "day"]).where(
        (F.col("q_polled") <= F.col("polled_at")) & (F.col("q_landed") >= F.col("landed_at"))
    ).groupBy("poll_id").agg(F.countDistinct("q_id").alias("c"))
    out = late.join(a.drop("account_id"), "poll_id").join(b.drop("account_id"), "poll_id").join(c, "poll_id", "left")
    overtaken = F.col("a") - F.col("b") + F.coalesce(F.col("c"), F.lit(0))
    return out.select("poll_id", "account_id", "feed", "polled_at", "landed_at", "delay_hours",
                      overtaken.cast("long").alias("overtaken"))
