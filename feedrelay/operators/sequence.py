"""Ordered-sequence steps that stay parallel when one entity holds a large share of the rows.

A window partitioned by an entity alone sends the whole entity to one task. These helpers split
each entity's rows by a time bucket (a day by default): the per-row work runs in windows over
(entity, bucket), and only one summary row per (entity, bucket) is carried across buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_marker_before(df: DataFrame, entity: str, ts: str, tie: str, flag: Column,
                       bucket: Column | None = None, prefix: str = "prev") -> DataFrame:
    """For every row, the (ts, tie) of the latest flagged row of the same entity strictly before
    it in (ts, tie) order, as ``{prefix}_ts`` and ``{prefix}_tie`` (null when there is none)."""
    bucket = F.to_date(F.col(ts)) if bucket is None else bucket
    marked = df.withColumn("_bucket", bucket).withColumn("_flag", flag)
    key = F.struct(F.col(ts).alias("ts"), F.col(tie).alias("tie"))
    marker = F.when(F.col("_flag"), key)
    # Latest flagged row strictly before, within the bucket.
    within = Window.partitionBy(entity, "_bucket").orderBy(ts, tie).rowsBetween(Window.unboundedPreceding, -1)
    marked = marked.withColumn("_in_bucket", F.max(marker).over(within))
    # Latest flagged row of each bucket, carried forward across earlier buckets of the entity.
    summary = marked.where(F.col("_flag")).groupBy(entity, "_bucket").agg(F.max(key).alias("_last"))
    carry = Window.partitionBy(entity).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = marked.select(entity, "_bucket").distinct()
    buckets = buckets.join(summary, [entity, "_bucket"], "left")
    buckets = buckets.withColumn("_before", F.max("_last").over(carry)).select(entity, "_bucket", "_before")
    out = marked.join(buckets, [entity, "_bucket"], "left")
    prev = F.coalesce(F.col("_in_bucket"), F.col("_before"))
    return out.withColumn(f"{prefix}_ts", prev["ts"]).withColumn(f"{prefix}_tie", prev["tie"]).drop(
        "_bucket", "_flag", "_in_bucket", "_before")


def latest_not_after(rows: DataFrame, events: DataFrame, entity: str, at: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with, as the struct ``name``, the latest event of the same entity whose time isn't after the
    row's ``at``; null if there is none. ``order`` names the events' time and what decides between equal times.

    Rows and events are put in order within each day of an entity, and each day's last event is carried on,
    so that no row is compared with all events of its entity."""
    columns = order + [c for c in events.columns if c not in (entity, *order)]
    both = events.where(F.col(entity).isNotNull()).select(F.col(entity).alias("_who"), F.col(order[0]).alias("_at"), F.struct(*columns).alias("_event")).unionByName(
        rows.select(F.col(entity).alias("_who"), F.col(at).alias("_at"), F.struct("*").alias("_row")), allowMissingColumns=True)
    both = both.withColumn("_day", F.to_date("_at"))
    # At equal times events come first, since they count.
    so_far = Window.partitionBy("_who", "_day").orderBy("_at", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    inside = both.withColumn("_inside", F.max("_event").over(so_far)).where("_row IS NOT NULL")
    earlier_days = Window.partitionBy("_who").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("_who", "_day").agg(F.max("_event").alias("_last")).withColumn("_before", F.max("_last").over(earlier_days)).drop("_last")
    found = inside.join(days, ["_who", "_day"], "left").select("_row.*", F.coalesce("_inside", "_before").alias(name))
    return found.withColumn(name, F.when(F.col(at).isNotNull() & F.col(entity).isNotNull(), F.col(name)))


def dense_positions(df: DataFrame, group_keys: list[str], order_col: str, count_col: str,
                    bucket_width: int = 1 << 16) -> DataFrame:
    """Running offset of each row in the order (group_keys..., order_col), weighting each row by
    ``count_col``: ``offset`` is the sum of counts of all rows before it. Rows are bucketed by
    ``order_col div bucket_width`` so the only global step runs over one row per bucket.

    One window pass gives both the offset inside the bucket and the bucket total; the bucket
    totals are read from that same pass, so the input is evaluated once."""
    b = df.withColumn("_bucket", F.expr(f"{order_col} div {bucket_width}"))
    part = Window.partitionBy(*group_keys, "_bucket")
    in_bucket = part.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_in", F.coalesce(F.sum(count_col).over(in_bucket), F.lit(0))) \
        .withColumn("_n", F.sum(count_col).over(part))
    totals = b.select(*group_keys, "_bucket", "_n").distinct()
    # One row per bucket: a single ordered pass is small even for very large tables.
    glob = Window.orderBy(*group_keys, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_base", F.coalesce(F.sum("_n").over(glob), F.lit(0))).drop("_n")
    out = b.join(totals, [*group_keys, "_bucket"], "left")
    return out.withColumn("offset", (F.col("_base") + F.col("_in")).cast("long")).drop("_bucket", "_in", "_n", "_base")


def count_before(events: DataFrame, queries: DataFrame, entity: str, ts: str, key: str,
                 strict: bool = True, bucket_of=None) -> DataFrame:
    """For each query row (entity, ts, key): how many event rows of the same entity have a time
    before the query's (``strict``) or at or before it, as ``n_before``.

    Events and queries are merged and ordered per (entity, day); a running count inside each day
    plus the counts of the entity's earlier days (one row per day, carried by a window over days)
    gives the answer, so no window or join spans a whole entity."""
    bucket_of = bucket_of or (lambda c: F.to_date(c))
    ev = events.select(entity, F.col(ts).alias("_t"), F.lit(None).cast(queries.schema[key].dataType).alias("_k"),
                       F.lit(1).alias("_w"))
    qs = queries.select(entity, F.col(ts).alias("_t"), F.col(key).alias("_k"), F.lit(0).alias("_w"))
    rows = ev.unionByName(qs).withColumn("_b", bucket_of(F.col("_t")))
    # At equal times, queries sort before events when equal times must not count, after otherwise.
    is_event = F.col("_k").isNull()
    tie = F.when(is_event, F.lit(1 if strict else 0)).otherwise(F.lit(0 if strict else 1))
    w = Window.partitionBy(entity, "_b").orderBy("_t", tie.alias("_tie")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_in", F.coalesce(F.sum("_w").over(w), F.lit(0)))
    days = ev.withColumn("_b", bucket_of(F.col("_t"))).groupBy(entity, "_b").agg(F.count("*").alias("_n"))
    carry = Window.partitionBy(entity).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # Query days with no events still need the count of all earlier event days.
    qdays = rows.where(~is_event).select(entity, "_b").distinct()
    all_days = days.unionByName(qdays.withColumn("_n", F.lit(0)))
    all_days = all_days.groupBy(entity, "_b").agg(F.sum("_n").alias("_n"))
    all_days = all_days.withColumn("_before", F.coalesce(F.sum("_n").over(carry), F.lit(0))).drop("_n")
    out = rows.where(~is_event).join(all_days, [entity, "_b"], "left")
    return out.select(entity, F.col("_k").alias(key), (F.col("_in") + F.col("_before")).cast("long").alias("n_before"))
