"""Record-level views over all unwrapped copies: first and latest copies, versions, fields.

A record is (feed, item_key); the provider may serve it in many polls. Each view is one
aggregation keyed by the record, combined partially on the map side, and carries the fields a
job needs inside the aggregated struct so the record JSON is parsed only once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrelay.functions import json as J
from feedrelay.functions import records as R
from feedrelay.operators import envelopes as E
from feedrelay.sources.files import stored_bytes

RECORD = ["feed", "item_key"]

Deriver = Callable[[Column, Column], Column]

# Commonly used record fields, as functions of (parsed element, feed).
FIELDS: dict[str, Deriver] = {
    "case_no": lambda v, f: R.string_field(v, "NumeroProcesso"),
    "folder": lambda v, f: R.integer_field(v, "Pasta"),
    "data_raw": lambda v, f: R.string_field(v, "Data"),
    "data_type": lambda v, f: J.json_type(J.field(v, "Data")),
    "tipo": lambda v, f: R.string_field(v, "Tipo"),
    "orgao": lambda v, f: R.string_field(v, "Orgao"),
    "descricao": lambda v, f: R.string_field(v, "Descricao"),
    "texto": lambda v, f: R.string_field(v, "Texto"),
    "partes": lambda v, f: F.filter(
        F.transform(F.try_variant_get(J.field(v, "Partes"), "$", "array<variant>"), lambda e: J.as_string(e)),
        lambda s: s.isNotNull()),
    "valor_type": lambda v, f: J.json_type(J.field(v, "ValorCausa")),
    "valor_num": lambda v, f: F.try_variant_get(J.field(v, "ValorCausa"), "$", "double"),
    "valor_text": lambda v, f: J.as_string(J.field(v, "ValorCausa")),
}


def pick(names: list[str]) -> dict[str, Deriver]:
    return {n: FIELDS[n] for n in names}


def record_copies(polls: DataFrame, fields: list[str] = (), keep: tuple[str, ...] = ("polled_at",),
                  dedup: bool = False) -> DataFrame:
    """Every unwrapped copy with a record key, with poll columns ``keep`` and derived ``fields``.
    Repeated landings are kept unless ``dedup``; the record-keyed aggregations below are
    insensitive to them."""
    items = E.feed_union(polls, keep=keep, dedup=dedup, derive=pick(list(fields)))
    return items.where(F.col("item_key").isNotNull())


def latest_versions(polls: DataFrame, fields: list[str] = ()) -> DataFrame:
    """Per record, its latest copy by (polled_at, poll_id, pos): poll_id, pos, polled_at and the
    derived ``fields``. The record's whole JSON is shuffled only if ``fields`` asks for "item"."""
    copies = record_copies(polls, [f for f in fields if f != "item"])
    order = F.struct("polled_at", "poll_id", "pos", *fields)
    latest = copies.groupBy(*RECORD).agg(F.max(order).alias("_l"))
    return latest.select(*RECORD, *[F.col(f"_l.{c}").alias(c) for c in ["poll_id", "pos", "polled_at", *fields]])


#: Stored bytes of polls to a partition, where whole records are dealt by their key.
DEALT_BYTES = 16 << 20


def dealt_partitions(polls: DataFrame) -> int:
    """Partitions to deal the polls' records into, so that a task's share stays the same as polls grow."""
    spark = polls.sparkSession
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, -(-stored_bytes(spark, polls.inputFiles()) // DEALT_BYTES))


def first_served(polls: DataFrame) -> DataFrame:
    """Per record: first copy, copy and poll counts, first/last poll time and distinct versions.

    Copies are counted once per (poll_id, pos): rows are hash-partitioned by record, repeated
    landings dropped inside those partitions, and the aggregation reuses that partitioning."""
    copies = record_copies(polls).select(*RECORD, "poll_id", "pos", "polled_at", "item")
    copies = copies.repartition(dealt_partitions(polls), *RECORD).dropDuplicates([*RECORD, "poll_id", "pos"])
    return copies.groupBy(*RECORD).agg(
        F.min(F.struct("poll_id", "pos")).alias("first"),
        F.count("*").alias("copies"),
        F.countDistinct("poll_id").alias("polls"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
        F.countDistinct(F.sha2("item", 256)).alias("variants"),
        F.min(F.struct("polled_at", "poll_id", "pos", "item")).alias("first_copy"),
        F.max(F.struct("polled_at", "poll_id", "pos", "item")).alias("last_copy"),
    )
