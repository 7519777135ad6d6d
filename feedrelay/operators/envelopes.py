"""Poll replies: classify each reply and unwrap its records.

A provider answers a poll with a bare JSON array of records or with an object holding the array
under its feed's key. Classification and unwrapping are narrow (per row) steps: each body is
parsed once, on the executor that read it, and only small columns or the records themselves
ever reach a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrelay.functions import json as J

# The key under which each feed's provider wraps its record array (exact case).
FEED_KEYS = {"publication": "Publicacoes", "distribution": "Distribuicoes"}
# Relay order: publications are relayed before distributions.
FEED_RANK = {"publication": 0, "distribution": 1}

OUTCOMES = ("ok", "unauthorized", "http_error", "transport_error", "malformed")


def feed_rank(feed: Column) -> Column:
    expr = None
    for name, rank in FEED_RANK.items():
        expr = F.when(feed == name, F.lit(rank)) if expr is None else expr.when(feed == name, F.lit(rank))
    return expr.cast("int")


def _feed_key_value(v: Column, feed: Column) -> Column:
    expr = None
    for name, key in FEED_KEYS.items():
        value = J.field(v, key)
        expr = F.when(feed == name, value) if expr is None else expr.when(feed == name, value)
    return expr


#: Replies above this size don't fit into one VARIANT, which ends at 128 MB; their records are parsed one by one.
LARGE_REPLY = 100 << 20
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _large_reply(trimmed: Column, feed: Column) -> Column:
    """A large reply as a struct: whether it is valid JSON, whether it has its feed's key, and its records,
    each a VARIANT of its own. Only a single record is bound to VARIANT's size."""
    enclosed = F.concat(F.lit('{"~v":'), trimmed, F.lit(',"~end":1}'))  # shows text after the value
    parse = lambda kind: F.from_json(enclosed, f"`~v` {kind}, `~end` int", _STRICT)["~v"]
    wrapped = parse(f"struct<{', '.join(f'{key}: array<variant>' for key in FEED_KEYS.values())}>")
    of_feed = lambda value: F.coalesce(*(F.when(feed == name, value(key)) for name, key in FEED_KEYS.items()))
    is_array = J.root_char(trimmed) == "["
    return F.struct((F.size(F.from_json(enclosed, "map<string,string>", _STRICT)) == 2).alias("valid"),
                    F.when(~is_array, of_feed(lambda key: F.map_contains_key(parse("map<string,string>"), key))).alias("has_key"),
                    F.when(is_array, parse("array<variant>")).otherwise(of_feed(lambda key: wrapped[key])).alias("records"))


def classify_polls(polls: DataFrame, keep_body: bool = False) -> DataFrame:
    """Add ``shape``, ``outcome``, ``records`` and the record array ``items_v`` to each poll row.

    shape (applied to the body whatever the status): no_body, invalid, bare_array, wrapped,
    key_bad, key_missing or scalar.
    outcome (first rule wins): transport_error (no reply), unauthorized (401), http_error (other
    400-599), malformed (no usable JSON, scalar root, or the feed key holding a non-array), ok.
    records: elements yielded by an ok poll, else 0. ``items_v`` holds them as VARIANTs only when
    the poll yields records (status below 400).
    """
    J.accept_repeated_keys(polls.sparkSession)
    body = F.col("body")
    feed = F.col("feed")
    status = F.col("status")
    # This step alone is outside generated code, so it comes first, where rows are small.
    staged = polls.withColumn("_large", F.when(F.octet_length(body) > LARGE_REPLY, _large_reply(J.trim_ws(body), feed)))
    staged = staged.withColumn("_t", J.trim_ws(body))
    staged = staged.withColumn("_p", J.parse_enclosed(F.when(F.col("_large").isNull(), F.col("_t"))))
    staged = staged.withColumn("_v", J.parse_json_strict(F.col("_t"), F.col("_p"))).withColumn(
        "_root", J.root_char(F.col("_t"))).drop("_p")
    staged = staged.withColumn("_kv", F.when(F.col("_root") == "{", _feed_key_value(F.col("_v"), feed)))
    is_large, records = F.col("_large").isNotNull(), F.col("_large.records")
    key_arr = F.when(is_large, records).otherwise(F.try_variant_get(F.col("_kv"), "$", "array<variant>"))
    root_arr = F.when(is_large, records).when(F.col("_root") == "[", F.try_variant_get(F.col("_v"), "$", "array<variant>"))
    no_key = F.when(is_large, ~F.coalesce("_large.has_key", F.lit(False))).otherwise(F.col("_kv").isNull())
    shape = (
        F.when(body.isNull(), "no_body")
        .when(F.when(is_large, ~F.coalesce("_large.valid", F.lit(False))).otherwise(F.col("_v").isNull()), "invalid")
        .when(F.col("_root") == "[", "bare_array")
        .when(F.col("_root") == "{",
              F.when(no_key, "key_missing").when(key_arr.isNotNull(), "wrapped").otherwise("key_bad"))
        .otherwise("scalar")
    )
    staged = staged.withColumn("shape", shape).withColumn(
        "_arr", F.when(F.col("shape") == "bare_array", root_arr).when(F.col("shape") == "wrapped", key_arr))
    outcome = (
        F.when(status.isNull(), "transport_error")
        .when(status == 401, "unauthorized")
        .when(status.between(400, 599), "http_error")
        .when(F.col("shape").isin("bare_array", "wrapped", "key_missing"), "ok")
        .otherwise("malformed")
    )
    staged = staged.withColumn("outcome", outcome)
    yields = (F.col("outcome") == "ok") & (status < 400)
    staged = staged.withColumn("items_v", F.when(yields, F.col("_arr")))
    staged = staged.withColumn(
        "records",
        F.when(F.col("outcome") == "ok", F.coalesce(F.size("_arr"), F.lit(0))).otherwise(0).cast("int"))
    drop = ["_t", "_v", "_large", "_root", "_kv", "_arr"] + ([] if keep_body else ["body"])
    return staged.drop(*drop)


def distinct_polls(classified: DataFrame, columns: list[str]) -> DataFrame:
    """One row per poll_id. Repeated landings of a poll are exact copies, so the body is parsed
    on the map side and only the narrow ``columns`` are shuffled to drop the copies."""
    cols = list(dict.fromkeys(["poll_id"] + columns))
    return classified.select(*cols).dropDuplicates(["poll_id"])


def unwrap_items(polls: DataFrame, feed: str | None = None, keep: tuple[str, ...] = (),
                 dedup: bool = True, with_variant: bool = False,
                 derive: dict[str, Callable[[Column, Column], Column]] | None = None) -> DataFrame:
    """One row per record element: feed, poll_id, pos, item_key, item (+ ``keep`` poll columns).

    item_key is the element's Id as decimal text when Id is a JSON integer, else null. item is the
    element as compact JSON text. ``derive`` maps new column names to functions of (parsed
    element, feed) evaluated before any shuffle, so record fields are read once from the VARIANT.
    With ``dedup`` repeated landings of a poll give one set of rows (a shuffle on (poll_id, pos));
    aggregations that are insensitive to exact copies skip it. ``with_variant`` keeps the parsed
    element as ``item_v`` and is only allowed without ``dedup``.
    """
    if with_variant and dedup:
        raise ValueError("with_variant needs dedup=False; use derive for deduplicated records")
    src = polls if feed is None else polls.where(F.col("feed") == feed)
    classified = classify_polls(src.select("poll_id", "feed", "status", "body", *keep))
    # The outer form keeps the optimizer from inferring a "non-empty array" filter, which it would
    # push below the parse and evaluate with the whole parse copied in; empty rows are dropped
    # after the generator instead.
    exploded = classified.select(
        "feed", "poll_id", *keep, F.posexplode_outer("items_v").alias("pos", "item_v")
    ).where(F.col("pos").isNotNull())
    item_v = F.col("item_v")
    items = exploded.select(
        "feed", "poll_id", F.col("pos").cast("int").alias("pos"), *keep,
        F.when(J.is_integer(J.field(item_v, "Id")),
               F.try_variant_get(item_v, "$.Id", "string")).alias("item_key"),
        F.to_json(item_v).alias("item"),
        *[fn(item_v, F.col("feed")).alias(name) for name, fn in (derive or {}).items()],
        "item_v",
    )
    if not with_variant:
        items = items.drop("item_v")
    if dedup:
        items = items.dropDuplicates(["poll_id", "pos"])
    return items


def feed_union(polls: DataFrame, keep: tuple[str, ...] = (), dedup: bool = True,
               with_variant: bool = False,
               derive: dict[str, Callable[[Column, Column], Column]] | None = None) -> DataFrame:
    """Records of both feeds with their relay rank (publications 0, distributions 1)."""
    polls = polls.where(F.col("feed").isin(*FEED_KEYS))
    items = unwrap_items(polls, None, keep=keep, dedup=dedup, with_variant=with_variant, derive=derive)
    return items.withColumn("feed_rank", feed_rank(F.col("feed")))
