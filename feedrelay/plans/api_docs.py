"""Jobs over stored API descriptions (JSON documents)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrelay.functions import json as J

# The key of the document-insert operation the relay posts to.
INSERT_OPERATION_KEY = "Folder_AddDocument"


def _first_match(entries: Column, needle: str) -> Column:
    """First (key, raw value) entry whose key contains ``needle``; null when none."""
    return F.get(F.filter(entries, lambda e: e["key"].contains(needle)), 0)


def with_key_search(docs: DataFrame, json_col: str, needle: str) -> DataFrame:
    """``docs`` with found, matched_key and value_json of the two-level key search over one JSON document.

    Keys are scanned in document order (``from_json`` to a map keeps it). A matching top-level key
    wins at once; otherwise the first match inside the last object section that has one. A falsy
    winner means not found. Everything runs inside the row: no explode, no shuffle. Each parse is a
    column of its own, so that later steps refer to it instead of holding copies of it.
    """
    steps = docs.withColumn("_text", J.trim_ws(F.col(json_col))).withColumn("_parsed", J.parse_enclosed(F.col("_text")))
    valid = J.parse_json_strict(F.col("_text"), F.col("_parsed")).isNotNull() & (J.root_char(F.col("_text")) == "{")
    steps = steps.withColumn("_valid", valid)
    steps = steps.withColumn("_raw", F.map_entries(F.when(F.col("_valid"), F.from_json("_text", "map<string,string>"))))
    steps = steps.withColumn("_typed", F.when(F.col("_valid"), F.from_json("_text", "map<string,variant>")))

    def section_hit(entry: Column) -> Column:
        is_object = J.variant_type(F.element_at("_typed", entry["key"])).startswith("OBJECT")
        inner = F.map_entries(F.from_json(entry["value"], "map<string,string>"))
        return F.struct(F.when(is_object, _first_match(inner, needle))["key"].alias("key"), entry["value"].alias("section"))

    steps = steps.withColumn("_top", _first_match(F.col("_raw"), needle)["key"]).withColumn(
        "_sections", F.when(F.col("_top").isNull(), F.transform("_raw", section_hit)))
    steps = steps.withColumn("_nested", F.get(F.reverse(F.filter("_sections", lambda s: s["key"].isNotNull())), 0))
    nested_value = F.element_at(F.from_json(F.col("_nested.section"), "map<string,variant>"), F.col("_nested.key"))
    steps = steps.withColumn("_value", F.when(F.col("_top").isNotNull(), F.element_at("_typed", F.col("_top"))).otherwise(nested_value))
    steps = steps.withColumn("_key", F.coalesce("_top", "_nested.key"))
    steps = steps.withColumn("found", F.coalesce(F.col("_key").isNotNull() & ~J.is_falsy(F.col("_value")), F.lit(False)))
    return steps.select(*docs.columns, "found", F.when(F.col("found"), F.col("_key")).alias("matched_key"),
                        F.when(F.col("found"), F.to_json("_value")).alias("value_json"))


def json_key_search(docs: DataFrame, needle: str = INSERT_OPERATION_KEY, json_col: str = "doc") -> DataFrame:
    """For each document, the value under the first key containing ``needle`` (two levels)."""
    return with_key_search(docs.select("doc_id", json_col), json_col, needle).drop(json_col)


def api_description_search(docs: DataFrame, needle: str = INSERT_OPERATION_KEY) -> DataFrame:
    """The key search over each source's latest document (greatest fetched_at, then doc_id)."""
    latest = docs.groupBy("source_url").agg(F.max(F.struct("fetched_at", "doc_id", "doc")).alias("l"))
    latest = latest.select("source_url", F.col("l.doc_id").alias("doc_id"), F.col("l.doc").alias("doc"))
    return with_key_search(latest, "doc", needle).select("source_url", "doc_id", "found", "value_json", "matched_key")


def api_operation_index(docs: DataFrame) -> DataFrame:
    """Every (path, method) operation declared under ``paths``, with its operationId."""
    trimmed = J.trim_ws(F.col("doc"))
    v = F.when(J.root_char(trimmed) == "{", J.parse_json_strict(trimmed))
    paths = F.try_variant_get(J.field(v, "paths"), "$", "map<string,variant>")
    per_path = docs.select("doc_id", F.explode(paths).alias("path", "pv"))
    methods = per_path.select("doc_id", "path", F.explode(F.try_variant_get("pv", "$", "map<string,variant>")).alias("method", "mv"))
    ops = methods.where(J.variant_type(F.col("mv")).startswith("OBJECT"))
    return ops.select("doc_id", "path", "method", J.as_string(J.field(F.col("mv"), "operationId")).alias("operation_id"))


def json_docs_invalid(docs: DataFrame) -> DataFrame:
    """Documents that cannot be used, with the reason: invalid_json, not_object or no_paths."""
    trimmed = J.trim_ws(F.col("doc"))
    v = J.parse_json_strict(trimmed)
    paths_type = J.variant_type(J.field(v, "paths"))
    reason = (F.when(v.isNull(), "invalid_json")
              .when(J.root_char(trimmed) != "{", "not_object")
              .when(~F.coalesce(paths_type.startswith("OBJECT"), F.lit(False)), "no_paths"))
    out = docs.select("doc_id", "source_url", reason.alias("reason"), F.length("doc").cast("int").alias("chars"))
    return out.where(F.col("reason").isNotNull())


def api_operation_changes(docs: DataFrame) -> DataFrame:
    """Operations that a source's description adds, removes or renames against the usable one before it.

    Only ids and times are ordered by source. Each description's operations then go to its own comparison
    and to that of the next one, and are compared by path and method."""
    unusable = json_docs_invalid(docs).select("doc_id")
    usable = docs.select("doc_id", "source_url", "fetched_at").join(unusable, "doc_id", "left_anti")
    in_order = Window.partitionBy("source_url").orderBy("fetched_at", "doc_id")
    pairs = usable.withColumn("previous_doc_id", F.lag("doc_id").over(in_order)).where("previous_doc_id IS NOT NULL")
    pairs = pairs.select("source_url", F.col("doc_id").alias("later"), F.col("previous_doc_id").alias("earlier"))
    sides = pairs.select("*", F.explode(F.array(F.struct(F.col("later").alias("doc_id"), F.lit(True).alias("new")),
                                                F.struct(F.col("earlier").alias("doc_id"), F.lit(False).alias("new")))).alias("side"))
    operations = api_operation_index(docs).join(sides.select("source_url", "later", "earlier", "side.*"), "doc_id")
    compared = operations.groupBy("source_url", "later", "earlier", "path", "method").agg(
        F.bool_or("new").alias("in_later"), F.bool_or(~F.col("new")).alias("in_earlier"),
        F.max(F.when(F.col("new"), F.col("operation_id"))).alias("id"), F.max(F.when(~F.col("new"), F.col("operation_id"))).alias("old_id"))
    change = (F.when(~F.col("in_earlier"), "added").when(~F.col("in_later"), "removed").when(~F.col("id").eqNullSafe(F.col("old_id")), "renamed"))
    return compared.withColumn("change", change).where("change IS NOT NULL").select(
        "source_url", F.col("later").alias("doc_id"), F.col("earlier").alias("previous_doc_id"), "path", "method", "change",
        F.when(F.col("in_later"), F.col("id")).otherwise(F.col("old_id")).alias("operation_id"))
