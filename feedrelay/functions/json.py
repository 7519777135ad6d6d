"""JSON helpers over Spark's VARIANT type.

Replies and records arrive as JSON text. They are parsed once into VARIANT, which keeps the
original value types (integers, decimals, strings, booleans, nulls) so that checks such as
"Id is an integer" are exact, and which is read by path without re-parsing.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


_WS = " \t\n\r\f\u000b"


def trim_ws(text: Column) -> Column:
    """Strip white space (blank, tab, line breaks, form feed) around text; only the ends are read."""
    return F.btrim(text, F.lit(_WS))


def root_char(trimmed: Column) -> Column:
    """First character of trimmed JSON text: '[' array, '{' object, anything else a scalar."""
    return F.substring(trimmed, 1, 1)


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let an object that repeats a key keep the last value, as JSON decoders usually do; without
    this one such record would make a whole reply unreadable."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_enclosed(trimmed: Column) -> Column:
    """The text parsed as a value inside an object of two keys, so that text after the value shows.

    Every strict parse comes through here, so repeated keys count alike in all jobs of a session."""
    accept_repeated_keys(SparkSession.active())
    return F.try_parse_json(F.concat(F.lit('{"~v":'), trimmed, F.lit(',"~end":1}')))


def parse_json_strict(trimmed: Column, enclosed: Column | None = None) -> Column:
    """Parse trimmed JSON text into VARIANT; null unless the whole text is one valid JSON value.

    ``enclosed`` may name a column already holding ``parse_enclosed(trimmed)`` so the text is
    parsed once."""
    enclosed = parse_enclosed(trimmed) if enclosed is None else enclosed
    keys = F.size(F.map_keys(F.try_variant_get(enclosed, "$", "map<string,variant>")))
    return F.when(keys == 2, field(enclosed, "~v"))


def field(v: Column, key: str) -> Column:
    """The VARIANT value under a top-level key (exact case); SQL null when absent."""
    escaped = key.replace("'", "\\'")
    return F.try_variant_get(v, f"$['{escaped}']", "variant")


def variant_type(v: Column) -> Column:
    """Spark's name for the type of a VARIANT value (VOID for JSON null), null when absent."""
    return F.schema_of_variant(v)


def json_type(v: Column) -> Column:
    """JSON type name of a VARIANT value: null, string, number, boolean, array or object."""
    t = variant_type(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(t == "VOID", "null")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t.startswith("ARRAY"), "array")
        .when(t.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def is_integer(v: Column) -> Column:
    """True when a VARIANT value is a JSON integer (no fraction or exponent written)."""
    kind = variant_type(v)  # integers beyond 64 bits are decimals without a fraction
    return F.coalesce(kind.isin(*_INTEGER_TYPES) | kind.rlike(r"^DECIMAL\([0-9]+,0\)"), F.lit(False))


def as_integer(v: Column) -> Column:
    """The value as bigint when it is a JSON integer, else null."""
    return F.when(is_integer(v), F.try_variant_get(v, "$", "bigint"))


def as_string(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(variant_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def is_falsy(v: Column) -> Column:
    """Python truthiness of a decoded JSON value: null, false, 0, "", [] and {} are falsy."""
    text = F.to_json(v)
    t = variant_type(v)
    return (
        v.isNull()
        | (t == "VOID")
        | ((t == "BOOLEAN") & (text == "false"))
        | ((t == "STRING") & (F.try_variant_get(v, "$", "string") == ""))
        | (t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
           & (F.try_variant_get(v, "$", "double") == 0))
        | (t.startswith("DECIMAL") & (F.try_variant_get(v, "$", "double") == 0))
        | (text == "[]")
        | (text == "{}")
    )


def message_of(body: Column) -> Column:
    """String under the top-level key Message when the body is a JSON object holding one."""
    trimmed = trim_ws(body)
    v = parse_json_strict(trimmed)
    return F.when(root_char(trimmed) == "{", as_string(field(v, "Message")))
