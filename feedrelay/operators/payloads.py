"""Shape records into the five-field document the document service accepts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrelay.functions import records as R

# tipoDocumento per feed, as the document service names them.
DOCUMENT_TYPES = {"publication": "Publicacao", "distribution": "Distribuicao"}

_JSON_OPTS = {"ignoreNullFields": "false"}


def document_type(feed: Column) -> Column:
    expr = None
    for name, kind in DOCUMENT_TYPES.items():
        expr = F.when(feed == name, kind) if expr is None else expr.when(feed == name, kind)
    return expr


Mapping = dict[str, Callable[[Column, Column], Column]]


def _document_date(item_v: Column, feed: Column) -> Column:
    _, ts = R.document_date(R.string_field(item_v, "Data"))
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")


# How each document field is taken from a record (parsed element, feed), in document order.
DEFAULT_MAPPING: Mapping = {
    "descricao": lambda v, f: R.string_field(v, "Descricao"),
    "ativo": lambda v, f: F.lit(True),
    "handlePasta": lambda v, f: R.integer_field(v, "Pasta"),
    "tipoDocumento": lambda v, f: document_type(f),
    "dataDocumento": _document_date,
}


def payload_struct(item_v: Column, feed: Column, mapping: Mapping | None = None) -> Column:
    """The document as a struct, fields in mapping order (descricao, ativo, handlePasta,
    tipoDocumento, dataDocumento by default). A caller's mapping may replace any field, for
    example with literals for a fixed test document."""
    fields = {**DEFAULT_MAPPING, **(mapping or {})}
    return F.struct(*[fn(item_v, feed).alias(name) for name, fn in fields.items()])


def payload_json(item_v: Column, feed: Column, mapping: Mapping | None = None) -> Column:
    """Compact JSON text of the document; nulls are written, never dropped."""
    return F.to_json(payload_struct(item_v, feed, mapping), _JSON_OPTS)


def with_payload(items: DataFrame) -> DataFrame:
    """Add ``payload`` to records that carry their parsed element as ``item_v``."""
    return items.withColumn("payload", payload_json(F.col("item_v"), F.col("feed")))
