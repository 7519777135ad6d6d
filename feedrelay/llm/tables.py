"""Reading corpus tables, and columns that several operators take from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrelay.session import keep as keep
from feedrelay.session import kept_for_now as kept_for_now


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored below ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def utf8(text: Column) -> Column:
    """The text's UTF-8 bytes; null counts as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` documents of each class as (text, label), none of them held out.

    The choice is by a hash of the document id, so that it is the same on every run."""
    marked = labels.where(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", F.col(label).alias("label"))
    marked = marked.groupBy("doc_id").agg(F.max("label").alias("label"))
    order = F.xxhash64("doc_id")
    chosen = [marked.where(F.col("label") == c).orderBy(order, "doc_id").limit(per_class) for c in (0, 1)]
    return docs.select("doc_id", utf8(F.col("text")).alias("text")).join(chosen[0].union(chosen[1]), "doc_id")


def struct_of(**fields: T.DataType) -> T.StructType:
    """A struct type that can be made before there is a session."""
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])
