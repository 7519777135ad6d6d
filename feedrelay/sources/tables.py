"""Declared schemas of the relay's tables and a reader that never infers them.

Every table is stored as Parquet under one folder, ``<tables_dir>/<name>.parquet``. Reading with
the declared schema keeps column types stable when a file is missing a column or a writer
changes a width, and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampNTZType()

FEED_ACCOUNTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("login", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("created_at", _TS),
    T.StructField("base_url", T.StringType()),
])

FEED_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("polled_at", _TS),
    T.StructField("landed_at", _TS),
    T.StructField("status", T.IntegerType()),
    T.StructField("elapsed_ms", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

DELIVERIES = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("item_key", T.StringType()),
    T.StructField("case_no", T.StringType()),
    T.StructField("folder_id", T.LongType()),
    T.StructField("sent_at", _TS),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("elapsed_ms", T.IntegerType()),
])

REPLY_ARCHIVE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("saved_at", _TS),
    T.StructField("status", T.IntegerType()),
    T.StructField("content", T.BinaryType()),
])

LOGIN_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("fetched_at", _TS),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

API_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("source_url", T.StringType()),
    T.StructField("fetched_at", _TS),
    T.StructField("doc", T.StringType()),
])

RELAY_SETTINGS = T.StructType([
    T.StructField("deploy_id", T.LongType()),
    T.StructField("environment", T.StringType()),
    T.StructField("updated_at", _TS),
    T.StructField("pub_user", T.StringType()),
    T.StructField("pub_secret", T.StringType()),
    T.StructField("dist_user", T.StringType()),
    T.StructField("dist_secret", T.StringType()),
    T.StructField("target_url", T.StringType()),
    T.StructField("target_token", T.StringType()),
])

ACK_LOG = T.StructType([
    T.StructField("ack_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("ack_key", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("sent_at", _TS),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
])

LANDING_LOG = T.StructType([
    T.StructField("landing_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("polled_at", _TS),
    T.StructField("landed_at", _TS),
])

SCHEMAS: dict[str, T.StructType] = {
    "ack_log": ACK_LOG,
    "landing_log": LANDING_LOG,
    "feed_accounts": FEED_ACCOUNTS,
    "feed_polls": FEED_POLLS,
    "deliveries": DELIVERIES,
    "reply_archive": REPLY_ARCHIVE,
    "login_pages": LOGIN_PAGES,
    "api_docs": API_DOCS,
    "relay_settings": RELAY_SETTINGS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the tables below one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
