"""A hash-bucketed table of delivered record keys, so a relay micro-batch reads only the buckets
its own records fall in instead of the whole ledger.

The index is derived from the ledger, never written ahead of it: ``catch_up`` appends the
delivered keys of the ledger's files that it has not read before, whichever run wrote them. Running it before planning heals a stop between a ledger write and
the index append; running it again after the ledger write indexes the new run. Repeated keys in
the index are harmless, since it is only used for semi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrelay.operators import ledger as L
from feedrelay.sources.files import path_exists, read_or_empty
from feedrelay.sources.tables import DELIVERIES

INDEX_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("item_key", T.StringType()),
    T.StructField("run_id", T.LongType()), T.StructField("key_bucket", T.IntegerType()),
])
FILES_SCHEMA = T.StructType([T.StructField("file", T.StringType())])


def key_bucket(feed: Column, item_key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(feed, item_key), F.lit(buckets)).cast("int")


class DeliveredIndex:
    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.path = path
        self.buckets = buckets

    def catch_up(self, ledger_path: str) -> None:
        """Index the delivered keys of every ledger file that has not been indexed yet."""
        if not path_exists(self.spark, ledger_path):
            return
        seen = {r.file for r in read_or_empty(self.spark, f"{self.path}/files", FILES_SCHEMA).collect()}
        files = [f for f in self.spark.read.schema(DELIVERIES).parquet(ledger_path).inputFiles() if f not in seen]
        if not files:
            return
        rows = self.spark.read.schema(DELIVERIES).parquet(*files).where(L.delivered(F.col("status")))
        new = rows.select("feed", "item_key", "run_id").distinct().withColumn(
            "key_bucket", key_bucket(F.col("feed"), F.col("item_key"), self.buckets))
        new.write.mode("append").partitionBy("key_bucket").parquet(f"{self.path}/keys")
        self.spark.createDataFrame([(f,) for f in files], FILES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/files")

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Delivered (feed, item_key) among ``keys``, reading only the buckets they fall in. The
        bucket numbers (at most ``buckets`` of them) are the only values brought to the driver."""
        if not path_exists(self.spark, f"{self.path}/keys"):
            return self.spark.createDataFrame([], "feed string, item_key string")
        wanted = [r[0] for r in keys.select(key_bucket(F.col("feed"), F.col("item_key"), self.buckets)).distinct().collect()]
        idx = self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.path}/keys").where(F.col("key_bucket").isin(wanted))
        return idx.select(*L.RECORD).join(keys.select(*L.RECORD), L.RECORD, "left_semi").distinct()
