"""Spark session helpers and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: UTC session time so timestamp_ntz arithmetic is exact, AQE for
# runtime coalescing and skew splitting, and no speculation so side-effecting tasks
# (delivery, acknowledgement) are not duplicated by a speculative copy.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "feedrelay",
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect. In local mode all tasks
    run in the driver JVM, so ``driver_memory`` (default 8g there) sizes the whole engine."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if driver_memory or (master or "").startswith("local"):
        conf["spark.driver.memory"] = driver_memory or "8g"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and stream checkpoints below it. When the session names
    none (a local session in tests), a private folder is made and registered once.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="feedrelay-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path below the shared folder for one run's outputs."""
    base = shared_dir(spark)
    return os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")


_WHILE_KEEPING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
                  "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def keep(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once, as a Parquet table in the shared folder.

    Later steps read the files instead of repeating the work, a lost executor costs nothing that
    was finished, and Spark knows the table's size when it chooses how to join it. What was shuffled for
    the table is removed as soon as it is written, and Python workers get long texts a few at a time."""
    return _stored(df, new_work_path(df.sparkSession, label))


@contextmanager
def kept_for_now(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``keep`` for tables that are needed only inside the block: its end removes them."""
    made = []

    def keep_now(df: DataFrame, label: str) -> DataFrame:
        made.append(new_work_path(spark, label))
        return _stored(df, made[-1])

    try:
        yield keep_now
    finally:
        for path in made:
            place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def _stored(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = {name: spark.conf.get(name) for name in _WHILE_KEEPING}
    for name, value in _WHILE_KEEPING.items():
        spark.conf.set(name, value)
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)
