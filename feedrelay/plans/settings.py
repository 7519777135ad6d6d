"""Startup validation of relay settings. Secret values never leave these jobs: only the names of
missing settings are returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Settings the relay needs, in the order they are reported.
REQUIRED_SETTINGS = ("pub_user", "pub_secret", "dist_user", "dist_secret", "target_url", "target_token")


def _missing_flags(columns=REQUIRED_SETTINGS):
    """A setting is missing when null or the empty string; a lone blank counts as present."""
    return [F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(c)) for c in columns]


def missing_list(columns=REQUIRED_SETTINGS):
    return F.concat_ws(", ", *_missing_flags(columns))


def required_fields(settings: DataFrame, columns=REQUIRED_SETTINGS) -> DataFrame:
    """Per deploy: names of missing settings in declared order and how many."""
    flags = F.array(*_missing_flags(columns))
    return settings.select("deploy_id", missing_list(columns).alias("missing"),
                           F.size(F.filter(flags, lambda x: x.isNotNull())).cast("int").alias("missing_count"))


def relay_settings_check(settings: DataFrame, columns=REQUIRED_SETTINGS) -> DataFrame:
    """Per environment (exact name), its current settings and whether the relay may run."""
    current = settings.groupBy("environment").agg(
        F.max(F.struct("updated_at", "deploy_id", *columns)).alias("c"))
    rows = current.select("environment", "c.*")
    return rows.select("environment", "deploy_id", missing_list(columns).alias("missing"),
                       (missing_list(columns) == "").alias("can_run"))


def settings_history(settings: DataFrame, columns=REQUIRED_SETTINGS) -> DataFrame:
    """Each change of an environment's missing settings: newly missing and restored names."""
    flags = F.array(*_missing_flags(columns))
    rows = settings.select("environment", "deploy_id", "updated_at", F.filter(flags, lambda x: x.isNotNull()).alias("m"))
    # Settings history is small: one row per deploy.
    w = Window.partitionBy("environment").orderBy("updated_at", "deploy_id")
    rows = rows.withColumn("prev", F.lag("m").over(w)).where(F.col("prev").isNotNull())
    order = F.array(*[F.lit(c) for c in columns])

    def ordered(names):
        return F.array_join(F.filter(order, lambda c: F.array_contains(names, c)), ", ")

    newly = ordered(F.array_except("m", "prev"))
    restored = ordered(F.array_except("prev", "m"))
    changed = F.size(F.array_except("m", "prev")) + F.size(F.array_except("prev", "m")) > 0
    return rows.where(changed).select("environment", "deploy_id", "updated_at", newly.alias("newly_missing"),
                                      restored.alias("restored"))


def _missing_sql(columns=REQUIRED_SETTINGS) -> str:
    parts = ", ".join(f"CASE WHEN {c} IS NULL OR {c} = '' THEN '{c}' END" for c in columns)
    return f"concat_ws(', ', {parts})"


# Reference SQL (DuckDB, tables registered as views under their names) for the settings checks.
REQUIRED_FIELDS_SQL = f"""
SELECT deploy_id, {_missing_sql()} AS missing,
       CAST({' + '.join(f"CASE WHEN {c} IS NULL OR {c} = '' THEN 1 ELSE 0 END" for c in REQUIRED_SETTINGS)} AS INTEGER)
         AS missing_count
FROM relay_settings
"""

RELAY_SETTINGS_CHECK_SQL = f"""
WITH c AS (SELECT * FROM relay_settings
           QUALIFY row_number() OVER (PARTITION BY environment ORDER BY updated_at DESC, deploy_id DESC) = 1)
SELECT environment, deploy_id, {_missing_sql()} AS missing, {_missing_sql()} = '' AS can_run FROM c
"""
