"""Jobs compared with their reference SQL, run by DuckDB over the same Parquet tables."""

import datetime as dt
import json

import duckdb
import pytest

from feedrelay import jobs
from feedrelay.plans import acks as AK
from feedrelay.plans import ledger as LG
from feedrelay.plans import settings as ST

TABLES = ["deliveries", "relay_settings", "ack_log", "landing_log"]

CASES = {
    "delivery_status_current": (jobs.delivery_status_current, LG.DELIVERY_STATUS_CURRENT_SQL),
    "retry_attempt_counts": (jobs.retry_attempt_counts, LG.RETRY_ATTEMPT_COUNTS_SQL),
    "duplicate_deliveries": (jobs.duplicate_deliveries, LG.DUPLICATE_DELIVERIES_SQL),
    "delivery_success_rate_daily": (jobs.delivery_success_rate_daily, LG.DELIVERY_SUCCESS_RATE_DAILY_SQL),
    "ack_cases": (jobs.ack_cases, LG.ACK_CASES_SQL),
    "relay_run_summary": (jobs.relay_run_summary, LG.RELAY_RUN_SUMMARY_SQL),
    "failure_rate_by_folder": (jobs.failure_rate_by_folder, LG.FAILURE_RATE_BY_FOLDER_SQL),
    "latest_failure": (jobs.latest_failure, LG.LATEST_FAILURE_SQL),
    "ack_batches": (jobs.ack_batches, LG.ACK_BATCHES_SQL),
    "delivery_failures": (jobs.delivery_failures, LG.DELIVERY_FAILURES_SQL),
    "ack_results": (jobs.ack_results, AK.ACK_RESULTS_SQL),
    "relay_run_ack_summary": (jobs.relay_run_ack_summary, AK.RELAY_RUN_ACK_SUMMARY_SQL),
    "landed_poll_partitions": (jobs.landed_poll_partitions, AK.LANDED_POLL_PARTITIONS_SQL),
    "required_fields": (jobs.required_fields, ST.REQUIRED_FIELDS_SQL),
    "relay_settings_check": (jobs.relay_settings_check, ST.RELAY_SETTINGS_CHECK_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, str) and v.startswith("{"):
        return json.dumps(json.loads(v), sort_keys=True)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, tables_dir, name):
    job, sql = CASES[name]
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    df = job(spark, tables_dir)
    want = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert cols == df.columns
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    assert got == sorted((tuple(_norm(x) for x in r) for r in want), key=repr)
