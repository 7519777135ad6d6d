"""Landing writers, keyed merges and whole relay runs against in-process stub services."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from feedrelay import jobs
from feedrelay.operators import acks as A
from feedrelay.operators import delivery as D
from feedrelay.plans import polls as PL
from feedrelay.plans import relay_run as RR
from feedrelay.sources import landing
from feedrelay.sources.tables import DELIVERIES, FEED_POLLS, read_table


def _tmp():
    return tempfile.mkdtemp(prefix="feedrelay-test-")


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_land_polls_is_repeatable_and_quarantines(spark, tables_dir):
    polls = read_table(spark, tables_dir, "feed_polls")
    # A made-up poll row with no poll_id, to be quarantined.
    bad = spark.createDataFrame([(None, 1, "publication", None, None, 200, 1, "[]")], polls.schema)
    out, quarantine = _tmp(), _tmp()
    landing.land_polls(polls.unionByName(bad), f"{out}/landed", f"{quarantine}/q")
    first = _rows(spark.read.parquet(f"{out}/landed").drop("poll_date"))
    landing.land_polls(polls.unionByName(bad), f"{out}/landed", f"{quarantine}/q")
    assert _rows(spark.read.parquet(f"{out}/landed").drop("poll_date")) == first
    landed = spark.read.parquet(f"{out}/landed")
    assert landed.count() == polls.select("poll_id").distinct().count()
    assert spark.read.parquet(f"{quarantine}/q").where(F.col("reason").contains("poll_id is null")).count() >= 1


def test_archive_round_trip_keeps_bytes(spark, tables_dir):
    arch = read_table(spark, tables_dir, "reply_archive")
    path = f"{_tmp()}/archive"
    landing.append_replies(arch, path)
    back = spark.read.parquet(path).drop("saved_date")
    from feedrelay.plans.portal import response_archive
    assert _rows(response_archive(back)) == _rows(response_archive(arch))


def _stub():
    # Made-up document service: rejects records whose key ends in 7, times out on 3, else accepts.
    def send(method, url, headers, body, timeout):
        key = headers.get("Idempotency-Key", "")
        if key.endswith("7"):
            return 400, '{"Message":"rejeitado"}'
        if key.endswith("3"):
            raise TimeoutError("timed out")
        return 201, '{"Handle":1}'
    return send


TARGETS = RR.RelayTargets("https://documents.example.com/doc", {"publication": "https://feeds.example.com/p",
                                                               "distribution": "https://feeds.example.com/d"})


def test_relay_runs_send_once_then_retry_failures(spark, tables_dir):
    polls = read_table(spark, tables_dir, "feed_polls")
    base = _tmp()
    args = (TARGETS, _stub, lambda: "Bearer t", lambda feed: "Basic t")
    records = jobs.record_dedup(spark, tables_dir).count()
    out = RR.run_relay(spark, polls, f"{base}/ledger", f"{base}/acks", 1, *args)
    led = spark.read.parquet(f"{base}/ledger")
    # Starting from an empty ledger, every planned record is attempted exactly once.
    assert led.count() == records == led.select("feed", "item_key").distinct().count()
    assert out["last_failure_body"] == '{"Message":"rejeitado"}' or led.where("status >= 400").count() == 0
    # A second full run sends only what failed; a retry-only run resends exactly those.
    failed = led.where(F.col("status").isNull() | (F.col("status") >= 400)).count()
    RR.run_relay(spark, polls, f"{base}/ledger", f"{base}/acks", 2, *args, retry_only=True)
    assert spark.read.parquet(f"{base}/ledger").where("run_id = 2").count() == failed
    acks = spark.read.parquet(f"{base}/acks")
    assert acks.where(F.col("error").isNotNull()).count() == 0


def test_relay_refuses_missing_settings(spark, tables_dir):
    # Made-up settings rows: one environment missing its target token.
    settings = spark.createDataFrame(
        [(1, "test", None, "u", "p", "u", "p", "https://documents.example.com", "")],
        "deploy_id long, environment string, updated_at timestamp_ntz, pub_user string, pub_secret string, "
        "dist_user string, dist_secret string, target_url string, target_token string")
    with pytest.raises(RR.MissingSettings):
        RR.run_relay(spark, read_table(spark, tables_dir, "feed_polls"), f"{_tmp()}/l", f"{_tmp()}/a", 1, TARGETS,
                     _stub, lambda: "Bearer t", lambda feed: "Basic t", settings=settings, environment="test")


def test_a_late_poll_joins_its_day(spark):
    polls = lambda *ids: spark.createDataFrame(  # made-up polls of one day
        [(i, 1, "publication", dt.datetime(2026, 3, 1, i), dt.datetime(2026, 3, i, 1), 200, 5, "[]") for i in ids], FEED_POLLS)
    out = _tmp()
    for ids in ((1, 2), (3,), (2, 3)):
        landing.land_polls(polls(*ids), f"{out}/landed", f"{out}/q")
    assert sorted(r.poll_id for r in spark.read.parquet(f"{out}/landed").collect()) == [1, 2, 3]


def test_unreadable_ledger_is_no_empty_ledger(spark):
    path = f"{_tmp()}/ledger"
    assert RR.read_ledger(spark, path).count() == 0
    os.makedirs(path)
    with open(f"{path}/part-0.parquet", "w") as f:
        f.write("not a table")  # made-up damage
    with pytest.raises(Exception):
        RR.read_ledger(spark, path).count()


def test_failed_and_interrupted_acknowledgements_are_sent_again(spark):
    # Made-up ledger: a publication poll with two delivered records and a distribution case.
    at = dt.datetime(2026, 3, 1)
    row = lambda n, feed, key, case: (n, 1, feed, 7, n, key, case, None, at, 201, None, None, 5)
    ledger = spark.createDataFrame([row(1, "publication", "11", None), row(2, "publication", "12", None), row(3, "distribution", "13", "c1")], DELIVERIES)
    log = lambda *rows: spark.createDataFrame([(f, "k", m, at, s, None) for f, m, s in rows], D.ACK_SCHEMA)
    owed = lambda *rows: {(r.feed, r.message) for r in A.acks_owed(ledger, log(*rows)).collect()}
    case = ("distribution", '{"NumeroProcesso":"c1"}')
    assert owed() == {("publication", '{"Ids":[11,12]}'), case}
    assert owed(("publication", '{"Ids": [11]}', 200), ("publication", '{"Ids":[12]}', 500), (*case, None)) == {("publication", '{"Ids":[12]}'), case}
    assert owed(("publication", '{"Ids":[12,11]}', 204), (*case, 200)) == set()


def test_json_is_judged_whole(spark):
    # Made-up replies: text after the value, a repeated key, and an id beyond 64 bits.
    at = dt.datetime(2026, 3, 1)
    bodies = ["[1] [2]", '[{"Id":1}] x]', '[{"Id":1,"Id":2}]', '[{"Id":12345678901234567890}]', '"a" "b"']
    polls = spark.createDataFrame([(i, 1, "publication", at, at, 200, 5, b) for i, b in enumerate(bodies)], FEED_POLLS)
    assert [r.outcome for r in PL.poll_outcomes(polls).orderBy("poll_id").collect()] == ["malformed", "malformed", "ok", "ok", "malformed"]
    assert {(r.poll_id, r.item_key) for r in PL.publication_items(polls).collect()} == {(2, "2"), (3, "12345678901234567890")}


def test_long_chain_is_one_component(spark):
    from feedrelay.operators.graph import bipartite_components
    edges = spark.createDataFrame([(n + k, f"case {n}") for n in range(300) for k in (0, 1)], "folder long, case_key string")
    assert {r.component for r in bipartite_components(edges, "folder", "case_key").collect()} == {0}


def test_delivered_index_reads_every_ledger_file_once(spark):
    from feedrelay.streaming.delivered_index import DeliveredIndex
    base = _tmp()

    def write(run_id, *rows):  # made-up ledger rows
        spark.createDataFrame([(feed, key, run_id, status) for feed, key, status in rows], "feed string, item_key string, run_id long, status int") \
            .coalesce(1).write.mode("append").parquet(f"{base}/ledger")

    keys = spark.createDataFrame([("publication", "1"), ("publication", "2"), ("distribution", "4"), ("distribution", "9")], "feed string, item_key string")
    index = DeliveredIndex(spark, f"{base}/delivered", buckets=4)
    known = lambda: {tuple(r) for r in index.lookup(keys).collect()}
    index.catch_up(f"{base}/ledger")
    assert known() == set()
    write(5, ("publication", "1", 201), ("publication", "2", 500), ("distribution", "3", None))
    index.catch_up(f"{base}/ledger")
    assert known() == {("publication", "1")}
    write(2, ("distribution", "4", 200))  # a batch run with a smaller id, written in between
    write(5, ("publication", "2", 200))  # the replayed run delivers what had failed
    index.catch_up(f"{base}/ledger")
    assert known() == {("publication", "1"), ("publication", "2"), ("distribution", "4")}
