"""A whole relay run against made-up services in this process, stopped after each step; connections; landed files."""

import datetime as dt
import http.client
import json
import os

import pytest
from pyspark.sql import functions as F

from feedrelay.operators import delivery as D
from feedrelay.plans import relay_run as RR
from feedrelay.session import new_work_path
from feedrelay.sources import landing
from feedrelay.sources.tables import DELIVERIES, FEED_ACCOUNTS, FEED_POLLS, RELAY_SETTINGS

ACCOUNTS = [(1, "publication"), (2, "publication"), (3, "distribution"), (4, "distribution"), (5, "publication"), (6, "other"),
            ((1 << 20) + 1, "publication")]
# Made-up replies by account.
REPLIES = {
    1: (200, json.dumps([{"Id": 10, "Descricao": "later copy"}, {"Id": None}, {"Id": 11}])),
    2: (200, json.dumps({"Publicacoes": [{"Id": 10}, {"Id": 12}, {"Id": 13}]})),
    3: (200, json.dumps({"Distribuicoes": [{"Id": 10, "NumeroProcesso": "1-2", "Pasta": 5}]})),
    4: (500, json.dumps([{"Id": 99}])),
    6: (200, json.dumps([{"Id": 98}])),
    (1 << 20) + 1: (200, json.dumps([{"Id": 14}])),
}
PLAN = {("publication", "10", 1, 0), ("publication", "11", 1, 2), ("publication", "12", 2, 1), ("distribution", "10", 3, 0), ("publication", "14", (1 << 20) + 1, 0)}


def feeds():
    def send(method, url, headers, body, timeout):
        reply = REPLIES.get(int(headers["Authorization"]))
        if reply is None:
            raise TimeoutError("no reply")
        return reply
    return send


def feeds_that_must_not_be_asked():
    raise AssertionError("the providers were asked again")


def documents(refused=()):
    def factory():
        def send(method, url, headers, body, timeout):
            return (400, "{}") if headers.get("Idempotency-Key") in refused else (201, '{"Handle":1}')
        return send
    return factory


class Relay:
    def __init__(self, spark, token="made up"):
        work = new_work_path(spark, "whole-run")
        self.spark, self.store = spark, RR.RunStore(*(f"{work}/{name}" for name in ("runs", "landed", "quarantine", "ledger", "acks")))
        self.accounts = spark.createDataFrame([(i, feed, "user", None, i != 2, None, "https://feeds.example.com/") for i, feed in ACCOUNTS], FEED_ACCOUNTS)
        self.settings = spark.createDataFrame([(1, "test", None, *["made up"] * 5, token)], RELAY_SETTINGS)
        delivered = (1, 1, "publication", 1, 0, "13", None, None, dt.datetime(2026, 1, 1), 200, None, None, 1)
        spark.createDataFrame([delivered], DELIVERIES).write.parquet(self.store.ledger)

    def run(self, run_id, feed_service=feeds, document_service=documents(), done=lambda step: None):
        targets = RR.RelayTargets("https://documents.example.com/d", {feed: f"https://feeds.example.com/{feed}" for feed in ("publication", "distribution")})
        return RR.fetch_and_relay(self.spark, self.accounts, self.store, run_id, targets, feed_service, document_service, lambda account, login: str(account),
                                  lambda: "Bearer t", lambda feed: "Basic t", self.settings, "test", 2, done)

    def ledger(self, run_id):
        return sorted((r.feed, r.item_key, r.status) for r in self.spark.read.parquet(self.store.ledger).where(F.col("run_id") == run_id).collect())


@pytest.mark.parametrize("last_step", RR.RUN_STEPS)
def test_a_stopped_run_goes_on_where_it_stopped(spark, last_step):
    relay, steps = Relay(spark), []

    def stop(step):
        steps.append(step)
        if step == last_step:
            raise KeyboardInterrupt(step)

    with pytest.raises(KeyboardInterrupt):
        relay.run(7, done=stop)
    assert steps == list(RR.RUN_STEPS[:RR.RUN_STEPS.index(last_step) + 1])
    plan = relay.run(7, feed_service=feeds_that_must_not_be_asked)
    assert {(r.feed, r.item_key, r.account_id, r.pos) for r in plan.collect()} == PLAN
    assert json.loads(plan.where("feed = 'publication' AND item_key = '10'").first().payload)["descricao"] == "later copy"
    assert relay.ledger(7) == sorted((feed, key, 201) for feed, key, _, _ in PLAN)
    landed = spark.read.parquet(relay.store.landed)
    assert landed.count() == landed.select("poll_id").distinct().count() == len(ACCOUNTS)
    said = [r.message for r in spark.read.parquet(relay.store.ack_log).collect()]
    assert len(said) == len(set(said)) and '{"NumeroProcesso":"1-2"}' in said


def test_the_next_run_sends_what_was_refused(spark):
    relay = Relay(spark)
    relay.run(1 << 33, document_service=documents(refused=("publication:11",)))
    assert {r.item_key for r in relay.run((1 << 33) + 1).collect()} == {"11"}
    assert relay.ledger((1 << 33) + 1) == [("publication", "11", 201)]


def test_nothing_is_fetched_without_all_settings(spark):
    relay = Relay(spark, token="")
    with pytest.raises(RR.MissingSettings):
        relay.run(1, feed_service=feeds_that_must_not_be_asked)


class Connection:
    """A made-up HTTP connection that answers each request with the number of its connection."""
    opened, closes_after = 0, 1 << 30

    def __init__(self, scheme, host, timeout):
        type(self).opened += 1
        self.number, self.asked, self.will_close, self.status = type(self).opened, 0, False, 201

    def request(self, method, target, body, headers):
        self.asked += 1
        if self.asked > self.closes_after:
            raise http.client.RemoteDisconnected("closed while idle")
        self.sent = method, target, body, headers

    getresponse = lambda self: self
    read = lambda self: str(self.number).encode()
    getheader = lambda self, name: None
    close = lambda self: None


def test_documents_share_a_connection(spark):
    rows = spark.range(0, 500, 1, 1).selectExpr("'publication' AS feed", "string(id) AS item_key", "id AS poll_id", "0 AS pos", "'{}' AS payload", "string(id) AS idempotency_key")

    def factory():
        Connection.opened = 0
        return D.HttpTransport(Connection)

    sent = D.deliver(rows, "https://documents.example.com/d", 1, factory, lambda: "Bearer t").collect()
    assert len(sent) == 500 and {r.body for r in sent} == {"1"}


def test_a_closed_connection_is_opened_again():
    class Brief(Connection):
        opened, closes_after = 0, 3
    transport = D.HttpTransport(Brief)
    replies = [transport("POST", "https://documents.example.com/d?x=1", {}, b"{}", 5) for _ in range(7)]
    assert replies == [(201, n) for n in "1112223"]
    Brief.closes_after = 0
    with pytest.raises(http.client.RemoteDisconnected):
        D.HttpTransport(Brief)("POST", "https://documents.example.com/d", {}, b"{}", 5)


def test_redirects_take_no_credentials_to_other_hosts():
    seen = []

    class Moved(Connection):
        def __init__(self, scheme, host, timeout):
            super().__init__(scheme, host, timeout)
            self.host = host

        def request(self, method, target, body, headers):
            seen.append((method, self.host, target, body, dict(headers)))
            self.status = 302 if self.host == "a.example.com" else 200

        getheader = lambda self, name: "https://b.example.com/new" if self.status == 302 else None

    headers = {"Authorization": "Bearer t", "Content-Type": "application/json", "Accept": "*/*"}
    assert D.HttpTransport(Moved)("POST", "https://a.example.com/old", headers, b"{}", 5)[0] == 200
    assert seen[1] == ("GET", "b.example.com", "/new", None, {"Accept": "*/*"})


def test_landed_files_follow_the_size_of_the_replies(spark, monkeypatch):
    # Made-up polls: one busy day and ten quiet ones.
    days = [1] * 400 + list(range(2, 12))
    polls = spark.createDataFrame([(k, 1, "publication", dt.datetime(2026, 3, day), dt.datetime(2026, 3, 20), 200, 5, f"[{k}{' ' * 900}]") for k, day in enumerate(days)], FEED_POLLS).repartition(8)
    monkeypatch.setattr(landing, "FILE_BYTES", 100_000)
    path = new_work_path(spark, "landed")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # it would join parts as small as these
    landing.land_polls(polls, path, f"{path}-quarantine")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = lambda day: sum(name.endswith(".parquet") for name in os.listdir(f"{path.removeprefix('file:')}/feed=publication/poll_date=2026-03-{day:02}"))
    busy = files(1)
    assert 1 < busy <= 5 and [files(day) for day in range(2, 12)] == [1] * 10
    late = spark.createDataFrame([(1000, 1, "publication", dt.datetime(2026, 3, 2), dt.datetime(2026, 4, 1), 200, 5, "[]")], FEED_POLLS)
    landing.land_polls(polls.union(late), path, f"{path}-quarantine")
    assert files(1) == busy and files(2) == 2 and spark.read.parquet(path).count() == len(days) + 1
