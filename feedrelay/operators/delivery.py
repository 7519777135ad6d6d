"""Delivery: post one document per row through a pluggable transport, one client per partition.

A transport is ``transport(method, url, headers, body, timeout) -> (status, text)``; raising
means no reply. It is built on the executor by ``transport_factory`` so connections and
credentials never travel through the Spark driver or sit in a column. Each request carries an
``Idempotency-Key`` so a task retried by Spark does not create a second document at a receiver
that honours it. Results are rows of the ledger; a failure never stops the other rows.
"""

from __future__ import annotations

import datetime as dt
import http.client
import time
import urllib.parse
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Transport = Callable[[str, str, dict, bytes | None, float], tuple[int, str]]

DEFAULT_TIMEOUT = 30.0

ATTEMPT_SCHEMA = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("item_key", T.StringType()),
    T.StructField("case_no", T.StringType()),
    T.StructField("folder_id", T.LongType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("elapsed_ms", T.IntegerType()),
    T.StructField("payload", T.StringType()),
    T.StructField("idempotency_key", T.StringType()),
])


def _connect(scheme: str, host: str, timeout: float) -> http.client.HTTPConnection:
    kind = http.client.HTTPSConnection if scheme == "https" else http.client.HTTPConnection
    return kind(host, timeout=timeout)


class HttpTransport:
    """HTTP(S) client from the standard library that keeps one connection to each host open.

    A connection that the host closed between two requests is opened again and the request repeated, once;
    its idempotency key tells the receiver. HTTP errors are replies, not exceptions. Redirects are followed
    as browsers do, and credentials go to no other host than the one asked."""

    def __init__(self, connect: Callable[[str, str, float], http.client.HTTPConnection] = _connect, redirects: int = 10):
        self.connect, self.redirects = connect, redirects
        self.open: dict[tuple[str, str], http.client.HTTPConnection] = {}

    def _exchange(self, method: str, url: str, headers: dict, body: bytes | None, timeout: float) -> tuple[int, str | None, bytes]:
        parts = urllib.parse.urlsplit(url)
        place = parts.scheme, parts.netloc
        target = urllib.parse.urlunsplit(("", "", parts.path or "/", parts.query, ""))
        while True:
            lasting = place in self.open
            connection = self.open.get(place) or self.connect(*place, timeout)
            try:
                connection.request(method, target, body, headers)
                reply = connection.getresponse()
                text = reply.read()
            except Exception as problem:
                connection.close()
                self.open.pop(place, None)
                if lasting and isinstance(problem, (ConnectionError, http.client.BadStatusLine)):
                    continue  # closed while idle
                raise
            if reply.will_close:
                connection.close()
                self.open.pop(place, None)
            else:
                self.open[place] = connection
            return reply.status, reply.getheader("Location"), text

    def __call__(self, method: str, url: str, headers: dict, body: bytes | None, timeout: float) -> tuple[int, str]:
        for _ in range(self.redirects + 1):
            status, location, text = self._exchange(method, url, headers, body, timeout)
            if not location or not (status in (301, 302, 303) or status in (307, 308) and method == "GET"):
                return status, text.decode("utf-8", errors="replace")
            before, url = urllib.parse.urlsplit(url), urllib.parse.urljoin(url, location)
            method, body = "GET", None
            after = urllib.parse.urlsplit(url)
            private = {"authorization"} if (before.scheme, before.netloc) != (after.scheme, after.netloc) else set()
            headers = {k: v for k, v in headers.items() if k.lower() not in private | {"content-type", "content-length"}}
        raise http.client.HTTPException("too many redirects")


def _send_partition(batches: Iterator[pd.DataFrame], url: str, run_id: int,
                    transport_factory: Callable[[], Transport], auth_header: Callable[[], str],
                    timeout: float) -> Iterator[pd.DataFrame]:
    transport = transport_factory()
    auth = auth_header()
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            headers = {"Authorization": auth, "Content-Type": "application/json", "Accept": "application/json",
                       "Idempotency-Key": row.idempotency_key}
            started = time.monotonic()
            sent_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            status = text = error = elapsed = None
            try:
                status, text = transport("POST", url, headers, row.payload.encode("utf-8"), timeout)
                elapsed = int((time.monotonic() - started) * 1000)
            except Exception as exc:  # a raising request is recorded, never fatal
                error = f"{type(exc).__name__}: {exc}"
            out.append((row.attempt_id, run_id, row.feed, row.poll_id, row.pos, row.item_key, row.case_no,
                        row.folder_id, sent_at, status, text, error, elapsed, row.payload, row.idempotency_key))
        yield pd.DataFrame(out, columns=ATTEMPT_SCHEMA.fieldNames()).astype(
            {"status": "Int32", "elapsed_ms": "Int32", "folder_id": "Int64", "pos": "Int32"})


def deliver(plan: DataFrame, url: str, run_id: int, transport_factory: Callable[[], Transport],
            auth_header: Callable[[], str], concurrency: int | None = None,
            timeout: float = DEFAULT_TIMEOUT, ledger: DataFrame | None = None) -> DataFrame:
    """Attempt rows for posting each plan row's payload to ``url``.

    ``plan`` needs feed, item_key, poll_id, pos, payload, idempotency_key (case_no and folder_id
    are kept when present). ``concurrency`` caps requests in flight (one per partition). The
    attempt_id is a hash of (run_id, feed, item_key) and of how often the run has tried the record
    before, as ``ledger`` tells: a retried task writes the same ids and a replayed write is
    recognised as a copy, while a rerun that tries a record again makes a new attempt. The result is lazy: write it once.
    """
    cols = plan.columns
    earlier = F.lit(0).cast("bigint")
    if ledger is not None:
        tried = ledger.where(F.col("run_id") == run_id).groupBy("feed", "item_key").agg(F.countDistinct("attempt_id").alias("_tried"))
        plan = plan.join(tried, ["feed", "item_key"], "left")
        earlier = F.coalesce("_tried", earlier)
    rows = plan.select(
        F.xxhash64(F.lit(run_id), "feed", "item_key", earlier).alias("attempt_id"),
        "feed", "poll_id", "pos", "item_key",
        (F.col("case_no") if "case_no" in cols else F.lit(None).cast("string")).alias("case_no"),
        (F.col("folder_id") if "folder_id" in cols else F.lit(None).cast("long")).alias("folder_id"),
        "payload", "idempotency_key")
    if concurrency:
        rows = rows.repartition(concurrency, "feed", "item_key")

    def run(batches):
        return _send_partition(batches, url, run_id, transport_factory, auth_header, timeout)

    return rows.mapInPandas(run, ATTEMPT_SCHEMA)


ACK_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("ack_key", T.StringType()),
    T.StructField("message", T.StringType()), T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()), T.StructField("error", T.StringType()),
])


def send_acks(messages: DataFrame, endpoints: dict[str, str], transport_factory: Callable[[], Transport],
              basic_auth: Callable[[str], str], timeout: float = DEFAULT_TIMEOUT) -> DataFrame:
    """Post each acknowledgement (feed, ack_key, message) to its feed's endpoint with basic
    auth; one outcome row per message, failures included."""
    def run(batches):
        transport = transport_factory()
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                status = error = None
                sent_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                try:
                    headers = {"Authorization": basic_auth(row.feed), "Content-Type": "application/json"}
                    status, _ = transport("POST", endpoints[row.feed], headers, row.message.encode("utf-8"), timeout)
                except Exception as exc:
                    error = f"{type(exc).__name__}: {exc}"
                out.append((row.feed, row.ack_key, row.message, sent_at, status, error))
            yield pd.DataFrame(out, columns=ACK_SCHEMA.fieldNames()).astype({"status": "Int32"})

    return messages.select("feed", "ack_key", "message").mapInPandas(run, ACK_SCHEMA)
