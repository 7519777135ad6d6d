"""Fetch every account's feed in parallel into landed poll rows.

One authenticated GET per (account, feed) row; a failed request is a row with null status and
body. Requests run on executors, one client per partition, ``concurrency`` partitions at most.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrelay.operators.delivery import DEFAULT_TIMEOUT, Transport
from feedrelay.sources.tables import FEED_POLLS

# Path of each provider's query endpoint below an account's base URL.
FEED_PATHS = {"publication": "ConsultarPublicacoes", "distribution": "ConsultarDistribuicoes"}


def feed_fetch(accounts: DataFrame, run_id: int, transport_factory: Callable[[], Transport],
               basic_auth: Callable[[int, str], str], concurrency: int | None = None,
               timeout: float = DEFAULT_TIMEOUT) -> DataFrame:
    """Landed poll rows (the feed_polls schema) for every account, inactive ones included.

    ``basic_auth(account_id, login)`` builds the Authorization header on the executor.
    poll_id is a hash of all of run_id, account_id and feed: stable across task retries, and different for
    every request. Its sign bit is cleared, since stored poll ids are not negative.
    """
    poll_id = F.xxhash64(F.lit(run_id).cast("bigint"), "account_id", "feed").bitwiseAND(F.lit((1 << 63) - 1))
    reqs = accounts.select(
        poll_id.alias("poll_id"), "account_id", "feed", "login",
        F.concat(F.regexp_replace("base_url", "/+$", ""), F.lit("/"),
                 F.when(F.col("feed") == "publication", FEED_PATHS["publication"])
                 .otherwise(FEED_PATHS["distribution"])).alias("url"))
    if concurrency:
        reqs = reqs.repartition(concurrency, "account_id")

    def run(batches):
        transport = transport_factory()
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                polled = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                started = time.monotonic()
                status = body = elapsed = None
                try:
                    headers = {"Authorization": basic_auth(row.account_id, row.login), "Accept": "application/json"}
                    status, body = transport("GET", row.url, headers, None, timeout)
                    elapsed = int((time.monotonic() - started) * 1000)
                except Exception:
                    pass  # no reply: the row keeps null status and body
                landed = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                out.append((row.poll_id, row.account_id, row.feed, polled, landed, status, elapsed, body))
            yield pd.DataFrame(out, columns=FEED_POLLS.fieldNames()).astype({"status": "Int32", "elapsed_ms": "Int32"})

    return reqs.mapInPandas(run, FEED_POLLS)
