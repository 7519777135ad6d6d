"""Steps that must stay bounded as tables grow: what one task reads, holds or sends."""

from __future__ import annotations

import glob

import pandas as pd
from pyspark.sql import functions as F


def test_near_copies_are_compared_in_small_groups(spark, monkeypatch):
    from feedrelay.operators import similarity as S
    monkeypatch.setattr(S, "SHARE_SHINGLES", 600)
    words = [f"word{i}" for i in range(300)]  # texts made up for the test, each with one word changed
    texts = [" ".join(words[:k * 9] + [f"changed{k}"] + words[k * 9 + 1:]) for k in range(12)]
    df = spark.createDataFrame([(str(k), t) for k, t in enumerate(texts)], "key string, text string")
    sets = [{tuple(t.split()[i:i + 5]) for i in range(296)} for t in texts]
    want = {(a, b): len(sets[int(a)] & sets[int(b)]) / len(sets[int(a)] | sets[int(b)])
            for a in map(str, range(12)) for b in map(str, range(12)) if a < b}
    found = S.similar_pairs(df, ["key"], "text", 0.9).collect()
    assert {(r.key_a, r.key_b): r.jaccard for r in found} == {pair: j for pair, j in want.items() if j >= 0.9}
    assert len(found) == 66


def test_long_texts_reach_python_a_few_at_a_time(spark):
    from feedrelay.session import keep

    @F.pandas_udf("int")
    def batch_size(texts: pd.Series) -> pd.Series:
        return pd.Series([len(texts)] * len(texts))

    rows = spark.range(0, 60, 1, 1).select(batch_size(F.repeat(F.lit("x"), F.lit(1 << 20))).alias("rows"))
    assert keep(rows, "batch-sizes").agg(F.max("rows")).first()[0] <= 10


def test_features_of_records_are_read_once(spark, monkeypatch):
    from feedrelay.plans import models
    from feedrelay.sources.tables import Tables
    from tests.conftest import data_root
    calls, features = [], models.record_features
    monkeypatch.setattr(models, "record_features", lambda polls: calls.append(1) or features(polls))
    t = Tables(spark, f"{data_root()}/sf0.01")
    models.failure_predictor(t.feed_polls, t.deliveries)
    assert len(calls) == 1
