"""Both classifiers on made-up labelled documents; the insults are made up as well."""

import random

from pyspark.sql import functions as F

from feedrelay.llm import quality, toxicity
from feedrelay.llm.tables import held_out
from tests.llm.helpers import documents, with_clashing_columns, words


def labelled(spark, make, n=600):
    rng = random.Random(9)
    marks = [rng.random() < 0.3 for _ in range(n)]
    docs = documents(spark, [make(rng, m) for m in marks] + [None, ""])
    return docs, spark.createDataFrame([(k, int(m)) for k, m in enumerate(marks)] + [(0, None)], "doc_id bigint, mark int")


def accuracy(spark, module, docs, labels, threshold):
    model = module.learn(docs, labels, "mark", per_class=200)
    scored = with_clashing_columns(docs, "score", "label").select("doc_id", module.score_column(spark, model, F.col("text")).alias("s"))
    rows = scored.where(held_out(F.col("doc_id"))).join(labels.where("mark IS NOT NULL"), "doc_id").collect()
    assert len(rows) > 100 and all(0 <= r.s <= 1 for r in scored.collect())
    return model, sum((r.s >= threshold) == (r.mark == 1) for r in rows) / len(rows)


def test_quality_of_held_out_documents(spark):
    make = lambda rng, good: " ".join(words(rng, 60)) if good else " | ".join(w + "!!" for w in words(rng, 40))
    assert accuracy(spark, quality, *labelled(spark, make), 0.5)[1] > 0.97


def test_quality_learns_nothing_from_held_out_labels(spark):
    docs, labels = labelled(spark, lambda rng, good: " ".join(words(rng, 20)) + " good" * good, 90)
    turned = labels.withColumn("mark", F.when(held_out(F.col("doc_id")), 1).otherwise(F.col("mark")))
    one, other = (quality.learn(docs, known, "mark") for known in (labels, turned))
    assert one.bias == other.bias and (one.worth == other.worth).all()


def test_toxicity_of_held_out_documents_and_group_names(spark):
    def make(rng, toxic):
        text = words(rng, 80, 400)
        text.insert(rng.randrange(80), rng.choice(("zorgface", "blimhead", "muslim zorgface")) if toxic else rng.choice(("women", "plain")))
        return " ".join(text)
    model, right = accuracy(spark, toxicity, *labelled(spark, make), 0.7)
    assert right > 0.97
    assert model.score(b"muslim women and gay men met") < 0.5 < model.score(b"you zorgface")


def test_no_labels_and_long_texts(spark, monkeypatch):
    docs = documents(spark, ["a", None])
    none = spark.createDataFrame([], "doc_id bigint, mark int")
    assert quality.learn(docs, none, "mark").score(b"x") == 0.5 and toxicity.learn(docs, none, "mark").score(b"x") < 1e-9
    text = " ".join(words(random.Random(1), 500)).encode()
    whole = quality.features(text)[0]
    monkeypatch.setattr(quality, "PIECE", 1000)
    assert len(set(whole) & set(quality.features(text)[0])) > 0.97 * len(whole)


def test_features_are_prepared_a_few_texts_at_a_time():
    import pandas as pd
    texts = [f"text {k} of many".encode() for k in range(2 * quality.HELD_TEXTS + 7)]
    parts = list(quality._prepared(iter([pd.DataFrame({"text": texts, "label": [k % 2 for k in range(len(texts))]})])))
    assert max(map(len, parts)) <= quality.HELD_TEXTS
    rows = pd.concat(parts)
    assert list(rows["label"]) == [k % 2 for k in range(len(texts))]
    assert list(rows["rows"]) == [quality.features(text)[0].astype("<u4").tobytes() for text in texts]
