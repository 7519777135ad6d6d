"""Text quality from supervised subword embeddings.

Every word, word pair and run of three or five bytes is hashed to a row of one embedding table.
A document is the average of its rows, and a softmax over that average gives the probability of
good quality. The table and the softmax are fitted together by stochastic gradient descent on a
bounded sample of labelled documents; all documents are then scored where they lie.

Defined cases: null and empty texts have no rows, so their score is that of the softmax's bias.
Rows that repeat are scored alike. With no labels of either class every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrelay.llm.tables import corpus_table, held_out, labelled_sample, utf8

BITS = 18
DIMENSIONS = 8
#: Labelled documents to learn from, at most, of each class.
PER_CLASS = 1500
EPOCHS = 6
#: Texts are taken in pieces of so many bytes, cut at any place, to bound memory.
PIECE = 1 << 21
#: Texts whose features a task holds at once while it prepares the sample.
HELD_TEXTS = 50
_SHIFT = np.uint64(64 - BITS)
#: Odd multipliers that spread the keys of each kind of row over the table.
_WORD, _PAIR, _RUN3, _RUN5 = (np.uint64(x) for x in (
    0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
_REPEATED = np.uint64(0)


def _pieces(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each piece of a text, the table rows of its words and of its byte runs."""
    for at in range(0, len(text), PIECE):
        piece = text[at:at + PIECE]
        data = np.frombuffer(b" " + piece + b" " * 9, np.uint8)
        size = len(piece) + 2
        eight = np.ndarray((size,), "<u8", data, strides=(1,)).copy()  # the eight bytes from each place on
        blank = data[:size] <= 32
        edges = np.flatnonzero(blank[:-1] != blank[1:]) + 1
        starts, ends = edges[::2], edges[1::2]
        length = (ends - starts).astype(np.uint64)
        unused = np.uint64(64) - np.minimum(length, np.uint64(8)) * np.uint64(8)
        words = (eight[starts] << unused) ^ (eight[np.maximum(ends - 8, starts)] * (length > 8)) ^ length
        words *= _WORD
        pairs = (words[1:] ^ (words[:-1] >> np.uint64(7))) * _PAIR >> _SHIFT
        pairs[words[1:] == words[:-1]] = _REPEATED  # any word said twice
        runs = ((eight << np.uint64(40)) * _RUN3 >> _SHIFT, (eight << np.uint64(24)) * _RUN5 >> _SHIFT)
        yield np.concatenate((words >> _SHIFT, pairs)).view(np.int64), np.concatenate(runs).view(np.int64)


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct table rows of a text and their weights, which add up to 1: half for words and
    word pairs, half for byte runs."""
    groups = [np.concatenate(g) for g in zip(*_pieces(text))]
    if not groups:
        return np.zeros(0, np.int64), np.zeros(0, np.float32)
    each = np.concatenate([np.full(len(g), 0.5 / max(1, len(g))) for g in groups])
    rows, place = np.unique(np.concatenate(groups), return_inverse=True)
    return rows, np.bincount(place, each).astype(np.float32)


class Embeddings:
    """The fitted model, reduced to what scoring needs: since a document is an average and the
    softmax is linear before its exponent, each table row counts by one number."""

    def __init__(self, worth: np.ndarray, bias: float):
        self.worth, self.bias = worth, bias

    def score(self, text: bytes) -> float:
        total, count = np.zeros(2), np.zeros(2)
        for piece in _pieces(text):
            for k, rows in enumerate(piece):
                total[k] += self.worth[rows].sum()
                count[k] += len(rows)
        return float(1 / (1 + np.exp(-np.clip(self.bias + (total / np.maximum(1, 2 * count)).sum(), -50, 50))))


def fit(sample: list[tuple[np.ndarray, np.ndarray, int]], odds: float = 1.0, epochs: int = EPOCHS, rate: float = 0.5, seed: int = 1) -> Embeddings:
    """Fit on (rows, weights, label) by stochastic gradient descent, each class counting alike.
    ``odds`` are those of label 1 where the model will be used; they set the bias."""
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (1 << BITS, DIMENSIONS)).astype(np.float32)
    out, bias = rng.normal(0, 0.1, (2, DIMENSIONS)).astype(np.float32), np.zeros(2, np.float32)
    count = np.bincount([label for *_, label in sample], minlength=2)
    if not count.all():
        return Embeddings(np.zeros(1 << BITS, np.float32), 0.0)
    share = len(sample) / (2 * count)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in rng.permutation(len(sample)):
            rows, weights, label = sample[k]
            hidden = weights @ table[rows] if len(rows) else np.zeros(DIMENSIONS, np.float32)
            power = np.exp((z := out @ hidden + bias) - z.max())
            error = power / power.sum()
            error[label] -= 1
            error *= min(4.0, share[label])
            if len(rows):
                # Scaled so that the document's average moves by the step, however long it is.
                table[rows] -= (step / (weights @ weights) * weights)[:, None] * (error @ out)
            out -= step * np.outer(error, hidden)
            bias -= 0.1 * step * error
    difference = out[1] - out[0]
    return Embeddings(table @ difference, float(bias[1] - bias[0] + np.log(odds)))


def _prepared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The features of (text, label), of few texts at a time: they are many times as large as a text."""
    for batch in batches:
        for at in range(0, len(batch), HELD_TEXTS):
            part = batch[at:at + HELD_TEXTS]
            found = [features(text) for text in part["text"]]
            yield pd.DataFrame({"rows": [r.astype("<u4").tobytes() for r, _ in found],
                                "weights": [w.astype("<f4").tobytes() for _, w in found], "label": part["label"].to_numpy()})


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = PER_CLASS) -> Embeddings:
    """Fit on at most ``per_class`` labelled documents of each class, never on held-out ones."""
    sample = labelled_sample(docs, labels, label, per_class).orderBy(F.xxhash64("doc_id"), "doc_id")
    got = sample.mapInPandas(_prepared, "rows binary, weights binary, label int").toArrow()
    bad, good = (labels.where((F.col(label) == c) & ~held_out(F.col("doc_id"))).count() for c in (0, 1))
    rows, weights = ([np.frombuffer(value.as_buffer(), kind) for value in got[name]] for name, kind in (("rows", "<u4"), ("weights", "<f4")))
    return fit(list(zip(rows, weights, got["label"].to_pylist())), max(1, good) / max(1, bad))


def score_column(spark: SparkSession, model: Embeddings, text: Column) -> Column:
    """The probability that a text is good, as a column."""
    shared = spark.sparkContext.broadcast((model.worth, model.bias))  # one number for each table row

    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        model = Embeddings(*shared.value)
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(utf8(text))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its quality score and the class predicted from it."""
    docs = corpus_table(spark, tables_dir, "documents")
    model = learn(docs, corpus_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score_column(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
