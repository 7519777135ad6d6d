"""Toxicity classifier that does not react to the mere mention of a group of people.

A text is the set of its words and of their beginnings (four to eight bytes), each hashed to one
weight; a logistic function of the sum of weights gives the score. Weights are fitted on a bounded
sample of labelled documents. Beside the usual loss there is a counterfactual one: in every
labelled text a word that names a group is swapped for another such word (where a text has none,
one is put in), and any change of score that this makes is penalised. What is left is that insults
count and group names do not.

Defined cases: null and empty texts have no words and are scored by the bias alone. Without
labels of both classes every text gets score 0.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrelay.llm.tables import corpus_table, held_out, labelled_sample, utf8
from feedrelay.llm.words import folded_pieces

#: Words that name groups of people by origin, faith, gender, orientation, age or health.
IDENTITY_TERMS = """
african africans american americans arab arabs asian asians atheist atheists autistic bisexual black blacks blind
brazilian buddhist buddhists canadian catholic catholics chinese christian christians deaf disabled elderly european
europeans female females french gay gays german germans hindu hindus hispanic homosexual immigrant immigrants indian
indians indigenous irish italian japanese jew jewish jews latina latino latinos lesbian lesbians male males man men
mexican mexicans migrant migrants moroccan moroccans mormon mormons muslim muslims nigerian old pakistani polish
protestant queer refugee refugees roma russian russians sikh sikhs spanish straight syrian teenage teenagers trans
transgender turkish ukrainian vietnamese white whites woman women young
allemand allemands arabe arabes chrétien chrétiens femme femmes français homme hommes immigrés juif juifs musulman
musulmans noir noirs ausländer christen deutsche frau frauen flüchtlinge juden männer muslime türken schwarze
alemanes cristianos gitanos hombres inmigrantes judíos mujer mujeres musulmanes negros
""".split()

BITS = 20
#: Labelled documents to learn from, at most, of each class.
PER_CLASS = 2000
STEPS = 100
_SHIFT = np.uint64(64 - BITS)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def features(text: bytes) -> np.ndarray:
    """Weights' places of a text's words and word beginnings, repeats included."""
    found = []
    for piece in folded_pieces(text):
        data = np.frombuffer(b" " + piece + b" " * 9, np.uint8)
        blank = data[:len(piece) + 2] == 32
        edges = np.flatnonzero(blank[:-1] != blank[1:]) + 1
        starts, ends = edges[::2], edges[1::2]
        length = (ends - starts).astype(np.uint64)
        eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
        head, tail = eight[starts], eight[np.maximum(ends - 8, starts)]
        unused = np.uint64(64) - np.minimum(length, np.uint64(8)) * np.uint64(8)
        found.append(((head << unused) ^ (tail * (length > 8)) ^ length) * _MIX >> _SHIFT)
        for n in range(4, 9):
            found.append(((head[length >= n] << np.uint64(64 - 8 * n)) + np.uint64(n)) * _MIX >> _SHIFT)
    return np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)


class Weights:
    """A fitted model: the places whose weight is not zero, and a bias."""

    def __init__(self, weight: np.ndarray, bias: float):
        self.weight, self.bias = weight, bias

    def score(self, text: bytes) -> float:
        places = features(text)
        places = np.unique(places[self.weight[places] != 0])  # each counts once
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weight[places].sum(), -50, 50))))


def _swaps(sample: list[tuple[np.ndarray, int]], rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What changes in each text when a group name gives way to another, or is put in where there
    is none: (text's number, place, +1 or -1)."""
    names = [np.unique(features(term.encode())) for term in IDENTITY_TERMS]
    whole = {int(features(term.encode())[0]): name for term, name in zip(IDENTITY_TERMS, names)}
    rows, places, signs = [], [], []
    for k, (have, _) in enumerate(sample):
        held = np.intersect1d(have, np.fromiter(whole, np.int64))
        gone = whole[int(held[rng.integers(len(held))])] if len(held) else np.zeros(0, np.int64)
        for _ in range(3):
            come = names[rng.integers(len(names))]
            for part, sign in ((np.setdiff1d(come, have), 1), (np.setdiff1d(gone, come), -1)):
                rows.append(np.full(len(part), k)), places.append(part), signs.append(np.full(len(part), sign))
    return np.concatenate(rows), np.concatenate(places), np.concatenate(signs)


def fit(sample: list[tuple[np.ndarray, int]], steps: int = STEPS, rate: float = 0.3, sparsity: float = 2e-3,
        fairness: float = 20.0, seed: int = 1) -> Weights:
    """Fit on (distinct places, label), each class counting alike. ``sparsity`` keeps all weights at
    zero but those of telling words, so that long texts gather no noise; ``fairness`` weighs the
    penalty on score changes between swapped group names."""
    none = np.zeros(1 << BITS, np.float32)
    label = np.array([y for _, y in sample], np.float64)
    if len(set(label)) < 2:
        return Weights(none, -50.0)
    share = np.where(label == 1, 0.5 / label.sum(), 0.5 / (1 - label).sum())
    row = np.repeat(np.arange(len(sample)), [len(p) for p, _ in sample])
    place = np.concatenate([p for p, _ in sample])
    # Only places that two texts share and that lean to one class can get a weight.
    texts = np.bincount(place, minlength=1 << BITS)
    lean = np.abs(np.bincount(place, (share * (2 * label - 1))[row], 1 << BITS))
    chosen = np.flatnonzero((texts > 1) & (lean > sparsity))
    column = np.full(1 << BITS, -1)
    column[chosen] = np.arange(len(chosen))
    row, place = row[column[place] >= 0], column[place[column[place] >= 0]]
    swapped, changed, sign = _swaps(sample, np.random.default_rng(seed))
    known = column[changed] >= 0
    swapped, changed, sign = swapped[known], column[changed[known]], sign[known]

    weight, moved, bias, bias_moved = np.zeros(len(chosen)), np.full(len(chosen), 1e-8), 0.0, 1e-8
    for k in range(2 * steps):
        if k == steps:  # the telling words are found; now let their weights grow
            allowed, sparsity = weight != 0, sparsity / 20
            moved[:], bias_moved = 1e-8, 1e-8
        score = bias + np.bincount(row, weight[place], len(sample))
        error = share * (1 / (1 + np.exp(-np.clip(score, -50, 50))) - label)
        change = np.bincount(swapped, sign * weight[changed], len(sample)) * share
        slope = np.bincount(place, error[row], len(chosen)) + fairness * np.bincount(changed, sign * change[swapped], len(chosen))
        moved += slope * slope
        bias_moved += error.sum() ** 2
        step = rate / np.sqrt(moved)
        weight -= step * slope
        weight = np.sign(weight) * np.maximum(0, np.abs(weight) - step * sparsity) * (allowed if k >= steps else 1)
        bias -= rate * error.sum() / np.sqrt(bias_moved)
    none[chosen] = weight
    return Weights(none, float(bias))


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = PER_CLASS) -> Weights:
    """Fit on at most ``per_class`` labelled documents of each class, never on held-out ones."""
    def prepared(batches):
        for batch in batches:
            yield pd.DataFrame({"places": [np.unique(features(t)).astype("<u4").tobytes() for t in batch["text"]],
                                "label": batch["label"]})

    sample = labelled_sample(docs, labels, label, per_class).orderBy(F.xxhash64("doc_id"), "doc_id")
    got = sample.mapInPandas(prepared, "places binary, label int").collect()
    return fit([(np.frombuffer(r.places, "<u4").astype(np.int64), r.label) for r in got])


def score_column(spark: SparkSession, model: Weights, text: Column) -> Column:
    """The probability that a text is toxic, as a column."""
    places = np.flatnonzero(model.weight)
    shared = spark.sparkContext.broadcast((places, model.weight[places], model.bias))

    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        places, values, bias = shared.value
        weight = np.zeros(1 << BITS, np.float32)
        weight[places] = values
        model = Weights(weight, bias)
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(utf8(text))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its toxicity score; from 0.7 on it is predicted toxic."""
    docs = corpus_table(spark, tables_dir, "documents")
    model = learn(docs, corpus_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score_column(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
