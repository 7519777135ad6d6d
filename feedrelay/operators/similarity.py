"""Near-duplicate texts: word 5-gram shingles, MinHash signatures and LSH banding.

Candidate pairs are records that agree on every value of at least one band of their
signatures. Candidates whose sketches (a byte of each value of the signature) differ too much are
dropped; each of the others is then verified with the exact Jaccard similarity of its shingle
sets (64-bit hashes of the shingles), so reported similarities are exact and no pair below the
threshold is returned. With 20 bands of 5 values a pair at similarity 0.9 becomes a candidate
with probability above 0.9999.

Documents with equal shingle sets are compared as one: only the sets are banded and verified, and
their members are put in at the end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrelay.session import keep

SHINGLE_WORDS = 5
#: Shingles of the sets that are compared with each other at once, and how many of them a step takes.
SHARE_SHINGLES, _COLUMNS = 1_000_000, 4096


def normalize(text: Column) -> Column:
    """Lower case, runs of white space made one space, ends trimmed."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def with_shingle_hashes(df: DataFrame, text_col: str, out_col: str = "sh", k: int = SHINGLE_WORDS) -> DataFrame:
    """Add the distinct 64-bit hashes of the k-word windows of the normalised text.

    Each word is hashed once; a window's hash is the hash of its k word hashes, taken over the
    element-wise zip of k shifted slices, so every text is split and hashed a single time."""
    words = df.withColumn("_wh", F.transform(F.split(normalize(F.col(text_col)), " "), lambda w: F.xxhash64(w)))
    n = F.size("_wh") - (k - 1)
    zipped = F.arrays_zip(*[F.slice("_wh", j, n) for j in range(1, k + 1)])
    hashes = F.when(n >= 1, F.array_distinct(F.transform(zipped, lambda e: F.xxhash64(e))))
    return words.withColumn(out_col, hashes).drop("_wh")


_MULT = np.uint64(0x9E3779B97F4A7C15)


def _signature(hashes: np.ndarray, num_hashes: int) -> np.ndarray | None:
    """Least value of each of ``num_hashes`` independent re-hashes of a shingle-hash set
    (None for an empty set)."""
    if hashes.size == 0:
        return None
    h = hashes.astype(np.uint64, copy=False)
    seeds = (np.arange(1, num_hashes + 1, dtype=np.uint64) * _MULT)[:, None]
    with np.errstate(over="ignore"):
        x = (h[None, :] ^ seeds) * _MULT
        x ^= x >> np.uint64(29)
        x *= _MULT
        x ^= x >> np.uint64(32)
    return x.min(axis=1).view(np.int64)


def minhash(hashes: Column, num_hashes: int) -> Column:
    """MinHash signature of a shingle-hash array, computed per Arrow batch with numpy."""
    @F.pandas_udf(T.ArrayType(T.LongType()))
    def sig(col: pd.Series) -> pd.Series:
        def one(a):
            sig = None if a is None else _signature(np.asarray(a, dtype=np.int64), num_hashes)
            return None if sig is None else sig.tolist()
        return col.map(one)
    return sig(hashes)


def least_equal(threshold: float, num_hashes: int) -> float:
    """How many of two signatures' values agree at least if the sets are as similar as ``threshold``:
    seven standard deviations below the mean, which one such pair in some hundred million misses."""
    return num_hashes * threshold - 7 * (num_hashes * threshold * (1 - threshold)) ** 0.5


def _similar_in_group(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Pairs of a group's sets with Jaccard >= ``threshold``; of sets from two shares, only pairs across them."""
    group = group.sort_values(["one", "two", "size"], ignore_index=True)
    sizes, share = group["size"].to_numpy(np.int64), group["share"].to_numpy()
    owner = np.repeat(np.arange(len(group)), sizes)
    _, shingle, holders = np.unique(np.concatenate(group["sh"].to_numpy()), return_inverse=True, return_counts=True)
    shared = holders > 1
    owner, shingle = owner[shared[shingle]], (np.cumsum(shared) - 1)[shingle[shared[shingle]]]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    common = np.zeros((len(group), len(group)))
    for first in range(0, int(shared.sum()), _COLUMNS):  # sets as rows of zeros and ones, some shingles at a time
        here = slice(*np.searchsorted(shingle, [first, first + _COLUMNS]))
        held = np.zeros((len(group), _COLUMNS), np.float32)
        held[owner[here], shingle[here] - first] = 1
        common += held @ held.T
    jaccard = common / (sizes[:, None] + sizes[None, :] - common)
    wanted = (jaccard >= threshold) & ((share[:, None] != share[None, :]) | (group["lo"][0] == group["hi"][0]))
    a, b = np.nonzero(np.triu(wanted, 1))
    columns = {f"{c}_{side}": group[c].to_numpy()[rows] for side, rows in (("a", a), ("b", b)) for c in ("one", "two", "size")}
    return pd.DataFrame(columns | {"jaccard": jaccard[a, b]})


def _compared(placed: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    """(set_a, set_b, jaccard) of all sets that have a place in common and are similar enough.

    A set travels once to each of its places, not once for each pair. Places with many shingles are dealt
    into shares, and each two shares are compared by a task of their own, so groups stay small."""
    shares = F.ceil(F.sum("set_id.size") / SHARE_SHINGLES).cast("int")
    placed = placed.join(placed.groupBy("place").agg(shares.alias("shares")), "place")
    placed = placed.withColumn("share", F.pmod(F.xxhash64("set_id", F.lit("share")), "shares").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    rows = placed.join(shingles, "set_id").select("place", F.least("share", "other").alias("lo"), F.greatest("share", "other").alias("hi"), "share", "set_id.*", "sh")
    found = rows.groupBy("place", "lo", "hi").applyInPandas(
        lambda group: _similar_in_group(group, threshold), "one_a bigint, two_a int, size_a int, one_b bigint, two_b int, size_b int, jaccard double")
    whole = lambda side: F.struct(*(F.col(f"{c}_{side}").alias(c) for c in ("one", "two", "size"))).alias(f"set_{side}")
    return found.distinct().select(whole("a"), whole("b"), "jaccard")


def similar_pairs(docs: DataFrame, key_cols: list[str], text_col: str, threshold: float = 0.9,
                  bands: int = 20, rows_per_band: int = 5) -> DataFrame:
    """Pairs of distinct documents with shingle Jaccard >= ``threshold``, smaller key first:
    ``<key>_a``, ``<key>_b`` for each key column, and ``jaccard``."""
    keyed = with_shingle_hashes(docs.select(F.struct(*key_cols).alias("k"), text_col), text_col).select("k", "sh")
    # Filter only after the Python step: a predicate on the shingle column placed before it would
    # be pushed below and copy the shingling into the filter.
    keyed = keyed.withColumn("sig", minhash(F.col("sh"), bands * rows_per_band)).where(
        F.col("sig").isNotNull())
    keyed = keyed.withColumn("sh", F.sort_array("sh")).withColumn("set_id", F.struct(F.xxhash64("sh").alias("one"), F.hash("sh").alias("two"), F.size("sh").alias("size")))
    buckets = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(F.slice("sig", b * rows_per_band + 1, rows_per_band)))
    sketch = F.transform("sig", lambda least: (least.bitwiseAND(F.lit(255)) - 128).cast("tinyint"))
    keyed = keep(keyed.select("k", "sh", "set_id", buckets.alias("buckets"), sketch.alias("sketch")), "shingle-sets")
    members = keyed.select("set_id", "k")
    sets = keep(keyed.select("set_id", "buckets", "sketch").distinct(), "distinct-sets")
    band_rows = sets.select("set_id", F.posexplode("buckets").alias("band", "bucket"))
    one, other = (band_rows.withColumnRenamed("set_id", name) for name in ("set_a", "set_b"))
    # Sizes must be within the threshold ratio before the sets can be that similar.
    size_a, size_b = F.col("set_a.size"), F.col("set_b.size")
    alike_in_size = F.least(size_a, size_b) >= threshold * F.greatest(size_a, size_b)
    candidates = one.join(other, ["band", "bucket"]).where(F.col("set_a") < F.col("set_b")).where(alike_in_size)
    candidates = candidates.groupBy("set_a", "set_b").agg(F.min(F.struct("band", "bucket")).alias("place"))
    side = lambda name, column: (F.col("set_id").alias(f"set_{name}"), F.col(column).alias(f"{column}_{name}"))
    # Many candidates are far below the threshold, and their sketches tell so; only the others' shingles travel.
    equal = F.size(F.filter(F.zip_with("sketch_a", "sketch_b", lambda a, b: a == b), lambda same: same))
    sketched = candidates.join(sets.select(*side("a", "sketch")), "set_a").join(sets.select(*side("b", "sketch")), "set_b")
    near = sketched.where(equal >= least_equal(threshold, bands * rows_per_band))
    placed = keep(near.select("place", F.explode(F.array("set_a", "set_b")).alias("set_id")).distinct(), "placed-sets")
    shingles = keyed.select("set_id", "sh").join(placed.select("set_id").distinct(), "set_id", "left_semi").dropDuplicates(["set_id"])
    scored = keep(_compared(placed, keep(shingles, "compared-sets"), threshold), "similar-sets")
    in_a, in_b = (members.toDF(f"set_{side}", f"k{side}") for side in "ab")
    between = scored.join(in_a, "set_a").join(in_b, "set_b").select(
        F.least("ka", "kb").alias("ka"), F.greatest("ka", "kb").alias("kb"), "jaccard")
    within = in_a.join(in_b, F.col("set_a") == F.col("set_b")).where("ka < kb").select("ka", "kb", F.lit(1.0).alias("jaccard"))
    return between.union(within).select(*[F.col(f"ka.{c}").alias(f"{c}_a") for c in key_cols],
                                        *[F.col(f"kb.{c}").alias(f"{c}_b") for c in key_cols], "jaccard")
