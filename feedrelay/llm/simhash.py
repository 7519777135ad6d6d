"""Near-duplicate texts by SimHash fingerprints.

A text's fingerprint has a bit set where more than half of the 64-bit hashes of its word shingles
have it set, so texts that share most shingles differ in few bits. Fingerprints that differ in at
most two bits are linked: cut into four blocks of 16 bits, two such fingerprints agree in at least
two blocks, so it is enough to join on every pair of blocks and to compare what meets there.

Where many different fingerprints share a pair of blocks (a family of thousands of near copies),
comparing each with each would grow with the square of the family. Those find each other exactly by
another way: two fingerprints are at most two bits apart if, and only if, there is one that is at
most one bit from both. Each is written under all those, and what meets is linked to the least.

Defined cases: null and empty texts have fingerprint zero and are linked like any other; texts with
fewer words than a shingle are one shingle. Rows that repeat have one fingerprint and component.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrelay.llm.tables import corpus_table, keep, utf8
from feedrelay.llm.words import LOWER, folded_pieces
from feedrelay.operators.graph import connected_components

SHINGLE_WORDS = 3
SEED = 42
#: More different fingerprints than this in one pair of blocks aren't compared one by one.
CROWD = 64


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's fingerprint as a signed 64-bit number."""
    set_bits, count, carried = np.zeros(64, np.int64), 0, []
    hash64 = xxhash.xxh64_intdigest
    for piece in folded_pieces(text, LOWER):
        words = carried + piece.split()
        carried = words[len(words) - shingle_words + 1:] if len(words) >= shingle_words else words
        if len(words) < shingle_words:
            continue
        line = b" ".join(words)
        ends = list(accumulate(len(w) + 1 for w in words))
        hashes = np.array([hash64(line[a:b - 1], SEED) for a, b in zip([0, *ends], ends[shingle_words - 1:])], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        count += len(hashes)
    if not count:
        return int(np.uint64(hash64(b" ".join(carried), SEED)).astype(np.int64)) if carried else 0
    return int(np.packbits(2 * set_bits > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) of each document (doc_id, text)."""
    @F.pandas_udf("bigint")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", bits(utf8(F.col("text"))).alias("bits"))


def close_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all of (doc_id, bits), each with bits of its own, that are at most
    two bits apart, directly or through others that are."""
    quarter = [F.shiftrightunsigned("bits", 16 * k).bitwiseAND(F.lit(0xFFFF)) for k in range(4)]
    blocks = [F.lit(k << 32) + F.shiftleft(quarter[i], 16) + quarter[j] for k, (i, j) in enumerate(combinations(range(4), 2))]
    rows = prints.withColumn("block", F.explode(F.array(*blocks)))
    shared = rows.groupBy("block").agg(F.count("*").alias("members")).where("members > 1")
    rows = keep(rows.join(shared, "block"), "simhash-blocks")

    few = rows.where(F.col("members") <= CROWD)
    one, other = few.alias("one"), few.alias("other")
    compared = one.join(other, (F.col("one.block") == F.col("other.block")) & (F.col("one.doc_id") < F.col("other.doc_id"))).where(
        F.bit_count(F.col("one.bits").bitwiseXOR(F.col("other.bits"))) <= 2).select(
        F.col("one.doc_id").alias("a"), F.col("other.doc_id").alias("b"))

    near = [F.col("bits")] + [F.col("bits").bitwiseXOR(F.lit(1 << k if k < 63 else -(1 << 63))) for k in range(64)]
    met = rows.where(F.col("members") > CROWD).select("doc_id", "bits").distinct().select("doc_id", F.explode(F.array(*near)).alias("near"))
    least = met.groupBy("near").agg(F.min("doc_id").alias("least"), F.count("*").alias("met")).where("met > 1").drop("met")
    return compared.union(met.join(least, "near").where("doc_id != least").select("least", "doc_id")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each document (doc_id, text): the fingerprint as 16
    hexadecimal digits and the least doc_id that its links reach. Rows without a doc_id are nobody's least."""
    prints = keep(fingerprints(docs, shingle_words), "simhash-fingerprints")
    first = prints.groupBy("bits").agg(F.min("doc_id").alias("doc_id"))
    components = connected_components(close_links(first.where("doc_id IS NOT NULL")), "a", "b")
    groups = first.join(components, first["doc_id"] == components["node"], "left").select(
        "bits", F.coalesce("component", "doc_id").alias("component_id"))
    return prints.join(groups, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    return near_duplicate_groups(corpus_table(spark, tables_dir, "documents"))
