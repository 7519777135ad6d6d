"""Packing documents into training sequences of a fixed number of tokens, by best fit.

Documents and the gaps left in open sequences are sorted by size. In each round all documents of
one length, the longest first, are matched at once: a sweep up the sorted gaps finds the least
that still holds them, their rank says which document goes into which of the gaps of that size,
and the gaps shrink. What finds no gap opens new sequences.

Lengths are whole numbers up to the sequence length, so documents of one length are alike until
their rank is looked at. The rounds therefore run on counts per length, whose number the sequence
length bounds, and the documents themselves are only touched to count, to rank and to place them,
each time by all tasks at once.

Texts are encoded from the vocabulary's rank file, which is fast. That encoder gives up on very long
white space; such a part is encoded from the same vocabulary's JSON file, which lies beside the rank file.

Defined cases: a null or empty text is one closing token. Documents that repeat are packed as often
as they occur.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedrelay.llm.tables import corpus_table, keep

SEQUENCE_TOKENS = 2048
CLOSING_TOKEN = 0
#: How the vocabulary's byte-level encoding cuts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Longer texts are encoded in parts, cut where the pattern always cuts: at a blank between words.
PART = 1 << 20
_BETWEEN_WORDS = re.compile(r"(?<=[a-zA-Z]) (?=[a-zA-Z])")


class Encoder:
    """A vocabulary from its file of lines "base64 of a token, its id"; the JSON file beside it is
    read when a text first needs it."""

    def __init__(self, rank_file: str) -> None:
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._fast = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self._json_file = os.path.splitext(rank_file)[0] + ".json"

    @cached_property
    def _patient(self) -> Tokenizer:
        return Tokenizer.from_file(self._json_file)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its pattern search ran out of room
            return np.array(self._patient.encode(text, add_special_tokens=False).ids, np.uint32)


def token_ids(encoder: Encoder, text: str | None) -> np.ndarray:
    """The text's ids and the closing token."""
    text, at, parts = text or "", 0, []
    while len(text) - at > PART and (cut := _BETWEEN_WORDS.search(text, at + PART)):
        parts.append(encoder.encode(text[at:cut.start()]))
        at = cut.start()
    parts.append(encoder.encode(text[at:]))
    return np.concatenate([*parts, [CLOSING_TOKEN]]).astype("<u4")


def token_pieces(docs: DataFrame, rank_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces (doc_id, piece, start, length, ids_crc32) of each document (doc_id, text). Only
    documents longer than ``capacity`` have several; all but their first are of that length."""
    def pieces(ids: np.ndarray) -> list[dict[str, int]]:
        ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        return [{"piece": k, "start": start, "length": end - start, "ids_crc32": zlib.crc32(ids[start:end].tobytes())}
                for k, (start, end) in enumerate(zip([0, *ends], ends))]

    @F.pandas_udf("array<struct<piece int, start bigint, length bigint, ids_crc32 bigint>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(rank_file)
        for texts in batches:
            yield pd.Series([pieces(token_ids(encoder, text)) for text in texts], dtype=object)

    return docs.select("doc_id", F.explode(cut("text")).alias("cut")).select("doc_id", "cut.*")


def best_fit(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Rows (length, first rank, first sequence, documents per sequence, offset) that place all
    documents of each length: from a row's first rank on, each sequence in turn takes so many of
    them, beginning at the offset."""
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by size: (first sequence, sequences)
    placed, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left, gap = 0, counts[length], length
        while left:
            while gap < capacity and not gaps[gap]:
                gap += 1
            if not gaps[gap]:  # nothing open holds them
                sequences = -(-left // (capacity // length))
                gaps[capacity].append((opened, sequences))
                opened, gap = opened + sequences, capacity
            first, sequences = gaps[gap].pop()
            each = min(gap // length, left)
            filled = min(sequences, left // each)
            placed.append((length, rank, first, each, capacity - gap))
            if filled < sequences:
                gaps[gap].append((first + filled, sequences - filled))
            gaps[gap - each * length].append((first, filled))
            rank, left = rank + filled * each, left - filled * each
    return np.array(placed, np.int64).reshape(-1, 5)


def ranked(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``rank``, their place from 0 among those of the same length. A length that very
    many pieces have is ranked in parts, so that no task gets all of them."""
    parts = 1 + pieces.count() // 100_000
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = pieces.groupBy("length", "part").agg(F.count("*").alias("pieces")).withColumn(
        "before", F.sum("pieces").over(W.partitionBy("length").orderBy("part")) - F.col("pieces")).drop("pieces")
    own = F.row_number().over(W.partitionBy("length", "part").orderBy("doc_id", "piece"))
    return pieces.withColumn("own", own).join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("own") - 1).drop(
        "part", "own", "before")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the sequence that holds each and its offset there."""
    pieces = keep(pieces, "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row per length
    plan = best_fit(counts, capacity)

    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        rows = np.searchsorted(plan[:, 0] << 44 | plan[:, 1], length << 44 | rank, "right") - 1
        _, first_rank, first, each, offset = plan[rows].T
        return pd.DataFrame({"sequence_id": first + (rank - first_rank) // each, "offset": offset + (rank - first_rank) % each * length})

    return ranked(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", place("length", "rank").alias("place")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "place.*")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence. The vocabulary is read
    from the folder that the environment variable TOKENIZER_DIR names."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(token_pieces(corpus_table(spark, tables_dir, "documents"), ranks))
