"""Benchmark items that training documents give away, found with a BM25 index of the items.

The index holds the pairs of adjacent words of every item. Each document is read in overlapping
passages, at least twice as long as the longest item of the index, and each passage is a query.
Scores are divided by what an item's own text would score, so one threshold serves all items. A
passage whose pairs can't reach it together is skipped at once; for the others, block-max WAND
walks the posting lists and passes over blocks of items whose largest entries don't reach it.
What is retrieved is verified: of the five-word shingles of both the item's question and its
answer, at least 0.8 must stand in the passage. An item's last sentence counts as its answer.

The items are indexed in blocks of bounded size, of similar length, and every document is held
against every block; frequencies and mean length are those of all items.

Defined cases: null and empty documents give nothing away. Items of fewer than five words can't be
told from chance and aren't searched. Items that repeat are each reported.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrelay.llm.tables import corpus_table, keep, utf8
from feedrelay.llm.words import FOLD, folded_pieces

SHINGLE_WORDS = 5
LEAST_OVERLAP = 0.8
#: Share of an item's own score from which on a passage is looked at closely.
LEAST_SCORE = 0.5
#: BM25's saturation of repeated terms and weight of an item's length.
K1, B = 1.2, 0.75
#: Items in one index block of the search, and in one block of a posting list.
INDEX_ITEMS, POSTING_BLOCK = 20_000, 32
#: Items of up to so many words are searched with passages of one length, then up to eight times as many.
SHORT_ITEM_WORDS = 64


def _words(text: str) -> list[bytes]:
    return text.encode().translate(FOLD).split()


def _shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    return {tuple(words[k:k + SHINGLE_WORDS]) for k in range(max(1, len(words) - SHINGLE_WORDS + 1))} if words else set()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """The words before an item's last sentence, and its words; an answer of fewer than five words
    takes more from the question, and a single sentence is both."""
    words = _words(text)
    sentences = [s for s in re.split(r"(?<=[.!?])\s+|\n+", text) if _words(s)]
    last = max(SHINGLE_WORDS, len(_words(sentences[-1]))) if sentences else 0
    return (words[:-last] if len(words) - last >= SHINGLE_WORDS else words), words[-last:]


def item_terms(items: DataFrame) -> DataFrame:
    """(number, words, term, impact) for every word pair of every item (number, text): what the pair
    adds to the item's score, as a share of the score of the item's own text."""
    @F.pandas_udf("array<string>")
    def pairs(texts: pd.Series) -> pd.Series:
        return pd.Series([[b" ".join(p).decode("utf-8", "replace") for p in zip(w, w[1:])] for w in map(_words, texts)], dtype=object)

    terms = keep(items.select("number", pairs("text").alias("terms")).where(F.size("terms") >= SHINGLE_WORDS - 1), "item-terms")
    size = F.size("terms")
    whole = terms.agg(F.count("*").alias("n"), F.avg(size).alias("mean")).first()
    counted = terms.select("number", size.alias("size"), F.explode("terms").alias("term")).groupBy("number", "size", "term").agg(
        F.count("*").alias("times"))
    known = counted.groupBy("term").agg(F.count("*").alias("items"))
    weight = F.log(1 + (whole.n - F.col("items") + 0.5) / (F.col("items") + 0.5))
    length = 1 - B + B * F.col("size") / F.lit(whole["mean"] or 1.0)
    scored = counted.join(known, "term").withColumn("impact", weight * F.col("times") * (K1 + 1) / (F.col("times") + K1 * length))
    own = scored.groupBy("number").agg(F.sum("impact").alias("own"))
    return scored.join(own, "number").select("number", (F.col("size") + 1).alias("words"), "term", (F.col("impact") / F.col("own")).alias("impact"))


class Index:
    """Posting lists of one block of items, by number; with each list its blocks' largest impacts."""

    def __init__(self, items: dict[int, str], postings: list[tuple[int, str, float]]):
        self.parts = {number: tuple(map(_shingles, question_and_answer(text))) for number, text in items.items()}
        self.passage = 2 * max((len(_words(t)) for t in items.values()), default=SHINGLE_WORDS)
        lists = defaultdict(list)
        for number, term, impact in postings:
            lists[tuple(term.encode().split(b" "))].append((number, impact))
        self.lists = {term: sorted(found) for term, found in lists.items()}
        self.blocks = {term: [(found[min(k + POSTING_BLOCK, len(found)) - 1][0], max(i for _, i in found[k:k + POSTING_BLOCK]))
                              for k in range(0, len(found), POSTING_BLOCK)] for term, found in self.lists.items()}
        self.most = {term: max(i for _, i in blocks) for term, blocks in self.blocks.items()}

    def retrieve(self, terms: set[tuple[bytes, ...]], least: float = LEAST_SCORE) -> list[tuple[int, float]]:
        """All items whose score for a passage of these terms is ``least`` or more (block-max WAND)."""
        cursors = [[self.lists[t][0][0], 0, t] for t in terms if t in self.lists]
        heapq.heapify(cursors)
        found = []

        def advance(cursor: list, number: int) -> None:
            """Move a list to its first item from ``number`` on, leaping over whole blocks."""
            postings, blocks, at = self.lists[cursor[2]], self.blocks[cursor[2]], cursor[1]
            while at < len(postings) and blocks[at // POSTING_BLOCK][0] < number:
                at = (at // POSTING_BLOCK + 1) * POSTING_BLOCK
            while at < len(postings) and postings[at][0] < number:
                at += 1
            if at < len(postings):
                cursor[0], cursor[1] = postings[at][0], at
                heapq.heappush(cursors, cursor)

        while cursors:
            taken, reach = [], 0.0
            while cursors and reach < least:  # up to the pivot, the first item that could score enough
                taken.append(heapq.heappop(cursors))
                reach += self.most[taken[-1][2]]
            if reach < least:
                break
            pivot = taken[-1][0]
            while cursors and cursors[0][0] == pivot:
                taken.append(heapq.heappop(cursors))
            bound, ends = 0.0, []
            for number, at, term in taken:
                block = next((b for b in self.blocks[term][at // POSTING_BLOCK:] if b[0] >= pivot), None)
                if block:
                    bound += block[1]
                    ends.append(block[0])
            if bound < least:  # none of these blocks' items can reach it; nor does any before the next list begins
                beyond = min([min(ends) + 1, *([cursors[0][0]] if cursors else [])])
                for cursor in taken:
                    advance(cursor, max(beyond, pivot + 1))
                continue
            for cursor in taken:
                if cursor[0] < pivot:
                    advance(cursor, pivot)
                else:
                    heapq.heappush(cursors, cursor)
            here, score = [], 0.0
            while cursors and cursors[0][0] == pivot:
                here.append(heapq.heappop(cursors))
                score += self.lists[here[-1][2]][here[-1][1]][1]
            if score >= least:
                found.append((pivot, score))
            for cursor in here:
                advance(cursor, pivot + 1)
        return found

    def search(self, text: bytes) -> dict[int, tuple[float, float, float]]:
        """Items given away by a text: number to (score, overlap of the question, of the answer)."""
        best: dict[int, tuple[float, float, float]] = {}
        half, carried = self.passage // 2, []
        most = self.most.get
        for piece in folded_pieces(text):
            words = carried + piece.split()
            reach = np.cumsum([0.0, *(most(pair, 0.0) for pair in zip(words, words[1:]))])
            starts = np.arange(0, max(1, len(words) - half), half)
            ends = np.minimum(starts + self.passage, len(words)) - 1
            for start in starts[reach[ends] - reach[np.minimum(starts, ends)] >= LEAST_SCORE - 1e-9]:
                passage = words[start:start + self.passage]
                shingles = None
                for number, score in self.retrieve(set(zip(passage, passage[1:]))):
                    shingles = shingles or _shingles(passage)
                    overlap = [len(part & shingles) / len(part) for part in self.parts[number]]
                    if min(overlap) >= LEAST_OVERLAP:
                        best[number] = max(best.get(number, (0.0, 0.0, 0.0)), (score, *overlap))
            carried = words[-self.passage:]
        return best


def _search(shared: Broadcast):
    """The search of one index block as a function of a text column."""
    @F.pandas_udf("array<struct<number bigint, score double, question_overlap double, answer_overlap double>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = Index(dict(shared.value[0]), shared.value[1])
        for batch in batches:
            yield pd.Series([[dict(zip(("number", "score", "question_overlap", "answer_overlap"), (n, *scores)))
                              for n, scores in index.search(text).items()] for text in batch], dtype=object)

    return search


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap) for each item of ``benchmark``
    (item_id, text) that a document (doc_id, text) gives away."""
    spark = docs.sparkSession
    items = benchmark.where("text IS NOT NULL").select(F.monotonically_increasing_id().alias("number"), "item_id", "text")
    items = keep(items, "benchmark-items")
    terms = item_terms(items)
    longer = F.greatest(F.lit(0), F.ceil(F.log(8.0, F.col("words") / SHORT_ITEM_WORDS))).cast("int")
    parts = 1 + items.count() // INDEX_ITEMS
    terms = keep(terms.withColumn("block", longer * parts + F.pmod(F.xxhash64("number"), F.lit(parts)).cast("int")), "item-index")

    found = None
    for (block,) in sorted(terms.select("block").distinct().collect()):
        own = terms.where(F.col("block") == block)
        texts = items.join(own.select("number").distinct(), "number", "left_semi").select("number", "text")
        shared = spark.sparkContext.broadcast(([tuple(r) for r in texts.collect()],  # of a bounded number of items
                                               [tuple(r) for r in own.select("number", "term", "impact").collect()]))
        rows = docs.select("doc_id", F.explode(_search(shared)(utf8(F.col("text")))).alias("leak")).select("doc_id", "leak.*")
        found = rows if found is None else found.union(rows)
    if found is None:
        return spark.createDataFrame([], "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double")
    return found.join(items.select("number", "item_id"), "number").select("doc_id", "item_id", "score", "question_overlap", "answer_overlap")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that gives away an item of the stored benchmark, with that item."""
    return find_leaks(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))
