"""From raw documents to packed training sequences: ``run`` applies the STAGES in order.

A stage takes (spark, docs, tables_dir) and returns what it keeps of ``docs``, with the same
columns; the last one returns the packed pieces. Rows without a doc_id can be judged by their text
only: they pass the stages that compare documents. Different texts that share a doc_id are compared
like other documents, as if they came after all of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrelay.llm import decontamination, packing, quality, simhash, suffix_dedup
from feedrelay.llm.tables import corpus_table, keep


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.learn(docs, corpus_table(spark, tables_dir, "labels"))
    return docs.where(quality.score_column(spark, model, docs["text"]) >= 0.5)


def told_apart(docs: DataFrame) -> DataFrame:
    """(doc_id, text, row) of documents, with ``row`` for their other columns and the doc_id they came with.
    Texts that share a doc_id get one each, larger than all others; of equal ones, one row stays."""
    row = F.struct(*(F.col(c) for c in docs.columns if c != "text")).alias("row")
    rows = docs.select("doc_id", "text", row)
    shared = keep(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "shared-ids")
    if shared.isEmpty():
        return rows
    own = F.lit(1 << 62) + F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 62))
    several = rows.join(shared, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(own.alias("doc_id"), "text", "row")
    return rows.join(shared, "doc_id", "left_anti").select("doc_id", "text", "row").union(several)


def no_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the least id."""
    rows = told_apart(docs)
    groups = simhash.near_duplicate_groups(rows.select("doc_id", "text"))
    dropped = keep(groups.where("doc_id != component_id").select("doc_id"), "near-duplicates")
    kept = rows.join(dropped, "doc_id", "left_anti")
    return kept.select(*(F.col(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def no_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the byte strings that an earlier one holds. Characters that a cut went
    through are left out."""
    cut = suffix_dedup.remove_repeats(told_apart(docs), whole_characters=True)
    text = F.when(F.col("n_spans") == 0, F.col("text")).otherwise(F.col("kept").cast("string"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return cut.withColumn("text", text).select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def no_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that give away no benchmark item. Each row is judged by its own text, so rows are known
    by id and text together: ids may be missing or repeat."""
    row = F.xxhash64(docs["doc_id"], docs["text"])
    found = decontamination.find_leaks(docs.select(row.alias("doc_id"), "text"), corpus_table(spark, tables_dir, "benchmark"))
    leaks = keep(found.select(F.col("doc_id").alias("row")).distinct(), "leaking-documents")
    return docs.join(leaks, row == leaks["row"], "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' pieces in training sequences."""
    return packing.pack(packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality classifier", good_quality),
    ("SimHash near-dedup", no_near_duplicates),
    ("suffix-array dedup", no_repeated_strings),
    ("benchmark decontamination", no_benchmark_leaks),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents after all stages; each stage's result is a table that the next one reads."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
