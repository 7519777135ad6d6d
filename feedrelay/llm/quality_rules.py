"""Quality rules kept as a ledger: each text is measured once, and policies decide on stored bits.

``rule_ledger`` measures every text and evaluates every rule once. It gives a row per document with
the measurements and ``failed``, a number in which bit k says that rule k of RULES rejects the text.
A policy is a choice of rules, so it is applied, changed or compared with others by bitwise operations
on the stored ledger, without reading a text again. ``ablations`` tells what each rule of a policy adds.

New rules are appended to RULES, so that the bits of stored ledgers keep their meaning, and a policy
that was used isn't changed but followed by a new version.

Defined cases: null and empty texts have no words, and all their measurements are 0; they fail
``few_words`` only. Repeated rows are judged one by one. Words are what ASCII white space parts, so
languages written without blanks need a policy without ``word_length``.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrelay.llm.tables import corpus_table, keep, struct_of, utf8
from feedrelay.llm.words import word_codes

#: What is measured in a text. Lines are those that hold a word, and repeated ones equal an earlier line.
#: Repeated words lie in a window of three words that the text holds more than once.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letter_words",
            "n_bullet_lines", "n_cut_lines")

#: The rules, as conditions on the measurements that a rejected text meets. A rule's place is its bit.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "few_letters": "100 * n_letter_words < 60 * n_words",
    "bullets": "100 * n_bullet_lines > 90 * n_lines",
    "cut_lines": "100 * n_cut_lines > 30 * n_lines",
}

#: Versions of the policy: a text is kept if none of the version's rules rejects it.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "prose-1": tuple(RULES),
}

SYMBOLS = b"#*$%&|<>"
BULLETS = (b"-", b"*", "•".encode())
CUT_ENDS = (b"...", "…".encode())
_SPACE = b" \t\n\r\x0b\x0c"
_NOT_FIRST_BYTES = bytes(range(0x80, 0xC0))  # the bytes of a character after its first
_NOT_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha())


def _repeated_windows(codes: np.ndarray, kinds: int) -> int:
    """How many words lie in a window of three words that occurs more than once."""
    if len(codes) < 4:
        return 0
    pairs = codes[:-1] * kinds + codes[1:]
    if kinds >= 1 << 21:  # three numbers would not fit in one
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * kinds + codes[2:]
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    inside = np.zeros(len(codes), bool)
    for found in (order[1:][same], order[:-1][same]):
        for place in range(3):
            inside[found + place] = True
    return int(inside.sum())


def _measured(text: bytes) -> tuple[int, ...]:
    codes, words = word_codes(text)
    lines, seen = [line for line in text.split(b"\n") if line.strip()], set()
    seen.update(lines)
    letters = np.fromiter((bool(word.translate(None, _NOT_LETTERS)) for word in words), bool, len(words))
    return (len(codes), len(text.translate(None, _SPACE + _NOT_FIRST_BYTES)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(seen), _repeated_windows(codes, len(words)), int(letters[codes].sum()),
            sum(line.lstrip().startswith(BULLETS) for line in lines), sum(line.rstrip().endswith(CUT_ENDS) for line in lines))


@F.pandas_udf(struct_of(**{name: T.LongType() for name in MEASURES}))
def measurements(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_measured(text) for text in texts], columns=MEASURES)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """(doc_id, the MEASURES, failed) of documents (doc_id, text)."""
    measured = docs.select("doc_id", measurements(utf8(F.col("text"))).alias("measured")).select("doc_id", "measured.*")
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)).cast("bigint") for bit, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", reduce(Column.bitwiseOR, bits))


def rejected_by(policy: str) -> Column:
    """Those bits of a ledger row's ``failed`` that count under a policy; 0 for a text that it keeps."""
    bits = sum(1 << bit for bit, rule in enumerate(RULES) if rule in POLICIES[policy])
    return F.col("failed").bitwiseAND(F.lit(bits).cast("bigint"))


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: how many documents it rejects, and how many only it rejects, which would
    be kept without it. The documents are first counted by their bits."""
    counts = ledger.groupBy(rejected_by(policy).alias("bits")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(1 << bit).cast("bigint").alias("bit"))
                                for bit, rule in enumerate(RULES) if rule in POLICIES[policy]))).alias("by")
    hit = F.col("bits").bitwiseAND(F.col("by.bit")) != 0
    documents = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0)).alias
    return counts.select("*", rules).groupBy(F.col("by.rule").alias("rule")).agg(
        documents(hit)("rejected"), documents(F.col("bits") == F.col("by.bit"))("rejected_alone"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was measured in every document, and whether the base rules and the current policy keep it."""
    ledger = keep(rule_ledger(corpus_table(spark, tables_dir, "documents")), "rule-ledger")
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (rejected_by("base") != 0).alias("base_failed"), (rejected_by("prose-1") == 0).alias("kept"), "failed")
