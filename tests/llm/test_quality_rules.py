"""The rule ledger against plain counting. All texts are made up."""

import random
import re

from feedrelay.llm import quality_rules as Q
from tests.llm.helpers import documents, with_clashing_columns


def counted(text):
    """n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words of a text."""
    text = text or ""
    find = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
    words, lines = find(text), [line for line in text.split("\n") if find(line)]
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            sum(line in lines[:k] for k, line in enumerate(lines)), len(repeated))


def test_measurements_and_rules(spark):
    rng = random.Random(2)
    stock = ["the", "of", "é", "日本", "a#b", "12", "…", "x\x0by", "|", "long" * 5]
    texts = [None, "", " \n\t\n", "a b  c", "a b c a b c", "same\nsame\n same\nsame", "w " * 3000]
    texts += ["".join(rng.choice(stock) + rng.choice(" \n ") for _ in range(rng.randrange(120))) for _ in range(60)]
    ledger = Q.rule_ledger(with_clashing_columns(documents(spark, texts), "failed", "measured", "n_words")).collect()
    assert [tuple(row)[1:7] for row in sorted(ledger)] == [counted(text) for text in texts]
    for row in ledger:
        failed = {name for bit, name in enumerate(Q.RULES) if row.failed >> bit & 1}
        assert ("few_words" in failed) == (row.n_words < 50)
        assert ("repeated_words" in failed) == (100 * row.n_repeat_words > 50 * row.n_words)
        assert ("symbols" in failed) == (100 * row.n_symbols > 10 * row.n_words)
    assert [row.failed for row in sorted(ledger)[:3]] == [1, 1, 1]


def test_policies_and_ablations(spark):
    ledger = spark.createDataFrame([(k, bits) for k, bits in enumerate([0, 0, 1, 1, 2, 3, 8, 9])], "doc_id bigint, failed bigint")
    assert {r.doc_id for r in ledger.where(Q.rejected_by("base") == 0).collect()} == {0, 1, 6}
    assert {r.doc_id for r in ledger.where(Q.rejected_by("prose-1") == 0).collect()} == {0, 1}
    assert {tuple(r) for r in Q.ablations(ledger, "base").collect()} == {("few_words", 4, 3), ("repeated_words", 2, 1)}
    full = {r.rule: tuple(r)[1:] for r in Q.ablations(ledger, "prose-1").collect()}
    assert full["symbols"] == (2, 1) and full["few_words"] == (4, 2) and full["bullets"] == (0, 0)
