"""Periodic runs against a comparison of all words at all distances. All texts are made up."""

import hashlib
import random

import numpy as np

from feedrelay.llm import periodic_runs as P
from tests.llm.helpers import documents, with_clashing_columns


def expected(words):
    """(start, length, period) of every run, by comparing the text with itself at each distance."""
    runs, n = [], len(words)
    for period in range(1, n // 2 + 1):
        at = 0
        while at + period < n:
            start = at
            while at + period < n and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            part = words[start:start + length]
            if length >= max(12, 2 * period) and not any(part[q:] == part[:-q] for q in range(1, period)):
                runs.append((start, length, period))
            at += 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def periodic(rng, n):
    words = [rng.randrange(rng.choice([1, 2, 3, 40])) for _ in range(n)]
    for _ in range(rng.randrange(3)):
        if n > 2:
            start, period = rng.randrange(n), rng.randint(1, n // 2)
            stop = rng.randint(start, n)
            words[start:stop] = [words[start + (k - start) % period] if start + (k - start) % period < stop else 0 for k in range(start, stop)]
    return words


def test_all_runs_are_found():
    rng = random.Random(3)
    for _ in range(1500):
        words = periodic(rng, rng.randrange(90))
        assert P.runs_of(np.array(words, np.int64)) == expected(words)


def test_parts_far_from_each_other():
    rng = random.Random(4)
    line = [1000 + k for k in range(20)]
    words = sum(([rng.randrange(10**6) for _ in range(300)] + part for part in (line, [7] * 15, line, line + line + line[:3])), [])
    assert P.runs_of(np.array(words)) == expected(words)


def test_report(spark):
    texts = ["a b c " * 5 + "d", None, "", " \n", "Once only.", "x\t" * 50_000, "é ü " * 6 + "é", (3, "one two " * 7)]
    docs = with_clashing_columns(documents(spark, texts), "runs", "collapsed", "found", "start", "longest")
    rows = sorted(P.run_report(docs).collect(), key=lambda r: (r.doc_id, r.n_runs))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = [tuple(r)[:6] for r in rows]
    assert found == [(0, 1, 0, 15, 3, 5000), (1, 0, None, None, None, None), (2, 0, None, None, None, None), (3, 0, None, None, None, None),
                     (3, 1, 0, 14, 2, 7000), (4, 0, None, None, None, None), (5, 1, 0, 50_000, 1, 50_000_000), (6, 1, 0, 13, 2, 6500)]
    assert (rows[0].runs_sha256, rows[0].collapsed_sha256) == (sha("0,15,3\n"), sha("a b c d"))
    assert (rows[1].runs_sha256, rows[1].collapsed_sha256) == (sha(""), sha("")) == (rows[2].runs_sha256, rows[3].collapsed_sha256)
    assert rows[5].collapsed_sha256 == sha("Once only.") and rows[7].collapsed_sha256 == sha("é ü")
    assert P.run_report(docs.limit(0)).collect() == []
