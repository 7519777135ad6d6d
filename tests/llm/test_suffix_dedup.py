import hashlib
import os
import random

import pytest
from pyspark import cloudpickle

from feedrelay.llm import suffix_dedup
from feedrelay.session import shared_dir
from tests.llm.helpers import documents, with_clashing_columns, words


def plain(texts):
    """(kept bytes, runs taken out) of each text, ids in order."""
    seen, result = set(), []
    for text in texts:
        data, own, gone = (text or "").encode(), set(), [False] * len((text or "").encode())
        for k in range(len(data) - 49):
            own.add(data[k:k + 50])
            if data[k:k + 50] in seen:
                gone[k:k + 50] = [True] * 50
        seen |= own
        result.append((bytes(b for b, g in zip(data, gone) if not g), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))))
    return result


def made_up_texts():
    rng = random.Random(11)
    line = "one line that very many of these documents have, é"  # of over 50 bytes
    passage = " ".join(words(rng, 60))
    texts = [None, "", "short", "x" * 49, "x" * 50, "x" * 51, "ab" * 100, "ba" * 70, "The " * 60]
    for k in range(120):
        own = " ".join(words(rng, rng.randrange(1, 120)))
        texts.append(rng.choice([own, f"{own[:30]}{line}{own[30:]}", f"{own} {passage}", f"{passage[k:k + 90]}{own}", passage, own + texts[-1]]))
    near = words(rng, 200)
    for _ in range(30):
        near[rng.randrange(200)] = "changed"
        texts.append(" ".join(near))
    return texts


@pytest.mark.parametrize("piece, held", [(1 << 20, 1_000_000), (300, 40)])
def test_matches_a_plain_version(spark, monkeypatch, piece, held):
    monkeypatch.setattr(suffix_dedup, "PIECE", piece)
    monkeypatch.setattr(suffix_dedup, "HELD_TRIPLES", held)
    texts = made_up_texts()
    docs = with_clashing_columns(documents(spark, texts), "key", "name", "runs", "kept", "first").repartition(5)
    got = {r.doc_id: (bytes(r.kept), r.n_spans) for r in suffix_dedup.remove_repeats(docs).collect()}
    expected = dict(enumerate(plain(texts)))
    assert {k: v for k, v in got.items() if v != expected[k]} == {}
    assert len(got) == len(texts) and any(n > 1 for _, n in got.values())


def test_copies_in_other_tasks_than_their_line_in_other_surroundings(spark):
    rng = random.Random(5)
    said = lambda size: " ".join(words(rng, 20))[:size]
    copies = [(said(32), said(30)) for _ in range(40)]
    task = lambda: [start + line for start, line in copies] + [said(40) + line + said(40) for _, line in copies for _ in range(3)]
    texts = task() + task()
    docs = documents(spark, texts).coalesce(2)  # a half for each task
    got = {r.doc_id: (bytes(r.kept), r.n_spans) for r in suffix_dedup.remove_repeats(docs).collect()}
    assert got == dict(enumerate(plain(texts)))


def test_empty_table(spark):
    assert suffix_dedup.remove_repeats(documents(spark, [])).count() == 0


def test_only_the_runs_found_stay_on_the_disks(spark):
    folder = shared_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    line = "a line of over fifty bytes, made up for this test, that two texts share"
    docs = documents(spark, [line, f"before {line}", f"{line} after"])
    assert [r.n_spans for r in suffix_dedup.remove_repeats(docs).orderBy("doc_id").collect()] == [0, 1, 1]
    assert {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before} == {"repeated-strings"}


def test_what_is_sent_to_tasks_is_small():
    """The driver holds every function that it sends, once for each step that runs it."""
    assert len(cloudpickle.dumps(suffix_dedup._sampled)) < 100_000
