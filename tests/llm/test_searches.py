"""Licences, benchmark leaks and nearest neighbours against plain versions, on made-up rows."""

import os
import random

import numpy as np
from feedrelay.llm import decontamination as D
from feedrelay.llm import licenses
from feedrelay.llm.license_texts import PHRASES, TEMPLATES
from tests.llm.helpers import documents, with_clashing_columns, words


def test_license_phrases_and_notices(spark):
    rng = random.Random(1)
    stock = "under the mit license apache version 2 cc by nc".split()
    texts = [" ".join(rng.choice(stock) for _ in range(400)) for _ in range(20)] + [None, "", "Licensed UNDER the\nMIT-License!", TEMPLATES["bsd"][0]]
    docs = with_clashing_columns(documents(spark, texts), "found", "phrases", "n_words")
    got = {r.doc_id: r for r in licenses.license_spans(docs).collect()}
    for k, text in enumerate(texts):
        found = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        places = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(found)) if found[i:i + len(phrase.split())] == phrase.split())
        assert (got[k].n_words, sorted((p.first_word, p.label) for p in got[k].phrases)) == (len(found), places)
    assert [n.label for n in got[23].notices] == ["bsd"] and got[23].notices[0].cover == 1
    scanner = licenses.LicenseScanner(PHRASES, TEMPLATES)
    changed = TEMPLATES["mit"][0].replace("free of charge", "gratis").replace("merge, ", "")
    assert 0.8 < scanner.scan(changed.encode())[2]["mit"][0][0] < 1


def test_every_place_of_a_notice_is_found(spark):
    rng = random.Random(6)
    notice, other = TEMPLATES["mit"][0], TEMPLATES["bsd"][0]
    parts = [" ".join(words(rng, 30)), notice, " ".join(words(rng, 40)), other, " ".join(words(rng, 20)), notice, notice]
    ends = [len("".join(c if c.isalnum() else " " for c in " ".join(parts[:k])).split()) for k in range(len(parts) + 1)]
    (row,) = licenses.license_spans(documents(spark, [" ".join(parts)])).collect()
    assert sorted((n.first_word, n.last_word, n.label, n.cover) for n in row.notices) == [
        (ends[k], ends[k + 1] - 1, label, 1.0) for k, label in ((1, "mit"), (3, "bsd"), (5, "mit"), (6, "mit"))]


def test_leaks_are_found_and_retrieval_is_complete(spark):
    rng = random.Random(2)
    items = [" ".join(words(rng, rng.randrange(6, 50), 300)) + ". " + " ".join(words(rng, 6, 300)) + "." for _ in range(60)]
    items += [None, "", "too short", " ".join(words(rng, 300))]
    texts = [" ".join(words(rng, 400, 300)) for _ in range(40)] + [None, ""]
    leaks = set()
    for k in (3, 7, 30):
        for item in (k, 63):
            texts[k] += " " + items[item].upper() + " " + texts[k + 1]
            leaks.add((k, item))
    texts[20] += items[5][:len(items[5]) // 2]  # half an item gives nothing away
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    docs = with_clashing_columns(documents(spark, texts), "number", "score", "leak", "item_id")
    assert {(r.doc_id, r.item_id) for r in D.find_leaks(docs, benchmark).collect()} == leaks
    assert D.find_leaks(docs, benchmark.limit(0)).count() == D.find_leaks(docs.limit(0), benchmark).count() == 0

    terms = [(n, f"t{rng.randrange(40)} x", rng.random() / 8) for n in range(300) for _ in range(9)]
    index = D.Index({n: "a b c d e f" for n in range(300)}, list({(n, t): (n, t, i) for n, t, i in terms}.values()))
    for _ in range(50):  # every item above the threshold, as adding up all of them gives
        query = {(f"t{rng.randrange(40)}".encode(), b"x") for _ in range(12)}
        sums = {}
        for term in query:
            for n, impact in index.lists.get(term, []):
                sums[n] = sums.get(n, 0) + impact
        found = index.retrieve(query, 0.25)
        assert {n for n, _ in found} == {n for n, s in sums.items() if s >= 0.25} and len(found) == len({n for n, _ in found})
