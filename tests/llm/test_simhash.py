import random

import xxhash

from feedrelay.llm import simhash
from tests.llm.helpers import documents, with_clashing_columns, words


def plain_fingerprint(text):
    found = [w for w in "".join(c.lower() if "A" <= c <= "Z" else " " if c in "\t\n\r\x0b\x0c" else c for c in text or "").split(" ") if w]
    if not found:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(found[k:k + 3]).encode(), 42) for k in range(max(1, len(found) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Least id reachable over fingerprints that differ in two bits at most."""
    root = {i: i for i in prints}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    ids = sorted(prints)
    for a in ids:
        for b in ids:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 2:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {i: top(i) for i in ids}


def test_fingerprints_and_groups_match_a_plain_version(spark):
    rng = random.Random(3)
    base = words(rng, 400)
    texts = [None, "", " \n ", "One", "one", "ONE two", "Ünï çode  stays\tÀ", " ".join(base), " ".join(base)]
    for k in range(60):  # near copies, and copies of those
        changed = list(base)
        for _ in range(k % 4):
            changed[rng.randrange(400)] = "new"
        texts.append(" ".join(changed))
    texts += [" ".join(words(rng, n)) for n in range(1, 40)]
    docs = with_clashing_columns(documents(spark, texts), "bits", "component_id", "block")
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {k: plain_fingerprint(t) for k, t in enumerate(texts)}
    assert {k: r.fingerprint for k, r in got.items()} == {k: f"{p:016x}" for k, p in prints.items()}
    assert {k: r.component_id for k, r in got.items()} == plain_groups(prints)


def test_crowded_blocks_are_linked_exactly(spark):
    rng = random.Random(5)
    prints = {}
    for k in range(400):  # far more than are compared one by one share their upper blocks
        prints[k] = 0xABCD12345678 << 16 | rng.randrange(1 << 12)
    prints = {min(i for i, q in prints.items() if q == p): p for p in prints.values()}
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()]
    links = simhash.close_links(spark.createDataFrame(signed, "doc_id bigint, bits bigint"))
    got = {r.node: r.component for r in simhash.connected_components(links, "a", "b").collect()}
    assert {i: got.get(i, i) for i in prints} == plain_groups(prints)


def test_long_text_in_pieces_and_empty_table(spark, monkeypatch):
    text = " ".join(words(random.Random(1), 5000))
    whole = simhash.fingerprint(text.encode())
    monkeypatch.setattr(simhash, "folded_pieces", lambda t, fold: __import__("feedrelay.llm.words", fromlist=["x"]).folded_pieces(t, fold, 100))
    assert simhash.fingerprint(text.encode()) == whole == int.from_bytes(plain_fingerprint(text).to_bytes(8, "little"), "little", signed=True)
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0
