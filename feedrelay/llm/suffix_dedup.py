"""Removal of byte strings that an earlier document already holds, from sorted samples of suffixes.

A byte goes if a string of 50 bytes that covers it also starts in a document with a smaller id.
Sorting all suffixes of a corpus would move many times its size, so, as in the difference-cover
construction, only a sample of them is sorted and the others follow from it:

1. Sample. The sampled places depend on content alone: of the 24-byte cores in a string of 50
   bytes, the one with the least hash. So every such string has a sample in it, and equal strings
   have it at the same place, whatever surrounds them. (A cover by position, one of three residues,
   gives the same guarantee with ten times as many samples.)
2. Names. A sampled triple is the sample's core with what lies before and after it in the strings
   that chose it. Triples are sorted by core and named, and neighbours are compared. Since strings
   are compared to 50 bytes only and a triple spans them, equal names settle all of its strings,
   and there is nothing left for a recursion on names to order.
3. Merge. Where triples share a core but not the name, a match may begin or end inside them. If
   the core goes on alike for 13 bytes to one side at least, as it must in a match, every string
   of 50 bytes there is compared by itself.

A task sends each triple once, and for a core that many different triples share only two of them,
so a passage that a third of all documents hold arrives once for each quarter million triples.

Each step is done for one share of its keys after the other, and its tables are removed once the
runs found are stored, so that disks hold a fraction of the samples, texts and strings at a time.

Defined cases: null and empty texts have nothing to remove. Texts are bytes, so a removal may end
inside a character. Documents that repeat an id count as one source: neither is smaller. Rows
without a doc_id are kept whole and are no source.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrelay.llm.tables import corpus_table, keep, kept_for_now, struct_of, utf8

#: Length of the strings compared, and of the cores that samples are chosen by.
MATCH_BYTES, CORE_BYTES = 50, 24
#: Texts are taken in pieces of so many bytes to bound memory; pieces overlap by a string.
PIECE = 1 << 20
#: Shorter texts are joined to so many bytes, which a processor's cache holds.
JOINED = 1 << 16
#: Triples that a task compares with each other before it sends them on.
HELD_TRIPLES = 250_000
#: Rows that a task hands on at once.
SENT_ROWS = 100_000
#: Samples, texts and strings are shuffled in so many shares, so that only one is on the disks at a time.
SHARES = 3
_K = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xBF58476D1CE4E5B9)]
_STEP = 0x5851F42D4C957F2D
#: The lowest bits of a core's hash make room for its place while the least one is looked for.
_PLACE = np.uint64((1 << 21) - 1)

#: What is known of a triple before others have been seen: nothing; an earlier document has it; or
#: its core has several names.
ASKED, REPEATED, MIXED = 0, 1, 2


def _pieces(text: bytes) -> Iterator[tuple[int, bytes]]:
    for at in range(0, max(0, len(text) - MATCH_BYTES + 1), PIECE):
        yield at, text[at:at + PIECE + MATCH_BYTES - 1]


def _cores(piece: bytes) -> np.ndarray:
    """A hash of the core at each place of a piece."""
    data = np.frombuffer(piece, np.uint8)
    size = len(piece) - CORE_BYTES + 1
    a, b, c = (np.ndarray((size,), "<u8", data, offset, (1,)) for offset in (0, 8, 16))
    mixed = a * _K[0] + (b ^ (b >> np.uint64(31))) * _K[1] + (c ^ (c >> np.uint64(29))) * _K[2]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _K[3]
    return mixed ^ (mixed >> np.uint64(29))


def string_hashes(piece: bytes) -> np.ndarray:
    """A hash of the string of 50 bytes at each place of a piece."""
    core = _cores(piece)
    ahead = MATCH_BYTES - CORE_BYTES
    mixed = (core[:-ahead] * _K[1] + core[ahead:] * _K[2]) ^ (core[CORE_BYTES:][:len(core) - ahead] * _K[0])
    return mixed ^ (mixed >> np.uint64(32))


def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Factors that weigh the places of texts taken together, and those that undo them. Each task makes its own: as
    they are many times as large as the functions that use them, they aren't sent along."""
    places = max(PIECE, JOINED) + MATCH_BYTES
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(places, step, np.uint64)]) for step in (_STEP, pow(_STEP, -1, 1 << 64)))


def _least_cores(core: np.ndarray) -> np.ndarray:
    """For the string at each place, the place of its core with the least hash; the first, if equal."""
    least, span, cores = core & ~_PLACE | np.arange(len(core), dtype=np.uint64), 1, MATCH_BYTES - CORE_BYTES + 1
    while span < cores:  # the least of ever more places
        ahead = min(span, cores - span)
        least = np.minimum(least[:-ahead], least[ahead:])
        span += ahead
    return (least & _PLACE).view(np.int64)


def triples(parts: list[tuple[int, int, bytes]], share: int, powers: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Rows (core, name, first string, strings, doc_id) of the sampled triples of parts (doc_id, place, bytes) of
    texts whose core is in a share: what the strings from the first one on have in common is that they chose
    this core. Texts are taken many at a time, and no string reaches from one into the next."""
    docs, places = (np.array([part[k] for part in parts], np.int64) for k in (0, 1))
    sizes = np.array([len(part[2]) for part in parts])
    begin = np.cumsum(sizes) - sizes
    core = _cores(b"".join(part[2] for part in parts))
    place = _least_cores(core)
    starts = np.r_[True, place[1:] != place[:-1], True]
    last = begin + sizes - MATCH_BYTES
    starts[begin] = starts[last + 1] = True
    first = np.flatnonzero(starts)
    first, count = first[:-1], np.diff(first)
    part = np.searchsorted(begin, first, "right") - 1
    wanted = np.flatnonzero((first <= last[part]) & (core[place[first]] % np.uint64(SHARES) == np.uint64(share)))
    first, count, part = first[wanted], count[wanted], part[wanted]
    sums = np.r_[np.uint64(0), np.cumsum(core * powers[0][:len(core)])]
    name = (sums[first + count + MATCH_BYTES - CORE_BYTES] - sums[first]) * powers[1][first]
    name = (name ^ (name >> np.uint64(32))) * _K[0] + count.astype(np.uint64)
    name ^= name >> np.uint64(29)
    # Upper half: the whole triple. Lower half: how the core goes on to the left and to the right,
    # where a string of the triple reaches so far.
    sample, half = place[first], (MATCH_BYTES - CORE_BYTES) // 2
    left = np.where(sample - half >= first, core[np.maximum(sample - half, 0)], name * _K[1]) >> np.uint64(48)
    right = np.where(sample + half < first + count + 2 * half, core[np.minimum(sample + half, len(core) - 1)], name * _K[2]) >> np.uint64(48)
    name = (name >> np.uint64(32) << np.uint64(32)) | (left << np.uint64(16)) | right
    return np.stack([core[sample].view(np.int64), name.view(np.int64), first - begin[part] + places[part], count, docs[part]])


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[list[tuple[int, int, bytes]]]:
    """The pieces of (doc_id, text) with their places, so many at a time as are worked on fast."""
    parts, size = [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            for at, piece in _pieces(text):
                if parts and size + len(piece) > JOINED:
                    yield parts
                    parts, size = [], 0
                parts.append((doc_id, at, piece))
                size += len(piece)
    if parts:
        yield parts


def _joined(found: list[np.ndarray]) -> np.ndarray:
    """All of the list as one array; the list is emptied, so that memory holds the triples once."""
    rows = np.hstack(found)
    found.clear()
    return rows


def _gathered(batches: Iterator[pd.DataFrame], share: int) -> Iterator[np.ndarray]:
    """Triples whose core is in a share, so many at a time as fit in memory well."""
    found, held, powers = [], 0, _powers()
    for parts in _parts(batches):
        found.append(triples(parts, share, powers))
        held += found[-1].shape[1]
        if held >= HELD_TRIPLES:
            yield _joined(found)
            held = 0
    if held:
        yield _joined(found)


def _sampled(batches: Iterator[pd.DataFrame], share: int) -> Iterator[pd.DataFrame]:
    """The triples of (doc_id, text) in one share of the cores, with what those gathered together tell of each
    other: ``place`` holds the first string, the strings' number, what is known, and whether it is news to
    others."""
    for rows in _gathered(batches, share):
        order = np.lexsort((rows[4], rows[1], rows[0]))
        rows = rows[:, order]
        core, name, first, strings, doc = rows
        new_core, new_name = (np.r_[True, x[1:] != x[:-1]] for x in (core, name))
        new_name |= new_core
        holder = doc[np.flatnonzero(new_name)][np.cumsum(new_name) - 1]
        starts = np.flatnonzero(new_core)
        ends = np.r_[starts[1:], len(core)] - 1
        group = np.cumsum(new_core) - 1
        mixed = (name[starts] != name[ends])[group]
        known = np.where(doc > holder, REPEATED, np.where(mixed, MIXED, ASKED))
        # Of a core with several names, two triples tell the others so.
        last_name = np.maximum.accumulate(np.where(new_name, np.arange(len(core)), 0))[ends][group]
        news = (known == ASKED) | (new_name & (new_core | (np.arange(len(core)) == last_name)))
        key = np.where(news, core, core ^ (first << 32 | first))  # the rest may go anywhere
        place = first << 32 | strings << 8 | known << 1 | news
        back = np.argsort(order)  # in the order of the texts, where neighbours are alike and compress well
        for at in range(0, len(back), SENT_ROWS):
            own = back[at:at + SENT_ROWS]
            yield pd.DataFrame({"key": key[own], "name": name[own], "doc_id": doc[own], "place": place[own]})


def _judged_triples(docs: DataFrame, share: int) -> DataFrame:
    """(doc_id, first, strings, known, core, name) of the triples in one share of the cores that are repeated
    or mixed."""
    sampled = docs.where(F.octet_length("text") >= MATCH_BYTES).mapInPandas(lambda batches: _sampled(batches, share), "key bigint, name bigint, doc_id bigint, place bigint")
    news = F.col("place").bitwiseAND(F.lit(1)) == 1
    core, named = W.partitionBy("key"), W.partitionBy("key", "name")
    told = lambda column: F.when(news, F.col(column))  # what isn't news is no neighbour of what it meets
    rows = sampled.select("*", F.min(told("doc_id")).over(named).alias("holder"),
                          (F.min(told("name")).over(core) != F.max(told("name")).over(core)).alias("several"))
    first = F.shiftright("place", 32)
    rows = rows.select("doc_id", first.cast("int").alias("first"), F.shiftright("place", 8).bitwiseAND(F.lit(0xFF)).cast("int").alias("strings"),
                       F.shiftright("place", 1).bitwiseAND(F.lit(3)).cast("int").alias("known"), news.alias("news"), "holder", "several", "name",
                       F.when(news, F.col("key")).otherwise(F.col("key").bitwiseXOR(F.shiftleft(first, 32).bitwiseOR(first))).alias("core"))
    verdict = F.when((F.col("known") == REPEATED) | (F.col("news") & (F.col("holder") < F.col("doc_id"))), REPEATED).when(
        (F.col("known") == MIXED) | (F.col("news") & F.col("several")), MIXED)
    mixed = verdict == MIXED
    return rows.select("doc_id", "first", "strings", verdict.alias("known"), F.when(mixed, F.col("core")).alias("core"),
                       F.when(mixed, F.col("name")).alias("name")).where("known IS NOT NULL")


def _half_alike(mixed: DataFrame) -> DataFrame:
    """Of mixed triples, those whose core goes on to the left or right as it does in another document."""
    side = lambda k: F.struct(F.lit(k).alias("side"), F.shiftright("name", 16 * k).bitwiseAND(F.lit(0xFFFF)).alias("context"))
    sides = mixed.withColumn("side", F.explode(F.array(side(0), side(1))))
    alike = sides.groupBy("core", "side").agg(F.min("doc_id").alias("one"), F.max("doc_id").alias("other")).where("one != other").select("core", "side")
    return sides.join(alike, ["core", "side"]).select("doc_id", "first", "strings").distinct()


@F.pandas_udf(struct_of(hashes=T.ArrayType(T.LongType()), places=T.ArrayType(T.IntegerType())))
def _strings(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
    """The strings of 50 bytes that begin in a text's runs: a hash of each, and its place."""
    found = []
    for text, own in zip(texts, runs):
        hashes, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if own is not None and len(own):
            wanted = np.zeros(len(text), bool)
            for run in own:
                wanted[run["first"]:run["first"] + run["strings"]] = True
            for at, piece in _pieces(text):
                here = np.flatnonzero(wanted[at:at + PIECE])
                if len(here):
                    hashes.append(string_hashes(piece)[here].view(np.int64))
                    places.append(here + at)
        found.append((np.concatenate(hashes), np.concatenate(places)))
    return pd.DataFrame(found, columns=["hashes", "places"])


def _compared_strings(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """(doc_id, hash, first) of every string that begins in the runs (doc_id, first, strings) of documents."""
    runs = runs.groupBy("doc_id").agg(F.collect_list(F.struct("first", "strings")).alias("runs"))
    strings = docs.join(runs, "doc_id").select("doc_id", _strings("text", "runs").alias("found")).select(
        "doc_id", F.explode(F.arrays_zip("found.hashes", "found.places")).alias("string"))
    return strings.select("doc_id", F.col("string.hashes").alias("hash"), F.col("string.places").alias("first"))


def _held_earlier(strings: DataFrame) -> DataFrame:
    """Of compared strings, those that a document with a smaller id holds."""
    holders = strings.groupBy("hash").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last")).where("holder < last").drop("last")
    return strings.join(holders, "hash").where("holder < doc_id").select("doc_id", "first", F.lit(1).alias("strings"))


def repeated_strings(docs: DataFrame) -> DataFrame:
    """(doc_id, first, strings): runs of places in documents (doc_id, text) where a string of 50
    bytes begins that an earlier document holds."""
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", utf8(F.col("text")).alias("text"))
    share_of = lambda rows, key, share: rows.where(F.pmod(F.xxhash64(key), F.lit(SHARES)) == share)
    with kept_for_now(docs.sparkSession) as keep_now:
        in_shares = lambda step, label: reduce(DataFrame.union, [keep_now(step(share), label) for share in range(SHARES)])
        judged = in_shares(lambda share: _judged_triples(docs, share), "judged-triples")
        runs = keep_now(_half_alike(judged.where(F.col("known") == MIXED)), "compared-runs")
        strings = in_shares(lambda share: _compared_strings(share_of(docs, "doc_id", share), share_of(runs, "doc_id", share)), "compared-strings")
        single = in_shares(lambda share: _held_earlier(share_of(strings, "hash", share)), "single-strings")
        return keep(judged.where(F.col("known") == REPEATED).select("doc_id", "first", "strings").union(single), "repeated-strings")


def _kept(text: bytes, runs: list | None) -> tuple[bytes, int]:
    """What is left of a text, and how many runs of bytes were taken out."""
    if runs is None or not len(runs):
        return text, 0
    edges = np.zeros(len(text) + 1, np.int32)
    np.add.at(edges, [r["first"] for r in runs], 1)
    np.add.at(edges, [r["first"] + r["strings"] - 1 + MATCH_BYTES for r in runs], -1)
    gone = np.cumsum(edges)[:-1] > 0
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())


def remove_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``kept``, the bytes that are left of each text, and
    ``n_spans``, the number of runs taken out of it. With ``whole_characters``, ``kept`` is without those
    characters of which only a part is left."""
    @F.pandas_udf("kept binary, n_spans bigint")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        left = pd.DataFrame([_kept(*pair) for pair in zip(texts, runs)], columns=["kept", "n_spans"])
        if whole_characters:
            left["kept"] = [kept.decode("utf-8", "ignore").encode() for kept in left["kept"]]
        return left

    runs = repeated_strings(docs).groupBy("doc_id").agg(F.collect_list(F.struct("first", "strings")).alias("runs"))
    rows = docs.select(F.struct("*").alias("doc")).join(runs, F.col("doc.doc_id") == F.col("doc_id"), "left")
    rows = rows.select("doc", cut(utf8(F.col("doc.text")), "runs").alias("cut"))
    return rows.select(*(f"doc.`{c}`" for c in docs.columns if c not in ("kept", "n_spans")), "cut.*")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what is left of it."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    size = F.octet_length(utf8(F.col("text"))).cast("bigint")
    return remove_repeats(docs).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
