"""Periodic runs in texts: stretches of words that repeat themselves with a fixed distance.

A run is a stretch of words with smallest period q (words q apart are equal), at least twice as long
as q and at least 12 words long, that no neighbouring word extends with the same period.

The runs of a text come from its suffix automaton. The links between its states form a tree in which
the path from a prefix's state to the root holds all strings that end there, the longest first. Each
state belongs to the place where its strings ended last, and a path falls into few segments of one
such place. Link-cut access walks the segments of each prefix in turn and recolours them to its end.
If the strings of a segment ended p words ago and one of them is p words long, that string stands there
twice in a row: a square. The squares of one period that end at neighbouring places are a run.

Every run repeats a window of six words at the distance of its period. So the automaton is built only
of parts in which such windows recur, with gaps that a run can have; no run lies elsewhere.

Defined cases: null and empty texts have no runs. Texts are taken whole; one text's automaton must fit
in a task's memory (about 0.6 KB for each word of the parts that repeat themselves).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrelay.llm.tables import struct_of, utf8
from feedrelay.llm.words import word_codes

#: The least length of a run, and the window that every run of that length repeats.
RUN_WORDS = 12
WINDOW = RUN_WORDS // 2
_MIX = np.cumprod(np.full(WINDOW, 0x9E3779B97F4A7C15, np.uint64))


def _recurring(codes: np.ndarray) -> np.ndarray:
    """Places of windows that occur more than once. Windows are compared by a hash, which may add
    places but can't miss any."""
    windows = sum(codes[k:len(codes) - WINDOW + 1 + k].astype(np.uint64) * _MIX[k] for k in range(WINDOW))
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    return np.union1d(order[1:][same], order[:-1][same])


def repeating_parts(codes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Parts (start, stop) of a text that hold all its runs. In a run, at most five places in a row
    have no recurring window."""
    todo = [(0, len(codes))]
    while todo:
        start, stop = todo.pop()
        if stop - start < RUN_WORDS:
            continue
        places = _recurring(codes[start:stop])
        cuts = np.flatnonzero(np.diff(places) > WINDOW)
        for first, last in zip(places[np.r_[0, cuts + 1]] if len(places) else (), places[np.r_[cuts, -1]] if len(places) else ()):
            part = start + int(first), start + int(last) + WINDOW
            if 2 * (part[1] - part[0]) > stop - start:
                yield part
            else:  # its windows may have recurred only in other parts
                todo.append(part)


def _automaton(codes: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's links, the length of each state's longest string, and the prefixes' states.
    State 1 is the root, and 0 is none."""
    steps, links, lengths, prefixes = [{}, {}], [0, 0], [0, 0], []
    last = 1
    for code in codes:
        new = len(steps)
        steps.append({})
        lengths.append(lengths[last] + 1)
        links.append(1)
        prefixes.append(new)
        state, last = last, new
        while state and code not in steps[state]:
            steps[state][code] = new
            state = links[state]
        if not state:
            continue
        target = steps[state][code]
        if lengths[target] != lengths[state] + 1:
            split = len(steps)
            steps.append(steps[target].copy())
            lengths.append(lengths[state] + 1)
            links.append(links[target])
            links[target] = split
            while state and steps[state].get(code) == target:
                steps[state][code] = split
                state = links[state]
            target = split
        links[new] = target
    return links, lengths, prefixes


def _squares(codes: list[int]) -> Iterator[tuple[int, int]]:
    """(end, period) of the squares in a text whose half is not a repetition itself.

    A segment is a splay tree ordered by depth; ``up`` holds a node's parent in it, and at its root the
    state above the segment. ``ended`` holds, at the root, where the segment's strings ended last."""
    up, lengths, prefixes = _automaton(codes)
    upper, lower, ended = [0] * len(up), [0] * len(up), [-1] * len(up)

    def raise_to_root(node: int) -> None:
        while True:
            parent = up[node]
            if upper[parent] != node and lower[parent] != node or not parent:
                return
            above = up[parent]
            inner = above and (upper[above] == parent or lower[above] == parent)
            if inner and (upper[above] == parent) == (upper[parent] == node):
                rotate(parent)
            elif inner:
                rotate(node)
            rotate(node)

    def rotate(node: int) -> None:
        parent = up[node]
        above = up[parent]
        if upper[parent] == node:
            child = upper[parent] = lower[node]
            lower[node] = parent
        else:
            child = lower[parent] = upper[node]
            upper[node] = parent
        if child:
            up[child] = parent
        up[parent], up[node] = node, above
        if above and upper[above] == parent:
            upper[above] = node
        elif above and lower[above] == parent:
            lower[above] = node
        else:
            ended[node] = ended[parent]

    for end, node in enumerate(prefixes):
        below = 0
        while node:
            raise_to_root(node)
            before, rest, above = ended[node], lower[node], up[node]
            if before >= 0 and lengths[above] < end - before <= lengths[node]:
                yield end, end - before
            if rest:
                ended[rest] = before
            lower[node] = below
            below, node = node, above
        ended[below] = end


def runs_of(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """The text's runs as (start, length, period), ordered."""
    found = []
    for start, stop in repeating_parts(codes):
        spans: dict[int, list[int]] = {}  # by period, the ends of the first and latest of neighbouring squares
        part = []
        for end, period in _squares(codes[start:stop].tolist()):
            span = spans.get(period)
            if span and span[1] == end - 1:
                span[1] = end
            else:
                spans[period] = span = [end, end]
                part.append((period, span))
        found += [(start + first - 2 * period + 1, last - first + 2 * period, period) for period, (first, last) in part]
    return sorted((run for run in found if run[1] >= RUN_WORDS), key=lambda run: (run[0], run[2]))


def _collapsed(text: bytes) -> tuple[list[tuple[int, int, int]], bytes]:
    codes, words = word_codes(text)
    runs = runs_of(codes)
    kept = np.ones(len(codes), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return runs, b" ".join(map(words.__getitem__, codes[kept].tolist()))


_RUN = struct_of(start=T.LongType(), length=T.LongType(), period=T.LongType())


@F.pandas_udf(struct_of(runs=T.ArrayType(_RUN), collapsed=T.BinaryType()))
def _runs(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        runs, collapsed = _collapsed(text)
        rows.append(([dict(zip(("start", "length", "period"), run)) for run in runs], collapsed))
    return pd.DataFrame(rows, columns=["runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) of documents (doc_id, text): each run's first word (from 0), length and
    period, and the text's words joined by blanks without those that a run repeats."""
    found = docs.select("doc_id", _runs(utf8(F.col("text"))).alias("found"))
    return found.select("doc_id", "found.runs", F.col("found.collapsed").cast("string").alias("collapsed"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    found = collapse_runs(docs).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.shorter")
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.before")).alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
