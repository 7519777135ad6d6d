"""Licence notices in texts, found with a suffix automaton over the words of known notices.

One automaton holds every run of words of every notice. A text is streamed through it word by
word, which gives at each word the longest run ending there that some notice holds (the matching
statistics). Phrases that name a licence by themselves are notices too and count wherever they
stand whole. For the others, long runs in the order of the notice are chained over small
differences; a notice is reported when its chain covers most of its words.

Defined cases: null and empty texts have no words and no labels. Rows that repeat give equal rows.
"""

from __future__ import annotations

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrelay.llm.license_texts import PHRASES, TEMPLATES
from feedrelay.llm.tables import corpus_table, utf8
from feedrelay.llm.words import FOLD, folded_pieces

#: A run shorter than this says nothing about a notice.
SHORTEST_RUN = 4
#: Text words that may lie between two runs of one chain.
WIDEST_GAP = 12
#: Share of a notice's words that its chain must cover.
LEAST_COVER = 0.6


class SuffixAutomaton:
    """Every run of words of several notices; ``places`` tells where a state's runs end."""

    def __init__(self, notices: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.places: list[set[tuple[int, int]]] = [set()]
        for notice, words in enumerate(notices):
            last = 0
            for end, word in enumerate(words):
                last = self._extend(last, word)
                self.places[last].add((notice, end))
        # A shorter run also ends wherever the longer runs that end with it do.
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.places[self.link[state]] |= self.places[state]
        self.places[0] = set()

    def _state(self, length: int, following: dict[bytes, int], link: int) -> int:
        self.next.append(following), self.length.append(length), self.link.append(link), self.places.append(set())
        return len(self.next) - 1

    def _split(self, before: int, word: bytes, long: int) -> int:
        """A state of its own for the runs of ``long`` that end after ``before`` and ``word``."""
        short = self._state(self.length[before] + 1, dict(self.next[long]), self.link[long])
        self.link[long] = short
        while before >= 0 and self.next[before].get(word) == long:
            self.next[before][word] = short
            before = self.link[before]
        return short

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:  # another notice had this run before
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new, before = self._state(self.length[last] + 1, {}, 0), last
        while before >= 0 and word not in self.next[before]:
            self.next[before][word] = new
            before = self.link[before]
        if before >= 0:
            known = self.next[before][word]
            self.link[new] = known if self.length[known] == self.length[before] + 1 else self._split(before, word, known)
        return new


class LicenseScanner:
    def __init__(self, phrases: dict[str, str], templates: dict[str, tuple[str, ...]]):
        wordings = [*phrases.items(), *((text, label) for label, texts in templates.items() for text in texts)]
        self.labels = [label for _, label in wordings]
        notices = [text.encode().translate(FOLD).split() for text, _ in wordings]
        self.sizes, self.phrases = [len(n) for n in notices], len(phrases)
        self.automaton = SuffixAutomaton(notices)
        # By state: the phrases that every run of it ends with, as (notice, words).
        self.whole: list[list[tuple[int, int]]] = [[] for _ in self.automaton.next]
        for notice in range(self.phrases):
            state = 0
            for word in notices[notice]:
                state = self.automaton.next[state][word]
            self.whole[state].append((notice, self.sizes[notice]))
        for state in sorted(range(1, len(self.whole)), key=self.automaton.length.__getitem__):
            self.whole[state] += self.whole[self.automaton.link[state]]

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int, str]], dict[str, list[tuple[float, int, int]]]]:
        """Words of the text; its phrases as (first word, last word, label); and the notices found,
        by label, as (share covered, first word, last word) of each place."""
        following, link, length = self.automaton.next, self.automaton.link, self.automaton.length
        state = size = at = 0
        phrases, runs = [], []
        root = following[0]
        for piece in folded_pieces(text):
            for word in piece.split():
                if not state and word not in root:
                    at += 1
                    continue
                if word not in following[state]:
                    if size >= SHORTEST_RUN:
                        runs.append((at - size, size, state))
                    while state and word not in following[state]:
                        state = link[state]
                        size = length[state]
                if word in following[state]:
                    state, size = following[state][word], size + 1
                    for notice, words in self.whole[state]:
                        if size >= words:
                            phrases.append((at - words + 1, at, self.labels[notice]))
                at += 1
        if size >= SHORTEST_RUN:
            runs.append((at - size, size, state))
        return at, phrases, self._chained(runs)

    def _chained(self, runs: list[tuple[int, int, int]]) -> dict[str, list[tuple[float, int, int]]]:
        """Runs put together where text and notice both go on: by label, the chains that cover enough
        of their notice, in the order of the text. Of those that overlap, as a licence's wordings do,
        the best one."""
        finished: list[tuple[float, int, int, str]] = []
        open_chains: dict[int, list[int]] = defaultdict(lambda: [0, 0, -1, -1])  # words, first, last, place in the notice
        for start, size, state in runs:
            ends = defaultdict(list)
            for notice, end in self.automaton.places[state]:
                if notice >= self.phrases:
                    ends[notice].append(end)
            for notice, places in ends.items():
                words, first, last, place = open_chains[notice]
                on = sorted(e for e in places if e > place)
                if words and on and start - last <= WIDEST_GAP:
                    # Words that two runs share count once.
                    chain = [words + min(size, on[0] - place, start + size - 1 - last), first, start + size - 1, on[0]]
                else:
                    if words:
                        finished.append((words / self.sizes[notice], first, last, self.labels[notice]))
                    chain = [size, start, start + size - 1, min(places)]
                open_chains[notice] = chain
        finished += [(words / self.sizes[notice], first, last, self.labels[notice]) for notice, (words, first, last, _) in open_chains.items()]
        found: dict[str, list[tuple[float, int, int]]] = defaultdict(list)
        for cover, first, last, label in sorted((c for c in finished if c[0] >= LEAST_COVER), key=lambda c: (-c[0], c[1], c[2])):
            spans = found[label]
            at = bisect(spans, first, key=lambda s: s[1])
            if (not at or spans[at - 1][2] < first) and (at == len(spans) or last < spans[at][1]):
                spans.insert(at, (cover, first, last))
        return dict(found)


def license_spans(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """For each document (doc_id, text): ``n_words``, ``phrases`` and ``notices``, the last two as
    lists of (label, first word, last word, share of the notice covered)."""
    span = "array<struct<label string, first_word bigint, last_word bigint, cover double>>"

    @F.pandas_udf(f"n_words bigint, phrases {span}, notices {span}")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = LicenseScanner(phrases, templates)
        for texts in batches:
            found = [scanner.scan(text) for text in texts]
            yield pd.DataFrame({
                "n_words": [n for n, _, _ in found],
                "phrases": [[{"label": label, "first_word": a, "last_word": b, "cover": 1.0} for a, b, label in p] for _, p, _ in found],
                "notices": [[{"label": label, "first_word": a, "last_word": b, "cover": c} for label, spans in n.items() for c, a, b in spans]
                            for _, _, n in found]}, columns=["n_words", "phrases", "notices"])

    return docs.select("doc_id", scan(utf8(F.col("text"))).alias("found")).select("doc_id", "found.*")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the licences that its text names, and where it names them by phrase."""
    spans = license_spans(corpus_table(spark, tables_dir, "documents"))
    named = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.col(f"{c}.label") for c in columns)))), ",")
    starts = F.col("phrases.first_word")
    return spans.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        named("phrases").alias("base_labels"), named("phrases", "notices").alias("labels"),
        F.coalesce(F.array_max(F.concat(F.col("phrases.cover"), F.col("notices.cover"))), F.lit(0.0)).alias("score"))
