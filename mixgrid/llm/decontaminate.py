"""Benchmark passages in training documents, found with a suffix automaton of the benchmark's words.

The automaton holds every run of words of every item. A document streams through it once: after
each word the automaton knows the longest run that ends there and occurs in some item.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from mixgrid.llm.batches import byte_texts

#: Bytes that belong to words (0-9, a-z, anything beyond ASCII) stay, A-Z is lower-cased, the rest separates.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                   for c in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Benchmark text held by one automaton; a larger benchmark is matched in several passes.
AUTOMATON_BYTES = 8 << 20


def words_of(text: bytes) -> list[bytes]:
    """Normalised words of a UTF-8 text."""
    return text.translate(WORD_BYTES).split()


class WordAutomaton:
    """Generalised suffix automaton over word sequences, with the items that own each window."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(name, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]) for name, words in items]
        for _, codes in coded:
            last = 0
            for c in codes:
                last = self._extend(last, c)
        self.windows: dict[int, dict[int, set[str]]] = {}  # state -> {words: items whose window ends there}
        self.shortest = window
        for name, codes in coded:
            if codes:
                self._mark(name, codes, min(window, len(codes)))
        # The nearest state with a window, along the suffix links from each state.
        self.nearest = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.windows else self.nearest[self.link[state]]

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, at: int, code: int) -> int:
        """The state for exactly ``length[at] + 1`` words reached from ``at``, split off if needed."""
        old = self.next[at][code]
        if self.length[old] == self.length[at] + 1:
            return old
        new = self._state(self.length[at] + 1, dict(self.next[old]), self.link[old])
        self.link[old] = new
        while at >= 0 and self.next[at].get(code) == old:
            self.next[at][code] = new
            at = self.link[at]
        return new

    def _extend(self, last: int, code: int) -> int:
        if code in self.next[last]:
            return self._split(last, code)
        new, at = self._state(self.length[last] + 1, {}, 0), last
        while at >= 0 and code not in self.next[at]:
            self.next[at][code] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._split(at, code)
        return new

    def _mark(self, name: str, codes: list[int], size: int) -> None:
        self.shortest = min(self.shortest, size)
        state = 0
        for i, c in enumerate(codes):
            state = self.next[state][c]  # an item's own words always continue
            if i + 1 >= size:
                at = state
                while self.length[self.link[at]] >= size:
                    at = self.link[at]
                self.windows.setdefault(at, {}).setdefault(size, set()).add(name)

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged ``(first, end)`` word ranges covered by windows that occur, and the items they come from."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        following, link, length, shortest = self.next, self.link, self.length, self.shortest
        state = matched = 0
        for i, code in enumerate(map(self.vocabulary.get, words)):
            if code is None:
                state = matched = 0
                continue
            step = following[state].get(code)
            while step is None and state:
                state = link[state]
                matched = length[state]
                step = following[state].get(code)
            if step is None:
                continue
            state, matched = step, matched + 1
            if matched < shortest:
                continue
            at, covered = self.nearest[state], 0
            while at:
                for size, names in self.windows[at].items():
                    if size <= matched:
                        items |= names
                        covered = max(covered, size)
                at = self.nearest[link[at]]
            if covered:
                first = i + 1 - covered
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, i + 1))
        return spans, items


FOUND = "struct<n_words long, spans array<struct<first int, end int>>, items array<string>>"


def _matcher(automaton, text: Column, found: Column) -> Column:
    """Matches of one automaton (a broadcast variable), merged with those found before."""

    @arrow_udf(FOUND)
    def match(texts: pa.Array, before: pa.Array) -> pa.Array:
        out = []
        for t, old in zip(byte_texts(texts), before.to_pylist()):
            words = words_of(t)
            spans, items = automaton.value.scan(words)
            if old:
                items |= set(old["items"])
                merged: list[tuple[int, int]] = []
                for first, end in sorted(spans + [(s["first"], s["end"]) for s in old["spans"]]):
                    if merged and first <= merged[-1][1]:
                        merged[-1] = merged[-1][0], max(end, merged[-1][1])
                    else:
                        merged.append((first, end))
                spans = merged
            out.append({"n_words": len(words), "spans": [{"first": a, "end": b} for a, b in spans], "items": sorted(items)})
        spans_type = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("spans", spans_type), ("items", pa.list_(pa.string()))]))

    return match(text, found)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", result: str = "found", automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """``docs`` with a struct column ``result``: ``n_words``, the word ranges ``spans`` inside any window of
    ``window`` benchmark words, and the sorted ``items`` those windows come from.

    An item with fewer words is one window; an item without words (or with a null id) matches nothing, and a null or
    empty text has no words. The benchmark's size is measured first: each automaton takes about
    ``automaton_bytes`` of it, so a larger benchmark means more passes, never a larger broadcast. An
    existing column called ``result`` is replaced.
    """
    spark = docs.sparkSession
    items = benchmark.where(F.col(item_id).isNotNull() & F.col(item_text).isNotNull()).select(
        F.col(item_id).cast("string").alias("name"), F.col(item_text).alias("text")).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = total // automaton_bytes + 1
    out = docs.withColumn(result, F.lit(None).cast(FOUND))
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(groups)) == group).collect()
        automaton = WordAutomaton([(r["name"], words_of(r["text"].encode())) for r in rows], window)
        out = out.withColumn(result, _matcher(spark.sparkContext.broadcast(automaton), F.col(text), F.col(result)))
    return out


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_share: float = 0.5,
                    text: str = "text", **options) -> DataFrame:
    """``docs`` without benchmark passages: covered words are cut from the text, and a document with more
    than ``max_share`` of its words covered is left out. Untouched texts stay as they are, null included."""

    @arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for t, found in zip(texts.to_pylist(), spans.to_pylist()):
            if found:
                places = [m.span() for m in WORD.finditer(t)]
                pieces, at = [], 0
                for s in found:
                    pieces.append(t[at:places[s["first"]][0]])
                    at = places[s["end"] - 1][1]
                t = "".join([*pieces, t[at:]])
            out.append(t)
        return pa.array(out, pa.string())

    found = find_passages(docs, benchmark, window, text=text, result="_passages", **options)
    covered = F.aggregate("_passages.spans", F.lit(0), lambda n, s: n + s["end"] - s["first"])
    kept = found.where(covered <= F.col("_passages.n_words") * max_share)
    return kept.withColumn(text, cut(F.col(text), F.col("_passages.spans"))).drop("_passages")
