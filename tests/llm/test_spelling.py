"""Spelling variants against a plain comparison of all pairs of words; the words are made up for the test."""

import random
import re
from collections import Counter

import pytest

from mixgrid.llm import spelling


def one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain(counts: dict[str, int], ratio: int) -> list[tuple]:
    near = {w: [v for v in counts if v != w and one_edit(v, w)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}
    rows = []
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n, len(near[w]), counts[form[w]] if w in form else None))
    return sorted(rows)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = {"".join(draw.choice("aabcé") for _ in range(draw.choice([6, 6, 7, 8]))) for _ in range(250)}
    # One long beginning that many words share, a chain of ever rarer forms, and letters inserted between the halves.
    words |= {"counterprod" + c for c in "abcdefghijklmnopqrstuvwxyz"} | {"aaabbb", "aaaxbbb", "letters", "lettes", "lettera"}
    rows = [" ".join([w] * draw.choice([1, 2, 5, 30, 200])) for w in sorted(words)]
    chain = ["mountain " * 500, "mountaim " * 90, "mountxim " * 15, "mounyxim " * 3, "moanyxim"]
    return rows + chain + [None, "", "12 _ \n", "short", "LETTERS Letters, letters/lettersÉ", "x" * 5000, "counterproda " * 4000]


@pytest.mark.parametrize("crowded", [2, 100])
def test_same_as_comparing_all_pairs(spark, texts, monkeypatch, crowded):
    counts = Counter("".join(c.lower() if c < "\x7f" else c for c in w)
                     for t in texts for w in re.findall(r"[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 2}
    near = spelling.near_words
    monkeypatch.setattr(spelling, "near_words", lambda words: near(words, crowded=crowded))
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n long, word string").repartition(4)
    found = spelling.spelling_variants(docs, min_count=2, ratio=5)
    assert sorted(map(tuple, found.collect())) == plain(counts, 5)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("few",)], "text string")).count() == 0
