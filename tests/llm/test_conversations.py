"""The prefix trie against one built turn by turn; the chat turns are made up for the test."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from mixgrid.llm import conversations


def plain_trie(convs: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, below = defaultdict(list), defaultdict(list)
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    for path in members:
        if path:
            below[path[:-1]].append(path)
    leaves, saved, rows = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves[path] = sum(leaves[k] for k in below[path]) or 1
        saved[path] = (len(members[path]) - 1) * words + sum(saved[k] for k in below[path])
        ends = ",".join(str(c) for c in sorted(members[path]) if len(convs[c]) == len(path))
        rows.append((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
                     len(below[path]), leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def convs():
    draw = random.Random(11)
    made = {i: [(draw.choice(["user", "bot"]), draw.choice(["a b", "c", ""])) for _ in range(draw.randrange(9))] for i in range(60)}
    long = [("user", f"turn {i} of many") for i in range(41)]
    made |= {9000 + 3 * i: long for i in range(1500)} | {100: long[:40], 101: long[:17] + [("bot", "x")] * 9, 102: long + long}
    return made | {200: [("bot", "word " * 20000)], 201: [], 5_000_000: []}


@pytest.mark.parametrize("block", [1, 3, 8])
def test_same_as_turn_by_turn(spark, convs, block):
    rows = [(c, i, r, t, 0) for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path int").repartition(5)
    everyone = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    found = conversations.prefix_trie(turns, everyone, block=block)
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(convs)


def test_nulls_repeats_and_no_rows(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (1, 0, None, None), (2, 5, "user", "first"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    expected = plain_trie({1: [("user", "first"), ("", ""), ("", "")], 2: [("user", "first")]})
    assert sorted(map(tuple, conversations.prefix_trie(turns).collect()), key=str) == expected
    assert conversations.prefix_trie(turns.where("false")).count() == 0
