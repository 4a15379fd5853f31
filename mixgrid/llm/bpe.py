"""Byte-level BPE: texts to token ids and back, by recursive queries over token-position rows.

Each task keeps a DuckDB connection with the merge table. A word starts as one row per pair of
neighbouring bytes; every step of the recursion joins the pairs with the merges and contracts the
word's leftmost pair of least rank, until no pair of the word merges. Only words that the task hasn't
met yet are encoded, so its work grows with its distinct words.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# How the vocabulary's texts were cut into words.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LONG = 64
KNOWN_WORDS = 800_000
BLOCK_BYTES = 1 << 19
STEP_ROWS = 1 << 22

# ``tokens(w, i, t)``: token t at place i of word w. A row of ``state`` is a pair of neighbours, with -1
# beyond both ends, so that a contraction touches only the rows beside it.
ENCODE_SQL = """
WITH RECURSIVE state(step, w, i, l, r) AS (
  SELECT 0, w, i, lag(t, 1, -1) OVER (PARTITION BY w ORDER BY i), t
  FROM (SELECT w, i, t FROM tokens UNION ALL SELECT w, max(i) + 1, -1 FROM tokens GROUP BY w)
  UNION ALL
  (WITH least AS (SELECT w, min(m::BIGINT * 1000 + i) AS code FROM state JOIN merges USING (l, r) GROUP BY w),
   best AS (SELECT w, (code // 1000)::INT AS m, (code % 1000)::INT AS place FROM least)
   SELECT step + 1, w, CASE WHEN i > place THEN i - 1 ELSE i END,
          CASE WHEN i = place + 1 THEN m ELSE l END, CASE WHEN i = place - 1 THEN m ELSE r END
   FROM state JOIN best USING (w) WHERE i <> place)
)
SELECT w, r AS t FROM state JOIN (SELECT w, max(step) AS step FROM state GROUP BY w) USING (w, step) WHERE r >= 0 ORDER BY w, i
"""

# The same for long words: a step contracts all pairs of the least rank that don't overlap, and steps are limited.
ENCODE_LONG_SQL = """
WITH RECURSIVE state(step, w, i, t) AS (
  SELECT 0, w, i, t FROM tokens
  UNION ALL
  (WITH pairs AS (SELECT *, lead(t) OVER (PARTITION BY w ORDER BY i) AS n FROM state WHERE step < $steps),
   ranked AS (SELECT p.*, m, min(m) OVER (PARTITION BY w) AS best FROM pairs p LEFT JOIN merges ON l = t AND r = n),
   runs AS (SELECT *, coalesce(m = best, false) AS hit, i - row_number() OVER (PARTITION BY w, m = best ORDER BY i) AS run
            FROM ranked WHERE best IS NOT NULL),
   marked AS (SELECT *, hit AND row_number() OVER (PARTITION BY w, hit, run ORDER BY i) % 2 = 1 AS joins FROM runs),
   kept AS (SELECT *, lag(joins, 1, false) OVER (PARTITION BY w ORDER BY i) AS gone FROM marked)
   SELECT step + 1, w, (row_number() OVER (PARTITION BY w ORDER BY i) - 1)::INT, CASE WHEN joins THEN m ELSE t END
   FROM kept WHERE NOT gone)
)
SELECT w, i, t, step FROM state QUALIFY step = max(step) OVER (PARTITION BY w) ORDER BY w, i
"""

DECODE_SQL = "SELECT doc, array_to_string(list(piece ORDER BY i), '') AS text FROM ids JOIN pieces USING (t) GROUP BY doc"


def ranks_file(path: str | None = None) -> str:
    """``path``, or ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``. Every machine must be able to read it."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Vocabulary:
    """The merges and pieces of a rank file as DuckDB tables, and the ids of words met so far."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        splits = [(self.ranks.get(t[:i]), self.ranks.get(t[i:]), rank) for t, rank in self.ranks.items() for i in range(1, len(t))]
        merges = np.array([s for s in splits if None not in s], np.int32).reshape(-1, 3)
        self.together = np.zeros((256, 256), bool)  # neighbouring bytes that some token holds
        for token in self.ranks:
            self.together[list(token[:-1]), list(token[1:])] = True
        self.known: dict[str, bytes] = {}
        self.con = duckdb.connect(config={"threads": 1})
        self._load("merges", l=merges[:, 0], r=merges[:, 1], m=merges[:, 2])
        # Bytes as characters of the same number: pieces needn't be whole characters.
        self._load("pieces", t=np.fromiter(self.ranks.values(), np.int32), piece=[t.decode("latin-1") for t in self.ranks])

    def _load(self, name: str, **columns) -> None:
        self.con.register("incoming", pa.table(columns))
        self.con.sql(f"CREATE TABLE {name} AS FROM incoming")

    def _query(self, sql: str, name: str, params: dict | None = None, **columns) -> pa.Table:
        self.con.register(name, pa.table(columns))
        return self.con.sql(sql, params=params).to_arrow_table()

    def _parts(self, words: list[bytes]) -> tuple[list[bytes], np.ndarray]:
        """``words`` cut where no token holds both neighbours, and the number of parts of each word."""
        data = b"".join(words)
        flat, ends = np.frombuffer(data, np.uint8), np.cumsum([len(w) for w in words])
        cut = np.append(~self.together[flat[:-1], flat[1:]], True)
        cut[ends - 1] = True
        stops = np.flatnonzero(cut) + 1
        counts = np.diff(np.searchsorted(stops, ends, side="right"), prepend=0)
        return [data[a:b] for a, b in zip(np.append(0, stops[:-1]).tolist(), stops.tolist())], counts

    def _contract(self, parts: list[bytes]) -> dict[bytes, bytes]:
        """Ids of every part, as 32-bit integers."""
        found = {}
        for long in (False, True):
            some = [p for p in parts if (len(p) > LONG) == long]
            if not some:
                continue
            lengths = np.array([len(p) for p in some])
            w = np.repeat(np.arange(len(some), dtype=np.int32), lengths)
            i = (np.arange(len(w)) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.int32)
            t = self.byte_ids[np.frombuffer(b"".join(some), np.uint8)]
            if long:
                steps = 0
                while len(w) and steps is not None:
                    limit = max(1, STEP_ROWS // len(w))
                    out = self._query(ENCODE_LONG_SQL, "tokens", {"steps": limit}, w=w, i=i, t=t)
                    w, i, t = (out[c].to_numpy() for c in ("w", "i", "t"))
                    steps = limit if out["step"].to_numpy().max() == limit else None
            else:
                out = self._query(ENCODE_SQL, "tokens", w=w, i=i, t=t)
                w, t = out["w"].to_numpy(), out["t"].to_numpy()
            ids, stops = t.astype(np.int32).tobytes(), np.searchsorted(w, np.arange(len(some)), side="right") * 4
            found |= {p: ids[a:b] for p, a, b in zip(some, [0, *stops.tolist()], stops.tolist())}
        return found

    def learn(self, words: list[str]) -> None:
        """Adds the ids of new ``words`` to ``known``."""
        for start, stop in _blocks(words):
            block = words[start:stop]
            parts, counts = self._parts([w.encode() for w in block])
            ids = self._contract(list(dict.fromkeys(parts)))
            at = iter(parts)
            for word, n in zip(block, counts.tolist()):
                self.known[word] = b"".join(ids[next(at)] for _ in range(n))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of every text."""
        word_list, picks, counts = _coded(map(SPLIT.findall, texts))
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self.learn([w for w in word_list if w not in self.known])
        ids = [self.known[w] for w in word_list]
        stops = np.cumsum([0, *map(len, ids)]) // 4
        of_words = pa.ListArray.from_arrays(pa.array(stops, pa.int32()), np.frombuffer(b"".join(ids), np.int32))
        return _joined(of_words, picks, counts)

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """The bytes of every list of ids."""
        lengths = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        doc = np.repeat(np.arange(len(ids), dtype=np.int32), lengths)
        rows = self._query(DECODE_SQL, "ids", doc=doc, i=np.arange(len(doc)), t=ids.flatten())
        texts = [b""] * len(ids)
        for at, text in zip(rows["doc"].to_pylist(), rows["text"].to_pylist()):
            texts[at] = text.encode("latin-1")
        return texts


def _blocks(words: list[str]) -> Iterator[tuple[int, int]]:
    """Runs of ``words`` of about ``BLOCK_BYTES`` each."""
    block = np.cumsum([len(w) for w in words]) // BLOCK_BYTES if words else np.zeros(0)
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(words)]
    return ((a, b) for a, b in zip(cuts, cuts[1:]) if b > a)


def _coded(rows: Iterable[list[str]]) -> tuple[list[str], pa.Array, list[int]]:
    """The distinct strings of all rows, the number of each string in them, and the length of every row."""
    numbers: defaultdict[str, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    picks, counts = array("i"), []
    for row in rows:
        picks.extend(map(numbers.__getitem__, row))
        counts.append(len(row))
    return list(numbers), pa.array(np.frombuffer(picks, np.int32)), counts


def _joined(lists: pa.ListArray, picks: pa.Array, counts: list[int]) -> pa.ListArray:
    """For every row of ``counts`` strings, the lists picked for them, one after another."""
    taken = lists.take(picks)
    return pa.ListArray.from_arrays(taken.offsets.take(pa.array(np.cumsum([0, *counts]))), taken.values)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a rank file, loaded once in each Python worker."""
    return Vocabulary(path)


def encode(text: Column | str, path: str | None = None) -> Column:
    """Token ids of a text column, as ``array<int>``; null and empty texts have none.

    Strings of special tokens are ordinary text. ``path`` names the rank file (see ``ranks_file``).
    """
    path = ranks_file(path)

    @arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        return vocabulary(path).encode([t or "" for t in texts.to_pylist()])

    return ids_of(text)


def decode(ids: Column | str, path: str | None = None) -> Column:
    """The bytes that a column of token ids stands for; null and empty lists give no bytes.

    Ids cut off inside a character give the first bytes of that character, so the result is binary. Ids
    that the vocabulary lacks are an error.
    """
    path = ranks_file(path)

    @arrow_udf("binary")
    def bytes_of(lists: pa.Array) -> pa.Array:
        return pa.array(vocabulary(path).decode(lists), pa.binary())

    return bytes_of(F.coalesce(ids, F.array().cast("array<int>")))


def round_trip(text: Column | str, path: str | None = None) -> Column:
    """``struct<ids, decoded>``: the token ids of a text column as from ``encode``, and what ``decode`` makes of them.

    Both come from one step, so a task holds a single vocabulary and the ids aren't sent back to be decoded.
    """
    path = ranks_file(path)

    @arrow_udf("struct<ids: array<int>, decoded: binary>")
    def both(texts: pa.Array) -> pa.Array:
        words = vocabulary(path)
        ids = words.encode([t or "" for t in texts.to_pylist()])
        return pa.StructArray.from_arrays([ids, pa.array(words.decode(ids), pa.binary())], ["ids", "decoded"])

    return both(text)
