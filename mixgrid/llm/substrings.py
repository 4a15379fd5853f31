"""Long byte strings that occur more than once anywhere in a corpus, found by parsing it into phrases.

A rolling hash triggers the cuts: every window of ``length`` bytes has a smallest hash among the
``TRIGGER``-byte strings in it, and successive windows with the same smallest hash form a phrase.
Equal windows thus always fall into phrases with the same trigger, wherever they stand, and a phrase
whose trigger occurs once needs no further look. The dictionary of shared triggers says which
phrases are copies as a whole; only where copies begin or end are single windows compared, and one
phrase then stands in for all its copies.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixgrid.llm.batches import byte_texts, map_texts
from mixgrid.llm.storage import stored

TRIGGER = 48
SEGMENT = 1 << 18  # windows of a long text handled at a time
SPAN = SEGMENT + (1 << 16)
BASE = 0x2545F4914F6CDD1D
CODES = np.random.default_rng(20).integers(1, 2 ** 63, 256, dtype=np.uint64)
with np.errstate(over="ignore"):
    POWERS = np.cumprod(np.append(np.uint64(1), np.full(SPAN, BASE, np.uint64)), dtype=np.uint64)
    INVERSES = np.cumprod(np.append(np.uint64(1), np.full(SPAN, pow(BASE, -1, 2 ** 64), np.uint64)), dtype=np.uint64)


def _prefix(data: bytes) -> np.ndarray:
    """Running sums from which the hash of any range of ``data`` follows."""
    codes = CODES[np.frombuffer(data, np.uint8)]
    return np.append(np.uint64(0), np.cumsum(codes * POWERS[:len(data)], dtype=np.uint64))


def _hash(sums: np.ndarray, first, end) -> np.ndarray:
    """Hashes of the byte ranges ``[first, end)``, well mixed."""
    x = (sums[end] - sums[first]) * INVERSES[first]
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def _loops(hashes: np.ndarray, smallest: np.ndarray, width: int) -> np.ndarray:
    """Triggers that stand twice in a row, so that a phrase may hold equal windows of its own."""
    edge = np.zeros(width - 1, np.uint64)
    largest, reach = np.concatenate((edge, smallest, edge)), 1
    while 2 * reach <= width:
        largest = np.maximum(largest[:-reach], largest[reach:])
        reach *= 2
    largest = np.maximum(largest[:len(hashes)], largest[width - reach:width - reach + len(hashes)])
    used = hashes[hashes == largest]  # the smallest of some window that holds them
    return used[1:][used[1:] == used[:-1]]


def phrases(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """``(trigger, content, first, count)`` of every phrase: its windows start at ``first`` to ``first + count - 1``,
    and ``content`` is the hash of all bytes these cover. A text shorter than ``length`` has none.

    A phrase that repeats its trigger inside gets a second entry without windows and with other
    content, which has its own windows compared as well."""
    found = []
    for low in range(0, len(data) - length + 1, SEGMENT):
        part = data[low:low + SEGMENT + length - 1]
        sums, windows, width = _prefix(part), len(part) - length + 1, length - TRIGGER + 1
        at = np.arange(len(part) - TRIGGER + 1)
        hashes = _hash(sums, at, at + TRIGGER)
        smallest, reach = hashes, 1
        while 2 * reach <= width:
            smallest = np.minimum(smallest[:-reach], smallest[reach:])
            reach *= 2
        smallest = np.minimum(smallest[:windows], smallest[width - reach:width - reach + windows])
        first = np.append(0, np.flatnonzero(smallest[1:] != smallest[:-1]) + 1)
        count = np.diff(np.append(first, windows))
        content = _hash(sums, first, first + count - 1 + length) + count.astype(np.uint64)
        found.append((smallest[first], content, first + low, count))
        loops = _loops(hashes, smallest, width)
        if len(loops):
            again = np.isin(smallest[first], loops)
            found.append((smallest[first][again], content[again] + np.uint64(1), first[again] + low, count[again] * 0))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2


def _longs(x: np.ndarray) -> pa.Array:
    return pa.array(x.astype(np.uint64).view(np.int64))


def _parse(batch: pa.RecordBatch, length: int) -> dict:
    parts = [phrases(t, length) for t in byte_texts(batch.column("text"))]
    rows = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
    trigger, content, first, count = (np.concatenate(c) for c in zip(*parts))
    return {"row": batch.column("row").take(pa.array(rows)), "trigger": _longs(trigger), "content": _longs(content),
            "first": _longs(first), "count": _longs(count)}


def _open_windows(batch: pa.RecordBatch, length: int, copies: bool) -> dict:
    """Every window of the phrases to compare: their trigger also stands in other surroundings.

    ``copies`` adds those phrases that stand in for others like them, which repeat as a whole."""
    rows, grams, starts = [], [], []
    for i, (t, found) in enumerate(zip(byte_texts(batch.column("text")), batch.column("phrases").to_pylist())):
        for low in range(0, len(t) - length + 1, SEGMENT):
            mine = [p for p in found if p["compared"] and (copies or not p["whole"]) and low <= p["first"] < low + SEGMENT]
            if mine:
                at = np.concatenate([np.arange(p["first"], p["first"] + p["count"]) for p in mine]) - low
                sums = _prefix(t[low:low + SEGMENT + length - 1])
                grams.append(_hash(sums, at, at + length))
                starts.append(at + low)
                rows.append(np.full(len(at), i))
    none = [np.zeros(0, np.int64)]
    return {"row": batch.column("row").take(pa.array(np.concatenate(rows or none))),
            "gram": _longs(np.concatenate(grams or none)), "start": _longs(np.concatenate(starts or none))}


def _spans(batch: pa.RecordBatch, length: int) -> dict:
    """Maximal byte ranges covered by repeated windows."""
    out = []
    for found, single in zip(batch.column("phrases").to_pylist(), batch.column("starts").to_pylist()):
        first = [p["first"] for p in found if p["whole"]] + (single or [])
        last = [p["first"] + p["count"] - 1 for p in found if p["whole"]] + (single or [])
        spans: list[list[int]] = []
        for a, b in sorted(zip(first, last)):
            if spans and a <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], b + length)
            else:
                spans.append([a, b + length])
        out.append([{"first": a, "end": b} for a, b in spans])
    kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
    return {"row": batch.column("row"), "text": batch.column("text"), "spans": pa.array(out, kind)}


def repeated_spans(texts: DataFrame, length: int = 200) -> DataFrame:
    """``(row, text, spans)``: for each text with any, the byte ranges covered by strings of ``length`` bytes
    that also start elsewhere in the corpus, the same text included.

    ``texts`` has columns ``row`` (a number that only equal texts share) and ``text``. Overlapping
    repeats count, matches don't cross texts, and null, empty and short texts have none.
    """
    parse = partial(_parse, length=length)
    kinds = "row long, trigger long, content long, first long, count long"
    shared = stored(map_texts(texts, parse, kinds).groupBy("trigger")
                    .agg(F.count(F.lit(1)).alias("n"), (F.min("content") == F.max("content")).alias("whole"))
                    .where("n > 1").drop("n"))
    found = stored(map_texts(texts, parse, kinds).join(shared, "trigger"))
    copied = stored(found.where("not whole").groupBy("trigger", "content")
                    .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "first")).alias("leader"))
                    .where("n > 1").drop("n"))
    copy = F.col("leader").isNotNull()
    compared = ~F.col("whole") & (~copy | (F.struct("row", "first") == F.col("leader")))
    phrase = F.struct("first", "count", (F.col("whole") | copy).alias("whole"), compared.alias("compared"))
    found = found.join(copied, ["trigger", "content"], "left").groupBy("row").agg(F.collect_set(phrase).alias("phrases"))
    held = stored(texts.join(stored(found), "row"))
    every, single = (map_texts(held, partial(_open_windows, length=length, copies=copies), "row long, gram long, start long")
                     for copies in (True, False))
    twice = stored(every.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    starts = single.join(twice, "gram").groupBy("row").agg(F.collect_set("start").alias("starts"))
    kind = "row long, text string, spans array<struct<first long, end long>>"
    return map_texts(held.join(starts, "row", "left"), partial(_spans, length=length), kind).where(F.size("spans") > 0)


def _kept(batch: pa.RecordBatch) -> dict:
    texts = []
    for t, spans in zip(byte_texts(batch.column("text")), batch.column("spans").to_pylist()):
        at, pieces = 0, []
        for s in spans:
            pieces.append(t[at:s["first"]])
            at = s["end"]
        texts.append(b"".join([*pieces, t[at:]]))
    return {"row": batch.column("row"), "spans": batch.column("spans"), "kept": pa.array(texts, pa.binary())}


def remove_spans(spans: DataFrame) -> DataFrame:
    """``(row, spans, kept)``: the bytes that remain of every text of :func:`repeated_spans`."""
    return map_texts(spans, _kept, "row long, spans array<struct<first long, end long>>, kept binary")
