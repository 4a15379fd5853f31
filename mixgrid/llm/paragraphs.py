"""Passages that occur in several places, exactly or nearly, found by MinHash banding of paragraphs.

Texts are cut after every sentence end, and after one word in 32 (by its hash), so that long stretches
without full stops are cut too. Where a paragraph begins and ends thus depends only on the words
there, and a passage copied into the middle of another text still gives the same paragraphs. Its first and last
sentence are often cut off there, so the words around shared paragraphs are compared too, exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixgrid.llm.batches import batch_runs, map_texts
from mixgrid.llm.buckets import PLACE, placed_entries, spanning_links
from mixgrid.llm.components import components
from mixgrid.llm.storage import stored
from mixgrid.llm.words import SMALL, hash_words, text_bytes, word_places

MIX = np.uint64(0x9E3779B97F4A7C15)
BLOCK = 2048
PAIRS = 4096  # compared at once
FEW = 8  # buckets up to this size have all their pairs compared


def tune_bands(similarity: float, recall: float, rows: int) -> int:
    """Fewest bands of ``rows`` MinHashes each that catch a pair of this similarity with probability ``recall``."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity ** rows)))


def _scramble(x: np.ndarray, salt: int = 0) -> np.ndarray:
    x = (x ^ np.uint64(salt * 0x632BE59BD9B4E019 & (2 ** 64 - 1))) * MIX
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of words of each text, and the hashes of all words; the lowest bit marks the end of a paragraph."""
    data, offsets = text_bytes(texts)
    starts, ends, sizes = word_places(data, offsets)
    # Equal words are found by a quick hash of all, so that only one of each is taken out of its text.
    words = pa.array(hash_words(data, starts, ends)).dictionary_encode()
    which, one = words.indices.to_numpy(), np.zeros(len(words.dictionary), np.int64)
    one[which] = np.arange(len(which))
    lower = SMALL[data].tobytes()
    places = zip(starts[one].tolist(), ends[one].tolist())
    digests = np.fromiter((xxhash.xxh3_64_intdigest(lower[a:b]) for a, b in places), np.uint64, len(one))
    last = (data[ends[one] - 1] == ord(".")) | (digests >> np.uint64(59) == 0)
    return sizes, (digests & ~np.uint64(1) | last)[which]


def cut(texts: pa.Array, min_words: int, shingle: int) -> tuple[np.ndarray, ...]:
    """``(text, first, end, from_, to, shingles)``: the paragraphs of all texts as word ranges within
    each text, and their ranges in the array of shingle hashes."""
    sizes, hashes = word_hashes(texts)
    if len(hashes) < shingle:
        return (*[np.zeros(0, np.int64)] * 5, np.zeros(0, np.uint64))
    shingles = np.zeros(len(hashes) - shingle + 1, np.uint64)
    for j in range(shingle):
        shingles = _scramble(shingles + hashes[j:j + len(shingles)])
    last = np.cumsum(sizes)
    text_of = np.repeat(np.arange(len(texts)), sizes)
    ends = np.union1d(np.flatnonzero(hashes & np.uint64(1)) + 1, last[sizes > 0])
    starts = np.append(0, ends[:-1])
    to = ends[np.searchsorted(ends, starts, side="right")]
    whole = to - starts >= max(min_words, shingle)
    starts, to = starts[whole], to[whole]
    text = text_of[starts]
    first = starts - (last - sizes)[text]
    return text, first, first + to - starts, starts, to - shingle + 1, shingles


def band_keys(starts: np.ndarray, ends: np.ndarray, shingles: np.ndarray, bands: int, rows: int) -> list[np.ndarray]:
    """For each band, the key of every paragraph: its smallest shingle hashes under ``rows`` orders."""
    ranges = np.stack([starts, ends], axis=1).ravel()
    out = []
    for band in range(bands):
        key = np.zeros(len(starts), np.uint64)
        for row in range(rows):
            order = np.append(_scramble(shingles, 1 + band * rows + row), np.uint64(0))
            key = _scramble(key + np.minimum.reduceat(order, ranges)[::2]) if len(ranges) else key
        out.append(key)
    return out


def _keys(batch: pa.RecordBatch, bands: int, rows: int, min_words: int, shingle: int, places: bool) -> dict:
    text, first, _, starts, ends, shingles = cut(batch.column("text"), min_words, shingle)
    keys = band_keys(starts, ends, shingles, bands, rows)
    key = np.concatenate(keys).view(np.int64)
    if not places:
        return {"key": pa.array(key)}
    return {"key": pa.array(key), "doc": batch.column("doc").take(pa.array(np.tile(text, bands))),
            "first": pa.array(np.tile(first, bands).astype(np.int32))}


def _contents(batch: pa.RecordBatch, bands: int, rows: int, min_words: int, shingle: int) -> dict:
    """Paragraphs that share a band with another, with all their shingles."""
    text, first, end, starts, ends, shingles = cut(batch.column("text"), min_words, shingle)
    wanted = [set(f) for f in batch.column("firsts").to_pylist()]
    keep = np.fromiter((f in wanted[t] for t, f in zip(text.tolist(), first.tolist())), bool, len(text))
    sets = [np.sort(shingles[a:b]) for a, b in zip(starts[keep].tolist(), ends[keep].tolist())]
    sets = [np.unique(s) if (s[1:] == s[:-1]).any() else s for s in sets]
    keys = np.stack(band_keys(starts[keep], ends[keep], shingles, bands, rows), axis=1).view(np.int64)
    return {"doc": batch.column("doc").take(pa.array(text[keep])), "first": pa.array(first[keep].astype(np.int32)),
            "end": pa.array(end[keep].astype(np.int32)),
            "content": pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], pa.uint64()).cast(pa.int64(), safe=False),
            "shingles": pa.array([s.tobytes() for s in sets], pa.binary()),
            "keys": pa.array(list(keys), pa.list_(pa.int64()))}


def _links(batches, similarity: float):
    """Verified links between different paragraphs of one bucket, by exact Jaccard similarity."""
    for table, starts, ends in batch_runs(batches, PLACE, at_least=2):
        sizes, content = ends - starts, table["content"].to_numpy()
        pairs = np.concatenate([(starts[sizes == n, None, None] + np.stack(np.triu_indices(n, 1), axis=1)).reshape(-1, 2)
                                for n in range(2, FEW + 1)])
        pairs = pairs[_near(table["shingles"].combine_chunks(), pairs, similarity)]
        yield pa.RecordBatch.from_pydict({"a": pa.array(content[pairs[:, 0]]), "b": pa.array(content[pairs[:, 1]])})
        many = sizes > FEW
        yield from _bucket_links((table.slice(a, b - a) for a, b in zip(starts[many].tolist(), ends[many].tolist())), similarity)


def _near(shingles: pa.Array, pairs: np.ndarray, similarity: float) -> np.ndarray:
    """Which ``pairs`` of the sets ``shingles`` are near, many pairs at a time."""
    data, offsets = text_bytes(shingles)
    data, offsets = data.view(np.uint64), offsets // 8
    sizes, shared = np.diff(offsets), np.zeros(len(pairs), np.int64)
    for begin in range(0, len(pairs), PAIRS):
        sets = pairs[begin:begin + PAIRS].ravel()
        lengths = sizes[sets]
        places = np.arange(lengths.sum()) + np.repeat(offsets[sets] - np.cumsum(lengths) + lengths, lengths)
        pair = np.repeat(np.arange(len(sets), dtype=np.uint64) // np.uint64(2), lengths)
        # The pair's number takes the lowest bits, so a shingle that both of its sets hold stands there twice.
        mixed = np.sort(data[places] & ~np.uint64(PAIRS - 1) | pair)
        twice = mixed[1:][mixed[1:] == mixed[:-1]] & np.uint64(PAIRS - 1)
        shared[begin:begin + PAIRS] = np.bincount(twice.astype(np.int64), minlength=len(sets) // 2)
    return shared >= similarity * (sizes[pairs].sum(axis=1) - shared)


def _bucket_links(tables: Iterable[pa.Table], similarity: float) -> Iterator[pa.RecordBatch]:
    """Links that connect all near paragraphs of each bucket."""
    for table in tables:
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        sizes = np.array(list(map(len, sets)))
        starts, flat = np.cumsum(sizes) - sizes, np.concatenate(sets)

        def near(at: int, left: np.ndarray) -> np.ndarray:
            hit = np.isin(flat, sets[at]) if len(left) > len(sets) // 4 else None
            if hit is None:
                shared = np.array([np.isin(sets[i], sets[at], assume_unique=True).sum() for i in left])
            else:
                shared = np.add.reduceat(hit.astype(np.int64), starts)[left]
            return shared >= similarity * (sizes[left] + sizes[at] - shared)

        links = spanning_links(len(sets), near)
        if links:
            content, pairs = table["content"].to_numpy(), np.array(links)
            yield pa.RecordBatch.from_pydict({"a": pa.array(content[pairs[:, 0]]), "b": pa.array(content[pairs[:, 1]])})


def _surroundings(batch: pa.RecordBatch, length: int, min_words: int) -> dict:
    """``(doc, start, key)``: every run of ``length`` words around the paragraphs in ``linked``, as far as the next
    paragraph of ``min_words`` that isn't linked; runs inside linked paragraphs are left out."""
    sizes, hashes = word_hashes(batch.column("text"))
    last, total = np.cumsum(sizes), len(hashes)
    inside = np.zeros(total + 1, bool)
    for offset, end, ranges in zip((last - sizes).tolist(), last.tolist(), batch.column("linked").to_pylist()):
        for r in ranges:
            inside[min(offset + r["first"], end):min(offset + r["end"], end)] = True
    ends = np.union1d(np.flatnonzero(hashes & np.uint64(1)) + 1, last[sizes > 0]).astype(np.int64)
    starts = np.append(0, ends)[:-1]

    def beside(flags: np.ndarray) -> np.ndarray:
        return np.append(flags[1:], False) | np.append(False, flags)[:-1]

    linked = inside[starts]
    short, reached = ends - starts < min_words, linked
    while (further := reached | short & beside(reached)).sum() > reached.sum():
        reached = further
    near = np.append(0, np.cumsum(np.repeat(reached | beside(reached), ends - starts)))
    covered = np.append(0, np.cumsum(inside[:-1]))
    at = np.arange(max(total - length + 1, 0))
    text = np.repeat(np.arange(len(sizes)), sizes)[at]
    at = at[(at + length <= last[text]) & (near[at + length] - near[at] == length) & (covered[at + length] - covered[at] < length)]
    key = np.zeros(len(at), np.uint64)
    for j in range(length):
        key = _scramble(key + hashes[at + j])
    text = np.searchsorted(last, at, side="right")
    return {"doc": batch.column("doc").take(pa.array(text)), "start": pa.array((at - (last - sizes)[text]).astype(np.int32)),
            "key": pa.array(key.view(np.int64))}


def shared_stretches(texts: DataFrame, copies: DataFrame, length: int, min_words: int) -> DataFrame:
    """``(doc_id, first_word, end_word, passage_id, removed)``: stretches of at least ``length`` words around the
    paragraphs ``copies`` that other documents hold word for word."""
    linked = copies.groupBy("doc").agg(F.collect_set(F.struct("first", "end")).alias("linked"))
    runs = stored(map_texts(texts.join(linked, "doc"), partial(_surroundings, length=length, min_words=min_words),
                            "doc long, start int, key long"))
    shared = stored(runs.groupBy("key").agg(F.count_distinct("doc").alias("n"), F.min("doc").alias("keeper")).where("n > 1"))
    by_place = Window.partitionBy("doc").orderBy("start")
    # Runs that follow each other, in as many documents, make one stretch.
    follows = ((F.col("start") - F.lag("start").over(by_place) == 1) & (F.col("n") == F.lag("n").over(by_place))
               & (F.col("keeper") == F.lag("keeper").over(by_place)))
    return (runs.join(shared, "key").repartition("doc").distinct().withColumn("new", (~F.coalesce(follows, F.lit(False))).cast("int"))
            .withColumn("stretch", F.sum("new").over(by_place)).groupBy("doc", "stretch", "keeper")
            .agg(F.min("start").alias("first_word"), (F.max("start") + length).alias("end_word"), F.min("key").alias("passage_id"))
            .select(F.col("doc").alias("doc_id"), "first_word", "end_word", "passage_id", (F.col("doc") > F.col("keeper")).alias("removed")))


def repeated_passages(docs: DataFrame, similarity: float = 0.8, shingle: int = 5, min_words: int = 6, recall: float = 0.99,
                      rows: int = 1, passage_words: int = 25, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, first_word, end_word, passage_id, removed)``: every paragraph that occurs in more than one document,
    within a passage of at least ``passage_words`` such words, and every stretch of that length around such paragraphs
    that documents share word for word, parts of sentences included. Stretches can overlap paragraphs.

    Paragraphs are linked at a Jaccard similarity of ``similarity`` over their ``shingle``-word shingles, and
    ``passage_id`` names the connected component. All of its occurrences are ``removed`` except those in the
    smallest document id. Words are counted from 0 in the whole text, split at blanks; ``end_word`` is
    exclusive. Null texts and ids, and texts shorter than ``min_words``, give no rows; rows that repeat an id are one document.
    """
    bands = tune_bands(similarity, recall, rows)
    options = {"bands": bands, "rows": rows, "min_words": max(min_words, shingle), "shingle": shingle}
    texts = docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull()).select(
        F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    shared = stored(map_texts(texts.select("text"), partial(_keys, places=False, **options), "key long")
                    .groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    places = map_texts(texts, partial(_keys, places=True, **options), "key long, doc long, first int")
    firsts = places.join(shared, "key").groupBy("doc").agg(F.collect_set("first").alias("firsts"))
    found = stored(map_texts(texts.join(stored(firsts), "doc"), partial(_contents, **options),
                             "doc long, first int, end int, content long, shingles binary, keys array<long>"))
    entries = (found.dropDuplicates(["content"]).select("content", "shingles", F.posexplode("keys").alias("part", "key")))
    links = placed_entries(entries, "content", BLOCK).mapInArrow(partial(_links, similarity=similarity), "a long, b long")
    roots = stored(components(links)).withColumnRenamed("node", "content")
    named = (found.select("doc", "first", "end", "content").distinct().join(roots, "content", "left")
             .withColumn("passage_id", F.coalesce("root", "content")))
    spread = stored(named.groupBy("passage_id").agg(F.count_distinct("doc").alias("n"), F.min("doc").alias("keeper"))
                    .where("n > 1"))
    copies = stored(named.join(spread, "passage_id"))
    stretches = shared_stretches(texts, copies, passage_words, min_words)
    # Neighbouring paragraphs, short sentences between them included, make one passage.
    by_place = Window.partitionBy("doc").orderBy("first")
    gap = F.col("first") - F.lag("end").over(by_place)
    passage = Window.partitionBy("doc", "run")
    copies = (copies.withColumn("new", F.coalesce(gap >= min_words, F.lit(True)).cast("int"))
              .withColumn("run", F.sum("new").over(by_place))
              .withColumn("length", F.max("end").over(passage) - F.min("first").over(passage)))
    return copies.where(F.col("length") >= passage_words).select(
        F.col("doc").alias("doc_id"), F.col("first").alias("first_word"), F.col("end").alias("end_word"), "passage_id",
        (F.col("doc") > F.col("keeper")).alias("removed")).unionByName(stretches)
