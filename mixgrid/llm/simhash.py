"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within ``max_bits`` differing bits are found by a generalised pigeonhole rule: the 64
bits are split into parts, part ``i`` gets a threshold ``t_i`` with ``sum(t_i + 1) = max_bits + 1``,
and two fingerprints that close must differ in at most ``t_i`` bits of some part ``i``. Bits that
vary together share a part, and the number of parts and the thresholds are chosen by dynamic
programming on the estimated work, which depends on how many fingerprints there are.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixgrid.llm.batches import byte_texts, key_runs, map_texts
from mixgrid.llm.buckets import PLACE, placed_entries, spanning_links
from mixgrid.llm.components import components
from mixgrid.llm.storage import stored

BITS = 64
CHUNK = 1 << 14
#: Entries of one bucket compared in one piece; larger buckets are cut into pairs of blocks.
BLOCK = 4096


def fingerprint(text: bytes, shingle: int = 4, seed: int = 42) -> int:
    """SimHash of a UTF-8 text: bit ``i`` is 1 if set in over half of the XXH64 hashes of its shingles.

    Words are runs of non-blank bytes after lower-casing A-Z. A text with fewer words than
    ``shingle`` is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, np.int64)
    total = len(words) - width + 1
    for low in range(0, total, CHUNK):
        high = min(low + CHUNK, total)
        spans = zip(starts[low:high].tolist(), ends[low + width - 1:high + width - 1].tolist())
        hashes = np.fromiter((digest(joined[s:e], seed) for s, e in spans), np.uint64, high - low)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > total, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 4, doc_id: str = "doc_id", text: str = "text", *carried: str) -> DataFrame:
    """``(doc_id, fp, *carried)`` with the fingerprint's 64 bits as a signed long. Null texts count as empty.

    ``carried`` names columns of longs to keep.
    """

    def run(batch):
        fps = [fingerprint(t, shingle) for t in byte_texts(batch.column(1))]
        return {"doc_id": batch.column(0), "fp": pa.array(np.array(fps, np.uint64).view(np.int64)),
                **{c: batch.column(c) for c in carried}}

    return map_texts(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), *carried), run,
                     ", ".join(f"{c} long" for c in ("doc_id", "fp", *carried)))


def bit_statistics(fps: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and, for each pair of bits, how many have both set (64 x 64, over all rows)."""

    def run(batches):
        total, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for low in range(0, len(values), CHUNK):
                part = np.ascontiguousarray(values[low:low + CHUNK])
                bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
                both += bits.T @ bits
            total += len(values)
        yield pa.RecordBatch.from_pydict({"i": pa.array(np.arange(BITS * BITS + 1), pa.int32()),
                                          "n": pa.array(np.append(both.ravel(), total).astype(np.int64))})

    rows = fps.select("fp").mapInArrow(run, "i int, n long").groupBy("i").agg(F.sum("n").alias("n")).collect()
    flat = np.zeros(BITS * BITS + 1)
    for r in rows:  # 4,097 rows at any corpus size
        flat[r["i"]] = r["n"]
    return int(flat[-1]), flat[:-1].reshape(BITS, BITS)


def group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` near-equal groups, gathering bits that vary together."""
    left, groups = set(range(BITS)), []
    for i in range(parts):
        size = BITS // parts + (i < BITS % parts)
        group = [min(left)]
        left.discard(group[0])
        while len(group) < size:
            best = max(sorted(left), key=lambda b: correlation[b, group].sum())
            group.append(best)
            left.discard(best)
        groups.append(sorted(group))
    return groups


def plan_parts(count: int, both: np.ndarray, max_bits: int) -> list[tuple[list[int], int]]:
    """``(bits, threshold)`` of every part to probe, for the least estimated work over ``count`` rows.

    The work of a part is its probes plus the pairs that agree within its threshold, estimated from
    the share of set bits. For each number of parts, thresholds are allocated by dynamic programming.
    """
    share = np.diag(both) / max(count, 1)
    spread = np.sqrt(np.clip(share * (1 - share), 1e-9, None))
    correlation = np.abs(both / max(count, 1) - np.outer(share, share)) / np.outer(spread, spread)
    differ = np.clip(2 * share * (1 - share), 1e-6, 0.5)
    best: tuple[float, list] = (np.inf, [])
    for parts in range(1, max_bits + 2):
        groups = group_bits(correlation, parts)
        table = {0: (0.0, [])}
        for group in groups:
            near = np.zeros(max_bits + 1)  # chance that two rows differ in exactly d bits of the group
            near[0] = 1
            for b in group:
                near[1:] = near[1:] * (1 - differ[b]) + near[:-1] * differ[b]
                near[0] *= 1 - differ[b]
            step = {}
            for used, (cost, chosen) in table.items():
                for units in range(max_bits + 2 - used):
                    t = units - 1
                    probes = sum(comb(len(group), d) for d in range(t + 1))
                    # A probe row is shuffled; a candidate pair is one vectorised comparison.
                    work = cost + (count * probes * 200.0 + count * count / 2 * near[:t + 1].sum() if units else 0)
                    if used + units not in step or work < step[used + units][0]:
                        step[used + units] = (work, [*chosen, t])
            table = step
        cost, thresholds = table[max_bits + 1]
        if cost < best[0]:
            best = cost, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]
    return best[1]


def _bucket_entries(fps: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """``(part, key, fp, own)``: every fingerprint under its own key of each part and, where the part
    has a threshold, under each key that many bits away (``own`` false)."""
    masks = [np.uint64(sum(1 << b for b in bits)) for bits, _ in plan]
    flips = [np.array([sum(1 << b for b in c) for d in range(t + 1) for c in combinations(bits, d)], np.uint64)
             for bits, t in plan]

    def run(batches):
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for low in range(0, len(values), CHUNK):
                part = values[low:low + CHUNK]
                for i, (mask, flip) in enumerate(zip(masks, flips)):
                    for f in flip:
                        yield pa.RecordBatch.from_pydict({
                            "part": pa.array(np.full(len(part), i, np.int32)),
                            "key": pa.array(((part & mask) ^ f).view(np.int64)), "fp": pa.array(part.view(np.int64)),
                            "own": pa.array(np.full(len(part), f == 0))})

    return fps.select("fp").mapInArrow(run, "part int, key long, fp long, own boolean")


def near_links(fps: DataFrame, max_bits: int = 4, block: int = BLOCK) -> DataFrame:
    """``(a, b)``: verified links between distinct fingerprints (column ``fp``) that connect exactly
    those reachable through steps of at most ``max_bits`` differing bits."""
    entries = _bucket_entries(fps, plan_parts(*bit_statistics(fps), max_bits))
    def run(batches):
        for table in key_runs(batches, PLACE, at_least=2):
            values = table["fp"].to_numpy().astype(np.int64).view(np.uint64)
            own = table["own"].to_numpy()
            if len(values) <= 256:
                near = np.bitwise_count(values[:, None] ^ values[None, :]) <= max_bits
                if np.count_nonzero(near) == len(values):
                    continue
            # Two entries away from their own keys aren't compared: this bucket is not theirs to meet in.
            links = spanning_links(len(values), lambda at, left: (
                np.bitwise_count(values[left] ^ values[at]) <= max_bits) & (own[left] | own[at]))
            if links:
                pairs = np.array(links)
                yield pa.RecordBatch.from_pydict({"a": pa.array(values[pairs[:, 0]].view(np.int64)),
                                                  "b": pa.array(values[pairs[:, 1]].view(np.int64))})

    return placed_entries(entries, "fp", block).mapInArrow(run, "a long, b long")


def _groups(fps: DataFrame, max_bits: int) -> DataFrame:
    """``(fp, root, component_id)``: the group of every distinct fingerprint and the smallest id in that group."""
    distinct = stored(fps.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = stored(components(near_links(distinct, max_bits)))
    grouped = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return stored(grouped.join(smallest, "root").select("fp", "root", "component_id"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable through fingerprints at most ``max_bits`` apart.
    Null, empty and blank texts have fingerprint zero and are linked like any other. Repeated rows
    stay repeated; a null id is kept but never names a component unless all its members are null.
    Other columns are ignored.
    """
    fps = stored(fingerprints(docs, shingle, doc_id, text))
    return fps.join(_groups(fps, max_bits), "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near copies: the one with the smallest id, then the smallest text hash.

    Rows are told apart by id and text, so different texts that share an id, or have none, each stand
    for themselves. A row without an id is kept only if no other row of its group has one.
    """
    keyed = docs.withColumn("_text_hash", F.xxhash64(text))
    fps = stored(fingerprints(keyed, shingle, doc_id, text, "_text_hash"))
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("id"), F.col("_text_hash").alias("hash")))
    kept = (fps.join(_groups(fps, max_bits), "fp").groupBy("root").agg(first.alias("first"))
            .select(F.col("first.id").alias("_kept_id"), F.col("first.hash").alias("_kept_hash")))
    same = keyed[doc_id].cast("long").eqNullSafe(kept["_kept_id"]) & (keyed["_text_hash"] == kept["_kept_hash"])
    return keyed.join(kept, same, "left_semi").dropDuplicates([doc_id, "_text_hash"]).drop("_text_hash")
