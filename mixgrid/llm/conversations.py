"""Prefix trie of conversations: which openings they share, and what storing those once would save.

Conversations are first grouped by digests of whole blocks of turns. Only where a group goes on with
different blocks are those cut into turns, to find how far their openings agree. Texts are read once, for
their digests, and never shuffled.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixgrid.llm.storage import stored

ROOT = bytes(16)
IDS_PER_PIECE = 4096


def _openings(batches, block: int):
    """Blocks of turns of a stream sorted by conversation, with the digest of everything up to each turn."""
    names = ["conv_id", "depth", "above", "path", "paths", "words", "ended"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.bool_()]
    current, depth, above, paths, words = None, 0, ROOT, [], []
    rows: list[tuple] = []

    def close(ended: bool) -> None:
        if paths:
            rows.append((current, depth - len(paths), above, paths[-1], paths, words, ended))

    for batch in batches:
        for conv, turn, n in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn_digest", "n_words"))):
            if conv != current:
                close(True)
                current, depth, above, paths, words = conv, 0, ROOT, [], []
            elif len(paths) == block:
                close(False)
                above, paths, words = paths[-1], [], []
            paths.append(xxhash.xxh3_128_digest((paths[-1] if paths else above) + turn))
            words.append(n)
            depth += 1
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
            rows = []
    close(True)
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def opening_blocks(turns: DataFrame, block: int) -> DataFrame:
    """One row per conversation and block of ``block`` turns: its first ``depth``, the digests ``paths`` of the
    conversation up to each of its turns (the last is ``path``, that before the block is ``above``), and words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", F.unhex(F.md5(F.concat(F.char_length(role), F.lit(":"), role, text))).alias("turn_digest"),
                        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("n_words"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "turn_digest")
    return ordered.mapInArrow(lambda batches: _openings(batches, block),
                              "conv_id long, depth long, above binary, path binary, paths array<binary>, words array<long>, ended boolean")


def _nodes(blocks: DataFrame) -> DataFrame:
    """``(path, parent, depth, conv_id, n_convs, words)`` for every distinct opening of at least one turn."""
    distinct = stored(blocks.groupBy("path").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *(F.first(c).alias(c) for c in ("above", "depth", "paths", "words"))))
    alone = stored(distinct.groupBy("above").agg(F.count(F.lit(1)).alias("n")).where("n = 1").select("above", F.lit(True).alias("alone")))
    turn = F.posexplode(F.arrays_zip("paths", "words", F.concat(F.array("above"), F.col("paths")).alias("parents")))
    cut = (distinct.join(alone, "above", "left").select("conv_id", "n_convs", "depth", "alone", turn.alias("at", "turn"))
           .select("turn.paths", "turn.words", "turn.parents", "alone", "conv_id", "n_convs", (F.col("depth") + F.col("at") + 1).alias("depth"))
           .where("paths IS NOT NULL").withColumnsRenamed({"paths": "path", "parents": "parent"}))
    shared = cut.where("alone IS NULL").groupBy("path", "parent", "depth", "words").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    return shared.unionByName(cut.where("alone").drop("alone"))


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``(path, *values)`` summed over every node and all below it; ``nodes`` have ``path``, ``parent`` and ``depth``.

    In round k every node passes what it has gathered to its ancestor 2^k levels up, so the rounds are as
    many as the depth has binary digits. Nodes without an ancestor that far up leave the work.
    """
    active, step, finished = nodes.select("path", "depth", F.col("parent").alias("up"), *values), 1, []
    sums = [F.sum(v).alias(v) for v in values]
    while True:
        passed = active.where("up IS NOT NULL").select(F.col("up").alias("path"), *values)
        merged = stored(active.unionByName(passed, allowMissingColumns=True).groupBy("path").agg(F.max("depth").alias("depth"), F.max("up").alias("up"), *sums))
        step *= 2
        finished.append(merged.where(F.col("depth").isNull() | (F.col("depth") < step)).select("path", *values))
        onward = merged.where(F.col("depth") >= step)
        if onward.isEmpty():
            break
        further = merged.where("up IS NOT NULL").select(F.col("path").alias("up"), F.col("up").alias("_further"))
        active = stored(onward.join(further, "up").drop("up").withColumnRenamed("_further", "up"))
    total = finished[0]
    for part in finished[1:]:
        total = total.unionByName(part)
    return total.groupBy("path").agg(*sums)


def _id_digests(batches):
    """SHA-256 of the comma-joined pieces of each path, for a stream sorted by path and piece."""
    path, digest, done = None, None, []
    for batch in batches:
        for p, ids in zip(batch.column("path").to_pylist(), batch.column("ids").to_pylist()):
            if p == path:
                digest.update(b"," + ids.encode())
                continue
            if path is not None:
                done.append((path, digest.hexdigest()))
            path, digest = p, hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["path", "ends_sha256"])
            done = []
    if path is not None:
        yield pa.RecordBatch.from_arrays([pa.array([path], pa.binary()), pa.array([digest.hexdigest()])], names=["path", "ends_sha256"])


def _ends(ended: DataFrame) -> DataFrame:
    """``(path, ends_sha256)``: digest of the ascending ids of the conversations that end with each opening.

    Ids are first joined in pieces of neighbouring numbers, so one opening that very many conversations
    consist of isn't gathered as single rows.
    """
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = ended.groupBy("path", F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")).agg(ids.alias("ids"))
    return (pieces.repartition("path").sortWithinPartitions("path", "piece").select("path", "ids")
            .mapInArrow(_id_digests, "path binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = 8) -> DataFrame:
    """Every distinct opening of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as a trie node.

    A node of depth d stands for d turns that some conversations begin with; the root has depth 0 and all
    conversations. ``conv_id`` is the smallest one beginning so and ``parent_conv_id`` that of the opening one
    turn shorter (null for the root). ``n_convs`` counts them, ``n_children`` the ways to go on, ``n_leaves`` the
    openings below (or the node itself) that nothing continues. ``saved_tokens`` are the words that keeping
    each turn below once would save. ``ends_sha256`` digests the ids of the conversations that end here.

    Turns are ordered by ``turn``, null first; equal ones by digest. Repeated rows are repeated turns, null
    roles and texts are empty. ``conversations`` may name, in ``conv_id``, ones without turns as well. An empty
    table gives no rows. Rows without a conversation id are left out.
    """
    blocks = stored(opening_blocks(turns.where("conv_id IS NOT NULL"), block))
    everyone = blocks.where("depth = 0").select("conv_id")
    ended = blocks.where("ended").select("path", "conv_id")
    if conversations is not None:
        silent = stored(conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(everyone, "conv_id", "left_anti"))
        everyone = everyone.unionByName(silent)
        ended = ended.unionByName(silent.select(F.lit(ROOT).alias("path"), "conv_id"))
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        F.lit(ROOT).alias("path"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("words"), "conv_id", "n_convs")
    nodes = stored(_nodes(blocks).unionByName(root))
    children = stored(nodes.groupBy(F.col("parent").alias("path")).agg(F.count(F.lit(1)).alias("n_children")).where("path IS NOT NULL"))
    known = stored(nodes.join(children, "path", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))))
    own = known.select("path", "parent", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    parents = nodes.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (known.join(subtree_sums(own, ["n_leaves", "saved_tokens"]), "path").join(parents, "parent", "left").join(_ends(ended), "path", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
