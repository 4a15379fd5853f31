"""Training sequences of fixed length, filled best-fit decreasing.

Where a piece goes depends only on its length, so the plan is made on the counts of the lengths (at
most ``capacity`` numbers at any corpus size). Each step looks up the tightest open sequence in a
segment tree over remaining capacities and fills as many like it as there are equal pieces. Pieces
are then numbered within their length by Spark and read their place from the plan.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mixgrid.llm.batches import map_texts
from mixgrid.llm.storage import stored

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
BLANK_RUN = re.compile(r"\s\s")
SALTS = 64


@lru_cache(maxsize=2)
def _encoders(ranks_path: str):
    with open(ranks_path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    whole = tiktoken.Encoding("whole", pat_str=SPLIT + r"|\s+(?!\S)|\s+", mergeable_ranks=ranks, special_tokens={})
    # Without the look-ahead, which only matters where blanks follow each other, splitting is twice as fast.
    single = tiktoken.Encoding("single", pat_str=SPLIT + r"|\s+", mergeable_ranks=ranks, special_tokens={})
    return whole, single


@lru_cache(maxsize=2)
def _added_tokens(ranks_path: str) -> tuple[re.Pattern, Tokenizer]:
    """The strings that have ids beside the merges, and the tokenizer that knows them: the JSON file next to the ranks."""
    path = os.path.splitext(ranks_path)[0] + ".json"
    with open(path, encoding="utf-8") as f:
        strings = [re.escape(t["content"]) for t in json.load(f)["added_tokens"]]
    return re.compile("|".join(strings) or r"(?!)"), Tokenizer.from_file(path)


def token_ids(text: str, ranks_path: str) -> list[int]:
    """Byte-level BPE ids of a text; an added token such as ``<|endoftext|>`` in it is one id.

    Only texts with added tokens need the full tokenizer. All others get the same ids several times faster.
    """
    added, tokenizer = _added_tokens(ranks_path)
    if added.search(text):
        return tokenizer.encode(text, add_special_tokens=False).ids
    whole, single = _encoders(ranks_path)
    return (whole if BLANK_RUN.search(text) else single).encode_ordinary(text)


def pieces_of(docs: DataFrame, ranks_path: str, end_id: int = 2, capacity: int = 1024, with_ids: bool = False,
              doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32[, ids])``: every document's ids and its end id, in pieces of at most
    ``capacity``. Only longer documents are cut, and then all pieces but the first are full.

    ``ids`` holds a piece's little-endian 32-bit ids. A null or empty text is its end id alone.
    """

    def run(batch):
        columns = {k: [] for k in ("doc_id", "piece", "start", "length", "ids_crc32", "ids")}
        for i, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids = array("I", token_ids(t or "", ranks_path))
            ids.append(end_id)
            data, total = ids.tobytes(), len(ids)
            cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
            for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                piece = data[4 * a:4 * b]
                for name, value in zip(columns, (i, k, a, b - a, zlib.crc32(piece), piece)):
                    columns[name].append(value)
        if not with_ids:
            del columns["ids"]
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return {k: pa.array(v, t) for (k, v), t in zip(columns.items(), types)}

    return map_texts(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")), run,
                     "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids)


class OpenSequences:
    """Segment tree over remaining capacities: finds the smallest one in use that still fits a piece."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.size)

    def add(self, room: int, n: int) -> None:
        at = room + self.size
        while at:
            self.counts[at] += n
            at //= 2

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of at least ``length`` that some sequence has."""
        at = length + self.size
        if self.counts[at]:
            return length
        while at > 1:
            if at % 2 == 0 and self.counts[at + 1]:
                at += 1
                while at < self.size:
                    at = 2 * at if self.counts[2 * at] else 2 * at + 1
                return at - self.size
            at //= 2
        return None


def plan_sequences(lengths: dict[int, int], capacity: int) -> np.ndarray:
    """Where equal pieces go: rows ``(length, first, sequence, offset, each)``.

    Piece ``first + r`` of a length goes to ``sequence + r // each`` at ``offset + r % each * length``.
    Sequences of equal contents are handled together, so rows depend on the lengths, not on their counts.
    """
    tree = OpenSequences(capacity)
    open_at: dict[int, list[tuple[int, int]]] = {}  # remaining capacity -> runs (first sequence, how many)
    rows, sequences = [], 0

    def put(room: int, first: int, n: int) -> None:
        if n and room:
            open_at.setdefault(room, []).append((first, n))
            tree.add(room, n)

    for length in sorted(lengths, reverse=True):
        done, total = 0, lengths[length]
        while done < total:
            room = tree.tightest(length)
            if room is None:
                room, each = capacity, capacity // length
                first, n = sequences, -(-(total - done) // each)
                sequences += n
            else:
                first, n = open_at[room].pop()
                tree.add(room, -n)
                each = room // length
            # The tightest sequence stays the tightest while another equal piece fits, so it is filled up first.
            full, rest = divmod(min(total - done, n * each), each)
            rows.append((length, done, first, capacity - room, each))
            put(room - each * length, first, full)
            put(room - rest * length, first + full, 1 if rest else 0)
            put(room, first + full + bool(rest), n - full - bool(rest))
            done += full * each + rest
    return np.array(rows, np.int64).reshape(-1, 5)


def place(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: packed best-fit decreasing into sequences of ``capacity``.

    Pieces need columns ``doc_id``, ``piece``, ``ids_crc32`` and ``length`` (1 to ``capacity``). Equal
    lengths are numbered in ``SALTS`` groups each, so that a very common length isn't one task's work.
    """
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).cast("int"))
    counts = [tuple(r) for r in salted.groupBy("length", "_salt").agg(F.count(F.lit(1))).collect()]
    lengths: dict[int, int] = {}
    starts = np.zeros((capacity + 1, SALTS), np.int64)  # pieces of a length before each group
    for length, salt, n in sorted(counts):
        starts[length, salt] = lengths.get(length, 0)
        lengths[length] = lengths.get(length, 0) + n
    plan = plan_sequences(lengths, capacity)

    def run(batches):
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = starts[length, batch.column("_salt").to_numpy()] + batch.column("_rank").to_numpy() - 1
            # Plan rows stand by falling length and rising first piece.
            key = np.array([(-plan[:, 0]) * (1 << 40) + plan[:, 1]]).ravel()
            row = plan[np.searchsorted(key, -length * (1 << 40) + rank, side="right") - 1]
            nth = rank - row[:, 1]
            kept = [c for c in batch.schema.names if c not in ("_salt", "_rank")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(row[:, 2] + nth // row[:, 4]),
                 pa.array(row[:, 3] + nth % row[:, 4] * length)], names=[*kept, "sequence_id", "offset"])

    order = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece", "ids_crc32")
    ranked = salted.withColumn("_rank", F.row_number().over(order).cast("long"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(run, f"{schema}, sequence_id long, offset long")


def pack(docs: DataFrame, ranks_path: str | None = None, capacity: int = 1024, with_ids: bool = False,
         **columns) -> DataFrame:
    """Every piece of every document with its place in a training sequence of at most ``capacity`` ids.

    Repeated rows are packed as often as they occur; an empty table gives no pieces. The vocabulary
    file defaults to ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``; its JSON form, which names the added
    tokens, lies next to it.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return place(stored(pieces_of(docs, ranks_path, capacity=capacity, with_ids=with_ids, **columns)), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids, doc_ids)``: the packed sequences themselves, from ``pack(..., with_ids=True)``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (packed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.aggregate("parts.ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"),
                    F.col("parts.doc_id").alias("doc_ids")))
