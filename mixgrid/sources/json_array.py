"""Reads one large JSON array of objects with many tasks.

Spark can split a text file at any separator, so the file is read in pieces that end at ``}``. Whether
such a piece begins inside a string, and how deep in the array, depends on all text before it. Each
block of the file is therefore summed up first: quotes and brackets, for either way it may begin. Adding
up these few rows gives every block its true start, and a second pass cuts it into objects.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ESCAPED = re.compile(r"\\.", re.DOTALL)


def _piece(text: str) -> tuple[int, tuple[int, int]]:
    """For a piece up to a ``}``: whether its quotes switch between inside and outside a string, and the
    change of depth if it begins outside or inside one."""
    parts = ESCAPED.sub("", text).split('"') if '"' in text else [text]
    switches = (len(parts) - 1) % 2

    def change(begins_inside: int) -> int:
        plain = "".join(parts[begins_inside::2])
        closes = begins_inside == switches  # the ``}`` itself counts unless it stands in a string
        return plain.count("{") + plain.count("[") - plain.count("]") - closes

    return switches, (change(0), change(1))


def _texts(batches: Iterable[pa.RecordBatch], columns: list[str]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in columns))


def _block_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block, for both ways it may begin: change of depth, and how often a ``}`` outside strings ends at each depth."""
    sums: dict[int, list] = {}
    for block, text in _texts(batches, ["block", "value"]):
        state = sums.setdefault(block, [0, [0, 0], (Counter(), Counter())])
        switches, changes = _piece(text)
        for begins in (0, 1):
            now = state[0] ^ begins
            state[1][begins] += changes[now]
            if now == switches:
                state[2][begins][state[1][begins]] += 1
        state[0] ^= switches
    rows = [{"block": b, "switches": s, "changes": c, "ends": [list(e.items()) for e in ends]} for b, (s, c, ends) in sums.items()]
    counts = pa.list_(pa.map_(pa.int64(), pa.int64()))
    yield pa.RecordBatch.from_pylist(rows, pa.schema(
        [("block", pa.int64()), ("switches", pa.int64()), ("changes", pa.list_(pa.int64())), ("ends", counts)]))


def _block_starts(pieces: DataFrame) -> DataFrame:
    """``(block, inside, depth, first)``: how each block begins, and the place in the array of the first object it ends."""
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)

    def so_far(column):
        return F.coalesce(F.sum(column).over(before), F.lit(0).cast("long"))

    sums = pieces.mapInArrow(_block_sums, "block long, switches long, changes array<long>, ends array<map<long, long>>")
    # One row per block of the file, so these windows without partitions stay small.
    begun = sums.withColumn("inside", so_far("switches") % 2)
    deep = begun.withColumn("depth", so_far(F.get("changes", F.col("inside").cast("int"))))
    ended = F.coalesce(F.try_element_at(F.get("ends", F.col("inside").cast("int")), 1 - F.col("depth")), F.lit(0).cast("long"))
    return deep.select("block", "inside", "depth", so_far(ended).alias("first"))


def _objects(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts by place in the array. The first and last of a block are ``partial``: they may belong to an object across its edge."""
    names = ["pos", "block", "text", "ended", "partial"]
    current, inside, depth, place, held, first = None, 0, 0, 0, [], True
    rows: list[tuple] = []
    for batch in batches:
        for block, text, begins_inside, begins_depth, begins_place in _texts([batch], ["block", "value", "inside", "depth", "first"]):
            if block != current:
                if held:
                    rows.append((place, current, "".join(held), False, True))
                current, inside, depth, place, held, first = block, begins_inside, begins_depth, begins_place, [], True
            switches, changes = _piece(text)
            depth += changes[inside]
            inside ^= switches
            held += (text, "}")
            if not inside and depth == 1:
                rows.append((place, block, "".join(held), True, first))
                place, held, first = place + 1, [], False
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)
            rows = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (place, current, "".join(held), False, True)], names=names)


def read_json_array(spark: SparkSession, path: str) -> DataFrame:
    """``(pos, text)``: every object of the JSON array in the file ``path``, with its 0-based place.

    Line breaks and blanks between the objects don't matter, nor does the length of the file: no task reads
    more than its blocks. Only texts that cross the edge of a block are shuffled. An empty array gives no rows.
    """
    pieces = (spark.read.option("lineSep", "}").text(path)
              .select(F.col("_metadata.file_block_start").alias("block"), "value"))
    placed = pieces.join(F.broadcast(_block_starts(pieces)), "block")
    texts = placed.select("block", "value", "inside", "depth", "first").mapInArrow(
        _objects, "pos long, block long, text string, ended boolean, partial boolean")
    in_order = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "text"))), lambda p: p["text"]), "")
    across = (texts.where("partial").groupBy("pos").agg(in_order.alias("text"), F.bool_or("ended").alias("ended"))
              .where("ended").select("pos", "text"))
    found = texts.where("NOT partial").select("pos", "text").unionByName(across)
    return found.select("pos", F.regexp_replace("text", r"\A[\s,\[]+", "").alias("text"))


def _values(text: Column, names: list[str]) -> list[Column]:
    values = F.map_values(F.from_json(text, "map<string,string>", {"mode": "FAILFAST"}))
    return [F.get(values, i).alias(name) for i, name in enumerate(names)]


def fields_by_position(text: Column | str, fields: dict[str, str]) -> list[Column]:
    """Columns for the fields of the JSON objects in ``text``, by their place in the object.

    ``fields`` gives the columns' names and types in order. The names in the file don't matter and may differ
    between objects, also in lists of objects (of text fields). An object that isn't valid JSON is an error.
    """
    text = F.col(text) if isinstance(text, str) else text
    columns = []
    for value, (name, kind) in zip(_values(text, list(fields)), fields.items()):
        if not kind.startswith("ARRAY<STRUCT<"):
            columns.append(value.cast(kind).alias(name))
            continue
        inner = [f.split(":")[0].strip() for f in kind.removeprefix("ARRAY<STRUCT<").removesuffix(">>").split(",")]
        items = F.from_json(value, "array<map<string,string>>", {"mode": "FAILFAST"})
        columns.append(F.transform(items, lambda m: F.when(m.isNotNull(), F.struct(
            *[F.get(F.map_values(m), i).alias(n) for i, n in enumerate(inner)]))).cast(kind).alias(name))
    return columns
