"""Helpers for the Arrow steps: texts of a batch as bytes, and runs of equal keys in a sorted stream."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ROWS = 1000


def byte_texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of every text; null counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that a step holds few texts at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_texts(df: DataFrame, fn: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``fn`` (batch -> columns by name) to small Arrow batches of ``df``."""

    def run(batches):
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_pydict(fn(batch))

    return df.mapInArrow(run, schema)


def key_runs(batches: Iterable[pa.RecordBatch], keys: list[str], at_least: int = 1) -> Iterator[pa.Table]:
    """Complete runs of equal ``keys`` (non-null integers) of a stream sorted by them.

    Runs shorter than ``at_least`` are left out. Only one run and one batch are held at a time, so
    callers bound the length of a run before the shuffle.
    """
    for table, starts, ends in batch_runs(batches, keys, at_least):
        for start, end in zip(starts.tolist(), ends.tolist()):
            yield table.slice(start, end - start)


def batch_runs(batches: Iterable[pa.RecordBatch], keys: list[str], at_least: int = 1) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """The same runs, all those within a batch at once: a table, and where the runs begin and end in it."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows, dtype=bool)
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        change[0] = last is not None and tuple(c[0] for c in columns) != last
        starts = np.flatnonzero(change)
        last = tuple(c[-1] for c in columns)
        if not len(starts):
            held.append(batch)
            continue
        held.append(batch.slice(0, starts[0]))
        if (rows := sum(b.num_rows for b in held)) >= max(at_least, 1):
            yield pa.Table.from_batches(held), np.array([0]), np.array([rows])
        ends = np.append(starts[1:], batch.num_rows)
        full = np.flatnonzero(ends[:-1] - starts[:-1] >= at_least)
        if len(full):
            yield pa.Table.from_batches([batch]), starts[full], ends[full]
        held = [batch.slice(starts[-1])]
    if held and (rows := sum(b.num_rows for b in held)) >= at_least:
        yield pa.Table.from_batches(held), np.array([0]), np.array([rows])
