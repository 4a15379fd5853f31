"""Structured Streaming jobs that keep the latest-capture tables current.

Both read their source table as a file stream and apply each micro-batch with ``foreachBatch``
to an idempotent merge that only appends. Progress is checkpointed, so a restarted query neither loses nor
repeats input; a micro-batch re-applied after a failure leaves the tables unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mixgrid.operators import upsert
from mixgrid.sources.tables import read_stream


def _run(spark: SparkSession, source: DataFrame, apply, root: str) -> None:
    query = (source.writeStream
             .foreachBatch(lambda batch, _epoch: apply(spark, batch, root))
             .option("checkpointLocation", f"{root}/_progress")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def ingest_catalog(spark: SparkSession, data_dir: str, root: str, files_per_batch: int = 64) -> DataFrame:
    """Streams ``mix_catalog`` into the latest-capture mixes table under ``root``."""
    source = read_stream(spark, data_dir, "mix_catalog", files_per_batch)
    _run(spark, upsert.captures_of(source), upsert.merge_captures, root)
    return upsert.latest_table(spark, root)


def ingest_pages(spark: SparkSession, data_dir: str, root: str, files_per_batch: int = 64) -> DataFrame:
    """Streams ``captured_pages`` into the tracklist entries table under ``root``."""
    source = read_stream(spark, data_dir, "captured_pages", files_per_batch)
    _run(spark, source, upsert.merge_page_captures, root)
    return upsert.page_entries(spark, root)
