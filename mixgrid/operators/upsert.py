"""Tables that keep the latest capture of every mix and page, while captures arrive in any order.

A merge appends what a batch holds to a plain Parquet table, and the current state is an aggregate over that
table: the latest capture of each key wins. Appending a batch twice, in part, or late therefore changes nothing,
so a job that was stopped may apply its last batch again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixgrid.functions.columns import genre_of, track_ids_of
from mixgrid.operators.pages import chosen_captures, tracklist_entries_of
from mixgrid.session import exists

CAPTURES = ("mix_id STRING, src_pos BIGINT, captured_at TIMESTAMP, mix_title STRING, tracks_identified INT, tracks_total INT, "
            "genre STRING, tracklist ARRAY<STRING>")
ENTRIES = ("url STRING, fetched_at TIMESTAMP, mix_title STRING, pos INT, track_id STRING, artist STRING, "
           "title STRING")


def _appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows appended to the table at ``path`` so far."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def captures_of(raw: DataFrame) -> DataFrame:
    """Raw catalog records as merge input: key, capture time and the kept columns."""
    return raw.select("mix_id", "src_pos", "captured_at", "mix_title", "tracks_identified", "tracks_total",
                      genre_of("tags").alias("genre"), track_ids_of("tracklist").alias("tracklist"))


def merge_captures(spark: SparkSession, batch: DataFrame, root: str) -> None:
    """Adds the catalog captures of ``batch`` to the mixes under ``root``; records without a mix id are left out."""
    batch.where(F.col("mix_id").isNotNull()).write.mode("append").parquet(f"{root}/captures")


def latest_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per mix id: its latest capture, ties to the larger position, and ``versions``, the records seen.

    Repeats of a record are merged before its mix is, so both steps combine in every task before their shuffle.
    """
    captures = _appended(spark, f"{root}/captures", CAPTURES)
    payload = F.struct(*[c for c in captures.columns if c not in ("mix_id", "src_pos", "captured_at")])
    records = captures.groupBy("mix_id", "src_pos", "captured_at").agg(F.max_by(payload, "captured_at").alias("record"))
    latest = F.max_by(F.struct("src_pos", "captured_at", "record"), F.struct("captured_at", "src_pos"))
    return (records.groupBy("mix_id").agg(latest.alias("l"), F.count(F.lit(1)).alias("versions"))
            .select("mix_id", "l.src_pos", "l.captured_at", "l.record.*", "versions"))


def merge_page_captures(spark: SparkSession, batch: DataFrame, root: str) -> None:
    """Adds the tracklists of the captured pages in ``batch`` to those under ``root``.

    A usable capture without entries leaves a row of its own, so that it can replace an older tracklist.
    """
    chosen = chosen_captures(batch)
    found = tracklist_entries_of(chosen).unionByName(chosen.select("url", "fetched_at"), allowMissingColumns=True)
    found.write.mode("append").parquet(f"{root}/entries")


def page_entries(spark: SparkSession, root: str) -> DataFrame:
    """The tracklist entries of every url's latest usable capture."""
    entries = _appended(spark, f"{root}/entries", ENTRIES)
    latest = entries.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    return entries.where("track_id IS NOT NULL").join(latest, ["url", "fetched_at"]).distinct().select(entries.columns)
