"""Fixed-schema readers for the input tables.

Every table is read with an explicit schema, never an inferred one, so a malformed file fails
loudly and Catalyst can prune nested columns down to what a job touches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mixgrid.session import hold_batches, is_folder

MIX_CATALOG = (
    "src_pos BIGINT, mix_id STRING, mix_title STRING, url STRING, audio_source STRING, "
    "audio_url STRING, tracks_identified INT, tracks_total INT, transitions STRING, "
    "timestamps STRING, tracklist ARRAY<STRUCT<id: STRING, title: STRING>>, "
    "tags ARRAY<STRUCT<key: STRING>>, captured_at TIMESTAMP"
)
LIBRARY_FILES = "path STRING, length BIGINT, modified_at TIMESTAMP"
AUDIO_BLOBS = "path STRING, content BINARY"
CAPTURED_PAGES = "url STRING, fetched_at TIMESTAMP, status INT, html STRING"
TRACK_TEMPOS = "file STRING, bpm DOUBLE, tagged_at TIMESTAMP"
PLAYLIST_SEEDS = "request_id BIGINT, seed_file STRING, salt STRING, requested_at TIMESTAMP"

SCHEMAS = {
    "mix_catalog": MIX_CATALOG,
    "library_files": LIBRARY_FILES,
    "audio_blobs": AUDIO_BLOBS,
    "transcodes": AUDIO_BLOBS,
    "captured_pages": CAPTURED_PAGES,
    "track_tempos": TRACK_TEMPOS,
    "playlist_seeds": PLAYLIST_SEEDS,
}

# The fields of a catalog record as the site delivers it, in order, with their types.
CATALOG_FIELDS = {
    "mix_id": "STRING", "mix_title": "STRING", "url": "STRING", "audio_source": "STRING", "audio_url": "STRING",
    "tracks_identified": "INT", "tracks_total": "INT", "transitions": "STRING", "timestamps": "STRING",
    "tracklist": "ARRAY<STRUCT<id: STRING, title: STRING>>", "tags": "ARRAY<STRUCT<key: STRING>>",
}

# The raw catalog columns in table order, used by profiles that walk every column.
MIX_CATALOG_COLUMNS = [
    "src_pos", "mix_id", "mix_title", "url", "audio_source", "audio_url", "tracks_identified",
    "tracks_total", "transitions", "timestamps", "tracklist", "tags", "captured_at",
]


def table_path(data_dir: str, name: str) -> str:
    """Location of input table ``name`` in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured catalog records (one per row, with file position)."""
    return read_table(spark, data_dir, "mix_catalog")


def read_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files found under the library folder."""
    return read_table(spark, data_dir, "library_files")


def read_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of the library's WAV files."""
    hold_batches(spark)
    return read_table(spark, data_dir, "audio_blobs")


def read_transcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """WAV versions of library files in other formats, under the files' own paths."""
    hold_batches(spark)
    return read_table(spark, data_dir, "transcodes")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """HTTP captures of the site's pages."""
    return read_table(spark, data_dir, "captured_pages")


def read_tempos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tempo tags read from library files."""
    return read_table(spark, data_dir, "track_tempos")


def read_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playlist requests."""
    return read_table(spark, data_dir, "playlist_seeds")


def read_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1) -> DataFrame:
    """Table ``name`` of ``data_dir`` as a file stream with its fixed schema.

    A table stored as a folder is streamed as it is; a single-file table is streamed from its
    folder with a file-name filter, because a file stream needs a folder to watch.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def read_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """Catalog captures stored as JSON Lines (one record per line, each with its ``src_pos``), read
    with the catalog's fixed schema so that a malformed record fails instead of changing types.

    Capture times keep their microseconds when the writer used a microsecond pattern (Spark's own
    JSON writer defaults to milliseconds).
    """
    return spark.read.schema(MIX_CATALOG).option("mode", "FAILFAST").json(path)
