"""Catalog jobs: clean mixes, library matching, the tracks table and their stored outputs.

Each job takes ``(spark, data_dir)``, reads the input tables from ``data_dir`` and returns a
DataFrame. Jobs that produce a named table write it to the store and return the stored copy,
which also cuts the lineage for the jobs that read it next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from mixgrid.functions.columns import ext_of_name, file_name_of, stem_of_name, test_folder
from mixgrid.operators import catalog as cat
from mixgrid.session import cut_lineage, fresh_path
from mixgrid.sources.json_array import fields_by_position, read_json_array
from mixgrid.sources.tables import CATALOG_FIELDS, read_catalog, read_library

# SQL building blocks (DuckDB dialect) for the equivalent statements below: library stems, genre of a tag list, year of a title,
# clean mixes with the year carried forward, tracklist entries and entries found on disk.
STEMS_SQL = r"""stems AS (
  SELECT regexp_replace(regexp_extract(path, '[^/]*$'), '(?s)^(.+)\.[^.]*$', '\1') AS track_id, path
  FROM library_files
)"""
GENRE_SQL = "replace(CASE WHEN len(tags) > 0 THEN tags[len(tags)]['key'] END, 'Category:', '')"
TITLE_YEAR_SQL = ("CASE WHEN regexp_full_match(substr(mix_title, 1, 4), '[0-9]{4}') "
                  "THEN CAST(substr(mix_title, 1, 4) AS INTEGER) END")
CLEAN_SQL = f"""clean AS (
  SELECT src_pos, mix_id, {GENRE_SQL} AS genre,
         CAST(last_value({TITLE_YEAR_SQL} IGNORE NULLS) OVER (
           ORDER BY src_pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS year,
         tracks_identified, tracks_total,
         CASE WHEN tracklist IS NOT NULL THEN list_transform(tracklist, lambda t: t.id) END AS tracklist
  FROM mix_catalog
)"""
ENTRIES_SQL = """entries AS (
  SELECT src_pos, genre, mix_id, unnest(tracklist) AS track_id, generate_subscripts(tracklist, 1) - 1 AS list_pos
  FROM clean
), matched AS (
  SELECT * FROM entries WHERE track_id IN (SELECT track_id FROM stems)
)"""
WITH_FILES_SQL = """with_files AS (
  SELECT c.*, a.available_files, CAST(len(a.available_files) AS INTEGER) AS files_count
  FROM clean c JOIN (
    SELECT src_pos, list(track_id ORDER BY list_pos) AS available_files FROM matched GROUP BY src_pos
  ) a USING (src_pos)
)"""
CATALOG_CTES_SQL = f"WITH {STEMS_SQL}, {CLEAN_SQL}, {ENTRIES_SQL}, {WITH_FILES_SQL}"

# Same result in SQL (DuckDB dialect): mixes and available file occurrences per genre, mixes with 5 to 20 files.
GENRE_REPORT_SQL = f"""{CATALOG_CTES_SQL}
SELECT genre, count(*) AS mix_count, CAST(sum(files_count) AS BIGINT) AS files_count
FROM with_files WHERE files_count BETWEEN 5 AND 20 AND genre IS NOT NULL
GROUP BY genre
"""

# Same result in SQL (DuckDB dialect): clean mixes.
CLEAN_CATALOG_SQL = f"""WITH {CLEAN_SQL}
SELECT src_pos, mix_id, genre, year, tracks_identified, tracks_total, tracklist FROM clean
"""

# Same result in SQL (DuckDB dialect): clean mixes with their tracks on disk, renumbered.
MIXES_WITH_FILES_SQL = f"""{CATALOG_CTES_SQL}
SELECT src_pos, row_number() OVER (ORDER BY src_pos) - 1 AS mix_pos, mix_id, genre, year,
       tracks_identified, tracks_total, tracklist, available_files, files_count
FROM with_files
"""

# Same result in SQL (DuckDB dialect): one row per available track occurrence.
TRACKS_TABLE_SQL = f"""{CATALOG_CTES_SQL}
SELECT m.src_pos, CAST(row_number() OVER (PARTITION BY m.src_pos ORDER BY m.list_pos) - 1 AS INTEGER) AS track_pos,
       m.track_id, m.genre, m.mix_id, s.input_path,
       '/features/mel/train/' || m.mix_id || '/' AS output_path
FROM matched m JOIN (SELECT track_id, min(path) AS input_path FROM stems GROUP BY track_id) s USING (track_id)
"""

# Same result in SQL (DuckDB dialect): the exported mix list with its lists as compact JSON text.
MIX_OUTPUT_SQL = f"""{CATALOG_CTES_SQL}
SELECT src_pos, mix_id, year, genre, tracks_total, tracks_identified, files_count AS tracks_in_files,
       CAST(to_json(tracklist) AS VARCHAR) AS tracklist, CAST(to_json(available_files) AS VARCHAR) AS filelist
FROM with_files
"""

# Same result in SQL (DuckDB dialect): library audio files listed as test tracks.
SCAN_LIBRARY_SQL = r"""
WITH f AS (SELECT path, regexp_extract(path, '[^/]*$') AS file_name FROM library_files)
SELECT path, file_name, regexp_replace(file_name, '(?s)^(.+)\.[^.]*$', '\1') AS track_id,
       regexp_extract(file_name, '[^.]*$') AS ext, CAST(NULL AS VARCHAR) AS genre, 'test' AS mix_id,
       '/features/mel/test/' AS output_path
FROM f
WHERE (suffix(file_name, '.wav') OR suffix(file_name, '.mp3') OR suffix(file_name, '.flac') OR suffix(file_name, '.aif'))
  AND NOT starts_with(file_name, 'bpm_adjusted')
"""

AUDIO_SUFFIXES = [".wav", ".mp3", ".flac", ".aif"]
STRETCHED_PREFIX = "bpm_adjusted"


def write_table(df: DataFrame, spark: SparkSession, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as a new version of table ``name`` and read that version back."""
    path = fresh_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct library stems of ``data_dir`` with file counts and smallest paths."""
    return cat.library_stems(read_library(spark, data_dir))


def catalog_genre_report(spark: SparkSession, data_dir: str, lo: int = 5, hi: int = 20) -> DataFrame:
    """Among mixes with ``lo`` to ``hi`` tracks on disk: mixes and available files per genre."""
    return cat.genre_file_report(read_catalog(spark, data_dir), read_library(spark, data_dir), lo, hi)


def import_json_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The catalog records of one JSON array in the file ``path``, with their place ``pos`` in it.

    Columns are named by a field's place in its object, whatever the file calls it.
    """
    return read_json_array(spark, path).select("pos", *fields_by_position("text", CATALOG_FIELDS))


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean mixes (genre, carried-forward year, id lists), written as the ``clean_mixes`` table."""
    return write_table(cat.clean_catalog(read_catalog(spark, data_dir)), spark, "clean_mixes")


def mixes_with_files(spark: SparkSession, data_dir: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Clean mixes with their tracks on disk, not stored (see ``build_mixes_with_files``)."""
    clean = cat.clean_catalog(read_catalog(spark, data_dir))
    return cat.mixes_with_files(clean, stems(spark, data_dir), lo, hi)


def build_mixes_with_files(spark: SparkSession, data_dir: str, lo: int | None = None,
                           hi: int | None = None) -> DataFrame:
    """Mixes with the tracks available on disk, optional bounds, written as the ``mixes`` table."""
    return write_table(mixes_with_files(spark, data_dir, lo, hi), spark, "mixes")


def tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Available track occurrences, not stored (see ``build_tracks_table``)."""
    return cat.tracks_table(cat.clean_records(read_catalog(spark, data_dir)), stems(spark, data_dir))


def build_tracks_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per available occurrence with audio path and feature folder, as the ``tracks`` table."""
    return write_table(tracks(spark, data_dir), spark, "tracks")


def _json_lists(df: DataFrame) -> DataFrame:
    """Array columns as compact JSON text, which CSV can hold."""
    return df.select(*[F.to_json(f.name).alias(f.name) if isinstance(f.dataType, ArrayType) else F.col(f.name)
                       for f in df.schema.fields])


# Blanks at the ends of a text, line breaks and quotes inside it all survive a round trip.
CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}


def _write_csv(df: DataFrame, spark: SparkSession, name: str) -> str:
    path = fresh_path(spark, name)
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


MIX_OUTPUT_SCHEMA = ("src_pos BIGINT, mix_id STRING, year INT, genre STRING, tracks_total INT, "
                     "tracks_identified INT, tracks_in_files INT, tracklist STRING, filelist STRING")


def mix_output_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the clean, with-files and output stages as CSV (lists as compact JSON text) and
    returns the output stage read back from its file."""
    clean = cat.clean_catalog(read_catalog(spark, data_dir))
    mixes = cut_lineage(cat.mixes_with_files(clean, stems(spark, data_dir)))
    _write_csv(_json_lists(clean), spark, "csv/clean")
    _write_csv(_json_lists(mixes), spark, "csv/with_files")
    out = mixes.select("src_pos", "mix_id", "year", "genre", "tracks_total", "tracks_identified",
                       F.col("files_count").alias("tracks_in_files"),
                       F.to_json("tracklist").alias("tracklist"), F.to_json("available_files").alias("filelist"))
    path = _write_csv(out, spark, "csv/output")
    return spark.read.schema(MIX_OUTPUT_SCHEMA).options(**CSV_OPTIONS, multiLine=True).csv(path)


def scan_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Library audio files (case-sensitive audio suffixes, stretched copies left out) as test tracks."""
    name = file_name_of("path")
    suffix_ok = F.lit(False)
    for s in AUDIO_SUFFIXES:
        suffix_ok = suffix_ok | name.endswith(s)
    return (read_library(spark, data_dir)
            .where(suffix_ok & ~name.startswith(STRETCHED_PREFIX))
            .select("path", name.alias("file_name"))
            .select("path", "file_name", stem_of_name("file_name").alias("track_id"),
                    ext_of_name("file_name").alias("ext"), F.lit(None).cast("string").alias("genre"),
                    F.lit("test").alias("mix_id"), test_folder().alias("output_path")))
