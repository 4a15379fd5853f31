"""Co-occurrence, merge and streaming jobs over the catalog and the captured pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixgrid.operators import coplay, upsert
from mixgrid.plans.audio import _dataset_key
from mixgrid.session import store_path
from mixgrid.sources.tables import read_catalog
from mixgrid.streaming import ingest

# Same result in SQL (DuckDB dialect): adjacent identified track pairs.
TRACK_TRANSITIONS_SQL = """
WITH e AS (
  SELECT src_pos, unnest(tracklist)['id'] AS track_id, generate_subscripts(tracklist, 1) AS pos FROM mix_catalog
), p AS (
  SELECT track_id AS from_track, lead(track_id) OVER (PARTITION BY src_pos ORDER BY pos) AS to_track FROM e
)
SELECT from_track, to_track, count(*) AS transitions FROM p
WHERE from_track IS NOT NULL AND to_track IS NOT NULL GROUP BY from_track, to_track
"""

# Same result in SQL (DuckDB dialect): track pairs sharing at least two records.
CO_PLAYED_TRACKS_SQL = """
WITH e AS (SELECT DISTINCT src_pos, unnest(tracklist)['id'] AS track_id FROM mix_catalog)
SELECT x.track_id AS track_a, y.track_id AS track_b, count(*) AS mixes
FROM e x JOIN e y ON x.src_pos = y.src_pos AND x.track_id < y.track_id
WHERE x.track_id IS NOT NULL AND y.track_id IS NOT NULL
GROUP BY x.track_id, y.track_id HAVING count(*) >= 2
"""

# Same result in SQL (DuckDB dialect): the five records sharing the most distinct tracks with each record.
SIMILAR_MIXES_SQL = """
WITH e AS (SELECT DISTINCT src_pos, unnest(tracklist)['id'] AS track_id FROM mix_catalog),
s AS (
  SELECT x.src_pos AS a, y.src_pos AS b, count(*) AS shared
  FROM e x JOIN e y ON x.track_id = y.track_id AND x.src_pos <> y.src_pos
  WHERE x.track_id IS NOT NULL GROUP BY x.src_pos, y.src_pos
), r AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY shared DESC, b) AS rank FROM s)
SELECT a AS src_pos, CAST(rank AS INTEGER) AS rank, b AS other_src_pos, shared FROM r WHERE rank <= 5
"""

# Same result in SQL (DuckDB dialect): latest capture of every mix id with its number of records.
UPSERT_MIX_CATALOG_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY mix_id ORDER BY captured_at DESC, src_pos DESC) AS rn,
         count(*) OVER (PARTITION BY mix_id) AS versions
  FROM mix_catalog WHERE mix_id IS NOT NULL
)
SELECT mix_id, src_pos, captured_at, mix_title, tracks_identified, tracks_total,
       replace(CASE WHEN len(tags) > 0 THEN tags[len(tags)]['key'] END, 'Category:', '') AS genre,
       CASE WHEN tracklist IS NOT NULL THEN list_transform(tracklist, lambda t: t.id) END AS tracklist, versions
FROM r WHERE rn = 1
"""

# Same result in SQL (DuckDB dialect): the streamed latest-capture table.
STREAM_CATALOG_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY mix_id ORDER BY captured_at DESC, src_pos DESC) AS rn,
         count(*) OVER (PARTITION BY mix_id) AS versions
  FROM mix_catalog WHERE mix_id IS NOT NULL
)
SELECT mix_id, src_pos, captured_at,
       replace(CASE WHEN len(tags) > 0 THEN tags[len(tags)]['key'] END, 'Category:', '') AS genre,
       tracks_total, versions
FROM r WHERE rn = 1
"""


def co_played_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of tracks played together in at least two records."""
    return coplay.co_played(read_catalog(spark, data_dir))


def similar_mixes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every record, the ``k`` other records sharing the most tracks."""
    return coplay.similar_mixes(read_catalog(spark, data_dir), k=k)


def track_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transition counts between consecutive identified tracks."""
    return coplay.transitions(read_catalog(spark, data_dir))


def unwrap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with every pair-valued cell replaced by its second element (tracklists become
    lists of titles)."""
    return coplay.unwrap_pairs(read_catalog(spark, data_dir))


def upsert_mix_catalog(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Merges the catalog into the latest-capture mixes table in ``batches`` hash batches applied
    in reverse order, then applies the first batch again (which changes nothing)."""
    root = store_path(spark, f"upsert_mixes/{_dataset_key(data_dir)}")
    caps = upsert.captures_of(read_catalog(spark, data_dir))
    parts = [caps.where(F.pmod(F.xxhash64("src_pos"), F.lit(batches)) == b) for b in range(batches)]
    for part in reversed(parts):
        upsert.merge_captures(spark, part, root)
    upsert.merge_captures(spark, parts[-1], root)
    return upsert.latest_table(spark, root).select(
        "mix_id", "src_pos", "captured_at", "mix_title", "tracks_identified", "tracks_total", "genre", "tracklist",
        "versions")


def stream_catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-capture mixes table kept by a checkpointed stream over the catalog."""
    root = store_path(spark, f"stream_catalog/{_dataset_key(data_dir)}")
    return ingest.ingest_catalog(spark, data_dir, root).select(
        "mix_id", "src_pos", "captured_at", "genre", "tracks_total", "versions")


def stream_page_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracklist entries kept current by a checkpointed stream over the page captures."""
    root = store_path(spark, f"stream_pages/{_dataset_key(data_dir)}")
    return ingest.ingest_pages(spark, data_dir, root).select(
        "url", "fetched_at", "mix_title", "pos", "track_id", "artist", "title")
