"""The track database and the recommendations drawn from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mixgrid.operators import tracks as tr
from mixgrid.plans.catalog import GENRE_SQL, write_table
from mixgrid.plans.playlists import USABLE_TEMPOS_SQL
from mixgrid.sources.tables import read_catalog, read_library, read_tempos

_DATABASE_SQL = rf"""{USABLE_TEMPOS_SQL},
latest AS (
  SELECT mix_id, {GENRE_SQL} AS genre, tracklist FROM mix_catalog WHERE mix_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY mix_id ORDER BY captured_at DESC, src_pos DESC) = 1
),
plays AS (
  SELECT track_id, list_sort(list(DISTINCT mix_id)) AS mix_ids, count(*) AS plays,
         coalesce(list_sort(list(DISTINCT genre) FILTER (WHERE genre IS NOT NULL)), []) AS genres
  FROM (SELECT mix_id, genre, unnest(tracklist)['id'] AS track_id FROM latest) WHERE track_id IS NOT NULL GROUP BY track_id
),
titles AS (
  SELECT t['id'] AS track_id, arg_min_null(t['title'], (src_pos, pos)) AS title
  FROM (SELECT src_pos, unnest(tracklist) AS t, generate_subscripts(tracklist, 1) AS pos FROM mix_catalog) GROUP BY t['id']
),
stems AS (
  SELECT regexp_replace(regexp_extract(path, '[^/]*$'), '(?s)^(.+)\.[^.]*$', '\1') AS track_id, count(*) AS files
  FROM library_files GROUP BY ALL
),
tagged AS (
  SELECT regexp_replace(file, '(?s)^(.+)\.[^.]*$', '\1') AS track_id, arg_min(bpm, file) AS bpm FROM usable GROUP BY ALL
),
database AS (
  SELECT track_id, title, mix_ids, genres, plays, coalesce(files, 0) AS files, bpm
  FROM plays JOIN titles USING (track_id) LEFT JOIN stems USING (track_id) LEFT JOIN tagged USING (track_id)
)"""

# Same result in SQL (DuckDB dialect): one record per track that mixes play.
TRACK_DATABASE_SQL = f"WITH {_DATABASE_SQL} SELECT * FROM database"

# Same result in SQL (DuckDB dialect): the five best tracks to play after each playable one.
NEXT_TRACKS_SQL = f"""WITH {_DATABASE_SQL},
steps AS (
  SELECT id AS a, lead(id) OVER (PARTITION BY mix_id ORDER BY pos) AS b
  FROM (SELECT mix_id, unnest(tracklist)['id'] AS id, generate_subscripts(tracklist, 1) AS pos FROM latest)
),
playable AS (SELECT track_id, bpm FROM database WHERE files >= 1 AND bpm IS NOT NULL)
SELECT a AS track_id, CAST(row_number() OVER (PARTITION BY a ORDER BY count(*) DESC, b) AS INTEGER) AS rank,
       b AS next_track, count(*) AS transitions, y.bpm AS next_bpm
FROM steps JOIN playable x ON x.track_id = a JOIN playable y ON y.track_id = b
WHERE a <> b AND y.bpm >= CAST(0.9 AS DOUBLE) * x.bpm AND y.bpm <= CAST(1.0825 AS DOUBLE) * x.bpm
GROUP BY a, b, y.bpm QUALIFY rank <= 5
"""


CUTOFF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
# Last tags that name a kind of recording instead of a genre.
NOT_GENRES = ("Unsorted", "Live Sets", "Radio Shows", "Podcast Series")

# Same result in SQL (DuckDB dialect): the genre most of its tracks vote for, for each mix without one.
INFERRED_GENRES_SQL = f"""WITH mixes AS (
  SELECT mix_id, {GENRE_SQL} AS genre, coalesce(genre NOT IN {NOT_GENRES}, false) AS usable, tracklist
  FROM mix_catalog WHERE mix_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY mix_id ORDER BY captured_at DESC, src_pos DESC) = 1
),
plays AS (SELECT DISTINCT mix_id, genre, usable, unnest(tracklist)['id'] AS id FROM mixes),
votes AS (
  SELECT id, genre AS vote FROM plays WHERE usable AND id IS NOT NULL GROUP BY id, genre
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, genre) = 1
),
counts AS (
  SELECT mix_id, vote, count(*) AS votes, sum(count(*)) OVER (PARTITION BY mix_id) AS voters
  FROM plays JOIN votes USING (id) WHERE NOT usable GROUP BY mix_id, vote
  QUALIFY row_number() OVER (PARTITION BY mix_id ORDER BY count(*) DESC, vote) = 1
)
SELECT mix_id, genre AS tag_genre, vote AS inferred_genre, coalesce(votes, 0) AS votes, CAST(coalesce(voters, 0) AS BIGINT) AS voters
FROM mixes LEFT JOIN counts USING (mix_id) WHERE NOT usable
"""

# Same result in SQL (DuckDB dialect): recommendations drawn from earlier mixes against later ones.
BACKTEST_SQL = f"""WITH {_DATABASE_SQL},
dated AS (
  SELECT mix_id, {GENRE_SQL} AS genre, captured_at < TIMESTAMP '2025-01-01' AS past, tracklist FROM mix_catalog WHERE mix_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY mix_id ORDER BY captured_at DESC, src_pos DESC) = 1
),
playable AS (SELECT track_id, bpm FROM database WHERE files >= 1 AND bpm IS NOT NULL),
steps AS (
  SELECT genre, past, id AS a, lead(id) OVER (PARTITION BY mix_id ORDER BY pos) AS b
  FROM (SELECT mix_id, genre, past, unnest(tracklist)['id'] AS id, generate_subscripts(tracklist, 1) AS pos FROM dated)
),
played AS (SELECT s.*, x.bpm AS s_bpm, y.bpm AS t_bpm FROM steps s JOIN playable x ON x.track_id = a JOIN playable y ON y.track_id = b WHERE a <> b),
advised AS (
  SELECT a, b FROM played
  WHERE past AND t_bpm >= CAST(0.9 AS DOUBLE) * s_bpm AND t_bpm <= CAST(1.0825 AS DOUBLE) * s_bpm GROUP BY a, b
  QUALIFY row_number() OVER (PARTITION BY a ORDER BY count(*) DESC, b) <= 5
),
popular AS (SELECT b FROM played WHERE past GROUP BY b ORDER BY count(*) DESC, b LIMIT 5)
SELECT genre, count(*) AS pairs, count(*) FILTER (WHERE (a, b) IN (SELECT (a, b) FROM advised)) AS hits,
       hits / pairs AS hit_rate, count(*) FILTER (WHERE b IN (SELECT b FROM popular)) AS popular_hits
FROM played WHERE NOT past GROUP BY genre
"""


def build_track_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every track that mixes play, with its mixes, genres, library files and tempo, written as the ``track_database`` table."""
    database = tr.track_database(read_catalog(spark, data_dir), read_library(spark, data_dir), read_tempos(spark, data_dir))
    return write_table(database, spark, "track_database")


def recommend_next_tracks(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every playable library track, the ``k`` best tracks to play next, by what mixes play after it and by tempo."""
    return tr.next_tracks(read_catalog(spark, data_dir), build_track_database(spark, data_dir), k)


def backtest_next_tracks(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """How often mixes captured from ``cutoff`` on played a track next that earlier mixes would have recommended."""
    return tr.backtest(read_catalog(spark, data_dir), build_track_database(spark, data_dir), cutoff)


def infer_mix_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every mix without a real genre, the one that its tracks suggest by their appearance in other mixes."""
    return tr.inferred_genres(read_catalog(spark, data_dir), NOT_GENRES)
