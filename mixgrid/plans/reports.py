"""Report jobs over the catalog and the library: genre, year and track statistics, profiles,
filters and the work-batch split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixgrid.functions.columns import genre_of, starts_with_year, stem_of
from mixgrid.operators import catalog as cat
from mixgrid.operators import reports as rep
from mixgrid.operators.ordering import global_position, near_equal_batches
from mixgrid.plans.catalog import CATALOG_CTES_SQL, CLEAN_SQL, GENRE_SQL, STEMS_SQL, TITLE_YEAR_SQL, stems, tracks
from mixgrid.session import cut_lineage
from mixgrid.sources.tables import MIX_CATALOG_COLUMNS, read_catalog, read_library

# Genres removed by exclude_genres: two non-genre tags, two kinds of show and three unwanted genres.
EXCLUDED_GENRES = ["Unsorted", "Live Sets", "Radio Shows", "Podcast Series", "Glasswave", "Moss Dub", "Iron Pulse"]
# Rare genres gathered by select_genres, in list order.
RARE_GENRES = ["Vapor Ämber Groove", "Drum & Wire", "Late Neon Garage", "Quartz House (Early)",
               "Raw Velvet Electro", "Brass Breaks"]
DESCRIBED_COLUMNS = ["tracks_identified", "tracks_total", "year", "files_count"]

# Same result in SQL (DuckDB dialect): one-line summary of mixes with 5 to 20 files.
CATALOG_SUMMARY_SQL = f"""{CATALOG_CTES_SQL}
SELECT count(*) AS mixes, CAST(sum(files_count) AS BIGINT) AS files_total, min(files_count) AS files_min,
       max(files_count) AS files_max, count(DISTINCT genre) AS genres
FROM with_files WHERE files_count BETWEEN 5 AND 20
"""

# Same result in SQL (DuckDB dialect): top and bottom ten genres by mixes with 5 to 20 files.
GENRE_EXTREMES_SQL = f"""{CATALOG_CTES_SQL}, report AS (
  SELECT genre, count(*) AS mix_count FROM with_files
  WHERE files_count BETWEEN 5 AND 20 AND genre IS NOT NULL GROUP BY genre
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY mix_count DESC, genre ASC) AS r, count(*) OVER () AS n FROM report
), sides AS (
  SELECT 'top' AS side, r AS position, genre, mix_count FROM ranked WHERE r <= 10
  UNION ALL
  SELECT 'bottom', r - greatest(n - 10, 0), genre, mix_count FROM ranked WHERE r > n - 10
)
SELECT side, CAST(position AS INTEGER) AS position, genre, mix_count, upper(genre) || ': ' || mix_count AS genre_line
FROM sides
"""

# Same result in SQL (DuckDB dialect): mixes per genre over all records.
MIXES_PER_GENRE_SQL = f"""
SELECT genre, count(*) AS mix_count FROM (SELECT {GENRE_SQL} AS genre FROM mix_catalog)
WHERE genre IS NOT NULL GROUP BY genre
"""

# Same result in SQL (DuckDB dialect): file occurrences and mixes per genre over every mix with a track on disk.
FILES_PER_GENRE_SQL = f"""{CATALOG_CTES_SQL}
SELECT genre, count(*) AS mix_count, CAST(sum(files_count) AS BIGINT) AS files_count
FROM with_files WHERE genre IS NOT NULL GROUP BY genre
"""

# Same result in SQL (DuckDB dialect): mixes per carried-forward year.
YEAR_COUNTS_SQL = f"""WITH {CLEAN_SQL}
SELECT year, count(*) AS mixes FROM clean WHERE year IS NOT NULL GROUP BY year
"""

# Same result in SQL (DuckDB dialect): mixes per number of tracks on disk.
FILES_COUNT_DISTRIBUTION_SQL = f"""{CATALOG_CTES_SQL}
SELECT files_count, count(*) AS mixes FROM with_files GROUP BY files_count
"""

# Same result in SQL (DuckDB dialect): occurrences and mixes of each track on disk.
TRACK_POPULARITY_SQL = f"""{CATALOG_CTES_SQL}
SELECT track_id, count(*) AS occurrences, count(DISTINCT src_pos) AS mixes FROM matched GROUP BY track_id
"""

# Same result in SQL (DuckDB dialect): catalog-wide tracklist entry totals.
TRACK_TOTALS_SQL = """
WITH e AS (SELECT unnest(tracklist)['id'] AS track_id FROM mix_catalog),
per_id AS (SELECT track_id, count(*) AS n FROM e GROUP BY track_id)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS entries,
       CAST(coalesce(sum(n) FILTER (WHERE track_id IS NOT NULL), 0) AS BIGINT) AS identified,
       CAST(coalesce(sum(n) FILTER (WHERE track_id IS NULL), 0) AS BIGINT) AS unidentified,
       count(*) FILTER (WHERE track_id IS NOT NULL) AS distinct_ids,
       CAST(coalesce(sum(n) FILTER (WHERE track_id IS NOT NULL AND n > 1), 0) AS BIGINT) AS repeated_entries
FROM per_id
"""

# Same result in SQL (DuckDB dialect): occurrences on disk of tracks occurring more than once.
REPEATED_TRACKS_SQL = f"""{CATALOG_CTES_SQL}, occ AS (
  SELECT src_pos, CAST(row_number() OVER (PARTITION BY src_pos ORDER BY list_pos) - 1 AS INTEGER) AS track_pos,
         track_id, mix_id FROM matched
)
SELECT src_pos, track_pos, track_id, mix_id, occurrences
FROM (SELECT *, count(*) OVER (PARTITION BY track_id) AS occurrences FROM occ) WHERE occurrences >= 2
"""

# Same result in SQL (DuckDB dialect): descriptive statistics of the numeric mix columns.
DESCRIBE_MIXES_SQL = f"""{CATALOG_CTES_SQL}, long AS (
  UNPIVOT (SELECT CAST(tracks_identified AS DOUBLE) AS tracks_identified, CAST(tracks_total AS DOUBLE) AS tracks_total,
                  CAST(year AS DOUBLE) AS year, CAST(files_count AS DOUBLE) AS files_count FROM with_files)
  ON tracks_identified, tracks_total, year, files_count INTO NAME column_name VALUE value
)
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM long GROUP BY column_name
"""

# Same result in SQL (DuckDB dialect): null and non-null counts of every raw catalog column.
NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(*) - count({c}) AS nulls FROM mix_catalog"
    for c in MIX_CATALOG_COLUMNS)

# Same result in SQL (DuckDB dialect): records whose title gives no year.
MISSING_YEAR_SQL = f"""
SELECT src_pos, mix_id, mix_title FROM mix_catalog WHERE ({TITLE_YEAR_SQL}) IS NULL
"""

# Same result in SQL (DuckDB dialect): mixes per genre and carried-forward year.
GENRE_YEAR_MATRIX_SQL = f"""WITH {CLEAN_SQL}
SELECT genre, year, count(*) AS mixes FROM clean WHERE genre IS NOT NULL AND year IS NOT NULL GROUP BY genre, year
"""

# Same result in SQL (DuckDB dialect): records more than half identified.
FILTER_IDENTIFIED_RATIO_SQL = """
SELECT src_pos, mix_id, tracks_identified, tracks_total, CAST(tracks_identified AS DOUBLE) / tracks_total AS ratio
FROM mix_catalog
WHERE (tracks_total > 0 AND 2 * CAST(tracks_identified AS BIGINT) > tracks_total)
   OR (tracks_total < 0 AND 2 * CAST(tracks_identified AS BIGINT) < tracks_total)
"""

# Same result in SQL (DuckDB dialect): records outside the excluded genres.
EXCLUDE_GENRES_SQL = f"""
SELECT src_pos, mix_id, genre FROM (SELECT src_pos, mix_id, {GENRE_SQL} AS genre FROM mix_catalog)
WHERE genre IS NULL OR genre NOT IN ({", ".join("'" + g + "'" for g in EXCLUDED_GENRES)})
"""

# Same result in SQL (DuckDB dialect): short mixes.
FILTER_IDENTIFIED_COUNT_SQL = """
SELECT src_pos, mix_id, tracks_identified FROM mix_catalog WHERE tracks_identified < 11
"""

# Same result in SQL (DuckDB dialect): records of the listed rare genres.
SELECT_GENRES_SQL = f"""
WITH listed(list_pos, genre) AS (VALUES {", ".join(f"({i}, '{g}')" for i, g in enumerate(RARE_GENRES))})
SELECT CAST(l.list_pos AS INTEGER) AS list_pos, m.src_pos, m.mix_id, m.genre
FROM (SELECT src_pos, mix_id, {GENRE_SQL} AS genre FROM mix_catalog) m JOIN listed l USING (genre)
"""

# Same result in SQL (DuckDB dialect): near-equal contiguous batches of about fifty track occurrences.
ASSIGN_BATCHES_SQL = f"""{CATALOG_CTES_SQL}, occ AS (
  SELECT src_pos, CAST(row_number() OVER (PARTITION BY src_pos ORDER BY list_pos) - 1 AS INTEGER) AS track_pos, track_id
  FROM matched
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY src_pos, track_pos) - 1 AS r, count(*) OVER () AS n FROM occ
), sized AS (
  SELECT *, n // 50 + 1 AS k FROM ranked
), parts AS (
  SELECT *, n // k AS q, n % k AS rem FROM sized
)
SELECT src_pos, track_pos, track_id,
       CAST(CASE WHEN r < rem * (q + 1) THEN r // (q + 1) ELSE rem + (r - rem * (q + 1)) // q END AS INTEGER) AS batch_id,
       CAST(CASE WHEN r < rem * (q + 1) THEN q + 1 ELSE q END AS INTEGER) AS batch_size
FROM parts
"""

# Same result in SQL (DuckDB dialect): first and last five records in file order.
HEAD_TAIL_SQL = """
SELECT 'head' AS side, CAST(row_number() OVER (ORDER BY src_pos) AS INTEGER) AS position, src_pos, mix_id, mix_title
FROM (SELECT * FROM mix_catalog ORDER BY src_pos LIMIT 5)
UNION ALL
SELECT 'tail', CAST(row_number() OVER (ORDER BY src_pos) AS INTEGER), src_pos, mix_id, mix_title
FROM (SELECT * FROM mix_catalog ORDER BY src_pos DESC LIMIT 5)
"""

WANTED_SQL = "wanted AS (SELECT DISTINCT unnest(tracklist)['id'] AS track_id FROM mix_catalog)"

# Same result in SQL (DuckDB dialect): wanted ids on disk, with their file counts.
TRACKS_PRESENT_SQL = f"""WITH {STEMS_SQL}, {WANTED_SQL}
SELECT w.track_id, count(*) AS files FROM wanted w JOIN stems s USING (track_id) GROUP BY w.track_id
"""

# Same result in SQL (DuckDB dialect): wanted ids not on disk, with the records listing them.
TRACKS_MISSING_SQL = f"""WITH {STEMS_SQL}, e AS (
  SELECT src_pos, unnest(tracklist)['id'] AS track_id FROM mix_catalog
)
SELECT track_id, count(DISTINCT src_pos) AS mixes FROM e
WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT track_id FROM stems WHERE track_id IS NOT NULL)
GROUP BY track_id
"""

# Same result in SQL (DuckDB dialect): first title and number of spellings of every known track.
TRACK_DICTIONARY_SQL = """
WITH e AS (
  SELECT src_pos, unnest(tracklist) AS t, generate_subscripts(tracklist, 1) AS pos FROM mix_catalog
)
SELECT t['id'] AS track_id, arg_min_null(t['title'], (src_pos, pos)) AS title, count(DISTINCT t['title']) AS titles
FROM e WHERE t['id'] IS NOT NULL GROUP BY t['id']
"""

# Same result in SQL (DuckDB dialect): first-dot and last-dot ids of library file names.
FILE_IDS_FIRST_DOT_SQL = r"""
WITH f AS (SELECT path, regexp_extract(path, '[^/]*$') AS file_name FROM library_files)
SELECT path, file_name, split_part(file_name, '.', 1) AS first_dot_id,
       regexp_replace(file_name, '(?s)^(.+)\.[^.]*$', '\1') AS last_dot_id,
       split_part(file_name, '.', 1) <> regexp_replace(file_name, '(?s)^(.+)\.[^.]*$', '\1') AS differs
FROM f
"""

# Same result in SQL (DuckDB dialect): ids read by dropping an eight-character suffix.
FILE_IDS_STRIP_SUFFIX_SQL = f"""WITH {WANTED_SQL}, f AS (
  SELECT CASE WHEN length(n) > 8 THEN left(n, length(n) - 8) ELSE '' END AS id
  FROM (SELECT regexp_extract(path, '[^/]*$') AS n FROM library_files)
)
SELECT id, count(*) AS files, id IN (SELECT track_id FROM wanted WHERE track_id IS NOT NULL) AS wanted
FROM f GROUP BY id
"""

# Same result in SQL (DuckDB dialect): genre of the first available occurrence of every track.
LABEL_EXAMPLES_SQL = f"""{CATALOG_CTES_SQL}, occ AS (
  SELECT src_pos, CAST(row_number() OVER (PARTITION BY src_pos ORDER BY list_pos) - 1 AS INTEGER) AS track_pos,
         track_id, genre, mix_id FROM matched
)
SELECT track_id, arg_min_null(src_pos, (src_pos, track_pos)) AS first_src_pos,
       arg_min_null(track_pos, (src_pos, track_pos)) AS first_track_pos,
       arg_min_null(genre, (src_pos, track_pos)) AS genre_label, count(DISTINCT mix_id) AS mixes
FROM occ GROUP BY track_id
"""

# Same result in SQL (DuckDB dialect): identified entries per genre and how many are on disk.
LIBRARY_COVERAGE_SQL = f"""WITH {STEMS_SQL}, e AS (
  SELECT {GENRE_SQL} AS genre, unnest(tracklist)['id'] AS track_id FROM mix_catalog
), f AS (
  SELECT genre, track_id, track_id IN (SELECT track_id FROM stems) AS on_disk FROM e
  WHERE genre IS NOT NULL AND track_id IS NOT NULL
)
SELECT genre, count(*) AS identified, count(*) FILTER (WHERE on_disk) AS on_disk,
       count(DISTINCT track_id) AS distinct_ids, count(DISTINCT track_id) FILTER (WHERE on_disk) AS distinct_on_disk,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE on_disk) AS DOUBLE) / count(*) END AS coverage
FROM f GROUP BY genre
"""

# Same result in SQL (DuckDB dialect): library files whose stem no catalog tracklist lists.
LIBRARY_ORPHANS_SQL = rf"""WITH {WANTED_SQL}
SELECT path, track_id, length FROM (
  SELECT path, length, regexp_replace(regexp_extract(path, '[^/]*$'), '(?s)^(.+)\.[^.]*$', '\1') AS track_id
  FROM library_files
) WHERE track_id NOT IN (SELECT track_id FROM wanted WHERE track_id IS NOT NULL)
"""

# Same result in SQL (DuckDB dialect): mixes captured more than once and how their counts changed.
RECAPTURED_MIXES_SQL = """
SELECT mix_id, count(*) AS captures, min(captured_at) AS first_captured_at, max(captured_at) AS last_captured_at,
       count(DISTINCT tracks_total) AS distinct_totals, count(DISTINCT tracks_identified) AS distinct_identified
FROM mix_catalog WHERE mix_id IS NOT NULL GROUP BY mix_id HAVING count(*) >= 2
"""


def _raw(spark, data_dir):
    return read_catalog(spark, data_dir)


def _files_per_mix(spark, data_dir, with_genre: bool = True):
    raw = _raw(spark, data_dir)
    src = raw.select("src_pos", genre_of("tags").alias("genre"), "tracklist") if with_genre else raw
    return cat.files_per_mix(src, stems(spark, data_dir), keep=["genre"] if with_genre else None)


def catalog_summary(spark: SparkSession, data_dir: str, lo: int = 5, hi: int = 20) -> DataFrame:
    """One row: mixes with ``lo`` to ``hi`` files, their file total and extremes, distinct genres."""
    per_mix = _files_per_mix(spark, data_dir).where(F.col("files_count").between(lo, hi))
    return rep.summary_of_files(per_mix)


def genre_extremes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top and bottom ``k`` genres by mixes with 5 to 20 files, both listed descending."""
    report = cat.genre_file_report(_raw(spark, data_dir), read_library(spark, data_dir), 5, 20)
    return rep.genre_extremes(report, k)


def mixes_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per non-null genre."""
    return rep.count_by(_raw(spark, data_dir).select(genre_of("tags").alias("genre")), "genre", "mix_count")


def files_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixes and available file occurrences per genre, every mix with at least one file."""
    return cat.genre_file_report(_raw(spark, data_dir), read_library(spark, data_dir))


def year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per carried-forward year."""
    return rep.count_by(cat.clean_catalog(_raw(spark, data_dir)), "year", "mixes")


def files_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixes per number of tracks on disk (mixes with none left out)."""
    return rep.count_by(_files_per_mix(spark, data_dir, with_genre=False), "files_count", "mixes")


def track_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each track on disk across mixes and the records they come from."""
    entries = cat.tracklist_entries(cat.clean_records(_raw(spark, data_dir)))
    return (cat.on_disk(entries, stems(spark, data_dir))
            .groupBy("track_id").agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("src_pos").alias("mixes")))


def track_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog-wide tracklist entry totals."""
    return rep.track_totals(_raw(spark, data_dir))


def repeated_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every occurrence on disk of a track that occurs at least twice."""
    occ = tracks(spark, data_dir).select("src_pos", "track_pos", "track_id", "mix_id")
    return rep.repeated(occ).select("src_pos", "track_pos", "track_id", "mix_id", "occurrences")


def describe_mixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of the numeric columns of mixes with tracks on disk."""
    clean = cat.clean_catalog(_raw(spark, data_dir))
    mixes = clean.join(_files_per_mix(spark, data_dir, with_genre=False), "src_pos")
    return rep.describe(mixes, DESCRIBED_COLUMNS)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and non-null counts of every raw catalog column."""
    return rep.null_profile(_raw(spark, data_dir), MIX_CATALOG_COLUMNS)


def missing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose title does not start with a four-digit year."""
    return _raw(spark, data_dir).where(~starts_with_year("mix_title")).select("src_pos", "mix_id", "mix_title")


def genre_year_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per (genre, carried-forward year)."""
    clean = cat.clean_catalog(_raw(spark, data_dir))
    return (clean.where(F.col("genre").isNotNull() & F.col("year").isNotNull())
            .groupBy("genre", "year").agg(F.count(F.lit(1)).alias("mixes")))


def filter_identified_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of which strictly more than half of the tracks are identified."""
    return rep.filter_identified_ratio(_raw(spark, data_dir))


def exclude_genres(spark: SparkSession, data_dir: str, excluded: list[str] | None = None) -> DataFrame:
    """Records outside the excluded genres; records without a genre are kept."""
    records = _raw(spark, data_dir).select("src_pos", "mix_id", genre_of("tags").alias("genre"))
    return rep.exclude_genres(records, EXCLUDED_GENRES if excluded is None else excluded)


def filter_identified_count(spark: SparkSession, data_dir: str, below: int = 11) -> DataFrame:
    """Records with fewer than ``below`` identified tracks."""
    return _raw(spark, data_dir).where(F.col("tracks_identified") < below).select("src_pos", "mix_id", "tracks_identified")


def select_genres(spark: SparkSession, data_dir: str, genres: list[str] | None = None) -> DataFrame:
    """Records of a list of rare genres, with the list position."""
    records = _raw(spark, data_dir).select("src_pos", "mix_id", genre_of("tags").alias("genre"))
    return rep.select_genres(records, RARE_GENRES if genres is None else genres)


def assign_batches(spark: SparkSession, data_dir: str, target: int = 50) -> DataFrame:
    """Track occurrences on disk cut into contiguous near-equal batches of about ``target`` rows."""
    occ = cut_lineage(tracks(spark, data_dir).select("src_pos", "track_pos", "track_id"))
    ranked = global_position(occ, "src_pos", "_rank", tie_cols=["track_pos"], total_col="_total")
    batch, size = near_equal_batches(F.col("_rank"), F.col("_total"), target)
    return ranked.select("src_pos", "track_pos", "track_id", batch.alias("batch_id"), size.alias("batch_size"))


def head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last five records in file order."""
    return rep.head_tail(_raw(spark, data_dir))


def tracks_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct wanted ids on disk, with their library file counts."""
    return rep.tracks_present(_raw(spark, data_dir), stems(spark, data_dir))


def tracks_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct wanted ids not on disk, with the records listing them."""
    return rep.tracks_missing(_raw(spark, data_dir), stems(spark, data_dir))


def track_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, first title and number of distinct titles of every known track."""
    return rep.track_dictionary(_raw(spark, data_dir))


def file_ids_first_dot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Library file names read with the legacy first-dot rule next to the last-dot rule."""
    return rep.file_ids(read_library(spark, data_dir))


def file_ids_strip_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids read by dropping an eight-character suffix, flagged when some tracklist wants them."""
    return rep.strip_suffix_ids(read_library(spark, data_dir), _raw(spark, data_dir))


def label_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every track on disk labelled with the genre of its first occurrence."""
    return rep.label_examples(tracks(spark, data_dir))


def library_coverage_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: identified entries, how many are on disk, and the same for distinct ids."""
    return rep.coverage_by_genre(_raw(spark, data_dir), stems(spark, data_dir))


def approx_distinct_tracks_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact records and approximate distinct tracks per genre, in one pass."""
    return rep.approx_tracks_per_genre(_raw(spark, data_dir))


def genre_balanced_sample(spark: SparkSession, data_dir: str, per_genre: int = 100) -> DataFrame:
    """At most ``per_genre`` records of every genre, chosen repeatably."""
    records = _raw(spark, data_dir).select("src_pos", genre_of("tags").alias("genre"))
    return rep.balanced_sample(records, per_genre)


def library_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Library files whose stem no catalog tracklist lists: candidates for clean-up or for a
    missing catalog capture."""
    library = read_library(spark, data_dir).select("path", stem_of("path").alias("track_id"), "length")
    return library.join(rep.wanted_ids(_raw(spark, data_dir)), "track_id", "left_anti").select(
        "path", "track_id", "length")


def recaptured_mixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixes captured more than once: captures, first and last capture time, and how many distinct
    claimed totals and identified counts the captures carry (1 means they agree)."""
    raw = _raw(spark, data_dir).where(F.col("mix_id").isNotNull())
    return (raw.groupBy("mix_id").agg(
        F.count(F.lit(1)).alias("captures"), F.min("captured_at").alias("first_captured_at"),
        F.max("captured_at").alias("last_captured_at"), F.count_distinct("tracks_total").alias("distinct_totals"),
        F.count_distinct("tracks_identified").alias("distinct_identified"))
        .where(F.col("captures") >= 2))
