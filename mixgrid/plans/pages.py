"""Page-extraction jobs over the captured pages of the mix site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixgrid.functions.columns import genre_of
from mixgrid.operators import pages as pg
from mixgrid.plans.catalog import stems, write_table
from mixgrid.session import cut_lineage
from mixgrid.sources.tables import read_catalog, read_pages

# Same result in SQL (DuckDB dialect): capture counts per url and the time of the latest usable capture.
LATEST_PAGE_CAPTURES_SQL = """
WITH c AS (SELECT url, fetched_at, coalesce(status = 200 AND html IS NOT NULL, false) AS ok FROM captured_pages)
SELECT url, count(*) AS captures, count(*) FILTER (WHERE NOT ok) AS failed, bool_or(ok) AS ok,
       max(fetched_at) FILTER (WHERE ok) AS fetched_at
FROM c GROUP BY url
"""


def latest_page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture report per url; failed captures are quarantined with their status and the chosen
    capture of each url is stored for the extraction jobs."""
    pages = read_pages(spark, data_dir)
    write_table(pg.failed_captures(pages), spark, "page_rejects")
    write_table(pg.chosen_captures(pages), spark, "page_captures")
    return pg.capture_report(pages)


def _occurrences(spark, data_dir):
    return pg.taxonomy_occurrences(read_pages(spark, data_dir))


def crawl_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres and subgenres of the genre index: first position, level and link of the last occurrence."""
    return pg.taxonomy(_occurrences(spark, data_dir)).select("name", "pos", "level", "link")


def taxonomy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of genres, subgenres and all taxonomy entries."""
    tax = pg.taxonomy(_occurrences(spark, data_dir))
    return tax.agg(F.count(F.when(F.col("level") == "genre", F.lit(1))).alias("genres"),
                   F.count(F.when(F.col("level") == "subgenre", F.lit(1))).alias("subgenres"),
                   F.count(F.lit(1)).alias("total"))


def subgenre_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every taxonomy link occurrence; subgenres with the genre heading their paragraph."""
    return pg.subgenre_parents(_occurrences(spark, data_dir))


def crawl_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered mix links of every captured genre listing page."""
    return pg.listings(read_pages(spark, data_dir))


def listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages, listed mixes and distinct links per genre."""
    return pg.listings(read_pages(spark, data_dir)).groupBy("genre").agg(
        F.count_distinct("url").alias("pages"), F.count(F.lit(1)).alias("listed"),
        F.count_distinct("link").alias("distinct_links"))


def _entries(spark, data_dir):
    return pg.tracklist_entries(read_pages(spark, data_dir))


def crawl_tracklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identified entries (video id, artist, title) of every captured mix page."""
    return _entries(spark, data_dir).select("url", "mix_title", "pos", "track_id", "artist", "title")


def tracklist_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested view of each captured tracklist."""
    return pg.tracklist_map(_entries(spark, data_dir))


def fetch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed listed video ids not yet in the library, with source URL and target path."""
    return pg.fetch_manifest(_entries(spark, data_dir), stems(spark, data_dir))


def crawl_link_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level genres -> listed mix pages, with capture state and entry counts; links not yet
    captured are stored as the ``pending_pages`` table."""
    pages = read_pages(spark, data_dir)
    els = pg.parsed_captures(pages, pg.CHAIN_TAGS)
    tax = pg.taxonomy(pg.taxonomy_occurrences(pages, elements=els))
    chain = pg.link_chain(tax, pg.listings(pages, elements=els), pages, pg.tracklist_entries(pages, elements=els))
    write_table(chain.where(~F.col("captured")).select("genre", "link"), spark, "pending_pages")
    return chain


def extract_list_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """First link of each list item on the captured artist index pages, keyed by its text."""
    return pg.list_links(read_pages(spark, data_dir)).select("url", "text", "pos", "link")


def extract_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct artist names marked by an ``artist`` class, with the pages they occur on."""
    return pg.artists(read_pages(spark, data_dir))


def artist_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One search URL per extracted artist name."""
    return pg.artist_queries(pg.artists(read_pages(spark, data_dir)))


def tracklist_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog tracklists against the tracklists captured from the mix pages."""
    return pg.tracklist_consistency(read_catalog(spark, data_dir), _entries(spark, data_dir))


def taxonomy_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxonomy names (decoded) matched to catalog genres, with mixes per genre."""
    tax = pg.taxonomy(_occurrences(spark, data_dir))
    genres = read_catalog(spark, data_dir).select(genre_of("tags").alias("genre"))
    return pg.taxonomy_catalog_match(tax, genres)


# Genres whose mixes are collected when none are named; as in the links of the genre index.
NAMED_GENRES = ("Quartz_House", "Drum_%26_Wire", "Moss_Dub", "Slow_Polar_Disco")


def crawl_named_genres(spark: SparkSession, data_dir: str, names: tuple[str, ...] = NAMED_GENRES) -> DataFrame:
    """Tracklists of all captured mixes in the genres called ``names``, ready for fetching their tracks.

    Names that the genre index lacks are stored as the ``unknown_genres`` table, and listed mix pages without a
    usable capture as ``uncaptured_mixes``; neither stops the job.
    """
    pages = read_pages(spark, data_dir)
    els = pg.parsed_captures(pages, pg.CHAIN_TAGS)
    found, unknown, missing = pg.named_genres(
        spark.createDataFrame([(n,) for n in names], "name string"), pg.taxonomy(pg.taxonomy_occurrences(pages, elements=els)),
        pg.listings(pages, elements=els), pages, pg.tracklist_entries(pages, elements=els))
    write_table(unknown, spark, "unknown_genres")
    write_table(missing, spark, "uncaptured_mixes")
    return found


def plan_balanced_crawl(spark: SparkSession, data_dir: str, goal: int = 20) -> DataFrame:
    """The mix pages to fetch next, so that every genre comes to ``goal`` captured mixes if it lists as many."""
    pages = read_pages(spark, data_dir)
    return pg.balanced_crawl(cut_lineage(pg.listings(pages)), pages, goal)


def refresh_catalog_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog brought up to date from newer captures of the mix pages, with the mixes that only pages know;
    written as the ``refreshed_catalog`` table."""
    pages = read_pages(spark, data_dir)
    els = pg.parsed_captures(pages, pg.CHAIN_TAGS)
    return write_table(pg.refreshed_catalog(read_catalog(spark, data_dir), pg.tracklist_entries(pages, elements=els),
                                            pg.listings(pages, elements=els)), spark, "refreshed_catalog")
