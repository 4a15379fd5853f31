"""Co-occurrence jobs against brute force, and merges and streams against their batch results."""

import datetime as dt
import os
import re
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from mixgrid.operators import coplay, upsert
from mixgrid.plans import cooccurrence as co
from mixgrid.plans import pages as pg_plans
from mixgrid.sources.tables import read_catalog, read_pages
from mixgrid.streaming import ingest
from oracle import assert_matches_sql


def test_similar_mixes_exact_with_hot_tracks(spark, sf_mid, odd_dir):
    for data_dir in (sf_mid, odd_dir):
        raw = read_catalog(spark, data_dir)
        for threshold, max_hot in [(2, 10), (3, 1), (1, 0)]:
            got = coplay.similar_mixes(raw, k=5, hot_threshold=threshold, max_hot=max_hot)
            assert_matches_sql(got, data_dir, co.SIMILAR_MIXES_SQL)


def test_similar_mixes_count_each_pair_once(spark, sf_mid):
    plan = coplay.similar_mixes(read_catalog(spark, sf_mid))._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join Inner, \(\(src_pos#\d+L < b#\d+L\) AND \(track_id", plan)


def test_co_played_and_transitions(spark, sf_mid):
    assert_matches_sql(co.co_played_tracks(spark, sf_mid), sf_mid, co.CO_PLAYED_TRACKS_SQL)
    assert_matches_sql(co.track_transitions(spark, sf_mid), sf_mid, co.TRACK_TRANSITIONS_SQL)


def test_unwrap_pairs_takes_second_field(spark):
    df = spark.createDataFrame([(1, ("k", "v"), [("a", "x"), ("b", "y")], [("only",)])],
                               "id INT, pair STRUCT<a: STRING, b: STRING>, "
                               "items ARRAY<STRUCT<a: STRING, b: STRING>>, one ARRAY<STRUCT<a: STRING>>")
    row = coplay.unwrap_pairs(df).collect()[0]
    assert row.pair == "v" and row.items == ["x", "y"] and row.one[0].a == "only"


def test_merge_is_idempotent_and_order_free(spark, sf_mid):
    caps = upsert.captures_of(read_catalog(spark, sf_mid))
    parts = [caps.where(F.pmod(F.xxhash64("src_pos"), F.lit(4)) == b) for b in range(4)]
    results = []
    for order in ([0, 1, 2, 3], [3, 1, 0, 2, 0, 3]):
        root = tempfile.mkdtemp(prefix="merge-")
        for b in order:
            upsert.merge_captures(spark, parts[b], root)
        results.append(sorted(map(tuple, upsert.latest_table(spark, root).drop("tracklist").collect())))
    assert results[0] == results[1]
    assert_matches_sql(co.upsert_mix_catalog(spark, sf_mid), sf_mid, co.UPSERT_MIX_CATALOG_SQL)


def test_page_merge_survives_a_stop_during_its_writes(spark, sf_mid):
    pages = read_pages(spark, sf_mid)
    parts = [pages.where(F.pmod(F.xxhash64("url", "fetched_at"), F.lit(2)) == b) for b in range(2)]
    results = []
    for stopped in (False, True):
        root = tempfile.mkdtemp(prefix="merge-pages-")
        for part in parts:
            upsert.merge_page_captures(spark, part, root)
            if stopped:  # some files of the batch were in place before it is applied again, whole
                written = spark.read.schema(upsert.ENTRIES).parquet(f"{root}/entries")
                written.sample(0.4, seed=3).write.mode("append").parquet(f"{root}/entries")
                upsert.merge_page_captures(spark, part, root)
        results.append(sorted(map(tuple, upsert.page_entries(spark, root).collect())))
    assert results[0] == results[1] != []


def test_a_page_that_lost_its_tracklist_loses_its_entries(spark):
    # A made-up page, captured with one entry and later with none.
    entry = '<title>Set</title><ol><li><span data-youtubeid="t0000000001"></span></li></ol>'
    rows = [("u", dt.datetime(2024, 1, day), 200, html) for day, html in ((1, entry), (2, "<title>Set</title>"))]
    captures = spark.createDataFrame(rows, "url string, fetched_at timestamp, status int, html string")
    root = tempfile.mkdtemp(prefix="merge-lost-")
    assert upsert.page_entries(spark, root).count() == 0
    upsert.merge_page_captures(spark, captures.where("day(fetched_at) = 1"), root)
    assert upsert.page_entries(spark, root).count() == 1
    upsert.merge_page_captures(spark, captures, root)
    upsert.merge_page_captures(spark, captures.where("day(fetched_at) = 1"), root)
    assert upsert.page_entries(spark, root).count() == 0


def test_stream_restart_and_equivalence(spark, sf_mid):
    root = tempfile.mkdtemp(prefix="stream-")
    first = ingest.ingest_catalog(spark, sf_mid, root)
    n = first.count()
    again = ingest.ingest_catalog(spark, sf_mid, root)
    assert again.count() == n
    assert_matches_sql(again.select("mix_id", "src_pos", "captured_at", "genre", "tracks_total", "versions"),
                       sf_mid, co.STREAM_CATALOG_SQL)


def test_page_stream_keeps_latest_capture(spark, sf_mid):
    root = tempfile.mkdtemp(prefix="pages-")
    src = tempfile.mkdtemp(prefix="pages-src-")
    pages = read_pages(spark, sf_mid)
    # Newer captures arrive first and older ones late; the late ones must change nothing.
    newest = F.max("fetched_at").over(Window.partitionBy("url"))
    ordered = pages.withColumn("_newest", F.col("fetched_at") == newest)
    table = os.path.join(src, "captured_pages.parquet")
    ordered.where("_newest").drop("_newest").coalesce(1).write.mode("append").parquet(table)
    ordered.where("not _newest").drop("_newest").coalesce(1).write.mode("append").parquet(table)
    got = ingest.ingest_pages(spark, src, root, files_per_batch=1)
    expected = pg_plans.crawl_tracklists(spark, sf_mid)
    assert sorted(map(tuple, got.select(expected.columns).collect())) == sorted(map(tuple, expected.collect()))
    shutil.rmtree(src)


def test_catalog_stream_resumes_after_new_files(spark, sf_mid):
    src = tempfile.mkdtemp(prefix="catalog-src-")
    root = tempfile.mkdtemp(prefix="catalog-stream-")
    table = os.path.join(src, "mix_catalog.parquet")
    raw = read_catalog(spark, sf_mid)
    early = raw.where(F.pmod(F.col("src_pos"), F.lit(2)) == 0)
    late = raw.where(F.pmod(F.col("src_pos"), F.lit(2)) == 1)
    early.coalesce(1).write.parquet(table)
    ingest.ingest_catalog(spark, src, root)
    late.coalesce(1).write.mode("append").parquet(table)
    got = ingest.ingest_catalog(spark, src, root)
    assert_matches_sql(got.select("mix_id", "src_pos", "captured_at", "genre", "tracks_total", "versions"),
                       sf_mid, co.STREAM_CATALOG_SQL)
    shutil.rmtree(src)
