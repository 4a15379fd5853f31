"""The hand-written catalog case, edge cases, and order-independence of the bucketed operators."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mixgrid.operators import catalog as cat
from mixgrid.operators import reports as rep
from mixgrid.operators.ordering import fill_forward, global_position, global_rank, near_equal_batches

SCHEMA = ("src_pos BIGINT, mix_id STRING, mix_title STRING, url STRING, audio_source STRING, audio_url STRING, "
          "tracks_identified INT, tracks_total INT, transitions STRING, timestamps STRING, "
          "tracklist ARRAY<STRUCT<id: STRING, title: STRING>>, tags ARRAY<STRUCT<key: STRING>>, captured_at TIMESTAMP")
T = dt.datetime(2024, 1, 1)


def rec(pos, mix, title, tags, ids, ident, total):
    tl = None if ids is None else [(i, f"title {i}") for i in ids]
    tg = None if tags is None else [(f"Category:{t}",) for t in tags]
    return (pos, mix, title, None, None, None, ident, total, None, None, tl, tg, T)


@pytest.fixture(scope="module")
def catalog(spark):
    # Catalog records made up for the test.
    rows = [
        rec(0, "m0", "2001-05-01 - A", ["2001", "House"], ["a", "b", None, "a"], 3, 4),
        rec(1, "m1", "1999 - B", ["Techno"], ["z"], 1, 1),
        rec(2, "m2", "199X - C", ["Techno"], ["b", "c", "_d"], 3, 3),
        rec(3, "m3", "-123 - D", ["Drum & Bass"], ["c", None], 1, 2),
        rec(4, "m4", "2010 - E", ["House"], [], 0, 0),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def library(spark):
    files = ["/l/a.mp3", "/l/a.wav", "/l/b.mp3", "/l/c.flac", "/l/_d.mp3", "/l/x.mp3", "/l/.hidden"]
    return spark.createDataFrame([(p, 1, T) for p in files], "path STRING, length BIGINT, modified_at TIMESTAMP")


def test_hand_written_catalog(catalog, library):
    stems = cat.library_stems(library)
    clean = cat.clean_catalog(catalog)
    mixes = {r.mix_id: r for r in cat.mixes_with_files(clean, stems).collect()}
    assert {k: v.available_files for k, v in mixes.items()} == {
        "m0": ["a", "b", "a"], "m2": ["b", "c", "_d"], "m3": ["c"]}
    assert mixes["m2"].year == 1999 and mixes["m3"].year == 1999
    assert [mixes[k].mix_pos for k in ["m0", "m2", "m3"]] == [0, 1, 2]
    bounded = {r.mix_id for r in cat.mixes_with_files(clean, stems, 3, 3).collect()}
    assert bounded == {"m0", "m2"}
    assert {r.mix_id for r in rep.filter_identified_ratio(catalog).collect()} == {"m0", "m1", "m2"}
    per_mix = cat.files_per_mix(catalog.select("src_pos", F.lit("g").alias("genre"), "tracklist"), stems, ["genre"])
    s = rep.summary_of_files(per_mix).collect()[0]
    assert (s.mixes, s.files_total, s.files_min, s.files_max) == (3, 7, 1, 3)
    occ = cat.tracks_table(cat.clean_records(catalog), stems)
    assert occ.count() == 7
    assert rep.repeated(occ.select("track_id", "src_pos", "track_pos")).count() == 6
    labels = {r.track_id: r.genre_label for r in rep.label_examples(occ).collect()}
    assert labels == {"a": "House", "b": "House", "c": "Techno", "_d": "Techno"}
    present = {r.track_id for r in rep.tracks_present(catalog, stems).collect()}
    missing = {r.track_id for r in rep.tracks_missing(catalog, stems).collect()}
    assert present == {"a", "b", "c", "_d"} and missing == {"z"}
    paths = {(r.src_pos, r.track_pos): r.input_path for r in occ.collect()}
    assert paths[(0, 0)] == "/l/a.mp3"


def test_edge_records(spark):
    rows = [rec(5, "e0", "  2001", None, None, None, None), rec(6, "e1", "2002x", [], [], 1, 0),
            rec(7, None, None, ["X", "Category:Y"], [None], 2, 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    clean = {r.src_pos: r for r in cat.clean_catalog(df).collect()}
    assert clean[5].genre is None and clean[5].year is None and clean[5].tracklist is None
    assert clean[6].genre is None and clean[6].year == 2002 and clean[6].tracklist == []
    assert clean[7].genre == "Y" and clean[7].year == 2002
    assert rep.filter_identified_ratio(df).count() == 1
    totals = rep.track_totals(df).collect()[0]
    assert (totals.entries, totals.identified, totals.unidentified, totals.distinct_ids) == (1, 0, 1, 0)


def test_empty_catalog(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert cat.clean_catalog(df).count() == 0
    row = rep.track_totals(df).collect()[0]
    assert row.entries == 0


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 400), st.one_of(st.none(), st.integers(1990, 2020))),
                min_size=1, max_size=40, unique_by=lambda t: t[0]),
       st.sampled_from([1, 3, 64]))
def test_bucketed_order_equals_plain(spark, rows, width):
    df = spark.createDataFrame(rows, "pos BIGINT, v INT")
    got = {r.pos: (r.filled, r.rank) for r in global_position(
        fill_forward(df, "pos", "v", "filled", width=width), "pos", "rank", width=width).collect()}
    last = None
    for i, (pos, v) in enumerate(sorted(rows)):
        last = v if v is not None else last
        assert got[pos] == (last, i)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(0, 10, allow_nan=False), min_size=1, max_size=60), st.integers(1, 5))
def test_range_rank_equals_sorted(spark, values, parts):
    df = spark.createDataFrame([(float(v), f"k{i}") for i, v in enumerate(values)], "v DOUBLE, k STRING")
    got = {r.k: r.r for r in global_rank(df, ["v", "k"], "r", partitions=parts).collect()}
    expected = {k: i for i, (_, k) in enumerate(sorted((float(v), f"k{i}") for i, v in enumerate(values)))}
    assert got == expected


def test_batches_of_one_hundred(spark):
    df = spark.range(100).select(F.col("id").alias("r"), F.lit(100).alias("n"))
    b, s = near_equal_batches(F.col("r"), F.col("n"))
    sizes = {}
    for row in df.select(b.alias("b"), s.alias("s")).collect():
        sizes.setdefault(row.b, set()).add(row.s)
    counts = df.select(b.alias("b")).groupBy("b").count().orderBy("b").collect()
    assert [c["count"] for c in counts] == [34, 33, 33]
    assert all(len(v) == 1 for v in sizes.values())
