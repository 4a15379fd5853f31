"""Results do not depend on how the input is partitioned or ordered."""

from pyspark.sql import functions as F

from mixgrid.operators import catalog as cat
from mixgrid.operators import coplay
from mixgrid.operators import reports as rep
from mixgrid.operators.ordering import running_total
from mixgrid.sources.tables import read_catalog, read_library


def layouts(df):
    yield df.coalesce(1)
    yield df.repartition(13)
    yield df.orderBy(F.xxhash64(*df.columns[:1]).desc()).repartition(5)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_catalog_jobs_ignore_partitioning(spark, sf_mid):
    raw = read_catalog(spark, sf_mid)
    lib = read_library(spark, sf_mid)
    stems = cat.library_stems(lib)
    expected = None
    for variant in layouts(raw):
        got = (rows(cat.genre_file_report(variant, lib, 5, 20)),
               rows(cat.mixes_with_files(cat.clean_catalog(variant), stems).drop("tracklist")),
               rows(rep.track_totals(variant)),
               rows(coplay.similar_mixes(variant, hot_threshold=3)))
        expected = expected or got
        assert got == expected


def test_running_total_over_partitions(spark):
    rows = [(i * 7 % 50 // 5, i, i % 4) for i in range(50)]
    got = running_total(spark.createDataFrame(rows, "k int, i int, v long").repartition(6), ["k", "i"], "v", "total", partitions=7)
    expected, total = {}, 0
    for _, i, v in sorted(rows):
        total += v
        expected[i] = total
    assert {r.i: r.total for r in got.collect()} == expected
