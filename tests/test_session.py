"""Stored tables are versioned, never overwritten; the command-line runner resolves jobs."""

import os

import pytest

from mixgrid import __main__ as cli
from mixgrid.plans.catalog import write_table
from mixgrid.session import BATCH_BYTES, BATCH_BYTES_CONF, child_dirs, latest_path, store_path
from mixgrid.sources.tables import read_audio


def test_writes_add_versions_and_keep_old_ones(spark):
    first = write_table(spark.range(3), spark, "versioned_demo")
    second = write_table(spark.range(5), spark, "versioned_demo")
    versions = child_dirs(spark, store_path(spark, "versioned_demo"))
    assert len(versions) >= 2
    assert first.count() == 3 and second.count() == 5
    assert spark.read.parquet(latest_path(spark, "versioned_demo")).count() == 5
    assert all(os.listdir(os.path.join(store_path(spark, "versioned_demo"), v)) for v in versions)


def test_runner_resolves_jobs_and_rejects_unknown_ones():
    assert cli.resolve("catalog.catalog_genre_report").__name__ == "catalog_genre_report"
    with pytest.raises(SystemExit):
        cli.resolve("catalog._private")
    with pytest.raises(SystemExit):
        cli.resolve("nowhere.job")


def test_runner_writes_a_new_folder(spark, sf_small, tmp_path):
    out = str(tmp_path / "report")
    assert cli.main(["reports.mixes_per_genre", sf_small, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_audio_is_read_in_small_batches(spark, tmp_path):
    spark.createDataFrame([("a.wav", b"")], "path string, content binary").write.parquet(str(tmp_path / "audio_blobs.parquet"))
    before = spark.conf.get(BATCH_BYTES_CONF)
    try:
        for held, expected in ((64 << 20, BATCH_BYTES), (1 << 20, 1 << 20)):
            spark.conf.set(BATCH_BYTES_CONF, held)
            read_audio(spark, str(tmp_path))
            assert int(spark.conf.get(BATCH_BYTES_CONF)) == expected
    finally:
        spark.conf.set(BATCH_BYTES_CONF, before)
