"""Text and paths that must survive a trip through files."""

import os

from mixgrid.plans.catalog import CSV_OPTIONS, _write_csv
from mixgrid.sources.tables import read_catalog, read_stream


def test_csv_keeps_blanks_line_breaks_and_quotes(spark):
    rows = [(1, " House "), (2, "two\nlines"), (3, 'say "so", \\ then'), (4, None), (5, "plain")]
    path = _write_csv(spark.createDataFrame(rows, "id long, genre string"), spark, "csv/round_trip")
    back = spark.read.schema("id long, genre string").options(**CSV_OPTIONS, multiLine=True).csv(path)
    assert sorted(map(tuple, back.collect())) == rows


def test_table_folder_given_as_uri_streams_every_row(spark, sf_small, tmp_path):
    catalog = read_catalog(spark, sf_small)
    catalog.repartition(3).write.parquet(str(tmp_path / "mix_catalog.parquet"))
    query = (read_stream(spark, f"file://{tmp_path}", "mix_catalog").writeStream.format("memory").queryName("uri_rows")
             .option("checkpointLocation", os.path.join(str(tmp_path), "state")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("uri_rows").count() == catalog.count()
