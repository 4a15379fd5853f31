"""A track that most tracklists hold must not end up in one task of the library join."""

import pytest
from pyspark.sql import functions as F

from mixgrid.operators import catalog

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def shuffled_joins(spark):
    before = {key: spark.conf.get(key, None) for key in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.mark.parametrize("stem_cols", [None, ["input_path"]])
def test_hot_track_is_split(spark, shuffled_joins, stem_cols):
    ids = F.array(F.lit("hot"), F.concat(F.lit("t"), F.col("id") % 5000))
    records = spark.range(0, 200_000, numPartitions=8).select(F.col("id").alias("src_pos"), ids.alias("tracklist"))
    library = spark.range(2500).select(F.concat(F.lit("/music/t"), "id", F.lit(".mp3")).alias("path")).union(
        spark.createDataFrame([("/music/hot.mp3",)], "path STRING"))
    found = catalog.available_occurrences(records, catalog.library_stems(library), stem_cols=stem_cols)
    assert len(found.collect()) == 300_000
    assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
