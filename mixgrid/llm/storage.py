"""Reading corpus tables, and keeping intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from mixgrid.session import checkpoint_dir
from mixgrid.sources.tables import table_path

BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1000
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Corpus table ``name`` (``documents``, ``embeddings``, ``benchmark``, ``labels``) of ``data_dir``.

    Texts are long rows, so the session's Arrow batches are held to ``BATCH_ROWS`` rows from here on.
    """
    if int(spark.conf.get(BATCH_CONF)) > BATCH_ROWS:
        spark.conf.set(BATCH_CONF, BATCH_ROWS)
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and return it read back.

    This cuts the lineage like a checkpoint, survives lost executors, and later reads take only the
    columns they need. The folder is new for each call; the checkpoint folder's owner clears it. Nothing
    reads the shuffle files of the write again, so Spark drops them at its end.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/mixgrid-llm/{uuid.uuid4().hex}"
    before = spark.conf.get(CLEANUP_CONF)
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP_CONF, before)
    return spark.read.schema(df.schema).parquet(path)
