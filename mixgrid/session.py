"""Session helpers: a tuned local/cluster session and the shared store folder for written tables."""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

# Settings every job relies on: UTC timestamps, AQE with skew-join splitting and partition
# coalescing, Arrow for the Python steps. Cluster-specific sizes are left to the deployment.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Audio blobs and pages can be megabytes per row: bound Arrow batches by bytes, not only rows.
    BATCH_BYTES_CONF: str(BATCH_BYTES),
    "spark.ui.enabled": "false",
}

STORE_CONF = "spark.mixgrid.store"


def build_session(master: str | None = None, app_name: str = "mixgrid",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def hold_batches(spark: SparkSession) -> None:
    """Hold the session's Arrow batches to ``BATCH_BYTES`` from here on, for steps over audio or pictures."""
    held = spark.conf.get(BATCH_BYTES_CONF, None) or ""
    if not held.isdigit() or int(held) > BATCH_BYTES:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present (a machine-local folder would be lost with its
    executor). A local session without it gets a fresh scratch folder, made once per session.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not _is_local(spark):
        raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
    scratch = tempfile.mkdtemp(prefix="mixgrid-ckpt-")
    spark.conf.set("spark.checkpoint.dir", scratch)
    spark.sparkContext.setCheckpointDir(scratch)
    return scratch


def store_root(spark: SparkSession) -> str:
    """Folder holding the tables that jobs write (mixes, tracks, playlists, frames, ...).

    ``spark.mixgrid.store`` wins; otherwise a ``mixgrid-store`` folder inside the checkpoint folder.
    """
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        root = os.path.join(checkpoint_dir(spark), "mixgrid-store")
        spark.conf.set(STORE_CONF, root)
    return root


def store_path(spark: SparkSession, name: str) -> str:
    """Path of table ``name`` inside the store."""
    return os.path.join(store_root(spark), name)


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return it with a short lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    p, fs = _fs(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system."""
    p, fs = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the write of ``path`` finished: Spark leaves a ``_SUCCESS`` file when it commits a table."""
    return exists(spark, f"{path}/_SUCCESS")


def mark_complete(spark: SparkSession, path: str) -> None:
    """Mark a folder that isn't a single table (such as a model) as written in full."""
    p, fs = _fs(spark, f"{path}/_SUCCESS")
    fs.create(p).close()


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, never used version folder of table ``name`` in the store.

    Jobs never overwrite or delete what an earlier run stored: each write is a new version, and
    readers take the newest (names sort by creation time).
    """
    version = f"v={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    return store_path(spark, f"{name}/{version}")


def latest_path(spark: SparkSession, name: str) -> str | None:
    """The newest version of table ``name`` that was written in full, or None."""
    for version in reversed(child_dirs(spark, store_path(spark, name))):
        path = store_path(spark, f"{name}/{version}")
        if version.startswith("v=") and is_complete(spark, path):
            return path
    return None
