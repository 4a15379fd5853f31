"""File inventory of a library folder as a DataFrame in the ``library_files`` schema.

Spark's ``binaryFile`` source skips empty files and names starting with ``_`` or ``.``, but track
ids can start with ``_``. This Python data source lists every file: the driver only lists the
top-level entries of the folder (one partition per sub-folder, plus one for loose files), and each
task walks its own sub-folder, so a library of millions of files is listed in parallel. The
folder must be visible to every executor (a shared mount).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from mixgrid.sources.tables import LIBRARY_FILES


class _Folder(InputPartition):
    def __init__(self, path: str, recursive: bool):
        super().__init__(path)
        self.path = path
        self.recursive = recursive


class _ListingReader(DataSourceReader):
    def __init__(self, root: str):
        self.root = root

    def partitions(self):
        parts = [_Folder(self.root, False)]
        with os.scandir(self.root) as entries:
            for entry in entries:
                if entry.is_dir(follow_symlinks=False):
                    parts.append(_Folder(entry.path, True))
        return parts

    def read(self, partition: _Folder):
        if partition.recursive:
            walker = os.walk(partition.path)
        else:
            walker = [(partition.path, [], [e.name for e in os.scandir(partition.path) if e.is_file()])]
        for folder, _, names in walker:
            for name in names:
                path = os.path.join(folder, name)
                try:
                    st = os.stat(path)
                except FileNotFoundError:
                    continue
                yield (path, st.st_size, dt.datetime.fromtimestamp(st.st_mtime, tz=dt.timezone.utc))


class LibraryListing(DataSource):
    """``spark.read.format("library_listing").load(folder)``: every file under ``folder``."""

    @classmethod
    def name(cls) -> str:
        return "library_listing"

    def schema(self) -> str:
        return LIBRARY_FILES

    def reader(self, schema) -> DataSourceReader:
        return _ListingReader(self.options["path"])


def list_library(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder`` (hidden and ``_`` names included) as ``path, length, modified_at``."""
    spark.dataSource.register(LibraryListing)
    return spark.read.format("library_listing").load(folder)
