"""Folder listing keeps the names Spark's file sources hide."""

import os
import tempfile

from mixgrid.operators import catalog as cat
from mixgrid.sources.files import list_library


def test_listing_keeps_hidden_and_underscore_names(spark):
    root = tempfile.mkdtemp(prefix="lib-")
    # A small library folder made up for the test.
    names = {"3e/_abcdefghij.mp3": b"x", "3e/.sync_tmp": b"", "ff/Abc.WAV": b"yy", "loose.flac": b"z",
             "ff/deep/bpm_adjusted_a.mp3": b"q"}
    for rel, content in names.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(content)
    rows = {r.path: r.length for r in list_library(spark, root).collect()}
    assert rows == {os.path.join(root, k): len(v) for k, v in names.items()}
    stems = {r.track_id for r in cat.library_stems(list_library(spark, root)).collect()}
    assert {"_abcdefghij", ".sync_tmp", "Abc", "loose", "bpm_adjusted_a"} == stems


def test_catalog_json_lines_round_trip(spark, sf_mid):
    from mixgrid.sources.tables import read_catalog, read_catalog_json

    out = tempfile.mkdtemp(prefix="catalog-json-") + "/mix_catalog.jsonl"
    table = read_catalog(spark, sf_mid)
    # Spark's default JSON timestamp format keeps milliseconds; captures carry microseconds.
    table.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(out)
    back = read_catalog_json(spark, out)
    assert back.schema == table.schema
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, table.collect()))
