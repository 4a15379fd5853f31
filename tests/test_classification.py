"""Labels from stored pictures, on a small library of steady tones made up for the test; and jobs on empty tables."""

import datetime as dt
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from mixgrid.operators import dsp
from mixgrid.plans import audio
from mixgrid.sources.tables import SCHEMAS

PITCHES = {"Low House": 220.0, "Mid Drift": 466.0, "High Fizz": 1250.0}


def write_tables(spark, folder, **rows):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def tone(pitch: float, rate: int, seed: int) -> bytes:
    noise = np.random.default_rng(seed).normal(0, 0.003, rate)
    return dsp.encode_wav(0.4 * np.sin(2 * np.pi * pitch * np.arange(rate) / rate) + noise, rate)


@pytest.fixture(scope="module")
def tones(spark, tmp_path_factory):
    now, rates = dt.datetime(2025, 1, 1), (8000, 11025, 16000, 22050, 44100)
    catalog, files, blobs = [], [], []
    for g, (genre, pitch) in enumerate(PITCHES.items()):
        for i in range(14):
            track, path = f"t{g}{i:02d}", f"/lib/t{g}{i:02d}.wav"
            files.append((path, 1, now))
            blobs.append((path, tone(pitch * (1 + 0.002 * (i % 3)), rates[i % 5], 100 * g + i)))
            if i < 11:  # the last three tracks of a genre are in no mix
                catalog.append((100 * g + i, f"m{g}{i % 2}", "2025-01-01 - A @ B", None, None, None, 1, 1, None, None,
                                [(track, "x")], [("Category:" + genre,)], now))
    files.append(("/lib/broken.wav", 1, now))
    blobs.append(("/lib/broken.wav", b"not audio"))
    return write_tables(spark, tmp_path_factory.mktemp("tones"), mix_catalog=catalog, library_files=files, audio_blobs=blobs)


def test_pictures_are_read_by_type_and_split(spark, tones):
    audio.store_pictures(spark, tones)
    train, test = (audio.read_pictures(spark, tones, split) for split in ("train", "test"))
    assert (train.count(), test.count()) == (33, 42)
    audio.store_pictures(spark, tones)
    assert audio.read_pictures(spark, tones, "train").count() == 33
    plan = test._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters"):].split("]")[0]
    assert "feature_type" in filters and "split" in filters


def test_an_empty_mix_id_stays_empty(spark, tmp_path):
    now = dt.datetime(2025, 1, 1)
    record = (1, "", "x", None, None, None, 1, 1, None, None, [("a", "x")], [("Category:G",)], now)
    folder = write_tables(spark, tmp_path, mix_catalog=[record], library_files=[("/lib/a.wav", 1, now)],
                          audio_blobs=[("/lib/a.wav", tone(300.0, 8000, 1))])
    assert [r.mix_id for r in audio.export_features_by_mix(spark, folder).collect()] == [""]


def test_exported_features_have_a_file_per_mix(spark, tmp_path):
    now = dt.datetime(2025, 1, 1)
    record = (1, "m", "x", None, None, None, 1, 1, None, None, [("a", "x")], [("Category:G",)], now)
    folder = write_tables(spark, tmp_path, mix_catalog=[record], library_files=[("/lib/a.wav", 1, now)],
                          audio_blobs=[("/lib/a.wav", tone(300.0, 8000, 1)), ("/lib/b.wav", tone(300.0, 8000, 1))])
    out = audio.export_features_by_mix(spark, folder)
    assert {r.mix_id for r in out.collect()} == {"m", "test"} and len(out.inputFiles()) == 2
