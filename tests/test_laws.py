"""Laws of jobs whose exact output is open: samples, approximate counts, stores and exports."""

import os
import tempfile

import duckdb
from pyspark.sql import functions as F

from mixgrid.functions.columns import decode_category
from mixgrid.plans import audio, catalog, reports


def exact(sql, data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW mix_catalog AS SELECT * FROM read_parquet('{data_dir}/mix_catalog.parquet')")
    return con.execute(sql).fetchall()


def test_balanced_sample_takes_min_n_100_repeatably(spark, sf_mid):
    got = reports.genre_balanced_sample(spark, sf_mid, per_genre=3).collect()
    again = reports.genre_balanced_sample(spark, sf_mid, per_genre=3).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))
    sizes = dict(exact(f"SELECT genre, count(*) FROM (SELECT {catalog.GENRE_SQL} AS genre FROM mix_catalog) "
                       "WHERE genre IS NOT NULL GROUP BY genre", sf_mid))
    per = {}
    for r in got:
        per.setdefault(r.genre, []).append(r)
        assert r.genre_mixes == sizes[r.genre]
    assert set(per) == set(sizes)
    assert all(len(v) == min(3, sizes[g]) for g, v in per.items())
    assert len({r.src_pos for r in got}) == len(got)


def test_approx_distinct_within_bound(spark, sf_mid, odd_dir):
    for d in (sf_mid, odd_dir):
        truth = {g: (m, t) for g, m, t in exact(
            f"SELECT {catalog.GENRE_SQL} AS genre, count(DISTINCT src_pos), "
            "count(DISTINCT t) FROM (SELECT *, unnest(CASE WHEN len(tracklist) > 0 THEN tracklist ELSE [NULL] END)['id'] "
            "AS t FROM mix_catalog) GROUP BY 1 HAVING genre IS NOT NULL", d)}
        got = {r.genre: (r.mixes, r.approx_tracks) for r in reports.approx_distinct_tracks_per_genre(spark, d).collect()}
        assert set(got) == set(truth)
        for g, (m, t) in truth.items():
            assert got[g][0] == m
            assert abs(got[g][1] - t) <= max(5, 0.05 * t)


def test_category_names_decode(spark):
    df = spark.createDataFrame([("Drum_%26_Bass",), ("%C3%84mber_Groove",), ("A+B",), ("bad_%ZZ",)], "name STRING")
    got = [r[0] for r in df.select(decode_category("name")).collect()]
    assert got == ["Drum & Bass", "Ämber Groove", "A+B", "bad %ZZ"]


def test_export_layout(spark, sf_mid):
    written = audio.export_features_by_mix(spark, sf_mid, max_rows=2)
    out = written.collect()
    root = os.path.dirname(os.path.dirname(written.inputFiles()[0].replace("file://", "")))
    folders = {d for d in os.listdir(root) if d.startswith("mix=")}
    assert folders == {f"mix={m}" for m in {r.mix_id for r in out}}
    for folder in folders:
        files = [f for f in os.listdir(os.path.join(root, folder)) if f.endswith(".parquet")]
        counts = [duckdb.connect().execute(f"SELECT count(*) FROM '{os.path.join(root, folder, f)}'").fetchone()[0]
                  for f in files]
        assert files and all(c <= 2 for c in counts)
    decoded = {r.path for r in audio.au.decode(audio._blobs(spark, sf_mid)).where("ok").collect()}
    assert {r.path for r in out} == decoded


def test_frame_store_resumes(spark, sf_mid):
    store = tempfile.mkdtemp(prefix="frames-") + "/store"
    blobs = audio._blobs(spark, sf_mid)
    audio.extract_pending_frames(spark, blobs.limit(2), store)
    audio.extract_pending_frames(spark, blobs, store, batches=3)
    before = spark.read.parquet(store).count()
    audio.extract_pending_frames(spark, blobs, store)
    stored = spark.read.parquet(store)
    assert stored.count() == before
    assert stored.groupBy("path", "frame_idx").count().where("count > 1").count() == 0
    frames = {r.path: r.frames for r in stored.groupBy("path").agg(F.count(F.lit(1)).alias("frames")).collect()}
    for r in audio.au.decode(blobs).where("ok").collect():
        assert frames[r.path] == r.n_samples // 512 + 1


def test_spectrogram_store_skips_stored_keys(spark, sf_mid):
    first = audio.extract_spectrograms(spark, sf_mid).count()
    second = audio.extract_spectrograms(spark, sf_mid).count()
    assert first == second > 0


def test_feature_pictures_find_their_audio(spark, sf_mid):
    rows = audio.feature_audio_files(spark, sf_mid).collect()
    assert rows
    for r in rows:
        if r.audio_path is not None:
            name = r.audio_path.rsplit("/", 1)[-1]
            assert name.rsplit(".", 1)[0] == r.track_id
    assert all(r.audio_path is not None for r in rows if r.split == "test")
