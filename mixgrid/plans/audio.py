"""Audio jobs over the library's WAV blobs: decoding, features, stores, similarity and tempo."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixgrid.functions.columns import cut_last_dot, file_name_of
from mixgrid.operators import audio as au
from mixgrid.operators.neighbors import nearest_others
from mixgrid.plans.catalog import scan_library, tracks, write_table
from mixgrid.plans.playlists import playlists
from mixgrid.session import cut_lineage, exists, fresh_path, hold_batches, store_path
from mixgrid.operators.catalog import library_stems
from mixgrid.sources.tables import read_audio, read_library, read_transcodes

SPECTROGRAM_WIDTH = 64
FEATURE_TYPE = "mel"
STRETCHED_PREFIX = "bpm_adjusted_"


def _blobs(spark, data_dir):
    """The audio blobs, spread over all cores when the table has fewer splits than cores (a small
    table in few row groups); a large table already has many more splits and is read as it is."""
    blobs = read_audio(spark, data_dir)
    cores = spark.sparkContext.defaultParallelism
    if blobs.rdd.getNumPartitions() < cores:
        blobs = blobs.repartition(cores, "path")
    return blobs


def _dataset_key(data_dir: str) -> str:
    """Stores that persist across runs are kept apart per input folder."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def load_waveforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoding outcome of every WAV blob; rejects are also stored with their reason."""
    decoded = cut_lineage(au.decode(_blobs(spark, data_dir)))
    write_table(decoded.where(~F.col("ok")).select("path", "error"), spark, "audio_rejects")
    return decoded.select("path", "track_id", "ok", "sample_rate", "source_channels", "n_samples", "error")


def track_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration, channels and amplitude range of every decoded file."""
    return au.track_features(au.decode(_blobs(spark, data_dir)))


def frame_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-frame mel power spectrum, spectral centroid and zero-crossing rate of every decoded file."""
    return au.frames(_blobs(spark, data_dir)).drop("file")


def mel_decibels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mel power in decibels relative to each file's own peak."""
    return au.mel_decibels(au.frames(_blobs(spark, data_dir))).drop("file")


def feature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ten-field feature record per decoded file."""
    return au.feature_records(au.frames(_blobs(spark, data_dir)))


def extract_pending_frames(spark: SparkSession, blobs: DataFrame, store: str, batches: int = 1) -> int:
    """Append frame features of files with no rows in ``store``; returns the files considered.

    Which files are pending is settled on paths alone; a batch then reads the audio of its own files only.
    Work is split into ``batches`` appends by a hash of the path, each a complete unit: a stopped
    run loses at most the batch in flight, and a rerun picks up exactly the files still missing.
    """
    paths = blobs.select("path")
    if exists(spark, store):
        paths = paths.join(spark.read.schema("path STRING").parquet(store), "path", "left_anti")
    pending = cut_lineage(paths.withColumn("batch", F.pmod(F.xxhash64("path"), F.lit(batches))))
    for b in range(batches):
        part = blobs.join(pending.where(F.col("batch") == b).select("path"), "path", "left_semi")
        au.frames(part).write.mode("append").parquet(store)
    return pending.count()


def resume_feature_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames per decoded file in the resumable frames store, after an interrupted-style run in two
    appends followed by a rerun that finds nothing pending."""
    store = store_path(spark, f"frames_store/{_dataset_key(data_dir)}")
    blobs = _blobs(spark, data_dir)
    extract_pending_frames(spark, blobs, store, batches=2)
    extract_pending_frames(spark, blobs, store, batches=1)
    return spark.read.schema("path STRING").parquet(store).groupBy("path").agg(F.count(F.lit(1)).alias("frames"))


def _decoded_track_files(decoded: DataFrame) -> DataFrame:
    """Decoded files keyed by track id; the smallest path wins when a track has several."""
    return (decoded.where("ok").groupBy("track_id").agg(F.min("path").alias("path")))


PICTURES = ("path STRING, track_id STRING, sample_rate INT, height INT, width INT, grid ARRAY<FLOAT>, "
            "feature_type STRING, split STRING")


def _picture_store(spark: SparkSession, data_dir: str) -> str:
    return store_path(spark, f"pictures/{_dataset_key(data_dir)}")


def read_pictures(spark: SparkSession, data_dir: str, split: str, feature_type: str = FEATURE_TYPE) -> DataFrame:
    """The stored pictures of one feature type and split; only their folders are read."""
    hold_batches(spark)
    store = _picture_store(spark, data_dir)
    if not exists(spark, store):
        return spark.createDataFrame([], PICTURES)
    return spark.read.schema(PICTURES).parquet(store).where((F.col("feature_type") == feature_type) & (F.col("split") == split))


def mixes_of_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``(mix_id, track_id)`` of tracks on disk in mixes with an id."""
    return tracks(spark, data_dir).where(F.col("mix_id").isNotNull()).select("mix_id", "track_id").distinct()


def store_pictures(spark: SparkSession, data_dir: str, width: int = SPECTROGRAM_WIDTH) -> None:
    """Adds the spectrogram pictures that the store lacks, one per audio file and split.

    Files of tracks that mixes play are for training (``train``), those that ``scan_library`` lists for labelling
    (``test``). Pictures stay apart from the mixes, so the store grows with the files, however often they
    are played. Pending files are found by path, and a file for both splits is read once.
    """
    blobs = _blobs(spark, data_dir)
    names = blobs.select("path", cut_last_dot(file_name_of("path")).alias("track_id"))
    train = names.join(mixes_of_tracks(spark, data_dir), "track_id", "left_semi").withColumn("split", F.lit("train"))
    test = names.join(scan_library(spark, data_dir).select("path"), "path", "left_semi").withColumn("split", F.lit("test"))
    wanted = train.unionByName(test)
    for split in ("train", "test"):
        stored = read_pictures(spark, data_dir, split).select("path", "split")
        wanted = wanted.join(stored, ["path", "split"], "left_anti")
    wanted = cut_lineage(wanted)
    grids = au.spectrogram_grid(au.mel_decibels(au.frames(blobs.join(wanted, "path", "left_semi"))), width)
    new = grids.join(wanted, "path").withColumn("feature_type", F.lit(FEATURE_TYPE))
    (new.select("path", "track_id", "sample_rate", "height", "width", "grid", "feature_type", "split")
     .write.mode("append").partitionBy("feature_type", "split").parquet(_picture_store(spark, data_dir)))


def training_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored training picture per track: that of the smallest path."""
    rows = read_pictures(spark, data_dir, "train")
    first = rows.groupBy("track_id").agg(F.min("path").alias("path"))
    return rows.join(first, ["track_id", "path"])


def extract_spectrograms(spark: SparkSession, data_dir: str, width: int = SPECTROGRAM_WIDTH) -> DataFrame:
    """Fixed-size dB spectrogram pictures: one per (mix, track) for training, and one per decoded library file,
    under the mix id ``test``, for labelling. They come from the picture store; stored ones aren't made again."""
    store_pictures(spark, data_dir, width)
    columns = ["feature_type", "split", "mix_id", "track_id", "height", "width", "grid"]
    train = training_pictures(spark, data_dir).join(mixes_of_tracks(spark, data_dir), "track_id")
    return train.select(columns).unionByName(read_pictures(spark, data_dir, "test").withColumn("mix_id", F.lit("test")).select(columns))


def export_features_by_mix(spark: SparkSession, data_dir: str, max_rows: int = 300) -> DataFrame:
    """Per-track feature summaries written as one folder per mix (``test`` for unmatched files),
    at most ``max_rows`` rows per file; returns what was written."""
    files = au.frames(_blobs(spark, data_dir)).groupBy("path").agg(
        F.first("file").alias("file"), F.avg("centroid").alias("centroid_mean"), F.avg("zcr").alias("zcr_mean"))
    matched = files.withColumn("track_id", cut_last_dot(file_name_of("path"))).join(mixes_of_tracks(spark, data_dir), "track_id", "left")
    out = cut_lineage(matched.select(F.coalesce("mix_id", F.lit("test")).alias("mix_id"), "track_id", "path",
                         (F.col("file.n_samples") / F.col("file.sample_rate")).alias("duration"), "centroid_mean", "zcr_mean"))
    path = fresh_path(spark, f"features_by_mix/{_dataset_key(data_dir)}")
    # Range partitioning on (mix_id, path) gives each mix folder about one file per task range while
    # still spreading a very large mix (such as the unmatched 'test' files) over several tasks.
    # The partition count is explicit so AQE keeps the writers parallel (one folder per mix means
    # many small files; coalescing them into one task would serialise every file commit).
    writers = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Folders are named by a copy of the id: read back from a folder's name, an empty id would be null.
    # Each task moves its own files into place (algorithm 2); else one process would move those of all mixes
    # in turn. The rows are stored and the folder is new, so a repeated task writes the same files again.
    (out.withColumn("mix", F.col("mix_id")).repartitionByRange(writers, "mix_id", "path").write.mode("errorifexists")
     .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
     .option("maxRecordsPerFile", max_rows).partitionBy("mix").parquet(path))
    return spark.read.schema(out.schema).parquet(path).select(out.columns)


def brightness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean frame centroid per track id, from the smallest decoded path of the track."""
    blobs = _blobs(spark, data_dir)
    chosen = _decoded_track_files(au.decode(blobs))
    cent = au.frames(blobs.join(chosen.select("path"), "path")).groupBy("path").agg(
        F.avg("centroid").alias("brightness"))
    return chosen.join(cent, "path").select("track_id", "brightness")


def mix_feature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope of track brightness over track position within each mix record."""
    return au.brightness_trends(tracks(spark, data_dir).select("src_pos", "track_pos", "track_id"),
                                brightness(spark, data_dir))


def similar_tracks(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Approximate ``k`` nearest decoded files by Euclidean distance of mean dB mel profiles."""
    profiles = cut_lineage(au.mean_profiles(au.mel_decibels(au.frames(_blobs(spark, data_dir)))))
    return nearest_others(profiles, "path", "profile", k=k).select(
        "path", "rank", F.col("other").alias("other_path"), "distance")


def estimate_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    """One estimated tempo per decoded file (files without a measurable beat give null)."""
    return _tempo(_blobs(spark, data_dir))


def _tempo(blobs: DataFrame) -> DataFrame:
    return au.estimate_tempo(au.onset_strength(au.mel_decibels(au.frames(blobs))))


def chromagram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve pitch-class energies per frame of the harmonic part of each decoded file."""
    return au.chromagram(_blobs(spark, data_dir))


def extended_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """MFCC, RMS energy and spectral roll-off per frame of each decoded file."""
    return au.extended_descriptors(_blobs(spark, data_dir))


def _track_audio(spark: SparkSession, data_dir: str, track_ids: DataFrame) -> DataFrame:
    """The WAV audio of each wanted track id, its own or transcoded (smallest path when a track has several files).

    Paths are chosen from names alone; only the chosen blobs' contents are then read, by a join
    on path against that short list.
    """
    blobs = read_audio(spark, data_dir).unionByName(read_transcodes(spark, data_dir))
    names = blobs.select(cut_last_dot(file_name_of("path")).alias("track_id"), "path")
    chosen = names.join(track_ids.distinct(), "track_id").groupBy("track_id").agg(F.min("path").alias("path"))
    return blobs.select("path", "content").join(chosen, "path")


def _stretched(spark: SparkSession, data_dir: str):
    """Distinct (file, ratio) stretch jobs of the playlists, each run once on its track's audio."""
    rows = cut_lineage(playlists(spark, data_dir).withColumn("track_id", cut_last_dot("file")))
    jobs = (rows.select("file", "track_id", F.col("stretch_ratio").alias("ratio")).distinct()
            .join(_track_audio(spark, data_dir, rows.select("track_id")), "track_id"))
    # Stretching takes far longer than moving the audio, so the jobs are dealt out over all cores.
    jobs = jobs.repartition(2 * spark.sparkContext.defaultParallelism, "file", "ratio")
    return cut_lineage(au.stretch_files(jobs)), rows


def align_playlist_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches every playlist track with audio to its playlist's mean tempo (pitch kept) and stores
    the new audio as ``bpm_adjusted_<file>``; returns one row per stretched playlist entry."""
    stretched, rows = _stretched(spark, data_dir)
    stored = stretched.select(F.concat(F.lit(STRETCHED_PREFIX), "file").alias("name"), "file", "ratio",
                              "sample_rate", "content", "error")
    write_table(stored, spark, f"stretched/{_dataset_key(data_dir)}")
    return rows.join(stretched.withColumnRenamed("ratio", "stretch_ratio"), ["file", "stretch_ratio"]).select(
        "request_id", "position", "file", F.concat(F.lit(STRETCHED_PREFIX), "file").alias("stretched_file"),
        "target_bpm", "stretch_ratio",
        (F.col("in_samples") / F.col("sample_rate")).alias("duration_in"),
        (F.col("out_samples") / F.col("sample_rate")).alias("duration_out"), "error")


def audit_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures the tempo of the original and the stretched audio of every stretched playlist
    entry and compares the stretched one with the playlist's target."""
    stretched, rows = _stretched(spark, data_dir)
    ok = stretched.where(F.col("error").isNull())
    blobs_after = ok.select(F.concat_ws("|", "file", F.col("ratio").cast("string")).alias("path"), "content")
    after = _tempo(blobs_after)
    originals = (_track_audio(spark, data_dir, rows.select("track_id"))
                 .join(rows.select("file", "track_id").distinct(), "track_id")
                 .join(ok.select("file").distinct(), "file").select("file", "path", "content"))
    before = originals.select("file", "path").join(_tempo(originals), "path").groupBy("file").agg(
        F.min_by("bpm", "path").alias("measured_before"))
    after = after.select(F.substring_index("path", "|", 1).alias("file"),
                         F.substring_index("path", "|", -1).cast("double").alias("stretch_ratio"),
                         F.col("bpm").alias("measured_after"))
    return (rows.join(after, ["file", "stretch_ratio"]).join(before, "file", "left")
            .select("request_id", "position", "file", "bpm", "target_bpm", "stretch_ratio", "measured_before",
                    "measured_after",
                    (F.col("measured_after") / F.col("target_bpm")).alias("after_to_target")))



def feature_audio_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored spectrogram picture with the library file to play for it: the smallest path
    whose stem equals the picture's track id, or null when the library has none."""
    pictures = extract_spectrograms(spark, data_dir).select("feature_type", "split", "mix_id", "track_id")
    first = library_stems(read_library(spark, data_dir)).select("track_id", F.col("input_path").alias("audio_path"))
    return pictures.join(first, "track_id", "left").select("feature_type", "split", "mix_id", "track_id", "audio_path")
