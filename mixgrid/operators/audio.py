"""Audio-corpus jobs: decoding, per-frame spectra, per-file reductions and derived features.

Python only touches samples inside ``mapInArrow`` tasks, one file at a time, and decoding is
fused with framing so samples are never shuffled. Everything per track (peaks, decibels,
averages, slopes, the spectrogram grid) is a Spark aggregate or join over the ``frames`` table.
Inputs are filtered and projected before they reach Python, because Catalyst cannot push a
filter through an Arrow step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixgrid.functions.columns import cut_last_dot, file_name_of
from mixgrid.operators import dsp

DECODED_SCHEMA = ("path STRING, ok BOOLEAN, sample_rate INT, source_channels INT, n_samples BIGINT, "
                  "error STRING, min_amplitude DOUBLE, max_amplitude DOUBLE")
FRAMES_SCHEMA = ("path STRING, frame_idx INT, mel ARRAY<FLOAT>, centroid DOUBLE, zcr DOUBLE, file STRUCT<sample_rate: INT, "
                 "n_samples: BIGINT, peak: DOUBLE, min_amplitude: DOUBLE, max_amplitude: DOUBLE>")
CHROMA_SCHEMA = "path STRING, frame_idx INT, chroma ARRAY<FLOAT>"
DESCRIPTOR_SCHEMA = "path STRING, frame_idx INT, mfcc ARRAY<FLOAT>, rms DOUBLE, rolloff DOUBLE"
STRETCH_SCHEMA = ("file STRING, ratio DOUBLE, sample_rate INT, in_samples BIGINT, out_samples BIGINT, "
                  "content BINARY, error STRING")


def _float_lists(matrix: np.ndarray) -> pa.Array:
    """A [rows x k] float32 matrix as an Arrow list<float> array without per-row Python objects."""
    rows, width = matrix.shape
    offsets = pa.array(np.arange(0, (rows + 1) * width, width, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.reshape(-1).astype(np.float32)))


def _files(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """The rows of ``batches`` one by one, so that a task copies the bytes of one file at a time."""
    for batch in batches:
        for row in zip(*(batch.column(c) for c in columns)):
            yield tuple(v.as_py() for v in row)


def _decode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {k: [] for k in ["path", "ok", "sample_rate", "source_channels", "n_samples", "error",
                               "min_amplitude", "max_amplitude"]}
        for path, content in _files([batch], "path", "content"):
            try:
                rate, channels, samples = dsp.decode_wav(content)
                row = (True, rate, channels, len(samples), None,
                       float(samples.min()) if len(samples) else None,
                       float(samples.max()) if len(samples) else None)
            except dsp.DecodeError as exc:
                row = (False, None, None, None, str(exc), None, None)
            out["path"].append(path)
            for key, value in zip(list(out)[1:], row):
                out[key].append(value)
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("path", pa.string()), ("ok", pa.bool_()), ("sample_rate", pa.int32()), ("source_channels", pa.int32()),
            ("n_samples", pa.int64()), ("error", pa.string()), ("min_amplitude", pa.float64()),
            ("max_amplitude", pa.float64())]))


def decode(blobs: DataFrame) -> DataFrame:
    """One row per file: decoded or not, rate, channels, mono sample count, reason, amplitude range."""
    out = blobs.select("path", "content").mapInArrow(_decode_rows, DECODED_SCHEMA)
    return out.withColumn("track_id", cut_last_dot(file_name_of("path")))


def _frame_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    facts = pa.struct([("sample_rate", pa.int32()), ("n_samples", pa.int64()), ("peak", pa.float64()),
                       ("min_amplitude", pa.float64()), ("max_amplitude", pa.float64())])
    for path, content in _files(batches, "path", "content"):
        try:
            rate, _, samples = dsp.decode_wav(content)
        except dsp.DecodeError:
            continue
        # A quarter of the samples' size, held to know the file's peak before its first frame leaves.
        parts = list(dsp.frame_features(samples, rate))
        ends = (float(samples.min()), float(samples.max())) if len(samples) else (None, None)
        file = (rate, len(samples), max(float(mel.max()) for _, mel, _, _ in parts), *ends)
        for idx, mel, centroid, zcr in parts:
            same = pa.StructArray.from_arrays([pa.array([v] * len(idx), f.type) for v, f in zip(file, facts)], fields=list(facts))
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(idx)), pa.array(idx.astype(np.int32)), _float_lists(mel), pa.array(centroid),
                 pa.array(zcr), same], names=["path", "frame_idx", "mel", "centroid", "zcr", "file"])


def frames(blobs: DataFrame) -> DataFrame:
    """Per frame of every decodable file: 128 mel powers, spectral centroid and zero-crossing rate.

    ``file`` repeats what is known of the whole file (rate, length, amplitudes, largest mel power), so that
    later steps neither decode it again nor gather its frames to find out. Every decoded file has a frame.
    """
    return blobs.select("path", "content").mapInArrow(_frame_rows, FRAMES_SCHEMA)


def track_features(decoded: DataFrame) -> DataFrame:
    """Duration at each file's own rate, channels and amplitude range of decoded files."""
    return decoded.where("ok").select(
        "path", (F.col("n_samples") / F.col("sample_rate")).alias("duration"),
        F.lit(1).alias("num_channels"), "source_channels", "min_amplitude", "max_amplitude")


def mel_decibels(frame_rows: DataFrame) -> DataFrame:
    """Mel power in dB relative to each file's peak, floored at -80 dB (silence gives 0 dB)."""
    def decibels(power):
        return F.lit(10.0) * F.log10(F.greatest(power.cast("double"), F.lit(1e-10)))

    db = F.transform("mel", lambda v: F.greatest(decibels(v) - decibels(F.col("file.peak")), F.lit(-80.0)).cast("float"))
    return frame_rows.select("path", "frame_idx", db.alias("mel_db"), "file")


def feature_records(frame_rows: DataFrame) -> DataFrame:
    """One record per decoded file with its per-frame series in frame order.

    A group here is one file's frames, so a record is as large as that file's feature series.
    """
    series = frame_rows.groupBy("path").agg(
        F.sort_array(F.collect_list(F.struct("frame_idx", "mel", "centroid", "zcr"))).alias("_s"), F.first("file").alias("file"))
    name = file_name_of("path")
    return series.select(
        cut_last_dot(name).alias("track_id"), F.substring_index(name, ".", -1).alias("ext"), "path", "file.sample_rate",
        (F.col("file.n_samples") / F.col("file.sample_rate")).alias("duration"), F.lit(1).alias("num_channels"),
        F.struct(F.col("file.min_amplitude").alias("min"), F.col("file.max_amplitude").alias("max")).alias("amplitude"),
        F.col("_s.mel").alias("mel"), F.col("_s.centroid").alias("centroid"), F.col("_s.zcr").alias("zcr"))


def _sum_arrays(arrays) -> F.Column:
    """Element-wise sum of a collected list of equal-length arrays."""
    zero = F.array_repeat(F.lit(0.0), F.size(F.element_at(arrays, 1)))
    return F.aggregate(arrays, zero, lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b))


def mean_profiles(mel_db: DataFrame, chunk: int = 64) -> DataFrame:
    """Average decibel mel profile of each file, as a two-level Spark aggregate.

    Frames are first summed in runs of ``chunk`` and then per file, so no group ever holds more
    than ``chunk`` frames or one partial sum per run.
    """
    runs = (mel_db.groupBy("path", F.floor(F.col("frame_idx") / chunk).alias("_run"))
            .agg(_sum_arrays(F.collect_list(F.col("mel_db").cast("array<double>"))).alias("_sum"),
                 F.count(F.lit(1)).alias("_n")))
    files = runs.groupBy("path").agg(_sum_arrays(F.collect_list("_sum")).alias("_sum"), F.sum("_n").alias("_n"))
    return files.select("path", F.transform("_sum", lambda v: v / F.col("_n")).alias("profile"))


def spectrogram_grid(mel_db: DataFrame, width: int = 64) -> DataFrame:
    """Fits each file's decibel spectrogram to ``width`` time columns x 128 bands.

    A long file averages the frames of each column; a short file repeats frames. Columns are
    element-wise means of the frames' arrays (``zip_with`` over the collected frames of one
    column), so only one column's frames are ever gathered together.
    """
    f = F.col("frame_idx")
    w = F.lit(width)
    cols = F.when(F.col("_n") >= w, F.array(F.floor(f * w / F.col("_n"))))
    cols = cols.otherwise(F.sequence(F.ceil(f * w / F.col("_n")), F.ceil((f + 1) * w / F.col("_n")) - 1))
    spread = (mel_db.withColumn("_n", F.floor(F.col("file.n_samples") / dsp.HOP) + 1).withColumn("_cols", cols)
              .select("path", "file.sample_rate", F.explode("_cols").alias("col"), "mel_db"))
    summed = spread.groupBy("path", "col").agg(
        _sum_arrays(F.collect_list(F.col("mel_db").cast("array<double>"))).alias("_sum"),
        F.count(F.lit(1)).alias("_n"), F.first("sample_rate").alias("sample_rate"))
    per_col = summed.select("path", "sample_rate", "col", F.transform("_sum", lambda v: (v / F.col("_n")).cast("float"))
                            .alias("column"))
    grid = per_col.groupBy("path").agg(F.sort_array(F.collect_list(F.struct("col", "column"))).alias("_g"),
                                       F.first("sample_rate").alias("sample_rate"))
    return grid.select("path", "sample_rate", F.lit(dsp.N_MELS).alias("height"), F.lit(width).alias("width"),
                       F.flatten(F.col("_g.column")).alias("grid"))


def onset_strength(mel_db: DataFrame) -> DataFrame:
    """Mean positive change of each dB band from the previous frame (0 for the first frame)."""
    w = Window.partitionBy("path").orderBy("frame_idx")
    prev = F.lag("mel_db").over(w)
    rise = F.aggregate(F.zip_with("mel_db", "_prev", lambda a, b: F.greatest(a - b, F.lit(0.0))),
                       F.lit(0.0), lambda acc, x: acc + x)
    return (mel_db.withColumn("_prev", prev)
            .select("path", "frame_idx", "file.sample_rate",
                    F.when(F.col("_prev").isNull(), F.lit(0.0)).otherwise(rise / dsp.N_MELS).alias("onset")))


def estimate_tempo(onsets: DataFrame) -> DataFrame:
    """One tempo per file from the autocorrelation of its onset envelope (grouped per file)."""
    def per_file(pdf):
        import pandas as pd
        pdf = pdf.sort_values("frame_idx")
        bpm = dsp.tempo_from_onsets(pdf["onset"].to_numpy(dtype=float), int(pdf["sample_rate"].iloc[0]))
        return pd.DataFrame({"path": [pdf["path"].iloc[0]], "bpm": [bpm]})

    return onsets.groupBy("path").applyInPandas(per_file, "path STRING, bpm DOUBLE")


def _chroma_rows(batches):
    schema = pa.schema([("path", pa.string()), ("frame_idx", pa.int32()), ("chroma", pa.list_(pa.float32()))])
    for path, content in _files(batches, "path", "content"):
        try:
            rate, _, samples = dsp.decode_wav(content)
        except dsp.DecodeError:
            continue
        c = dsp.chroma(samples, rate)
        yield pa.RecordBatch.from_arrays([pa.array([path] * len(c)), pa.array(np.arange(len(c), dtype=np.int32)),
                                          _float_lists(c)], schema=schema)


def chromagram(blobs: DataFrame) -> DataFrame:
    """Twelve pitch-class energies (C..B, scaled to the frame's peak) of each frame's harmonic part."""
    return blobs.select("path", "content").mapInArrow(_chroma_rows, CHROMA_SCHEMA)


def _descriptor_rows(batches):
    schema = pa.schema([("path", pa.string()), ("frame_idx", pa.int32()), ("mfcc", pa.list_(pa.float32())),
                        ("rms", pa.float64()), ("rolloff", pa.float64())])
    for path, content in _files(batches, "path", "content"):
        try:
            rate, _, samples = dsp.decode_wav(content)
        except dsp.DecodeError:
            continue
        for idx, mfcc, rms, roll in dsp.descriptors(samples, rate):
            yield pa.RecordBatch.from_arrays([pa.array([path] * len(idx)), pa.array(idx.astype(np.int32)),
                                              _float_lists(mfcc), pa.array(rms), pa.array(roll)], schema=schema)


def extended_descriptors(blobs: DataFrame) -> DataFrame:
    """Per frame: 20 MFCCs (DCT of dB mel), RMS energy and the 85% spectral roll-off frequency."""
    return blobs.select("path", "content").mapInArrow(_descriptor_rows, DESCRIPTOR_SCHEMA)


def _stretch_rows(batches):
    schema = pa.schema([("file", pa.string()), ("ratio", pa.float64()), ("sample_rate", pa.int32()),
                        ("in_samples", pa.int64()), ("out_samples", pa.int64()), ("content", pa.binary()),
                        ("error", pa.string())])
    for file, ratio, content in _files(batches, "file", "ratio", "content"):
        try:
            rate, _, samples = dsp.decode_wav(content)
            y = dsp.stretch(samples, float(ratio))
            row = (rate, len(samples), len(y), dsp.encode_wav(y, rate), None)
        except dsp.DecodeError as exc:
            row = (None, None, None, None, str(exc))
        yield pa.RecordBatch.from_pydict({k: [v] for k, v in zip(schema.names, (file, ratio, *row))}, schema=schema)


def stretch_files(jobs: DataFrame) -> DataFrame:
    """``(file, ratio, content)`` -> time-stretched 16-bit WAV audio, pitch kept; failures flagged."""
    return jobs.select("file", "ratio", "content").mapInArrow(_stretch_rows, STRETCH_SCHEMA)


def brightness_trends(tracks: DataFrame, brightness: DataFrame) -> DataFrame:
    """Least-squares slope of track brightness against track position, per mix record."""
    j = tracks.join(brightness, "track_id")
    return j.groupBy("src_pos").agg(F.count(F.lit(1)).alias("tracks"),
                                    F.regr_slope("brightness", F.col("track_pos").cast("double")).alias("slope")) \
        .where(F.col("tracks") >= 2)
