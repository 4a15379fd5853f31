"""Audio jobs on generated signals whose answers are known analytically."""

import math
import struct
import tracemalloc

import numpy as np
import pytest

from mixgrid.operators import audio as au
from mixgrid.operators import dsp


def wav_bytes(samples, rate, channels=1, bits=16):
    samples = np.asarray(samples, dtype=np.float64)
    if bits == 16:
        pcm = (np.clip(samples, -1, 32767 / 32768) * 32768).astype("<i2").tobytes()
    else:
        pcm = (np.clip(samples, -1, 127 / 128) * 128 + 128).astype(np.uint8).tobytes()
    block = channels * bits // 8
    header = struct.pack("<4sI4s4sIHHIIHH4sI", b"RIFF", 36 + len(pcm), b"WAVE", b"fmt ", 16, 1, channels, rate,
                         rate * block, block, bits, b"data", len(pcm))
    return header + pcm


def sine(freq, seconds, rate, amp=0.5):
    t = np.arange(int(seconds * rate)) / rate
    return amp * np.sin(2 * np.pi * freq * t)


@pytest.fixture(scope="module")
def blobs(spark):
    rate = 22050
    left = sine(440, 2.0, rate)
    stereo = np.stack([left, -left], axis=1).reshape(-1)
    clicks = np.zeros(20 * rate)
    clicks[::22 * 512] = 0.9
    rows = [
        ("/lib/sine.wav", wav_bytes(sine(440, 2.0, rate), rate)),
        ("/lib/sine44.wav", wav_bytes(sine(440, 2.0, 44100), 44100)),
        ("/lib/silence.wav", wav_bytes(np.zeros(rate), rate)),
        ("/lib/cancel.wav", wav_bytes(stereo, rate, channels=2)),
        ("/lib/clicks.wav", wav_bytes(clicks, rate)),
        ("/lib/eight.wav", wav_bytes(sine(440, 0.5, 8000), 8000, bits=8)),
        # made up for the test: random bytes named like a WAV file, and an empty file
        ("/lib/noise.wav", bytes(np.random.default_rng(1).integers(0, 256, 4000, dtype=np.uint8))),
        ("/lib/empty.wav", b""),
        ("/lib/truncated.wav", wav_bytes(sine(440, 1.0, rate), rate)[:3000]),
    ]
    return spark.createDataFrame(rows, "path STRING, content BINARY")


def test_decode_outcomes(blobs):
    got = {r.path: r for r in au.decode(blobs).collect()}
    assert got["/lib/sine.wav"].ok and got["/lib/sine.wav"].n_samples == 44100
    assert got["/lib/sine.wav"].track_id == "sine"
    assert got["/lib/cancel.wav"].source_channels == 2
    assert got["/lib/eight.wav"].ok and got["/lib/eight.wav"].sample_rate == 8000
    for bad in ["/lib/noise.wav", "/lib/empty.wav", "/lib/truncated.wav"]:
        assert not got[bad].ok and got[bad].error and got[bad].sample_rate is None


def test_track_features_use_each_files_rate(blobs):
    got = {r.path: r for r in au.track_features(au.decode(blobs)).collect()}
    assert got["/lib/sine.wav"].duration == pytest.approx(2.0)
    assert got["/lib/sine44.wav"].duration == pytest.approx(2.0)
    assert got["/lib/sine.wav"].max_amplitude == pytest.approx(0.5, abs=1e-3)
    assert got["/lib/sine.wav"].min_amplitude == pytest.approx(-0.5, abs=1e-3)
    assert got["/lib/cancel.wav"].max_amplitude == 0 and got["/lib/cancel.wav"].min_amplitude == 0
    assert got["/lib/cancel.wav"].num_channels == 1


def test_frames_of_a_sine(blobs):
    rows = au.frames(blobs.where("path = '/lib/sine.wav'")).orderBy("frame_idx").collect()
    assert len(rows) == 87 == dsp.frame_count(44100)
    inner = rows[5:-5]
    assert all(abs(r.centroid - 440) < 25 for r in inner)
    assert all(abs(r.zcr - 2 * 440 / 22050) < 0.002 for r in inner)
    assert all(len(r.mel) == 128 for r in rows)


def test_silence_has_no_nan(blobs):
    rows = au.mel_decibels(au.frames(blobs.where("path = '/lib/silence.wav'"))).collect()
    fr = au.frames(blobs.where("path = '/lib/silence.wav'")).collect()
    assert all(r.centroid == 0 and r.zcr == 0 for r in fr)
    assert all(v == 0 for r in rows for v in r.mel_db)


def test_mel_filters_have_unit_area():
    filters = dsp.mel_filters(22050)
    hz = np.linspace(0, 11025, 1025)
    areas = filters.sum(axis=1) * (hz[1] - hz[0])
    assert filters.shape == (128, 1025)
    assert np.all(areas[10:] == pytest.approx(1.0, rel=0.1))


def test_spectrum_matches_a_direct_dft():
    x = sine(1000, 0.2, 8000)
    _, spec = next(dsp.spectra(x))
    frame = np.pad(x, (1024, 1024))[512 * 3:512 * 3 + 2048] * dsp.hann()
    k = np.arange(1025)[:, None]
    n = np.arange(2048)[None, :]
    direct = (frame[None, :] * np.exp(-2j * np.pi * k * n / 2048)).sum(axis=1)
    assert np.allclose(spec[3], direct, atol=1e-8)


def test_click_track_tempo(blobs):
    got = {r.path: r.bpm for r in au.estimate_tempo(au.onset_strength(au.mel_decibels(au.frames(blobs)))).collect()}
    assert got["/lib/clicks.wav"] == pytest.approx(60 * 22050 / (512 * 22), rel=1e-6)
    assert got["/lib/silence.wav"] is None


def test_stretch_keeps_pitch():
    rate = 22050
    y = dsp.stretch(sine(440, 2.0, rate), 1.25)
    assert len(y) / rate == pytest.approx(1.6, abs=0.01)
    spec = np.abs(np.fft.rfft(y[2048:-2048]))
    assert abs(np.argmax(spec) * rate / len(y[2048:-2048]) - 440) < 5


def test_chroma_of_a_is_pitch_class_a(blobs):
    rows = au.chromagram(blobs.where("path = '/lib/sine.wav'")).orderBy("frame_idx").collect()
    inner = rows[10:-10]
    assert all(int(np.argmax(r.chroma)) == 9 for r in inner)


def test_grid_has_fixed_size(spark, blobs):
    grid = au.spectrogram_grid(au.mel_decibels(au.frames(blobs)), width=64).collect()
    assert {r.path for r in grid} == {r.path for r in au.decode(blobs).where("ok").collect()}
    assert all(len(r.grid) == 64 * 128 and r.height == 128 and r.width == 64 for r in grid)


def test_mean_profile_equals_numpy(blobs):
    db = au.mel_decibels(au.frames(blobs.where("path = '/lib/sine.wav'")))
    rows = db.orderBy("frame_idx").collect()
    expected = np.mean([r.mel_db for r in rows], axis=0)
    got = au.mean_profiles(db, chunk=8).collect()[0].profile
    assert np.allclose(got, expected, atol=1e-4)


def test_duration_math():
    assert math.isclose(dsp.frame_count(0), 1)


def peak_mb(work) -> float:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_pitch_classes_of_a_long_file_take_little_memory():
    samples = np.random.default_rng(1).normal(0, 0.1, 500_000)
    assert peak_mb(lambda: dsp.chroma(samples, 22050)) < 80
    assert np.allclose(dsp.chroma(samples[:40_000], 22050, block=7), dsp.chroma(samples[:40_000], 22050, block=1000))


def test_stretching_a_long_file_holds_few_spectra():
    samples = np.random.default_rng(2).normal(0, 0.1, 1_000_000)
    assert peak_mb(lambda: dsp.stretch(samples, 1.2)) < 50
    assert np.allclose(dsp.stretch(samples[:40_000], 1.3, block=5), dsp.stretch(samples[:40_000], 1.3, block=1000))
