"""Small NumPy signal helpers used inside Arrow batches (one file at a time).

Published methods: the mel scale and area-normalised filters follow Slaney's Auditory Toolbox
(1998); tempo follows the autocorrelation-with-prior idea of Ellis (2007); time stretching is a
phase vocoder (Flanagan and Golden, 1966); harmonic separation uses median filtering
(FitzGerald, 2010). Frames are 2048 samples with a hop of 512, centred on ``512 * f``.
"""

from __future__ import annotations

import struct
from functools import lru_cache

import numpy as np

N_FFT = 2048
HOP = 512
N_MELS = 128


class DecodeError(ValueError):
    """A file that is not decodable PCM WAV; the message says why."""


def decode_wav(content: bytes) -> tuple[int, int, np.ndarray]:
    """RIFF/WAVE PCM (format 1, 1-2 channels, 8 or 16 bit) -> (rate, channels, mono float64).

    16-bit samples are signed little-endian / 32768, 8-bit unsigned as (v - 128) / 128; mono is
    the mean of the channels. Anything else raises ``DecodeError`` with a reason.
    """
    if content is None or len(content) < 12:
        raise DecodeError("too short for a RIFF header")
    if content[:4] != b"RIFF" or content[8:12] != b"WAVE":
        raise DecodeError("not RIFF/WAVE")
    fmt = None
    data = None
    offset = 12
    size = len(content)
    while offset + 8 <= size:
        chunk_id = content[offset:offset + 4]
        (chunk_len,) = struct.unpack_from("<I", content, offset + 4)
        body = offset + 8
        if chunk_id == b"fmt ":
            if chunk_len < 16 or body + 16 > size:
                raise DecodeError("truncated fmt chunk")
            fmt = struct.unpack_from("<HHIIHH", content, body)
        elif chunk_id == b"data":
            if body + chunk_len > size:
                raise DecodeError("data chunk longer than the file")
            data = (body, chunk_len)
            if fmt is not None:
                break
        offset = body + chunk_len + (chunk_len & 1)
    if fmt is None:
        raise DecodeError("no fmt chunk")
    if data is None:
        raise DecodeError("no data chunk")
    audio_format, channels, rate, _, _, bits = fmt
    if audio_format != 1:
        raise DecodeError(f"not PCM (format {audio_format})")
    if channels not in (1, 2):
        raise DecodeError(f"unsupported channel count {channels}")
    if bits not in (8, 16):
        raise DecodeError(f"unsupported sample width {bits}")
    if rate <= 0:
        raise DecodeError("zero sample rate")
    width = bits // 8
    frame_bytes = width * channels
    start, length = data
    frames = length // frame_bytes
    raw = content[start:start + frames * frame_bytes]
    if bits == 16:
        samples = np.frombuffer(raw, dtype="<i2").astype(np.float64) / 32768.0
    else:
        samples = (np.frombuffer(raw, dtype=np.uint8).astype(np.float64) - 128.0) / 128.0
    samples = samples.reshape(frames, channels).mean(axis=1) if channels > 1 else samples
    return int(rate), int(channels), samples


def frame_count(n_samples: int) -> int:
    """Frames of a signal: one centred every hop, ``n // 512 + 1``."""
    return n_samples // HOP + 1


def _hz_to_mel(f):
    f = np.asarray(f, dtype=np.float64)
    f_sp = 200.0 / 3
    min_log_hz = 1000.0
    min_log_mel = min_log_hz / f_sp
    logstep = np.log(6.4) / 27.0
    return np.where(f >= min_log_hz, min_log_mel + np.log(np.maximum(f, 1e-12) / min_log_hz) / logstep, f / f_sp)


def _mel_to_hz(m):
    m = np.asarray(m, dtype=np.float64)
    f_sp = 200.0 / 3
    min_log_hz = 1000.0
    min_log_mel = min_log_hz / f_sp
    logstep = np.log(6.4) / 27.0
    return np.where(m >= min_log_mel, min_log_hz * np.exp(logstep * (m - min_log_mel)), f_sp * m)


@lru_cache(maxsize=32)
def mel_filters(rate: int, n_fft: int = N_FFT, n_mels: int = N_MELS) -> np.ndarray:
    """Slaney-scale triangular filters from 0 Hz to rate / 2, each scaled to unit area."""
    fft_freqs = np.linspace(0, rate / 2.0, 1 + n_fft // 2)
    mel_pts = _mel_to_hz(np.linspace(_hz_to_mel(0.0), _hz_to_mel(rate / 2.0), n_mels + 2))
    widths = np.diff(mel_pts)
    ramps = mel_pts[:, None] - fft_freqs[None, :]
    lower = -ramps[:-2] / widths[:-1, None]
    upper = ramps[2:] / widths[1:, None]
    weights = np.maximum(0.0, np.minimum(lower, upper))
    weights *= (2.0 / (mel_pts[2:] - mel_pts[:-2]))[:, None]
    return weights


def band_centres(rate: int, n_mels: int = N_MELS) -> np.ndarray:
    """Frequency in Hz at the middle of every mel band."""
    return _mel_to_hz(np.linspace(_hz_to_mel(0.0), _hz_to_mel(rate / 2.0), n_mels + 2))[1:-1]


@lru_cache(maxsize=1)
def hann(n: int = N_FFT) -> np.ndarray:
    """Periodic Hann window."""
    return 0.5 - 0.5 * np.cos(2.0 * np.pi * np.arange(n) / n)


def _frames(padded: np.ndarray, count: int, start: int = 0) -> np.ndarray:
    view = np.lib.stride_tricks.sliding_window_view(padded, N_FFT)
    return view[start * HOP:(start + count) * HOP:HOP][:count]


def spectra(samples: np.ndarray, block: int = 512):
    """Yields (first frame index, complex spectra of a block of centred zero-padded frames)."""
    padded = np.pad(samples, (N_FFT // 2, N_FFT // 2))
    total = frame_count(len(samples))
    window = hann()
    for f0 in range(0, total, block):
        count = min(block, total - f0)
        yield f0, np.fft.rfft(_frames(padded, count, f0) * window, axis=1)


def zero_crossing_rates(samples: np.ndarray) -> np.ndarray:
    """Sign changes between adjacent samples of each edge-padded frame, divided by the frame length."""
    total = frame_count(len(samples))
    if len(samples) == 0:
        return np.zeros(total)
    padded = np.pad(samples, (N_FFT // 2, N_FFT // 2), mode="edge")
    negative = padded < 0
    changes = np.concatenate([[0], (negative[1:] != negative[:-1]).astype(np.int64)])
    csum = np.cumsum(changes)
    starts = np.arange(total) * HOP
    # changes inside frame [s, s + N_FFT): pairs (i - 1, i) for i in s + 1 .. s + N_FFT - 1
    counts = csum[starts + N_FFT - 1] - csum[starts]
    return counts / float(N_FFT)


def frame_features(samples: np.ndarray, rate: int, block: int = 512):
    """Yields (frame indices, mel power [k x 128] float32, centroid, zcr) per block of frames."""
    filters = mel_filters(rate)
    freqs = np.arange(1 + N_FFT // 2) * rate / N_FFT
    zcr = zero_crossing_rates(samples)
    for f0, spec in spectra(samples, block):
        mag = np.abs(spec)
        power = mag ** 2
        mel = (power @ filters.T).astype(np.float32)
        total = mag.sum(axis=1)
        centroid = np.divide(mag @ freqs, total, out=np.zeros_like(total), where=total > 0)
        idx = np.arange(f0, f0 + len(spec))
        yield idx, mel, centroid, zcr[idx]



def tempo_from_onsets(onset: np.ndarray, rate: int, min_bpm: float = 30.0, max_bpm: float = 300.0,
                      prior_bpm: float = 120.0, prior_octaves: float = 1.0) -> float | None:
    """Tempo from the autocorrelation of an onset envelope, weighted by a log-normal prior."""
    n = len(onset)
    if n < 4 or not np.any(onset > 0):
        return None
    x = onset - onset.mean()
    size = 1 << int(np.ceil(np.log2(2 * n)))
    spec = np.fft.rfft(x, size)
    ac = np.fft.irfft(spec * np.conj(spec), size)[:n]
    frame_rate = rate / HOP
    lags = np.arange(1, n)
    bpms = 60.0 * frame_rate / lags
    ok = (bpms >= min_bpm) & (bpms <= max_bpm)
    if not np.any(ok):
        return None
    prior = np.exp(-0.5 * ((np.log2(bpms) - np.log2(prior_bpm)) / prior_octaves) ** 2)
    score = np.where(ok, np.maximum(ac[1:], 0.0) * prior, -np.inf)
    best = int(np.argmax(score))
    if not np.isfinite(score[best]) or score[best] <= 0:
        return None
    return float(bpms[best])



def stretch(samples: np.ndarray, rate: float, block: int = 256) -> np.ndarray:
    """Phase-vocoder time stretch by ``rate`` (> 1 is faster and shorter), pitch kept.

    Only the spectra of ``block`` frames are held at a time, however long the signal is.
    """
    if len(samples) == 0 or rate <= 0:
        return samples.copy()
    window = hann()
    padded = np.pad(samples, (N_FFT // 2, N_FFT // 2))
    n_frames = frame_count(len(samples))

    def spectra_from(frame: int) -> np.ndarray:
        part = np.fft.rfft(_frames(padded, min(block, n_frames - frame), frame) * window, axis=1)
        return np.pad(part, ((0, 2), (0, 0))) if frame + len(part) == n_frames else part

    first, stft = 0, spectra_from(0)
    steps = np.arange(0, n_frames, rate)
    advance = np.linspace(0, np.pi * HOP, stft.shape[1])
    phase = np.angle(stft[0])
    out_len = int(round(len(samples) / rate))
    out = np.zeros(len(steps) * HOP + N_FFT)
    norm = np.zeros_like(out)
    for t, step in enumerate(steps):
        i = int(step)
        alpha = step - i
        if i + 1 >= first + len(stft):
            first, stft = i, spectra_from(i)
        here, following = stft[i - first], stft[i - first + 1]
        mag = (1 - alpha) * np.abs(here) + alpha * np.abs(following)
        frame = np.fft.irfft(mag * np.exp(1j * phase), N_FFT) * window
        out[t * HOP:t * HOP + N_FFT] += frame
        norm[t * HOP:t * HOP + N_FFT] += window ** 2
        dphase = np.angle(following) - np.angle(here) - advance
        dphase -= 2 * np.pi * np.round(dphase / (2 * np.pi))
        phase = phase + advance + dphase
    out = np.divide(out, norm, out=np.zeros_like(out), where=norm > 1e-8)
    return out[N_FFT // 2:N_FFT // 2 + out_len]


def encode_wav(samples: np.ndarray, rate: int) -> bytes:
    """Mono 16-bit PCM WAV bytes."""
    pcm = (np.clip(samples, -1.0, 32767 / 32768) * 32768).astype("<i2").tobytes()
    header = struct.pack("<4sI4s4sIHHIIHH4sI", b"RIFF", 36 + len(pcm), b"WAVE", b"fmt ", 16, 1, 1, int(rate),
                         int(rate) * 2, 2, 16, b"data", len(pcm))
    return header + pcm


def median_filter(x: np.ndarray, size: int, axis: int) -> np.ndarray:
    """Centred running median along ``axis`` with edge padding."""
    half = size // 2
    pad = [(0, 0)] * x.ndim
    pad[axis] = (half, half)
    padded = np.pad(x, pad, mode="edge")
    view = np.lib.stride_tricks.sliding_window_view(padded, size, axis=axis)
    return np.median(view, axis=-1)


def chroma_filters(rate: int, n_fft: int = N_FFT) -> np.ndarray:
    """Folds FFT bins to 12 pitch classes (C = 0, A = 9 at 440 Hz); bins below 27.5 Hz ignored."""
    freqs = np.arange(1 + n_fft // 2) * rate / n_fft
    weights = np.zeros((12, len(freqs)))
    ok = freqs >= 27.5
    classes = (np.round(12 * np.log2(freqs[ok] / 440.0)).astype(int) + 9) % 12
    weights[classes, np.nonzero(ok)[0]] = 1.0
    return weights


def chroma(samples: np.ndarray, rate: int, kernel: int = 17, block: int = 64) -> np.ndarray:
    """Per-frame energy of 12 pitch classes in the harmonic part (median-filter separation).

    The medians take ``kernel`` times the spectra's memory, so ``block`` frames are worked on at a time,
    next to the frames around them that their medians reach.
    """
    padded, total, half = np.pad(samples, (N_FFT // 2, N_FFT // 2)), frame_count(len(samples)), kernel // 2
    parts = []
    for f0 in range(0, total, block):
        start, end = max(f0 - half, 0), min(f0 + block, total)
        around = np.abs(np.fft.rfft(_frames(padded, min(end + half, total) - start, start) * hann(), axis=1))
        mags = around[f0 - start:end - start]
        harmonic = median_filter(around, kernel, axis=0)[f0 - start:end - start]
        percussive = median_filter(mags, kernel, axis=1)
        mask = harmonic ** 2 / np.maximum(harmonic ** 2 + percussive ** 2, 1e-20)
        parts.append((mags * mask) ** 2 @ chroma_filters(rate).T)
    energy = np.concatenate(parts)
    peak = energy.max(axis=1, keepdims=True)
    return np.divide(energy, peak, out=np.zeros_like(energy), where=peak > 0)


@lru_cache(maxsize=4)
def dct_matrix(n_out: int, n_in: int = N_MELS) -> np.ndarray:
    """Orthonormal DCT-II rows."""
    k = np.arange(n_out)[:, None]
    n = np.arange(n_in)[None, :]
    m = np.cos(np.pi * k * (2 * n + 1) / (2 * n_in)) * np.sqrt(2.0 / n_in)
    m[0] /= np.sqrt(2.0)
    return m


def descriptors(samples: np.ndarray, rate: int, n_mfcc: int = 20, rolloff: float = 0.85):
    """Yields (frame indices, mfcc [k x n_mfcc], rms, roll-off frequency) per block of frames."""
    filters = mel_filters(rate)
    freqs = np.arange(1 + N_FFT // 2) * rate / N_FFT
    dct = dct_matrix(n_mfcc)
    window_energy = np.sum(hann() ** 2)
    for f0, spec in spectra(samples):
        power = np.abs(spec) ** 2
        mel_db = 10.0 * np.log10(np.maximum(power @ filters.T, 1e-10))
        mfcc = mel_db @ dct.T
        energy = (2.0 * power.sum(axis=1) - power[:, 0] - power[:, -1]) / N_FFT
        rms = np.sqrt(np.maximum(energy, 0.0) / window_energy)
        cum = np.cumsum(power, axis=1)
        reach = cum >= rolloff * cum[:, -1:]
        roll = np.where(cum[:, -1] > 0, freqs[np.argmax(reach, axis=1)], 0.0)
        yield np.arange(f0, f0 + len(spec)), mfcc.astype(np.float32), rms, roll
