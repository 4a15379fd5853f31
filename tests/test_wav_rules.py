"""WAV decoding rules on hand-built files (all made up for the test)."""

import struct

import numpy as np
import pytest

from mixgrid.operators.dsp import DecodeError, decode_wav


def chunk(cid: bytes, body: bytes) -> bytes:
    pad = b"\x00" if len(body) % 2 else b""
    return cid + struct.pack("<I", len(body)) + body + pad


def fmt(fmt_tag=1, channels=1, rate=8000, bits=16):
    block = channels * bits // 8
    return chunk(b"fmt ", struct.pack("<HHIIHH", fmt_tag, channels, rate, rate * block, block, bits))


def riff(*chunks: bytes) -> bytes:
    body = b"WAVE" + b"".join(chunks)
    return b"RIFF" + struct.pack("<I", len(body)) + body


PCM16 = struct.pack("<4h", 0, 16384, -16384, 32767)


def test_plain_and_reordered_chunks():
    rate, ch, s = decode_wav(riff(fmt(), chunk(b"data", PCM16)))
    assert (rate, ch) == (8000, 1) and np.allclose(s, [0, 0.5, -0.5, 32767 / 32768])
    rate, _, s2 = decode_wav(riff(chunk(b"LIST", b"odd"), chunk(b"data", PCM16), fmt()))
    assert np.allclose(s, s2)


def test_eight_bit_stereo_is_averaged():
    data = bytes([128, 255, 0, 128])
    _, ch, s = decode_wav(riff(fmt(channels=2, bits=8), chunk(b"data", data)))
    assert ch == 2 and np.allclose(s, [(0 + 127 / 128) / 2, (-1 + 0) / 2])


@pytest.mark.parametrize("content", [
    riff(fmt(fmt_tag=0xFFFE), chunk(b"data", PCM16)),
    riff(fmt(bits=24), chunk(b"data", b"\x00" * 6)),
    riff(fmt(channels=3), chunk(b"data", PCM16[:6])),
    riff(fmt(rate=0), chunk(b"data", PCM16)),
    riff(fmt()),
    riff(chunk(b"data", PCM16)),
    riff(fmt(), chunk(b"data", PCM16))[:-2],
    b"RIFX" + b"\x00" * 40,
    b"",
])
def test_rejects(content):
    with pytest.raises(DecodeError):
        decode_wav(content)
