"""Hashes of all words of many texts at once, straight from their bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

LONG = 64  # words of more bytes are hashed one by one
SMALL = np.frombuffer(bytes(range(256)).lower(), np.uint8)
FIRST = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)  # masks for the first n of eight bytes
SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def scramble(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A well mixed 64-bit hash of each number; every ``salt`` gives another one."""
    x = (x ^ np.uint64(salt * 0x632BE59BD9B4E019 & (2 ** 64 - 1))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and where each text begins in it, the total length last. Null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, sizes)``: the byte range of every word, split at ASCII white space, and the words of each text."""
    solid, bound = ~SPACES[data], np.zeros(len(data) + 1, bool)
    bound[offsets] = True
    gap = np.concatenate([[True], ~solid, [True]])
    starts = np.flatnonzero(solid & (gap[:-2] | bound[:-1]))
    ends = np.flatnonzero(solid & (gap[2:] | bound[1:])) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z lower-cased, taken eight bytes a step."""
    lower = np.append(SMALL[data], np.zeros(8, np.uint8))
    eight = np.ndarray(len(data) + 1, "<u8", lower, strides=(1,))  # the eight bytes from every place on
    lengths = ends - starts
    out = scramble(lengths.astype(np.uint64) + np.uint64(1))
    short = np.flatnonzero(lengths <= LONG)
    for step in range(0, LONG, 8):
        short = short[lengths[short] > step]
        own = eight[starts[short] + step] & FIRST[np.minimum(lengths[short] - step, 8)]
        out[short] = scramble(out[short] ^ own)
    for i in np.flatnonzero(lengths > LONG):
        out[i] = xxhash.xxh3_64_intdigest(lower[starts[i]:ends[i]])
    return out
