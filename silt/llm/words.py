"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than space and the control characters 9 to 13.  Texts stay in the
UTF-8 buffers that Arrow hands over, so finding and hashing words costs a few array passes and no
string per word.  Work goes in slices of a few megabytes, which bounds what a task holds however
many rows a batch has.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4_000_000
HASH_BYTES = 1 << 18

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
IS_MARK = IS_SPACE.copy()
IS_MARK[[byte for byte in range(128) if not chr(byte).isalnum()]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_RANDOM = np.random.default_rng(20240229)
BYTE_VALUES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)[LOWER]
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))


class Words(NamedTuple):
    """Words of a slice of texts: first byte, byte after the last, and the row of each word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    #: Where each row's words begin; one more entry than rows.
    bounds: np.ndarray


def slices(batch: pa.RecordBatch, column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about ``size`` bytes in ``column``; a row stays whole."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins; a null is an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def find_words(texts: pa.Array, breaks: np.ndarray = IS_SPACE) -> Words:
    """All words of ``texts``; with ``IS_MARK`` as ``breaks``, punctuation also ends words."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(breaks[data], out=inside[:-1])
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (~before | cut))
    ends = np.flatnonzero(before & (~inside | cut))
    bounds = np.searchsorted(starts, offsets)
    return Words(data, starts, ends, np.repeat(np.arange(len(texts)), np.diff(bounds)), bounds)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(base: np.uint64, count: int) -> np.ndarray:
    found = np.full(count, base, np.uint64)
    found[:1] = 1
    return np.cumprod(found, dtype=np.uint64)


class Hasher:
    """64-bit hashes of words, with A to Z taken as a to z."""

    def __init__(self):
        self.up = self.down = np.zeros(0, np.uint64)

    def __call__(self, words: Words) -> np.ndarray:
        hashes = np.empty(len(words.starts), np.uint64)
        at = 0
        while at < len(hashes):
            first = words.starts[at]
            end = max(at + 1, int(np.searchsorted(words.starts, first + HASH_BYTES)))
            data = words.data[first:words.ends[end - 1]]
            if len(data) > len(self.up):
                self.up, self.down = powers(BASE, 2 * len(data)), powers(BASE_INVERSE, 2 * len(data))
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(BYTE_VALUES[data] * self.up[:len(data)], out=sums[1:])
            starts, ends = words.starts[at:end] - first, words.ends[at:end] - first
            hashes[at:end] = (sums[ends] - sums[starts]) * self.down[starts]
            at = end
        return mixed(hashes)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every ``width`` consecutive words."""
    count = len(words) - width + 1
    found = np.zeros(max(count, 0), np.uint64)
    for k in range(width):
        found = mixed(found * BASE + words[k:k + len(found)] + np.uint64(k))
    return found


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for the short arrays here a sort is faster than numpy's unique."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values
