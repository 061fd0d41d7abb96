"""Words and word shingles of whole texts as 64-bit hashes, computed on Arrow buffers.

All functions work on the UTF-8 bytes of a string column, without a Python object per row
or word. Words are compared by 64-bit hashes of their bytes; ASCII capitals hash like their
lower-case letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed at a time, which takes some 30 times as much memory; a longer text is
#: taken whole, by itself.
CHUNK_BYTES = 1 << 18

_RANDOM = np.random.default_rng(20_240_607)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_PLACES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 2**64): np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd base, modulo 2**64."""
    if len(_powers[base]) < n:
        factors = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return _powers[base][:n]


def byte_class(*separators: tuple[int, int]) -> np.ndarray:
    """Which of the 256 byte values belong to words: all outside the given inclusive ranges."""
    inside = np.ones(256, bool)
    for low, high in separators:
        inside[low:high + 1] = False
    return inside


#: Words of anything but ASCII white space.
SPACED = byte_class((0x20, 0x20), (0x09, 0x0D))
#: Words of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = byte_class((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its n texts; NULL is empty."""
    column = pc.fill_null(column, "") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, kind, len(column) + 1, column.offset * kind().itemsize).astype(np.int64)
    return np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8), offsets


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts hold up to ``size`` bytes together, one row at least."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts at ``offsets``, in order, and each text's first word.

    ``inside`` tells which bytes belong to words (``byte_class``). No hash is 0. The second
    array has one entry more than there are texts.
    """
    data, ends = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    part = inside[data]
    begins = part.copy()
    begins[1:] &= ~part[:-1]
    edges = ends[:-1][ends[:-1] < len(data)]
    begins[edges] = part[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    values = np.where(inside, _BYTE_VALUES, np.uint64(0))[data]
    values *= _powers_of(_BASE, len(data))
    sums = np.add.reduceat(values, starts) * _powers_of(pow(_BASE, -1, 2**64), len(data))[starts]
    hashes = mixed(sums)
    hashes[hashes == 0] = 1
    return hashes, np.searchsorted(starts, ends)


def shingles(words: np.ndarray, firsts: np.ndarray, k: int) -> list[np.ndarray]:
    """Each text's set of k-word shingles as sorted distinct hashes.

    A text of fewer than k words, but not none, has its whole word sequence as its only
    shingle; a text without words has an empty set.
    """
    joined = np.zeros(max(len(words) - k + 1, 0), np.uint64)
    for place in range(k if len(joined) else 0):
        joined += words[place:place + len(joined)] * _PLACES[place]
    joined = mixed(joined)
    sets = []
    for first, last in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if last - first >= k:
            sets.append(np.unique(joined[first:last - k + 1]))
        elif last > first:
            whole = (words[first:last] * _PLACES[:last - first]).sum(dtype=np.uint64, keepdims=True)
            sets.append(mixed(whole + _PLACES[first - last]))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
