"""Hash the words and word shingles of many texts at once, on the raw bytes of Arrow string columns.

Words are runs of characters other than ASCII white space, with A-Z lower-cased. A word's hash is a
polynomial in its bytes, taken as the difference of two running sums, so no text is ever cut into
Python strings. Texts of fewer words than a shingle has form one shingle of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 1 << 16

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
PUNCTUATION = _WHITE.copy()
PUNCTUATION[[i for i in range(33, 127) if not chr(i).isalnum()]] = True
_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_VALUES[65:91] = _VALUES[97:123]
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)


def _power_table(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_TABLES = {"n": 0}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least n powers of the polynomials' base, and of its inverse modulo 2**64."""
    if _TABLES["n"] < n:
        _TABLES.update(n=n, up=_power_table(_BASE, n), down=_power_table(_INVERSE, n))
    return _TABLES["up"], _TABLES["down"]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words(NamedTuple):
    """Word hashes of several texts in a row; text i has words offsets[i] to offsets[i + 1]."""

    hashes: np.ndarray
    offsets: np.ndarray


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of texts of about ``block_bytes`` and at most ``BLOCK_TEXTS``: (first, last, bytes, text offsets)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if pa.types.is_large_string(texts.type):
        kind = np.int64
    else:
        texts, kind = texts.cast(pa.string()), np.int32
    texts = texts.fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
        end = min(end, len(texts), at + BLOCK_TEXTS)
        yield at, end, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def hash_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _WHITE) -> Words:
    """Hash every word of the texts that ``blocks`` yields; ``between`` marks the bytes that part words."""
    n = len(data)
    if not n:
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    up, down = powers(n)
    word = ~between[data]
    first = np.zeros(n + 1, bool)
    first[offsets] = True
    start = word.copy()
    start[1:] &= ~word[:-1] | first[1:n]
    end = word.copy()
    end[:-1] &= ~word[1:] | first[1:n]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end)
    sums = np.cumsum(_VALUES[data] * up[:n], dtype=np.uint64)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    hashes = mixed((sums[ends] - before) * down[starts])
    return Words(hashes, np.searchsorted(starts, offsets))


def shingles(words: Words, size: int = SHINGLE_WORDS) -> Words:
    """Hash every run of ``size`` words within a text."""
    hashes, offsets = words
    counts = np.diff(offsets)
    numbers = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(numbers)])
    begin = np.arange(out[-1]) + np.repeat(offsets[:-1] - out[:-1], numbers)
    stop = np.repeat(offsets[1:], numbers)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(begin), np.uint64)
    for j in range(size):
        total = total * np.uint64(_BASE) + np.where(begin + j < stop, padded[begin + j], np.uint64(0))
    return Words(mixed(total), out)


def counted(values: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes of each text, cut to 48 bits and sorted: (text number, hash, how often it occurs)."""
    text = np.repeat(np.arange(len(values.offsets) - 1, dtype=np.uint64), np.diff(values.offsets))
    keys = np.sort(text << np.uint64(48) | values.hashes >> np.uint64(16))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    at = np.flatnonzero(new)
    keys = keys[at]
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1), np.diff(np.append(at, len(text)))
