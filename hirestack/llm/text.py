"""Words, word hashes and shingles of Arrow text columns, computed with NumPy on the UTF-8 bytes.

A word is a run of letters and digits; every byte of a non-ASCII character counts as a letter. Texts are
lower-cased first. Null texts have no words. Work runs in slices of about a quarter of a megabyte, so a worker's memory
doesn't grow with the size of an Arrow batch.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BACK = np.uint64(pow(int(_BASE), -1, 1 << 64))
_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_powers = {}
_encoders = {}


def kept_encoder(make: Callable[[Any], Any], model: Any) -> Any:
    """``make(model)``, kept in this process with all that it learns, so that the next task goes on with it.

    A process keeps one encoder, until it is given texts to hash: the encoder's memory is then free for that work.
    """
    if (make, model) not in _encoders:
        _release_encoder()
        _encoders[make, model] = make(model)
    return _encoders[make, model]


def _release_encoder() -> None:
    if _encoders:
        _encoders.clear()
        gc.collect()  # an encoder's states refer to each other


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that each bit depends on all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base squared and so on modulo 2**64; the longest table made so far is kept."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def byte_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, row offsets into them) for runs of rows of about ``limit`` bytes; null is empty."""
    _release_encoder()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop
    pa.default_memory_pool().release_unused()


def word_spans(data: np.ndarray, offsets: np.ndarray, signs: np.ndarray = _WORD) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word; a word never runs on into the next row. ``signs`` tells which bytes belong to words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = signs[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = inside[1:-1] & (~inside[:-2] | first[:-1])
    ends = inside[1:-1] & (~inside[2:] | first[1:])
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray, signs: np.ndarray = _WORD) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word, and the row offsets into these hashes."""
    starts, ends = word_spans(data, offsets, signs)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _power(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power(_BACK, len(data) + 1)[starts])
    return hashes, np.searchsorted(starts, offsets)


def row_words(texts: pa.Array) -> Iterator[np.ndarray]:
    """Word hashes of each text, in order."""
    for _, data, offsets in byte_slices(pc.utf8_lower(texts)):
        hashes, at = word_hashes(data, offsets)
        for a, b in zip(at[:-1], at[1:]):
            yield hashes[a:b]


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text has one shingle of all its words, an empty one none."""
    n = len(words)
    if n == 0:
        return words
    size = min(size, n)
    total = np.zeros(n - size + 1, np.uint64)
    for k in range(size):
        total = total * _BASE + words[k : n - size + 1 + k]
    return mix(total)


def list_array(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column with one NumPy array a row."""
    ends = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(x) for x in parts], out=ends[1:])
    flat = np.concatenate(parts) if parts else np.zeros(0, kind.to_pandas_dtype())
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, kind))


def steady_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows, always the same: those whose hashed key is smallest."""
    return rows.orderBy(F.xxhash64(F.col(key)), F.col(key)).limit(size)


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each one's component, given links between members 0 to ``size``."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[a], root[b])
        before = root.copy()
        for end in (root[a], root[b], a, b):
            np.minimum.at(root, end, least)
        root = root[root]
        if (root == before).all():
            return root
