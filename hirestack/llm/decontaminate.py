"""Benchmark passages in documents, found by the q-gram lemma.

Texts are compared as lower-cased words with single spaces between them. A document holds a passage of an item when it holds one of the
item's windows with few edits. Short windows of ``WORDS`` words begin at every word, so any copied run of that many words is found. Long windows
allow more edits in one place, such as a replaced word. An item that is shorter than a window is a window itself.

A window of length n that stands in a document with at most e edits shares at least n - q + 1 - q * e of its
q-grams, and their diagonals (place in the document less place in the item) lie within e of each other's middle. So shared
q-grams are counted in overlapping bands of diagonals, bands and windows below that bound are dropped, and what remains is aligned
within its band.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.llm.text import byte_slices, mix, word_spans

Q = 12
WORDS = 13
WINDOW = 160
STEP = 8
EDIT_SHARE = 0.05
LEAST_SHARED = 4
BLOCK_BYTES = 4 << 20
PAIRS_AT_ONCE = 1 << 20
_FILTER_BITS = 22
LEAKS = "array<struct<item_id: long, place: int, edits: int>>"


def plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of lower-cased texts with a single space after each; the new row offsets; and the byte that each came from."""
    starts, ends = word_spans(data, offsets)
    edge = np.zeros(len(data) + 1, np.int8)
    edge[starts] += 1
    edge[ends] -= 1
    inside = np.cumsum(edge[:-1]).astype(bool)
    gap = np.zeros(len(data), bool)
    gap[ends[ends < len(data)]] = True
    gap &= ~inside
    kept = np.flatnonzero(inside | gap)
    return np.where(inside, data, 32)[kept].astype(np.uint8), np.searchsorted(kept, offsets), kept


def grams(data: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``Q`` bytes."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    two = data[:-1].astype(np.uint64) | (data[1:].astype(np.uint64) << np.uint64(8))
    four = two[:-2] | (two[2:] << np.uint64(16))
    eight = four[:-4] | (four[4:] << np.uint64(32))
    return mix(eight[: len(data) - Q + 1] ^ mix(four[8 : len(data) - Q + 9]))


def best_alignment(window: np.ndarray, text: np.ndarray, begin: int, width: int) -> tuple[int, int]:
    """Fewest edits that turn the window into a stretch of the text, and the diagonal where that stretch ends.

    Only diagonals ``begin`` to ``begin + width`` are looked at.
    """
    diagonals = np.arange(width + 1)
    cost = np.zeros(width + 1, np.int64)
    padded = np.zeros(len(window) + width + 1, np.int16) - 1
    low, high = max(0, begin), min(len(text), begin + len(padded))
    padded[low - begin : high - begin] = text[low:high]
    for i, byte in enumerate(window):
        step = cost + (padded[i : i + width + 1] != byte)
        step[:-1] = np.minimum(step[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(step - diagonals) + diagonals
    at = int(cost.argmin())
    return int(cost[at]), begin + at


def cut_windows(text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end, most edits and fewest shared q-grams of an item's windows, by start.

    Two characters of a script without spaces count as a word.
    """
    starts, ends = word_spans(text, np.array([0, len(text)]))
    unspaced = np.flatnonzero((text >= 0xE3) & (text <= 0xE9))[::2]
    starts, ends = np.union1d(starts, unspaced), np.union1d(ends, unspaced[1:])
    begin = starts[: max(0, len(starts) - WORDS + 1)]
    end = ends[np.searchsorted(ends, starts[WORDS - 1 :], "right")]
    long = np.append(np.arange(0, max(1, len(text) - WINDOW), STEP), max(0, len(text) - WINDOW))
    cuts = np.concatenate([np.stack([begin, np.minimum(end, begin + WINDOW)], 1), np.stack([long, np.minimum(long + WINDOW, len(text))], 1)])
    starts, ends = np.unique(cuts[cuts[:, 1] - cuts[:, 0] >= Q + LEAST_SHARED], axis=0).T
    sizes = ends - starts
    edits = np.minimum((sizes * EDIT_SHARE).astype(np.int64), (sizes - Q + 1 - LEAST_SHARED) // Q)
    return starts, ends, edits, sizes - Q + 1 - Q * edits


@dataclass
class PassageIndex:
    """Benchmark items with their windows and the places of their q-grams.

    ``keys`` are sorted; ``at`` has each key's first place. ``edits`` and ``least`` are an item's most edits and fewest shared q-grams in a window.
    """

    items: np.ndarray
    texts: list[np.ndarray]
    windows: list[tuple[np.ndarray, ...]]
    edits: np.ndarray
    least: np.ndarray
    keys: np.ndarray
    at: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    seen: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[int, str]]) -> PassageIndex:
        texts, windows, owners = [], [], []
        for first, data, offsets in byte_slices(pc.utf8_lower(pa.array([text for _, text in items], pa.string()))):
            text, at, _ = plain(data, offsets)
            for row, (a, b) in enumerate(zip(at[:-1], at[1:])):
                whole = text[a:b]
                whole = whole[:-1] if len(whole) and whole[-1] == 32 else whole
                if len(whole) >= Q + LEAST_SHARED:
                    texts.append(whole)
                    windows.append(cut_windows(whole))
                    owners.append(items[first + row][0])
        hashes = [grams(text) for text in texts]
        flat = np.concatenate([*hashes, np.zeros(0, np.uint64)])
        order = np.argsort(flat, kind="stable")
        keys, at = np.unique(flat[order], return_index=True)
        owner = np.repeat(np.arange(len(texts)), [len(h) for h in hashes])
        place = np.concatenate([*(np.arange(len(h)) for h in hashes), np.zeros(0, np.int64)]).astype(np.int64)
        seen = np.zeros(1 << _FILTER_BITS, bool)
        seen[keys >> np.uint64(64 - _FILTER_BITS)] = True
        edits, least = np.array([w[2].max() for w in windows], np.int64), np.array([w[3].min() for w in windows], np.int64)
        return cls(np.array(owners, np.int64), texts, windows, edits, least, keys, np.append(at, len(flat)), owner[order], place[order], seen)

    def _bands(self, text: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(row, item, first diagonal, width) of the bands that hold enough shared q-grams for a window."""
        hashes = grams(text)
        hits = np.flatnonzero(self.seen[hashes >> np.uint64(64 - _FILTER_BITS)])
        key = np.minimum(np.searchsorted(self.keys, hashes[hits]), len(self.keys) - 1)
        row = np.searchsorted(at, hits, "right") - 1
        exact = (self.keys[key] == hashes[hits]) & (hits + Q <= at[row + 1])
        hits, key, row = hits[exact], key[exact], row[exact]
        many = self.at[key + 1] - self.at[key]
        pairs = np.cumsum(many)
        longest = max(len(item) for item in self.texts)
        bands = len(text) + longest + 2
        found, begin = [], 0
        while begin < len(hits):
            end = max(begin + 1, int(np.searchsorted(pairs, (pairs[begin - 1] if begin else 0) + PAIRS_AT_ONCE)))
            n = many[begin:end]
            which = np.repeat(self.at[key[begin:end]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            item = self.owners[which]
            band = (np.repeat(hits[begin:end] - at[row[begin:end]], n) - self.places[which] + longest) // (2 * self.edits[item] + 1)
            codes = (np.repeat(row[begin:end], n) * len(self.texts) + item) * bands + band + 1
            found.append(np.unique(np.concatenate([codes, codes - 1]), return_counts=True))
            begin = end
        if not found:
            return
        codes, inverse = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
        counts = np.bincount(inverse, np.concatenate([n for _, n in found]))
        enough = codes[counts >= self.least[codes // bands % len(self.texts)]]
        for code in enough.tolist():
            pair, band = divmod(code, bands)
            row, item = divmod(pair, len(self.texts))
            reach = 2 * int(self.edits[item]) + 1
            yield row, item, (band - 1) * reach - longest, 2 * reach

    def _passage(self, item: int, text: np.ndarray, begin: int, width: int) -> tuple[int, int] | None:
        """Edits and place in the text of the item's first window that stands in this band of diagonals."""
        whole = self.texts[item]
        near = grams(text[max(0, begin) : max(0, begin + width + len(whole))])
        shared = np.append(0, np.cumsum(np.isin(grams(whole), near)))
        starts, ends, edits, least = self.windows[item]
        for k in np.flatnonzero(shared[ends - Q + 1] - shared[starts] >= least):
            cost, diagonal = best_alignment(whole[starts[k] : ends[k]], text, begin + int(starts[k]), width)
            if cost <= edits[k]:
                return cost, max(0, diagonal)
        return None

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """For each text its leaked items: where the passage begins (a character, give or take the edits) and the edits."""
        out: list[dict[int, dict]] = [{} for _ in range(len(texts))]
        if not self.texts:
            return [[] for _ in out]
        for first, data, offsets in byte_slices(pc.utf8_lower(texts)):
            text, at, origin = plain(data, offsets)
            for row, item, begin, width in self._bands(text, at):
                name, edits = int(self.items[item]), int(self.edits[item])
                if name in out[first + row]:
                    continue
                passage = self._passage(item, text[at[row] : at[row + 1]], begin - edits, width + 2 * edits)
                if passage:
                    byte = origin[at[row] + passage[1]]
                    place = np.count_nonzero((data[offsets[row] : byte] & 0xC0) != 0x80)
                    out[first + row][name] = {"item_id": name, "place": place, "edits": passage[0]}
        return [[found[item] for item in sorted(found)] for found in out]


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Benchmark items in blocks of a bounded size, so that an index always fits in a worker."""
    block, size = [], 0
    for item, text in items.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def find_leaks(spark: SparkSession, text: Column, benchmark: DataFrame) -> Column:
    """Leaked benchmark items of a text, as ``LEAKS``.

    ``benchmark``: (item_id, text); rows with the same item_id count as one item. Items shorter than about two
    words, null texts and empty texts match nothing. A passage of an item is found when it holds ``WORDS`` words of it, or all of a shorter one.
    """

    def search(index: Broadcast) -> Column:
        @F.arrow_udf(LEAKS)
        def leaks(texts: pa.Array) -> pa.Array:
            kind = pa.struct([("item_id", pa.int64()), ("place", pa.int32()), ("edits", pa.int32())])
            return pa.array(index.value.leaks(texts), pa.list_(kind))

        return leaks(text)

    return reduce(F.concat, [search(spark.sparkContext.broadcast(PassageIndex.of(block))) for block in _blocks(benchmark)])


def leaked_passages(spark: SparkSession, source: str) -> DataFrame:
    """Every document that holds a benchmark passage: one row for each document and item."""
    documents, benchmark = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("documents", "benchmark"))
    found = documents.select("doc_id", F.explode(find_leaks(spark, F.col("text"), benchmark)).alias("leak"))
    return found.select("doc_id", "leak.*")
