"""Long passages that stand in several documents, found by recompression.

Each round gives names to runs of equal symbols and to pairs of symbols, starting from words. Whether two
neighbours are joined depends on the two alone, and a name on nothing but its words, so every task names equal text alike and
the symbols inside of equal passages are equal wherever they stand. For each symbol it is known which words its borders depend on.

A window is a fixed number of consecutive words. Among the symbols that its own words settle, the one with the least name leads it.
Consecutive windows with the same leader form a block, about one for fifteen words. Equal windows have leaders
with equal surroundings, so Spark groups blocks by their leader's surroundings:

* a block that also stands in an earlier document is repeated as a whole, and its windows are never looked at;
* only where one leader has several different blocks, at the ends of repeated passages, the windows of one copy of each are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.llm.text import byte_slices, mix, word_hashes
from hirestack.session import checkpointed, fresh_dir

WINDOW = 50
ROUNDS = 5
LONGEST_SYMBOL = 8
_SIGNS = np.ones(256, bool)
_SIGNS[[32, *range(9, 14)]] = False
_BASES = np.array([0xD1342543DE82EF95, 0xAF251AF3B0F025B5], np.uint64)
_INDEX_BITS = np.uint64(26)
_NONE = np.uint64(2**64 - 1)
BLOCKS = "doc_id long, version int, first int, windows int, leader long, name long"
WINDOWS = "doc_id long, leader long, name long, place int, window_a long, window_b long"


class Names:
    """Names of any stretch of words: equal for equal words, from running sums."""

    def __init__(self, words: np.ndarray, base: np.uint64):
        powers = np.full(len(words) + 1, base, np.uint64)
        powers[0] = 1
        powers = np.cumprod(powers)
        back = np.full(len(words) + 1, pow(int(base), -1, 1 << 64), np.uint64)
        back[0] = 1
        self.back = np.cumprod(back)
        self.sums = np.append(np.uint64(0), np.cumsum(mix(words ^ base) * powers[:-1]))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def symbols(names: Names, offsets: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name, and first and last words that settle it, of each symbol after ``rounds`` rounds of joining runs and pairs.

    ``offsets`` are the word offsets of the documents. A symbol that depends on where its document begins or ends reaches beyond it.
    """
    edge = np.zeros(offsets[-1] + 1, bool)
    edge[offsets] = True
    cuts = low = high = np.arange(offsets[-1] + 1)
    for number in range(rounds):
        name, size = names.of(cuts[:-1], cuts[1:]), np.diff(cuts)
        opens = (mix(name + np.uint64(number)) & np.uint64(1)).astype(bool)
        joined = (name[:-1] == name[1:]) | (opens[:-1] & ~opens[1:] & (size[:-1] + size[1:] <= LONGEST_SYMBOL))
        kept = np.flatnonzero(np.concatenate(([True], ~joined, [True])) | edge[cuts])
        low, high = np.append(low[:1], low[:-1])[kept], np.append(high[1:], high[-1:])[kept]
        cuts = cuts[kept]
        low, high = np.where(edge[cuts], cuts - 1, low), np.where(edge[cuts], cuts + 1, high)
    return names.of(cuts[:-1], cuts[1:]), low[:-1], high[1:]


def leaders(name: np.ndarray, low: np.ndarray, high: np.ndarray, size: int, window: int) -> np.ndarray:
    """For a window starting at each of ``size`` words, its settled symbol with the least name; the first one on a tie.

    A symbol leads at most ``window`` consecutive starts. They are covered by two stretches whose length is a power of two, and long stretches are
    handed down to shorter ones.
    """
    first, last = np.maximum(high - window, 0), low
    usable = np.flatnonzero((first <= last) & (high - low <= window))
    first, last = first[usable], last[usable]
    marks = (name[usable] >> _INDEX_BITS << _INDEX_BITS) | usable.astype(np.uint64)
    level = np.frexp(last - first + 1)[1] - 1
    least = np.full(size, _NONE)
    for k in range(int(window).bit_length() - 1, -1, -1):
        step = 1 << k
        least[step:] = np.minimum(least[step:], least[:-step])
        at = level == k
        np.minimum.at(least, first[at], marks[at])
        np.minimum.at(least, last[at] - step + 1, marks[at])
    return least


def blocks(words: np.ndarray, offsets: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """First word, number of windows, name of the leader's surroundings and name of the block's words, for each block.

    ``words`` are the hashed words of documents that begin at ``offsets``. Documents shorter than a window have no block.
    """
    a, b = (Names(words, base) for base in _BASES)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    starts = np.flatnonzero(np.arange(len(words)) + window <= ends)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    name, low, high = symbols(a, offsets)
    leader = leaders(name, low, high, len(words), window)[starts]
    alone = leader == _NONE
    own = a.of(starts, starts + window)
    same = np.where(alone[1:], own[1:] == own[:-1], leader[1:] == leader[:-1]) & (alone[1:] == alone[:-1])
    begins = np.flatnonzero(np.append(True, ~same | (np.diff(starts) > 1)))
    first, count = starts[begins], np.diff(np.append(begins, len(starts)))
    symbol = np.where(alone[begins], 0, leader[begins] & ((np.uint64(1) << _INDEX_BITS) - np.uint64(1))).astype(np.int64)
    around = b.of(np.where(alone[begins], first, low[symbol]), np.where(alone[begins], first + window, high[symbol]))
    return first, count, around, a.of(first, first + count - 1 + window)


def found_blocks(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """The blocks of ``documents`` (doc_id, version, text)."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = (batch.column(i).to_numpy() for i in (0, 1))
            for row, data, ends in byte_slices(batch.column(2)):
                words, offsets = word_hashes(data, ends, _SIGNS)
                first, count, *names = blocks(words, offsets, window)
                at = np.searchsorted(offsets, first, "right") - 1
                columns = [ids[row + at], versions[row + at], (first - offsets[at]).astype(np.int32), count.astype(np.int32), *(x.view(np.int64) for x in names)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], [c.split(" ")[0] for c in BLOCKS.split(", ")])

    return documents.select("doc_id", "version", "text").mapInArrow(found, BLOCKS)


def named_windows(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Two names for each window of the listed blocks of ``documents`` (doc_id, text, blocks); a null list has none."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            ids, listed = batch.column(0).to_numpy(), batch.column(2)
            sizes = listed.value_lengths().to_numpy()
            first, count, *names = (x.to_numpy() for x in listed.flatten().flatten())
            first_block = np.append(0, np.cumsum(sizes))
            for row, data, ends in byte_slices(batch.column(1)):
                words, offsets = word_hashes(data, ends, _SIGNS)
                mine = slice(first_block[row], first_block[row + len(ends) - 1])
                owner = np.repeat(np.arange(len(ends) - 1), sizes[row : row + len(ends) - 1])
                block = np.repeat(np.arange(len(owner)), count[mine])
                place = np.arange(len(block)) - np.repeat(np.cumsum(count[mine]) - count[mine], count[mine])
                starts = offsets[owner[block]] + first[mine][block] + place
                named = [Names(words, base).of(starts, starts + window).view(np.int64) for base in _BASES]
                columns = [ids[row + owner[block]], *(x[mine][block] for x in names), place.astype(np.int32), *named]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], [c.split(" ")[0] for c in WINDOWS.split(", ")])

    return documents.select("doc_id", "text", "blocks").mapInArrow(found, WINDOWS)


def kept_words(text: Column, spans: Column, window: int = WINDOW) -> Column:
    """Number of words, how many of them the ``spans`` cover, and the SHA-256 of the others joined by one space.

    A span gives its first window, and either the number of windows that follow each other or the places of single ones.
    """

    @F.arrow_udf("struct<n_words: long, n_removed: long, kept_sha256: string>")
    def cleaned(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, listed in zip(texts, spans):
            words = (text.as_py() or "").encode().split()
            gone = np.zeros(len(words) + 1, np.int64)
            for span in listed.as_py() or ():
                starts = np.array([0] if span["places"] is None else span["places"]) + span["first"]
                np.add.at(gone, starts, 1)
                np.add.at(gone, starts + window + (span["windows"] - 1 if span["places"] is None else 0), -1)
            stays = np.cumsum(gone)[:-1] == 0
            left = words if stays.all() else compress(words, stays)
            rows.append((len(words), len(words) - int(stays.sum()), hashlib.sha256(b" ".join(left)).hexdigest()))
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate((pa.int64(), pa.int64(), pa.string()))], ["n_words", "n_removed", "kept_sha256"])

    return cleaned(text, spans)


def repeated_spans(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, version, spans) of ``documents`` (doc_id, version, text) that hold windows which also start in a document with a smaller doc_id.

    Blocks are found twice, first to see which leaders stand in several documents: only theirs are written. The windows of blocks are named within
    the returned query, which joins ``documents`` by (doc_id, version). A query that does so again shuffles the texts once for both.
    """
    path, key, same = fresh_dir(documents.sparkSession, "repeats") + "/blocks", ["leader", "name"], ["window_a", "window_b"]
    usable = documents.where("doc_id IS NOT NULL AND text IS NOT NULL")
    shared = found_blocks(usable, window).groupBy("leader").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("last"))
    shared = checkpointed(shared.where("earliest < last").select("leader"))  # apart from the join, which may then split a hot leader
    found_blocks(usable, window).join(shared, "leader").write.parquet(path)
    found = documents.sparkSession.read.parquet(path)

    copies = found.groupBy(*key).agg(F.min(F.struct("doc_id", "version", "first", "windows")).alias("least"), F.max("doc_id").alias("last"))
    several = copies.groupBy("leader").agg(F.count("*").alias("n")).where("n > 1").select("leader")
    listed = F.collect_list(F.struct("least.first", "least.windows", *key)).alias("blocks")
    compared = copies.join(several, "leader", "left_semi").groupBy("least.doc_id", "least.version").agg(listed)
    windows = named_windows(documents.join(compared, ["doc_id", "version"], "left"), window)
    earliest = windows.groupBy(*same).agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("last")).where("earliest < last")
    single = windows.join(earliest, same).where("doc_id > earliest").groupBy(*key).agg(F.collect_list("place").alias("places"))
    repeated = copies.select(*key, "least.doc_id", "last").join(single, key, "left").where("last > doc_id OR places IS NOT NULL")
    spans = found.join(repeated.select(*key, F.col("doc_id").alias("earliest"), "places"), key).where("doc_id > earliest OR places IS NOT NULL")
    span = F.struct("first", "windows", F.when(F.col("doc_id") == F.col("earliest"), F.col("places")).alias("places"))
    return spans.groupBy("doc_id", "version").agg(F.collect_list(span).alias("spans"))


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words of each of ``documents`` (doc_id, text) that aren't in a window of an earlier document.

    Returns doc_id, n_words, n_removed and kept_sha256. Words are cut at ASCII white space. All windows are judged on the given texts, so a
    passage stays in the document with the smallest doc_id only. Rows with equal doc_ids don't take words from one another, and rows without
    one keep theirs and take none. A null text has no words.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("version"), "text")
    spans = repeated_spans(rows, window)
    whole = rows.join(spans, ["doc_id", "version"], "left").withColumn("kept", kept_words(F.col("text"), F.col("spans"), window))
    return whole.select("doc_id", "kept.n_words", "kept.n_removed", "kept.kept_sha256")


def documents_without_repeats(spark: SparkSession, source: str) -> DataFrame:
    """The table ``documents`` without passages of 50 words that an earlier document holds."""
    return remove_repeats(spark.read.parquet(f"{source}/documents.parquet"))
