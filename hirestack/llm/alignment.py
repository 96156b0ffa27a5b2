"""Which tokens of one tokenizer end where those of another end, counted over all texts.

Tokenizer A is a byte-level BPE, tokenizer B a SentencePiece BPE. Places where tokens of both end cut a text into groups, and each
such place links the two tokens that end there. Most groups are one token on both sides with the same bytes. An identity
map from A's ids to B's settles those: they are counted in a vector with one place for each id of A. Only the links of the other groups are
counted by shuffling id pairs.

No token of either runs on from a sign to a space. So texts are cut at spaces between signs, and each word is encoded once and remembered.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.llm.text import list_array
from hirestack.session import fresh_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
KEPT_WORDS = 1 << 17
LONGEST_KEPT = 64
ROWS = 512
LINKS = (
    "row long, doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, "
    "same array<int>, same_times array<int>, pairs array<long>, pair_times array<int>"
)


def byte_level_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    """Bytes of each id of a byte-level vocabulary, where printable bytes stand for themselves and the others for U+0100 on."""
    others = [*range(33), *range(127, 161), 173]
    characters = {chr(b): b for b in range(256) if b not in others} | {chr(256 + i): b for i, b in enumerate(others)}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        tokens[number] = bytes([characters[c] for c in token]) if all(c in characters for c in token) else token.encode()
    return tokens


class Aligner:
    """Groups and links of texts under two tokenizers, given as the JSON text of A and the model file of B."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(byte_tokenizer), SentencePieceProcessor(model_proto=piece_model)
        self.a.encode_special_tokens = True
        self.a_bytes = byte_level_tokens(self.a.get_vocab())
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        by_bytes = {token: i for i, token in reversed([*enumerate(self.b_bytes)]) if not self.b.is_control(i) and not self.b.is_unknown(i)}
        self.same = np.array([by_bytes.get(token, -1) for token in self.a_bytes])
        self.same_text = [f"{a}|{b}" for a, b in enumerate(self.same.tolist())]
        self.uneven = re.compile(r"\s\s|\A | \Z").search
        self.lone_spaces = re.compile(r"(?<=\S) (?=\S)").split
        self.words: dict[str, tuple | None] = {}
        self.older: dict[str, tuple | None] = {}

    def pair(self, a: int, b: int) -> int:
        """One number for a pair of ids; below zero, so that it differs from the ids of A that stand for identical pairs."""
        return -1 - (a * len(self.b_bytes) + b)

    def _align(self, text: str, a_ids: list[int], b_ids: list[int]) -> tuple[str, bytes, int, int] | None:
        """Groups as text, links as packed numbers, and the counts of tokens; None if the tokens' bytes aren't those of ``text``."""
        a_parts, b_parts = [self.a_bytes[i] for i in a_ids], [self.b_bytes[i] for i in b_ids]
        data = text.encode()
        if b"".join(a_parts) != data or b"".join(b_parts) != data:
            return None
        groups, links, a_from, b_from, b_to, a_end, b_end = [], [], 0, 0, 0, 0, 0
        for a_to, (a, part) in enumerate(zip(a_ids, a_parts), 1):
            a_end += len(part)
            while b_end < a_end:
                b_end += len(b_parts[b_to])
                b_to += 1
            if a_end == b_end:
                b = b_ids[b_to - 1]
                if self.same[a] == b:
                    groups.append(self.same_text[a])
                    links.append(a)
                else:
                    groups.append(",".join(map(str, a_ids[a_from:a_to])) + "|" + ",".join(map(str, b_ids[b_from:b_to])))
                    links.append(self.pair(a, b))
                a_from, b_from = a_to, b_to
        return ";".join(groups), np.array(links, np.int64).tobytes(), len(a_ids), len(b_ids)

    def _learn(self, words: set[str]) -> dict[str, tuple | None]:
        """Alignments of ``words``, each with a space before it; recent ones are remembered."""
        found = {word: self.older[word] for word in words if word in self.older}
        new = [word for word in words if word not in found]
        spaced = [" " + word for word in new]
        a_ids = [x.ids for x in self.a.encode_batch_fast(spaced, add_special_tokens=False)]
        found.update(zip(new, map(self._align, spaced, a_ids, self.b.encode(new, num_threads=1))))
        if len(self.words) + len(found) > KEPT_WORDS:
            self.older, self.words = self.words, {}
        self.words.update((word, result) for word, result in found.items() if len(word) <= LONGEST_KEPT)
        return found

    def align(self, texts: list[str | None]) -> Iterator[tuple[str, np.ndarray, int, int]]:
        """(groups as text, links, number of A tokens, number of B tokens) of each text; nothing for texts without tokens."""
        cut = [[] if not text else self.lone_spaces(text) if self.uneven(text) else text.split(" ") for text in texts]
        wanted = set().union(*cut)
        known = self.words
        new = self._learn({word for word in wanted if word not in known})
        both = {word: known[word] if word in known else new[word] for word in wanted}
        for words in cut:
            found = [both[word] for word in words]
            if not found or None in found:
                yield "", np.zeros(0, np.int64), 0, 0
            else:
                groups, links, n_a, n_b = zip(*found)
                yield ";".join(groups), np.frombuffer(b"".join(links), np.int64), sum(n_a), sum(n_b)


@lru_cache(1)
def aligner(byte_tokenizer: str, piece_model: bytes) -> Aligner:
    """The aligner of this process, which keeps its words from one task to the next."""
    return Aligner(byte_tokenizer, piece_model)


def write_links(documents: DataFrame, path: str, tokenizers: tuple[str, bytes]) -> None:
    """Align each of ``documents`` (doc_id, text) and write its counts, digest, and links with how often they occur to ``path``."""
    models = documents.sparkSession.sparkContext.broadcast(tokenizers)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = aligner(*models.value)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                rows = batch.slice(start, ROWS)
                found = list(machine.align(rows.column(2).to_pylist()))
                times = [np.unique(links, return_counts=True) for _, links, _, _ in found]
                first_same = [int(np.searchsorted(ids, 0)) for ids, _ in times]
                digests = [hashlib.sha256(groups.encode()).hexdigest() if n else "" for groups, _, n, _ in found]
                columns = [
                    rows.column(0), rows.column(1), pa.array([x[2] for x in found], pa.int64()), pa.array([x[3] for x in found], pa.int64()),
                    pa.array([len(x[1]) for x in found], pa.int64()), pa.array(digests, pa.string()),
                    list_array([ids[k:].astype(np.int32) for (ids, _), k in zip(times, first_same)], pa.int32()),
                    list_array([n[k:].astype(np.int32) for (_, n), k in zip(times, first_same)], pa.int32()),
                    list_array([ids[:k] for (ids, _), k in zip(times, first_same)], pa.int64()),
                    list_array([n[:k].astype(np.int32) for (_, n), k in zip(times, first_same)], pa.int32()),
                ]
                yield pa.RecordBatch.from_arrays(columns, [c.split(" ")[0] for c in LINKS.split(", ")])
            pa.default_memory_pool().release_unused()

    schema = LINKS.format(kind=dict(documents.dtypes)["doc_id"])
    numbered = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    numbered.mapInArrow(links, schema).write.option("compression", "zstd").parquet(path)


def count_same(links: DataFrame, size: int) -> np.ndarray:
    """How often each id of A is linked with the B token of the same bytes: one vector a task, added up by id."""

    def vector(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            np.add.at(total, batch.column(0).flatten().to_numpy(), batch.column(1).flatten().to_numpy())
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    counts = np.zeros(size, np.int64)
    for row in links.select("same", "same_times").mapInArrow(vector, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    return counts


def align_tokenizers(spark: SparkSession, documents: DataFrame, byte_tokenizer: str, piece_model: bytes) -> DataFrame:
    """How two tokenizers cut each of ``documents`` (doc_id, text), and how common each document's links are.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256. A link's count is how often its two ids are linked
    in all documents; ``n_best`` counts the links that are the most frequent ones of their B id, ties included. A text that is null or empty,
    or that the tokens of either tokenizer don't spell out, has zeros and an empty digest. Repeated rows all count and are all returned. What the
    driver holds is bounded by the two vocabularies.
    """
    path = fresh_dir(spark, "token-links") + "/links"
    write_links(documents, path, (byte_tokenizer, piece_model))
    links, machine = spark.read.parquet(path), aligner(byte_tokenizer, piece_model)
    same, b_size = machine.same, len(machine.b_bytes)
    same_counts = count_same(links, len(same))

    each = links.select("row", F.explode(F.arrays_zip("pairs", "pair_times")).alias("link")).select("row", "link.pairs", "link.pair_times")
    pairs = each.groupBy("pairs").agg(F.sum("pair_times").alias("count")).withColumn("b", (-1 - F.col("pairs")) % b_size)
    highest = np.zeros(b_size, np.int64)
    np.maximum.at(highest, same[same >= 0], same_counts[same >= 0])
    for row in pairs.groupBy("b").agg(F.max("count").alias("count")).collect():
        highest[row.b] = max(highest[row.b], row["count"])
    is_best = same_counts == highest[same]

    @F.arrow_udf("struct<best: long, total: long>")
    def same_totals(ids: pa.Array, times: pa.Array) -> pa.Array:
        ends = np.append(0, np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False)))
        flat, n = ids.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        sums = [np.append(0, np.cumsum(x)) for x in (n * is_best[flat], n * same_counts[flat])]
        return pa.StructArray.from_arrays([pa.array(x[ends[1:]] - x[ends[:-1]]) for x in sums], ["best", "total"])

    @F.arrow_udf("boolean")
    def pair_is_best(b: pa.Array, count: pa.Array) -> pa.Array:
        return pa.array(highest[b.to_numpy()] == count.to_numpy())

    rated = pairs.select("pairs", "count", pair_is_best("b", "count").alias("best"))
    others = each.join(rated, "pairs").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("pair_times")).otherwise(0)).alias("best"), F.sum(F.col("count") * F.col("pair_times")).alias("total"))
    whole = links.withColumn("same", same_totals("same", "same_times")).join(others, "row", "left")
    return whole.select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        (F.col("same.best") + F.coalesce("best", F.lit(0))).alias("n_best"),
        (F.col("same.total") + F.coalesce("total", F.lit(0))).alias("count_sum"), "groups_sha256")


def tokenizer_alignment(spark: SparkSession, source: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of the two tokenizers over the table ``documents``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_TOKENIZER), encoding="utf-8") as a, open(os.path.join(folder, PIECE_TOKENIZER), "rb") as b:
        return align_tokenizers(spark, spark.read.parquet(f"{source}/documents.parquet"), a.read(), b.read())
