"""Byte-level BPE as a finite-state transducer, and streaming decoding.

The encoding of a text's prefix is settled by its last token: the one suffix token that may follow the last
token of what precedes it. Reading a byte therefore only needs the bytes that a longer token could still
claim. The transducer's state is the last token written and those open bytes. States and their moves are made
when first reached and kept, so frequent text costs one lookup a byte; a token is written as soon as every way
on from the state agrees on it, at most one longest token later.
"""

from __future__ import annotations

import codecs
import os
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.llm.pieces import PieceEncoder
from hirestack.llm.text import kept_encoder, list_array

MAX_STATES = 3 << 16
MAX_FITS = 1 << 18
RANK_FILE = "byte_bpe_50k.tiktoken"
DECODE_STEP = 1 << 14


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to id, from a rank file: one line a token, base64 bytes and the id."""
    return {b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line)}


class _State:
    """``ways``: for each point where a coming token may begin, its offset in ``open`` and the tokens up to it.

    ``moves`` has, for a byte, the next state and the tokens settled by going there; for a byte string of one byte, the tokens still to
    be written if the text ends with it.
    """

    __slots__ = ("last", "open", "ways", "moves")

    def __init__(self, last: int, open_bytes: bytes, ways: tuple[tuple[int, tuple[int, ...]], ...]):
        self.last, self.open, self.ways = last, open_bytes, ways
        self.moves: dict[int | bytes, tuple] = {}


class Transducer:
    """Encodes byte strings by merge ranks; equal to merging the lowest-ranked neighbours again and again."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.prefixes = {token[:n] for token in ranks for n in range(len(token))}
        self._fits: dict[tuple[int, int], bool] = {}
        self._edges: dict[int, tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]]] = {}
        self._reset()

    def _reset(self) -> None:
        self._start = _State(-1, b"", ((0, ()),))
        self._states = {(-1, b"", None): self._start}
        if len(self._fits) > MAX_FITS:
            self._fits.clear()

    def merge(self, data: bytes, firsts: list | None = None, lasts: list | None = None) -> list[int]:
        """Ids by repeated merging; used for single tokens and pairs of them.

        ``firsts`` and ``lasts`` take each part that stood first or last, with the rank of the merge that ended it.
        """
        parts, rank_of, none = [data[i : i + 1] for i in range(len(data))], self.ranks.get, len(self.tokens) + 256
        while len(parts) > 1:
            ranks = [rank_of(a + b, none) for a, b in zip(parts, parts[1:])]
            if (least := min(ranks)) == none:
                break
            at = ranks.index(least)
            if firsts is not None and at == 0:
                firsts.append((parts[0], least))
            if lasts is not None and at == len(ranks) - 1:
                lasts.append((parts[-1], least))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        if firsts is not None:
            firsts.append((parts[0], none))
        if lasts is not None:
            lasts.append((parts[-1], none))
        return [self.ranks[x] for x in parts]

    def _edge(self, token: int) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]]:
        """The parts that stand first and last while ``token`` is merged from its bytes."""
        if (edge := self._edges.get(token)) is None:
            edge = self._edges[token] = [], []
            if self.merge(self.tokens[token], *edge) != [token]:
                edge[0].append((b"", len(self.tokens) + 256))  # never merged from its bytes: always tried in full
                edge[1].append((b"", len(self.tokens) + 256))
        return edge

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both gives these two tokens again.

        It does unless a part that stands last in the left one merges with one that stands first in the right one, before
        either is merged with its own neighbour. Only where such a merge has a low enough rank is the pair merged in full.
        """
        if left < 0:
            return True
        if (fits := self._fits.get((left, right))) is None:
            fits = self._fits[left, right] = not self._crossing(left, right) or self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
        return fits

    def _crossing(self, left: int, right: int) -> bool:
        rank_of, firsts = self.ranks.get, self._edge(right)[0]
        for a, a_end in self._edge(left)[1]:
            for b, b_end in firsts:
                if (rank := rank_of(a + b)) is not None and rank <= a_end and rank <= b_end:
                    return True
        return False

    def _newest(self, state: _State, data: bytes) -> tuple[int, ...]:
        """The tokens that follow the last one written, up to the end of ``data``: the state's open bytes and one more."""
        last, rank_of = state.last, self.ranks.get
        for at, path in state.ways:
            if (token := rank_of(data[at:])) is not None and self._may_follow(path[-1] if path else last, token):
                return *path, token
        raise ValueError(f"no token ends with byte {data[-1]}")

    def _move(self, state: _State, byte: int) -> tuple[_State, tuple[int, ...]]:
        """Make the state that follows, and the tokens that are settled by going there."""
        data, last, prefixes = state.open + bytes((byte,)), state.last, self.prefixes
        newest = self._newest(state, data)
        ways = [way for way in state.ways if data[way[0] :] in prefixes]
        ways.append((len(data), newest))
        settled = () if ways[0][0] == 0 else newest if len(ways) == 1 else os.path.commonprefix([path for _, path in ways])
        if settled:
            n, last = len(settled), settled[-1]
            cut = sum([len(self.tokens[t]) for t in settled])
            data, ways = data[cut:], [(at - cut, path[n:]) for at, path in ways]
        if ways[0][0]:
            last = -1  # every way has a token here already, so what precedes it no longer matters
        key = last, data, tuple(ways) if ways[0][0] else None
        if (new := self._states.get(key)) is None:
            new = self._states[key] = _State(last, data, tuple(ways))
        state.moves[byte] = new, settled
        return state.moves[byte]

    def encode(self, data: bytes) -> list[int]:
        if len(self._states) > MAX_STATES:
            self._reset()
        state, out = self._start, []
        for byte in data[:-1]:
            state, settled = state.moves.get(byte) or self._move(state, byte)
            if settled:
                out += settled
        if end := data[-1:]:  # nothing follows the last byte, so it needs no state of its own
            if (rest := state.moves.get(end)) is None:
                rest = state.moves[end] = self._newest(state, state.open + end)
            out += rest
        return out


class StreamDecoder:
    """Text from ids that arrive in pieces; bytes of an unfinished character wait for the next piece."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: list[int], final: bool = False) -> str:
        return self.characters.decode(b"".join(map(self.tokens.__getitem__, ids)), final)


@lru_cache(2)
def _tokens(ranks: bytes) -> list[bytes]:
    found = parse_ranks(ranks)
    tokens = [b""] * (max(found.values()) + 1)
    for token, rank in found.items():
        tokens[rank] = token
    return tokens


def _decode(tokens: list[bytes], ids: np.ndarray) -> str:
    decoder = StreamDecoder(tokens)
    return "".join([decoder.feed(ids[i : i + DECODE_STEP].tolist()) for i in range(0, len(ids), DECODE_STEP)]) + decoder.feed([], final=True)


def _encoder(ranks: bytes) -> PieceEncoder:
    machine = Transducer(parse_ranks(ranks))
    return PieceEncoder(lambda piece: machine.encode(piece.encode()))


class ByteBpe:
    """Encode and decode columns with the ranks in ``path`` (a file that the driver can read).

    A null text has no ids. Ids outside the vocabulary stop the job; a null list of ids decodes to an empty text.
    Bytes that are not UTF-8 decode to U+FFFD.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            self.ranks = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Ids as array<int>."""
        ranks = self.ranks

        @F.arrow_udf("array<int>")
        def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = kept_encoder(_encoder, ranks.value)
            for texts in batches:
                yield list_array(list(encoder.column(texts)), pa.int32())
                pa.default_memory_pool().release_unused()

        return ids(text)

    def round_trip(self, text: Column) -> Column:
        """struct<ids: array<int>, decoded: string>: the ids, and the text that they decode to; one worker does both."""
        ranks = self.ranks

        @F.arrow_udf("struct<ids: array<int>, decoded: string>")
        def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder, tokens = kept_encoder(_encoder, ranks.value), _tokens(ranks.value)
            for texts in batches:
                ids = list(encoder.column(texts))
                decoded = pa.array([_decode(tokens, x) for x in ids], pa.string())
                yield pa.StructArray.from_arrays([list_array(ids, pa.int32()), decoded], ["ids", "decoded"])
                pa.default_memory_pool().release_unused()

        return coded(text)

    def decode(self, ids: Column) -> Column:
        """The text of array<int> ids."""
        ranks = self.ranks

        @F.arrow_udf("string")
        def text(column: pa.Array) -> pa.Array:
            tokens, values = _tokens(ranks.value), column.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum([len(x) if x.is_valid else 0 for x in column])
            return pa.array([_decode(tokens, values[begin:end]) for begin, end in zip([0, *ends[:-1]], ends)], pa.string())

        return text(ids)


def encode_documents(spark: SparkSession, documents: DataFrame, rank_file: str, keep_text: bool = False) -> DataFrame:
    """(doc_id, ids, decoded) of ``documents`` (doc_id, text), ``decoded`` being the text made from the ids; with ``keep_text``, text too."""
    kept = ["doc_id", *["text"][: int(keep_text)]]
    return documents.select(*kept, ByteBpe(spark, rank_file).round_trip(F.col("text")).alias("coded")).select(*kept, "coded.ids", "coded.decoded")


def byte_bpe_round_trip(spark: SparkSession, source: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document and decode it again; returns the number of tokens and digests of ids and text."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    coded = encode_documents(spark, spark.read.parquet(f"{source}/documents.parquet"), rank_file)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
