"""Token ids stored in patched frame-of-reference blocks.

A block holds up to ``BLOCK`` ids: the smallest id is subtracted and the rest is packed at the bit width that
fits a given share of the ids; ids that don't fit keep their low bits in place and their high bits in a list of
exceptions. Blocks run on across documents. A stored row is a segment of whole documents: their keys, lengths
and first position, the packed blocks and where each block starts, so any stretch of ids can be unpacked alone.
Spark writes the segments as Parquet, so a lost executor's files are written again and never half kept.
"""

from __future__ import annotations

import os
import zlib
from codecs import charmap_decode
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.llm.pieces import PieceEncoder
from hirestack.llm.text import kept_encoder, list_array
from hirestack.session import fresh_dir

BLOCK = 4096
SEGMENT = 1 << 18
FIT_SHARE = 0.95
END_ID = 2
KEPT_PIECES = 1 << 19
TOKENIZER_FILE = "byte_bpe_50k.json"
SEGMENTS = "part int, segment int, first long, keys array<long>, lengths array<int>, block_starts array<int>, blocks binary"
_HEAD = np.dtype([("least", "<u4"), ("count", "<u2"), ("exceptions", "<u2"), ("width", "u1")])


def pack_block(ids: np.ndarray, fit_share: float = FIT_SHARE) -> bytes:
    """1 to ``BLOCK`` unsigned 32-bit ids as one block."""
    least = ids.min()
    rest = (ids - least).astype("<u4")
    fitting = int(np.partition(rest, k := int(fit_share * (len(rest) - 1)))[k])
    width = fitting.bit_length()
    high = rest.astype(np.uint64) >> np.uint64(width)
    at = np.flatnonzero(high)
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4)[:, : (width + 7) // 8], axis=1, bitorder="little")[:, :width]
    head = np.array([(least, len(ids), len(at), width)], _HEAD)
    return b"".join((head.tobytes(), np.packbits(bits, bitorder="little").tobytes(), at.astype("<u2").tobytes(), high[at].astype("<u4").tobytes()))


@lru_cache(33)
def _places(width: int) -> tuple[np.ndarray, np.ndarray]:
    """The byte in which each id of a block begins, and its first bit there."""
    bits = np.arange(BLOCK) * width
    return bits >> 3, (bits & 7).astype(np.uint64)


def unpack_block(data: bytes, start: int = 0) -> np.ndarray:
    """The ids of the block that begins at byte ``start``."""
    head = np.frombuffer(data, _HEAD, 1, start)[0]
    count, width, exceptions = int(head["count"]), int(head["width"]), int(head["exceptions"])
    at = start + _HEAD.itemsize
    size = (count * width + 7) // 8
    begins, shifts = _places(width)
    windows = np.ndarray(size + 1, "<u8", data[at : at + size] + bytes(8), strides=(1,))  # the 8 bytes from each byte on
    ids = (windows[begins[:count]] >> shifts[:count] & np.uint64((1 << width) - 1)).astype(np.uint32)
    places = np.frombuffer(data, "<u2", exceptions, at + size)
    high = np.frombuffer(data, "<u4", exceptions, at + size + 2 * exceptions)
    ids[places] |= (high.astype(np.uint64) << np.uint64(width)).astype(np.uint32)
    return ids + head["least"]


def pack_ids(ids: np.ndarray) -> tuple[list[int], bytes]:
    """Start byte of each block, and the blocks."""
    blocks = [pack_block(ids[i : i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    return [0, *np.cumsum([len(b) for b in blocks[:-1]], dtype=int).tolist()][: len(blocks)], b"".join(blocks)


def unpack_ids(starts: list[int], blocks: bytes, begin: int = 0, end: int | None = None) -> np.ndarray:
    """Ids ``begin`` to ``end`` of a segment; only the blocks that hold them are unpacked."""
    last = len(starts) if end is None else -(-end // BLOCK)
    found = [unpack_block(blocks, s) for s in starts[begin // BLOCK : last]]
    skipped = begin // BLOCK * BLOCK
    return np.concatenate([*found, np.zeros(0, np.uint32)])[begin - skipped : None if end is None else end - skipped].astype(np.uint32)


def _byte_characters() -> str:
    """The character that stands for each byte in byte-level vocabularies: printable ones for themselves, the others from U+0100 on."""
    others = [*range(33), *range(127, 161), 173]
    return "".join([chr(256 + others.index(byte)) if byte in others else chr(byte) for byte in range(256)])


def _encoder(tokenizer: str) -> PieceEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model, characters = Tokenizer.from_str(tokenizer).model, _byte_characters()
    return PieceEncoder(lambda piece: [token.id for token in model.tokenize(charmap_decode(piece.encode(), "strict", characters)[0])], KEPT_PIECES)


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, parts: int | None = None) -> None:
    """Encode ``documents`` (doc_id, text) and write their ids to the folder ``path`` in ascending order of doc_id.

    ``tokenizer`` is the JSON text of a byte-level tokenizer whose split rule is ``SPLIT_PATTERN`` of ``pieces``. Each document ends
    with ``end_id``; a null text has that id alone. Rows with the same doc_id are all kept; null keys come first.
    """
    spark = documents.sparkSession
    model = spark.sparkContext.broadcast(tokenizer)
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number, first = kept_encoder(_encoder, model.value), TaskContext.get().partitionId(), 0, 0
        keys, texts, size = [], [], 0

        def flush() -> pa.RecordBatch:
            starts, blocks = pack_ids(np.concatenate(texts).astype(np.uint32))
            row = [part, number, first, keys, [len(x) for x in texts], starts, blocks]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary()]
            names = ["part", "segment", "first", "keys", "lengths", "block_starts", "blocks"]
            return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds)], names)

        for batch in batches:
            for key, ids in zip(batch.column(0), encoder.column(batch.column(1))):
                keys.append(key.as_py())
                texts.append(np.append(ids, np.int32(end_id)))
                size += len(texts[-1])
                if size >= SEGMENT:
                    yield flush()
                    number, first, keys, texts, size = number + 1, first + size, [], [], 0
        if keys:
            yield flush()

    ordered = documents.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, SEGMENTS).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str, digest: Callable[[np.ndarray], int] | None = None) -> DataFrame:
    """(doc_id, start, ids) of a folder written by :func:`write_tokens`; start counts the ids before the document.

    With ``digest``, a column of that name has its value for each document's ids. It is taken where they are unpacked: a function of the
    column would need a second Python worker for each task, and each worker that encodes later keeps an encoder of its own.
    The lengths of the written parts, one row a part, are summed up on the driver to place each part.
    """
    stored = spark.read.schema(SEGMENTS).parquet(path)
    lengths = stored.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    sizes = dict(lengths.groupBy("part").agg(F.sum("n")).collect())
    parts = sorted(sizes)
    begins = dict(zip(parts, np.cumsum([0, *(sizes[p] for p in parts)]).tolist()))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                part, first, keys, lengths, starts, blocks = (batch.column(n)[i].as_py() for n in ("part", "first", "keys", "lengths", "block_starts", "blocks"))
                ids = unpack_ids(starts, blocks).astype(np.int32)
                ends = np.cumsum([0, *lengths])
                texts = [ids[a:b] for a, b in zip(ends, ends[1:])]
                columns = {"doc_id": pa.array(keys, pa.int64()), "start": pa.array(begins[part] + first + ends[:-1], pa.int64()), "ids": list_array(texts, pa.int32())}
                if digest:
                    columns["digest"] = pa.array(map(digest, texts), pa.int64())
                yield pa.RecordBatch.from_pydict(columns)

    return stored.drop("segment").mapInArrow(documents, "doc_id long, start long, ids array<int>" + (", digest long" if digest else ""))


def ids_crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def token_files_round_trip(spark: SparkSession, source: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the ids of every document to token files, read them back, and return each document's place and checksum."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = file.read()
    path = fresh_dir(spark, "token-files") + "/tokens"
    write_tokens(spark.read.parquet(f"{source}/documents.parquet"), path, tokenizer)
    return read_tokens(spark, path, ids_crc32).select("doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), F.col("digest").alias("ids_crc32"))
