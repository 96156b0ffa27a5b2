"""Personal data and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their form. The corpus then tells which words near such
an entity reveal it. The information in an entity is -log2 of the share of documents that hold it; a word tells
log2(p(entity, word) / (p(entity) p(word))) of it. A word that tells more than a set part is a disclosure: it is removed where it
stands with this entity only, and otherwise replaced by its kind. Words seen with an entity in
only a few different surroundings are left alone, since chance explains them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.llm.text import row_words
from hirestack.session import checkpointed

KINDS = ["email", "ip", "card", "phone"]
REACH = 10
LEAST_SURROUNDINGS = 3
TOLD_PART = 0.8
_FILTER_BITS = 20
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NAME = re.compile(r"[^\W\d_]{3,}")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Runs of address characters around each @, from left to right."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            yield start, last
        else:
            last = at + 1
        at = text.find("@", last)


def _is_card(digits: str) -> bool:
    """14 to 19 digits whose Luhn sum ends in 0."""
    if not 14 <= len(digits) <= 19:
        return False
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def find_entities(text: str) -> list[tuple[int, int, int]]:
    """(start, end, number in ``KINDS``) of the entities of a text, by start and then kind."""
    found = [(*span, 0) for span in _emails(text)]
    if _DIGIT.search(text):
        found += [(*m.span(), 1) for m in _IP.finditer(text) if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
        found += [(*m.span(), 2) for m in _CARD.finditer(text) if m.end() - m.start() >= 14 and _is_card(m[0].replace(" ", "").replace("-", ""))]
        if "+" in text:
            found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 10 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(found, key=lambda x: (x[0], x[2]))


def near_words(text: str, entities: list[tuple[int, int, int]]) -> list[dict]:
    """The ``REACH`` words on either side of each entity, with the entity's value and a checksum of these surroundings."""
    out = []
    for start, end, kind in entities:
        before = [(m.start() + max(0, start - 20 * REACH), m[0]) for m in _NAME.finditer(text[max(0, start - 20 * REACH) : start])][-REACH:]
        after = [(m.start() + end, m[0]) for m in _NAME.finditer(text[end : end + 20 * REACH])][:REACH]
        words = [x for x in before + after if not any(a < x[0] + len(x[1]) and x[0] < b for a, b, _ in entities)]
        place = zlib.crc32(" ".join(word for _, word in words).encode())
        value = f"{KINDS[kind]}:{text[start:end].lower()}"
        out += [{"entity": value, "word": word.lower(), "start": at, "end": at + len(word), "surroundings": place} for at, word in words]
    return out


def entity_spans(text: Column) -> Column:
    """Entities of a text as array<struct<start, end, kind>>, in characters. A null text has none."""

    @F.arrow_udf("array<struct<start: int, end: int, kind: string>>")
    def spans(texts: pa.Array) -> pa.Array:
        rows = [[{"start": a, "end": b, "kind": KINDS[k]} for a, b, k in find_entities(text.as_py() or "")] for text in texts]
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])))

    return spans(text)


def _near(text: Column) -> Column:
    @F.arrow_udf("array<struct<entity: string, word: string, start: int, end: int, surroundings: long>>")
    def near(texts: pa.Array) -> pa.Array:
        rows = [near_words(text, find_entities(text)) for text in (x.as_py() or "" for x in texts)]
        kind = [("entity", pa.string()), ("word", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("surroundings", pa.int64())]
        return pa.array(rows, pa.list_(pa.struct(kind)))

    return near(text)


def _word_hash(word: Column) -> Column:
    @F.arrow_udf("long")
    def hashed(words: pa.Array) -> pa.Array:
        return pa.array([int(w[0].astype(np.int64)) if len(w) else 0 for w in row_words(words)], pa.int64())

    return hashed(word)


def _documents_with(documents: DataFrame, words: DataFrame) -> DataFrame:
    """(hash, documents) for the hashes of ``words`` (hash): the number of documents that hold the word.

    A bit table of fixed size tells the tasks which words may be asked for; each task adds up its own documents first.
    """
    slots = words.select((F.shiftrightunsigned("hash", 64 - _FILTER_BITS)).alias("slot")).distinct().toArrow()["slot"].to_numpy()
    wanted = np.zeros(1 << _FILTER_BITS, bool)
    wanted[slots] = True
    table = documents.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.unique(w[table.value[w >> np.uint64(64 - _FILTER_BITS)]]) for w in row_words(batch.column(0))]
            hashes, n = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.astype(np.int64)), pa.array(n)], ["hash", "n"])

    return documents.select("text").mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("documents"))


def disclosing_words(documents: DataFrame, told_part: float = TOLD_PART) -> DataFrame:
    """Words that give an entity away: (doc_id, digest, start, end, kind), ``kind`` being ``removed`` or ``word``.

    ``digest`` is xxhash64 of the text, so that rows with the same doc_id but different texts stay apart.
    """
    near = documents.select("doc_id", F.xxhash64("text").alias("digest"), F.explode(_near(F.col("text"))).alias("w")).select("doc_id", "digest", "w.*")
    near = checkpointed(near)
    seen = near.groupBy("entity", "word", "surroundings").agg(F.count_distinct("doc_id").alias("documents"))
    both = seen.groupBy("entity", "word").agg(F.sum("documents").alias("both"), F.count("*").alias("places")).where(F.col("places") >= LEAST_SURROUNDINGS)
    both = checkpointed(both.withColumn("hash", _word_hash(F.col("word"))))
    if both.isEmpty():
        return near.select("doc_id", "digest", "start", "end", F.lit("word").alias("kind")).limit(0)
    entities = near.join(both.select("entity").distinct(), "entity", "left_semi").groupBy("entity").agg(F.count_distinct("doc_id").alias("entities"))
    total = float(documents.count())
    told = both.join(_documents_with(documents, both), "hash").join(entities, "entity")
    known = F.log2(F.least(F.col("both"), F.col("documents")) * total / (F.col("entities") * F.col("documents")))
    told = told.where(known >= told_part * F.log2(total / F.col("entities")))
    told = told.select("entity", "word", F.when(F.col("both") >= F.col("documents"), "removed").otherwise("word").alias("kind"))
    return near.join(told, ["entity", "word"]).select("doc_id", "digest", "start", "end", "kind").distinct()


def _with_disclosures(rows: DataFrame, digest: Column, documents: DataFrame) -> tuple[DataFrame, Column]:
    """``rows`` joined with the disclosing words of ``documents``, and the column that has them (null: none)."""
    told = disclosing_words(documents).groupBy("doc_id", "digest").agg(F.array_sort(F.collect_set(F.struct("start", "end", "kind"))).alias("told"))
    told = told.toDF("told_id", "told_digest", "told")
    return rows.join(told, rows["doc_id"].eqNullSafe(told["told_id"]) & (digest == told["told_digest"]), "left"), told["told"]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, entities, disclosures) of ``documents`` (doc_id, text); both are arrays of (start, end, kind)."""
    found = documents.select("doc_id", F.xxhash64("text").alias("digest"), entity_spans(F.col("text")).alias("entities"))
    joined, told = _with_disclosures(found, found["digest"], documents)
    return joined.select("doc_id", "entities", F.coalesce(told, F.array().cast("array<struct<start:int,end:int,kind:string>>")).alias("disclosures"))


def clean(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with each span replaced by its kind in brackets, or by nothing if it is ``removed``. Spans that overlap become one."""
    out, at = [], 0
    for start, end, kind in sorted(spans):
        if start >= at:
            out += [text[at:start], "" if kind == "removed" else f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def sanitise(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data and disclosing words taken out of ``text``; other columns and null texts stay as they are."""

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array, told: pa.Array) -> pa.Array:
        out = []
        for text, words in zip(texts.to_pylist(), told.to_pylist()):
            spans = [(a, b, KINDS[k]) for a, b, k in find_entities(text or "")]
            out.append(text if text is None else clean(text, spans + [(w["start"], w["end"], w["kind"]) for w in words or []]))
        return pa.array(out, pa.string())

    joined, told = _with_disclosures(documents, F.xxhash64(documents["text"]), documents)
    return joined.select(*(cleaned(documents["text"], told).alias("text") if name == "text" else documents[name] for name in documents.columns))


def document_personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{source}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("entities", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    order = lambda a, b: F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(0)
    return found.select(
        "doc_id",
        *(count(kind) for kind in KINDS),
        F.sha2(listed("entities").cast("binary"), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("entities", "disclosures"), order)).alias("spans"),
    )
