"""The corpus operators on small tables with odd rows, against brute force, round trips and held-out labels."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import Row
from pyspark.sql import functions as F

from hirestack.llm import byte_bpe, decontaminate, embedding_dedup, language, licenses, near_dedup, pii, quality, token_blocks, toxicity
from hirestack.llm.pieces import SPLIT_PATTERN, PieceEncoder
from hirestack.llm.text import kept_encoder, row_words

WORDS = "river stone garden window paper silver winter market bridge candle forest letter mirror copper engine ladder".split()
SCHEMA = "doc_id long, text string, score double, language string"


def prose(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + str(rnd.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null and empty texts, a null id, a repeated row, a very long word and columns named like results."""
    rows = [(1, None), (2, ""), (3, "  \n"), (4, "é漢字🙂 it's 12½"), (4, "é漢字🙂 it's 12½"), (None, "no id"), (5, "x" * 30_000), (6, prose(1, 3000))]
    return spark.createDataFrame([(i, text, 0.5, "a") for i, text in rows], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)


def test_bpe_equals_the_reference_encoder(spark, odd, nothing, rank_file):
    with open(rank_file, "rb") as file:
        ranks = byte_bpe.parse_ranks(file.read())
    known = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.encode_documents(spark, odd, rank_file, keep_text=True).collect()
    assert len(rows) == 8
    for row in rows:
        assert list(row.ids) == known.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "")
    assert byte_bpe.encode_documents(spark, nothing, rank_file).count() == 0
    machine, rnd = byte_bpe.Transducer(ranks), random.Random(2)
    for _ in range(2000):
        data = bytes(rnd.choice(b"theandi ng.\xc3\xa9\xf0\x9f") for _ in range(rnd.randrange(30)))
        assert machine.encode(data) == machine.merge(data)


def test_texts_cut_at_spaces_give_the_same_pieces():
    pieces, rnd = [], random.Random(3)
    encoder = PieceEncoder(lambda piece: pieces.append(piece) or [len(pieces) - 1])
    for _ in range(5000):
        text = "".join(rnd.choice(" \n\t'sabt1.² \x1c\xa0é") for _ in range(rnd.randrange(14)))
        assert [pieces[i] for i in encoder.encode(text)] == regex.findall(SPLIT_PATTERN, text)


def test_an_encoder_is_kept_until_texts_are_hashed():
    first = kept_encoder(list, "ab")
    assert kept_encoder(list, "ab") is first
    list(row_words(pa.array(["some words"])))
    assert kept_encoder(list, "ab") is not first


def test_a_word_with_a_sign_after_it_is_encoded_once():
    pieces = []
    encoder = PieceEncoder(lambda piece: pieces.append(piece) or [len(pieces) - 1])
    encoder.encode("a word, a word. a word")
    assert sorted(pieces) == [" a", " word", ",", ".", "a"]


def test_no_state_is_made_for_the_end_of_a_text(rank_file):
    with open(rank_file, "rb") as file:
        machine = byte_bpe.Transducer(byte_bpe.parse_ranks(file.read()))
    before = len(machine._states)
    assert machine.encode(b"t") == machine.merge(b"t") and machine.encode(b"") == []
    assert len(machine._states) == before


def test_streamed_characters_wait_for_their_bytes():
    decoder = byte_bpe.StreamDecoder([bytes([b]) for b in range(256)])
    parts = [decoder.feed([b]) for b in "aé🙂".encode()]
    assert parts == ["a", "", "é", "", "", "", "🙂"] and decoder.feed([0xF0], final=True) == "�"


def test_token_files_keep_every_id(spark, odd, nothing, tmp_path):
    rnd = np.random.default_rng(1)
    for ids in (np.zeros(1, np.uint32), rnd.integers(0, 50_000, 10_001).astype(np.uint32), np.array([0, 2**32 - 1, 5], np.uint32)):
        starts, blocks = token_blocks.pack_ids(ids)
        assert (token_blocks.unpack_ids(starts, blocks) == ids).all()
        assert (token_blocks.unpack_ids(starts, blocks, 1, len(ids) - 1) == ids[1:-1]).all()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_blocks.TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = file.read()
    token_blocks.write_tokens(odd, f"{tmp_path}/odd", tokenizer, parts=3)
    rows = sorted(token_blocks.read_tokens(spark, f"{tmp_path}/odd").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 4, 5, 6]
    assert [r.start for r in rows] == np.cumsum([0, *(len(r.ids) for r in rows[:-1])]).tolist()
    assert list(rows[1].ids) == [2] and all(r.ids[-1] == 2 for r in rows)
    token_blocks.write_tokens(nothing, f"{tmp_path}/none", tokenizer)
    assert token_blocks.read_tokens(spark, f"{tmp_path}/none").count() == 0


def test_token_checksums_need_one_python_worker_a_task(spark, odd, tmp_path):
    odd.write.parquet(f"{tmp_path}/documents.parquet")
    rows = token_blocks.token_files_round_trip(spark, str(tmp_path))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan
    assert {r.ids_crc32 for r in rows.where("doc_id = 1").collect()} == {zlib.crc32((2).to_bytes(4, "little"))}


def test_language_of_held_out_documents(spark, odd, nothing, sf_dir):
    rows = language.document_languages(spark, sf_dir).join(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id").where("held_out AND lang_pred != 'und'")
    assert rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    model = language.fit_language_model(spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, None, "fr")], "doc_id long, text string, lang string"))
    assert model.languages == ["de", "en"]
    found = {r.doc_id: r.p for r in odd.select("doc_id", model.predict(spark, F.col("text")).alias("p")).collect()}
    assert found[1].language == found[2].language == found[3].language == "und" and found[1].score == 0
    assert language.fit_language_model(nothing.withColumn("lang", F.lit("en"))).languages == ["und"]


def test_embedding_links_match_brute_force(spark):
    rnd = np.random.default_rng(3)
    base = rnd.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:20] + 0.1 * rnd.normal(size=(20, 16)), np.repeat(base[:1], 30, 0)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(200, None), (201, [0.0] * 16), (202, [float("nan")] * 16), (203, []), (204, [1.0, None])]
    got = {r.vec_id: r for r in embedding_dedup.embedding_links(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    close = unit @ unit.T >= embedding_dedup.COSINE
    assert sum(got[i].n_links for i in range(len(vectors))) >= 0.9 * (close.sum() - len(vectors))
    assert all(got[i].n_links <= close[i].sum() - 1 for i in range(len(vectors)))
    assert got[80].component_id == 0 and all(got[i].n_links == 0 and got[i].component_id == i for i in range(200, 205))
    assert embedding_dedup.embedding_links(spark, spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("common", [0, 1, 2, 3])
def test_links_of_vectors_that_share_a_direction(common):
    rnd = np.random.default_rng(common)
    base = rnd.normal(size=(3000, 64)) / 8
    vectors = np.concatenate([base, base + 0.25 * rnd.normal(size=(3000, 64)) / 8]) + common * np.eye(64)[0]
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    close = np.triu(vectors @ vectors.T >= embedding_dedup.COSINE, 1)
    chunks = embedding_dedup.learn_codes(vectors, len(vectors)).chunks(vectors)
    met = np.zeros_like(close)
    for table in chunks.T:
        met |= table[:, None] == table
    assert (met & close).sum() >= 0.95 * close.sum() > 1000


def test_vectors_of_each_length_link_among_themselves(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.01]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.01, 0.0]), (5, [2.0, 0.0, 0.0]), (6, [0.0, 1.0])]
    got = embedding_dedup.embedding_links(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {1: (1, 1), 2: (1, 1), 3: (2, 3), 4: (2, 3), 5: (2, 3), 6: (0, 6)}


def test_personal_data_by_form():
    # Invented addresses and numbers.
    text = "Write a.b@x-y.org or call +27 (0)82 555-0101, card 4111 1111 1111 1111, host 10.0.0.256 or 10.0.0.25."
    assert [(text[a:b], pii.KINDS[k]) for a, b, k in pii.find_entities(text)] == [
        ("a.b@x-y.org", "email"), ("+27 (0)82 555-0101", "phone"), ("4111 1111 1111 1111", "card"), ("10.0.0.25", "ip")]
    assert pii.clean("ab cd ef", [(0, 4, "email"), (3, 5, "removed"), (6, 8, "word")]) == "[email] [word]"


def test_words_that_give_an_entity_away_are_taken_out(spark, odd, nothing):
    # Invented rows: "zorblatt" stands beside one address only, "market12" is common.
    rows = [(i, f"{prose(i, 12)} zorblatt market12 joe@shop.test {prose(i + 99, 12)}") for i in range(8)] + [(i, f"market12 {prose(i, 30)}") for i in range(10, 300)]
    docs = spark.createDataFrame([(i, text, 1) for i, text in rows], "doc_id long, text string, told int")
    clean = {r.doc_id: r.text for r in pii.sanitise(docs).collect()}
    assert len(clean) == len(rows) and not any("zorblatt" in text or "joe@" in text for text in clean.values())
    assert all(clean[i] == text for i, text in rows if i >= 10) and "market12" in clean[0]
    assert sorted((r.doc_id or 0, r.text or "") for r in pii.sanitise(odd).collect()) == sorted((r.doc_id or 0, r.text or "") for r in odd.collect())
    assert pii.sanitise(odd).columns == odd.columns and pii.find_personal_data(nothing).count() == 0


def test_edited_benchmark_passages_are_found(spark, odd, nothing):
    items = spark.createDataFrame([(7, prose(50, 30)), (8, None), (9, ""), (7, prose(50, 30))], "item_id long, text string")
    passage = prose(50, 30).upper().replace("RIVER", "RIVAR", 1).replace(" ", " -- ")
    docs = spark.createDataFrame([(1, f"{prose(1, 500)} {passage} {prose(2, 50)}"), (2, prose(3, 500)), (3, prose(50, 3))], "doc_id long, text string")
    found = {r.doc_id: r.leaks for r in docs.select("doc_id", decontaminate.find_leaks(spark, F.col("text"), items).alias("leaks")).collect()}
    assert [x.item_id for x in found[1]] == [7] and found[2] == found[3] == []
    assert all(r[0] == [] for r in odd.select(decontaminate.find_leaks(spark, F.col("text"), items)).collect())
    assert all(r[0] == [] for r in docs.select(decontaminate.find_leaks(spark, F.col("text"), items.limit(0))).collect())


def test_part_of_a_benchmark_item_is_found_wherever_it_begins():
    item = prose(60, 70).split()
    unspaced = "".join(chr(0x4E00 + random.Random(4).randrange(3000) + k) for k in range(120))
    index = decontaminate.PassageIndex.of([(1, " ".join(item)), (2, unspaced)])
    around = lambda part: f"{prose(61, 40)} {part} {prose(62, 40)}"
    leaked = lambda parts: [[x["item_id"] for x in found] for found in index.leaks(pa.array([around(part) for part in parts]))]
    assert leaked(" ".join(item[k : k + 13]) for k in range(58)) == [[1]] * 58
    assert leaked(unspaced[k : k + 30] for k in range(90)) == [[2]] * 90
    assert leaked([" ".join([*item[:12], "replaced", *item[13:25]]), " ".join(item[:6]), ""]) == [[1], [], []]


def test_license_phrases_match_a_word_by_word_search(odd):
    texts = ["GNU General  Public-License all rights reserved", "cc", "by", "CC BY cc by", None, "", "ccé by", "all rights"]
    counts, rows, places, kinds = licenses.phrase_places(pa.array(texts))
    want = []
    for row, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        assert counts[row] == len(words)
        want += [(row, k, n) for n, (phrase, _) in enumerate(licenses.PHRASES) for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
    assert sorted(zip(rows, places, kinds)) == sorted(want)
    labels = lambda text: [x[2] for x in licenses.detect(text)]
    assert labels("licensed under the apache license, version 2.0") == ["apache-2.0"]
    assert labels("spdx-license-identifier: bsd-3-clause") == ["bsd-3-clause"] and labels("a good summit license") == []
    assert odd.select(licenses.find_licenses(F.col("text"))).count() == 8


def samples(pattern) -> list[str]:
    """Texts that match a parsed regular expression: each alternative once, optional parts left out."""
    texts = [""]
    for kind, value in pattern:
        match str(kind):
            case "LITERAL":
                more = [chr(value)]
            case "IN":
                more = [" " if str(value[0][0]) == "CATEGORY" else chr(value[0][1] if str(value[0][0]) == "LITERAL" else value[0][1][0])]
            case "BRANCH":
                more = [text for branch in value[1] for text in samples(branch)]
            case "SUBPATTERN":
                more = samples(value[3])
            case "MAX_REPEAT":
                more = [text * value[0] for text in samples(value[2])[: None if value[0] else 1]]
            case _:
                more = [""]
        texts = [text + end for text in texts for end in more]
    return texts


def test_every_license_rule_finds_its_own_samples():
    labels = lambda text: [x[2] for x in licenses.detect(text)]
    for rule in licenses.rules():
        for text in samples(re._parser.parse(rule.find.pattern)):
            assert rule.label in labels(text), (rule.label, text)
    texts = ["see creativecommons.org/publicdomain/zero", "the gnu library general public license", "the internet systems consortium license",
             "spdx-license-identifier: mpl-2.0", "spdx-license-identifier: epl-2.0"]
    assert [labels(text) for text in texts] == [["cc0"], ["lgpl"], ["isc"], ["mpl-2.0"], ["epl-2.0"]]


@pytest.mark.parametrize("label, header", [
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\n{}License, v. 2.0. If a copy of the MPL was not"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any\n{}purpose with or without fee is hereby granted"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a\n{}copy of this software"),
    ("bsd", "Redistribution and use in source and binary\n{}forms, with or without modification"),
    ("apache-2.0", 'Licensed under the Apache License,\n{}Version 2.0 (the "License")'),
    ("gpl", "redistribute it and/or modify it under the terms of the GNU General\n{}Public License as published by the Free Software Foundation"),
])
@pytest.mark.parametrize("margin", ["", "   ", " * ", "# ", "// ", ";; ", "\t\r\n-- "])
def test_wrapped_license_headers(label, header, margin):
    text = "first line\n" + margin + header.format(margin)
    found = licenses.detect(text.lower())
    assert [x[2] for x in found] == [label]
    start, end = found[0][:2]
    assert text[start].strip() and text[end - 1].strip() and margin in text[start:end]


def test_toxicity_and_quality_on_held_out_rows(spark, odd, nothing, data_root):
    source = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("documents", "labels"))
    third = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    model = toxicity.learn_toxicity(docs, labels.where(~third))
    rows = docs.join(labels.where(third), "doc_id").select("toxic", model.predict(spark, F.col("text"))["toxic"].alias("p")).toPandas()
    assert (rows.p[rows.toxic == 0] < 0.5).mean() > 0.99 and (rows.p[rows.toxic == 1] >= 0.5).mean() > 0.7
    assert odd.select(model.predict(spark, F.col("text"))).count() == 8
    rows = quality.document_quality(spark, source).where("held_out").join(labels, "doc_id").toPandas()
    assert (rows.predicted == rows.quality).mean() > 0.93 and rows.score.between(0, 1).all()
    none = nothing.selectExpr("doc_id", "text", "1 AS toxic", "1 AS quality")
    assert toxicity.fit_toxicity_chain(none, ["toxic"]).scores(pa.array(["a"]))[0, 0] < 0.01
    assert quality.fit_quality_model(none).scores(pa.array(["a", None])).tolist() == pytest.approx([0.5, 0.5])


def test_quality_tells_texts_of_one_shape_apart_by_their_words(spark):
    # Invented rows: good and bad texts differ in their words only, not in length or form.
    swap = str.maketrans("abcdefghijklmnopqrstuvwxyz", "qwertyuiopasdfghjklzxcvbnm")
    rows = [(2 * k + good, prose(k, 80) if good else prose(k, 80).translate(swap), good) for k in range(60) for good in (0, 1)]
    model = quality.fit_quality_model(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    good, bad = model.scores(pa.array([prose(500, 80), prose(500, 80).translate(swap)]))
    assert good > 0.8 and bad < 0.2


def test_near_duplicate_classes(spark, odd, nothing):
    text = prose(9, 200).split()
    edited = lambda k: " ".join("changed" if i == 7 * k else w for i, w in enumerate(text))
    rows = [(10 + k, edited(k)) for k in range(1, 20)] + [(40, " ".join(text)), (41, " ".join(text)), (42, " ".join(text[:90] + prose(8, 110).split())), (43, prose(77, 200)), (50, ""), (51, ""), (60, None), (61, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(spark, docs).collect()}
    assert {classes[i] for i in [*range(11, 30), 40, 41]} == {11}
    assert [classes[i] for i in (42, 43, 50, 51, 60, 61)] == [42, 43, 50, 50, 60, 61]
    kept = near_dedup.drop_near_duplicates(spark, odd)
    assert kept.columns == odd.columns and sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "3", "4", "5", "6", "None"]
    assert near_dedup.near_duplicates(spark, nothing).count() == 0


def test_texts_far_from_the_one_they_are_compared_with_still_link(spark):
    shared, ends = prose(70, 165), [prose(71, 35), prose(72, 35)]
    rows = [(100 * group + k, f"{shared} {ends[group]} last{k}") for group, size in ((0, 12), (1, 6)) for k in range(size)]
    classes = near_dedup.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in classes} == {i: i // 100 * 100 for i, _ in rows}


def test_stored_documents_beside_another_group_have_one_kept_row_each(spark, tmp_path):
    shared, ends = prose(70, 165), [prose(71, 35), prose(72, 35)]
    rows = [(100 * group + k, f"{shared} {ends[group]} last{k}") for group, size in ((0, 12), (1, 6)) for k in range(size)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(r.doc_id for r in near_dedup.document_classes(spark, str(tmp_path)).where("kept").collect()) == [0, 100]


def test_rows_without_an_id_of_their_own_are_kept(spark):
    rows = [(None, prose(k, 60)) for k in range(5)] + [(7, prose(20, 60)), (7, prose(21, 60)), (8, prose(21, 60)), (None, prose(20, 60)), (None, prose(1, 60)), (9, None)]
    kept = near_dedup.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(str(Row(doc_id=i, text=text)) for i, text in [*rows[:7], rows[-1]])
    near = [(None, f"{prose(30, 200)} {end}") for end in ("one", "two", "three")]
    assert near_dedup.drop_near_duplicates(spark, spark.createDataFrame(near, "doc_id long, text string")).count() == 1


def test_sets_compared_by_products_match_single_distances():
    rnd = np.random.default_rng(5)
    sets = [np.unique(rnd.integers(0, 60, 50).astype(np.uint32)) for _ in range(30)]
    rarity = rnd.uniform(0.7, 1, near_dedup.RARITY_BUCKETS)
    a, b = near_dedup.close_pairs(sets[:12], sets[12:], rarity, 0.5)
    assert set(zip(a, b)) == {(i, j) for i in range(12) for j in range(18) if near_dedup.weighted_distance(sets[i], sets[12 + j], rarity) <= 0.5}
