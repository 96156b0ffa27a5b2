"""Repeated passages, vector codes and aligned tokenizers against brute force, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from hirestack.llm import alignment, repeats, vector_codes


def plain_removal(rows, window):
    """What stays of each text when every window is looked up in a table of all windows."""
    first, words = {}, [(text or "").encode().split() for _, text in rows]
    for (key, _), found in zip(rows, words):
        for i in range(len(found) - window + 1 if key is not None else 0):
            passage = tuple(found[i : i + window])
            first[passage] = min(first.get(passage, key), key)
    out = []
    for (key, _), found in zip(rows, words):
        gone = np.zeros(len(found), bool)
        for i in range(len(found) - window + 1 if key is not None else 0):
            if first[tuple(found[i : i + window])] < key:
                gone[i : i + window] = True
        kept = b" ".join(w for w, g in zip(found, gone) if not g)
        out.append((key, len(found), int(gone.sum()), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("window", [50, 20])
def test_repeated_passages_equal_a_table_of_all_windows(spark, window):
    # Made-up texts: shared passages cut at random places, from vocabularies of one word to many.
    rnd = random.Random(window)
    passages = [[str(rnd.randrange(size)) for _ in range(rnd.randrange(window, 130))] for size in (2, 5, 50, 1000, 1000)]
    rows = [(1000, None), (1001, ""), (1002, "x " * 4000), (1003, "x " * 3000 + "y"), (1003, "x " * 3000 + "y"), (None, " ".join(passages[4]))]
    for i in range(200):
        size = rnd.choice([1, 2, 5, 50, 1000, 1000])
        words = [str(rnd.randrange(size)) for _ in range(rnd.randrange(150))]
        for _ in range(rnd.randrange(3)):
            at = rnd.randrange(len(words) + 1)
            words[at:at] = rnd.choice(passages)[rnd.randrange(20) :]
        rows.append((rnd.choice([i, i, i, 7]), rnd.choice([" ", "\n", " \t "]).join(words)))
    documents = spark.createDataFrame([(*row, 1, 2) for row in rows], "doc_id long, text string, first int, version int")
    found = [tuple(r) for r in repeats.remove_repeats(documents, window).collect()]
    assert sorted(found, key=str) == sorted(plain_removal(rows, window), key=str)
    assert repeats.remove_repeats(documents.limit(0), window).count() == 0


def plain_codes(vectors):
    """Codes, errors and digest by comparing every part with every entry."""
    parts = np.floor(4096 * vectors).astype(int).reshape(len(vectors), vector_codes.PARTS, -1)
    books = parts[: vector_codes.ENTRIES].transpose(1, 0, 2).copy()
    for turn in range(vector_codes.ROUNDS + 1):
        apart = ((parts[:, :, None] - books) ** 2).sum(3)
        nearest = apart.argmin(2)
        for part, entry in np.ndindex(books.shape[:2] if turn < vector_codes.ROUNDS else (0, 0)):
            if (chosen := nearest[:, part] == entry).any():
                books[part, entry] = parts[chosen, part].sum(0) // chosen.sum()
    return [bytes(row.tolist()).hex() for row in nearest], apart.min(2).sum(1).tolist(), vector_codes.books_digest(books)


def test_vector_codes_equal_all_distances(spark):
    rnd = np.random.default_rng(2)
    vectors = np.concatenate([rnd.normal(size=(300, 16)), np.repeat(rnd.normal(size=(1, 16)), 40, 0)])
    rows = [(i, v.tolist(), None if i % 3 == 0 else i % 3) for i, v in enumerate(vectors)]
    broken = [(900, None, 1), (901, [float("nan")] * 16, 1), (902, [1.0, None] * 8, 1), (903, [float("inf")] * 16, None)]
    others = [(950 + i, [float(i)] * 3, 7) for i in range(5)] + [(960, [], 8), (None, [1e12] * 5, 9)]
    table = spark.createDataFrame(rows + broken + others, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in vector_codes.compress_vectors(spark, table).collect()}
    codes, errors, digest = plain_codes(vectors)
    assert [(found[i].code, found[i].error, found[i].codebooks_sha256) for i in range(340)] == [(c, e, digest) for c, e in zip(codes, errors)]
    assert found[0].label_error == sum(errors[::3]) and found[1].label_error == sum(errors[1::3])
    assert set(found) == {*range(340), *range(950, 955), 960, None} and found[952].error == 0
    assert vector_codes.compress_vectors(spark, table.limit(0)).count() == 0


def test_aligned_tokens_equal_whole_texts(spark):
    # Made-up texts of white space, signs, accents and strings that look like special tokens.
    rnd = random.Random(5)
    texts = [None, "", " ", "\n", "  a  b ", "x▁ y", "<s> <|endoftext|> hi", "é漢字🙂 it's 12½ ", "the cat sat on the mat " * 30] * 2
    texts += ["".join(rnd.choice(" \n\t'sabt1.² \x1c\xa0é") for _ in range(rnd.randrange(40))) for _ in range(500)]
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, alignment.BYTE_TOKENIZER), encoding="utf-8") as a, open(os.path.join(folder, alignment.PIECE_TOKENIZER), "rb") as b:
        models = a.read(), b.read()
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokenizers(spark, table, *models).collect()}

    machine, counts, wanted = alignment.Aligner(*models), Counter(), []
    for text in (t or "" for t in texts):
        sides = [(machine.a.encode(" " + text, add_special_tokens=False).ids, machine.a_bytes), (machine.b.encode(text), machine.b_bytes)]
        if not text or any(b"".join(size[i] for i in ids) != (" " + text).encode() for ids, size in sides):
            wanted.append(([], [], [], ""))
            continue
        ends = [dict(zip(np.cumsum([len(size[i]) for i in ids]).tolist(), range(1, len(ids) + 1))) for ids, size in sides]
        (a, _), (b, _), groups, links, before = *sides, [], [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            here = ends[0][end], ends[1][end]
            groups.append("|".join(",".join(map(str, ids[x:y])) for ids, x, y in zip((a, b), before, here)))
            links.append((a[here[0] - 1], b[here[1] - 1]))
            before = here
        counts.update(links)
        wanted.append((a, b, links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for i, (a, b, links, digest) in enumerate(wanted):
        best = sum(counts[x] == highest[x[1]] for x in links)
        assert found[i] == (len(a), len(b), len(links), len(links), best, sum(counts[x] for x in links), digest)
    assert alignment.align_tokenizers(spark, table.limit(0), *models).count() == 0
