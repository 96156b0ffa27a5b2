"""License detection with ordered signature rules.

Each license has names, and each name is looked for in several settings: a machine-readable tag, a grant
("licensed under ..."), a title ("the ... license") or a link. A rule only runs on texts that hold strings which
all its matches need; these are read off its pattern. Line breaks, indents and comment marks between words count as one
space, so a header may be wrapped and stand in a comment.
Where detections overlap, the rule of higher priority wins, and a detection inside a longer one of the same
priority is dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestack.llm.text import byte_slices, word_hashes

# Label and the names that a license goes by (regular expressions).
LICENSES = [
    ("apache-1.1", r"apache(?: software)? licen[cs]e,? (?:version |v)?1\.1|apache-1\.1"),
    ("apache-2.0", r"apache(?: software)?(?: licen[cs]e)?,? ?(?:version |v)?2(?:\.0)?|apache-2\.0"),
    ("apache", r"apache(?: software)?"),
    ("mit", r"mit|mit/x11|mit-0"),
    ("isc", r"isc|internet systems consortium"),
    ("bsd-2-clause", r"(?:simplified|freebsd|2-clause|two-clause) bsd|bsd[- ]2-clause"),
    ("bsd-3-clause", r"(?:new|modified|revised|3-clause|three-clause) bsd|bsd[- ]3-clause"),
    ("bsd-4-clause", r"(?:original|4-clause|four-clause) bsd|bsd[- ]4-clause"),
    ("bsd", r"bsd(?:-style)?"),
    ("agpl-3.0", r"(?:gnu )?agpl(?:[- ]?v?3(?:\.0)?)(?:-only|-or-later|\+)?"),
    ("agpl", r"(?:gnu )?affero general public"),
    ("lgpl-2.1", r"(?:gnu )?lgpl[- ]?v?2(?:\.[01])?(?:-only|-or-later|\+)?"),
    ("lgpl-3.0", r"(?:gnu )?lgpl[- ]?v?3(?:\.0)?(?:-only|-or-later|\+)?"),
    ("lgpl", r"(?:gnu )?(?:lesser|library) general public"),
    ("gpl-2.0", r"(?:gnu )?gpl[- ]?v?2(?:\.0)?(?:-only|-or-later|\+)?"),
    ("gpl-3.0", r"(?:gnu )?gpl[- ]?v?3(?:\.0)?(?:-only|-or-later|\+)?"),
    ("gpl", r"(?:gnu )?gpl"),
    ("gpl", r"(?:gnu )?general public"),
    ("gfdl", r"(?:gnu )?free documentation"),
    ("mpl-1.1", r"mozilla public licen[cs]e,? (?:version |v\.? ?)?1\.1"),
    ("mpl-2.0", r"mozilla public licen[cs]e,? (?:version |v\.? ?)?2\.0"),
    ("mpl", r"mozilla public"),
    ("epl-1.0", r"eclipse public licen[cs]e,? (?:- )?(?:version |v\.? ?)?1\.0"),
    ("epl-2.0", r"eclipse public licen[cs]e,? (?:- )?(?:version |v\.? ?)?2\.0"),
    ("epl", r"eclipse public"),
    ("cddl", r"common development and distribution"),
    ("cpl", r"common public"),
    ("eupl", r"european union public"),
    ("artistic", r"(?:perl )?artistic(?: licen[cs]e)?(?: 2\.0)?"),
    ("zlib", r"zlib(?:/libpng)?"),
    ("boost", r"boost software"),
    ("unlicense", r"unlicense"),
    ("wtfpl", r"wtfpl"),
    ("python", r"python(?: software foundation)?"),
    ("php", r"php"),
    ("ofl", r"(?:sil )?open font"),
    ("openssl", r"openssl"),
    ("postgresql", r"postgresql"),
    ("ms-pl", r"microsoft public"),
    ("ms-rl", r"microsoft reciprocal"),
    ("cc0", r"cc0(?:[- ]1\.0)?"),
    ("cc-by-nc-nd", r"cc[- ]by-nc-nd(?:[- ][1-4]\.0)?"),
    ("cc-by-nc-sa", r"cc[- ]by-nc-sa(?:[- ][1-4]\.0)?"),
    ("cc-by-nc", r"cc[- ]by-nc(?:[- ][1-4]\.0)?"),
    ("cc-by-nd", r"cc[- ]by-nd(?:[- ][1-4]\.0)?"),
    ("cc-by-sa", r"cc[- ]by-sa(?:[- ][1-4]\.0)?"),
    ("cc-by", r"cc[- ]by(?:[- ][1-4]\.0)?"),
    ("cc-by-sa", r"creative commons attribution[- ]share ?-?alike"),
    ("cc-by-nc", r"creative commons attribution[- ]non-?commercial"),
    ("cc-by", r"creative commons attribution"),
    ("odbl", r"open database"),
    ("proprietary", r"proprietary|commercial and proprietary"),
]
# SPDX identifiers that the names above don't cover, and their labels. They stand where names stand.
SPDX = [
    ("apache", r"apache-1\.0"),
    ("mit", r"x11"),
    ("bsd", r"0bsd|bsd-1-clause"),
    ("agpl", r"agpl(?:-1\.0)?(?:-only|-or-later)?"),
    ("lgpl", r"lgpl"),
    ("gpl", r"gpl-1\.0(?:-only|-or-later|\+)?"),
    ("gfdl", r"gfdl(?:-1\.[1-3])?(?:-only|-or-later)?"),
    ("mpl-1.1", r"mpl[- ]?v?1\.1"),
    ("mpl-2.0", r"mpl[- ]?v?2\.0"),
    ("mpl", r"mpl(?:-1\.0)?"),
    ("epl-1.0", r"epl[- ]?v?1\.0"),
    ("epl-2.0", r"epl[- ]?v?2\.0"),
    ("epl", r"epl"),
    ("cddl", r"cddl(?:-1\.[01])?"),
    ("cpl", r"cpl(?:-1\.0)?"),
    ("eupl", r"eupl(?:-1\.[0-2])?"),
    ("artistic", r"artistic-[12]\.0"),
    ("zlib", r"libpng(?:-2\.0)?"),
    ("boost", r"bsl-1\.0"),
    ("python", r"python-2\.0|psf-2\.0"),
    ("php", r"php-3\.01?"),
    ("ofl", r"ofl(?:-1\.[01])?"),
    ("ms-pl", r"ms-pl"),
    ("ms-rl", r"ms-rl"),
    ("odbl", r"odbl(?:-1\.0)?"),
]
# Where a name may stand (``{}``): priority, how sure the detection is, and the pattern.
SETTINGS = [
    (5, 0.99, r"spdx-license-identifier:\s*(?:{})"),
    (4, 0.95, r"licen[cs]ed under (?:the )?(?:terms of (?:the )?)?(?:{})(?: licen[cs]e)?"),
    (4, 0.95, r"(?:distributed|released|available|published) under (?:the )?(?:terms of (?:the )?)?(?:{})(?: licen[cs]e)?"),
    (4, 0.9, r"(?:governed by|subject to) (?:the )?(?:terms of (?:the )?)?(?:{})(?: licen[cs]e)?"),
    (3, 0.85, r"licen[cs]e:\s*(?:{})"),
    (2, 0.8, r"(?:{}) licen[cs]e"),
]
# Signatures that hold no name: priority, certainty, label, pattern.
PASSAGES = [
    (4, 0.95, "mit", r"permission is hereby granted, free of charge, to any person obtaining a copy"),
    (4, 0.9, "isc", r"permission to use, copy, modify, and(?:/or)? distribute this software for any purpose"),
    (4, 0.9, "bsd", r"redistribution and use in source and binary forms"),
    (4, 0.9, "public-domain", r"(?:released|placed|dedicated) (?:in)?to the public domain"),
    (3, 0.95, "apache-2.0", r"apache\.org/licenses/license-2\.0"),
    (3, 0.95, "mit", r"opensource\.org/licenses/mit"),
    (3, 0.95, "gpl", r"gnu\.org/licenses/(?:old-licenses/)?gpl"),
    (3, 0.95, "cc-by", r"creativecommons\.org/licenses/by/"),
    (3, 0.95, "cc0", r"creativecommons\.org/publicdomain/zero"),
    (1, 0.6, "copyright", r"copyright (?:\(c\)|©)? ?(?:19|20)[0-9]{2}"),
]
# Phrases that always count, as consecutive words, and their labels.
PHRASES = [("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved")]


@dataclass(frozen=True)
class Rule:
    priority: int
    certainty: float
    label: str
    gates: frozenset[str]
    keywords: frozenset[str]
    find: re.Pattern


_PART = re.compile(r"\(\?:|[()|]|\\s|\[[^]]*\](?:\{\d+\})?|\\?.", re.DOTALL)


def needed(pattern: str) -> frozenset[str]:
    """Strings of which every match of the pattern holds at least one; the set whose shortest string is longest.

    Patterns may hold literals, ``\\s``, sets of characters, groups, alternatives, and ``?`` or ``*`` after any of them.
    """
    parts = _PART.findall(pattern)

    def alternatives(at: int) -> tuple[frozenset[str], int]:
        options, sets, run = [], [], ""
        shortest = lambda strings: min(map(len, strings), default=0)
        while True:
            part = parts[at] if at < len(parts) else ")"
            inner, after = alternatives(at + 1) if part in ("(?:", "(") else (None, at + 1)
            loose = after < len(parts) and parts[after] in ("?", "*")
            literal = inner is None and part not in (")", "|", "\\s") and part[0] != "["
            if literal and not loose:
                run += part[-1]
            else:
                sets, run = [*sets, frozenset([run])], ""
                if inner and not loose:
                    sets.append(inner)
            if part in (")", "|"):
                options.append(max(sets, key=shortest))
                sets = []
            if part == ")":
                return frozenset().union(*options), at + 1
            at = after + loose

    return alternatives(0)[0]


@lru_cache(1)
def rules() -> list[Rule]:
    """All signatures, highest priority first; among equals, the license listed first."""
    made = [
        Rule(priority, certainty, label, needed(setting.format("")), needed(name), re.compile(r"(?<![a-z0-9])" + setting.format(name) + r"(?![a-z0-9])"))
        for priority, certainty, setting in SETTINGS
        for label, name in LICENSES + SPDX
    ]
    made += [Rule(*passage[:3], needed(passage[3]), needed(passage[3]), re.compile(passage[3])) for passage in PASSAGES]
    return sorted(made, key=lambda rule: -rule.priority)


@lru_cache(1)
def _strings() -> tuple[frozenset[str], frozenset[str]]:
    """Gates and keywords of all rules."""
    return frozenset().union(*(rule.gates for rule in rules())), frozenset().union(*(rule.keywords for rule in rules()))


# White space other than a single space, with the comment marks that open the next line.
_WRAP = re.compile(r"\s(?:(?<! )|(?=\s))\s*(?:(?:[*#;%>|]+|//+|--+|dnl|rem)\s+)*")


def unwrapped(text: str) -> tuple[str, list[int], list[int]]:
    """The text with one space for each wrap; and the places after these spaces, in the new text and in the old one."""
    parts, new, old = [], [0], [0]
    for wrap in _WRAP.finditer(text):
        parts.append(text[old[-1] : wrap.start()])
        new.append(new[-1] + len(parts[-1]) + 1)
        old.append(wrap.end())
    return " ".join([*parts, text[old[-1] :]]), new, old


def detect(text: str) -> list[tuple[int, int, str, float]]:
    """(start, end, label, certainty) of the detections that stand, in a lower-cased text."""
    text, new, old = unwrapped(text)
    gates = {gate for gate in _strings()[0] if gate in text}
    if not gates:
        return []
    keywords = {keyword for keyword in _strings()[1] if keyword in text}
    passed = [rule for rule in rules() if not rule.gates.isdisjoint(gates) and not rule.keywords.isdisjoint(keywords)]
    found = [(rule, match.span()) for rule in passed for match in rule.find.finditer(text)]
    kept, last, starts, reach = [], 0, [], [0]
    for rule, (start, end) in sorted(found, key=lambda x: (-x[0].priority, x[1][0], -x[1][1])):
        if not kept or kept[-1][4] != rule.priority:
            above, last = sorted(x[:2] for x in kept), 0
            starts, reach = [a for a, _ in above], [0, *accumulate((b for _, b in above), max)]
        if reach[bisect_left(starts, end)] > start or end <= last:
            continue
        kept.append((start, end, rule.label, rule.certainty, rule.priority))
        last = max(last, end)
    place = lambda at: at + old[(k := bisect_right(new, at) - 1)] - new[k]
    return [(place(start), place(end - 1) + 1, label, certainty) for start, end, label, certainty, _ in sorted(kept)]


def phrase_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text; and row, first word's position and phrase of each place of ``PHRASES``."""
    wanted = [next(_hashes(phrase)) for phrase, _ in PHRASES]
    counts, rows, places, kinds = np.zeros(len(texts), np.int64), [], [], []
    for first, data, offsets in byte_slices(pc.ascii_lower(texts)):
        words, at = word_hashes(data, offsets)
        counts[first : first + len(at) - 1] = np.diff(at)
        for kind, phrase in enumerate(wanted):
            begin = np.flatnonzero(words[: max(0, len(words) - len(phrase) + 1)] == phrase[0])
            for k in range(1, len(phrase)):
                begin = begin[words[begin + k] == phrase[k]]
            row = np.searchsorted(at, begin, "right") - 1
            whole = begin + len(phrase) <= at[row + 1]
            rows.append(first + row[whole])
            places.append((begin - at[row])[whole])
            kinds.append(np.full(whole.sum(), kind))
    join = lambda parts: np.concatenate([*parts, np.zeros(0, np.int64)]).astype(np.int64)
    return counts, join(rows), join(places), join(kinds)


def _hashes(text: str):
    for _, data, offsets in byte_slices(pa.array([text])):
        yield word_hashes(data, offsets)[0]


FOUND = "struct<n_words: long, phrase_starts: array<long>, phrase_labels: array<string>, detections: array<struct<start: int, end: int, label: string, certainty: double>>>"


def find_licenses(text: Column) -> Column:
    """Phrases and detections of a text, as ``FOUND``.

    ``phrase_starts`` are word positions from 0, detections' places are characters of the text. A null text is empty.
    """

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        counts, rows, places, kinds = phrase_places(texts)
        order = np.lexsort((places, rows))
        ends = np.searchsorted(rows[order], np.arange(len(texts) + 1))
        labels = [label for _, label in PHRASES]
        out = []
        for row, text in enumerate(pc.ascii_lower(pc.fill_null(texts, ""))):
            own = order[ends[row] : ends[row + 1]]
            detections = [dict(zip(("start", "end", "label", "certainty"), x)) for x in detect(text.as_py())]
            out.append({"n_words": counts[row], "phrase_starts": places[own], "phrase_labels": [labels[k] for k in kinds[own]], "detections": detections})
        return pa.array(out, find_type())

    return find(text)


def find_type() -> pa.DataType:
    detection = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("label", pa.string()), ("certainty", pa.float64())])
    return pa.struct([("n_words", pa.int64()), ("phrase_starts", pa.list_(pa.int64())), ("phrase_labels", pa.list_(pa.string())), ("detections", pa.list_(detection))])


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """License phrases and detected licenses of every document, with the certainty that it states any license."""
    documents = spark.read.parquet(f"{source}/documents.parquet")
    found = documents.select("doc_id", find_licenses(F.col("text")).alias("f"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    doubt = F.aggregate("f.detections", F.lit(1.0), lambda rest, x: rest * (1 - x["certainty"]))
    return found.select(
        "doc_id",
        F.col("f.n_words").alias("n_words"),
        F.size("f.phrase_starts").cast("long").alias("n_base"),
        F.array_min("f.phrase_starts").alias("first_word"),
        F.array_max("f.phrase_starts").alias("last_word"),
        joined(F.col("f.phrase_labels")).alias("base_labels"),
        joined(F.concat("f.phrase_labels", F.transform("f.detections", lambda x: x["label"]))).alias("labels"),
        F.when(F.size("f.phrase_starts") > 0, 1.0).otherwise(1 - doubt).alias("score"),
    )
