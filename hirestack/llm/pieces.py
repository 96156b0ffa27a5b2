"""Split text into pieces that a byte-level tokenizer encodes one by one, and remember their token ids."""

from __future__ import annotations

import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex

# The split rule of the public byte-level vocabularies: contractions, letters, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_PIECES = 1 << 17
LONGEST_KEPT = 64


def _character_class(wanted: Callable[[str], bool]) -> str:
    found = [c for c in map(chr, range(0x110000)) if wanted(c)]
    known = set(found)
    starts = (c for c in found if chr(ord(c) - 1) not in known)
    ends = (c for c in found if c == "\U0010ffff" or chr(ord(c) + 1) not in known)
    return "[" + "".join(f"{a}-{b}" for a, b in zip(starts, ends)) + "]"


def splitter(pattern: str) -> Callable[[str], list[str]]:
    """All matches of ``pattern``, by the standard library's faster matching where it means the same.

    Its classes differ from the Unicode ones for numbers that are no decimal digits and for the separators 1C to 1F only.
    """
    plain = pattern.replace(r"[^\s\p{L}\p{N}]", r"(?:[^\s\w]|_)").replace(r"\p{L}", r"[^\W\d_]").replace(r"\p{N}", r"\d")
    fast, exact = re.compile(plain).findall, regex.compile(pattern).findall
    differs = re.compile(_character_class(lambda c: unicodedata.category(c) in ("Nl", "No") or "\x1c" <= c <= "\x1f")).search
    return lambda text: exact(text) if differs(text) else fast(text)


class RecentIds(dict):
    """Text to packed 32-bit ids, encoded when first asked for.

    Up to ``kept`` recent texts are kept, and as many before them, so that a text in steady use is never
    forgotten; long ones are not kept.
    """

    def __init__(self, encode: Callable[[str], bytes], kept: int = KEPT_PIECES):
        super().__init__()
        self.encode, self.kept, self.older = encode, kept, {}

    def __missing__(self, text: str) -> bytes:
        ids = self.older.get(text)
        if ids is None:
            ids = self.encode(text)
        if len(text) <= LONGEST_KEPT:
            if len(self) >= self.kept:
                self.older = dict(self)
                self.clear()
            self[text] = ids
        return ids


class PieceEncoder:
    """Token ids of whole texts from an encoder of single pieces.

    No piece of ``SPLIT_PATTERN`` runs on from a sign to a space, or from one space to the next when a sign follows. So a
    text may be cut before each of its spaces, and frequent words with their punctuation need no matching. Only a text with
    a space between other white space, or between white space and its end, is matched as a whole.
    """

    def __init__(self, encode: Callable[[str], Iterable[int]], kept: int = KEPT_PIECES):
        self.split = splitter(SPLIT_PATTERN)
        self.uneven = re.compile(r" (?<=\s )(?:\s|\Z)").search
        self.pieces = RecentIds(lambda piece: array("i", encode(piece)).tobytes(), kept)
        self.words = RecentIds(self._after_space, kept)

    def _after_space(self, word: str) -> bytes:
        if word.isalpha():
            return self.pieces.encode(" " + word)
        if word[:-1].isalpha():  # one sign, digit or white space after letters is a piece of its own
            return self.words[word[:-1]] + self.pieces[word[-1]]
        return self._matched(" " + word)

    def _matched(self, text: str) -> bytes:
        words, pieces = self.words, self.pieces  # a piece that is a word after a space is kept once, as that word
        return b"".join([words[p[1:]] if p[0] == " " and p[1:].isalpha() else pieces[p] for p in self.split(text)])

    def encode(self, text: str) -> np.ndarray:
        if self.uneven(text):
            return np.frombuffer(self._matched(text), np.int32)
        first, *words = text.split(" ")
        return np.frombuffer(self._matched(first) + b"".join(map(self.words.__getitem__, words)), np.int32)

    def column(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text; a null text has none."""
        for text in texts:
            yield self.encode(text.as_py() or "")
