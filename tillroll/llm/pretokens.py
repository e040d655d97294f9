"""Splitting texts into the words that byte-level BPE encodes one by one.

The words are those of the usual split pattern, where letters, numbers and spaces
are Unicode classes:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

They are found on arrays of code points for many texts at once, and equal words
are encoded once per :class:`WordEncoder`.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd

from tillroll.llm.arrays import ranges
from tillroll.llm.shingles import hash_spans, mix

LETTER, NUMBER, OTHER, SPACE, END = range(5)
END_CODE = 0x110000  # one above the last code point; stands between two texts
PIECE = 1 << 18
KNOWN_WORDS = 300_000

# White space of the split pattern (Unicode property White_Space).
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    kinds = defaultdict(lambda: OTHER, dict.fromkeys(["Lu", "Ll", "Lt", "Lm", "Lo"], LETTER)
                        | dict.fromkeys(["Nd", "Nl", "No"], NUMBER))
    found = map(kinds.__getitem__, map(unicodedata.category, map(chr, range(END_CODE))))
    table = np.append(np.fromiter(found, np.int8, END_CODE), np.int8(END))
    table[WHITE_SPACE] = SPACE
    return table


@lru_cache(maxsize=1)
def _code_hashes() -> np.ndarray:
    return mix(np.arange(1, END_CODE + 2, dtype=np.uint64))


def word_starts(codes: np.ndarray) -> np.ndarray:
    """Where words start in code points of texts that each end with ``END_CODE``."""
    kind = _classes()[codes]
    change = np.ones(len(codes), bool)
    change[1:] = kind[1:] != kind[:-1]
    change[1:] |= kind[1:] == END
    start = change.copy()
    runs = np.flatnonzero(change[1:] & (kind[:-1] == SPACE) & (kind[1:] != END)) + 1
    start[runs - 1] = True  # the last space before a word stands apart from those before it,
    start[runs] = codes[runs - 1] != 0x20  # and a plain space joins the word
    quotes = np.flatnonzero(start[:-1] & (codes[:-1] == 0x27))
    if len(quotes):
        one = codes[np.minimum(quotes + 1, len(codes) - 1)]
        two = codes[np.minimum(quotes + 2, len(codes) - 1)]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(quotes), bool)
        for first, second in ("re", "ve", "ll"):
            long |= (one == ord(first)) & (two == ord(second))
        start[quotes[short | long] + 1] = False
        start[quotes[short] + 2] = True
        start[quotes[long] + 3] = True
    return np.flatnonzero(start)


def pieces(text: str) -> Iterator[str]:
    """The text in pieces of about ``PIECE`` characters, cut where a word surely starts."""
    start = 0
    while len(text) - start > PIECE:
        cut = SAFE_CUT.search(text, start + PIECE)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class _Words:
    """The words of a few texts: place, hash and text number of each."""

    def __init__(self, texts: list[tuple[int, str]]):
        self.text = "\0".join([text for _, text in texts] + [""])
        codes = np.frombuffer(self.text.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
        codes[np.cumsum([len(text) + 1 for _, text in texts]) - 1] = END_CODE
        starts = word_starts(codes)
        ends = np.append(starts[1:], len(codes))
        breaks = codes[starts] == END_CODE
        numbers = np.array([number for number, _ in texts], np.int32)
        self.owners = numbers[np.cumsum(breaks)[~breaks]]
        self.starts, self.ends = starts[~breaks], ends[~breaks]
        self.hashes = hash_spans(_code_hashes()[codes], self.starts, self.ends)

    def word(self, place: int) -> str:
        return self.text[self.starts[place]:self.ends[place]]


class WordEncoder:
    """Encodes texts through ``encode_words``, which gets each unknown distinct word once.

    ``encode_words`` returns the ids of each word as the bytes of uint32 numbers.
    Words are remembered between calls; beyond ``KNOWN_WORDS``, only those of the last call.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]]):
        self.encode_words = encode_words
        self.known: dict[int, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids (uint32) of each text; null counts as empty."""
        groups = []
        unknown: dict[int, str] = {}
        for group in self._groups(texts):
            words = _Words(group)
            inverse, hashes = pd.factorize(words.hashes)
            first = np.empty(len(hashes), np.int64)
            first[inverse] = np.arange(len(inverse))
            hashes = hashes.tolist()
            unknown.update((h, words.word(place)) for h, place in zip(hashes, first.tolist())
                           if h not in self.known and h not in unknown)
            groups.append((hashes, inverse.astype(np.int32), words.owners))
        if unknown:
            self.known.update(zip(unknown, self.encode_words(list(unknown.values()))))
        found: list[list[np.ndarray]] = [[] for _ in texts]
        for hashes, inverse, owners in groups:
            tokens = [self.known[h] for h in hashes]
            sizes = np.array([len(t) for t in tokens], np.int64) // 4
            lengths = sizes[inverse]
            ids = np.frombuffer(b"".join(tokens), np.uint32)[ranges((np.cumsum(sizes) - sizes)[inverse], lengths)]
            ends = np.cumsum(lengths)
            start = 0
            for edge in np.flatnonzero(np.diff(owners, append=-1)):
                found[owners[edge]].append(ids[start:ends[edge]])
                start = ends[edge]
        if len(self.known) > KNOWN_WORDS:
            self.known = {h: self.known[h] for hashes, _, _ in groups for h in hashes}
        empty = np.empty(0, np.uint32)
        return [np.concatenate(parts) if parts else empty for parts in found]

    @staticmethod
    def _groups(texts: list[str | None]) -> Iterator[list[tuple[int, str]]]:
        group, size = [], 0
        for number, text in enumerate(texts):
            for piece in pieces(text or ""):
                group.append((number, piece))
                size += len(piece) + 1
                if size >= PIECE:
                    yield group
                    group, size = [], 0
        if group:
            yield group
