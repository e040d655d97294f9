"""Hashed word shingles of whole texts, computed on the UTF-8 bytes with numpy.

Words are maximal runs of characters other than space and U+0009 to U+000D, with
A-Z lower-cased. A text's shingles are the distinct runs of ``size`` words; a
text with fewer words has its whole word sequence as one shingle, and a text
without words has none. Shingles are 64-bit hashes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SLICE_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Hash of each byte, and whether it separates words."""
    byte = np.arange(256)
    lowered = np.where((byte >= 65) & (byte <= 90), byte + 32, byte).astype(np.uint64)
    return mix(lowered + np.uint64(1)), (byte == 32) | ((byte >= 9) & (byte <= 13))


@lru_cache(maxsize=2)
def _factors(length: int) -> np.ndarray:
    """An odd pseudo-random factor for each place in a word."""
    return mix(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)


def hash_spans(characters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per span of hashed characters, which depends on each character and its place in the span.

    The factors of the places follow no rule, so words that repeat a pattern don't collide.
    """
    edges = np.concatenate(([0], starts, [len(characters)])).astype(np.int32)
    places = np.arange(len(characters), dtype=np.int32) - np.repeat(edges[:-1], np.diff(edges))
    factors = _factors(1 << max(18, len(characters).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(characters * factors[places])))
    return mix(sums[ends] - sums[starts] + (ends - starts).astype(np.uint64))


def _hash_slice(data: np.ndarray) -> np.ndarray:
    codes, space = _tables()
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space[data], [True])).view(np.int8)))
    return hash_spans(codes[data], edges[::2], edges[1::2])


def word_hashes(text: str) -> np.ndarray:
    """One hash per word, in order. Works through the text in slices cut between words."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    if len(data) <= SLICE_BYTES:
        return _hash_slice(data)
    space = _tables()[1]
    parts, start = [], 0
    while start < len(data):
        end = min(start + SLICE_BYTES, len(data))
        if end < len(data):
            gaps = np.flatnonzero(space[data[start:end]])
            if len(gaps):
                end = start + int(gaps[-1]) + 1
            else:  # a word longer than a slice is hashed piece by piece, chained with its length
                stop = end
                while stop < len(data) and not space[data[stop]]:
                    stop += 1
                pieces = [_hash_slice(data[i:min(i + SLICE_BYTES, stop)])[0]
                          for i in range(start, stop, SLICE_BYTES)]
                parts.append(_chain(np.array(pieces, dtype=np.uint64))[None])
                start = stop
                continue
        parts.append(_hash_slice(data[start:end]))
        start = end
    return np.concatenate(parts)


def _chain(hashes: np.ndarray) -> np.uint64:
    """One hash of a whole sequence of hashes."""
    places = mix(np.arange(1, len(hashes) + 1, dtype=np.uint64))
    return mix(np.array([(mix(hashes + places)).sum(dtype=np.uint64) + np.uint64(len(hashes))]))[0]


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """The sorted distinct shingle hashes of a text; empty for null or wordless text."""
    words = word_hashes(text) if text else np.empty(0, np.uint64)
    if len(words) == 0:
        return words
    if len(words) < size:
        return np.array([_chain(words)], dtype=np.uint64)
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for place in range(size):
        total = mix(total + words[place: len(words) - size + 1 + place])
    return np.unique(total)
