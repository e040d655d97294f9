"""Byte-level BPE encoding and decoding by replaying merges over many words at once.

The distinct words of a large share of the corpus are laid out as one array of
symbols. An inverted index leads from each mergeable pair to its places. Merges
are applied in rank order, each at all its places together; only the neighbours
of a merged pair get new entries in the index.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import ranges
from tillroll.llm.pretokens import WordEncoder

NEVER = np.iinfo(np.int32).max
CHUNK_CHARS = 4_000_000


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from the content of a ``.tiktoken`` vocabulary file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


class MergeReplay:
    """Encodes lists of words by a vocabulary's ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of joining two symbols; ``NEVER`` if they don't merge or one is missing (-1)."""
        pair = left.astype(np.int64) << 32 | right
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((left >= 0) & (right >= 0) & (self.pairs[place] == pair), self.merged[place], np.int32(NEVER))

    def __call__(self, words: list[str]) -> list[bytes]:
        data = [word.encode("utf-8", "surrogatepass") for word in words]
        sizes = np.array([len(d) for d in data])
        ends = np.cumsum(sizes)
        count = int(ends[-1])
        # One spare place at the end stands for "no neighbour"; its symbol is -1.
        self.symbols = np.append(self.byte_ids[np.frombuffer(b"".join(data), np.uint8)], np.int32(-1))
        self.word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        self.after = np.arange(1, count + 2, dtype=np.int32)
        self.before = np.arange(-1, count, dtype=np.int32)
        self.after[ends - 1] = self.before[ends - sizes] = self.after[count] = count
        self.before[-1] = count
        self.ranks = np.append(self._rank(self.symbols[:-1], self.symbols[self.after[:-1]]), np.int32(NEVER))
        self.index: dict[int, list[np.ndarray]] = {}
        self.queue: list[int] = []
        self._add(np.arange(count, dtype=np.int32))
        while self.queue:
            rank = heappop(self.queue)
            places = np.unique(np.concatenate(self.index.pop(rank)))
            self._merge(rank, places[self.ranks[places] == rank])
        left = self.symbols[:-1] >= 0
        tokens = self.symbols[:-1][left].astype(np.uint32).tobytes()
        ends = 4 * np.cumsum(np.bincount(self.word[left], minlength=len(words)))
        return [tokens[start:end] for start, end in zip([0, *ends.tolist()], ends.tolist())]

    def _add(self, places: np.ndarray) -> None:
        """Enter places into the index under the rank of the pair that starts there."""
        places = places[self.ranks[places] != NEVER]
        if not len(places):
            return
        ranks = self.ranks[places]
        order = np.argsort(ranks, kind="stable")
        places, ranks = places[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        starts = [0, *cuts.tolist()]
        for start, end, rank in zip(starts, [*starts[1:], len(places)], ranks[starts].tolist()):
            if rank not in self.index:
                self.index[rank] = []
                heappush(self.queue, rank)
            self.index[rank].append(places[start:end])

    def _merge(self, rank: int, places: np.ndarray) -> None:
        if not len(places):
            return
        if len(places) > 1:
            places = self._ready(rank, places)
        second = self.after[places]
        third = self.after[second]
        self.symbols[places] = rank
        self.symbols[second] = -1
        self.ranks[second] = NEVER
        self.after[places] = third
        self.before[third] = places
        self.before[-1] = len(self.symbols) - 1
        touched = np.unique(np.concatenate((places, self.before[places])))
        self.ranks[touched] = self._rank(self.symbols[touched], self.symbols[self.after[touched]])
        self._add(touched)

    def _ready(self, rank: int, places: np.ndarray) -> np.ndarray:
        """The places to merge now; the others go back into the index.

        Overlapping pairs take turns from the left. Where a merge would open a pair
        of lower rank, a word merges only its leftmost place, since the new pair
        comes before the word's other places.
        """
        word = self.word[places]
        same = word[1:] == word[:-1]
        if not same.any():
            return places
        chained = np.append(False, same & (self.after[places[:-1]] == places[1:]))
        number = np.arange(len(places))
        turn = number - np.maximum.accumulate(np.where(chained, 0, number))
        merged = np.full(len(places), rank, np.int32)
        opened = np.minimum(self._rank(self.symbols[self.before[places]], merged),
                            self._rank(merged, self.symbols[self.after[self.after[places]]]))
        careful = np.isin(word, word[opened < rank])
        now = np.where(careful, np.append(True, ~same), turn % 2 == 0)
        later = places[~now]
        if len(later):
            self.index[rank] = [later]
            heappush(self.queue, rank)
        return places[now]


@lru_cache(maxsize=1)
def _encoder(vocabulary: bytes) -> WordEncoder:
    """One encoder per worker process, so that later tasks find its words known."""
    return WordEncoder(MergeReplay(read_ranks(vocabulary)))


def encode(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id`` and ``tokens`` of every text; null counts as empty.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the content of a ``.tiktoken`` file. It is broadcast; its size
    doesn't depend on the data. Repeated rows stay and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoder = _encoder(shared.value)
            start = 0
            lengths = np.array([len(text.as_py() or "") for text in batch.column("text")])
            while start < len(batch):
                size = max(1, int(np.searchsorted(np.cumsum(lengths[start:]), CHUNK_CHARS)))
                part = batch.slice(start, size)
                ids = encoder.encode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())],
                    names=["doc_id", "tokens"])
                start += size

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, "doc_id long, tokens binary")


def decode(tokens: DataFrame, vocabulary: bytes) -> DataFrame:
    """Adds ``decoded`` (binary), the bytes that the ids in ``tokens`` stand for."""
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)
    schema = tokens.schema.simpleString()[len("struct<"):-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(shared.value)
        tokens_by_id = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens_by_id[rank] = token
        sizes = np.array([len(token) for token in tokens_by_id])
        data, starts = np.frombuffer(b"".join(tokens_by_id), np.uint8), np.cumsum(sizes) - sizes
        for batch in batches:
            texts = []
            for ids in batch.column("tokens"):
                ids = np.frombuffer(ids.as_py(), "<u4")
                texts.append(data[ranges(starts[ids], sizes[ids])].tobytes())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    return tokens.mapInArrow(run, f"{schema}, decoded binary")
