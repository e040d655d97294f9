"""Packing documents into fixed token windows by the sum-of-squares rule.

Documents arrive one after the other. Full windows are cut off a long document;
what is left goes, whole, into the open window whose new fill level makes the sum
of squared counts of open windows per level smallest. One array holds the counts.
When a task's documents end, the open windows are poured together, cutting pieces
where a window is full, so that each task pads one window at most.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.batches import one_by_one
from tillroll.llm.pretokens import WordEncoder

WINDOW = 1024
MOST_OPEN = 4096
BATCH_CHARS = 2_000_000
WORD_BATCH = 2_000
PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("tokens", pa.binary())])


class Packer:
    """Places pieces ``(doc_id, start, ids, doc_tokens)`` into windows; windows come out when full."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        self._clear()

    def _clear(self) -> None:
        self.counts = np.zeros(self.window + 1, np.int64)
        self.open: list[list[list[tuple]]] = [[] for _ in range(self.window)]
        self.waiting = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list[tuple]]:
        whole = len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            yield [(doc_id, start, ids[start:start + self.window], len(ids))]
        if whole < len(ids):
            yield from self._place((doc_id, whole, ids[whole:], len(ids)))
        if self.waiting > MOST_OPEN:
            yield from self.drain(last=False)

    def _place(self, piece: tuple) -> Iterator[list[tuple]]:
        size = len(piece[2])
        # Change of the sum of squares when a window moves from level l to l + size, halved.
        # Level 0 is a new window and level ``window`` a full one; neither counts as open.
        costs = self.counts[size:] - self.counts[:self.window + 1 - size] + 1.0
        costs[0] = self.counts[size] + 0.5
        costs[-1] = 0.5 - self.counts[self.window - size]
        closed = self.counts[:self.window + 1 - size] == 0
        closed[0] = False
        costs[closed] = np.inf
        level = len(costs) - 1 - int(np.argmin(costs[::-1]))
        pieces = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        self.waiting -= level > 0
        pieces.append(piece)
        if level + size == self.window:
            yield pieces
        else:
            self.open[level + size].append(pieces)
            self.counts[level + size] += 1
            self.waiting += 1

    def drain(self, last: bool = True) -> Iterator[list[tuple]]:
        """Pour all open windows together; the remainder stays open unless this is the ``last`` call."""
        pieces = [piece for level in reversed(self.open) for window in level for piece in window]
        self._clear()
        pouring, filled = [], 0
        for doc_id, start, ids, total in pieces:
            while len(ids):
                part = ids[:self.window - filled]
                pouring.append((doc_id, start, part, total))
                start, ids, filled = start + len(part), ids[len(part):], filled + len(part)
                if filled == self.window:
                    yield pouring
                    pouring, filled = [], 0
        if pouring and last:
            yield pouring
        elif pouring:
            self.open[filled].append(pouring)
            self.counts[filled] += 1
            self.waiting += 1


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> WordEncoder:
    """One encoder per worker process, so that later tasks find its words known."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    n_bytes = np.zeros(tokenizer.get_vocab_size(), np.int64)  # a byte-level token has a character for each byte
    for token, number in tokenizer.get_vocab().items():
        n_bytes[number] = len(token)

    def encode_words(words: list[str]) -> list[bytes]:
        # A batch of words goes in as one text split beforehand, which costs less than a result for each.
        # The words' lengths in bytes tell which tokens are theirs.
        found = []
        for start in range(0, len(words), WORD_BATCH):
            part = words[start:start + WORD_BATCH]
            ids = np.array(tokenizer.encode_batch_fast([part], is_pretokenized=True, add_special_tokens=False)[0].ids, np.uint32)
            ends = np.cumsum([0] + [len(word.encode()) for word in part])
            edges = (4 * np.searchsorted(np.cumsum(n_bytes[ids]), ends, side="right")).tolist()
            tokens = ids.tobytes()
            found += [tokens[low:high] for low, high in zip(edges, edges[1:])]
        return found

    return WordEncoder(encode_words)


def _batch(pieces: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind.type) for column, kind in zip(zip(*pieces), PIECES)], schema=PIECES)


def pack(docs: DataFrame, vocabulary: str, end_id: int = 0, window: int = WINDOW) -> DataFrame:
    """Pack the tokens of all documents, each closed by ``end_id``, into windows.

    ``vocabulary`` is the JSON content of a byte-level BPE tokenizer. Returns one row
    per piece: ``doc_id``, ``start`` (tokens of the document before it), ``length``,
    ``doc_tokens`` (of the whole document), ``sequence_id``, ``offset`` in that window
    and ``tokens``, the ids as little-endian unsigned 32-bit integers. A null text
    counts as empty and so has one token. Rows are packed one by one, repeated rows
    and null ids included. Needs no shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = _encoder(shared.value), Packer(window)
        sequence, rows, held = TaskContext.get().partitionId() << 40, [], 0

        def lay(windows: Iterator[list[tuple]]) -> None:
            nonlocal sequence, held
            for pieces in windows:
                offset = 0
                for doc_id, start, ids, total in pieces:
                    rows.append((doc_id, start, len(ids), total, sequence, offset, ids.astype("<u4").tobytes()))
                    offset += len(ids)
                sequence += 1
                held += offset

        for batch in one_by_one(batches):
            lengths = np.cumsum([len(text.as_py() or "") for text in batch.column("text")])
            start = 0
            while start < len(batch):
                done = int(lengths[start - 1]) if start else 0
                stop = max(start + 1, int(np.searchsorted(lengths, done + BATCH_CHARS)))
                part = batch.slice(start, stop - start)
                texts = encoder.encode(part.column("text").to_pylist())
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), texts):
                    lay(packer.add(doc_id, np.append(ids, np.uint32(end_id))))
                    if held >= BATCH_CHARS:
                        yield _batch(rows)
                        rows, held = [], 0
                start = stop
        lay(packer.drain())
        if rows:
            yield _batch(rows)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, "doc_id long, start long, length long, doc_tokens long, "
                         "sequence_id long, offset long, tokens binary")
