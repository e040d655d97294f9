"""Compressing vectors to one byte per part: each part is replaced by the nearest entry of a codebook.

Vectors become integers and are cut into consecutive parts. To find the nearest entries,
the distinct parts are laid out as a trie, dimension by dimension. Going through it depth
first, parts with a common beginning share the distances that it has gathered to all
entries; at the leaves the smallest distance gives the entry, and each part counts as
often as it occurs. Siblings are visited in blocks, so memory doesn't grow with the trie.

All sums are of integers and so don't depend on how the rows are spread over tasks. Only
codebooks and their sums, of a size that the settings fix, pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.batches import map_batches, one_by_one

SCALE = 256
LARGEST = 1 << 28  # components beyond this, a million before scaling, count as this large
BLOCK = 4096


@dataclass(frozen=True)
class Codebooks:
    """Integer entries of each part: one array of entries by dimensions per part."""

    entries: tuple[np.ndarray, ...]

    @property
    def dimensions(self) -> int:
        return sum(part.shape[1] for part in self.entries)

    def parts(self, vectors: np.ndarray) -> list[np.ndarray]:
        return np.split(vectors, np.cumsum([part.shape[1] for part in self.entries])[:-1], axis=1)

    def digest(self) -> str:
        """SHA-256 of all components by part, entry and dimension, as decimal text."""
        numbers = (str(number) for part in self.entries for number in part.ravel())
        return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def usable(vector: str, dimensions: int | None = None) -> Column:
    """Vectors that can be coded: not empty, all components finite, and of the given length."""
    fine = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(fine & (F.size(vector) > 0 if dimensions is None else F.size(vector) == dimensions), F.lit(False))


def _integers(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _exact_type(parts: np.ndarray, entries: np.ndarray) -> type:
    """The fastest number type that holds every squared distance exactly."""
    most = parts.shape[1] * int(np.abs(parts).max(initial=0) + np.abs(entries).max(initial=0)) ** 2
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and squared distance of each of the distinct ``parts``, which are sorted.

    Ties go to the entry with the lower index.
    """
    nearest, distances = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    if not parts.shape[1]:
        return nearest, distances
    differs = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1)
    nodes = [np.concatenate(([0], np.flatnonzero(differs[:, depth]) + 1)) for depth in range(parts.shape[1])]
    kind = _exact_type(parts, entries)
    values, goals = parts.astype(kind), entries.T.astype(kind)

    def visit(depth: int, low: int, high: int, parents: np.ndarray, gathered: np.ndarray) -> None:
        """Visit nodes ``low`` to ``high`` of a depth, given their parents' first parts and distances."""
        for start in range(low, high, BLOCK):
            stop = min(start + BLOCK, high)
            firsts = nodes[depth][start:stop]
            steps = (values[firsts, depth, None] - goals[depth]) ** 2
            steps += gathered[np.searchsorted(parents, firsts, "right") - 1]
            if depth + 1 == len(nodes):
                nearest[start:stop] = steps.argmin(axis=1)
                distances[start:stop] = steps.min(axis=1)
                continue
            below = nodes[depth + 1]
            end = nodes[depth][stop] if stop < len(nodes[depth]) else len(parts)
            visit(depth + 1, int(np.searchsorted(below, firsts[0])), int(np.searchsorted(below, end)), firsts, steps)

    visit(0, 0, len(nodes[0]), np.zeros(1, np.int64), np.zeros((1, len(entries)), kind))
    return nearest, distances


def _distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in order, and the place of each row among them."""
    order = np.lexsort(parts.T[::-1]) if parts.shape[1] else np.arange(len(parts))
    ordered = parts[order]
    fresh = np.ones(len(parts), bool)
    fresh[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(fresh) - 1
    return ordered[fresh], place


def _vectors(column: pa.Array, dimensions: int) -> np.ndarray:
    return _integers(column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions))


def _improved(vectors: DataFrame, vector: str, books: Codebooks) -> Codebooks:
    """Codebooks with each entry replaced by the mean of its parts, rounded down."""
    width = max(part.shape[1] for part in books.entries)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # By part, entry and dimension; the last column counts the parts.
        total = np.zeros((len(books.entries), len(books.entries[0]), width + 1), np.int64)
        for batch in one_by_one(batches):
            for number, parts in enumerate(books.parts(_vectors(batch.column(0), books.dimensions))):
                distinct, place = _distinct(parts)
                nearest, _ = nearest_entries(distinct, books.entries[number])
                weights = np.bincount(place)
                np.add.at(total[number, :, :parts.shape[1]], nearest, distinct * weights[:, None])
                np.add.at(total[number, :, width], nearest, weights)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total.ravel()[slots])], ["slot", "total"])

    found = vectors.select(vector).mapInArrow(sums, "slot long, total long").groupBy("slot").agg(F.sum("total")).collect()
    total = np.zeros((len(books.entries), len(books.entries[0]), width + 1), np.int64)
    for slot, value in found:
        total.ravel()[slot] = value
    return Codebooks(tuple(
        np.where(own[:, width:] > 0, own[:, :part.shape[1]] // np.maximum(own[:, width:], 1), part)
        for own, part in zip(total, books.entries)))


def fit(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2,
        key: str = "vec_id", vector: str = "embedding") -> Codebooks | None:
    """Codebooks of the usable vectors: the first ``entries`` by ``key``, improved ``rounds`` times.

    Rows that share a key follow in the order of their vectors. Vectors whose length isn't
    that of the first take no part. A length that ``parts`` doesn't divide gives parts that
    differ by one dimension. Returns None if there is no usable vector.
    """
    if not 0 < entries <= 256:
        raise ValueError("entries must be between 1 and 256, since a code has one byte per part")
    first = vectors.filter(usable(vector)).select(key, vector).orderBy(F.col(key).asc_nulls_last(), vector).limit(1).first()
    if first is None:
        return None
    alike = vectors.filter(usable(vector, len(first[1])))
    seeds = alike.select(key, vector).orderBy(F.col(key).asc_nulls_last(), vector).limit(entries).collect()
    start = _integers(np.array([seed[1] for seed in seeds], dtype=np.float64))
    books = Codebooks(tuple(np.array_split(start, parts, axis=1)))
    for _ in range(rounds):
        books = _improved(alike, vector, books)
    return books


def compress(vectors: DataFrame, books: Codebooks | None, vector: str = "embedding") -> DataFrame:
    """Replaces the vectors by ``code``, one byte per part, and ``error``, their squared distance to it.

    Other columns stay; columns named ``code`` or ``error`` are replaced. Rows whose vector
    is null, holds null or non-finite components or has another length than the codebooks
    are dropped, so without codebooks no row is left. Repeated rows get equal codes.
    """
    others = [F.col(f"`{name}`") for name in vectors.columns if name not in (vector, "code", "error")]
    rows = vectors.filter(usable(vector, books.dimensions) if books else F.lit(False)).select(*others, vector)
    at, names = len(others), [*rows.columns[:-1], "code", "error"]
    schema = T.StructType([*rows.schema[:-1], T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in one_by_one(batches):
            codes = np.empty((len(batch), len(books.entries)), np.uint8)
            errors = np.zeros(len(batch), np.int64)
            for number, parts in enumerate(books.parts(_vectors(batch.column(at), books.dimensions))):
                distinct, place = _distinct(parts)
                nearest, distances = nearest_entries(distinct, books.entries[number])
                codes[:, number] = nearest[place]
                errors += distances[place]
            code = pa.array([row.tobytes() for row in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], code, pa.array(errors)], names=names)

    return map_batches(rows, run, schema)


def restore(coded: DataFrame, books: Codebooks, vector: str = "embedding") -> DataFrame:
    """Replaces ``code`` and ``error`` by the vector that the code stands for, up to rounding."""
    rows = coded.drop("error", vector).withColumnRenamed("code", vector)
    place = rows.columns.index(vector)
    schema = T.StructType([T.StructField(vector, T.ArrayType(T.DoubleType())) if field.name == vector else field
                           for field in rows.schema])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in one_by_one(batches):
            codes = np.frombuffer(b"".join(batch.column(place).to_pylist()), np.uint8).reshape(len(batch), -1)
            found = np.concatenate([part[code] for part, code in zip(books.entries, codes.T)], axis=1)
            columns = list(batch.columns)
            # A component lies half a step above its floor on average.
            columns[place] = pa.array(list((found + 0.5) / SCALE), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return map_batches(rows, run, schema)
