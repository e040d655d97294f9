"""Vector codes against distances computed in full, on random vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tillroll.llm import vector_codes

COLUMNS = "vec_id long, embedding array<float>, code string, `a.b` map<string, int>"


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    rng = np.random.default_rng(2)
    made = np.floor(rng.normal(scale=20, size=(700, 10))) / 256
    made[100:400] = made[7]  # a large group of copies
    return made


def frame(spark, vectors):
    rows = [(i, vector.tolist(), "old", {"k": 1}) for i, vector in enumerate(vectors)]
    odd = [(-1, None), (-2, []), (-3, [None] * 10), (-4, [float("nan")] * 10), (-5, [float("inf")] * 10), (900, [1.0])]
    return spark.createDataFrame(rows + [(i, vector, None, None) for i, vector in odd], COLUMNS)


def in_full(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    numbers = np.floor(vectors * 256).astype(int)
    books = np.array_split(numbers[:entries], parts, axis=1)
    pieces = np.array_split(numbers, parts, axis=1)
    for left in range(rounds, -1, -1):
        distances = [((piece[:, None] - book) ** 2).sum(axis=2) for piece, book in zip(pieces, books)]
        codes = [distance.argmin(axis=1) for distance in distances]
        if left:
            books = [np.array([piece[code == i].sum(axis=0) // (code == i).sum() if (code == i).any() else entry
                               for i, entry in enumerate(book)]) for piece, code, book in zip(pieces, codes, books)]
    return books, np.stack(codes, axis=1), sum(distance.min(axis=1) for distance in distances)


@pytest.mark.parametrize("parts", [1, 3, 5, 12])
def test_codes_equal_full_distances(spark, vectors, parts, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK", 7)
    table = frame(spark, vectors)
    books = vector_codes.fit(table, parts=parts, entries=9, rounds=2)
    expected, codes, errors = in_full(vectors, parts, 9, 2)
    assert all((own == other).all() for own, other in zip(books.entries, expected))
    coded = vector_codes.compress(table, books)
    assert coded.columns == ["vec_id", "a.b", "code", "error"]
    rows = sorted(coded.collect())
    assert [(row.vec_id, list(row.code), row.error) for row in rows] == \
        [(i, code.tolist(), error) for i, (code, error) in enumerate(zip(codes, errors))]
    restored = {row.vec_id: row.embedding for row in vector_codes.restore(coded, books).collect()}
    for i in (0, 7, 699):
        entries = np.concatenate([book[code] for book, code in zip(expected, codes[i])])
        assert np.allclose(restored[i], (entries + 0.5) / 256)


def test_huge_components_and_number_types():
    rng = np.random.default_rng(3)
    for scale in (10, 1 << 20, 1 << 28):
        parts = np.unique(rng.integers(-scale, scale, size=(200, 4)), axis=0)
        entries = rng.integers(-scale, scale, size=(11, 4))
        nearest, distances = vector_codes.nearest_entries(parts, entries)
        full = ((parts[:, None] - entries) ** 2).sum(axis=2)
        assert (nearest == full.argmin(axis=1)).all() and (distances == full.min(axis=1)).all()


def test_no_usable_vector(spark, vectors):
    table = frame(spark, vectors[:0]).filter("vec_id < 0")
    assert vector_codes.fit(table) is None
    assert vector_codes.compress(table, None).count() == 0
