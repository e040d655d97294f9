"""Fingerprints: estimated likeness against the true share of common shingles, on made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tillroll.llm.fingerprints import as_text, fingerprint, fingerprint_documents, likeness


def made_up(seed: int, size: int) -> list[str]:
    return [f"word{number}" for number in random.Random(seed).choices(range(5000), k=size)]


def shingles(words: list[str]) -> set:
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))}


def test_likeness_is_close_to_the_share_of_common_shingles(spark):
    rows, truth = [], {}
    for size in (6, 30, 128, 700, 6000):
        for changed in (0, 0.03, 0.2, 0.5, 1):
            for _ in range(5):
                words = made_up(len(rows), size)
                keep = size - int(size * changed)
                other = words[:keep] + made_up(-1 - len(rows), size - keep)
                common, both = shingles(words) & shingles(other), shingles(words) | shingles(other)
                truth[len(rows)] = len(common) / len(both)
                rows.append((len(rows), " ".join(words), " ".join(other)))
    pairs = spark.createDataFrame(rows, "id int, a string, b string")
    found = pairs.select("id", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near")).collect()
    errors = [row.near - truth[row.id] for row in found]
    assert max(abs(error) for error in errors) < 0.2
    assert (sum(error**2 for error in errors) / len(errors)) ** 0.5 < 0.05
    assert all(row.near == 1 for row in found if truth[row.id] == 1)


def test_odd_texts(spark):
    texts = [None, "", " \t\n", "one two", "One\ttwo\n", "two one", "x " * 50_000, "été \U0001f389 日本"]
    rows = [(i, text, "old", {"k": 1}) for i, text in enumerate(texts)] + [(None, "one two", "old", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, `a.b` map<string, int>")
    found = fingerprint_documents(docs)
    assert sorted(found.columns) == ["a.b", "doc_id", "fingerprint", "text"]
    prints = {row[0]: row[1] for row in found.select("doc_id", as_text(F.col("fingerprint"))).collect()}
    assert all(len(value) == 256 for value in prints.values())
    assert prints[0] == prints[1] == prints[2]
    assert prints[3] == prints[4] == prints[None]
    assert len(set(prints.values())) == 5
    assert fingerprint_documents(docs.limit(0)).count() == 0
