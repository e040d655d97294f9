"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

A rotation, learned on a bounded sample so that signs lose little, turns each
vector into 64 bits. The codes are cut into eight bytes and each byte is indexed.
Two codes within a Hamming radius agree in some byte up to that byte's share of
the radius (the pigeonhole principle), so probing the bytes finds every code within
the radius. The found vectors are ranked by their exact inner products.

Queries meet all vectors in blocks of bounded size. Equal vectors are searched as
one, so a vector that very many rows share costs no more than any other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import ranges
from tillroll.llm.tables import saved

BYTES = 8
ROTATION_STEPS = 30


@dataclass(frozen=True)
class Settings:
    """``sample`` bounds the vectors that the rotation and the radius are learned from."""

    sample: int = 10_000
    probes: int = 200
    recall: float = 0.97
    block: int = 25_000
    queries: int = 2_000


@dataclass(frozen=True)
class Coder:
    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.mean) @ self.rotation > 0, axis=1)


def _distances(code: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ code).sum(axis=1)


def learn(vectors: np.ndarray, k: int, how: Settings) -> Coder:
    """Rotation by iterative quantisation, and the radius that holds enough true neighbours."""
    rng = np.random.default_rng(7)
    mean = vectors.mean(axis=0)
    centred = vectors - mean
    rotation = np.linalg.qr(rng.normal(size=(max(vectors.shape[1], 8 * BYTES),) * 2))[0]
    rotation = rotation[:vectors.shape[1], :8 * BYTES]
    if vectors.shape[1] >= 8 * BYTES:
        for _ in range(ROTATION_STEPS):
            left, _, right = np.linalg.svd(centred.T @ np.sign(centred @ rotation), full_matrices=False)
            rotation = left @ right
    coder = Coder(mean, rotation, 0)
    codes, far = coder.codes(vectors), []
    for i in rng.permutation(len(vectors))[:how.probes]:
        products = vectors @ vectors[i]
        products[i] = -np.inf
        nearest = np.argsort(-products)[:min(k, len(vectors) - 1)]
        far.append(_distances(codes[i], codes[nearest]))
    far = np.concatenate(far)
    return Coder(mean, rotation, int(np.quantile(far, how.recall)) if len(far) else 0)


class MultiIndex:
    """Codes indexed by each of their bytes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(codes[:, byte], kind="stable") for byte in range(BYTES)]
        counts = [np.bincount(codes[:, byte], minlength=256) for byte in range(BYTES)]
        self.counts, self.starts = counts, [np.cumsum(c) - c for c in counts]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Places of all codes that differ from ``code`` in at most ``radius`` bits."""
        share, rest = divmod(radius, BYTES)
        found = np.zeros(len(self.codes), bool)
        values = np.arange(256, dtype=np.uint8)
        for byte in range(BYTES):
            allowed = share if byte <= rest else share - 1
            probes = np.flatnonzero(np.bitwise_count(values ^ code[byte]).astype(int) <= allowed)
            found[self.order[byte][ranges(self.starts[byte][probes], self.counts[byte][probes])]] = True
        places = np.flatnonzero(found)
        return places[_distances(code, self.codes[places]) <= radius]


def search_block(queries: np.ndarray, vectors: np.ndarray, coder: Coder, k: int):
    """For each query the ``k`` best vectors within the radius, which grows until ``k`` are found."""
    index, asked = MultiIndex(coder.codes(vectors)), coder.codes(queries)
    wanted = min(k, len(vectors))
    for number, (query, code) in enumerate(zip(queries, asked)):
        radius = coder.radius
        places = index.within(code, radius)
        while len(places) < wanted:
            radius += 2
            places = index.within(code, radius)
        scores = (vectors[places] * query).sum(axis=1)
        if len(places) > wanted:
            limit = np.partition(scores, -wanted)[-wanted]
            places, scores = places[scores >= limit], scores[scores >= limit]
        yield np.full(len(places), number), places, scores


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, how: Settings = Settings()) -> DataFrame:
    """The ``k`` nearest other rows of every query row by inner product.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (array of numbers); other
    columns are ignored. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, nearest first and ties to the smaller id. Rows whose id or vector is
    null, and vectors that are zero or hold null or non-finite numbers, take no part;
    neither do vectors whose length isn't the most common one.
    """
    numbers = F.col("embedding").cast("array<double>")
    usable = (F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(numbers, lambda x: x != 0))
    rows = vectors.filter(F.col("vec_id").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("vector"), is_query.alias("asks"))
    length = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.filter(F.size("vector") == (length["size"] if length else 0)).distinct()

    # Of equal vectors only the k + 1 smallest ids can be among a query's k nearest.
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    first = rows.withColumn("place", F.row_number().over(by_id)).filter(F.col("place") <= k + 1)
    points = saved(first.groupBy("vector").agg(
        F.min("vec_id").alias("point"), F.sort_array(F.collect_list("vec_id")).alias("ids")), "points")
    asking = saved(rows.filter("asks").select("vec_id", "vector").join(
        points.select("vector", "point"), "vector").select(F.col("vec_id").alias("query_id"), "point"), "queries")

    count = points.count()
    share = min(1.0, how.sample / max(count, 1))
    sample = points.filter(F.pmod(F.xxhash64("point"), F.lit(1 << 30)) < share * (1 << 30)).select("vector").collect()
    if not sample:
        sample = points.select("vector").take(1)
    coder = learn(np.array([row[0] for row in sample]), k, how) if sample else None

    blocks = count // how.block + 1
    groups = asking.select("point").distinct().count() // how.queries + 1
    held = points.select("point", "vector", F.pmod(F.xxhash64("point"), F.lit(blocks)).alias("block"))
    asked = points.join(asking.select("point").distinct(), "point").select(
        F.col("point").alias("asked"), F.col("vector").alias("query"), F.pmod(F.xxhash64("point", F.lit(1)), F.lit(groups)).alias("group"))
    held = held.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(block):
            return pd.DataFrame({"asked": [], "point": [], "score": []})
        found = search_block(np.stack(queries["query"]), np.stack(block["vector"]), coder, k + 1)
        numbers, places, scores = map(np.concatenate, zip(*found))
        return pd.DataFrame({"asked": queries["asked"].to_numpy()[numbers],
                             "point": block["point"].to_numpy()[places], "score": scores})

    hits = asked.groupBy("block", "group").cogroup(held.groupBy("block", "group")).applyInPandas(
        search, "asked long, point long, score double")
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
    answers = (hits.join(points.select("point", "ids"), "point")
               .select("asked", "score", F.explode("ids").alias("vec_id"))
               .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1))
    own = Window.partitionBy("query_id").orderBy("place")
    return (asking.join(answers, F.col("point") == F.col("asked")).filter("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(own)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
