"""Near-duplicate documents: MinHash signatures joined by Hamming distance, links confirmed exactly.

A document's set holds its distinct word shingles (:mod:`tillroll.llm.shingles`).
Its signature keeps 16 bits of each of 32 minimum hashes. Two sets with the wanted
similarity differ in at most ``distance`` places of the signature, except with
probability ``MISS``. The signature is cut into chunks; by the pigeonhole
principle two signatures within that distance agree in some chunk up to that
chunk's allowed errors. Each allowed error pattern gives one key (the chunk
without those places), so every pair within the distance shares a key.

Documents that share keys are compared by their signatures first, and those
within the distance form clusters. Only clusters fetch their texts: inside one,
the similarity of the full sets decides, by an inverted index over the shingles.
Groups larger than ``SIGNATURES`` or ``TEXTS`` are compared block against block,
so no task holds them whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import ranges
from tillroll.llm.batches import one_by_one
from tillroll.llm.components import connected_components
from tillroll.llm.shingles import mix, shingle_set
from tillroll.llm.tables import saved, with_owner

PLACES, CHUNKS, BITS = 32, 8, 16
MISS = 1e-3
SIGNATURES, TEXTS = 4000, 1000  # documents compared at once
MULTIPLIERS = mix(np.arange(1, PLACES + 1, dtype=np.uint64)) | np.uint64(1)


def signature_distance(percent: int) -> int:
    """Places in which signatures of sets at least this similar differ at most, but for ``MISS``."""
    differ = (1 - percent / 100) * (1 - 2.0 ** -BITS)
    beyond, distance = 1.0, -1
    while beyond > MISS:
        distance += 1
        beyond -= comb(PLACES, distance) * differ**distance * (1 - differ) ** (PLACES - distance)
    return distance


def chunk_patterns(distance: int) -> list[tuple[int, ...]]:
    """The signature places of every key: each chunk without each allowed set of wrong places.

    With ``distance = errors * CHUNKS + rest``, the first ``rest + 1`` chunks allow
    ``errors`` wrong places and the others one fewer; a pair that exceeded this in
    every chunk would differ in more than ``distance`` places.
    """
    errors, rest = divmod(distance, CHUNKS)
    width = PLACES // CHUNKS
    patterns = []
    for chunk in range(CHUNKS):
        allowed = errors if chunk <= rest else errors - 1
        if allowed >= 0:
            places = range(chunk * width, (chunk + 1) * width)
            patterns += list(combinations(places, width - allowed))
    return patterns


def signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(PLACES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[start:start + 4096, None] * MULTIPLIERS).min(axis=0))
    return mix(least) & np.uint64((1 << BITS) - 1)


def _keys(marks: np.ndarray, patterns: list[tuple[int, ...]]) -> np.ndarray:
    keys = np.arange(1, len(patterns) + 1, dtype=np.uint64)
    for column in np.array([p + (-1,) * (PLACES // CHUNKS - len(p)) for p in patterns]).T:
        keys = mix(keys + np.where(column >= 0, marks[column], 0).astype(np.uint64))
    return keys


def near_signatures(marks: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all signatures (rows) that differ in at most ``distance`` places.

    A signature that a link has reached is not compared again, so a group of near copies
    takes few steps.
    """
    left, rest, links = np.arange(len(marks)), np.ascontiguousarray(marks.T), []
    while len(left):
        reached = [int(left[0])]
        left, rest = left[1:], rest[:, 1:]
        while reached and len(left):
            i = reached.pop()
            near = (rest != marks[i][:, None]).sum(axis=0, dtype=np.uint8) <= distance
            if near.any():
                found = left[near].tolist()
                links += [(i, j) for j in found]
                reached += found
                left, rest = left[~near], rest[:, ~near]
    return links


def _compare(distance: int):
    def compare(members: pd.DataFrame) -> pd.DataFrame:
        nodes = members["node"].to_numpy()
        marks = np.frombuffer(b"".join(members["marks"]), np.uint16).reshape(-1, PLACES)
        links = near_signatures(marks, distance)
        return pd.DataFrame([(nodes[i], nodes[j]) for i, j in links], columns=["low", "high"], dtype="int64")

    return compare


def _sketches(percent: int, size: int):
    patterns = chunk_patterns(signature_distance(percent))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in one_by_one(batches):
            counts, names, marks, keys = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), size)
                counts.append(len(shingles))
                if len(shingles):
                    names.append(np.array([shingles.sum(), mix(shingles).sum()], np.uint64).tobytes())
                    own = signature(shingles)
                    marks.append(own.astype(np.uint16).tobytes())
                    keys.append(_keys(own, patterns).view(np.int64))
                else:
                    names.append(None)
                    marks.append(None)
                    keys.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("owner"), pa.array(counts, pa.int64()), pa.array(names, pa.binary()),
                 pa.array(marks, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "owner", "n_shingles", "set_id", "marks", "keys"])

    return sketch


def link_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose similarity is at least ``percent``.

    Counts shared elements through an inverted index and leaves out links between
    sets that earlier links already connect, so there are fewer links than sets.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)[np.argsort(codes, kind="stable")]
    counts = np.bincount(codes)
    firsts = np.cumsum(counts) - counts
    ends = np.cumsum(sizes)
    group, links = np.arange(len(sets)), []
    for i, (end, size) in enumerate(zip(ends, sizes)):
        own = codes[end - size:end]
        own = own[counts[own] > 1]
        shared = np.bincount(owners[ranges(firsts[own], counts[own])], minlength=len(sets))
        for j in np.flatnonzero(100 * shared >= percent * (size + sizes - shared)):
            if j != i and group[i] != group[j]:
                group[group == group[j]] = group[i]
                links.append((i, int(j)))
    return links


def _confirm(percent: int, size: int):
    def confirm(members: pd.DataFrame) -> pd.DataFrame:
        nodes = members["node"].to_numpy()
        links = link_sets([shingle_set(text, size) for text in members["text"]], percent)
        return pd.DataFrame([(nodes[i], nodes[j]) for i, j in links], columns=["low", "high"], dtype="int64")

    return confirm


def _blocks(clusters: DataFrame, most: int) -> DataFrame:
    """Spread cluster members over comparison groups of about ``most`` documents.

    Small clusters share groups. A large cluster is cut into blocks and each pair
    of its blocks forms a group.
    """
    sizes = clusters.groupBy("component").agg(F.count("*").alias("n"))
    small = clusters.join(sizes, "component")
    bins = clusters.count() // most + 1
    blocks = F.ceil(F.col("n") / most).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    return (small
            .withColumn("blocks", blocks).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("node",
                    F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(bins)))
                    .otherwise(F.col("component")).alias("bin"),
                    F.when(F.col("blocks") == 1, -1).otherwise(F.least("own", "other")).alias("first"),
                    F.when(F.col("blocks") == 1, -1).otherwise(F.greatest("own", "other")).alias("second")))


def near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """Group documents whose shingle sets have at least ``percent`` % in common.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (whether that is the document
    itself). Documents without words stand alone. Rows that share a ``doc_id`` are
    one document. Each row without a ``doc_id`` is a document of its own that comes
    after all others. If it stands alone, its ``component_id`` is null; a group of only
    such rows has a number near the largest long.
    """
    texts = with_owner(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))) \
        .withColumnRenamed("_owner", "owner")
    sketches = saved(texts.mapInArrow(
        _sketches(percent, size), "doc_id long, owner long, n_shingles long, set_id binary, marks binary, keys array<long>"),
        "sketches")
    named = sketches.filter("n_shingles > 0")
    sets = named.groupBy("set_id").agg(F.min("owner").alias("node"), F.first("marks").alias("marks"), F.first("keys").alias("keys"))
    keyed = sets.select("node", F.explode("keys").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("most")).filter("low < most")
    sharing = saved(connected_components(
        keyed.join(hubs, "key").select("low", F.col("node").alias("high"))), "sharing")
    # Always by a shuffle, so that no size of the groups makes them a broadcast.
    near = (sets.select("node", "marks").join(_blocks(sharing, SIGNATURES).hint("merge"), "node")
            .groupBy("bin", "first", "second")
            .applyInPandas(_compare(signature_distance(percent)), "low long, high long"))
    clusters = saved(connected_components(near), "clusters")
    groups = _blocks(clusters, TEXTS)
    links = (texts.drop("doc_id").join(groups.hint("merge"), F.col("owner") == F.col("node"))
             .groupBy("bin", "first", "second")
             .applyInPandas(_confirm(percent, size), "low long, high long"))
    same_id = (named.join(sets.select("set_id", "node"), "set_id").filter("owner <> node")
               .select(F.col("node").alias("low"), F.col("owner").alias("high")).distinct())
    found = connected_components(links.unionAll(same_id))
    return (sketches.select("doc_id", "owner", "n_shingles")
            .join(found, F.col("owner") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
                    F.coalesce(F.col("owner") == F.col("component"), F.lit(True)).alias("kept")))
