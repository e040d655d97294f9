"""Language identification: sparse multinomial logistic regression on character n-grams.

Texts become hashed counts of their one to three letter sequences, weighted by
inverse document frequency over all documents that may be learned from, and scaled
to length one. The weights are fitted by follow-the-regularised-leader with an
elastic-net penalty, which leaves most of them at zero. Shards of a bounded,
stratified sample are fitted side by side and averaged. A temperature, fitted on
sampled documents left out of training, turns the outputs into calibrated
probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import one_by_one

BUCKET_BITS = 15
NOT_LETTERS = re.compile(r"[\W\d_]+")
SLICE = 1 << 20
UNKNOWN = "und"


@dataclass(frozen=True)
class Settings:
    """How the classifier is fitted.

    ``per_language`` bounds the sample (the expected number of documents per
    language) and is the only part of the fit that doesn't cover all documents.
    """

    per_language: int = 3000
    shards: int = 4
    epochs: int = 3
    rate: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.002


@dataclass(frozen=True)
class Model:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def outputs(self, text: str) -> np.ndarray:
        counts = ngram_counts(text)
        return features(counts, self.idf) @ self.weights[np.flatnonzero(counts)]


def ngram_counts(text: str) -> np.ndarray:
    """Hashed counts of the letter sequences of length one to three of the whole text.

    Other characters count as one space each run, so digits and symbols tell nothing.
    """
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for start in range(0, len(text), SLICE):
        letters = f" {NOT_LETTERS.sub(' ', text[start:start + SLICE].lower())} "
        codes = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), np.uint32)
        total = np.full(len(codes), 0x27D4EB2F, np.uint32)
        for place, factor in enumerate((0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)):
            total = total[:len(codes) - place] + codes[place:] * np.uint32(factor)
            mixed = (total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            counts += np.bincount(mixed >> np.uint32(32 - BUCKET_BITS), minlength=len(counts))
    return counts


def features(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF values of the buckets that occur, with length one."""
    used = np.flatnonzero(counts)
    values = np.log1p(counts[used]) * idf[used]
    return values / max(np.sqrt(values @ values), 1e-12)


def probabilities(outputs: np.ndarray) -> np.ndarray:
    powers = np.exp(outputs - outputs.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int,
                how: Settings) -> np.ndarray:
    """Weights (bucket, class) by FTRL-proximal steps over the texts in the given order.

    ``rows`` holds each text's buckets and their TF-IDF values.
    """
    leader = np.zeros((1 << BUCKET_BITS, classes))
    squares = np.zeros_like(leader)

    def weights(rows) -> np.ndarray:
        shrunk = np.sign(leader[rows]) * np.maximum(np.abs(leader[rows]) - how.l1, 0)
        return -shrunk / ((how.beta + np.sqrt(squares[rows])) / how.rate + how.l2)

    for _ in range(how.epochs):
        for (used, values), label in zip(rows, labels):
            now = weights(used)
            error = probabilities(values @ now)
            error[label] -= 1
            slope = np.outer(values, error)
            step = (np.sqrt(squares[used] + slope**2) - np.sqrt(squares[used])) / how.rate
            leader[used] += slope - step * now
            squares[used] += slope**2
    return weights(slice(None))


def _document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many documents each bucket occurs; the last entry counts the documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << BUCKET_BITS) + 1, np.int64)
        for batch in one_by_one(batches):
            for text in batch.column(0):
                total[:-1] += ngram_counts(text.as_py()) > 0
                total[-1] += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = np.zeros((1 << BUCKET_BITS) + 1)
    for bucket, n in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        found[bucket] = n
    return found


def fit(docs: DataFrame, may_learn: Column, how: Settings = Settings()) -> Model | None:
    """Fit a model on the rows of ``docs (doc_id, text, lang)`` where ``may_learn`` holds.

    Rows without text or language are left out. Returns None if none is left.
    """
    known = docs.filter(may_learn & F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    sizes = dict(known.groupBy("lang").count().collect())
    if not sizes:
        return None
    languages = sorted(sizes)
    frequencies = _document_frequencies(known.select("text"))
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1

    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) / float(1 << 40)
    share = F.coalesce(*(F.when(F.col("lang") == name, min(1.0, how.per_language / n)) for name, n in sizes.items()))
    label = F.coalesce(*(F.when(F.col("lang") == name, i) for i, name in enumerate(languages)))
    part = F.pmod(F.hash("text", F.lit("part")), F.lit(10 * how.shards))
    sample = known.filter(chance < share).select("text", label.alias("label"), part.alias("part"))

    # A text's n-grams take at most 192 KB, however long it is, so a shard's memory is bounded.
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in one_by_one(batches):
            buckets, values = [], []
            for text in batch.column("text"):
                counts = ngram_counts(text.as_py())
                buckets.append(np.flatnonzero(counts).astype(np.uint16).tobytes())
                values.append(features(counts, idf).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("part"), batch.column("label"), pa.array(buckets, pa.binary()), pa.array(values, pa.binary())],
                names=["part", "label", "buckets", "values"])

    def train(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sample(frac=1, random_state=1)
        rows = [(np.frombuffer(buckets, np.uint16), np.frombuffer(values, np.float32))
                for buckets, values in zip(shard["buckets"], shard["values"])]
        weights = fit_weights(rows, shard["label"].to_numpy(), len(languages), how)
        return pd.DataFrame({"weights": [weights.astype(np.float32).tobytes()]})

    weighed = sample.filter(F.col("part") >= how.shards).select("part", "label", "text").mapInArrow(
        weigh, "part int, label int, buckets binary, values binary")
    shards = weighed.groupBy(F.pmod("part", F.lit(how.shards)))
    fitted = [np.frombuffer(row[0], np.float32) for row in shards.applyInPandas(train, "weights binary").collect()]
    weights = np.mean(fitted, axis=0) if fitted else np.zeros(len(idf) * len(languages), np.float32)
    model = Model(languages, idf.astype(np.float32), weights.reshape(-1, len(languages)))
    return Model(languages, model.idf, model.weights, _temperature(sample.filter(F.col("part") < how.shards), model))


def _temperature(held_back: DataFrame, model: Model) -> float:
    """The temperature under which the labels of sampled, untrained documents are most likely."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in one_by_one(batches):
            outputs = [model.outputs(text.as_py()).tolist() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(outputs, pa.list_(pa.float64()))], names=["label", "outputs"])

    rows = held_back.select("label", "text").mapInArrow(run, "label int, outputs array<double>").collect()
    if not rows:
        return 1.0
    labels = np.array([row.label for row in rows])
    outputs = np.array([row.outputs for row in rows])
    choices = np.geomspace(0.05, 5, 60)
    losses = [-np.log(probabilities(outputs / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) to ``docs``, from ``text`` alone.

    Columns of those names are replaced. A text that is null or has no letter, or
    any text if there is no model, gets ``und`` with score 0.
    """
    docs = docs.drop("lang_pred", "score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in one_by_one(batches):
            names, scores = [], []
            for text in (value.as_py() for value in batch.column("text")):
                if model is None or not has_letter(text):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                chances = probabilities(model.outputs(text) / model.temperature)
                names.append(model.languages[int(chances.argmax())])
                scores.append(float(chances.max()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, f"{fields}, lang_pred string, score double")
