"""Cleaning a document corpus and packing it for language-model training.

``STAGES`` lists the steps in order. Each takes the documents that the step before
kept; all but the last return the columns of ``documents``. ``run`` applies them to
a folder's ``documents`` table and writes each result to the shared checkpoint
folder, so a failed step never repeats those before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import language, line_dedup, near_duplicates, packing, secrets
from tillroll.llm.tables import saved, table, with_owner

LEAST_LANGUAGE_SCORE = 0.4


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that look like no known language."""
    model = language.fit(docs, F.lit(True))
    judged = language.identify(docs, model)
    if model is None:  # nothing to compare with, so only texts without letters can go
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return judged.filter(F.col("score") >= LEAST_LANGUAGE_SCORE).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines out that an earlier document has, and documents that have nothing else."""
    cleaned = line_dedup.dedup_lines(docs)
    return _with_length(cleaned.filter((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S")).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies, and one of each repeated row."""
    owned = with_owner(docs)
    found = near_duplicates.near_duplicates(owned.select(F.col("_owner").alias("doc_id"), "text"))
    gone = found.filter(~F.col("kept")).select(F.col("doc_id").alias("_owner")).distinct()
    return owned.join(gone, "_owner", "left_anti").select(*docs.columns).distinct()


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts by a mark."""
    return _with_length(secrets.redact(docs))


def pack_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into training windows."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as vocabulary:
        return packing.pack(docs, vocabulary.read())


STAGES = [
    ("language", identify_language),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed training windows of all documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
