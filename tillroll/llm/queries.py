"""The document operators applied to whole tables, one function of ``(spark, folder)`` each.

``folder`` holds the Parquet tables ``documents``, ``pages`` and ``embeddings``.
Vocabulary files come from the folder that the environment variable
``TOKENIZER_DIR`` names, unless ``vocabularies`` names another.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    byte_bpe, language, line_dedup, near_duplicates, neighbours, packing, periodic_runs, quality, secrets, sharding,
    url_filters, vector_codes,
)
from tillroll.llm.tables import saved, table

# Host and path beginning of each rule, and what it decides.
URL_RULES = (
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
)
SHARDS = tuple(f"shard-{number:03d}" for number in range(256))


def _vocabulary(name: str, vocabularies: str | None) -> bytes:
    with open(os.path.join(vocabularies or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the URL rules and the hosts listed as spam."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filters.judge_urls(pages, rules, url_filters.spam_hosts(pages)).select(
        "page_id", "host", "path", "rule", "verdict", "listed")


def held_out() -> Column:
    """Documents that the language model never learns from: a third, by the CRC-32 of their id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model fitted on the labelled documents not held out."""
    docs = table(spark, folder, "documents")
    model = language.fit(docs, F.col("doc_id").isNotNull() & ~held_out())
    return language.identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document."""
    docs = table(spark, folder, "documents")
    return sharding.assign_shards(docs, ["doc_id"], list(SHARDS)).select("doc_id", "slot", "shard")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the quality rules keep it."""
    judged = quality.judge_quality(table(spark, folder, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"))


def packed_sequences(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """All documents packed into windows of 1,024 tokens."""
    vocabulary = _vocabulary("byte_bpe_50k.json", vocabularies).decode("utf-8")
    return packing.pack(table(spark, folder, "documents"), vocabulary).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines that repeat earlier ones."""
    return line_dedup.dedup_lines(table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    vocabulary = _vocabulary("byte_bpe_multi_50k.tiktoken", vocabularies)
    tokens = byte_bpe.decode(byte_bpe.encode(table(spark, folder, "documents"), vocabulary), vocabulary)
    return tokens.select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, counted and listed."""
    found = secrets.scan(table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    kinds = F.transform("secrets", lambda s: s["kind"])
    of_kind = {kind: (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long")
               for kind in ("assign", "access", "hex")}
    base = _joined(F.filter("secrets", lambda s: s["kind"].isin(*of_kind)))
    return found.select("doc_id", *(n.alias(f"n_{kind}") for kind, n in of_kind.items()),
                        F.sha2(base, 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), percent=85)


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest passage that repeats itself in each of ``docs``, and digests of all such runs.

    Of equally long runs the one that starts first counts, then the one with the smaller period.
    """
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text")).drop("text")
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("best", best)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector as 16 bytes, with its error, that of its label, and a digest of the codebooks."""
    vectors = table(spark, folder, "embeddings")
    books = vector_codes.fit(vectors)
    coded = saved(vector_codes.compress(vectors, books), "vector-codes")
    errors = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(books.digest() if books else None).alias("codebooks_sha256"))
