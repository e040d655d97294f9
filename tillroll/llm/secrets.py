"""Finding secrets in texts: keyword prefilter, anchored patterns, checksum validation.

One Aho-Corasick pass over the lower-cased text finds the keywords that every
pattern begins with; a pattern is only tried where its keyword stands. Access
tokens that carry a checksum of their own are reported only if it is right. Long
hexadecimal runs have no keyword and are searched directly.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import one_by_one

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
# Tokens that end in the CRC-32 of their middle part, as six base-62 digits.
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase

KINDS = ("assign", "access", "hex", "checked")
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
SPANS = "array<struct<kind:string,start:int,end:int>>"


def checksum_digits(body: str) -> str:
    value, digits = zlib.crc32(body.encode("ascii")), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


@lru_cache(maxsize=1)
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret by start, then kind; per kind, spans don't overlap.

    Places are code points. A null or empty text has none.
    """
    if not text:
        return []
    lowered = text.replace("İ", "i").lower()  # the one letter whose lower case is longer
    spans = [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    free = dict.fromkeys(KEYWORDS, 0)  # where the next match of each kind may begin
    for last, (kind, size) in _keywords().iter(lowered):
        start = last + 1 - size
        if start < free[kind]:
            continue
        match = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED}[kind].match(text, start)
        if not match:
            continue
        free[kind] = match.end()
        if kind == "assign" and len(match[2]) < 8 or kind == "access" and len(match[0]) < 16:
            continue
        if kind == "checked" and checksum_digits(match[1]) != match[2]:
            continue
        spans.append((kind, match.start(), match.end()))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def scan(docs: DataFrame) -> DataFrame:
    """Adds ``secrets``, the spans of every text, to all columns of ``docs``.

    A column of that name is replaced. A null text has no secrets.
    """
    docs = docs.drop("secrets")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in one_by_one(batches):
            found = [[dict(zip(("kind", "start", "end"), span)) for span in find_secrets(text.as_py())]
                     for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, kind)], names=[*batch.schema.names, "secrets"])

    return docs.mapInArrow(run, f"{fields}, secrets {SPANS}")


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The columns of ``docs`` with every secret in ``text`` replaced by ``mark``.

    Overlapping spans are replaced together. Texts without secrets stay as they are.
    """
    found = scan(docs)
    start = F.aggregate(
        "secrets", F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
        lambda done, span: F.struct(
            F.when(span["start"] < done["end"], done["text"]).otherwise(F.concat(
                done["text"], F.substring("text", done["end"] + 1, span["start"] - done["end"]), F.lit(mark)))
            .alias("text"),
            F.greatest(done["end"], span["end"]).alias("end")),
        lambda done: F.concat(done["text"], F.expr("text").substr(done["end"] + 1, F.length("text"))))
    clean = F.when(F.size("secrets") > 0, start).otherwise(F.col("text"))
    return found.select(*(clean.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns))
