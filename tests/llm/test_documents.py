"""Document operators against plain Python versions, on small made-up rows.

Texts, credentials and addresses in this file are invented for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tillroll.llm import (
    byte_bpe, language, line_dedup, near_duplicates, neighbours, packing, quality, secrets, sharding, url_filters,
)
from tillroll.llm.shingles import word_hashes

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCS = "doc_id long, text string, token_ids string"
WORDS = [f"word{i}" for i in range(400)]


def prose(seed: int, size: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=size))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Ordinary, null, empty, very long, repeated and odd texts."""
    return [prose(1, 300), prose(1, 300), prose(1, 299) + " else", None, "", "  \n\t ", "one two",
            prose(2, 60_000), "a" * 3000, "it's 12 o'clock\r\n  'tis so \U0001f389 été", "日本語の文章" * 50]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)] + [(None, "one two", "x")], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def vocabulary(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def test_bpe_equals_tiktoken_and_decodes_to_the_text(docs, empty, texts):
    content = vocabulary("byte_bpe_multi_50k.tiktoken")
    expected = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=byte_bpe.read_ranks(content), special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, content), content).filter("doc_id IS NOT NULL").collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.tokens, "<u4").tolist() == expected.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert len(rows) == len(texts)
    assert byte_bpe.encode(empty, content).count() == 0


def test_packing_keeps_every_token_once(docs, texts):
    content = vocabulary("byte_bpe_50k.json").decode()
    tokenizer = Tokenizer.from_str(content)
    pieces = packing.pack(docs.filter("doc_id IS NOT NULL"), content).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.tokens), "<u4").tolist()
        assert ids == tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
    filled = pieces.groupby("sequence_id").length.sum()
    assert filled.max() <= 1024 and (filled < 1024).sum() <= docs.rdd.getNumPartitions()


def test_near_duplicates_equal_comparing_all_pairs(spark, empty):
    rows = []
    for i in range(120):
        words = prose(i % 25, 80).split()
        for change in range(random.Random(i).randint(0, 3)):
            words[random.Random(i * 7 + change).randrange(80)] = f"new{i}"
        rows.append((i, " ".join(words), None))
    rows += [(200, None, None), (201, "", None), (202, "Two words", None), (203, "two  WORDS", None), (None, "two words", None)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS), percent=85).collect()

    def shingles(text):
        words = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets = {i: shingles(text) for i, text, _ in rows if i is not None}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == \
        {i: (len(s), group[i]) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_signatures_are_linked_within_the_distance_only():
    pick = np.random.default_rng(4)
    marks = pick.integers(0, 3, (150, near_duplicates.PLACES)).astype(np.uint16)
    marks[50:100] = marks[:50]
    marks[50:100, :6] += 5

    def groups(links):
        own = list(range(len(marks)))
        for i, j in links:
            own = [own[i] if g == own[j] else g for g in own]
        return {tuple(np.flatnonzero(np.array(own) == g)) for g in own}

    near = (marks[:, None] != marks[None]).sum(axis=2) <= 12
    assert groups(near_duplicates.near_signatures(marks, 12)) == groups(np.argwhere(near).tolist())


def test_words_of_a_regular_pattern_differ(spark):
    word = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    mirror = word.translate(str.maketrans("ab", "ba"))
    assert len(set(word_hashes(f"{word} {mirror} {word}").tolist())) == 2
    content = vocabulary("byte_bpe_multi_50k.tiktoken")
    rows = spark.createDataFrame([(1, f"{word} {mirror}"), (2, mirror)], "doc_id long, text string").coalesce(1)
    decoded = {r.doc_id: bytes(r.decoded).decode() for r in byte_bpe.decode(byte_bpe.encode(rows, content), content).collect()}
    assert decoded == {1: f"{word} {mirror}", 2: mirror}


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("crowd", [100, 3])
def test_similar_lines_equal_comparing_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(line_dedup, "CROWD", crowd)
    pick = random.Random(3)
    lines = {"".join(pick.choices("abcd ", k=pick.randint(10, 40))) for _ in range(30)}
    lines |= {"every one of these lines " + "".join(pick.choices("abcd", k=8)) + " ends alike" for _ in range(30)}
    for line in sorted(lines):
        for edits in range(1, 5):
            changed = list(line)
            for _ in range(edits):
                place = pick.randrange(len(changed))
                changed[place:place + pick.randint(0, 1)] = pick.choice(["", "x", "y"])
            lines.add("".join(changed))
    lines = sorted(lines)
    rows = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    found = {tuple(sorted(pair)) for pair in line_dedup.similar_lines(rows, 2).collect()}
    allowed = {i: min(2, len(line) // 15) for i, line in enumerate(lines)}
    assert found == {(i, j) for j in range(len(lines)) for i in range(j)
                     if distance(lines[i], lines[j]) <= min(allowed[i], allowed[j])}


def test_repeated_lines_stay_once(spark, empty):
    long, near, short = "a line that is long enough to count", "a line that is long enough to cuunt", "short"
    rows = [(1, f"{long}\n{short}\n\n{long}\n{short}\n", "x"), (2, f"{short}\n{long}\nown", "x"), (3, near, "x"), (4, None, "x"),
            (5, "shirt", "x")]
    found = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.dedup_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {1: (f"{long}\n{short}\n\n", 2), 2: ("own", 2), 3: ("", 1), 4: (None, 0), 5: ("shirt", 0)}
    assert line_dedup.dedup_lines(empty).count() == 0


def test_lines_with_other_numbers_stay(spark):
    rows = [(i, f"The river level at the bridge was {100 + i} cm that day", "x") for i in range(50)]
    found = line_dedup.dedup_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert all(row.text and row.lines_removed == 0 for row in found)


def test_line_dedup_keeps_columns_of_any_name(spark):
    rows = [(1, "a line", "g", "p", 5, {"k": 1}), (2, "a line", "g", "p", 6, {"k": 2})]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _gone string, _parts string, _owner int, `a.b` map<string, int>")
    found = line_dedup.dedup_lines(docs)
    assert found.columns == [*docs.columns, "lines_removed"]
    assert sorted(tuple(row) for row in found.collect()) == [
        (1, "a line", "g", "p", 5, {"k": 1}, 0), (2, "", "g", "p", 6, {"k": 2}, 1)]


def test_copies_without_ids_go_too(spark):
    text, other = prose(8, 90), prose(9, 90)
    rows = [(None, text, "a"), (None, text, "b"), (None, other, "a"), (None, other, "b"), (7, text, "c"), (None, prose(10, 90), "a")]
    docs = spark.createDataFrame(rows, DOCS)
    expected = sorted([text, other, prose(10, 90)])
    assert sorted(r.text for r in line_dedup.dedup_lines(docs).collect() if r.text) == expected
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == 6 and sum(r.kept for r in found) == 3 and [r.kept for r in found if r.doc_id == 7] == [True]
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r.text for r in left) == expected and 7 in {r.doc_id for r in left}


def test_a_copied_document_leaves_nothing_behind(spark):
    text = "a line that is long enough to count\n\nAll rights reserved.\nshort"
    rows = [(1, text, "x", len(text)), (2, text, "x", len(text)), (3, f"{text}\nown", "x", len(text) + 4)]
    docs = spark.createDataFrame(rows, f"{DOCS}, n_chars long")
    found = corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()
    assert {r.doc_id: r.text.strip() for r in found} == {1: text, 3: "own"}


def test_secrets_and_their_checksums(docs, empty, spark):
    body = "A1b2C3d4E5f6G7h8I9j0K1l2M3n4O5"
    right, wrong = f"ghp_{body}{secrets.checksum_digits(body)}", f"ghp_{body}000000"
    text = f"İ Password = 'hunter2hunter2' token: short AKIAABCDEFGHIJKL12 {'ab12' * 8} {right} {wrong}"
    found = [(kind, text[start:end]) for kind, start, end in secrets.find_secrets(text)]
    assert found == [("assign", "Password = 'hunter2hunter2"), ("access", "AKIAABCDEFGHIJKL12"), ("hex", "ab12" * 8), ("checked", right)]
    clean = secrets.redact(spark.createDataFrame([(1, text, "x")], DOCS)).first().text
    assert clean == f"İ [secret]' token: short [secret] [secret] [secret] {wrong}"
    changed = secrets.redact(docs).exceptAll(docs).collect()
    assert [r.text for r in changed] == ["[secret]"]  # the run of 3,000 letters a is hexadecimal
    assert secrets.scan(empty).count() == 0


def test_quality_counts(docs, texts, empty):
    for row in quality.judge_quality(docs).filter("doc_id IS NOT NULL").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    assert quality.judge_quality(empty).count() == 0


def test_a_long_clean_text_passes_the_quality_rules(spark):
    pick = random.Random(5)
    text = "\n".join(f"the {pick.getrandbits(40):x} of {pick.getrandbits(40):x}" for _ in range(26_000))
    rows = spark.createDataFrame([(1, text, "x")], DOCS)
    assert quality.judge_quality(rows).first().kept


def test_languages_of_held_out_texts(spark, empty):
    def text(letters, seed):
        pick = random.Random(seed)
        return " ".join("".join(pick.choices(letters, k=5)) for _ in range(30))

    rows = [(i, text("abcdefg" if i % 2 else "efghijk", i), "aa" if i % 2 else "bb") for i in range(300)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(labelled, F.col("doc_id") < 200)
    found = language.identify(labelled, model).filter("doc_id >= 200").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 98 and all(0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None, None), (2, "12 !?", None)], "doc_id long, text string, lang string")
    assert {r.lang_pred for r in language.identify(odd, model).collect()} == {"und"}
    assert language.fit(odd, F.lit(True)) is None


def test_nearest_vectors(spark):
    points = np.random.default_rng(2).normal(size=(400, 16))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(1000 + i, points[0].tolist()) for i in range(60)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame, F.col("vec_id") % 20 == 0, k=20).toPandas()
    ids = np.array([i for i, _ in rows[:460]])
    vectors = np.array([v for _, v in rows[:460]])
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[ids == query][0]
        scores[ids == query] = -np.inf
        assert own["rank"].tolist() == list(range(1, 21))
        hits += len(set(own.vec_id) & set(ids[np.lexsort((ids, -scores.round(9)))[:20]]))
    assert found.query_id.nunique() == 23 and hits >= 0.9 * len(found)


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x/1", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(u,) for u in (
        "http://WWW.a.org/x/12?q", "https://a.org/x/2", "http://ba.org/x/1", "http://a.org", "no url", None, "http://pills.com/z")], "url string")
    found = url_filters.judge_urls(pages, rules, url_filters.spam_hosts(pages)).collect()
    assert {r.url: (r.rule, r.verdict) for r in found} == {
        "http://WWW.a.org/x/12?q": ("a.org/x/1", "block"), "https://a.org/x/2": ("org/", "allow"),
        "http://ba.org/x/1": ("org/", "allow"), "http://a.org": (None, "allow"), "no url": (None, "allow"),
        None: (None, "allow"), "http://pills.com/z": (None, "block")}


def test_hosts_of_every_blocked_category(spark):
    blocked = ["m.free-bets.example.net", "bet365.com", "www.adult-x.example.com", "ads-track.example.org", "ad.example.com",
               "cheap-pills.example.com", "casino-win.example.com", "spam-farm.example.org"]
    allowed = ["downloads.example.com", "alphabets.org", "specialist.org", "sussex.example.org", "adult-education.org", "govern.ad",
               "blog.example.com"]
    pages = spark.createDataFrame([(f"https://{host}/a",) for host in blocked + allowed], "url string")
    assert sorted(r.host for r in url_filters.spam_hosts(pages).collect()) == sorted(blocked)


def test_few_slots_move_when_a_shard_leaves(docs):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.lookup_table(names), sharding.lookup_table(names[:-1])
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 0.1 * len(before)
    assert sharding.assign_shards(docs, ["doc_id"], names).count() == docs.count()
