"""Collocations against counting every phrase of small invented texts."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chartlens.llm import phrases


def expected(rows, min_count, top, max_words=4):
    """The same result by plain counting."""
    f, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\v\f\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for n in range(1, max_words + 1):
                f[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if a >= min_count and len(p) > 1}
        found = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in frequent.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["the", "of", "New", "york", "é", "É", "漢字", "a-b", "x'", "la", "ta", "mo", "zu", "(ri)", "　", "\x1f"]
    texts = ["", None, " .\n", "la " * 500, "one", "zz yy xx ww. " * 40]
    for _ in range(300):
        some = [rng.choice(words[: rng.choice([4, 16])]) + rng.choice([" ", "  ", "\t", " ", ", ", "\n", ". "]) for _ in range(rng.randint(1, 60))]
        texts.append("".join(some))
    return [(rng.choice(["en", "de", None, "und"]), t) for t in texts] + [("en", texts[9])] * 40


@pytest.mark.parametrize(("min_count", "top", "chunk_words"), [(30, 2000, 16), (3, 25, 3)])
def test_collocations_equal_plain_counts(spark, rows, monkeypatch, min_count, top, chunk_words):
    monkeypatch.setattr(phrases, "CHUNK_WORDS", chunk_words)
    monkeypatch.setattr(phrases, "BUCKET_KEYS", 1000)
    monkeypatch.setattr(phrases, "SLICE_BYTES", 5000)
    docs = spark.createDataFrame([(1, *r, 5) for r in rows], "doc_id long, lang string, text string, count int")
    found = phrases.collocations(docs, min_count=min_count, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    wanted = expected(rows, min_count, top)
    assert len(wanted) > 40
    assert sorted(map(tuple, found.collect())) == wanted


def test_chunks_hold_each_phrase_once(spark, rows):
    docs = spark.createDataFrame(rows, "lang string, text string")
    chunks = phrases.parse(docs)
    words = chunks.agg(F.sum(F.col("own") * F.col("count"))).first()[0]
    assert words == sum(len(re.findall(r"[^ \t.,;:!?\n\v\f\r]+", t or "")) for _, t in rows)
    assert chunks.groupBy("lang", "chunk", "own").count().filter("count > 1").count() == 0


def test_score_is_exact_beyond_64_bits(spark, monkeypatch):
    """Counts of a very large corpus, put in place of the counted ones."""
    big = 9_000_000_000_000_000
    made_up = spark.createDataFrame([("en", "a b", 2, big), ("en", "a", 1, big + 1), ("en", "b", 1, big + 4)], "lang string, phrase string, n int, count long")
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: made_up)
    row = phrases.collocations(spark.createDataFrame([("en", "a b")], "lang string, text string")).first()
    assert (row.a, row.l, row.r, row.score) == (big, big + 1, big + 4, 2_000_000 * big // (2 * big + 5))


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
