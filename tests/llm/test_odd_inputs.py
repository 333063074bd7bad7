"""Inputs that once lost documents or text: look-alike words, unlabelled tables, ids with several texts."""

import hashlib

from pyspark.sql import functions as F

import corpus_pipeline
from chartlens.llm import language, simhash, substrings
from chartlens.llm.samples import in_share


def test_different_words_of_equal_polynomials_stay(spark, tmp_path):
    """Made-up words in which a and b alternate so that any polynomial in 2**64 takes the same value for both."""
    one, other = "a", "b"
    for _ in range(11):
        one, other = one + other, other + one
    texts = {1: f"w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11 w12 {one}", 2: f"w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11 w12 {other}", 3: f"x w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11 w12  {one} y"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r[0]: tuple(r)[1:] for r in substrings.documents_without_repeats(spark, str(tmp_path)).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert found == {1: (13, 0, sha(texts[1])), 2: (13, 0, sha(texts[2])), 3: (15, 13, sha("x y"))}


def test_documents_without_any_language_stay(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    lettered = docs.filter(F.col("text").rlike(r"\p{L}")).count()
    assert corpus_pipeline.known_language(spark, docs, small_dir).count() == lettered > 0


def test_texts_under_one_id_are_told_apart(spark):
    a, b, c = ("one two three four five six", "seven eight nine ten eleven", "twelve thirteen fourteen fifteen")
    docs = spark.createDataFrame([(1, a, "x"), (2, b, "x"), (2, b, "x"), (2, c, "y"), (2, a, "z"), (3, c, "x"), (None, a, "n")], "doc_id long, text string, source string")
    kept = sorted((r.doc_id or 0, r.text) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect())
    assert kept == [(0, a), (1, a), (2, b), (2, c)]
    column = simhash.text_fingerprint()("text")
    both = docs.select("text", column.alias("fp")).distinct().join(simhash.fingerprints(docs).select("fp").distinct(), "fp")
    assert both.count() == 3


def test_shares_are_not_rounded(spark):
    """Of 200,000 rows, a share that no count in a million could state."""
    hashes = sorted((r[0] % 2**64) >> 2 for r in spark.range(200_000).select(F.xxhash64("id")).collect())
    share = (hashes[2] + 10_000) / 2**62
    assert share < 1e-4 and spark.range(200_000).filter(in_share("id", share)).count() == 3


def test_every_language_is_learned_however_common(spark):
    rows = [(i, f"{'the of and' if i % 500 else 'der die das'} w{i % 40}", "en" if i % 500 else "de") for i in range(5000)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), per_language=5)
    assert model.languages == ["de", "en"]
    assert not language.has_letter("Ⓐ1!") and language.has_letter("1é")
