"""Rearranged documents against a plain rendering of the same draws."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartlens.llm import fill_in_middle

UNIT = re.compile(r"[ \t\n\v\f\r]*[^ \t\n\v\f\r]+|[ \t\n\v\f\r]+")
#: Invented texts: several bytes per character, white space at either end, marks, null, empty and long ones.
TEXTS = ["one two  three four\n", "é漢 😀😀 z z ñ ", "  \n ", "", None, "a<M>b c", "x", "　a b", "é " * 5000, "no break" * 900]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "kept", 7) for i in range(400)] + [(3, "one id again", "kept", 7), (None, "no id here", None, None)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, form string, label int")


def expected(doc_id, text, by_character):
    text = text or ""
    units = list(text) if by_character else UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    first, middle, last = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(first), len(middle), f"<S>{last}<P>{first}<M>{middle}"
    return len(units), "psm", len(first), len(middle), f"<P>{first}<S>{last}<M>{middle}"


@pytest.mark.parametrize("by_character", [False, True])
def test_outputs_equal_plain_rendering(docs, by_character):
    rows, df = docs
    out = fill_in_middle.rearrange(df, by_character=by_character).withColumn("back", fill_in_middle.restored())
    assert out.columns == ["doc_id", "text", "label", "n_units", "form", "prefix_chars", "middle_chars", "output", "back"]
    found = out.collect()
    key = lambda r: repr(r)
    assert sorted(((r.doc_id, r.text, r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) for r in found), key=key) == sorted(
        ((i, t, *expected(i, t, by_character)) for i, t, *_ in rows), key=key)
    assert all(r.back == (r.text or "") for r in found)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_places_convert_both_ways():
    text = "aé漢😀b" * 50
    places = np.cumsum([0, *(len(c.encode()) for c in text)])
    index = fill_in_middle.CharacterIndex.of(np.frombuffer(text.encode(), np.uint8))
    assert index.chars(places).tolist() == list(range(len(text) + 1))
    assert index.bytes(np.arange(len(text) + 1)).tolist() == places.tolist()


def test_empty_table(docs):
    assert fill_in_middle.rearrange(docs[1].filter(F.lit(False))).count() == 0


def test_document_digests(spark, tmp_path):
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    wanted = {i: (*expected(i, t, False)[:4], sha(expected(i, t, False)[4]), sha(t or "")) for i, t in rows}
    assert {r[0]: tuple(r)[1:] for r in fill_in_middle.document_arrangements(spark, str(tmp_path)).collect()} == wanted
