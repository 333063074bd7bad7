"""Name folding and the lenient raw-text conversions."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlens.functions.casts import convert
from chartlens.functions.folding import fold_name, fold_python, register_fold_function
from chartlens.functions.markets import market_codes
from chartlens.sources.ingest import quarantine, typed_charts
from chartlens.schema import CHART_COLUMN_NAMES

FOLDS = [
    ("Côte d'Ivoire", "coted'ivoire"),
    ("Viet Nam", "vietnam"),
    ("Türkiye", "turkiye"),
    ("Guinea-Bissau", "guinea-bissau"),
    ("Curaçao", "curacao"),
    ("Cura‡ao", "curaao"),
    ("Łódź", "odz"),
    ("Straße", "strae"),
    ("日本", ""),
    ("Tab\there", "tab\there"),
    (None, None),
]


def test_fold_examples(spark):
    df = spark.createDataFrame([(a,) for a, _ in FOLDS], "name string")
    got = [r[0] for r in df.select(fold_name("name")).collect()]
    assert got == [b for _, b in FOLDS]


def test_fold_sql_function(spark):
    name = register_fold_function(spark)
    got = spark.sql(f"SELECT {name}('São Pelino') AS a, {name}(NULL) AS b").first()
    assert got.a == "saopelino" and got.b is None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_fold_matches_unicodedata(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "name string")
    got = [r[0] for r in df.select(fold_name("name")).collect()]
    assert got == [fold_python(t) for t in texts]
    again = [r[0] for r in df.select(fold_name(fold_name("name"))).collect()]
    assert again == got


INTEGERS = [
    ("123", 123), ("123.0", 123), ("-1.9", -1), ("+7", 7), (" 42 ", 42), (".5", 0), ("0", 0),
    ("1e3", None), ("abc", None), ("1,234", None), ("9223372036854775808", None), ("", None), ("+", None), (None, None),
]


def test_integer_conversion(spark):
    df = spark.createDataFrame([(a,) for a, _ in INTEGERS], "v string")
    got = [r[0] for r in df.select(convert(F.col("v"), T.LongType())).collect()]
    assert got == [b for _, b in INTEGERS]


def test_other_conversions(spark):
    df = spark.createDataFrame(
        [("0.735", "True", "2017"), ("NaN", "1", "2017-03"), ("1e3", "1.0", "2017-02-30"), ("x", "no", "2019-03-01")],
        "d string, b string, t string",
    )
    rows = df.select(
        convert(F.col("d"), T.DoubleType()).alias("d"), convert(F.col("b"), T.BooleanType()).alias("b"),
        convert(F.col("t"), T.DateType()).alias("t"),
    ).collect()
    assert rows[0].d == 0.735 and rows[0].b is True and rows[0].t == dt.date(2017, 1, 1)
    assert rows[1].d != rows[1].d and rows[1].b is True and rows[1].t == dt.date(2017, 3, 1)
    assert rows[2].d == 1000.0 and rows[2].b is None and rows[2].t is None
    assert rows[3].d is None and rows[3].b is False and rows[3].t == dt.date(2019, 3, 1)


def test_ingest_keeps_and_drops(spark):
    cols = ["_c0"] + CHART_COLUMN_NAMES[1:]

    def raw(streams, energy=None, title="x"):
        row = dict.fromkeys(cols)
        row.update({"_c0": "1", "title": title, "streams": streams, "af_energy": energy})
        return tuple(row[c] for c in cols)

    rows = [raw("123.0", "NaN", 'Hi, "you"'), raw("-1.9"), raw("+7"), raw(None), raw("0"), raw(".5"), raw("abc"), raw("1e3")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    typed = typed_charts(df).collect()
    assert [r.streams for r in typed] == [123, -1, 7]
    assert typed[0].af_energy == 0.0 and typed[0].title == 'Hi, "you"' and typed[0].id == 1
    reasons = sorted(r.reason for r in quarantine(df).collect())
    assert reasons == ["missing", "unparsable", "unparsable", "zero", "zero"]
    assert len(typed) + len(reasons) == len(rows)


def test_market_codes(spark):
    df = spark.createDataFrame([("['AB', 'NA', 'AB']",), ("[]",)], "m string")
    got = [r[0] for r in df.select(F.array_distinct(market_codes("m"))).collect()]
    assert got == [["AB", "NA"], []]


@pytest.mark.parametrize("text", ["", "   "])
def test_blank_integer_is_null(spark, text):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(convert(F.col("v"), T.LongType())).first()[0] is None
