"""Ingest: raw chart rows (all text) to the typed, cleaned chart table.

Steps, all row-local (no shuffle): name the blank first header field
``id``, convert every column by name to its type with the lenient rules of
:mod:`chartlens.functions.casts`, replace null and NaN in numeric columns
with 0, and drop rows whose streams is 0. Rows dropped on the way can be
kept aside with the reason (quarantine), and an audit counts rows before
and after the write by reading the written table back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlens.functions.casts import convert, is_blank
from chartlens.schema import CHART_COLUMNS

RAW_ID = "_c0"


def repair_header(raw: DataFrame) -> DataFrame:
    """Name the blank header field ``id``; it reads back as ``_c`` and its place."""
    blank = [c for i, c in enumerate(raw.columns) if c == f"_c{i}"]
    return raw.withColumnRenamed(blank[0], "id") if blank and "id" not in raw.columns else raw


def cast_to_schema(raw: DataFrame) -> DataFrame:
    """Convert each column by name; column order in the input is free,
    extra columns are dropped and a missing column is an error."""
    df = repair_header(raw)
    missing = [n for n, _ in CHART_COLUMNS if n not in df.columns]
    if missing:
        raise ValueError(f"raw chart rows lack columns {missing}")
    return df.select(*[convert(F.col(n), t).alias(n) for n, t in CHART_COLUMNS])


def fill_numeric_nulls(df: DataFrame, value: int = 0) -> DataFrame:
    """Replace null and NaN with ``value`` in integer and double columns."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DoubleType):
            c = F.when(c.isNull() | F.isnan(c), F.lit(float(value))).otherwise(c)
        elif isinstance(f.dataType, (T.LongType, T.IntegerType)):
            c = F.coalesce(c, F.lit(value).cast(f.dataType))
        out.append(c.alias(f.name))
    return df.select(*out)


def typed_charts(raw: DataFrame) -> DataFrame:
    """The typed, cleaned chart rows (lazy): cast, fill, drop zero streams."""
    return fill_numeric_nulls(cast_to_schema(raw)).filter(F.col("streams") != 0)


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows that :func:`typed_charts` drops, unchanged, with a reason:
    'missing' (streams blank), 'unparsable' (does not convert) or 'zero'."""
    s = F.col("streams")
    parsed = convert(s, T.LongType())
    reason = (
        F.when(is_blank(s), "missing").when(parsed.isNull(), "unparsable").when(parsed == 0, "zero")
    )
    return raw.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def cast_failures(raw: DataFrame) -> DataFrame:
    """Per non-string column: type, blank values, non-blank values that fail
    to convert, and NaN values; one aggregate over the raw rows."""
    df = repair_header(raw)
    typed = [(n, t) for n, t in CHART_COLUMNS if not isinstance(t, T.StringType)]
    aggs = []
    for n, t in typed:
        c = F.col(n)
        v = convert(c, t)
        aggs += [
            F.count(F.when(is_blank(c), F.lit(1))).alias(f"m_{n}"),
            F.count(F.when(~is_blank(c) & v.isNull(), F.lit(1))).alias(f"f_{n}"),
            (F.count(F.when(F.isnan(v), F.lit(1))) if isinstance(t, T.DoubleType) else F.lit(0).cast("bigint")).alias(f"n_{n}"),
        ]
    one = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("column"), F.lit(t.simpleString()).alias("type"),
                    F.col(f"m_{n}").alias("missing"), F.col(f"f_{n}").alias("failures"), F.col(f"n_{n}").alias("nan"),
                )
                for n, t in typed
            ]
        )
    )
    return one.select(rows.alias("r")).select("r.*")


@dataclass
class IngestResult:
    """What an ingest run wrote and what it saw."""

    table: DataFrame
    audit: DataFrame
    quarantine: DataFrame | None


def audit(raw: DataFrame, written: DataFrame) -> DataFrame:
    """One row: raw rows, rows in the written table, dropped rows, and raw
    rows that repeat an earlier row exactly."""
    written_rows = written.agg(F.count(F.lit(1))).scalar()
    distinct_rows = raw.distinct().agg(F.count(F.lit(1))).scalar()
    r = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    r = r.withColumn("written_rows", written_rows).withColumn("_distinct", distinct_rows)
    return r.select(
        "raw_rows",
        "written_rows",
        (F.col("raw_rows") - F.col("written_rows")).alias("dropped_rows"),
        (F.col("raw_rows") - F.col("_distinct")).alias("repeated_rows"),
    )


def ingest_charts(
    raw: DataFrame, table_path: str, quarantine_path: str | None = None, report: bool = True
) -> IngestResult:
    """Convert ``raw`` and overwrite the Parquet chart table at ``table_path``
    (and the dropped rows at ``quarantine_path``), then read it back. With
    ``report``, the raw and written row counts and five sample rows before
    and after conversion are printed; the full audit is returned lazily."""
    spark = raw.sparkSession
    seen = Observation()
    typed_charts(raw.observe(seen, F.count(F.lit(1)).alias("rows"))).write.mode("overwrite").parquet(table_path)
    q = None
    if quarantine_path:
        quarantine(raw).write.mode("overwrite").parquet(quarantine_path)
        q = spark.read.parquet(quarantine_path)
    table = spark.read.parquet(table_path)
    if report:
        print(f"ingest: {seen.get['rows']} raw rows, {table.count()} written rows; samples of both:")
        repair_header(raw).show(5)
        table.show(5)
    return IngestResult(table=table, audit=audit(raw, table), quarantine=q)


def write_by_year(charts: DataFrame, path: str) -> DataFrame:
    """Overwrite the chart table at ``path``, partitioned by the calendar year
    of ``date``, and read it back; rows without a date keep a null year.

    Rows are dealt by ranges of their date, so a large year is spread over
    many tasks and each task writes to few folders."""
    dated = charts.withColumn("year", F.year("date"))
    ranged = dated.repartitionByRange("year", "date", "region", "chart")
    ranged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("year").parquet(path)
    return charts.sparkSession.read.schema(dated.schema).parquet(path)


# Reference SQL (DuckDB) of the ingest rules over the chart_raw view.
def _duck_trim(x: str) -> str:
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _duck_convert(x: str, dtype: T.DataType) -> str:
    t = _duck_trim(x)
    if isinstance(dtype, T.LongType):
        return (
            f"CASE WHEN regexp_full_match({t}, '[+-]?\\d*(\\.\\d*)?') AND regexp_matches({t}, '[0-9.]') "
            f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?)', 1) || '0' || regexp_extract({t}, '^[+-]?(\\d*)', 1) AS BIGINT) END"
        )
    if isinstance(dtype, T.DoubleType):
        return (
            f"CASE WHEN lower({t}) = 'nan' THEN CAST('NaN' AS DOUBLE) "
            f"WHEN regexp_full_match({t}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') THEN TRY_CAST({t} AS DOUBLE) END"
        )
    if isinstance(dtype, T.BooleanType):
        return (
            f"CASE WHEN lower({t}) IN ('true', 't', 'yes', 'y', '1') THEN true "
            f"WHEN lower({t}) IN ('false', 'f', 'no', 'n', '0') THEN false END"
        )
    if isinstance(dtype, T.DateType):
        return (
            f"CASE WHEN regexp_full_match({t}, '\\d{{4}}(-\\d{{2}}(-\\d{{2}})?)?') THEN TRY_CAST(CASE length({t}) "
            f"WHEN 4 THEN {t} || '-01-01' WHEN 7 THEN {t} || '-01' ELSE {t} END AS DATE) END"
        )
    return x


def _duck_filled(x: str, dtype: T.DataType) -> str:
    v = _duck_convert(x, dtype)
    if isinstance(dtype, T.DoubleType):
        return f"(CASE WHEN ({v}) IS NULL OR isnan({v}) THEN CAST(0 AS DOUBLE) ELSE {v} END)"
    if isinstance(dtype, T.LongType):
        return f"coalesce({v}, CAST(0 AS BIGINT))"
    return v


def _raw_name(n: str) -> str:
    return RAW_ID if n == "id" else n


_TYPED_SELECT = ", ".join(f"{_duck_filled(_raw_name(n), t)} AS {n}" for n, t in CHART_COLUMNS)

INGEST_CHARTS_SQL = f"SELECT * FROM (SELECT {_TYPED_SELECT} FROM chart_raw) WHERE streams <> 0"

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT * FROM (SELECT *, CASE WHEN streams IS NULL OR {_duck_trim('streams')} = '' THEN 'missing'
                              WHEN ({_duck_convert('streams', T.LongType())}) IS NULL THEN 'unparsable'
                              WHEN ({_duck_convert('streams', T.LongType())}) = 0 THEN 'zero' END AS reason
               FROM chart_raw) WHERE reason IS NOT NULL"""

INGEST_AUDIT_SQL = f"""
SELECT count(*) AS raw_rows, (SELECT count(*) FROM ({INGEST_CHARTS_SQL})) AS written_rows,
       count(*) - (SELECT count(*) FROM ({INGEST_CHARTS_SQL})) AS dropped_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chart_raw)) AS repeated_rows
FROM chart_raw"""


def _failures_sql() -> str:
    parts = []
    for n, t in CHART_COLUMNS:
        if isinstance(t, T.StringType):
            continue
        raw = _raw_name(n)
        v = _duck_convert(raw, t)
        blank = f"({raw} IS NULL OR {_duck_trim(raw)} = '')"
        nan = f"count(*) FILTER (WHERE isnan({v}))" if isinstance(t, T.DoubleType) else "CAST(0 AS BIGINT)"
        parts.append(
            f"SELECT '{n}' AS column, '{t.simpleString()}' AS type, count(*) FILTER (WHERE {blank}) AS missing, "
            f"count(*) FILTER (WHERE NOT {blank} AND ({v}) IS NULL) AS failures, {nan} AS nan FROM chart_raw"
        )
    return " UNION ALL ".join(parts)


RAW_CAST_FAILURES_SQL = _failures_sql()
