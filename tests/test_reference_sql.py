"""Each query against its reference SQL run by DuckDB on the same tables."""

import pytest

from chartlens import jobs
from chartlens.plans import chart_stats, clusters, countries, hits, taste
from chartlens.sources import ingest
from conftest import assert_same

# Exact where no two rows tie on the ordering key; the odd tables hold
# such ties on purpose (rows that are interchangeable by definition).
TIE_SENSITIVE = {
    "preview_rows": (jobs.preview_rows, chart_stats.PREVIEW_ROWS_SQL),
    "taste_similarity_approx": (jobs.taste_similarity_approx, taste.TASTE_SIMILARITY_EXACT_SQL),
}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_ingest_matches_sql(spark, request, which):
    """Dates compared as day numbers: the raw text holds year 0."""
    from pyspark.sql import functions as F

    small_dir = request.getfixturevalue(which)
    df = jobs.ingest_charts(spark, small_dir)
    raw_types = df.dtypes
    df = df.select(*[F.unix_date(c).alias(c) if t == "date" else F.col(c) for c, t in df.dtypes])
    cols = ", ".join(
        f"CAST(\"{c}\" - DATE '1970-01-01' AS INTEGER) AS \"{c}\"" if t == "date" else f'"{c}"'
        for c, t in raw_types
    )
    assert_same(df, f"SELECT {cols} FROM ({ingest.INGEST_CHARTS_SQL})", small_dir)
