"""Shapes of the physical plans that matter at scale."""

import io
from contextlib import redirect_stdout

from chartlens import jobs


def _plan(df, mode="formatted"):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_trends_plan_limits_groups_before_the_shuffle(spark, small_dir):
    plan = _plan(jobs.regional_trends(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "GreaterThanOrEqual(date,2017-01-01)" in plan and "LessThan(date,2022-01-01)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fold_never_runs_per_fact_row(spark, small_dir):
    plan = _plan(jobs.regional_trends(spark, small_dir), "simple")
    for line in plan.splitlines():
        if "FileScan parquet" in line and "chart_entries" in line:
            assert "regexp_replace" not in line and "translate" not in line


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.streams_by_region_year(spark, small_dir))
    schemas = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert schemas and all("af_" not in s and "available_markets" not in s for s in schemas)


def test_cluster_reports_combine_titles_before_the_join(spark, small_dir):
    plan = _plan(jobs.hit_profiles_given_assignment(spark, small_dir), "simple")
    assert "partial_sum" in plan


def test_duplicate_ids_are_counted_without_whole_rows(spark, small_dir):
    plan = _plan(jobs.duplicate_entry_ids(spark, small_dir))
    keys = [line for line in plan.splitlines() if line.startswith("Keys")]
    assert keys and all("available_markets" not in k for k in keys)


def test_rows_are_dealt_before_repeats_are_dropped(spark):
    from chartlens.plans import quality

    rows = spark.createDataFrame([(1, "a", 0.0), (1, "a", -0.0), (1, None, 0.0), (1, None, 0.0), (2, "a", 0.0)], "id int, t string, x double")
    found = quality.dedupe_entries(rows)
    assert found.count() == 3
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.rindex("Exchange")
