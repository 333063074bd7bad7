"""The command line and small readers."""

import os

from chartlens.__main__ import main
from chartlens.sources import tables


def test_command_line_writes_a_job_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "rollup")
    assert main(["title_rollup", small_dir, out]) == 0
    written = spark.read.parquet(out)
    assert written.count() == tables.chart_entries(spark, small_dir).select("title").distinct().count()
    assert "streams" in written.columns


def test_binary_columns_read_as_text(spark, tmp_path):
    path = str(tmp_path / "bin")
    spark.createDataFrame([(bytearray(b"Ab\xc3\xa9"), 1)], "name binary, n int").write.parquet(path)
    df = tables.binary_as_string(spark.read.parquet(path))
    assert dict(df.dtypes)["name"] == "string"
    assert df.first().name == "Abé"
    assert os.path.isdir(path)


def test_report_captions(spark):
    from chartlens.functions.labels import caption_column

    df = spark.createDataFrame([("af_loudness",), ("af_energy",), ("title",), ("duration_ms",)], "field string")
    got = [r[0] for r in df.select(caption_column("field")).collect()]
    assert got == ["Loudness (-60 to 3)", "Energy (0 to 1)", "Title", "Duration (0 to 600000)"]
