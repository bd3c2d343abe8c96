"""Strict JSON, key order and types of what is read back, pruned time ranges, and medians of tied values."""

import contextlib
import io

from pyspark.sql import functions as F

from cellar.functions import json as J
from cellar.operators import attempts, cells
from cellar.sources.layout import read_sorted_table, write_sorted_table
from cellar.sources.text import read_kv_text, write_kv_text

CELLS = "row_key string, family string, qualifier string, ts long, seq long, op string, value string"


def test_only_one_object_is_a_document(spark):
    bodies = ['{"a":1}', ' {"a":[1,2]} ', '{"a":1} xx', '{"a":1}{"b":2}', '{"a":1},', '{"a":1},{"b":2}', "[1]", "{", "", None]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, b string")
    assert {r.i for r in df.where(J.is_json_object_text(F.col("b"))).collect()} == {0, 1}


def test_numbers_written_with_decimals_are_no_integers(spark):
    texts = ["85", "85.0", "100.0", "8.5", "9223372036854775807", "9223372036854775808", "-3", "1e2"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.k for r in df.select("t", J.json_type(F.parse_json("t")).alias("k")).collect()}
    assert {t for t, k in got.items() if k == "integer"} == {"85", "9223372036854775807", "9223372036854775808", "-3"}
    assert set(got.values()) == {"integer", "number"}


def test_text_read_back_in_key_order(spark, tmp_dir):
    df = spark.range(2000).select(F.format_string("k%05d", F.col("id") * 7919 % 2000).alias("k"), F.lit(1).alias("n"))
    write_kv_text(df.repartition(5), tmp_dir + "/out", "k", "n")
    keys = [r.key for r in read_kv_text(spark, tmp_dir + "/out", "key", "n").orderBy("key").collect()]
    assert keys == sorted(keys) and len(keys) == 2000


def test_family_names_of_digits_stay_text(spark, tmp_dir):
    df = spark.createDataFrame([("r", "01", "q", 1, 1, "put", "v")], CELLS)
    write_sorted_table(df, tmp_dir + "/cells")
    assert read_sorted_table(spark, tmp_dir + "/cells", df.schema).first().family == "01"


def test_markers_hide_cells_without_a_qualifier(spark):
    log = [("r", "f", None, 5, 1, "put", "old"), ("r", "f", None, 7, 2, "put", "new"), ("r", "f", None, 7, 3, "del_version", None),
           ("s", "f", None, 5, 4, "put", "x"), ("s", "f", None, 9, 5, "del_column", None), ("t", "f", "", 5, 6, "put", "kept")]
    got = {(r.row_key, r.value) for r in cells.latest_cells(spark.createDataFrame(log, CELLS), now=10).collect()}
    assert got == {("r", "old"), ("t", "kept")}


def test_time_range_reaches_the_scan_but_not_the_markers(spark, tmp_dir):
    log = [("r", "f", "q", 5, 1, "put", "a"), ("r", "f", "q", 50, 2, "del_column", None), ("s", "f", "q", 6, 3, "put", "b")]
    spark.createDataFrame(log, CELLS).write.parquet(tmp_dir + "/log")
    got = cells.scan_time_range(spark.read.parquet(tmp_dir + "/log"), 1, 10, now=100)
    assert [r.row_key for r in got.collect()] == ["s"]
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        got.explain("formatted")
    assert any("GreaterThanOrEqual(ts,1)" in line for line in plan.getvalue().splitlines() if "PushedFilters" in line)


def test_median_of_tied_values(spark):
    df = spark.range(100_000).select(F.lit("a").alias("k"), F.lit(7.0).alias("v")).unionByName(
        spark.createDataFrame([("b", 1.0), ("b", 2.0), ("b", 4.0), ("b", 9.0), ("c", 3.0)], "k string, v double"))
    assert {r.k: r.median for r in attempts.exact_median(df, ["k"], "v").collect()} == {"a": 7.0, "b": 3.0, "c": 3.0}
