"""Key ranges, clustered writes, compaction and approximate key statistics."""

import glob
import math
import os

import pandas as pd
from pyspark.sql import functions as F
from cellar.sources.layout import compact_files, dataset_bytes, read_sorted_table, write_sorted_table

SCHEMA = "row_key string, family string, qualifier string, ts bigint, seq bigint, op string, value string"


def cell_rows():
    rows, seq = [], 0
    for i in range(60):
        key = f"k{i:03d}"
        for j in range(1 + (i % 4) + (40 if i == 7 else 0)):
            seq += 1
            rows.append((key, ["info", "stat"][j % 2], f"q{j}", seq, seq, "put", "v" * (i % 9)))
    rows.append(("ké", "info", None, 1, 0, "del_family", None))
    return rows


def test_sorted_write_clusters_keys(spark, tmp_dir):
    rows = cell_rows() + cell_rows()[:5]
    cells = spark.createDataFrame(rows, SCHEMA)
    out = tmp_dir + "/sorted"
    write_sorted_table(cells, out, n_files=4)
    back = read_sorted_table(spark, out, cells.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    folders = glob.glob(out + "/in_family=*")
    assert len(folders) == cells.select("family").distinct().count()
    for fam_dir in folders:
        spans = []
        for f in glob.glob(fam_dir + "/*.parquet"):
            keys = pd.read_parquet(f)["row_key"].tolist()
            assert keys == sorted(keys, key=lambda s: s.encode())
            spans.append((min(keys, key=lambda s: s.encode()), max(keys, key=lambda s: s.encode())))
        spans.sort(key=lambda s: s[0].encode())
        assert all(a[1].encode() < b[0].encode() for a, b in zip(spans, spans[1:]))


def rows_scanned(df):
    """Rows that the file scan of a collected query gave out."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    while plan.children().size():
        plan = plan.children().head()
    plan = plan.executedPlan() if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec" else plan
    return plan.metrics().get("numOutputRows").get().value()


def test_sorted_table_keeps_odd_families_and_skips_absent_keys(spark, tmp_dir):
    schema = "row_key string, family string, seq long"
    odd = spark.createDataFrame([(f"k{i:05d}", f, i) for i in range(0, 4000, 2) for f in ("", "a/b", "01")] + [("n", None, 1)], schema)
    write_sorted_table(odd, tmp_dir + "/sorted", n_files=1)
    back = read_sorted_table(spark, tmp_dir + "/sorted", odd.schema)
    assert back.exceptAll(odd).isEmpty() and odd.exceptAll(back).isEmpty()
    one = read_sorted_table(spark, tmp_dir + "/sorted", odd.schema, ["", "01"])
    assert {r.family for r in one.select("family").distinct().collect()} == {"", "01"}


def test_lookups_of_absent_keys_read_nothing(spark, tmp_dir):
    # Too many long keys for a dictionary, which would skip absent keys too.
    cells = spark.range(60_000).select(F.format_string("k%040d", F.col("id") * 2).alias("row_key"), F.lit("f").alias("family"))
    write_sorted_table(cells, tmp_dir + "/sorted", n_files=1)
    cells.repartitionByRange(1, "row_key").sortWithinPartitions("row_key").write.parquet(tmp_dir + "/plain")
    key = lambda i: F.col("row_key") == f"k{i:040d}"
    filtered = read_sorted_table(spark, tmp_dir + "/sorted", cells.schema)
    assert rows_scanned(filtered.where(key(60_000))) > 0 and rows_scanned(filtered.where(key(60_001))) == 0
    assert rows_scanned(spark.read.parquet(tmp_dir + "/plain").where(key(60_001))) > 0


def test_compaction_keeps_rows(spark, tmp_dir):
    df = spark.createDataFrame([(f"/f{i % 3}", i, f"line {i}\r") for i in range(3000)] * 2,
                               "src_file string, line_no long, line string")
    src, dst = tmp_dir + "/small", tmp_dir + "/big"
    df.write.option("maxRecordsPerFile", 100).parquet(src)
    before = len(glob.glob(src + "/*.parquet"))
    n = compact_files(spark, src, dst, target_bytes=max(1, dataset_bytes(spark, src) // 2))
    after = len(glob.glob(dst + "/*.parquet"))
    assert before >= 60 and after <= n + 1 and n <= 3
    assert sorted(map(tuple, spark.read.parquet(dst).collect())) == sorted(map(tuple, df.collect()))
    assert len(glob.glob(src + "/*.parquet")) == before and os.path.isdir(src)
