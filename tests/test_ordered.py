"""Carrying values forward, range tables and as-of reads against plain Python."""

import random

from pyspark.sql import functions as F

from cellar.operators import cells
from cellar.operators.ordered import as_of_join, carry_forward


def test_carry_forward_across_parts(spark):
    rng = random.Random(1)
    # One group holds most rows, so that it spans several parts.
    rows = [(rng.choice(["hot"] * 8 + ["a", "z", None]), i, i if rng.random() < 0.05 else None) for i in range(400)]
    got = carry_forward(spark.createDataFrame(rows, "g string, t int, v int").repartition(5), ["g"], ["t"], "v").collect()
    last, expected = {}, []
    for g, t, v in rows:
        last[g] = v if v is not None else last.get(g)
        expected.append((g, t, last[g]))
    assert sorted(map(tuple, got), key=lambda r: r[1]) == expected


def test_as_of_join_takes_the_newest_fact(spark):
    facts = spark.createDataFrame([("a", None, 10, "x"), ("a", None, 20, "y"), ("a", "q", 15, "z")], "k string, q string, t int, v string")
    asked = spark.createDataFrame([("a", None, t) for t in (9, 10, 19, 20, 99)] + [("a", "q", 14), ("b", None, 50)], "k string, q string, at int")
    got = {(r.k, r.q, r.at): r.found and r.found.v for r in as_of_join(asked, facts, ["k", "q"], "at", "t").collect()}
    assert got == {("a", None, 9): None, ("a", None, 10): "x", ("a", None, 19): "x", ("a", None, 20): "y", ("a", None, 99): "y",
                   ("a", "q", 14): None, ("b", None, 50): None}


def test_many_instants_equal_single_snapshots(spark):
    rng = random.Random(2)
    log = spark.createDataFrame(
        [(rng.choice("ab"), "f", rng.choice(["x", "y", None]), rng.randrange(50), i, rng.choice(["put"] * 9 + ["del_version"]), str(i))
         for i in range(120)], "row_key string, family string, qualifier string, ts long, seq long, op string, value string")
    history = cells.versions(cells.visible_puts(log, 99))
    asked = [(k, t) for k in "abc" for t in (0, 7, 25, 60)]
    got = cells.snapshots_at(history, spark.createDataFrame(asked, "row_key string, at long")).collect()
    for key, at in asked:
        one = cells.snapshot_as_of(log, at, 99).where(F.col("row_key") == key).collect()
        assert sorted((r[2:] for r in got if (r.row_key, r["at"]) == (key, at)), key=repr) == sorted((r[1:] for r in one), key=repr)
