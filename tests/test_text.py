"""Tokenising, strict parsing, keyed aggregation, text sinks and user map/reduce."""

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from cellar.functions.text import first_token, parse_int32, split_fields
from cellar.operators import keyed, usercode
from cellar.plans import text_jobs
from cellar.sources.text import read_kv_text, write_kv_text

AWKWARD = ["a\tb", "\ta\tb", "a\t\tb", "a\t", "a b c", "", "\t\t", "k\r", "x\t+7", "x\t007"]


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def test_first_token_and_fields(spark):
    rows = lines(spark, AWKWARD).select(
        "line", first_token("line").alias("tok"), split_fields("line").alias("f")).collect()
    got = {r["line"]: (r["tok"], r["f"]) for r in rows}
    assert got["a\tb"][0] == "a" and got["\ta\tb"][0] == "a"
    assert got["a b c"][0] == "a b c"
    assert got[""][0] is None and got["\t\t"][0] is None
    assert got["k\r"][0] == "k\r"
    assert got["\ta\tb"][1] == ["", "a", "b"]
    assert got["a\t\tb"][1] == ["a", "", "b"]
    assert got["a\t"][1] == ["a"]


@pytest.mark.parametrize("text,value", [
    ("7", 7), ("+7", 7), ("007", 7), ("-2147483648", -2147483648), ("2147483647", 2147483647),
    (" 7", None), ("7 ", None), ("7.0", None), ("", None), ("2147483648", None), ("n/a", None),
    ("７", None), ("7\r", None), ("7\n", None)])
def test_parse_int32(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(parse_int32("t").alias("v")).first()["v"]
    assert got == value


def test_int_mean_truncates_toward_zero_without_overflow(spark):
    rows = ["a\t5", "a\t2", "b\t-5", "b\t-2", "c\t+7", "c\t007", "d\t2147483647", "d\t1", "e\tx", "f"]
    split = keyed.keyed_int_values(lines(spark, rows))
    means = {r["key"]: r["mean"] for r in keyed.int_mean_by_key(split.good).collect()}
    assert means == {"a": 3, "b": -3, "c": 7, "d": 1073741824}
    reasons = sorted(r["reason"] for r in split.rejected.collect())
    assert reasons == ["bad_integer", "missing_field"]


def test_counts_distinct_and_collect(spark):
    fav = ["b1\tg10\tx", "b2\tg2\tx", "b1\tg2\tx", "b10\tg10\tx", "b1\tg10\tx", "", "\t\t"]
    split = keyed.keyed_by_first_token(lines(spark, fav))
    counts = [tuple(r) for r in keyed.sort_by_key(keyed.count_by_key(split.good)).collect()]
    assert counts == [("b1", 3), ("b10", 1), ("b2", 1)]
    assert split.rejected.count() == 2
    goods = keyed.second_field(lines(spark, fav), out="g").good
    assert sorted(r["g"] for r in keyed.distinct_values(goods, "g").collect()) == ["g10", "g2"]
    pairs = spark.createDataFrame([("a", 1), ("a", 1)], "key string, value int")
    assert keyed.sum_by_key(pairs).first()["total"] == 2
    assert keyed.collect_by_key(pairs).first()["values"] == [1, 1]


def test_text_sink_round_trip_and_refuses_overwrite(spark, tmp_dir):
    df = spark.createDataFrame([("k\r", 1), ("10", 2), ("2", 3)], "key string, n long")
    out = tmp_dir + "/out"
    write_kv_text(df, out, "key", "n")
    back = [tuple(r) for r in read_kv_text(spark, out).collect()]
    assert back == [("10", "2"), ("2", "3"), ("k\r", "1")]
    with pytest.raises(Exception):
        write_kv_text(df, out, "key", "n")


def test_null_keys_are_not_written(spark, tmp_dir):
    df = spark.createDataFrame([(None, 1)], "key string, n long")
    with pytest.raises(Exception):
        write_kv_text(df, tmp_dir + "/out", "key", "n")


def test_reject_budget(spark):
    flagged = spark.createDataFrame([(True,), (False,), (False,)], "bad boolean")
    with pytest.raises(keyed.RejectBudgetExceeded):
        keyed.check_reject_budget(flagged, "bad", 0.05)
    assert keyed.check_reject_budget(flagged, "bad", 0.5) == (3, 1)


def test_partition_sorted_places_each_key_once(spark):
    df = spark.createDataFrame([(f"k{i}", i) for i in range(200)], "key string, n long")
    parts = keyed.partition_sorted(df, "key", 8).withColumn("p", F.spark_partition_id()).collect()
    by_part = {}
    for r in parts:
        by_part.setdefault(r["p"], []).append(r["key"])
    assert sum(len(v) for v in by_part.values()) == 200
    assert all(v == sorted(v) for v in by_part.values())


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="ab \tc\r", max_size=12), max_size=40))
def test_combiner_and_partitioning_do_not_change_word_counts(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    expected = {}
    for t in texts:
        for w in text_jobs._WORD.findall(t):
            expected[w] = expected.get(w, 0) + 1
    for combiner, parts in ((None, 1), (text_jobs.sum_values, 3), (text_jobs.sum_values, 7)):
        out = usercode.map_reduce(df.repartition(parts), text_jobs.word_pairs, text_jobs.sum_values,
                                  "token string, n long", "token string, n long",
                                  combiner=combiner, input_col="line")
        assert {r["token"]: r["n"] for r in out.collect()} == expected


def test_user_reducer_streams_a_hot_key(spark):
    rows = [("hot", i % 7 - 3) for i in range(20000)] + [("cold", -7), ("cold", 0)]
    df = spark.createDataFrame(rows, "key string, value int")
    out = {r["key"]: r["mean"] for r in usercode.reduce_groups(
        df, "key", "value", text_jobs.truncated_mean, "key string, mean long").collect()}
    total = sum(v for k, v in rows if k == "hot")
    assert out == {"hot": int(total / 20000), "cold": -3}


def test_click_mapper_matches_column_rules(spark):
    values = ["k\t+7", "k\t007", "k\t 7", "k\t7.0", "k\t2147483648", "k\t-2147483648", "k", "\t5"]
    python = [p for v in values for p in text_jobs.click_pairs(v)]
    split = keyed.keyed_int_values(lines(spark, values))
    spark_side = [(r["key"], r["value"]) for r in split.good.collect()]
    assert sorted(python) == sorted(spark_side)


def test_goods_interest_from_text_files(spark, tmp_dir):
    import os
    files = {"fav/a": "b1\tg1\tt\nb1\tg1\r\nb2\tg1\nb2\nb3\t\tt\n", "click/x/y": "g1\t5\ng1\t-7\ng2\tx\n\t2147483647\rg3\t1\t9"}
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{tmp_dir}/{name}"), exist_ok=True)
        with open(f"{tmp_dir}/{name}", "w", newline="") as f:
            f.write(text)
    got = text_jobs.goods_interest_report(spark, f"{tmp_dir}/fav", f"{tmp_dir}/click/x")
    assert [tuple(r) for r in got.collect()] == [("", 1, 1, 1, 2147483647), ("g1", 3, 2, 2, -2), ("g3", 0, 0, 1, 1)]


def test_coded_jobs_from_text_files(spark, tmp_dir):
    favourites = ["b2\tg1\tt", "b1\tg2\tt", "b1\tg1\tt", "", "b10"]
    clicks = ["g2\t5", "g2\t-8", "g1\t7", "g1\tx", "g10\t1"]
    for name, lines in (("fav", favourites), ("click", clicks)):
        spark.createDataFrame([(x,) for x in lines], "value string").repartition(3).write.text(f"{tmp_dir}/{name}")
    saved, clicked = (text_jobs.file_lines(spark, f"{tmp_dir}/{name}") for name in ("fav", "click"))
    assert [tuple(r) for r in text_jobs.count_favourites(saved, tmp_dir + "/a").collect()] == [("b1", 2), ("b10", 1), ("b2", 1)]
    assert [tuple(r) for r in text_jobs.mean_clicks(clicked, tmp_dir + "/b").collect()] == [("g1", 7), ("g10", 1), ("g2", -1)]
    assert [r.goods for r in text_jobs.distinct_goods(saved, tmp_dir + "/c").collect()] == ["g1", "g2"]
    assert spark.read.parquet(tmp_dir + "/b/rejected").count() == 1


def test_click_mapper_takes_numbers_of_any_length():
    clicks = text_jobs.click_pairs
    assert clicks("g\t" + "9" * 5000) == () and clicks("g\t-" + "0" * 5000 + "7") == (("g", -7),)
    assert clicks("g\t2147483648") == () and clicks("g\t-2147483648") == (("g", -2**31),) and clicks("g\t+0") == (("g", 0),)


def test_flat_map_combines_in_steps(spark, monkeypatch):
    """One text of a thousand words; the combiner never gets more than the rows held and what it made of those before."""
    monkeypatch.setattr(usercode, "HELD_ROWS", 3)

    def total(key, values):
        values = list(values)
        assert len(values) <= 4
        return [(key, sum(values))]

    texts = spark.createDataFrame([("a b " * 500,), (None,), ("c",)], "text string").coalesce(1)
    for combiner in (total, None):
        pairs = usercode.flat_map(texts, lambda t: ((w, 1) for w in (t or "").split()), "word string, n long", "text", combiner, 1)
        assert {tuple(r) for r in pairs.groupBy("word").sum("n").collect()} == {("a", 500), ("b", 500), ("c", 1)}
