"""Document queries and patch merging on small hand-built collections."""

import datetime as dt
import json

from pyspark.sql import functions as F

from cellar.functions import json as J
from cellar.operators import documents as D

T = [dt.datetime(2026, 11, 2, h, tzinfo=dt.timezone.utc) for h in range(5)]
PATCHES = "patch_id bigint, doc_id string, mode string, issued timestamp, body string"


def collection(spark, docs):
    df = spark.createDataFrame([(k, v) for k, v in docs.items()], "doc_id string, body string")
    return df.select("doc_id", F.parse_json("body").alias("doc"))


def as_json(df):
    return {r["doc_id"]: json.loads(r["j"]) for r in df.select("doc_id", F.to_json("doc").alias("j")).collect()}


DOCS = {"d1": '{"a": 1, "b": {"x": 2}}', "d2": '{"a": "s", "k": [1, 2]}'}
LOG = [
    (1, "d1", "set", T[1], '{"a": 5}'),
    (2, "d1", "replace", T[2], '{"c": 3}'),
    (3, "d1", "set", T[1], '{"b": null}'),
    (4, "d1", "set", T[3], '{"d": [1]}'),
    (5, "d3", "set", T[1], '{"a": 1}'),
    (6, "d4", "replace", T[1], '{"n": 1}'),
    (7, "d4", "set", T[1], '{"m": 2}'),
    (8, "d2", "set", T[2], '{"a": '),  # truncated body, made up for the test
    (9, "d2", "set", T[2], '{"a": null}'),
    (10, "d2", "set", T[2], '[1, 2]'),
]


def test_patch_log_merge(spark):
    docs = collection(spark, DOCS)
    patches = spark.createDataFrame(LOG, PATCHES)
    got = as_json(D.apply_patches(docs, patches))
    assert got == {"d1": {"c": 3, "d": [1]}, "d2": {"a": None, "k": [1, 2]}, "d4": {"n": 1, "m": 2}}
    rejected = sorted(r["patch_id"] for r in D.valid_patches(patches).rejected.collect())
    assert rejected == [8, 10]


def test_replace_and_set_separately(spark):
    docs = collection(spark, DOCS)
    patches = spark.createDataFrame(LOG, PATCHES)
    replaced = {r["doc_id"]: r["source"] for r in D.replace_docs(docs, patches).collect()}
    assert replaced == {"d1": "replaced", "d2": "original", "d4": "inserted"}
    updated = as_json(D.set_fields(docs, patches))
    assert updated == {"d1": {"a": 5, "b": None, "d": [1]}, "d2": {"a": None, "k": [1, 2]}}


def test_find_and_match_arrays(spark):
    docs = collection(spark, {
        "s1": '{"dept": {"name": "cs"}, "courses": [{"score": 90}, {"score": "95"}, {"score": 81.5}]}',
        "s2": '{"dept": "cs", "courses": {"score": 99}}',
        "s3": '{"dept": {"name": "math"}, "courses": [{"score": null}, {"score": 100}]}'})
    found = D.find_docs(docs, J.string_at(F.col("doc"), "$.dept.name") == "cs",
                        {"dept": J.string_at(F.col("doc"), "$.dept.name")})
    assert [tuple(r) for r in found.collect()] == [("s1", "cs")]
    hits = D.match_array(docs, "$.courses", lambda e: J.number_of(J.get(e, "$.score")) > 80,
                         {"score": lambda e: J.number_of(J.get(e, "$.score"))})
    assert {tuple(r) for r in hits.collect()} == {("s1", 0, 90.0), ("s1", 2, 81.5), ("s3", 1, 100.0)}


def test_json_types_and_schema_profile(spark):
    docs = collection(spark, {"p": '{"i": 1, "f": 1.5, "e": 1e3, "s": "x", "n": null, "b": true, '
                                    '"o": {"k": 1}, "a": [1, {"z": "y"}]}',
                              "q": '{"i": "1", "o": "flat"}'})
    got = {(r["path"], r["type"]): r["n"] for r in D.profile_schema(docs).collect()}
    assert got[("i", "integer")] == 1 and got[("i", "string")] == 1
    assert got[("f", "number")] == 1 and got[("e", "number")] == 1
    assert got[("n", "null")] == 1 and got[("b", "boolean")] == 1
    assert got[("o", "object")] == 1 and got[("o", "string")] == 1 and got[("o.k", "integer")] == 1
    assert got[("a", "array")] == 1 and got[("a[]", "integer")] == 1 and got[("a[]", "object")] == 1
    assert got[("a[].z", "string")] == 1


def test_numbers_of_any_length_keep_their_type(spark):
    numbers = {"a": "1" * 42, "b": "12345678901234567890.0", "c": "-" + "9" * 5000, "d": "9223372036854775808", "e": "85.0",
               "f": "1" * 20 + "e2", "g": "7", "h": '"' + "1" * 30 + '"'}
    body = "{" + ", ".join(f'"{k}": {v}, "{k}s": [{v}]' for k, v in numbers.items()) + "}"
    docs = spark.createDataFrame([(body,), ('{"g": 1}',)], "body string").select(J.parse_for_types(F.col("body")).alias("doc"))
    got = {r.path: (r.type, r.n) for r in D.profile_schema(docs).collect() if not r.path.endswith("s")}
    kinds = dict(zip("abcdefgh", ["integer", "number", "integer", "integer", "number", "number", "integer", "string"]))
    assert {k: v[0] for k, v in got.items() if len(k) == 1} == kinds and got["g"] == ("integer", 2)
    assert all(got[f"{k}s[]"] == (kind, 1) for k, kind in kinds.items())


def test_sort_docs_puts_missing_last(spark):
    docs = collection(spark, {"a": '{"year": 2}', "b": '{"year": "3"}', "c": '{"year": 2}', "d": '{"year": 5}'})
    out = D.sort_docs(docs, J.integer_at(F.col("doc"), "$.year"), 3).collect()
    assert [(r["rank"], r["doc_id"], r["year"]) for r in out] == [(1, "d", 5), (2, "a", 2), (3, "c", 2)]


def test_type_drift_between_versions(spark):
    bodies = [("a", 1, '{"x": 1, "y": {"z": [1, "s"]}, "only": 1}'), ("a", 2, '{"y": {"z": [2.0]}, "x": 5}'), ("a", 3, '{"x": 1'),
              ("a", 30, '{"x": null, "y": []}'), ("a", 30, '{"x": null, "y": []}'), ("b", 4, '{"x": "s"}')]
    rows = spark.createDataFrame(bodies, "doc_id string, day int, body string").selectExpr(
        "doc_id", "timestamp_seconds(day * 50000) AS updated", "body")
    got = {(r.path, *r.old_types, "->", *r.new_types) for r in D.type_drift(D.valid_patches(rows).good).collect()}
    assert got == {("y.z[]", "integer", "string", "->", "number"), ("x", "integer", "->", "null"), ("y", "object", "->", "array")}
