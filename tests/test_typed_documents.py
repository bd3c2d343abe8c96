"""Typed columns and the rest of a document give the document back."""

import json
import os

import pytest
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from cellar.operators.documents import type_documents
from cellar.plans import doc_jobs

EXACT = {"parse_int": lambda t: ("int", t), "parse_float": lambda t: ("float", t)}
SCHEMA = (StructType().add("a", LongType()).add("s", StringType()).add("o", StructType().add("x", StringType()).add("n", LongType()))
          .add("l", ArrayType(StructType().add("n", LongType()))))


def rebuilt(row, schema):
    doc = json.loads(row.rest, **EXACT)
    for name in schema.names:
        if row[name] is not None:
            assert name not in doc
            doc[name] = plain(row[name])
    return doc


def plain(value):
    if isinstance(value, int):
        return ("int", str(value))
    if isinstance(value, list):
        return [plain(v) for v in value]
    if hasattr(value, "asDict"):
        return {k: plain(v) for k, v in value.asDict().items() if v is not None}
    return value


def test_fields_move_only_if_they_fit(spark):
    bodies = {
        1: '{"a": 1, "s": "x", "o": {"x": "y"}, "l": [{"n": 2}, {}]}', 2: '{"a": 1.0, "s": 1, "o": {"x": 1}, "l": [{"n": "2"}]}',
        3: '{"a": 9223372036854775808, "s": null, "o": {"x": "y", "z": 1}, "l": {}, "A": 1}',
        4: ' {"a":-9223372036854775808,"s":"","o":{},"l":[],"":[1.50, 1E5],"é\\"\\n":"\\u00e9 , }"}\n',
        5: '{"a": 1e0, "s": ["x"], "o": {"n": null}, "l": [null], "big": 123456789012345678901234567890123456789012.00}',
        6: '{}', 7: '{"a": 1, "a": 1}', 8: '{"b": {"c": 1, "c": 2}}', 9: '[1]', 10: '{"a": 1} x', 11: '{"a": NaN}', 12: "", 13: None}
    split = type_documents(spark.createDataFrame([*bodies.items()], "i int, body string"), SCHEMA)
    good = {r.i: r for r in split.good.collect()}
    assert set(good) == {1, 2, 3, 4, 5, 6} and {r.i for r in split.rejected.collect()} == {7, 8, 9, 10, 11, 12, 13}
    for i, row in good.items():
        assert rebuilt(row, SCHEMA) == json.loads(bodies[i], **EXACT)
    assert good[1].rest == "{}" and good[1].l[0].n == 2 and good[4].o.x is None
    assert all(good[i][c] is None for i in (2, 3, 5) for c in SCHEMA.names)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_student_documents_come_back_whole(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    newest = {}
    for r in spark.read.parquet(f"{folder}/student_docs.parquet").collect():
        if r.doc_id not in newest or newest[r.doc_id][0] < r.updated:
            newest[r.doc_id] = (r.updated, r.body)
    def once(pairs):
        assert len(dict(pairs)) == len(pairs)
        return dict(pairs)
    expected = {}
    for doc_id, (_, body) in newest.items():
        try:
            doc = json.loads(body, object_pairs_hook=once, **EXACT)
        except (ValueError, AssertionError):
            continue
        if isinstance(doc, dict):
            expected[doc_id] = doc
    got = doc_jobs.type_documents(spark, folder).collect()
    assert {r.doc_id: rebuilt(r, doc_jobs.STUDENT) for r in got} == expected and len(got) == len(expected)
    assert sum(r.age is not None for r in got) == sum(isinstance(d.get("age"), tuple) and d["age"][0] == "int" for d in expected.values())
