"""Queries and updates on document collections: ``(doc_id, doc VARIANT)`` rows.

Updates are expressed as aggregations so that order matters only through
``(issued, patch_id)`` keys: per document the latest replacement wins, and
per (document, field) the latest ``set`` after that replacement wins. A hot
document with many patches is combined on the map side, never folded in one
task.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellar.functions import json as J
from cellar.operators.keyed import Split
from cellar.session import materialize

_EMPTY_FIELDS = "map<string,variant>"


def valid_patches(patches: DataFrame, body_col: str = "body") -> Split:
    """Patches whose body is a JSON object; others rejected with ``invalid_json``."""
    ok = J.is_json_object_text(F.col(body_col))
    return Split(good=patches.filter(ok),
                 rejected=patches.filter(~ok).withColumn("reason", F.lit("invalid_json")))


def find_docs(docs: DataFrame, predicate: Column, fields: dict[str, Column]) -> DataFrame:
    """Documents matching ``predicate``, projected to ``doc_id`` and ``fields``."""
    return docs.filter(predicate).select("doc_id", *[c.alias(n) for n, c in fields.items()])


def match_array(docs: DataFrame, path: str, element_filter, fields: dict[str, "callable"]) -> DataFrame:
    """One row per array element at ``path`` passing ``element_filter``.

    ``element_filter`` and each value of ``fields`` are functions of the
    element (a VARIANT Column); ``pos`` is the 0-based index in the array.
    """
    exploded = docs.select("doc_id", F.posexplode(J.elements_of(J.get(F.col("doc"), path))).alias("pos", "_e"))
    return (exploded.filter(element_filter(F.col("_e")))
            .select("doc_id", F.col("pos").cast("int").alias("pos"),
                    *[fn(F.col("_e")).alias(n) for n, fn in fields.items()]))


def _patch_key() -> Column:
    return F.struct("issued", "patch_id")


def set_field_rows(patches: DataFrame) -> DataFrame:
    """``(doc_id, field, value, key)`` for every top-level field of every set patch."""
    return (patches.filter(F.col("mode") == "set")
            .select("doc_id", _patch_key().alias("key"),
                    F.explode(J.fields_of(F.parse_json("body"))).alias("field", "value")))


def _winning_fields(fields: DataFrame) -> DataFrame:
    """Per document the latest value of every field, as one ``map<string, variant>``."""
    latest = fields.groupBy("doc_id", "field").agg(F.max_by("value", "key").alias("value"))
    return latest.groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("_set"))


def _merge(doc: Column, updates: Column) -> Column:
    """``doc`` with the fields in ``updates`` replaced whole; other fields kept."""
    base = F.coalesce(J.fields_of(doc), F.create_map().cast(_EMPTY_FIELDS))
    kept = F.map_filter(base, lambda k, v: ~F.array_contains(F.map_keys(updates), k))
    return F.to_variant_object(F.map_concat(kept, updates))


def latest_replacements(patches: DataFrame) -> DataFrame:
    return (patches.filter(F.col("mode") == "replace").groupBy("doc_id")
            .agg(F.max(_patch_key()).alias("rkey"), F.max_by("body", _patch_key()).alias("rbody")))


def replace_docs(docs: DataFrame, patches: DataFrame) -> DataFrame:
    """Replace whole documents by their latest ``replace`` patch; insert new ids.

    ``source`` is ``original``, ``replaced`` or ``inserted``.
    """
    rep = latest_replacements(valid_patches(patches).good).select("doc_id", "rbody")
    joined = docs.select("doc_id", "doc").join(rep, "doc_id", "full")
    return joined.select(
        "doc_id",
        F.when(F.col("rbody").isNotNull(), F.parse_json("rbody")).otherwise(F.col("doc")).alias("doc"),
        F.when(F.col("rbody").isNull(), F.lit("original"))
        .when(F.col("doc").isNull(), F.lit("inserted")).otherwise(F.lit("replaced")).alias("source"))


def set_fields(docs: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply ``set`` patches to existing documents in ``(issued, patch_id)`` order.

    Each named top-level field is replaced whole (JSON null sets null); fields
    not named are kept; patches for unknown ids do nothing. Returns the
    documents that received a patch.
    """
    updates = _winning_fields(set_field_rows(valid_patches(patches).good))
    return (docs.select("doc_id", "doc").join(updates, "doc_id")
            .select("doc_id", _merge(F.col("doc"), F.col("_set")).alias("doc")))


def apply_patches(docs: DataFrame, patches: DataFrame) -> DataFrame:
    """Merge a whole patch log: replacements, field updates and inserts.

    Per document the latest ``replace`` sets the base (inserting it if
    absent); ``set`` patches issued after it replace fields of that base; a
    ``set`` on a document that never exists does nothing.
    """
    good = valid_patches(patches).good
    rep = latest_replacements(good)
    sets = set_field_rows(good).join(rep.select("doc_id", "rkey"), "doc_id", "left")
    sets = sets.filter(F.col("rkey").isNull() | (F.col("key") > F.col("rkey"))).drop("rkey")
    updates = _winning_fields(sets)
    return render(docs, rep, updates)


def render(docs: DataFrame, replacements: DataFrame, updates: DataFrame) -> DataFrame:
    """Documents from a base collection, latest replacements and winning field updates."""
    base = (docs.select("doc_id", "doc").join(replacements.select("doc_id", "rbody"), "doc_id", "full")
            .select("doc_id", F.when(F.col("rbody").isNotNull(), F.parse_json("rbody"))
                    .otherwise(F.col("doc")).alias("doc")))
    return (base.join(updates, "doc_id", "left")
            .select("doc_id", F.when(F.col("_set").isNull(), F.col("doc"))
                    .otherwise(_merge(F.col("doc"), F.col("_set"))).alias("doc")))


def aggregate_by(docs: DataFrame, group: Column, array_path: str, score_path: str) -> DataFrame:
    """Documents, array elements and mean numeric element score per group.

    Per-document counts and sums are computed with higher-order functions
    inside the document row, so the only shuffle is the final group-by.
    """
    elems = J.elements_of(J.get(F.col("doc"), array_path))
    scores = F.transform(elems, lambda e: J.number_of(J.get(e, score_path)))
    per_doc = docs.select(
        group.alias("dept"),
        F.size(elems).alias("_n"),
        F.aggregate(scores, F.lit(0.0), lambda acc, s: acc + F.coalesce(s, F.lit(0.0))).alias("_sum"),
        F.size(F.filter(scores, lambda s: s.isNotNull())).alias("_cnt"))
    per_doc = per_doc.select("dept", F.when(F.col("_n") >= 0, F.col("_n")).alias("_n"),
                             F.when(F.col("_n") >= 0, F.col("_sum")).alias("_sum"),
                             F.when(F.col("_n") >= 0, F.col("_cnt")).alias("_cnt"))
    return per_doc.groupBy("dept").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_courses"),
        (F.sum("_sum") / F.when(F.sum("_cnt") > 0, F.sum("_cnt"))).alias("avg_score"))


def sort_docs(docs: DataFrame, key: Column, limit: int) -> DataFrame:
    """First ``limit`` documents by ``key`` descending (missing last), then doc_id.

    Plans as a distributed top-k; only ``limit`` rows are ranked at the end.
    """
    top = (docs.select("doc_id", key.alias("year"))
           .orderBy(F.col("year").desc_nulls_last(), F.col("doc_id").asc()).limit(limit))
    w = Window.orderBy(F.col("year").desc_nulls_last(), F.col("doc_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "doc_id", "year")


def _entries(v: Column) -> Column:
    return F.coalesce(F.map_entries(J.fields_of(v)),
                      F.array().cast("array<struct<key:string,value:variant>>"))


def _elements(v: Column) -> Column:
    return F.coalesce(J.elements_of(v), F.array().cast("array<variant>"))


def profile_schema(docs: DataFrame) -> DataFrame:
    """How often each field path occurs with each JSON type.

    Paths: top-level ``a``, ``a.b`` inside an object ``a``, ``a[]`` for the
    elements of an array ``a`` and ``a[].b`` inside object elements. All
    paths of a document are listed in one pass (higher-order functions), then
    counted with one map-side combined aggregation.
    """
    top = docs.select(F.explode(J.fields_of(F.col("doc"))).alias("k", "v"))
    k, v = F.col("k"), F.col("v")

    def pt(path: Column, val: Column) -> Column:
        return F.struct(path.alias("path"), J.json_type(val).alias("type"))

    level1 = F.array(pt(k, v))
    level2 = F.transform(_entries(v), lambda f: pt(F.concat(k, F.lit("."), f["key"]), f["value"]))
    level3 = F.transform(_elements(v), lambda e: pt(F.concat(k, F.lit("[]")), e))
    level4 = F.flatten(F.transform(_elements(v), lambda e: F.transform(
        _entries(e), lambda f: pt(F.concat(k, F.lit("[]."), f["key"]), f["value"]))))
    paths = top.select(F.explode(F.concat(level1, level2, level3, level4)).alias("p"))
    return paths.groupBy(F.col("p.path").alias("path"), F.col("p.type").alias("type")).agg(
        F.count(F.lit(1)).alias("n"))


_JSON_TYPES = {dict: "object", list: "array", str: "string", int: "integer", float: "number", bool: "boolean",
               type(None): "null"}


def _types_by_path(body: str) -> list[tuple[str, list[str]]]:
    """Every field path of a JSON object, at any depth, with the types found there in order."""
    found: dict[str, set[str]] = {}
    below = [("", json.loads(body, parse_int=lambda _: 0))]
    while below:
        path, value = below.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{name}" if path else name, v) for name, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        for at, v in inner:
            found.setdefault(at, set()).add(_JSON_TYPES[type(v)])
        below += [(at, v) for at, v in inner if isinstance(v, (dict, list))]
    return [(at, sorted(types)) for at, types in found.items()]


def field_types(body: Column) -> Column:
    """Types by field path of a valid JSON object, as ``map<string, array<string>>``."""
    @F.arrow_udf("map<string, array<string>>")
    def types(bodies: pa.Array) -> pa.Array:
        return pa.array([_types_by_path(b) for b in bodies.to_pylist()], pa.map_(pa.string(), pa.list_(pa.string())))
    return types(body)


def type_drift(versions: DataFrame) -> DataFrame:
    """Field paths whose types differ between a version of a document and the one before it.

    ``versions`` has valid bodies with ``doc_id`` and ``updated``. Versions are
    ordered within a day; across days only the last one of each day is
    carried on, so a document with very many versions spreads over tasks.
    """
    v = materialize(versions.dropDuplicates(["doc_id", "updated"]).select(
        "doc_id", "updated", F.to_date("updated").alias("_day"), field_types(F.col("body")).alias("_types")))
    carried = v.groupBy("doc_id", "_day").agg(F.max_by("_types", "updated").alias("_last")).select(
        "doc_id", "_day", F.lag("_last").over(Window.partitionBy("doc_id").orderBy("_day")).alias("_last"))
    earlier = F.lag("_types").over(Window.partitionBy("doc_id", "_day").orderBy("updated"))
    pairs = v.withColumn("_before", earlier).join(carried, ["doc_id", "_day"]).withColumn(
        "_before", F.coalesce("_before", "_last")).filter(F.col("_before").isNotNull())
    fields = pairs.select("doc_id", "updated", "_before", F.explode("_types").alias("path", "new_types"))
    return (fields.withColumn("old_types", F.try_element_at("_before", F.col("path")))
            .filter(F.col("old_types") != F.col("new_types")).select("doc_id", "updated", "path", "old_types", "new_types"))


def type_documents(docs: DataFrame, schema: StructType, body: str = "body", rest: str = "rest") -> Split:
    """Turn JSON objects into typed columns and ``rest``, a JSON object of all that does not fit.

    A top-level field moves into the column of its name if its whole value has
    the column's type (see :func:`cellar.functions.json.fits`). Otherwise the
    column is NULL and the field stays in ``rest`` as it was written, so both
    together give the document back. Bodies that are no JSON object or repeat
    a name are rejected.
    """
    split = docs.withColumn("_fields", J.fields_as_written(F.col(body)))
    good = split.where(F.col("_fields").isNotNull()).withColumn(
        "_values", F.transform_values("_fields", lambda name, text: F.try_parse_json(text)))
    value = lambda field: F.try_element_at("_values", F.lit(field.name))
    typed = good.select("*", *[F.when(J.fits(value(f), f.dataType), F.try_variant_get(value(f), "$", f.dataType.simpleString()))
                               .alias(f"_{f.name}") for f in schema.fields])
    taken = F.array_compact(F.array(F.lit(None).cast("string"), *[
        F.when(F.col(f"_{f.name}").isNotNull(), F.lit(f.name)) for f in schema.fields]))
    name_of = lambda entry: F.substring(F.to_json(F.array(entry["key"])), 2, 1 << 30)
    left = F.transform(F.filter(F.map_entries("_fields"), lambda e: ~F.array_contains(taken, e["key"])),
                       lambda e: F.concat(F.regexp_replace(name_of(e), r"\]\z", ":"), e["value"]))
    others = [c for c in docs.columns if c != body]
    return Split(good=typed.select(*others, *[F.col(f"_{f.name}").alias(f.name) for f in schema.fields],
                                   F.concat(F.lit("{"), F.array_join(left, ","), F.lit("}")).alias(rest)),
                 rejected=split.where(F.col("_fields").isNull()).drop("_fields").withColumn("reason", F.lit("invalid_json")))
