"""JSON type tests and typed extraction on VARIANT values."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructType

# JSON text that opens an object, after optional JSON white space.
OBJECT_START = r"\A[ \t\n\r]*\{"


# Closes the array that a body is checked in; no real body holds it.
END_MARK = "end of body 5b1f0c6e"


def json_type(v: Column) -> Column:
    """JSON type of a VARIANT: object, array, string, integer, number, boolean or null.

    ``integer`` is a number written without fraction or exponent. Those in the
    64-bit range parse as BIGINT, so a smaller decimal without decimals was
    written with some, like ``85.0``, and is a ``number``. NULL for a
    missing value (SQL NULL), ``null`` for a JSON null.
    """
    s = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(s.startswith("OBJECT"), F.lit("object"))
            .when(s.startswith("ARRAY"), F.lit("array"))
            .when(s == "STRING", F.lit("string"))
            .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
            .when(s.rlike(r"\ADECIMAL\(\d+,0\)\z") & (F.abs(F.try_variant_get(v, "$", "decimal(38,0)")) > 2**63 - 1),
                  F.lit("integer"))
            .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), F.lit("number"))
            .when(s == "BOOLEAN", F.lit("boolean"))
            .when(s == "VOID", F.lit("null"))
            .otherwise(F.lit("other")))


def _short_numbers(body: str | None) -> str | None:
    try:
        return body and json.dumps(json.loads(body, parse_int=lambda _: 0, parse_float=lambda _: 0.5))
    except (ValueError, RecursionError):
        return None


def parse_for_types(body: Column) -> Column:
    """A JSON object as VARIANT for reading types only: :func:`json_type` is exact for numbers of any length.

    A VARIANT does not keep how a number of 19 digits or more was written.
    Bodies with such numbers are parsed with short ones in their place.
    """
    @F.arrow_udf("string")
    def shorten(bodies: pa.Array) -> pa.Array:
        return pa.array([_short_numbers(b) for b in bodies.to_pylist()], pa.string())
    return F.parse_json(F.coalesce(shorten(F.when(body.rlike("[0-9]{19}"), body)), body))


def get(v: Column, path: str) -> Column:
    """Sub-value at a JSON path as VARIANT, NULL when absent."""
    return F.try_variant_get(v, path, "variant")


def string_at(v: Column, path: str) -> Column:
    """Value at ``path`` when it is a JSON string, else NULL (numbers are not coerced)."""
    sub = get(v, path)
    return F.when(json_type(sub) == "string", F.try_variant_get(sub, "$", "string"))


def integer_at(v: Column, path: str) -> Column:
    """Value at ``path`` when it is a JSON integer in the 64-bit range, else NULL."""
    sub = get(v, path)
    return F.when(json_type(sub) == "integer", F.try_variant_get(sub, "$", "bigint"))


def number_of(v: Column) -> Column:
    """A JSON number as DOUBLE, else NULL (numeric strings are not coerced)."""
    return F.when(json_type(v).isin("integer", "number"), F.try_variant_get(v, "$", "double"))


def fields_of(v: Column) -> Column:
    """Top-level fields of a JSON object as ``map<string, variant>``, NULL otherwise."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def elements_of(v: Column) -> Column:
    """Elements of a JSON array as ``array<variant>``, NULL otherwise."""
    return F.try_variant_get(v, "$", "array<variant>")


def is_json_object_text(body: Column) -> Column:
    """True when ``body`` is valid JSON holding one object and nothing after it.

    The parser ignores text after the first value, so the body is read as the
    first of two elements of an array.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{END_MARK}"]')))
    return (body.rlike(OBJECT_START) & (F.try_variant_get(pair, "$[1]", "string").eqNullSafe(F.lit(END_MARK)))
            & F.try_variant_get(pair, "$[2]", "variant").isNull())


def _once(pairs: list[tuple[str, object]]) -> dict:
    if len(found := dict(pairs)) < len(pairs):
        raise ValueError("a name occurs twice")
    return found


def _no_json(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON")


_BLANK = " \t\n\r"


def _fields_as_written(body: str | None, decoder: json.JSONDecoder) -> list[tuple[str, str]] | None:
    """Name and text of each field of a JSON object, None for any other text."""
    try:
        if not body or not isinstance(decoder.decode(body), dict):
            return None
        fields, at = [], body.index("{") + 1
        while (rest := body[at:].lstrip(_BLANK + ","))[0] != "}":
            at = len(body) - len(rest)
            name, at = decoder.raw_decode(body, at)
            at = len(body) - len(body[at:].lstrip(_BLANK + ":"))
            _, end = decoder.raw_decode(body, at)
            fields.append((name, body[at:end]))
            at = end
        return fields
    except (ValueError, RecursionError):
        return None


def fields_as_written(body: Column) -> Column:
    """Fields of a JSON object with their values' own text, as ``map<string, string>``.

    Parsing loses how a number was written, such as ``1.50``. NULL for text
    that is no JSON object, or that repeats a name within one object.
    """
    @F.arrow_udf("map<string, string>")
    def split(bodies: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(object_pairs_hook=_once, parse_int=str, parse_float=str, parse_constant=_no_json)
        return pa.array([_fields_as_written(b, decoder) for b in bodies.to_pylist()], pa.map_(pa.string(), pa.string()))
    return split(body)


def fits(v: Column, kind: DataType) -> Column:
    """Whether a whole VARIANT value has a type made of strings, 64-bit integers, structs and arrays.

    An object may lack fields of the struct but have no others; a JSON null
    fits nothing.
    """
    shape = F.schema_of_variant(v)
    if isinstance(kind, StringType):
        return shape == "STRING"
    if isinstance(kind, LongType):
        return shape == "BIGINT"
    if isinstance(kind, ArrayType):
        return shape.startswith("ARRAY") & F.coalesce(F.forall(elements_of(v), lambda e: fits(e, kind.elementType)), F.lit(False))
    if isinstance(kind, StructType):
        def known(name: Column, value: Column) -> Column:
            allowed = F.lit(False)
            for field in kind.fields:
                allowed = allowed | ((name == field.name) & fits(value, field.dataType))
            return allowed
        return shape.startswith("OBJECT") & F.coalesce(
            F.forall(F.map_entries(fields_of(v)), lambda f: known(f["key"], f["value"])), F.lit(False))
    raise TypeError(f"no JSON type for {kind.simpleString()}")
