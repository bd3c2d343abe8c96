"""Tokenising and strict integer parsing of delimited text lines.

All expressions are built-in Spark functions, so they run inside whole-stage
code generation. Patterns anchor with ``\\A`` and ``\\z``: Java's ``$`` also
matches before a trailing line terminator, which would let ``"7\\r"`` pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words for the default whitespace tokenizer of the
# classic word-count job: space, TAB, LF, CR and form feed.
TOKEN_DELIMITERS = " \t\n\r\f"
WORD_PATTERN = "[^ \\t\\n\\r\\f]+"

INT_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_token(line: Column | str, sep: str = "\t") -> Column:
    """First maximal run of characters other than ``sep``; NULL if none.

    Leading separators are skipped and nothing is trimmed, so ``"a b c"`` is
    one token and a trailing CR stays part of it.
    """
    token = F.regexp_extract(_col(line), f"[^{sep}]+", 0)
    return F.when(token != "", token)


def split_fields(line: Column | str, sep: str = "\t") -> Column:
    """Split at every ``sep``, dropping trailing empty fields only.

    Leading and inner empty fields are kept: ``"\\ta\\tb"`` gives
    ``["", "a", "b"]`` and ``"a\\t\\tb"`` gives ``["a", "", "b"]``.
    """
    stripped = F.regexp_replace(_col(line), f"{sep}+\\z", "")
    return F.split(stripped, sep, -1)


def field_count(fields: Column) -> Column:
    """Number of fields; an empty line has none."""
    return F.when((F.size(fields) == 1) & (fields[0] == ""), F.lit(0)).otherwise(F.size(fields))


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, NULL when it is missing."""
    return F.when(field_count(fields) > index, fields[index])


def parse_int32(text: Column | str) -> Column:
    """Optional sign and ASCII digits in the 32-bit range, else NULL.

    A bare cast would accept surrounding spaces, so the pattern guards it.
    """
    t = _col(text)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def parse_int64(text: Column | str) -> Column:
    """Optional sign and ASCII digits in the 64-bit range, else NULL."""
    t = _col(text)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("bigint"))


def int_reject_reason(fields: Column, index: int = 1) -> Column:
    """Why a split line has no valid 32-bit integer in field ``index``.

    ``missing_field`` when the field is absent, ``bad_integer`` when it is
    not a sign plus ASCII digits, ``out_of_range`` outside the 32-bit range;
    NULL for a good line.
    """
    value = fields[index]
    return (F.when(field_count(fields) <= index, F.lit("missing_field"))
            .when(~value.rlike(INT_PATTERN), F.lit("bad_integer"))
            .when(value.try_cast("int").isNull(), F.lit("out_of_range")))
