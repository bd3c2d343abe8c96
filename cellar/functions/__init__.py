"""Column expressions shared by the operators."""

from cellar.functions.text import (
    first_token, split_fields, field, field_count, parse_int32, parse_int64,
    int_reject_reason, TOKEN_DELIMITERS,
)

__all__ = ["first_token", "split_fields", "field", "field_count", "parse_int32",
           "parse_int64", "int_reject_reason", "TOKEN_DELIMITERS"]
