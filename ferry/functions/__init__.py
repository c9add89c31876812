"""Column expressions shared by the operators; all are Spark built-ins, evaluated in the JVM."""

from ferry.functions.values import (
    iso_text,
    is_decimal_text,
    is_integer_text,
    is_iso_instant,
    parse_instant,
    parse_money,
    parse_time_value,
    sample_hash,
)

__all__ = [
    "iso_text",
    "is_decimal_text",
    "is_integer_text",
    "is_iso_instant",
    "parse_instant",
    "parse_money",
    "parse_time_value",
    "sample_hash",
]
