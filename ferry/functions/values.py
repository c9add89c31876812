"""Value conversions between the source's typed rows, the log's text images and the documents.

All functions build Column expressions from built-ins, so they stay inside whole-stage codegen.
Timestamps are instants; the session time zone is UTC (see ``ferry.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant as the store and the log spell it: date, 'T' or space, time with an optional
# fraction, then 'Z', '+00:00'-style offset, or nothing (read as UTC).
_ISO_RE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
_INT_RE = r"^-?\d+$"
_DEC_RE = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_instant(text: Column | str) -> Column:
    return _c(text).rlike(_ISO_RE)


def is_integer_text(text: Column | str) -> Column:
    return _c(text).rlike(_INT_RE)


def is_decimal_text(text: Column | str) -> Column:
    return _c(text).rlike(_DEC_RE)


def parse_instant(text: Column | str) -> Column:
    """ISO text (offset '+00:00' or 'Z', 'T' or space, fraction optional) to a timestamp; else null."""
    t = F.trim(_c(text))
    return F.when(is_iso_instant(t), F.try_to_timestamp(t))


def parse_time_value(text: Column | str) -> Column:
    """A log image's time field: ISO text, or an integer of epoch microseconds; else null."""
    t = F.trim(_c(text))
    return (
        F.when(is_integer_text(t), F.timestamp_micros(t.try_cast("bigint")))
        .when(is_iso_instant(t), F.try_to_timestamp(t))
    )


def parse_money(text: Column | str, dtype: str = "decimal(12,2)") -> Column:
    """Decimal text or a JSON number's text to a fixed-point decimal, rounded half up; else null."""
    t = F.trim(_c(text))
    return F.when(is_decimal_text(t), t.try_cast("decimal(38,10)").try_cast(dtype))


def iso_text(ts: Column | str) -> Column:
    """An instant as 'YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00' in UTC; the fraction only when non-zero."""
    t = _c(ts)
    whole = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(t, "SSSSSS")
    return F.when(
        t.isNotNull(),
        F.concat(whole, F.when(frac != "000000", F.concat(F.lit("."), frac)).otherwise(""), F.lit("+00:00")),
    )


def sample_hash(key: Column | str, seed: int = 42) -> Column:
    """Repeatable per-key sampling order: the first 15 hex digits of md5('<seed>:<key>') as a long.

    It depends only on the key, so a sample drawn by it is independent of partitioning.
    """
    text = F.concat(F.lit(f"{seed}:"), _c(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")
