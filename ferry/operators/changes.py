"""From raw broker records to typed change rows.

A record's ``value`` is a JSON change envelope: ``op`` (c, u, r, d), ``before`` and ``after`` row
images, and ``source.ts_ms``, the commit time. Parsing uses one declared schema covering every
table's columns as text; each field is then converted by its declared type, so a decimal-looking
phone number stays text and a money field that is not a number is caught. Records that cannot be
used are not dropped silently: ``classify_records`` gives each one a reason, and the quarantine
holds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.functions import (
    is_decimal_text,
    parse_money,
    parse_time_value,
)
from ferry.spec import AS_OF, TABLES, TOPIC_PREFIX, image_columns

IMAGE_COLS = image_columns()
_IMAGE_TEXT = "struct<" + ", ".join(f"`{c.name}`: string" for c in IMAGE_COLS) + ">"
# The envelope as text fields: any JSON value converts to text, so parsing never fails on a
# value of an unexpected type; nested objects that are not objects leave the image null.
ENVELOPE_SCHEMA = f"op string, before {_IMAGE_TEXT}, after {_IMAGE_TEXT}, source struct<ts_ms: string>"
POSITION = ["topic", "partition", "offset"]
UPSERT_OPS = ("c", "u", "r")
OPS = UPSERT_OPS + ("d",)

# Tables whose version column is not updated_at (they have none).
_VERSION_COL = {name: spec.version_cols[0] for name, spec in TABLES.items()}


def route_changes(records: DataFrame, topic_map: dict[str, str] | None = None,
                  include: list[str] | None = None, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Route records to tables: the topic's mapped table, else the text after its last dot.

    Only topics starting with ``prefix`` are kept; ``include`` (table names) narrows further.
    The include list becomes a topic filter that reaches the Parquet scan.
    """
    out = records.filter(F.col("topic").startswith(prefix))
    if include is not None:
        out = out.filter(F.col("topic").isin(*[prefix + t for t in include] + list((topic_map or {}).keys())))
    table = F.substring_index("topic", ".", -1)
    if topic_map:
        mapping = F.create_map(*[x for kv in topic_map.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
        table = F.coalesce(F.try_element_at(mapping, F.col("topic")), table)
    return out.withColumn("table_name", table)


def _typed(img: Column) -> Column:
    """Convert a text image to the typed image struct, by each column's declared type."""
    fields = []
    for c in IMAGE_COLS:
        v = img[c.name]
        if c.kind == "int":
            fields.append(v.try_cast(c.dtype).alias(c.name))
        elif c.kind == "money":
            fields.append(parse_money(v, c.dtype).alias(c.name))
        elif c.kind == "time":
            fields.append(parse_time_value(v).alias(c.name))
        else:
            fields.append(v.alias(c.name))
    return F.when(img.isNotNull(), F.struct(*fields))


def _bad_value(img: Column) -> Column:
    """A money field that is not a decimal number, or a time field that is no readable instant."""
    checks = []
    for c in IMAGE_COLS:
        v = F.trim(img[c.name])
        if c.kind == "money":
            checks.append(v.isNotNull() & ~is_decimal_text(v))
        elif c.kind == "time":
            checks.append(v.isNotNull() & parse_time_value(v).isNull())
    out = checks[0]
    for ch in checks[1:]:
        out = out | ch
    return F.coalesce(out, F.lit(False))


def _version_field(table_name: Column, img: Column) -> Column:
    expr = img["updated_at"]
    for name, col in _VERSION_COL.items():
        if col != "updated_at":
            expr = F.when(table_name == name, img[col]).otherwise(expr)
    return expr


def classify_records(records: DataFrame, prefix: str = TOPIC_PREFIX, as_of=AS_OF, keep: list[str] | None = None) -> DataFrame:
    """Parse every record of the table topics and say whether it is usable.

    Returns the position, ``table_name`` (text after the topic's last dot), ``op``, ``id``,
    ``version`` (upserts: the image's version column, else the commit time, else ``as_of``; null
    for deletes), ``commit_ts``, the typed ``image``, ``reason`` (null when usable, else the first
    of null_value, bad_json, unknown_op, missing_image, bad_value) and the raw ``text``.
    ``keep`` names further columns of ``records`` to carry along.
    """
    text = F.make_valid_utf8(F.col("value").cast("string"))
    # The parser stops after the first value, whatever follows. As the first of two elements, the
    # second a null, a record is whole only if the parser finds exactly those.
    env = F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), f"array<struct<{ENVELOPE_SCHEMA}>>",
                      {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # The parse sits inside a one-element explode: a Generate node is a barrier for predicate
    # push-down, so a later filter on the derived columns (usable or not) is evaluated on the parsed
    # envelope instead of being pushed below it, where it would re-run the JSON parser once for
    # every reference.
    parsed = route_changes(records, prefix=prefix).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "table_name",
        *(keep or []),
        F.inline(F.array(F.struct(text.alias("text"), env.alias("elements")))),
    ).withColumn("env", F.get("elements", F.lit(0)))
    op = F.col("env.op")
    is_upsert = op.isin(*UPSERT_OPS)
    raw_img = F.when(is_upsert, F.col("env.after")).when(op == "d", F.col("env.before"))
    whole = F.col("env").isNotNull() & (F.size("elements") == 2) & F.get("elements", F.lit(1)).isNull() & F.col("text").rlike(r"\}\s*$")
    reason = (
        F.when(F.col("text").isNull(), F.lit("null_value"))
        .when(~F.coalesce(whole, F.lit(False)), F.lit("bad_json"))
        .when(op.isNull() | ~op.isin(*OPS), F.lit("unknown_op"))
        .when(raw_img.isNull() | raw_img["id"].try_cast("bigint").isNull(), F.lit("missing_image"))
        .when(_bad_value(raw_img), F.lit("bad_value"))
    )
    commit_ts = F.timestamp_micros(F.try_multiply(F.col("env.source.ts_ms").try_cast("bigint"), F.lit(1000)))
    img = _typed(raw_img)
    version = F.when(
        is_upsert,
        F.coalesce(
            parse_time_value(_version_field(F.col("table_name"), raw_img)),
            commit_ts,
            F.lit(as_of),
        ),
    )
    return parsed.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "table_name",
        op.alias("op"),
        img["id"].alias("id"),
        version.alias("version"),
        commit_ts.alias("commit_ts"),
        img.alias("image"),
        reason.alias("reason"),
        "text",
        *(keep or []),
    )


def usable_changes(records: DataFrame, prefix: str = TOPIC_PREFIX, as_of=AS_OF) -> DataFrame:
    """Usable change rows, redeliveries included (folding is idempotent, so they do no harm)."""
    return classify_records(records, prefix, as_of).filter(F.col("reason").isNull()).drop("reason", "text")


def decode_changes(records: DataFrame, prefix: str = TOPIC_PREFIX, as_of=AS_OF) -> DataFrame:
    """Typed change rows, one per usable delivered position."""
    cols = ["topic", "partition", "offset", "table_name", "op", "id", "version", "commit_ts"]
    return usable_changes(records, prefix, as_of).select(*cols).dropDuplicates(POSITION)


def quarantine_changes(records: DataFrame, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Every unusable record once per position, with the first reason that applies and its text."""
    return (
        classify_records(records, prefix)
        .filter(F.col("reason").isNotNull())
        .select("topic", "partition", "offset", "reason", F.col("text").alias("value"))
        .dropDuplicates(POSITION)
    )


def dedupe_records(records: DataFrame) -> DataFrame:
    """One raw record per (topic, partition, offset); redelivered copies are identical."""
    return records.dropDuplicates(POSITION)
