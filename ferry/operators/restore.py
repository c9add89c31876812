"""From the target's documents back to rows that the source's schema accepts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.functions import is_decimal_text
from ferry.operators import documents as D
from ferry.spec import Col, TableSpec

LOADED = "loaded"


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conditions], F.lit(False))


def _value(c: Col) -> Column:
    """The field as the column's type; money is kept wide, so that an amount too large shows."""
    if c.kind == "int":
        return F.when(D.field_type(c.name).isin("BIGINT", "INT", "SMALLINT", "TINYINT"), D.field_text(c.name).try_cast(c.dtype))
    if c.kind == "money":
        return D.field_number(c.name, "decimal(38,2)")
    if c.kind == "time":
        return D.field_instant(c.name)
    return F.when(D.field_type(c.name) == "STRING", D.field_text(c.name))


def _readable(c: Col) -> Column:
    """The field's JSON type fits the column. A number is an amount however large it is."""
    if c.kind == "money":
        is_text = (D.field_type(c.name) == "STRING") & is_decimal_text(F.trim(D.field_text(c.name)))
        return F.coalesce(D.field_is_number(c.name) | is_text, F.lit(False))
    return _value(c).isNotNull()


def _too_large(c: Col) -> Column:
    """Money beyond the column's precision, numbers that no decimal holds included."""
    return F.abs(F.coalesce(F.col(c.name).cast("double"), F.col(f"_raw_{c.name}"))) >= F.lit(float(10 ** c.max_abs_exp))


def read_rows(docs: DataFrame, spec: TableSpec) -> DataFrame:
    """Distinct documents of one table as its typed columns, with ``outcome`` and ``body``.

    ``outcome`` is the first of 'bad_value' (no JSON object, or a field of another type than its column's;
    money may be numeric text), 'missing_value' and 'too_long' that applies, else null. Absent fields are
    null and unknown ones ignored. The document's key is the row's.
    """
    columns = [c for c in spec.columns if c.name != spec.key]
    raw = {c.name: F.trim(D.field_text(c.name)).try_cast("double") for c in columns if c.kind == "money"}
    unreadable = [D.field_present(c.name) & ~D.field_is_null(c.name) & ~_readable(c) for c in columns]
    is_object = F.coalesce(F.schema_of_variant("doc").startswith("OBJECT"), F.lit(False))
    rows = D.with_variant(docs).select(
        F.col("doc_id").alias(spec.key), *[_value(c).alias(c.name) for c in columns],
        *[value.alias(f"_raw_{name}") for name, value in raw.items()], (~is_object | _any(unreadable)).alias("_bad"), "body")
    missing = [F.col(c.name).isNull() & (F.col(f"_raw_{c.name}").isNull() if c.name in raw else F.lit(True)) for c in spec.columns if c.not_null]
    long = [F.char_length(c.name) > c.max_len for c in columns if c.max_len] + [_too_large(c) for c in columns if c.max_abs_exp]
    outcome = (F.when(F.col("_bad"), F.lit("bad_value")).when(_any(missing), F.lit("missing_value"))
               .when(_any(long), F.lit("too_long")))
    return rows.select(spec.key, *[F.col(c.name).try_cast(c.dtype).alias(c.name) for c in columns], outcome.alias("outcome"), "body")


def accept_rows(rows: DataFrame, spec: TableSpec, loaded: dict[str, DataFrame]) -> DataFrame:
    """Complete the outcomes of ``read_rows``: 'duplicate_…', 'missing_parent' or 'loaded'.

    Of acceptable rows with an equal unique value, the smallest key stays. ``loaded`` has the loaded rows
    of the parent tables, so a refused parent takes its children along. Marks are joined by key, so a
    value that very many rows share fills no task.
    """
    for name in spec.unique:
        first = (rows.filter(F.col("outcome").isNull() & F.col(name).isNotNull()).groupBy(name).agg(F.min(spec.key).alias(spec.key))
                 .select(spec.key, F.lit(True).alias("_first")))
        repeated = F.col("outcome").isNull() & F.col(name).isNotNull() & F.col("_first").isNull()
        rows = rows.join(first, spec.key, "left").withColumn(
            "outcome", F.when(repeated, F.lit(f"duplicate_{name}")).otherwise(F.col("outcome"))).drop("_first")
    for name, parent in spec.parents:
        parents = loaded[parent].select(F.col("id").alias(name), F.lit(True).alias("_parent"))
        lost = F.col("outcome").isNull() & F.col(name).isNotNull() & F.col("_parent").isNull()
        rows = rows.join(parents, name, "left").withColumn(
            "outcome", F.when(lost, F.lit("missing_parent")).otherwise(F.col("outcome"))).drop("_parent")
    return rows.withColumn("outcome", F.coalesce("outcome", F.lit(LOADED)))
