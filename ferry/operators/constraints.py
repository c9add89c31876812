"""The source schema's constraints as table operators: violations, orphans, cascades, keyed upserts.

The target store enforces only the key, so these re-check what the source database declared:
primary keys, NOT NULL, the case-sensitive unique e-mail, VARCHAR lengths, DECIMAL precision and
foreign keys, and reproduce its cascading deletes and its keyed upsert with an updated_at stamp.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.spec import AS_OF, CASCADES, TABLES


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def _repeated_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows whose non-null ``col`` value occurs more than once (map-side combined per value)."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("violations")))


def constraint_check(src: dict[str, DataFrame]) -> DataFrame:
    """(table_name, constraint_name, violations) for every declared constraint, zero counts included.

    Per table, the row-level checks and null keys are one pass over the table; repeated keys and
    repeated unique values are each one grouping (combined map-side); each foreign key is one
    anti join. Their one-row results are joined side by side and unpivoted, so every input is
    read once per kind of check.
    """
    out = []
    for t, df in src.items():
        spec = TABLES[t]
        key = spec.key
        checks = {}
        nn = [c.name for c in spec.columns if c.not_null and c.name != key]
        checks["not_null"] = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in nn])
        lens = [c for c in spec.columns if c.max_len]
        if lens:
            checks["length"] = reduce(lambda a, b: a | b, [F.coalesce(F.char_length(c.name) > c.max_len, F.lit(False)) for c in lens])
        prec = [c for c in spec.columns if c.max_abs_exp]
        if prec:
            checks["precision"] = reduce(lambda a, b: a | b, [
                F.coalesce(F.abs(F.col(c.name).cast("decimal(38,2)")) >= F.lit(10 ** c.max_abs_exp).cast("decimal(38,2)"), F.lit(False))
                for c in prec])
        # One pass: null keys and every row-level check.
        wide = df.agg(F.count_if(F.col(key).isNull()).alias("_null_keys"),
                      *[F.count_if(cond).alias(name) for name, cond in checks.items()])
        # Rows with a null key, plus every row of a repeated key.
        wide = wide.crossJoin(_repeated_rows(df, key).withColumnRenamed("violations", "_repeated")).withColumn(
            "primary_key", F.col("_null_keys") + F.col("_repeated"))
        names = ["primary_key"] + list(checks)
        for col in spec.unique:
            wide = wide.crossJoin(_repeated_rows(df, col).withColumnRenamed("violations", f"unique_{col}"))
            names.append(f"unique_{col}")
        for col, parent in spec.parents:
            name = f"fk_{parent[:-1] if parent.endswith('s') else parent}"
            wide = wide.crossJoin(orphan_rows_of(src, t, col, parent).agg(F.count(F.lit(1)).alias(name)))
            names.append(name)
        out.append(wide.select(*[F.col(n).cast("bigint").alias(n) for n in names])
                   .unpivot([], names, "constraint_name", "violations")
                   .select(F.lit(t).alias("table_name"), "constraint_name", "violations"))
    return _union(out)


def orphan_rows_of(src: dict[str, DataFrame], table: str, col: str, parent: str) -> DataFrame:
    child = src[table].filter(F.col(col).isNotNull())
    parents = src[parent].select(F.col(TABLES[parent].key).alias(col))
    return child.join(parents, col, "left_anti").select(
        F.lit(table).alias("table_name"), F.col(TABLES[table].key).alias("id"),
        F.lit(col).alias("column_name"), F.col(col).alias("parent_id"))


def orphan_rows(src: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null foreign key matches no parent row."""
    return _union([orphan_rows_of(src, t, col, parent)
                   for t, spec in TABLES.items() if t in src for col, parent in spec.parents])


def cascade_deletes(src: dict[str, DataFrame], table: str, deleted: DataFrame) -> DataFrame:
    """Every row a deletion of ``deleted`` keys of ``table`` removes, following cascading keys.

    Returns (table_name, id). Children are found with semi joins level by level; rows that point
    at a parent missing from the extracts are not reached. Tables without a cascade (products) are
    never deleted through one.
    """
    out = [deleted.select(F.lit(table).alias("table_name"), F.col("id"))]
    frontier = [(table, deleted.select("id"))]
    while frontier:
        nxt = []
        for parent, keys in frontier:
            for child, col in CASCADES.get(parent, ()):
                rows = src[child].join(keys.withColumnRenamed("id", col), col, "left_semi").select("id")
                out.append(rows.select(F.lit(child).alias("table_name"), "id"))
                nxt.append((child, rows))
        frontier = nxt
    return _union(out)


def upsert_rows(df: DataFrame, rows: DataFrame, set_cols: list[str], key: str = "id", as_of=AS_OF,
                stamp: str = "updated_at", created: str = "created_at") -> DataFrame:
    """Keyed INSERT … ON CONFLICT (key) DO UPDATE SET ``set_cols``, as the source writes it.

    A row of ``rows`` whose key exists updates only ``set_cols`` and stamps ``stamp`` with
    ``as_of`` (the source's update trigger); a new key is inserted with its given columns, absent
    ones null, and ``created``/``stamp`` defaulting to ``as_of``. ``rows`` is the small side: the
    table is joined to it without being shuffled when the planner can broadcast it, and inserts
    are found with an anti join against the table's keys.
    """
    incoming = rows.select(key, *[F.col(c).alias(f"_set_{c}") for c in set_cols], F.lit(True).alias("_hit"))
    j = df.join(incoming, key, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    out = []
    for c in df.columns:
        if c in set_cols:
            v = F.when(hit, F.col(f"_set_{c}")).otherwise(F.col(c))
        elif c == stamp and stamp in df.columns:
            v = F.when(hit, F.lit(as_of)).otherwise(F.col(c))
        else:
            v = F.col(c)
        out.append(v.cast(df.schema[c].dataType).alias(c))
    updated = j.select(*out)
    new = rows.join(df.select(key), key, "left_anti")
    inserted = new.select(*[
        (F.col(c) if c in rows.columns and c not in (created, stamp)
         else F.coalesce(F.col(c), F.lit(as_of)) if c in (created, stamp) and c in rows.columns
         else F.lit(as_of) if c in (created, stamp) else F.lit(None)).cast(df.schema[c].dataType).alias(c)
        for c in df.columns])
    return updated.unionByName(inserted)


def upsert_row(spark: SparkSession, df: DataFrame, key: int, set_values: dict, insert_values: dict,
               as_of=AS_OF, stamp: str = "updated_at") -> DataFrame:
    """Upsert of one row: an existing row gets ``set_values`` and a fresh ``stamp``; otherwise a
    row of ``insert_values`` is inserted."""
    row = {c: insert_values.get(c) for c in df.columns}
    row.update(set_values)
    row["id"] = key
    rows = spark.createDataFrame([tuple(row[c] for c in df.columns)], df.schema)
    return upsert_rows(df, rows, list(set_values), "id", as_of, stamp)


def restricted_deletes(src: dict[str, DataFrame], table: str, deleted: DataFrame) -> DataFrame:
    """Deletes the source refuses: keys of ``table`` still referenced by a child whose foreign key
    does not cascade (order items restrict the deletion of their products).

    Returns (table_name, id, child_table, references).
    """
    out = []
    for child, spec in TABLES.items():
        if child not in src:
            continue
        for col, parent in spec.parents:
            cascades = any(c == child and k == col for c, k in CASCADES.get(parent, ()))
            if parent != table or cascades:
                continue
            refs = (src[child].groupBy(F.col(col).alias("id")).agg(F.count(F.lit(1)).alias("references"))
                    .join(deleted.select("id"), "id", "left_semi"))
            out.append(refs.select(F.lit(table).alias("table_name"), "id", F.lit(child).alias("child_table"),
                                   "references"))
    if not out:
        return deleted.sparkSession.createDataFrame(
            [], "table_name string, id bigint, child_table string, references bigint")
    return _union(out)


def delete_outcomes(src: dict[str, DataFrame], table: str, deleted: DataFrame) -> DataFrame:
    """What becomes of each asked deletion: (id, outcome, references), 'refused' if rows still reference it.

    Every deletion is judged on its own; one refusal stops no other.
    """
    refused = restricted_deletes(src, table, deleted).groupBy("id").agg(F.sum("references").alias("references"))
    return deleted.select("id").join(refused, "id", "left").select(
        "id", F.when(F.col("references") > 0, F.lit("refused")).otherwise(F.lit("deleted")).alias("outcome"),
        F.coalesce("references", F.lit(0)).cast("bigint").alias("references"))
