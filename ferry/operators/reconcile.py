"""Source-versus-target checks.

``src`` is a dict of source extracts by table name; ``docs`` is the target export (collection,
doc_id, body). Every check returns rows of data — counts, verdicts and the offending keys — so that
checks can be unioned into one report and nothing but the small report reaches the driver.

Samples are drawn by a seeded hash of the key (``sample_hash``): repeatable and independent of
partitioning. Sampled and top-k key sets have a proven size bound, so they are broadcast; whole
tables are joined by key with shuffles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.functions import sample_hash
from ferry.operators import documents as D
from ferry.session import reuse
from ferry.spec import TABLES, image_columns

KEYS = ["table_name", "id"]
IMAGE_COLS = image_columns()


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def source_keys(src: dict[str, DataFrame]) -> DataFrame:
    return _union([df.select(F.lit(t).alias("table_name"), F.col(TABLES[t].key).alias("id")) for t, df in src.items()])


def target_keys(docs: DataFrame, distinct: bool = False) -> DataFrame:
    k = docs.select(F.col("collection").alias("table_name"), F.col("doc_id").alias("id"))
    return k.distinct() if distinct and not D.is_unique(docs) else k


def sample_keys(src: dict[str, DataFrame], n: int, seed: int = 42, ranked: bool = False) -> DataFrame:
    """Per table, the ``n`` ids with the smallest seeded hash (ties by id): a bounded top-k.

    With ``ranked`` a ``sample_rank`` column (1 = smallest hash) is kept, so a smaller sample is a
    filter of a larger one.
    """
    top = _union([
        df.select(F.lit(t).alias("table_name"), F.col("id"), sample_hash("id", seed).alias("_h"))
        .orderBy("_h", "id").limit(n)
        for t, df in src.items()
    ])
    if not ranked:
        return top.drop("_h")
    w = Window.partitionBy("table_name").orderBy("_h", "id")
    return top.withColumn("sample_rank", F.row_number().over(w)).drop("_h")


def top_keys(src: dict[str, DataFrame], n: int = 1000) -> DataFrame:
    """Per table, its ``n`` largest ids with rank 1 for the largest (bounded top-k per table)."""
    w = Window.orderBy(F.desc("id"))
    return _union([
        df.select("id").orderBy(F.desc("id")).limit(n)
        .select(F.lit(t).alias("table_name"), "id", F.row_number().over(w).cast("int").alias("rank"))
        for t, df in src.items()
    ])


def side_counts(src: dict[str, DataFrame], docs: DataFrame, with_total: bool = False) -> DataFrame:
    """Extract rows and distinct documents per table in one aggregation over tagged rows.

    With ``with_total`` a rollup adds the total as a row with a null table_name.
    """
    tagged = source_keys(src).select("table_name", F.lit(1).alias("_s")).unionByName(
        target_keys(docs, distinct=True).select("table_name", F.lit(0).alias("_s")))
    grouped = tagged.rollup("table_name") if with_total else tagged.groupBy("table_name")
    out = grouped.agg(F.count_if(F.col("_s") == 1).alias("source_rows"),
                      F.count_if(F.col("_s") == 0).alias("target_rows"))
    return out.filter(F.col("table_name").isNotNull()) if not with_total else out


def row_count_check(src: dict[str, DataFrame], docs: DataFrame) -> DataFrame:
    return side_counts(src, docs).withColumn("passed", F.col("source_rows") == F.col("target_rows"))


def key_existence_check(src: dict[str, DataFrame], docs: DataFrame, n: int = 1000, seed: int = 42,
                        sample: DataFrame | None = None) -> DataFrame:
    """How many of ``n`` sampled source keys per table the target holds; empty tables give no row."""
    sample = reuse(sample_keys(src, n, seed)) if sample is None else sample.select(*KEYS)
    found = target_keys(docs).join(F.broadcast(sample), KEYS, "left_semi").distinct()
    return (
        sample.groupBy("table_name").agg(F.count(F.lit(1)).alias("sampled"))
        .join(found.groupBy("table_name").agg(F.count(F.lit(1)).alias("found")), "table_name", "left")
        .select("table_name", "sampled", F.coalesce("found", F.lit(0)).alias("found"))
        .withColumn("passed", F.col("found") == F.col("sampled"))
    )


# ---- field-level comparison -------------------------------------------------------------------

def source_rows(src: dict[str, DataFrame]) -> DataFrame:
    """All extracts in one frame: (table_name, id, row) with ``row`` the typed image of every column."""
    from ferry.operators.fold import image_struct

    return _union([
        df.select(F.lit(t).alias("table_name"), F.col(TABLES[t].key).alias("id"),
                  image_struct(df, TABLES[t].column_names).alias("row"))
        for t, df in src.items()
    ])


def _tables_with(col: str) -> list[str]:
    return [t for t, s in TABLES.items() if col in s.column_names and col != s.key]


def _column_diff(c, tol: str) -> Column:
    """struct(column_name, differs, source_value, target_value) for one column of the compare."""
    s = F.col(f"row.{c.name}")
    present = D.field_present(c.name)
    is_null = D.field_is_null(c.name)
    if c.kind in ("int", "money"):
        t = D.field_number(c.name)
        same = F.when(s.isNull(), present & is_null).otherwise(
            t.isNotNull() & (F.abs(s.cast("decimal(38,10)") - t) <= F.lit(tol).cast("decimal(38,10)")))
        src_txt = s.cast("string")
    elif c.kind == "time":
        t = D.field_instant(c.name)
        same = F.when(s.isNull(), present & is_null).otherwise(t.isNotNull() & (s == t))
        src_txt = F.date_format(s, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    else:
        t = F.when(D.field_type(c.name) == "STRING", D.field_text(c.name))
        same = F.when(s.isNull(), present & is_null).otherwise(t.isNotNull() & (s == t))
        src_txt = s
    # The document's own spelling of the value (a number as written, a string's content).
    tgt_txt = F.when(~present, F.lit("<absent>")).when(is_null, F.lit(None)).otherwise(
        F.get_json_object(F.col("body"), f"$.{c.name}"))
    applies = F.col("table_name").isin(*_tables_with(c.name))
    return F.when(applies, F.struct(
        F.lit(c.name).alias("column_name"),
        (~F.coalesce(same, F.lit(False))).alias("differs"),
        src_txt.alias("source_value"),
        tgt_txt.alias("target_value"),
    ))


def _compared(joined: DataFrame, tol: str = "0.01") -> DataFrame:
    diffs = F.filter(
        F.array(*[_column_diff(c, tol) for c in IMAGE_COLS if c.name != "id"]),
        lambda x: x.isNotNull() & x["differs"],
    )
    return joined.withColumn("_diffs", diffs)


def _docs_for_compare(docs: DataFrame) -> DataFrame:
    return D.with_variant(D.distinct_docs(docs)).select(
        F.col("collection").alias("table_name"), F.col("doc_id").alias("id"), "doc", "body")


def compare_rows(src: dict[str, DataFrame], docs: DataFrame, tol: str = "0.01") -> DataFrame:
    """One row per (table, id, column) whose value differs between a source row and its document."""
    joined = source_rows(src).join(_docs_for_compare(docs), KEYS)
    return (
        _compared(joined, tol)
        .select("table_name", "id", F.inline("_diffs"))
        .select("table_name", "id", "column_name", "source_value", "target_value")
    )


def sample_check(src: dict[str, DataFrame], docs: DataFrame, n: int = 100, seed: int = 42,
                 tol: str = "0.01", sample: DataFrame | None = None) -> DataFrame:
    """Compare ``n`` sampled rows per table in full; a missing document is a mismatch.

    ``sample`` may be a larger ranked sample (``sample_keys(..., ranked=True)``); its first ``n``
    keys per table are used.
    """
    if sample is None:
        sample = reuse(sample_keys(src, n, seed))
    else:
        sample = sample.filter(F.col("sample_rank") <= n).select(*KEYS)
    rows = source_rows(src).join(F.broadcast(sample), KEYS, "left_semi")
    tdocs = _docs_for_compare(docs.join(F.broadcast(sample.toDF(*D.DOC_KEY)), D.DOC_KEY, "left_semi"))
    joined = _compared(rows.join(tdocs, KEYS, "left"), tol)
    match = F.col("doc").isNotNull() & (F.size("_diffs") == 0)
    return (
        joined.groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("sampled"), F.count_if(match).alias("matches"))
        .withColumn("passed", F.col("matches") == F.col("sampled"))
    )


# ---- whole-row hashes --------------------------------------------------------------------------

def _enc_source(c) -> Column:
    s = F.col(f"row.{c.name}")
    if c.kind in ("int", "money"):
        v = F.concat(F.lit("n:"), s.cast("decimal(38,2)").cast("string"))
    elif c.kind == "time":
        v = F.concat(F.lit("t:"), F.unix_micros(s).cast("string"))
    else:
        v = F.concat(F.lit("s:"), s)
    return F.coalesce(v, F.lit("N"))


def _enc_target(c) -> Column:
    present = D.field_present(c.name)
    if c.kind in ("int", "money"):
        v = F.concat(F.lit("n:"), D.field_number(c.name, "decimal(38,2)").cast("string"))
    elif c.kind == "time":
        v = F.concat(F.lit("t:"), F.unix_micros(D.field_instant(c.name)).cast("string"))
    else:
        v = F.concat(F.lit("s:"), F.when(D.field_type(c.name) == "STRING", D.field_text(c.name)))
    return (F.when(~present, F.lit("A")).when(D.field_is_null(c.name), F.lit("N"))
            .otherwise(F.coalesce(v, F.lit("X"))))


def _row_hash(table_col: Column, enc) -> Column:
    """md5 over the table's own columns, each length-prefixed so field boundaries are explicit."""
    expr = F.lit(None).cast("string")
    for t, spec in TABLES.items():
        parts = []
        for name in spec.column_names:
            if name == spec.key:
                continue
            c = next(x for x in IMAGE_COLS if x.name == name)
            e = enc(c)
            parts += [F.length(e).cast("string"), F.lit(":"), e]
        expr = F.when(table_col == t, F.md5(F.concat(*parts))).otherwise(expr)
    return expr


def row_hash_check(src: dict[str, DataFrame], docs: DataFrame) -> DataFrame:
    """Every key whose whole row differs: 'missing', 'extra' or 'changed'.

    Each side is reduced to (table, id, md5 of its canonical row) before the join, so the shuffle
    carries a key and 16 bytes per row whatever the row width.
    """
    s = source_rows(src).select(*KEYS, _row_hash(F.col("table_name"), _enc_source).alias("sh"))
    t = D.distinct_fields(docs, th=_row_hash(F.col("collection"), _enc_target)).toDF(*KEYS, "th")
    s = s.withColumn("_s", F.lit(True))
    t = t.withColumn("_t", F.lit(True))
    j = s.join(t, KEYS, "full_outer").fillna(False, ["_s", "_t"])
    kind = (F.when(~F.col("_t"), F.lit("missing"))
            .when(~F.col("_s"), F.lit("extra"))
            .when(~F.col("sh").eqNullSafe(F.col("th")), F.lit("changed")))
    return j.select(*KEYS, kind.alias("kind")).filter(F.col("kind").isNotNull())


# ---- range checksums, sums, group counts -------------------------------------------------------

def range_checksum(src: dict[str, DataFrame], docs: DataFrame, step: int = 100000) -> DataFrame:
    """Count and key sum per key range on both sides; one row per table and occupied bucket.

    With lo and hi the table's smallest and largest source id, n = max(1, ceil((hi-lo)/step)); a key
    below lo is bucket -1, above lo+n*step bucket n, else least((k-lo) div step, n-1).
    """
    skeys = source_keys(src)
    bounds = skeys.groupBy("table_name").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).select(
        "table_name", "lo",
        F.expr(f"greatest(1L, (hi - lo + {step - 1}) div {step})").alias("n"),
    )
    k = F.col("id")
    bucket = (F.when(k < F.col("lo"), F.lit(-1))
              .when(k > F.col("lo") + F.col("n") * step, F.col("n"))
              .otherwise(F.least(F.expr(f"(id - lo) div {step}"), F.col("n") - 1))).cast("bigint")

    def side(keys: DataFrame, p: str) -> DataFrame:
        # One row per table: the bounds frame is tiny by construction, so it is broadcast.
        return (keys.join(F.broadcast(bounds), "table_name").withColumn("bucket", bucket)
                .groupBy("table_name", "bucket")
                .agg(F.count(F.lit(1)).alias(f"{p}_rows"), F.sum(k.cast("decimal(38,0)")).alias(f"{p}_sum")))

    j = side(skeys, "source").join(side(target_keys(docs, distinct=True), "target"), ["table_name", "bucket"], "full_outer")
    z = F.lit(0).cast("decimal(38,0)")
    out = j.select(
        "table_name", "bucket",
        F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
        F.coalesce("source_sum", z).cast("decimal(38,0)").alias("source_sum"),
        F.coalesce("target_rows", F.lit(0)).alias("target_rows"),
        F.coalesce("target_sum", z).cast("decimal(38,0)").alias("target_sum"),
    )
    return out.withColumn("passed", (F.col("source_rows") == F.col("target_rows")) & (F.col("source_sum") == F.col("target_sum")))


SUM_CHECKS = (("orders.total_amount", "orders", "total_amount"), ("payments.amount", "payments", "amount"))


def sum_check(src: dict[str, DataFrame], docs: DataFrame, checks=SUM_CHECKS, tol: str = "0.10") -> DataFrame:
    """Money totals per side; passed when they differ by strictly less than ``tol``.

    The target side is one pass over the distinct documents of all checked collections.
    """
    spark = docs.sparkSession
    z = F.lit(0).cast("decimal(38,2)")
    names = spark.createDataFrame([(n, t) for n, t, _ in checks], "check_name string, collection string")
    s = _union([src[table].agg(F.coalesce(F.sum(F.col(col).cast("decimal(38,2)")), z).cast("decimal(38,2)").alias("source_total"))
                .select(F.lit(name).alias("check_name"), "source_total") for name, table, col in checks])
    amount = F.lit(None).cast("decimal(38,2)")
    for _, table, col in checks:
        amount = F.when(F.col("collection") == table, D.field_number(col, "decimal(38,2)")).otherwise(amount)
    t = (D.distinct_fields(docs.filter(F.col("collection").isin(*[t for _, t, _ in checks])), amount=amount)
         .groupBy("collection").agg(F.sum("amount").alias("target_total")))
    out = names.join(s, "check_name").join(t, "collection", "left").select(
        "check_name", "source_total", F.coalesce("target_total", z).cast("decimal(38,2)").alias("target_total"))
    return out.withColumn(
        "passed", F.abs(F.col("source_total") - F.col("target_total")) < F.lit(tol).cast("decimal(38,2)"))


def group_count_check(src: dict[str, DataFrame], docs: DataFrame, table: str = "orders", by: str = "status") -> DataFrame:
    """Per-group counts on both sides, including the null group and groups seen on one side."""
    s = src[table].groupBy(F.col(by).alias("g")).agg(F.count(F.lit(1)).alias("source_count"))
    t = (D.distinct_fields(docs.filter(F.col("collection") == table), g=D.field_text(by))
         .groupBy("g").agg(F.count(F.lit(1)).alias("target_count")))
    j = s.join(t, s["g"].eqNullSafe(t["g"]), "full_outer")
    return j.select(
        F.coalesce(s["g"], t["g"]).alias(by),
        F.coalesce("source_count", F.lit(0)).alias("source_count"),
        F.coalesce("target_count", F.lit(0)).alias("target_count"),
    ).withColumn("passed", F.col("source_count") == F.col("target_count"))


# ---- missing and extra keys --------------------------------------------------------------------

def key_sides(src: dict[str, DataFrame], docs: DataFrame) -> DataFrame:
    """Every key with the sides that hold it: (table_name, id, in_source, in_target).

    Both key sets are tagged and grouped by key in one aggregation (combined map-side), which
    also absorbs exported repeats; set differences of whole tables read each side once.
    """
    tagged = source_keys(src).select(*KEYS, F.lit(1).alias("_s"), F.lit(0).alias("_t")).unionByName(
        target_keys(docs).select(*KEYS, F.lit(0).alias("_s"), F.lit(1).alias("_t")))
    return tagged.groupBy(*KEYS).agg((F.max("_s") == 1).alias("in_source"), (F.max("_t") == 1).alias("in_target"))


def missing_keys(src: dict[str, DataFrame], docs: DataFrame, n: int | None = 1000) -> DataFrame:
    """Source keys without a document: of each table's ``n`` largest ids, or of all ids if n is None."""
    if n is None:
        return key_sides(src, docs).filter(F.col("in_source") & ~F.col("in_target")).select(*KEYS)
    top = reuse(top_keys(src, n).drop("rank"))
    hit = target_keys(docs).join(F.broadcast(top), KEYS, "left_semi")
    return top.join(hit, KEYS, "left_anti")


def extra_keys(src: dict[str, DataFrame], docs: DataFrame, n: int | None = 1000) -> DataFrame:
    """Document keys without a source row: of each collection's ``n`` largest ids, or all if None."""
    if n is None:
        return key_sides(src, docs).filter(~F.col("in_source") & F.col("in_target")).select(*KEYS)
    w = Window.partitionBy("table_name").orderBy(F.desc("id"))
    top = reuse(target_keys(docs).withColumn("_r", F.dense_rank().over(w))
                .filter(F.col("_r") <= n).drop("_r").distinct())
    hit = source_keys(src).join(F.broadcast(top), KEYS, "left_semi")
    return top.join(hit, KEYS, "left_anti")


def marker_check(docs: DataFrame, collection: str = "orders", key: int = 999999, field: str = "status",
                 expected: str = "PAID") -> DataFrame:
    """Whether a sentinel document holds its expected value; always exactly one row."""
    d = D.with_variant(docs.filter((F.col("collection") == collection) & (F.col("doc_id") == key)))
    return d.agg(
        (F.count(F.lit(1)) > 0).alias("found"),
        F.max(D.field_text(field)).alias("status"),
    ).withColumn("passed", F.coalesce(F.col("status") == F.lit(expected), F.lit(False)))


def schema_check(docs: DataFrame) -> DataFrame:
    """Per collection of the source tables: for each source column and each other field seen,
    how many distinct documents hold it, hold it as null, and hold a value of the wrong JSON type.

    Integers need a JSON integer, money a number, text a string, and instants a string readable
    as an instant. Fields no source column declares are reported with ``known`` false.
    """
    spark = docs.sparkSession
    declared = spark.createDataFrame(
        [(t, c.name, c.kind) for t, spec in TABLES.items() for c in spec.columns if c.name != spec.key],
        "table_name string, field_name string, kind string")
    kinds = spark.createDataFrame(
        [(t, c.name, c.kind) for t, spec in TABLES.items() for c in spec.columns],
        "table_name string, field_name string, kind string")
    d = D.with_variant(D.distinct_docs(docs.filter(F.col("collection").isin(*TABLES))))
    fields = (d.select(F.col("collection").alias("table_name"),
                       F.explode(F.expr("try_variant_get(doc, '$', 'map<string,variant>')")).alias("field_name", "value"))
              .filter(~F.col("field_name").isin("_id", "_source_ts")))
    t = F.expr("schema_of_variant(value)")
    is_null = F.expr("is_variant_null(value)")
    integer = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    number = integer | t.isin("DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    text = t == "STRING"
    from ferry.functions import parse_instant

    instant = text & parse_instant(F.expr("try_variant_get(value, '$', 'string')")).isNotNull()
    ok = (F.when(F.col("kind") == "int", integer).when(F.col("kind") == "money", number)
          .when(F.col("kind") == "text", text).when(F.col("kind") == "time", instant).otherwise(F.lit(True)))
    seen = (fields.join(F.broadcast(kinds), ["table_name", "field_name"], "left")
            .groupBy("table_name", "field_name")
            .agg(F.count(F.lit(1)).alias("present_docs"), F.count_if(is_null).alias("null_docs"),
                 F.count_if(~is_null & ~ok).alias("wrong_type_docs")))
    return (declared.join(seen, ["table_name", "field_name"], "full_outer")
            .join(F.broadcast(kinds.select("table_name", "field_name", F.lit(True).alias("known"))),
                  ["table_name", "field_name"], "left")
            .select("table_name", "field_name", F.coalesce("known", F.lit(False)).alias("known"),
                    F.coalesce("present_docs", F.lit(0)).cast("bigint").alias("present_docs"),
                    F.coalesce("null_docs", F.lit(0)).cast("bigint").alias("null_docs"),
                    F.coalesce("wrong_type_docs", F.lit(0)).cast("bigint").alias("wrong_type_docs")))
