"""Jobs that re-check and reproduce the source schema: constraints, orphans, cascades, upserts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators import constraints as K
from ferry.plans.common import extracts, setup
from ferry.session import run_dir
from ferry.spec import AS_OF


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    setup(spark)
    return K.constraint_check(extracts(spark, data_dir))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    setup(spark)
    return K.orphan_rows(extracts(spark, data_dir))


def cascade_deletes(spark: SparkSession, data_dir: str, modulus: int = 1000, remainder: int = 7) -> DataFrame:
    """Delete the customers whose id mod ``modulus`` is ``remainder`` and list every row it removes."""
    setup(spark)
    src = extracts(spark, data_dir)
    deleted = src["customers"].filter(F.pmod(F.col("id"), F.lit(modulus)) == remainder).select("id")
    return K.cascade_deletes(src, "customers", deleted)


def restricted_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ask to delete every product; those that order items still reference are refused, row by row.

    The products that remain are written to a folder of their own. Returns each product's outcome and
    how many order items reference it.
    """
    setup(spark)
    out = run_dir(spark, "restricted-deletes")
    src = extracts(spark, data_dir, ["products", "order_items"])
    K.delete_outcomes(src, "products", src["products"].select("id")).write.parquet(f"{out}/outcomes")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    src["products"].join(outcomes.filter("outcome = 'deleted'"), "id", "left_anti").write.parquet(f"{out}/products")
    return outcomes


def restore_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the source tables from the target's documents, as far as the source's schema accepts them.

    Each table is written once, parents first, to ``<table>/outcome=<outcome>``: the folder of 'loaded'
    has the rows to load, the others the documents that were set aside. Returns each document's outcome.
    """
    from ferry.operators.documents import write_distinct_docs
    from ferry.operators.restore import LOADED, accept_rows, read_rows
    from ferry.sources import read_replica_docs
    from ferry.spec import TABLES

    setup(spark)
    out = run_dir(spark, "restore")
    docs = write_distinct_docs(read_replica_docs(spark, data_dir).filter(F.col("collection").isin(*TABLES)), f"{out}/documents")
    loaded, outcomes = {}, []
    for name, spec in TABLES.items():
        rows = accept_rows(read_rows(docs.filter(F.col("collection") == name), spec), spec, loaded)
        (rows.withColumn("body", F.when(F.col("outcome") != LOADED, F.col("body")))
         .write.partitionBy("outcome").parquet(f"{out}/{name}"))
        written = spark.read.schema(f"{spec.ddl}, body string, outcome string").parquet(f"{out}/{name}")
        loaded[name] = written.filter(F.col("outcome") == LOADED).select(*spec.column_names)
        outcomes.append(written.select(F.lit(name).alias("table_name"), "id", "outcome"))
    return K._union(outcomes)


def upsert_marker_order(spark: SparkSession, data_dir: str, key: int = 999999) -> DataFrame:
    """Insert or update the sentinel order: status PAID and a fresh updated_at, as the source writes."""
    setup(spark)
    orders = extracts(spark, data_dir, ["orders"])["orders"]
    insert = {"customer_id": 1, "status": "PAID", "total_amount": Decimal("100.00"),
              "created_at": AS_OF, "updated_at": AS_OF}
    return K.upsert_row(spark, orders, key, {"status": "PAID"}, insert, AS_OF)


def generate_source_tables(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Generate the five source tables at the size of the given extracts, write them, and check
    them against the source schema's constraints (every count should be zero)."""
    from ferry.operators.generate import generate_tables
    from ferry.sources import read_extract
    from ferry.spec import TABLES

    setup(spark)
    src = extracts(spark, data_dir)
    counts = {r["table_name"]: r["n"] for r in K._union([
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("table_name"), "n") for t, df in src.items()]).collect()}
    out = run_dir(spark, "generated")
    for name, df in generate_tables(spark, counts, seed).items():
        df.write.parquet(f"{out}/src_{name}.parquet")
    generated = {t: read_extract(spark, out, spec) for t, spec in TABLES.items()}
    return K.constraint_check(generated)
