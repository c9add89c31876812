"""Snapshot-copy jobs: plan ranges, copy into the document target, resume, audit the ledger."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ferry.operators import snapshot as S
from ferry.operators.documents import to_documents
from ferry.plans.common import extracts, setup
from ferry.session import run_dir
from ferry.sources import read_copy_ledger
from ferry.sources.ranges import Database, Extracts
from ferry.spec import TABLES


def key_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    setup(spark)
    return S.key_bounds(extracts(spark, data_dir))


def key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    setup(spark)
    return S.key_ranges(extracts(spark, data_dir))


def resume_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a stopped copy: the ranges no run finished, found from the ledger (any complete
    row) rather than from the highest finished range, are copied, and a complete ledger row is
    appended for each after its write.

    The resumed target keeps the earlier runs' ledger rows, so their copied row counts carry
    forward into the progress figures. Returns the ranges that were unfinished.
    """
    setup(spark)
    src = extracts(spark, data_dir)
    ledger = read_copy_ledger(spark, data_dir)
    target = run_dir(spark, "resume-copy")
    ledger.write.parquet(f"{target}/_ledger")
    unfinished = S.resume_ranges(src, spark.read.parquet(f"{target}/_ledger"))
    unfinished.write.parquet(f"{target}/_unfinished")
    copy_tables(spark, Extracts(src), target, "resume-1")
    return spark.read.parquet(f"{target}/_unfinished")


def verify_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    setup(spark)
    return S.verify_ledger(read_copy_ledger(spark, data_dir), extracts(spark, data_dir))


def copy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    setup(spark)
    return S.copy_summary(read_copy_ledger(spark, data_dir), extracts(spark, data_dir))


def orders_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    setup(spark)
    return to_documents(extracts(spark, data_dir, ["orders"])["orders"], TABLES["orders"])


def copy_tables(spark: SparkSession, source: Extracts | Database, target: str, run_id: str, step_ranges: int = S.STEP_RANGES) -> str:
    """Copy every table, parents first, recording finished ranges in ``target``/_ledger."""
    ledger = f"{target}/_ledger"
    for name in TABLES:
        if name in source.tables:
            S.copy_table(spark, name, source, target, ledger, run_id, step_ranges=step_ranges)
    return ledger


def read_copy(spark: SparkSession, target: str) -> DataFrame:
    """The recorded documents of all tables under ``target``."""
    return reduce(DataFrame.unionByName, [S.read_target(spark, target, f"{target}/_ledger", name) for name in TABLES])


def snapshot_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all extracts into an empty document target, one versioned document per row.

    Each table is copied after its parents; its documents are written before its ledger rows are
    appended, so a rerun copies exactly what is not recorded. A second run finds every range
    complete and copies nothing. Returns the target's documents.
    """
    setup(spark)
    target = run_dir(spark, "snapshot")
    copy_tables(spark, Extracts(extracts(spark, data_dir)), target, "run-1")
    return read_copy(spark, target)


def copy_from_database(spark: SparkSession, data_dir: str, url: str | None = None, properties: dict[str, str] | None = None,
                       target: str | None = None, step_ranges: int = 64) -> DataFrame:
    """Copy the source tables out of a relational database by key range, and report every range.

    ``url`` and ``properties`` are those of Spark's JDBC source; without them the extracts stand in
    for the database. Progress is saved every ``step_ranges`` ranges. A copy that stopped goes on if
    it is given the same ``target``: recorded ranges are not read again, unrecorded documents are not
    counted. Returns each range with its documents, its largest key and the table's documents so far.
    """
    setup(spark)
    target = target or run_dir(spark, "database-copy")
    source = Database(spark, url, properties) if url else Extracts(extracts(spark, data_dir))
    copy_tables(spark, source, target, "copy", step_ranges)
    return S.copied_ranges(read_copy(spark, target))
