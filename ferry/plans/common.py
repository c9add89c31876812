"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators.changes import usable_changes
from ferry.session import prepare
from ferry.sources import read_change_records, read_committed_offsets, read_extracts
from ferry.spec import TOPIC_PREFIX


def setup(spark: SparkSession) -> SparkSession:
    return prepare(spark)


def extracts(spark: SparkSession, data_dir: str, tables: list[str] | None = None) -> dict[str, DataFrame]:
    ex = read_extracts(spark, data_dir)
    return ex if tables is None else {t: ex[t] for t in tables}


def table_records(spark: SparkSession, data_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Raw change records, limited at the scan to the topics of ``tables`` when given."""
    rec = read_change_records(spark, data_dir)
    if tables is not None:
        rec = rec.filter(F.col("topic").isin(*[TOPIC_PREFIX + t for t in tables]))
    return rec


def committed_positions(spark: SparkSession, data_dir: str, group: str = "replicator-main") -> DataFrame:
    """The consumer group's next offset to read per topic partition (largest commit wins)."""
    return (
        read_committed_offsets(spark, data_dir)
        .filter(F.col("group_id") == group)
        .groupBy("topic", "partition")
        .agg(F.max("committed_offset").alias("committed_offset"))
    )


def changes(spark: SparkSession, data_dir: str, tables: list[str] | None = None) -> DataFrame:
    return usable_changes(table_records(spark, data_dir, tables))
