"""Parquet readers for source extracts, the change log, consumer offsets, the copy ledger and the
target export.

Every reader declares its schema, so a file with an unexpected shape fails at planning time rather
than in the middle of a job, and Spark skips schema inference. Reads are lazy: filters and column
selections applied later are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferry.spec import TABLES, TableSpec

# The broker's transport record, as the Kafka source delivers it.
CHANGE_RECORDS_SCHEMA = (
    "topic string, `partition` int, `offset` bigint, key binary, value binary, `timestamp` timestamp"
)
COMMITTED_OFFSETS_SCHEMA = (
    "group_id string, topic string, `partition` int, committed_offset bigint, committed_at timestamp"
)
COPY_LEDGER_SCHEMA = (
    "run_id string, table_name string, range_lo bigint, range_hi bigint, rows_copied bigint, "
    "status string, finished_at timestamp"
)
REPLICA_DOCS_SCHEMA = "collection string, doc_id bigint, body string"


def _path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, base: str, spec: TableSpec, prefix: str = "src_") -> DataFrame:
    """The source extract of one table, typed by its spec."""
    return spark.read.schema(spec.ddl).parquet(_path(base, prefix + spec.name))


def read_extracts(spark: SparkSession, base: str, prefix: str = "src_") -> dict[str, DataFrame]:
    return {name: read_extract(spark, base, spec, prefix) for name, spec in TABLES.items()}


def read_change_records(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(CHANGE_RECORDS_SCHEMA).parquet(_path(base, "change_records"))


def read_committed_offsets(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(COMMITTED_OFFSETS_SCHEMA).parquet(_path(base, "committed_offsets"))


def read_copy_ledger(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(COPY_LEDGER_SCHEMA).parquet(_path(base, "copy_ledger"))


def read_replica_docs(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(REPLICA_DOCS_SCHEMA).parquet(_path(base, "replica_docs"))
