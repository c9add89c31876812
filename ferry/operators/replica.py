"""Writing and reading replica tables: the fold state and one typed table per source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.spec import TABLES, image_columns


def write_state(state: DataFrame, path: str) -> None:
    """Persist a fold's state (winners and delete positions), partitioned by table.

    The fold's output is already spread over the cluster by key, so it is written from those
    partitions without another shuffle; rows are sorted by key within each file so Parquet
    statistics let key lookups skip data.
    """
    (state.sortWithinPartitions("table_name", "id")
     .write.mode("overwrite").partitionBy("table_name").parquet(path))


def read_state(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def replica_table(state: DataFrame, table: str) -> DataFrame:
    """The user-facing rows of one table: typed columns of each present key, plus its version."""
    spec = TABLES[table]
    cols = [F.col("id")] + [F.col(f"winner.payload.{c}").alias(c) for c in spec.column_names if c != spec.key]
    return state.filter((F.col("table_name") == table) & F.col("winner").isNotNull()).select(
        *cols,
        F.col("winner.version").alias("version"),
        F.when(F.col("winner.pos") >= 0, F.col("winner.pos")).alias("offset"),
    )


def write_replicas(spark: SparkSession, state_path: str, out_dir: str) -> None:
    """Write the replica tables from a written state in one job, one folder per source table.

    ``out_dir/table_name=<t>`` holds table ``t``'s present rows with typed columns (every table's
    columns are stored; those of other tables are all null and cost almost nothing in Parquet).
    """
    state = read_state(spark, state_path).filter(F.col("winner").isNotNull())
    cols = [F.col(f"winner.payload.{c.name}").alias(c.name) for c in image_columns() if c.name != "id"]
    (state.select("table_name", "id", *cols, F.col("winner.version").alias("version"),
                  F.when(F.col("winner.pos") >= 0, F.col("winner.pos")).alias("offset"))
     .write.mode("overwrite").partitionBy("table_name").parquet(out_dir))
