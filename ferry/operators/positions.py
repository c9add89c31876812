"""Log positions: which records a consumer still has to apply, and where it stands afterwards.

A position is the next offset to read of a topic partition. It always comes from the records that were
applied, never from another look at the log, so what arrives in between is left for the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTITION = ["topic", "partition"]


def records_from(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after their partition's position; all records of partitions without one."""
    return (records.join(positions.select(*PARTITION, "committed_offset"), PARTITION, "left")
            .filter(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))).drop("committed_offset"))


def records_before(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records before their partition's position; none of partitions without one."""
    return (records.join(positions.select(*PARTITION, "committed_offset"), PARTITION)
            .filter(F.col("offset") < F.col("committed_offset")).drop("committed_offset"))


def advance(positions: DataFrame, applied: DataFrame, group: str) -> DataFrame:
    """The positions after ``applied`` records, as commits of the consumer ``group``."""
    reached = applied.groupBy(*PARTITION).agg((F.max("offset") + 1).alias("committed_offset"))
    return (positions.select(*PARTITION, "committed_offset").unionByName(reached)
            .groupBy(*PARTITION).agg(F.max("committed_offset").alias("committed_offset"))
            .select(F.lit(group).alias("group_id"), *PARTITION, "committed_offset", F.current_timestamp().alias("committed_at")))
