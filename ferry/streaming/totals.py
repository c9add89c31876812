"""Totals per status, kept current while the change stream is applied.

The rows behind the totals are kept as the replication stream keeps its replica: a start and one folder
per batch, each counted once its commit row is written. A batch looks up only the keys that it changes.
Their old rows are taken out of the totals of the batch before, their new rows are added, and the new
totals are written before the batch is committed. A batch that is delivered again after its commit is
left out; one that stopped earlier is written anew from the same older state.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators.changes import route_changes, usable_changes
from ferry.operators.fold import KEYS, change_events, fold, state_events
from ferry.spec import image_columns
from ferry.streaming import replicate as R

#: The tables with totals, and the column that is summed up.
AMOUNTS = {"orders": "total_amount", "payments": "amount"}
_KEPT = ["status", *AMOUNTS.values()]


def _slim(events: DataFrame) -> DataFrame:
    """Fold events whose row images hold nothing but what the totals need."""
    fields = [(F.col(f"_payload.{c.name}") if c.name in _KEPT else F.lit(None).cast(c.dtype)).alias(c.name) for c in image_columns()]
    return events.withColumn("_payload", F.when(F.col("_payload").isNotNull(), F.struct(*fields)))


def _entries(state: DataFrame, sign: int) -> DataFrame:
    """Each present row as an entry that adds it to its status (``sign`` 1) or takes it out (-1)."""
    amount = F.coalesce(*[F.when(F.col("table_name") == t, F.col(f"winner.payload.{c}").cast("decimal(38,2)")) for t, c in AMOUNTS.items()],
                        F.lit(0).cast("decimal(38,2)"))
    return state.filter(F.col("winner").isNotNull()).select(
        "table_name", F.col("winner.payload.status").alias("status"), F.lit(sign).cast("bigint").alias("rows"),
        (amount * F.lit(sign)).cast("decimal(38,2)").alias("total"))


def _write_totals(parts: list[DataFrame], target: str, number: int) -> None:
    """Add up ``parts`` and write the statuses that have rows; there are few, so one file holds them."""
    (reduce(DataFrame.unionByName, parts).groupBy("table_name", "status")
     .agg(F.sum("rows").alias("rows"), F.sum("total").cast("decimal(38,2)").alias("total")).filter(F.col("rows") != 0)
     .coalesce(1).write.mode("overwrite").parquet(f"{target}/totals/{number}"))


def _newest(spark: SparkSession, target: str) -> int:
    """The last batch that counts; -1 is the start."""
    return max(R.committed(spark, target, "start") + R.committed(spark, target, "batch"))


def initialise(spark: SparkSession, target: str, start_events: DataFrame) -> None:
    """Write the starting rows and their totals unless ``target`` has them."""
    if not R.committed(spark, target, "start"):
        start = R.folder_of(target, "start", -1)
        R.write_tables(fold(_slim(start_events)), start)
        _write_totals([_entries(R.read_tables(spark, target, [("start", -1)]), 1)], target, -1)
        R.commit(spark, target, "start", -1)


def apply_batch(spark: SparkSession, target: str, batch: DataFrame, batch_id: int, made: list[tuple[str, int]] | None = None,
                merge_every: int = R.MERGE_EVERY) -> None:
    """Fold one micro-batch, move its rows between the totals, and commit."""
    newest = _newest(spark, target)
    if batch_id <= newest:
        return
    changes = usable_changes(route_changes(batch, include=list(AMOUNTS)).drop("table_name"))
    R.write_tables(fold(_slim(change_events(changes))), R.folder_of(target, "batch", batch_id))
    changed = R.read_tables(spark, target, [("batch", batch_id)])
    before = R.read_state(spark, target, changed.select(*KEYS))
    after = fold(state_events(before).unionByName(state_events(changed)))
    _write_totals([spark.read.parquet(f"{target}/totals/{newest}"), _entries(before, -1), _entries(after, 1)], target, batch_id)
    R.commit(spark, target, "batch", batch_id)
    if made is not None:
        made.append(("batch", batch_id))
    if batch_id % merge_every == merge_every - 1:
        R.merge_state(spark, target, made)


def start_totals(spark: SparkSession, records: DataFrame, target: str, checkpoint: str, merge_every: int = R.MERGE_EVERY):
    """Start keeping totals over ``records`` (a streaming DataFrame) until all that is there is read; returns the query."""
    made: list[tuple[str, int]] = []
    return (records.writeStream.foreachBatch(lambda df, number: apply_batch(spark, target, df, number, made, merge_every))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_totals(spark: SparkSession, target: str) -> DataFrame:
    """The totals as of the last committed batch: one row per table and status."""
    return spark.read.parquet(f"{target}/totals/{_newest(spark, target)}")
