"""Streaming change statistics and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators.changes import POSITION, classify_records


def interval_counts(records: DataFrame, every: str = "5 seconds") -> DataFrame:
    """Per interval counts as a streaming aggregation; the state holds one row per interval."""
    c = classify_records(records)
    usable = F.col("reason").isNull()
    return c.groupBy(F.window("timestamp", every).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(usable).alias("applied"),
        F.count_if(usable & F.col("op").isin("c", "r")).alias("inserts"),
        F.count_if(usable & (F.col("op") == "u")).alias("updates"),
        F.count_if(usable & (F.col("op") == "d")).alias("deletes"),
    )


def start_stats(spark: SparkSession, records: DataFrame, out: str, checkpoint: str, every: str = "5 seconds"):
    """Maintain interval counts across batches; intervals changed by a batch (late records
    included) are rewritten under ``out``/batch=<id>, and the newest row per interval wins."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return (interval_counts(records, every).writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_stats(spark: SparkSession, out: str) -> DataFrame:
    """The latest counts of every interval, as a batch frame."""
    return (spark.read.parquet(out).groupBy("window_start")
            .agg(F.max_by(F.struct("events", "applied", "inserts", "updates", "deletes"), "_batch").alias("s"))
            .select("window_start", "s.*"))


def start_quarantine(records: DataFrame, out: str, checkpoint: str):
    """Append unusable records to a Parquet quarantine table, once per position across batches.

    Only rejected rows reach the de-duplication state, so it grows with bad records, not the log.
    """
    bad = (classify_records(records).filter(F.col("reason").isNotNull())
           .select("topic", "partition", "offset", "reason", F.col("text").alias("value"))
           .dropDuplicates(POSITION))
    return (bad.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())
