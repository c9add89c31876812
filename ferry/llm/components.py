"""Connected components of nodes that meet in shared buckets, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(meetings: DataFrame, folder: str) -> DataFrame:
    """Columns node and component (its smallest reachable node) from rows of node and bucket.

    Nodes in one bucket are connected. In each round every node takes the smallest label in its
    buckets and then that label's own label, so that long chains shrink quickly. Rounds are written
    below ``folder``; a bucket of any size is only ever summed.
    """
    spark = meetings.sparkSession
    meetings.select("node", "bucket").distinct().write.parquet(f"{folder}/meetings")
    meetings = spark.read.parquet(f"{folder}/meetings")
    labels, turn = meetings.groupBy("bucket").agg(F.min("node").alias("component")), 0
    labels = meetings.join(labels, "bucket").groupBy("node").agg(F.min("component").alias("component"))
    while True:
        labels.write.parquet(f"{folder}/labels-{turn}")
        labels = spark.read.parquet(f"{folder}/labels-{turn}")
        lowest = meetings.join(labels, "node").groupBy("bucket").agg(F.min("component").alias("low"))
        better = meetings.join(lowest, "bucket").groupBy("node").agg(F.min("low").alias("low"))
        if turn and labels.join(better, "node").filter("low < component").isEmpty():
            return labels
        step = labels.join(better, "node").select("node", F.least("low", "component").alias("low"))
        above = labels.select(F.col("node").alias("low"), F.col("component").alias("above"))
        labels, turn = step.join(above, "low", "left").select("node", F.least("low", "above").alias("component")), turn + 1
