"""What replaying each change does to the target: inserted, updated, stale, deleted, delete_noop.

Per key the stored row starts as the extract row (if any) and changes are replayed in log order.
An upsert whose version is at least the stored version replaces it ('inserted' when nothing is
stored, else 'updated'); an older one is 'stale'. A delete removes the stored row whatever its
version ('deleted'), or finds nothing ('delete_noop').

Because stale upserts change nothing and accepted ones only raise the version, the stored version
before an event is the largest upsert version since the key's last delete. That makes the replay a
segmented running maximum, computed without a per-key sequential loop and without putting a hot
key in one task: events are scanned per (key, position bucket), each bucket is summarised, the
summaries are scanned per key to give each bucket its carried-in state, and the carry is joined
back to the bucket's events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.operators.fold import DEFAULT_BUCKET_WIDTH

KEYS = ["table_name", "id"]


def change_outcomes(ev: DataFrame, keys: list[str] = KEYS, bucket_width: int = DEFAULT_BUCKET_WIDTH,
                    once_per: list[str] | None = None, materialize: bool = True) -> DataFrame:
    """Classify events (fold events plus any payload columns) by their effect; start rows are dropped.

    ``ev`` needs ``keys``, ``_pos``, ``_del`` and ``_ver``; other columns are carried through.
    ``once_per`` names columns that, with the key and position, identify a delivery (for example
    topic and partition): repeated deliveries are then dropped inside the key-bucket partitioning,
    without a shuffle of their own.
    """
    kb = keys + ["_bucket"]
    upsert = ~F.col("_del")
    # One exchange by (key, bucket); every window below partitions by a superset of these columns
    # and reuses it.
    e = ev.withColumn("_bucket", F.floor(F.col("_pos") / F.lit(bucket_width)).cast("bigint")).repartition(*kb)
    if once_per is not None:
        copies = Window.partitionBy(*kb, *once_per, "_pos").orderBy("_pos")
        e = e.withColumn("_copy", F.row_number().over(copies)).filter(F.col("_copy") == 1).drop("_copy")
    before = Window.partitionBy(*kb).orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    e = e.withColumn("_seg", F.coalesce(F.sum(F.col("_del").cast("int")).over(before), F.lit(0)))
    in_seg = Window.partitionBy(*kb, "_seg").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    e = (e.withColumn("_lmax", F.max(F.when(upsert, F.col("_ver"))).over(in_seg))
         .withColumn("_lcnt", F.coalesce(F.count(F.when(upsert, F.lit(1))).over(in_seg), F.lit(0))))

    if materialize:
        # The events feed both the bucket summaries and the final join: a reliable checkpoint (in
        # the shared checkpoint folder) keeps the decode and the exchange from running twice.
        e = e.checkpoint(eager=True)

    # Per bucket: does it delete, and which upserts follow its last delete (all if it has none).
    last_del = F.max(F.when(F.col("_del"), F.col("_pos"))).over(Window.partitionBy(*kb))
    summary = (
        e.withColumn("_bdel", last_del)
        .withColumn("_tail", upsert & (F.col("_bdel").isNull() | (F.col("_pos") > F.col("_bdel"))))
        .groupBy(*kb)
        .agg(F.max(F.col("_bdel").isNotNull()).alias("_has_del"),
             F.max(F.when(F.col("_tail"), F.col("_ver"))).alias("_tmax"),
             F.count_if(F.col("_tail")).alias("_tcnt"))
    )
    upto = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    summary = summary.withColumn("_grp", F.sum(F.col("_has_del").cast("int")).over(upto))
    grp_upto = Window.partitionBy(*keys, "_grp").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    prev = Window.partitionBy(*keys).orderBy("_bucket")
    carry = (
        summary.withColumn("_amax", F.max("_tmax").over(grp_upto))
        .withColumn("_acnt", F.sum("_tcnt").over(grp_upto))
        .select(*kb, F.lag("_amax").over(prev).alias("_cmax"),
                F.coalesce(F.lag("_acnt").over(prev), F.lit(0)).alias("_ccnt"))
    )

    # Every (key, bucket) of the events has a summary row, so an inner join keeps every event; it
    # also lets both sides plan identically, so the events' exchange is computed once and reused.
    j = e.join(carry, kb)
    first_seg = F.col("_seg") == 0
    stored_cnt = F.col("_lcnt") + F.when(first_seg, F.coalesce(F.col("_ccnt"), F.lit(0))).otherwise(F.lit(0))
    stored_max = F.when(first_seg, F.greatest(F.col("_lmax"), F.col("_cmax"))).otherwise(F.col("_lmax"))
    outcome = (
        F.when(F.col("_del"), F.when(stored_cnt > 0, F.lit("deleted")).otherwise(F.lit("delete_noop")))
        .when(stored_cnt == 0, F.lit("inserted"))
        .when(F.col("_ver") >= stored_max, F.lit("updated"))
        .otherwise(F.lit("stale"))
    )
    return (j.filter(F.col("_pos") >= 0).withColumn("outcome", outcome)
            .drop("_bucket", "_seg", "_lmax", "_lcnt", "_cmax", "_ccnt"))
