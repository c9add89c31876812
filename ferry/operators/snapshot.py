"""The ranged snapshot copy: plan key ranges, copy what no run finished, keep a ledger.

Keys are sparse, so ranges are derived from the data (only ranges that hold keys) rather than
enumerated from 0 to the largest key. The ledger is an append-only table with one row per finished
range; a range is finished if any run completed it, so a resume never depends on the highest
finished range (ranges finish out of order).

A table is copied in steps of many ranges. Each step writes its documents and then records its
ranges, so a stop loses one step at most, and what it left unrecorded is never counted.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.operators.documents import table_documents, write_documents
from ferry.sources import COPY_LEDGER_SCHEMA
from ferry.sources.ranges import Database, Extracts, occupied_ranges, range_of
from ferry.spec import AS_OF

RANGE_WIDTH = 10000
#: Ranges that one step of a copy writes and records together.
STEP_RANGES = 10_000
RANGE_KEYS = ["table_name", "range_lo", "range_hi"]


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_bounds(src: dict[str, DataFrame]) -> DataFrame:
    """Smallest and largest key and row count per table; an empty table has max 0, as the source says."""
    return _union([
        df.agg(F.min("id").alias("min_id"), F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("max_id"),
               F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t).alias("table_name"), "min_id", "max_id", "row_count")
        for t, df in src.items()
    ])


def key_ranges(src: dict[str, DataFrame], width: int = RANGE_WIDTH) -> DataFrame:
    """Occupied ``width``-key ranges per table, aligned to multiples of ``width``, with their rows."""
    return _union([occupied_ranges(df, width).select(F.lit(t).alias("table_name"), "range_lo", "range_hi", "rows")
                   for t, df in src.items()])


def completed_ranges(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("status") == "complete").select(*RANGE_KEYS).distinct()


def resume_ranges(src: dict[str, DataFrame], ledger: DataFrame, width: int = RANGE_WIDTH) -> DataFrame:
    """Occupied ranges that no run completed, with their extract rows."""
    return key_ranges(src, width).join(completed_ranges(ledger), RANGE_KEYS, "left_anti")


def latest_complete(ledger: DataFrame) -> DataFrame:
    """Per range, rows_copied of the complete record with the latest finished_at (largest on ties)."""
    return (
        ledger.filter(F.col("status") == "complete")
        .groupBy(*RANGE_KEYS)
        .agg(F.max_by("rows_copied", F.struct("finished_at", "rows_copied")).alias("recorded_rows"))
    )


def extract_rows_in(ranges: DataFrame, src: dict[str, DataFrame], width: int = RANGE_WIDTH) -> DataFrame:
    """Extract rows with range_lo <= id < range_hi for arbitrary ranges.

    A range join made an equi-join: each range is listed under every ``width``-aligned block it
    overlaps, and keys are first counted per (block, id) neighbourhood by joining on the block.
    """
    keys = _union([df.select(F.lit(t).alias("table_name"), F.col("id")) for t, df in src.items()])
    keys = keys.withColumn("_blk", range_of(F.col("id"), width))
    r = ranges.select(*RANGE_KEYS).distinct().filter("range_hi > range_lo").withColumn(
        "_blk", F.explode(F.sequence(range_of(F.col("range_lo"), width),
                                     range_of(F.col("range_hi") - 1, width), F.lit(width).cast("bigint"))))
    hits = (keys.join(r, ["table_name", "_blk"])
            .filter((F.col("id") >= F.col("range_lo")) & (F.col("id") < F.col("range_hi")))
            .groupBy(*RANGE_KEYS).agg(F.count(F.lit(1)).alias("extract_rows")))
    return ranges.select(*RANGE_KEYS).distinct().join(hits, RANGE_KEYS, "left").fillna(0, ["extract_rows"])


def verify_ledger(ledger: DataFrame, src: dict[str, DataFrame], width: int = RANGE_WIDTH) -> DataFrame:
    """Per recorded range: ledger rows, complete rows, the latest recorded count, the true count."""
    per = ledger.groupBy(*RANGE_KEYS).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("status") == "complete").alias("complete_records"),
    )
    out = per.join(latest_complete(ledger), RANGE_KEYS, "left").join(extract_rows_in(per, src, width), RANGE_KEYS, "left")
    return out.select(
        *RANGE_KEYS, "records", "complete_records", "recorded_rows", "extract_rows",
        ((F.col("complete_records") >= 1) & F.coalesce(F.col("recorded_rows") == F.col("extract_rows"), F.lit(False))).alias("ok"),
    )


def copy_summary(ledger: DataFrame, src: dict[str, DataFrame], width: int = RANGE_WIDTH) -> DataFrame:
    """Copy progress per table from the ledger, plus a TOTAL row.

    Extract row counts come from the occupied ranges (one aggregation per extract); the per-table
    frame, one row per table, is computed once and also gives the TOTAL row.
    """
    from ferry.session import reuse

    spark = ledger.sparkSession
    ranges = key_ranges(src, width)
    done = ranges.join(latest_complete(ledger), RANGE_KEYS, "inner")
    tables = spark.createDataFrame([(t,) for t in src], "table_name string")
    r = ranges.groupBy("table_name").agg(F.count(F.lit(1)).alias("ranges"), F.sum("rows").alias("source_rows"))
    d = done.groupBy("table_name").agg(F.count(F.lit(1)).alias("done"), F.sum("recorded_rows").alias("rows"))
    times = ledger.groupBy("table_name").agg(F.min("finished_at").alias("t0"), F.max("finished_at").alias("t1"),
                                             F.count(F.lit(1)).alias("ledger_rows"))
    per = reuse(tables.join(r, "table_name", "left").join(d, "table_name", "left").join(times, "table_name", "left")
                .fillna(0, ["ranges", "done", "rows", "ledger_rows", "source_rows"]))
    status = (F.when(F.col("done") == F.col("ranges"), F.lit("COMPLETE"))
              .when(F.col("ledger_rows") > 0, F.lit("IN_PROGRESS")).otherwise(F.lit("PENDING")))
    all_t = ledger.agg(F.min("finished_at").alias("t0"), F.max("finished_at").alias("t1"))
    total = per.agg(*[F.sum(c).alias(c) for c in ("ranges", "done", "rows", "source_rows")]).crossJoin(all_t).select(
        F.lit("TOTAL").alias("table_name"), F.lit(None).cast("string").alias("status"), "ranges", "done", "rows",
        "source_rows", "t0", "t1")
    rows = per.select("table_name", status.alias("status"), "ranges", "done", "rows", "source_rows", "t0", "t1").unionByName(total)
    secs = F.coalesce(F.unix_micros("t1") - F.unix_micros("t0"), F.lit(0)) / F.lit(1e6)
    return rows.select(
        "table_name", "status", F.col("ranges").cast("bigint").alias("ranges"), F.col("done").cast("bigint").alias("done"),
        F.col("rows").cast("bigint").alias("rows"), F.col("source_rows").cast("bigint").alias("source_rows"),
        F.when(F.col("source_rows") == 0, F.lit(100.0)).otherwise(F.col("rows") * 100.0 / F.col("source_rows")).alias("percent"),
        secs.cast("double").alias("seconds"),
        F.when(secs != 0, F.col("rows") / secs).cast("double").alias("rows_per_sec"),
    )


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; an empty one before the first append."""
    from ferry.session import path_exists

    if not path_exists(spark, path):
        return spark.createDataFrame([], COPY_LEDGER_SCHEMA)
    return spark.read.schema(COPY_LEDGER_SCHEMA).parquet(path)


def record_ranges(ranges: DataFrame, run_id: str, ledger_path: str) -> None:
    """Append complete ledger rows for ranges (table_name, range_lo, range_hi, rows_copied)."""
    ranges.select(
        F.lit(run_id).alias("run_id"), *RANGE_KEYS, F.col("rows_copied").cast("bigint").alias("rows_copied"),
        F.lit("complete").alias("status"), F.current_timestamp().alias("finished_at"),
    ).write.mode("append").parquet(ledger_path)


def copy_table(spark: SparkSession, name: str, source: Extracts | Database, target: str, ledger_path: str, run_id: str,
               width: int = RANGE_WIDTH, as_of=AS_OF, step_ranges: int = STEP_RANGES) -> int:
    """Copy the ranges of one table that no run finished; returns how many they were.

    Each step of about ``step_ranges`` ranges writes its documents to a ``run_id=`` partition of its
    own and then appends its ledger rows, with the rows that were written. Documents count only
    once their step is recorded, so a stop between the two leaves no visible repeats and the step
    is simply redone. An empty table gets one empty complete range, so later runs skip it.
    """
    from ferry.session import reuse

    ledger = read_ledger(spark, ledger_path).filter(F.col("table_name") == name)
    done = completed_ranges(ledger).withColumn("_done", F.lit(True))
    plan = reuse(source.ranges(name, width).withColumn("table_name", F.lit(name)).join(done, RANGE_KEYS, "left"))
    pending = plan.filter(F.col("_done").isNull()).select(*RANGE_KEYS)
    counts = plan.agg(F.count(F.lit(1)).alias("ranges"), F.count_if(F.col("_done").isNull()).alias("pending")).first()
    if counts["ranges"] == 0 and ledger.filter("status = 'complete' and range_lo = range_hi").isEmpty():
        record_ranges(spark.createDataFrame([(name, 0, 0, 0)], "table_name string, range_lo bigint, range_hi bigint, rows_copied bigint"),
                      run_id, ledger_path)
    if counts["pending"] == 0:
        return 0
    steps = -(-counts["pending"] // step_ranges)
    cuts = pending.agg(F.percentile_approx("range_hi", [k / steps for k in range(1, steps + 1)], 10 * steps)).first()[0]
    for number, (low, high) in enumerate(zip([None, *sorted(set(cuts))], sorted(set(cuts)))):
        within = F.col("range_hi") <= high if low is None else (F.col("range_hi") > low) & (F.col("range_hi") <= high)
        part, step_id = pending.filter(within), f"{run_id}-{number}-{uuid.uuid4().hex[:8]}"
        docs = table_documents(name, source.rows(name, part), as_of).withColumn("run_id", F.lit(step_id))
        write_documents(docs, f"{target}/{name}", ["run_id"])
        written = occupied_ranges(spark.read.parquet(f"{target}/{name}").filter(F.col("run_id") == step_id), width)
        record_ranges(part.join(written, ["range_lo", "range_hi"], "left").withColumn("rows_copied", F.coalesce("rows", F.lit(0))),
                      step_id, ledger_path)
    return int(counts["pending"])


def read_target(spark: SparkSession, target: str, ledger_path: str, name: str) -> DataFrame:
    """The documents of one table whose steps are recorded in the ledger."""
    from ferry.session import path_exists

    if not path_exists(spark, f"{target}/{name}"):
        return spark.createDataFrame([], "table_name string, id bigint, source_ts timestamp, document string")
    runs = read_ledger(spark, ledger_path).filter(F.col("table_name") == name).select("run_id").distinct()
    docs = spark.read.parquet(f"{target}/{name}")
    return docs.join(runs, "run_id", "left_semi").drop("run_id")


def copied_ranges(docs: DataFrame, width: int = RANGE_WIDTH) -> DataFrame:
    """Progress by range of a finished copy: documents, the largest key, and documents up to here in the table.

    The running count adds up blocks of ranges first and then the ranges of each block, so no task
    sorts all ranges of a table.
    """
    ranges = (docs.groupBy("table_name", range_of(F.col("id"), width).alias("range_lo"))
              .agg(F.count(F.lit(1)).alias("rows_copied"), F.max("id").alias("last_processed_id"))
              .withColumn("_block", range_of(F.col("range_lo"), 100_000 * width)))
    blocks = ranges.groupBy("table_name", "_block").agg(F.sum("rows_copied").alias("_rows"))
    earlier = Window.partitionBy("table_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    upto = Window.partitionBy("table_name", "_block").orderBy("range_lo").rowsBetween(Window.unboundedPreceding, 0)
    return ranges.join(blocks, ["table_name", "_block"]).select(
        "table_name", "range_lo", (F.col("range_lo") + width).alias("range_hi"), "rows_copied", "last_processed_id",
        (F.col("_before") + F.sum("rows_copied").over(upto)).alias("records_processed"))
