"""Progress and health figures: counts, change statistics, consumer lag, delivery and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.operators.changes import POSITION
from ferry.spec import TOPIC_PREFIX


#: Seconds in the units that an interval may be given in.
UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def migration_progress(src: dict[str, DataFrame], docs: DataFrame) -> DataFrame:
    """Source and target rows per table and in total; percent = target/source*100, 0 for an empty source.

    One aggregation with a rollup gives the per-table rows and the TOTAL row together.
    """
    from ferry.operators.reconcile import side_counts

    per = side_counts(src, docs, with_total=True).select(
        F.coalesce("table_name", F.lit("TOTAL")).alias("table_name"), "source_rows", "target_rows")
    pct = F.when(F.col("source_rows") == 0, F.lit(0.0)).otherwise(F.col("target_rows") * 100.0 / F.col("source_rows"))
    return per.withColumn("percent", pct.cast("double"))


def change_stats(classified: DataFrame, every: str = "5 seconds") -> DataFrame:
    """Per interval of record time: events, applied (usable), errors, the op mix, running totals, rate.

    ``classified`` is ``classify_records`` output: every delivered row, redeliveries included.
    """
    from ferry.session import reuse

    usable = F.col("reason").isNull()
    per = classified.groupBy(F.window("timestamp", every).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(usable).alias("applied"),
        F.count_if(usable & F.col("op").isin("c", "r")).alias("inserts"),
        F.count_if(usable & (F.col("op") == "u")).alias("updates"),
        F.count_if(usable & (F.col("op") == "d")).alias("deletes"),
    )
    # One row per interval, read twice by the running totals: computed once.
    return running_totals(reuse(per), every)


def running_totals(per: DataFrame, every: str = "5 seconds") -> DataFrame:
    """Running sums of events and applied over the interval rows, as a two-level prefix sum.

    Intervals are summed within their day (a window partitioned by day), and each day adds the
    totals of all earlier days, taken from a per-day table with one row per day. No task holds more
    than one day of intervals, however long the log.
    """
    count, unit = every.split()
    seconds = int(count) * UNIT_SECONDS[unit.rstrip("s")]
    day = F.date_trunc("day", F.col("window_start"))
    in_day = Window.partitionBy("_day").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    rows = (per.withColumn("_day", day)
            .withColumn("_re", F.sum("events").over(in_day))
            .withColumn("_ra", F.sum("applied").over(in_day)))
    days = per.groupBy(day.alias("_day")).agg(F.sum("events").alias("_de"), F.sum("applied").alias("_da"))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select("_day", F.coalesce(F.sum("_de").over(before), F.lit(0)).alias("_oe"),
                          F.coalesce(F.sum("_da").over(before), F.lit(0)).alias("_oa"))
    return rows.join(F.broadcast(offsets), "_day").select(
        "window_start", "events", "applied", (F.col("events") - F.col("applied")).alias("errors"),
        "inserts", "updates", "deletes",
        (F.col("_re") + F.col("_oe")).cast("bigint").alias("running_events"),
        (F.col("_ra") + F.col("_oa")).cast("bigint").alias("running_applied"),
        (F.col("events") / F.lit(float(seconds))).alias("rate"),
    )


def consumer_lag(records: DataFrame, committed: DataFrame, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Per topic partition: end offset, the group's committed offset, and lag in distinct offsets.

    A partition without a commit lags by all of its offsets. A last row with null topic and
    partition holds the total lag.
    """
    rec = records.filter(F.col("topic").startswith(prefix)).select("topic", "partition", "offset")
    # Distinct offsets per partition: aggregate by position first (map-side combined), then count.
    pos = rec.distinct().join(committed, ["topic", "partition"], "left")
    from ferry.session import reuse

    # One row per topic partition, read again for the total: computed once.
    per = reuse(pos.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset"),
        F.max("committed_offset").alias("committed_offset"),
        F.count_if(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))).alias("lag"),
    ))
    total = per.agg(F.sum("lag").cast("bigint").alias("lag")).select(
        F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("end_offset"), F.lit(None).cast("bigint").alias("committed_offset"), "lag")
    return per.select("topic", "partition", "end_offset", "committed_offset", "lag").unionByName(total)


def redelivery_stats(records: DataFrame) -> DataFrame:
    """Per topic partition: records, distinct positions, positions delivered twice or more, extra copies."""
    per_pos = records.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("copies"))
    return per_pos.groupBy("topic", "partition").agg(
        F.sum("copies").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("positions"),
        F.count_if(F.col("copies") > 1).alias("redelivered"),
    ).withColumn("extra_copies", F.col("records") - F.col("positions"))


def capture_latency_quantiles(changes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Commit-to-broker latency per table as approximate p50, p95 and p99 (percentile sketches).

    ``changes`` are usable decoded rows once per position. ``approx_percentile`` merges bounded
    sketches map-side, so a table with a huge share of the log costs no more than any other.
    """
    lat = (F.unix_micros("timestamp") - F.unix_micros("commit_ts")) / F.lit(1000.0)
    q = F.percentile_approx(lat, [0.5, 0.95, 0.99], accuracy)
    return (changes.filter(F.col("commit_ts").isNotNull())
            .groupBy("table_name").agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
            .select("table_name", "records", F.col("q")[0].cast("double").alias("p50_ms"),
                    F.col("q")[1].cast("double").alias("p95_ms"), F.col("q")[2].cast("double").alias("p99_ms")))


def approx_distinct_keys(changes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per table: exact usable positions and a HyperLogLog++ estimate of the distinct ids."""
    return changes.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("id", rsd).cast("double").alias("distinct_keys"),
    )


def key_skew(changes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most-changed keys per table with their share of the table's changes.

    Counts are combined map-side per key before the shuffle; the per-table top-k is a rank
    filter that Spark evaluates as a partial group limit before its exchange.
    """
    from ferry.session import reuse

    per_key = reuse(changes.groupBy("table_name", "id").agg(F.count(F.lit(1)).alias("records")))
    totals = per_key.groupBy("table_name").agg(F.sum("records").alias("_total"))
    w = Window.partitionBy("table_name").orderBy(F.desc("records"), "id")
    top = per_key.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return top.join(totals, "table_name").select(
        "table_name", F.col("rank").cast("int").alias("rank"), "id", "records",
        (F.col("records") / F.col("_total")).alias("share"))


def replica_freshness(changes: DataFrame, docs: DataFrame) -> DataFrame:
    """Per table, the newest change version in the log, the newest version in the target, and how
    many seconds the target trails (null when either side has none).

    Both sides are plain aggregations combined map-side; deletes carry no version and are skipped.
    """
    from ferry.operators.documents import doc_version, with_variant

    log = (changes.filter(F.col("version").isNotNull()).groupBy("table_name")
           .agg(F.max("version").alias("log_latest")))
    tgt = (with_variant(docs).groupBy(F.col("collection").alias("table_name"))
           .agg(F.max(doc_version()).alias("target_latest")))
    behind = (F.unix_micros("log_latest") - F.unix_micros("target_latest")) / F.lit(1e6)
    return log.join(tgt, "table_name", "full_outer").select(
        "table_name", "log_latest", "target_latest", behind.cast("double").alias("behind_seconds"))
