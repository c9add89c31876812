"""Reconciliation jobs: each check of the extracts against the target export, and the report."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators import reconcile as V
from ferry.operators.documents import write_distinct_docs
from ferry.plans.common import extracts, setup
from ferry.session import reuse, run_dir
from ferry.sources import read_replica_docs


def _inputs(spark: SparkSession, data_dir: str):
    setup(spark)
    return extracts(spark, data_dir), read_replica_docs(spark, data_dir)


def row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.row_count_check(*_inputs(spark, data_dir))


def key_existence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.key_existence_check(*_inputs(spark, data_dir))


def compare_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.compare_rows(*_inputs(spark, data_dir))


def sample_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.sample_check(*_inputs(spark, data_dir))


def row_hash_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.row_hash_check(*_inputs(spark, data_dir))


def range_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.range_checksum(*_inputs(spark, data_dir))


def sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.sum_check(*_inputs(spark, data_dir))


def group_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.group_count_check(*_inputs(spark, data_dir))


def missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.missing_keys(*_inputs(spark, data_dir))


def extra_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.extra_keys(*_inputs(spark, data_dir))


def missing_keys_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.missing_keys(*_inputs(spark, data_dir), n=None)


def extra_keys_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.extra_keys(*_inputs(spark, data_dir), n=None)


def marker_check(spark: SparkSession, data_dir: str) -> DataFrame:
    setup(spark)
    return V.marker_check(read_replica_docs(spark, data_dir))


def top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    setup(spark)
    return V.top_keys(extracts(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of ``n`` orders: smallest seeded key hash, ties by id."""
    from ferry.functions import sample_hash

    setup(spark)
    orders = extracts(spark, data_dir, ["orders"])["orders"]
    return orders.orderBy(sample_hash("id", seed), "id").limit(n)


def validation_checks(src, docs) -> tuple[DataFrame, dict[str, DataFrame]]:
    """All checks as (check_name, table_name, passed, advisory) rows, plus the offending keys."""
    tables = list(src)
    rows = []

    def per_table(name, df, passed="passed"):
        rows.append(df.select(F.lit(name).alias("check_name"), "table_name",
                              F.col(passed).alias("passed"), F.lit(False).alias("advisory")))

    per_table("row_count", V.row_count_check(src, docs))
    # One ranked sample of 1,000 keys per table; the row comparison uses its first 100.
    sample = reuse(V.sample_keys(src, 1000, ranked=True))
    per_table("pk_existence", V.key_existence_check(src, docs, sample=sample))
    per_table("sample_comparison", V.sample_check(src, docs, sample=sample))
    ranges = V.range_checksum(src, docs)
    per_table("range_checksum", ranges.groupBy("table_name").agg(F.bool_and("passed").alias("passed")))
    missing = reuse(V.missing_keys(src, docs))
    extra = reuse(V.extra_keys(src, docs))
    names = docs.sparkSession.createDataFrame([(t,) for t in tables], "table_name string")
    collections = names.unionByName(docs.select(F.col("collection").alias("table_name"))).distinct()
    for name, keys, over in (("missing", missing, names), ("extra", extra, collections)):
        per_table(name, over.join(keys.groupBy("table_name").count(), "table_name", "left")
                  .select("table_name", F.col("count").isNull().alias("passed")))
    sums = V.sum_check(src, docs).select(
        F.concat(F.substring_index("check_name", ".", 1), F.lit("_sum")).alias("table_name"), "passed")
    per_table("aggregates", sums)
    per_table("aggregates", V.group_count_check(src, docs).agg(F.bool_and("passed").alias("passed"))
              .select(F.lit("orders_status").alias("table_name"), "passed"))
    rows.append(V.marker_check(docs).select(F.lit("demo_marker").alias("check_name"), F.lit("orders").alias("table_name"),
                                            "passed", F.lit(True).alias("advisory")))
    out = reuse(reduce(DataFrame.unionByName, rows))  # the verdict reads the results, not the checks again
    overall = out.filter(~F.col("advisory")).agg(F.coalesce(F.bool_and("passed"), F.lit(True)).alias("passed")).select(
        F.lit("overall").alias("check_name"), F.lit(None).cast("string").alias("table_name"), "passed",
        F.lit(False).alias("advisory"))
    return out.unionByName(overall), {"missing_keys": missing, "extra_keys": extra}


def write_report(results: DataFrame, failing: dict[str, DataFrame], out: str) -> dict:
    """Write the report: per-check rows and failing keys as tables, and a small JSON summary.

    Only the report rows (a few dozen) reach the driver; failing keys stay in tables.
    """
    spark = results.sparkSession
    results.write.json(f"{out}/checks")
    for name, keys in failing.items():
        keys.write.json(f"{out}/{name}")
    rows = [r.asDict() for r in results.collect()]
    overall = next(r for r in rows if r["check_name"] == "overall")
    report = {
        "timestamp": datetime.now(timezone.utc).isoformat(),
        "status": "PASS" if overall["passed"] else "FAIL",
        "checks": [r for r in rows if r["check_name"] != "overall"],
        "failing_keys": {name: f"{out}/{name}" for name in failing},
    }
    spark.createDataFrame([(json.dumps(report, default=str),)], "report string").coalesce(1).write.text(f"{out}/report")
    return report


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every check on every table without stopping early; one verdict in the 'overall' row.

    The JSON report (time, PASS or FAIL, per-check details) and the failing keys are written to a
    fresh folder under the shared folder.
    """
    src, docs = _inputs(spark, data_dir)
    out = run_dir(spark, "validation")
    docs = write_distinct_docs(docs, f"{out}/target")
    results, failing = validation_checks(src, docs)
    results.write.parquet(f"{out}/results")
    results = spark.read.parquet(f"{out}/results")
    write_report(results, failing, out)
    return results


def parse_target_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders documents of the target export as typed rows, plus their unknown field names."""
    from ferry.operators.documents import parse_orders_documents

    setup(spark)
    return parse_orders_documents(read_replica_docs(spark, data_dir))


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which source columns the target's documents hold with the mapped JSON type, and which
    unknown fields appear."""
    setup(spark)
    return V.schema_check(read_replica_docs(spark, data_dir))
