"""The ranged copy: resumes from the ledger, copies each row once, skips finished tables."""

import pytest
from pyspark.sql import functions as F

from ferry.operators import snapshot as S
from ferry.plans.common import extracts
from ferry.plans.copy import copy_from_database, copy_tables
from ferry.sources.ranges import Extracts
from ferry.spec import TABLES


def test_copy_twice_copies_nothing_the_second_time(spark, sf001, scratch):
    src = extracts(spark, sf001)
    target = f"{scratch}/t"
    source = Extracts(src)
    ledger = copy_tables(spark, source, target, "run-1")
    assert all(S.copy_table(spark, n, source, target, ledger, "run-2") == 0 for n in TABLES)
    for name, df in src.items():
        docs = S.read_target(spark, target, ledger, name)
        assert docs.count() == df.count()
        assert docs.select("id").distinct().count() == df.count()


def test_a_stopped_copy_resumes_from_the_ledger(spark, scratch):
    # A made-up table with keys in two separated bands.
    df = spark.range(0, 25000).union(spark.range(1_000_000, 1_012_000)).select(
        F.col("id"), F.lit("n").alias("name"), F.lit("e").alias("email"), F.lit(None).cast("string").alias("phone"),
        F.lit(None).cast("timestamp").alias("created_at"), F.lit(None).cast("timestamp").alias("updated_at"))
    target, ledger = f"{scratch}/t", f"{scratch}/t/_ledger"
    # An earlier run finished two of five ranges and left one failed.
    spark.createDataFrame(
        [("run-0", "customers", 0, 10000, 10000, "complete"), ("run-0", "customers", 1_000_000, 1_010_000, 10000, "complete"),
         ("run-0", "customers", 10000, 20000, None, "failed")],
        "run_id string, table_name string, range_lo bigint, range_hi bigint, rows_copied bigint, status string",
    ).withColumn("finished_at", F.current_timestamp()).write.parquet(ledger)
    pending = S.resume_ranges({"customers": df}, S.read_ledger(spark, ledger)).collect()
    assert sorted(r["range_lo"] for r in pending) == [10000, 20000, 1_010_000]
    assert S.copy_table(spark, "customers", Extracts({"customers": df}), target, ledger, "run-1") == 3
    copied = spark.read.parquet(f"{target}/customers").filter(F.col("run_id").startswith("run-1"))
    assert copied.count() == 10000 + 5000 + 2000
    summary = S.copy_summary(S.read_ledger(spark, ledger), {"customers": df}).filter("table_name = 'customers'").first()
    assert summary["status"] == "COMPLETE" and summary["rows"] == 37000 and summary["done"] == 5


def test_an_empty_table_is_marked_complete(spark, scratch):
    df = spark.createDataFrame([], TABLES["products"].ddl)
    target, ledger = f"{scratch}/t", f"{scratch}/t/_ledger"
    S.copy_table(spark, "products", Extracts({"products": df}), target, ledger, "run-1")
    rows = S.read_ledger(spark, ledger).collect()
    assert [(r["status"], r["range_lo"], r["range_hi"]) for r in rows] == [("complete", 0, 0)]
    S.copy_table(spark, "products", Extracts({"products": df}), target, ledger, "run-2")
    assert S.read_ledger(spark, ledger).count() == 1


@pytest.mark.parametrize("moment", ["record_ranges", "write_documents"])
def test_a_copy_stopped_within_a_table_goes_on_from_its_last_step(spark, sf001, scratch, monkeypatch, moment):
    want = sorted(copy_from_database(spark, sf001).collect())
    real, calls = getattr(S, moment), []

    def stops(*args):
        calls.append(args)
        if len(calls) == 4:
            raise KeyboardInterrupt
        return real(*args)

    monkeypatch.setattr(S, moment, stops)
    with pytest.raises(KeyboardInterrupt):
        copy_from_database(spark, sf001, target=scratch, step_ranges=2)
    monkeypatch.setattr(S, moment, real)
    recorded = {tuple(r) for r in S.read_ledger(spark, f"{scratch}/_ledger").collect()}
    assert 0 < len(recorded) < len(want)
    asked, rows = [], Extracts.rows
    monkeypatch.setattr(Extracts, "rows", lambda self, table, ranges: asked.extend(tuple(r) for r in ranges.collect()) or rows(self, table, ranges))
    assert sorted(copy_from_database(spark, sf001, target=scratch, step_ranges=2).collect()) == want
    ledger = [tuple(r) for r in S.read_ledger(spark, f"{scratch}/_ledger").collect()]
    assert recorded <= set(ledger) and len({r[1:4] for r in ledger}) == len(ledger) == len(want)
    assert not {r[1:4] for r in recorded} & set(asked)
    assert {(r[1], r[2], r[4]) for r in ledger} == {(r["table_name"], r["range_lo"], r["rows_copied"]) for r in want}
