"""Each check passes on a clean copy and fails on the drift it is meant to find.

The source is a small generated shop; the clean target is its document form. Faults are planted
in the documents' JSON text.
"""

from functools import reduce

import pytest
from pyspark.sql import functions as F

from ferry.operators import reconcile as V
from ferry.operators.documents import table_documents
from ferry.operators.generate import generate_tables

COUNTS = {"customers": 40, "products": 15, "orders": 60, "order_items": 120, "payments": 30}


@pytest.fixture(scope="module")
def src(spark):
    return {t: df.cache() for t, df in generate_tables(spark, COUNTS, seed=7, partitions=2).items()}


@pytest.fixture(scope="module")
def clean(src):
    docs = reduce(lambda a, b: a.unionByName(b), [table_documents(t, df) for t, df in src.items()])
    return docs.select(F.col("table_name").alias("collection"), F.col("id").alias("doc_id"),
                       F.col("document").alias("body")).cache()


def edit(docs, collection, doc_id, pattern, repl):
    hit = (F.col("collection") == collection) & (F.col("doc_id") == doc_id)
    return docs.withColumn("body", F.when(hit, F.regexp_replace("body", pattern, repl)).otherwise(F.col("body")))


def all_pass(df, col="passed"):
    return df.filter(~F.col(col)).count() == 0


def test_clean_copy_passes_everything(src, clean):
    assert all_pass(V.row_count_check(src, clean))
    assert all_pass(V.key_existence_check(src, clean))
    assert all_pass(V.sample_check(src, clean))
    assert all_pass(V.range_checksum(src, clean, step=10))
    assert all_pass(V.sum_check(src, clean))
    assert all_pass(V.group_count_check(src, clean))
    assert V.compare_rows(src, clean).count() == 0
    assert V.row_hash_check(src, clean).count() == 0
    assert V.missing_keys(src, clean, None).count() == 0 and V.extra_keys(src, clean, None).count() == 0
    assert V.schema_check(clean).filter("wrong_type_docs > 0 or not known").count() == 0


def test_a_missing_document(src, clean):
    docs = clean.filter(~((F.col("collection") == "orders") & (F.col("doc_id") == 5)))
    assert not all_pass(V.row_count_check(src, docs))
    assert not all_pass(V.range_checksum(src, docs, step=10))
    assert [tuple(r) for r in V.missing_keys(src, docs, None).collect()] == [("orders", 5)]
    assert [tuple(r) for r in V.row_hash_check(src, docs).collect()] == [("orders", 5, "missing")]


def test_an_extra_document_such_as_a_lost_delete(src, clean, spark):
    extra = spark.createDataFrame([("payments", 999, '{"_id":999,"_source_ts":"2026-09-22T08:00:00Z"}')],
                                  "collection string, doc_id bigint, body string")
    docs = clean.unionByName(extra)
    assert [tuple(r) for r in V.extra_keys(src, docs).collect()] == [("payments", 999)]
    assert [tuple(r) for r in V.row_hash_check(src, docs).collect()] == [("payments", 999, "extra")]
    assert not all_pass(V.row_count_check(src, docs))


def test_an_amount_off_by_one(src, clean):
    docs = edit(clean, "orders", 3, r'"total_amount":([0-9.]+)', '"total_amount":1$1')
    assert not all_pass(V.sum_check(src, docs))
    assert [r["column_name"] for r in V.compare_rows(src, docs).collect()] == ["total_amount"]
    assert [tuple(r) for r in V.row_hash_check(src, docs).collect()] == [("orders", 3, "changed")]
    assert all_pass(V.row_count_check(src, docs)) and all_pass(V.range_checksum(src, docs, step=10))


def test_a_drifted_status(src, clean):
    docs = edit(clean, "orders", 7, r'"status":"[A-Z]+"', '"status":"DRIFT"')
    assert not all_pass(V.group_count_check(src, docs))
    assert [(r["column_name"], r["target_value"]) for r in V.compare_rows(src, docs).collect()] == [("status", "DRIFT")]


def test_money_stored_as_text_and_unknown_fields(src, clean):
    docs = edit(clean, "payments", 4, r'"amount":([0-9.]+)', '"amount":"$1","legacy_flag":true')
    schema = {(r["table_name"], r["field_name"]): r for r in V.schema_check(docs).collect()}
    assert schema[("payments", "amount")]["wrong_type_docs"] == 1
    assert schema[("payments", "legacy_flag")]["known"] is False
    assert V.compare_rows(src, docs).count() == 0  # numeric text still compares as a number
    assert all_pass(V.sum_check(src, docs))


def test_a_missing_field_and_null_against_text_null(src, clean):
    docs = edit(clean, "customers", 2, r',"phone":"[^"]*"', "")
    assert [r["column_name"] for r in V.compare_rows(src, docs).collect()] == ["phone"]
    docs2 = edit(clean, "customers", 3, r'"phone":"[^"]*"', '"phone":"null"')
    assert [tuple(r) for r in V.row_hash_check(src, docs2).collect()] == [("customers", 3, "changed")]


def test_exported_duplicates_do_not_count_twice(src, clean):
    docs = clean.unionByName(clean.filter(F.col("collection") == "products"))
    assert all_pass(V.row_count_check(src, docs))
    assert V.row_hash_check(src, docs).count() == 0
    assert all_pass(V.sum_check(src, docs))


def test_the_report_names_planted_faults(spark, sf001):
    """A clean copy with one made-up fault per table; every row of the report is fixed."""
    from ferry.operators.documents import table_documents
    from ferry.plans.common import extracts
    from ferry.plans.validation import validation_checks

    src = extracts(spark, sf001)
    clean = {t: table_documents(t, df).select(F.col("table_name").alias("collection"), F.col("id").alias("doc_id"), F.col("document").alias("body"))
             for t, df in src.items()}
    last = {t: df.agg(F.max("id")).first()[0] for t, df in src.items()}

    def report(docs):
        rows = validation_checks(src, reduce(lambda a, b: a.unionByName(b), docs.values()))[0].collect()
        assert len(rows) == 6 * len(src) + 5
        return {(r["check_name"], r["table_name"]): r["passed"] for r in rows}

    marked = report(clean)[("demo_marker", "orders")]
    assert {k for k, passed in report(clean).items() if not passed} <= {("demo_marker", "orders")}
    faulty = dict(clean)
    faulty["customers"] = clean["customers"].filter(F.col("doc_id") != last["customers"])
    faulty["payments"] = clean["payments"].unionByName(clean["payments"].limit(1).withColumn("doc_id", F.lit(last["payments"] + 1)))
    faulty["orders"] = clean["orders"].withColumn("body", F.regexp_replace("body", '"status":"SHIPPED"', '"status":"DRIFT"'))
    failed = {k for k, passed in report(faulty).items() if not passed} - {("pk_existence", "customers"), ("sample_comparison", "customers")}
    assert failed - {("demo_marker", "orders")} == {
        ("row_count", "customers"), ("range_checksum", "customers"), ("missing", "customers"), ("row_count", "payments"),
        ("range_checksum", "payments"), ("extra", "payments"), ("aggregates", "payments_sum"), ("aggregates", "orders_status"),
        ("sample_comparison", "orders"), ("overall", None)}
    assert report(faulty)[("demo_marker", "orders")] == marked
