"""Exact duplicates by progressive refinement: equal length, then equal prefix, then equal content."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.llm.batches import SEPARATORS, text_or_empty
from ferry.session import run_dir


def without_spaces(text: Column) -> Column:
    """The text without spaces and the control characters tab to carriage return."""
    return reduce(lambda c, b: F.replace(c, F.lit(chr(b)), F.lit("")), SEPARATORS, text)


def content_hash(text: str = "text") -> Column:
    """SHA-256 (lower-case hex) of the text without white space; null counts as empty."""
    return F.sha2(without_spaces(text_or_empty(text)), 256)


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", prefix: int = 256) -> DataFrame:
    """The groups of two or more documents whose texts are equal but for white space.

    One row per group: content_hash, keep (the key of the longest original text in code points,
    then the smallest key) and size. One pass keeps only lengths and prefix hashes. Documents alone
    with their length drop out, then those alone with their prefix, and only what is left is
    compared in full. Groups are summed before any shuffle, so their size does not matter.

    Null texts are empty, and empty texts are equal. Rows that repeat a key count as documents of
    their own, with one decision for all that share key and text. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "exact-dedup")
    body = without_spaces(text_or_empty(text))
    docs.select(F.col(key).alias("key"), body.alias("body")).select(
        "key", F.length("body").alias("length"), F.xxhash64(F.substring("body", 1, prefix)).alias("prefix"),
    ).write.parquet(f"{folder}/signatures")
    left = spark.read.parquet(f"{folder}/signatures")
    for columns in (["length"], ["length", "prefix"]):
        shared = left.groupBy(columns).agg(F.count("*").alias("n")).filter("n > 1").drop("n")
        left = left.join(shared, columns, "left_semi")
    left.select("key").distinct().write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return (rows.join(candidates, rows["key"].eqNullSafe(candidates["key"]), "left_semi")
            .select("key", F.length(text_or_empty()).alias("chars"), content_hash().alias("content_hash"))
            .groupBy("content_hash", "chars").agg(F.min("key").alias("key"), F.count("*").alias("n"))
            .groupBy("content_hash").agg(F.max_by("key", "chars").alias("keep"), F.sum("n").alias("size"))
            .filter("size > 1"))


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that :func:`duplicate_groups` finds a better copy of; all columns stay.

    Of rows that repeat a key, only those with a copied text go. Rows with a null key always stay.
    """
    groups = duplicate_groups(docs, key, text)
    worse = (docs.select(F.col(key).alias("key"), content_hash(text).alias("content_hash")).join(groups, "content_hash")
             .filter(F.col("key") != F.col("keep")).select("key", "content_hash"))
    mine = F.sha2(without_spaces(F.coalesce(docs[text], F.lit(""))), 256)
    # The hashes have one length; startswith keeps Spark from hashing texts whose key does not match.
    return docs.join(worse, (docs[key] == worse["key"]) & mine.startswith(worse["content_hash"]), "left_anti")
