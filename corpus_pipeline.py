"""From raw documents to training sequences: five stages, each on what the one before it kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm import bpe, exact_dedup, jaccard_join, packing, quality, suffix_dedup
from ferry.llm.queries import GOOD, quality_field
from ferry.session import brief_shuffles, prepare, run_dir


def drop_bad(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line-quality field does not reject."""
    return quality.keep_good(docs, quality_field(prepare(spark), sf_dir), GOOD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return exact_dedup.keep_one(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five words."""
    return jaccard_join.keep_one(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 50 bytes that an earlier document has.

    A document keeps its row even if nothing of it is left.
    """
    return suffix_dedup.cut_texts(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens in the sources' shares; one row per piece, with its ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="utf-8") as f:
        return packing.pack(docs, bpe.read_ranks(f.read()), end_id=1)


STAGES = [
    ("quality", drop_bad),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written to the shared folder and read again."""
    folder = run_dir(prepare(spark), "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    with brief_shuffles(spark):
        for i, (_, stage) in enumerate(STAGES):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
            docs = spark.read.parquet(f"{folder}/{i}")
    return docs
