"""The whole corpus pipeline on made-up documents, and its filters on rows that repeat keys."""

import re
from collections import Counter

import corpus_pipeline
from ferry.llm import exact_dedup


def _bytes50(text):
    data = text.encode()
    return {data[i:i + 50] for i in range(len(data) - 49)}


def test_every_stage_does_its_work_on_what_the_last_one_kept(spark, odd_docs, odd_texts, scratch):
    junk = [(90_000 + i, "!!! $$$ 0000 ### " * 9 + f"{i}\n" * 5, "en", "junk", 1, 1, "x") for i in range(40)]
    documents = odd_docs.unionByName(spark.createDataFrame(junk, odd_docs.schema))
    documents.write.parquet(f"{scratch}/documents.parquet")
    labels = documents.selectExpr("doc_id", "cast(doc_id < 90000 as int) as quality", "0 as toxic")
    labels.write.parquet(f"{scratch}/labels.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        if name != "packing":
            assert docs.columns == documents.columns
            kept[name] = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
            assert len(kept[name]) == docs.count()
    good = {3 * i: t or "" for i, t in enumerate(odd_texts)}
    assert not [k for k in kept["quality"] if k >= 90_000] and len(kept["quality"]) >= 0.9 * len(good)
    bare = {k: re.sub(r"[\x20\x09-\x0D]", "", t) for k, t in kept["quality"].items()}
    assert sorted(Counter(bare.values())) == sorted(bare[k] for k in kept["exact duplicates"])
    assert kept["near duplicates"].items() <= kept["exact duplicates"].items()
    seen = set()
    for k, text in sorted(kept["repeated passages"].items()):
        assert len(text) <= len(kept["near duplicates"][k])
        assert not _bytes50(kept["near duplicates"][k]) & seen or text != kept["near duplicates"][k]
        seen |= _bytes50(kept["near duplicates"][k])
    assert {r["doc_id"] for r in docs.collect()} == set(kept["repeated passages"])
    assert docs.count() == corpus_pipeline.run(spark, scratch).count()


def test_a_repeated_key_loses_only_its_copied_text(spark):
    rows = [(1, "first text"), (2, "first  text!"), (2, "first text"), (None, "first text"), (3, "other"), (3, "other")]
    got = exact_dedup.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r[0] or 0, r[1]) for r in got) == [(0, "first text"), (1, "first text"), (2, "first  text!"), (3, "other"), (3, "other")]
