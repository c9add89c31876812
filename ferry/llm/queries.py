"""Jobs over the corpus tables, each taking (spark, data_dir) and returning one result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm import bpe, exact_dedup, fingerprints, jaccard_join, language_model, packing, perspectives, quality, source_terms, suffix_dedup, token_counts, whitening
from ferry.llm.batches import read_documents, text_or_empty
from ferry.session import prepare, run_dir

#: Documents with a key divisible by this are looked up among all others.
ASKED = 50
#: Quality scores from which a document counts as good.
GOOD = 0.3
#: Tokens from which a document no longer fits a training context.
CONTEXT = 4096


def _file(name: str, folder: str | None) -> str:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents cut into pieces that fill sequences of 2048 tokens, in the corpus's source mixture."""
    docs = read_documents(prepare(spark), data_dir)
    pieces = packing.pack(docs, bpe.read_ranks(_file("byte_bpe_50k.tiktoken", tokenizer_dir)), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text but for white space, and which of them stays."""
    docs = read_documents(prepare(spark), data_dir)
    groups = exact_dedup.duplicate_groups(docs)
    return (docs.select("doc_id", exact_dedup.content_hash().alias("content_hash")).join(groups, "content_hash", "left")
            .select("doc_id", F.coalesce("keep", "doc_id").alias("keep_id"), F.coalesce("size", F.lit(1)).alias("group_size"),
                    (F.coalesce("keep", "doc_id") == F.col("doc_id")).alias("kept"), F.col("content_hash").alias("text_sha256")))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation once for each of its speakers, with that speaker as the assistant to train."""
    return perspectives.rotate_perspectives(prepare(spark).read.parquet(f"{data_dir.rstrip('/')}/conversations.parquet"))


def encode_and_decode(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    ranks = bpe.read_ranks(_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    coded = bpe.round_trip(read_documents(prepare(spark), data_dir), ranks)
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, how an edit changes them, and near matches of every fiftieth key.

    For documents whose key is divisible by 50, ``near_rows`` is how many other documents have a
    fingerprint within 23 bits, and ``near`` lists these fingerprints, nearest first, each with its
    distance, smallest doc_id and number of documents. The document's own fingerprint is listed if
    others have it too. Both columns are null for the rest.
    """
    prepare(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = run_dir(spark, "fingerprints")
    fingerprints.edited_neighbours(read_documents(spark, data_dir), partitions).write.parquet(folder)
    prints = spark.read.parquet(folder)
    asked = F.col("doc_id") % ASKED == 0
    near = (fingerprints.near_fingerprints(prints, prints.filter(asked)).groupBy("query")
            .agg((F.sum("rows") - 1).alias("near_rows"),
                 F.array_sort(F.collect_list(F.when((F.col("distance") > 0) | (F.col("rows") > 1), F.struct(
                     "distance", F.col("first").alias("doc_id"), "fingerprint", "rows")))).alias("near")))
    return (prints.join(near, prints["fingerprint"] == near["query"], "left")
            .select("doc_id", "n_chars", "edited_sha256", prints["fingerprint"], "edited_fingerprint", "near_edited", "near_next",
                    F.when(asked, F.col("near_rows")).alias("near_rows"), F.when(asked, F.col("near")).alias("near")))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of every document stand in passages of 50 bytes that an earlier document has."""
    left = suffix_dedup.without_repeats(read_documents(prepare(spark), data_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of all documents by a suffix tree and by word counts of nine tenths of them."""
    docs = read_documents(prepare(spark), data_dir)
    held_out = quality.fold("doc_id", 10) == 0
    learned = docs.filter(~held_out).select(text_or_empty().alias("text"))
    counts = language_model.count_words(learned, run_dir(spark, "word-counts"))
    tree = language_model.grow_tree(learned, counts)
    return language_model.score_texts(docs, tree, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(tree.total).cast("bigint").alias("train_tokens"), "base_score", "score")


def quality_field(spark: SparkSession, data_dir: str) -> quality.LineField:
    """The quality field, learned from the labels of the four fifths of documents that are not held out."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").filter(quality.fold("doc_id", 5) != 0)
    return quality.fit_quality(read_documents(spark, data_dir), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; GOOD and more is predicted to be good."""
    scores = quality.score_quality(read_documents(prepare(spark), data_dir), quality_field(spark, data_dir))
    return scores.select("doc_id", (quality.fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by sharing 85 in 100 of their runs of four words."""
    return jaccard_join.similar_documents(read_documents(prepare(spark), data_dir), size=4, percent=85)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 4096 tokens."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        scores = token_counts.read_vocabulary(f.read())
    counts = token_counts.count_tokens(read_documents(prepare(spark), data_dir), scores)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT).alias("over_limit"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four largest whitened components of every embedding; a deviation too large for a long is null."""
    table = prepare(spark).read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    return whitening.whiten(table).withColumn("deviation", F.expr("try_cast(deviation as bigint)"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the words that mark each source."""
    return source_terms.source_divergence(read_documents(prepare(spark), data_dir))
