"""Self-join of documents by Jaccard similarity of their word shingles, to connected groups.

Two sets that are similar enough share a token among the first few of each, whatever global order
the tokens are put in. Several orders are used one after the other, each on what the last one left:

1. Of a fixed slice of all tokens, those that no other document has come first. Documents whose
   first tokens are all their own are similar to none; that ends the matter for most.
2. Orders by frequency among the rest, with different orders of equally frequent tokens, divide
   the documents into groups that share first tokens under every order.

Only documents of one group are compared in full. Links are kept as connections, never as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.batches import HASHED, mixed, shingles, slices, text_or_empty, words
from ferry.llm.components import components
from ferry.session import run_dir

#: The slice of all tokens that the first order puts in front, against the share of a set that its first tokens are.
SLICE = 1.5
#: Orders by frequency, each with its own order of equally frequent tokens.
ORDERS = 2
#: Tokens of the documents that one task compares; larger groups are cut into blocks and every two
#: blocks are compared.
BLOCK = 1_000_000


def sets_of(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, ascending, and each text's first (and the end)."""
    value, text = shingles(*words(texts), size)
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return value[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.view(np.int64)))


def _prefix(n: str, percent: int) -> str:
    """SQL: how many first tokens of ``n`` must hold one that a similar set has among its own."""
    return f"{n} - ({percent} * {n} + 99) div 100 + 1"


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its connected group, comparing every set with all not yet reached."""
    size = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1] if len(sets) else np.zeros(0, int)
    owner = np.repeat(np.arange(len(sets)), size)
    shared = np.bincount(codes)[codes] > 1
    codes, owner = codes[shared], owner[shared]
    first = np.searchsorted(owner, np.arange(len(sets) + 1))
    root, waiting, mark = np.full(len(sets), -1), [], np.zeros(codes.max(initial=-1) + 1, dtype=bool)
    left_codes, left_owner, done = codes, owner, 0
    for start in range(len(sets)):
        if root[start] >= 0:
            continue
        root[start], waiting = start, [start]
        while waiting:
            i = waiting.pop()
            mine = codes[first[i]:first[i + 1]]
            mark[mine] = True
            common = np.bincount(left_owner[mark[left_codes]], minlength=len(sets))
            mark[mine] = False
            near = np.flatnonzero((common > 0) & (root < 0) & (100 * common >= percent * (size[i] + size - common)))
            root[near] = start
            waiting += near.tolist()
            done += 1
            if len(near) or done % 64 == 0:
                rest = root[left_owner] < 0
                left_codes, left_owner = left_codes[rest], left_owner[rest]
    return root


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns key, n_shingles and component_id for every document.

    Documents are linked when at least ``percent`` of the shingles that either has are in both;
    component_id is the smallest key that links reach. Shingles are runs of ``size`` words in lower
    case (A-Z); a shorter text is one shingle. Texts without words, null ones included, have none
    and are linked with nothing. Equal sets are compared once, as one. Keys must not be null; rows
    that repeat a key are one node. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "jaccard-join")
    kind = dict(docs.dtypes)[key]
    rows = docs.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))
    limit = np.uint64(min(int(SLICE * (100 - percent) / 100 * 2**64), 2**64 - 1))

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=HASHED):
            value, first = sets_of(part.column(1), size)
            n = np.diff(first)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(value + np.uint64(7)))])
            same = mixed(sums[first[1:]] - sums[first[:-1]] + n.astype(np.uint64)).view(np.int64)
            front = mixed(value) < limit
            ends = np.concatenate([[0], np.cumsum(front)])[first]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n), pa.array(same), _lists(value[front], ends)],
                                             ["key", "n", "same", "front"])

    rows.mapInArrow(summary, f"key {kind}, n bigint, same bigint, front array<bigint>").write.parquet(f"{folder}/summary")
    summaries = spark.read.parquet(f"{folder}/summary")
    classes = summaries.filter("n > 0").groupBy("same").agg(F.min("key").alias("node"), F.first("n").alias("n"))

    front = summaries.select("same", F.explode("front").alias("token"))
    repeated = front.groupBy("token").agg(F.min("same").alias("low"), F.max("same").alias("high")).filter("low <> high").select("token")
    own = front.join(repeated, "token", "left_semi").distinct().groupBy("same").agg(F.count("*").alias("shared"))
    in_front = summaries.filter("n > 0").groupBy("same").agg(F.first(F.size("front")).alias("front"))
    left = (classes.join(in_front, "same").join(own, "same", "left")
            .filter(f"front - coalesce(shared, 0) < {_prefix('n', percent)}").select("node", "n"))
    left.write.parquet(f"{folder}/left")
    left = spark.read.parquet(f"{folder}/left")

    def all_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=HASHED):
            yield pa.RecordBatch.from_arrays([part.column(0), _lists(*sets_of(part.column(1), size))], ["node", "tokens"])

    (rows.join(left.select(F.col("node").alias("key")), "key", "left_semi").mapInArrow(all_tokens, f"node {kind}, tokens array<bigint>")
     .dropDuplicates(["node"]).write.parquet(f"{folder}/sets"))
    sets = spark.read.parquet(f"{folder}/sets")
    each = sets.select("node", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    common = each.groupBy("token").agg(F.count("*").alias("holders")).filter("holders > 1")
    # Tokens of one holder come first in every order, so only their number matters.
    (each.join(common, "token").groupBy("node", "n").agg(F.collect_list(F.struct("holders", "token")).alias("shared"))
     .write.parquet(f"{folder}/shared"))
    shared = spark.read.parquet(f"{folder}/shared")
    groups = shared.select("node", F.lit(0).cast(kind).alias("component"))
    for order in range(ORDERS):
        seed = F.lit(order)
        ranked = F.array_sort(F.transform("shared", lambda s: F.struct(s["holders"], F.xxhash64(seed, s["token"]).alias("rank"))))
        first = F.expr(f"greatest({_prefix('n', percent)} - n + size(shared), 0)").cast("int")
        met = (shared.withColumn("ranked", ranked).select("node", F.explode(F.slice("ranked", F.lit(1), first)).alias("token"))
               .join(groups, "node").select("node", F.xxhash64("component", "token.rank").alias("bucket")))
        groups = components(met, f"{folder}/order-{order}")

    tokens = sets.select("node", "tokens").join(groups, "node")
    blocks = (tokens.groupBy("component").agg(F.count("*").alias("members"), F.sum(F.size("tokens")).alias("total")).filter("members > 1")
              .select("component", F.expr(f"cast((total + {BLOCK - 1}) div {BLOCK} as int)").alias("blocks")))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("low"), F.greatest("block", other).alias("high")))
    dealt = (tokens.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
             .select("component", "node", "tokens", F.explode(pairs).alias("pair"))
             .select("component", "pair.low", "pair.high", "node", "tokens"))

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        values = group["tokens"].combine_chunks()
        flat, ends = values.flatten().to_numpy().view(np.uint64), np.concatenate([[0], np.cumsum(values.value_lengths().to_numpy())])
        root = linked([flat[a:b] for a, b in zip(ends, ends[1:], strict=False)], percent)
        node = group["node"].combine_chunks()
        return pa.table({"node": node, "other": node.take(pa.array(root))})

    links = dealt.groupBy("component", "low", "high").applyInArrow(compare, f"node {kind}, other {kind}").filter("node <> other")
    links.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links").withColumn("bucket", F.xxhash64("node", "other"))
    found = components(links.select("node", "bucket").unionByName(links.select(F.col("other").alias("node"), "bucket")), f"{folder}/linked")
    named = classes.join(found, "node", "left").select("same", F.coalesce("component", "node").alias("component"))
    return summaries.join(named, "same", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("key")).alias("component_id"))


def keep_one(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with the smallest key of their group of :func:`similar_documents`; all columns stay."""
    others = similar_documents(docs, size, percent, key, text).filter(F.col("component_id") != F.col(key)).select(F.col(key).alias("_other"))
    return docs.join(others, docs[key] == others["_other"], "left_anti")
