"""A probabilistic suffix tree over words, learned from a whole corpus, and the texts' scores by it.

The tree keeps a context only if the corpus has it often enough and what follows it differs from
what follows its suffix. A word is scored in the longest kept suffix of the words before it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.batches import mixed, slices, text_or_empty, words
from ferry.session import brief_shuffles, remove_made, run_dir

#: The token that ends every text.
END = mixed(np.array([0xE0D], dtype=np.uint64))[0]
#: Added to every count by the base score.
EXTRA = 0.1
#: How many of the tree's values every task holds at most, and a tenth as many words: the most frequent
#: ones, with 16 bytes each. The others are looked up by joins.
FREQUENT = 1_000_000
#: Parts in which pairs of words are counted and texts are scored, one after another, so that the disk
#: holds the shuffle files of one part only.
PARTS = 2
#: Occurrences from which a context and what follows it can be in the tree, whatever the corpus's size.
LEAST = 20
#: Bits (as a power of two) of the filter that spares tasks the lookup of most runs that are not in a table.
FILTER = 27
#: Words that a task sums up before it passes them on.
HELD = 1_000_000


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with the end token after each text, and each text's first token (and the end)."""
    hashes, offsets = words(texts)
    return np.insert(hashes, offsets[1:], END), offsets + np.arange(len(offsets))


def _summed(keys: np.ndarray, counts: np.ndarray, *more: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1))) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts, *(x[order[first]] for x in more)


def _counted(texts: DataFrame, grams, *columns: str) -> DataFrame:
    """The ``columns`` and n: how often ``grams(texts)`` gives each value, summed in every task first.

    ``grams`` returns 64-bit values and, if there are several columns, what is in them for each value.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def out() -> pa.RecordBatch:
            held[:] = [_summed(*(np.concatenate(x) for x in zip(*held, strict=True)))]
            values, n, *more = held[0]
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (n, *(more or [values]))], ["n", *columns])

        waiting = 0
        for rows in slices(batches):
            values, *more = grams(rows.column(0))
            held.append(_summed(values, np.ones(len(values), dtype=np.int64), *more))
            waiting += len(held[-1][0])
            if waiting > HELD:
                done = out()
                waiting = done.num_rows
                if waiting > HELD // 2:
                    yield done
                    held, waiting = [], 0
        if held:
            yield out()

    # The tasks have summed already: another sum before the shuffle would find few equal rows.
    return (texts.mapInArrow(run, ", ".join(f"{name} bigint" for name in ("n", *columns)))
            .repartition(*columns).groupBy(*columns).agg(F.sum("n").alias("n")))


@dataclass
class SuffixTree:
    """What every task holds of the tree; the folder ``table`` has all of it.

    The score of a word is the sum of its score without context and of a value for each longer
    context: one if the context is kept, and another one if it is also known to be followed by the
    word. So each value can be looked up by itself, in ``keys`` or by a join. ``words`` are the
    frequent words with their ``counts``; ``bits`` tells of most runs that they have no value.
    """

    words: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int
    discount: float
    depth: int
    bits: np.ndarray
    keys: np.ndarray
    values: np.ndarray
    table: str

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Places in ``words``, or -1."""
        return _find(self.words, hashes)

    def root_logs(self, counts: np.ndarray) -> np.ndarray:
        """Log10 of the probability without context, for words with these counts; 0 stands for all unknown words."""
        if not self.total:
            return np.zeros(len(counts))
        unseen = max(self.discount * self.distinct, EXTRA)
        return np.log10(np.where(counts > 0, np.maximum(counts - self.discount, 1e-9), unseen) / (self.total + unseen - self.discount * self.distinct))

    def gains(self, tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What contexts add to each token's score, and the tokens and keys whose values only the table can have."""
        gain, where, open_ = np.zeros(len(tokens)), [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for depth in range(1, self.depth + 1):
            context, suffix, whole = runs_before(tokens, first, depth)
            at = np.flatnonzero(whole)
            at = at[_passes(self.bits, _as_context(context[at]))]
            gram = _longer(context[at], suffix[at])
            known = _passes(self.bits, gram)
            for place, key in ((at, _as_context(context[at])), (at[known], gram[known])):
                found = _find(self.keys, key)
                held = found >= 0
                gain[place[held]] += self.values[found[held]]
                where.append(place[~held])
                open_.append(key[~held])
        return gain, np.concatenate(where), np.concatenate(open_)


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), -1)
    order = np.argsort(wanted)  # in ascending order, neighbours are looked up in the same part of the keys
    at = np.empty(len(wanted), dtype=np.int64)
    at[order] = np.minimum(np.searchsorted(keys, wanted[order]), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def _longer(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Hashes of runs of words from those without the last and without the first word; one word has its own hash."""
    return mixed(context * np.uint64(3) + suffix)


def _as_context(run: np.ndarray) -> np.ndarray:
    """Keys of runs as contexts, apart from their keys as a context with a follower."""
    return run ^ np.uint64(0x9E3779B97F4A7C15)


def runs_before(tokens: np.ndarray, first: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the ``depth`` words before each token, of these without the first but with the token, and whether there are so many.

    The word before a text's first is the end token, as if another text had ended.
    """
    context, suffix = np.append(END, tokens[:-1])[:len(tokens)], tokens
    context[first[:-1]] = END
    for _ in range(depth - 1):
        suffix = _longer(context, suffix)
        context = np.append(END, suffix[:-1])[:len(tokens)]
    return context, suffix, np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first)) >= depth - 1


def _filter(keys: DataFrame) -> np.ndarray:
    """A bit for the first bits of every key in the column gram; its size does not depend on their number."""
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(gram, {64 - FILTER}) & 63 as int))")
    rows = keys.groupBy(F.shiftrightunsigned("gram", 70 - FILTER).alias("at")).agg(F.bit_or(bit).alias("bits"))
    bits = np.zeros(1 << FILTER - 6, dtype=np.uint64)
    for part in rows.toArrow().to_batches():
        bits[part.column(0).to_numpy()] = part.column(1).to_numpy().view(np.uint64)
    return bits


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys >> np.uint64(64 - FILTER)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) > 0


def count_words(texts: DataFrame, folder: str) -> DataFrame:
    """Every word (and the end token) of the corpus with its count; written to ``folder`` once."""
    with brief_shuffles(texts.sparkSession):
        _counted(texts, lambda t: (_tokens(t)[0],), "gram").write.parquet(folder)
    return texts.sparkSession.read.parquet(folder)


def _held(rows: DataFrame, value: str, most: float) -> tuple[np.ndarray, np.ndarray]:
    """The columns gram and ``value`` of the rows with the highest n, at most ``most``, ascending by gram as an unsigned number."""
    sizes = sorted(rows.groupBy("n").agg(F.count("*")).collect(), reverse=True)
    fit = np.searchsorted(np.cumsum([size for _, size in sizes]), most, side="right")
    held = rows.filter(F.col("n") >= sizes[fit - 1][0] if fit else F.lit(False)).select("gram", value).toArrow()
    keys = held.column(0).to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], held.column(1).to_numpy()[order]


def grow_tree(texts: DataFrame, counts: DataFrame, depth: int = 3, divergence: float = 0.05) -> SuffixTree:
    """Learn the tree from the corpus ``texts`` (one text column) and its word ``counts``.

    A context of up to ``depth`` words is kept if its followers diverge from those of its suffix by
    ``divergence`` nats a token; only what occurs LEAST times counts as a follower. The tree is a
    written table that grows with the corpus. Each depth is one pass that counts only runs whose
    parts are as frequent themselves, which loses none.
    """
    spark = texts.sparkSession
    folder = run_dir(spark, "suffix-tree")
    total, distinct, once, twice = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    hashes, n = _held(counts, "n", FREQUENT / 10)
    none = np.zeros(0)
    tree = SuffixTree(hashes, n, total, distinct, once / (once + 2 * twice) if once and twice else 0.5, depth,
                      none, none.astype(np.uint64), none, f"{folder}/values")
    unseen = max(tree.discount * distinct, EXTRA)
    # Runs of one length with their count and the log10 probability of their last word after the others.
    runs = counts.filter(F.col("n") >= LEAST).select(
        "gram", "n", F.log10((F.col("n") - tree.discount) / (total + unseen - tree.discount * distinct)).alias("log"))
    with brief_shuffles(spark):
        for level in range(1, depth + 1):
            _count_runs(texts, runs, level, f"{folder}/counted-{level}")
            found = _judged(spark.read.parquet(f"{folder}/counted-{level}"), runs, tree.discount, divergence)
            found.write.parquet(f"{folder}/runs-{level}")
            runs = spark.read.parquet(f"{folder}/runs-{level}")
            kept = runs.filter("kept")
            contexts = kept.groupBy("context").agg(F.max("seen").alias("n"), F.max("back").alias("value"))
            mark = int(_as_context(np.zeros(1, np.uint64)).view(np.int64)[0])
            (contexts.select(F.col("context").bitwiseXOR(F.lit(mark)).alias("gram"), "n", "value")
             .unionByName(kept.select("gram", "n", (F.col("log") - F.col("shorter") - F.col("back")).alias("value")))
             .write.mode("append").parquet(tree.table))
            # The next length needs only these runs; what led to them is no longer read.
            remove_made(spark, [f"{folder}/counted-{level}", *([f"{folder}/runs-{level - 1}"] if level > 1 else [])])
    values = spark.read.parquet(tree.table)
    tree.bits = _filter(values)
    tree.keys, tree.values = _held(values, "value", FREQUENT)
    return tree


def _count_runs(texts: DataFrame, shorter: DataFrame, level: int, folder: str) -> None:
    """Write columns gram, context, suffix and n: the runs of ``level`` words and one more that occur LEAST times.

    ``shorter`` has the runs with a word less that do. A run's context and suffix are among them.
    """
    shared = texts.sparkSession.sparkContext.broadcast(_filter(shorter))
    # There are far fewer longer runs than pairs, and every part reads all texts again.
    parts = PARTS if level == 1 else 1
    for part in range(parts):
        def grams(t: pa.Array, part=part) -> tuple[np.ndarray, ...]:
            context, suffix, whole = runs_before(*_tokens(t), level)
            use = np.flatnonzero(whole)
            use = use[_passes(shared.value, context[use])]
            use = use[_passes(shared.value, suffix[use])]
            gram = _longer(context[use], suffix[use])
            mine = gram % np.uint64(parts) == part
            return gram[mine], context[use[mine]], suffix[use[mine]]

        def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in batches:
                gram = _longer(*(rows.column(i).to_numpy().view(np.uint64) for i in range(2)))
                yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), *rows.columns], ["gram", *rows.schema.names])

        (_counted(texts, grams, "context", "suffix").filter(F.col("n") >= LEAST)
         .mapInArrow(named, "gram bigint, context bigint, suffix bigint, n bigint").write.mode("append").parquet(folder))
    shared.destroy()


def _judged(counted: DataFrame, runs: DataFrame, discount: float, divergence: float) -> DataFrame:
    """The counted runs with what their last word's probability is, and whether their context is kept.

    ``runs`` are those with a word less: the contexts, and the suffixes with the probabilities that
    hold without the context's first word.
    """
    each = (counted.join(runs.select(F.col("gram").alias("context"), F.col("n").alias("seen")), "context")
            .join(runs.select(F.col("gram").alias("suffix"), F.col("log").alias("shorter")), "suffix")
            .withColumn("chance", (F.col("n") - discount) / F.greatest("seen", "n")))
    judged = (each.groupBy("context").agg(
        F.sum(F.col("chance") * (F.log("chance") - F.col("shorter") * math.log(10))).alias("gain"),
        (1 - F.sum("chance")).alias("rest"), (1 - F.sum(F.pow(F.lit(10.0), "shorter"))).alias("left"))
        .withColumn("gain", F.col("gain") + F.greatest("rest", F.lit(1e-12)) * F.log(F.greatest("rest", F.lit(1e-12)) / F.greatest("left", F.lit(1e-12))))
        .select("context", ((F.col("gain") >= divergence) & (F.col("rest") > 0) & (F.col("left") > 0)).alias("kept"),
                F.when((F.col("rest") > 0) & (F.col("left") > 0), F.log10(F.col("rest") / F.col("left"))).alias("back")))
    return each.join(judged, "context").select(
        "gram", "n", "context", "seen", "shorter", "kept", "back", F.when(F.col("kept"), F.log10("chance")).otherwise(F.col("shorter")).alias("log"))


def score_texts(docs: DataFrame, tree: SuffixTree, counts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns key, n_tokens, n_known, base_score and score for every row of ``docs``.

    ``score`` is the tree's log10 probability of the text's words and its end; ``base_score`` the
    same without contexts, from counts with EXTRA added. All words that the corpus does not have
    count as one. Frequent words and runs are scored where the text is; the others are looked up in
    ``counts`` and the tree's table by joins, so that no task holds the vocabulary or the tree.

    Null and empty texts have one token, the end. Rows that repeat a key are scored one by one.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "language-model")
    shared = spark.sparkContext.broadcast(tree)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        norm = tree.total + EXTRA * (tree.distinct + 1)
        base = np.log10((np.append(tree.counts, 0) + EXTRA) / norm)
        root = np.append(tree.root_logs(tree.counts), 0)  # a rare word's own share follows from the join
        for rows in slices(batches):
            tokens, first = _tokens(rows.column(1))
            at = tree.find(tokens)
            known = at >= 0
            gain, where, runs = tree.gains(tokens, first)
            order = np.argsort(where, kind="stable")
            rare = np.flatnonzero(~known)
            sums = [np.add.reduceat(x, first[:-1]) for x in (known.astype(np.int64), np.where(known, base[at], 0), root[at] + gain)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(np.diff(first)), *map(pa.array, sums),
                 *(pa.ListArray.from_arrays(pa.array(np.searchsorted(place, first).astype(np.int32)), pa.array(found.view(np.int64)))
                   for place, found in ((rare, tokens[rare]), (where[order], runs[order])))], names)

    names = ["key", "n_tokens", "n_known", "base", "score", "rare", "runs"]
    kind = dict(docs.dtypes)[key]
    n = F.coalesce("n", F.lit(0))
    unseen = max(tree.discount * tree.distinct, EXTRA)
    of_root = F.log10(F.when(n > 0, n - tree.discount).otherwise(unseen) / (tree.total + unseen - tree.discount * tree.distinct))
    of_base = F.log10((n + EXTRA) / (tree.total + EXTRA * (tree.distinct + 1)))
    zero = F.lit(0)
    with brief_shuffles(spark):
        for part in range(PARTS):
            (docs.filter(F.pmod(F.xxhash64(key), F.lit(PARTS)) == part).select(F.col(key).alias("key"), text_or_empty(text).alias("text"))
             .mapInArrow(run, f"key {kind}, n_tokens bigint, n_known bigint, base double, score double, rare array<bigint>, runs array<bigint>")
             .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/parts-{part}"))
            parts = spark.read.parquet(f"{folder}/parts-{part}")
            rare = (parts.select("row", F.explode("rare").alias("gram")).join(counts, "gram", "left")
                    .groupBy("row").agg(F.count("n").alias("more"), F.sum(of_base).alias("more_base"), F.sum(of_root).alias("more_score")))
            runs = (parts.select("row", F.explode("runs").alias("gram")).join(spark.read.parquet(tree.table), "gram")
                    .groupBy("row").agg(F.sum("value").alias("gain")))
            parts.drop("rare", "runs").join(rare, "row", "left").join(runs, "row", "left").select(
                F.col("key").alias(key), "n_tokens", (F.col("n_known") + F.coalesce("more", zero)).alias("n_known"),
                (F.col("base") + F.coalesce("more_base", zero)).alias("base_score"),
                (F.col("score") + F.coalesce("more_score", zero) + F.coalesce("gain", zero)).alias("score")
            ).write.mode("append").parquet(f"{folder}/scores")
            remove_made(spark, [f"{folder}/parts-{part}"])
    return spark.read.parquet(f"{folder}/scores")
