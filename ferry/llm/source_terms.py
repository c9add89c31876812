"""How the sources of a corpus differ in their words: shares of terms per source, compared exactly.

Tasks count terms by sorting them as numbers: a term of up to 8 bytes is one 64-bit word, of up to 16
two; longer ones are sorted as bytes, length by length. Equal terms are then neighbours and are
counted as runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.llm.batches import lowered, map_slices, slices, text_or_empty, utf8
from ferry.session import run_dir

#: Shares are whole numbers of this part of a source's terms.
UNIT = 1_000_000_000
#: Occurrences that every term of a language has in advance, so that none has a share of nothing.
PRIOR = 5


def placed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts with A-Z in lower case; where each term starts, its length, and its text.

    Terms are runs of Latin letters and characters outside ASCII.
    """
    data, offsets = utf8(texts)
    data = np.concatenate([lowered(data), np.zeros(16, np.uint8)])
    inside = (data >= 0x80) | ((data >= 0x61) & (data <= 0x7A))
    first = np.zeros(len(data), dtype=bool)
    first[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    start = np.flatnonzero(inside & (~before | first))
    length = np.flatnonzero(before & (~inside | first)) - start
    return data, start, length, np.searchsorted(offsets, start, side="right") - 1


def packed(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The first 8 bytes of each term as a number that sorts like them; shorter terms end in zeros."""
    words = np.ndarray(len(data) - 7, dtype=">u8", buffer=data, strides=(1,))[start].astype(np.uint64)
    spare = (8 * (8 - np.minimum(length, 8))).astype(np.uint64)
    return words >> spare << spare


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows of 64-bit words, most significant word first, by 16 bits at a time."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            order = order[np.argsort(digit[order], kind="stable")]
    return order


def sorted_terms(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of terms: their numbers with equal terms side by side in text order, and where a new term begins."""
    for low, high in ((1, 8), (9, 16)):
        at = np.flatnonzero((length >= low) & (length <= high))
        words = [packed(data, start[at] + k, length[at] - k) for k in range(0, high, 8)]
        order = radix_order(words)
        new = np.ones(len(at), dtype=bool)
        new[1:] = np.any([w[order][1:] != w[order][:-1] for w in words], axis=0)
        yield at[order], new
    long = np.flatnonzero(length > 16)
    long = long[np.argsort(length[long], kind="stable")]
    for at in np.split(long, np.flatnonzero(np.diff(length[long])) + 1):
        if len(at):
            terms = np.array([data[s:s + length[at[0]]].tobytes() for s in start[at]])
            order = np.argsort(terms, kind="stable")
            yield at[order], np.concatenate([[True], terms[order][1:] != terms[order][:-1]])


def _strings(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Array:
    end = np.cumsum(length)
    taken = data[np.repeat(start - end + length, length) + np.arange(end[-1] if len(end) else 0)]
    offsets = np.concatenate([[0], end]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(taken)])


def _counted(part: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences and documents of every term by language and source, in one slice of documents."""
    lang, source = (part.column(k).dictionary_encode().indices.to_numpy().astype(np.int64) for k in (0, 1))
    group = lang * len(part) + source
    order = np.argsort(group, kind="stable")
    part, group = part.take(pa.array(order)), group[order]
    data, start, length, text = placed_terms(part.column(2))
    found = []
    for at, new in sorted_terms(data, start, length):
        doc = text[at]
        changed = np.concatenate([[True], group[doc[1:]] != group[doc[:-1]]])[:len(at)]
        first = np.flatnonzero(new | changed)
        if len(first):
            fresh = new | np.concatenate([[True], doc[1:] != doc[:-1]])
            found.append((at[first], np.diff(np.append(first, len(at))), np.add.reduceat(fresh.astype(np.int64), first)))
    at, count, docs = (np.concatenate(x) for x in zip(*found)) if found else np.zeros((3, 0), dtype=np.int64)
    rows = pa.array(text[at])
    return pa.RecordBatch.from_arrays([part.column(0).take(rows), part.column(1).take(rows), _strings(data, start[at], length[at]),
                                       pa.array(count), pa.array(docs)], ["lang", "source", "term", "count", "docs"])


def kept_terms(docs: DataFrame, least: int) -> DataFrame:
    """Terms in at least ``least`` documents of a language, each with its count by source where it has one.

    Counts are summed in the tasks before they are dealt out, so a frequent term is a row per task and source.
    """
    counts = map_slices(docs.select("lang", "source", "text"), _counted, "lang string, source string, term string, count bigint, docs bigint", rows=4096)
    sources = counts.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    return (sources.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"),
                                                F.collect_list(F.struct("source", "count")).alias("sources"))
            .filter(F.col("docs") >= least).drop("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 and the term's share of all ``total`` occurrences of ``terms`` terms, in exact whole UNITs."""
    over = ((count + PRIOR).cast("decimal(20,0)") * F.lit(UNIT)).cast("decimal(38,0)")
    return F.call_function("div", over, (total + PRIOR * terms).cast("decimal(38,0)")) + 1


def _shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The same in numpy, for totals that include what terms have in advance, below 9 * 10^15."""
    rest, found = count + PRIOR, np.zeros_like(count)
    for _ in range(3):  # long division, three decimal places at a time
        rest = rest * 1000
        found, rest = found * 1000 + rest // total, rest % total
    return found + 1


def pair_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """The summed differences of shares between every two sources of a language that has terms.

    Every worker gets the list of sources with their totals: the result has a row for each pair of them.
    """
    catalogue: dict[str, dict[str, int]] = {}
    for r in groups.filter("terms > 0").select("lang", "source", "total", "terms").collect():
        catalogue.setdefault(r["lang"], {})[r["source"]] = r["total"] + PRIOR * r["terms"]
    shared = terms.sparkSession.sparkContext.broadcast(catalogue)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for part in slices(batches, rows=4096):
            lists = part.column(1)
            row = np.repeat(np.arange(len(part)), np.diff(np.asarray(lists.offsets)))
            entries = lists.flatten()
            langs = part.column(0).to_pylist()
            for lang in set(langs):
                total = shared.value[lang]
                column = {source: k for k, source in enumerate(total)}
                mine = np.array([x == lang for x in langs])
                used = np.flatnonzero(mine[row])
                counts = np.zeros((len(part), len(total)), dtype=np.int64)
                places = [column[x] for x in entries.field(0).take(pa.array(used)).to_pylist()]
                counts[row[used], places] = np.asarray(entries.field(1))[used]
                shares = _shares(counts[mine], np.array(list(total.values())))
                table = sums.setdefault(lang, np.zeros((len(total), len(total)), dtype=np.int64))
                for k in range(len(total)):
                    table[k] += np.abs(shares - shares[:, k:k + 1]).sum(axis=0)
        for lang, table in sums.items():
            names = list(shared.value[lang])
            for name, row in zip(names, table):
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(names)), pa.array([name] * len(names)), pa.array(names), pa.array(row)],
                                                 ["lang", "source", "item", "value"])

    return (terms.select("lang", "sources").mapInArrow(run, "lang string, source string, item string, value bigint")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def source_divergence(table: DataFrame, least: int = 30, most: int = 50) -> DataFrame:
    """For each language and source: how far every other source is from it, and the terms it overuses.

    Columns lang, source, part ("pair": item is another source; "term": item is a term), item, value
    and rank. Of terms, the ``most`` first that are likelier here than in the language. Null texts,
    languages and sources are empty strings; repeated rows count each; other columns are ignored. An
    empty table gives no rows; a language without terms in ``least`` documents has pairs of value 0.
    """
    spark = table.sparkSession
    docs = table.select(*(text_or_empty(c).alias(c) for c in ("lang", "source", "text")))
    folder = run_dir(spark, "source-terms")
    kept_terms(docs, least).write.parquet(folder)
    terms = spark.read.parquet(folder)
    each = terms.select("lang", "term", F.col("count").alias("lang_count"), F.inline("sources"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("count").alias("lang_total"))
    groups = (docs.select("lang", "source").distinct().join(each.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").na.fill(0).checkpoint())
    pairs = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter("source <> item")
             .join(pair_distances(terms, groups), ["lang", "source", "item"], "left").na.fill(0, ["value"]))
    used = each.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), (
        share(F.col("count"), F.col("total"), F.col("terms")) - share(F.col("lang_count"), F.col("lang_total"), F.col("terms"))).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))
            .unionByName(used.filter("value > 0").select("lang", "source", F.lit("term").alias("part"), "item", "value", rank.alias("rank"))
                         .filter(F.col("rank") <= most)))
