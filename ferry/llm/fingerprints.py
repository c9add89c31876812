"""SimHash document fingerprints and the search for all fingerprints within a Hamming distance."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.llm.batches import mixed, shingles, slices, text_or_empty, words

#: Bits of a fingerprint, kept as hexadecimal text.
BITS = 128
#: Bits within which near copies are searched. Of 15,000 edited texts that had four fifths of their
#: five-word runs in common with the original, 99.9% were as near; half of them were 10 bits away.
RADIUS = 23


def simhash(texts: pa.Array, sizes: tuple[int, ...] = (1, 3)) -> np.ndarray:
    """Fingerprints as rows of 16 bytes: every term votes on every bit with its weight.

    Terms are single words and runs of three. A term's weight is its number of occurrences times
    its number of words, so that shared phrases count more than shared frequent words. Texts
    without words have a fingerprint of zeros.
    """
    hashes, offsets = words(texts)
    votes = np.zeros((len(texts), BITS), dtype=np.int64)
    for size in sizes:
        terms, text = shingles(hashes, offsets, size)
        if not len(terms):
            continue
        bits = np.unpackbits(np.stack([terms, mixed(terms + np.uint64(1))], axis=1).view(np.uint8), axis=1)
        first = np.flatnonzero(np.diff(text, prepend=-1))
        ones = np.add.reduceat(bits, first, axis=0, dtype=np.int32).astype(np.int64)
        count = np.diff(np.append(first, len(text)))
        votes[text[first]] += size * (2 * ones - count[:, None])
    return np.packbits(votes > 0, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bits, 0 to 1."""
    return 1 - np.bitwise_count(a ^ b).sum(axis=1) / BITS


def _hex(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes().hex() for r in rows], pa.string())


def fingerprint(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns key and fingerprint for every document; null texts are empty, other columns ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            yield pa.RecordBatch.from_arrays([rows.column(0), _hex(simhash(rows.column(1)))], [key, "fingerprint"])

    return docs.select(F.col(key), text_or_empty(text).alias("text")).mapInArrow(run, f"{key} {dict(docs.dtypes)[key]}, fingerprint string")


def _halves(fingerprint: str) -> list[Column]:
    return [F.conv(F.substring(fingerprint, 1 + 16 * i, 16), 16, -10).cast("bigint") for i in range(2)]


def near_fingerprints(prints: DataFrame, queries: DataFrame, radius: int = RADIUS, key: str = "doc_id") -> DataFrame:
    """For every fingerprint of ``queries``, all fingerprints of ``prints`` within ``radius`` bits.

    Columns: query, fingerprint, distance, first (the smallest key of ``prints`` that has it) and
    rows (how many have it). The bits are cut into blocks, and there is one table per block with
    that block as its key. Of fingerprints within the radius, one block at least differs by no more
    than its share of the radius, so each query asks for its blocks and all that are so near to
    them. That leaves none out. A pair counts in the first table where it meets. Equal fingerprints
    are one entry, so copies cost nothing.
    """
    count = 2 if radius < 2 else 4 if radius < 4 else 8
    width, spare = BITS // count, radius // count
    changes = [sum(1 << bit for bit in bits) for n in range(spare + 1) for bits in combinations(range(width), n)]

    def blocks(high: Column, low: Column) -> list[Column]:
        return [half if width == 64 else F.shiftrightunsigned(half, at).bitwiseAND(F.lit((1 << width) - 1))
                for half in (high, low) for at in range(0, 64, width)]

    def tables(df: DataFrame, name: str, *more: str) -> DataFrame:
        high, low = _halves("fingerprint")
        return (df.select(high.alias(f"{name}_high"), low.alias(f"{name}_low"), *more)
                .select("*", F.posexplode(F.array(*blocks(F.col(f"{name}_high"), F.col(f"{name}_low")))).alias("table", "block")))

    def text(name: str) -> Column:
        return F.lower(F.concat(*[F.lpad(F.hex(f"{name}_{half}"), 16, "0") for half in ("high", "low")]))

    there = tables(prints.groupBy("fingerprint").agg(F.min(key).alias("first"), F.count("*").alias("rows")), "near", "first", "rows")
    asked = (tables(queries.select("fingerprint").distinct(), "query")
             .select("query_high", "query_low", F.col("table").alias("query_table"), "block", F.explode(F.lit(changes).cast("array<bigint>")).alias("change"))
             .select("query_high", "query_low", "query_table", F.col("block").bitwiseXOR(F.col("change")).alias("query_block")))
    high, low = (F.col(f"query_{half}").bitwiseXOR(F.col(f"near_{half}")) for half in ("high", "low"))
    distance = F.bit_count(high) + F.bit_count(low)
    met = reduce(lambda a, b: a | b, [(F.col("query_table") > i) & (F.bit_count(differing) <= spare)
                                      for i, differing in enumerate(blocks(high, low)[:-1])])
    # Both sides grow with the corpus, the asked blocks a thousandfold, so neither is broadcast.
    return asked.join(there.hint("merge"), (F.col("query_table") == F.col("table")) & (F.col("query_block") == F.col("block"))
                      & (distance <= radius) & ~met).select(
        text("query").alias("query"), text("near").alias("fingerprint"), distance.alias("distance"), "first", "rows")


def edited_neighbours(docs: DataFrame, partitions: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Compare every document's fingerprint with that of an edited text and of the next document.

    The edited text has the last half of its characters replaced by the start of the next document
    (by ascending key; after the last comes the first). Columns: key, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next.

    Documents are dealt in ranges of keys. Each range also gets the first document of the next, so
    every text moves once. Rows that repeat a key follow each other in the order of their texts.
    Null texts are empty; null keys come first.
    """
    kind = dict(docs.dtypes)[key]
    rows = docs.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))
    shares = [i / partitions for i in range(1, partitions)]
    first, cuts = rows.agg(F.min("key"), F.percentile_approx("key", shares or [0.5], 10 * partitions)).first()
    cuts = sorted({c for c in cuts or [] if c > first}) if shares else []
    spark = docs.sparkSession
    known = spark.sparkContext.broadcast((first, np.array(cuts)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, cuts = known.value
        for batch in batches:
            missing = batch.column(0).is_null().to_numpy(zero_copy_only=False)
            keys = batch.column(0).fill_null(first or 0).to_numpy(zero_copy_only=False)
            place = np.where(missing, 0, np.searchsorted(cuts, keys, side="right"))
            yield pa.RecordBatch.from_arrays([pa.array(place, pa.int64()), pa.array(np.zeros(len(place), bool)), *batch.columns], names)
            start = np.flatnonzero(~missing & (np.isin(keys, cuts) | (keys == first)))
            before = (place[start] - 1) % (len(cuts) + 1)
            copy = batch.take(pa.array(start))
            yield pa.RecordBatch.from_arrays([pa.array(before, pa.int64()), pa.array(np.ones(len(start), bool)), *copy.columns], names)

    names = ["place", "beyond", "key", "text"]
    dealt = (rows.mapInArrow(deal, f"place bigint, beyond boolean, key {kind}, text string")
             .repartition(partitions, "place").sortWithinPartitions("place", "beyond", "key", "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the row that still waits for its next document
        for batch in slices(batches):
            table = pa.Table.from_batches([batch]) if last is None else pa.concat_tables([last, pa.Table.from_batches([batch])])
            last = table.slice(table.num_rows - 1)
            place, beyond = table["place"].to_numpy(), table["beyond"].to_numpy()
            mine = np.flatnonzero((place[:-1] == place[1:]) & ~beyond[:-1])
            if not len(mine):
                continue
            texts = table["text"].to_pylist()
            edited = [texts[i][:len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][:len(texts[i]) // 2] for i in mine]
            prints, changed = simhash(table["text"].combine_chunks()), simhash(pa.array(edited, pa.large_string()))
            yield pa.RecordBatch.from_arrays([
                table["key"].combine_chunks().take(pa.array(mine)), pa.array([len(texts[i]) for i in mine], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]), _hex(prints[mine]), _hex(changed),
                pa.array(likeness(prints[mine], changed)), pa.array(likeness(prints[mine], prints[mine + 1]))], out)

    out = [key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return dealt.mapInArrow(compare, f"{key} {kind}, n_chars bigint, edited_sha256 string, fingerprint string, "
                                     "edited_fingerprint string, near_edited double, near_next double")
