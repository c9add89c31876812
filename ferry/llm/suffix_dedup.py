"""Remove passages that an earlier document already has, by distributed suffix sorting.

A passage is a string of ``length`` bytes. Sorting every suffix of a corpus to find the few that
repeat would move the corpus many times over, so the work is narrowed first, without loss:

1. Anchors are byte strings picked by their content, at least one in every passage and the same one
   wherever the passage stands. Only anchors found in two different texts can lie in a repeat.
2. The surroundings of those anchors, just wide enough for every passage that holds the anchor, are
   dealt by anchor. Equal surroundings are one entry with its earliest place.
3. Each task ranks the suffixes of its surroundings by longer and longer prefixes and compares the
   neighbours in that order: runs with an equal prefix of ``length`` bytes are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.batches import HASHED, hashed_spans, hashed_windows, map_slices, slices, text_or_empty, utf8
from ferry.llm.suffix_order import suffix_ranks
from ferry.session import brief_shuffles, remove_made, run_dir

#: Bytes of an anchor. A passage of L bytes has L - ANCHOR + 1 of them, of which the smallest hash counts.
ANCHOR = 20
#: Bytes of surroundings that are sorted at once, few enough for a core's cache; one anchor's are never divided.
SORTED = 30_000


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the anchors of all texts, ascending, and their 32-bit hashes."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    hashes = hashed_windows(data, ANCHOR)
    # The place in the lower half makes all numbers differ, and the later one of equal anchors smaller.
    low = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(0xFFFFFFFF, 0xFFFFFFFF - len(hashes), -1, dtype=np.uint64)
    width, span = length - ANCHOR + 1, 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < width:
        low = np.minimum(low[:span - width], low[width - span:])
    inside = np.repeat(offsets[1:] - length, np.diff(offsets))[:len(low)] >= np.arange(len(low))
    low = low[inside]
    low = low[np.flatnonzero(np.diff(low, prepend=~low[:1]))]  # neighbouring passages mostly share their anchor
    return (np.uint64(0xFFFFFFFF) - (low & np.uint64(0xFFFFFFFF))).astype(np.int64), (low >> np.uint64(32)).astype(np.uint32).view(np.int32)


def repeats(data: np.ndarray, start: np.ndarray, end: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """Places in ``data`` where a passage starts that also starts in a piece with a smaller owner.

    ``data`` holds the pieces data[start:end] end to end; passages do not cross pieces.
    """
    piece = np.repeat(np.arange(len(start)), end - start)
    order = np.flatnonzero(np.arange(len(data)) + length <= end[piece])
    order = order[np.argsort(suffix_ranks(data, length)[order])]
    if not len(order):
        return order
    words = np.lib.stride_tricks.sliding_window_view(data, 8) if len(data) >= 8 else np.zeros((0, 8), np.uint8)
    packed = np.ascontiguousarray(words).view(np.uint64)[:, 0]
    same = np.ones(len(order) - 1, dtype=bool)
    for at in [*range(0, length - 8, 8), length - 8]:
        same &= packed[order[1:] + at] == packed[order[:-1] + at]
    first = np.flatnonzero(np.concatenate([[True], ~same]))
    own = owner[piece[order]]
    earliest = np.repeat(np.minimum.reduceat(own, first), np.diff(np.append(first, len(order))))
    return np.sort(order[earliest < own])


def repeated_passages(docs: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text", folder: str | None = None) -> DataFrame:
    """Where passages start that also start in a document with a smaller key.

    Columns: key, start (byte in the UTF-8 text) and mask (bit i: a repeated passage starts i bytes
    further on). Only distinct texts are listed: later copies of a text are not, because all that
    they have is repeated. Keys must be integers, not null and not repeated; null texts are empty.
    ``length`` is 28 to 82 bytes. Surroundings are kept in ``folder``, a new one by default, as long as
    the result is read; what only earlier steps need is removed as soon as they end.
    """
    spark = docs.sparkSession
    folder = folder or run_dir(spark, "suffix-dedup")
    rows = docs.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))
    reach = length - ANCHOR  # bytes before an anchor in which a passage with it can start

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=HASHED):
            data, offsets = utf8(part.column(1))
            place, hashes = anchors(data, offsets, length)
            whole = hashed_spans(data, offsets[:-1], offsets[1:]).view(np.int64)
            of = np.searchsorted(offsets, place, side="right") - 1
            each = np.unique(of.astype(np.int64) << 32 | hashes.view(np.uint32))  # an anchor counts once a text
            ends = np.searchsorted(each, np.arange(len(offsets)) << 32).astype(np.int32)
            hashes = (each & 0xFFFFFFFF).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(whole), pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes))],
                                             ["key", "same", "anchors"])

    rows.mapInArrow(mark, "key bigint, same bigint, anchors array<int>").write.parquet(f"{folder}/anchors")
    marked = spark.read.parquet(f"{folder}/anchors")
    firsts = marked.groupBy("same").agg(F.min("key").alias("key"))
    # Every text counts once, so an anchor that is counted twice is in two texts; no text need be named for that.
    texts = marked.join(firsts, ["same", "key"], "left_semi").select("key", F.explode("anchors").alias("anchor"))
    shared = texts.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    with brief_shuffles(spark):
        (texts.join(shared, "anchor", "left_semi").groupBy("key").agg(F.collect_set("anchor").alias("anchors"))
         .write.parquet(f"{folder}/shared"))
    remove_made(spark, [f"{folder}/anchors"])

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=HASHED):
            data, offsets = utf8(part.column("text"))
            place, hashes = anchors(data, offsets, length)
            of = np.searchsorted(offsets, place, side="right") - 1
            wanted = part.column("anchors")
            flat = wanted.flatten().to_numpy(zero_copy_only=False)
            mine = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy())
            hit = np.isin((of.astype(np.int64) << 32) | hashes.view(np.uint32), (mine.astype(np.int64) << 32) | flat.view(np.uint32))
            place, hashes, of = place[hit], hashes[hit], of[hit]
            start, end = np.maximum(place - reach, offsets[of]), np.minimum(place + length, offsets[of + 1])
            raw = data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes), part.column("key").take(pa.array(of)), pa.array(start - offsets[of]),
                 pa.array([raw[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)], pa.binary())],
                ["anchor", "key", "start", "around"])

    with brief_shuffles(spark):
        (rows.join(spark.read.parquet(f"{folder}/shared"), "key").select("key", "text", "anchors")
         .mapInArrow(surroundings, "anchor int, key bigint, start bigint, around binary")
         .write.option("compression", "zstd").parquet(f"{folder}/around"))
        remove_made(spark, [f"{folder}/shared"])
        around, same = spark.read.parquet(f"{folder}/around"), F.xxhash64("anchor", "around").alias("same")
        (around.groupBy("anchor", "around").agg(F.min("key").alias("key"))
         .write.option("compression", "zstd").parquet(f"{folder}/entries"))
        around.select(same, "key", "start", F.length("around").cast("short").alias("size")).write.parquet(f"{folder}/places")
        remove_made(spark, [f"{folder}/around"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Entries come sorted by anchor; whole anchors are gathered up to SORTED bytes."""
        held: list[pa.Table] = []
        for batch in chain(slices(batches, rows=SORTED // (length + reach)), [None]):
            if batch is not None:
                held.append(pa.Table.from_batches([batch]))
                if held[0]["anchor"][0] == batch.column("anchor")[-1]:
                    continue  # all that is held has one anchor, and more of it may follow
            if not held:
                return
            table = pa.concat_tables(held).combine_chunks()
            last = table["anchor"][-1].as_py()
            cut = table.num_rows if batch is None else int(np.searchsorted(table["anchor"].to_numpy(), last))
            held = [table.slice(cut)]
            table, anchor = table.slice(0, cut), table["anchor"].to_numpy()[:cut]
            if table.num_rows:
                yield _compared(table, anchor, length)

    with brief_shuffles(spark):
        (spark.read.parquet(f"{folder}/entries").repartition("anchor").sortWithinPartitions("anchor").select("anchor", "around", same, "key")
         .mapInArrow(compare, "same bigint, first bigint, mask bigint").write.parquet(f"{folder}/masks"))
    remove_made(spark, [f"{folder}/entries"])
    # What the earliest document with some surroundings has repeated is in the masks; all later ones repeat it whole.
    whole = F.expr(f"shiftleft(1L, greatest(size - {length} + 1, 0)) - 1")
    mask = F.when(F.col("key") > F.col("first"), whole).when(F.col("key") == F.col("first"), F.col("mask"))
    return (spark.read.parquet(f"{folder}/places").join(spark.read.parquet(f"{folder}/masks"), "same")
            .select("key", "start", mask.alias("mask")).filter("mask <> 0"))


def _compared(table: pa.Table, anchor: np.ndarray, length: int) -> pa.RecordBatch:
    """Every entry with the passages in it that start in an entry of an earlier document too."""
    mask = np.zeros(table.num_rows, np.int64)
    again = anchor[1:] == anchor[:-1]
    several = np.flatnonzero(np.append(again, False) | np.append(False, again))
    if len(several):  # an anchor with one kind of surroundings has nothing to compare
        some = table.take(pa.array(several)).combine_chunks()
        data, offsets = utf8(some["around"].combine_chunks())
        found = repeats(data, offsets[:-1], offsets[1:], some["key"].to_numpy(), length)
        piece = np.searchsorted(offsets, found, side="right") - 1
        np.bitwise_or.at(mask, several[piece], np.left_shift(np.int64(1), found - offsets[piece]))
    return pa.RecordBatch.from_arrays([table["same"].combine_chunks(), table["key"].combine_chunks(), pa.array(mask)], ["same", "first", "mask"])


def without_repeats(docs: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the bytes of passages that start in a document with a smaller key too.

    Columns: key, n_bytes, n_removed, n_spans (runs removed) and kept (the bytes that are left, end
    to end; UTF-8 characters may be cut). Passages are judged on the input, and overlaps count.
    Null texts are empty. See :func:`repeated_passages` for keys. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "suffix-removal")
    passages = repeated_passages(docs, length, key, text, f"{folder}/passages")
    with brief_shuffles(spark):
        passages.groupBy("key").agg(F.collect_list(F.struct("start", "mask")).alias("found")).write.parquet(f"{folder}/found")
    remove_made(spark, [f"{folder}/passages"])
    found = spark.read.parquet(f"{folder}/found")
    rows = docs.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))
    copies = rows.select("key", F.sha2("text", 256).alias("same"))
    first = copies.groupBy("same").agg(F.min("key").alias("first"), F.count("*").alias("n")).filter("n > 1")
    later = copies.join(first, "same").filter(F.col("key") > F.col("first")).select("key", F.lit(True).alias("copy"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=HASHED):
            yield pa.RecordBatch.from_arrays([part.column(0), *_removed(*part.columns[1:], length)], [key, "n_bytes", "n_removed", "n_spans", "kept"])

    return (rows.join(found, "key", "left").join(later, "key", "left").select("key", "text", "found", "copy")
            .mapInArrow(remove, f"{key} bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))


def cut_texts(docs: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents with the text that :func:`without_repeats` leaves; other columns stay.

    What is left of a character that was cut in two goes as well. Null texts stay null.
    """
    left = without_repeats(docs, length, key, text).filter("n_removed > 0").select(F.col(key).alias("_key"), F.col("kept").alias("_kept"))

    def whole(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = [k.decode(errors="ignore") for k in rows.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([rows.column(0), pa.array(texts, pa.string())], ["_key", "_text"])

    changed = map_slices(left, whole, "_key bigint, _text string")
    return docs.join(changed, docs[key] == changed["_key"], "left").select(
        *[F.coalesce(changed["_text"], docs[text]).alias(c) if c == text else docs[c] for c in docs.columns])


def _removed(texts: pa.Array, found: pa.ListArray, copy: pa.BooleanArray, length: int) -> tuple[pa.Array, ...]:
    """Bytes, bytes removed, runs removed and what is left of every text."""
    data, offsets = utf8(texts)
    size, passages = np.diff(offsets), found.flatten()
    start, mask = (passages.field(c).to_numpy(zero_copy_only=False) for c in ("start", "mask"))
    start = start + np.repeat(offsets[:-1], found.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    begins = np.zeros(len(data), dtype=bool)
    for bit in range(int(mask.max(initial=0)).bit_length()):
        begins[start[(mask >> bit) & 1 == 1] + bit] = True
    upto = np.concatenate([np.zeros(length, np.int64), np.cumsum(begins)])
    gone = upto[length:] > upto[:-length]
    gone |= np.repeat(copy.fill_null(False).to_numpy(zero_copy_only=False) & (size >= length), size)
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    runs = gone & (first[:-1] | ~np.concatenate([[False], gone[:-1]])[:len(data)])
    removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[offsets]) for x in (gone, runs))
    ends = np.concatenate([[0], np.cumsum(size - removed)]).astype(np.int32)
    kept = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(data[~gone])])
    return pa.array(size), pa.array(removed), pa.array(spans), kept
