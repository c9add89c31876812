"""Pack tokenized documents into training sequences while holding a mixture of sources.

Each source is a queue of tokens. A window takes from every queue its share of the window; the part
of a token that a queue is owed but cannot get is its deficit and counts in the next window. The
share a queue has been served after ``w`` of ``n`` windows is therefore ``floor(w * tokens / n)``,
which any task can work out for its own documents without seeing the others: no tokens are shuffled.
"""

from __future__ import annotations

import uuid
from bisect import bisect_right
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.llm.batches import slices, text_or_empty
from ferry.llm.bpe import SPLIT
from ferry.session import run_dir


class PieceEncoder:
    """Token ids of texts by a byte-level BPE vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        return [np.array(self.encoding.encode_ordinary(t), dtype="<u4").tobytes() for t in texts]


#: The encoder of this worker, by the call that it serves.
_ENCODERS: dict[str, PieceEncoder] = {}


def tokenize(docs: DataFrame, ranks: dict[bytes, int], end_id: int, key: str = "doc_id",
             text: str = "text", source: str = "source") -> DataFrame:
    """One row per document: key, source, part, at, tokens and ids (little-endian, 16 or 32 bit).

    ``part`` is the task that read the document and ``at`` the tokens of the same source that this
    task had read before it. ``end_id`` closes every document. A null text is empty, a null source
    is a source of its own.
    """
    shared, call = docs.sparkSession.sparkContext.broadcast(ranks), uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if call not in _ENCODERS:  # a worker that serves another call lets go of the last one's vocabulary
            _ENCODERS.clear()
            _ENCODERS[call] = PieceEncoder(shared.value)
        encoder = _ENCODERS[call]
        small = encoder.encoding.n_vocab <= 1 << 16 and end_id < 1 << 16
        part, served = TaskContext.get().partitionId(), {}
        end = np.array([end_id], dtype="<u4").tobytes()
        for rows in slices(batches):
            ids = [x + end for x in encoder.encode(rows.column(2).to_pylist())]
            tokens, at = [len(x) // 4 for x in ids], []
            for name, n in zip(rows.column(1).to_pylist(), tokens, strict=True):
                at.append(served.get(name, 0))
                served[name] = at[-1] + n
            if small:
                ids = [np.frombuffer(x, dtype="<u4").astype("<u2").tobytes() for x in ids]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array([part] * len(ids), pa.int32()), pa.array(at, pa.int64()),
                 pa.array(tokens, pa.int64()), pa.array(ids, pa.binary())],
                ["doc", "queue", "part", "at", "tokens", "ids"])

    kind = dict(docs.dtypes)
    return docs.select(F.col(key).alias("doc"), F.col(source).alias("queue"), text_or_empty(text).alias("text")).mapInArrow(
        run, f"doc {kind[key]}, queue {kind[source]}, part int, at bigint, tokens bigint, ids binary")


class Mixture:
    """Where every token of every queue goes, given the queues' lengths and the wanted shares.

    While all queues last, each window holds the wanted shares to within a token per queue. A
    queue that runs out leaves its share to the others, in their proportions. Without weights the
    queues' own lengths are the shares, so that all last to the end.
    """

    def __init__(self, lengths: dict, weights: dict | None, window: int, sequence: int):
        queues = sorted((q for q, n in lengths.items() if n), key=lambda q: (q is not None, str(q)))
        weight = {q: Fraction(lengths[q] if weights is None else weights.get(q, 0)) for q in queues}
        rest = [q for q in queues if weight[q] <= 0]  # unwanted queues come last, in their own shares
        self.phases: list[tuple[int, int, list, list[int]]] = []  # first position, windows, queues, tokens
        self.starts: dict = {q: [] for q in queues}  # per queue: first token in each phase, phase
        self.total = 0
        for group, share in (([q for q in queues if q not in rest], weight), (rest, {q: Fraction(lengths[q]) for q in rest})):
            before = {q: 0 for q in group}
            for time in sorted({lengths[q] / share[q] for q in group}):
                upto = {q: min(lengths[q], int(share[q] * time)) for q in group}
                took = [upto[q] - before[q] for q in group]
                for q in group:
                    self.starts[q].append((before[q], len(self.phases)))
                self.phases.append((self.total, max(1, -(-sum(took) // window)), group, took))
                self.total += sum(took)
                before = upto
        self.sequence = sequence

    def runs(self, queue, at: int, n: int) -> Iterator[tuple[int, int]]:
        """(position, length) of the runs that the queue's tokens [at, at + n) fill, in order."""
        starts = self.starts[queue]
        while n:
            k = bisect_right(starts, at, key=lambda s: s[0]) - 1
            first, phase = starts[k]
            base, windows, group, took = self.phases[phase]
            j, y = group.index(queue), at - first
            w = -(-(y + 1) * windows // took[j]) - 1
            mine = took[j] * w // windows, took[j] * (w + 1) // windows
            begin = base + sum(t * w // windows for t in took) + sum(
                t * (w + 1) // windows - t * w // windows for t in took[:j])
            length = min(n, mine[1] - y)
            yield begin + y - mine[0], length
            at, n = at + length, n - length

    def place(self, position: int) -> tuple[int, int, int]:
        """Sequence, offset in it and room from there on; the last tokens fill powers of two."""
        full = self.total // self.sequence
        if position < full * self.sequence:
            return position // self.sequence, position % self.sequence, self.sequence - position % self.sequence
        offset, left, k = position - full * self.sequence, self.total - full * self.sequence, full
        while offset >= (size := 1 << (left.bit_length() - 1)):
            offset, left, k = offset - size, left - size, k + 1
        return k, offset, size - offset


def pack(docs: DataFrame, ranks: dict[bytes, int], end_id: int, sequence: int = 2048, weights: dict | None = None,
         window: int = 64 * 2048, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Cut every document into pieces that fill sequences without gaps and keep the source mixture.

    One row per piece: key, start (tokens of the document before it), length, ids (little-endian
    unsigned 32-bit), doc_tokens, sequence_id, offset. All sequences but the last few are full, and
    those have lengths of powers of two, so nothing is padded. ``weights`` gives wanted shares by
    source; a source without one follows after the others. Each window of ``window`` tokens holds
    the shares. A source is metadata: one figure per source goes to the driver and back.

    A null text is an empty document (its end token only), a null source a source of its own; an
    empty table gives no rows; documents with equal keys are packed separately; other columns are
    ignored.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "packing")
    tokenize(docs, ranks, end_id, key, text, source).write.parquet(f"{folder}/tokens")
    tokens = spark.read.parquet(f"{folder}/tokens")
    by_part = tokens.groupBy("queue", "part").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_part.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))).write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")
    lengths = {r["queue"]: r["n"] for r in parts.groupBy("queue").agg(F.sum("tokens").alias("n")).collect()}
    mixture = spark.sparkContext.broadcast(Mixture(lengths, weights, window, sequence))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = mixture.value
        for rows in slices(batches):
            out: list[tuple] = []
            for i, (queue, at, n, ids) in enumerate(zip(*(rows.column(c).to_pylist() for c in ("queue", "at", "tokens", "ids")), strict=True)):
                ids = np.frombuffer(ids, dtype="<u2" if len(ids) == 2 * n else "<u4").astype("<u4").tobytes()
                start = 0
                for position, length in plan.runs(queue, at, n):
                    while length:
                        k, offset, room = plan.place(position)
                        took = min(room, length)
                        out.append((i, start, took, ids[4 * start:4 * (start + took)], n, k, offset))
                        start, position, length = start + took, position + took, length - took
            which, start, took, ids, n, k, offset = (list(c) for c in zip(*out, strict=True)) if out else [[]] * 7
            numbers = [pa.array(c, pa.int64()) for c in (start, took, n, k, offset)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc").take(pa.array(which, pa.int64())), *numbers[:2], pa.array(ids, pa.binary()), *numbers[2:]],
                [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    placed = tokens.join(parts.select(F.col("queue").alias("q"), F.col("part").alias("p"), "before"),
                         F.col("queue").eqNullSafe(F.col("q")) & (F.col("part") == F.col("p")))
    return placed.select("doc", "queue", (F.col("before") + F.col("at")).alias("at"), "tokens", "ids").mapInArrow(
        run, f"{key} {dict(docs.dtypes)[key]}, start bigint, length bigint, ids binary, doc_tokens bigint, "
             "sequence_id bigint, offset bigint")
