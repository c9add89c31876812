"""Document quality from a linear-chain conditional random field over the lines of each document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.llm.batches import placed_words, slices, text_or_empty, utf8

#: Byte classes whose shares of a line are features.
UPPER, DIGIT, SPACE, PUNCTUATION, EXCLAMATION, SYMBOL, OTHER, LETTER = range(8)
FEATURES = 10
#: Training cuts longer documents into chains of so many lines; scoring never does.
CHAIN = 64


def _classes() -> np.ndarray:
    kind = np.full(256, SYMBOL, dtype=np.int64)
    kind[128:], kind[65:91], kind[97:123], kind[48:58] = OTHER, UPPER, LETTER, DIGIT
    kind[[32, *range(9, 14)]] = SPACE
    kind[[ord(c) for c in ".,;:'\"?-()"]], kind[ord("!")] = PUNCTUATION, EXCLAMATION
    return kind


_CLASS = _classes()


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line and of its neighbours, the lines' bytes, and each text's first line.

    A text has one line more than line breaks, so an empty text has one empty line.
    """
    data, offsets = utf8(texts)
    breaks = np.flatnonzero(data == 10)
    text_of = np.searchsorted(offsets, breaks, side="right") - 1
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    lines = np.bincount(text_of, minlength=len(texts)) + 1
    first = np.concatenate([[0], np.cumsum(lines)])
    length = np.diff(np.append(start, len(data)))
    row = np.repeat(np.arange(len(start)), length)
    counts = np.bincount(row * 8 + _CLASS[data], minlength=8 * len(start)).reshape(-1, 8)
    own = np.empty((len(start), FEATURES))
    own[:, :7] = counts[:, :7] / np.maximum(length, 1)[:, None]
    own[:, 7] = np.log1p(length) / 8
    own[:, 8] = length == 0
    hashes, at, _ = placed_words(texts)
    line = np.searchsorted(start + length, at, side="right")
    again = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
    own[:, 9] = np.bincount(line[1:][again], minlength=len(start)) / np.maximum(np.bincount(line, minlength=len(start)), 1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]], after[first[1:] - 1] = 0, 0
    return np.concatenate([own, before, after, np.ones((len(own), 1))], axis=1), length, first


@dataclass
class LineField:
    """A two-label chain: line scores for "good", and scores of moving between bad (0) and good (1)."""

    weights: np.ndarray
    moves: np.ndarray

    def marginals(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """P(good) of every line, expected moves (2 x 2), and the log of each chain's total weight.

        Forward-backward over all chains at once: step t handles the t-th line of every chain that
        is long enough.
        """
        length = np.diff(first)
        order = np.argsort(-length, kind="stable")
        start, length = first[:-1][order], length[order]
        alive = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), side="left")
        emit = np.zeros((len(features), 2))
        emit[:, 1] = features @ self.weights
        ahead, scale = np.empty_like(emit), np.zeros(len(start))
        moves = np.exp(self.moves - self.moves.max())
        emit_exp = np.exp(emit - emit.max(axis=1, keepdims=True))
        scale_line = emit.max(axis=1)
        for t, n in enumerate(alive):
            at = start[:n] + t
            a = emit_exp[at] if t == 0 else (ahead[at - 1] @ moves) * emit_exp[at]
            total = a.sum(axis=1)
            ahead[at] = a / total[:, None]
            scale[:n] += np.log(total) + scale_line[at] + (self.moves.max() if t else 0)
        behind, pairs = np.ones_like(emit), np.zeros((2, 2))
        for t in range(len(alive) - 1, 0, -1):
            at = start[:alive[t]] + t
            later = emit_exp[at] * behind[at]
            b = later @ moves.T
            joint = ahead[at - 1][:, :, None] * moves * later[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            behind[at - 1] = b / b.sum(axis=1, keepdims=True)
        both = ahead * behind
        return both[:, 1] / both.sum(axis=1), pairs, scale

    @classmethod
    def fit(cls, features: np.ndarray, first: np.ndarray, good: np.ndarray, steps: int = 200, rate: float = 1.0,
            penalty: float = 1e-6) -> LineField:
        """Maximise the penalised likelihood of the line labels with Adam; ``good`` is 0 or 1 per line."""
        field = cls(np.zeros(features.shape[1]), np.zeros((2, 2)))
        if not len(features):
            return field
        inner = np.ones(len(features), dtype=bool)
        inner[first[:-1]] = False
        at = np.flatnonzero(inner)
        seen = np.bincount(good[at - 1] * 2 + good[at], minlength=4).reshape(2, 2)
        mean, square = np.zeros(len(field.weights) + 4), np.zeros(len(field.weights) + 4)
        for step in range(1, steps + 1):
            chance, pairs, _ = field.marginals(features, first)
            slope = np.concatenate([features.T @ (good - chance), (seen - pairs).ravel()]) / len(features)
            slope -= penalty * np.concatenate([field.weights, field.moves.ravel()])
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
            field = cls(field.weights + move[:-4], field.moves + move[-4:].reshape(2, 2))
        return field

    def score(self, texts: pa.Array) -> np.ndarray:
        """Mean P(good) of each text's lines, weighted by their bytes; of an empty text, of its one line."""
        features, length, first = line_features(texts)
        chance = self.marginals(features, first)[0]
        weight = np.where(np.add.reduceat(length, first[:-1]).repeat(np.diff(first)) > 0, length, 1)
        return np.clip(np.add.reduceat(chance * weight, first[:-1]) / np.add.reduceat(weight, first[:-1]), 0, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 4000, key: str = "doc_id", text: str = "text",
                label: str = "quality") -> LineField:
    """Learn the field from at most ``sample`` labelled documents, chosen by a hash of their keys.

    Every line takes the label of its document. Labels other than 0 and 1 are left out; without any
    label the field is neutral and scores 0.5. Only features of the sample go to the driver.
    """
    chosen = (labels.filter(F.col(label).isin(0, 1)).select(F.col(key).alias("k"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("k"), "k").limit(sample))
    rows = docs.select(F.col(key).alias("k"), text_or_empty(text).alias("text")).join(F.broadcast(chosen), "k").select("label", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            features, _, first = line_features(part.column(1))
            chains = [features[a:b].astype("<f4").tobytes() for a, b in zip(first, first[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(chains, pa.binary())], ["label", "features"])

    got = rows.mapInArrow(run, "label int, features binary").collect()
    width = 3 * FEATURES + 1
    features, good, sizes = [np.zeros((0, width))], [np.zeros(0, int)], []
    for row in sorted(got):
        lines = np.frombuffer(row["features"], dtype="<f4").reshape(-1, width)
        features.append(lines)
        good.append(np.full(len(lines), row["label"]))
        sizes += [min(CHAIN, len(lines) - at) for at in range(0, len(lines), CHAIN)]
    return LineField.fit(np.concatenate(features).astype(float), np.concatenate([[0], np.cumsum(sizes)]).astype(int), np.concatenate(good))


def score_quality(docs: DataFrame, field: LineField, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns key and score (0 to 1) for every document; null texts are empty, other columns ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(shared.value.score(part.column(1)))], [key, "score"])

    return docs.select(F.col(key), text_or_empty(text).alias("text")).mapInArrow(run, f"{key} {dict(docs.dtypes)[key]}, score double")


def keep_good(docs: DataFrame, field: LineField, least: float, text: str = "text") -> DataFrame:
    """The documents whose score is ``least`` or more, with all their columns, decided where they are read.

    Only texts go to Python and only scores come back. Null texts are scored as empty ones; keys play no
    part; an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = slices([pa.RecordBatch.from_arrays([texts], ["text"])])
        return pa.array(np.concatenate([np.zeros(0), *(shared.value.score(part.column(0)) for part in parts)]))

    return docs.filter(score(text_or_empty(text)) >= least)


def fold(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo the number of folds."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds
