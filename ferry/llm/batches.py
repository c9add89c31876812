"""Arrow-batch plumbing shared by the text operators: bounded slices, and words as numpy hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes that separate words: space and the control characters tab to carriage return.
SEPARATORS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
#: Bytes of text in one slice where every byte is hashed: the arrays made from it stay in a core's cache.
HASHED = 1 << 18
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table; any path that Spark can read."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def text_or_empty(name: str = "text") -> Column:
    """A text column with null counted as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``rows`` rows and about ``size`` bytes, one row at least."""
    for batch in batches:
        at, step = 0, max(1, min(rows, batch.num_rows * size // max(1, batch.nbytes)))
        while at < batch.num_rows:
            yield batch.slice(at, step)
            at += step


def map_slices(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
               rows: int = 256) -> DataFrame:
    """Apply ``function`` to bounded slices of Arrow batches on the executors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, rows):
            yield function(part)

    return df.mapInArrow(run, schema)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def _tables() -> tuple[np.ndarray, int, int]:
    value = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    base = 0x5851F42D4C957F2D
    return value, base, pow(base, -1, 1 << 64)


_VALUE, _BASE, _INVERSE = _tables()
_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS[0]) < n:
        size = 1 << max(20, int(n).bit_length())
        made = []
        for base in (_BASE, _INVERSE):
            p = np.full(size, base & (2**64 - 1), dtype=np.uint64)
            p[0] = 1
            made.append(np.multiply.accumulate(p))
        _POWERS[:] = made
    return _POWERS[0], _POWERS[1]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array end to end, and the offsets of its texts (one more than texts)."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def lowered(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z in lower case; all other characters stay."""
    return data + (((data >= 65) & (data <= 90)) * np.uint8(32))


def hashed_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings data[start:end], equal for equal strings anywhere."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUE[data] * up[:len(data)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def hashed_windows(data: np.ndarray, width: int) -> np.ndarray:
    """64-bit hashes of all byte strings of ``width`` bytes; the upper bits are the better ones."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUE[data] * up[:len(data)], out=sums[1:])
    out = sums[width:] - sums[:-width]
    out *= down[:len(out)]
    out ^= out >> np.uint64(32)
    out *= _MIX[0]
    return out


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of every text: 64-bit hashes in text order, and each text's first word (and the end)."""
    hashes, _, offsets = placed_words(texts)
    return hashes, offsets


def placed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words in text order, the bytes where they start, and each text's first word.

    Words are runs of characters other than space and tab to carriage return, with A-Z in lower
    case. Texts without words have equal neighbouring offsets.
    """
    data, offsets = utf8(texts)
    data = lowered(data)
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~((data == 0x20) | ((data >= 0x09) & (data <= 0x0D)))
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    start = np.flatnonzero(inside & (~before | first))
    end = np.flatnonzero(before & (~inside | first))
    return hashed_spans(data, start, end), start, np.searchsorted(start, offsets)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the text of each; a shorter text is one shingle.

    Texts without words have none. Repeated shingles are repeated.
    """
    count = np.diff(offsets)
    value = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(size):
        value[:len(hashes) - k] += mixed(hashes[k:] + np.uint64(k + 1)) * np.uint64(2 * k + 3) if k < len(hashes) else 0
    text = np.repeat(np.arange(len(count)), count)
    keep = np.arange(len(hashes)) - offsets[:-1][text] + size <= count[text]
    value, text = mixed(value[keep]), text[keep]
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        whole = np.array([_whole(hashes[offsets[i]:offsets[i + 1]]) for i in short], dtype=np.uint64)
        value, text = np.concatenate([value, whole]), np.concatenate([text, short])
        order = np.argsort(text, kind="stable")
        value, text = value[order], text[order]
    return value, text


def _whole(hashes: np.ndarray) -> np.uint64:
    parts = mixed(hashes + np.arange(1, len(hashes) + 1, dtype=np.uint64)) * np.uint64(0x2545F4914F6CDD1D)
    return mixed(np.array([parts.sum() + np.uint64(len(hashes))], dtype=np.uint64))[0]
