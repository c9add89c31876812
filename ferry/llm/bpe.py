"""Byte-level BPE encoding and decoding from a rank file.

Two tiers: a pre-token that is itself in the vocabulary is found by a minimal perfect hash; any
other is merged bottom-up, lowest rank first, with a heap over a doubly linked list of its bytes.
"""

from __future__ import annotations

import base64
import heapq
from array import array

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.batches import map_slices, text_or_empty
from ferry.llm.pieces import Recent, pieces

#: The split pattern that belongs to the rank files of this kind.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(lines: str) -> dict[bytes, int]:
    """Ranks by token from the text of a rank file: base64 token, space, rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(None, lines.splitlines()))}


class PerfectHash:
    """A minimal perfect hash of a fixed set of keys: as many slots as keys, one key in each.

    Keys are thrown into small buckets; each bucket, largest first, gets the first displacement
    that puts all its keys into different free slots.
    """

    def __init__(self, keys: list[bytes]):
        self.n, self.buckets = len(keys), max(1, len(keys) // 3)
        self.shift = np.zeros(self.buckets, dtype=np.int64).tolist()
        self.slots: list[int] = [-1] * self.n
        groups: list[list[tuple[int, int]]] = [[] for _ in range(self.buckets)]
        for i, key in enumerate(keys):
            h = xxhash.xxh3_64_intdigest(key)
            groups[h % self.buckets].append((h, i))
        free = set(range(self.n))
        for b in sorted(range(self.buckets), key=lambda b: -len(groups[b])):
            if len(groups[b]) == 1:  # a lone key takes any free slot, which is stored itself
                at = [free.pop()]
                self.shift[b] = -1 - at[0]
            else:
                d = 0
                while len(set(at := [self._slot(h, d) for h, _ in groups[b]]) & free) < len(at):
                    d += 1
                self.shift[b] = d
                free.difference_update(at)
            for s, (_, i) in zip(at, groups[b], strict=True):
                self.slots[s] = i

    def _slot(self, h: int, d: int) -> int:
        if d < 0:
            return -1 - d
        return (((h >> 20) ^ (d * 0x9E3779B97F4A7C15)) * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF) % 0xFFFFFFFB % self.n

    def find(self, key: bytes) -> int:
        """The index of the only key that can equal ``key``; the caller compares them."""
        h = xxhash.xxh3_64_intdigest(key)
        return self.slots[self._slot(h, self.shift[h % self.buckets])] if self.n else -1


class Codec:
    """Encodes texts to ids, as the rank file defines them."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.ranks, self.pattern = ranks, pattern
        self.tokens, self.ids = list(ranks), list(ranks.values())
        self.whole = PerfectHash(self.tokens)
        self.split = regex.compile(pattern)
        self.byte_ids = [ranks[bytes([b])] for b in range(256)]
        #: The token that two neighbouring tokens make, by both their ids.
        self.joined = {left << 32 | right: i for token, i in ranks.items() for cut in range(1, len(token))
                       if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None}
        self.known = Recent(self.piece_ids)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "known"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state
        self.known = Recent(self.piece_ids)

    def merge(self, data: bytes) -> list[int]:
        """Ids of a pre-token that is no token: join the neighbours of lowest rank until none is left."""
        n, joined, none, push, pop = len(data), self.joined.get, -1, heapq.heappush, heapq.heappop
        ids = [self.byte_ids[b] for b in data]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pair = [joined(a << 32 | b, none) for a, b in zip(ids, ids[1:], strict=False)] + [none]
        heap = [r << 32 | i for i, r in enumerate(pair) if r >= 0]
        heapq.heapify(heap)
        while heap:
            r = pop(heap)
            i = r & 0xFFFFFFFF
            r >>= 32
            if pair[i] != r:
                continue  # one of the two has been joined to something else since
            j = after[i]
            k = after[i] = after[j]
            ids[i], ids[j], pair[j], pair[i] = r, none, none, none
            if k < n:
                before[k] = i
                if (p := joined(r << 32 | ids[k], none)) >= 0:
                    pair[i] = p
                    push(heap, p << 32 | i)
            if (h := before[i]) >= 0:
                pair[h] = p = joined(ids[h] << 32 | r, none)
                if p >= 0:
                    push(heap, p << 32 | h)
        return [i for i in ids if i >= 0]

    def token_ids(self, token: str) -> list[int]:
        """Ids of one pre-token."""
        data = token.encode()
        i = self.whole.find(data)
        return [self.ids[i]] if i >= 0 and self.tokens[i] == data else self.merge(data)

    def piece_ids(self, piece: str) -> bytes:
        """Ids (unsigned 32-bit) of a piece of text that starts and ends where pre-tokens do."""
        tokens = self.split.findall(piece)
        if len(tokens) > 1:
            return b"".join(map(self.known.__getitem__, tokens))
        return array("I", self.token_ids(tokens[0]) if tokens else []).tobytes()

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.known.__getitem__, pieces(text) or [text])), dtype=np.uint32)


def token_table(ranks: dict[bytes, int]) -> list[bytes | None]:
    """The bytes of every id, in the order of ids."""
    by_id = {i: token for token, i in ranks.items()}
    return [by_id.get(i) for i in range(max(by_id, default=-1) + 1)]


def decode(ids: list[int], table: list[bytes | None]) -> bytes:
    """The bytes that ids stand for."""
    return b"".join(map(table.__getitem__, ids))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns key and ids (array of int) for every document; other columns are ignored.

    Null and empty texts give empty arrays. Rows with equal keys are encoded separately.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Codec(ranks))

    def encode(rows: pa.RecordBatch) -> pa.RecordBatch:
        codec = shared.value
        ids = [codec.encode(t).view(np.int32) for t in rows.column(1).to_pylist()]
        ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        flat = pa.array(np.concatenate([np.zeros(0, np.int32), *ids]), pa.int32())
        return pa.RecordBatch.from_arrays([rows.column(0), pa.ListArray.from_arrays(pa.array(ends), flat)], [key, "ids"])

    return map_slices(docs.select(F.col(key), text_or_empty(text).alias("text")), encode,
                      f"{key} {dict(docs.dtypes)[key]}, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int], key: str = "doc_id") -> DataFrame:
    """The rows of :func:`encode_documents` with ``decoded``, the bytes that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(token_table(ranks))

    def texts(rows: pa.RecordBatch) -> pa.RecordBatch:
        table = shared.value
        ids, ends = rows.column(1).flatten().to_pylist(), np.cumsum([0, *rows.column(1).value_lengths().to_pylist()]).tolist()
        data = [decode(ids[a:b], table) for a, b in zip(ends, ends[1:], strict=False)]
        return pa.RecordBatch.from_arrays([*rows.columns, pa.array(data, pa.binary())], [key, "ids", "decoded"])

    return map_slices(encoded.select(key, "ids"), texts, f"{key} {dict(encoded.dtypes)[key]}, ids array<int>, decoded binary")


def round_trip(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every document and decode its ids again, in one pass: columns key, ids and decoded.

    The same rows as :func:`decode_documents` after :func:`encode_documents`.
    """
    shared = docs.sparkSession.sparkContext.broadcast((Codec(ranks), token_table(ranks)))

    def code(rows: pa.RecordBatch) -> pa.RecordBatch:
        codec, table = shared.value
        ids = [codec.encode(t).view(np.int32) for t in rows.column(1).to_pylist()]
        ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids]), pa.int32()))
        return pa.RecordBatch.from_arrays([rows.column(0), lists, pa.array([decode(x.tolist(), table) for x in ids], pa.binary())], [key, "ids", "decoded"])

    return map_slices(docs.select(F.col(key), text_or_empty(text).alias("text")), code,
                      f"{key} {dict(docs.dtypes)[key]}, ids array<int>, decoded binary")
