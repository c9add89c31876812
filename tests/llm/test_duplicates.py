"""Duplicate operators against brute force over small made-up tables."""

import hashlib
import random
import re
import time
from collections import defaultdict

import numpy as np
import pytest

from ferry.llm import exact_dedup, jaccard_join, suffix_dedup
from ferry.llm.suffix_order import suffix_ranks


def test_exact_groups(odd_docs, odd_texts):
    groups = defaultdict(list)
    for i, text in enumerate(odd_texts):
        body = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups[hashlib.sha256(body.encode()).hexdigest()].append((-len(text or ""), 3 * i))
    wanted = {h: (min(g)[1], len(g)) for h, g in groups.items() if len(g) > 1}
    assert {r["content_hash"]: (r["keep"], r["size"]) for r in exact_dedup.duplicate_groups(odd_docs).collect()} == wanted
    assert exact_dedup.duplicate_groups(odd_docs.limit(0)).collect() == []


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("size", "percent", "block"), [(4, 85, 10**6), (5, 80, 10**6), (2, 50, 300)])
def test_similar_documents(odd_docs, odd_texts, size, percent, block, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    sets = [_shingles(t, size) for t in odd_texts]
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    wanted = {(3 * i, len(s), 3 * find(i)) for i, s in enumerate(sets)}
    got = jaccard_join.similar_documents(odd_docs, size, percent).collect()
    assert len(got) == len(sets) and {tuple(r) for r in got} == wanted
    assert jaccard_join.similar_documents(odd_docs.limit(0)).collect() == []


def test_suffix_ranks_order_all_suffixes():
    rng = np.random.default_rng(3)
    for _ in range(200):
        text = rng.integers(0, rng.integers(1, 4) + 1, rng.integers(1, 70))
        rank = suffix_ranks(text, 10**6)
        assert np.argsort(rank).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        assert len(set(rank.tolist())) == len(text)


def test_suffix_ranks_sort_bytes_three_times(monkeypatch):
    sorted_, argsort = [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda a, *args, **more: sorted_.append(len(a)) or argsort(a, *args, **more))
    text = np.tile(np.random.default_rng(4).integers(0, 256, 500), 20)
    suffix_ranks(text, 50)
    assert sum(sorted_) <= 3 * len(text)


@pytest.mark.parametrize("chunk", [suffix_dedup.SORTED, 200])
def test_passages_of_earlier_documents_are_removed(odd_docs, odd_texts, chunk, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SORTED", chunk)
    first = {}
    for i, text in enumerate(odd_texts):
        data = (text or "").encode()
        for at in range(len(data) - 49):
            first.setdefault(data[at:at + 50], i)
    wanted = set()
    for i, text in enumerate(odd_texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 49):
            if first[data[at:at + 50]] < i:
                gone[at:at + 50] = True
        spans = sum(bool(g) and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        wanted.add((3 * i, len(data), int(gone.sum()), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    got = suffix_dedup.without_repeats(odd_docs).collect()
    assert len(got) == len(odd_texts) and {(*r[:4], bytes(r[4])) for r in got} == wanted
    assert suffix_dedup.without_repeats(odd_docs.limit(0)).collect() == []


def _near(a, b):
    """At most one word replaced, inserted or deleted; none if a line has less than three."""
    if min(len(a), len(b)) < 3:
        return a == b
    if abs(len(a) - len(b)) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)):] == b[k + (len(b) >= len(a)):]


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]
