"""Suffix sorting by growing prefixes, on numpy arrays."""

from __future__ import annotations

import numpy as np


def _names(keys: np.ndarray) -> np.ndarray:
    """Ranks (from 1) of numbers; equal ones have equal ranks."""
    order = np.argsort(keys)
    new = np.ones(len(keys), dtype=bool)
    ordered = keys[order]
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    out = np.empty(len(keys), dtype=np.int64)
    out[order] = np.cumsum(new)
    return out


def suffix_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of all suffixes by their first ``depth`` symbols at least; equal ones may share a rank.

    Symbols are non-negative and below 2^31 - 1. As many neighbouring symbols as fit in 62 bits are one
    number, and its rank is the symbol of the next round. So every round ranks prefixes that are
    several times longer, until they are long enough or all differ.
    """
    n, span = len(text), 1
    rank = text.astype(np.int64) + 1  # 0 is what follows the end
    while n:
        bits = int(rank.max()).bit_length()
        parts = min(62 // bits, -(-depth // span))
        keys = rank.copy()
        for k in range(1, parts):
            keys <<= bits
            keys[:max(0, n - k * span)] |= rank[k * span:]
        rank, span = _names(keys), span * parts
        if span >= depth or rank.max() == n:
            break
    return rank
