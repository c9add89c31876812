"""Whitening of vectors: decorrelated, unit-variance components from an exact covariance.

Spark sums the integer vectors and their products exactly. The characteristic polynomial of the
scatter matrix comes from its Hessenberg forms modulo many primes, which tasks compute apart, and
Chinese remaindering. A real-rooted polynomial has as many roots above a point as its shifted
coefficients change sign, which isolates every root to any precision; inverse iteration gives the
components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from functools import reduce
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.batches import slices

#: Bits of the half of an exact sum that travels as a long; the rest travels as a decimal.
LOW = 62
#: Eigenvalues are found to so many bits relative to the trace.
BITS = 120


def grid(vector: str, steps: int = 256) -> Column:
    """The vector on a grid of ``steps`` to the unit, as longs; null if it or an entry is null or not finite."""
    v = F.col(vector)
    whole = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.when(whole, F.transform(v, lambda c: F.floor(c.cast("double") * steps)))


def matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Lists of longs as the rows of a matrix; shorter ones end in zeros."""
    offsets = np.asarray(vectors.offsets)
    length = np.diff(offsets)
    out = np.zeros((len(vectors), max(width, int(length.max(initial=0)))), dtype=np.int64)
    out[np.arange(out.shape[1]) < length[:, None]] = np.asarray(vectors.values)[offsets[0]:offsets[-1]]
    return out


def products(x: np.ndarray) -> np.ndarray:
    """The exact products of all columns, x transposed times x: in floats where none can round, else as Python integers."""
    most = int(np.abs(x.astype(float)).max(initial=0)) + 1
    if most**2 * len(x) < 1 << 53:
        return (x.T.astype(float) @ x.astype(float)).astype(np.int64)
    x = x.astype(object)
    return x.T @ x


@dataclass
class Moments:
    """How many vectors there are, their sums, and n times their products less those of the sums.

    ``scatter`` is the covariance times the square of ``n``, in integers.
    """

    n: int
    sums: list[int]
    scatter: np.ndarray


def moments(vectors: DataFrame, column: str = "x") -> Moments:
    """Exact moments of a column of long vectors. Only sums by pairs of dimensions reach Spark's driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, rows=1 << 14, size=16 << 20):
            x = matrix(part.column(0))
            x = np.column_stack([x, np.ones(len(x), dtype=np.int64)])[:, np.r_[-1, :x.shape[1]]]  # dimension 0 counts
            i, j = np.triu_indices(x.shape[1])
            found = products(x)[i, j]
            high = [Decimal(int(v)) for v in found >> LOW]
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(high, pa.decimal128(38, 0)),
                                              pa.array((found & ((1 << LOW) - 1)).astype(np.int64))], ["i", "j", "high", "low"])

    parts = vectors.select(column).mapInArrow(run, "i bigint, j bigint, high decimal(38,0), low bigint")
    rows = parts.groupBy("i", "j").agg(F.sum("high").alias("high"), F.sum(F.col("low").cast("decimal(38,0)")).alias("low")).collect()
    width = max((r["j"] for r in rows), default=0) + 1
    total = np.zeros((width, width), dtype=object)
    for r in rows:
        total[r["i"], r["j"]] = total[r["j"], r["i"]] = (int(r["high"]) << LOW) + int(r["low"])
    n, sums = total[0, 0], total[0, 1:]
    return Moments(n, list(sums), n * total[1:, 1:] - np.outer(sums, sums))


def primes(bits: int) -> list[int]:
    """Primes below 2^31, from the largest on, whose product has more than ``bits`` bits."""
    small = np.array([p for p in range(2, isqrt(1 << 31) + 1) if all(p % q for q in range(2, isqrt(p) + 1))])
    found, p = [], (1 << 31) - 1
    while 30 * len(found) <= bits:
        if (p % small).all():
            found.append(p)
        p -= 2
    return found


def polynomial_modulo(m: np.ndarray, p: int) -> np.ndarray:
    """Coefficients, lowest first, of the characteristic polynomial of an integer matrix modulo a prime below 2^31."""
    h, d = (m % p).astype(np.int64), len(m)
    for k in range(1, d - 1):  # similar matrices, until all below the first subdiagonal is zero
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + below[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factor = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factor[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factor % p).sum(axis=1)) % p
    found = np.zeros((d + 1, d + 1), dtype=np.int64)  # row k: of the leading k by k block
    found[0, 0] = 1
    for k in range(d):
        factor, down = np.zeros(k + 1, dtype=np.int64), 1
        for i in range(k, -1, -1):
            factor[i] = h[i, k] * down % p
            down = down * int(h[i, i - 1]) % p if i else 0
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - (factor[:, None] * found[:k + 1] % p).sum(axis=0)) % p
    return found[d]


def characteristic_polynomial(spark: SparkSession, m: np.ndarray) -> list[int]:
    """Exact coefficients, lowest first, for a symmetric integer matrix without negative eigenvalues.

    Each is at most (1 + trace / d)^d, since the eigenvalues sum up to the trace; so many primes are taken.
    """
    d = len(m)
    used = primes(d * (int(np.trace(m)) // max(d, 1) + 2).bit_length() + 1)
    shared = spark.sparkContext.broadcast(m)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            rows = [polynomial_modulo(shared.value, p) for p in part.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, pa.list_(pa.int64()))], ["p", "rest"])

    tasks = min(len(used), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in used], "p bigint").repartition(tasks).mapInArrow(run, "p bigint, rest array<bigint>").collect()
    whole = prod(used)
    weights = [whole // r["p"] * pow(whole // r["p"], -1, r["p"]) for r in rows]
    sums = (sum(w * r["rest"][k] for w, r in zip(weights, rows, strict=True)) % whole for k in range(d + 1))
    return [c - whole if 2 * c > whole else c for c in sums]


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots of a polynomial that has only real ones lie above ``at``, repeated ones counted each time.

    They are the sign changes among the coefficients once ``at`` has moved to zero.
    """
    moved = list(polynomial)
    for k in range(len(moved) - 1):
        for i in range(len(moved) - 2, k - 1, -1):
            moved[i] += at * moved[i + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], most: int, count: int) -> list[Decimal]:
    """The largest roots, falling, of a polynomial with only real ones from 0 to ``most``, to BITS bits of ``most``.

    Halving an interval needs the number of roots above its middle. Once a root is alone in it, the
    polynomial's sign there tells that.
    """
    d, bits = len(polynomial) - 1, max(0, BITS - most.bit_length())
    polynomial = [c << bits * (d - k) for k, c in enumerate(polynomial)]  # its roots are whole numbers of steps
    found = []
    for k in range(1, min(count, d) + 1):
        low, high, above_low, above_high = -1, most << bits, d, 0
        while high - low > 1:
            middle = (low + high) // 2
            if above_low == k == above_high + 1:
                value = reduce(lambda total, c: total * middle + c, reversed(polynomial))
                above = k if value and (value < 0) == (k % 2 == 1) else k - 1
            else:
                above = roots_above(polynomial, middle)
            if above >= k:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        found.append(Decimal(high) / (1 << bits))
    return found


def solve(a: np.ndarray, b: np.ndarray, least: Decimal) -> np.ndarray:
    """The solution of a x = b in decimals; a pivot of zero counts as ``least``, so a null vector grows instead of failing."""
    a, b = a.copy(), b.copy()
    for k in range(len(a)):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]], b[[k, pivot]] = a[[pivot, k]], b[[pivot, k]]
        a[k, k] = a[k, k] or least
        factor = a[k + 1:, k] / a[k, k]
        a[k + 1:, k:] -= factor[:, None] * a[k, k:]
        b[k + 1:] -= factor * b[k]
    for k in reversed(range(len(a))):
        b[k] = (b[k] - (a[k, k + 1:] * b[k + 1:]).sum()) / a[k, k]
    return b


def unit_components(m: np.ndarray, roots: list[Decimal]) -> np.ndarray:
    """Unit eigenvectors of a symmetric matrix as columns, one for each root, orthogonal even if roots are equal."""
    exact = np.array([[Decimal(int(v)) for v in row] for row in m], dtype=object).reshape(m.shape)
    found: list[np.ndarray] = []
    for k, root in enumerate(roots):
        near = exact - root * np.eye(len(m), dtype=int)
        v = np.array([Decimal(int(x)) for x in np.random.default_rng(k).integers(1, 1000, len(m))], dtype=object)
        for _ in range(3):
            v = solve(near, v, Decimal(2) ** -BITS)
            for other in found:
                v = v - (v * other).sum() * other
            v = v / (v * v).sum().sqrt()
        found.append(v)
    return np.array(found, dtype=object).reshape(len(roots), len(m)).T


@dataclass
class Whitening:
    """A fitted whitening: moments of the vectors, unit components as columns, and their variances.

    ``explained`` is each component's share of all variance; ``error`` the largest entry by which the
    covariance of the whitened vectors departs from the identity. Components without variance are
    there too, with a variance of exactly 0.
    """

    moments: Moments
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    error: float

    def apply(self, x: np.ndarray) -> tuple[list[int], np.ndarray]:
        """Each vector's exact squared distance from the mean, times n squared, and its whitened components."""
        n, sums = self.moments.n, self.moments.sums
        if 4 * len(sums) * (n * (int(np.abs(x.astype(float)).max(initial=0)) + 1)) ** 2 >= 1 << 63:
            x = x.astype(object)
        centred = n * x - np.array(sums, dtype=x.dtype)
        with np.errstate(divide="ignore", invalid="ignore"):
            whitened = (centred / n).astype(float) @ self.components / np.sqrt(self.variances)
        return (centred * centred).sum(axis=1).tolist(), whitened


def fit_whitening(vectors: DataFrame, column: str = "x", count: int = 4) -> Whitening:
    """The largest ``count`` components of a column of long vectors, each row counted."""
    found = moments(vectors, column)
    n, m = found.n, found.scatter
    if not m.any():
        size = min(count, len(m))
        return Whitening(found, np.eye(len(m), size), np.zeros(size), np.zeros(size), 0.0)
    trace = int(np.trace(m))
    polynomial = characteristic_polynomial(vectors.sparkSession, m)
    rank = len(m) - next(k for k, c in enumerate(polynomial) if c)
    with localcontext(prec=BITS // 3 + 30):
        roots = [r if k < rank else Decimal(0) for k, r in enumerate(largest_roots(polynomial, trace, count))]
        components = unit_components(m, roots).astype(float)
        kept = np.array([[Decimal(v) for v in row] for row in components[:, :rank]], dtype=object)
        scale = np.array([r.sqrt() for r in roots[:rank]], dtype=object)
        error = np.abs(kept.T @ m.astype(object) @ kept / np.outer(scale, scale) - np.eye(len(scale), dtype=int)).max()
        return Whitening(found, components, np.array([float(r / n**2) for r in roots]), np.array([float(r / trace) for r in roots]), float(error))


def whiten(table: DataFrame, key: str = "vec_id", vector: str = "embedding", count: int = 4, steps: int = 256) -> DataFrame:
    """Up to ``count`` whitened components of every vector on a grid, fitted on the different vectors.

    A row for each row of the table and component: key, component (from 1), n (different vectors),
    deviation (exact squared distance from the mean, times n squared; null beyond 38 digits), whitened
    (null for a component without variance), explained and identity_error. Rows with null or
    non-finite entries are left out. Shorter vectors end in zeros; repeated and null keys keep their
    rows; other columns are ignored.
    """
    rows = table.select(F.col(key), grid(vector, steps).alias("x")).filter("x is not null")
    shared = table.sparkSession.sparkContext.broadcast(fit_whitening(rows.select("x").distinct(), count=count))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        size = len(fitted.variances)
        for part in slices(batches, rows=4096):
            deviation, whitened = fitted.apply(matrix(part.column(1), len(fitted.moments.sums)))
            deviation = pa.array([Decimal(v) if v < 10**38 else None for v in deviation], pa.decimal128(38, 0))
            at = np.repeat(np.arange(len(part)), size)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(at)), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(part))),
                 pa.array(np.full(len(at), fitted.moments.n)), deviation.take(pa.array(at)),
                 pa.array(whitened.ravel(), mask=~np.isfinite(whitened.ravel())), pa.array(np.tile(fitted.explained, len(part))),
                 pa.array(np.full(len(at), fitted.error))],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, f"`{key}` {dict(table.dtypes)[key]}, component int, n bigint, deviation decimal(38,0), whitened double, "
                                "explained double, identity_error double")
