"""Whitening of embedding vectors: their strongest directions, each scaled to variance one.

Components become whole numbers, floor(1024 * component), so that the covariance over any
number of rows is exact.  Its eigenvalues are then found without rounding:

1. Spark adds up the scatter matrix, n * sum(x x') - sum(x) sum(x)', in whole numbers.  It is
   n * n times the covariance.
2. The characteristic polynomial of the scatter is computed modulo many primes, spread over
   Spark tasks: each reduces the matrix to Hessenberg form.  The Chinese remainder theorem
   gives the exact coefficients.
3. All roots are real, so the sign changes of the polynomial shifted by t count the roots
   above t exactly.  Bisection isolates the largest roots and refines them to 200 bits.
4. Inverse iteration in high precision finds the null space of scatter - root, which also
   separates eigenvalues that agree in all digits of a double.

Steps 2 to 4 work on a matrix whose size depends on the vectors' length alone.

Rows whose vector is null, empty or holds null or non-finite components are left out, and so
are vectors of another length than the one with the smallest id.  Repeated rows count as
often as they occur.  A direction without variance has no component: equal vectors, or none,
give no components at all.
"""

from __future__ import annotations

import math
from decimal import Decimal, localcontext
from itertools import count, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadscope.llm.vectors import usable_vectors, whole_numbers

ROOT_BITS = 200
DIGITS = 80  # of the inverse iteration
MOMENT_ROWS = 4096


class Whitening(NamedTuple):
    rows: DataFrame  # vec_id, deviation, whitened (a value for each component)
    n: int
    explained: list[float]  # share of the whole variance, for each component
    identity_error: float  # largest difference of the whitened values' covariance from the identity


def whiten(vectors: DataFrame, components: int = 8, key: str = "vec_id", vector: str = "embedding") -> Whitening:
    """Project all vectors on the ``components`` directions of largest variance, scaled to variance one.

    ``deviation`` is the squared distance from the mean, in units of 1/1024, times n * n; it is
    null where it does not fit 64 bits.
    """
    rows = usable_vectors(vectors, key, vector)
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "v").select(F.size("v")).first()
    size = first[0] if first else 1
    rows = rows.where(F.size("v") == size)
    moments = _moments(rows, size)
    n, sums = moments[0][0], moments[0][1:]
    scatter = [[n * g - a * b for g, b in zip(row[1:], sums, strict=True)] for a, row in zip(sums, moments[1:], strict=True)]
    roots, shift = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), components)
    values = [Decimal(r) / 2**shift for r in roots]
    axes = null_vectors(scatter, values)
    scaled = np.array([[float(x / v.sqrt()) for x in axis] for axis, v in zip(axes, values, strict=True)]).reshape(len(axes), size).T
    trace = sum(scatter[k][k] for k in range(size))

    def project(batches):
        for batch in batches:
            # With 64-bit overflow the sum is still right if the true value fits.
            from_mean = whole_numbers(batch["v"], size) * n - np.array(sums, np.int64)
            deviation = pa.array((from_mean**2).sum(1), mask=(from_mean.astype(float) ** 2).sum(1) >= 2.0**63)
            whitened = from_mean.astype(float) @ scaled
            ends = pa.array(np.arange(len(batch) + 1) * len(axes), pa.int32())
            columns = [batch["vec_id"], deviation, pa.ListArray.from_arrays(ends, pa.array(whitened.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "deviation", "whitened"])

    whitened = rows.mapInArrow(project, "vec_id long, deviation long, whitened array<double>")
    return Whitening(whitened, n, [float(v / trace) for v in values], _identity_error(whitened, len(axes)))


def _identity_error(whitened: DataFrame, components: int) -> float:
    value = F.col("whitened")
    pairs = [(a, b) for a in range(components) for b in range(a + 1)]
    if not pairs:
        return 0.0
    found = whitened.agg(*[F.covar_pop(value[a], value[b]) for a, b in pairs]).first()
    return max(abs(cov - (a == b)) for cov, (a, b) in zip(found, pairs, strict=True))


def _moments(rows: DataFrame, size: int) -> list[list[int]]:
    """Exact sums of all products of two components, with a constant 1 in front of each vector."""

    def add_up(batches):
        total, bound = np.zeros((size + 1, size + 1), np.int64), 0
        for batch in batches:
            values = whole_numbers(batch["v"], size)
            x = np.column_stack((np.ones(len(values)), values))
            largest = int(np.abs(x).max(initial=1)) ** 2
            step = max(1, min(MOMENT_ROWS, 2**53 // largest))  # sums of so many products are exact as floats
            for at in range(0, len(x), step):
                if bound + largest * step >= 2**63:
                    yield _matrix_rows(total)
                    total, bound = np.zeros_like(total), 0
                total += (x[at : at + step].T @ x[at : at + step]).astype(np.int64)
                bound += largest * step
        yield _matrix_rows(total)

    shares = rows.select("v").mapInArrow(add_up, "place int, sums array<long>")
    totals = shares.groupBy("place").agg(F.array(*[F.sum(F.col("sums")[k].cast("decimal(38,0)")) for k in range(size + 1)]).alias("sums"))
    found = {r.place: [int(x) for x in r.sums] for r in totals.collect()}  # a row for each component
    return [found.get(k, [0] * (size + 1)) for k in range(size + 1)]


def _matrix_rows(matrix: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(range(len(matrix)), pa.int32()), pa.array(matrix.tolist(), pa.list_(pa.int64()))], ["place", "sums"])


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Coefficients of det(t - matrix), highest power first, for a symmetric matrix of whole
    numbers without negative eigenvalues."""
    size, trace = len(matrix), sum(row[k] for k, row in enumerate(matrix))
    # The roots are not negative and their sum is the trace, which bounds every coefficient.
    bits = size * (math.log2(trace + size) - math.log2(size)) + 2
    primes = list(islice(_primes_below(2**31), math.ceil(bits / 30.9) + 1))

    def residues(batches):
        for batch in batches:
            for p in batch["p"].to_pylist():
                found = _polynomial_modulo(np.array([[x % p for x in row] for row in matrix], np.int64), p)
                yield pa.RecordBatch.from_arrays([pa.array([p]), pa.array([found.tolist()], pa.list_(pa.int64()))], ["p", "residues"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    spread = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks)
    found = spread.mapInArrow(residues, "p long, residues array<long>").collect()  # a row for each prime
    product = math.prod(primes)
    weights = [product // p * pow(product // p, -1, p) for p, _ in found]
    joined = [sum(w * r.residues[k] for w, r in zip(weights, found, strict=True)) % product for k in range(size + 1)]
    return [x - product if k % 2 and x else x for k, x in enumerate(joined)]  # signs alternate


def _primes_below(limit: int):
    small = np.arange(3, math.isqrt(limit) + 1, 2)
    small = np.array([x for x in small.tolist() if all(x % y for y in range(3, math.isqrt(x) + 1, 2))])
    return (x for x in count((limit - 1) | 1, -2) if (x % small).all())


def _polynomial_modulo(h: np.ndarray, p: int) -> np.ndarray:
    """Characteristic polynomial modulo p, by reduction to Hessenberg form."""
    size = len(h)
    for m in range(1, size - 1):
        filled = np.flatnonzero(h[m:, m - 1])
        if not len(filled):
            continue
        pivot = m + filled[0]
        h[[m, pivot]] = h[[pivot, m]]
        h[:, [m, pivot]] = h[:, [pivot, m]]
        factor = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1 :] = (h[m + 1 :] - factor[:, None] * h[m]) % p
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * factor % p).sum(1)) % p
    found = np.zeros((size + 1, size + 1), np.int64)  # of the leading k x k parts, lowest power first
    found[0, 0] = 1
    for k in range(1, size + 1):
        found[k, 1:] = found[k - 1, :-1]
        weights, below = np.zeros(k, np.int64), 1
        for i in range(k - 1, -1, -1):
            weights[i] = int(h[i, k - 1]) * below % p
            below = below * int(h[i, i - 1]) % p if i else 0
        found[k] = (found[k] - (weights[:, None] * found[:k] % p).sum(0)) % p
    return found[size, ::-1]


def largest_roots(polynomial: list[int], wanted: int) -> tuple[list[int], int]:
    """The largest positive roots of a polynomial with only real roots, none negative.

    Returns whole numbers, falling and repeated as often as the root, and the shift s by which
    they are to be divided: root = number / 2**s, rounded up.
    """
    size, trace = len(polynomial) - 1, -polynomial[1] if len(polynomial) > 1 else 0
    shift = max(0, ROOT_BITS - trace.bit_length())
    scaled = [c << (shift * k) for k, c in enumerate(polynomial)]

    def above(t: int) -> int:
        moved = list(scaled)
        for end in range(size, 0, -1):
            for k in range(1, end + 1):
                moved[k] += t * moved[k - 1]
        signs = [c > 0 for c in moved if c]
        return sum(a != b for a, b in pairwise(signs))

    def value(t: int) -> int:
        total = 0
        for c in scaled:
            total = total * t + c
        return total

    found: list[int] = []
    top = trace << shift
    open_parts = [(0, top, above(0), 0)]  # roots above low and not above high
    while open_parts and len(found) < wanted:
        low, high, over_low, over_high = open_parts.pop()
        if over_low == over_high:
            continue
        if over_low == over_high + 1:
            while high - low > 1:  # the sign tells how many roots lie above
                middle = (low + high) // 2
                at = value(middle)
                if not at or (at > 0) == (over_high % 2 == 0):
                    high = middle
                else:
                    low = middle
        if high - low == 1:
            found += [high] * (over_low - over_high)
            continue
        middle = (low + high) // 2
        over = above(middle)
        open_parts += [(low, middle, over_low, over), (middle, high, over, over_high)]
    return found[:wanted], shift


def null_vectors(matrix: list[list[int]], values: list[Decimal]) -> list[list[Decimal]]:
    """A unit eigenvector for each eigenvalue, by inverse iteration; repeated ones get orthogonal vectors."""
    found: list[np.ndarray] = []
    size = len(matrix)
    with localcontext(prec=DIGITS):
        plain = np.array([[Decimal(x) for x in row] for row in matrix], object)
        for place, value in enumerate(values):
            solve = _solver(plain - np.diag([value] * size) * np.eye(size, dtype=int))
            draw = np.random.default_rng(place)
            x = np.array([Decimal(float(v)) for v in draw.normal(size=size)], object)
            for _ in range(3):
                x = solve(x)
                for other in found:
                    x = x - other * (other @ x)
                x = x / (x @ x).sqrt()
            found.append(x)
    return [x.tolist() for x in found]


def _solver(a: np.ndarray):
    """Solves a x = b by elimination with row exchanges; a pivot of zero becomes a tiny one."""
    a, size, swaps = a.copy(), len(a), []
    tiny = max(abs(x) for x in a.ravel()) * Decimal(10) ** -DIGITS or Decimal(1)
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        swaps.append(pivot)
        a[k, k] = a[k, k] or tiny
        a[k + 1 :, k] = a[k + 1 :, k] / a[k, k]
        a[k + 1 :, k + 1 :] = a[k + 1 :, k + 1 :] - np.outer(a[k + 1 :, k], a[k, k + 1 :])

    def solve(b: np.ndarray) -> np.ndarray:
        b = b.copy()
        for k, pivot in enumerate(swaps):
            b[[k, pivot]] = b[[pivot, k]]
        for k in range(size):
            b[k + 1 :] = b[k + 1 :] - a[k + 1 :, k] * b[k]
        for k in range(size - 1, -1, -1):
            b[k] = b[k] / a[k, k]
            b[:k] = b[:k] - a[:k, k] * b[k]
        return b

    return solve
