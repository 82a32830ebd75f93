"""Eigenvalues and eigenvectors of an integer scatter matrix through its exact characteristic polynomial.

The polynomial is found modulo many primes, each by reducing the matrix to
Hessenberg form, and put together by Chinese remaindering. Its roots are all
real and none is negative, so the sign changes among the coefficients of p(x + a)
count the roots above a exactly. Halving intervals by that count isolates the
largest roots, repeated ones included. Inverse iteration in long decimal
arithmetic then gives an orthonormal basis of each root's null space.

Only matrices of dimension by dimension numbers pass through here, whatever the
number of vectors. Primes and roots are dealt out as Spark tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from decimal import Decimal, localcontext
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Roots are known to one part in 2 to this power.
ROOT_BITS = 130
#: Decimal digits of the inverse iteration.
DIGITS = 70


class Root(NamedTuple):
    """A root between ``low / 2**bits`` and ``(low + 1) / 2**bits``, and how often it occurs."""

    low: int
    bits: int
    multiplicity: int

    def value(self) -> Decimal:
        return (2 * self.low + 1) / Decimal(2) ** (self.bits + 1)


def _is_prime(n: int) -> bool:
    """Miller-Rabin; these four bases are proven for n below 3.2 thousand million."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(pow(a, odd, n) == 1 or any(pow(a, odd << r, n) == n - 1 for r in range(twos)) for a in (2, 3, 5, 7))


def primes_above(product: int) -> list[int]:
    """The greatest 31-bit primes, as many as it takes for their product to exceed ``product``."""
    primes, candidate, reached = [], 2**31 + 1, 1
    while reached <= product:
        candidate -= 2
        if _is_prime(candidate):
            primes.append(candidate)
            reached *= candidate
    return primes


def polynomial_mod(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients, highest power first, of det(x - matrix) modulo the prime ``p``; entries lie in [0, p)."""
    h, size = matrix.copy(), len(matrix)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factors % p).sum(axis=1)) % p
    # Row k holds the polynomial of the leading k by k block, lowest power first.
    leading = np.zeros((size + 1, size + 1), np.int64)
    leading[0, 0] = 1
    for k in range(size):
        weights, below_diagonal = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = h[i, k] * below_diagonal % p
            below_diagonal = below_diagonal * int(h[i, i - 1]) % p if i else 0
        shifted = np.roll(leading[k], 1)
        leading[k + 1] = (shifted - (weights[:, None] * leading[: k + 1] % p).sum(axis=0)) % p
    return leading[size, ::-1]


def _on_cluster(spark: SparkSession, n: int, function: Callable[[int], object], kind: str) -> list:
    """``function(i)`` of each i below ``n``, each from a Spark task, in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column("id").to_pylist():
                yield pa.RecordBatch.from_pydict({"id": pa.array([i], pa.int64()), "result": [function(i)]})

    tasks = spark.range(0, n, 1, min(n, spark.sparkContext.defaultParallelism))
    return [row.result for row in sorted(tasks.mapInArrow(run, f"id long, result {kind}").collect())]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix), highest power first, of a positive semidefinite matrix of Python ints."""
    size, trace = len(matrix), int(np.trace(matrix))
    # No sum of products of k roots exceeds that of k equal roots with the same trace.
    bound = max(math.comb(size, k) * trace**k // size**k + 1 for k in range(size + 1))
    primes = primes_above(2 * bound)
    residues = _on_cluster(spark, len(primes), lambda i: polynomial_mod((matrix % primes[i]).astype(np.int64), primes[i]).tolist(), "array<long>")
    product = math.prod(primes)
    weights = [product // p * pow(product // p, -1, p) for p in primes]
    found = (sum(w * r for w, r in zip(weights, column)) % product for column in zip(*residues))
    return [c - product if 2 * c > product else c for c in found]


def roots_above(polynomial: list[int], low: int, bits: int) -> int:
    """How many roots, each as often as it occurs, exceed ``low / 2**bits``; all roots must be real."""
    shifted = [c << bits * i for i, c in enumerate(polynomial)]
    for end in range(len(shifted) - 1, 0, -1):
        for j in range(1, end + 1):
            shifted[j] += low * shifted[j - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _refined(polynomial: list[int], low: int, bits: int, above: int) -> Root:
    """The one simple root in the interval, ``above`` roots being greater."""
    sign = -1 if above % 2 else 1  # of the polynomial just above the root
    while low.bit_length() <= ROOT_BITS:
        middle, bits, value = 2 * low + 1, bits + 1, 0
        for i, c in enumerate(polynomial):
            value = value * middle + (c << bits * i)
        low = middle - 1 if value * sign >= 0 else middle
    return Root(low, bits, 1)


def largest_roots(polynomial: list[int], count: int) -> list[Root]:
    """The positive roots that hold the ``count`` greatest places, greatest first."""
    while len(polynomial) > 1 and polynomial[-1] == 0:
        polynomial = polynomial[:-1]
    size, found = len(polynomial) - 1, []
    if not size:
        return []
    # No root exceeds the sum of all, which is the second coefficient's size.
    unit = (-polynomial[1]).bit_length()
    halve = [(0, -unit, size, 0)]
    while halve:
        low, bits, above_low, above_high = halve.pop()
        if above_low == above_high or above_high >= count:
            continue
        if bits >= 0 and low and above_low - above_high == 1:
            found.append(_refined(polynomial, low, bits, above_high))
        elif bits >= 0 and low.bit_length() > ROOT_BITS:
            found.append(Root(low, bits, above_low - above_high))
        else:
            middle, finer = 2 * low + 1, bits + 1
            above = roots_above(polynomial, middle << max(-finer, 0), max(finer, 0))
            halve += [(2 * low, finer, above_low, above), (middle, finer, above, above_high)]
    return found


def null_space(matrix: np.ndarray, root: Root) -> list[list[float]]:
    """Orthonormal eigenvectors of ``root``, one for each time it occurs."""
    size = len(matrix)
    with localcontext() as context:
        context.prec = DIGITS
        lu = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
        lu[np.diag_indices(size)] -= root.value()
        tiny, order = Decimal(int(np.trace(matrix))).scaleb(-DIGITS), np.arange(size)
        for k in range(size):
            pivot = k + int(np.argmax(np.abs(lu[k:, k])))
            lu[[k, pivot]], order[[k, pivot]] = lu[[pivot, k]], order[[pivot, k]]
            lu[k, k] = lu[k, k] or tiny
            lu[k + 1:, k] /= lu[k, k]
            lu[k + 1:, k + 1:] -= np.outer(lu[k + 1:, k], lu[k, k + 1:])
        start = np.random.default_rng(0).normal(size=(root.multiplicity, size))
        vectors = [np.array(list(map(Decimal, row.tolist())), object) for row in start]
        for _ in range(3):
            basis: list[np.ndarray] = []
            for vector in vectors:
                solved = vector[order]
                for k in range(1, size):
                    solved[k] -= lu[k, :k] @ solved[:k]
                for k in range(size - 1, -1, -1):
                    solved[k] = (solved[k] - lu[k, k + 1:] @ solved[k + 1:]) / lu[k, k] if k < size - 1 else solved[k] / lu[k, k]
                solved = solved / max(abs(solved))
                for _ in range(2):  # once more, against what rounding leaves
                    for other in basis:
                        solved = solved - (solved @ other) * other
                basis.append(solved / (solved @ solved).sqrt())
            vectors = basis
        return [[float(v) for v in vector] for vector in vectors]


def principal_axes(spark: SparkSession, matrix: np.ndarray, count: int) -> tuple[list[float], np.ndarray]:
    """Up to ``count`` greatest positive eigenvalues, falling, and their unit eigenvectors as rows."""
    size = len(matrix)
    roots = largest_roots(characteristic_polynomial(spark, matrix), count) if size and np.trace(matrix) else []
    if not roots:
        return [], np.zeros((0, size))
    spaces = _on_cluster(spark, len(roots), lambda i: null_space(matrix, roots[i]), "array<array<double>>")
    values = [float(root.value()) for root in roots for _ in range(root.multiplicity)]
    return values[:count], np.array([vector for space in spaces for vector in space][:count])
