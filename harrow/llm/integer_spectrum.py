"""Eigenvalues and eigenvectors of integer matrices that have no negative eigenvalue.

The characteristic polynomial is exact: it is found modulo many primes, each by
reducing the matrix to Hessenberg form, and put together by Chinese remaindering. All
its roots are real, so the number of roots above a bound is the number of sign changes
after shifting the polynomial there, and bisection brings each root, repeated ones
included, as near as wanted. Eigenvectors come from inverse iteration in decimal
arithmetic of many digits, so close eigenvalues do not blur them.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Binary places of a root behind the point, and its significant bits where it is large.
FRACTION_BITS, ROOT_BITS = 64, 72
DIGITS = 80


def primes_below(bound: int) -> Iterator[int]:
    """Primes from the largest one below ``bound`` (at most 2**31) downwards."""
    odd = np.arange(3, int(bound**0.5) + 2, 2)
    for n in range(bound - 1 - bound % 2, 2, -2):
        if (n % odd[odd < n] != 0).all():
            yield n


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo the prime ``p`` < 2**31, constant first."""
    h, n = matrix % p, len(matrix)
    for k in range(1, n - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + below[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factors % p).sum(axis=1)) % p
    # Polynomials of the leading blocks, each from those before it.
    leading = np.zeros((n + 1, n + 1), dtype=np.int64)
    leading[0, 0] = 1
    for k in range(1, n + 1):
        weights, product = np.zeros(k, dtype=np.int64), 1
        weights[k - 1] = h[k - 1, k - 1]
        for i in range(k - 2, -1, -1):
            product = product * int(h[i + 1, i]) % p
            weights[i] = product * int(h[i, k - 1]) % p
        leading[k, 1:] = leading[k - 1, :-1]
        leading[k] = (leading[k] - (weights[:, None] * leading[:k] % p).sum(axis=0)) % p
    return leading[n]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Exact coefficients of det(x - matrix), constant first. Each task handles some primes."""
    n, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    # The coefficients are sums of products of eigenvalues, largest if all of them are equal.
    bound, product, primes = 2 * (trace // n + 2) ** n, 1, []
    for p in primes_below(1 << 31):
        if product > bound:
            break
        primes.append(p)
        product *= p

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.array(matrix, dtype=object)
        for batch in batches:
            for p in batch["p"].to_pylist():
                rest = polynomial_modulo((held % p).astype(np.int64), p)
                yield pa.record_batch({"p": pa.array([p]), "rest": pa.array([rest.tolist()])})

    found = spark.createDataFrame([(p,) for p in primes], "p long").mapInArrow(reduced, "p long, rest array<long>")
    total = [0] * (n + 1)
    for p, rest in found.collect():
        others = product // p
        factor = others * pow(others, -1, p)
        total = [(t + r * factor) % product for t, r in zip(total, rest)]
    return [t - product if 2 * t > product else t for t in total]


def roots_above(polynomial: list[int], bound: int) -> int:
    """How many roots, all of them real, are greater than ``bound`` > 0; repeated ones count each time."""
    scaled, power = [], 1
    for c in polynomial:
        scaled.append(c * power)
        power *= bound
    # Shifts by one, after the change of scale: repeated sums from the highest coefficient down.
    row, signs = np.array(scaled[::-1], dtype=object), []
    while len(row):
        row = np.cumsum(row)
        signs.append(row[-1] > 0 if row[-1] else None)
        row = row[:-1]
    known = [s for s in signs if s is not None]
    return sum(a != b for a, b in zip(known, known[1:]))


def largest_roots(polynomial: list[int], most: int) -> list[Decimal]:
    """The ``most`` largest roots above zero, falling. No root is negative."""
    n = len(polynomial) - 1
    positive = n - next(i for i, c in enumerate(polynomial) if c)
    scaled = [c << FRACTION_BITS * (n - i) for i, c in enumerate(polynomial)]
    roots: list[Decimal] = []
    high = -scaled[n - 1] + 1
    for k in range(1, min(most, positive) + 1):
        low, top = 0, high
        while top - low > max(1, top >> ROOT_BITS):
            middle = (low + top) // 2
            if roots_above(scaled, middle) >= k:
                low = middle
            else:
                top = middle
        high = top + 1
        with localcontext(prec=DIGITS):
            roots.append(Decimal(low + top) / Decimal(2 << FRACTION_BITS))
    return roots


def eigenvectors(matrix: list[list[int]], roots: list[Decimal], rounds: int = 4) -> np.ndarray:
    """Unit eigenvectors for ``roots`` as columns; those of a repeated root are orthogonal."""
    n, found = len(matrix), []
    start = np.random.default_rng(7).integers(-1000, 1000, (len(roots), n))
    with localcontext(prec=DIGITS):
        held = np.array([[Decimal(x) for x in row] for row in matrix], dtype=object)
        for root, first in zip(roots, start):
            factors, order = _factors(held, root)
            v = np.array([Decimal(int(x)) for x in first], dtype=object)
            for _ in range(rounds):
                v = v[order]
                for i in range(n):
                    v[i + 1 :] = v[i + 1 :] - factors[i + 1 :, i] * v[i]
                for i in reversed(range(n)):
                    v[i] = v[i] / factors[i, i]
                    v[:i] = v[:i] - factors[:i, i] * v[i]
                for other in found:
                    v = v - other * (other * v).sum()
                v = v / (v * v).sum().sqrt()
            found.append(v)
    return np.array(found, dtype=object).astype(np.float64).reshape(len(found), n).T


def _factors(matrix: np.ndarray, root: Decimal) -> tuple[np.ndarray, np.ndarray]:
    """Both triangular factors of ``matrix - root`` in one array, with their row order; a zero pivot becomes a tiny one."""
    n = len(matrix)
    a, order = matrix.copy(), np.arange(n)
    tiny = max(root, Decimal(1)).scaleb(-DIGITS // 2)
    for i in range(n):
        a[i, i] -= root
    for i in range(n):
        pivot = max(range(i, n), key=lambda r: abs(a[r, i]))
        a[[i, pivot]], order[[i, pivot]] = a[[pivot, i]], order[[pivot, i]]
        if abs(a[i, i]) < tiny:
            a[i, i] = tiny
        a[i + 1 :, i] = a[i + 1 :, i] / a[i, i]
        a[i + 1 :, i + 1 :] = a[i + 1 :, i + 1 :] - np.outer(a[i + 1 :, i], a[i, i + 1 :])
    return a, order
