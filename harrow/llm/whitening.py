"""Whitening of embedding vectors.

Whitened vectors have uncorrelated components of variance one, so no direction of the
space outweighs the others when vectors are compared. Components become integers first.
Then the sums behind the covariance are exact, whatever the order in which tasks add them,
and so is the characteristic polynomial whose roots are the variances (see
``integer_spectrum``). Only the last step, projecting a vector, is in floating point.

The covariance is that of the distinct vectors; copies count once. It needs one sum for
each pair of dimensions, whatever the number of rows.

Defined cases: vectors that are NULL, empty, or hold NULL or non-finite entries or ones too
large for exact integers take no part; nor do vectors of another length than most distinct
ones have (the longer length wins a tie). A component without any variance is not returned,
so a table with fewer than two distinct vectors, or none, gives an empty result. Repeated
rows each get their result, and NULL ids stay NULL.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.llm.integer_spectrum import characteristic_polynomial, eigenvectors, largest_roots
from harrow.sources.sinks import write_table

SCALE = 64
#: Added to every integer entry.
SHIFT = 1_000_000
MOST_COMPONENTS = 16
#: Entries are below this after scaling, so that doubles hold them exactly.
LARGEST = 2.0**52
#: Bits of the halves into which large entries are cut, and rows summed at once: products
#: of halves then add up below 2**53.
HALF_BITS, ROWS_AT_ONCE = 20, 4096


def integer_vectors(vectors: DataFrame, scale: int = SCALE, shift: int = SHIFT) -> DataFrame:
    """(vec_id, x) with entries floor(scale * c) + shift; rows that take no part are gone."""
    exact = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double") * scale) < LARGEST)
    entry = lambda c: F.floor(c.cast("double") * scale).cast("long") + shift
    usable = F.coalesce((F.size("embedding") > 0) & F.forall("embedding", exact), F.lit(False))
    return vectors.where(usable).select("vec_id", F.transform("embedding", entry).alias("x"))


def matrix_of(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(-1, dims)


def exact_products(rows: np.ndarray) -> np.ndarray:
    """The matrix product of integer ``rows`` with themselves, as Python integers."""
    digits = []
    while rows.any():
        low = rows if np.abs(rows).max() < 1 << HALF_BITS else rows & ((1 << HALF_BITS) - 1)
        digits.append(low.astype(np.float64))
        rows = (rows - low) >> HALF_BITS
    total = np.zeros((rows.shape[1],) * 2, dtype=object)
    for i, a in enumerate(digits):
        for j, b in enumerate(digits):
            total += (a.T @ b).astype(np.int64).astype(object) << HALF_BITS * (i + j)
    return total


def summed(rows: DataFrame, products, number: str) -> DataFrame:
    """Adds up the square matrices ``products(batch)`` over all rows, as (i, j, total)."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                total = total + products(batch.slice(at, ROWS_AT_ONCE))
        if not isinstance(total, int):
            i, j = np.indices(total.shape)
            kind = pa.float64() if total.dtype == np.float64 else pa.decimal128(38, 0)
            held = [x if total.dtype == np.float64 else Decimal(x) for x in total.ravel()]
            yield pa.record_batch({"i": i.ravel().astype(np.int32), "j": j.ravel().astype(np.int32), "total": pa.array(held, kind)})

    return rows.mapInArrow(partial, f"i int, j int, total {number}").groupBy("i", "j").agg(F.sum("total").alias("total"))


@dataclass
class Whitening:
    """What whitens vectors of ``dims`` integer entries.

    ``count`` distinct vectors have the sums ``count * centre + rest`` with small ``rest``.
    ``weights`` has a column for each component, ``explained`` its share of all variance.
    ``identity_error`` is the largest entry by which the whitened covariance is off.
    """

    dims: int
    count: int
    centre: np.ndarray
    rest: np.ndarray
    weights: np.ndarray
    explained: list[float]
    identity_error: float = 0.0

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return (x - self.centre - self.rest.astype(np.float64) / self.count) @ self.weights

    def deviations(self, x: np.ndarray) -> list[Decimal]:
        """Exact sums over the dimensions of (count * x - sum) ** 2."""
        near = (x - self.centre).astype(object)
        return [Decimal(d) for d in ((self.count * near - self.rest) ** 2).sum(axis=1)]


def fitted_whitening(spark: SparkSession, vectors: DataFrame, most: int = MOST_COMPONENTS) -> Whitening | None:
    """Fits to the distinct ``x`` of ``integer_vectors``; None if nothing varies."""
    distinct = write_table(spark, vectors.select("x").distinct(), "whitening_vectors")
    length = distinct.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if length is None:
        return None
    dims, count = length
    fit = distinct.where(F.size("x") == dims)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        # A last column of ones gives the sums as well.
        x = matrix_of(batch, dims) - SHIFT
        return exact_products(np.column_stack([x, np.ones(len(x), dtype=np.int64)]))

    sums = {(i, j): int(t) for i, j, t in summed(fit, products, "decimal(38,0)").collect()}
    s = [sums[i, dims] for i in range(dims)]
    scatter = [[count * sums[i, j] - s[i] * s[j] for j in range(dims)] for i in range(dims)]
    roots = largest_roots(characteristic_polynomial(spark, scatter), most)
    if not roots:
        return None
    trace = sum(scatter[i][i] for i in range(dims))
    deviations = np.array([float(r.sqrt()) for r in roots]) / count
    centre = [(2 * t + count) // (2 * count) for t in s]
    fitted = Whitening(
        dims, count, np.array(centre) + SHIFT, np.array([t - count * c for t, c in zip(s, centre)], dtype=object),
        eigenvectors(scatter, roots) / deviations, [float(r / trace) for r in roots],
    )

    def whitened_products(batch: pa.RecordBatch) -> np.ndarray:
        w = np.column_stack([fitted.whitened(matrix_of(batch, dims)), np.ones(batch.num_rows)])
        return w.T @ w

    own = np.zeros((len(roots) + 1,) * 2)
    for i, j, t in summed(fit, whitened_products, "double").collect():
        own[i, j] = t / count
    fitted.identity_error = float(np.abs(own[:-1, :-1] - np.outer(own[:-1, -1], own[-1, :-1]) - np.eye(len(roots))).max())
    return fitted


def whitened_vectors(spark: SparkSession, vectors: DataFrame, most: int = MOST_COMPONENTS) -> tuple[DataFrame, Whitening | None]:
    """vec_id, ``whitened`` (one number for each component, by falling variance) and the exact
    ``deviation`` of each vector, with what whitened them."""
    ready = integer_vectors(vectors)
    fitted = fitted_whitening(spark, ready, most)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    columns = f"vec_id {kind}, whitened array<double>, deviation decimal(38,0)"
    if fitted is None:
        return spark.createDataFrame([], columns), None

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix_of(batch, fitted.dims)
            yield pa.record_batch({
                "vec_id": batch["vec_id"],
                "whitened": pa.array(list(fitted.whitened(x)), pa.list_(pa.float64())),
                "deviation": pa.array(fitted.deviations(x), pa.decimal128(38, 0)),
            })

    return ready.where(F.size("x") == fitted.dims).mapInArrow(whiten, columns), fitted
