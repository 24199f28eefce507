"""Whitening of embeddings: uncorrelated components of equal variance.

Covariances come from variances alone, by polarisation: the sum of squares of
every dimension and of every sum of two dimensions is added up over all vectors,
and cov(a, b) is half of var(a + b) - var(a) - var(b).  Entries are whole numbers
(``floor(scale * entry)``), taken less the whole part of their mean before they
are squared, so these sums are exact in any order and on any number of tasks.
What the mean's fraction adds is known exactly as well.

Only sums, one per dimension or pair of dimensions, reach Spark's driver, where
they are assembled for the eigenvalue problem.

Vectors that are null, empty or hold null or non-finite entries take no part.
Each length of vectors is whitened by itself.  Rows that repeat an id count and
return each.  Directions in which the vectors don't vary have no component.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Added to every entry; it cancels out and only keeps entries positive.
SHIFT = 100_000
#: Largest whole number that an entry may become.
MOST = 1 << 53


class Whitening(NamedTuple):
    """What whitening needs to know about vectors of one length."""

    n: int
    centre: np.ndarray  # whole part of each mean
    rest: np.ndarray  # n times its fraction
    axes: np.ndarray  # one column per component, over the root of its variance
    explained: np.ndarray


def _matrices(batch: pa.RecordBatch, scale: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The vectors of a batch as whole numbers: length, places in the batch, one row per vector."""
    vectors = batch.column("v")
    sizes = np.diff(vectors.offsets.to_numpy())
    entries = vectors.flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        x = np.floor(scale * entries[starts[rows, None] + np.arange(size)]) + SHIFT
        if np.abs(x).max() > MOST:
            raise ValueError(f"entries beyond {MOST // scale} can't be whitened exactly")
        yield int(size), rows, x.astype(np.int64)


def _exact(values: np.ndarray, factor: int, terms: int) -> np.ndarray:
    """Whole numbers in a type that holds the squares of ``terms`` of them, each times ``factor``, and their sum."""
    largest = factor * (int(np.abs(values).max()) + 1)
    return values if largest ** 2 * terms < 1 << 63 else values.astype(object)


def _totals(vectors: DataFrame, scale: int, parts) -> dict[int, tuple[int, list[int]]]:
    """Number of vectors and sums over them of ``parts(size, x)``, for each length of vectors."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, rows, x in _matrices(batch, scale):
                own = np.concatenate([[len(rows)], parts(size, x)]).astype(object)
                sums[size] = sums.get(size, 0) + own
        for size, own in sums.items():
            yield pa.record_batch({
                "size": pa.array([size] * len(own), pa.int32()), "part": pa.array(range(len(own)), pa.int32()),
                "total": pa.array([Decimal(v) for v in own], pa.decimal128(38, 0))})

    rows = (vectors.select("v").mapInArrow(add, "size int, part int, total decimal(38,0)")
            .groupBy("size", "part").agg(F.sum("total").alias("total")).collect())
    found: dict[int, list[int]] = {}
    for row in sorted(rows):
        found.setdefault(row["size"], []).append(int(row["total"]))
    return {size: (own[0], own[1:]) for size, own in found.items()}


def fit_whitening(vectors: DataFrame, components: int, scale: int) -> dict[int, Whitening]:
    """Fit on every vector of the usable column ``v``, for each length of vectors."""
    means = {size: (n, np.array([s // n for s in sums]), np.array([s % n for s in sums]))
             for size, (n, sums) in _totals(vectors, scale, lambda size, x: _exact(x, 1, len(x)).sum(axis=0)).items()}

    def squares(size: int, x: np.ndarray) -> np.ndarray:
        u = _exact(x - means[size][1], 2, len(x))
        pairs = [u] + [u[:, i:i + 1] + u[:, i + 1:] for i in range(size - 1)]
        return np.concatenate([(p * p).sum(axis=0) for p in pairs])

    fitted = {}
    for size, (n, sums) in _totals(vectors, scale, squares).items():
        centre, rest = means[size][1:]
        r = [int(v) for v in rest]
        left, right = np.triu_indices(size, 1)
        # n times the exact sum of squared centred values, then half the differences over n squared.
        own = [n * s - r[i] ** 2 for i, s in enumerate(sums[:size])]
        covariance = np.diag([float(Fraction(v, n * n)) for v in own])
        for i, j, s in zip(left.tolist(), right.tolist(), sums[size:]):
            both = n * s - (r[i] + r[j]) ** 2
            covariance[i, j] = covariance[j, i] = float(Fraction(both - own[i] - own[j], 2 * n * n))
        variance, axes = np.linalg.eigh(covariance)
        order = np.argsort(-variance, kind="stable")[:components]
        order = order[variance[order] > 1e-12 * np.trace(covariance)]
        fitted[size] = Whitening(n, centre, rest, axes[:, order] / np.sqrt(variance[order]),
                                 variance[order] / np.trace(covariance))
    return fitted


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Every usable vector on the leading components, fitted on all of them.

    Returns ``vec_id``, ``n`` (vectors of that length), ``deviation`` (sum over
    dimensions of the squared difference between n times the entry and the sum of all,
    exact), ``whitened`` and ``explained`` (share of the variance), both with one value
    per component.
    """
    v = F.col("v")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
              .where(v.isNotNull() & (F.size(v) > 0) & ~bad))
    fitted = fit_whitening(usable, components, scale)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, rows, x in _matrices(batch, scale):
                fit = fitted[size]
                u = x - fit.centre
                apart = fit.n * _exact(u, fit.n, size) - fit.rest
                yield pa.record_batch({
                    "vec_id": batch.column("vec_id").take(pa.array(rows)),
                    "n": pa.array(np.full(len(rows), fit.n), pa.int64()),
                    "deviation": pa.array([Decimal(d) for d in (apart * apart).sum(axis=1).tolist()], pa.decimal128(38, 0)),
                    "whitened": pa.array(list((u - fit.rest / fit.n) @ fit.axes), pa.list_(pa.float64())),
                    "explained": pa.array([fit.explained] * len(rows), pa.list_(pa.float64()))})

    return usable.mapInArrow(
        project, "vec_id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>")


def identity_error(whitened: DataFrame, components: int = 8) -> float | None:
    """Largest difference between an entry of the covariance of ``whitened`` and the identity matrix."""
    value = [F.get("whitened", F.lit(i)) for i in range(components)]
    entries = [F.abs(F.covar_pop(value[i], value[j]) - float(i == j)) for i in range(components) for j in range(i + 1)]
    return whitened.agg(F.array_max(F.array(*entries))).first()[0]
