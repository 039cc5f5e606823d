"""Whitening vectors along their principal components.

Sums and products are counted where the vectors lie; only the covariance, whose
size depends on the number of dimensions alone, comes to the driver.  There the
largest eigenvalues are found by contour integration (see ``spectrum``).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.spectrum import largest_eigenpairs
from playerpulse.llm.storing import stored

# Components whose share of the largest eigenvalue is below this are rounding errors.
LEAST_SHARE = 1e-12
SCHEMA = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def quantised(vector: Column | str, scale: int, offset: int = 0) -> Column:
    """Every entry as the integer below ``scale`` times it, plus ``offset``; null
    for a vector that is null or holds null or non-finite entries."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    entries = vector.cast("array<double>")
    bad = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~bad, F.transform(entries, lambda c: F.floor(c * scale) + offset))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Centre:
    """The mean of ``n`` integer vectors, kept exact as a whole and a rest."""

    def __init__(self, n: int, sums: list[int]):
        self.n = n
        self.whole = np.array([s // n for s in sums], np.int64)
        self.rest = np.array([s % n for s in sums], np.int64)

    def without(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.whole) - self.rest / self.n

    def deviation(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distance from the mean times the square of ``n``, exact."""
        apart = vectors - self.whole
        largest = self.n * (float(np.abs(apart).max(initial=0)) + 1)
        if largest**2 * vectors.shape[1] >= 2**62:
            apart = apart.astype(object)
        return ((apart * self.n - self.rest) ** 2).sum(axis=1)


def _count(fit: DataFrame) -> Centre:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, 0
        for batch in batches:
            n, sums = n + len(batch), sums + (_matrix(batch.column(0)).sum(axis=0) if len(batch) else 0)
        if n:
            yield pa.record_batch([pa.array([[n, *sums.tolist()]], pa.list_(pa.int64()))], ["sums"])

    parts = fit.mapInArrow(add, "sums array<long>").select(F.posexplode("sums").alias("at", "part"))
    n, *sums = (r[1] for r in parts.groupBy("at").agg(F.sum("part")).orderBy("at").collect())
    return Centre(n, sums)


def _covariance(fit: DataFrame, centre: Centre, onto: np.ndarray) -> np.ndarray:
    """Covariance of the vectors of ``fit``, projected onto some directions."""
    size = onto.shape[1]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                apart = centre.without(_matrix(batch.column(0))) @ onto
                total += apart.T @ apart
        if total.any():
            yield pa.record_batch([pa.array(np.arange(size * size, dtype=np.int32)), pa.array(total.ravel())], ["at", "part"])

    found = fit.mapInArrow(multiply, "at int, part double").groupBy("at").agg(F.sum("part").alias("total")).toArrow()
    covariance = np.zeros(size * size)
    covariance[found["at"].to_numpy()] = found["total"].to_numpy()
    return covariance.reshape(size, size) / centre.n


def _whiten(rows: DataFrame, fit: DataFrame, components: int, dimensions: int) -> DataFrame:
    centre = _count(fit)
    covariance = _covariance(fit, centre, np.eye(dimensions))
    values, vectors = largest_eigenpairs(covariance, components)
    real = values > LEAST_SHARE * max(values.max(initial=0.0), 1e-300)
    onto = vectors[:, real] / np.sqrt(values[real])
    explained = values[real] / max(np.trace(covariance), 1e-300)
    error = float(np.abs(_covariance(fit, centre, onto) - np.eye(real.sum())).max(initial=0.0))

    name, kind = rows.columns[0], rows.schema[0].dataType.simpleString()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = onto.shape[1]
        for batch in batches:
            if not len(batch) or not each:
                continue
            x = _matrix(batch.column(1))
            who = pa.array(np.repeat(np.arange(len(batch)), each))
            deviation = pa.array(centre.deviation(x).tolist(), pa.decimal128(38, 0))
            columns = [
                batch.column(0).take(who),
                pa.array(np.tile(np.arange(1, each + 1, dtype=np.int32), len(batch))),
                pa.array(np.full(len(who), centre.n)),
                deviation.take(who),
                pa.array((centre.without(x) @ onto).ravel()),
                pa.array(np.tile(explained, len(batch))),
                pa.array(np.full(len(who), error)),
            ]
            yield pa.record_batch(columns, [name, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, f"`{name}` {kind}, {SCHEMA}")


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Vectors of integers along their principal components, each scaled to
    variance one: a row for every vector and component.

    The fit counts every distinct vector once, ``n`` in all.  ``component`` is
    numbered from one by falling share of the variance, ``explained``.
    ``deviation`` is the squared distance from the mean times ``n`` squared, and
    ``identity_error`` how far the covariance of the whitened fit is from the
    identity at most.

    Rows with a null vector or null entries are left out.  Repeated rows are
    whitened each.  Vectors of different lengths are fitted apart.  There are
    fewer components where the vectors vary in fewer directions, and none for
    a single distinct vector.  Other columns are not used.
    """
    rows = vectors.select(id_col, F.col(vector_col).cast("array<long>").alias("vector"))
    rows = rows.where((F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull()))
    fit = stored(rows.select("vector").distinct(), "whitening-fit")
    lengths = sorted(r[0] for r in fit.select(F.size("vector")).distinct().collect())
    parts = [_whiten(rows.where(F.size("vector") == n), fit.where(F.size("vector") == n), components, n) for n in lengths]
    if not parts:
        kind = rows.schema[0].dataType.simpleString()
        return vectors.sparkSession.createDataFrame([], f"`{id_col}` {kind}, {SCHEMA}")
    return reduce(DataFrame.unionAll, parts)
