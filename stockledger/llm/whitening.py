"""Whitening embeddings: projection on their leading principal components, at unit variance.

Entries are rounded to whole steps first, so that sums over any number of
vectors are exact and do not depend on the order of the tasks.  Each task adds
up its vectors' moments; what the driver receives grows with the square of the
vectors' length, not with their number.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from stockledger.llm.spectrum import leading_eigenpairs

COMPONENTS = 8
# An entry c becomes floor(STEPS * c) + OFFSET.
STEPS, OFFSET = 1024, 100_000
# Entries beyond this many steps count as this many.
LARGEST = 2.0 ** 48


@dataclass
class Whitening:
    """What ``n`` vectors have in common, in steps; ``axes`` has a unit row for each component.

    ``identity_error`` is the largest difference between the whitened vectors'
    covariance, as measured, and the identity matrix.
    """

    n: int
    sums: list[int]
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0

    @property
    def centre(self) -> np.ndarray:
        """The mean vector, rounded down to whole steps."""
        return np.array([s // self.n for s in self.sums], np.int64)

    def whitened(self, steps: np.ndarray) -> np.ndarray:
        rest = np.array([s % self.n / self.n for s in self.sums])
        return ((steps - self.centre) - rest) @ self.axes.T / np.sqrt(self.variances)

    def deviations(self, steps: np.ndarray) -> list[int]:
        """Squared distances from the mean, times n squared, exact."""
        apart = steps - self.centre
        most = int(np.abs(apart).max(initial=1))
        exact = np.int64 if len(self.sums) * most * max(most, self.n) < 1 << 62 else object
        apart, rest = apart.astype(exact), np.array([s % self.n for s in self.sums], exact)
        squares, products = (apart * apart).sum(axis=1).tolist(), (apart * rest).sum(axis=1).tolist()
        own = sum(int(r) ** 2 for r in rest)
        return [self.n ** 2 * a - 2 * self.n * b + own for a, b in zip(squares, products)]


def _by_length(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, positions, steps) of the vectors that hold neither nulls nor infinite or undefined entries."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    begins = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]).tolist():
        at = np.flatnonzero(lengths == length)
        entries = flat[begins[at][:, None] + np.arange(length)]
        whole = np.isfinite(entries).all(axis=1)
        steps = np.clip(np.floor(STEPS * entries[whole]), -LARGEST, LARGEST).astype(np.int64) + OFFSET
        yield length, at[whole], steps


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """(vectors, sum of each entry) for the most common length, the longest of equally common ones."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, totals = Counter(), {}
        for batch in batches:
            for length, _, steps in _by_length(batch.column(0)):
                number[length] += len(steps)
                own = steps.sum(axis=0).tolist()
                totals[length] = [a + b for a, b in zip(totals.get(length, [0] * length), own)]
        rows = [(length, i, number[length], t) for length, own in totals.items() for i, t in enumerate(own)]
        types = (pa.int32(), pa.int32(), pa.int64(), pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 4, types)],
                                         ["length", "at", "n", "total"])

    parts = vectors.mapInArrow(add, "length int, at int, n long, total decimal(38,0)")
    by_entry = parts.groupBy("length", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    best = (by_entry.groupBy("length").agg(F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("at", "total"))).alias("sums"))
            .where("n > 0").orderBy(F.desc("n"), F.desc("length")).first())
    return (best["n"], [int(s["total"]) for s in best["sums"]]) if best else (0, [])


def _moments(vectors: DataFrame, length: int, width: int, rows_of) -> np.ndarray:
    """Covariance, with divisor n, of the rows that ``rows_of`` makes of the vectors of one length."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            for own, _, steps in _by_length(batch.column(0)):
                if own == length:
                    rows = np.column_stack([rows_of(steps), np.ones(len(steps))])
                    total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())], ["at", "value"])

    parts = vectors.mapInArrow(add, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    total = np.zeros((width + 1) ** 2)
    for row in parts.collect():
        total[row["at"]] = row["value"]
    total = total.reshape(width + 1, width + 1) / max(1.0, total[-1])
    return total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1])


def fit_whitening(docs: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """The leading ``components`` of all vectors, fewer where these span less.

    Vectors that are null, or hold null, infinite or undefined entries, count
    for nothing.  Nor do those of another length than most have.
    """
    vectors = docs.select(F.col(vector).cast("array<double>"))
    n, sums = _sums(vectors)
    if not n:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)))
    plain = Whitening(n, sums, np.zeros(0), np.zeros((0, len(sums))))
    covariance = _moments(vectors, len(sums), len(sums), lambda steps: steps - plain.centre)
    variances, axes = leading_eigenpairs(covariance, components)
    fitted = replace(plain, variances=variances, axes=axes, total_variance=float(np.trace(covariance)))
    measured = _moments(vectors, len(sums), len(axes), fitted.whitened) if len(axes) else np.zeros((0, 0))
    return replace(fitted, identity_error=float(np.abs(measured - np.eye(len(axes))).max(initial=0.0)))


def whiten(docs: DataFrame, model: Whitening, vector: str = "embedding", column: str = "whitening") -> DataFrame:
    """Add a column with each vector's ``deviation`` and its ``whitened`` components; null where it can't be used.

    ``deviation`` is the squared distance from the mean in steps, times n
    squared, exact; null from 10 to the 38th on.  Repeated rows all count and
    get equal values.
    """
    kind = T.StructType([T.StructField("deviation", T.DecimalType(38, 0)), T.StructField("whitened", T.ArrayType(T.DoubleType()))])

    @F.arrow_udf(kind)
    def project(vectors: pa.Array) -> pa.Array:
        deviation, rows, used = [None] * len(vectors), np.zeros((len(vectors), len(model.axes))), np.zeros(len(vectors), bool)
        for length, at, steps in _by_length(vectors):
            if length == len(model.sums):
                rows[at], used[at] = model.whitened(steps), True
                for i, value in zip(at.tolist(), model.deviations(steps)):
                    deviation[i] = value if value < 10 ** 38 else None
        offsets = pa.array(np.arange(len(vectors) + 1) * len(model.axes), pa.int32())
        parts = [pa.array(deviation, pa.decimal128(38, 0)), pa.ListArray.from_arrays(offsets, pa.array(rows.ravel()))]
        return pa.StructArray.from_arrays(parts, fields=[pa.field("deviation", parts[0].type), pa.field("whitened", parts[1].type)],
                                          mask=pa.array(~used))

    return docs.withColumn(column, project(F.col(vector).cast("array<double>")))
