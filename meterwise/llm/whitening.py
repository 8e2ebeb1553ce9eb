"""Whitened principal components of integer vectors, from variances of sums.

The covariance of two dimensions follows from three variances:
``2 cov(a, b) = var(a + b) - var(a) - var(b)``. Sums of squares of centred whole
numbers are exact in any order, so the result does not depend on how Spark deals
the rows, and large means cost no digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.sources.scratch import Scratch

_ROWS = 4096
#: Totals travel as two decimals, since one may not hold them.
_LOW_BITS = 64


def _matrices(column: pa.Array) -> Iterator[np.ndarray]:
    for at in range(0, len(column), _ROWS):
        part = column.slice(at, _ROWS)
        yield part.flatten().to_numpy().reshape(len(part), -1)


def _exact(numbers: np.ndarray, largest: int) -> np.ndarray:
    """``numbers`` in a type that holds results up to ``largest``: 64 bits, or Python's own integers."""
    return numbers if largest < 1 << 63 else numbers.astype(object)


def _summed(vectors: DataFrame, totals_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Exact sums over all rows of what ``totals_of`` returns for a part of them.

    The driver receives one row for each total, a number that depends on the
    vectors' length only.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(totals_of(matrix).astype(object) for batch in batches for matrix in _matrices(batch.column(0)))
        if isinstance(total, np.ndarray):
            halves = [[int(t) >> _LOW_BITS for t in total], [int(t) & ((1 << _LOW_BITS) - 1) for t in total]]
            columns = [pa.array(half, pa.decimal128(38, 0)) for half in halves]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), *columns], ["place", "high", "low"])

    parts = vectors.select("vector").mapInArrow(add_up, "place int, high decimal(38,0), low decimal(38,0)")
    rows = parts.groupBy("place").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).orderBy("place").collect()
    return np.array([(int(r.high) << _LOW_BITS) + int(r.low) for r in rows], dtype=object)


@dataclass(frozen=True)
class Whitening:
    """Principal axes of a set of vectors, and the sums that centre it."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def explained(self) -> list[float | None]:
        """Share of the total variance for each axis; none if the vectors do not vary."""
        return [v / self.total_variance if self.total_variance > 0 else None for v in self.variances.tolist()]


def fit(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """The first ``components`` principal axes of all rows of ``vectors``, or None without rows."""
    count = vectors.count()
    if not count:
        return None
    sums = _summed(vectors, lambda m: _exact(m, int(np.abs(m).max()) * len(m)).sum(axis=0))
    middle = sums // count
    centre, rest = middle.astype(np.int64), sums - middle * count
    size = len(sums)

    def squares(matrix: np.ndarray) -> np.ndarray:
        """Sums of squares of all centred dimensions, then of the sums of each with every later one."""
        centred = matrix - centre
        centred = _exact(centred, 4 * int(np.abs(centred).max()) ** 2 * len(centred))
        parts = [(centred**2).sum(axis=0)]
        for d in range(size - 1):
            pairs = centred[:, d, None] + centred[:, d + 1 :]
            parts.append((pairs * pairs).sum(axis=0))
        return np.concatenate(parts)

    totals = _summed(vectors, squares)
    upper = np.triu_indices(size, 1)
    # The centre is a whole number; what it lacks to the mean is taken off here. All is times count ** 3.
    own = count * count * totals[:size] - count * rest**2
    both = count * count * totals[size:] - count * (rest[upper[0]] + rest[upper[1]]) ** 2
    scatter = np.zeros((size, size), dtype=object)
    scatter[upper] = both - own[upper[0]] - own[upper[1]]
    scatter += scatter.T
    np.fill_diagonal(scatter, 2 * own)
    covariance = (scatter / (2 * count**3)).astype(float)
    variances, axes = np.linalg.eigh(covariance)
    first = np.argsort(-variances, kind="stable")[:components]
    return Whitening(count, sums, axes[:, first], variances[first], float(np.trace(covariance)))


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Project vectors on their first principal axes, scaled to variance one.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers). Returns for each row
    and axis ``vec_id, component`` (from 1)``, n`` (rows fitted)``, deviation``
    (sum over dimensions of ``(n * x - sum) ** 2``, exact, null beyond 38
    digits)``, whitened, explained``
    (the axis's share of the variance) and ``identity_error``: how far the
    covariance of the whitened values is from the identity at most.

    Rows count as often as they occur, also without id. A null or empty vector or
    one with a null component takes no part, nor does one of another length than
    most (of equally frequent lengths, the greatest counts). An axis along which
    the vectors do not vary has null in ``whitened``. No vectors give no rows.
    """
    whole = (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull())
    rows = vectors.where(whole).select(F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>"))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("vector") == (length.length if length else 0))
    fitted = fit(rows, components) or Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    count, centre = fitted.count, (fitted.sums // max(fitted.count, 1)).astype(np.int64)
    rest = fitted.sums - centre.astype(object) * count
    # Rounding leaves some variance where there is none.
    varies = fitted.variances > fitted.total_variance * len(centre) * np.finfo(float).eps
    scaled = fitted.axes[:, varies] / np.sqrt(fitted.variances[varies])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for matrix in _matrices(batch.column(1)):
                centred = matrix - centre
                wide = _exact(centred, (count * (int(np.abs(centred).max()) + 1)) ** 2 * len(centre))
                deviation = ((count * wide - rest.astype(wide.dtype)) ** 2).sum(axis=1)
                whitened = np.full((len(matrix), len(varies)), np.nan)
                whitened[:, varies] = (centred - (rest / count).astype(float)) @ scaled
                values = pa.array(whitened.ravel(), from_pandas=True)
                lists = pa.FixedSizeListArray.from_arrays(values, len(varies)).cast(pa.list_(pa.float64()))
                exact = pa.array([d if d < 10**38 else None for d in deviation.tolist()], pa.decimal128(38, 0))
                columns = [batch.column(0).slice(at, len(matrix)), exact, lists]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "deviation", "whitened"])
                at += len(matrix)

    projected = rows.mapInArrow(project, "vec_id long, deviation decimal(38,0), whitened array<double>")
    projected = Scratch(vectors.sparkSession, "whitened").save(projected)
    axes = np.flatnonzero(varies).tolist()
    entries = [
        F.abs(F.covar_pop(F.col("whitened")[a], F.col("whitened")[b]) - float(a == b)) for i, a in enumerate(axes) for b in axes[i:]
    ]
    error = projected.agg(F.array_max(F.array(*entries)).cast("double")).first()[0]
    shares = F.array(*(F.lit(share).cast("double") for share in fitted.explained())).cast("array<double>")
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("axis", "whitened")).select(
        "vec_id",
        (F.col("axis") + 1).alias("component"),
        F.lit(count).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("axis")].alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
