"""Whiten embeddings: rotate and scale them so that their dimensions are uncorrelated with variance one.

Only variances are measured: of each dimension and of the sum of each two
dimensions. Half of what the variance of a sum has beyond those of its parts is
their covariance. Entries are taken in steps of 1/64, so all sums are whole
numbers and exact, in any order and on any number of machines. The driver gets
one sum for each pair of dimensions, never vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstream.llm.stored import extended_schema

STEPS = 64
COMPONENTS = 32
#: Directions with a smaller share of the largest variance have none but rounding errors.
LEAST_VARIANCE = 1e-12
#: Entries beyond this many steps count as this many.
_FARTHEST = float(1 << 44)
_ROWS = 4096


@dataclass
class Whitening:
    """What whitening needs: whole numbers near the means, what is left of each sum, and the scaled components."""

    n: int
    near: np.ndarray
    left: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    def centred(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.near) - self.left.astype(float) / max(self.n, 1)


def _steps(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as rows of whole steps, and which rows of the column they are.

    Vectors of another length, or with a null or non-finite entry, are left out.
    """
    right = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), width), False).to_numpy(zero_copy_only=False))
    entries = column.take(pa.array(right)).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    whole = np.isfinite(entries).all(axis=1)
    return np.clip(np.floor(STEPS * entries[whole]), -_FARTHEST, _FARTHEST).astype(np.int64), right[whole]


def _exact(rows: np.ndarray, terms: int) -> np.ndarray:
    """The same numbers, as Python's own if a sum of ``terms`` squares could outgrow 64 bits."""
    largest = max(abs(int(rows.max(initial=0))), abs(int(rows.min(initial=0))))
    return rows if 4 * terms * largest ** 2 < 1 << 62 else rows.astype(object)


def pair_squares(rows: np.ndarray) -> np.ndarray:
    """Sums of squares of each column, followed by those of its sums with each later column, column by column."""
    rows, out = _exact(rows, len(rows)), []
    for i in range(rows.shape[1]):
        both = rows[:, i:] + rows[:, i:i + 1]
        both[:, 0] = rows[:, i]
        out.append((both * both).sum(axis=0))
    return np.concatenate(out)


def _totals(vectors: DataFrame, width: int, places: int, sums: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Exact totals over all vectors of what ``sums`` gives for some of them."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(places, object)
        for batch in batches:
            rows, _ = _steps(batch.column(0), width)
            for at in range(0, len(rows), _ROWS):
                total = total + sums(rows[at:at + _ROWS])
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(places), pa.int32()), pa.array([Decimal(int(x)) for x in total], pa.decimal128(38, 0))], ["place", "total"])

    found = vectors.mapInArrow(add, "place int, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total")).collect()
    out = np.zeros(places, object)
    for r in found:
        out[r["place"]] = int(r["total"])
    return out


def covariances(n: int, left: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """All covariances from the totals of :func:`pair_squares`, each rounded once; ``left`` are the columns' sums."""
    width = len(left)
    first, second = np.triu_indices(width)
    sums = np.where(first == second, left[first], left[first] + left[second])
    spread = n * squares - sums * sums
    own = spread[first == second]
    cross = np.where(first == second, 2 * spread, spread - own[first] - own[second])
    out = np.zeros((width, width))
    out[first, second] = out[second, first] = [int(c) / (2 * n * n) for c in cross]
    return out


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Fit on all vectors; None if there are none.

    Vectors that are null or empty or hold null or non-finite entries take no part, nor do those of another length
    than most have. Directions without variance give no component, so there may be fewer than ``components``.
    """
    rows = vectors.select(F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    common = (rows.select(F.size("vector").alias("width")).where("width > 0").groupBy("width").count()
              .orderBy(F.desc("count"), F.desc("width")).first())
    if common is None:
        return None
    width = common["width"]
    *sums, n = _totals(rows, width, width + 1, lambda x: np.append(_exact(x, len(x)).sum(axis=0), len(x)))
    if not n:
        return None
    near = [(2 * s + n) // (2 * n) for s in sums]
    left = np.array([s - n * m for s, m in zip(sums, near, strict=True)], object)
    near = np.array(near, np.int64)
    squares = _totals(rows, width, width * (width + 1) // 2, lambda x: pair_squares(x - near))
    covariance = covariances(n, left, squares)
    values, axes = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > LEAST_VARIANCE * max(values.max(), 0)]
    axes = axes[:, order]
    axes = axes * np.where(np.take_along_axis(axes, np.abs(axes).argmax(axis=0)[None], 0) < 0, -1, 1)
    return Whitening(n, near, left, axes / np.sqrt(values[order]), values[order] / np.trace(covariance) if len(order) else values[order])


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """Add deviation and whitened to all columns of ``vectors``; rows that could take no part in a fit are left out.

    deviation is the exact squared distance from the mean in steps, times n squared; null from 10^38 on. whitened has an entry for each
    component, largest variance first. Columns of these names are replaced.
    """
    handle = vectors.sparkSession.sparkContext.broadcast(model)
    vectors = vectors.drop(*({"deviation", "whitened"} - {vector}))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = handle.value
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(vector))
            steps, places = _steps(column.cast(pa.list_(pa.float64())), len(model.near))
            far = _exact(steps - model.near, model.n ** 2 * steps.shape[1] * 4)
            apart = far * model.n - (model.left if far.dtype == object else model.left.astype(np.int64))
            deviations = pa.array([Decimal(int(d)) if d < 10 ** 38 else None for d in (apart * apart).sum(axis=1)], pa.decimal128(38, 0))
            whitened = model.centred(steps) @ model.axes
            offsets = np.arange(len(whitened) + 1, dtype=np.int32) * whitened.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*batch.take(pa.array(places)).columns, deviations, pa.ListArray.from_arrays(offsets, whitened.ravel())],
                [*batch.schema.names, "deviation", "whitened"])

    return vectors.mapInArrow(apply, extended_schema(vectors, "deviation decimal(38,0), whitened array<double>"))


def identity_error(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity: the largest difference of an entry."""
    size = model.axes.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            steps, _ = _steps(batch.column(0), len(model.near))
            whitened = model.centred(steps) @ model.axes
            total += whitened.T @ whitened
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size), pa.int32()), pa.array(total.ravel())], ["place", "total"])

    rows = vectors.select(F.col(f"`{vector}`").cast("array<double>"))
    found = rows.mapInArrow(add, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).collect()
    covariance = np.zeros(size * size)
    for r in found:
        covariance[r["place"]] = r["total"] / model.n
    return float(np.abs(covariance.reshape(size, size) - np.eye(size)).max(initial=0))
