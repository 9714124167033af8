"""Whitening of embeddings: projections on their main directions, scaled to variance one.

Entries are first rounded down to multiples of ``1 / steps``, so that counts and sums are exact whatever
the order in which Spark adds them. The directions are fitted to the distinct vectors, so copies of one
vector don't weigh more.

The covariance matrix is never formed from the data, as that would square the rounding errors. Each
task reduces its centred rows to a triangular matrix by QR, block by block, and these are stacked and
reduced again in groups until one is left: its size depends on the number of dimensions only. The singular
values and right vectors of that matrix (:mod:`cadenza.llm.singular`) are the directions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from cadenza.llm.frames import append_columns
from cadenza.llm.singular import right_vectors
from cadenza.session import reliable_checkpoint

STEPS = 256
#: Triangular matrices that one task stacks.
FAN_IN = 16
#: Rows that a QR takes in at a time.
BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening.

    ``count`` distinct vectors have the exact ``sums`` per dimension. ``directions`` are unit columns by
    falling ``variances``; ``total`` is the variance of all dimensions together. ``error`` is the largest deviation of
    the whitened vectors' covariance from the identity matrix.
    """

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float
    error: float

    def project(self, levels: np.ndarray) -> np.ndarray:
        """Whitened rows of a matrix of rounded vectors."""
        return (levels - self.sums / self.count) @ (self.directions / np.sqrt(self.variances))


def rounded_vectors(df: DataFrame, vector: str, levels: str = "levels", steps: int = STEPS) -> DataFrame:
    """The rows with a usable vector, which ``levels`` gives in whole steps.

    Null and empty vectors, those with null or non-finite entries, and those that have another length than most
    are left out. Among equally frequent lengths the largest counts.
    """
    entry = F.transform(F.col(vector), lambda c: c.cast("double"))
    usable = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    good = df.filter(F.coalesce(usable & (F.size(vector) > 0), F.lit(False)))
    sizes = good.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).limit(1).collect()
    length = sizes[0].n if sizes else 0
    return (good.filter(F.size(vector) == length)
            .withColumn(levels, F.transform(entry, lambda c: F.floor(c * F.lit(float(steps))))))


def _matrices(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[np.ndarray]:
    """The vectors of a list column, a block of rows at a time."""
    for batch in batches:
        rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
        for start in range(0, len(rows), BLOCK_ROWS):
            yield rows[start:start + BLOCK_ROWS]


def _per_task(fit: DataFrame, dims: int, start: np.ndarray, add: Callable[[np.ndarray, np.ndarray], np.ndarray],
              kind: str) -> DataFrame:
    """One matrix per task, folded over its blocks: rows ``part, row, cells``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = start
        for block in _matrices(batches, dims):
            total = add(total, block)
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict({"part": np.full(len(total), part), "row": np.arange(len(total)),
                                          "cells": list(total)})

    return fit.mapInArrow(run, f"part long, row long, cells array<{kind}>")


def _summed(parts: DataFrame) -> np.ndarray:
    """The sum of all tasks' matrices, added by Spark; as large as one of them."""
    cells = parts.select("row", F.posexplode("cells").alias("column", "cell"))
    rows = cells.groupBy("row", "column").agg(F.sum("cell").alias("cell")).orderBy("row", "column").collect()
    width = max((r.column for r in rows), default=-1) + 1
    return np.array([r.cell for r in rows]).reshape(-1, max(width, 1))


def _triangle(fit: DataFrame, dims: int, mean: np.ndarray) -> np.ndarray:
    """R of the QR decomposition of all centred vectors."""

    def stack(upper: np.ndarray, block: np.ndarray) -> np.ndarray:
        return np.linalg.qr(np.vstack([upper, block]), mode="r")

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        upper = np.zeros((0, dims))
        for batch in table.select(["cells"]).to_batches():
            for block in _matrices(iter([batch]), dims):
                upper = stack(upper, block)
        return pa.table({"part": np.full(len(upper), key[0].as_py()), "row": np.arange(len(upper)), "cells": list(upper)})

    parts = _per_task(fit, dims, np.zeros((0, dims)), lambda upper, block: stack(upper, block - mean), "double")
    while True:
        parts = reliable_checkpoint(parts, "triangles")
        if parts.select("part").distinct().count() <= 1:
            break
        grouped = parts.withColumn("part", F.floor(F.col("part") / FAN_IN)).groupBy("part")
        parts = grouped.applyInArrow(merge, parts.schema)
    upper = np.array([r.cells for r in parts.orderBy("row").collect()]).reshape(-1, dims)
    return np.vstack([upper, np.zeros((max(0, dims - len(upper)), dims))])


def fit_whitening(vectors: DataFrame, levels: str = "levels", components: int | None = None) -> Whitening | None:
    """Fit directions to the distinct rows of :func:`rounded_vectors`; None for an empty table.

    Takes the ``components`` directions of largest variance, or all. Directions without variance are left out, so
    there may be fewer.
    """
    fit = reliable_checkpoint(vectors.select(levels).distinct(), "vectors")
    count = fit.count()
    if not count:
        return None
    dims = fit.select(F.size(levels)).first()[0]
    sums = _summed(_per_task(fit, dims, np.zeros((1, dims), np.int64), lambda total, x: total + x.sum(axis=0), "long"))[0]
    values, directions = right_vectors(_triangle(fit, dims, sums / count), dims if components is None else components)
    found = directions.shape[1]
    model = Whitening(count, sums, directions, values[:found] / count, float(values.sum()) / count, 0.0)
    if not found:
        return model

    def squares(total: np.ndarray, block: np.ndarray) -> np.ndarray:
        white = model.project(block)
        return total + white.T @ white

    covariance = _summed(_per_task(fit, dims, np.zeros((found, found)), squares, "double")) / count
    return Whitening(model.count, sums, directions, model.variances, model.total,
                     float(np.abs(covariance - np.eye(found)).max()))


def whiten(vectors: DataFrame, model: Whitening, levels: str = "levels", whitened: str = "whitened") -> DataFrame:
    """Add each vector's whitened coordinates, one per direction of the model, as an array.

    A column that has the name already is replaced.
    """
    dims = len(model.sums)

    def project(column: pa.Array) -> list[pa.Array]:
        white = model.project(column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims))
        ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
        return [pa.ListArray.from_arrays(ends, pa.array(white.ravel()))]

    return append_columns(vectors, levels, [StructField(whitened, ArrayType(DoubleType()))], lambda: project)
