"""Whitened embeddings: uncorrelated components of unit variance.

Entries become whole numbers, so counts, sums and centred vectors are exact. The
centred scatter is summed over all vectors by Spark; only this matrix, whose size
depends on the length of a vector alone, reaches the driver. There a pivoted Cholesky
factor is taken of it, and one-sided Jacobi rotations make the columns of the factor
orthogonal: their squared norms are the eigenvalues of the covariance, and the
normalised columns its components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, SHIFT = 64, 1_000_000
#: Whole numbers from here on do not fit a long.
_TOO_LARGE = 2.0**62
_LOW = (1 << 32) - 1


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with L @ L.T equal to a positive semidefinite `matrix`, one column per rank.

    Its columns come in the order of the pivots, the largest first. It ends where the rest is rounding error.
    """
    rest = np.diag(matrix).astype(float)
    least = rest.max(initial=0) * len(matrix) * np.finfo(float).eps
    factor = np.zeros((len(matrix), 0))
    while factor.shape[1] < len(matrix) and rest.max() > least:
        pivot = int(np.argmax(rest))
        column = (matrix[:, pivot] - factor @ factor[pivot]) / np.sqrt(rest[pivot])
        column[rest == 0] = 0  # rows that earlier pivots explain
        factor = np.column_stack([factor, column])
        rest = np.maximum(rest - column**2, 0)
        rest[pivot] = 0
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal (one-sided Jacobi).

    In each round every column is in one pair, so that a round's rotations are made together.
    """
    columns = np.column_stack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    n = columns.shape[1]
    seats, rotated = np.arange(n), n > 1
    while rotated:
        rotated = False
        for _ in range(n - 1):
            one, other = seats[:n // 2], seats[n // 2:][::-1]
            a, b = columns[:, one], columns[:, other]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            skew = np.abs(ab) > len(factor) * np.finfo(float).eps * np.sqrt(aa * bb)
            if skew.any():
                rotated = True
                ratio = (bb - aa) / np.where(skew, 2 * ab, 1)
                tangent = np.where(skew, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
                cosine = 1 / np.hypot(1, tangent)
                columns[:, one] = cosine * (a - tangent * b)
                columns[:, other] = cosine * (b + tangent * a)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
    return columns[:, :factor.shape[1]]


@dataclass(frozen=True)
class Whitening:
    """What turns the vectors of one length into components; `explained` is each one's share of the variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    values: np.ndarray
    explained: np.ndarray

    @classmethod
    def of(cls, n: int, sums: list[int], covariance: np.ndarray, most: int) -> Whitening:
        columns = orthogonal_columns(pivoted_cholesky(covariance))
        values = (columns**2).sum(0)
        order = [i for i in np.argsort(-values, kind="stable") if values[i] > 0][:most]
        return cls(n, sums, columns[:, order] / np.sqrt(values[order]), values[order], values[order] / np.trace(covariance))

    def apply(self, whole: np.ndarray) -> np.ndarray:
        return _centred(whole, self.n, self.sums)[0] / self.n @ self.components / np.sqrt(self.values)


def _centred(whole: np.ndarray, n: int, sums: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """n times each vector minus the sums, as double and as long. Longs that would not fit are off."""
    near = (whole - np.array([s / n for s in sums])) * n
    wrapped = np.array([(s + 2**63) % 2**64 - 2**63 for s in sums], np.int64)
    exact = whole * np.int64(n) - wrapped  # right whenever the result fits, as overflows cancel out
    return np.where(np.abs(near) < _TOO_LARGE, exact, near), exact


def _deviations(whole: np.ndarray, model: Whitening) -> pa.Array:
    near, exact = _centred(whole, model.n, model.sums)
    fits = (near**2).sum(1) < _TOO_LARGE
    return pa.array((exact**2).sum(1), mask=~fits)


def _by_length(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length of usable vectors: the length, their positions and their whole numbers."""
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        entries = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
        with np.errstate(over="ignore", invalid="ignore"):
            whole = np.floor(entries * SCALE)
            usable = (np.abs(whole) < _TOO_LARGE).all(axis=1)
        if usable.any():
            yield int(size), rows[usable], whole[usable].astype(np.int64) + SHIFT


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact sums of a task's vectors, the upper and lower halves of the entries apart."""
    totals: dict[int, list] = {}
    for batch in batches:
        for size, _, whole in _by_length(batch.column(0)):
            n, high, low = totals.get(size, (0, 0, 0))
            totals[size] = [n + len(whole), high + (whole >> 32).sum(0), low + (whole & _LOW).sum(0)]
    for size, (n, high, low) in totals.items():
        yield pa.RecordBatch.from_pydict({"size": [size] * size, "dim": np.arange(size), "n": [n] * size, "high": high, "low": low})


def _scatter(models: dict[int, tuple[int, list[int]]]) -> Callable:
    """A task's sum of the outer products of centred vectors, in cells on and above the diagonal."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, whole in _by_length(batch.column(0)):
                rows = _centred(whole, *models[size])[0] / models[size][0]
                totals[size] = totals.get(size, 0) + rows.T @ rows
        for size, cells in totals.items():
            one, other = np.triu_indices(size)
            yield pa.RecordBatch.from_pydict({"size": np.full(len(one), size), "one": one, "other": other, "value": cells[one, other]})
    return run


def _spread(models: dict[int, Whitening]) -> Callable:
    """The same of whitened vectors, with their number and sums; centred within batches, which are then merged."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, tuple] = {}
        share = TaskContext.get().partitionId() % 64
        for batch in batches:
            for size, _, whole in _by_length(batch.column(0)):
                rows = models[size].apply(whole)
                mean = rows.mean(0)
                totals[size] = _merge(totals.get(size), (len(rows), mean, (rows - mean).T @ (rows - mean)))
        for size, (n, mean, cells) in totals.items():
            yield pa.RecordBatch.from_pydict({"size": [size], "share": [share], "n": [n], "mean": [mean], "cells": [cells.ravel()]})
    return run


def _merge(one: tuple | None, other: tuple) -> tuple:
    """Join the number, mean and centred scatter of two sets of rows."""
    if one is None:
        return other
    n, gap = one[0] + other[0], other[1] - one[1]
    return n, one[1] + gap * (other[0] / n), one[2] + other[2] + np.outer(gap, gap) * (one[0] * other[0] / n)


def _merge_groups(rows: pa.Table) -> pa.Table:
    total = None
    for row in rows.to_pylist():
        width = len(row["mean"])
        total = _merge(total, (row["n"], np.array(row["mean"]), np.array(row["cells"]).reshape(width, width)))
    return pa.table({"size": rows.column("size")[:1], "share": rows.column("share")[:1], "n": [total[0]], "mean": [total[1]], "cells": [total[2].ravel()]})


def fit(vectors: DataFrame, most: int) -> tuple[dict[int, Whitening], dict[int, float]]:
    """For each length of vectors, what whitens them, and the largest error of the whitened
    vectors' covariance, measured on all of them. `vectors` has one column."""
    summed = (vectors.mapInArrow(_sums, "size long, dim long, n long, high long, low long").groupBy("size", "dim")
              .agg(F.sum("n").alias("n"), *[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")]))
    sums: dict[int, tuple[int, list[int]]] = {}
    for r in sorted(summed.collect()):
        sums.setdefault(r["size"], (r["n"], []))[1].append((int(r["high"]) << 32) + int(r["low"]))
    cells = vectors.mapInArrow(_scatter(sums), "size long, one long, other long, value double")
    scatter = {size: np.zeros((size, size)) for size in sums}
    for size, one, other, value in cells.groupBy("size", "one", "other").agg(F.sum("value")).toLocalIterator():
        scatter[size][one, other] = scatter[size][other, one] = value
    models = {size: Whitening.of(n, s, scatter[size] / n, most) for size, (n, s) in sums.items()}
    parts = vectors.mapInArrow(_spread(models), "size long, share long, n long, mean array<double>, cells array<double>")
    for keys in (["size", "share"], ["size"]):  # no task merges the parts of all tasks
        parts = parts.groupBy(*keys).applyInArrow(_merge_groups, parts.schema)
    errors = {r["size"]: float(np.abs(np.array(r["cells"]) / r["n"] - np.eye(len(r["mean"])).ravel()).max(initial=0))
              for r in parts.collect()}
    return models, errors


def whiten(vectors: DataFrame, most: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project every vector on the principal components of all, scaled to unit variance.

    An entry c counts as floor(64 * c) + 1,000,000. Returns up to `most` rows per vector,
    one for each `component` (from 1, by falling variance): `id_col`, `component`, `n` (number
    of vectors), `deviation` (squared distance from the mean, times n squared; exact, and null
    where it doesn't fit a long), `whitened`, `explained` (the component's share of the
    variance) and `identity_error` (largest error of the whitened vectors' covariance).

    Vectors that are null or empty, or hold null or non-finite entries or such beyond the range
    of a long, are left out. Vectors of different lengths are whitened apart. Components
    without variance are left out, so equal vectors, or a single one, give no rows. Repeated
    rows count, and are returned, each time. Other columns are ignored.
    """
    entries = F.col(vector_col).cast("array<double>")
    usable = F.forall(entries, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(id_col, entries.alias("vector")).where(usable)
    models, errors = fit(rows.select("vector"), most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, places, whole in _by_length(batch.column(1)):
                model = models[size]
                width, count = len(model.values), len(whole)
                each = pa.array(np.repeat(np.arange(count), width))
                yield pa.RecordBatch.from_pydict({
                    id_col: batch.column(0).take(pa.array(places)).take(each),
                    "component": pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), count)),
                    "n": pa.array(np.full(count * width, model.n)), "deviation": _deviations(whole, model).take(each),
                    "whitened": pa.array(model.apply(whole).ravel()), "explained": pa.array(np.tile(model.explained, count)),
                    "identity_error": pa.array(np.full(count * width, errors[size]))})

    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, component int, n long, deviation long, "
                                "whitened double, explained double, identity_error double")
