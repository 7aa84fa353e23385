"""Whitening of embeddings: projections on the main directions, each with a variance of one.

Entries are first rounded down to whole steps, so equal vectors are found for certain and
sums are exact.  Mean and covariance are taken over the distinct vectors: Spark sums small
matrices of all tasks cell by cell, and only one matrix of the vectors' dimension reaches
the driver, where spectral divide and conquer takes it apart.  The directions are then
broadcast and applied to every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capacity_planner.llm.spectral import EPS, components
from capacity_planner.sources.tables import materialize

#: Steps per unit, the largest number of steps that an entry counts as, and rows multiplied at a time.
STEPS = 256
MOST_STEPS = 2.0**40
ROWS = 8192


class Whitening(NamedTuple):
    """Fitted directions: distinct vectors, their sums by dimension, and a column for each component."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray


def _matrix(steps: pa.Array) -> np.ndarray:
    """Binary rows of equal length as a matrix of whole numbers."""
    return np.frombuffer(b"".join(steps.to_pylist()), "<i8").reshape(len(steps), -1)


def in_steps(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Key, `size` and `steps` (64-bit whole numbers) of all vectors without null or non-finite entries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            rows = rows.filter(pc.is_valid(rows.column(vector)))
            lists = rows.column(vector)
            sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            flat = pc.fill_null(pc.list_flatten(lists).cast(pa.float64()), float("nan")).to_numpy(zero_copy_only=False)
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])
            ends = np.cumsum(sizes, dtype=np.int64)
            fine = bad[ends] == bad[ends - sizes]
            whole = np.clip(np.floor(np.where(np.isfinite(flat), flat, 0) * STEPS), -MOST_STEPS, MOST_STEPS).astype("<i8")
            steps = [whole[a:b].tobytes() for a, b in zip(ends - sizes, ends, strict=True)]
            columns = [rows.column(key), pa.array(sizes, pa.int32()), pa.array(steps, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [key, "size", "steps"]).filter(pa.array(fine))

    there = vectors.select(key, vector)
    return there.mapInArrow(run, there.select(key).schema.add("size", "integer").add("steps", "binary"))


def _summed(table: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all rows of a table of steps of what `of` makes of each block; the result's size depends on no row count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                total = total + of(_matrix(batch.column("steps").slice(at, ROWS)))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.reshape(-1)})

    cells = table.select("steps").mapInArrow(run, f"cell long, value {kind}")
    exact = "decimal(38,0)" if kind == "long" else kind
    rows = cells.groupBy("cell").agg(F.sum(F.col("value").cast(exact)).alias("value")).orderBy("cell").collect()
    return np.array([int(r.value) if kind == "long" else r.value for r in rows])


def _moved(steps: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n * x - S, exactly; Python's whole numbers take over where 64 bits may not do."""
    fits = float(n) * np.abs(steps).max(initial=0) + np.abs(sums).max(initial=0) < 2**62
    return n * steps - sums.astype(np.int64) if fits else n * steps.astype(object) - sums


def _deviation(moved: np.ndarray) -> list[int | None]:
    """Sum of squares of each row; null where it passes 64 bits."""
    if moved.dtype != object and np.abs(moved).max(initial=0) ** 2.0 * moved.shape[1] < 2**62:
        return (moved**2).sum(axis=1).tolist()
    return [v if v < 2**63 else None for v in (sum(int(x) ** 2 for x in row) for row in moved)]


def _products(rows: np.ndarray) -> np.ndarray:
    return rows.T @ rows


def fit(distinct: DataFrame, most: int) -> Whitening:
    """Mean, and up to `most` directions scaled to a variance of one, of a table of distinct vectors in `steps`."""
    n = distinct.count()
    sums = _summed(distinct, lambda x: x.sum(axis=0), "long")
    size = len(sums)
    if not size:
        return Whitening(n, sums, np.zeros((0, 0)), np.zeros(0))
    cells = _summed(distinct, lambda x: _products(_moved(x, n, sums).astype(float) / n), "double")
    covariance = cells.reshape(size, size) / n
    values, vectors = components(covariance)
    values, vectors, total = values[:most], vectors[:, :most], np.trace(covariance)
    flat = values <= size * EPS * total  # no variance, so no scale
    scale = np.where(flat, np.nan, np.sqrt(np.where(flat, 1, values)))
    return Whitening(n, sums, vectors / scale, values / total if total else np.full(len(values), np.nan))


def whiten(vectors: DataFrame, most: int = 4, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The first components of every vector, whitened; one row per vector and component.

    Columns: key, `component` (from 1, by falling variance), `n` (distinct vectors),
    `deviation` (squared distance from the mean in steps, times n squared; null where it
    passes 64 bits), `whitened`, `explained` (the component's part of all variance) and
    `identity_error` (how far the covariance of all whitened distinct vectors is from the
    identity, at most, measured on them).

    Vectors that are null or hold null or non-finite entries are left out, and so are those
    whose dimension isn't the most frequent one (ties: the larger).  Components without any
    variance have a null `whitened`.  Repeated rows and keys each get their own rows.
    """
    rows = materialize(in_steps(vectors, key, vector), "vector-steps")
    common = rows.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.col("size") == (common.size if common else 0))
    distinct = materialize(rows.groupBy("steps").agg(F.lit(1).alias("one")).select("steps"), "distinct-vectors")
    fitted = fit(distinct, most)
    n, sums, directions, explained = fitted
    model = vectors.sparkSession.sparkContext.broadcast(fitted)
    there = np.isfinite(directions).all(axis=0) if len(directions) else np.zeros(0, dtype=bool)

    def project(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        moved = _moved(steps, model.value.n, model.value.sums)
        return moved, moved.astype(float) / model.value.n @ model.value.directions

    error = None
    if there.any():
        def with_one(steps: np.ndarray) -> np.ndarray:
            white = project(steps)[1][:, there]
            return _products(np.hstack([white, np.ones((len(white), 1))]))

        width = int(there.sum())
        products = _summed(distinct, with_one, "double").reshape(width + 1, width + 1) / n
        mean = products[:width, width]
        error = float(np.abs(products[:width, :width] - np.outer(mean, mean) - np.eye(width)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = model.value.directions.shape[1]
        for batch in batches:
            for part in (batch.slice(at, ROWS) for at in range(0, len(batch), ROWS) if width):
                moved, white = project(_matrix(part.column("steps")))
                owner = pa.array(np.repeat(np.arange(len(part)), width))
                columns = [
                    part.column(key).take(owner), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(part))),
                    pa.array(_deviation(moved), pa.int64()).take(owner), pa.array(white.reshape(-1), from_pandas=True),
                    pa.array(np.tile(model.value.explained, len(part)), from_pandas=True),
                ]
                yield pa.RecordBatch.from_arrays(columns, [key, "component", "deviation", "whitened", "explained"])

    schema = rows.select(key).schema.add("component", "integer").add("deviation", "long")
    found = rows.select(key, "steps").mapInArrow(run, schema.add("whitened", "double").add("explained", "double"))
    return found.select(
        key, "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(error).cast("double").alias("identity_error"),
    )
