"""Near-duplicate vectors by int8 products with proven error bounds.

Every unit vector is stored as int8 steps of its own scale, together with the length of
what rounding took away.  For two vectors that gives an interval that holds their cosine
for certain, so products of whole int8 tiles settle almost all pairs, and only pairs whose
interval reaches over the threshold are computed again in double precision.  Tiles hold
vectors of one label; links are counted and joined inside a tile pair and never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capacity_planner.llm.components import components
from capacity_planner.llm.groups import grouped
from capacity_planner.sources.tables import materialize

#: Vectors in a tile, and pairs computed again at a time.
TILE = 2048
AGAIN = 20_000
#: Room for rounding in the bounds' own arithmetic.
MARGIN = 1e-6
STEPS = 127


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 steps, scale and rounding error (Euclidean) of unit vectors."""
    scales = np.abs(vectors).max(axis=1) / STEPS
    steps = np.rint(vectors / scales[:, None])
    return steps.astype(np.int8), scales, np.linalg.norm(vectors - steps * scales[:, None], axis=1)


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which unit vectors of a and b have a cosine of at least the threshold."""
    (steps_a, scales_a, errors_a), (steps_b, scales_b, errors_b) = quantise(a), quantise(b)
    kind = np.float32 if a.shape[1] * STEPS**2 < 2**24 else np.float64  # so that sums of products are exact
    about = (steps_a.astype(kind) @ steps_b.astype(kind).T) * scales_a[:, None] * scales_b
    # u.v - u'.v' = (u - u').v + u'.(v - v'), and u' is at most 1 + its error long
    error = errors_a[:, None] + (1 + errors_a[:, None]) * errors_b + MARGIN
    linked = about - error >= threshold
    rows, columns = np.nonzero((about + error >= threshold) & ~linked)
    for at in range(0, len(rows), AGAIN):
        i, j = rows[at : at + AGAIN], columns[at : at + AGAIN]
        linked[i, j] = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
    return linked


def _unit_vectors(vectors: DataFrame, key: str, label: str, vector: str) -> DataFrame:
    """Rows that can have links, with unit vectors in double precision as bytes, and their kind: label and dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            lists = rows.column(vector)
            values = pc.list_flatten(lists)
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            flat = pc.fill_null(values.cast(pa.float64()), float("nan")).to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes)
            found = []
            for start, end in zip((ends - sizes).tolist(), ends.tolist()):
                own = flat[start:end]
                most = np.abs(own).max(initial=0)
                if most > 0 and np.isfinite(most):
                    own = own / most  # so that squares neither vanish nor overflow
                    found.append((own / np.sqrt(own @ own)).tobytes())
                else:
                    found.append(None)
            units = pa.array(found, pa.binary())
            names = ["row", "id", "label", "size", "unit"]
            columns = [rows.column("row"), rows.column(key), rows.column(label), pa.array(sizes, pa.int32()), units]
            yield pa.RecordBatch.from_arrays(columns, names).filter(pc.is_valid(units))

    there = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select("row", key, label, vector)
    kind = there.select(F.col(label).alias("label")).schema["label"].dataType.simpleString()
    return there.mapInArrow(run, f"row long, id long, label {kind}, size int, unit binary")


def _join(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each of a and b reaches over the links between them."""
    top = np.iinfo(np.int64).max
    while True:
        next_a = np.minimum(a, np.where(linked, b, top).min(axis=1, initial=top))
        next_b = np.minimum(b, np.where(linked, next_a[:, None], top).min(axis=0, initial=top))
        if (next_a == a).all() and (next_b == b).all():
            return a, b
        a, b = next_a, next_b


def _compare(tiles: DataFrame, threshold: float) -> DataFrame:
    """For each pair of tiles and vector with links there: their number and the smallest id reached."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, "pair"):
            row, ids = group.column("row").to_numpy(), group.column("id").to_numpy()
            units = np.frombuffer(b"".join(group.column("unit").to_pylist()), np.float64).reshape(len(ids), -1)
            first = group.column("first").to_numpy(zero_copy_only=False)
            alone = bool(group.column("alone")[0].as_py())
            one, two = (np.arange(len(ids)),) * 2 if alone else (np.flatnonzero(first), np.flatnonzero(~first))
            if not len(one) or not len(two):
                continue
            linked = linked_pairs(units[one], units[two], threshold)
            if alone:
                np.fill_diagonal(linked, False)
            rows, columns = linked.any(axis=1), linked.any(axis=0)
            one, two, linked = one[rows], two[columns], linked[rows][:, columns]
            roots_one, roots_two = _join(linked, ids[one], ids[two])
            at, counts, roots = one, linked.sum(axis=1), roots_one
            if not alone:
                at, counts, roots = np.append(one, two), np.append(counts, linked.sum(axis=0)), np.append(roots, roots_two)
            yield pa.RecordBatch.from_pydict({"row": row[at], "n": counts.astype(np.int64), "id": ids[at], "root": roots})

    spread = tiles.repartition("pair").sortWithinPartitions("pair")
    return spread.mapInArrow(run, "row long, n long, id long, root long")


def vector_links(
    vectors: DataFrame, threshold: float = 0.98, key: str = "vec_id", label: str = "label", vector: str = "embedding"
) -> DataFrame:
    """Links between vectors of one label whose cosine is at least the threshold.

    One row per vector: key, `n_links`, `component_id` (the smallest key reachable over
    links, its own included) and `kept` (whether that is its own key).  Vectors that are
    null, zero or hold null or non-finite components, have no label or no key, or are the
    only ones of their dimension, link with nothing.  Rows that repeat a key count as
    vectors of their own and share a component.
    """
    rows = materialize(vectors.select(F.monotonically_increasing_id().alias("row"), key, label, vector), "vectors")
    units = materialize(_unit_vectors(rows, key, label, vector), "unit-vectors")
    sizes = units.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("tiles"))
    own = F.pmod(F.xxhash64("row"), F.col("tiles"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    dealt = units.join(sizes, ["label", "size"]).select("*", own.alias("own"), other.alias("other"))
    tiles = dealt.select(
        F.xxhash64("label", "size", F.least("own", "other"), F.greatest("own", "other")).alias("pair"),
        (F.col("own") < F.col("other")).alias("first"), (F.col("own") == F.col("other")).alias("same"), "row", "id", "unit",
    )
    found = materialize(_compare(tiles.withColumnRenamed("same", "alone"), threshold), "vector-links")
    roots = components(found.select("id", "root"))
    counts = found.groupBy("row").agg(F.sum("n").alias("n"))
    joined = rows.select("row", key).join(counts, "row", "left").join(roots, F.col(key) == roots.node, "left")
    component = F.coalesce("root", key)
    return joined.select(
        key, F.coalesce("n", F.lit(0)).alias("n_links"), component.cast("long").alias("component_id"),
        F.coalesce(component == F.col(key), F.lit(True)).alias("kept"),
    )
