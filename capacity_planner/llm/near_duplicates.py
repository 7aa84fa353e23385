"""Near-duplicate documents by circulant MinHash, confirmed on full shingle sets.

Two permutations make the whole signature: the first scatters a set's shingles over a
ring of 2**32 places, the second gives each place a rank, and the k-th value of the
signature is the lowest rank after moving the set k places along the ring.

Texts with equal sets are one class from the start, so thousands of exact copies cost as
much as one text.  Classes that agree in a band of the signature meet in a group: that of
the class which comes first, in a fixed random order, among those in the band's bucket.
Each group computes its intersections as products of small matrices and hands on only
links that connect classes, at most one per class.  Large groups are cut into tiles whose
pairs are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capacity_planner.llm.components import components
from capacity_planner.llm.groups import grouped
from capacity_planner.llm.shingles import mix, shingle_sets
from capacity_planner.llm.word_units import text_slices
from capacity_planner.sources.tables import materialize

#: At a similarity of 0.8, two sets agree in none of 32 bands of 5 values once in 300,000 cases.
BANDS, ROWS = 32, 5
#: Classes in a tile of a large group, and shared shingles multiplied at a time.
TILE = 512
COLUMNS = 8192


def _rank(place: np.ndarray) -> np.ndarray:
    """The second permutation: a one-to-one scattering of 32-bit values, changing its argument."""
    place ^= place >> np.uint32(16)
    place *= np.uint32(0x7FEB352D)
    place ^= place >> np.uint32(15)
    place *= np.uint32(0x846CA68B)
    place ^= place >> np.uint32(16)
    return place


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Circulant MinHash signatures of sets that aren't empty, one row each."""
    found = np.empty((len(sets), size), dtype=np.uint32)
    if sets:
        places = (mix(np.concatenate(sets)) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0, *map(len, sets[:-1])])
        for k in range(size):
            found[:, k] = np.minimum.reduceat(_rank(places + np.uint32(k)), starts)
    return found


def _band_keys(signature: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each signature; keys of different bands differ."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signature), 1))
    for row in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + signature[:, row :: ROWS].astype(np.uint64))
    return keys.astype(np.int64)


def _lists(values: np.ndarray, width: int) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, len(values) * width + 1, width, dtype=np.int32), pa.array(values.reshape(-1)))


def fingerprint_sets(docs: DataFrame, row: str, key: str, text: str, width: int) -> DataFrame:
    """One row per document: its number as `id`, `key`, `n_shingles`, the identity of its set in two numbers, and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, text):
            sets = shingle_sets(texts, width)
            full = [s for s in sets if len(s)]
            filled = np.array([len(s) > 0 for s in sets])
            identity, keys = np.zeros((2, len(sets)), dtype=np.int64), np.zeros((len(sets), BANDS), dtype=np.int64)
            if full:
                starts = np.cumsum([0, *map(len, full[:-1])])
                members = np.concatenate(full)
                identity[0, filled] = np.add.reduceat(mix(members), starts).astype(np.int64)
                identity[1, filled] = np.add.reduceat(mix(~members), starts).astype(np.int64)
                keys[filled] = _band_keys(signatures(full, BANDS * ROWS))
            columns = [pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, identity), _lists(keys, BANDS)]
            names = ["id", "key", "n_shingles", "set_a", "set_b", "bands"]
            yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("key"), *columns], names)

    schema = "id long, key long, n_shingles long, set_a long, set_b long, bands array<long>"
    return docs.select(F.col(row).alias("id"), F.col(key).cast("long").alias("key"), text).mapInArrow(run, schema)


def _set_table(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """Full shingle sets as 64-bit numbers in a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, text):
            sets = pa.array([s.tobytes() for s in shingle_sets(texts, width)], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column(key), sets], ["id", "shingles"])

    return docs.mapInArrow(run, "id long, shingles binary")


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Numbers of common members of all pairs of sets."""
    members, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1
    row, column = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), shared[place]
    own = counts[place] > 1
    row, column = row[own], column[own]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for low in range(0, int((counts > 1).sum()), COLUMNS):
        a, b = np.searchsorted(column, [low, low + COLUMNS])
        table = np.zeros((len(sets), COLUMNS if len(sets) > 64 else int(column[b - 1]) - low + 1), dtype=np.float32)
        table[row[a:b], column[a:b] - low] = 1
        common += table @ table.T
    return common.astype(np.int64)


def links_within(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same ids as all pairs with the similarity do, each to a smaller id."""
    sizes = np.array([len(s) for s in sets])
    common = intersections(sets)
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    root = ids.copy()
    while True:
        lower = np.where(linked, root, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
        lower = np.minimum(lower, root)
        if (lower == root).all():
            break
        root = lower
    own = root != ids
    return ids[own], root[own]


def _confirm(groups: DataFrame, percent: int) -> DataFrame:
    """Connecting links of all groups; groups: `tiles`, `id`, `shingles`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, "tiles"):
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for chunk in group.column("shingles").chunks for x in chunk]
            if len(sets) > 1:
                node, root = links_within(group.column("id").to_numpy(), sets, percent)
                if len(node):
                    yield pa.RecordBatch.from_pydict({"node": node, "root": root})

    return groups.repartition("tiles").sortWithinPartitions("tiles").mapInArrow(run, "node long, root long")


def near_duplicates(
    docs: DataFrame, percent: int = 80, width: int = 5, key: str = "doc_id", text: str = "text", row: str | None = None
) -> DataFrame:
    """Components of documents whose sets of word shingles are at least `percent` % similar.

    One row per document: key, `n_shingles`, `component_id` (the smallest key reachable
    over links, its own included) and `kept`, which is true for one document of each
    component: the one with that key.  A null or wordless text has an empty set and no
    links.  Rows that repeat a key, or have none, are documents of their own; among those
    with the smallest key the first is kept.

    `row` names a column of stored, distinct whole numbers of the rows, which the result
    then has as well.  Without it, the texts are numbered in a copy.
    """
    own_row = row or "__row"
    if row is None:
        docs = materialize(docs.select(F.monotonically_increasing_id().alias(own_row), key, text), "numbered")
    found = materialize(fingerprint_sets(docs, own_row, key, text, width), "fingerprints")
    named = found.where("n_shingles > 0")
    same = ["n_shingles", "set_a", "set_b"]
    classes = named.groupBy(*same).agg(F.min("id").alias("first"))
    copies = named.select("id", *same).join(classes, same).where("id != first").select("id", "first")
    firsts = named.join(classes.select(F.col("first").alias("id"), *same), ["id", *same]).select("id", F.explode("bands").alias("band"))
    order = F.struct(F.xxhash64("id").alias("place"), "id")
    buckets = firsts.groupBy("band").agg(F.min(order).alias("hub"), F.min("id").alias("low"), F.max("id").alias("high"))
    buckets = buckets.where("low != high").select("band", F.col("hub.id").alias("hub"))
    members = materialize(firsts.join(buckets, "band").select("hub", "id").distinct(), "groups")
    # nothing bounds the number of these ids, so they are never broadcast
    wanted = members.select("id").distinct().hint("merge")
    texts = docs.select(F.col(own_row).alias("id"), text).join(wanted, "id", "left_semi")
    sets = materialize(_set_table(texts, "id", text, width), "shingle-sets")
    sizes = members.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("tiles"))
    own = F.pmod(F.xxhash64("id"), F.col("tiles"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    tiled = members.join(sizes, "hub").select("hub", "id", own.alias("own"), other.alias("other"))
    tiled = tiled.select("id", F.xxhash64("hub", F.least("own", "other"), F.greatest("own", "other")).alias("tiles"))
    links = _confirm(tiled.join(sets, "id"), percent)
    roots = components(links.union(copies))
    placed = found.select("id", "key", "n_shingles").join(roots, found.id == roots.node, "left")
    placed = materialize(placed.select("id", "key", "n_shingles", F.coalesce("root", "id").alias("root")), "components")
    first = F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "id")).alias("first")
    joined = placed.join(placed.groupBy("root").agg(first), "root")
    return joined.select(
        *([F.col("id").alias(row)] if row else []), F.col("key").alias(key), "n_shingles",
        F.col("first.key").alias("component_id"), (F.col("first.id") == F.col("id")).alias("kept"),
    )
