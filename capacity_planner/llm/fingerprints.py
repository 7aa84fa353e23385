"""Compact text fingerprints by one-permutation MinHash.

Each text's overlapping runs of eight bytes are hashed once.  The hash's top bits choose a
bin, the bin keeps its lowest hash, and an empty bin borrows from a full one that a fixed
random sequence of bins finds first (optimal densification).  Only the low bits of each bin
are stored; the share of bins that agree by chance is taken off when two are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capacity_planner.llm.shingles import mix
from capacity_planner.llm.word_units import text_slices
from capacity_planner.sources.tables import materialize

RUN = 8
BINS, BITS = 256, 4
CHUNK = 1 << 20
EMPTY = np.uint64(2**64 - 1)
SCHEMA = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _bins(text: str) -> np.ndarray:
    """Lowest hash of each bin; a text of fewer than eight bytes is one run, filled up with zeros."""
    data, lowest = text.encode("utf-8", "replace"), np.full(BINS, EMPTY)
    if data:
        data = data.ljust(RUN, b"\0")
        for at in range(0, len(data) - RUN + 1, CHUNK):
            n = min(CHUNK, len(data) - RUN + 1 - at)
            hashes = mix(np.ndarray((n,), "<u8", data, at, (1,)).astype(np.uint64))
            np.minimum.at(lowest, hashes >> np.uint64(56), hashes)
    return lowest


def fingerprints(texts: list[str]) -> np.ndarray:
    """Low bits of the bins of each text, one row each; all zero for an empty text."""
    lowest = np.array([_bins(t) for t in texts], dtype=np.uint64).reshape(-1, BINS)
    full = lowest != EMPTY
    some = full.any(axis=1)
    rows, bins = np.nonzero(~full & some[:, None])
    step = 1
    while len(rows):
        tried = (mix(bins.astype(np.uint64) * np.uint64(0x10001) + np.uint64(step << 32)) % np.uint64(BINS)).astype(np.int64)
        found = full[rows, tried]
        lowest[rows[found], bins[found]] = lowest[rows[found], tried[found]]
        rows, bins, step = rows[~found], bins[~found], step + 1
    return np.where(some[:, None], mix(lowest) & np.uint64(2**BITS - 1), 0).astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common runs from two arrays of fingerprints, without agreement by chance."""
    chance = 1 / 2**BITS
    return np.clip(((a == b).mean(axis=1) - chance) / (1 - chance), 0, 1)


def packed(prints: np.ndarray) -> list[str]:
    """Two bins to a byte, in hexadecimal digits."""
    return [row.tobytes().hex() for row in prints[:, ::2] << BITS | prints[:, 1::2]]


def _compared(texts: list[str], following: str) -> list[pa.Array]:
    """Columns of SCHEMA for texts in their order, with the text after the last."""
    after = [*texts[1:], following]
    edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, after, strict=True)]
    prints, changed = fingerprints([*texts, following]), fingerprints(edited)
    own, full = prints[:-1], np.array([bool(t) for t in [*texts, following]])
    filled = np.array([bool(t) for t in edited], dtype=bool)
    return [
        pa.array([len(t) for t in texts], pa.int64()),
        pa.array([hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in edited], pa.string()),
        pa.array(packed(own), pa.string()),
        pa.array(packed(changed), pa.string()),
        pa.array(np.where(full[:-1] == filled, likeness(own, changed), 0.0)),
        pa.array(np.where(full[:-1] == full[1:], likeness(own, prints[1:]), 0.0)),
    ]


NAMES = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def compare_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy that ends with the start of the next text.

    Documents follow each other by ascending key, those without a key first, and the
    first one follows the last; equal keys stand in any order.  The second half of a text
    (rounded down) is replaced by as many characters of the next text, or all it has.
    A null text counts as empty; an empty text is like other empty texts only.

    Every task compares the documents of one range of keys.  It hands on its first and its
    last text, and those, two per task, meet in a second small step.
    """
    first, last, done = 1, 2, 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held = TaskContext.get().partitionId(), None

        def edge(keys: pa.Array, text: str, role: int) -> pa.RecordBatch:
            nothing = [pa.nulls(1, field.type) for field in results]
            return pa.RecordBatch.from_arrays([keys, pa.array([task]), pa.array([role]), pa.array([text]), *nothing], names)

        results = _compared([""], "")
        names = [key, "task", "role", "edge", *NAMES]
        for rows, part in text_slices(batches, text):
            keys, texts = rows.column(key), part.to_pylist()
            if held is None:
                yield edge(keys[:1], texts[0], first)
            else:
                keys, texts = pa.concat_arrays([held[0], keys]), [held[1], *texts]
            held = keys[-1:], texts[-1]
            if len(texts) > 1:
                n = len(texts) - 1
                fixed = [keys[:-1], pa.array(np.full(n, task)), pa.array(np.full(n, done)), pa.nulls(n, pa.string())]
                yield pa.RecordBatch.from_arrays([*fixed, *_compared(texts[:-1], texts[-1])], names)
        if held:
            yield edge(*held, last)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for i in range(len(rows)):
                columns = _compared([rows.column("edge")[i].as_py()], rows.column("next")[i].as_py())
                yield pa.RecordBatch.from_arrays([rows.column(key)[i : i + 1], *columns], [key, *NAMES])

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.select(key).schema[key].dataType.simpleString()
    ordered = docs.select(key, text).repartitionByRange(n, key).sortWithinPartitions(key)
    found = materialize(ordered.mapInArrow(run, f"`{key}` {kind}, task long, role long, edge string, {SCHEMA}"), "fingerprints")
    tasks = found.where(F.col("role") == first).select("task")
    in_order = Window.orderBy("task")
    turn = tasks.select("task", F.lead("task").over(in_order).alias("then"), F.min("task").over(Window.partitionBy()).alias("start"))
    turn = turn.select("task", F.coalesce("then", "start").alias("then"))
    heads = found.where(F.col("role") == first).select(F.col("task").alias("then"), F.col("edge").alias("next"))
    open_ends = found.where(F.col("role") == last).select(key, "task", "edge").join(turn, "task").join(heads, "then")
    ends = open_ends.select(key, "edge", "next").mapInArrow(finish, f"`{key}` {kind}, {SCHEMA}")
    return found.where(F.col("role") == done).select(key, *NAMES).unionByName(ends)
