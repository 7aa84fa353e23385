"""Binary files of token ids: frequency-ranked ids in one to four bytes each.

Every file holds documents in ascending order of their key and stands on its own:

    magic, then counts as little-endian 64-bit integers: task, number in the task,
        documents, documents without a key (they come first), ids, distinct ids
    keys of the documents (64-bit) and their numbers of ids (64-bit)
    distinct ids by falling frequency (32-bit); an id's place in this list is its rank
    control bytes: two bits per id, its rank's length in bytes less one, four ids to a byte
    the ranks' bytes, low byte first

Control bytes lie apart from the data, so a table of 256 entries gives the lengths of
four ranks at a time and whole files decode with array operations.  Files are written
and read by Spark, so they can lie in any store it reaches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capacity_planner.llm.word_units import gather, text_slices, word_tokenizer
from capacity_planner.sources.tables import materialize

MAGIC = b"IDS1"
HEAD = len(MAGIC) + 6 * 8
#: A file is closed when it holds this many ids or more.
FILE_IDS = 4_000_000
#: Ids under this bound, as all tokenisers here have them, are counted and ranked in a plain table instead of by sorting.
DENSE_IDS = 1 << 24

#: Lengths in bytes of the four ranks that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def by_frequency(ids: np.ndarray) -> np.ndarray:
    """Distinct ids by falling frequency (ties: lower id first)."""
    if ids.max(initial=0) < DENSE_IDS:
        counts = np.bincount(ids)
        distinct = np.flatnonzero(counts)
        counts = counts[distinct]
    else:
        distinct, counts = np.unique(ids, return_counts=True)
    return distinct[np.argsort(-counts, kind="stable")].astype("<u4")


def compress(ids: np.ndarray, distinct: np.ndarray) -> bytes:
    """Control bytes and rank bytes of ids, which are ranked by their place in `distinct`."""
    if ids.max(initial=0) < DENSE_IDS:
        rank = np.zeros(int(distinct.max(initial=0)) + 1, dtype=np.uint32)
        rank[distinct] = np.arange(len(distinct))
        ranks = rank[ids]
    else:
        order = np.argsort(distinct)
        ranks = order[np.searchsorted(distinct[order], ids)].astype(np.uint32)
    lengths = 1 + sum((ranks >= 1 << bits).astype(np.int64) for bits in (8, 16, 24))
    codes = np.zeros(-(-len(ids) // 4) * 4, dtype=np.uint8)
    codes[: len(ids)] = lengths - 1
    control = np.bitwise_or.reduce(codes.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8), axis=1)
    starts = np.cumsum(lengths) - lengths
    data = np.zeros(int(lengths.sum()), dtype=np.uint8)
    for byte in range(4):
        own = lengths > byte
        data[starts[own] + byte] = ranks[own] >> 8 * byte & 255
    return control.astype(np.uint8).tobytes() + data.tobytes()


def expand(data: bytes, n_ids: int, n_distinct: int) -> np.ndarray:
    """The ids of a file, from its list of distinct ids on."""
    distinct = np.frombuffer(data, "<u4", n_distinct)
    control = np.frombuffer(data, np.uint8, -(-n_ids // 4), 4 * n_distinct)
    packed = np.frombuffer(data, np.uint8, offset=4 * n_distinct + len(control))
    lengths = LENGTHS[control].reshape(-1)[:n_ids]
    starts = np.cumsum(lengths) - lengths
    ranks = np.zeros(n_ids, dtype=np.int64)
    for byte in range(4):
        own = np.flatnonzero(lengths > byte)
        ranks[own] |= packed[starts[own] + byte].astype(np.int64) << 8 * byte
    return distinct[ranks]


def _file(task: int, number: int, keys: list[pa.Array], sizes: list[np.ndarray], ids: list[np.ndarray]) -> bytes:
    all_ids, all_keys = np.concatenate(ids), pa.concat_arrays(keys)
    distinct = by_frequency(all_ids)
    counts = (task, number, len(all_keys), all_keys.null_count, len(all_ids), len(distinct))
    head = np.array(counts, "<i8").tobytes() + pc.fill_null(all_keys, 0).to_numpy().astype("<i8").tobytes()
    return MAGIC + head + np.concatenate(sizes).astype("<i8").tobytes() + distinct.tobytes() + compress(all_ids, distinct)


def write_id_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, key: str = "doc_id", text: str = "text"
) -> None:
    """Tokenise documents and write their ids, each document's ended by `end_id`, as files under `path`.

    Documents go by ascending integer key, from file to file as well; those without a
    key come first.  Equal keys stay side by side, in any order.  A null text counts as
    empty: its end alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        keys, sizes, parts, held = [], [], [], 0
        for rows, texts in text_slices(batches, text):
            ids, offsets = word_tokenizer(tokenizer_path).tokenize(texts)
            keys.append(rows.column(key))
            sizes.append(np.diff(offsets) + 1)
            parts.append(np.insert(ids, offsets[1:], end_id))
            held += len(parts[-1])
            if held >= FILE_IDS:
                yield pa.RecordBatch.from_pydict({"file": pa.array([_file(task, number, keys, sizes, parts)], pa.binary())})
                keys, sizes, parts, held, number = [], [], [], 0, number + 1
        if keys:
            yield pa.RecordBatch.from_pydict({"file": pa.array([_file(task, number, keys, sizes, parts)], pa.binary())})

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col(key).cast("long").alias(key), text).repartitionByRange(n, key).sortWithinPartitions(key)
    files = ordered.mapInArrow(encode, "file binary").select(F.col("file").cast("string"))
    files.write.option("maxRecordsPerFile", 1).option("compression", "none").text(path)


def read_id_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per document of the files: key, `start` (ids before it), `n_tokens`, `ids_crc32` (32-bit little-endian ids)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                data = batch.column("content")[row].as_buffer()
                if bytes(data[:4]) != MAGIC:
                    continue  # a task without documents leaves an empty file
                task, number, n_docs, unnamed, n_ids, n_distinct = np.frombuffer(data, "<i8", 6, 4).tolist()
                keys = pa.array(np.frombuffer(data, "<i8", n_docs, HEAD), mask=np.arange(n_docs) < unnamed)
                sizes = np.frombuffer(data, "<i8", n_docs, HEAD + 8 * n_docs)
                ids = expand(data[HEAD + 16 * n_docs :], n_ids, n_distinct)
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - sizes, ends, strict=True)]
                columns = (np.full(n_docs, task), np.full(n_docs, number), keys, ends - sizes, sizes, sums)
                names = ["task", "number", "key", "within", "n_tokens", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    files = spark.read.format("binaryFile").load(path).select("content")
    schema = "task long, number long, key long, within long, n_tokens long, ids_crc32 long"
    rows = materialize(files.mapInArrow(decode, schema), "ids-read")
    sizes = rows.groupBy("task", "number").agg(F.sum("n_tokens").alias("n"))
    tasks = sizes.groupBy("task").agg(F.sum("n").alias("n"))
    earlier = (Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(Window.orderBy("task").rowsBetween(*earlier)), F.lit(0))
    in_task = F.coalesce(F.sum("n").over(Window.partitionBy("task").orderBy("number").rowsBetween(*earlier)), F.lit(0))
    starts = sizes.select("task", "number", in_task.alias("in_task")).join(tasks.select("task", before.alias("before")), "task")
    return rows.join(starts, ["task", "number"]).select(
        F.col("key").alias(key), (F.col("before") + F.col("in_task") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"
    )
