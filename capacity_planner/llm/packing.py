"""Pack tokenised documents into sequences of fixed length with minimum bin slack.

For one bin after another, a subset-sum table kept as the bits of an integer finds the
fullest combination of the lengths still available.  Pieces of equal length are
interchangeable, so the search runs over the histogram of lengths, which never has more
entries than a sequence has tokens, and a combination is used as often as its lengths
allow.  Spark then deals the pieces out to the places of the plan by their rank among
the pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capacity_planner.llm.word_units import text_slices, word_tokenizer
from capacity_planner.sources.tables import materialize


class Places(NamedTuple):
    """Places for pieces of one length, by their rank: `each` in a bin, in bins one after another."""

    length: int
    first_rank: int
    each: int
    first_bin: int
    offset: int


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill `room` best; counts: pieces at hand, longest lengths first."""
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length, count in counts.items():
        left, part = min(count, room // length), 1
        while left and not reach >> room:
            take = min(part, left)
            more = (reach | reach << take * length) & mask
            if more != reach:
                steps.append((length, take, reach))
                reach = more
            left, part = left - take, part * 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= take * length
    return chosen


def plan_bins(histogram: dict[int, int], capacity: int) -> list[Places]:
    """Places for all pieces of a histogram of lengths; each bin gets the longest piece left, then the fullest rest."""
    counts = dict(sorted(((k, v) for k, v in histogram.items() if v), reverse=True))
    dealt = dict.fromkeys(counts, 0)
    places, first_bin = [], 0
    while counts:
        longest = next(iter(counts))
        counts[longest] -= 1
        chosen = fullest({k: v for k, v in counts.items() if v}, capacity - longest)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(counts[k] // n for k, n in chosen.items())
        offset = 0
        for length, each in chosen.items():
            places.append(Places(length, dealt[length], each, first_bin, offset))
            offset += each * length
            dealt[length] += each * times
            counts[length] -= each * times
            if not counts[length]:
                del counts[length]
        first_bin += times
    return places


def cut_into_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, text: str = "text") -> DataFrame:
    """Tokenise documents, end each with `end_id`, and cut those over `capacity` tokens; one row per piece.

    `chunk` and `rank` number the pieces of equal length within the task that made them.
    """
    kept = [c for c in docs.columns if c != text]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        end = np.array([end_id], dtype="<u4")
        for rows, texts in text_slices(batches, text):
            ids, offsets = word_tokenizer(tokenizer_path).tokenize(texts)
            found = []
            for i in range(len(texts)):
                own = np.concatenate([ids[offsets[i] : offsets[i + 1]], end]).astype("<u4")
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start : start + capacity]
                    found.append((i, piece, start, len(part), zlib.crc32(part), chunk, seen[len(part)]))
                    seen[len(part)] += 1
            at, *new = zip(*found, strict=True)
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [rows.column(c).take(pa.array(at)) for c in kept] + [pa.array(x, k) for x, k in zip(new, kinds, strict=True)],
                [*kept, "piece", "start", "length", "ids_crc32", "chunk", "rank"],
            )

    schema = docs.select(*kept).schema.add("piece", "integer")
    for name in ("start", "length", "ids_crc32", "chunk", "rank"):
        schema = schema.add(name, "long")
    return docs.select(*kept, text).mapInArrow(cut, schema)


def pack(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece of a document: key, `piece`, `start`, `length`, `ids_crc32`, `sequence_id`, `offset`.

    A null text counts as empty and makes a piece with the end token alone.  Equal keys
    and texts are packed like any others.  No documents give no pieces.
    """
    spark = docs.sparkSession
    pieces = materialize(cut_into_pieces(docs.select(key, text), tokenizer_path, capacity, end_id, text), "pieces")
    chunks = materialize(pieces.groupBy("length", "chunk").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    histogram = {r.length: r.n for r in chunks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = sorted(plan_bins(histogram, capacity))
    plan = spark.sparkContext.broadcast(np.array(places, dtype=np.int64).reshape(-1, len(Places._fields)))
    earlier = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = chunks.select("length", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "chunk"]).withColumn("rank", F.col("rank") + F.col("before"))
    kept = [key, "piece", "start", "length", "ids_crc32"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first_rank, each, first_bin, offset = plan.value.T
        starts = length << 48 | first_rank
        for rows in batches:
            own, rank = rows.column("length").to_numpy(), rows.column("rank").to_numpy()
            at = np.searchsorted(starts, own << 48 | rank, side="right") - 1
            bins, place = np.divmod(rank - first_rank[at], each[at])
            new = [pa.array(first_bin[at] + bins), pa.array(offset[at] + place * own)]
            yield pa.RecordBatch.from_arrays([rows.column(c) for c in kept] + new, [*kept, "sequence_id", "offset"])

    schema = pieces.select(*kept).schema.add("sequence_id", "long").add("offset", "long")
    return ranked.select(*kept, "rank").mapInArrow(deal, schema)
