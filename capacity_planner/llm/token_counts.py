"""Token counts of whole texts by looking word lengths up in two tiers.

The first tier is a table of the corpus's most frequent words with their token
counts, of bounded size, broadcast to every executor.  Words outside it are looked
up in a cache that each Python worker keeps; only words that neither tier knows go to
the tokeniser.  No table of words is shuffled: each task hands over its few most
frequent words, and their sums pick the first tier.  Which words it holds changes the
speed, never a count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capacity_planner.llm.word_units import cut_at_spaces, text_slices, units_of

#: Words that a task hands over, and words of the broadcast table (under 2 MB).
TASK_WORDS = 5_000
TABLE_WORDS = 50_000
LONGEST_WORD = 32
#: Words that a worker remembers.
CACHE_WORDS = 1_000_000


@lru_cache(maxsize=2)
def _library(model_path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model_path)


def _counts(model_path: str, words: list[str], inside: bool) -> np.ndarray:
    """Tokens of each word; inside a text no mark goes before a word, so a line break, which never merges, stands there."""
    if inside:
        words = ["\n" + w for w in words]
    ids = _library(model_path).encode(words, num_threads=1)
    return np.fromiter(map(len, ids), np.int64, len(ids)) - 2 * inside


class _WorkerCache:
    """Token counts of the words that this worker has met, within a bound."""

    def __init__(self) -> None:
        self.words, self.counts = pa.array([], pa.string()), np.zeros(0, dtype=np.int64)

    def look_up(self, words: pa.StringArray, model_path: str) -> np.ndarray:
        if len(self.words) > CACHE_WORDS:
            self.__init__()
        found = pc.index_in(words, value_set=self.words)
        new = words.filter(pc.is_null(found))
        at = pc.fill_null(found, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        if len(new):
            at[pc.is_null(found).to_numpy(zero_copy_only=False)] = len(self.words) + np.arange(len(new))
            self.counts = np.concatenate([self.counts, _counts(model_path, new.to_pylist(), inside=True)])
            self.words = pa.concat_arrays([self.words, new])
        return self.counts[at]


@lru_cache(maxsize=2)
def _cache(model_path: str) -> _WorkerCache:
    return _WorkerCache()


def frequent_words(docs: DataFrame, text: str = "text") -> list[str]:
    """The corpus's most frequent words by the counts of all tasks, ties in code point order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for _, texts in text_slices(batches, text):
            units, _ = units_of(texts, cut_at_spaces)
            tally = pc.value_counts(units)
            words, counts = tally.field("values"), tally.field("counts")
            often = pc.and_(pc.greater(counts, 2), pc.less_equal(pc.binary_length(words), LONGEST_WORD))
            seen.update(dict(zip(words.filter(often).to_pylist(), counts.filter(often).to_pylist(), strict=True)))
            if len(seen) > 40 * TASK_WORDS:
                seen = Counter(dict(seen.most_common(20 * TASK_WORDS)))
        top = seen.most_common(TASK_WORDS)
        yield pa.RecordBatch.from_pydict(
            {"word": pa.array([w for w, _ in top], pa.string()), "n": pa.array([n for _, n in top], pa.int64())}
        )

    found = docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r.word for r in found.orderBy(F.desc("n"), "word").limit(TABLE_WORDS).select("word").collect()]


def count_tokens(docs: DataFrame, model_path: str, text: str = "text", limit: int = 4096) -> DataFrame:
    """Add `n_bytes` (UTF-8), `n_tokens` and `over_limit` to every row, and drop the text.

    The counts are those of the sentencepiece model over the whole text, without begin
    and end tokens.  A null text counts as empty: 0 bytes, 0 tokens.  Rows are neither
    merged nor dropped; columns that bear one of the new names are replaced.
    """
    spark = docs.sparkSession
    words = pa.array(frequent_words(docs, text), pa.string())
    table = spark.sparkContext.broadcast((words, _counts(model_path, words.to_pylist(), inside=True)))
    added = {"n_bytes": pa.int64(), "n_tokens": pa.int64(), "over_limit": pa.bool_()}
    kept = [c for c in docs.columns if c != text and c not in added]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, frequent_counts = table.value
        for rows, texts in text_slices(batches, text):
            units, first = units_of(texts, cut_at_spaces)
            total = np.zeros(len(texts), dtype=np.int64)
            if len(units):
                coded = units.dictionary_encode()
                found = pc.index_in(coded.dictionary, value_set=frequent)
                missed = pc.is_null(found)
                counts = np.zeros(len(found), dtype=np.int64)
                if len(frequent):
                    counts = frequent_counts[pc.fill_null(found, 0).to_numpy(zero_copy_only=False)]
                counts[missed.to_numpy(zero_copy_only=False)] = _cache(model_path).look_up(
                    coded.dictionary.filter(missed), model_path
                )
                each = counts[coded.indices.to_numpy()]
                full = first[:-1] < first[1:]
                opening = first[:-1][full]
                each[opening] = _counts(model_path, units.take(pa.array(opening)).to_pylist(), inside=False)
                total = np.diff(np.concatenate([[0], np.cumsum(each)])[first])
            new = [pc.binary_length(texts).cast(pa.int64()), pa.array(total), pa.array(total > limit)]
            yield pa.RecordBatch.from_arrays([rows.column(c) for c in kept] + new, [*kept, *added])

    schema = docs.select(*kept).schema.add("n_bytes", "long").add("n_tokens", "long").add("over_limit", "boolean")
    return docs.select(*kept, text).mapInArrow(count, schema)
