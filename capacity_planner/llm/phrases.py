"""Phrases whose words go together more often than apart, for each language.

Phrases are counted in three passes over the texts: words, then pairs of frequent words,
then longer phrases whose pairs are all frequent, as no phrase can be more frequent than
its parts.  What is frequent travels to the tasks as a table of bits of bounded size; a
chance hit there only means that a rare phrase is counted too.  Each task counts in a trie
of bounded memory (see `phrase_trie`), and its sorted runs are merged by their beginnings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capacity_planner.llm.phrase_trie import WORDS, PhraseTrie
from capacity_planner.llm.shingles import mix
from capacity_planner.llm.word_units import slices
from capacity_planner.sources.tables import materialize

#: Bits for each frequent phrase, and of the whole table at most (32 MB).
BITS_EACH = 16
MOST_BITS = 1 << 28
#: Text bytes, and words, handled at a time; a trie can number more words than that.
SLICE_BYTES = 4 << 20
BLOCK_WORDS = 1_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 32]] = True
_BREAK = np.zeros(256, dtype=bool)
_BREAK[[10, 11, 12, 13, *b".,;:!?"]] = True


def words_of(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """All words in a row with A to Z in lower case, and for each the number of its piece and of its text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    low, high = (int(offsets[0]), int(offsets[-1])) if len(texts) else (0, 0)
    if low == high:
        return pa.array([], pa.string()), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    data = _LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[low:high]]
    edge = np.zeros(len(data), dtype=bool)
    edge[offsets[:-1][offsets[:-1] < offsets[1:]] - low] = True
    breaks = _BREAK[data]
    inside = ~(breaks | _SPACE[data])
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:]
    first = np.flatnonzero(starts)
    kept = np.cumsum(inside, dtype=np.int32)
    ends = np.append(kept[first] - 1, kept[-1]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(first), pa.py_buffer(ends), pa.py_buffer(data[inside]))
    pieces = np.cumsum(breaks | edge)[first]
    return words, pieces, np.searchsorted(offsets - low, first, side="right") - 1


def _hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) if len(words) else np.zeros(0, np.uint64)


def _joined(words: np.ndarray, languages: np.ndarray, width: int) -> np.ndarray:
    """Hash of the `width` words from each place on, with their language; the last places run into zeros."""
    found = mix(languages)
    padded = np.concatenate([words, np.zeros(width, dtype=np.uint64)])
    for at in range(width):
        found = mix(found * np.uint64(0x9E3779B97F4A7C15) + padded[at : at + len(words)])
    return found


def _flags(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the table of bits holds each hash."""
    place = hashes % np.uint64(64 * len(table))
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def likely_table(frequent: DataFrame, width: int) -> np.ndarray:
    """A table of bits that holds the hashes of all phrases of `width` words; frequent: `lang`, `phrase`."""
    bits = min(MOST_BITS, max(64, BITS_EACH * frequent.count()))
    size = -(-bits // 64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            lists = pc.split_pattern(rows.column("phrase"), " ")
            words = _hashes(lists.flatten())
            places = _joined(words, np.repeat(_hashes(rows.column("lang")), width), width)[::width] % np.uint64(64 * size)
            one = np.left_shift(np.uint64(1), places & np.uint64(63)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"slot": (places >> np.uint64(6)).astype(np.int64), "bits": one})

    slots = frequent.select("lang", "phrase").mapInArrow(run, "slot long, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits"))
    table = np.zeros(size, dtype=np.uint64)
    found = slots.toArrow()
    table[found.column("slot").to_numpy()] = found.column("bits").to_numpy().astype(np.uint64)
    return table


def _places(pieces: np.ndarray, fine: np.ndarray, length: int, part: int) -> np.ndarray:
    """Where phrases of a length begin that lie in one piece and whose parts are all fine."""
    first = np.arange(len(pieces) - length + 1)
    there = pieces[first] == pieces[first + length - 1]
    for step in range(length - part + 1 if part else 0):
        there &= fine[first + step]
    return first[there]


def phrase_runs(batches: Iterator[pa.RecordBatch], lengths: tuple[int, ...], likely: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Sorted runs of the phrases in a task's rows; a phrase can be in several runs."""
    trie, part = PhraseTrie(), min(lengths) - 1
    for rows in batches:
        for at, texts in slices(rows.column("text"), SLICE_BYTES):
            words, pieces, owner = words_of(texts)
            langs = rows.column("lang").slice(at, len(texts)).dictionary_encode()
            lang = langs.indices.to_numpy()[owner]
            coded = words.dictionary_encode()
            codes = coded.indices.to_numpy()
            fine = np.ones(len(codes), dtype=bool)
            if part and len(codes):
                fine = _flags(likely, _joined(_hashes(coded.dictionary)[codes], _hashes(langs.dictionary)[lang], part))
            places = [(length, _places(pieces, fine, length, part)) for length in lengths]
            for low in range(0, len(codes), BLOCK_WORDS):
                own = [(length, p[slice(*np.searchsorted(p, [low, low + BLOCK_WORDS]))]) for length, p in places]
                used = np.zeros(len(coded.dictionary), dtype=bool)
                for length, first in own:
                    for step in range(length):
                        used[codes[first + step]] = True
                if not trie.room_for(int(used.sum())):
                    yield from trie.spill(everything=True)
                ids = np.zeros(len(used), dtype=np.int64)
                ids[used] = trie.word_ids(coded.dictionary.filter(pa.array(used)).to_pylist())
                named = np.array([trie.language_id(x) for x in langs.dictionary.to_pylist()])
                for length, first in own:
                    trie.add(named[lang[first]], np.stack([ids[codes[first + step]] for step in range(length)], axis=1))
                yield from trie.spill()
    yield from trie.spill(everything=True)


def count_phrases(docs: DataFrame, lengths: tuple[int, ...], likely: np.ndarray | None = None) -> DataFrame:
    """`lang`, `phrase` (words joined by spaces) and `n`: how often each phrase of the lengths given occurs.

    docs: `lang`, `text`, neither null.  With a table of likely phrases one word shorter than
    the shortest length, phrases that hold any other such part are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(likely)
    runs = docs.select("lang", "text").mapInArrow(
        lambda batches: phrase_runs(batches, lengths, shared.value), "lang string, head string, tail string, n long"
    )
    # single words have no head, which would send them all to one task
    beginning = ["lang", "head"] if min(lengths) > 1 else ["lang", "tail"]
    merged = runs.repartition(*beginning).groupBy("lang", "head", "tail").agg(F.sum("n").alias("n"))
    return merged.select("lang", F.trim(F.concat_ws(" ", "head", "tail")).alias("phrase"), "n")


def _words_between(phrase: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def collocations(
    docs: DataFrame, least: int = 30, top: int = 2000, cover: int = 80, text: str = "text", language: str = "lang"
) -> DataFrame:
    """The `top` phrases of two to four words of each language that go together best.

    Words are runs of anything but spaces and tabs; phrases don't reach over punctuation
    marks, line breaks or texts.  A phrase found `a` times, at least `least`, is cut in two
    where its parts, found `l` and `r` times, score lowest: floor(2,000,000 * a / (l + r)).
    Phrases that lie in a longer one with at least `cover` % of their occurrences give way
    to it.  Columns: `lang`, `rank` (by score, then `a`, then phrase), `phrase`, `a`, `l`,
    `r`, `n` (all words of the language), `score`.

    A null language counts as `und`, a null text as empty.  Repeated rows count each time.
    Languages without frequent phrases have no rows.
    """
    texts = docs.select(F.coalesce(language, F.lit("und")).alias("lang"), F.col(text).alias("text")).where("text is not null")
    words = materialize(count_phrases(texts, (1,)), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    single = words.where(F.col("n") >= least)
    pairs = materialize(count_phrases(texts, (2,), likely_table(single, 1)).where(F.col("n") >= least), "pair-counts")
    longer = count_phrases(texts, (3, WORDS), likely_table(pairs, 2)).where(F.col("n") >= least)
    longer = materialize(longer, "phrase-counts")
    counts = single.union(pairs).union(longer)

    phrases = pairs.union(longer).withColumn("size", F.size(F.split("phrase", " ")))
    cuts = phrases.select("lang", "phrase", "n", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumn("left", _words_between(F.col("phrase"), 1, F.col("k")))
    cuts = cuts.withColumn("right", _words_between(F.col("phrase"), F.col("k") + 1, F.col("size") - F.col("k")))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(n as decimal(19,0)) div cast(l + r as decimal(19,0))")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", F.col("n").alias("a")).agg(lowest)

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda m: F.transform(
        F.sequence(F.lit(1), F.col("size") - m + 1), lambda at: _words_between(F.col("phrase"), at, m))))
    holders = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "n")
    holders = holders.groupBy("lang", "phrase").agg(F.max("n").alias("covered"))
    left = scored.join(holders, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("covered") < cover * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score",
    )
