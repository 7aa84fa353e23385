"""Toxicity scores by weak supervision.

Many weak voters look at a text: lexicons of word stems that labelled examples point to,
and patterns of shouting and insult.  A generative model with the hidden class as its only
common cause estimates from the votes alone how often each voter errs, and from what the
class leaves unexplained how strongly voters depend on each other; dependent votes count
less.  Its posterior labels then train a linear classifier over all stems, which scores
every text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capacity_planner.llm.shingles import mix, shingle_sets
from capacity_planner.llm.word_units import text_slices
from capacity_planner.sources.tables import materialize

#: Labelled documents used for fitting at most, chosen by the hash of their key.
SAMPLE = 20_000
#: Stems of the classifier at most, how many standard errors a stem must lie above chance, and lexicons they are dealt to.
STEMS, EVIDENCE, LEXICONS = 1_000, 6.0, 12
#: Lengths of the beginnings of words that count as stems, besides whole words.
BEGINNINGS = (4, 5, 6)
#: Voters that look for a pattern: shouting, angry punctuation, insult by address.
PATTERNS = (r"(?:\b[A-Z]{4,}\b\W+){3}", r"[!?]{3,}", r"(?i)\byou(?:'re| are)? (?:all |such )?an? ")
ROUNDS, STEPS, RIDGE = 50, 500, 1e-5
MARKS = ".,;:!?()[]{}\"'*_-"


class Fitted(NamedTuple):
    """Columns of the stems, and the classifier's weights with the constant last."""

    stems: dict[str, int]
    weights: np.ndarray


def _stems(word: str) -> list[str]:
    """A word's stems: the whole word with an end mark, and its beginnings."""
    word = word.strip(MARKS).lower()
    if len(word) < 4 or not word.isalpha():
        return []
    return [word + "$", *(word[:n] for n in BEGINNINGS if len(word) > n)]


def _words(texts: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Distinct words with their places, and the text of each place."""
    lists = pc.utf8_split_whitespace(texts)
    return lists.flatten().dictionary_encode(), pc.list_parent_indices(lists).to_numpy()


def stem_table(texts: pa.StringArray, stems: dict[str, int]) -> np.ndarray:
    """Which texts (rows) hold which stems (columns)."""
    table = np.zeros((len(texts), len(stems)), dtype=bool)
    words, place = _words(texts)
    if not stems or not len(place):
        return table
    known = pa.array(sorted({s[: min(BEGINNINGS)] for s in stems}), pa.string())
    first = pc.utf8_slice_codeunits(pc.utf8_lower(pc.utf8_ltrim(words.dictionary, MARKS)), 0, min(BEGINNINGS))
    likely = pc.is_in(first, value_set=known)
    columns = np.empty(len(words.dictionary), dtype=object)
    held = likely.to_numpy(zero_copy_only=False).copy()
    for i, word in zip(np.flatnonzero(held), words.dictionary.filter(likely).to_pylist(), strict=True):
        columns[i] = [stems[s] for s in _stems(word) if s in stems]
        held[i] = bool(columns[i])
    codes = words.indices.to_numpy()
    for at in np.flatnonzero(held[codes]):
        table[place[at], columns[codes[at]]] = True
    return table


def votes_of(texts: pa.StringArray, stems: np.ndarray) -> np.ndarray:
    """Votes of all lexicons, to which stems are dealt in turn, and of all patterns."""
    lexicons = [stems[:, i::LEXICONS].any(axis=1) for i in range(min(LEXICONS, stems.shape[1]))]
    patterns = [pc.match_substring_regex(texts, p).to_numpy(zero_copy_only=False) for p in PATTERNS]
    return np.array([*lexicons, *patterns], dtype=float).T


def posterior(votes: np.ndarray, prior: float) -> np.ndarray:
    """Probability of the positive class for each row of votes, from the votes' agreement alone.

    Each voter has its own rate of votes in either class.  What two voters share beyond
    the class is their correlation within it, and each vote's weight falls with the sum
    of its voter's correlations.
    """
    belief = np.clip((votes.sum(axis=1) > 0) * 0.9 + 0.02, 0, 1)
    weight = np.ones(votes.shape[1])
    for _ in range(ROUNDS):
        yes = (belief @ votes + 0.5 * prior) / (belief.sum() + 1)
        no = ((1 - belief) @ votes + 0.5 * prior) / ((1 - belief).sum() + 1)
        rest = votes - belief[:, None] * yes - (1 - belief[:, None]) * no
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        together = np.clip(rest.T @ rest / np.outer(spread, spread), 0, 1)
        weight = 1 / (1 + np.clip(together - np.eye(len(spread)), 0, 1).sum(axis=1))
        odds = votes @ (weight * np.log(yes / no)) + (1 - votes) @ (weight * np.log((1 - yes) / (1 - no)))
        belief = 1 / (1 + np.exp(-np.clip(odds + np.log(prior / (1 - prior)), -30, 30)))
    return belief


def linear_weights(table: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logistic regression on probabilities, fitted by accelerated gradient steps; the constant comes last."""
    rows = np.hstack([table, np.ones((len(table), 1))]).astype(np.float32)
    weights = ahead = np.zeros(rows.shape[1], dtype=np.float32)
    target = target.astype(np.float32)
    # the curvature is at most a quarter of the table's largest squared singular value, found by power iteration
    top = np.ones(rows.shape[1], dtype=np.float32)
    for _ in range(20):
        top = rows.T @ (rows @ (top / np.linalg.norm(top)))
    pace = np.float32(1 / (np.linalg.norm(top) / len(rows) / 4 + RIDGE))
    for step in range(STEPS):
        miss = 1 / (1 + np.exp(-np.clip(rows @ ahead, -30, 30))) - target
        moved = ahead - pace * (rows.T @ miss / len(rows) + np.float32(RIDGE) * np.append(ahead[:-1], np.float32(0)))
        ahead, weights = moved + np.float32(step / (step + 3)) * (moved - weights), moved
    return weights.astype(np.float64)


def _stem_counts(examples: DataFrame, text: str, label: str) -> DataFrame:
    """Labelled texts that hold each stem, by label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, text):
            words, place = _words(texts)
            stems = [_stems(w) for w in words.dictionary.to_pylist()]
            toxic = rows.column(label).to_numpy(zero_copy_only=False) == 1
            counts: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
            cuts = np.searchsorted(place, np.arange(len(texts) + 1))
            codes = words.indices.to_numpy()
            for i in range(len(texts)):
                counts[int(toxic[i])].update({s for c in np.unique(codes[cuts[i] : cuts[i + 1]]) for s in stems[c]})
            names = list(counts[0] | counts[1])
            both = [pa.array([c[s] for s in names], pa.int64()) for c in counts]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *both], ["stem", "clean", "toxic"])

    found = examples.select(text, label).mapInArrow(run, "stem string, clean long, toxic long")
    return found.groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def _opening(examples: DataFrame, text: str) -> DataFrame:
    """Add the lowest shingle hash of each text, which near copies mostly share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, text):
            lowest = [int(mix(s).min() >> np.uint64(1)) if len(s) else 0 for s in shingle_sets(texts, 3)]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(lowest, pa.int64())], [*rows.schema.names, "lowest"])

    return examples.mapInArrow(run, examples.withColumn("lowest", F.lit(0).cast("long")).schema)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Fitted:
    """Fit on at most SAMPLE labelled texts; null labels and texts are left out, near copies count once."""
    labelled = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias(label))
    few = labelled.orderBy(F.xxhash64(key), key, label).limit(SAMPLE)
    chosen = docs.where(F.col(text).isNotNull()).select(key, text).join(F.broadcast(few), key)
    sample = materialize(_opening(chosen, text).dropDuplicates(["lowest"]).select(text, label), "labelled")
    size, positive = sample.agg(F.count(label), F.coalesce(F.sum(label), F.lit(0))).first()
    if not 0 < positive < size:
        return Fitted({}, np.array([-4.0 if not positive else 4.0]))
    prior = positive / size
    seen = F.col("clean") + F.col("toxic")
    above = (F.col("toxic") - seen * prior) / F.sqrt(seen * prior * (1 - prior))
    telling = _stem_counts(sample, text, label).withColumn("above", above).where((above >= EVIDENCE) & (2 * F.col("toxic") >= seen))
    stems = {r.stem: i for i, r in enumerate(telling.orderBy(F.desc("above"), "stem").limit(STEMS).collect())}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches, text):
            table = stem_table(texts, stems)
            votes = votes_of(texts, table).astype(np.uint8)
            rows = [t.tobytes() + v.tobytes() for t, v in zip(np.packbits(table, axis=1), votes, strict=True)]
            yield pa.RecordBatch.from_pydict({"row": pa.array(rows, pa.binary())})

    rows = [r.row for r in sample.select(text).mapInArrow(describe, "row binary").collect()]
    packed = np.frombuffer(b"".join(sorted(map(bytes, rows))), np.uint8).reshape(len(rows), -1)
    width = -(-len(stems) // 8)
    table = np.unpackbits(packed[:, :width], axis=1, count=len(stems)) if width else np.zeros((len(rows), 0))
    return Fitted(stems, linear_weights(table, posterior(packed[:, width:].astype(float), prior)))


def score(docs: DataFrame, fitted: Fitted, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """Add `score` (0 to 1, higher: likelier toxic) and `predicted` (1 from the threshold on) to every row.

    A null text counts as empty and gets the score of a text without any stem.  Columns
    that bear one of the new names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(fitted)
    kept = [c for c in docs.columns if c not in ("score", "predicted")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stems, weights = model.value
        for rows, texts in text_slices(batches, text):
            odds = stem_table(texts, stems) @ weights[:-1] + weights[-1]
            scores = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            new = [pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*map(rows.column, kept), *new], [*kept, "score", "predicted"])

    return docs.select(*kept).mapInArrow(run, docs.select(*kept).schema.add("score", "double").add("predicted", "integer"))
