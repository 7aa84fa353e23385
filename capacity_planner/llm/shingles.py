"""Word shingles of texts as 64-bit hashes, for whole batches at a time."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that each bit of the result depends on all bits given."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in a row, and where each text's words begin.

    Words are runs of characters other than space, tab and line breaks; A to Z count as a to z.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    offsets, flat = words.offsets.to_numpy(), words.flatten()
    coded = flat.dictionary_encode()
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    full = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)
    codes = coded.indices.to_numpy()
    if full.all() or not len(codes):
        return hashes[codes] if len(codes) else np.zeros(0, np.uint64), offsets - offsets[0]
    there = full[codes]  # white space at the ends of a text leaves empty words
    return hashes[codes[there]], np.concatenate([[0], np.cumsum(there)])[offsets - offsets[0]]


def shingle_sets(texts: pa.StringArray, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles of `width` words, sorted; a shorter text is one shingle, one without words has none."""
    words, offsets = word_hashes(texts)
    rolled = words.copy()
    for step in range(1, width):
        rolled[: len(words) - step] = mix(rolled[: len(words) - step] * _MIX + words[step:])
    sets = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - start >= width:
            sets.append(np.unique(rolled[start : end - width + 1]))
        elif end > start:
            short = words[start : start + 1]
            for at in range(start + 1, end):
                short = mix(short * _MIX + words[at : at + 1])
            sets.append(mix(short + np.uint64(end - start)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
