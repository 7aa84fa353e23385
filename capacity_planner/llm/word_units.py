"""Tokenise whole texts by tokenising their distinct words once.

A tokeniser never builds a token across certain places in a text, such as the
start of a run of white space.  Texts are cut there into units, equal units of a
batch are found with Arrow's dictionary encoding, and only units that this Python
worker has not met lately go to the tokeniser.  The ids of a text are then put
together from the ids of its units, so the result is the one that the tokeniser
gives for the whole text, at a fraction of the time.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at a time, and units and ids after which a worker begins to forget those it met before.
SLICE_BYTES = 8 << 20
CACHE_UNITS = 500_000
CACHE_IDS = 8_000_000

Encoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
Cutter = Callable[[np.ndarray], np.ndarray]


def _after(data: np.ndarray, flags: np.ndarray, by: int = 1) -> np.ndarray:
    """Flags moved to later bytes: True where the byte `by` places before was flagged."""
    out = np.zeros(len(data), dtype=bool)
    out[by:] = flags[:-by] if len(data) > by else out[by:]
    return out


def _after_odd_space(data: np.ndarray) -> np.ndarray:
    """Bytes right after a character that may be white space outside ASCII or a word mark.

    Catches U+0085, U+00A0, U+1680, U+2000 to U+207F, U+2580 to U+25BF and U+3000 to
    U+303F: more than needed, which only makes some units longer.
    """
    found = np.zeros(len(data), dtype=bool)
    if len(data) > 2 and data.max() >= 0xC2:
        short = (data[:-1] == 0xC2) & ((data[1:] == 0x85) | (data[1:] == 0xA0))
        found[2:] |= short[:-1]
        first, second = data[:-2], data[1:-1]
        long = (first == 0xE1) & (second == 0x9A)
        long |= (first == 0xE2) & ((second == 0x80) | (second == 0x81) | (second == 0x96))
        long |= (first == 0xE3) & (second == 0x80)
        found[3:] |= long[:-1]
    return found


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CONTROL = np.zeros(256, dtype=bool)
_CONTROL[:33] = True
_ALNUM = np.zeros(256, dtype=bool)
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[[ord(c) for c in ",.;:!?)"]] = True


def cut_at_words(data: np.ndarray) -> np.ndarray:
    """Cuts for tokenisers that split words, numbers, signs and white space apart first."""
    cut = _SPACE[data] & ~_after(data, _CONTROL[data]) & ~_after_odd_space(data)
    return cut | (_PUNCTUATION[data] & _after(data, _ALNUM[data]))


def cut_at_spaces(data: np.ndarray) -> np.ndarray:
    """Cuts for tokenisers that turn spaces into word marks and never merge across them."""
    space = data == 32
    cut = space & ~_after(data, space)
    return (cut | (data == 10)) & ~_after_odd_space(data)


def units_of(texts: pa.StringArray, cut: Cutter) -> tuple[pa.StringArray, np.ndarray]:
    """The units of all texts in a row, and the first unit of each text (one entry more at the end)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    low, high = int(offsets[0]), int(offsets[-1])
    if low == high:
        return pa.array([], pa.string()), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(body, np.uint8)[low:high]
    marks = cut(data)
    marks[offsets[:-1][offsets[:-1] < offsets[1:]] - low] = True
    starts = np.flatnonzero(marks)
    ends = np.append(starts, high - low).astype(np.int32) + np.int32(low)
    units = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), body)
    return units, np.searchsorted(starts, offsets - low)


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the runs start, start + 1, ... of the given lengths, one run after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


class _Known:
    """Units with their ids; `offsets` tells where each unit's ids begin, with the end after the last."""

    def __init__(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.offsets = np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def add(self, lengths: np.ndarray, ids: np.ndarray) -> None:
        self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, ids])


class UnitTokenizer:
    """Gives the ids of whole texts; remembers units within a bound, and those met again lately the longest."""

    def __init__(self, encode: Encoder, cut: Cutter):
        self.encode, self.cut = encode, cut
        self.known, self.older = _Known(), _Known()

    def _learn(self, units: pa.StringArray) -> np.ndarray:
        """Positions of distinct units among the known ones, after the new ones have been tokenised."""
        if len(self.known.places) > CACHE_UNITS or len(self.known.ids) > CACHE_IDS:
            self.known, self.older = _Known(), self.known
        places, older, names = self.known.places, self.older, units.to_pylist()
        before = len(places)
        at = np.fromiter((places.setdefault(name, len(places)) for name in names), np.int64, len(names))
        fresh = [names[i] for i in np.flatnonzero(at >= before)]
        if fresh:
            source = np.fromiter((older.places.get(name, -1) for name in fresh), np.int64, len(fresh))
            new = source < 0
            new_lengths, new_ids = self.encode([fresh[i] for i in np.flatnonzero(new)])
            starts, lengths = older.offsets[source], np.diff(older.offsets, append=0)[source]
            starts[new], lengths[new] = len(older.ids) + np.cumsum(new_lengths) - new_lengths, new_lengths
            pool = np.concatenate([older.ids, new_ids.astype(np.uint32)])
            self.known.add(lengths, pool[gather(starts, lengths)])
        return at

    def tokenize(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row (uint32), and where each text's ids begin, with the end after the last."""
        units, first = units_of(texts, self.cut)
        if not len(units):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(texts) + 1, dtype=np.int64)
        coded = units.dictionary_encode()
        at = self._learn(coded.dictionary)[coded.indices.to_numpy()]
        offsets = self.known.offsets
        lengths = offsets[at + 1] - offsets[at]
        ids = self.known.ids[gather(offsets[at], lengths)]
        return ids, np.concatenate([[0], np.cumsum(lengths)])[first]


def _library_encoder(path: str) -> Encoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = []
        for i in range(0, len(units), 10_000):
            found += [x.ids for x in tokenizer.encode_batch_fast(units[i : i + 10_000], add_special_tokens=False)]
        return flat(found)

    return encode


def flat(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    return lengths, np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))


@lru_cache(maxsize=4)
def word_tokenizer(path: str) -> UnitTokenizer:
    """This worker's tokeniser for a .json file of the tokenizers library, without added tokens."""
    return UnitTokenizer(_library_encoder(path), cut_at_words)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.StringArray]]:
    """Texts (null: empty) in runs of about `limit` bytes, a text of its own if it is longer, with their first row."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else []
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield at, texts.slice(at, end - at)
        at = end


def text_slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    """Runs of rows of bounded text size, each with its texts (null: empty)."""
    for batch in batches:
        for at, texts in slices(batch.column(text)):
            yield batch.slice(at, len(texts)), texts
