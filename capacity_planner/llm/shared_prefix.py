"""SentencePiece encoding and decoding with one forward pass over all words of a batch.

The distinct marked words of a batch are sorted, which walks their trie depth-first: each
word keeps the forward states of the prefix that it shares with the word before it.  A
state tells which piece the segmentation of a prefix ends with.

In a byte-pair model the right segmentation is the one that its merges lead to, not the
one of highest total score.  It has two properties that make a forward pass exact: the
segmentation of a prefix that ends at a piece's border is the start of the whole one, and
a row of pieces is right if each two neighbours are what their joined text is merged to.
So the state of a prefix is the only piece that fits the state before it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

from capacity_planner.llm.word_units import UnitTokenizer, cut_at_spaces, flat, gather, text_slices

MARK = "▁"
KNOWN_PAIRS = 2_000_000


class Model:
    """Pieces of a sentencepiece byte-pair model with byte fallback, and the forward pass over them."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_file=path)
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.bytes: dict[int, int] = {}
        texts: list[bytes] = []
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                texts.append(bytes([int(piece[1:-1], 16)]))
            elif library.is_control(i) or library.is_unknown(i) or library.is_unused(i):
                texts.append(b"")
            else:
                self.ids[piece], self.scores[piece] = i, library.get_score(i)
                texts.append(piece.replace(MARK, " ").encode())
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.text_ends = np.cumsum([0, *map(len, texts)])
        self.longest: dict[str, int] = {}
        for piece in self.ids:
            self.longest[piece[-1]] = max(len(piece), self.longest.get(piece[-1], 1))
        self.fits: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Merge characters as the model does: the best scored pair first, the leftmost of equals."""
        parts = list(text)
        while True:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            if not scores or (best := max(scores)) == -np.inf:
                return parts
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def fit(self, left: str, right: str) -> bool:
        """Whether two pieces (left may be empty) stand side by side once their text is merged."""
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) > KNOWN_PAIRS:
                self.fits.clear()
            known = self.fits[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return known

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of ids and ids of marked words, in the order given."""
        found: list[list[int]] = [[]] * len(words)
        before, states = "", [0]  # states[i]: length of the piece that the first i characters end with
        for at in sorted(range(len(words)), key=words.__getitem__):
            word = words[at].replace(" ", MARK)
            del states[len(commonprefix((before, word))) + 1 :]
            for end in range(len(states), len(word) + 1):
                size = min(end, self.longest.get(word[end - 1], 1))
                while size > 1:
                    start = end - size
                    piece = word[start:end]
                    if piece in self.ids and self.fit(word[start - states[start] : start], piece):
                        break
                    size -= 1
                states.append(size)
            found[at], before = self._ids(word, states), word
        return flat(found)

    def _ids(self, word: str, states: list[int]) -> list[int]:
        ids, end = [], len(word)
        while end:
            piece = word[end - states[end] : end]
            end -= states[end]
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids += [self.bytes[b] for b in reversed(piece.encode())]
        return ids[::-1]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Texts of rows of ids; the space that encoding puts before a text is taken off."""
        sizes = self.text_ends[ids + 1] - self.text_ends[ids]
        data = self.text[gather(self.text_ends[ids], sizes)].tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes)])[offsets].tolist()
        return [data[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def model(path: str) -> Model:
    return Model(path)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> UnitTokenizer:
    return UnitTokenizer(model(path).encode, cut_at_spaces)


def encode_texts(texts: pa.StringArray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of whole texts in a row, and where each text's ids begin; a mark goes before every text that isn't empty."""
    marked = pc.binary_join_element_wise(pc.if_else(pc.equal(texts, ""), "", " "), texts, "")
    ids, offsets = _tokenizer(path).tokenize(marked)
    return ids.astype(np.int64), offsets


def encode(docs: DataFrame, model_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the text column by an array of piece ids.  A null text stays null, an empty one has no ids."""
    kept = [c for c in docs.columns if c not in (text, ids)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, text):
            flat_ids, offsets = encode_texts(texts, model_path)
            missing = pc.is_null(rows.column(text))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat_ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([*map(rows.column, kept), pc.if_else(missing, None, lists)], [*kept, ids])

    return docs.select(*kept, text).mapInArrow(run, docs.select(*kept).schema.add(ids, ArrayType(IntegerType())))


def decode(encoded: DataFrame, model_path: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Replace an array of piece ids by its text.  Null ids give a null text, no ids an empty one."""
    kept = [c for c in encoded.columns if c not in (text, ids)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            lists = rows.column(ids)
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            values = pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype(np.int64)
            texts = model(model_path).decode(values, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))
            column = pc.if_else(pc.is_null(lists), None, pa.array(texts, pa.string()))
            yield pa.RecordBatch.from_arrays([*map(rows.column, kept), column], [*kept, text])

    return encoded.select(*kept, ids).mapInArrow(run, encoded.select(*kept).schema.add(text, "string"))


def round_trip(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text: key, `n_tokens`, `ids_crc32` (32-bit little-endian ids), `same_text`.

    `same_text` tells whether decoding gives the text back; a word mark in a text comes
    back as a space, as the model can't tell them apart.  A null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, text):
            ids, offsets = encode_texts(texts, model_path)
            same = pc.equal(texts, pa.array(model(model_path).decode(ids, offsets), pa.string()))
            small = ids.astype("<u4")
            sums = [zlib.crc32(small[a:b]) for a, b in zip(offsets, offsets[1:])]
            new = [pa.array(np.diff(offsets), pa.int64()), pa.array(sums, pa.int64()), same]
            yield pa.RecordBatch.from_arrays([rows.column(key), *new], [key, "n_tokens", "ids_crc32", "same_text"])

    schema = docs.select(key).schema.add("n_tokens", "long").add("ids_crc32", "long").add("same_text", "boolean")
    return docs.select(key, text).mapInArrow(run, schema)
