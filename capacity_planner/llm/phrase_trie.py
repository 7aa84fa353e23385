"""Counts of phrases in bounded memory: hash containers under a shallow trie of word ids.

A phrase is a row of small numbers: its language, then its words as a task has numbered
them.  The first two lead through the trie; what follows is packed into one number and
counted in a hash container.  A container that grows too large bursts into one container
for each next word.  When all containers together are too large, the largest subtrees
leave as runs sorted by phrase, whose counts are summed up elsewhere.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bits of a word's number, phrases of a container before it bursts, of the whole trie before subtrees leave, and of a run.
WORD_BITS = 21
BURST = 20_000
MOST_PHRASES = 1_500_000
RUN_PHRASES = 100_000
WORDS = 4

Node = dict  # a Counter is a container, any other dict an inner node


def _size(node: Node) -> int:
    return len(node) if isinstance(node, Counter) else sum(map(_size, node.values()))


class PhraseTrie:
    """Phrases of up to four words, each with its language."""

    def __init__(self) -> None:
        self._clear()

    def _clear(self) -> None:
        self.words: dict[str, int] = {"": 0}
        self.languages: dict[str, int] = {}
        self.top: dict[int, Node] = {}
        self.held = 0

    def word_ids(self, words: list[str]) -> np.ndarray:
        """Numbers of words, from 1; new words get the next ones."""
        known = self.words
        return np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))

    def room_for(self, words: int) -> bool:
        return len(self.words) + words < 1 << WORD_BITS

    def language_id(self, language: str) -> int:
        return self.languages.setdefault(language, len(self.languages))

    def add(self, languages: np.ndarray, ids: np.ndarray) -> None:
        """Count phrases: a language for each row of word ids; single words go last, so that they share containers."""
        if ids.shape[1] == 1:
            ids = np.hstack([np.zeros((len(ids), WORDS - 1), dtype=np.int64), ids])
        first = languages << WORD_BITS | ids[:, 0]
        rest = np.zeros(len(ids), dtype=np.int64)
        for column in range(1, ids.shape[1]):
            rest |= ids[:, column] << WORD_BITS * (WORDS - 1 - column)
        order = np.argsort(first, kind="stable")
        first, rest = first[order], rest[order]
        cuts = np.flatnonzero(np.diff(first, prepend=-1, append=-1))
        for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            symbol = int(first[start])
            self.top[symbol] = self._count(self.top.get(symbol), rest[start:end])

    def _count(self, node: Node | None, rest: np.ndarray) -> Node:
        node = Counter() if node is None else node
        if isinstance(node, Counter):
            before = len(node)
            node.update(rest.tolist())
            self.held += len(node) - before
            return self._burst(node) if len(node) > BURST else node
        for key, n in Counter(rest.tolist()).items():
            child = node.setdefault(key >> WORD_BITS * (WORDS - 2), Counter())
            self.held += key not in child
            child[key] += n
        return node

    @staticmethod
    def _burst(container: Counter) -> Node:
        node: Node = {}
        for key, n in container.items():
            node.setdefault(key >> WORD_BITS * (WORDS - 2), Counter())[key] = n
        return node

    def spill(self, everything: bool = False) -> Iterator[pa.RecordBatch]:
        """Sorted runs of whole subtrees, the largest first, until half of the room is free or nothing is left."""
        if not everything and self.held <= MOST_PHRASES:
            return
        words, languages = pa.array(list(self.words), pa.string()), pa.array(list(self.languages), pa.string())
        leaving, size = [], 0
        for symbol in sorted(self.top, key=lambda s: _size(self.top[s]), reverse=True):
            if not everything and self.held <= MOST_PHRASES // 2:
                break
            leaving.append(symbol)
            size += _size(self.top[symbol])
            self.held -= _size(self.top[symbol])
            if size > RUN_PHRASES:
                yield self._run(leaving, words, languages)
                leaving, size = [], 0
        if leaving:
            yield self._run(leaving, words, languages)
        if everything:
            self._clear()

    def _run(self, symbols: list[int], words: pa.Array, languages: pa.Array) -> pa.RecordBatch:
        """Take subtrees out and list their phrases in order: `head` has the first two words, `tail` the rest or a single word."""
        first, rest, counts = [], [], []
        for symbol in symbols:
            node = self.top.pop(symbol)
            for container in [node] if isinstance(node, Counter) else node.values():
                first += [symbol] * len(container)
                rest += container.keys()
                counts += container.values()
        top, rest = np.array(first, dtype=np.int64), np.array(rest, dtype=np.int64)
        mask = (1 << WORD_BITS) - 1
        columns = [top & mask, *(rest >> WORD_BITS * (WORDS - 1 - c) & mask for c in range(1, WORDS))]
        parts = [words.take(pa.array(c)) for c in columns]
        head, tail = (pc.utf8_trim(pc.binary_join_element_wise(*own, " "), " ") for own in (parts[:2], parts[2:]))
        columns = [languages.take(pa.array(top >> WORD_BITS)), head, tail, pa.array(counts, pa.int64())]
        run = pa.RecordBatch.from_arrays(columns, ["lang", "head", "tail", "n"])
        return run.sort_by([(name, "ascending") for name in ("lang", "head", "tail")])
