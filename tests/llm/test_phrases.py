"""Phrases that go together, against a plain count of all phrases, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from capacity_planner.llm import phrase_trie, phrases

LOWER = {c: c + 32 for c in range(65, 91)}


def plain(rows, least, top, cover=80):
    counts, totals = Counter(), Counter()
    for language, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[language or "und"] += len(words)
            counts.update((language or "und", *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    covered = Counter()
    for (language, *words), a in frequent.items():
        for size in range(2, len(words)):
            for at in range(len(words) - size + 1):
                inner = (language, *words[at : at + size])
                covered[inner] = max(covered[inner], a)
    found = []
    for phrase, a in frequent.items():
        if 100 * covered[phrase] >= cover * a:
            continue
        language, *words = phrase
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[(language, *words[:k])], counts[(language, *words[k:])]
            cuts.append((2_000_000 * a // (left + right), k, left, right))
        score, _, left, right = min(cuts)
        found.append((language, -score, -a, " ".join(words).encode(), left, right))
    ranked, seen = [], Counter()
    for language, score, a, phrase, left, right in sorted(found):
        seen[language] += 1
        if seen[language] <= top:
            ranked.append((language, seen[language], phrase.decode(), -a, left, right, totals[language], -score))
    return ranked


@pytest.fixture(scope="module")
def texts():
    choose = random.Random(4)
    words = ["New", "York", "city", "of", "the", "a\xa0b", "Ä", "ä", "née", "x", "y", " ", "_", "'s"]
    marks = [" "] * 12 + ["\t", "  ", ", ", ".", "\n", "\r\n", "! ", "\x0b", "\x85"]
    rows = []
    for i in range(400):
        text = "".join(choose.choice(words[: choose.choice([5, 14])]) + choose.choice(marks) for _ in range(choose.randint(0, 80)))
        rows.append((choose.choice(["en", "de", None]), text))
    rows += [("en", "in spite of it")] * 12 + [("en", None), ("en", ""), ("fr", " . "), ("und", "New York"), ("it", "solo una volta")]
    rows.append(("de", "the same words again, " * 3000))
    return rows


def test_collocations_equal_a_plain_count(spark, texts):
    docs = spark.createDataFrame([(*r, 1, "x") for r in texts], "lang string, text string, n int, phrase string")
    found = phrases.collocations(docs, least=10, top=40).orderBy("lang", "rank").collect()
    expected = plain(texts, 10, 40)
    assert [tuple(r) for r in found] == expected
    assert len(expected) > 80


def test_phrases_are_counted_whole_in_small_blocks(texts, monkeypatch):
    monkeypatch.setattr(phrase_trie, "WORD_BITS", 7)
    monkeypatch.setattr(phrase_trie, "BURST", 3)
    monkeypatch.setattr(phrase_trie, "MOST_PHRASES", 20)
    monkeypatch.setattr(phrases, "BLOCK_WORDS", 50)
    monkeypatch.setattr(phrases, "SLICE_BYTES", 300)
    table = pa.table({"lang": [a or "und" for a, _ in texts], "text": [t or "" for _, t in texts]})
    expected, found = Counter(), Counter()
    for language, text in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            expected.update((language or "und", " ".join(words[i : i + k])) for k in (3, 4) for i in range(len(words) - k + 1))
    everything = np.array([-1], dtype=np.int64).view(np.uint64)
    for run in phrases.phrase_runs(iter(table.to_batches(100)), (3, 4), everything):
        for r in run.to_pylist():
            found[r["lang"], f"{r['head']} {r['tail']}"] += r["n"]
    assert found == expected


def test_runs_of_a_bounded_trie_add_up(monkeypatch):
    monkeypatch.setattr(phrase_trie, "BURST", 3)
    monkeypatch.setattr(phrase_trie, "MOST_PHRASES", 25)
    monkeypatch.setattr(phrase_trie, "RUN_PHRASES", 5)
    choose, trie = random.Random(1), phrase_trie.PhraseTrie()
    expected, found, runs = Counter(), Counter(), []
    for _ in range(30):
        rows = [(choose.choice("pq"), [choose.choice("abcdef") for _ in range(3)]) for _ in range(20)]
        expected.update((language, " ".join(words)) for language, words in rows)
        ids = np.array([trie.word_ids(words) for _, words in rows])
        trie.add(np.array([trie.language_id(language) for language, _ in rows]), ids)
        runs += trie.spill()
        assert trie.held <= phrase_trie.MOST_PHRASES
    runs += trie.spill(everything=True)
    assert len(runs) > 30 and not trie.held
    for run in runs:
        rows = run.to_pylist()
        phrases_of_run = [(r["lang"], r["head"], r["tail"]) for r in rows]
        assert phrases_of_run == sorted(phrases_of_run)
        for r in rows:
            found[r["lang"], f"{r['head']} {r['tail']}"] += r["n"]
    assert found == expected


def test_no_texts_give_no_phrases(spark):
    docs = spark.createDataFrame([("en", None)], "lang string, text string")
    assert phrases.collocations(docs).count() == 0
    assert phrases.collocations(docs.where(F.lit(False))).count() == 0
