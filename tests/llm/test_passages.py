"""Removal of repeated passages against a plain version, on texts made up for the test."""

from __future__ import annotations

import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from combofold.llm import passages
from combofold.llm.word_index import WordIndex


def _plain(texts, min_words):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    count = Counter(tuple(w[i:i + min_words]) for w in words for i in range(len(w) - min_words + 1))
    for w in words:
        hit = set()
        for i in range(len(w) - min_words + 1):
            if count[tuple(w[i:i + min_words])] > 1:
                hit.update(range(i, i + min_words))
        yield len(w), len(hit), " ".join(x for i, x in enumerate(w) if i not in hit)


def _texts():
    random = np.random.default_rng(7)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "\x00", "東京", "a b"]
    passage = " ".join(random.choice(vocabulary, 60))
    texts = [None, "", " \n\t", "short", "a " * 90, "b c " * 30, "x" * 5000]
    for i in range(120):
        own = random.choice(vocabulary, random.integers(1, 300)).tolist()
        if i % 3 == 0:  # a third of the texts share a passage
            own.insert(random.integers(0, len(own)), passage if i % 2 else passage.replace(" ", "\n  "))
        texts.append(" ".join(own))
    near = texts[30].split()
    near[len(near) // 2] = "changed"
    return texts + [" ".join(near)] + [texts[40]] * 20


@pytest.mark.parametrize("min_words", [35, 3])
def test_removal_equals_a_plain_version(spark, min_words):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, high long").repartition(4)
    out = passages.remove_repeated_passages(docs, min_words=min_words).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_removed, r.kept_text) for r in out] == list(_plain(texts, min_words))
    assert [r.high for r in out] == list(range(len(texts))) and [r.text for r in out] == texts


def test_small_blocks_and_indexes_give_the_same(monkeypatch):
    texts = _texts()
    hot = np.arange(passages.SLOTS) % 3 == 0
    shared = SimpleNamespace(value=(hot, np.full(1, ~np.uint64(0))))
    for name, value in {"INDEX_WORDS": 500, "BLOCK_WORDS": 90, "RUN": 7}.items():
        monkeypatch.setattr(passages, name, value)
    batch = pa.RecordBatch.from_pydict({"text": texts, "high": list(range(len(texts))), "low": [0] * len(texts)})
    segments = pa.Table.from_batches(passages._distinct_segments(iter([batch]), 35, shared)).sort_by([("gram", "ascending"), ("segment", "ascending")])
    runs = pa.Table.from_batches(passages._search(iter(segments.to_batches()), 35)).to_pylist()
    found = [set() for _ in texts]
    for place in pa.Table.from_batches(passages._places(iter([batch]), 35, shared)).to_pylist():
        for run in runs:
            if (run["gram"], run["segment"]) == (place["gram"], place["segment"]):
                found[place["high"]].update(range(place["at"] + run["start"], place["at"] + run["end"]))
    assert [len(f) for f in found] == [removed for _, removed, _ in _plain(texts, 35)]


def test_an_empty_table_stays_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert passages.passage_removal_report(docs).collect() == []


def test_index_finds_all_repeated_runs():
    random = np.random.default_rng(3)
    for _ in range(60):
        sizes, min_words = random.integers(1, 30, random.integers(1, 12)), int(random.integers(1, 7))
        sequences = [random.integers(0, random.integers(1, 5), n) for n in sizes]
        weights = random.integers(1, 3, len(sizes))
        count = Counter()
        for s, n in zip(sequences, weights.tolist()):
            for i in range(len(s) - min_words + 1):
                count[tuple(s[i:i + min_words])] += n
        want = [{j for i in range(len(s) - min_words + 1) if count[tuple(s[i:i + min_words])] > 1 for j in range(i, i + min_words)}
                for s in sequences]
        found = [set() for _ in sizes]
        for runs in WordIndex(np.concatenate(sequences), np.cumsum(sizes)).repeated(min_words, weights):
            for s, start, end in zip(*runs):
                found[s].update(range(start, end))
        assert found == want
