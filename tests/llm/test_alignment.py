"""Token alignment against a plain version, on small texts made up for the test."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from combofold.llm import alignment
from combofold.llm.perfect_hash import PerfectHash, build_shard

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR names no tokenizers", allow_module_level=True)
BYTE_LEVEL, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
FILES = alignment.token_files(BYTE_LEVEL, PIECES)

TEXTS = [None, "", " ", "\n", "x", "Unbelievable   spaces \n\n and\ttabs ", "naïve café, übergroß — 東京 は 広い", "<|endoftext|> <s> </s> <unk>",
         "it's we'll 'tis 12345 6.7e8", "a▁b", "🙂🙂 👩‍👩‍👧 ok", "\x00 nul", "　wide  nbsp\x1c x\x85 y", "the same text", "the same text",
         "a" * 3000, "  lead", "ends with spaces   ", "аблока слово", "ab" * 50 + " " + "=" * 333]


def _plain(texts):
    """Whole texts encoded at once, all links written out."""
    first, second = FILES()
    model = Tokenizer.from_file(BYTE_LEVEL)
    model.encode_special_tokens = True
    rows, holders = [], Counter()
    for text in texts:
        groups = []
        if text:
            a, b = model.encode(" " + text, add_special_tokens=False).ids, second.model.encode(text)
            want = (" " + text).encode()
            if b"".join(first.tokens[i] for i in a) == want == b"".join(second.tokens[i] for i in b):
                at_a = at_b = 0
                group = ([], [])
                a, b = a[::-1], b[::-1]
                while a or b:
                    if at_a <= at_b:
                        group[0].append(a.pop())
                        at_a += len(first.tokens[group[0][-1]])
                    else:
                        group[1].append(b.pop())
                        at_b += len(second.tokens[group[1][-1]])
                    if at_a == at_b:
                        groups.append(group)
                        group = ([], [])
        links = [(x, y) for xs, ys in groups for x in xs for y in ys]
        holders.update(set(links))
        rows.append((groups, links))
    best = {}
    for (x, _), n in holders.items():
        best[x] = max(best.get(x, 0), n)
    for groups, links in rows:
        text = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)
        yield (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
               sum(holders[p] == best[p[0]] for p in links), sum(holders[p] for p in links),
               hashlib.sha256(text.encode()).hexdigest() if groups else "")


def _measured(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    return [tuple(r)[1:] for r in sorted(alignment.alignment_report(docs, FILES).collect())]


def test_alignment_equals_a_plain_version(spark):
    assert _measured(spark, TEXTS) == list(_plain(TEXTS))


def test_many_blocks_and_cut_texts_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(alignment, "SHARD_PAIRS", 40)
    monkeypatch.setattr(alignment, "BLOCK_SHARDS", 8)
    text = b"one two  three \n four" * 9
    [[(_, units)], *_] = alignment.unit_runs([text])
    monkeypatch.setattr(alignment, "PIECE_CHARS", 20)
    runs = [r for run in alignment.unit_runs([text]) for r in run]
    assert len(runs) > 5 and [u for _, part in runs for u in part] == units
    assert _measured(spark, TEXTS) == list(_plain(TEXTS))


def test_other_columns_stay_and_an_empty_table_stays_empty(spark):
    docs = spark.createDataFrame([(1, "a b", 0.5, "x")], "doc_id long, text string, n_a double, source string")
    for rows, n in ((docs, 1), (docs.limit(0), 0)):
        out = alignment.align_documents(rows, alignment.count_pairs(rows, FILES), FILES)
        assert out.columns == ["doc_id", "text", "source", *alignment.MEASURES, "groups_sha256"]
        assert [tuple(r)[:5] for r in out.collect()] == [(1, "a b", "x", 2, 2)] * n


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 20_000))
    parts = {s: build_shard(keys[keys % 7 == s]) for s in range(7)}
    assert sorted(PerfectHash(7, parts).index(keys)) == list(range(len(keys)))
    assert len(PerfectHash(7, {}).index(keys)) == len(keys)
