"""Source mixing, URL verdicts, vector groups and components on small made-up tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from combofold.llm import embeddings, mixing, urls
from combofold.llm.components import connected_components
from combofold.llm.cuckoo import CuckooFilter


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(20, 60)] + [(3, 3), (None, 4), (5, 1), (1, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {**dict.fromkeys(range(100, 141), 100), **dict.fromkeys([7, *range(20, 60)], 7), 1: 1, 5: 1}
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_cuckoo_filter_keeps_added_keys_and_forgets_removed_ones():
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 6000)
    kept, gone, new = np.split(keys, 3)
    filter_ = CuckooFilter.of(np.r_[kept, gone])
    filter_.remove(gone)
    filter_ = CuckooFilter.from_bytes(filter_.to_bytes())
    assert filter_.contains(kept).all() and filter_.contains(np.r_[gone, new]).mean() < 0.01
    assert filter_.add(new) and filter_.contains(np.r_[kept, new]).all()


def _corpus(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(1, 90), source, 1, "x") for i, source in enumerate(["a"] * 900 + ["b"] * 30 + ["é"] * 300 + [None] * 200)]
    rows += [(5000, None, "a", None, None), (5001, "", "empty", None, None), rows[0], (None, "w w", "b", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shard int, block string")


def test_a_mix_meets_its_targets_and_repeats_itself(spark):
    docs = _corpus(spark)
    report = mixing.mix_report(docs).collect()
    assert len(report) == docs.count()
    sources = {r.source: r for r in docs.groupBy("source").agg(F.sum(F.size(F.filter(F.split("text", " "), lambda w: w != ""))).alias("n")).collect()}
    sizes = {s: r.n or 0 for s, r in sources.items()}
    weights = dict(zip(["a", "b", "empty", "é", None], [1, 2, 3, 1, 2]))
    expected, open_ = {}, set(sizes)
    while True:  # share what is left until no source is above its cap
        level = (sum(sizes.values()) - sum(expected.values())) / sum(weights[s] for s in open_)
        capped = {s for s in open_ if level * weights[s] > 3 * sizes[s]}
        if not capped:
            break
        expected |= {s: 3 * sizes[s] for s in capped}
        open_ -= capped
    expected |= {s: level * weights[s] for s in open_}
    assert 0 < len(open_) < 4
    source_of = {r.doc_id: r.source for r in docs.collect()}
    taken = dict.fromkeys(sizes, 0)
    for row in report:
        source = source_of[row.doc_id]
        assert row.target == pytest.approx(expected[source]) and row.source_size == sizes[source]
        assert row.taken == row.size * len(row.shards) <= 3 * row.size
        taken[source] += row.taken
    assert all(abs(taken[s] - expected[s]) <= 90 for s in sizes)
    assert sorted(map(str, report)) == sorted(map(str, mixing.mix_report(docs.repartition(7)).collect()))

    mixed = mixing.mix(docs)
    assert mixed.columns == ["doc_id", "text", "source", "block", "shard"]
    assert mixed.count() == sum(len(r.shards) for r in report)
    assert mixing.mix_report(docs.limit(0)).count() == 0


def test_verdicts_follow_rules_first_and_aliases_second(spark):
    pages = spark.createDataFrame([
        (1, "https://A.example.org/es/x", "", 1), (2, "http://b.net/plain", '<link href="https://a.example.org/es/y" rel=canonical>', 1),
        (3, "http://c.com/fr/1", '<META HTTP-EQUIV="refresh" content="0; URL=http://b.net/plain">', 1), (4, "https://myexample.org/en/1?q#f", None, 1),
        (5, None, None, 1), (6, "no scheme", "", 1), (7, "http://d.net?x=://y", "", 1), (7, "http://d.net?x=://y", "", 1)],
        "page_id int, url string, html string, path int")
    got = urls.judge_urls(pages, urls.page_links(pages), urls.rule_table(spark, urls.RULES))
    assert sorted(tuple(r) for r in got.select("page_id", "host", "path", F.coalesce("rule", F.lit("-")), "verdict").collect()) == [
        (1, "a.example.org", "/es/x", "example.org/es/", "block"), (2, "b.net", "/plain", "-", "block"), (3, "c.com", "/fr/1", "com/fr/", "allow"),
        (4, "myexample.org", "/en/1", "org/", "allow"), (5, "", "", "-", "allow"), (6, "", "", "-", "allow"),
        (7, "d.net", "", "-", "allow"), (7, "d.net", "", "-", "allow")]
    assert urls.judge_urls(pages.limit(0), urls.page_links(pages.limit(0)), urls.rule_table(spark, urls.RULES)).count() == 0


@pytest.mark.parametrize("block", [embeddings.BLOCK, 200])
def test_vector_links_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(600, 32))
    near = base[:300] + rng.uniform(0.3, 0.5, (300, 1)) * rng.normal(size=(300, 32))  # cosines around 0.9
    hot = base[0] + 0.05 * rng.normal(size=(300, 32))
    rows = np.r_[base, near, hot, base[:20], 3 * base[:20]]
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    least = np.arange(len(rows))
    while True:
        lower = np.where(linked, least, len(rows)).min(axis=1)
        if (lower == least).all():
            break
        least = lower
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [1.0] * 5]
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate([*rows.tolist(), *odd])], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(vectors).collect()}
    found = sum(got[i].n_links for i in range(len(rows)))
    assert found >= 0.98 * (linked.sum() - len(rows))
    assert all(got[i].n_links <= linked[i].sum() - 1 for i in range(len(rows)))
    assert np.mean([got[i].component_id == least[i] for i in range(len(rows))]) > 0.98
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(len(rows), len(rows) + len(odd)))


def test_no_link_of_a_large_group_of_near_copies_is_lost(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 100)  # cuts the group into many lists
    rng = np.random.default_rng(4)
    rows = np.r_[rng.normal(size=(2000, 64)), rng.normal(size=64) + 0.27 * rng.normal(size=(4000, 64))]
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    vectors = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in embeddings.near_duplicate_vectors(vectors).collect()}
    assert [got[i] for i in range(len(rows))] == ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()
