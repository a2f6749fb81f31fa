"""Fold assignment: greedy plan against a plain loop, exact random folds, group folds."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from combofold.operators import folds


def plan_folds(sizes: list[int], k: int) -> tuple[list[int], list[int]]:
    """Loads and group counts per fold from the segment plan."""
    hist = Counter(sizes)
    plan = folds.greedy_plan(sorted(hist.items()), k)
    return plan.loads, plan.groups


def greedy_loop(sizes: list[int], k: int) -> list[int]:
    """Plain greedy balancing, one group at a time."""
    loads = [0] * k
    out = []
    for s in sorted(sizes, reverse=True):
        f = min(range(k), key=lambda i: (loads[i], i))
        loads[f] += s
        out.append(f)
    return out


def loop_folds(sizes: list[int], k: int) -> tuple[list[int], list[int]]:
    loads, groups = [0] * k, [0] * k
    for s, f in zip(sorted(sizes, reverse=True), greedy_loop(sizes, k)):
        loads[f] += s
        groups[f] += 1
    return loads, groups


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=40), min_size=1, max_size=200),
       st.integers(min_value=2, max_value=12))
def test_greedy_plan_matches_plain_greedy_loop(sizes, k):
    assert plan_folds(sizes, k) == loop_folds(sizes, k)


def test_greedy_plan_segments_replay_the_loop():
    rng = random.Random(7)
    for _ in range(200):
        sizes = [rng.choice([1, 1, 2, 3, 5, 8, 13]) for _ in range(rng.randint(1, 120))]
        k = rng.randint(2, 9)
        plan = folds.greedy_plan(sorted(Counter(sizes).items()), k)
        expected = greedy_loop(sizes, k)
        got = []
        for s in sorted(Counter(sizes), reverse=True):
            for seg in plan.segments[s]:
                for r in range(seg.start, seg.end):
                    got.append(seg.cycle[(r - seg.start) % len(seg.cycle)])
        assert got == expected


@pytest.mark.parametrize("n, k", [(10, 10), (47, 10), (40, 10), (35, 5), (7, 3), (5000, 4)])
def test_random_folds_have_exact_sizes(spark, n, k):
    sizes = Counter(r["fold"] for r in folds.random_kfold(spark.range(n), k, 3).collect())
    q, m = divmod(n, k)
    assert sizes == Counter({f: q + 1 if f <= m else q for f in range(1, k + 1)})


def test_random_folds_rank_few_rows_and_spread_hot_copies(spark, monkeypatch):
    ranked = []
    rank = folds.seeded_rank
    monkeypatch.setattr(folds, "seeded_rank", lambda *args: ranked.append(rank(*args)) or ranked[-1])
    folds.random_kfold(spark.range(100_000), 10, 3)
    assert ranked[0].n < 1_000
    hot = spark.range(100_000).select(F.when(F.col("id") < 30_000, -1).otherwise(F.col("id")).alias("id"))
    sizes = folds.random_kfold(hot, 10, 3).groupBy("fold").agg(
        F.count("*").alias("n"), F.count(F.when(F.col("id") == -1, 1)).alias("hot")).collect()
    assert [r["n"] for r in sizes] == [10_000] * 10
    assert all(2_800 < r["hot"] < 3_100 for r in sizes)


def _rows(spark):
    # Made-up experiment rows with exact copies, NULL ids and a NaN response.
    data = [(i % 7, f"d{i % 5}", f"d{(i * 3) % 11}", f"c{i % 4}", float(i) if i % 9 else float("nan"))
            for i in range(203)]
    data += [(1, "d1", "d3", "c1", 1.0)] * 25 + [(2, None, "d3", None, None)] * 3
    return spark.createDataFrame(data, "experiment_id long, a string, b string, cell string, y double")


def test_random_kfold_sizes_and_repeatability(spark):
    df = _rows(spark)
    n = df.count()
    one = folds.random_kfold(df, 10, 3)
    sizes = Counter(r["fold"] for r in one.collect())
    q, m = divmod(n, 10)
    assert sorted(sizes.values(), reverse=True) == [q + 1] * m + [q] * (10 - m)
    assert all(sizes[f] == q + 1 for f in range(1, m + 1))
    # The same rows in another order and partitioning get the same folds.
    other = folds.random_kfold(df.repartition(5).orderBy(F.rand(1)), 10, 3)
    key = ["experiment_id", "a", "b", "cell", "y", "fold"]
    a = Counter(tuple(r[c] if r[c] == r[c] else "nan" for c in key) for r in one.collect())
    b = Counter(tuple(r[c] if r[c] == r[c] else "nan" for c in key) for r in other.collect())
    assert a == b


def test_seeded_positions_are_a_permutation_and_depend_on_seed(spark):
    df = _rows(spark)
    n = df.count()
    p3 = folds.seeded_positions(df, 3).collect()
    assert sorted(r["position"] for r in p3) == list(range(1, n + 1))
    p4 = folds.seeded_positions(df, 4).collect()
    order3 = [r["experiment_id"] for r in sorted(p3, key=lambda r: r["position"])]
    order4 = [r["experiment_id"] for r in sorted(p4, key=lambda r: r["position"])]
    assert order3 != order4


def test_random_kfold_rejects_bad_k(spark):
    df = _rows(spark)
    with pytest.raises(ValueError):
        folds.random_kfold(df, 1, 3)
    with pytest.raises(ValueError):
        folds.random_kfold(df.limit(5), 6, 3)


def test_group_kfold_keeps_groups_whole_with_greedy_loads(spark):
    df = _rows(spark)
    group = [F.least("a", "b"), F.greatest("a", "b")]
    out = folds.group_kfold(df, 4, group).collect()
    assert len(out) == df.count()
    where = {}
    loads = Counter()
    for r in out:
        g = (min(r["a"], r["b"]) if r["a"] and r["b"] else (r["a"] or r["b"]),
             max(r["a"], r["b"]) if r["a"] and r["b"] else (r["a"] or r["b"]))
        where.setdefault(g, set()).add(r["fold"])
        loads[r["fold"]] += 1
    assert all(len(v) == 1 for v in where.values())
    sizes = Counter()
    for r in df.collect():
        lo = min(r["a"], r["b"]) if r["a"] and r["b"] else (r["a"] or r["b"])
        hi = max(r["a"], r["b"]) if r["a"] and r["b"] else (r["a"] or r["b"])
        sizes[(lo, hi)] += 1
    expected, _ = loop_folds(list(sizes.values()), 4)
    assert [loads[f] for f in range(1, 5)] == expected


def test_group_kfold_rejects_more_folds_than_groups(spark):
    df = _rows(spark)
    with pytest.raises(ValueError):
        # Four cell lines plus NULL, a group of its own: five groups.
        folds.group_kfold(df, 6, [F.col("cell")])


def test_fold_loads_reports_rows_and_groups(spark):
    df = _rows(spark)
    loads = folds.fold_loads(df, 3, [F.col("cell")]).orderBy("fold").collect()
    sizes = Counter(r["cell"] for r in df.collect())
    expected_rows, expected_groups = loop_folds(list(sizes.values()), 3)
    assert [r["rows"] for r in loads] == expected_rows
    assert [r["pairs"] for r in loads] == expected_groups
