"""Queries over the stored tables, checked against brute force in pandas."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pandas as pd
import pytest

from combofold.plans import queries as q

from conftest import data_root


def frame(folder: str, table: str) -> pd.DataFrame:
    return duckdb.connect().execute(
        f"SELECT * FROM read_parquet('{os.path.join(data_root(), folder, table)}.parquet')").df()


def varies(values: pd.Series) -> bool:
    missing = values.isna().any()
    present = values.dropna()
    return bool(missing or present.nunique() > 1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("table,key,query", [
    ("drug_features", "smiles", q.drug_feature_variation),
    ("cell_line_features", "name", q.cell_line_feature_variation),
])
def test_feature_variation_matches_pandas(spark, folder, table, key, query):
    df = frame(folder, table)
    got = {r["column_name"]: (r["position"], r["varies"]) for r in
           query(spark, os.path.join(data_root(), folder)).collect()}
    cols = [c for c in df.columns if c != key]
    assert got == {c: (i, varies(df[c])) for i, c in enumerate(cols, start=1)}
    assert not got["fp_000" if table == "drug_features" else "gx_0007"][1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feature_table_profile_matches_pandas(spark, folder):
    got = {(r["table_name"], r["column_name"]): (r["rows"], r["missing"], r["distinct_values"]) for r in
           q.feature_table_profile(spark, os.path.join(data_root(), folder)).collect()}
    want = {}
    for table, key in (("drug_features", "smiles"), ("cell_line_features", "name")):
        df = frame(folder, table)
        for c in df.columns:
            if c != key:
                want[(table, c)] = (len(df), int(df[c].isna().sum()), int(df[c].dropna().nunique()))
    assert got == want


def _usable_keys(folder: str, table: str, key: str) -> set:
    """Keys whose rows are all identical (NULL equal to NULL, NaN equal to NaN)."""
    df = frame(folder, table)
    distinct = df.drop_duplicates()
    counts = distinct[key].value_counts()
    return set(counts[counts == 1].index)


def _usable(folder: str) -> pd.DataFrame:
    combos = frame(folder, "combinations")
    drugs = _usable_keys(folder, "drug_features", "smiles")
    cells = _usable_keys(folder, "cell_line_features", "name")
    a, b, c = combos["drug_a_id"], combos["drug_b_id"], combos["cell_line_id"]
    mono = a.notna() & b.notna() & (a == b)
    return combos[~mono & a.isin(drugs) & b.isin(drugs) & c.isin(cells)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sketches_stay_within_their_bounds(spark, folder):
    d = os.path.join(data_root(), folder)
    usable = _usable(folder)
    n = len(usable)
    f = Counter(usable["cell_line_id"])
    est = {r["cell_line_id"]: r["est_rows"] for r in q.approx_cell_line_frequencies(spark, d).collect()}
    for cell, count in f.items():
        if count >= 0.01 * n:
            assert cell in est
        if count < 0.009 * n:
            assert cell not in est
    for cell, e in est.items():
        assert abs(e - f[cell]) <= 0.001 * n
    pairs = Counter((min(x, y), max(x, y)) for x, y in zip(usable["drug_a_id"], usable["drug_b_id"]))
    est_pairs = {(r["pair_lo"], r["pair_hi"]): r["est_rows"] for r in q.approx_largest_drug_pairs(spark, d).collect()}
    for p, count in pairs.items():
        if count >= 0.001 * n:
            assert p in est_pairs
        if count < 0.0009 * n:
            assert p not in est_pairs
    for p, e in est_pairs.items():
        assert abs(e - pairs[p]) <= 0.0001 * n
    top = [r["cell_line_id"] for r in q.approx_top_cell_lines(spark, d).orderBy("rank").collect()]
    f3 = sorted(f.values(), reverse=True)[2]
    assert len(top) == 3 == len(set(top))
    assert all(f[c] >= f3 - 0.001 * n for c in top)
    assert all(c in top for c, v in f.items() if v > f3 + 0.001 * n)
    distinct = q.approx_distinct_drug_pairs(spark, d).first()["est_pairs"]
    assert math.isclose(distinct, len(pairs), rel_tol=0.02)
    per_cell = {r["cell_line_id"]: r["est_drugs"] for r in q.approx_distinct_drugs_per_cell_line(spark, d).collect()}
    for cell, g in usable.groupby("cell_line_id"):
        true = len(set(g["drug_a_id"]) | set(g["drug_b_id"]))
        assert math.isclose(per_cell[cell], true, rel_tol=0.05)


def _greedy(sizes: list[int], k: int) -> tuple[list[int], list[int]]:
    loads, groups = [0] * k, [0] * k
    for s in sorted(sizes, reverse=True):
        f = min(range(k), key=lambda i: (loads[i], i))
        loads[f] += s
        groups[f] += 1
    return loads, groups


def _pair(a, b):
    return (min(a, b), max(a, b))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_non_constant_features_match_pandas(spark, folder):
    usable = _usable(folder)
    got = sorted(r["feature"] for r in q.non_constant_features(spark, os.path.join(data_root(), folder)).collect())
    want = []
    for table, key, roles in (("drug_features", "smiles", [("drug_a", "drug_a_id"), ("drug_b", "drug_b_id")]),
                              ("cell_line_features", "name", [("gene", "cell_line_id")])):
        df = frame(folder, table).drop_duplicates()
        keys = _usable_keys(folder, table, key)
        df = df[df[key].isin(keys)]
        for prefix, role in roles:
            rows = df[df[key].isin(set(usable[role]))]
            want += [f"{prefix}_{c}" for c in df.columns if c != key and varies(rows[c])]
    assert got == sorted(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_group_fold_queries_follow_the_greedy_rule(spark, folder):
    d = os.path.join(data_root(), folder)
    usable = _usable(folder)
    pair_sizes = Counter(_pair(a, b) for a, b in zip(usable["drug_a_id"], usable["drug_b_id"]))
    loads, groups = _greedy(list(pair_sizes.values()), 10)
    got = sorted((r["fold"], r["rows"], r["pairs"]) for r in q.greedy_fold_loads(spark, d).collect())
    assert got == [(f + 1, loads[f], groups[f]) for f in range(10)]

    rows = q.drug_pair_kfold(spark, d).select("drug_a_id", "drug_b_id", "fold").collect()
    per_fold, where = Counter(), {}
    for r in rows:
        per_fold[r["fold"]] += 1
        where.setdefault(_pair(r["drug_a_id"], r["drug_b_id"]), set()).add(r["fold"])
    assert [per_fold[f] for f in range(1, 11)] == loads
    assert all(len(v) == 1 for v in where.values())

    split = q.fold_train_test_split(spark, d).select("drug_a_id", "drug_b_id", "split").collect()
    loads5, _ = _greedy(list(pair_sizes.values()), 5)
    assert sum(1 for r in split if r["split"] == "test") == loads5[0]
    sides = {}
    for r in split:
        sides.setdefault(_pair(r["drug_a_id"], r["drug_b_id"]), set()).add(r["split"])
    assert all(len(v) == 1 for v in sides.values())

    cell_sizes = Counter(usable["cell_line_id"])
    cell_loads, cell_groups = _greedy(list(cell_sizes.values()), 5)
    cells = q.cell_line_group_kfold(spark, d).select("cell_line_id", "fold").collect()
    per_fold, where = Counter(), {}
    for r in cells:
        per_fold[r["fold"]] += 1
        where.setdefault(r["cell_line_id"], set()).add(r["fold"])
    assert [per_fold[f] for f in range(1, 6)] == cell_loads
    assert all(len(v) == 1 for v in where.values())
    assert sorted(Counter(next(iter(v)) for v in where.values()).values()) == sorted(cell_groups)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_random_fold_queries_are_exact(spark, folder):
    d = os.path.join(data_root(), folder)
    usable = _usable(folder)
    n = len(usable)
    pair_rows = Counter(_pair(a, b) for a, b in zip(usable["drug_a_id"], usable["drug_b_id"]))
    spread = {(r["pair_lo"], r["pair_hi"]): (r["rows"], r["folds"]) for r in q.pair_fold_spread(spark, d).collect()}
    assert {p: v[0] for p, v in spread.items()} == dict(pair_rows)
    assert all(1 <= f <= min(rows, 10) for rows, f in spread.values())
    assert any(f > 1 for _, f in spread.values())
    positions = sorted(r["position"] for r in q.seeded_shuffle(spark, d).select("position").collect())
    assert positions == list(range(1, n + 1))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fold_unseen_entities_match_the_folds(spark, folder):
    d = os.path.join(data_root(), folder)
    folded = q.drug_pair_kfold(spark, d).select("drug_a_id", "drug_b_id", "cell_line_id", "fold").collect()
    where = {}
    for r in folded:
        for kind, i in (("drug", r["drug_a_id"]), ("drug", r["drug_b_id"]), ("cell_line", r["cell_line_id"])):
            where.setdefault((kind, i), set()).add(r["fold"])
    want = Counter()
    for (kind, _), fs in where.items():
        for f in fs:
            want[(f, kind, "entities")] += 1
            if len(fs) == 1:
                want[(f, kind, "unseen")] += 1
    got = q.fold_unseen_entities(spark, d).collect()
    assert {(r["fold"], r["kind"], "entities"): r["entities"] for r in got} == \
        {k: v for k, v in want.items() if k[2] == "entities"}
    assert all(r["unseen"] == want[(r["fold"], r["kind"], "unseen")] for r in got)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_single_step_queries_match_pandas(spark, folder):
    d = os.path.join(data_root(), folder)
    usable = _usable(folder)
    drugs_used = set(usable["drug_a_id"]) | set(usable["drug_b_id"])
    got = sorted(r["smiles"] for r in q.used_drug_features(spark, d).select("smiles").collect())
    assert got == sorted(drugs_used)
    cells = sorted(r["name"] for r in q.used_cell_line_features(spark, d).select("name").collect())
    assert cells == sorted(set(usable["cell_line_id"]))
    roles = Counter(r["role"] for r in q.role_feature_rows(spark, d).select("role").collect())
    assert roles == Counter({"drug_a": usable["drug_a_id"].nunique(), "drug_b": usable["drug_b_id"].nunique(),
                             "cell_line": usable["cell_line_id"].nunique()})
    n = len(usable)
    assert q.select_fold(spark, d).count() == -(-n // 10)
    attached = q.attach_drug_features(spark, d)
    assert attached.count() == n
    assert any(c.startswith("drug_a_") for c in attached.columns) and any(c.startswith("drug_b_") for c in attached.columns)
    genes = q.attach_cell_line_features(spark, d)
    assert genes.count() == n and any(c.startswith("gene_") for c in genes.columns)
