"""The dataset build on a small made-up screen with unusable rows."""

from __future__ import annotations

import glob
import os
import tempfile
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

import screens
from combofold.config import BuildOptions
from combofold.operators import features, joins
from combofold.plans import build
from combofold.plans.build import build_datasets
from combofold.sources.tables import Inputs
from screens import ROLES

K = 4


def _build(spark, out=None, **options):
    out = out or tempfile.mkdtemp(prefix="build-") + "/out"
    options = BuildOptions(**{"n_splits": K, "seed": 11, "layout": "flat"} | options)
    return build_datasets(spark, Inputs(*screens.frames(spark)), out, options, ROLES), out


def _read(out, kind, p):
    return pd.read_csv(os.path.join(out, f"{kind}_p{p}.csv"), float_precision="round_trip")


def _folds(out, kind="meta", k=K):
    return [_read(out, kind, p) for p in range(1, k + 1)]


def _rows(tables):
    return Counter(tuple(r) for t in tables for r in t.itertuples(index=False))


def _pair_folds(metas):
    found = defaultdict(set)
    for p, meta in enumerate(metas):
        for a, b in zip(meta[ROLES.drug_a], meta[ROLES.drug_b]):
            found[frozenset((a, b))].add(p)
    return found


@pytest.fixture(scope="module")
def random_build(spark):
    return _build(spark)


def test_random_folds_hold_the_usable_rows_in_equal_parts(random_build):
    _, out = random_build
    usable = screens.usable(screens.experiments())
    metas = _folds(out)
    assert _rows(metas) == _rows([usable])
    assert [len(m) for m in metas] == [len(usable) // K + (p < len(usable) % K) for p in range(K)]
    assert any(len(p) > 1 for p in _pair_folds(metas).values())
    assert sorted(os.path.basename(p) for p in glob.glob(f"{out}/*.csv")) == sorted(
        f"{kind}_p{p}.csv" for kind in ("features", "meta") for p in range(1, K + 1))


def test_feature_rows_describe_their_metadata_rows(random_build):
    _, out = random_build
    compounds, lines = screens.compounds().set_index(ROLES.drug_key), screens.lines().set_index(ROLES.cell_line_key)
    for features, meta in zip(_folds(out, "features"), _folds(out)):
        assert list(features.columns) == screens.FEATURES
        expected = pd.DataFrame({
            **{f"drug_{role}_{c}": compounds.loc[meta[drug], c].values for role, drug in (("a", ROLES.drug_a), ("b", ROLES.drug_b))
               for c in ("mass", "rings")},
            "gene_tp": lines.loc[meta[ROLES.cell_line], "tp"].values, ROLES.response: meta[ROLES.response]})
        pd.testing.assert_frame_equal(features, expected[screens.FEATURES], check_dtype=False)


def test_pair_folds_keep_pairs_whole_and_add_mirrored_rows(spark):
    _, out = _build(spark, split="drug_pairs", reverse_drug_pairs=True)
    metas = _folds(out)
    assert all(len(p) == 1 for p in _pair_folds(metas).values())
    usable = screens.usable(screens.experiments())
    assert sum(map(len, metas)) == 2 * len(usable)
    assert max(map(len, metas)) - min(map(len, metas)) <= 2 * Counter(map(frozenset, zip(usable[ROLES.drug_a], usable[ROLES.drug_b]))).most_common(1)[0][1]
    for meta in metas:
        pairs = Counter(zip(meta[ROLES.drug_a], meta[ROLES.drug_b]))
        assert all(pairs[b, a] == n for (a, b), n in pairs.items())


def test_cell_line_limit_keeps_the_most_frequent(spark):
    _, out = _build(spark, max_cell_lines=2)
    counts = screens.usable(screens.experiments())[ROLES.cell_line].value_counts()
    assert set(pd.concat(_folds(out))[ROLES.cell_line]) == set(counts.index[:2])


@pytest.mark.parametrize("options", [{"n_splits": 1}, {"n_splits": 500}, {"n_splits": 40, "split": "drug_pairs"}, {"max_cell_lines": -1},
                                     {"custom_split": lambda df: df.withColumn("fold", F.lit(7))}])
def test_impossible_builds_write_nothing(spark, options):
    out = tempfile.mkdtemp(prefix="build-") + "/out"
    with pytest.raises(ValueError):
        _build(spark, out, **options)
    assert not os.path.exists(out)


def test_all_repeated_and_conflicting_keys_are_written(spark):
    experiments, drugs, lines = screens.frames(spark)
    more = spark.createDataFrame([(f"x{i}", float(j), 1, 1) for i in range(30) for j in range(2)], drugs.schema)
    out = tempfile.mkdtemp(prefix="build-") + "/out"
    build_datasets(spark, Inputs(experiments, drugs.union(more).union(drugs.limit(1)), lines), out, BuildOptions(n_splits=K, seed=1), ROLES)
    report = spark.read.option("header", "true").csv(f"{out}/feature_key_report")
    assert {r["status"]: r["count"] for r in report.groupBy("status").count().collect()} == {"conflicting": 30, "repeated": 1}


def test_build_without_broadcasts_gives_the_same_folds(spark, random_build):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        _, other = _build(spark)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    for kind in ("meta", "features"):
        assert [_rows([t]) for t in _folds(other, kind)] == [_rows([t]) for t in _folds(random_build[1], kind)]


def test_features_of_many_entities_are_looked_up_without_shuffling_rows(spark, monkeypatch):
    experiments, drugs, lines = screens.frames(spark)
    names = screens.FEATURES[:-1]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64b")  # less than either feature table
    try:
        found = {}
        for limit in (1 << 20, 0):
            monkeypatch.setattr(joins, "ENTITY_BYTES", limit)
            matrix = features.assemble_feature_matrix(experiments, features.role_tables(drugs, lines, names, ROLES), ROLES, [ROLES.drug_a])
            plan = matrix._jdf.queryExecution().executedPlan().toString()
            found[limit] = ("SortMergeJoin" in plan, Counter(matrix.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [found[limit][0] for limit in (1 << 20, 0)] == [False, True]
    assert found[0][1] == found[1 << 20][1]


def test_only_repeated_rows_are_set_apart(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "b"), (None, "b"), (3, "c")], "n int, t string")
    once, more = joins.split_repeated(rows, rows.columns)
    assert sorted(r["n"] for r in once.collect()) == [2, 3]
    assert Counter(map(tuple, more.collect())) == {(1, "a"): 2, (None, "b"): 2}


def test_packed_folds_hold_the_same_features_and_each_entity_once(spark):
    tables = screens.frames(spark)
    rows = tables[0].withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(200))))
    drugs = tables[1].select("*", (F.hash(ROLES.drug_key) / 7).alias("ratio"), F.when(F.hash(ROLES.drug_key) % 2 == 0, float("nan")).alias("gaps"),
                             F.concat(F.lit(' "a,\\'), ROLES.drug_key).alias("label"))
    found, size = {}, {}
    for fmt in ("parquet", "packed"):
        out = tempfile.mkdtemp(prefix="build-") + "/out"
        result = build_datasets(spark, Inputs(rows, drugs, tables[2]), out, BuildOptions(n_splits=K, seed=11, output_format=fmt), ROLES)
        matrix = result.features(spark)
        found[fmt] = (matrix.dtypes, Counter(map(str, matrix.collect())))
        size[fmt] = sum(os.path.getsize(f) for f in glob.glob(f"{out}/features/*/*.parquet"))
    assert found["packed"] == found["parquet"]
    assert {"drug_a_ratio", "drug_b_gaps", "drug_a_label"} <= {name for name, _ in found["packed"][0]}
    assert size["packed"] < 0.7 * size["parquet"]
