"""Shuffled folds, extended drug-pair folds and folds of unseen drugs, on the stored tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from combofold.config import BuildOptions, Roles
from combofold.operators import folds
from combofold.plans import build, queries
from combofold.session import new_run_dir

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
K = 5


def _greedy(weights, loads=None):
    """Final loads of taking weights by size, each to the lightest fold."""
    loads = list(loads or [0] * K)
    for w in sorted(weights, reverse=True):
        loads[loads.index(min(loads))] += w
    return loads


def test_folds_are_shuffled_with_their_mirrored_rows(spark):
    rows = queries.shuffle_within_fold(spark, DATA).toPandas()
    assert len(rows) == 2 * queries.usable_rows(spark, DATA).count()
    for _, fold in rows.groupby("fold"):
        assert sorted(fold.position) == list(range(1, len(fold) + 1))
        first_half = fold[fold.position <= len(fold) / 2]
        assert 0.3 < first_half.mirrored.mean() < 0.7


def test_the_order_depends_only_on_seed_and_rows(spark):
    rows = spark.range(400).select((F.col("id") % 90).alias("x"), (F.col("id") % 2 + 1).cast("int").alias("fold"))
    orders = [sorted(map(tuple, folds.shuffled_folds(df, seed).collect())) for df, seed in
              ((rows, 1), (rows.repartition(7).orderBy(F.desc("x")), 1), (rows, 2))]
    assert orders[0] == orders[1] != orders[2]
    assert sorted(r[-1] for r in orders[0]) == list(range(400))


def test_one_shuffle_leaves_each_task_a_range_of_one_fold(spark):
    rows = spark.range(6000).select("id", F.when(F.col("id") % 3 == 0, 2).otherwise(1).alias("fold"))
    shuffled, sizes = folds.shuffle_folds(rows, 1, lambda n: n // 1000)
    tasks = shuffled.groupBy(F.spark_partition_id().alias("task")).agg(
        F.min("row_id").alias("first"), F.max("row_id").alias("last"), F.count("*").alias("n"), F.count_distinct("fold").alias("folds")).collect()
    assert sizes == {1: 4000, 2: 2000}
    assert len(tasks) == 6
    for task in tasks:
        assert task["folds"] == 1 and task["last"] - task["first"] + 1 == task["n"]
        assert 800 < task["n"] < 1200


def test_later_experiments_extend_the_folds(spark):
    rows = queries.extend_drug_pair_folds(spark, DATA).toPandas()
    usable = queries.usable_rows(spark, DATA)
    columns = ["experiment_id", "drug_a_id", "drug_b_id", "cell_line_id", "plate_id", "loaded_at"]
    assert Counter(map(tuple, rows[columns].values.tolist())) == Counter(map(tuple, usable.select(columns).toPandas().values.tolist()))
    rows["pair"] = [tuple(sorted(p)) for p in zip(rows.drug_a_id, rows.drug_b_id)]
    assert (rows.groupby("pair").fold.nunique() == 1).all()
    assert (rows.added == (rows.loaded_at >= "2024-01-01")).all()
    first, later = rows[~rows.added], rows[rows.added]
    loads = first.groupby("fold").size().reindex(range(1, K + 1), fill_value=0).tolist()
    assert sorted(loads) == sorted(_greedy(first.groupby("pair").size()))
    known = later.pair.isin(set(first.pair))
    loads = [n + m for n, m in zip(loads, later[known].groupby("fold").size().reindex(range(1, K + 1), fill_value=0))]
    assert rows.groupby("fold").size().tolist() == _greedy(later[~known].groupby("pair").size(), loads)


def test_an_extension_keeps_the_feature_columns_and_the_first_build(spark):
    tables, options = queries.inputs(spark, DATA), BuildOptions(n_splits=K, seed=1, output_format="parquet", split="drug_pairs")
    old = F.col("experiment_id") % 3 > 0
    first = build.build_datasets(spark, queries.replace(tables, combinations=tables.combinations.where(old)), new_run_dir(spark, "first"), options)
    before = first.meta(spark).count()
    new = queries.replace(tables, combinations=tables.combinations.where(~old))
    added = build.extend_datasets(spark, new, first.output_dir, new_run_dir(spark, "added"), options)
    assert added.features(spark).columns == first.features(spark).columns
    assert first.meta(spark).count() == before
    assert added.features(spark).join(added.meta(spark), ["row_id", "fold", "synergy"]).count() >= added.meta(spark).dropna(subset="synergy").count()
    with pytest.raises(FileNotFoundError):
        build.extend_datasets(spark, new, new_run_dir(spark, "nothing"), new_run_dir(spark, "added"), options)


def test_held_out_drugs_are_unseen_in_training(spark):
    roles = Roles()
    result = queries.run_build(spark, DATA, "unseen", BuildOptions(n_splits=K, seed=1, split="unseen_drugs", output_format="parquet"))
    meta = result.meta(spark)
    weights = Counter(d for r in queries.usable_rows(spark, DATA).collect() for d in (r.drug_a_id, r.drug_b_id))
    fold_of = {}
    for r in meta.collect():
        assert fold_of.setdefault(r.drug_a_id, r.drug_a_fold) == r.drug_a_fold and fold_of.setdefault(r.drug_b_id, r.drug_b_fold) == r.drug_b_fold
    loads = [sum(weights[d] for d, f in fold_of.items() if f == p) for p in range(1, K + 1)]
    assert loads == _greedy(weights.values())
    for p in range(1, K + 1):
        train, test = result.train_test(meta, p)
        seen = {d for r in train.collect() for d in (r[roles.drug_a], r[roles.drug_b])}
        assert all(fold_of[d] != p for d in seen) and train.count() + test.count() == meta.count()
    assert sorted(r.row_id for r in result.features(spark).select("row_id").collect()) == sorted(r.row_id for r in meta.select("row_id").collect())
    with pytest.raises(ValueError, match="groups"):
        folds.unseen_member_folds(meta.limit(1), K, [roles.drug_a, roles.drug_b])


def test_folds_of_an_earlier_build_are_not_left_behind(spark):
    tables, out = queries.inputs(spark, DATA), new_run_dir(spark, "fewer-folds")
    options = BuildOptions(n_splits=3, seed=1, max_cell_lines=1, layout="flat", mode="overwrite")
    build.build_datasets(spark, tables, out, options)
    with pytest.raises(FileExistsError, match="features_p3.csv, meta_p3.csv"):
        build.build_datasets(spark, tables, out, queries.replace(options, n_splits=2))
