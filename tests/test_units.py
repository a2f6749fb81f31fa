"""Operators on small literal frames, including empty, NULL and NaN inputs."""

from __future__ import annotations

from dataclasses import replace

import pytest

from combofold.config import Roles
from combofold.operators import clean, ranking, variation

R = Roles(drug_a="drug_a_id", drug_b="drug_b_id", cell_line="cell_line_id", response="y",
          drug_key="id", cell_line_key="id")
COMBOS = "drug_a_id bigint, drug_b_id bigint, cell_line_id bigint, y double"


def pairs(df):
    return sorted((r[0], r[1]) for r in df.select("drug_a_id", "drug_b_id").collect())


def test_drop_monotherapies(spark):
    df = spark.createDataFrame([(i, j, 7, 0.5) for i in range(3) for j in range(3)], COMBOS)
    assert pairs(clean.drop_monotherapies(df, R)) == [(i, j) for i in range(3) for j in range(3) if i != j]
    one = spark.createDataFrame([(70, 70, 7, 0.5)], COMBOS)
    assert clean.drop_monotherapies(one, R).count() == 0
    empty = spark.createDataFrame([], COMBOS)
    assert clean.drop_monotherapies(empty, R).count() == 0


def test_drop_monotherapies_keeps_rows_with_a_missing_id(spark):
    df = spark.createDataFrame([(None, None, 1, 0.0), (1, None, 1, 0.0), ("a ", "a", 1, 0.0)],
                               "drug_a_id string, drug_b_id string, cell_line_id long, y double")
    assert clean.drop_monotherapies(df, R).count() == 3


def test_reverse_drug_pairs_twice_gives_the_input(spark):
    df = spark.createDataFrame([(60, 61, 7, 0.5), (62, 60, 8, float("nan")), (None, 63, 7, None)], COMBOS)
    rev = clean.reverse_drug_pairs(df, R)
    assert pairs(rev.where("drug_a_id is not null")) == [(60, 62), (61, 60), (63, None)]
    back = clean.reverse_drug_pairs(rev, R)
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))


def test_augment_reversed_pairs_keeps_duplicates(spark):
    df = spark.createDataFrame([(40, 41, 7, 0.5), (41, 40, 7, 0.7)], COMBOS)
    out = clean.augment_reversed_pairs(df, R).collect()
    assert len(out) == 4
    assert sorted((r["drug_a_id"], r["drug_b_id"], r["mirrored"]) for r in out) == [
        (40, 41, False), (40, 41, True), (41, 40, False), (41, 40, True)]


def test_drop_constant_features(spark):
    df = spark.range(6).selectExpr("id", "id % 2 AS parity", "12 AS dozen", "id * id AS square")
    assert variation.drop_constant_features(df, "id").columns == ["id", "parity", "square"]
    assert variation.drop_constant_features(df.limit(1), "id").columns == ["id"]
    assert variation.drop_constant_features(df.limit(0), "id").columns == df.columns


def test_any_missing_value_makes_a_column_vary(spark):
    nan = float("nan")
    df = spark.createDataFrame([(1, 1.0, None, nan, "x", True), (2, 1.0, None, 2.0, "x", True)],
                               "id long, same double, nulls double, has_nan double, txt string, flag boolean")
    flags = {r["column_name"]: r["varies"] for r in variation.column_variation(df, "id").collect()}
    assert flags == {"same": False, "nulls": True, "has_nan": True, "txt": False, "flag": False}


def test_top_cell_lines_ties_by_id(spark):
    def top(cells, n=3):
        df = spark.createDataFrame([(1, 2, c, 0.0) for c in cells], COMBOS)
        return [r["cell_line_id"] for r in ranking.top_cell_lines(df, n, R).orderBy("rank").collect()]
    assert top([80] * 2 + [50] * 4 + [70] * 2 + [60]) == [50, 70, 80]
    assert top([80, 50], 5) == [50, 80]
    assert top([]) == []
    with pytest.raises(ValueError):
        top([1, 2], -1)


def test_keep_top_cell_lines_zero_or_none_keeps_all(spark):
    df = spark.createDataFrame([(1, 2, c, 0.0) for c in [1, 1, 2, 3]], COMBOS)
    assert ranking.keep_top_cell_lines(df, 0, R).count() == 4
    assert ranking.keep_top_cell_lines(df, None, R).count() == 4
    assert ranking.keep_top_cell_lines(df, 1, R).count() == 2


def test_non_constant_features_per_role(spark):
    drugs = spark.range(20, 24).selectExpr("id", "id AS own", "id DIV 22 AS half", "9 AS same")
    cells = spark.range(30, 33).selectExpr("id", "'t' AS tissue", "id - 30 AS level")

    def varying(*rows):
        return variation.non_constant_feature_names(spark.createDataFrame([(*r, 0.5) for r in rows], COMBOS), drugs, cells, R)

    assert varying((20, 22, 30)) == []
    # Drugs 20 and 21 are in the same half; 22 and 23 in the other.
    assert varying((20, 22, 30), (21, 20, 31)) == ["drug_a_own", "drug_b_half", "drug_b_own", "gene_level"]
    # Ids without feature rows are ignored.
    assert varying((20, 22, 30), (99, 22, 98)) == []
    assert varying() == []


def test_usable_feature_rows_drop_conflicting_keys(spark):
    nan = float("nan")
    df = spark.createDataFrame(
        [("a", 1.0, None), ("a", 1.0, None), ("b", nan, 2.0), ("b", nan, 2.0), ("c", 1.0, 2.0), ("c", 1.0, 3.0),
         ("d", None, 1.0), ("d", 1.0, None)], "id string, x double, z double")
    usable = sorted(r["id"] for r in clean.usable_feature_rows(df, "id").collect())
    assert usable == ["a", "b"]
    report = {r["key_value"]: (r["rows"], r["distinct_rows"], r["status"])
              for r in clean.feature_key_conflicts(df, "id", "t").collect()}
    assert report == {"a": (2, 1, "repeated"), "b": (2, 1, "repeated"),
                      "c": (2, 2, "conflicting"), "d": (2, 2, "conflicting")}


def test_clean_combinations_uses_exact_text(spark):
    combos = spark.createDataFrame(
        [("A", "B", "KT-1", 1.0), ("A ", "B", "KT-1", 1.0), ("A", "B", "kt-1", 1.0), ("A", "B", "KT1", 1.0),
         ("A", None, "KT-1", 1.0), ("A", "A", "KT-1", 1.0), ("A", "C", "KT-1", float("nan"))],
        "drug_a_id string, drug_b_id string, cell_line_id string, y double")
    drugs = spark.createDataFrame([("A", 1.0), ("B", 2.0), ("C", 3.0), ("C", 4.0)], "id string, f double")
    cells = spark.createDataFrame([("KT-1", 1.0)], "id string, g double")
    out = clean.clean_combinations(combos, drugs, cells, R).collect()
    assert [(r[0], r[1], r[2]) for r in out] == [("A", "B", "KT-1")]
    status = sorted(r["status"] for r in clean.with_status(combos, drugs, cells, R).collect())
    assert status == sorted(["ok", "unknown_drug", "unknown_cell_line", "unknown_cell_line",
                             "unknown_drug", "monotherapy", "unknown_drug"])


def test_global_rank_by_ranges_equals_one_window(spark, monkeypatch):
    from pyspark.sql import functions as F

    from combofold.operators import reports

    df = spark.range(1000).select((F.col("id") % 97).alias("rows"), F.col("id").cast("string").alias("cell"))
    order = [F.col("rows").desc(), F.col("cell").asc()]
    want = [r["cell"] for r in sorted(df.collect(), key=lambda r: (-r["rows"], r["cell"]))]
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 37)
    ranked = ranking.global_rank(df, order).collect()
    assert [r["cell"] for r in sorted(ranked, key=lambda r: r["rank"])] == want
    sums = reports.running_sums(ranking.global_rank(df, order), "rank", ["rows"], block=50).collect()
    by_rank = sorted(sums, key=lambda r: r["rank"])
    running = 0
    for r in by_rank:
        running += r["rows"]
        assert r["rows_sum"] == running


def test_heavy_hitters_stay_within_their_bound_over_many_batches(spark):
    from collections import Counter

    from combofold.operators import sketches

    n, error = 20_000, 0.05
    keys = ["hot" if i % 3 == 0 else "warm" if i % 10 == 1 else None if i % 50 == 2 else f"k{i}" for i in range(n)]
    true = Counter(keys)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        merged, total = sketches.heavy_hitters(spark.createDataFrame([(k,) for k in keys], "key string"), ["key"], error)
        found = {r["key"]: r["est_rows"] for r in merged.collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert total == n and None not in found
    assert all(true[k] - error * n <= found.get(k, 0) <= true[k] for k in true if k)
    assert {"hot", "warm"} <= set(found) and len(found) < n / 10


R_Y = Roles(response="synergy")


@pytest.mark.parametrize("setting,expected", [("-1", -1), ("10m", 10 << 20), ("64kb", 64 << 10), ("12345", 12345), ("1GB", 1 << 30)])
def test_broadcast_limit_follows_the_session(spark, setting, expected):
    from combofold.operators import joins

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", setting)
    try:
        assert joins.broadcast_limit(spark.range(1)) == expected
        assert joins.fits_broadcast(spark.range(1)) == (expected > 0)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
