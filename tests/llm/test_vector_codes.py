"""Vector codes against plain k-means on small vectors made up for the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from combofold.llm.metric_tree import MetricTree
from combofold.llm.vector_codes import encode_vectors, vector_code_report

NAN, INF = float("nan"), float("inf")


def _plain(vectors, entries, rounds):
    """Codes, errors and codebooks of vectors given in id order, every distance written out."""
    points = np.floor(np.array(vectors) * 1024).astype(np.int64).reshape(len(vectors), 4, -1)
    codebooks = points[:entries].transpose(1, 0, 2).copy()

    def assign():
        return [((points[:, p, None] - codebooks[p]) ** 2).sum(axis=2) for p in range(4)]

    for _ in range(rounds):
        for p, distances in enumerate(assign()):
            codes = distances.argmin(axis=1)
            for e in set(codes.tolist()):
                own = points[codes == e, p]
                codebooks[p, e] = own.sum(axis=0) // len(own)
    final = assign()
    return list(zip(*(d.argmin(axis=1).tolist() for d in final))), sum(d.min(axis=1) for d in final).tolist(), codebooks


def _vectors(n, seed=5):
    random = np.random.default_rng(seed)
    centres = random.normal(size=(9, 8))
    vectors = np.round(centres[random.integers(0, 9, n)] + random.normal(size=(n, 8)) * 0.3, 2)
    vectors[n // 2:n // 2 + n // 3] = vectors[0]  # a third are copies
    return vectors.tolist()


def test_codes_equal_plain_k_means(spark):
    vectors = _vectors(900)
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string").repartition(5)
    encoded, codebooks = encode_vectors(df, entries=20, rounds=3)
    codes, errors, want = _plain(vectors, 20, 3)
    assert np.array_equal(codebooks, want)
    assert [tuple(r) for r in encoded.orderBy("vec_id").collect()] == [
        (i, "".join(f"{c:02x}" for c in code), error) for i, (code, error) in enumerate(zip(codes, errors))]


def test_odd_rows_have_a_defined_result(spark):
    rows = [(1, [0.1] * 8, None), (2, None, 1), (3, [NAN] * 8, 1), (4, [INF] * 8, 1), (5, [None] + [0.1] * 7, 1),
            (6, [0.1] * 8, None), (6, [0.1] * 8, None), (None, [0.2, 0.3], 7), (8, [], 7), (9, [1e300] * 8, 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    out = vector_code_report(df).collect()
    assert sorted((r.vec_id is not None, r.vec_id) for r in out if r.vec_id) == [(True, i) for i in (1, 6, 6, 8, 9)]
    assert len(out) == 6 and all(r.error == 0 and r.label_error == 0 for r in out)  # fewer rows than entries
    assert vector_code_report(df.where(F.lit(False))).count() == 0


def test_errors_are_summed_by_label(spark):
    rows = [(i, v, [0, 1, None][i % 3]) for i, v in enumerate(_vectors(800))]
    out = vector_code_report(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    label = {i: x for i, _, x in rows}
    for r in out:
        assert r.label_error == sum(o.error for o in out if label[o.vec_id] == label[r.vec_id])
    assert len(out) == 800 and sum(r.error for r in out) > 0


def test_a_tree_covers_every_point_once():
    points = np.random.default_rng(2).integers(-50, 50, (700, 3))
    points[:200] = points[0]
    tree = MetricTree(points)
    assert sorted(tree.order) == list(range(700))
    entries = points[::70]
    seen = np.zeros(700, int)
    for at, entry, whole in tree.nearest(entries):
        for a, e in zip(at, entry):
            members = tree.order[tree.start[a]:tree.end[a]] if whole else [a]
            seen[members] += 1
            assert (((points[members][:, None] - entries) ** 2).sum(axis=2).argmin(axis=1) == e).all()
    assert (seen == 1).all()
