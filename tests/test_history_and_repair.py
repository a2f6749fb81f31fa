"""History features and repaired ids on small made-up rows."""

from __future__ import annotations
from combofold.operators import repair

COLUMNS = "experiment_id long, drug_a_id string, drug_b_id string, cell_line_id string, synergy double"


def test_misspelt_ids_are_repaired_only_if_one_key_matches(spark):
    drugs = spark.createDataFrame([("CCO", 1), ("cco", 2), (" N ", 3), ("N", 4), ("O", 5), ("O", 6)], "smiles string, f int")
    lines = spark.createDataFrame([("KT-1", 1), ("ΟΔΟΣ 2", 1), ("AB-3", 1), ("A-B3", 1)], "name string, g int")
    rows = [(1, "CCO ", "cco", "kt1", None), (2, "CCO", " CCO", "KT-1", 1.0),  # the second becomes a single drug
            (3, "CCO", "\tN", "KT-1", 1.0),  # two keys match
            (4, "CCO", "cco", "οδος2", 1.0), (5, "CCO", "cco", "ab3", 1.0), (6, "CCO", "O ", "KT-1", 1.0),  # O is conflicting
            (7, "CCO", "cco", "KT-1", 1.0), (8, "CCO ", None, "KT-1", 1.0)]
    df = spark.createDataFrame(rows + rows[3:4], COLUMNS)
    got = sorted((r.experiment_id, r.drug_a_id, r.drug_b_id, r.cell_line_id, r.recorded_cell_line_id)
                 for r in repair.recover_misnamed(df, drugs, lines).collect())
    assert got == [(1, "CCO", "cco", "KT-1", "kt1"), *[(4, "CCO", "cco", "ΟΔΟΣ 2", "οδος2")] * 2]
    unclear = {(r.kind, r.id): r["keys"] for r in repair.misspelt_ids(df, drugs, lines).where("size(keys) > 1").collect()}
    assert unclear == {("drug", "\tN"): [" N ", "N"], ("cell_line", "ab3"): ["A-B3", "AB-3"]}
