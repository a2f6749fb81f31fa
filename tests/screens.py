"""A small made-up screen: experiments on a few dozen drug pairs, with feature tables for most of them."""

from __future__ import annotations

import math
import random

import pandas as pd

from combofold.config import Roles

ROLES = Roles(drug_a="first compound", drug_b="second compound", cell_line="line", response="effect",
              drug_key="compound", cell_line_key="line name")
DRUGS = [f"cmp-{c}" for c in "alpha beta gamma delta epsilon zeta eta theta".split()]
LINES = ["LUX-3", "MOR-12", "NEV-7", "OST-1", "PIK-44"]


def experiments(rows: int = 160) -> pd.DataFrame:
    """Every fifth row is unusable: one drug twice, a drug or cell line without features, or no cell line."""
    rng = random.Random(rows)
    table = []
    for i in range(rows):
        a, b = rng.sample(DRUGS, 2)
        line = LINES[int(math.log2(1 + rng.randrange(31)))]  # later lines are more frequent
        if i % 5 == 0:
            a, b, line = [(a, a, line), ("cmp-unknown", b, line), (a, b, "lost"), (a, b, None)][i // 5 % 4]
        table.append((a, b, line, round(rng.gauss(0, 10), 3)))
    return pd.DataFrame(table, columns=[ROLES.drug_a, ROLES.drug_b, ROLES.cell_line, ROLES.response])


def usable(table: pd.DataFrame) -> pd.DataFrame:
    a, b = table[ROLES.drug_a], table[ROLES.drug_b]
    return table[a.isin(DRUGS) & b.isin(DRUGS) & (a != b) & table[ROLES.cell_line].isin(LINES)]


def compounds() -> pd.DataFrame:
    return pd.DataFrame({ROLES.drug_key: DRUGS, "mass": [100.5 + 7 * i for i in range(len(DRUGS))], "unit": 1,
                         "rings": [i % 3 for i in range(len(DRUGS))]})


def lines() -> pd.DataFrame:
    return pd.DataFrame({ROLES.cell_line_key: LINES, "plate": "std", "tp": [0.25 * i for i in range(len(LINES))]})


FEATURES = ["drug_a_mass", "drug_a_rings", "drug_b_mass", "drug_b_rings", "gene_tp", ROLES.response]


def frames(spark, rows: int = 160):
    """(experiments, drug features, cell-line features) as Spark DataFrames."""
    text = ", ".join(f"`{c}` string" for c in (ROLES.drug_a, ROLES.drug_b, ROLES.cell_line))
    table = [tuple(r) for r in experiments(rows).astype(object).itertuples(index=False)]
    return (spark.createDataFrame(table, f"{text}, {ROLES.response} double"),
            spark.createDataFrame(compounds()), spark.createDataFrame(lines()))
