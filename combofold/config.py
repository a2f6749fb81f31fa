"""Column roles and build options."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Roles:
    """Names of the columns that play a role in the build.

    The experiment table carries two drug ids, a cell-line id and a response;
    the feature tables are keyed by drug id and by cell-line id. Any other
    experiment column is carried through to the metadata unchanged.
    """

    drug_a: str = "drug_a_id"
    drug_b: str = "drug_b_id"
    cell_line: str = "cell_line_id"
    response: str = "synergy"
    drug_key: str = "smiles"
    cell_line_key: str = "name"

    @property
    def ids(self) -> tuple[str, str, str]:
        return (self.drug_a, self.drug_b, self.cell_line)


# Prefixes of the feature-matrix columns, one per role.
DRUG_A_PREFIX = "drug_a_"
DRUG_B_PREFIX = "drug_b_"
CELL_LINE_PREFIX = "gene_"

# Names of the helper columns that the build adds to experiment rows.
FOLD = "fold"
MIRRORED = "mirrored"
ROW_ID = "row_id"
POSITION = "position"


@dataclass(frozen=True)
class BuildOptions:
    """Options of one dataset build.

    ``split`` is ``"random"`` (exact, seeded, balanced folds), ``"drug_pairs"``
    (each unordered drug pair kept in one fold), ``"groups"`` (each value of
    ``group_by`` kept in one fold) or ``"unseen_drugs"`` (each drug has a fold,
    which holds out every row with the drug). ``custom_split`` replaces the split with a
    caller's function that adds an integer ``fold`` column in 1..k, which must depend on the rows alone.

    ``max_cell_lines`` keeps only the rows of the N cell lines with the most
    usable rows; ``None`` or 0 keeps all. ``layout`` is ``"partitioned"``
    (``features/fold=p`` and ``meta/fold=p`` linked by ``row_id``) or
    ``"flat"`` (one ``features_p{p}.csv`` and one ``meta_p{p}.csv`` per fold,
    aligned line by line). ``output_format`` is ``"csv"``, ``"parquet"`` or, for
    large builds, ``"packed"``: Parquet that holds the features of each role and
    type as the JSON text of an array, with the place of every feature in
    ``feature_places``. Reading all features back takes longer than from columns.
    """

    n_splits: int = 5
    seed: int | None = None
    max_cell_lines: int | None = None
    reverse_drug_pairs: bool = False
    split: str = "random"
    group_by: tuple[str, ...] = ()
    custom_split: Callable[[DataFrame], DataFrame] | None = field(default=None, compare=False)
    layout: str = "partitioned"
    output_format: str = "csv"
    mode: str = "errorifexists"
