"""Id lists and unordered drug pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from combofold.config import Roles
from combofold.functions.expressions import pair_hi, pair_lo, quote

PAIR_LO = "pair_lo"
PAIR_HI = "pair_hi"


def _c(name: str):
    return F.col(quote(name))


def distinct_role_ids(df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Distinct ids per role (``role``, ``id``): drug_a, drug_b and cell_line.

    One scan: each row is exploded into its three (role, id) entries, which a
    hash aggregate deduplicates with a map-side partial step.
    """
    entries = F.array(
        F.struct(F.lit("drug_a").alias("role"), _c(roles.drug_a).cast("string").alias("id")),
        F.struct(F.lit("drug_b").alias("role"), _c(roles.drug_b).cast("string").alias("id")),
        F.struct(F.lit("cell_line").alias("role"), _c(roles.cell_line).cast("string").alias("id")),
    )
    return df.select(F.inline(entries)).where(F.col("id").isNotNull()).distinct()


def used_drug_ids(df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Every drug used in either role, once (``drug_id``)."""
    ids = df.select(F.explode(F.array(_c(roles.drug_a), _c(roles.drug_b))).alias("drug_id"))
    return ids.where(F.col("drug_id").isNotNull()).distinct()


def with_pair(df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Adds ``pair_lo`` and ``pair_hi``, the unordered drug pair of each row.

    (a, b) and (b, a) map to the same pair; rows need both ids present.
    """
    a, b = _c(roles.drug_a), _c(roles.drug_b)
    return df.withColumns({PAIR_LO: pair_lo(a, b), PAIR_HI: pair_hi(a, b)})


def drug_pair_groups(df: DataFrame, roles: Roles = Roles(),
                     id_column: str = "experiment_id") -> DataFrame:
    """Each row with both drug ids present, mapped to its unordered pair."""
    both = df.where(_c(roles.drug_a).isNotNull() & _c(roles.drug_b).isNotNull())
    return with_pair(both, roles).select(_c(id_column), _c(roles.drug_a), _c(roles.drug_b),
                                         PAIR_LO, PAIR_HI)


def drug_pair_sizes(df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Rows per unordered drug pair (``pair_lo``, ``pair_hi``, ``rows``)."""
    return (with_pair(df, roles).groupBy(PAIR_LO, PAIR_HI)
            .agg(F.count(F.lit(1)).alias("rows")))
