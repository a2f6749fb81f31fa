"""Cleaning: monotherapies, usable feature keys, the usable experiments, copies.

An experiment is usable when it combines two different drugs and both drugs
and its cell line have a usable feature row. A feature key is usable when all
of its rows are identical; identical repeats count once, while a key with
conflicting rows is treated as absent, because either row could be the right
one and picking one would silently mislabel experiments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from combofold.config import MIRRORED, Roles
from combofold.functions.expressions import is_monotherapy, quote
from combofold.operators.joins import entity_limit, fits_broadcast, semi_join, split_repeated

# Row statuses of the ingest classification, first match wins.
MONOTHERAPY = "monotherapy"
UNKNOWN_DRUG = "unknown_drug"
UNKNOWN_CELL_LINE = "unknown_cell_line"
OK = "ok"


def _c(name: str):
    return F.col(quote(name))


def drop_monotherapies(df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Remove single-drug experiments, written as the same drug twice.

    A missing id on either side counts as different, so such rows stay.
    """
    return df.where(~is_monotherapy(_c(roles.drug_a), _c(roles.drug_b)))


def usable_feature_rows(features: DataFrame, key: str) -> DataFrame:
    """One row per usable key, with its feature columns in table order.

    Exact: the table is deduplicated on full rows (NULL equals NULL, NaN equals
    NaN), then a count per key, as a window partitioned by key, keeps the keys
    left with a single distinct row. Feature keys repeat a handful of times at
    most, so the window partitions stay small.
    """
    distinct = features.where(_c(key).isNotNull()).distinct()
    per_key = distinct.withColumn("__rows", F.count(F.lit(1)).over(Window.partitionBy(_c(key))))
    return per_key.where(F.col("__rows") == 1).drop("__rows")


def usable_keys(features: DataFrame, key: str) -> DataFrame:
    """The usable keys of a feature table, as a one-column table."""
    return usable_feature_rows(features, key).select(_c(key))


def feature_key_conflicts(features: DataFrame, key: str, table_name: str) -> DataFrame:
    """Keys stored in two or more rows, with their distinct full rows.

    ``status`` is ``repeated`` when the rows are all identical and
    ``conflicting`` otherwise; conflicting keys are treated as absent.
    """
    present = features.where(_c(key).isNotNull())
    rows = present.groupBy(_c(key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    distinct = (present.distinct().groupBy(_c(key).alias("key_value"))
                .agg(F.count(F.lit(1)).alias("distinct_rows")))
    counted = rows.where(F.col("rows") >= 2).join(distinct, "key_value")
    return counted.select(
        F.lit(table_name).alias("table_name"),
        F.col("key_value").cast("string").alias("key_value"),
        "rows",
        "distinct_rows",
        F.when(F.col("distinct_rows") == 1, "repeated").otherwise("conflicting").alias("status"),
    )


def filter_known_entities(df: DataFrame, drug_keys: DataFrame, cell_keys: DataFrame,
                          roles: Roles = Roles()) -> DataFrame:
    """Rows whose two drugs and cell line are all among the usable keys.

    Three semi joins; each key set is broadcast when its measured size fits,
    so the experiment table is not shuffled at all in the common case.
    """
    drug_key = drug_keys.columns[0]
    cell_key = cell_keys.columns[0]
    small_drugs = fits_broadcast(drug_keys, entity_limit(drug_keys))
    small_cells = fits_broadcast(cell_keys, entity_limit(cell_keys))
    out = semi_join(df, roles.drug_a, drug_keys, drug_key, small_drugs)
    out = semi_join(out, roles.drug_b, drug_keys, drug_key, small_drugs)
    return semi_join(out, roles.cell_line, cell_keys, cell_key, small_cells)


def clean_combinations(combinations: DataFrame, drug_features: DataFrame,
                       cell_line_features: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """The usable experiments: real combinations whose entities all have features.

    Copies of a row stay copies; rows with a missing response stay.
    """
    drug_keys = usable_keys(drug_features, roles.drug_key)
    cell_keys = usable_keys(cell_line_features, roles.cell_line_key)
    return filter_known_entities(drop_monotherapies(combinations, roles), drug_keys, cell_keys, roles)


def with_status(combinations: DataFrame, drug_features: DataFrame,
                cell_line_features: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Every experiment with a ``status``: why it is unusable, or ``ok``.

    First match wins: ``monotherapy``, ``unknown_drug`` (either drug id missing
    or without a usable feature row), ``unknown_cell_line``, else ``ok``.
    """
    drug_keys = usable_keys(drug_features, roles.drug_key)
    cell_keys = usable_keys(cell_line_features, roles.cell_line_key)
    small_drugs = fits_broadcast(drug_keys, entity_limit(drug_keys))
    small_cells = fits_broadcast(cell_keys, entity_limit(cell_keys))

    def flag(df, column, keys, small, name):
        right = keys.select(F.col(quote(keys.columns[0])).alias(f"__{name}"),
                            F.lit(True).alias(name))
        if small:
            right = F.broadcast(right)
        joined = df.join(right, _c(column) == F.col(f"__{name}"), "left")
        return joined.drop(f"__{name}")

    out = flag(combinations, roles.drug_a, drug_keys, small_drugs, "__known_a")
    out = flag(out, roles.drug_b, drug_keys, small_drugs, "__known_b")
    out = flag(out, roles.cell_line, cell_keys, small_cells, "__known_c")
    status = (F.when(is_monotherapy(_c(roles.drug_a), _c(roles.drug_b)), MONOTHERAPY)
              .when(F.col("__known_a").isNull() | F.col("__known_b").isNull(), UNKNOWN_DRUG)
              .when(F.col("__known_c").isNull(), UNKNOWN_CELL_LINE)
              .otherwise(OK))
    return out.select(*[_c(c) for c in combinations.columns], status.alias("status"))


def dedupe_experiments(df: DataFrame, id_column: str = "experiment_id") -> DataFrame:
    """One row per experiment id; re-exported copies are equal in every column.

    Only rows whose id occurs again are shuffled. They go through an aggregate with
    a map-side partial step, so a heavily copied experiment is collapsed before that.
    """
    once, more = split_repeated(df, [id_column])
    distinct = more.dropDuplicates([id_column])
    return once.unionByName(distinct) if once else distinct


def reverse_drug_pairs(df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """The mirror image: drug a and drug b swapped, every other column unchanged."""
    return df.withColumns({roles.drug_a: _c(roles.drug_b), roles.drug_b: _c(roles.drug_a)})


def augment_reversed_pairs(df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Every row with ``mirrored`` false, plus its mirror image with ``mirrored`` true.

    One scan: each row is exploded into its two orientations. Nothing is
    deduplicated, even where the mirrored pair was measured too.
    """
    cols = df.columns
    exploded = df.select(*[_c(c) for c in cols],
                         F.explode(F.array(F.lit(False), F.lit(True))).alias(MIRRORED))
    m = F.col(MIRRORED)
    swapped = {
        roles.drug_a: F.when(m, _c(roles.drug_b)).otherwise(_c(roles.drug_a)),
        roles.drug_b: F.when(m, _c(roles.drug_a)).otherwise(_c(roles.drug_b)),
    }
    return exploded.select(*[swapped.get(c, _c(c)).alias(c) for c in cols], m)
