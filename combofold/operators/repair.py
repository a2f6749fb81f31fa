"""Recovery of experiments whose drug or cell line is spelled slightly differently from its feature key.

An id that equals a key stays as it is. Any other is compared with the keys in
a normal form: drugs without white space at the edges, since case matters in
SMILES; cell lines without case, white space and hyphens. If exactly one key
has the same form, it is what was meant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from combofold.config import Roles
from combofold.functions.expressions import col
from combofold.operators.clean import drop_monotherapies, filter_known_entities, usable_keys
from combofold.operators.joins import maybe_broadcast

RECORDED = "recorded_"


def drug_form(drug: Column) -> Column:
    return F.regexp_replace(drug, r"(?U)^\s+|\s+$", "")


def cell_line_form(name: Column) -> Column:
    # Upper case first: letters with several lower-case forms, such as sigma, then agree.
    return F.lower(F.upper(F.regexp_replace(name, r"(?U)[\s\-‐‑]", "")))


def matching_keys(ids: DataFrame, features: DataFrame, key: str, form) -> DataFrame:
    """Per id that is no key itself but has the normal form of some: ``id`` and the sorted ``keys``."""
    keys = features.select(col(key).alias("key")).where("key IS NOT NULL").distinct()
    others = ids.where("id IS NOT NULL").distinct().join(keys, F.col("id") == F.col("key"), "left_anti")
    return (others.withColumn("form", form(F.col("id"))).join(keys.withColumn("form", form(F.col("key"))), "form")
            .groupBy("id").agg(F.array_sort(F.collect_set("key")).alias("keys")))


def misspelt_ids(combinations: DataFrame, drug_features: DataFrame, cell_line_features: DataFrame,
                 roles: Roles = Roles()) -> DataFrame:
    """Every id of the experiments that only matches keys in normal form: ``kind``, ``id`` and those ``keys``.

    Ids with several keys cannot be repaired and need a decision by hand.
    """
    drugs = combinations.select(F.explode(F.array(col(roles.drug_a), col(roles.drug_b))).alias("id"))
    lines = combinations.select(col(roles.cell_line).alias("id"))
    return (matching_keys(drugs, drug_features, roles.drug_key, drug_form).select(F.lit("drug").alias("kind"), "*")
            .unionByName(matching_keys(lines, cell_line_features, roles.cell_line_key, cell_line_form)
                         .select(F.lit("cell_line").alias("kind"), "*")))


def recover_misnamed(combinations: DataFrame, drug_features: DataFrame, cell_line_features: DataFrame,
                     roles: Roles = Roles()) -> DataFrame:
    """The experiments that become usable once their ids are repaired, with the ids as recorded beside them.

    None of them is usable as recorded, so they can be added to the usable
    experiments. Repeated rows stay. Other columns pass through.
    """
    repairs = misspelt_ids(combinations, drug_features, cell_line_features, roles).where(F.size("keys") == 1)
    repairs = maybe_broadcast(repairs.select("kind", "id", F.col("keys")[0].alias("repaired")))
    out = combinations
    for column, kind in zip(roles.ids, ("drug", "drug", "cell_line")):
        fix = repairs.where(F.col("kind") == kind).select(F.col("id").alias("__id"), F.col("repaired").alias(f"__{column}"))
        out = out.join(fix, col(column) == F.col("__id"), "left").drop("__id")
    repaired = {c: col(f"__{c}") for c in roles.ids}
    changed = out.where(F.coalesce(*repaired.values()).isNotNull()).select(
        *(F.coalesce(repaired[c], col(c)).alias(c) if c in repaired else col(c) for c in combinations.columns),
        *(col(c).alias(RECORDED + c) for c in roles.ids))
    return filter_known_entities(drop_monotherapies(changed, roles), usable_keys(drug_features, roles.drug_key),
                                 usable_keys(cell_line_features, roles.cell_line_key), roles)
