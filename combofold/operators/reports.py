"""Profiling reports over experiments: what cleaning costs and what the data holds.

Every report is a hash aggregate (with a map-side partial step) over the
experiment rows; where several distinct counts are needed, the rows are first
pre-aggregated to the finest key, so no single aggregate expands the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from combofold.config import Roles
from combofold.functions.expressions import quote
from combofold.operators.clean import usable_keys, with_status
from combofold.operators.ids import PAIR_HI, PAIR_LO, with_pair
from combofold.operators.joins import fits_broadcast
from combofold.operators.ranking import global_rank

MICROS_PER_DAY = 86_400_000_000
LATE_AFTER_DAYS = 30


def _c(name: str):
    return F.col(quote(name))


def late_row_report(df: DataFrame, measured: str = "measured_at", loaded: str = "loaded_at",
                    study: str = "study", late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per study: rows, rows loaded more than ``late_after_days`` after measurement,
    and the largest delay in (fractional) days."""
    delay = F.unix_micros(_c(loaded)) - F.unix_micros(_c(measured))
    return (df.groupBy(_c(study).alias(study))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(delay > late_after_days * MICROS_PER_DAY, 1)).alias("late_rows"),
                 (F.max(delay) / F.lit(float(MICROS_PER_DAY))).alias("max_delay_days")))


def missing_response_counts(df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Per cell line: rows, rows with a NULL response and rows with a NaN response."""
    y = _c(roles.response)
    return (df.groupBy(_c(roles.cell_line).alias(roles.cell_line))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(y.isNull(), 1)).alias("null_synergy"),
                 F.count(F.when(F.isnan(y), 1)).alias("nan_synergy")))


def drug_role_counts(df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Per drug: rows as drug a, rows as drug b, and distinct partners in either role."""
    uses = df.select(F.inline(F.array(
        F.struct(_c(roles.drug_a).alias("drug_id"), _c(roles.drug_b).alias("partner"),
                 F.lit(1).alias("a"), F.lit(0).alias("b")),
        F.struct(_c(roles.drug_b).alias("drug_id"), _c(roles.drug_a).alias("partner"),
                 F.lit(0).alias("a"), F.lit(1).alias("b")),
    )))
    per_partner = uses.groupBy("drug_id", "partner").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    return (per_partner.groupBy("drug_id")
            .agg(F.sum("a").alias("as_a"), F.sum("b").alias("as_b"),
                 F.count("partner").alias("partners")))


def cell_line_coverage(df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Per cell line: rows, distinct drugs (either role) and distinct unordered pairs."""
    cell = roles.cell_line
    per_pair = (with_pair(df, roles).groupBy(_c(cell).alias(cell), PAIR_LO, PAIR_HI)
                .agg(F.count(F.lit(1)).alias("rows")))
    rows_pairs = per_pair.groupBy(cell).agg(F.sum("rows").alias("rows"),
                                            F.count(F.lit(1)).alias("pairs"))
    drugs = (per_pair.select(_c(cell), F.explode(F.array(PAIR_LO, PAIR_HI)).alias("drug"))
             .distinct().groupBy(cell).agg(F.count(F.lit(1)).alias("drugs")))
    return rows_pairs.join(drugs, cell).select(_c(cell), "rows", "drugs", "pairs")


def both_orientation_pairs(df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Unordered pairs measured in both orders, with the rows of each order."""
    a = _c(roles.drug_a)
    counted = (with_pair(df, roles).groupBy(PAIR_LO, PAIR_HI)
               .agg(F.count(F.when(a == F.col(PAIR_LO), 1)).alias("rows_lo_first"),
                    F.count(F.when(a == F.col(PAIR_HI), 1)).alias("rows_hi_first")))
    return counted.where((F.col("rows_lo_first") > 0) & (F.col("rows_hi_first") > 0))


def replicate_groups(df: DataFrame, roles: Roles = Roles(),
                     id_column: str = "experiment_id") -> DataFrame:
    """(pair, cell line) groups measured in two or more distinct experiments.

    ``mean_synergy`` averages one response per experiment (copies are equal),
    ignoring NULL and NaN responses.
    """
    y = _c(roles.response)
    keys = [PAIR_LO, PAIR_HI, roles.cell_line]
    per_experiment = (with_pair(df, roles)
                      .groupBy(*[_c(k).alias(k) for k in keys], _c(id_column).alias(id_column))
                      .agg(F.count(F.lit(1)).alias("copies"),
                           F.first(F.when(y.isNotNull() & ~F.isnan(y), y), ignorenulls=True)
                           .alias("y")))
    grouped = (per_experiment.groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("experiments"), F.sum("copies").alias("rows"),
                    F.avg("y").alias("mean_synergy")))
    return grouped.where(F.col("experiments") >= 2)


def ranked_cell_lines(df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Every cell line with rows: ``rank`` (most rows first, ties by id), id, ``rows``."""
    cell = roles.cell_line
    counts = df.groupBy(_c(cell).alias(cell)).agg(F.count(F.lit(1)).alias("rows"))
    ranked = global_rank(counts, [F.col("rows").desc(), _c(cell).asc()])
    return ranked.select(F.col("rank").cast("int").alias("rank"), _c(cell), "rows")


def top_n_coverage_curve(df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """For each limit N: rows and distinct unordered pairs kept by the top N cell lines.

    A pair is first kept at the best rank among its cell lines, so the pair
    curve is a running sum of pairs by that first rank. Running sums are taken
    per rank range plus the totals of the ranges before it, so no window holds
    all cell lines at once.
    """
    cell = roles.cell_line
    ranks = ranked_cell_lines(df, roles).persist()
    small = ranks.select(_c(cell).alias("__cell"), "rank")
    if fits_broadcast(small):
        small = F.broadcast(small)
    keyed = with_pair(df, roles).join(small, _c(cell) == F.col("__cell"))
    first_rank = keyed.groupBy(PAIR_LO, PAIR_HI).agg(F.min("rank").alias("rank"))
    new_pairs = first_rank.groupBy("rank").agg(F.count(F.lit(1)).alias("new_pairs"))
    curve = ranks.join(new_pairs, "rank", "left").fillna(0, subset=["new_pairs"])
    return running_sums(curve, "rank", ["rows", "new_pairs"]).select(
        F.col("rank").alias("n"), F.col("rows_sum").cast("long").alias("rows"),
        F.col("new_pairs_sum").cast("long").alias("pairs"))


def running_sums(df: DataFrame, rank: str, values: list[str], block: int = 1_000_000) -> DataFrame:
    """Adds ``<value>_sum``: the sum of ``value`` over all rows with rank <= this row's.

    Ranks are 1..n. Rows are cut into blocks of ``block`` consecutive ranks; the
    block totals (one row per block) give each block's starting sums, and a
    window partitioned by block adds the rest.
    """
    blocked = df.withColumn("__block", F.floor((F.col(rank) - 1) / block))
    totals = blocked.groupBy("__block").agg(*[F.sum(v).alias(v) for v in values]).collect()
    starts, acc = [], [0] * len(values)
    for row in sorted(totals, key=lambda r: r["__block"]):
        starts.append((row["__block"], *acc))
        acc = [a + (row[v] or 0) for a, v in zip(acc, values)]
    table = df.sparkSession.createDataFrame(
        starts, "__block long, " + ", ".join(f"__start_{i} long" for i in range(len(values))))
    within = Window.partitionBy("__block").orderBy(rank).rowsBetween(Window.unboundedPreceding,
                                                                     Window.currentRow)
    out = blocked.join(F.broadcast(table), "__block")
    for i, v in enumerate(values):
        out = out.withColumn(f"{v}_sum", F.col(f"__start_{i}") + F.sum(v).over(within))
    return out.drop("__block", *[f"__start_{i}" for i in range(len(values))])


def unknown_entity_report(combinations: DataFrame, drug_features: DataFrame,
                          cell_line_features: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Ids that experiments name without a usable feature row, with the rows each loses.

    Counts per (role, id) first, then one anti join of the small count table
    against the usable keys.
    """
    drug_keys = usable_keys(drug_features, roles.drug_key)
    cell_keys = usable_keys(cell_line_features, roles.cell_line_key)
    entries = combinations.select(F.inline(F.array(
        F.struct(F.lit("drug_a").alias("role"), _c(roles.drug_a).cast("string").alias("id")),
        F.struct(F.lit("drug_b").alias("role"), _c(roles.drug_b).cast("string").alias("id")),
        F.struct(F.lit("cell_line").alias("role"), _c(roles.cell_line).cast("string").alias("id")),
    )))
    counts = (entries.where(F.col("id").isNotNull()).groupBy("role", "id")
              .agg(F.count(F.lit(1)).alias("rows")))
    known = (drug_keys.select(F.col(quote(roles.drug_key)).cast("string").alias("__id"),
                              F.explode(F.array(F.lit("drug_a"), F.lit("drug_b"))).alias("__role"))
             .unionByName(cell_keys.select(F.col(quote(roles.cell_line_key)).cast("string")
                                           .alias("__id"), F.lit("cell_line").alias("__role"))))
    cond = (F.col("id") == F.col("__id")) & (F.col("role") == F.col("__role"))
    return counts.join(known, cond, "left_anti")


def dropped_row_counts(combinations: DataFrame, drug_features: DataFrame,
                       cell_line_features: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Rows per status: kept (``ok``) or the first reason they are dropped."""
    status = with_status(combinations, drug_features, cell_line_features, roles)
    return status.groupBy("status").agg(F.count(F.lit(1)).alias("rows"))


def fold_unseen_entities(folded: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Per fold and entity kind: distinct entities in the fold, and those found in no
    other fold, which a model trained on the other folds has never seen.

    ``folded`` carries ``fold``. Two small aggregates over (entity, fold) pairs.
    """
    uses = folded.select("fold", F.inline(F.array(
        F.struct(F.lit("drug").alias("kind"), _c(roles.drug_a).cast("string").alias("id")),
        F.struct(F.lit("drug").alias("kind"), _c(roles.drug_b).cast("string").alias("id")),
        F.struct(F.lit("cell_line").alias("kind"), _c(roles.cell_line).cast("string").alias("id")),
    ))).where(F.col("id").isNotNull()).distinct()
    spread = uses.groupBy("kind", "id").agg(F.count(F.lit(1)).alias("__folds"))
    joined = uses.join(spread, ["kind", "id"])
    return joined.groupBy("fold", "kind").agg(
        F.count(F.lit(1)).alias("entities"),
        F.count(F.when(F.col("__folds") == 1, 1)).alias("unseen"))
