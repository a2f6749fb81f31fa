"""Named queries over a table folder.

Each function takes a session and a folder holding ``combinations.parquet``,
``drug_features.parquet`` and ``cell_line_features.parquet`` and returns a
DataFrame. They are thin: reading, then one or a few operators.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from combofold.config import FOLD, MIRRORED, POSITION, ROW_ID, BuildOptions, Roles
from combofold.functions.expressions import pair_hi, pair_lo, quote
from combofold.operators import clean as clean_ops
from combofold.operators import features as feature_ops
from combofold.operators import folds
from combofold.operators import ids as id_ops
from combofold.operators import ranking, repair, reports, sketches, variation
from combofold.plans import build
from combofold.plans.build import BuildResult
from combofold.session import new_run_dir
from combofold.sources.csv import READ_OPTIONS
from combofold.plans import ingest as ingest_ops
from combofold.sources.tables import (
    CELL_LINE_FEATURES,
    COMBINATIONS,
    DRUG_FEATURES,
    Inputs,
    read_inputs,
    table_path,
)

ROLES = Roles()

# Settings of the example builds: 10 folds, seed 3, the three best-covered cell lines.
EXAMPLE_FOLDS = 10
EXAMPLE_SEED = 3
EXAMPLE_TOP_CELL_LINES = 3


def inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return read_inputs(spark, data_dir)


def usable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return build.usable_experiments(inputs(spark, data_dir), ROLES)[0]


# Cleaning ------------------------------------------------------------------

def combinations_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable experiments: real combinations whose drugs and cell line have features."""
    return usable_rows(spark, data_dir)


def drop_monotherapies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All experiments except single-drug ones."""
    return clean_ops.drop_monotherapies(inputs(spark, data_dir).combinations, ROLES)


def reverse_drug_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every experiment with its two drug ids swapped."""
    return clean_ops.reverse_drug_pairs(inputs(spark, data_dir).combinations, ROLES)


def augment_reversed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable experiments plus their mirror images, flagged by ``mirrored``."""
    return clean_ops.augment_reversed_pairs(usable_rows(spark, data_dir), ROLES)


def dedupe_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per experiment id."""
    return clean_ops.dedupe_experiments(inputs(spark, data_dir).combinations)


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every experiment with its status: ok or the first reason it is unusable."""
    t = inputs(spark, data_dir)
    return clean_ops.with_status(t.combinations, t.drug_features, t.cell_line_features, ROLES)


def ingest_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch ingest into clean and quarantine tables; returns every written row with its status."""
    result = ingest_ops.ingest_combinations(
        spark, table_path(data_dir, COMBINATIONS), table_path(data_dir, DRUG_FEATURES),
        table_path(data_dir, CELL_LINE_FEATURES), new_run_dir(spark, "ingest_combinations"), ROLES)
    columns = inputs(spark, data_dir).combinations.columns
    return result.rows(spark).select(*[F.col(quote(c)) for c in columns], "status")


def feature_key_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature keys stored in several rows: harmless repeats or conflicting rows."""
    t = inputs(spark, data_dir)
    return clean_ops.feature_key_conflicts(t.drug_features, ROLES.drug_key, "drug_features").unionByName(
        clean_ops.feature_key_conflicts(t.cell_line_features, ROLES.cell_line_key, "cell_line_features"))


def recover_misnamed_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experiments that are usable once slightly misspelt drugs and cell lines are repaired."""
    t = inputs(spark, data_dir)
    rows = repair.recover_misnamed(t.combinations, t.drug_features, t.cell_line_features, ROLES)
    return rows.select("experiment_id", *ROLES.ids, *(repair.RECORDED + c for c in ROLES.ids))


def ambiguous_entity_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Misspelt drugs and cell lines that several feature keys match, to be decided by hand."""
    t = inputs(spark, data_dir)
    ids = repair.misspelt_ids(t.combinations, t.drug_features, t.cell_line_features, ROLES)
    return ids.where(F.size("keys") > 1).select("kind", "id", F.explode("keys").alias("key"))


# Ranking and ids -------------------------------------------------------------

def cell_line_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experiments per cell line as recorded."""
    return ranking.cell_line_frequencies(inputs(spark, data_dir).combinations, ROLES)


def top_cell_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cell lines with the most usable experiments, in rank order."""
    return ranking.top_cell_lines(usable_rows(spark, data_dir), 10, ROLES)


def keep_top_cell_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable experiments of the three best-covered cell lines."""
    return ranking.keep_top_cell_lines(usable_rows(spark, data_dir), EXAMPLE_TOP_CELL_LINES, ROLES)


def distinct_role_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids per role among usable experiments."""
    return id_ops.distinct_role_ids(usable_rows(spark, data_dir), ROLES)


def used_drug_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every drug used by a usable experiment, once."""
    return id_ops.used_drug_ids(usable_rows(spark, data_dir), ROLES)


def drug_pair_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each experiment with both drug ids, mapped to its unordered pair."""
    return id_ops.drug_pair_groups(inputs(spark, data_dir).combinations, ROLES)


def drug_pair_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable experiments per unordered drug pair."""
    return id_ops.drug_pair_sizes(usable_rows(spark, data_dir), ROLES)


# Feature pruning -------------------------------------------------------------

def drug_feature_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which drug feature columns vary over the whole table."""
    return variation.column_variation(inputs(spark, data_dir).drug_features, ROLES.drug_key)


def cell_line_feature_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which cell-line feature columns vary over the whole table."""
    return variation.column_variation(inputs(spark, data_dir).cell_line_features,
                                      ROLES.cell_line_key)


def non_constant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role-prefixed features that vary among the entities usable experiments use."""
    rows, drugs, cells = build.usable_experiments(inputs(spark, data_dir), ROLES)
    return variation.non_constant_features(rows, drugs, cells, ROLES)


def non_constant_features_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Varying role-prefixed features after keeping the three best-covered cell lines."""
    rows, drugs, cells = build.usable_experiments(inputs(spark, data_dir), ROLES)
    rows = ranking.keep_top_cell_lines(rows, EXAMPLE_TOP_CELL_LINES, ROLES)
    return variation.non_constant_features(rows, drugs, cells, ROLES)


def feature_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and distinct values of every feature column of both tables."""
    t = inputs(spark, data_dir)
    return variation.feature_table_profile(t.drug_features, ROLES.drug_key, "drug_features").unionByName(
        variation.feature_table_profile(t.cell_line_features, ROLES.cell_line_key, "cell_line_features"))


# Reports -------------------------------------------------------------------

def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late experiments reach the archive, per study."""
    return reports.late_row_report(inputs(spark, data_dir).combinations)


def missing_response_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable experiments without a response, per cell line."""
    return reports.missing_response_counts(usable_rows(spark, data_dir), ROLES)


def drug_role_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each drug is used: as drug a, as drug b, and with how many partners."""
    return reports.drug_role_counts(usable_rows(spark, data_dir), ROLES)


def cell_line_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct drugs and distinct pairs per cell line."""
    return reports.cell_line_coverage(usable_rows(spark, data_dir), ROLES)


def both_orientation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drug pairs measured in both orders."""
    return reports.both_orientation_pairs(usable_rows(spark, data_dir), ROLES)


def replicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """(pair, cell line) combinations measured in several experiments."""
    return reports.replicate_groups(usable_rows(spark, data_dir), ROLES)


def top_n_coverage_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and pairs kept by each cell-line limit N."""
    return reports.top_n_coverage_curve(usable_rows(spark, data_dir), ROLES)


def unknown_entity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids without a usable feature row, with the experiments each loses."""
    t = inputs(spark, data_dir)
    return reports.unknown_entity_report(t.combinations, t.drug_features, t.cell_line_features, ROLES)


def dropped_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experiments kept and dropped, by reason."""
    t = inputs(spark, data_dir)
    return reports.dropped_row_counts(t.combinations, t.drug_features, t.cell_line_features, ROLES)


# Folds -----------------------------------------------------------------------

def _pair(roles: Roles = ROLES):
    a, b = F.col(quote(roles.drug_a)), F.col(quote(roles.drug_b))
    return [pair_lo(a, b), pair_hi(a, b)]


def random_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable experiments in 10 exact, balanced random folds (seed 3)."""
    return folds.random_kfold(usable_rows(spark, data_dir), EXAMPLE_FOLDS, EXAMPLE_SEED)


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable experiments with positions 1..n in a seeded random order (seed 3)."""
    return folds.seeded_positions(usable_rows(spark, data_dir), EXAMPLE_SEED)


def drug_pair_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable experiments in 10 folds that keep every unordered drug pair whole."""
    return folds.group_kfold(usable_rows(spark, data_dir), EXAMPLE_FOLDS, _pair())


def cell_line_group_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable experiments in 5 folds that keep every cell line whole."""
    return folds.group_kfold(usable_rows(spark, data_dir), 5, [F.col(quote(ROLES.cell_line))])


def greedy_fold_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final rows and pairs per fold of balanced drug-pair folds (k = 10)."""
    return folds.fold_loads(usable_rows(spark, data_dir), EXAMPLE_FOLDS, _pair())


def fold_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and held-out rows of fold 1 of 5 drug-pair folds."""
    rows = usable_rows(spark, data_dir)
    folded = folds.group_kfold(rows, 5, _pair())
    split = F.when(F.col(FOLD) == 1, "test").otherwise("train")
    return folded.select(*[F.col(quote(c)) for c in rows.columns], split.alias("split"))


def pair_fold_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many random folds (k = 10, seed 3) each drug pair's rows fall into."""
    folded = folds.random_kfold(usable_rows(spark, data_dir), EXAMPLE_FOLDS, EXAMPLE_SEED)
    per_fold = (id_ops.with_pair(folded, ROLES).groupBy(id_ops.PAIR_LO, id_ops.PAIR_HI, FOLD)
                .agg(F.count(F.lit(1)).alias("rows")))
    return (per_fold.groupBy(id_ops.PAIR_LO, id_ops.PAIR_HI)
            .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).cast("int").alias("folds")))


# Dataset builds ----------------------------------------------------------------

def run_build(spark: SparkSession, data_dir: str, name: str, options: BuildOptions, fmt: str = "packed") -> BuildResult:
    """Run a build into a fresh folder below the session's scratch root.

    Partitioned folds are written packed: a file holds the features of each drug
    and cell line once, where CSV and plain Parquet spell them out in every row.
    """
    return build.build_datasets(spark, inputs(spark, data_dir), new_run_dir(spark, name), replace(options, output_format=fmt), ROLES)


def _meta_rows(spark: SparkSession, result: BuildResult) -> DataFrame:
    meta = result.meta(spark)
    columns = [f.name for f in result.meta_schema.fields if f.name not in (MIRRORED, ROW_ID, POSITION)]
    return meta.select(*[F.col(quote(c)) for c in columns], F.col(FOLD), F.col(MIRRORED))


def _build_meta(spark: SparkSession, data_dir: str, name: str, options: BuildOptions) -> DataFrame:
    return _meta_rows(spark, run_build(spark, data_dir, name, options))


def random_fold_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The build with random folds (k = 5, seed 3, all cell lines, no mirroring)."""
    return _build_meta(spark, data_dir, "random_fold_datasets",
                       BuildOptions(n_splits=5, seed=EXAMPLE_SEED, split="random"))


def drug_pair_fold_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The build with drug-pair folds (k = 5, seed 3, all cell lines, no mirroring)."""
    return _build_meta(spark, data_dir, "drug_pair_fold_datasets",
                       BuildOptions(n_splits=5, seed=EXAMPLE_SEED, split="drug_pairs"))


EXAMPLE_RANDOM = BuildOptions(n_splits=EXAMPLE_FOLDS, seed=EXAMPLE_SEED,
                              max_cell_lines=EXAMPLE_TOP_CELL_LINES, reverse_drug_pairs=True,
                              split="random")
EXAMPLE_DRUG_PAIRS = BuildOptions(n_splits=EXAMPLE_FOLDS, seed=EXAMPLE_SEED,
                                  max_cell_lines=EXAMPLE_TOP_CELL_LINES, reverse_drug_pairs=True,
                                  split="drug_pairs")


def example_random_top3_mirrored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The example build with random folds: 10 folds, top 3 cell lines, mirrored, seed 3."""
    return _build_meta(spark, data_dir, "example_random_top3_mirrored", EXAMPLE_RANDOM)


def example_drug_pairs_top3_mirrored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The example build with drug-pair folds: 10 folds, top 3 cell lines, mirrored, seed 3."""
    return _build_meta(spark, data_dir, "example_drug_pairs_top3_mirrored", EXAMPLE_DRUG_PAIRS)


def cell_line_group_fold_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The build with each cell line kept whole in one of 5 folds."""
    return _build_meta(spark, data_dir, "cell_line_group_fold_datasets",
                       BuildOptions(n_splits=5, seed=EXAMPLE_SEED, split="groups",
                                    group_by=(ROLES.cell_line,)))


def experiment_id_split(df: DataFrame) -> DataFrame:
    """A caller's split: fold = 1 + experiment_id mod 5."""
    return df.withColumn(FOLD, (F.pmod(F.col("experiment_id"), F.lit(5)) + 1).cast("int"))


def custom_split_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The build with a caller-supplied split (1 + experiment_id mod 5), mirrored."""
    return _build_meta(spark, data_dir, "custom_split_datasets",
                       BuildOptions(n_splits=5, seed=EXAMPLE_SEED, reverse_drug_pairs=True,
                                    custom_split=experiment_id_split))


def shuffle_within_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every row in its written fold (1 + experiment_id mod 5), mirrored rows mixed in."""
    result = run_build(spark, data_dir, "shuffle_within_fold",
                       BuildOptions(n_splits=5, seed=EXAMPLE_SEED, reverse_drug_pairs=True, custom_split=experiment_id_split))
    return result.meta(spark).select("experiment_id", ROLES.drug_a, ROLES.drug_b, FOLD, MIRRORED, POSITION)


# Where the experiments of the first build end in ``extend_drug_pair_folds``.
FIRST_BUILD_UNTIL = "2024-01-01T00:00:00Z"


def extend_drug_pair_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drug-pair folds (k = 5) of the experiments loaded before 2024, extended by those loaded since."""
    tables = inputs(spark, data_dir)
    later = F.col("loaded_at") >= F.lit(FIRST_BUILD_UNTIL).cast("timestamp")
    options = BuildOptions(n_splits=5, seed=EXAMPLE_SEED, split="drug_pairs", output_format="packed")
    first = build.build_datasets(spark, replace(tables, combinations=tables.combinations.where(~later)),
                                 new_run_dir(spark, "first_drug_pair_folds"), options, ROLES)
    added = build.extend_datasets(spark, replace(tables, combinations=tables.combinations.where(later)), first.output_dir,
                                  new_run_dir(spark, "added_drug_pair_folds"), options, ROLES)
    return (_meta_rows(spark, first).withColumn("added", F.lit(False))
            .unionByName(_meta_rows(spark, added).withColumn("added", F.lit(True))).drop(MIRRORED))


def unseen_drug_fold_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The build with a fold for every drug (k = 5): a fold holds out all rows with one of its drugs."""
    result = run_build(spark, data_dir, "unseen_drug_fold_datasets", BuildOptions(n_splits=5, seed=EXAMPLE_SEED, split="unseen_drugs"))
    return result.meta(spark).drop(MIRRORED, ROW_ID, POSITION)


def _example_drug_pair_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the drug-pair example run with their folds, without writing any."""
    rows = ranking.keep_top_cell_lines(usable_rows(spark, data_dir), EXAMPLE_TOP_CELL_LINES, ROLES)
    return id_ops.with_pair(build.fold_rows(rows, EXAMPLE_DRUG_PAIRS, EXAMPLE_SEED, ROLES), ROLES)


def fold_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold of the drug-pair example run: rows before and after mirroring, and pairs."""
    per_pair = _example_drug_pair_rows(spark, data_dir).groupBy(FOLD, id_ops.PAIR_LO, id_ops.PAIR_HI).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(~F.col(MIRRORED), 1)).alias("original"))
    return per_pair.groupBy(FOLD).agg(F.sum("original").alias("original_rows"),
                                      F.sum("rows").alias("rows"),
                                      F.count(F.lit(1)).alias("pairs"))


def drug_pair_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered pairs found in two or more folds of the drug-pair example run (none expected)."""
    per_fold = _example_drug_pair_rows(spark, data_dir).select(id_ops.PAIR_LO, id_ops.PAIR_HI, FOLD).distinct()
    spread = per_fold.groupBy(id_ops.PAIR_LO, id_ops.PAIR_HI).agg(
        F.count(F.lit(1)).cast("int").alias("folds"))
    return spread.where(F.col("folds") >= 2)


def fold_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drug-pair folds (k = 10) written as one features and one meta CSV per fold, listed."""
    options = BuildOptions(n_splits=EXAMPLE_FOLDS, seed=EXAMPLE_SEED, split="drug_pairs",
                           layout="flat")
    result = run_build(spark, data_dir, "fold_file_manifest", options)
    listed = None
    for kind in ("features", "meta"):
        paths = [f"{result.output_dir}/{n}" for n in result.files if n.startswith(kind + "_p")]
        lines = spark.read.options(**READ_OPTIONS).csv(paths).select(F.input_file_name().alias("file"))
        counts = lines.groupBy("file").agg(F.count(F.lit(1)).alias("rows")).select(
            F.regexp_extract("file", r"_p(\d+)\.csv$", 1).cast("int").alias(FOLD),
            F.lit(kind).alias("kind"), "rows")
        listed = counts if listed is None else listed.unionByName(counts)
    files = spark.createDataFrame(
        [(int(n.split("_p")[1][:-4]), n.split("_p")[0]) for n in result.files], "fold int, kind string")
    return files.join(listed, [FOLD, "kind"], "left").fillna(0, subset=["rows"])


def fold_output_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold of a written random build (k = 10, seed 3): feature and meta rows, and
    rows whose response differs between the matrix and its metadata row."""
    options = BuildOptions(n_splits=EXAMPLE_FOLDS, seed=EXAMPLE_SEED, split="random")
    result = run_build(spark, data_dir, "fold_output_alignment", options)
    y = ROLES.response
    feats = result.features(spark).select(ROW_ID, FOLD, F.col(quote(y)).alias("__fy"))
    meta = result.meta(spark).select(ROW_ID, F.col(FOLD).alias("__mfold"), F.col(quote(y)).alias("__my"))
    joined = feats.join(meta, ROW_ID, "full")
    fold = F.coalesce(F.col(FOLD), F.col("__mfold"))
    bad = ~F.col("__fy").eqNullSafe(F.col("__my")) | ~F.col(FOLD).eqNullSafe(F.col("__mfold"))
    return joined.groupBy(fold.alias(FOLD)).agg(
        F.count(F.col("__fy").isNotNull() | F.col(FOLD).isNotNull()).alias("all"),
        F.count(F.when(F.col(FOLD).isNotNull(), 1)).alias("feature_rows"),
        F.count(F.when(F.col("__mfold").isNotNull(), 1)).alias("meta_rows"),
        F.count(F.when(bad, 1)).alias("misaligned")).drop("all")


def assemble_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-ready matrix of all usable experiments: experiment id, varying drug a,
    drug b and gene features, then the response."""
    rows, drugs, cells = build.usable_experiments(inputs(spark, data_dir), ROLES)
    names = variation.non_constant_feature_names(rows, drugs, cells, ROLES)
    tables = feature_ops.role_tables(drugs, cells, names, ROLES)
    return feature_ops.assemble_feature_matrix(rows, tables, ROLES, carry=["experiment_id"])


def fold_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written feature matrices of a random build (k = 5, seed 3), with row_id and fold.

    Every feature is read back, which is faster from columns than from packed text.
    """
    options = BuildOptions(n_splits=5, seed=EXAMPLE_SEED, split="random")
    return run_build(spark, data_dir, "fold_feature_matrix", options, "parquet").features(spark)


def select_varying_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each role's feature rows cut to its varying, prefixed columns in table order.

    One row per role and entity used by usable experiments; the cut row is
    given as JSON text, since the three roles have different columns.
    """
    rows, drugs, cells = build.usable_experiments(inputs(spark, data_dir), ROLES)
    names = variation.non_constant_feature_names(rows, drugs, cells, ROLES)
    tables = feature_ops.role_tables(drugs, cells, names, ROLES)
    used = id_ops.distinct_role_ids(rows, ROLES)
    parts = []
    for role, table in (("drug_a", tables.drug_a), ("drug_b", tables.drug_b),
                        ("cell_line", tables.cell_line)):
        ids = used.where(F.col("role") == role).select(F.col("id").alias("__id"))
        cols = [c for c in table.columns if c != "__k"]
        cut = table.join(ids, F.col("__k").cast("string") == F.col("__id"), "left_semi")
        parts.append(cut.select(F.lit(role).alias("role"), F.col("__k").cast("string").alias("id"),
                                F.expr(f"to_json(struct({', '.join(quote(c) for c in cols)}), map('ignoreNullFields', 'false'))")
                                .alias("features")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Sketches ----------------------------------------------------------------------

def approx_cell_line_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell lines holding at least 1% of usable experiments, with estimated counts."""
    return sketches.frequent_cell_lines(usable_rows(spark, data_dir), 0.01, 0.001, ROLES)


def approx_top_cell_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best-covered cell lines, from one-pass estimated counts."""
    return sketches.approx_top_cell_lines(usable_rows(spark, data_dir), EXAMPLE_TOP_CELL_LINES,
                                          0.001, ROLES)


def approx_distinct_drug_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct unordered drug pairs among usable experiments."""
    return sketches.approx_distinct_pairs(usable_rows(spark, data_dir), 0.005, ROLES)


def approx_distinct_drugs_per_cell_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct drugs tested on each cell line."""
    return sketches.approx_drugs_per_cell_line(usable_rows(spark, data_dir), 0.01, ROLES)


def approx_largest_drug_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drug pairs holding at least 0.1% of usable experiments, with estimated counts."""
    return sketches.largest_drug_pairs(usable_rows(spark, data_dir), 0.001, 0.0001, ROLES)


# Baselines and models -----------------------------------------------------------


def _id_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment_id_split(usable_rows(spark, data_dir))


def fold_unseen_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drug-pair fold (k = 10): drugs and cell lines that occur in no other fold."""
    folded = folds.group_kfold(usable_rows(spark, data_dir), EXAMPLE_FOLDS, _pair())
    return reports.fold_unseen_entities(folded, ROLES)


# Single steps of the build -------------------------------------------------------

def read_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The experiment table read with its declared schema (checked file by file)."""
    return inputs(spark, data_dir).combinations


def read_drug_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drug feature table as stored, keyed by ``smiles``."""
    return inputs(spark, data_dir).drug_features


def read_cell_line_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cell-line feature table as stored, keyed by ``name``."""
    return inputs(spark, data_dir).cell_line_features


def filter_known_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experiments whose two drugs and cell line all have a usable feature row
    (monotherapies are not removed by this step)."""
    t = inputs(spark, data_dir)
    return clean_ops.filter_known_entities(
        t.combinations, clean_ops.usable_keys(t.drug_features, ROLES.drug_key),
        clean_ops.usable_keys(t.cell_line_features, ROLES.cell_line_key), ROLES)


def used_drug_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable drug feature rows of the drugs that usable experiments use in either role."""
    rows, drugs, _ = build.usable_experiments(inputs(spark, data_dir), ROLES)
    return feature_ops.used_feature_rows(drugs, ROLES.drug_key, rows, [ROLES.drug_a, ROLES.drug_b])


def used_cell_line_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable cell-line feature rows of the cell lines that usable experiments use."""
    rows, _, cells = build.usable_experiments(inputs(spark, data_dir), ROLES)
    return feature_ops.used_feature_rows(cells, ROLES.cell_line_key, rows, [ROLES.cell_line])


def role_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows per role (drug_a, drug_b or cell_line) among usable experiments; columns of the other table are NULL."""
    rows, drugs, cells = build.usable_experiments(inputs(spark, data_dir), ROLES)
    drug_rows, cell_rows = variation.role_feature_rows(rows, drugs, cells, ROLES)
    return drug_rows.withColumnRenamed("__role", "role").unionByName(
        cell_rows.drop("__role").withColumn("role", F.lit("cell_line")), allowMissingColumns=True)


def _varying_tables(spark: SparkSession, data_dir: str):
    rows, drugs, cells = build.usable_experiments(inputs(spark, data_dir), ROLES)
    names = variation.non_constant_feature_names(rows, drugs, cells, ROLES)
    return rows, feature_ops.role_tables(drugs, cells, names, ROLES)


def attach_drug_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable experiments with the varying drug a and drug b features looked up."""
    rows, tables = _varying_tables(spark, data_dir)
    return feature_ops.attach_features(rows, tables, ROLES, ("drug_a", "drug_b"))


def attach_cell_line_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable experiments with the varying cell-line (gene) features looked up."""
    rows, tables = _varying_tables(spark, data_dir)
    return feature_ops.attach_features(rows, tables, ROLES, ("cell_line",))


def select_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The held-out rows of fold 1 of the random folds (k = 10, seed 3)."""
    folded = folds.random_kfold(usable_rows(spark, data_dir), EXAMPLE_FOLDS, EXAMPLE_SEED)
    return folded.where(F.col(FOLD) == 1)
