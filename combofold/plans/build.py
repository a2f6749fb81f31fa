"""The dataset build: raw experiments and feature tables in, k folds out.

Steps, in order:

1. Report feature keys stored in several rows; keys with conflicting rows are
   treated as absent.
2. Keep usable experiments: drop monotherapies and rows whose drugs or cell
   line lack a usable feature row.
3. Optionally keep only the N cell lines with the most usable rows.
4. Find the features that vary per role among the entities still in use
   (one small collect of column flags).
5. Assign folds on the narrow experiment rows: seeded exact-size random
   folds, greedy balanced group folds (drug pairs or caller-chosen columns),
   or a caller's split.
6. Optionally add each row's mirror image (drug ids swapped) to its fold, then
   shuffle each fold (``position``) and number all rows in that order (``row_id``).
   One shuffle of the narrow rows does this and deals them to tasks by ranges of
   ``row_id``, as many as the feature matrix needs files.
7. Cache the narrow fold table, which takes less room than the rows as they are
   shuffled, for both outputs.
8. Look up the varying features and write, per fold, the feature matrix and the
   metadata table. Feature rows become columns in the task that writes them, so
   wide rows are never shuffled.

A build with drug-pair folds also stores the fold of each pair and the names of
the features. ``extend_datasets`` reads them to add new experiments to the folds.
"""

from __future__ import annotations

import logging
import random
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from combofold.config import FOLD, MIRRORED, POSITION, ROW_ID, BuildOptions, Roles
from combofold.functions.expressions import pair_hi, pair_lo, quote
from combofold.operators import clean as clean_ops
from combofold.operators import features as feature_ops
from combofold.operators import folds as fold_ops
from combofold.operators import ranking, variation
from combofold.session import hold, releasing_caches
from combofold.sources import sinks
from combofold.sources.tables import Inputs

log = logging.getLogger(__name__)

PAIR = ("pair_lo", "pair_hi")
# Target bytes of feature values written by one task, and bytes assumed per value:
# Parquet stores places in a dictionary of each file's distinct values.
WRITE_BYTES = 64 * 1024 * 1024
VALUE_BYTES = {"csv": 12, "parquet": 1}
# Rows of a packed file. Each file holds the features of its drugs and cell lines once, so few large files take least space.
PACKED_ROWS = 1_000_000


def write_partitions(spark: SparkSession, rows: int, features: int, fmt: str = "csv") -> int:
    """Tasks for writing ``rows`` feature rows of ``features`` values each."""
    wanted = -(-rows // PACKED_ROWS) if fmt == "packed" else -(-rows * max(features, 1) * VALUE_BYTES.get(fmt, 12) // WRITE_BYTES)
    return max(spark.sparkContext.defaultParallelism, int(wanted), 1)


def _c(name: str):
    return F.col(quote(name))


@dataclass
class BuildResult:
    """What a build wrote, and handles to read it back."""

    output_dir: str
    options: BuildOptions
    feature_names: list[str]
    fold_rows: dict[int, int]
    conflicts: DataFrame
    meta_schema: StructType
    feature_schema: StructType
    files: list[str]
    by: tuple[str, ...] = (FOLD,)
    places: tuple[feature_ops.Place, ...] = ()

    def meta(self, spark: SparkSession) -> DataFrame:
        """The written metadata rows (partitioned layout), with their fold columns."""
        return sinks.read_fold_table(spark, f"{self.output_dir}/meta", self.meta_schema,
                                     self.options.output_format, self.by)

    def features(self, spark: SparkSession) -> DataFrame:
        """The written feature rows (partitioned layout), with their fold columns."""
        path, fmt, schema = f"{self.output_dir}/features", self.options.output_format, self.feature_schema
        if not self.places:
            return sinks.read_fold_table(spark, path, schema, fmt, self.by)
        features = {p.name for p in self.places}
        texts = [StructField(c, StringType()) for c in dict.fromkeys(p.column for p in self.places)]
        stored = StructType([*texts, *[f for f in schema.fields if f.name not in features]])
        return feature_ops.unpack(sinks.read_fold_table(spark, path, stored, fmt, self.by), self.places, [*schema.names, *self.by])

    def train_test(self, rows: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
        """Training and held-out rows of a fold, from ``meta`` or ``features``; only their folders are read."""
        held_out = reduce(Column.__or__, [F.col(c) == fold for c in self.by])
        return rows.where(~held_out), rows.where(held_out)


def usable_experiments(inputs: Inputs, roles: Roles) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(usable experiments, usable drug rows, usable cell-line rows).

    The usable feature rows are cached: key checks, feature pruning and the
    lookups all read them, and they are dimension-sized.
    """
    drugs = hold(clean_ops.usable_feature_rows(inputs.drug_features, roles.drug_key))
    cells = hold(clean_ops.usable_feature_rows(inputs.cell_line_features, roles.cell_line_key))
    rows = clean_ops.filter_known_entities(
        clean_ops.drop_monotherapies(inputs.combinations, roles),
        drugs.select(_c(roles.drug_key)), cells.select(_c(roles.cell_line_key)), roles)
    return rows, drugs, cells


def assign_folds(rows: DataFrame, options: BuildOptions, seed: int, roles: Roles) -> DataFrame:
    """Rows with ``fold`` in 1..k, by the split the options name."""
    k = options.n_splits
    if options.custom_split is not None:
        return fold_ops.custom_kfold(rows, options.custom_split)
    if options.split == "random":
        return fold_ops.random_kfold(rows, k, seed)
    if options.split == "drug_pairs":
        a, b = _c(roles.drug_a), _c(roles.drug_b)
        return fold_ops.group_kfold(rows, k, [pair_lo(a, b), pair_hi(a, b)])
    if options.split == "groups":
        if not options.group_by:
            raise ValueError("a group split needs group_by columns")
        return fold_ops.group_kfold(rows, k, [_c(g) for g in options.group_by])
    raise ValueError(f"unknown split {options.split!r}")


def _with_mirrors(rows: DataFrame, options: BuildOptions, roles: Roles) -> DataFrame:
    if options.reverse_drug_pairs:
        return clean_ops.augment_reversed_pairs(rows, roles)
    return rows.withColumn(MIRRORED, F.lit(False))


def fold_rows(rows: DataFrame, options: BuildOptions, seed: int, roles: Roles) -> DataFrame:
    """Rows with ``fold`` and ``mirrored``: those given and, if wanted, their mirror images.

    With folds of unseen drugs, a row has a fold for each of its drugs, and
    ``fold`` numbers the pairs of these.
    """
    if options.split == "unseen_drugs":
        a, b = map(fold_ops.member_fold, (roles.drug_a, roles.drug_b))
        rows = fold_ops.unseen_member_folds(_with_mirrors(rows, options, roles), options.n_splits, [roles.drug_a, roles.drug_b])
        return rows.withColumn(FOLD, (_c(a) - 1) * options.n_splits + _c(b))
    return _with_mirrors(assign_folds(rows, options, seed, roles), options, roles)


def report_conflicts(inputs: Inputs, roles: Roles) -> DataFrame:
    """Every repeated or conflicting feature key, after logging how many there are."""
    keys = clean_ops.feature_key_conflicts(
        inputs.drug_features, roles.drug_key, "drug_features").unionByName(
        clean_ops.feature_key_conflicts(inputs.cell_line_features, roles.cell_line_key,
                                        "cell_line_features"))
    for row in keys.groupBy("table_name", "status").count().collect():
        log.warning("%s: %d %s keys%s", row["table_name"], row["count"], row["status"],
                    ", treated as absent" if row["status"] == "conflicting" else "")
    return keys


def build_datasets(spark: SparkSession, inputs: Inputs, output_dir: str,
                   options: BuildOptions = BuildOptions(), roles: Roles = Roles()) -> BuildResult:
    """Run the whole build and write the folds below ``output_dir``. No table stays cached."""
    with releasing_caches():
        return _build(spark, inputs, output_dir, options, roles)


def _checked(spark: SparkSession, output_dir: str, options: BuildOptions) -> BuildOptions:
    """The options with a seed, if they are sound and the folder may be written to."""
    if options.layout not in ("partitioned", "flat"):
        raise ValueError(f"unknown layout {options.layout!r}")
    if options.layout == "flat" and options.split == "unseen_drugs":
        raise ValueError("folds of unseen drugs share rows, so they need the partitioned layout")
    if options.max_cell_lines is not None and options.max_cell_lines < 0:
        raise ValueError("max_cell_lines must not be negative")
    if options.n_splits < 2:
        raise ValueError(f"the number of folds must be at least 2, got {options.n_splits}")
    if options.mode != "overwrite" and sinks.is_finished(spark, output_dir):
        raise FileExistsError(f"{output_dir} already holds a finished build")
    if left := sinks.other_folds(spark, output_dir, options.layout, options.n_splits):
        raise FileExistsError(f"{output_dir} holds folds that this build would not replace: {', '.join(left)}")
    if options.seed is None:
        options = replace(options, seed=random.randrange(2**31))
        log.warning("no seed given; drew seed %d", options.seed)
    return options


def _build(spark: SparkSession, inputs: Inputs, output_dir: str, options: BuildOptions, roles: Roles) -> BuildResult:
    options = _checked(spark, output_dir, options)
    rows, drugs, cells = usable_experiments(inputs, roles)
    rows = ranking.keep_top_cell_lines(rows, options.max_cell_lines, roles)
    names = variation.non_constant_feature_names(rows, drugs, cells, roles)
    folded = fold_rows(rows, options, options.seed, roles)
    return _write(spark, inputs, folded, (drugs, cells), names, output_dir, options, roles)


def extend_datasets(spark: SparkSession, inputs: Inputs, built_dir: str, output_dir: str,
                    options: BuildOptions, roles: Roles = Roles()) -> BuildResult:
    """Add new experiments to the drug-pair folds of a finished build.

    ``inputs`` holds the new experiments only. Those of a pair placed before join
    its fold; new pairs go to the folds with the fewest rows. The result is
    written to a folder of its own, with the feature columns of the first
    build, which stays as it is, and can be extended in turn. ``options`` must
    name the same number of folds; a cell-line limit is not applied again.
    """
    with releasing_caches():
        options = _checked(spark, output_dir, replace(options, split="drug_pairs"))
        if not sinks.is_finished(spark, built_dir):
            raise FileNotFoundError(f"{built_dir} holds no finished build")
        placed = spark.read.parquet(f"{built_dir}/groups")
        names = [r["name"] for r in spark.read.parquet(f"{built_dir}/feature_names").orderBy("at").collect()]
        rows, drugs, cells = usable_experiments(inputs, roles)
        a, b = _c(roles.drug_a), _c(roles.drug_b)
        folded = fold_ops.extend_group_folds(rows, placed, options.n_splits, [pair_lo(a, b), pair_hi(a, b)])
        return _write(spark, inputs, _with_mirrors(folded, options, roles), (drugs, cells), names, output_dir, options, roles, placed)


def _write(spark: SparkSession, inputs: Inputs, folded: DataFrame, tables: tuple[DataFrame, DataFrame], names: list[str],
           output_dir: str, options: BuildOptions, roles: Roles, placed: DataFrame | None = None) -> BuildResult:
    """Shuffle the folds, look up the features named and write all tables of a build."""
    conflicts = report_conflicts(inputs, roles)
    combo_cols = inputs.combinations.columns
    by = tuple(c for c in folded.columns if c not in (*combo_cols, MIRRORED))
    by = tuple(c for c in by if c != FOLD) or by  # unseen drugs: one fold column per drug
    for helper in (FOLD, MIRRORED, ROW_ID, POSITION, *by):
        if helper in combo_cols:
            raise ValueError(f"the experiment table must not have a column named {helper!r}")
    flat = options.layout == "flat"
    narrow, sizes = fold_ops.shuffle_folds(
        folded, options.seed + 1, lambda rows: 0 if flat else write_partitions(spark, rows, len(names), options.output_format))
    outside = [f for f in sizes if f is None or not 1 <= f <= options.n_splits ** len(by)]
    if outside:
        raise ValueError(f"folds must lie in 1..{options.n_splits}, found {sorted(map(str, outside))}")
    packed = options.output_format == "packed" and not flat
    total = sum(sizes.values())
    parts = write_partitions(spark, total, len(names), options.output_format)
    files_at = F.array_position(F.lit(sorted(sizes)), F.col(FOLD)) - 1 if flat else F.expr(f"{ROW_ID} * {parts} div {max(total, 1)}")

    def in_order(df: DataFrame, name: str) -> DataFrame:
        """The rows of each task sorted. Counting them there keeps Spark from sorting after the lookups instead, when rows are wide."""
        return df.sortWithinPartitions(*by, ROW_ID).observe(name, F.count(F.lit(1)))

    def spread(df: DataFrame) -> DataFrame:
        """The rows of each file in one task, sorted: a fold in the flat layout, else a range of rows."""
        return in_order(df.repartitionById(max(1, len(sizes)) if flat else parts, files_at.cast("int")), "rows dealt")

    hold(narrow).count()
    folded.unpersist()  # was cached to be shuffled
    ordered = in_order(narrow, "rows to write")
    role_tables = feature_ops.role_tables(*tables, names, roles)
    carry = [ROW_ID, *by]
    features = feature_ops.assemble_feature_matrix(ordered, role_tables, roles, carry, spread, packed)
    feature_cols = [c for c in features.columns if c not in carry]
    places = tuple(role_tables.places()) if packed else ()
    files: list[str] = []
    # Whatever an earlier run left unfinished, or may be overwritten, is replaced from here on.
    sinks.mark(spark, output_dir, finished=False)
    sinks.write_table(conflicts, f"{output_dir}/feature_key_report", options.output_format, "overwrite")
    if options.split == "drug_pairs":
        a, b = _c(roles.drug_a), _c(roles.drug_b)
        groups = narrow.where(~F.col(MIRRORED)).groupBy(pair_lo(a, b).alias(PAIR[0]), pair_hi(a, b).alias(PAIR[1]), FOLD).agg(F.count("*").alias("rows"))
        if placed is not None:
            groups = groups.unionByName(placed).groupBy(*PAIR, FOLD).agg(F.sum("rows").alias("rows"))
        sinks.write_table(groups, f"{output_dir}/groups", "parquet", "overwrite")
        sinks.write_table(spark.createDataFrame(list(enumerate(names)), "at int, name string").coalesce(1),
                          f"{output_dir}/feature_names", "parquet", "overwrite")
    if packed:
        sinks.write_table(spark.createDataFrame([(p.name, p.column, p.at, p.kind) for p in places], "name string, column string, at int, kind string")
                          .coalesce(1), f"{output_dir}/feature_places", "parquet", "overwrite")
    if flat:
        folds = sorted(sizes)
        meta_out = ordered.select(*[_c(c) for c in combo_cols], F.col(FOLD), F.col(ROW_ID))
        files += sinks.write_flat(meta_out, output_dir, "meta", folds, drop=[ROW_ID])
        feat_out = features.selectExpr(*[quote(c) for c in feature_cols + [FOLD, ROW_ID]])
        files += sinks.write_flat(feat_out, output_dir, "features", folds, drop=[ROW_ID])
    else:
        meta_out = ordered.select(*[_c(c) for c in (*combo_cols, MIRRORED, ROW_ID, POSITION, *by)])
        sinks.write_table(meta_out, f"{output_dir}/meta", options.output_format, "overwrite", list(by))
        feat_out = features.selectExpr(*[quote(c) for c in [ROW_ID, *feature_cols, *by]])
        sinks.write_table(feat_out, f"{output_dir}/features", options.output_format, "overwrite", list(by))
    sinks.mark(spark, output_dir, finished=True)

    meta_schema = StructType([*inputs.combinations.schema.fields, StructField(MIRRORED, BooleanType(), False),
                              StructField(ROW_ID, LongType(), False), StructField(POSITION, LongType(), False)])
    feature_fields = {f.name: f for t in (role_tables.drug_a, role_tables.drug_b, role_tables.cell_line) for f in t.schema.fields}
    feature_fields |= {roles.response: features.schema[roles.response]}
    feature_schema = StructType([StructField(ROW_ID, LongType(), False)] + [feature_fields[c] for c in [*role_tables.feature_columns(), roles.response]])
    return BuildResult(output_dir, options, names, sizes, conflicts, meta_schema, feature_schema, files, by, places)
