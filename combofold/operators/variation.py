"""Which feature columns vary, and per-column profiles of wide feature tables.

A column varies when it holds two different non-missing values or any missing
value (NULL, or NaN in floating columns); a column that is missing everywhere
varies too. Constant columns carry no information for a model and are dropped.

Feature tables are wide (hundreds of columns of mixed types). Rather than one
aggregate with three expressions per column, the columns of each comparison
type are packed into one array and ``posexplode``-d into ``(index, value)``
rows; a hash aggregate grouped by index then finds the count, ``min`` and
``max`` of every column of that type in one pass. Booleans, small integers and
floats are compared as doubles, which hold each of their values exactly; long,
decimal and text columns keep their own type, so no comparison changes. The
map-side partial step reduces each task to one row per column before the
shuffle. This keeps the plan small: a wide aggregate over 600 columns is
several times slower to plan and run than the exploded form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    ShortType,
)

from combofold.config import CELL_LINE_PREFIX, DRUG_A_PREFIX, DRUG_B_PREFIX, Roles
from combofold.functions.expressions import quote
from combofold.operators.ids import distinct_role_ids
from combofold.operators.joins import fits_broadcast
from combofold.session import hold

IDX = "__i"
VAL = "__v"


# Types whose every value a double holds exactly; they share one exploded pass.
EXACT_IN_DOUBLE = (BooleanType, ByteType, ShortType, IntegerType, FloatType, DoubleType)


def value_type(dtype: DataType) -> DataType:
    """The type a column is compared in: double where that is exact, else its own type."""
    return DoubleType() if isinstance(dtype, EXACT_IN_DOUBLE) else dtype


def type_groups(df: DataFrame, columns: list[str]) -> list[tuple[DataType, list[tuple[int, str]]]]:
    """Columns grouped by comparison type, each with its 1-based position in ``columns``."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    groups: list[tuple[DataType, list[tuple[int, str]]]] = []
    for pos, c in enumerate(columns, start=1):
        t = value_type(fields[c])
        for gt, items in groups:
            if gt == t:
                items.append((pos, c))
                break
        else:
            groups.append((t, [(pos, c)]))
    return groups


def _value_sql(name: str, dtype: DataType) -> str:
    """SQL text of a column's value in its comparison type, with NaN turned into NULL."""
    ref = quote(name)
    if isinstance(dtype, DoubleType):
        value = f"CAST({ref} AS DOUBLE)"
        return f"CASE WHEN isnan({value}) THEN NULL ELSE {value} END"
    return ref


def explode_type(df: DataFrame, dtype: DataType, items: list[tuple[int, str]],
                 keep: list[str]) -> DataFrame:
    """One row per (input row, column of this type): ``keep``, ``position``, ``__v``.

    NaN becomes NULL, so a NULL ``__v`` marks a missing value. The expression
    is handed to Spark as one SQL text, which keeps building the plan for
    hundreds of columns cheap.
    """
    values = ", ".join(_value_sql(c, dtype) for _, c in items)
    positions = ", ".join(str(p) for p, _ in items)
    exploded = df.selectExpr(*[quote(k) for k in keep], f"posexplode(array({values})) AS ({IDX}, {VAL})")
    return exploded.selectExpr(*[quote(k) for k in keep],
                               f"element_at(array({positions}), {IDX} + 1) AS position", VAL)


def variation_flags(df: DataFrame, columns: list[str], group: list[str] | None = None) -> DataFrame:
    """Per group and column position: ``varies``. Groups without rows are absent."""
    group = group or []
    keep = [F.col(quote(g)) for g in group]
    parts = []
    for dtype, items in type_groups(df, columns):
        e = explode_type(df, dtype, items, group)
        agg = e.groupBy(*keep, "position").agg(
            F.count(F.lit(1)).alias("n"), F.count(VAL).alias("present"),
            F.min(VAL).alias("lo"), F.max(VAL).alias("hi"))
        parts.append(agg.select(*keep, "position", (
            (F.col("present") < F.col("n")) | F.coalesce(F.col("lo") != F.col("hi"), F.lit(False))
        ).alias("varies")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_variation(features: DataFrame, key: str) -> DataFrame:
    """Every non-key column of a feature table: ``column_name``, ``position``, ``varies``.

    Uses every row, repeats and conflicting rows included. With zero rows every
    column varies, so nothing is dropped from an empty table.
    """
    spark = features.sparkSession
    columns = [c for c in features.columns if c != key]
    if not columns:
        return spark.createDataFrame([], "column_name string, position int, varies boolean")
    flags = variation_flags(features, columns)
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns, start=1)],
                                  "column_name string, position int")
    joined = names.join(F.broadcast(flags.withColumnRenamed("varies", "__varies")), "position", "left")
    return joined.select("column_name", "position",
                         F.coalesce(F.col("__varies"), F.lit(True)).alias("varies"))


def varying_columns(features: DataFrame, key: str) -> list[str]:
    """Names of the non-key columns that vary, in table order (one small collect)."""
    rows = column_variation(features, key).where("varies").select("column_name", "position").collect()
    return [r["column_name"] for r in sorted(rows, key=lambda r: r["position"])]


def drop_constant_features(features: DataFrame, key: str) -> DataFrame:
    """The feature table without its constant columns; the key always stays."""
    keep = varying_columns(features, key)
    return features.selectExpr(quote(key), *[quote(c) for c in keep])


ROLE_PREFIX = {"drug_a": DRUG_A_PREFIX, "drug_b": DRUG_B_PREFIX, "cell_line": CELL_LINE_PREFIX}


def role_feature_rows(rows: DataFrame, drug_features: DataFrame, cell_line_features: DataFrame,
                      roles: Roles = Roles()) -> tuple[DataFrame, DataFrame]:
    """For each role, the feature rows of the distinct ids used in that role.

    Returns (drug rows tagged ``__role`` drug_a/drug_b, cell rows tagged cell_line).
    Ids without a feature row are ignored. The id lists are narrow; each is
    broadcast when its measured size fits.
    """
    ids = distinct_role_ids(rows, roles)
    drug_ids = ids.where(F.col("role") != "cell_line").select(
        F.col("role").alias("__role"), F.col("id").alias("__id"))
    cell_ids = ids.where(F.col("role") == "cell_line").select(
        F.col("role").alias("__role"), F.col("id").alias("__id"))
    if fits_broadcast(drug_ids):
        drug_ids = F.broadcast(drug_ids)
    if fits_broadcast(cell_ids):
        cell_ids = F.broadcast(cell_ids)
    drugs = drug_features.join(
        drug_ids, F.col(quote(roles.drug_key)).cast("string") == F.col("__id")).drop("__id")
    cells = cell_line_features.join(
        cell_ids, F.col(quote(roles.cell_line_key)).cast("string") == F.col("__id")).drop("__id")
    # Each data type of a table is scanned by its own exploded aggregate; keep
    # the (entity-sized) joined rows cached for those scans.
    return hold(drugs), hold(cells)


def non_constant_features(rows: DataFrame, drug_features: DataFrame, cell_line_features: DataFrame,
                          roles: Roles = Roles()) -> DataFrame:
    """Role-prefixed names of the features that vary among the entities each role uses.

    ``rows`` are usable experiments; the feature tables hold one row per usable
    key. Output: one ``feature`` row per varying column (drug_a_*, drug_b_*,
    gene_*); empty when ``rows`` is empty. Pruning is per role, so
    ``drug_a_x`` can vary while ``drug_b_x`` does not.
    """
    spark = rows.sparkSession
    drugs, cells = role_feature_rows(rows, drug_features, cell_line_features, roles)
    drug_cols = [c for c in drug_features.columns if c != roles.drug_key]
    cell_cols = [c for c in cell_line_features.columns if c != roles.cell_line_key]
    parts = []
    if drug_cols:
        flags = variation_flags(drugs, drug_cols, ["__role"])
        names = spark.createDataFrame([(i, c) for i, c in enumerate(drug_cols, start=1)],
                                      "position int, column_name string")
        parts.append(flags.where("varies").join(F.broadcast(names), "position")
                     .select(F.concat(F.col("__role"), F.lit("_"), F.col("column_name")).alias("feature")))
    if cell_cols:
        flags = variation_flags(cells, cell_cols, ["__role"])
        names = spark.createDataFrame([(i, c) for i, c in enumerate(cell_cols, start=1)],
                                      "position int, column_name string")
        parts.append(flags.where("varies").join(F.broadcast(names), "position")
                     .select(F.concat(F.lit(CELL_LINE_PREFIX), F.col("column_name")).alias("feature")))
    if not parts:
        return spark.createDataFrame([], "feature string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def non_constant_feature_names(rows: DataFrame, drug_features: DataFrame,
                               cell_line_features: DataFrame, roles: Roles = Roles()) -> list[str]:
    """The varying feature names as a sorted list (one small collect of names)."""
    return sorted(r["feature"] for r in
                  non_constant_features(rows, drug_features, cell_line_features, roles).collect())


def feature_table_profile(features: DataFrame, key: str, table_name: str) -> DataFrame:
    """Per non-key column: rows, missing values and distinct non-missing values.

    Values are first counted per (column, value) with a map-side partial step,
    then summed per column; no per-column distinct aggregate expands the input.
    """
    spark = features.sparkSession
    columns = [c for c in features.columns if c != key]
    schema = "table_name string, column_name string, rows bigint, missing bigint, distinct_values bigint"
    if not columns:
        return spark.createDataFrame([], schema)
    parts = []
    for dtype, items in type_groups(features, columns):
        e = explode_type(features, dtype, items, [])
        per_value = e.groupBy("position", VAL).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_value.groupBy("position").agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col(VAL).isNull(), F.col("n")).otherwise(0)).alias("missing"),
            F.count(VAL).alias("distinct_values")))
    per_column = parts[0]
    for p in parts[1:]:
        per_column = per_column.unionByName(p)
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns, start=1)],
                                  "column_name string, position int")
    joined = names.join(per_column, "position", "left")
    return joined.select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("missing"), F.lit(0)).cast("long").alias("missing"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values"))
