"""Cell-line frequencies and the top-N cell-line limit.

Counting runs as a hash aggregate with a map-side partial step, so a cell line
holding a large share of the rows adds one partial row per task to the
shuffle. Top-N is a bounded sort of the (small) count table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from combofold.config import Roles
from combofold.functions.expressions import quote
from combofold.operators.joins import maybe_broadcast
from combofold.session import reliable_checkpoint

# Rows that one task numbers when a table is ranked.
ROWS_PER_RANGE = 1_000_000


def global_rank(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """``df`` with ``name`` = 1..n in ``order`` (which must be a total order).

    The table is range-partitioned on ``order`` and checkpointed, so the ranges
    are fixed; the per-range counts become offsets on the driver, and each
    range is numbered by a window partitioned by range.
    """
    parts = df.count() // ROWS_PER_RANGE + 1
    ranged = reliable_checkpoint(df.repartitionByRange(parts, *order)
                                 .withColumn("__range", F.spark_partition_id()))
    counts = sorted((r["__range"], r["n"]) for r in
                    ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for p, c in counts:
        offsets.append((p, total))
        total += c
    table = df.sparkSession.createDataFrame(offsets, "__range int, __offset long")
    numbered = ranged.join(maybe_broadcast(table), "__range").withColumn(
        name, F.col("__offset") + F.row_number().over(Window.partitionBy("__range").orderBy(*order)))
    return numbered.drop("__range", "__offset")


def cell_line_frequencies(df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Rows per cell line as recorded (``cell_line_id``, ``freq``); NULL is not counted."""
    cell = F.col(quote(roles.cell_line))
    return (df.where(cell.isNotNull())
            .groupBy(cell.alias(roles.cell_line))
            .agg(F.count(F.lit(1)).alias("freq")))


def top_cell_lines(df: DataFrame, n: int, roles: Roles = Roles()) -> DataFrame:
    """The ``n`` cell lines with the most rows: ``rank`` from 1, id, ``rows``.

    Ties go to the smaller id (binary, i.e. code-point, order). Planned as a
    take-ordered over the per-cell-line counts.
    """
    if n < 0:
        raise ValueError("the number of cell lines must not be negative")
    counts = cell_line_frequencies(df, roles).withColumnRenamed("freq", "rows")
    top = counts.orderBy(F.col("rows").desc(), F.col(quote(roles.cell_line)).asc()).limit(n)
    return top.select(
        F.row_number().over(_rank_window(roles)).cast("int").alias("rank"),
        F.col(quote(roles.cell_line)),
        "rows",
    )


def _rank_window(roles: Roles):
    # The input is at most n rows (after the limit), so one window partition is fine.
    return Window.orderBy(F.col("rows").desc(), F.col(quote(roles.cell_line)).asc())


def keep_top_cell_lines(df: DataFrame, n: int | None, roles: Roles = Roles()) -> DataFrame:
    """Rows of the ``n`` most frequent cell lines; ``None`` or 0 keeps every row."""
    if not n:
        return df
    top = top_cell_lines(df, n, roles).select(F.col(quote(roles.cell_line)).alias("__top"))
    return df.join(maybe_broadcast(top), F.col(quote(roles.cell_line)) == F.col("__top"), "left_semi")
