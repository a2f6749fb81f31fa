"""Cheap one-pass summaries for very large archives.

Heavy hitters (``heavy_hitters``)
---------------------------------
Each task summarises its rows with a Misra-Gries summary of ``k`` counters. It
adds up counts batch by batch and, whenever it holds more than twice ``k``, takes
the (k+1)-th largest count off all of them, which leaves ``k`` at most. What is
taken off comes from k + 1 counters at a time, so a summary undercounts any key
by at most ``n_task / (k + 1)`` and never overcounts. Summaries merge by summing, so the merged estimate ``est`` of a key
satisfies ``f - n / (k + 1) <= est <= f``. The shuffle carries at most ``k``
rows per task, however many distinct keys there are, and a key holding a large
share of the rows is one row per task.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from combofold.config import Roles
from combofold.functions.expressions import quote
from combofold.operators.ids import PAIR_HI, PAIR_LO, with_pair

EST = "est_rows"


def _trim(counts: pd.Series, k: int) -> pd.Series:
    """At most ``k`` counters: the (k+1)-th largest count is taken off all of them."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    return counts[counts > cut] - cut


def _summarise(keys: list[str], k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        rows = 0
        for batch in batches:
            rows += len(batch)
            part = batch.groupby(keys, dropna=False, sort=False).size()
            counts = part if counts is None else counts.add(part, fill_value=0)
            if len(counts) > 2 * k:
                counts = _trim(counts, k)
        total = pd.DataFrame({**{c: [None] for c in keys}, EST: [rows], "__total": [True]})
        if counts is None or counts.empty:
            yield total.astype({EST: "int64"})
            return
        out = _trim(counts, k).astype("int64").rename(EST).reset_index()
        out["__total"] = False
        yield pd.concat([out, total], ignore_index=True).astype({EST: "int64"})
    return run


def heavy_hitters(df: DataFrame, keys: list[str], epsilon: float) -> tuple[DataFrame, int]:
    """Keys whose estimated count is positive, with ``est_rows``, and the row count n.

    Every estimate lies within ``epsilon * n`` below the true count. Rows with
    a NULL key are counted in n but never listed.
    """
    k = max(1, math.ceil(1.0 / epsilon) - 1)
    fields = [df.schema[c] for c in keys]
    schema = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in fields)
    schema += f", {EST} bigint, __total boolean"
    summary = df.select(*[F.col(quote(c)) for c in keys]).mapInPandas(_summarise(keys, k), schema)
    summary = summary.persist()
    n = summary.where("__total").agg(F.sum(EST)).first()[0] or 0
    present = F.lit(True)
    for c in keys:
        present = present & F.col(quote(c)).isNotNull()
    merged = (summary.where(~F.col("__total") & present)
              .groupBy(*[F.col(quote(c)) for c in keys]).agg(F.sum(EST).alias(EST)))
    return merged, n


def frequent_cell_lines(df: DataFrame, share: float = 0.01, error: float = 0.001,
                        roles: Roles = Roles()) -> DataFrame:
    """Cell lines with at least ``share`` of the rows, with estimated counts.

    Listed: every line with ``f >= share * n``; never a line with
    ``f < (share - error) * n``; estimates within ``error * n``.
    """
    eps = error / 2
    merged, n = heavy_hitters(df, [roles.cell_line], eps)
    return merged.where(F.col(EST) >= (share - eps) * n)


def approx_top_cell_lines(df: DataFrame, top: int = 3, error: float = 0.001,
                          roles: Roles = Roles()) -> DataFrame:
    """The ``top`` cell lines by estimated count (ties by id), ranked from 1.

    Any returned line is within ``error * n`` of the true ``top``-th count, and
    every line more than ``error * n`` above it is returned.
    """
    from pyspark.sql import Window

    merged, _ = heavy_hitters(df, [roles.cell_line], error / 2)
    best = merged.orderBy(F.col(EST).desc(), F.col(quote(roles.cell_line))).limit(top)
    order = Window.orderBy(F.col(EST).desc(), F.col(quote(roles.cell_line)))
    return best.select(F.row_number().over(order).cast("int").alias("rank"),
                       F.col(quote(roles.cell_line)))


def largest_drug_pairs(df: DataFrame, share: float = 0.001, error: float = 0.0001,
                       roles: Roles = Roles()) -> DataFrame:
    """Unordered drug pairs with at least ``share`` of the rows, with estimated counts."""
    eps = error / 2
    merged, n = heavy_hitters(with_pair(df, roles), [PAIR_LO, PAIR_HI], eps)
    return merged.where(F.col(EST) >= (share - eps) * n)


def approx_distinct_pairs(df: DataFrame, rsd: float = 0.005, roles: Roles = Roles()) -> DataFrame:
    """Estimated number of distinct unordered drug pairs (HyperLogLog++)."""
    pair = F.struct(F.col(PAIR_LO), F.col(PAIR_HI))
    return with_pair(df, roles).agg(
        F.approx_count_distinct(pair, rsd).cast("double").alias("est_pairs"))


def approx_drugs_per_cell_line(df: DataFrame, rsd: float = 0.01, roles: Roles = Roles()) -> DataFrame:
    """Per cell line: estimated distinct drugs in either role (HyperLogLog++)."""
    uses = df.select(F.col(quote(roles.cell_line)).alias(roles.cell_line),
                     F.explode(F.array(F.col(quote(roles.drug_a)), F.col(quote(roles.drug_b))))
                     .alias("__drug"))
    return uses.groupBy(roles.cell_line).agg(
        F.approx_count_distinct("__drug", rsd).cast("double").alias("est_drugs"))
