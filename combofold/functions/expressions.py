"""Column expressions: id comparisons, pair keys and hashes.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote a column name, so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def is_monotherapy(a: Column, b: Column) -> Column:
    """True when both drug ids are present and equal as exact text.

    A missing id never makes a monotherapy: the row is a combination with an
    unknown drug, which the feature lookup drops later.
    """
    return a.isNotNull() & b.isNotNull() & (a == b)


def pair_lo(a: Column, b: Column) -> Column:
    """The smaller id of an unordered pair (binary, i.e. code-point, order)."""
    return F.least(a, b)


def pair_hi(a: Column, b: Column) -> Column:
    """The larger id of an unordered pair."""
    return F.greatest(a, b)


def row_hash(seed: int, cols: list[Column]) -> Column:
    """A 64-bit hash of the seed and the given columns.

    Depends only on the values, never on partitioning or row order, so the
    same rows and seed give the same hash on any cluster.
    """
    return F.xxhash64(F.lit(int(seed)), *cols)


def top_bits(h: Column, bits: int) -> Column:
    """The top ``bits`` bits of a 64-bit hash, as a bucket number.

    Buckets are ranges of the hash, so ordering by (bucket, hash) is the same
    as ordering by hash.
    """
    if bits <= 0:
        return F.lit(0).cast("long")
    return F.shiftright(h, 64 - bits)
