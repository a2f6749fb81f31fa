"""Joins against small tables, broadcast only behind a size check.

Key sets and feature tables shrink or grow with the archive. Each helper
measures the small side with one aggregate (rows and bytes) and broadcasts it
only if it fits under the session's broadcast threshold; otherwise it leaves a
shuffle join, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from combofold.functions.expressions import quote
from combofold.session import hold

# Bytes assumed per row besides its text columns (row header and fixed-width values).
ROW_OVERHEAD = 32
FIXED_WIDTH = 8
UNITS = {unit: 1 << 10 * power for power, unit in enumerate("bkmgtp")}
# Bytes per element of an array, by type; others take FIXED_WIDTH.
ELEMENT_WIDTH = {"boolean": 1, "tinyint": 1, "smallint": 2, "int": 4, "float": 4, "date": 4}
# Keys and feature rows of drugs and cell lines are broadcast up to this measured size,
# so that the many experiments need no shuffle to find them.
ENTITY_BYTES = 256 * 1024 * 1024


def broadcast_limit(df: DataFrame) -> int:
    """The session's broadcast threshold in bytes; below 0 if broadcasts are off."""
    text = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10m").strip().lower()
    number = text.rstrip("bkmgtp")
    return int(number) * UNITS[text[len(number):][:1] or "b"]


def entity_limit(df: DataFrame) -> int:
    """Largest table of drugs or cell lines to broadcast, in bytes; below 0 if broadcasts are off."""
    limit = broadcast_limit(df)
    return limit if limit < 0 else max(limit, ENTITY_BYTES)


def estimated_bytes(df: DataFrame) -> int:
    """Rows times fixed-width columns, plus the length of texts and arrays, in one aggregate."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    fixed = len(df.schema.fields) - len(text)
    length = F.lit(0)
    for field in df.schema.fields:
        if isinstance(field.dataType, ArrayType):
            values, element = F.col(quote(field.name)), field.dataType.elementType
            width = ELEMENT_WIDTH.get(element.simpleString(), FIXED_WIDTH)
            length = length + F.coalesce(F.size(values), F.lit(0)) * width
            if isinstance(element, StringType):
                length = length + F.coalesce(F.octet_length(F.array_join(values, "")), F.lit(0))
    for name in text:
        length = length + F.coalesce(F.octet_length(F.col(quote(name))), F.lit(0))
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(length).alias("text")).first()
    n = row["n"] or 0
    return n * (ROW_OVERHEAD + FIXED_WIDTH * fixed) + (row["text"] or 0)


def fits_broadcast(df: DataFrame, limit: int | None = None) -> bool:
    """Whether ``df`` is within ``limit`` bytes, by default the session's broadcast threshold.

    ``df`` is measured once and stays cached when it fits, for the broadcast that follows.
    The measuring job fills the cache, so the broadcast reads the cached rows
    instead of computing the table a second time. A table that does not fit is
    released again and left to a shuffle join.
    """
    hold(df)
    fits = estimated_bytes(df) <= (broadcast_limit(df) if limit is None else limit)
    if not fits:
        df.unpersist()
    return fits


def maybe_broadcast(df: DataFrame) -> DataFrame:
    """``broadcast(df)`` if its measured size fits, else ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df) else df


def split_repeated(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame | None, DataFrame]:
    """(rows whose values in ``columns`` surely occur once, all other rows).

    Only hashes are shuffled to tell them apart, so steps that bring equal rows
    together move the few repeated rows instead of the whole table. Where too
    many are repeated for a broadcast of their hashes, the first part is None.
    """
    hashed = df.withColumn("__hash", F.xxhash64(*[F.col(quote(c)) for c in columns]))
    repeated = (hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
                .select(F.col("__hash").alias("__repeated")))
    if not fits_broadcast(repeated, entity_limit(df)):
        return None, df
    same = F.col("__hash") == F.col("__repeated")
    once, more = (hashed.join(F.broadcast(repeated), same, how).drop("__hash") for how in ("left_anti", "left_semi"))
    return once, more


def semi_join(df: DataFrame, column: str, keys: DataFrame, key: str,
              small: bool | None = None) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals some ``keys.key``; NULL never matches."""
    right = keys.select(F.col(quote(key)).alias("__key"))
    if small is None:
        small = fits_broadcast(right)
    if small:
        right = F.broadcast(right)
    return df.join(right, F.col(quote(column)) == F.col("__key"), "left_semi")

