"""Readers for the three input tables stored as Parquet.

The experiment table has a declared schema. Reading it with that schema needs
no inference pass, and a file whose schema differs fails the read instead of
silently producing NULL columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from combofold.sources.file_check import check_schema

# Declared schema of the experiment table, in its column order.
COMBINATIONS_SCHEMA = StructType([
    StructField("experiment_id", LongType(), False),
    StructField("drug_a_id", StringType(), True),
    StructField("drug_b_id", StringType(), True),
    StructField("cell_line_id", StringType(), True),
    StructField("synergy", DoubleType(), True),
    StructField("dose_a_um", DoubleType(), True),
    StructField("dose_b_um", DoubleType(), True),
    StructField("study", StringType(), False),
    StructField("plate_id", LongType(), False),
    StructField("replicate", IntegerType(), False),
    StructField("measured_at", TimestampType(), False),
    StructField("loaded_at", TimestampType(), False),
])

COMBINATIONS = "combinations"
DRUG_FEATURES = "drug_features"
CELL_LINE_FEATURES = "cell_line_features"


@dataclass(frozen=True)
class Inputs:
    """The three tables of one build."""

    combinations: DataFrame
    drug_features: DataFrame
    cell_line_features: DataFrame


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_combinations(spark: SparkSession, path: str, validate: bool = True) -> DataFrame:
    """Read experiments from Parquet with the declared schema."""
    if validate:
        check_schema(spark, path, COMBINATIONS_SCHEMA)
    return spark.read.schema(COMBINATIONS_SCHEMA).parquet(path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table; its columns depend on the archive, so no schema is declared."""
    return spark.read.parquet(path)


def read_inputs(spark: SparkSession, data_dir: str, validate: bool = False) -> Inputs:
    """Read ``combinations``, ``drug_features`` and ``cell_line_features`` from a folder.

    The ingest checks every file, so reading does so only when asked to.
    """
    return Inputs(
        combinations=read_combinations(spark, table_path(data_dir, COMBINATIONS), validate),
        drug_features=read_features(spark, table_path(data_dir, DRUG_FEATURES)),
        cell_line_features=read_features(spark, table_path(data_dir, CELL_LINE_FEATURES)),
    )
