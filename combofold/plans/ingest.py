"""Batch ingest: read raw experiments, classify every row, write clean and quarantine tables.

The experiment files are read with the declared schema and checked against
it first, so a file with a different schema fails the job before anything is
written. One pass classifies every row (``ok`` or the first reason it is
unusable) and writes it below ``output_dir/table=clean`` or
``output_dir/table=quarantine``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from combofold.config import Roles
from combofold.operators import clean as clean_ops
from combofold.plans.build import report_conflicts
from combofold.sources.file_check import check_files
from combofold.sources.tables import COMBINATIONS_SCHEMA, Inputs, read_combinations, read_features

TABLE = "table"


@dataclass
class IngestResult:
    output_dir: str
    conflicts: DataFrame

    def rows(self, spark: SparkSession) -> DataFrame:
        """Every ingested row with its status."""
        return spark.read.parquet(self.output_dir).drop(TABLE)

    def clean(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.output_dir).where(F.col(TABLE) == "clean").drop(TABLE, "status")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.output_dir).where(F.col(TABLE) == "quarantine").drop(TABLE)


def ingest_combinations(spark: SparkSession, combinations_path: str, drug_features_path: str,
                        cell_line_features_path: str, output_dir: str, roles: Roles = Roles(),
                        mode: str = "errorifexists") -> IngestResult:
    combos = read_combinations(spark, combinations_path, validate=True)
    inputs = Inputs(combos, read_features(spark, drug_features_path),
                    read_features(spark, cell_line_features_path))
    conflicts = report_conflicts(inputs, roles)
    status = clean_ops.with_status(inputs.combinations, inputs.drug_features,
                                   inputs.cell_line_features, roles)
    out = status.withColumn(TABLE, F.when(F.col("status") == clean_ops.OK, "clean").otherwise("quarantine"))
    out.write.mode(mode).partitionBy(TABLE).parquet(output_dir)
    return IngestResult(output_dir, conflicts)


def accept_fitting_files(spark: SparkSession, landing_dir: str, output_dir: str) -> DataFrame:
    """Store the rows of the landed files that fit the declared schema, and report on all files.

    ``output_dir/file_check`` has one row per file (see ``check_files``); those
    with a ``problem`` are left out and need a new export. The rows of the
    others go to ``output_dir/combinations``, the experiment table of a build.
    Returns the report.
    """
    check_files(spark, landing_dir, COMBINATIONS_SCHEMA).write.parquet(f"{output_dir}/file_check")
    report = spark.read.parquet(f"{output_dir}/file_check")
    fitting = [r.path for r in report.where(F.col("problem").isNull()).select("path").collect()]
    rows = (spark.read.schema(COMBINATIONS_SCHEMA).parquet(*fitting) if fitting
            else spark.createDataFrame([], COMBINATIONS_SCHEMA))
    rows.write.parquet(f"{output_dir}/combinations")
    return report
