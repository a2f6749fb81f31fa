"""Incremental ingest and running aggregates over experiments as they land.

Experiments arrive as Parquet files in a landing folder; the feature tables are
read whole and held fixed for the life of a query. Every query keeps its
progress in a checkpoint folder, so a stopped query restarts where it stopped.

- ``start_ingest``: every arriving row gets its status; rows that are ``ok`` go
  to ``table=clean`` and all others, with their status, to ``table=quarantine``.
  Spark's file sink commits each micro-batch atomically in its metadata log,
  so no row is lost or written twice across restarts.
- ``start_cell_line_counts`` and ``start_first_seen_pairs``: running aggregates
  of usable rows. Each micro-batch appends the updated groups, stamped with
  the batch id, to an update log; the current value of a group is its row with
  the highest batch id. A replayed batch writes the same values again under the
  same id, so replays never double count.
- ``start_dedupe``: one row per experiment id. Copies share ``loaded_at``, so a
  micro-batch is held against the stored rows of its own months only.

No row is dropped for arriving late: the aggregates carry no watermark, and
event-time lateness (``measured_at``) plays no part.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from combofold.config import Roles
from combofold.functions.expressions import quote
from combofold.operators import clean as clean_ops
from combofold.operators.ids import PAIR_HI, PAIR_LO, with_pair
from combofold.sources.file_check import check_schema
from combofold.sources.tables import COMBINATIONS_SCHEMA

BATCH_ID = "batch_id"
LOADED_MONTH = "loaded_month"
TABLE = "table"


@dataclass(frozen=True)
class StreamOptions:
    """How a stream reads its landing folder and when it triggers.

    ``available_now`` processes everything that has landed and stops, the mode
    for scheduled incremental runs; otherwise the query runs continuously,
    triggering every ``processing_time``.
    """

    max_files_per_trigger: int | None = None
    available_now: bool = True
    processing_time: str = "1 minute"


def read_landing(spark: SparkSession, landing_dir: str, options: StreamOptions = StreamOptions()) -> DataFrame:
    """The landing folder as a stream with the declared schema, oldest files first.

    Files that have landed by now are checked one by one, so one with a
    missing, extra or retyped column fails the start. Of files that land while
    a continuous query runs, those with unreadable types or without a required
    column fail it, through the never-null checks below.
    """
    check_schema(spark, landing_dir, COMBINATIONS_SCHEMA)
    reader = spark.readStream.schema(COMBINATIONS_SCHEMA).option("latestFirst", "false")
    if options.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(options.max_files_per_trigger))
    stream = reader.parquet(landing_dir)
    required = [f.name for f in COMBINATIONS_SCHEMA.fields if not f.nullable]
    checks = {}
    for name in required:
        c = F.col(quote(name))
        checks[name] = F.when(c.isNull(), F.raise_error(
            F.lit(f"a landed row lacks the required column {name}"))).otherwise(c)
    return stream.withColumns(checks)


def _start(writer, options: StreamOptions, checkpoint_dir: str, path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if options.available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=options.processing_time)
    return writer.start(path) if path else writer.start()


def start_ingest(spark: SparkSession, landing_dir: str, drug_features: DataFrame,
                 cell_line_features: DataFrame, output_dir: str, checkpoint_dir: str,
                 options: StreamOptions = StreamOptions(), roles: Roles = Roles()) -> StreamingQuery:
    """Split arriving experiments into ``table=clean`` and ``table=quarantine`` under ``output_dir``."""
    stream = read_landing(spark, landing_dir, options)
    status = clean_ops.with_status(stream, drug_features, cell_line_features, roles)
    out = status.withColumn(TABLE, F.when(F.col("status") == clean_ops.OK, "clean").otherwise("quarantine"))
    writer = out.writeStream.format("parquet").outputMode("append").partitionBy(TABLE)
    return _start(writer, options, checkpoint_dir, output_dir)


def read_ingested(spark: SparkSession, output_dir: str, table: str = "clean") -> DataFrame:
    """Committed rows of one ingest table (``clean`` or ``quarantine``)."""
    rows = spark.read.parquet(output_dir).where(F.col(TABLE) == table).drop(TABLE)
    if table == "clean":
        rows = rows.drop("status")
    return rows


def _usable_stream(spark: SparkSession, landing_dir: str, drug_features: DataFrame,
                   cell_line_features: DataFrame, options: StreamOptions, roles: Roles) -> DataFrame:
    stream = read_landing(spark, landing_dir, options)
    return clean_ops.clean_combinations(stream, drug_features, cell_line_features, roles)


def _update_log(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_ID, F.lit(batch_id).cast("long")).write.mode("append").parquet(path)
    return write


def start_cell_line_counts(spark: SparkSession, landing_dir: str, drug_features: DataFrame,
                           cell_line_features: DataFrame, log_dir: str, checkpoint_dir: str,
                           options: StreamOptions = StreamOptions(), roles: Roles = Roles()) -> StreamingQuery:
    """Running count of usable experiments per cell line, kept in an update log."""
    usable = _usable_stream(spark, landing_dir, drug_features, cell_line_features, options, roles)
    counts = usable.groupBy(F.col(quote(roles.cell_line)).alias(roles.cell_line)).agg(
        F.count(F.lit(1)).alias("rows"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_update_log(log_dir))
    return _start(writer, options, checkpoint_dir)


def start_first_seen_pairs(spark: SparkSession, landing_dir: str, drug_features: DataFrame,
                           cell_line_features: DataFrame, log_dir: str, checkpoint_dir: str,
                           options: StreamOptions = StreamOptions(), roles: Roles = Roles(),
                           loaded: str = "loaded_at", measured: str = "measured_at") -> StreamingQuery:
    """Per unordered drug pair: first load, first measurement and usable rows so far."""
    usable = with_pair(_usable_stream(spark, landing_dir, drug_features, cell_line_features, options,
                                      roles), roles)
    agg = usable.groupBy(PAIR_LO, PAIR_HI).agg(
        F.min(F.col(quote(loaded))).alias("first_loaded_at"),
        F.min(F.col(quote(measured))).alias("first_measured_at"),
        F.count(F.lit(1)).alias("rows"))
    writer = agg.writeStream.outputMode("update").foreachBatch(_update_log(log_dir))
    return _start(writer, options, checkpoint_dir)


def latest_values(spark: SparkSession, log_dir: str, keys: list[str]) -> DataFrame:
    """Current value of every group in an update log: its row with the highest batch id."""
    log = spark.read.parquet(log_dir)
    values = [c for c in log.columns if c not in keys and c != BATCH_ID]
    latest = log.groupBy(*[F.col(quote(k)) for k in keys]).agg(
        F.max_by(F.struct(*[F.col(quote(v)) for v in values]), F.col(BATCH_ID)).alias("__v"))
    return latest.select(*[F.col(quote(k)) for k in keys], *[F.col("__v")[v].alias(v) for v in values])


def start_dedupe(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                 options: StreamOptions = StreamOptions(), id_column: str = "experiment_id",
                 loaded: str = "loaded_at") -> StreamingQuery:
    """Each experiment id once, as it first arrives; copies arriving later are dropped.

    Rows may land in any order and at any delay. The output is partitioned by
    the month of ``loaded_at``, which copies share, and a micro-batch leaves out
    the ids already stored for its months. That also makes a replayed batch add
    nothing twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates([id_column]).withColumn(LOADED_MONTH, F.trunc(loaded, "month")).persist()
        months = [r[0] for r in rows.select(LOADED_MONTH).distinct().collect()]
        try:
            stored = batch.sparkSession.read.schema(rows.schema).parquet(output_dir).where(F.col(LOADED_MONTH).isin(months)).select(id_column)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            stored = rows.select(id_column).limit(0)
        rows.join(stored, id_column, "left_anti").write.mode("append").partitionBy(LOADED_MONTH).parquet(output_dir)
        rows.unpersist()

    return _start(read_landing(spark, landing_dir, options).writeStream.foreachBatch(write), options, checkpoint_dir)


def read_stream_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """The rows that ``start_dedupe`` has stored."""
    return spark.read.schema(COMBINATIONS_SCHEMA).parquet(output_dir).drop(LOADED_MONTH)
