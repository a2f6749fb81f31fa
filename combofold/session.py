"""Session settings and the shared scratch folder.

Jobs that cut lineage or write intermediate tables use the folder that the
cluster names in ``spark.checkpoint.dir``. It is read from the session; only a
local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Settings the library relies on: adaptive execution (coalescing, skew-join
# splitting, runtime broadcast), UTC timestamps, removal of checkpoints that no
# table uses any more, and no console progress bars.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "combofold", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``.

    On a local session without that setting, a new temporary folder is made
    and registered as the checkpoint folder. A cluster session without it is
    an error, since a machine-local folder is not shared by the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="combofold-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder below the scratch root for one run of ``name``."""
    return f"{scratch_root(spark)}/combofold/{name}/{uuid.uuid4().hex}"


_held: ContextVar[list[DataFrame] | None] = ContextVar("held", default=None)


def hold(df: DataFrame) -> DataFrame:
    """Cache ``df``, until the end of the surrounding ``releasing_caches`` if there is one."""
    held = _held.get()
    if held is not None:
        held.append(df)
    return df.persist()


@contextmanager
def releasing_caches() -> Iterator[None]:
    """Release at the end whatever was held inside. Results must be written by then."""
    held: list[DataFrame] = []
    token = _held.set(held)
    try:
        yield
    finally:
        _held.reset(token)
        for df in held:
            df.unpersist()


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where two later actions must see exactly the same rows, for example
    the feature matrix and the metadata of a fold, or ranks computed from
    sampled range boundaries.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)
