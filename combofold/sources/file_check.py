"""Checks of Parquet files against a declared schema, before anything reads their rows.

Exports land as many files, and merged schemas hide a column that only some of
them lack, so each file is judged on its own by its footer. The footers are
read inside tasks: the number of Spark jobs does not grow with the files.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Problems of a file, the first that applies.
UNREADABLE = "unreadable"
MISSING = "missing"
TYPE = "type"
EXTRA = "extra"

FILES_PER_TASK = 64
FILES_NAMED = 20  # in an error message
REPORT = "path string, rows bigint, problem string, column_name string"

_PHYSICAL = {"BOOLEAN": "boolean", "INT32": "int", "INT64": "bigint", "INT96": "timestamp", "FLOAT": "float",
             "DOUBLE": "double", "BYTE_ARRAY": "binary", "FIXED_LEN_BYTE_ARRAY": "binary"}
_INTEGERS = {8: "tinyint", 16: "smallint", 32: "int", 64: "bigint"}


class SchemaMismatch(ValueError):
    """Raised when stored files do not carry the declared schema."""


def _type_name(column: pq.ColumnSchema) -> str:
    """The Spark type that a stored column is read as."""
    if column.path != column.name:
        return "nested"
    logical = json.loads(column.logical_type.to_json())
    match logical["Type"]:
        case "None":
            return _PHYSICAL[column.physical_type]
        case "String" | "Enum" | "JSON":
            return "string"
        case "Int" if logical["isSigned"]:
            return _INTEGERS[logical["bitWidth"]]
        case "Timestamp":
            return "timestamp" if logical["isAdjustedToUTC"] else "timestamp_ntz"
        case "Decimal":
            return f"decimal({logical['precision']},{logical['scale']})"
        case other:
            return other.lower()


def find_problem(found: dict[str, str], declared: dict[str, str]) -> tuple[str | None, str | None]:
    """The problem of a file with the columns ``found`` and the column at fault.

    A missing column counts before one of another type, and that before one too
    many; among equals, the first in column order. Order does not matter otherwise.
    """
    for name in declared:
        if name not in found:
            return MISSING, name
    for name, kind in declared.items():
        if found[name] != kind:
            return TYPE, name
    return next(((EXTRA, name) for name in found if name not in declared), (None, None))


def _judge_footer(uri: str, declared: dict[str, str]) -> dict:
    filesystem, path = FileSystem.from_uri(uri)
    try:
        with filesystem.open_input_file(path) as file:
            footer = pq.read_metadata(file)
    except pa.ArrowInvalid:
        return {"path": unquote(uri), "rows": None, "problem": UNREADABLE, "column_name": None}
    columns = [footer.schema.column(i) for i in range(footer.num_columns)]
    problem, column = find_problem({c.path.split(".")[0] if c.path != c.name else c.name: _type_name(c) for c in columns}, declared)
    return {"path": unquote(uri), "rows": footer.num_rows, "problem": problem, "column_name": column}


def _judge_with_reader(spark: SparkSession, uri: str, declared: dict[str, str]) -> tuple:
    rows = spark.read.parquet(unquote(uri))
    return unquote(uri), rows.count(), *find_problem({f.name: f.dataType.simpleString() for f in rows.schema}, declared)


def _opens_in_tasks(uri: str) -> bool:
    try:
        FileSystem.from_uri(uri)
        return True
    except (OSError, ValueError):
        return False


def check_files(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """One row per file under ``path``: its row count, its problem if any, and the column at fault.

    ``problem`` is ``missing``, ``type``, ``extra`` or ``unreadable`` (no
    Parquet footer), and null for a file that fits. On a file system that only
    Spark's own readers can open, each file costs a job of its own, and a file
    without a footer is an error.
    """
    files = spark.read.schema(declared).parquet(path).inputFiles()
    columns = {f.name: f.dataType.simpleString() for f in declared}
    if files and not _opens_in_tasks(files[0]):
        return spark.createDataFrame([_judge_with_reader(spark, file, columns) for file in files], REPORT)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("path", pa.string()), ("rows", pa.int64()), ("problem", pa.string()), ("column_name", pa.string())])
        for batch in batches:
            yield pa.RecordBatch.from_pylist([_judge_footer(uri, columns) for uri in batch["uri"].to_pylist()], schema)

    uris = spark.createDataFrame([(file,) for file in files], "uri string")
    return uris.repartition(len(files) // FILES_PER_TASK + 1).mapInArrow(judge, REPORT)


def check_schema(spark: SparkSession, path: str, declared: StructType) -> None:
    """Fail unless every file under ``path`` has exactly the declared columns."""
    faulty = check_files(spark, path, declared).where(F.col("problem").isNotNull())
    named = faulty.orderBy("path").take(FILES_NAMED + 1)
    if named:
        text = ", ".join(f"{r.path} ({' '.join(filter(None, (r.problem, r.column_name)))})" for r in named[:FILES_NAMED])
        more = " and others" if len(named) > FILES_NAMED else ""
        raise SchemaMismatch(f"files differ from the declared {declared.simpleString()}: {text}{more}")
