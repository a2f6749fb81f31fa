"""CSV reader and writer for exchange with tools that read header CSV files.

Writing: a header line, comma separators, fields holding a separator, quote or
line break are quoted with inner quotes doubled, NULL is an empty field, and
timestamps are ISO-8601 UTC with six fraction digits. Spaces at field edges are
kept.

Reading: every column is read as text with a declared schema (no inference
pass), then the missing-value tokens become NULL and the text is cast to the
declared type. A line with the wrong number of fields, or a value that does
not parse as its type, fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from combofold.functions.expressions import quote

# Field texts read as missing values.
MISSING_TOKENS = ("", "NA", "NaN", "null")

# What a value of a column type looks like, narrowest type first; a column is text otherwise.
# Spark's own casts accept more: "1D" as a double, "yes" and "t" as booleans.
FEATURE_TYPES = {
    "bigint": r"[+-]?[0-9]{1,18}",
    "double": r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?Infinity",
    "boolean": "(?i)true|false",
}

# Timestamp text format on write and read: ISO-8601, microseconds, UTC offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Most rows of a written file. Files whose fields may hold line breaks are read by one task each.
ROWS_PER_FILE = 500_000

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists",
              partition_by: list[str] | None = None) -> None:
    """Write ``df`` as header CSV files of at most ``ROWS_PER_FILE`` rows."""
    writer = df.write.mode(mode).options(**WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def _parse(text: Column, field: StructField) -> Column:
    value = F.when(~text.isin(*MISSING_TOKENS), text)
    if isinstance(field.dataType, StringType):
        return value
    if isinstance(field.dataType, TimestampType):
        return F.to_timestamp(value, TIMESTAMP_FORMAT)
    return value.cast(field.dataType)


def read_text(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Header CSV files with every column as text, named by the header."""
    return spark.read.options(**READ_OPTIONS | {"multiLine": str(multi_line).lower()}).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, multi_line: bool = True) -> DataFrame:
    """Read header CSV files with a declared schema.

    The header must name the declared columns in order. NaN in a DOUBLE
    column reads as NULL, like the other missing-value tokens. Without
    ``multi_line`` Spark can split large files, but fields must not hold line
    breaks.
    """
    as_text = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    options = READ_OPTIONS | {"multiLine": str(multi_line).lower()}
    raw = spark.read.options(**options).schema(as_text).csv(path)
    return raw.select(*[_parse(F.col(quote(f.name)), f).alias(f.name) for f in schema.fields])


def _without_tokens(raw: DataFrame) -> DataFrame:
    tokens = ", ".join(f"'{t}'" for t in MISSING_TOKENS)
    return raw.selectExpr(*[f"CASE WHEN {quote(c)} NOT IN ({tokens}) THEN {quote(c)} END AS {quote(c)}" for c in raw.columns])


def read_plain_csv(spark: SparkSession, path: str, types: dict[str, str], multi_line: bool = True) -> DataFrame:
    """Read whatever columns the files have: those in ``types`` as declared, all others as text."""
    rows = _without_tokens(read_text(spark, path, multi_line))
    return rows.selectExpr(*[f"CAST({quote(c)} AS {types[c]}) AS {quote(c)}" if c in types else quote(c) for c in rows.columns])


def column_types(rows: DataFrame, columns: list[str]) -> dict[str, str]:
    """The narrowest type that fits every value of each text column, NULL aside.

    All columns go into one long table of (column, value), which each task
    reduces to a row of flags per column.
    """
    values = rows.select(F.posexplode(F.expr(f"array({','.join(map(quote, columns))})")).alias("at", "value"))
    fits = [F.every(F.col("value").rlike(rf"\A({pattern})\z")).alias(t) for t, pattern in FEATURE_TYPES.items()]
    found = {r["at"]: r for r in values.where("value is not null").groupBy("at").agg(*fits).collect()} if columns else {}
    return {c: next((t for t in FEATURE_TYPES if i not in found or found[i][t]), "string") for i, c in enumerate(columns)}


def read_typed_csv(spark: SparkSession, path: str, key: str, multi_line: bool = True) -> DataFrame:
    """Read a feature table: the key as text, every other column as the narrowest type its values fit.

    Missing-value tokens are NULL before types are chosen, so a number column
    stays one, and a column without any value is a number column too.
    """
    rows = _without_tokens(read_text(spark, path, multi_line))
    types = column_types(rows, [c for c in rows.columns if c != key])
    return rows.selectExpr(*[quote(c) if c == key else f"CAST({quote(c)} AS {types[c]}) AS {quote(c)}" for c in rows.columns])


def feature_values(features: DataFrame, key: str) -> DataFrame:
    """A feature table as one row per row and column: ``key_value``, ``column_name``, ``is_numeric``, ``number``, ``text``.

    Booleans count as the numbers 1 and 0. Missing values are NULL in both.
    """
    cells = []
    for field in features.schema.fields:
        if field.name != key:
            is_text, ref = isinstance(field.dataType, StringType), quote(field.name)
            name = field.name.replace("\\", "\\\\").replace("'", "\\'")
            number, text = ("CAST(NULL AS DOUBLE)", ref) if is_text else (f"CAST({ref} AS DOUBLE)", "CAST(NULL AS STRING)")
            cells.append(f"struct('{name}' AS column_name, {str(not is_text).lower()} AS is_numeric, {number} AS number, {text} AS text)")
    return features.selectExpr(f"{quote(key)} AS key_value", f"inline(array({','.join(cells)}))")
