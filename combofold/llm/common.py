"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts handed to one vectorised call: enough to spread its fixed cost, small
# enough that its temporary arrays stay in tens of megabytes.
SLICE_BYTES = 1 << 20

# Names of Spark types and the Arrow types that carry them.
ARROW_TYPES = {
    "string": pa.string(), "bigint": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(),
    "array<string>": pa.list_(pa.string()), "array<bigint>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
}

Texts = list  # of bytes, or None where the text is null


def text_slices(batch: pa.RecordBatch, column: int) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut a batch into runs of rows of about ``SLICE_BYTES`` of text, at least one row each."""
    texts = batch.column(column).cast(pa.binary()).to_pylist()
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or b"")
        if size >= SLICE_BYTES or i == len(texts) - 1:
            yield batch.slice(start, i + 1 - start), texts[start:i + 1]
            start, size = i + 1, 0


def map_texts(df: DataFrame, text_col: str, added: dict[str, str],
              make: Callable[[], Callable[..., dict]], inputs: tuple[str, ...] = ()) -> DataFrame:
    """Add columns computed from the texts, in Arrow batches on the executors.

    ``make`` runs once per task and returns the function from a list of UTF-8
    texts (None for null), followed by the values of the columns ``inputs``, to
    the values of the columns ``added`` (name to Spark type). A column of the
    same name is replaced, ``text_col`` included; every other column passes
    through untouched.
    """
    new = {name.lower() for name in added}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    schema = T.StructType(kept + [T.StructField(n, T._parse_datatype_string(t)) for n, t in added.items()])
    names = [f.name for f in df.schema.fields]
    text_at = [n.lower() for n in names].index(text_col.lower())
    inputs_at = [names.index(name) for name in inputs]
    kept_at = [names.index(f.name) for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part, texts in text_slices(batch, text_at):
                values = compute(texts, *(part.column(i).to_pylist() for i in inputs_at))
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in kept_at]
                    + [pa.array(values[n], type=ARROW_TYPES[t]) for n, t in added.items()],
                    names=[f.name for f in schema.fields])

    return df.mapInArrow(run, schema)


# Rows with a vector of 64-bit integers: what it belongs to, and the task it comes from.
VECTORS = "key bigint, part bigint, vector binary"
_BRANCH = 32  # vectors added up by one task


def _add(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(v.as_buffer(), np.int64) for v in table["vector"])
    return pa.table({"key": table["key"][:1], "part": table["part"][:1], "vector": pa.array([total.tobytes()], pa.binary())})


def sum_vectors(vectors: DataFrame, parts: int) -> DataFrame:
    """Add up the vectors of each key in a tree; ``part`` is below ``parts``. Returns ``key`` and ``vector``."""
    while True:
        vectors = (vectors.withColumn("part", F.expr(f"part div {_BRANCH}")).groupBy("key", "part")
                   .applyInArrow(_add, VECTORS))
        parts = -(-parts // _BRANCH)
        if parts <= 1:
            return vectors.drop("part")
