"""Short codes for vectors by product quantisation, exact in whole numbers.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in the codebook of its position. The codebooks are fitted by
k-means over all vectors. Metric trees over the parts (see ``metric_tree``) are
built once, block by block, and stored; each round sends the codebooks to the
blocks and gets back one sum per entry.
"""

from __future__ import annotations

import hashlib
import math
import pickle
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from combofold.llm.common import VECTORS, sum_vectors
from combofold.llm.metric_tree import MetricTree
from combofold.operators.joins import maybe_broadcast
from combofold.session import reliable_checkpoint

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
BLOCK = 4096  # vectors under one set of trees


def whole_numbers(vectors: list, size: int, parts: int, scale: int) -> np.ndarray:
    """Vectors as ``floor(scale * x)``, by part: an array (parts, vectors, components)."""
    values = np.zeros((len(vectors), size))
    for row, vector in zip(values, vectors):
        row[:len(vector)] = vector
    limit = math.isqrt(2**53 // (4 * (size // parts))) - 1  # keeps squared distances exact
    whole = np.clip(np.floor(values * scale), -limit, limit).astype(np.int64)
    return whole.reshape(len(vectors), parts, size // parts).transpose(1, 0, 2)


def _plant(batches: Iterator[pa.RecordBatch], numbers) -> Iterator[pa.RecordBatch]:
    """Replace rows by blocks: their other columns as one list, and one tree for each part."""
    for batch in batches:
        for start in range(0, len(batch), BLOCK):
            rows, vectors = (c.slice(start, BLOCK) for c in batch.columns)
            trees = [MetricTree(points) for points in numbers(vectors.to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
                                              pa.array([pickle.dumps(trees)], pa.binary())], names=["rows", "trees"])


def _sums(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per entry, the sum and number of its parts over all blocks of a task."""
    parts, entries, size = codebooks.shape
    total = np.zeros((parts, entries, size + 1), np.int64)
    for batch in batches:
        for trees in batch.column("trees").to_pylist():
            for sums, tree, codebook in zip(total, pickle.loads(trees), codebooks):
                for at, entry, whole in tree.nearest(codebook):
                    np.add.at(sums[:, :-1], entry, tree.sums[at] if whole else tree.points[at])
                    np.add.at(sums[:, -1], entry, tree.counts[at] if whole else 1)
    yield pa.RecordBatch.from_arrays([pa.array([0], pa.int64()), pa.array([TaskContext.get().partitionId()], pa.int64()),
                                      pa.array([total.tobytes()], pa.binary())], names=["key", "part", "vector"])


def _codes(tree: MetricTree, codebook: np.ndarray) -> np.ndarray:
    codes = np.zeros(len(tree.points), np.int64)
    for at, entry, whole in tree.nearest(codebook):
        if whole:
            at, entry = (np.concatenate([tree.order[:0], *x]) for x in (
                [tree.order[tree.start[b]:tree.end[b]] for b in at], [np.repeat(e, tree.counts[b]) for b, e in zip(at, entry)]))
        codes[at] = entry
    return codes


def _encode(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    digits = len(f"{codebooks.shape[1] - 1:x}")
    for batch in batches:
        for i, trees in enumerate(map(pickle.loads, batch.column("trees").to_pylist())):
            rows = batch.column("rows").slice(i, 1).flatten()
            codes = [_codes(tree, codebook) for tree, codebook in zip(trees, codebooks)]
            error = sum(((tree.points - codebook[c]) ** 2).sum(axis=1) for tree, codebook, c in zip(trees, codebooks, codes))
            text = ["".join(f"{c:0{digits}x}" for c in code) for code in zip(*(c.tolist() for c in codes))]
            yield pa.RecordBatch.from_arrays([rows, pa.array(text, pa.string()), pa.array(error, pa.int64())], names=["row", "code", "error"])


def encode_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
                   entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Fit codebooks and replace every vector by its code. Returns the rows and the codebooks.

    Rows whose vector is null or holds null or non-finite components are left
    out. A component x counts as ``floor(scale * x)``; beyond some ten
    thousand it counts as the largest value that keeps distances exact. Shorter
    vectors are filled up with zeros to the longest one, and that to a multiple
    of ``parts``. A codebook starts as the parts of the first ``entries`` rows by
    id (and vector, where ids repeat; null ids first), with fewer rows of all of
    them. In each round every part goes to the nearest entry, the lowest one on
    ties, and an entry moves to the floor of its parts' mean; one without parts
    stays. ``code`` holds the entries in hexadecimal digits, part by part, and
    ``error`` the squared distance to them; columns of these names are replaced.
    All other columns stay. An empty table has codebooks without entries.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = df.where(vector.isNotNull() & finite)
    size = -(-(kept.agg(F.max(F.size(vector))).first()[0] or 0) // parts) * parts or parts
    numbers = partial(whole_numbers, size=size, parts=parts, scale=scale)
    first = kept.select(id_col, vector_col).orderBy(id_col, vector_col).limit(entries).collect()
    codebooks = np.ascontiguousarray(numbers([r[1] for r in first]))
    others = [c for c in df.columns if c not in (vector_col, "code", "error")]
    if not first:
        return kept.select(*others, F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error")), codebooks

    packed = kept.select(F.struct(*others).alias("row"), vector_col)
    row_type = packed.schema["row"].dataType
    blocks = reliable_checkpoint(packed.mapInArrow(partial(_plant, numbers=numbers), T.StructType([
        T.StructField("rows", T.ArrayType(row_type)), T.StructField("trees", T.BinaryType())])))
    for _ in range(rounds):
        vectors = blocks.mapInArrow(partial(_sums, codebooks=codebooks), VECTORS)
        total = np.frombuffer(sum_vectors(vectors, blocks.rdd.getNumPartitions()).first()["vector"], np.int64)
        total = total.reshape(parts, len(first), -1)
        used = total[..., -1] > 0
        codebooks[used] = total[used][:, :-1] // total[used][:, -1:]
    encoded = blocks.mapInArrow(partial(_encode, codebooks=codebooks), T.StructType([
        T.StructField("row", row_type), T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]))
    return encoded.select("row.*", "code", "error"), codebooks


def vector_code_report(embeddings: DataFrame) -> DataFrame:
    """Code and error of every vector, the error of its label, and a digest of the codebooks."""
    encoded, codebooks = encode_vectors(embeddings.select("vec_id", "embedding", "label"))
    by_label = maybe_broadcast(encoded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (encoded.join(by_label, F.col("label").eqNullSafe(F.col("same_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
