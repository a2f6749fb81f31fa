"""Near-duplicate vectors by product quantisation.

Coarse centroids cut the vectors into inverted lists. In its list a vector is
stored as the code of its residual, one byte for each group of dimensions. A
query visits every list that can hold a vector close enough to it, and estimates
its cosine with each member from lookup tables. The length of what a code leaves
out bounds the error of the estimate; all pairs that remain are checked by exact
cosine. So no link is lost, however many lists a group of near copies spans.

Vectors that form groups visit few lists. Those spread evenly in all directions
visit most, and the work then grows with the square of their number.

The model is fitted on a bounded sample; all vectors are indexed and searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from combofold.llm.components import connected_components
from combofold.session import reliable_checkpoint

MIN_COSINE = 0.9
SAMPLE = 20_000  # vectors that the centroids and codes are fitted on
MAX_LISTS = 1024
CODES = 64
CODE_DIMS = 4
BLOCK = 4096  # vectors meant for a list; longer ones are compared block by block, in separate tasks
_QUERIES = 256  # compared with a block at once


def _k_means(rows: np.ndarray, k: int, seed: int, steps: int = 8) -> np.ndarray:
    picked = np.random.default_rng(seed).permutation(len(rows))[:k]
    centres = rows[picked]
    for _ in range(steps):
        nearest = (rows @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        counts = np.bincount(nearest, minlength=len(centres))
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres).astype(np.float32)
    return centres


@dataclass(frozen=True)
class Quantiser:
    """Coarse centroids and, for each group of dimensions, the residuals that the codes stand for."""

    centres: np.ndarray
    codebooks: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, seed: int = 5) -> Quantiser:
        centres = _k_means(sample, min(lists, len(sample)), seed)
        residuals = sample - centres[cls(centres, []).scores(sample).argmax(axis=1)]
        groups = [residuals[:, i:i + CODE_DIMS] for i in range(0, sample.shape[1], CODE_DIMS)]
        return cls(centres, [_k_means(g, min(CODES, len(g)), seed) for g in groups])

    @cached_property
    def apart(self) -> np.ndarray:
        """Distances between the centroids."""
        return np.stack([np.linalg.norm(self.centres - c, axis=1) for c in self.centres])

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Highest for the nearest list; half the difference of squared distances between any two."""
        return rows @ self.centres.T - (self.centres ** 2).sum(axis=1) / 2

    def visits(self, rows: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The own list of each row, and (row, list) for it and all earlier lists that may hold a partner.

        A partner in another list lies beyond the plane halfway between both
        centroids, so a row further from that plane than partners are apart has
        none there. Of two lists with linked vectors the earlier one is visited.
        """
        scores = self.scores(rows)
        home = scores.argmax(axis=1)
        reach = np.sqrt(max(0.0, 2 - 2 * min_cosine)) * self.apart[home] + 1e-4  # for rounding
        near = (scores.max(axis=1, keepdims=True) - scores <= reach) & (np.arange(len(self.centres)) <= home[:, None])
        return home, *np.nonzero(near)

    def encode(self, rows: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Residual codes, and the length of what they leave out."""
        residuals = rows - self.centres[lists]
        codes, missed = [], np.zeros(len(rows))
        for i, book in enumerate(self.codebooks):
            part = residuals[:, i * CODE_DIMS:(i + 1) * CODE_DIMS]
            code = (part @ book.T - (book ** 2).sum(axis=1) / 2).argmax(axis=1)
            codes.append(code.astype(np.uint8))
            missed += ((part - book[code]) ** 2).sum(axis=1)
        return np.stack(codes, axis=1), np.sqrt(missed)

    def estimate(self, queries: np.ndarray, list_: int, codes: np.ndarray) -> np.ndarray:
        """Inner products of queries with coded members of a list, from one lookup table per group of dimensions."""
        total = np.repeat((queries @ self.centres[list_])[None], len(codes), axis=0)
        for i, book in enumerate(self.codebooks):
            total += (book @ queries[:, i * CODE_DIMS:(i + 1) * CODE_DIMS].T)[codes[:, i]]
        return total.T


def _matrix(column: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return rows.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(rows), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small numbers stay finite
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _visit(shared, min_cosine: float):
    """One row for each list that a vector visits, its own included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERIES):
                part = batch.slice(start, _QUERIES)
                home, rows, lists = shared.value.visits(_unit(_matrix(part.column("vector"), np.float64)).astype(np.float32), min_cosine)
                yield pa.RecordBatch.from_arrays([pa.array(lists), pa.array(lists == home[rows]), *(c.take(pa.array(rows)) for c in part.columns)],
                                                 names=["list", "member", *batch.schema.names])
    return run


def _compare(shared, min_cosine: float):
    """Links among a block of a list's members, or between it and another block of members or visitors.

    Returns for each vector how many others it is linked with, and links that connect all that are.
    """
    def run(key: tuple, table: pa.Table) -> pa.Table:
        quantiser, list_, one, two = shared.value, key[0].as_py(), key[1].as_py(), key[2].as_py()
        exact = _unit(_matrix(table["vector"], np.float64))
        rows = exact.astype(np.float32)
        node, copies, block = (table[c].to_numpy() for c in ("node", "copies", "block"))
        linked, component, edges = np.zeros(len(node), np.int64), np.arange(len(node)), []
        m, others = np.flatnonzero(block == one), np.flatnonzero(block == two)
        if len(m) and len(others):
            codes, missed = quantiser.encode(rows[m], np.full(len(m), list_))
            for q in np.split(others, range(_QUERIES, len(others), _QUERIES)):
                close = quantiser.estimate(rows[q], list_, codes) + missed >= min_cosine - 1e-4
                if one == two:  # count a pair once
                    close &= q[:, None] > m
                qs, ms = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
                if not len(qs):
                    continue
                near = close[np.ix_(qs, ms)] & (exact[q[qs]] @ exact[m[ms]].T >= min_cosine)
                linked[q[qs]] += near @ copies[m[ms]]
                linked[m[ms]] += copies[q[qs]] @ near
                for i, row in zip(q[qs], near):
                    partners = m[ms][row]
                    for other in np.unique(component[partners]):
                        if other != component[i]:
                            edges.append((node[i], node[partners[component[partners] == other][0]]))
                            component[component == other] = component[i]
        some = np.flatnonzero(linked)
        src, dst = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"node": np.r_[node[some], src], "links": np.r_[linked[some], np.zeros(len(src), np.int64)],
                         "other": pa.array(np.r_[np.zeros(len(some), np.int64), dst], mask=np.arange(len(some) + len(src)) < len(some))})
    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           min_cosine: float = MIN_COSINE) -> DataFrame:
    """Return per vector its id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors with a cosine of at least
    ``min_cosine``, ``component_id`` is the smallest id reachable over such
    links, and ``kept`` marks the vector with that id. Null, empty and zero
    vectors, those with null or non-finite components, and those of another
    length than most link with nothing. Equal vectors are compared as one and
    counted as many. Repeated rows count as vectors of their own.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                        & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), F.when(usable, vector).alias("vector"))
    sizes = rows.where("vector is not null").groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dims = sizes.n if sizes else 0
    node = F.when(F.size("vector") == dims, F.xxhash64("vector"))
    nodes = reliable_checkpoint(rows.select("id", node.alias("node")))
    distinct = reliable_checkpoint(rows.withColumn("node", node).where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.first("vector").alias("vector")))
    if not dims:
        return nodes.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))

    n = distinct.count()
    sample = distinct.select("node", "vector").orderBy("node").limit(SAMPLE).toArrow()
    model = Quantiser.fit(_unit(_matrix(sample["vector"], np.float64)).astype(np.float32), min(MAX_LISTS, n // BLOCK + 1))
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    visits = distinct.mapInArrow(_visit(shared, min_cosine), "list bigint, member boolean, node bigint, copies bigint, vector array<double>")
    # Blocks of members come first, then those of visitors, which are not compared with each other.
    blocks = visits.groupBy("list").agg(F.ceil(F.count_if("member") / BLOCK).alias("own"), F.ceil(F.count_if(~F.col("member")) / BLOCK).alias("visiting"))
    block = F.when(F.col("member"), F.pmod("node", "own")).otherwise(F.col("own") + F.pmod("node", "visiting"))
    partners = F.col("own") + F.when(F.col("member"), F.col("visiting")).otherwise(0)
    pairs = (visits.join(F.broadcast(blocks), "list").where("own > 0").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), partners - 1)))
             .withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")}).drop("own", "visiting", "member", "other"))
    found = reliable_checkpoint(pairs.groupBy("list", "one", "two").applyInArrow(
        _compare(shared, min_cosine), "node bigint, links bigint, other bigint"))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("other is not null").select(F.col("node").alias("src"), F.col("other").alias("dst")))
    known = distinct.select("node", "copies").join(links, "node", "left").join(groups, "node", "left").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("root"))
    least = nodes.where("node is not null").groupBy("node").agg(F.min("id").alias("least")).join(known, "node")
    components = least.groupBy("root").agg(F.min("least").alias("component_id"))
    result = nodes.join(least.join(components, "root").select("node", "n_links", "component_id"), "node", "left")
    component = F.when(F.isnull("node"), F.col("id")).otherwise(F.col("component_id"))
    return result.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
