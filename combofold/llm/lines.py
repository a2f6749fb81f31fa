"""Reversible removal of lines that recur across documents.

Three tables make up the state, a ``LineIndex``:

- ``references``: which document holds which line key, the exact source of
  every count, so documents can be deleted again;
- ``counts``: per key its number of documents and the largest document id;
- ``filters``: per shard of keys, a cuckoo filter of the keys that have reached
  the document limit. Inserted documents add keys to it, deleted ones take
  them out.

To clean documents, their lines are first held against the filters, which turns
away nearly all lines that are not repeated before anything is shuffled; the
exact counts decide on the rest. Filters too large to send to every executor are
left out of that step, and the exact counts decide on all lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from combofold.llm.common import map_texts
from combofold.llm.cuckoo import CuckooFilter
from combofold.session import reliable_checkpoint

# Repeated keys per shard when an index is made; at twice as many it is sharded anew.
SHARD_KEYS = 50_000
# Size up to which the filters are sent to the executors.
FILTER_BYTES = 32 << 20

MIN_CHARS = 20
MIN_DOCS = 3


def line_key(line: bytes) -> bytes:
    """A line without white space at its ends and with A-Z in lower case."""
    return line.strip().lower()


def _hashes(text: bytes | None, min_chars: int) -> list[int]:
    """128-bit key hashes of a text's lines, 0 for keys that are too short."""
    keys = map(line_key, (text or b"").split(b"\n"))
    return [xxhash.xxh3_128_intdigest(k) if len(k) >= min_chars and len(k.decode()) >= min_chars else 0 for k in keys]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _halves(hashes) -> tuple[list[int], list[int]]:
    return [_signed(h >> 64) for h in hashes], [_signed(h & (1 << 64) - 1) for h in hashes]


@dataclass(frozen=True)
class LineIndex:
    """References, counts and filters of the lines of the documents inserted so far."""

    references: DataFrame  # high, low (the two halves of a key's hash), doc
    counts: DataFrame  # high, low, docs, largest
    filters: DataFrame  # shard, tags
    shards: int
    min_chars: int
    min_docs: int

    @classmethod
    def of(cls, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> LineIndex:
        """An index of ``docs``. Rows with a null id hold no reference; rows that share an id count as one document."""
        references = reliable_checkpoint(_references(docs, id_col, text_col, min_chars))
        counts = reliable_checkpoint(_counts(references))
        return cls._sharded(references, counts, _shards(counts, min_docs), min_chars, min_docs)

    @classmethod
    def _sharded(cls, references: DataFrame, counts: DataFrame, shards: int, min_chars: int, min_docs: int) -> LineIndex:
        empty = counts.sparkSession.createDataFrame([], "shard int, tags binary")
        filters = _moved(counts.where(F.lit(False)), counts, empty, shards, min_docs)
        return cls(references, counts, reliable_checkpoint(filters), shards, min_chars, min_docs)

    def insert(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
        """The index with further documents. Inserting a document again adds nothing."""
        new = reliable_checkpoint(_references(docs, id_col, text_col, self.min_chars)
                                  .join(self.references, ["high", "low", "doc"], "left_anti"))
        return self._changed(new, self.references.unionByName(new))

    def delete(self, doc_ids: DataFrame, id_col: str = "doc_id") -> LineIndex:
        """The index as if these documents had never been inserted."""
        ids = doc_ids.select(F.col(id_col).alias("doc")).distinct()
        gone = self.references.join(ids, "doc", "left_semi")
        return self._changed(gone, self.references.join(ids, "doc", "left_anti"))

    def _changed(self, changed: DataFrame, references: DataFrame) -> LineIndex:
        references = reliable_checkpoint(references.select("high", "low", "doc"))
        keys = reliable_checkpoint(changed.select("high", "low").distinct())
        before = self.counts.join(keys, ["high", "low"], "left_semi")
        after = _counts(references.join(keys, ["high", "low"], "left_semi"))
        counts = reliable_checkpoint(self.counts.join(keys, ["high", "low"], "left_anti").unionByName(after))
        if (shards := _shards(counts, self.min_docs)) > 2 * self.shards:
            return self._sharded(references, counts, shards, self.min_chars, self.min_docs)
        filters = _moved(before, counts, self.filters, self.shards, self.min_docs, keys)
        return replace(self, references=references, counts=counts, filters=reliable_checkpoint(filters))

    def repeated(self) -> DataFrame:
        """Keys found in ``min_docs`` documents or more."""
        return self.counts.where(F.col("docs") >= self.min_docs)


def _references(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    def compute(texts):
        unique = [_halves({h for h in _hashes(t, min_chars) if h}) for t in texts]
        return {"highs": [u[0] for u in unique], "lows": [u[1] for u in unique]}

    rows = map_texts(docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("doc is not null"),
                     "text", {"highs": "array<bigint>", "lows": "array<bigint>"}, lambda: compute)
    return (rows.select("doc", F.explode(F.arrays_zip("highs", "lows")).alias("key"))
            .select(F.col("key.highs").alias("high"), F.col("key.lows").alias("low"), "doc"))


def _shards(counts: DataFrame, min_docs: int) -> int:
    return counts.where(F.col("docs") >= min_docs).count() // SHARD_KEYS + 1


def _counts(references: DataFrame) -> DataFrame:
    return (references.distinct().groupBy("high", "low")
            .agg(F.count("*").alias("docs"), F.max("doc").alias("largest")))


def _moved(before: DataFrame, counts: DataFrame, filters: DataFrame, shards: int, min_docs: int,
           changed: DataFrame | None = None) -> DataFrame:
    """The filters after the changed keys (all, if not given) have reached the limit or fallen below it."""
    now = counts.where(F.col("docs") >= min_docs).select("high", "low", F.lit(1).alias("now"), F.lit(0).alias("was"))
    was = before.where(F.col("docs") >= min_docs).select("high", "low", F.lit(0).alias("now"), F.lit(1).alias("was"))
    if changed is not None:  # an unchanged key was and is there
        kept = now.join(changed, ["high", "low"], "left_anti").withColumn("was", F.lit(1))
        now = now.join(changed, ["high", "low"], "left_semi").unionByName(kept)
    keys = (now.unionByName(was).groupBy("high", "low").agg(F.max("now").alias("now"), F.max("was").alias("was"))
            .select(F.pmod("low", F.lit(shards)).cast("int").alias("shard"), "low", "now", "was"))
    return keys.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(_new_filter, "shard int, tags binary")


def _new_filter(keys: pa.Table, old: pa.Table) -> pa.Table:
    low, now, was = (keys[c].to_numpy() for c in ("low", "now", "was"))
    filter_ = CuckooFilter.from_bytes(old["tags"][0].as_py()) if len(old) else None
    if filter_:
        filter_.remove(low[was > now])
    if not filter_ or not filter_.add(low[now > was]):
        filter_ = CuckooFilter.of(low[now == 1])
    shard = (keys if len(keys) else old)["shard"][0].as_py()
    return pa.table({"shard": pa.array([shard], pa.int32()), "tags": pa.array([filter_.to_bytes()], pa.binary())})


def _maybe_repeated(index: LineIndex) -> DataFrame:
    """References whose key passes the filter of its shard."""
    size = index.filters.agg(F.sum(F.length("tags"))).first()[0] or 0
    if size > FILTER_BYTES:
        return index.references
    tags = {r.shard: bytes(r.tags) for r in index.filters.collect()}
    shared = index.references.sparkSession.sparkContext.broadcast(tags)
    return index.references.mapInArrow(_probe(shared, index.shards), index.references.schema)


def _probe(shared, shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = {shard: CuckooFilter.from_bytes(tags) for shard, tags in shared.value.items()}
        for batch in batches:
            low = batch.column("low").to_numpy()
            shard = low % shards
            found = np.zeros(len(low), bool)
            for s, filter_ in filters.items():
                mine = np.flatnonzero(shard == s)
                found[mine] = filter_.contains(low[mine])
            yield batch.filter(pa.array(found))
    return run


def _dropper(min_chars: int):
    def compute(texts, highs, lows):
        n_lines, n_dropped, kept = [], [], []
        for text, high, low in zip(texts, highs, lows):
            lines = (text or b"").split(b"\n")
            n_lines.append(len(lines))
            if high:
                drop = set(zip(high, low))
                lines = [x for x, *key in zip(lines, *_halves(_hashes(text, min_chars))) if tuple(key) not in drop]
                text = b"\n".join(lines)
            n_dropped.append(n_lines[-1] - len(lines))
            kept.append(text)
        return {"kept_text": kept, "n_lines": n_lines, "n_dropped": n_dropped}
    return compute


def drop_repeated_lines(docs: DataFrame, index: LineIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove lines found in many documents, except from the one with the largest id.

    ``docs`` are documents that the index holds; others stay whole, as do
    those with a null id. Adds ``kept_text``, ``n_lines`` (before) and
    ``n_dropped``, in place of columns of these names. A null or empty text
    has one empty line and stays as it is. The lines that stay are joined by
    newlines; rows that share an id lose the same lines.
    """
    repeated = index.repeated().select("high", "low", "largest")
    dropped = (_maybe_repeated(index).join(repeated, ["high", "low"]).where("doc <> largest").groupBy("doc")
               .agg(F.collect_list("high").alias("_highs"), F.collect_list("low").alias("_lows")))
    marked = docs.join(dropped.withColumnRenamed("doc", "_doc").hint("shuffle_hash"), F.col(id_col) == F.col("_doc"), "left")
    added = {"kept_text": "string", "n_lines": "bigint", "n_dropped": "bigint"}
    min_chars = index.min_chars
    return map_texts(marked, text_col, added, lambda: _dropper(min_chars), ("_highs", "_lows")).drop("_doc", "_highs", "_lows")


def line_removal_report(docs: DataFrame) -> DataFrame:
    """Per document: lines, lines dropped, and a digest of the text that stays."""
    docs = docs.select("doc_id", "text")
    return drop_repeated_lines(docs, LineIndex.of(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256"))
