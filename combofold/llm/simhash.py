"""Near-duplicate documents by SimHash.

A document's 64-bit fingerprint takes, bit by bit, the majority over the
hashes of its word shingles, so similar documents differ in few bits. Two
fingerprints within ``max_bits`` bits of each other are linked, and the
connected components of those links are the groups of near duplicates.

Links are found through an inverted index over the eight byte positions. At
most four differing bits touch at most four bytes, so linked fingerprints
share at least four positional bytes. A posting list for a single byte would
hold 1/256 of all fingerprints, so the index keeps lists for triples of
positions, chosen so that any four positions contain one of them. Each list is
scanned by one task: pairs are tallied by shared positional bytes, those with
the guaranteed minimum are verified by their bit distance, and only a
spanning forest of the links leaves the task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from combofold.llm.common import map_texts
from combofold.llm.components import connected_components
from combofold.session import reliable_checkpoint

MAX_BITS = 4
BYTES = 8
HASH_SEED = 42
# Posting lists above this length are cut into blocks, and separate tasks
# compare each pair of blocks.
BLOCK = 4096

# Position triples such that every four of the eight positions contain one:
# with the positions in three parts, those inside a part, and those with two
# in a part and one in the next.
TRIPLES = [t for t in combinations(range(BYTES), 3)
           if (p := sorted(i % 3 for i in t)) in ([0, 0, 0], [1, 1, 1], [2, 2, 2], [0, 0, 1], [1, 1, 2], [0, 2, 2])]


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(bits)
    return int(np.packbits(majority).view(">i8")[0])


def fingerprints(docs: DataFrame, text_col: str = "text", shingle: int = 4) -> DataFrame:
    """Add ``fingerprint`` (long) to every document."""
    return map_texts(docs, text_col, {"fingerprint": "bigint"},
                     lambda: lambda texts: {"fingerprint": [fingerprint(t, shingle) for t in texts]})


def _near(one: np.ndarray, others: np.ndarray, max_bits: int) -> np.ndarray:
    """Count shared positional bytes, then verify the bit distance of those with enough."""
    differing = (one ^ others).view(np.uint64)  # bits of a negative number would be counted without its sign
    shared = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
    near = shared >= BYTES - max_bits
    near[near] = np.bitwise_count(differing[near]) <= max_bits
    return near


def _forest(values: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links among distinct fingerprints."""
    rest = values
    while len(rest):
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            node = frontier.pop()
            near = _near(node, rest, max_bits)
            if near.any():
                found = rest[near]
                yield from zip(repeat(int(node)), found.tolist())
                frontier.extend(found)
                rest = rest[~near]


def _scan_lists(max_bits: int, longest: float):
    """Link the fingerprints of each posting list, given (key, fingerprint) rows sorted by key.

    The rows of a list of more than ``longest`` come back unlinked, each with
    its key; a task never holds more than that many of them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.empty(0, np.int64), np.empty(0, np.int64))  # the last list, which may go on
        too_long = None
        for batch in chain(batches, [None]):
            more = [c.to_numpy(zero_copy_only=False) for c in batch.columns] if batch else held
            keys, values = (np.concatenate(x) for x in zip(held, more)) if batch else held
            held = (keys[:0], values[:0])
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else keys
            sizes = np.diff(np.r_[starts, len(keys)])
            links, returned = [], []
            for i in range(len(starts)) if len(starts) < 3 else [0, *np.flatnonzero(sizes[1:-1] > 1) + 1, len(starts) - 1]:
                key, members = int(keys[starts[i]]), values[starts[i]:starts[i] + sizes[i]]
                if key == too_long or len(members) > longest:
                    too_long = key
                    returned.extend(zip(repeat(key), members.tolist()))
                elif batch and i == len(starts) - 1:
                    held = (keys[starts[i]:], members)
                else:
                    links.extend(_forest(members, max_bits))
            columns = zip(*((a, b, None) for a, b in links), *((v, v, k) for k, v in returned)) if links or returned else ((),) * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["src", "dst", "list"])
    return run


def _scan(postings: DataFrame, max_bits: int, longest: float = float("inf")) -> DataFrame:
    return (postings.select("key", "fingerprint").repartition("key").sortWithinPartitions("key")
            .mapInArrow(_scan_lists(max_bits, longest), "src bigint, dst bigint, list bigint"))


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``src``, ``dst``) that connect all distinct fingerprints within ``max_bits`` bits.

    They are a spanning forest of each posting list, so chains of links reach
    exactly what all pairs would reach, in linear space.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}: more differing bits can leave fewer than four bytes equal")
    byte = [F.shiftrightunsigned("fingerprint", 8 * p).bitwiseAND(255) for p in range(BYTES)]
    lists = F.array(*(byte[a] + byte[b] * 256 + byte[c] * 65536 + F.lit(i << 24)
                      for i, (a, b, c) in enumerate(TRIPLES)))
    scanned = reliable_checkpoint(
        _scan(distinct.select(F.explode(lists).alias("key"), "fingerprint"), max_bits, BLOCK))
    long = scanned.where("list is not null").select(F.col("list").alias("key"), F.col("src").alias("fingerprint"))
    sizes = long.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    pairs = (long.join(sizes, "key").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("key"),
                     "fingerprint"))
    return scanned.where("list is null").unionByName(_scan(pairs, max_bits)).select("src", "dst").distinct()


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, max_bits: int) -> DataFrame:
    """Per row: id, fingerprint, a hash of the text, and the least id and the first row of its group."""
    rows = reliable_checkpoint(
        fingerprints(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                                 F.col(text_col).alias("text")), "text", shingle))
    first = F.min(F.struct(F.isnull("id").alias("no_id"), "id", "text_hash"))
    distinct = rows.groupBy("fingerprint").agg(first.alias("first"))
    linked = connected_components(link_fingerprints(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("first"))
    return rows.join(rooted.drop("first").join(groups, "root").drop("root"), "fingerprint")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """Return per document its id, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id of the group, the document's own id if
    nothing is near it. Null and empty texts have fingerprint 0 and are linked
    like any other; repeated rows come back as often as they came; null ids
    count last, so a group has a null ``component_id`` only if all its ids are
    null. Other columns are ignored.
    """
    return _grouped(docs, id_col, text_col, shingle, max_bits).select(
        F.col("id").alias(id_col), "fingerprint", F.col("first.id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each group, that with the smallest id, with all its columns."""
    first = (_grouped(docs, id_col, text_col, shingle, max_bits).select("first.id", "first.text_hash").distinct()
             .select(F.col("id").alias("_first_id"), F.col("text_hash").alias("_first_hash")))
    text_hash = F.xxhash64(docs[text_col])
    kept = docs.withColumn("_text_hash", text_hash).join(
        first, F.col(id_col).eqNullSafe(F.col("_first_id")) & (F.col("_text_hash") == F.col("_first_hash")), "left_semi")
    return kept.dropDuplicates([id_col, "_text_hash"]).drop("_text_hash")
