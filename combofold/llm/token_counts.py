"""Token totals by source, language and tokenizer version, kept up to date by deltas.

A batch lists changes: documents inserted, deleted, or revised from an old text
to a new one. It is reduced to signed sums per source, language and tokenizer
version, so the totals are the sum over all batches and no document is counted
again. A batch has an id and counts once, however often it is committed.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from combofold.llm.common import map_texts

KEYS = ["source", "lang", "tokenizer"]

# How the rank files split a text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Counter = Callable[[list], list]  # from UTF-8 texts (None for null) to their numbers of tokens


def words(texts: list[bytes | None]) -> list[int]:
    """Tokens separated by white space."""
    return [len((t or b"").split()) for t in texts]


def byte_pairs(rank_file: str) -> Callable[[], Counter]:
    """A tokenizer from a file of byte-pair ranks, which every executor can read."""
    def load() -> Counter:
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encode = tiktoken.Encoding(os.path.basename(rank_file), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        return lambda texts: [len(encode((t or b"").decode())) for t in texts]
    return load


def signed_counts(changes: DataFrame, tokenizers: dict[str, Callable[[], Counter]]) -> DataFrame:
    """Sum a batch of changes to ``docs`` and ``tokens`` per source, language and tokenizer.

    ``changes`` has ``source``, ``lang``, ``text`` and ``sign``: 1 for a text
    that comes, -1 for one that goes. A revision is one row of each. Null
    texts have no tokens but count as documents; null sources and languages
    are groups of their own.
    """
    names = list(tokenizers)

    def make():
        counters = [load() for load in tokenizers.values()]
        return lambda texts: {"tokens": list(zip(*(count(texts) for count in counters)))}

    counted = map_texts(changes.select("source", "lang", "sign", "text"), "text", {"tokens": "array<bigint>"}, make)
    return (counted.select("source", "lang", "sign", F.posexplode("tokens").alias("at", "n"))
            .withColumn("tokenizer", F.array(*map(F.lit, names))[F.col("at")])
            .groupBy(*KEYS).agg(F.sum("sign").cast("long").alias("docs"), F.sum(F.col("sign") * F.col("n")).alias("tokens")))


class TokenRollup:
    """Totals over all batches committed to a folder. Files are only ever added to it.

    Each commit writes its sums under an attempt of its own and then records
    the attempt. Readers take one recorded attempt per batch, so a commit that
    stopped half-way or ran twice does no harm.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.sums, self.commits = spark, f"{folder}/sums", f"{folder}/commits"

    def _read(self, path: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _committed(self) -> DataFrame:
        return self._read(self.commits, "batch string, attempt string").groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def commit(self, batch: str, changes: DataFrame, tokenizers: dict[str, Callable[[], Counter]]) -> bool:
        """Add a batch; false if it was there already."""
        if self._committed().where(F.col("batch") == batch).count():
            return False
        attempt = uuid.uuid4().hex
        signed_counts(changes, tokenizers).withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(self.sums)
        self.spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt")).write.mode("append").parquet(self.commits)
        return True

    def totals(self) -> DataFrame:
        """``docs`` and ``tokens`` per source, language and tokenizer; groups that came down to nothing are left out."""
        sums = self._read(self.sums, "source string, lang string, tokenizer string, docs bigint, tokens bigint, attempt string")
        return (sums.join(self._committed(), "attempt", "left_semi").groupBy(*KEYS)
                .agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).where("docs <> 0 or tokens <> 0"))
