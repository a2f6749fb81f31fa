"""Mixing sources to target weights, in DataFrame operations only.

Targets. Every source has a weight; together the targets make up the size of
the whole corpus. A source is repeated at most ``MAX_EPOCHS`` times: its
target stops there and the others share the rest by weight.

Draws. The documents of a source are dealt by hash into blocks, each about one
part in ``BLOCKS`` of the corpus, so the table of blocks stays small at any
corpus size. A target of 2.3 times the source draws every block twice and a
random choice of blocks once more, the last of them only in part.

Shards. A splitting tree deals the draws to the output shards. At each node the
draws of all sources are halved at random without replacement, so the counts
per source that reach a shard follow the multivariate hypergeometric
distribution and add up exactly. Each shard then gets its count of every
source from the permuted draws of that source, none twice, and shuffles the
documents it received.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from combofold.session import reliable_checkpoint

MAX_EPOCHS = 3
BLOCKS = 4096
MAX_BROADCAST_SOURCES = 20_000
PART_WORDS = 5_000_000  # written by one task, about
TREE_LEVELS = 4  # 2 ** 4 output shards
WHOLE = (1 << 63) - 1

WORD = r"[^\x20\x09-\x0D]+"


def _size(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.isnull("source"), "source"))
    return sources.withColumn("weight", (place - 1) % 3 + 1)


def source_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to a table of sources with ``source_size`` and ``weight``.

    Below the cap, targets are one common level times the weight. With the
    sources ordered by the level at which they reach their cap, the level that
    remains after the first of them are capped rises up to the right one and
    falls after it, so the right one is the largest.
    """
    cap = max_epochs * F.col("source_size")
    order = Window.orderBy(cap / F.col("weight"), "weight", "source_size")
    capped = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - capped) / weights
    return (sources.withColumn("_level", level)
            .withColumn("target", F.least(cap.cast("double"), F.max("_level").over(everything) * F.col("weight")))
            .drop("_level"))


def _shards(draws: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal the draws of each source to shards by the splitting tree."""
    nodes = draws.select("source").withColumn("number", F.row_number().over(
        Window.partitionBy("source").orderBy(F.lit(0)))).withColumn("shard", F.lit(0))
    for level in range(levels):
        node = Window.partitionBy("shard")
        place = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed), F.lit(level), "source", "number"), "source", "number"))
        nodes = nodes.withColumn("_right", (2 * place > F.count("*").over(node) + 1).cast("int")).withColumn(
            "shard", F.col("shard") * 2 + F.col("_right")).drop("_right")
    quotas = nodes.select(F.col("source").alias("_source"), "shard", F.row_number().over(
        Window.partitionBy("source").orderBy("shard", "number")).alias("_place"))
    permuted = draws.withColumn("_place", F.row_number().over(Window.partitionBy("source").orderBy(
        F.xxhash64(F.lit(seed), F.lit(-1), "source", "block", "copy"), "block", "copy")))
    return permuted.join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (permuted["_place"] == quotas["_place"])).drop("_source", "_place")


def _order(id_col: str, source_col: str, text_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(source_col), F.col(text_col))


def _block(order: Column, source_size: Column, total: int) -> Column:
    return F.pmod(order, F.ceil(source_size * BLOCKS / F.lit(max(total, 1))) + 1)


class MixPlan:
    """Sizes of all documents and, per block, the draws made from it."""

    def __init__(self, docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                 weigh=cycling_weights, max_epochs: int = MAX_EPOCHS, levels: int = TREE_LEVELS, seed: int = 7):
        self.order = _order(id_col, source_col, text_col, seed)
        rows = reliable_checkpoint(docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), _size(F.col(text_col)).alias("size"), self.order.alias("order")))
        sources = source_targets(weigh(rows.groupBy("source").agg(F.sum("size").alias("source_size"))), max_epochs)
        self.sources = reliable_checkpoint(sources)
        self.total, self.n_sources = self.sources.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.count("*")).first()
        self.rows = self.blocked(rows)
        self.draws = reliable_checkpoint(self._draws(levels, seed))

    def _small(self, table: DataFrame) -> DataFrame:
        """Broadcast a table with a few rows per source or block, unless there are very many sources."""
        return F.broadcast(table) if self.n_sources <= MAX_BROADCAST_SOURCES else table

    def blocked(self, rows: DataFrame) -> DataFrame:
        """Add the block, size and target of each row's source."""
        known = self.sources.select(F.col("source").alias("_source"), "source_size", "target")
        return rows.join(self._small(known), F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn(
            "block", _block(F.col("order"), F.col("source_size"), self.total))

    def _draws(self, levels: int, seed: int) -> DataFrame:
        """One row per block: ``draws``, the shard of each draw and the last order number it takes."""
        blocks = self.rows.groupBy("source", "source_size", "target", "block").agg(F.sum("size").alias("words"))
        epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)) + 1e-9).cast("int")
        of_source = Window.partitionBy("source")
        so_far = F.sum("words").over(of_source.orderBy(F.xxhash64(F.lit(seed), "source", "block"), "block"))
        blocks = (blocks.withColumn("epochs", epochs)
                  .withColumn("room", F.col("target") - F.col("epochs") * F.col("source_size"))
                  .withColumn("so_far", so_far)
                  .withColumn("again", F.col("so_far") <= F.col("room"))
                  .withColumn("room", F.col("room") - F.sum(F.when(F.col("again"), F.col("words")).otherwise(0)).over(of_source)))
        # What is left of the target comes from the next block of each source, which always has enough words.
        place = F.row_number().over(of_source.orderBy("so_far"))
        partial = (blocks.where("not again and words > 0 and room > 0").withColumn("place", place).where("place = 1")
                   .select(F.col("source").alias("_source"), F.col("block").alias("_block"), "room"))
        inside = self.rows.join(self._small(partial), F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
        taken = F.sum("size").over(Window.partitionBy("source", "block").orderBy("order").rowsBetween(Window.unboundedPreceding, 0))
        cuts = (inside.withColumn("_middle", taken - F.col("size") / 2).where("_middle <= room")
                .groupBy(F.col("source").alias("_source"), F.col("block").alias("_block")).agg(F.max("order").alias("cut")))
        blocks = blocks.join(cuts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")), "left").withColumn(
            "last", F.when(F.col("again"), F.lit(WHOLE)).otherwise(F.col("cut")))
        copies = F.concat(F.array_repeat(F.lit(WHOLE), F.col("epochs")), F.when(F.isnotnull("last"), F.array("last")).otherwise(F.array().cast("array<bigint>")))
        draws = reliable_checkpoint(blocks.select("source", "block", F.posexplode(copies).alias("copy", "last")))
        return _shards(draws, levels, seed).groupBy("source", "block").agg(
            F.sort_array(F.collect_list(F.struct("copy", "shard", "last"))).alias("draws"))

    def drawn(self, rows: DataFrame) -> DataFrame:
        """Add ``draws``, those that take the row, to rows with source, block and order."""
        draws = self._small(self.draws.select(F.col("source").alias("_source"), F.col("block").alias("_block"), "draws"))
        joined = rows.join(draws, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")), "left")
        return joined.withColumn("draws", F.filter(F.coalesce("draws", F.array().cast(draws.schema["draws"].dataType)),
                                                   lambda d: d["last"] >= F.col("order"))).drop("_source", "_block")


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """What a mix takes from each document.

    Per row: id, ``size`` in words, ``source_size``, the source's ``target``,
    the words ``taken``, repeats counted, and the output ``shards`` of its
    copies. A null text has size 0, null sources form one source, and rows
    equal in id, source and text share their fate. The same rows and seed
    give the same mix. ``options`` are those of ``MixPlan``.
    """
    plan = MixPlan(docs, **options)
    return plan.drawn(plan.rows).select(
        F.col("id").alias(options.get("id_col", "doc_id")), "size", "source_size", "target",
        (F.col("size") * F.size("draws")).alias("taken"), F.col("draws.shard").alias("shards"))


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", **options) -> DataFrame:
    """The mixed corpus: one row per copy, all columns of ``docs`` and the output ``shard``.

    A shard is written by as many tasks as its size asks for, its rows dealt
    to them at random and shuffled in each. A column named ``shard`` is replaced.
    """
    plan = MixPlan(docs, id_col, source_col, text_col, **options)
    names = [c for c in docs.columns if c.lower() != "shard"]
    rows = docs.select(F.struct(*names).alias("doc"), F.col(source_col).alias("source"), plan.order.alias("order"))
    parts = plan.total // (PART_WORDS << options.get("levels", TREE_LEVELS)) + 1
    copies = plan.drawn(plan.blocked(rows)).select("doc", "order", F.explode("draws").alias("draw"))
    return (copies.withColumn("shard", F.col("draw.shard"))
            .withColumn("place", F.xxhash64("order", "draw.copy"))
            .repartition("shard", F.pmod("place", F.lit(parts))).sortWithinPartitions("shard", "place")
            .select(*(F.col("doc")[n].alias(n) for n in names), "shard"))
