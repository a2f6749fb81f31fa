"""Fold assignment: seeded exact-size random folds and balanced group folds.

Random folds (``seeded_positions``, ``random_kfold``)
-----------------------------------------------------
Rows get a seeded random order that depends only on the seed and the row
contents, never on partitioning or input order.

1. Identical rows (copies) must still get distinct positions. They are counted
   per distinct row with a hash aggregate (a heavily copied row collapses in
   the map-side partial step) and then regenerated with a copy number
   ``0..c-1``. Rows with very many copies are regenerated in chunks that are
   spread over tasks first, so no task emits a hot row's copies alone.
2. ``key = xxhash64(seed, row, copy)``. The global order is ``(key, row, copy)``:
   a total order, since (row, copy) is unique.
3. The top bits of the key form hash-range buckets of bounded expected size.
   The bucket counts are collected (one row per bucket), the driver turns them
   into start offsets, and a window partitioned by bucket numbers rows inside
   each bucket. No window ever runs over all rows in one task.

Folds need no order of all rows. Rows are counted per range of their hash, and
ranges that fit into a fold go there whole, without a shuffle (see
``whole_ranges``). Only the few rows of the other ranges are ranked as above and
fill the folds up to their exact sizes.

Group folds (``group_kfold``)
-----------------------------
Each group (e.g. an unordered drug pair, or a cell line) stays in one fold.
Groups are taken by row count, largest first, and each goes to the fold with the
fewest rows so far, the lowest fold number on ties (greedy longest-processing-
time scheduling). Groups of equal size are interchangeable, so only the
histogram of group sizes goes to the driver (at most about sqrt(2n) entries).
The driver turns it into, per size, a few segments of a repeating fold cycle
(see ``greedy_plan``). On the cluster, groups are ranked within their size
(again with hash-range buckets and offsets) and the rank picks the fold.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from combofold.config import FOLD, POSITION, ROW_ID
from combofold.functions.expressions import quote, row_hash, top_bits
from combofold.operators.joins import maybe_broadcast, split_repeated
from combofold.session import hold

COPY = "__copy"
KEY = "__key"
BUCKET = "__bucket"
RANK = "__rank"

# Expected rows per hash-range bucket of a ranking window.
ROWS_PER_BUCKET = 1_000_000
# Buckets are at least 2**MIN_BUCKET_BITS, so the window is always partitioned,
# and at most 2**MAX_BUCKET_BITS, which bounds the offset table.
MIN_BUCKET_BITS = 6
MAX_BUCKET_BITS = 20
# Random folds are put together from 2**FOLD_BITS hash ranges.
FOLD_BITS = 12
# Rows with more copies than this are regenerated in chunks of this size.
COPY_CHUNK = 100_000


def _c(name: str) -> Column:
    return F.col(quote(name))


def check_folds(k: int, n: int, what: str) -> None:
    """``k`` must be at least 2 and at most the number of rows or groups."""
    if k < 2:
        raise ValueError(f"the number of folds must be at least 2, got {k}")
    if k > n:
        raise ValueError(f"cannot split {n} {what} into {k} folds")


def number_copies(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Every row with a copy number ``__copy``: identical rows get 0, 1, 2, ...

    Deterministic up to the (irrelevant) order of identical rows. Rows that occur
    once stay where they are; the others are counted by one aggregate over the full
    rows, where a row copied many times collapses map-side.
    """
    columns = list(columns or df.columns)
    once, more = split_repeated(df.select(*[_c(c) for c in columns]), columns)
    counted = more.groupBy(*[_c(c) for c in columns]).agg(F.count(F.lit(1)).alias("__copies"))
    few = counted.where(F.col("__copies") <= COPY_CHUNK).select(
        *[_c(c) for c in columns],
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("__copies") - 1)).alias(COPY))
    many = counted.where(F.col("__copies") > COPY_CHUNK).select(
        *[_c(c) for c in columns], "__copies",
        F.explode(F.sequence(F.lit(0).cast("long"),
                             F.floor((F.col("__copies") - 1) / COPY_CHUNK).cast("long"))).alias("__chunk"))
    # Spread the chunks of hot rows over tasks before generating their copies.
    many = many.repartition(F.col("__chunk"), *[_c(c) for c in columns]).select(
        *[_c(c) for c in columns],
        F.explode(F.sequence(F.col("__chunk") * COPY_CHUNK,
                             F.least(F.col("__copies"), (F.col("__chunk") + 1) * COPY_CHUNK) - 1))
        .alias(COPY))
    copies = few.unionByName(many)
    return once.withColumn(COPY, F.lit(0).cast("long")).unionByName(copies) if once else copies


def _bucket_bits(n: int) -> int:
    bits = math.ceil(math.log2(max(n, 1) / ROWS_PER_BUCKET)) if n > ROWS_PER_BUCKET else 0
    return max(MIN_BUCKET_BITS, min(MAX_BUCKET_BITS, bits))


def _offsets(spark, counts: list[tuple], key_names: list[str], key_types: list) -> DataFrame:
    """Start offset of every bucket: counts must be sorted in rank order."""
    rows, total = [], 0
    for *key, n in counts:
        rows.append((*key, total))
        total += n
    schema = StructType([StructField(nm, tp, False) for nm, tp in zip(key_names, key_types)]
                        + [StructField("__offset", LongType(), False)])
    return spark.createDataFrame(rows, schema)


@dataclass
class Ranked:
    """Rows with a 0-based global rank ``__rank`` and the row count ``n``."""

    df: DataFrame
    n: int


def seeded_rank(df: DataFrame, seed: int, columns: Sequence[str] | None = None) -> Ranked:
    """A seeded random order of all rows as a 0-based rank ``__rank`` (exactly 0..n-1).

    The rank depends only on the seed and the row values: the same rows give
    the same ranks however they are partitioned or ordered. The rows are cached
    between counting and ranking.
    """
    spark = df.sparkSession
    columns = list(columns or df.columns)
    rows = hold(df.select(*[_c(c) for c in columns]))
    n = rows.count()
    keyed = number_copies(rows, columns).withColumn(KEY, row_hash(seed, [_c(c) for c in columns] + [F.col(COPY)]))
    bits = _bucket_bits(n)
    bucketed = keyed.withColumn(BUCKET, top_bits(F.col(KEY), bits))
    counts = sorted((r[BUCKET], r["n"]) for r in
                    bucketed.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("n")).collect())
    offsets = _offsets(spark, counts, [BUCKET], [LongType()])
    # At most 2**MAX_BUCKET_BITS rows of two longs: broadcast after the size check.
    joined = bucketed.join(maybe_broadcast(offsets), BUCKET)
    order = Window.partitionBy(BUCKET).orderBy(F.col(KEY), *[_c(c) for c in columns], F.col(COPY))
    ranked = joined.withColumn(RANK, F.col("__offset") + F.row_number().over(order) - 1)
    return Ranked(ranked.drop("__offset", BUCKET), n)


def seeded_positions(df: DataFrame, seed: int) -> DataFrame:
    """Every row once per copy with ``position`` 1..n in a seeded random order."""
    ranked = seeded_rank(df, seed)
    return ranked.df.select(*[_c(c) for c in df.columns], (F.col(RANK) + 1).alias("position"))


def shuffled_folds(df: DataFrame, seed: int) -> DataFrame:
    """Put the rows of every ``fold`` in a seeded random order.

    ``position`` runs from 1 within each fold, ``row_id`` from 0 over all folds in
    turn, in the same order. Both depend only on the seed and the rows. Rows are
    ranked within ranges of their hash, so no task holds a whole fold.
    """
    return shuffle_folds(df, seed, lambda rows: max(1 << MIN_BUCKET_BITS, rows // ROWS_PER_BUCKET))[0]


def shuffle_folds(df: DataFrame, seed: int, ranges: Callable[[int], int]) -> tuple[DataFrame, dict[int, int]]:
    """The rows as ``shuffled_folds`` gives them, and the number of rows per fold.

    The rows are shuffled once, which leaves them as they are to be written: a task
    holds a range of ``row_id`` of one fold. ``ranges`` gives the number of ranges to
    cut all rows into, from the number of rows; with 0, every fold is one range.
    """
    spark, rows = df.sparkSession, hold(df)
    counted = rows.groupBy(FOLD).agg(F.count(F.lit(1)).alias("n")).collect()
    sizes = {r[FOLD]: r["n"] for r in sorted(counted, key=lambda r: (r[FOLD] is not None, r[FOLD]))}
    total = sum(sizes.values())
    cuts = {fold: max(1, round(ranges(total) * n / total)) for fold, n in sizes.items()}
    firsts = accumulate(cuts.values(), initial=0)
    table = spark.createDataFrame([(fold, first, n) for (fold, n), first in zip(cuts.items(), firsts)], f"{FOLD} int, __first bigint, __cuts bigint")
    key = row_hash(seed, [*map(_c, df.columns), F.col(COPY)])
    # The hash is as likely anywhere, so equal parts of its range hold about equally many rows.
    part = F.shiftright((F.shiftright(key, 32) + (1 << 31)) * F.col("__cuts"), 32)
    dealt = (number_copies(rows).join(F.broadcast(table), FOLD)
             .select(*map(_c, df.columns), COPY, (F.col("__first") + part).cast("int").alias(BUCKET)))
    held = {r[BUCKET]: (r[FOLD], r["n"]) for r in dealt.groupBy(BUCKET, FOLD).agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, before = [], 0
    starts = dict(zip(sizes, accumulate(sizes.values(), initial=0)))
    for bucket, (fold, n) in sorted(held.items()):
        offsets.append((bucket, before - starts[fold], before))
        before += n
    places = spark.createDataFrame(offsets, f"{BUCKET} int, __before bigint, __offset bigint")
    order = Window.partitionBy(BUCKET).orderBy(key, *map(_c, df.columns), F.col(COPY))
    ranked = (dealt.repartitionById(max(1, sum(cuts.values())), F.col(BUCKET)).withColumn(RANK, F.row_number().over(order))
              .join(F.broadcast(places), BUCKET))
    return ranked.select(*map(_c, df.columns), (F.col("__before") + F.col(RANK)).alias(POSITION),
                         (F.col("__offset") + F.col(RANK) - 1).alias(ROW_ID)), sizes


def random_kfold(df: DataFrame, k: int, seed: int) -> DataFrame:
    """Every row with ``fold`` in 1..k: exact, balanced, seeded folds.

    Folds 1..(n mod k) hold ceil(n/k) rows and the rest floor(n/k). The folds
    depend only on the seed and the rows. ``k < 2`` or ``k > n`` is an error.
    """
    bucket = top_bits(row_hash(seed, [_c(c) for c in df.columns]), FOLD_BITS)
    rows = df.withColumn(BUCKET, bucket + (1 << FOLD_BITS - 1))
    counts = {r[BUCKET]: r["n"] for r in rows.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    check_folds(k, n, "rows")
    whole, left = whole_ranges(counts, k)
    placed = rows.withColumn(FOLD, F.expr(f"array({','.join(map(str, whole))})[int({BUCKET})]")).drop(BUCKET)
    rest = seeded_rank(hold(placed.where(F.col(FOLD) == 0).drop(FOLD)), seed)
    ends = F.array(*[F.lit(end).cast("long") for end in accumulate(left)])
    fold = F.size(F.filter(ends, lambda end: end <= F.col(RANK))) + 1
    return placed.where(F.col(FOLD) > 0).unionByName(
        rest.df.select(*[_c(c) for c in df.columns], fold.alias(FOLD)))


def whole_ranges(counts: dict[int, int], k: int) -> tuple[list[int], list[int]]:
    """Deal whole hash ranges to folds, from the rows per range.

    Returns the fold of each range, 0 if its rows must be dealt one by one, and
    how many of those rows each fold still takes. Such ranges are the ones at
    the edge of a fold and those with more than a tenth of a fold's rows, so
    that the copies of a hot row are spread over all folds.
    """
    q, m = divmod(sum(counts.values()), k)
    left = [q + (fold < m) for fold in range(k)]
    small = {bucket: rows for bucket, rows in sorted(counts.items()) if rows * 10 <= q}
    share = sum(small.values()) // k
    whole, fold, room = [0] * (1 << FOLD_BITS), 0, share
    for bucket, rows in small.items():
        if rows > room:
            fold, room = fold + 1, share
        elif fold < k:
            whole[bucket] = fold + 1
            left[fold] -= rows
            room -= rows
    return whole, left


# Greedy group folds ---------------------------------------------------------

@dataclass
class Segment:
    """Ranks ``start <= r < end`` of one group size go to ``cycle[(r - start) % len]``."""

    start: int
    end: int
    cycle: list[int]


@dataclass
class GreedyPlan:
    segments: dict[int, list[Segment]]
    loads: list[int]
    groups: list[int]


def greedy_plan(histogram: Sequence[tuple[int, int]], k: int, loads: Sequence[int] = ()) -> GreedyPlan:
    """Fold assignment of greedy balancing, from (group size, number of groups) pairs.

    ``loads`` are the rows that the folds hold already, none by default.

    Groups go largest first to the fold with the smallest load, lowest fold on
    ties. For groups of one size ``s``, write each fold's load as
    ``q*s + r``: its j-th new group lands at ``(q + j)*s + r``. The greedy order
    is the sorted order of those slots, i.e. level ``q + j`` first and then
    ``(r, fold)`` within a level. A level holds every fold with ``q <= level``,
    always in the same ``(r, fold)`` order, so the ranks of one size form at most
    k segments, each a repeating cycle over a fixed list of folds.
    Folds are numbered from 0 here.
    """
    loads = list(loads) or [0] * k
    groups = [0] * k
    segments: dict[int, list[Segment]] = {}
    for size, count in sorted(histogram, key=lambda t: -t[0]):
        if count <= 0:
            continue
        q = [load // size for load in loads]
        r = [load % size for load in loads]
        levels = sorted(set(q))
        rank, left, segs = 0, count, []
        for i, level in enumerate(levels):
            active = sorted((f for f in range(k) if q[f] <= level), key=lambda f: (r[f], f))
            span = left if i + 1 == len(levels) else (levels[i + 1] - level) * len(active)
            take = min(span, left)
            if take > 0:
                segs.append(Segment(rank, rank + take, active))
                full, extra = divmod(take, len(active))
                for j, f in enumerate(active):
                    x = full + (1 if j < extra else 0)
                    loads[f] += x * size
                    groups[f] += x
            rank += take
            left -= take
            if left == 0:
                break
        segments[size] = segs
    return GreedyPlan(segments, loads, groups)


GROUP = "__g"
SIZE = "__size"
SUB = "__sub"
# Expected groups per hash-range bucket when ranking groups of one size.
GROUPS_PER_BUCKET = 1_000_000


@dataclass
class GroupFolds:
    """Per group (``__g0``, ``__g1``, ...): its ``fold``; plus the plan's fold loads."""

    folds: DataFrame
    plan: GreedyPlan
    group_columns: list[str]


def group_sizes(df: DataFrame, group: Sequence[Column]) -> tuple[DataFrame, list[str]]:
    """Rows per group, as ``__g0.. , __size``; a hot group collapses map-side."""
    names = [f"{GROUP}{i}" for i in range(len(group))]
    sizes = df.groupBy(*[g.alias(n) for g, n in zip(group, names)]).agg(
        F.count(F.lit(1)).alias(SIZE))
    return sizes, names


def assign_group_folds(df: DataFrame, k: int, group: Sequence[Column], loads: Sequence[int] = ()) -> GroupFolds:
    """The fold of every group under greedy balancing of rows (see module notes).

    ``loads`` are the rows that the folds hold already. Without them, there must
    be at least ``k`` groups.
    """
    spark = df.sparkSession
    sizes, names = group_sizes(df, group)
    sizes = hold(sizes)
    histogram = [(r[SIZE], r["n"]) for r in
                 sizes.groupBy(SIZE).agg(F.count(F.lit(1)).alias("n")).collect()]
    n_groups = sum(c for _, c in histogram)
    if not loads:
        check_folds(k, n_groups, "groups")
    plan = greedy_plan(histogram, k, loads)

    # Rank groups inside each size by a hash of the group; sizes with many groups
    # are split into hash-range buckets so no window partition grows unbounded.
    gh = F.xxhash64(*[F.col(n) for n in names])
    bits = {s: _bucket_bits_groups(c) for s, c in histogram}
    sub = F.lit(0).cast("long")
    for s, b in bits.items():
        if b > 0:
            sub = F.when(F.col(SIZE) == s, top_bits(gh, b)).otherwise(sub)
    keyed = sizes.withColumns({"__gh": gh, SUB: sub})
    counts = sorted((r[SIZE], r[SUB], r["n"]) for r in
                    keyed.groupBy(SIZE, SUB).agg(F.count(F.lit(1)).alias("n")).collect())
    # Offsets restart at 0 for each size.
    rows = []
    for size, buckets in groupby(counts, key=lambda row: row[0]):
        total = 0
        segs = plan.segments[size]
        starts = [seg.start for seg in segs]
        cycles = [[f + 1 for f in seg.cycle] for seg in segs]
        for _, bucket, n in buckets:
            rows.append((size, bucket, total, starts, cycles))
            total += n
    schema = StructType([
        StructField(SIZE, LongType(), False), StructField(SUB, LongType(), False),
        StructField("__offset", LongType(), False),
        StructField("__starts", ArrayType(LongType()), False),
        StructField("__cycles", ArrayType(ArrayType(IntegerType()))),
    ])
    table = spark.createDataFrame(rows, schema)
    joined = keyed.join(maybe_broadcast(table), [SIZE, SUB])
    order = Window.partitionBy(SIZE, SUB).orderBy("__gh", *names)
    rank = F.col("__offset") + F.row_number().over(order) - 1
    ranked = joined.withColumn(RANK, rank)
    seg = F.size(F.filter(F.col("__starts"), lambda x: x <= F.col(RANK)))
    start = F.element_at(F.col("__starts"), seg)
    cycle = F.element_at(F.col("__cycles"), seg)
    fold = F.element_at(cycle, ((F.col(RANK) - start) % F.size(cycle) + 1).cast("int"))
    folds = ranked.select(*names, fold.cast("int").alias(FOLD))
    return GroupFolds(folds, plan, names)


def _bucket_bits_groups(count: int) -> int:
    if count <= GROUPS_PER_BUCKET:
        return 0
    return min(MAX_BUCKET_BITS, math.ceil(math.log2(count / GROUPS_PER_BUCKET)))


def join_group_folds(df: DataFrame, folds: DataFrame, group: Sequence[Column], fold: str = FOLD, how: str = "inner") -> DataFrame:
    """Add to every row the fold of its group, as column ``fold``.

    ``folds`` has one row per group: its values, then ``fold``. It is broadcast
    when its measured size fits, otherwise shuffle-joined, where adaptive
    execution splits a hot group. NULL is a group value of its own.
    """
    keys = [c for c in folds.columns if c != FOLD]
    table = maybe_broadcast(folds.select(*[_c(k).alias(f"__k{i}") for i, k in enumerate(keys)], F.col(FOLD).alias("__fold")))
    tagged = df.select("*", *[g.alias(f"{GROUP}{i}") for i, g in enumerate(group)])
    same = [F.col(f"{GROUP}{i}").eqNullSafe(F.col(f"__k{i}")) for i in range(len(keys))]
    return tagged.join(table, reduce(Column.__and__, same), how).select(*[_c(c) for c in df.columns], F.col("__fold").alias(fold))


def group_kfold(df: DataFrame, k: int, group: Sequence[Column]) -> DataFrame:
    """Every row with ``fold`` in 1..k; each group lies in one fold, rows balanced.

    ``group`` are column expressions; NULL is a group value of its own.
    """
    return join_group_folds(df, assign_group_folds(df, k, group).folds, group)


def extend_group_folds(df: DataFrame, placed: DataFrame, k: int, group: Sequence[Column]) -> DataFrame:
    """Put further rows into existing group folds: every row of ``df`` with its ``fold``.

    ``placed`` has one row per group placed before: its values, ``fold`` and
    ``rows``. Rows of these groups join their fold. New groups are then taken by
    size and each goes to the fold with the fewest rows, those placed before and
    just now included, the lowest fold on ties.
    """
    known = hold(join_group_folds(df, placed.drop("rows"), group, how="left"))
    loads = [0] * k
    for counts in (placed.groupBy(FOLD).agg(F.sum("rows").alias("n")), known.where(F.col(FOLD).isNotNull()).groupBy(FOLD).agg(F.count("*").alias("n"))):
        for row in counts.collect():
            loads[row[FOLD] - 1] += row["n"]
    new = known.where(F.col(FOLD).isNull()).drop(FOLD)
    added = join_group_folds(new, assign_group_folds(new, k, group, loads).folds, group)
    return known.where(F.col(FOLD).isNotNull()).unionByName(added)


def unseen_member_folds(df: DataFrame, k: int, members: Sequence[str]) -> DataFrame:
    """Fold the members that rows name, such as drugs, instead of the rows.

    Every value of the columns ``members`` gets one fold; values are taken by the
    number of rows that name them and balanced like groups. Adds one column
    ``<member>_fold`` each. Holding out the rows with any member of fold p leaves
    training rows that name none of them. Fewer than ``k`` values are an error.
    """
    named = df.select(F.explode(F.array_distinct(F.array(*map(_c, members)))).alias("__member"))
    folds = hold(assign_group_folds(named, k, [F.col("__member")]).folds)
    for member in members:
        df = join_group_folds(df, folds, [_c(member)], member_fold(member))
    return df


def member_fold(member: str) -> str:
    """Name of the column with the fold of a member: ``drug_a_fold`` for ``drug_a_id``."""
    return f"{member.removesuffix('_id')}_fold"


def fold_loads(df: DataFrame, k: int, group: Sequence[Column]) -> DataFrame:
    """Per fold: final ``rows`` and number of groups (``pairs``) under greedy balancing."""
    sizes, _ = group_sizes(df, group)
    histogram = [(r[SIZE], r["n"]) for r in
                 sizes.groupBy(SIZE).agg(F.count(F.lit(1)).alias("n")).collect()]
    check_folds(k, sum(c for _, c in histogram), "groups")
    plan = greedy_plan(histogram, k)
    rows = [(f + 1, plan.loads[f], plan.groups[f]) for f in range(k)]
    return df.sparkSession.createDataFrame(rows, "fold int, rows bigint, pairs bigint")


def custom_kfold(df: DataFrame, split: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a caller's split, which must add an integer ``fold`` column."""
    out = df.transform(split)
    if FOLD not in out.columns:
        raise ValueError("a custom split must add a 'fold' column")
    return out.withColumn(FOLD, F.col(FOLD).cast("int"))
