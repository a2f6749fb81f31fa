"""Removal of passages that occur more than once in a corpus.

A passage is a window of consecutive words. All documents stream against
compressed full-text indexes (see ``word_index``), which report the runs of words
that occur twice or more. One index cannot hold a corpus, and streaming every
document against every index would not scale, so windows are dealt to indexes by
what they contain: equal windows have the same least gram (a few consecutive
words, compared by hash), and neighbouring windows mostly share theirs. The
windows of one least gram travel as one segment.

1. Grams that are very frequent are found, and are only chosen where a window has
   no other, so that no gram attracts a large share of the corpus.
2. Least grams are counted. Windows whose gram occurs once cannot be repeated; a
   filter of the others goes to all tasks.
3. The distinct segments are sorted by gram and indexed a bounded number of words
   at a time, and each is searched for repeated runs.
4. The runs go back to every document that holds the segment, and are cut out.

Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from combofold.llm.common import map_texts, text_slices
from combofold.llm.ranked_bits import pack
from combofold.llm.word_index import WordIndex

MIN_WORDS = 35
GRAM = 5
BLOCK_WORDS = 1 << 18  # words of a text handled at once
INDEX_WORDS = 1 << 19  # words of one index, more only if one gram has more
RUN = 256  # windows of one segment at most
SLOTS = 1 << 22  # counters for gram frequencies
HOT = 16  # times the average of a counter that make its grams very frequent
PART_BITS, MAX_FILTER_BITS = 1 << 20, 1 << 28  # 32 MB at most; a fuller filter lets more segments through, never fewer

_SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class RunHashes:
    """Hashes of any runs in an array of numbers."""

    _up = _down = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        if len(RunHashes._up) <= len(values):
            RunHashes._up, RunHashes._down = (
                np.cumprod(np.r_[np.uint64(1), np.full(len(values), factor % (1 << 64), np.uint64)]) for factor in (_BASE, pow(_BASE, -1, 1 << 64)))
        self.sums = np.r_[np.uint64(0), np.cumsum(values * self._up[:len(values)])]

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        x = (self.sums[ends] - self.sums[starts]) * self._down[starts]
        x = (x ^ (x >> np.uint64(31))) * _MIX
        return x ^ (x >> np.uint64(29))


def word_edges(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word."""
    inside = np.r_[False, ~_SPACES[np.frombuffer(text, np.uint8)], False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes) -> np.ndarray:
    starts, ends = word_edges(text)
    hashes = [np.zeros(0, np.uint64)]
    for i in range(0, len(starts), BLOCK_WORDS):
        first, last = starts[i:i + BLOCK_WORDS], ends[i:i + BLOCK_WORDS]
        values = np.frombuffer(text, np.uint8, last[-1] - first[0], first[0]).astype(np.uint64) + np.uint64(1)
        hashes.append(RunHashes(values)(first - first[0], last - first[0]))
    return np.concatenate(hashes)


def _slide(values: np.ndarray, width: int, choose: Callable) -> np.ndarray:
    """``choose`` (minimum or maximum) over every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values, span = choose(values[:-span], values[span:]), 2 * span
    return choose(values[:span - width], values[width - span:]) if span < width else values


class Windows:
    """All windows of some texts: their least grams and the grams that are least in some window."""

    def __init__(self, texts: list[bytes | None], min_words: int):
        counts, hashes = [], []
        for text in texts:
            hashes.append(word_hashes(text or b""))
            counts.append(len(hashes[-1]))
        self.words = np.concatenate(hashes)
        self.text = np.repeat(np.arange(len(texts)), counts)  # of each word
        self.first = np.cumsum([0, *counts])  # word of each text
        self.min_words, self.gram = min_words, min(GRAM, min_words)

    def grams(self) -> Iterator[tuple[int, np.ndarray]]:
        """Hashes of all grams, by blocks of windows: (first word, hashes)."""
        for start in range(0, len(self.words) - self.min_words + 1, BLOCK_WORDS):
            words = self.words[start:start + BLOCK_WORDS + self.min_words - 1]
            at = np.arange(len(words) - self.gram + 1)
            yield start, RunHashes(words)(at, at + self.gram)

    def least(self, hot: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """By blocks: first word, all grams, the least of each window, and whether the window is in one text."""
        width = self.min_words - self.gram + 1
        for start, grams in self.grams():
            last = np.uint64(1 << 63)  # very frequent grams come last
            grams = np.where(hot[(grams % np.uint64(SLOTS)).astype(np.int64)], grams | last, grams & ~last)
            least = _slide(grams, width, np.minimum)
            text = self.text[start:start + len(least) + self.min_words - 1]
            yield start, grams, least, text[:len(least)] == text[self.min_words - 1:]

    def chosen(self, hot: np.ndarray) -> Iterator[np.ndarray]:
        """The grams that are the least of some window, once for each place."""
        width = self.min_words - self.gram + 1
        for _, grams, least, whole in self.least(hot):
            edge = np.zeros(width - 1, np.uint64)
            yield grams[_slide(np.r_[edge, np.where(whole, least, np.uint64(0)), edge], width, np.maximum) == grams]

    def segments(self, hot: np.ndarray, repeated: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Runs of windows with one least gram that passes the filter: gram, hash, first and last word + 1."""
        bits = np.uint64(len(repeated) * 64)
        for start, _, least, whole in self.least(hot):
            at = least % bits
            whole = whole & (repeated[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1) == 1)
            begins = whole & np.r_[True, (least[1:] != least[:-1]) | ~whole[:-1]]
            firsts = np.flatnonzero(begins)
            ends = np.flatnonzero(whole & np.r_[begins[1:] | ~whole[1:], True]) + 1
            pieces = -(-(ends - firsts) // RUN)
            firsts = np.repeat(firsts, pieces) + RUN * (np.arange(pieces.sum()) - np.repeat(pieces.cumsum() - pieces, pieces))
            ends = np.minimum(np.repeat(ends, pieces), firsts + RUN) + self.min_words - 1
            words = self.words[start:start + len(least) + self.min_words - 1]
            yield least[firsts].view(np.int64), RunHashes(words)(firsts, ends).view(np.int64), start + firsts, start + ends


def _batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], names=list(columns))


def _frequent(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """The gram counters of a task that are far above its average; slot -1 is the number of all grams."""
    counts = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for _, texts in text_slices(batch, 0):
            for _, grams in Windows(texts, min_words).grams():
                np.add.at(counts, (grams % np.uint64(SLOTS)).astype(np.int64), 1)
    high = np.flatnonzero(counts > max(HOT, HOT * counts.sum() / SLOTS))
    yield _batch(slot=np.r_[-1, high], n=np.r_[counts.sum(), counts[high]])


def _chosen(batches: Iterator[pa.RecordBatch], min_words: int, shared) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in text_slices(batch, 0):
            grams, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *Windows(texts, min_words).chosen(shared.value)]), return_counts=True)
            yield _batch(gram=grams.view(np.int64), n=n)


def _set_bits(table: pa.Table) -> pa.Table:
    """One part of the filter, from the bits set in it."""
    bits = np.zeros(PART_BITS, bool)
    bits[table["bit"].to_numpy() % PART_BITS] = True
    return pa.table({"part": table["part"][:1], "words": pa.array([pack(bits).tobytes()], pa.binary())})


def _distinct_segments(batches: Iterator[pa.RecordBatch], min_words: int, shared) -> Iterator[pa.RecordBatch]:
    """The segments of a task with their words; repeated ones at most a few times."""
    sent: dict[int, int] = {}
    for batch in batches:
        for _, texts in text_slices(batch, 0):
            windows = Windows(texts, min_words)
            for grams, segments, starts, ends in windows.segments(*shared.value):
                _, first, n = np.unique(segments, return_index=True, return_counts=True)
                new = np.array([sent.get(s, 0) < 2 for s in segments[first].tolist()], bool)
                first, n = first[new], n[new]
                sent.update((s, sent.get(s, 0) + k) for s, k in zip(segments[first].tolist(), n.tolist()))
                words = [windows.words[a:b].tobytes() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                yield _batch(gram=grams[first], segment=segments[first], n=n, words=pa.array(words, pa.binary()))
            if len(sent) > BLOCK_WORDS:
                sent.clear()


def _search(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Index the segments, which come sorted by gram, and report the runs of each that occur twice."""
    grams, segments, weights, words, size = [], [], [], [], 0

    def repeated() -> Iterator[pa.RecordBatch]:
        if words:
            index = WordIndex(np.concatenate(words), np.cumsum([len(w) for w in words]))
            keys = np.array([grams, segments])
            found, start, end = map(np.concatenate, zip(*index.repeated(min_words, np.array(weights)), (keys[0, :0],) * 3))
            yield _batch(gram=keys[0, found], segment=keys[1, found], start=start, end=end)

    for batch in batches:
        for gram, segment, n, text in zip(*(c.to_pylist() for c in batch.columns)):
            if segments and (gram, segment) == (grams[-1], segments[-1]):
                weights[-1] += n
                continue
            if size > INDEX_WORDS and gram != grams[-1]:
                yield from repeated()
                grams, segments, weights, words, size = [], [], [], [], 0
            grams.append(gram)
            segments.append(segment)
            weights.append(n)
            words.append(np.frombuffer(text, np.uint64))
            size += len(words[-1])
    yield from repeated()


def _places(batches: Iterator[pa.RecordBatch], min_words: int, shared) -> Iterator[pa.RecordBatch]:
    """Where each segment is: the key of the text and the first word. Copies of a text in one task count once."""
    seen: set[tuple[int, int]] = set()
    for batch in batches:
        high, low = (batch.column(c).to_pylist() for c in ("high", "low"))
        new = []
        for key in zip(high, low):
            new.append(key not in seen)
            seen.add(key)
        for part, texts in text_slices(batch.filter(pa.array(new, pa.bool_())), 0):
            windows = Windows(texts, min_words)
            high, low = (part.column(c).to_numpy() for c in ("high", "low"))
            for grams, segments, starts, _ in windows.segments(*shared.value):
                text = windows.text[starts]
                yield _batch(gram=grams, segment=segments, at=starts - windows.first[text], high=high[text], low=low[text])
        if len(seen) > BLOCK_WORDS:
            seen.clear()


def repeated_runs(texts: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Find the repeated windows of ``text``, a column of keyed texts (see ``_keyed``).

    Returns ``high`` and ``low`` (the key of a text) with ``start`` and ``end``
    (exclusive) of runs of words that together cover exactly its repeated windows.
    """
    context = texts.sparkSession.sparkContext
    only_text = texts.select("text")
    counts = only_text.mapInArrow(partial(_frequent, min_words=min_words), "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    total = counts.where("slot = -1").first()
    limit = max(1000, HOT * (total.n if total else 0) / SLOTS)
    hot = np.zeros(SLOTS, bool)  # at most SLOTS / HOT of them are set
    hot[[r.slot for r in counts.where((F.col("slot") >= 0) & (F.col("n") > limit)).collect()]] = True

    chosen = only_text.mapInArrow(partial(_chosen, min_words=min_words, shared=context.broadcast(hot)), "gram bigint, n bigint")
    twice = chosen.groupBy("gram").agg(F.sum("n").alias("n")).where("n > 1").select("gram").persist()
    bits = min(MAX_FILTER_BITS, max(PART_BITS, 1 << (8 * twice.count()).bit_length()))
    parts = (twice.select(F.expr(f"gram & {bits - 1}L").alias("bit")).withColumn("part", F.expr(f"bit div {PART_BITS}"))
             .groupBy("part").applyInArrow(_set_bits, "part bigint, words binary").collect())
    filter_ = np.zeros((bits // PART_BITS, PART_BITS // 64), np.uint64)
    for row in parts:
        filter_[row.part] = np.frombuffer(row.words, np.uint64)
    twice.unpersist()

    shared = context.broadcast((hot, filter_.ravel()))
    distinct = only_text.mapInArrow(partial(_distinct_segments, min_words=min_words, shared=shared),
                                    "gram bigint, segment bigint, n bigint, words binary")
    runs = (distinct.repartition("gram").sortWithinPartitions("gram", "segment")
            .mapInArrow(partial(_search, min_words=min_words), "gram bigint, segment bigint, start bigint, end bigint"))
    places = texts.select("text", "high", "low").mapInArrow(
        partial(_places, min_words=min_words, shared=shared), "gram bigint, segment bigint, at bigint, high bigint, low bigint")
    return places.join(runs, ["gram", "segment"]).select(
        "high", "low", (F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("end")).alias("end"))


def _keyed(text_col: str) -> dict[str, Column]:
    """Two hashes that stand for a text, so that copies share their result."""
    return {"high": F.xxhash64(text_col), "low": F.xxhash64(F.lit(1), text_col)}


def _cut(texts: list[bytes | None], starts: list[list[int] | None], ends: list[list[int] | None]) -> dict:
    kept, n_words, n_removed = [], [], []
    for text, firsts, lasts in zip(texts, starts, ends):
        words = (text or b"").split()
        n_words.append(len(words))
        if firsts:
            depth = np.bincount(firsts, minlength=len(words) + 1) - np.bincount(lasts, minlength=len(words) + 1)
            words = [words[i] for i in np.flatnonzero(depth.cumsum()[:-1] == 0).tolist()]
        n_removed.append(n_words[-1] - len(words))
        kept.append(b" ".join(words))
    return {"kept_text": kept, "n_words": n_words, "n_removed": n_removed}


def remove_repeated_passages(docs: DataFrame, text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Remove every word inside a window of ``min_words`` words that occurs anywhere else, in the same text too.

    All occurrences go; windows are judged on the texts as given. Adds
    ``kept_text``, the other words joined by single spaces, ``n_words`` (before)
    and ``n_removed``, in place of columns of these names. A null text has no
    words. Repeated rows are copies of each other. Other columns stay.
    """
    names = [f"column_{i}" for i in range(len(docs.columns))]  # free of clashes with the helpers below
    text = names[[c.lower() for c in docs.columns].index(text_col.lower())]
    renamed = docs.toDF(*names)
    keys = _keyed(text)
    runs = (repeated_runs(renamed.select(F.col(text).alias("text"), *(key.alias(name) for name, key in keys.items())), min_words)
            .groupBy("high", "low").agg(F.collect_set(F.struct("start", "end")).alias("runs"))
            .select("high", "low", F.col("runs.start").alias("starts"), F.col("runs.end").alias("ends")))
    marked = renamed.withColumns(keys).join(runs.hint("shuffle_hash"), ["high", "low"], "left")
    added = {"kept_text": "string", "n_words": "bigint", "n_removed": "bigint"}
    cut = map_texts(marked, text, added, lambda: _cut, ("starts", "ends"))
    kept = [F.col(n).alias(c) for n, c in zip(names, docs.columns) if c.lower() not in added]
    return cut.select(*kept, *added)


def passage_removal_report(docs: DataFrame) -> DataFrame:
    """Per document: words, words removed, and a digest of the words that stay."""
    return remove_repeated_passages(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
