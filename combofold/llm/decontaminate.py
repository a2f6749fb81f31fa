"""Removal of benchmark text from training documents.

The words of all test items go into one generalised suffix automaton. Training
words stream through it; at each word it knows the longest run of words ending
there that also occurs in an item. A run of ``min_words`` words or more is a
hit, and so is a whole item that is shorter than that.

Most documents share only common words with the items, so an exact filter goes
first: a run of n words can only match where each of its word triples occurs
in an item, and the automaton reads just the stretches where that holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from combofold.llm.common import map_texts
from combofold.session import reliable_checkpoint

# Words of test items held by one automaton (about 50 MB). A larger set of
# items is read in blocks of this size, each one more pass over the documents.
BLOCK_WORDS = 200_000

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # applied to text with A-Z lower-cased
_SEED_WORDS = 3
_TABLE_BITS = 22

# Byte to lower-case byte for the bytes of words, 0 for all others.
_WORD_BYTES = np.array([b + 32 if 65 <= b < 91 else b if 48 <= b < 58 or 97 <= b < 123 or b >= 128 else 0
                        for b in range(256)], np.uint8)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


class Words:
    """Positions and hashes of the words of some texts, in arrays over all of them."""

    _up = _down = np.ones(1, np.uint64)

    def __init__(self, texts: list[bytes | None]):
        joined = b"\n".join(t or b"" for t in texts) + b"\n"
        self.bytes = _WORD_BYTES[np.frombuffer(joined, np.uint8)]
        inside = self.bytes != 0
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        ends_of_texts = np.cumsum([len(t or b"") + 1 for t in texts])
        self.text_starts = np.r_[0, ends_of_texts[:-1]]
        self.bounds = np.r_[0, np.searchsorted(self.starts, ends_of_texts)]  # first word of each text
        n = len(joined) + 1
        if len(Words._up) < n:
            Words._up = np.cumprod(np.r_[np.uint64(1), np.full(n, _BASE)])
            Words._down = np.cumprod(np.r_[np.uint64(1), np.full(n, _INVERSE)])
        sums = np.r_[np.uint64(0), np.cumsum(self.bytes * Words._up[:n - 1])]
        self.hashes = (sums[self.ends] - sums[self.starts]) * Words._down[self.starts]

    def word(self, i: int) -> bytes:
        return self.bytes[self.starts[i]:self.ends[i]].tobytes()

    def seeds(self, n: int) -> np.ndarray:
        """Table slots of the runs of ``n`` words from each word on."""
        total = self.hashes[:max(0, len(self.hashes) - n + 1)].copy()
        for i in range(1, n):
            total = total * _BASE + self.hashes[i:i + len(total)]
        return ((total * _INVERSE) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


class ItemAutomaton:
    """Generalised suffix automaton over the words of test items."""

    def __init__(self, items: list[tuple[str | None, bytes]], min_words: int):
        self.min_words = min_words
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: dict[int, set[str]] = {}  # by state: items holding the window that ends there
        self.short: dict[int, list[tuple[int, set[str]]]] = {}  # by state: whole short items ending there
        self.tables: dict[int, np.ndarray] = {}  # by window length: slots of its seeds
        tokens = []
        for item, text in items:
            words = Words([text])
            n = len(words.starts)
            if not n:
                continue
            tokens.append((item, [self.vocabulary.setdefault(words.word(i), len(self.vocabulary)) for i in range(n)]))
            window = min(n, min_words)
            table = self.tables.setdefault(window, np.zeros(1 << _TABLE_BITS, bool))
            table[words.seeds(min(_SEED_WORDS, window))] = True
            last = 0
            for token in tokens[-1][1]:
                last = self._extend(last, token)
        for item, run in tokens:
            state = 0
            for i, token in enumerate(run):
                state = self.next[state][token]
                if i + 1 >= min_words:
                    self.items.setdefault(self._cut(state), set()).add(item)
            if len(run) < min_words:
                self.short.setdefault(state, []).append((len(run), {item}))

    def _extend(self, last: int, token: int) -> int:
        known = self.next[last].get(token)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._clone(last, token, known)
        new = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and token not in self.next[last]:
            self.next[last][token] = new
            last = self.link[last]
        if last >= 0:
            target = self.next[last][token]
            self.link[new] = target if self.length[target] == self.length[last] + 1 else self._clone(last, token, target)
        return new

    def _state(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _clone(self, state: int, token: int, target: int) -> int:
        copy = self._state(dict(self.next[target]), self.length[state] + 1, self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(token) == target:
            self.next[state][token] = copy
            state = self.link[state]
        return copy

    def _cut(self, state: int) -> int:
        """The state of the last ``min_words`` words of a longer match."""
        while self.length[self.link[state]] >= self.min_words:
            state = self.link[state]
        return state

    def stretches(self, words: Words) -> Iterator[tuple[int, int]]:
        """Word ranges that may hold a match, each inside one text."""
        for window, table in self.tables.items():
            seed = min(_SEED_WORDS, window)
            found = np.diff(np.r_[False, table[words.seeds(seed)], False].astype(np.int8))
            starts, ends = np.flatnonzero(found == 1), np.flatnonzero(found == -1)
            enough = ends - starts >= window - seed + 1
            for start, end in zip(starts[enough].tolist(), (ends[enough] + seed - 1).tolist()):
                first, last = np.searchsorted(words.bounds, [start, end - 1], side="right")
                cuts = [start, *words.bounds[first:last].tolist(), end]
                yield from ((a, b) for a, b in zip(cuts, cuts[1:]) if b - a >= window)

    def match(self, words: Words) -> Iterator[tuple[int, int, set[str]]]:
        """Stream the stretches; yield (first word, last word + 1, items) of each match."""
        for start, end in self.stretches(words):
            state = length = 0
            for i in range(start, end):
                token = self.vocabulary.get(words.word(i), -1)
                while state and token not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                if token not in self.next[state]:
                    continue
                state, length = self.next[state][token], length + 1
                if length >= self.min_words:
                    yield i + 1 - length, i + 1, self.items[self._cut(state)]
                if self.short:
                    above = state
                    while above > 0:
                        for size, items in self.short.get(above, ()):
                            if size <= length:
                                yield i + 1 - size, i + 1, items
                        above = self.link[above]


def _word_count(text: Column) -> Column:
    return F.regexp_count(F.lower(text), F.lit(WORD_PATTERN))


def _block_count(benchmark: DataFrame, text_col: str) -> int:
    return (benchmark.agg(F.sum(_word_count(F.col(text_col)))).first()[0] or 0) // BLOCK_WORDS + 1


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str, min_words: int) -> Iterator[ItemAutomaton]:
    """Automata over all items, each built from a block of bounded size."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text")).where("text is not null")
    blocks = _block_count(items, "text")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield ItemAutomaton([(r.item, r.text.encode()) for r in rows], min_words)


def _cut(text: bytes, words: Words, hit: np.ndarray) -> bytes:
    """The text without the words hit and what lies between them."""
    edges = np.flatnonzero(np.diff(np.r_[False, hit, False]))
    keep = np.r_[0, np.c_[words.starts[edges[::2]], words.ends[edges[1::2] - 1]].ravel(), len(text)]
    return b"".join(text[a:b] for a, b in keep.reshape(-1, 2).tolist())


def _cut_hits(texts: list[bytes], hits: list[list[int]]) -> dict:
    cut = []
    for text, places in zip(texts, hits):
        words = Words([text])
        hit = np.zeros(len(words.starts), bool)
        hit[places] = True
        cut.append(_cut(text, words, hit))
    return {"cut_text": cut}


def _without(text: bytes, automaton: ItemAutomaton) -> bytes:
    """Cut all matches, and those that closing the gaps creates."""
    while True:
        words = Words([text])
        hit = np.zeros(len(words.starts), bool)
        for start, end, _ in automaton.match(words):
            hit[start:end] = True
        if not hit.any():
            return text
        text = _cut(text, words, hit)


def _matcher(automaton: ItemAutomaton, cut: bool):
    def compute(texts: list[bytes | None]) -> dict:
        words = Words(texts)
        hit = np.zeros(len(words.starts) + 1, np.int64)
        items: dict[int, set[str]] = {}
        for start, end, found in automaton.match(words):
            hit[start:end] = 1
            items.setdefault(int(np.searchsorted(words.bounds, start, side="right")) - 1, set()).update(found)
        sums = np.r_[0, np.cumsum(hit)]
        out = {"n_words": np.diff(words.bounds),
               "n_hit": sums[words.bounds[1:]] - sums[words.bounds[:-1]],
               "items": [sorted(x for x in items.get(i, ()) if x is not None) for i in range(len(texts))],
               "hits": [np.flatnonzero(hit[a:b]).tolist() if i in items else []
                        for i, (a, b) in enumerate(zip(words.bounds, words.bounds[1:]))]}
        if cut:
            out["cut_text"] = [_without(t, automaton) if i in items else t for i, t in enumerate(texts)]
        return out
    return compute


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                        item_id_col: str = "item_id", item_text_col: str = "text", min_words: int = 10) -> DataFrame:
    """Add to every document what it shares with the test items.

    ``n_words``: its words; ``n_hit``: those inside a match; ``items``: sorted
    ids (as strings) of the items matched; ``hits``: positions of the words
    hit. Null and wordless texts have no words and no hits, null and wordless
    items match nothing, and an item with a null id counts its hits but is not
    listed. Other columns pass through; those with the names above are
    replaced. Repeated rows are judged alike.
    """
    added = {"n_words": "bigint", "n_hit": "bigint", "items": "array<string>", "hits": "array<bigint>"}
    found = None
    for automaton in item_blocks(benchmark, item_id_col, item_text_col, min_words):
        shared = docs.sparkSession.sparkContext.broadcast(automaton)
        source = docs if found is None else reliable_checkpoint(
            found.withColumnsRenamed({"items": "_items", "hits": "_hits"}))
        found = map_texts(source, text_col, added, lambda b=shared: _matcher(b.value, False))
        if source is not docs:
            found = (found.withColumn("items", F.array_sort(F.array_union("items", "_items")))
                     .withColumn("hits", F.array_union("hits", "_hits")).drop("_items", "_hits")
                     .withColumn("n_hit", F.size("hits").cast("bigint")))
    return found


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                          item_id_col: str = "item_id", item_text_col: str = "text",
                          min_words: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """Cut matches out of the texts; drop documents that consist mostly of them.

    A document goes if more than ``max_coverage`` of its words are hit by the
    items together. All others keep their columns and the text outside the
    matches, unchanged if there are none. Closing a gap can make a new match,
    which is cut as well. How many blocks hold the items makes no difference.
    """
    columns = docs.columns
    rows = docs.toDF(*(f"_{n}" for n in range(len(columns))))
    text = f"_{columns.index(text_col)}"
    if _block_count(benchmark, item_text_col) == 1:
        automaton = next(item_blocks(benchmark, item_id_col, item_text_col, min_words))
        shared = docs.sparkSession.sparkContext.broadcast(automaton)
        added = {"n_words": "bigint", "n_hit": "bigint", "items": "array<string>", "hits": "array<bigint>", "cut_text": "string"}
        found = map_texts(rows, text, added, lambda: _matcher(shared.value, True))
        clean = found.where(F.col("n_hit") <= max_coverage * F.col("n_words")).withColumn(text, F.col("cut_text"))
    else:
        def search(part: DataFrame) -> DataFrame:
            return reliable_checkpoint(find_benchmark_text(part, benchmark, text, item_id_col, item_text_col, min_words))

        found = search(rows).where(F.col("n_hit") <= max_coverage * F.col("n_words"))
        clean = found.where("n_hit = 0")
        while not (hit := found.where("n_hit > 0")).isEmpty():
            cut = map_texts(hit, text, {"cut_text": "string"}, lambda: _cut_hits, inputs=("hits",))
            found = search(cut.withColumn(text, F.col("cut_text")).select(rows.columns))
            clean = clean.unionByName(found.where("n_hit = 0"))
    return clean.select(*(F.col(f"_{n}").alias(c) for n, c in enumerate(columns)))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words hit, number and digest of the items matched, and whether any is."""
    return find_benchmark_text(docs.select("doc_id", "text"), benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
