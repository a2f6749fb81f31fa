"""Alignment of two tokenizers over a corpus.

Both tokenizers encode the same text. Byte offsets where a token of each ends
cut the tokens into groups, and every token of one is linked to every token of
the other in its group. How many documents hold a pair of ids linked says which
token of one vocabulary stands for which of the other.

1. Every document is aligned once; each task reduces its documents to distinct
   pairs with the number of documents that hold them.
2. The distinct pairs get a minimal perfect hash (see ``perfect_hash``). Counts
   are then dense vectors without keys: each task adds its pairs to a vector,
   and the vectors are summed in a tree.
3. A second pass aligns the documents again and looks up the counts of their pairs.

Neither tokenizer merges a space into what stands before it, so a text is cut
at its spaces into units that are encoded on their own. A unit recurs often,
and its alignment is kept.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from combofold.llm.common import VECTORS, map_texts, sum_vectors, text_slices
from combofold.llm.perfect_hash import PerfectHash, build_shard
from combofold.session import reliable_checkpoint

SHARD_PAIRS = 1 << 16  # pairs hashed together by one task
BLOCK_SHARDS = 64  # shards sent to the executors at once: about 4 million pairs, 70 MB
PIECE_CHARS = 1 << 20  # a longer text is read in pieces of about this size
KEPT_UNITS, KEPT_CHARS = 1 << 18, 1 << 23  # alignments kept by a task
HELD_PAIRS = 1 << 20

_CUT = re.compile(r"(?<=\S)\x20(?=\x20*\S)")
_OTHER_SPACES = re.compile(r"\s\x20|\x20\s|\x20\Z")
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = np.zeros(0, np.int64)


class ByteLevelTokenizer:
    """Byte-level BPE from the JSON file of a tokenizer. Strings of special tokens are plain text."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        # Printable bytes stand for themselves, the others for the characters from U+0100 on.
        own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(own)))}
        special = max(model["vocab"].values()) + 1
        ranks = {}
        self.tokens = [b""] * special
        for token, i in model["vocab"].items():
            if all(c in byte_of for c in token):
                self.tokens[i] = bytes(byte_of[c] for c in token)
                ranks[self.tokens[i]] = i
        merges = [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
        merged = [model["vocab"][m.replace(" ", "")] for m in merges]
        if merged != sorted(merged):
            raise ValueError(f"{path} does not number its tokens in the order of its merges")
        reachable = set(merged) | {i for token, i in ranks.items() if len(token) == 1}
        self.model = tiktoken.Encoding(path, pat_str=_SPLIT, special_tokens={},
                                       mergeable_ranks={t: i for t, i in ranks.items() if i in reachable})

    def encode(self, units: list[str]) -> np.ndarray:
        """The tokens of the units, each after a space."""
        return self.model.encode_to_numpy(" " + " ".join(units), disallowed_special=()).astype(np.int64)


class PieceTokenizer:
    """A ``sentencepiece`` model that puts a space before the text itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError(f"{path} has pieces that reach over a space, so texts cannot be cut there")
        self.tokens = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in enumerate(pieces)]

    def encode(self, units: list[str]) -> np.ndarray:
        """The tokens of the units, each after a space."""
        return np.fromiter(chain.from_iterable(self.model.encode(units, num_threads=1)), np.int64)


Tokenizers = Callable[[], tuple[ByteLevelTokenizer, PieceTokenizer]]


def token_files(byte_level: str, pieces: str) -> Tokenizers:
    """The tokenizers of two files that every executor can read; a worker loads them once."""
    return partial(_load, byte_level, pieces)


@lru_cache(maxsize=1)
def _load(byte_level: str, pieces: str) -> tuple[ByteLevelTokenizer, PieceTokenizer]:
    return ByteLevelTokenizer(byte_level), PieceTokenizer(pieces)


def unit_runs(texts: list[bytes | None]) -> Iterator[list[tuple[int, list[str]]]]:
    """Each text cut into units at spaces that follow a word and go before one.

    A unit stands for itself after a space; a text's first one gets its own.
    Yields runs of bounded size, each a list of (number of the text, units);
    a long text goes on in the next run.
    """
    run, size = [], 0
    for i, text in enumerate(texts):
        text = text.decode(errors="replace") if text else ""
        start = 0
        while start < len(text):
            cut = _CUT.search(text, start + PIECE_CHARS)
            end = cut.start() if cut else len(text)
            piece = text[start:end]
            plain = piece[0] != " " and not _OTHER_SPACES.search(piece)
            run.append((i, piece.split(" ") if plain else _CUT.split(piece)))
            size += end - start
            start = end + 1
            if size >= PIECE_CHARS:
                yield run
                run, size = [], 0
    yield run


def _counted(groups: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (group, id) in order, and how often each occurs."""
    keys, times = np.unique(groups * size + ids, return_counts=True)
    return keys // size, keys % size, times


class Aligner:
    """Aligns units and keeps their alignments, as rows of arrays.

    ``sums``: per unit its tokens of each kind, groups, links, and whatever
    ``measure`` adds from its links; the last column is 1 if its tokens do not
    spell it. ``pairs`` from ``starts[u]`` to ``starts[u + 1]`` are the linked ids
    of unit ``u``, each two as one number. ``texts`` are its groups as text, if wanted.
    """

    def __init__(self, tokenizers: Tokenizers, measure: Callable[[np.ndarray], np.ndarray] | None = None):
        self.first, self.second = tokenizers()
        self.sizes = [np.array([len(t) for t in x.tokens]) for x in (self.first, self.second)]
        self.measure = measure
        self.labels = [f"{i}{end}" for x, ends in ((self.first, ",|"), (self.second, ",;"))
                       for end in ends for i in range(len(x.tokens))] if measure else []
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.chars = 0
        self.sums, self.pairs, self.starts, self.texts = np.zeros((0, 7), np.int64), _NONE, np.zeros(1, np.int64), []

    def learn(self, run: list[tuple[int, list[str]]]) -> None:
        """Align all units of a run that are not known yet."""
        if len(self.known) > KEPT_UNITS or self.chars > KEPT_CHARS:
            self._forget()
        new = [u for u in set(chain.from_iterable(units for _, units in run)) if u not in self.known]
        inner = [u for u in new if not u[-1].isspace()]  # others only end a text, and would merge with what follows
        for units in [inner, *([u] for u in new if u[-1].isspace())]:
            if units:
                self._align(units)

    def _align(self, units: list[str]) -> None:
        a, b = self.first.encode(units), self.second.encode(units)
        raw = f" {' '.join(units)}".encode(errors="replace")
        if any(b"".join(map(x.tokens.__getitem__, ids.tolist())) != raw for x, ids in ((self.first, a), (self.second, b))):
            if len(units) > 1:
                self._align(units[:len(units) // 2])
                self._align(units[len(units) // 2:])
            else:
                self._keep(units, np.array([[0] * 6 + [1]]), _NONE, np.zeros(2, np.int64), [""])
            return
        a_ends, b_ends = self.sizes[0][a].cumsum(), self.sizes[1][b].cumsum()
        ends = np.zeros((2, len(raw) + 1), bool)  # by byte: whether a token of each kind ends there
        ends[0, a_ends] = ends[1, b_ends] = True
        a_last, b_last = ends[1, a_ends], ends[0, b_ends]  # tokens that end a group
        a_group, b_group = (last.cumsum() - last for last in (a_last, b_last))
        unit_ends = np.cumsum([len(u.encode(errors="replace")) + 1 for u in units])
        unit = np.searchsorted(unit_ends, a_ends[a_last])  # of each group

        a_at, a_id, a_times = _counted(a_group, a, len(self.first.tokens))
        b_at, b_id, b_times = _counted(b_group, b, len(self.second.tokens))
        partners = np.bincount(b_at)
        repeats = partners[a_at]
        other = np.arange(repeats.sum()) - np.repeat(repeats.cumsum() - repeats - (partners.cumsum() - partners)[a_at], repeats)
        pairs = np.repeat(a_id, repeats) * len(self.second.tokens) + b_id[other]
        times = np.repeat(a_times, repeats) * b_times[other]
        owner = unit[np.repeat(a_at, repeats)]

        sums = np.zeros((len(units), 7), np.int64)
        for column, (at, value) in enumerate([(unit[a_group], 1), (unit[b_group], 1), (unit, 1), (owner, times)]):
            np.add.at(sums[:, column], at, value)
        texts = []
        if self.measure:
            np.add.at(sums[:, 4:6], owner, self.measure(pairs) * times[:, None])
            codes = np.r_[a + a_last * len(self.first.tokens), b + b_last * len(self.second.tokens) + 2 * len(self.first.tokens)]
            order = np.argsort(np.r_[a_group * 2, b_group * 2 + 1], kind="stable")
            labels = list(map(self.labels.__getitem__, codes[order].tolist()))
            ends = np.cumsum(sums[:, 0] + sums[:, 1]).tolist()
            texts = ["".join(labels[i:j]) for i, j in zip([0, *ends], ends)]
        self._keep(units, sums, pairs, np.r_[0, np.bincount(owner, minlength=len(units)).cumsum()], texts)

    def _keep(self, units: list[str], sums: np.ndarray, pairs: np.ndarray, starts: np.ndarray, texts: list[str]) -> None:
        self.known.update(zip(units, range(len(self.known), len(self.known) + len(units))))
        self.chars += sum(map(len, units))
        self.sums = np.concatenate([self.sums, sums])
        self.starts = np.r_[self.starts, starts[1:] + len(self.pairs)]
        self.pairs = np.r_[self.pairs, pairs]
        self.texts += texts

    def numbers(self, units: list[str]) -> np.ndarray:
        return np.fromiter(map(self.known.__getitem__, units), np.int64, len(units))

    def linked(self, numbers: np.ndarray) -> np.ndarray:
        """The distinct linked pairs of some units."""
        numbers = np.unique(numbers)
        starts, sizes = self.starts[numbers], self.starts[numbers + 1] - self.starts[numbers]
        return np.unique(self.pairs[np.arange(sizes.sum()) + np.repeat(starts - (sizes.cumsum() - sizes), sizes)])


def _document_counts(column: int, tokenizers: Tokenizers):
    """Pairs and the number of documents that hold them, reduced over many documents at a time."""
    def rows(held: list[np.ndarray]) -> pa.RecordBatch:
        pairs, docs = np.unique(np.concatenate([_NONE, *held]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(docs.astype(np.int64))], names=["pair", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokenizers)
        held, size = [], 0
        for batch in batches:
            for _, texts in text_slices(batch, column):
                found: dict[int, np.ndarray | None] = {}  # by text; None if its tokens do not spell it
                for units_of in unit_runs(texts):
                    aligner.learn(units_of)
                    for i, units in units_of:
                        numbers = aligner.numbers(units)
                        if aligner.sums[numbers, -1].any() or found.get(i, _NONE) is None:
                            found[i] = None
                        else:
                            pairs = aligner.linked(numbers)
                            found[i] = np.union1d(found[i], pairs) if i in found else pairs
                held += [pairs for pairs in found.values() if pairs is not None]
                size += sum(len(pairs) for pairs in found.values() if pairs is not None)
                if size > HELD_PAIRS:
                    yield rows(held)
                    held, size = [], 0
        yield rows(held)
    return run


def _hash_shard(table: pa.Table) -> pa.Table:
    keys = table["pair"].to_numpy()
    shard = table["shard"][0].as_py()
    sizes, bits = build_shard(keys)
    ordered = np.empty(len(keys), np.int64)
    ordered[PerfectHash(1, {0: (sizes, bits)}).index(keys)] = keys
    return pa.table({"shard": pa.array([shard], pa.int64()), "sizes": pa.array([sizes], pa.list_(pa.int64())),
                     "bits": pa.array([bits.tobytes()], pa.binary()), "pairs": pa.array([ordered.tobytes()], pa.binary())})


class PairIndex:
    """Some shards of the hashed pairs; with counts if the rows have them."""

    def __init__(self, shards: int, rows: list[Row]):
        rows = sorted(rows, key=lambda r: r.shard)
        self.hash = PerfectHash(shards, {r.shard: (list(r.sizes), np.frombuffer(r.bits, np.uint64)) for r in rows})
        pairs = [np.frombuffer(r.pairs, np.int64) for r in rows]
        self.pairs = np.concatenate([_NONE, *pairs])
        self.ends = dict(zip((r.shard for r in rows), np.cumsum([len(p) for p in pairs]).tolist()))
        self.counts = np.concatenate([_NONE, *(np.frombuffer(r.counts, np.int64) for r in rows if "counts" in r)])

    def index(self, pairs: np.ndarray) -> np.ndarray:
        """Index of each pair, -1 for pairs of other shards: the stored key is compared."""
        at = self.hash.index(pairs)
        at[at >= 0] = np.where(self.pairs[at[at >= 0]] == pairs[at >= 0], at[at >= 0], -1)
        return at


def _vectors(shared):
    """Add the rows of a task to one dense vector, and hand it on shard by shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: PairIndex = shared.value
        total = np.zeros(len(index.pairs), np.int64)
        for batch in batches:
            np.add.at(total, index.index(batch.column("pair").to_numpy()), batch.column("docs").to_numpy())
        part, start = TaskContext.get().partitionId(), 0
        for shard, end in index.ends.items():
            if total[start:end].any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard], pa.int64()), pa.array([part], pa.int64()), pa.array([total[start:end].tobytes()], pa.binary())],
                    names=["key", "part", "vector"])
            start = end
    return run


@dataclass(frozen=True)
class PairCounts:
    """In how many documents each pair of ids is linked, as hashed shards."""

    table: DataFrame  # shard, sizes, bits, pairs, counts
    shards: int
    best: np.ndarray  # per id of the first tokenizer: the highest count of its pairs

    def blocks(self) -> Iterator[PairIndex]:
        """All shards, as many at a time as may be sent to the executors."""
        for block in range(-(-self.shards // BLOCK_SHARDS)):
            yield PairIndex(self.shards, _block(self.table, block).collect())


def _block(rows: DataFrame, block: int) -> DataFrame:
    return rows.where((F.col("shard") >= block * BLOCK_SHARDS) & (F.col("shard") < (block + 1) * BLOCK_SHARDS))


def count_pairs(docs: DataFrame, tokenizers: Tokenizers, text_col: str = "text") -> PairCounts:
    """Count the documents in which each pair of token ids is linked."""
    context = docs.sparkSession.sparkContext
    partial = reliable_checkpoint(docs.select(text_col).mapInArrow(_document_counts(0, tokenizers), "pair bigint, docs bigint"))
    distinct = partial.select("pair").distinct()
    shards = distinct.count() // SHARD_PAIRS * 2 + 1  # odd, so that ids in step spread over all shards
    shard = F.pmod("pair", F.lit(shards)).alias("shard")
    hashed = reliable_checkpoint(distinct.select(shard, "pair").groupBy("shard").applyInArrow(
        _hash_shard, "shard bigint, sizes array<bigint>, bits binary, pairs binary"))
    best = np.zeros(1, np.int64)
    second_size = len(tokenizers()[1].tokens)
    counted = None
    for block in range(-(-shards // BLOCK_SHARDS)):
        index = PairIndex(shards, _block(hashed, block).collect())
        rows = _block(partial.select(shard, "pair", "docs"), block)
        vectors = rows.mapInArrow(_vectors(context.broadcast(index)), VECTORS)
        summed = reliable_checkpoint(sum_vectors(vectors, partial.rdd.getNumPartitions())
                                     .withColumnsRenamed({"key": "shard", "vector": "counts"}))
        counts = {r.shard: np.frombuffer(r.counts, np.int64) for r in summed.collect()}
        ids = index.pairs // second_size
        best = np.pad(best, (0, max(0, int(ids.max(initial=0)) + 1 - len(best))))
        np.maximum.at(best, ids, np.concatenate([_NONE, *(counts[s] for s in index.ends)]))
        counted = summed if counted is None else counted.unionByName(summed)
    return PairCounts(hashed.join(counted, "shard"), shards, best)


def _measurer(tokenizers: Tokenizers, shared):
    index, best = shared.value

    def measure(pairs: np.ndarray) -> np.ndarray:
        """For each pair whether its count is the best of its first id, and the count; zeros if it is in another block."""
        at = index.index(pairs)
        counts = np.where(at >= 0, index.counts[at], 0) if len(index.counts) else np.zeros_like(at)
        return np.c_[(at >= 0) & (counts == best[pairs // second_size]), counts]

    aligner = Aligner(tokenizers, measure)
    second_size = len(aligner.second.tokens)

    def compute(texts: list[bytes | None]) -> dict:
        totals = np.zeros((len(texts), 7), np.int64)
        digests = [hashlib.sha256() if text else None for text in texts]
        begun = set()
        for run in unit_runs(texts):
            aligner.learn(run)
            for i, units in run:
                numbers = aligner.numbers(units)
                totals[i] += aligner.sums[numbers].sum(axis=0)
                groups = "".join(map(aligner.texts.__getitem__, numbers.tolist()))[:-1]  # without the last semicolon
                digests[i].update((";" + groups if i in begun else groups).encode())
                begun.add(i)
        totals[totals[:, -1] > 0] = 0
        digests = [d.hexdigest() if total[0] else "" for d, total in zip(digests, totals)]
        return dict(zip(MEASURES, totals.T)) | {"groups_sha256": digests}
    return compute


MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def align_documents(docs: DataFrame, counts: PairCounts, tokenizers: Tokenizers, text_col: str = "text") -> DataFrame:
    """Add to every document how its two tokenizations align.

    ``n_a``, ``n_b``: tokens; ``n_groups``: groups; ``n_links``: linked token
    pairs; ``n_best``: links whose count is the highest of their first token's
    id, ties included; ``count_sum``: the counts of all links; ``groups_sha256``:
    digest of the ids by group. A text that is null or empty, or that either
    tokenizer does not spell byte by byte, has zeros and an empty digest.
    Other columns pass through, those with the names above are replaced, and
    repeated rows are measured alike and count as documents each.
    """
    added = dict.fromkeys(MEASURES, "bigint") | {"groups_sha256": "string"}
    columns = [c for c in docs.columns if c.lower() not in added]
    aligned = None
    for index in counts.blocks():
        shared = docs.sparkSession.sparkContext.broadcast((index, counts.best))
        source = docs if aligned is None else reliable_checkpoint(aligned.withColumnsRenamed({"n_best": "__best", "count_sum": "__sum"}))
        aligned = map_texts(source, text_col, added, lambda b=shared: _measurer(tokenizers, b))
        if source is not docs:
            aligned = (aligned.withColumns({"n_best": F.col("n_best") + F.col("__best"), "count_sum": F.col("count_sum") + F.col("__sum")})
                       .drop("__best", "__sum"))
    return aligned.select(*columns, *added)


def alignment_report(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """How the tokens of every document align, measured against the whole corpus."""
    docs = docs.select("doc_id", "text")
    return align_documents(docs, count_pairs(docs, tokenizers), tokenizers).drop("text")
