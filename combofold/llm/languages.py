"""Language mixture of documents.

A document is taken as a mixture of languages: each of its character trigrams
comes from one language, drawn with the document's proportions. Expectation
maximisation estimates the proportions from the trigram likelihoods, and the
set of languages grows one at a time, by falling proportion, as long as the
likelihood gains more than a penalty per language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from combofold.llm.common import map_texts, text_slices

SLOTS = 4096  # trigrams are hashed to so many slots
UNDETERMINED = "und"
_STEPS = 12
_SMOOTHING = 0.5
_CELLS = 1 << 20  # of the documents-by-slots matrix worked on at once

# Lower-case ASCII letters and all bytes of other alphabets stay, the rest reads as a space.
_LETTERS = np.array([b + 32 if 65 <= b < 91 else b if 97 <= b < 123 or b >= 128 else 32 for b in range(256)], np.uint8)
_ASCII_LETTER = re.compile(rb"[A-Za-z]")


def has_letter(text: bytes | None) -> bool:
    return bool(text) and (bool(_ASCII_LETTER.search(text)) or any(c.isalpha() for c in text.decode()))


def trigram_counts(texts: list[bytes | None]) -> np.ndarray:
    """One row per text with its count of trigrams in each slot."""
    parts = [b" " + (t or b"") + b" " for t in texts]
    letters = _LETTERS[np.frombuffer(b"".join(parts) + b"  ", np.uint8)].astype(np.uint32)
    codes = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    slots = (codes * np.uint32(2654435761)) >> np.uint32(20)
    slots[codes == 0x202020] = 0
    rows = np.repeat(np.arange(len(texts), dtype=np.int64) * SLOTS, [len(p) for p in parts])
    counts = np.bincount(rows + slots, minlength=len(texts) * SLOTS).reshape(-1, SLOTS)
    counts[:, 0] = 0
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Trigram probabilities (slots by languages)."""

    languages: list[str]
    probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
        """Learn from all documents with a language. What comes to the driver is one row of counts per language."""
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals: dict[str, np.ndarray] = {}
            for batch in batches:
                for part, texts in text_slices(batch, 1):
                    of_lang: dict[str, list[bytes]] = {}
                    for lang, text in zip(part.column(0).to_pylist(), texts):
                        of_lang.setdefault(lang, []).append(text)
                    for lang, some in of_lang.items():
                        totals[lang] = totals.get(lang, 0) + trigram_counts([b"  ".join(some)])[0]
            if totals:
                yield pa.RecordBatch.from_arrays([pa.array(list(totals)), pa.array([x.tolist() for x in totals.values()])],
                                                 names=["lang", "counts"])

        labelled = docs.select(lang_col, text_col).where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
        sums = (labelled.mapInArrow(count, "lang string, counts array<bigint>")
                .select("lang", F.posexplode("counts").alias("slot", "n")).where("n > 0")
                .groupBy("lang", "slot").agg(F.sum("n").alias("n"))
                .groupBy("lang").agg(F.collect_list(F.struct("slot", "n")).alias("counts")).orderBy("lang").collect())
        table = np.full((SLOTS, len(sums)), _SMOOTHING)
        for i, row in enumerate(sums):
            slots, counts = np.array(row.counts, np.int64).reshape(-1, 2).T
            table[slots, i] += counts
        return cls([r.lang for r in sums], (table / table.sum(axis=0)).astype(np.float32))

    def _estimate(self, counts: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Improve the shares by expectation maximisation; a share of 0 stays 0. Also returns log-likelihoods."""
        total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
        for _ in range(_STEPS if (shares > 0).sum(axis=1).max() > 1 else 0):
            expected = shares * ((counts / (shares @ self.probabilities.T)) @ self.probabilities) / total
            moved = np.abs(expected - shares).max()
            shares = expected
            if moved < 1e-3:
                break
        return shares, (counts * np.log(np.maximum(shares @ self.probabilities.T, 1e-30))).sum(axis=1)

    def mixtures(self, texts: list[bytes | None], penalty: float) -> np.ndarray:
        """Shares of each language in each text; ``penalty`` times the log of the trigram count is the price of a language."""
        step = max(1, _CELLS // SLOTS)
        return np.concatenate([self._mixtures(trigram_counts(texts[i:i + step]).astype(np.float32), penalty)
                               for i in range(0, len(texts), step)])

    def _mixtures(self, counts: np.ndarray, penalty: float) -> np.ndarray:
        n, k = len(counts), len(self.languages)
        everything, _ = self._estimate(counts, np.full((n, k), 1 / k, np.float32))
        order = np.argsort(np.argsort(-everything, axis=1, kind="stable"), axis=1)
        price = penalty * np.log(np.maximum(counts.sum(axis=1), 2))
        best, best_score, growing = np.zeros((n, k), np.float32), np.full(n, -np.inf), np.arange(n)
        for size in range(1, k + 1):
            start = np.where(order[growing] < size, np.maximum(everything[growing], 1e-6), 0)
            shares, likelihood = self._estimate(counts[growing], start / start.sum(axis=1, keepdims=True))
            score = likelihood - size * price[growing]
            better = score > best_score[growing]
            growing = growing[better]
            best[growing], best_score[growing] = shares[better], score[better]
            if not len(growing):
                break
        return best


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", penalty: float = 5.0) -> DataFrame:
    """Add the language mixture of every whole text.

    ``lang_pred`` is the language with the largest share and ``score`` that
    share; ``langs`` and ``shares`` list all languages of the mixture, largest
    first. Texts that are null or have no letter, and all texts if nothing was
    learned, get ``und``, score 0 and empty lists. Of equal shares the first
    language by name wins. Columns of these names are replaced, others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts):
        languages = shared.value.languages
        known = [bool(languages) and has_letter(t) for t in texts]
        out = {"lang_pred": [UNDETERMINED] * len(texts), "score": [0.0] * len(texts),
               "langs": [[] for _ in texts], "shares": [[] for _ in texts]}
        rows = [i for i, k in enumerate(known) if k]
        for i, shares in zip(rows, shared.value.mixtures([texts[i] for i in rows], penalty) if rows else ()):
            order = [j for j in np.argsort(-shares, kind="stable") if shares[j] > 0]
            out["langs"][i] = [languages[j] for j in order]
            out["shares"][i] = [min(1.0, float(shares[j])) for j in order]
            out["lang_pred"][i], out["score"][i] = out["langs"][i][0], out["shares"][i][0]
        return out

    return map_texts(docs, text_col, {"lang_pred": "string", "score": "double", "langs": "array<string>",
                                      "shares": "array<double>"}, lambda: compute)


def held_out_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every document from a model that never saw a fifth of them.

    ``held_out`` marks that fifth, chosen by a checksum of the id, on which
    accuracy can be measured. Documents without an id are not learned from.
    """
    fifth = F.crc32(F.col("doc_id").cast("string")) % 5
    model = LanguageModel.fit(docs.where(fifth != 0))
    return identify_languages(docs.select("doc_id", "text", F.coalesce(fifth == 0, F.lit(False)).alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score", "langs", "shares")
