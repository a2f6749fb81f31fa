"""From raw documents to a training mix.

Each stage takes the documents that the one before kept, as a DataFrame with
the columns of ``documents``, and returns those it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from combofold.llm.decontaminate import remove_benchmark_text
from combofold.llm.languages import UNDETERMINED, LanguageModel, identify_languages
from combofold.llm.lines import LineIndex, drop_repeated_lines
from combofold.llm.mixing import mix
from combofold.llm.simhash import drop_near_duplicates
from combofold.session import new_run_dir


def _numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The documents with numbered columns, so that results cannot replace one, and the new name of each."""
    names = {c: f"column_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts and texts without a letter.

    Without any labelled document no language can be learned, and the same
    documents go. All columns and repeated rows stay as they are.
    """
    rows, names = _numbered(docs)
    model = LanguageModel.fit(rows, names["text"], names["lang"])
    if model.languages:
        rows = identify_languages(rows, model, names["text"]).where(F.col("lang_pred") != UNDETERMINED)
    else:
        rows = rows.where(F.col(names["text"]).rlike(r"\p{L}"))
    return rows.select(*(F.col(n).alias(c) for c, n in names.items()))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that recur across documents; documents with nothing left go. All columns but the text stay as they are."""
    rows, names = _numbered(docs)
    cut = drop_repeated_lines(rows, LineIndex.of(rows, names["doc_id"], names["text"]), names["doc_id"], names["text"])
    kept = cut.where((F.col("n_dropped") == 0) | F.col("kept_text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.select(*(F.col("kept_text" if c == "text" else n).alias(c) for c, n in names.items()))


def deduplicate_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark text, and drop documents that mostly consist of it."""
    return remove_benchmark_text(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw the sources at their target weights into shuffled shards; a row is one copy of a document."""
    return mix(docs)


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", deduplicate_lines),
    ("near-duplicate removal", deduplicate_documents),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared scratch folder before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = new_run_dir(spark, f"pipeline-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
