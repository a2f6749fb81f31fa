"""Each corpus operator over a folder of tables, with production settings.

Every function takes the session and the folder that holds ``documents``,
``benchmark``, ``pages`` and ``embeddings`` as Parquet, and covers all rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from combofold.llm import (alignment, decontaminate, embeddings, languages, licenses, lines, mixing, passages, secrets,
                           simhash, urls, vector_codes)
from combofold.session import new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain benchmark text, and how much of it."""
    return decontaminate.benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, with a fifth held out to measure accuracy."""
    return languages.held_out_languages(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix at target weights takes from every document."""
    return mixing.mix_report(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it is in."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that recur across documents."""
    return lines.line_removal_report(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the rules and its aliases."""
    pages = _table(spark, folder, "pages")
    return urls.judge_urls(pages, urls.page_links(pages), urls.rule_table(spark, urls.RULES)).select(
        "page_id", "host", "path", "rule", "verdict")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, scanned with a ledger of its own."""
    return secrets.secret_report(_table(spark, folder, "documents"), new_run_dir(spark, "secret-ledger"))


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """The license texts that each document contains."""
    return licenses.find_licenses(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate vectors."""
    return embeddings.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def tokenizer_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer align in every document.

    ``tokenizers`` is the folder with their files, ``TOKENIZER_DIR`` by default.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    files = alignment.token_files(f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model")
    return alignment.alignment_report(_table(spark, folder, "documents"), files)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that recur in the corpus."""
    return passages.passage_removal_report(_table(spark, folder, "documents"))


def vector_codes_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Short codes for all vectors, and what they lose per vector and label."""
    return vector_codes.vector_code_report(_table(spark, folder, "embeddings"))
