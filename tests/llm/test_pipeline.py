"""The pipeline and its stages on documents made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from combofold.llm.mixing import mix_report
from combofold.llm.secrets import LEDGER, scan_versions
from combofold.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double, n_lines string, _doc string"


def _docs(spark, lang="en"):
    texts = [f"document {i} tells of {chr(97 + i % 26) * 5} and number {i * i} in its own words {i * 7}" for i in range(40)]
    rows = [(i, t, lang, f"s{i % 3}", len(t), i / 10, "kept", "mine") for i, t in enumerate(texts)]
    odd = [(100, None, lang, None, 0, 0.5, "kept", None), (101, "12 34 !", lang, "s1", 7, 0.5, "kept", None), rows[3], rows[3]]
    return spark.createDataFrame(rows + odd, SCHEMA)


@pytest.mark.parametrize("lang", ["en", None])
def test_stages_keep_columns_and_clean_documents(spark, lang):
    docs = _docs(spark, lang)
    kept = pipeline.identify_language(spark, docs, "")
    assert kept.schema.names == docs.schema.names
    assert sorted(kept.collect()) == sorted(docs.where("doc_id < 100").collect())  # repeated rows included
    cut = pipeline.deduplicate_lines(spark, kept, "")
    assert sorted(cut.collect()) == sorted(kept.collect())
    single = pipeline.deduplicate_documents(spark, cut, "")
    assert sorted(r.doc_id for r in single.collect()) == list(range(40))


def test_the_whole_pipeline_runs_on_odd_and_empty_tables(spark):
    for docs, expected in ((_docs(spark, None), set(range(40))), (_docs(spark).where(F.lit(False)), set())):
        folder = new_run_dir(spark, "pipeline-input")
        docs.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([("b1", "a benchmark question that no document holds at all anywhere")], "item_id string, text string").write.parquet(
            f"{folder}/benchmark.parquet")
        found = {r.doc_id for r in pipeline.run(spark, folder).collect()}
        assert found <= expected and len(found) >= len(expected) / 2  # a mix leaves out some documents of heavy sources


def test_every_source_meets_its_target_within_its_longest_document(spark):
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 900).alias("source"),
                                    F.repeat(F.lit("w "), (F.col("id") * 7919 % 60 + 1).cast("int")).alias("text"))
    sources = mix_report(docs).join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max("size").alias("longest"))
    assert sources.where("abs(taken - target) > longest").count() == 0


def test_a_ledger_works_after_a_first_write_that_stopped(spark):
    ledger = new_run_dir(spark, "ledger")
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{ledger}/_temporary/0")
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    versions = spark.createDataFrame([(1, "x" * 3), (2, None)], "doc_id long, text string")
    assert scan_versions(versions, ledger).count() == 2
    assert spark.read.schema(LEDGER).parquet(ledger).count() == 2
