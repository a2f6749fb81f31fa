"""CSV round trip, schema checks and streaming ingest on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from combofold.operators import folds
from combofold.plans.ingest import accept_fitting_files
from combofold.session import new_run_dir
from combofold.sources import csv, file_check
from combofold.sources.csv import read_csv, write_csv
from combofold.sources.file_check import SchemaMismatch, check_files, check_schema
from combofold.sources.tables import COMBINATIONS_SCHEMA
from combofold.streaming import ingest

UTC = dt.timezone.utc


def experiment(i, a="A", b="B", cell="KT-1", y=1.0, loaded_day=1):
    t = dt.datetime(2020, 1, loaded_day, 12, 0, 0, 123456, tzinfo=UTC)
    return (i, a, b, cell, y, 0.1, 0.2, "SCR-X", 7, 1, t - dt.timedelta(days=1), t)


def combos(spark, rows):
    return spark.createDataFrame(rows, COMBINATIONS_SCHEMA)


def test_csv_round_trip_keeps_text_and_microseconds(spark):
    # Made-up ids with separators, quotes, line breaks, edge spaces and non-ASCII text.
    rows = [experiment(1, 'C(=O)"N', "a,b", " KT-1 "), experiment(2, "x\ny", "ü–é", "KT-2", float("nan")),
            experiment(3, None, "B", None, None), experiment(3, None, "B", None, None)]
    df = combos(spark, rows)
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(df, path)
    back = sorted(read_csv(spark, path, COMBINATIONS_SCHEMA).collect(), key=lambda r: (r[0], str(r[1])))
    want = sorted(df.collect(), key=lambda r: (r[0], str(r[1])))
    assert len(back) == 4
    for got, exp in zip(back, want):
        for g, e in zip(got, exp):
            if isinstance(e, float) and math.isnan(e):
                assert g is None
            else:
                assert g == e


def test_csv_reader_reads_missing_tokens_and_fails_on_bad_lines(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    header = ",".join(f.name for f in COMBINATIONS_SCHEMA.fields)
    good = "1,A,NA,null,NaN,,1.5,S,2,1,2020-01-01T00:00:00.000001Z,2020-01-02T00:00:00.000002Z"
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write(header + "\n" + good + "\n")
    row = read_csv(spark, folder, COMBINATIONS_SCHEMA).first()
    assert row["drug_b_id"] is None and row["cell_line_id"] is None and row["synergy"] is None
    assert row["loaded_at"].microsecond == 2
    bad_folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(bad_folder, "b.csv"), "w") as fh:
        fh.write(header + "\n" + good + "\n" + "2,A,B\n")
    with pytest.raises(Exception):
        read_csv(spark, bad_folder, COMBINATIONS_SCHEMA).collect()


def test_schema_check_rejects_other_columns(spark):
    path = tempfile.mkdtemp(prefix="pq-") + "/t"
    combos(spark, [experiment(1)]).write.parquet(path)
    check_schema(spark, path, COMBINATIONS_SCHEMA)
    other = tempfile.mkdtemp(prefix="pq-") + "/t"
    combos(spark, [experiment(1)]).withColumn("replicate", F.col("replicate").cast("string")).write.parquet(other)
    with pytest.raises(SchemaMismatch):
        check_schema(spark, other, COMBINATIONS_SCHEMA)


def test_hot_copy_group_gets_distinct_positions(spark):
    # One made-up row copied 250,000 times, beside a few others.
    hot = spark.range(250_000).select(F.lit("A").alias("a"), F.lit("B").alias("b"))
    rest = spark.createDataFrame([("A", "C"), ("C", "D"), ("A", "C")], "a string, b string")
    df = hot.unionByName(rest)
    out = folds.seeded_positions(df, 3)
    stats = out.agg(F.count(F.lit(1)), F.countDistinct("position"), F.min("position"),
                    F.max("position")).first()
    assert tuple(stats) == (250_003, 250_003, 1, 250_003)
    sizes = folds.random_kfold(df, 7, 3).groupBy("fold").count().orderBy("fold").collect()
    q, m = divmod(250_003, 7)
    assert [r["count"] for r in sizes] == [q + 1 if f <= m else q for f in range(1, 8)]


def test_streaming_ingest_survives_restarts_and_stops_on_a_bad_file(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
    drugs = spark.createDataFrame([("A", 1.0), ("B", 2.0), ("C", 3.0)], "smiles string, f double")
    cells = spark.createDataFrame([("KT-1", 1.0)], "name string, g double")
    opts = ingest.StreamOptions(max_files_per_trigger=1)
    combos(spark, [experiment(1), experiment(2, "A", "A"), experiment(3, "A", "Z")]).coalesce(1) \
        .write.mode("append").parquet(landing)
    ingest.start_ingest(spark, landing, drugs, cells, out, ckpt, opts).awaitTermination()
    ingest.start_ingest(spark, landing, drugs, cells, out, ckpt, opts).awaitTermination()
    combos(spark, [experiment(4, "B", "C", loaded_day=2), experiment(4, "B", "C", loaded_day=2)]).coalesce(1) \
        .write.mode("append").parquet(landing)
    ingest.start_ingest(spark, landing, drugs, cells, out, ckpt, opts).awaitTermination()
    clean = sorted(r["experiment_id"] for r in ingest.read_ingested(spark, out, "clean").collect())
    assert clean == [1, 4, 4]
    quarantine = sorted((r["experiment_id"], r["status"]) for r in ingest.read_ingested(spark, out, "quarantine").collect())
    assert quarantine == [(2, "monotherapy"), (3, "unknown_drug")]
    # A landed file with another column type stops the stream before it reads anything.
    combos(spark, [experiment(5, loaded_day=3)]).withColumn("plate_id", F.lit("p")) \
        .coalesce(1).write.mode("append").parquet(landing)
    with pytest.raises(SchemaMismatch):
        ingest.start_ingest(spark, landing, drugs, cells, out, ckpt, opts)


def test_a_file_that_lacks_a_column_fails_the_check_and_the_stream(spark):
    landing = tempfile.mkdtemp(prefix="pq-") + "/t"
    combos(spark, [experiment(1)]).write.parquet(landing)
    combos(spark, [experiment(2)]).drop("synergy", "study").write.mode("append").parquet(landing)
    with pytest.raises(SchemaMismatch):
        check_schema(spark, landing, COMBINATIONS_SCHEMA)
    with pytest.raises(SchemaMismatch):
        ingest.read_landing(spark, landing)


def test_deduplication_keeps_rows_that_land_late(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    for rows in ([experiment(1, loaded_day=20), experiment(1, loaded_day=20)], [experiment(2, loaded_day=2), experiment(1, loaded_day=20)],
                 [experiment(3, loaded_day=20), experiment(2, loaded_day=2)]):
        combos(spark, rows).coalesce(1).write.mode("append").parquet(f"{base}/landing")
        ingest.start_dedupe(spark, f"{base}/landing", f"{base}/out", f"{base}/ckpt").awaitTermination()
    stored = ingest.read_stream_output(spark, f"{base}/out")
    assert stored.columns == COMBINATIONS_SCHEMA.names
    assert sorted(r["experiment_id"] for r in stored.collect()) == [1, 2, 3]


def test_columns_are_numbers_only_if_every_value_is_one(spark):
    columns = {"whole": ["1", "-2", None], "real": ["1", "2.5e3", ".5"], "flag": ["true", "False", None], "code": ["1D", "2", "3"],
               "answer": ["yes", "no", None], "spaced": [" 1", "2", "3"], "empty": [None, None, None], "it's `odd`": ["a", None, " b "]}
    rows = spark.createDataFrame(list(zip("xyz", *columns.values())), ", ".join(f"`{c.replace('`', '``')}` string" for c in ["key", *columns]))
    types = csv.column_types(rows, list(columns))
    assert list(types.values()) == ["bigint", "double", "boolean", "string", "string", "string", "bigint", "string"]
    path = f"{new_run_dir(spark, 'typed')}/features"
    csv.write_csv(rows, path)
    cells = {(r.key_value, r.column_name): (r.is_numeric, r.number, r.text) for r in csv.feature_values(csv.read_typed_csv(spark, path, "key"), "key").collect()}
    assert len(cells) == 24 and cells["y", "real"] == (True, 2500.0, None) and cells["y", "flag"] == (True, 0.0, None)
    assert cells["x", "code"] == (False, None, "1D") and cells["z", "it's `odd`"] == (False, None, " b ")


def test_a_deduplicating_stream_goes_on_after_an_empty_first_file(spark):
    base = new_run_dir(spark, "empty-first")
    options = ingest.StreamOptions(max_files_per_trigger=1, available_now=True)
    for rows in ([], [experiment(1), experiment(1), experiment(2)], [experiment(2), experiment(3)]):
        combos(spark, rows).coalesce(1).write.mode("append").parquet(f"{base}/landing")
        ingest.start_dedupe(spark, f"{base}/landing", f"{base}/out", f"{base}/checkpoint", options).awaitTermination()
    assert sorted(r.experiment_id for r in ingest.read_stream_output(spark, f"{base}/out").collect()) == [1, 2, 3]


def test_every_landed_file_is_judged_and_only_fitting_ones_are_loaded(spark):
    base = tempfile.mkdtemp(prefix="exports-")
    good = combos(spark, [experiment(1)])
    exports = {
        "fits": good.select(*reversed(good.columns)),
        "lacks": good.drop("synergy").withColumn("note", F.lit("x")),
        "retyped": good.withColumn("plate_id", F.lit("p")),
        "local time": good.withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz")),
        "more": good.withColumn("tags", F.array(F.lit("x"))),
        "empty": good.limit(0),
    }
    for name, rows in exports.items():
        rows.coalesce(1).write.parquet(f"{base}/landing/export={name}")
    os.makedirs(f"{base}/landing/export=broken")
    with open(f"{base}/landing/export=broken/part-0.parquet", "w") as file:
        file.write("made-up bytes that are no Parquet file")
    report = accept_fitting_files(spark, f"{base}/landing", f"{base}/out").collect()
    found = {r.path.split("export=")[1].split("/")[0]: (r.rows, r.problem, r.column_name) for r in report}
    assert found == {
        "fits": (1, None, None), "lacks": (1, "missing", "synergy"), "retyped": (1, "type", "plate_id"),
        "local time": (1, "type", "loaded_at"), "more": (1, "extra", "tags"), "empty": (0, None, None),
        "broken": (None, "unreadable", None)}
    assert [r.experiment_id for r in spark.read.parquet(f"{base}/out/combinations").collect()] == [1]
    # File systems that only Spark can open give the same findings.
    declared = {f.name: f.dataType.simpleString() for f in COMBINATIONS_SCHEMA}
    for r in report:
        if r.problem != "unreadable":
            assert file_check._judge_with_reader(spark, r.path, declared) == tuple(r)


def test_many_files_are_checked_in_few_jobs(spark):
    path = tempfile.mkdtemp(prefix="many-") + "/t"
    combos(spark, [experiment(i) for i in range(300)]).repartition(300, "experiment_id").write.option("maxRecordsPerFile", 1).parquet(path)
    files = len(spark.read.parquet(path).inputFiles())
    assert files >= 100
    spark.sparkContext.setJobGroup("schema check", "files of one folder")
    try:
        assert check_files(spark, path, COMBINATIONS_SCHEMA).where("problem is null").count() == files
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("schema check")) < 10
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_large_csv_tables_are_written_as_several_files(spark, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 10)
    path = tempfile.mkdtemp(prefix="csv-") + "/rows"
    write_csv(combos(spark, [experiment(i) for i in range(25)]).coalesce(1), path)
    assert len([n for n in os.listdir(path) if n.endswith(".csv")]) == 3
    assert read_csv(spark, path, COMBINATIONS_SCHEMA).count() == 25
