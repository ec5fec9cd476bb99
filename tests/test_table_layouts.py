"""Streams and stores over tables kept as single files or as folders of part files."""

import json
import time

import pytest
from pyspark.sql import functions as F

from docfacts.operators import documents, evaluation, replies
from docfacts.functions import text
from docfacts.plans import jobs
from docfacts.sources.tables import FILINGS, Tables
from docfacts.streaming import jobs as streams


@pytest.fixture(scope="module")
def as_folders(spark, sf0001, tmp_path_factory):
    """The tables with every table a folder of three part files."""
    root = tmp_path_factory.mktemp("folders")
    for name in ("model_replies", "extracted_values", "filings", "filing_requests", "annotations", "variable_specs"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def rows(df):
    return sorted(map(repr, df.collect()))


def test_streams_read_table_folders(spark, as_folders):
    t = Tables(spark, as_folders)
    assert rows(jobs.stream_parse_replies(spark, as_folders)) == rows(replies.replay(t.model_replies).drop("model"))
    assert jobs.reply_health_hourly(spark, as_folders).agg(F.sum("calls")).first()[0] == t.model_replies.select(
        "reply_id").distinct().count()
    key = ["cik", "file_name", "obs_year", "variable"]
    assert jobs.stream_extraction_upsert(spark, as_folders).count() == t.extracted_values.select(*key).distinct().count()
    assert rows(jobs.stream_document_ingest(spark, as_folders)) == rows(documents.corpus_documents(t.filings))
    assert jobs.daily_accuracy_stream(spark, as_folders).agg(F.sum("total")).first()[0] == t.extracted_values.distinct().count()


def test_store_appends_only_new_filers(spark, as_folders):
    first = rows(jobs.build_document_store(spark, as_folders))
    files = {f for f in jobs.build_document_store(spark, as_folders).inputFiles()}
    assert rows(jobs.build_document_store(spark, as_folders)) == first
    assert set(jobs.build_document_store(spark, as_folders).inputFiles()) == files


def test_merging_runs_one_after_another(spark, as_folders, tmp_path):
    key = ["cik", "file_name", "obs_year", "variable"]
    all_runs = Tables(spark, as_folders).extracted_values
    half = all_runs.filter(F.col("run_id") % 2 == 0)
    pick = lambda df: rows(df.select(*key, "run_at", "run_id"))
    jobs.merge_extractions(half, key, f"{tmp_path}/t")
    merged = pick(jobs.merge_extractions(all_runs, key, f"{tmp_path}/t"))
    stored = spark.read.parquet(f"{tmp_path}/t").count()
    assert merged == pick(evaluation.latest_extractions(all_runs, key))
    assert pick(jobs.merge_extractions(half, key, f"{tmp_path}/t")) == merged
    assert spark.read.parquet(f"{tmp_path}/t").count() == stored


def test_long_values_are_compared(spark):
    labels = json.dumps([f"label {i}" for i in range(10_000)])
    data = [(json.dumps("x" * 100_000), "1", "numeric"), (labels, labels, "categorical"), ("[" + '"a",' * 9999 + "1]", labels, "categorical")]
    df = spark.createDataFrame(data, "e string, g string, t string")
    got = [r.c for r in df.select(evaluation.compare(F.col("e"), F.col("g"), F.col("t")).alias("c")).collect()]
    assert [(r.match, r.error) for r in got] == [(False, "invalid_value"), (True, None), (False, "invalid_value")]


def test_strip_is_linear_and_keeps_inner_spaces(spark):
    df = spark.createDataFrame([("　\x1ca" + " " * 1_000_000 + "b \n",)], "t string")
    df.select(text.strip(F.lit("warm"))).collect()
    began = time.time()
    assert df.select(F.length(text.strip(F.col("t")))).first()[0] == 1_000_002
    assert time.time() - began < 5


def test_billions_are_exact(spark):
    df = spark.createDataFrame([("$1.2345678 billion",), ("$(1,495.5) million",)], "a string")
    assert [str(r[0]) for r in df.select(text.amount_millions(F.col("a"))).collect()] == ["1234.567800", "-1495.500000"]


def test_history_keeps_rows_that_differ_in_section_only(spark):
    blank = {f: None for f in FILINGS.fieldNames()}
    base = blank | {"file_name": "7_10-K_2006_1.htm", "cik": "7", "split": "train", "year": "2006"}
    data = [base | {"section_1": "same"}, base | {"section_1a": "same"}, base | {"section_1a": "same"}]
    history = documents.filer_filing_history(spark.createDataFrame(data, FILINGS)).collect()
    assert [(r.pick_rank, r.picked) for r in history] == [(1, True), (1, True)]


def test_reports_keep_spaces_and_order(spark, tmp_path):
    from docfacts.sources import reports
    data = [(" b ", 2006, "v", ' "x" ', None, True), ("a", 2005, "w", "1", " 1", False), ("a", 2005, "v", "1", "1", True)]
    flat = spark.createDataFrame(data, reports.CSV_REPORT).repartition(3)
    reports.write_csv_report(flat, f"{tmp_path}/csv")
    specs = spark.createDataFrame([("w", 1), ("v", 2)], "variable string, var_pos int")
    back = evaluation.in_report_order(reports.read_csv_report(spark, f"{tmp_path}/csv"), specs).collect()
    assert [tuple(r) for r in back] == [data[0], data[1], data[2]]


def test_run_record_of_nothing(spark):
    none = spark.createDataFrame([], "obs_year int, match boolean")
    r = evaluation.run_record(none).first()
    assert (r.years, r.total, r.matches, r.accuracy) == ([], 0, 0, 0.0)
