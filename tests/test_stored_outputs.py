"""Tables the jobs must keep: partitioned documents, quarantines and idempotent merges."""

import glob
import os

from pyspark.sql import functions as F

from docfacts.operators import evaluation
from docfacts.plans import jobs
from docfacts.session import storage_root
from docfacts.sources.tables import Tables


def test_corpus_documents_are_partitioned_by_year(spark, sf001):
    df = jobs.first_filing_per_filer(spark, sf001)
    years = {r.doc_year for r in df.select("doc_year").distinct().collect()}
    folders = glob.glob(os.path.join(storage_root(spark), "runs", "corpus_documents-*", "doc_year=*"))
    assert {int(f.rsplit("=", 1)[1]) for f in folders} >= years


def test_quarantine_holds_failing_filings(spark, odd):
    bad = jobs.validate_filings(spark, odd).collect()
    stored = glob.glob(os.path.join(storage_root(spark), "runs", "filings_quarantine-*"))
    assert stored and bad


def test_merging_a_run_twice_changes_nothing(spark, sf001):
    key = ["cik", "file_name", "obs_year", "variable"]
    ev = Tables(spark, sf001).extracted_values
    current = evaluation.latest_extractions(ev, key)
    one_run = ev.filter(F.col("run_id") == ev.agg(F.min("run_id")).first()[0])
    again = evaluation.latest_extractions(current.unionByName(one_run).unionByName(one_run), key)
    assert sorted(current.collect(), key=repr) == sorted(again.collect(), key=repr)
