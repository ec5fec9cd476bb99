import pytest

from docfacts.plans import jobs, oracles
from oracle import assert_same

JOBS = ["build_document_store", "first_filing_per_filer", "validate_filings", "duplicate_filings",
        "section_length_profile", "filer_filing_history", "filer_request_activity"]


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, sf001, odd, name):
    for root in (sf001, odd):
        assert_same(getattr(jobs, name)(spark, root), root, getattr(oracles, name.upper() + "_SQL"))


def test_store_rerun_appends_nothing(spark, sf001):
    from docfacts.plans.corpus import build_document_store
    from docfacts.session import fresh_dir
    from docfacts.sources.tables import Tables
    t = Tables(spark, sf001)
    path = fresh_dir(spark, "store-test")
    first = build_document_store(t.filings, t.filing_requests, path).count()
    build_document_store(t.filings, t.filing_requests, path)
    assert spark.read.parquet(path).count() == first


def test_stored_chunks_are_read_without_a_join(spark, sf001, capsys):
    from docfacts.plans.corpus import FilingCorpus
    chunks = FilingCorpus(spark, sf001, size=1500, overlap=150).chunks
    chunks.explain()
    assert "Join" not in capsys.readouterr().out and chunks.count()


def test_only_rows_with_wanted_keys_stay(spark):
    from docfacts.sources.stores import only_keys
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, n int")
    wanted = lambda *keys: spark.createDataFrame([(k,) for k in keys], "k string")
    kept = lambda rows, *keys: sorted(r.n for r in only_keys(rows, wanted(*keys), ["k"]).collect())
    assert kept(rows, "a", "a", "c") == [1, 2]
    assert kept(rows, "a", "b", None) == [1, 2, 3]
    assert kept(rows.filter("k = 'a'"), "a", "a", "b") == [1, 2]
    assert kept(rows) == []
