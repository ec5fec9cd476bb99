"""Growing tables against the same job over everything at once."""

from pathlib import Path

from pyspark.sql import functions as F

from docfacts.operators import documents, extraction, retrieval
from docfacts.operators.growing_index import GrowingIndex
from docfacts.plans import growth, jobs
from docfacts.sources.tables import Tables


def hits(rows):
    return {(r.item_id, r["rank"]): (r.doc_id, r.chunk_id, round(r.score, 9)) for r in rows}


def files(index):
    return {str(p): p.stat().st_mtime_ns for s in index.segments() for p in Path(s.path).rglob("*") if p.is_file()}


def test_batches_rank_like_a_fresh_index(spark, sf0001, tmp_path):
    path = str(tmp_path / "index")
    rows = growth.search_growing_corpus(spark, sf0001, path).collect()
    fresh = hits(jobs.benchmark_chunk_search(spark, sf0001).collect())
    assert hits(r for r in rows if r.batch == 3) == fresh and {r.batch for r in rows} == {1, 2, 3}

    # Two of the three batches at once give the hits of the second batch.
    t, other = Tables(spark, sf0001), GrowingIndex(spark, str(tmp_path / "other"), "doc_id")
    qterms = retrieval.query_term_counts(t.benchmark, ["item_id"], "text")
    other.add(t.documents.filter("pmod(doc_id, 3) < 2"))
    before = files(other)
    assert hits(other.search(qterms, ["item_id"]).collect()) == hits(r for r in rows if r.batch == 2)

    # A repeated delivery adds nothing, and new documents leave stored files as they are.
    other.add(t.documents.filter("pmod(doc_id, 3) = 1"))
    assert files(other) == before
    other.add(t.documents)
    assert len(other.segments()) == 2 and before.items() < files(other).items()
    assert hits(other.search(qterms, ["item_id"]).collect()) == fresh


def test_changes_add_up_to_the_figures_of_all_filings(spark, odd, tmp_path):
    t, path = Tables(spark, odd), str(tmp_path / "figures")
    changes = growth.refresh_filer_facts(spark, odd, path).collect()
    figures, key = {}, lambda r: (r.cik_norm, r.variable, r.obs_year)
    for n in (1, 2, 3):
        # What all filings so far give at once.
        splits = ["test", "validation", "train"][:n]
        docs = documents.corpus_documents(t.filings.filter(F.col("split").isin(splits)))
        want = {key(r): r.value for r in extraction.year_series_facts(docs, t.variable_specs).collect()}
        rows = [r for r in changes if r.batch == n]
        assert {key(r): (r.old_value, r.new_value) for r in rows} == {
            k: (figures.get(k), want.get(k)) for k in figures.keys() | want.keys() if figures.get(k) != want.get(k)}
        assert len({key(r) for r in rows}) == len(rows)
        figures = want
    store = growth.FilerFigures(spark, path, t.variable_specs)
    assert figures and store.apply("again", t.filings.filter("split = 'validation'")).count() == 0
    assert {key(r): r.value for r in store.current().collect()} == figures
