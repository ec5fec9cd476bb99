"""Index, approximation and consistency properties of jobs without reference SQL."""

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from docfacts.functions.text import TOKEN_PATTERN
from docfacts.operators import replies
from docfacts.plans import jobs
from docfacts.plans.corpus import FilingRetrieval
from docfacts.sources.tables import Tables


def _tokens(s):
    return re.findall(TOKEN_PATTERN, (s or "").lower())


def test_index_filing_chunks_brute_force(spark, sf001):
    r = FilingRetrieval(spark, sf001)
    chunks = r.chunks.select("cik_norm", "chunk_id", "text").toPandas()
    want = {}
    for doc, g in chunks.groupby("cik_norm"):
        n = len(g)
        counts = {cid: Counter(_tokens(t)) for cid, t in zip(g.chunk_id, g.text)}
        df = Counter(t for c in counts.values() for t in c)
        for cid, c in counts.items():
            w = {t: k * math.log((n + 1) / (df[t] + 1)) for t, k in c.items()}
            norm = math.sqrt(sum(v * v for v in w.values()))
            for t, k in c.items():
                want[(doc, cid, t)] = (k, round(w[t], 9), round(norm, 9))
    got = {(x.cik_norm, x.chunk_id, x.term): (x.tf, round(x.weight, 9), round(x.norm, 9))
           for x in jobs.index_filing_chunks(spark, sf001).collect()}
    assert got == want


def test_corpus_idf_brute_force(spark, sf0001):
    chunks = jobs.chunk_corpus_documents(spark, sf0001).toPandas()
    n = len(chunks)
    df = Counter(t for text in chunks.text for t in set(_tokens(text)))
    got = {x.term: (x.df, x.n_chunks, round(x.idf, 9)) for x in jobs.corpus_idf(spark, sf0001).collect()}
    assert got == {t: (d, n, round(math.log((n + 1) / (d + 1)), 9)) for t, d in df.items()}


def test_approx_distinct_terms_within_bound(spark, sf001):
    from docfacts.operators import documents
    docs = documents.corpus_documents(Tables(spark, sf001).filings).filter(F.col("status") == "ok").collect()
    exact = {}
    for d in docs:
        exact.setdefault(d.doc_year, [0, set()])
        exact[d.doc_year][0] += 1
        exact[d.doc_year][1].update(_tokens(d.text))
    for x in jobs.approx_distinct_terms(spark, sf001).collect():
        n, terms = exact[x.doc_year]
        assert x.documents == n
        assert abs(x.distinct_terms - len(terms)) <= 0.05 * len(terms)


def _rank_ok(values, got, q):
    s = sorted(values)
    n = len(s)
    target = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return any(abs(r - target) <= max(1, 0.01 * n) for r in ranks)


def test_approx_score_quantiles_within_bound(spark, sf001):
    hits = FilingRetrieval(spark, sf001).hits.select("variable", "score").toPandas()
    for x in jobs.approx_score_quantiles(spark, sf001).collect():
        vals = hits[hits.variable == x.variable].score.tolist()
        assert x.hits == len(vals)
        for q, v in ((0.5, x.p50), (0.9, x.p90), (0.99, x.p99)):
            assert _rank_ok(vals, v, q)


def test_append_index_equals_full_index(spark, sf001):
    added = jobs.append_document_index(spark, sf001)
    keys = [r.cik_norm for r in added.select("cik_norm").distinct().collect()]
    assert keys
    full = jobs.index_filing_chunks(spark, sf001).filter(F.col("cik_norm").isin(keys))
    rnd = lambda df: sorted((r.cik_norm, r.chunk_id, r.term, r.tf, round(r.weight, 9), round(r.norm, 9))
                            for r in df.collect())
    assert rnd(added) == rnd(full)


def test_year_filter_only_removes_candidates(spark, sf001):
    r = FilingRetrieval(spark, sf001)
    by_year = jobs._corpus_query_search(spark, sf001, candidates=F.col("doc_year") == 2006, r=r).collect()
    years = {x.cik_norm: x.doc_year for x in r.documents.select("cik_norm", "doc_year").collect()}
    assert all(years[x.cik_norm] == 2006 for x in by_year)
    full = jobs._corpus_query_search(spark, sf001, r=r)
    top = {(x.variable, x.query_pos, x.cik_norm, x.chunk_id): round(x.score, 9) for x in full.collect()}
    for x in by_year:
        key = (x.variable, x.query_pos, x.cik_norm, x.chunk_id)
        if key in top:
            assert top[key] == round(x.score, 9)


def test_contexts_follow_hits(spark, sf001):
    r = FilingRetrieval(spark, sf001)
    text = {(c.cik_norm, c.chunk_id): c.text for c in r.chunks.collect()}
    hits = {}
    for h in r.hits.collect():
        hits.setdefault((h.cik_norm, h.variable), []).append((h.rank, h.chunk_id))
    for t in r.task_contexts.collect():
        best = [cid for _, cid in sorted(hits.get((t.cik_norm, t.variable), []))[:2]]
        assert t.ids == best
        assert t.context == "\n".join(f"Part {cid}: {text[(t.cik_norm, cid)]}" for cid in best)


def test_hourly_stream_equals_batch(spark, sf001):
    got = jobs.reply_health_hourly(spark, sf001).collect()
    want = replies.hourly_health(replies.classified(Tables(spark, sf001).model_replies)).collect()
    key = lambda rows: sorted((r.window_start, r.calls, r.transport_errors, r.bad_replies, r.ok,
                               None if r.mean_latency_s is None else round(r.mean_latency_s, 6)) for r in rows)
    assert key(got) == key(want)
