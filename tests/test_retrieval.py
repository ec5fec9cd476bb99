import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from docfacts.operators import index, retrieval


def _chunks(spark, texts, key="doc"):
    rows = [(key, i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "cik_norm string, chunk_id long, text string")


def _queries(spark, rows):
    return spark.createDataFrame(rows, "variable string, query_pos int, query string")


WORKED = ["alpha beta", "alpha gamma gamma", "alpha delta", "alpha beta delta"]


def _doc_hits(spark, queries):
    idx = index.document_index(_chunks(spark, WORKED), "cik_norm")
    qt = retrieval.query_term_counts(_queries(spark, queries), ["variable", "query_pos"])
    return idx, retrieval.document_search(idx, qt, ["variable", "query_pos"], 5)


def test_idf_values(spark):
    idx = index.document_index(_chunks(spark, WORKED), "cik_norm")
    idf = {r.term: r.idf for r in idx.postings.select("term", "idf").distinct().collect()}
    assert idf["alpha"] == 0.0
    assert math.isclose(idf["beta"], 0.510826, abs_tol=1e-6)
    assert math.isclose(idf["gamma"], 0.916291, abs_tol=1e-6)


@pytest.mark.parametrize("query,expected", [
    ("beta", [(0, 1.0), (3, 0.707107)]),
    ("beta zeta", [(0, 0.302522), (3, 0.213915)]),
    ("alpha", []),
    ("beta delta", [(3, 1.0), (0, 0.707107), (2, 0.707107)]),
])
def test_worked_searches(spark, query, expected):
    _, hits = _doc_hits(spark, [("v", 0, query)])
    got = [(r.chunk_id, round(r.score, 6)) for r in hits.orderBy("rank").collect()]
    assert got == expected


def test_first_seen_score_wins_when_merging(spark):
    qs = [("v", 0, "beta zeta"), ("v", 1, "beta")]
    _, per_query = _doc_hits(spark, qs)
    merged = retrieval.merge_variable_hits(per_query, "cik_norm", _queries(spark, qs), 5)
    got = [(r.chunk_id, round(r.score, 6), r.query) for r in merged.orderBy("rank").collect()]
    assert got == [(0, 0.302522, "beta zeta"), (3, 0.213915, "beta zeta")]


def test_hashed_scores_equal_spark_ml(spark, sf0001):
    """Hashed-mode weights reproduce HashingTF + IDF cosine scores to 1e-9."""
    from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
    from docfacts.plans.jobs import _corpus_chunks
    chunks = _corpus_chunks(spark, sf0001)
    idx = index.corpus_index(chunks, ["doc_id"], hashed=True)
    tok = RegexTokenizer(inputCol="text", outputCol="t", pattern="\\W+")
    tf = HashingTF(inputCol="t", outputCol="tf", numFeatures=1 << 18)
    base = tf.transform(tok.transform(chunks))
    model = IDF(inputCol="tf", outputCol="w").fit(base)
    ml = model.transform(base)
    ours = {(r.doc_id, r.chunk_id, r.term): r.weight for r in idx.postings.collect()}
    for r in ml.select("doc_id", "chunk_id", F.unwrap_udt("w").alias("u")).collect():
        for i, v in zip(r.u.indices, r.u.values):
            assert abs(ours[(r.doc_id, r.chunk_id, int(i))] - v) < 1e-9


def test_benchmark_search_matches_brute_force(spark, sf0001):
    from docfacts.functions.text import TOKEN_PATTERN
    import re
    from docfacts.plans.jobs import _corpus_chunks
    chunks = _corpus_chunks(spark, sf0001).toPandas()
    bench = pd.read_parquet(f"{sf0001}/benchmark.parquet")
    tok = lambda s: re.findall(TOKEN_PATTERN, (s or "").lower())
    n = len(chunks)
    docs = [pd.Series(tok(t)).value_counts().to_dict() if tok(t) else {} for t in chunks.text]
    df = {}
    for d in docs:
        for t in d:
            df[t] = df.get(t, 0) + 1
    idf = {t: math.log((n + 1) / (c + 1)) for t, c in df.items()}
    vecs = [{t: c * idf[t] for t, c in d.items()} for d in docs]
    norms = [math.sqrt(sum(v * v for v in d.values())) for d in vecs]
    idx = index.corpus_index(_corpus_chunks(spark, sf0001), ["doc_id"])
    qt = retrieval.query_term_counts(spark.read.parquet(f"{sf0001}/benchmark.parquet"), ["item_id"], "text")
    got = retrieval.corpus_search(idx, qt, ["item_id"], 5).toPandas()
    for item_id, text in zip(bench.item_id, bench.text):
        q = pd.Series(tok(text)).value_counts().to_dict() if tok(text) else {}
        qv = {t: c * idf.get(t, math.log(n + 1)) for t, c in q.items()}
        qn = math.sqrt(sum(v * v for v in qv.values()))
        scores = []
        for i, d in enumerate(vecs):
            dot = sum(w * qv.get(t, 0.0) for t, w in d.items())
            s = dot / (norms[i] * qn) if norms[i] > 0 and qn > 0 else 0.0
            if s > 0:
                scores.append((-round(s, 9), chunks.doc_id[i], chunks.chunk_id[i], s))
        want = sorted(scores)[:5]
        have = got[got.item_id == item_id].sort_values("rank")
        assert list(zip(have.doc_id, have.chunk_id)) == [(w[1], w[2]) for w in want]
        assert np.allclose(have.score, [w[3] for w in want], atol=1e-9)


def test_document_hashed_weights_equal_spark_ml_per_document(spark, sf0001):
    """Per-document hashed weights equal HashingTF + IDF fitted on each document's chunks."""
    from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
    from docfacts.plans.corpus import FilingCorpus
    corpus = FilingCorpus(spark, sf0001)
    chunks = corpus.chunks
    ours = {(r.cik_norm, r.chunk_id, r.term): r.weight
            for r in corpus.document_index(hashed=True).postings.collect()}
    tok = RegexTokenizer(inputCol="text", outputCol="t", pattern="\\W+")
    tf = HashingTF(inputCol="t", outputCol="tf", numFeatures=1 << 18)
    docs = [r.cik_norm for r in chunks.select("cik_norm").distinct().collect()]
    for doc in docs:
        base = tf.transform(tok.transform(chunks.filter(F.col("cik_norm") == doc)))
        ml = IDF(inputCol="tf", outputCol="w").fit(base).transform(base)
        for r in ml.select("chunk_id", F.unwrap_udt("w").alias("u")).collect():
            for i, v in zip(r.u.indices, r.u.values):
                assert abs(ours[(doc, r.chunk_id, int(i))] - v) < 1e-9


def test_scans_of_few_terms_skip_the_others(spark, sf0001, monkeypatch):
    from docfacts.plans.jobs import _corpus_chunks
    idx = index.corpus_index(_corpus_chunks(spark, sf0001), ["doc_id"])
    text = spark.read.parquet(f"{sf0001}/benchmark.parquet").first().text
    qt = retrieval.query_term_counts(spark.createDataFrame([(1, text), (2, "no_such_term")], "q long, text string"), ["q"], "text")
    few = retrieval.corpus_search(idx, qt, ["q"])
    scans = [line for line in few._jdf.queryExecution().toString().split("\n") if "unit" in line and "PushedFilters" in line]
    assert scans and all("Or(" in line.split("PushedFilters")[1] for line in scans)
    monkeypatch.setattr(retrieval, "PUSHED_TERMS", 0)
    rounded = lambda df: sorted((*r[:4], round(r.score, 9)) for r in df.collect())
    assert rounded(few) == rounded(retrieval.corpus_search(idx, qt, ["q"])) and few.count() == 5


def test_weights_do_not_depend_on_what_is_broadcast(spark, sf0001, monkeypatch):
    counts = spark.createDataFrame([(i, f"t{k}") for i in range(60) for k in range(12) if i % (k + 1) == 0], "doc int, term string")
    terms = counts.groupBy("term").agg(F.count("*").alias("df"))
    want = sorted(map(tuple, counts.join(terms, "term").select("doc", "term", "df").collect()))
    for most in (1 << 17, 3, 1):
        monkeypatch.setattr(index, "COMMON_TERMS", most)
        assert sorted(map(tuple, index.with_idf(counts, terms).select("doc", "term", "df").collect())) == want


def test_longer_tables_are_indexed_in_more_partitions_not_larger_ones(spark, monkeypatch):
    chunks = spark.createDataFrame([(f"d{i}", 0, f"common word{i} " * 20) for i in range(60)],
                                   "cik_norm string, chunk_id long, text string")
    whole = {(r.cik_norm, r.term): r.norm for r in index.document_index(chunks, "cik_norm").postings.collect()}
    monkeypatch.setattr(index, "PARTITION_CHARS", 250)
    postings = index.document_index(chunks, "cik_norm").postings
    assert {(r.cik_norm, r.term): r.norm for r in postings.collect()} == whole
    assert postings.select(F.spark_partition_id()).distinct().count() > 8
    assert index.corpus_index(chunks, ["cik_norm"]).buckets > 8
