"""Per-document retrieval checked against a direct pandas computation."""

import math
import re

import pandas as pd

from docfacts.functions.text import TOKEN_PATTERN
from docfacts.plans.corpus import FilingRetrieval


def _tokens(s):
    return re.findall(TOKEN_PATTERN, (s or "").lower())


def _brute_force_hits(chunks: pd.DataFrame, queries: pd.DataFrame) -> set:
    out = set()
    for doc, g in chunks.groupby("cik_norm"):
        g = g.sort_values("chunk_id")
        n = len(g)
        counts = [pd.Series(_tokens(t), dtype=object).value_counts().to_dict() for t in g.text]
        df = {}
        for c in counts:
            for t in c:
                df[t] = df.get(t, 0) + 1
        idf = {t: math.log((n + 1) / (d + 1)) for t, d in df.items()}
        vecs = [{t: c * idf[t] for t, c in cs.items()} for cs in counts]
        norms = [math.sqrt(sum(w * w for w in v.values())) for v in vecs]
        for var, qg in queries.groupby("variable"):
            listed = []
            for _, q in qg.sort_values("query_pos").iterrows():
                if q.query is None:
                    continue
                qc = pd.Series(_tokens(q.query), dtype=object).value_counts().to_dict()
                qv = {t: c * idf.get(t, math.log(n + 1)) for t, c in qc.items()}
                qn = math.sqrt(sum(w * w for w in qv.values()))
                scored = []
                for cid, v, nm in zip(g.chunk_id, vecs, norms):
                    dot = sum(w * qv.get(t, 0.0) for t, w in v.items())
                    s = dot / (nm * qn) if nm > 0 and qn > 0 else 0.0
                    if s > 0:
                        scored.append((-round(s, 9), cid, s))
                for rank, (_, cid, s) in enumerate(sorted(scored)[:5], 1):
                    listed.append((q.query_pos, rank, cid, s, q.query))
            seen, merged = set(), []
            for qp, rank, cid, s, text in listed:
                if cid not in seen:
                    seen.add(cid)
                    merged.append((-round(s, 9), qp, rank, cid, s, text))
            for r, m in enumerate(sorted(merged)[:10], 1):
                out.add((doc, var, r, m[3], round(m[4], 9), m[5], m[1]))
    return out


def test_retrieve_variable_hits_matches_brute_force(spark, sf001):
    r = FilingRetrieval(spark, sf001)
    got = {(x.cik_norm, x.variable, x.rank, x.chunk_id, round(x.score, 9), x.query, x.query_pos)
           for x in r.hits.collect()}
    chunks = r.chunks.select("cik_norm", "chunk_id", "text").toPandas()
    queries = r.variable_queries.toPandas()
    assert got == _brute_force_hits(chunks, queries)
