"""Jobs rebuilt directly in Python from their inputs."""

from collections import Counter

import pyarrow.parquet as pq

from docfacts.functions.replies import FENCE, classify
from docfacts.operators import index
from docfacts.plans import jobs
from docfacts.plans.corpus import FilingRetrieval


def _distinct_replies(root):
    seen = {}
    for r in pq.read_table(f"{root}/model_replies.parquet").to_pylist():
        seen.setdefault(r["reply_id"], r)
    return seen


def test_validate_and_format_mix(spark, odd):
    rows = _distinct_replies(odd)
    got = {x.reply_id: (x.outcome, x.fenced, x.value_json, x.source_text)
           for x in jobs.validate_model_replies(spark, odd).collect()}
    want = {k: classify(r["raw_reply"], r["error"])[:4] for k, r in rows.items()}
    assert got == want
    forms = Counter()
    per_model = Counter()
    for k, r in rows.items():
        outcome, _, _, _, top = classify(r["raw_reply"], r["error"])
        form = ("transport_error" if outcome == "transport_error" else "fenced" if FENCE in r["raw_reply"]
                else "array" if top == "array" else outcome)
        forms[(r["model"], form)] += 1
        per_model[r["model"]] += 1
    mix = {(x.model, x.form): (x.replies, round(x.share, 9)) for x in jobs.reply_format_mix(spark, odd).collect()}
    assert mix == {k: (v, round(v / per_model[k[0]], 9)) for k, v in forms.items()}


def _fill(template, context, anchor, year):
    parts = template.split("%s")
    n = len(parts) - 1
    fills = [context, anchor, year] if n == 3 else [context, year][:n]
    out = parts[0]
    for i in range(n):
        out += (fills[i] if i < len(fills) else "") + parts[i + 1]
    return out


def test_prompts_from_contexts_and_templates(spark, sf001):
    r = FilingRetrieval(spark, sf001)
    specs = {s.variable: s for s in r.specs.collect()}
    ctx = {(t.request_id, t.obs_year, t.variable): t for t in r.task_contexts.collect()}
    prompts = jobs.render_prompts(spark, sf001).collect()
    assert len(prompts) == len(ctx)
    for p in prompts:
        t = ctx[(p.request_id, p.obs_year, p.variable)]
        s = specs[p.variable]
        kind = "segments" if s.mode == "segments" else "fas" if "fas" in s.mode.lower() else "hedging"
        assert p.kind == kind and p.system_prompt == s.system_template
        assert p.user_prompt == _fill(s.user_template, t.context, s.anchor, str(p.obs_year))
    shared = Counter((p.system_prompt, p.user_prompt) for p in prompts)
    first = {}
    for p in prompts:
        k = (p.system_prompt, p.user_prompt)
        first[k] = min(first.get(k, p.request_id), p.request_id)
    got = {(d.system_prompt, d.user_prompt): (d.tasks, d.first_request_id)
           for d in jobs.distinct_prompts(spark, sf001).collect()}
    assert got == {k: (v, first[k]) for k, v in shared.items()}


def test_summary_and_overlap_from_hits(spark, sf001):
    r = FilingRetrieval(spark, sf001)
    hits = r.hits.collect()
    per = {}
    for h in hits:
        per.setdefault((h.cik_norm, h.variable), []).append(h.score)
    docs = [d.cik_norm for d in r.documents.select("cik_norm").collect()]
    variables = [v.variable for v in r.variables.select("variable").collect()]
    want = {(d, v): (len(per.get((d, v), [])), max(per.get((d, v), [0.0]))) for d in docs for v in variables}
    got = {(x.cik_norm, x.variable): (x.hits, x.top_score) for x in jobs.retrieval_summary(spark, sf001).collect()}
    assert got == want
    lists = r.query_hits().collect()
    seen = {}
    for h in lists:
        seen.setdefault((h.cik_norm, h.variable), Counter())[h.chunk_id] += 1
    overlap = {k: (len(c), sum(c.values()), sum(1 for v in c.values() if v >= 2)) for k, c in seen.items()}
    got = {(x.cik_norm, x.variable): (x.distinct_chunks, x.listed, x.shared)
           for x in jobs.query_hit_overlap(spark, sf001).collect()}
    assert got == overlap


def test_hashing_buckets(spark):
    df = spark.createDataFrame([(1, ["fas", "capital", "markets", "2006", "segments", "fas"])],
                               "k int, t array<string>")
    got = {(r.term, r.tf) for r in index.hashed_counts(df, "t", ["k"]).collect()}
    assert got == {(82407, 2), (221709, 1), (149865, 1), (90957, 1), (1891, 1)}
