"""Jobs about whole runs, against plain Python over the same tables or their own laws."""

import json
import re
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest

from docfacts.operators import documents, retrieval, tracing
from docfacts.plans import jobs, runs
from docfacts.plans.corpus import FilingRetrieval
from docfacts.sources.tables import Tables

AMOUNT = re.compile(r"\$\(?([0-9][0-9,]*(?:\.[0-9]+)?)\)?\s+(million|billion)")
TASK = ("cik_norm", "obs_year", "variable")


def key_of(row, names=TASK):
    return tuple(row[n] for n in names)


def stated(text, anchor):
    """(year, amount) pairs of the sentences that list as many years as amounts around the anchor."""
    for sentence in re.split(r"\n|\.\s", text):
        before, at, after = sentence.partition(anchor)
        years = re.findall(r"\b[0-9]{4}\b", before)
        amounts = [(m[0], Decimal(m[1].replace(",", "")) * (1000 if m[2] == "billion" else 1)) for m in AMOUNT.finditer(after)]
        if at and years and len(years) == len(amounts):
            for year, (raw, value) in zip(years, amounts):
                yield int(year), -value if raw.startswith("$(") else value


@pytest.fixture(scope="module")
def anchors(spark, odd):
    return {r.variable: r.anchor for r in Tables(spark, odd).variable_specs.collect()
            if r.var_type == "numeric" and r.anchor is not None}


def test_fact_history_takes_the_newest_filing(spark, odd, anchors):
    best = {}
    for d in documents.filing_documents(Tables(spark, odd).filings).collect():
        for variable, anchor in anchors.items():
            seen = set()
            for year, value in stated(d.text, anchor) if d.cik_norm else ():
                key, rank = (d.cik_norm, year, variable), (d.doc_year, d.file_name)
                if year not in seen and (key not in best or rank > best[key][0]):
                    best[key] = rank, value
                seen.add(year)
    want = {}
    for (cik, year, variable), (rank, value) in best.items():
        prev = best.get((cik, year - 1, variable))
        want[cik, year, variable] = (value, prev and value - prev[1], *rank)
    got = {key_of(r): (r.value, r.change, r.doc_year, r.file_name) for r in jobs.filer_fact_history(spark, odd).collect()}
    assert got == want and got


def test_continued_run_reuses_what_is_stored(spark, odd):
    values = {key_of(r): r.value_json for r in jobs.extract_facts_by_rules(spark, odd).collect()}
    cut = datetime(2026, 4, 1)
    early = {r.request_id: r.target_cik for r in Tables(spark, odd).filing_requests.collect() if r.requested_at < cut}
    filers = {c.lstrip("0") for c in early.values() if c}
    tasks = [(r.request_id, key_of(r)) for r in jobs.plan_extraction_tasks(spark, odd).collect()]
    stored = {k for request, k in tasks if request in early}
    want = {k: (k[0] in filers, k in stored, values[k]) for request, k in tasks if request not in early}
    rows = runs.continue_extraction_run(spark, odd).collect()
    assert {key_of(r): (r.document_reused, r.value_reused, r.value_json) for r in rows} == want
    assert len(rows) == len(want) and len({w[:2] for w in want.values()}) > 1


def test_a_repeated_run_adds_nothing(spark, sf0001, tmp_path):
    def run():
        requests = Tables(spark, sf0001).filing_requests
        return sorted(map(tuple, runs.ContinuedRun(spark, sf0001, str(tmp_path), "same", requests).values().collect()), key=repr)
    first = run()
    stored = spark.read.parquet(f"{tmp_path}/values").count()
    assert run() == first and spark.read.parquet(f"{tmp_path}/values").count() == stored > 0


def test_prepared_requests_cover_unanswered_tasks_once(spark, odd):
    answered = {(r.file_name, r.obs_year, r.variable) for r in jobs.replay_model_replies(spark, odd).collect() if r.value_json is not None}
    files = {r.cik_norm: r.file_name for r in jobs.build_document_store(spark, odd).select("cik_norm", "file_name").collect()}
    names = {(r.request_id, r.obs_year, r.variable): (files[r.cik_norm], r.obs_year, r.variable)
             for r in jobs.plan_extraction_tasks(spark, odd).collect()}
    groups = defaultdict(list)
    for r in jobs.render_prompts(spark, odd).collect():
        groups[r.system_prompt, r.user_prompt].append((r.request_id, r.obs_year, r.variable))
    want = {p: sorted(t) for p, t in groups.items() if not any(names[x] in answered for x in t)}
    got = runs.prepare_model_run(spark, odd).collect()
    assert {(r.system_prompt, r.user_prompt): [tuple(t) for t in r.tasks] for r in got} == want
    assert len(got) == len(want) < len(groups) and {(r.model, r.temperature) for r in got} == {("llama-3.1-8b-instant", 0.0)}


def test_both_routes_answer_the_same_tasks(spark, odd):
    totals = defaultdict(dict)
    for r in runs.extraction_run_accuracy(spark, odd).collect():
        totals[r.corpus, r.variable][r.route] = r.total
        assert r.accuracy == r.matches / r.total
    assert totals and all(t["rules"] == t["model"] for t in totals.values())
    logged = {(r.file_name, r.obs_year, r.variable) for r in Tables(spark, odd).model_replies.collect()}
    files = {r.cik_norm: r.file_name for r in jobs.build_document_store(spark, odd).select("cik_norm", "file_name").collect()}
    tasks = [t for t in jobs.plan_extraction_tasks(spark, odd).collect() if (files[t.cik_norm], t.obs_year, t.variable) in logged]
    assert sum(t["rules"] for (corpus, _), t in totals.items() if corpus == "anchored") == len(tasks)


def test_truth_sources_state_the_value(spark, anchors, odd):
    variable, anchor = next(iter(anchors.items()))
    specs = Tables(spark, odd).variable_specs
    labels = next(r.variable for r in specs.collect() if r.var_type == "categorical")
    # Made-up filing text.
    texts = [f"In 2004 and 2005 the {anchor} were $(10) million and $1.5 billion.", "Retail, ENERGY and Water",
             f"In 2004 the {anchor} was $(10.05) million", f"the {anchor} was $10 million", "retail only"]
    chunks = spark.createDataFrame([("a", i, t) for i, t in enumerate(texts)], "file string, chunk_id long, text string")
    truth = [("a", 2004, variable, "-10", [0, 2]), ("a", 2005, variable, '"1500"', [0]), ("a", 2003, variable, "10", []),
             ("b", 2004, variable, "-10", []), ("a", 2004, labels, '[" retail", "Energy"]', [1]), ("a", 2005, labels, "[]", []),
             ("a", 2003, labels, '["RETAIL "]', [1, 4]), ("a", 2002, labels, "null", []), ("a", 2004, "unheard_of", "-10", [])]
    rows = spark.createDataFrame([t[:4] for t in truth], "file string, obs_year int, variable string, value_json string")
    got = {(r.file, r.obs_year, r.variable): r.source_chunk_ids for r in tracing.truth_sources(chunks, rows, specs, "file").collect()}
    assert got == {t[:3]: t[4] for t in truth}


def test_located_sources_keep_every_truth_row(spark, odd, anchors):
    rows = runs.locate_truth_sources(spark, odd).collect()
    truth = {(r.file_name, r.obs_year, r.variable): r.value_json for r in jobs.ingest_truth_sets(spark, odd).collect()}
    assert {(r.file_name, r.obs_year, r.variable): r.value_json for r in rows} == truth and len(rows) == len(truth)
    assert any(r.source_chunk_ids for r in rows if r.variable in anchors)


def test_lost_answers_agree_with_the_scores(spark, odd):
    rows = runs.trace_lost_answers(spark, odd).collect()
    assert rows and len({key_of(r) for r in rows}) == len(rows)
    assert {r.stage for r in rows} <= {"correct", "not_stated", "not_retrieved", "misread"}
    values = {key_of(r): r.value_json for r in jobs.extract_facts_by_rules(spark, odd).collect()}
    assert all(values[key_of(r)] == r.extracted and json.loads(r.expected) is not None for r in rows)
    correct = {key_of(r) for r in rows if r.stage == "correct"}
    tasks = [key_of(r) for r in jobs.plan_extraction_tasks(spark, odd).collect()]
    assert sum(t in correct for t in tasks) == sum(r.matches for r in jobs.score_rule_extractions(spark, odd).collect())


def test_passage_copies(spark, sf0001):
    t = Tables(spark, sf0001)
    docs = {r.doc_id: r.text or "" for r in t.documents.collect()}
    extra = [(10**6, "  "), (10**6 + 1, None), (10**6 + 2, next(x for x in docs.values() if len(x) > 60)[3:50]),
             (10**6 + 3, "e"), (10**6 + 4, "no such words anywhere at all")]
    passages = t.benchmark.unionByName(spark.createDataFrame(extra, "item_id long, text string"))
    want = {(p.item_id, d) for p in passages.collect() if p.text and p.text.strip() for d, x in docs.items() if p.text in x}
    got = [tuple(r) for r in retrieval.passage_copies(passages, t.documents).collect()]
    assert set(got) == want and len(got) == len(want)


def test_self_retrieval_counts_found_copies(spark, sf0001):
    t = Tables(spark, sf0001)
    docs, items = {r.doc_id: r.text or "" for r in t.documents.collect()}, t.benchmark.collect()
    top = {r.item_id: r.doc_id for r in jobs.benchmark_chunk_search(spark, sf0001).collect() if r["rank"] == 1}
    copied = [p for p in items if p.text and p.text.strip() and any(p.text in x for x in docs.values())]
    found = sum(p.text in docs.get(top.get(p.item_id), "") for p in copied)
    assert tuple(jobs.benchmark_self_retrieval(spark, sf0001).first()) == (
        len(items), len(copied), found, found / len(copied) if copied else 0.0)


def test_schedule_serves_requests_in_turn(spark, odd):
    asked = {r.request_id: r.requested_at for r in Tables(spark, odd).filing_requests.collect()}
    prompts = [[tuple(t) for t in r.tasks] for r in runs.prepare_model_run(spark, odd).collect()]
    first = sorted(prompts, key=lambda tasks: min((asked[t[0]], *t) for t in tasks))
    want = {r.request_id: (0, None) for r in jobs.plan_extraction_tasks(spark, odd).select("request_id").distinct().collect()}
    for place, tasks in enumerate(first):
        for request in {t[0] for t in tasks}:
            want[request] = (want[request][0] + 1, 10 * place)
    got = runs.schedule_model_run(spark, odd).collect()
    assert {r.request_id: (r.prompts, r.last_call_s) for r in got} == want and len(got) == len(want)
    assert max(s for _, s in want.values() if s is not None) == 10 * (len(prompts) - 1)


def good_replies(table):
    """Per task the good replies in order, read by the single-reply parser."""
    from docfacts.functions.replies import classify
    found = defaultdict(set)
    for r in table.collect():
        outcome, _, value, _, _ = classify(r.raw_reply, r.error)
        if outcome == "ok":
            found[r.file_name, r.obs_year, r.variable].add((r.sent_at, r.reply_id, value))
    return {k: [v[2] for v in sorted(s, key=lambda v: v[:2])] for k, s in found.items()}


def test_the_model_answers_what_the_rules_leave_open(spark, odd):
    r = FilingRetrieval(spark, odd, prefix="prose_")
    said, want = good_replies(r.tables.model_replies), {}
    for x in r.rule_extractions.collect():
        replied = said.get((x.file_name, x.obs_year, x.variable))
        want[x.request_id, x.obs_year, x.variable] = (
            ("rules", x.value_json) if x.value_json not in (None, "[]") else
            ("open", None) if replied is None else ("model", None if replied[0] in (None, "null") else replied[0]))
    rows = runs.combined_extraction_run(spark, odd).collect()
    assert {(x.request_id, x.obs_year, x.variable): (x.route, x.value_json) for x in rows} == want and len(rows) == len(want)
    assert {route for route, _ in want.values()} >= {"model", "open"}


def number(text):
    """The figure a JSON text gives: a number, or a string that holds a plain one."""
    try:
        v = json.loads(text or "null")
    except ValueError:
        return None
    if isinstance(v, str):
        v = float(v) if re.fullmatch(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*", v) else None
    return None if v is None or isinstance(v, (bool, list, dict)) else float(v)


def near(said, truth):
    a, b = number(said), number(truth)
    return a is not None and b is not None and (a == 0 if b == 0 else abs(a - b) / abs(b) <= 0.01)


def test_wrong_truth_is_what_the_filing_contradicts(spark, odd, anchors):
    t, facts, want = Tables(spark, odd), {}, {}
    for d in documents.filing_documents(t.filings).collect():
        for variable, anchor in anchors.items():
            for year, value in stated(d.text, anchor):
                facts.setdefault((d.file_name, year, variable), value)
    said = good_replies(t.model_replies)
    for r in jobs.ingest_truth_sets(spark, odd).collect():
        key = (r.file_name, r.obs_year, r.variable)
        if key in facts and not near(str(facts[key]), r.value_json):
            replied = said.get(key, [])
            want[key] = (r.value_json, facts[key], sum(near(v, str(facts[key])) for v in replied), sum(near(v, r.value_json) for v in replied))
    rows = runs.find_wrong_truth(spark, odd).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows} == want and len(rows) == len(want) > 0


def test_settings_differ_only_in_what_they_read(spark, odd):
    rows = runs.compare_run_settings(spark, odd, sizes=(1000, 2000)).collect()
    assert len({(r.chunk_size, r.context_chunks, r.variable) for r in rows}) == len(rows)
    usual = {r.variable: (r.total, r.matches, r.accuracy) for r in jobs.score_rule_extractions(spark, odd).collect()}
    assert {r.variable: (r.total, r.matches, r.accuracy) for r in rows if (r.chunk_size, r.context_chunks) == (2000, 2)} == usual
    assert len(rows) == 4 * len(usual) and all(r.total == usual[r.variable][0] for r in rows)
    lengths = defaultdict(list)
    for r in jobs.assemble_task_contexts(spark, odd).collect():
        lengths[r.variable].append(len(r.context))
    for r in rows:
        if (r.chunk_size, r.context_chunks) == (2000, 2):
            assert r.context_chars == pytest.approx(sum(lengths[r.variable]) / len(lengths[r.variable]))
