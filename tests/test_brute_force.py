"""Jobs without reference SQL, checked against direct Python computations."""

import json
import math
import re
from datetime import timezone
from decimal import Decimal

from docfacts.functions.text import AMOUNT_PATTERN, SENTENCE_SPLIT_PATTERN, YEAR_PATTERN
from docfacts.plans import jobs
from docfacts.plans.corpus import FilingRetrieval
from docfacts.sources.tables import Tables


def _millions(raw):
    digits = re.match(r"\$\(?([0-9][0-9,]*(\.[0-9]+)?)", raw).group(1).replace(",", "")
    v = Decimal(digits) * (1000 if raw.endswith("billion") else 1)
    return -v if raw.startswith("$(") else v


def test_amount_mentions(spark, sf001):
    r = FilingRetrieval(spark, sf001)
    want = set()
    for d in r.documents.select("cik_norm", "text").collect():
        for m in re.finditer(AMOUNT_PATTERN, d.text):
            want.add((d.cik_norm, m.start(), m.group(0), _millions(m.group(0))))
    got = {(x.cik_norm, x.pos, x.raw, x.millions.normalize() if x.millions is not None else None)
           for x in jobs.amount_mentions(spark, sf001).collect()}
    assert got == {(a, b, c, d.normalize()) for a, b, c, d in want}


def _rule_value(context, anchor, year):
    for s in re.split(SENTENCE_SPLIT_PATTERN, context):
        at = s.find(anchor) if anchor else -1
        if at < 0:
            continue
        ys = [int(y) for y in re.findall(YEAR_PATTERN, s[:at])]
        am = [m.group(0) for m in re.finditer(AMOUNT_PATTERN, s[at + len(anchor):])]
        if ys and len(ys) == len(am) and year in ys:
            v = _millions(am[ys.index(year)]).normalize()
            return format(v, "f"), s
    return None, None


def test_rule_extractions(spark, sf001):
    r = FilingRetrieval(spark, sf001)
    specs = {s.variable: s for s in r.specs.collect()}
    ctx = {(t.request_id, t.obs_year, t.variable): t for t in r.task_contexts.collect()}
    for x in jobs.extract_facts_by_rules(spark, sf001).collect():
        t = ctx[(x.request_id, x.obs_year, x.variable)]
        spec = specs[x.variable]
        if spec.var_type == "categorical":
            labels = [l for l in (spec.labels or []) if l is not None and l.lower() in t.context.lower()]
            assert json.loads(x.value_json) == labels
            assert x.source_text is None
        else:
            value, sentence = _rule_value(t.context, spec.anchor, x.obs_year)
            assert (x.value_json, x.source_text) == (value, sentence)
        assert x.ids == t.ids and x.tag == spec.mode


def test_truth_quality_report(spark, sf001):
    t = Tables(spark, sf001)
    specs = {s.variable: s.var_type for s in t.variable_specs.collect()}
    number = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")

    def usable(kind, text):
        try:
            v = json.loads(text)
        except ValueError:
            return False
        if kind == "numeric":
            return (isinstance(v, (int, float)) and not isinstance(v, bool)) or (
                isinstance(v, str) and number.fullmatch(v.strip()) is not None)
        if kind == "categorical":
            return isinstance(v, list) and all(isinstance(i, str) for i in v)
        return True

    want = set()
    for a in t.annotations.collect():
        years = [e.year for e in a.entries or []]
        repeated = sum(1 for i, y in enumerate(years) if y is not None and y in years[:i])
        missing = sum(1 for y in range(a.doc_year - 4, a.doc_year + 1) if y not in years)
        occ = [v for e in a.entries or [] for v in e.variables or []]
        unknown = sum(1 for v in occ if v.variable not in specs)
        nulls = sum(1 for v in occ if v.variable in specs and (v.value_json is None or v.value_json.strip() == "null"))
        invalid = sum(1 for v in occ if v.variable in specs and v.value_json is not None
                      and v.value_json.strip() != "null" and not usable(specs[v.variable], v.value_json))
        if repeated or missing or unknown or nulls or invalid:
            want.add((a.truth_id, a.file_name, repeated, missing, unknown, nulls, invalid))
    got = {tuple(x) for x in jobs.truth_quality_report(spark, sf001).collect()}
    assert got == want


def test_chunk_size_profile(spark, sf0001):
    r = FilingRetrieval(spark, sf0001)
    chunks = {}
    for c in r.chunks.select("cik_norm", "text").collect():
        chunks.setdefault(c.cik_norm, []).append(len(c.text))
    want = {(d.cik_norm, len(n := chunks.get(d.cik_norm, [])), n.count(0), max(n, default=0), len(d.text), sum(n))
            for d in r.documents.select("cik_norm", "text").collect()}
    assert {tuple(x) for x in jobs.chunk_size_profile(spark, sf0001).collect()} == want


def test_reply_latency_quantiles(spark, sf001):
    groups = {}
    for r in {r.reply_id: r for r in Tables(spark, sf001).model_replies.collect()}.values():
        if r.received_at is not None:
            groups.setdefault((r.model, r.sent_at.astimezone(timezone.utc).date()), []).append((r.received_at - r.sent_at).total_seconds())
    got = jobs.approx_reply_latency_quantiles(spark, sf001).collect()
    assert {(x.model, x.day): x.replies for x in got} == {k: len(v) for k, v in groups.items()}
    for x in got:
        values = sorted(groups[x.model, x.day])
        for share, value in ((0.5, x.p50), (0.95, x.p95), (0.99, x.p99)):
            exact = math.ceil(share * len(values))
            ranks = [i for i, v in enumerate(values, 1) if abs(v - value) < 1e-6]
            assert min(abs(i - exact) for i in ranks) <= 0.01 * len(values)
