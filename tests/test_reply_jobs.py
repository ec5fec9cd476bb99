"""Reply-log and filing jobs rebuilt in Python from the raw rows."""

import re
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

from docfacts.functions.replies import classify
from docfacts.functions.text import AMOUNT_PATTERN, SENTENCE_SPLIT_PATTERN, YEAR_PATTERN
from docfacts.plans import jobs
from docfacts.plans.corpus import FilingRetrieval

TASK = ("request_id", "file_name", "obs_year", "variable")


def _tasks(root):
    seen = {}
    for r in pq.read_table(f"{root}/model_replies.parquet").to_pylist():
        seen.setdefault(r["reply_id"], r)
    tasks = defaultdict(list)
    for r in seen.values():
        outcome, _, value, src, _ = classify(r["raw_reply"], r["error"])
        tasks[tuple(r[c] for c in TASK)].append((r["sent_at"], r["reply_id"], outcome, value, r["model"]))
    return tasks


def test_request_backlog(spark, sf001):
    tasks = _tasks(sf001)
    planned = FilingRetrieval(spark, sf001).tasks.collect()
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for p in planned:
        row = want[p.request_id]
        row[0] += 1
        attempts = tasks.get((p.request_id, p.file_name, p.obs_year, p.variable))
        if not attempts:
            row[4] += 1
        elif any(a[2] == "ok" for a in attempts):
            row[1] += 1
        elif len(attempts) >= 3:
            row[2] += 1
        else:
            row[3] += 1
    got = {x.request_id: [x.planned, x.answered, x.exhausted, x.retrying, x.not_started]
           for x in jobs.request_backlog(spark, sf001).collect()}
    assert got == dict(want)


def test_model_accuracy_by_backend_counts(spark, sf001):
    tasks = _tasks(sf001)
    want = defaultdict(lambda: [0, 0])
    for key, attempts in tasks.items():
        attempts.sort()
        ok = [a for a in attempts if a[2] == "ok"]
        model = ok[0][4] if ok else attempts[-1][4]
        cell = want[(model, key[3])]
        cell[0] += 1
        cell[1] += 1 if ok and ok[0][3] is not None else 0
    got = {(x.model, x.variable): [x.tasks, x.ok_tasks] for x in jobs.model_accuracy_by_backend(spark, sf001).collect()}
    assert got == dict(want)


SECTIONS = ["1", "1a", "1b", "2", "3", "4", "5", "6", "7", "7a", "8", "9", "9a", "9b",
            "10", "11", "12", "13", "14", "15"]


def _text(row):
    parts = [f"SECTION_{k.upper()}\n{row['section_' + k]}" for k in SECTIONS if row["section_" + k]]
    return "\n\n".join(parts).strip()


def _millions(raw):
    digits = re.match(r"\$\(?([0-9][0-9,]*(\.[0-9]+)?)", raw).group(1).replace(",", "")
    v = Decimal(digits) * (1000 if raw.endswith("billion") else 1)
    return -v if raw.startswith("$(") else v


def test_restated_facts(spark, odd):
    rank = {"train": 0, "validation": 1, "test": 2}
    first = {}
    for r in pq.read_table(f"{odd}/filings.parquet").to_pylist():
        cik = re.sub(r"^0+", "", r["cik"] or "")
        if not cik:
            continue
        key = (rank.get(r["split"], 3), _text(r), cik)
        if r["file_name"] not in first or key < first[r["file_name"]]:
            first[r["file_name"]] = key
    specs = [s for s in pq.read_table(f"{odd}/variable_specs.parquet").to_pylist()
             if s["var_type"] == "numeric" and s["anchor"]]
    values = defaultdict(set)
    counts = defaultdict(int)
    for _, text, cik in first.values():
        for s in specs:
            found = {}
            for sentence in re.split(SENTENCE_SPLIT_PATTERN, text):
                at = sentence.find(s["anchor"])
                if at < 0:
                    continue
                ys = [int(y) for y in re.findall(YEAR_PATTERN, sentence[:at])]
                am = [m.group(0) for m in re.finditer(AMOUNT_PATTERN, sentence[at + len(s["anchor"]):])]
                if ys and len(ys) == len(am):
                    for y, a in zip(ys, am):
                        found.setdefault(y, _millions(a))
            for y, v in found.items():
                values[(cik, s["variable"], y)].add(v.normalize())
                counts[(cik, s["variable"], y)] += 1
    want = {k: (counts[k], len(v), min(v), max(v)) for k, v in values.items() if counts[k] >= 2 and len(v) > 1}
    got = {(x.cik_norm, x.variable, x.obs_year): (x.filings, x.distinct_values, x.min_value.normalize(),
                                                 x.max_value.normalize())
           for x in jobs.restated_facts(spark, odd).collect()}
    assert got == want
