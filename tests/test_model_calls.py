"""Calls to a model backend: each prompt once, and none repeated after a restart."""

import os

import pytest
from pyspark.sql import functions as F

from docfacts.operators import inference
from docfacts.sources.stores import try_read


def test_restart_repeats_no_answered_call(spark, tmp_path):
    prompts = spark.createDataFrame([("s", f"p{i % 20}") for i in range(40)], "system_prompt string, user_prompt string")
    step = F.pmod(F.xxhash64(*inference.PROMPT), F.lit(inference.STEPS))
    last = prompts.orderBy(step.desc(), "user_prompt").first().user_prompt
    calls, broken = str(tmp_path / "calls"), str(tmp_path / "broken")
    os.mkdir(calls)
    open(broken, "w").close()

    def factory():
        import uuid

        def answer(system, user, model, temperature):
            with open(f"{calls}/{user}-{uuid.uuid4().hex}", "w"):
                pass
            if user == last and os.path.exists(broken):
                os._exit(1)  # the worker dies, as on a lost machine
            return '{"value": 1, "source_text": "s"}'
        return answer

    log = str(tmp_path / "log")
    with pytest.raises(Exception):
        inference.answer_prompts(prompts, factory, log, tasks=4).collect()
    stored = {r.user_prompt for r in try_read(spark, log, "user_prompt string").collect()}
    assert stored
    os.remove(broken)
    before = set(os.listdir(calls))
    rows = inference.answer_prompts(prompts, factory, log, tasks=4).collect()
    again = [name.split("-")[0] for name in set(os.listdir(calls)) - before]
    assert sorted(again) == sorted({f"p{i}" for i in range(20)} - stored)
    assert sorted(r.user_prompt for r in rows) == sorted({f"p{i}" for i in range(20)})


def test_a_good_reply_outranks_later_failures(spark):
    rows = [("p", 1, "ok", "1"), ("p", 2, "invalid_json", None), ("q", 1, "no_value", None), ("q", 2, "transport_error", None)]
    attempts = spark.createDataFrame([(*r, None, None) for r in rows],
                                     "k string, attempt int, outcome string, value_json string, source_text string, error string")
    got = {r.k: (r.attempts, r.outcome, r.value_json) for r in inference.final_attempts(attempts, ["k"]).collect()}
    assert got == {"p": (2, "ok", "1"), "q": (2, "transport_error", None)}


def test_workers_keep_the_call_limit_together(spark, tmp_path):
    prompts = spark.createDataFrame([("s", f"p{i}", i) for i in range(24)] * 2, "system_prompt string, user_prompt string, second int")
    calls = str(tmp_path / "calls")
    os.mkdir(calls)

    def factory():
        import time

        def answer(system, user, model, temperature):
            again = any(name.startswith(user + "-") for name in os.listdir(calls))
            with open(f"{calls}/{user}-{time.time()}", "w"):
                pass
            return '{"value": 1}' if again or user != "p3" else "no answer"  # one prompt needs a second call
        return answer

    rows = inference.answer_on_schedule(prompts, factory, str(tmp_path / "log"), 0.2, per_round=15, tasks=3, lead=4).collect()
    assert sorted(r.user_prompt for r in rows if r.outcome == "ok") == sorted(f"p{i}" for i in range(24))
    assert {r.user_prompt: r.attempt for r in rows if r.outcome == "ok"}["p3"] == 2 and len(rows) == 25
    times = sorted(float(name.split("-")[1]) for name in os.listdir(calls))
    assert len(times) == 25 and all(b - a >= 0.8 for a, b in zip(times, times[5:]))  # five slots last a second
