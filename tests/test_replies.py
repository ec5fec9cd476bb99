import pytest

from docfacts.functions.replies import classify
from docfacts.operators import inference, replies


@pytest.mark.parametrize("reply,outcome,value", [
    ('{"value": -91}', "ok", "-91"),
    ('```json\n{"value": -91}\n```', "ok", "-91"),
    ('["a", "b"]', "ok", '["a","b"]'),
    ('```\n{"value": "jsonl"}\n```', "ok", '"jsonl"'),
    ('```JSON\n{"value": [ "A" , "b" ]}', "ok", '["A","b"]'),
    ('{"value": 1.50}', "ok", "1.50"),
    ('{"note": "x"}', "no_value", None),
    ("not json", "invalid_json", None),
    ("{'value': 1}", "invalid_json", None),
    ('{"value": 1} and more', "invalid_json", None),
    ("42", "invalid_reply", None),
    ('{"value": null}', "ok", None),
])
def test_classify(reply, outcome, value):
    got = classify(reply, None)
    assert got[0] == outcome and got[2] == value


def test_transport_error():
    assert classify(None, None)[0] == "transport_error"
    assert classify('{"value": 1}', "timeout")[0] == "transport_error"


def _script(spark, replies_by_prompt):
    """A scripted backend: each prompt answers from its list, one item per call."""
    calls = {}

    def factory():
        def backend(system, user, model, temperature):
            assert (model, temperature) == ("default", 0.0)
            n = calls.get(user, 0)
            calls[user] = n + 1
            item = replies_by_prompt[user][min(n, len(replies_by_prompt[user]) - 1)]
            if isinstance(item, Exception):
                raise item
            return item
        return backend
    return factory


def test_backend_retries(spark):
    script = {"ok": ['{"value": 1}'],
              "retry": [RuntimeError("rate limited"), '{"value": 2}'],
              "broken": ["not json", "still not", "never"],
              "scalar": ["42", '{"value": [1]}']}
    rows = [(k, "sys", k) for k in script]
    df = spark.createDataFrame(rows, "k string, system_prompt string, user_prompt string").repartition(1)
    waits = []
    out = inference.call_backend(df, _script(spark, script), ["k"], sleep=waits.append)
    final = {r.k: r for r in inference.final_attempts(out, ["k"]).collect()}
    assert (final["ok"].attempts, final["ok"].outcome) == (1, "ok")
    assert (final["retry"].attempts, final["retry"].value_json) == (2, "2")
    assert (final["broken"].attempts, final["broken"].outcome) == (3, "invalid_json")
    assert (final["scalar"].attempts, final["scalar"].value_json) == (2, "[1]")


def test_replay_and_resume(spark, sf001):
    from docfacts.sources.tables import Tables
    log = Tables(spark, sf001).model_replies
    r = {tuple(x[c] for c in replies.TASK): x for x in replies.replay(log).collect()}
    for x in replies.resume(log).collect():
        key = tuple(x[c] for c in replies.TASK)
        assert r[key].value_json is None and r[key].error == x.last_outcome
        assert x.status == ("retry" if x.attempts_used < 3 else "exhausted")
    dup = replies.replay(log.unionByName(log)).collect()
    assert sorted(dup, key=repr) == sorted(r.values(), key=repr)
