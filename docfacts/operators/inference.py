"""Calling a language-model backend for extraction prompts.

A backend is a picklable factory returning ``(system_prompt, user_prompt, model,
temperature) -> reply text``; it is built once per partition on the executor, where any
credentials are read.  Each distinct prompt is sent once (many tasks share a
prompt); a failed or unusable reply is retried with waits of 2 s and 4 s, up to
three attempts.  Every attempt is a row of a stored log, written in steps, and a
run restarted on that log repeats no call that a finished step has answered.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfacts.functions import replies as reply_text
from docfacts.functions.places import numbered
from docfacts.functions.shipping import ship_by_value
from docfacts.session import fresh_dir
from docfacts.sources.stores import try_read, write_table

ship_by_value(__name__)

Backend = Callable[[str, str, str, float], str]
BackendFactory = Callable[[], Backend]

MAX_ATTEMPTS = 3
RETRY_WAITS_S = (2.0, 4.0)
MODEL = "default"
TEMPERATURE = 0.0
TASKS = 32  # backend calls under way at a time

ATTEMPT_FIELDS = [
    T.StructField("attempt", T.IntegerType()),
    T.StructField("raw_reply", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("value_json", T.StringType()),
    T.StructField("source_text", T.StringType()),
]


def _call_batches(key_cols: list[str], factory: BackendFactory, max_attempts: int,
                  waits: tuple[float, ...], sleep: Callable[[float], None],
                  model: str, temperature: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        backend = factory()
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                first = int(rec.get("_first_attempt") or 1)
                for attempt in range(first, max_attempts + 1):
                    try:
                        raw, err = backend(rec["system_prompt"], rec["user_prompt"], model, temperature), None
                    except Exception as exc:
                        raw, err = None, type(exc).__name__
                    outcome, _, value, src, _ = reply_text.classify(raw, err)
                    out.append({**{c: rec[c] for c in key_cols}, "attempt": attempt,
                                "raw_reply": raw, "error": err, "outcome": outcome,
                                "value_json": value, "source_text": src})
                    if outcome == "ok":
                        break
                    if attempt < max_attempts:
                        sleep(waits[min(attempt - first, len(waits) - 1)])
            yield pd.DataFrame(out, columns=[*key_cols, "attempt", "raw_reply", "error", "outcome",
                                             "value_json", "source_text"])
    return run


def call_backend(prompts: DataFrame, factory: BackendFactory, key_cols: list[str],
                 max_attempts: int = MAX_ATTEMPTS, waits: tuple[float, ...] = RETRY_WAITS_S,
                 sleep: Callable[[float], None] = time.sleep, model: str = MODEL,
                 temperature: float = TEMPERATURE, tasks: int = TASKS) -> DataFrame:
    """One row per attempt for every prompt row (``system_prompt``, ``user_prompt``).

    An optional ``_first_attempt`` column resumes a task's attempt budget.
    Prompts are dealt over ``tasks`` tasks, a number that the planner keeps.
    """
    if max_attempts < 1:
        raise ValueError("at least one attempt is required")
    cols = list(dict.fromkeys([*key_cols, "system_prompt", "user_prompt"]))
    if "_first_attempt" in prompts.columns:
        cols.append("_first_attempt")
    src = prompts.select(*cols)
    schema = T.StructType([src.schema[c] for c in key_cols] + ATTEMPT_FIELDS)
    return src.repartition(tasks).mapInPandas(
        _call_batches(key_cols, factory, max_attempts, waits, sleep, model, temperature), schema)


PROMPT = ["system_prompt", "user_prompt"]
STEPS = 4  # parts in which the log is written


def answer_prompts(prompts: DataFrame, factory: BackendFactory, log: str, steps: int = STEPS, **options) -> DataFrame:
    """All attempts for the distinct ``prompts``, from the log at ``log``.

    Prompts without a good reply there are sent first, once each, and every step's
    replies are stored before the next begins.  ``options`` go to :func:`call_backend`.
    """
    spark, schema = prompts.sparkSession, T.StructType([T.StructField(c, T.StringType()) for c in PROMPT] + ATTEMPT_FIELDS)
    known = try_read(spark, log, schema)
    if known is not None:
        prompts = prompts.join(known.filter(F.col("outcome") == "ok").select(*PROMPT), PROMPT, "left_anti")
    waiting = write_table(prompts.select(*PROMPT).distinct(), fresh_dir(spark, "waiting_prompts"))
    for step in range(steps):
        part = waiting.filter(F.pmod(F.xxhash64(*PROMPT), F.lit(steps)) == step)
        call_backend(part, factory, PROMPT, **options).write.mode("append").parquet(log)
    return spark.read.schema(schema).parquet(log)


def _slot_calls(factory: BackendFactory, interval: float, start: float, model: str, temperature: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        backend = factory()
        for pdf in batches:
            out = []
            for system, user, attempt, second in pdf.itertuples(index=False, name=None):
                late = time.time() - start - second
                if late >= interval:
                    continue  # the slot has passed; the prompt gets another one
                time.sleep(max(0.0, -late))
                try:
                    raw, err = backend(system, user, model, temperature), None
                except Exception as exc:
                    raw, err = None, type(exc).__name__
                outcome, _, value, src, _ = reply_text.classify(raw, err)
                out.append((system, user, attempt, raw, err, outcome, value, src))
            yield pd.DataFrame(out, columns=[*PROMPT, *[f.name for f in ATTEMPT_FIELDS]])
    return run


def answer_on_schedule(prompts: DataFrame, factory: BackendFactory, log: str, interval: float, per_round: int = 360,
                       tasks: int = 4, max_attempts: int = MAX_ATTEMPTS, lead: float = 5.0, model: str = MODEL,
                       temperature: float = TEMPERATURE) -> DataFrame:
    """All attempts for the distinct ``prompts``, with one call at most every ``interval`` seconds.

    Each prompt gets a slot of its own, in the order of ``second``, and is sent in
    that slot or not at all.  Workers thus keep the limit together without talking
    to each other, however many send.  Prompts that failed or missed their slot get
    another one in the next round.  A round's replies are stored in ``log`` before
    the next begins; ``lead`` is the time its ``tasks``, which must all run side by
    side, have to start.
    """
    spark, schema = prompts.sparkSession, T.StructType([T.StructField(c, T.StringType()) for c in PROMPT] + ATTEMPT_FIELDS)
    wanted = write_table(prompts.groupBy(*PROMPT).agg(F.min("second").alias("_first")), fresh_dir(spark, "scheduled_prompts"))
    while True:
        known, waiting = try_read(spark, log, schema), wanted.withColumn("attempt", F.lit(1))
        if known is not None:
            made = known.groupBy(*PROMPT).agg(F.count("*").alias("_made"), F.max(F.col("outcome") == "ok").alias("_ok"))
            waiting = (wanted.join(made, PROMPT, "left").filter(~F.coalesce("_ok", F.lit(False)))
                       .withColumn("attempt", F.coalesce("_made", F.lit(0)).cast("int") + 1).filter(F.col("attempt") <= max_attempts))
        due = write_table(numbered(waiting.select(*PROMPT, "attempt", "_first"), ["attempt", "_first", *PROMPT])
                          .filter(F.col("place") < per_round)
                          .select(*PROMPT, "attempt", "place", (F.col("place") * interval).cast("double").alias("second")),
                          fresh_dir(spark, "call_slots"))
        if due.isEmpty():
            return known if known is not None else spark.createDataFrame([], schema)
        dealt = due.repartition(tasks, F.col("place") % tasks).sortWithinPartitions("second").select(*PROMPT, "attempt", "second")
        before = known.count() if known is not None else 0
        dealt.mapInPandas(_slot_calls(factory, interval, time.time() + lead, model, temperature), schema).write.mode("append").parquet(log)
        if spark.read.schema(schema).parquet(log).count() == before:
            raise RuntimeError("no task reached its slots; allow more lead time or fewer tasks")


def final_attempts(attempts: DataFrame, key_cols: list[str]) -> DataFrame:
    """Per prompt key: attempts made and the outcome and value of the good one, or else the last."""
    last = F.max_by(F.struct("outcome", "value_json", "source_text", "error"),
                    F.struct(F.col("outcome") == "ok", "attempt"))
    return attempts.groupBy(*key_cols).agg(F.count("*").cast("int").alias("attempts"),
                                           last.alias("r")).select(*key_cols, "attempts", "r.*")


# ------------------------------------------------------------ offline backend

_PHRASE = re.compile(r"'([^']+)'")
_YEAR = re.compile(r"\b([0-9]{4})\b")
_AMOUNT = re.compile(r"\$(\(?)([0-9][0-9,]*(?:\.[0-9]+)?)\)?\s+(million|billion)")
_LIST_INTRO = re.compile(r"(?:segments are|business segments:|segments:)\s+([^.\n]+)", re.IGNORECASE)
_AUDITOR = re.compile(r"((?:[A-Z][\w&']*\s)+(?:LLP|Group|Partners))")


def passage_reader() -> Backend:
    """An offline backend for runs without a hosted model.

    It reads the passages in the user prompt the way the prompts ask: the
    amount for the requested year in the sentence after the quoted phrase, or
    the names listed after "segments are" / "business segments:".  It never
    sees expected values.  Replace it with a client of a real model in
    production.
    """
    import json as _json
    from decimal import Decimal

    def answer(system: str, user: str, model: str, temperature: float) -> str:
        passages, _, ask = user.rpartition("\n")
        if "JSON list" in system:
            names: list[str] = []
            for m in _LIST_INTRO.finditer(passages):
                for part in re.split(r",\s*|\s+and\s+", m.group(1)):
                    if part.strip() and part.strip() not in names:
                        names.append(part.strip())
            if not names:
                names = sorted(set(_AUDITOR.findall(passages))) if "auditor" in ask.lower() else []
            return _json.dumps(names)
        phrase = _PHRASE.search(ask)
        years = _YEAR.findall(ask)
        if not phrase or not years:
            return _json.dumps({"value": None, "source_text": ""})
        year = years[-1]
        for sentence in re.split(r"\n|\.\s", passages):
            at = sentence.find(phrase.group(1))
            if at < 0:
                continue
            ys = _YEAR.findall(sentence[:at])
            amounts = _AMOUNT.findall(sentence[at:])
            if ys and len(ys) == len(amounts) and year in ys:
                neg, digits, unit = amounts[ys.index(year)]
                v = Decimal(digits.replace(",", "")) * (1000 if unit == "billion" else 1)
                v = -v if neg else v
                return _json.dumps({"value": float(v) if v % 1 else int(v), "source_text": sentence})
        return _json.dumps({"value": None, "source_text": ""})

    return answer
