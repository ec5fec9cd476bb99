"""Model reply logs: classification, per-task replay, resume and call statistics.

An attempt is one reply row (duplicate deliveries share a reply_id and count
once).  A task is (request_id, file_name, obs_year, variable).  Its used
attempt is the first 'ok' one by sent_at, then reply_id.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfacts.functions import replies as reply_text
from docfacts.functions.shipping import ship_by_value
from docfacts.functions.time import seconds_between, utc_date

ship_by_value(__name__)
ship_by_value(reply_text.__name__)

TASK = ["request_id", "file_name", "obs_year", "variable"]
MAX_ATTEMPTS = 3
RETRY_WAITS_S = (2, 4)

CLASSIFIED = T.StructType([
    T.StructField("outcome", T.StringType()),
    T.StructField("fenced", T.BooleanType()),
    T.StructField("value_json", T.StringType()),
    T.StructField("source_text", T.StringType()),
    T.StructField("top", T.StringType()),
])


@F.pandas_udf(CLASSIFIED)
def classify_reply(raw: pd.Series, error: pd.Series) -> pd.DataFrame:
    rows = [reply_text.classify(r if isinstance(r, str) else None, e if isinstance(e, str) else None)
            for r, e in zip(raw, error)]
    return pd.DataFrame(rows, columns=["outcome", "fenced", "value_json", "source_text", "top"])


def distinct_replies(replies: DataFrame) -> DataFrame:
    """One row per reply_id (duplicate deliveries are exact copies)."""
    return replies.dropDuplicates(["reply_id"])


def classified(replies: DataFrame) -> DataFrame:
    """Distinct replies with outcome, fenced, value_json, source_text and top-level type."""
    d = distinct_replies(replies)
    return d.withColumn("_c", classify_reply(F.col("raw_reply"), F.col("error"))).select("*", "_c.*").drop("_c")


def validate_replies(replies: DataFrame) -> DataFrame:
    return classified(replies).select("reply_id", "outcome", "fenced", "value_json", "source_text")


def reply_format_mix(replies: DataFrame) -> DataFrame:
    c = classified(replies)
    form = (F.when(F.col("outcome") == "transport_error", "transport_error")
            .when(F.col("raw_reply").contains(reply_text.FENCE), "fenced")
            .when(F.col("top") == "array", "array").otherwise(F.col("outcome")))
    g = c.groupBy("model", form.alias("form")).agg(F.count("*").alias("replies"))
    total = c.groupBy("model").agg(F.count("*").alias("_n"))
    return g.join(total, "model").select(
        "model", "form", "replies", (F.col("replies") / F.col("_n")).cast("double").alias("share"))


def task_outcomes(attempts: DataFrame) -> DataFrame:
    """Per task: attempts, the used ok attempt and the last attempt (classified rows in, one per reply)."""
    ok = F.col("outcome") == "ok"
    used = F.min(F.when(ok, F.struct("sent_at", "reply_id", "value_json", "source_text", "model")))
    last = F.max(F.struct("sent_at", "reply_id", "outcome", "model"))
    return attempts.groupBy(*TASK).agg(
        F.count("*").cast("int").alias("attempts"),
        used.alias("used"), last.alias("last"))


def replay(replies: DataFrame) -> DataFrame:
    """One extraction per task from the reply log."""
    t = task_outcomes(classified(replies))
    return t.select(*TASK, "attempts",
                    F.col("used.value_json").alias("value_json"),
                    F.col("used.source_text").alias("source_text"),
                    F.when(F.col("used").isNull(), F.col("last.outcome")).alias("error"),
                    F.coalesce(F.col("used.model"), F.col("last.model")).alias("model"))


def resume(replies: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Tasks with no ok attempt: attempts used, retry/exhausted, next attempt, last outcome."""
    t = task_outcomes(classified(replies)).filter(F.col("used").isNull())
    status = F.when(F.col("attempts") < max_attempts, "retry").otherwise("exhausted")
    return t.select(*TASK, F.col("attempts").alias("attempts_used"), status.alias("status"),
                    F.when(status == "retry", F.col("attempts") + 1).cast("int").alias("next_attempt"),
                    F.col("last.outcome").alias("last_outcome"))


def backoff_seconds(k):
    """Wait before the later attempts of a task with ``k`` attempts (2 s, then 4 s)."""
    return F.when(k <= 1, 0).when(k == 2, RETRY_WAITS_S[0]).otherwise(sum(RETRY_WAITS_S))


def request_call_stats(replies: DataFrame) -> DataFrame:
    d = distinct_replies(replies)
    per_task = d.groupBy("request_id", *TASK[1:]).agg(
        F.count("*").alias("_k"), F.count_if(F.col("error").isNotNull()).alias("_errors"))
    return per_task.groupBy("request_id").agg(
        F.count("*").alias("tasks"), F.sum("_k").cast("long").alias("calls"),
        F.sum(backoff_seconds(F.col("_k"))).cast("long").alias("wait_s"),
        F.sum("_errors").cast("long").alias("transport_errors")).select(
        "request_id", "tasks", "calls", (F.col("calls") - F.col("tasks")).alias("retries"),
        "wait_s", "transport_errors")


def latency_seconds() -> F.Column:
    return seconds_between(F.col("sent_at"), F.col("received_at"))


def late_replies(replies: DataFrame, late_after_s: int = 3600) -> DataFrame:
    d = distinct_replies(replies).filter(F.col("received_at").isNotNull())
    d = d.withColumn("delay", latency_seconds()).withColumn("day", utc_date(F.col("sent_at")))
    return d.groupBy("day").agg(F.count("*").alias("replies"),
                                F.count_if(F.col("delay") > late_after_s).alias("late"),
                                F.max("delay").alias("max_delay_s"))


def latency_quantiles(replies: DataFrame, accuracy: int = 10000) -> DataFrame:
    d = distinct_replies(replies).filter(F.col("received_at").isNotNull())
    d = d.withColumn("latency", latency_seconds()).withColumn("day", utc_date(F.col("sent_at")))
    q = F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy)
    return d.groupBy("model", "day").agg(F.count("*").alias("replies"), q.alias("q")).select(
        "model", "day", "replies", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
        F.col("q")[2].alias("p99"))


def hourly_health(attempts: DataFrame) -> DataFrame:
    """Per UTC hour of sent_at: calls, transport errors, bad replies, ok, mean latency."""
    bad = F.col("outcome").isin("invalid_json", "invalid_reply", "no_value")
    lat = F.when(F.col("received_at").isNotNull(), latency_seconds())
    return attempts.groupBy(F.window("sent_at", "1 hour").alias("w")).agg(
        F.count("*").alias("calls"),
        F.count_if(F.col("outcome") == "transport_error").alias("transport_errors"),
        F.count_if(bad).alias("bad_replies"),
        F.count_if(F.col("outcome") == "ok").alias("ok"),
        F.avg(lat).alias("mean_latency_s")).select(
        F.col("w.start").alias("window_start"), "calls", "transport_errors", "bad_replies", "ok",
        "mean_latency_s")
