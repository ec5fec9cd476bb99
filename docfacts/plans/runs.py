"""Jobs about whole extraction runs: continuing, preparing, comparing and explaining them."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfacts.functions.places import numbered
from docfacts.functions.text import decimal_json
from docfacts.operators import chunking, documents, evaluation, extraction, index, replies, tracing
from docfacts.plans.corpus import DOCUMENT_STORE, FilingRetrieval
from docfacts.session import fresh_dir
from docfacts.sources.stores import append_missing, try_read, write_table
from docfacts.sources.tables import Tables

TASK_KEY = ["cik_norm", "obs_year", "variable"]  # tasks that agree here have the same value
FACT_KEY = ["file_name", "obs_year", "variable"]

_RUN = T.StructField("run", T.StringType())
STORED_DOCUMENTS = T.StructType([*DOCUMENT_STORE.fields, _RUN])
STORED_VALUES = T.StructType([
    T.StructField("cik_norm", T.StringType()), T.StructField("obs_year", T.IntegerType()),
    T.StructField("variable", T.StringType()), T.StructField("value_json", T.StringType()), _RUN])


# ------------------------------------------------------------- continued runs

class ContinuedRun(FilingRetrieval):
    """A run of some requests on top of the documents and values stored at ``path``.

    Stored rows carry the name of the run that added them.  Only filers without
    a stored document are assembled, and only documents with a missing value are
    chunked and searched.  A run repeated under its name adds nothing.
    """

    def __init__(self, spark: SparkSession, root: str, path: str, name: str, requests: DataFrame):
        super().__init__(spark, root)
        self.path, self.name, self.requests = path, name, requests

    @cached_property
    def store(self) -> DataFrame:
        def assembled(missing: DataFrame) -> DataFrame:
            docs = documents.assemble_documents(missing, self.tables.filings)
            return docs.filter(F.col("status") == "ok").withColumn("run", F.lit(self.name))
        return append_missing(assembled, f"{self.path}/documents", ["cik_norm"],
                              documents.request_targets(self.requests), STORED_DOCUMENTS)

    @cached_property
    def planned(self):
        return extraction.plan_tasks(self.requests, self.store, self.variables)

    @cached_property
    def wanted(self) -> DataFrame:
        """The run's tasks, once for all requests that share them."""
        return write_table(self.tasks.dropDuplicates(TASK_KEY), f"{self.work}/wanted")

    def values(self) -> DataFrame:
        """Every wanted value, with what was stored before this run."""
        def extracted(missing: DataFrame) -> DataFrame:
            self.pending = write_table(missing, f"{self.work}/pending")
            found = extraction.extract_by_rules(self.pending, self.contexts, self.specs)
            return found.withColumn("run", F.lit(self.name))
        stored = append_missing(extracted, f"{self.path}/values", TASK_KEY, self.wanted, STORED_VALUES)
        earlier = self.store.select("cik_norm", (F.col("run") != self.name).alias("document_reused"))
        return (self.wanted.select(*TASK_KEY).join(stored, TASK_KEY).join(earlier, "cik_norm")
                .select(*TASK_KEY, "document_reused", (F.col("run") != self.name).alias("value_reused"), "value_json"))

    @cached_property
    def documents(self) -> DataFrame:
        return self.store.join(self.pending.select("cik_norm"), "cik_norm", "left_semi")


def continue_extraction_run(spark: SparkSession, root: str, since: str = "2026-04-01 00:00:00+00:00") -> DataFrame:
    """Values of the requests made ``since`` a time, on top of a run of all earlier ones.

    Shows for each value whether the earlier run had stored it, or its document.
    """
    requests = Tables(spark, root).filing_requests
    later = F.coalesce(F.col("requested_at") >= F.lit(since).cast("timestamp"), F.lit(True))
    path = fresh_dir(spark, "continued_runs")
    ContinuedRun(spark, root, path, "earlier", requests.filter(~later)).values()
    return ContinuedRun(spark, root, path, "later", requests.filter(later)).values()


# --------------------------------------------------------------- resumed runs

class StagedRun(FilingRetrieval):
    """A rule-based run over all requests that stores every stage at ``path`` and can be stopped at any time.

    A stage is entered in the manifest once all its rows are stored.  Another
    attempt at the same path reads the stages entered there and computes only the
    others, each into a folder of its own, so half-written rows are never read.
    """

    STAGES = ("documents", "chunks", "index", "hits", "extractions", "comparisons")
    MANIFEST = "stage string, attempt int, row_count bigint, path string"

    def __init__(self, spark: SparkSession, root: str, path: str):
        super().__init__(spark, root)
        self.path = path
        begun = try_read(spark, f"{path}/attempts", "attempt int")
        self.attempt = 1 + (begun.count() if begun is not None else 0)
        spark.range(1).select(F.lit(self.attempt).alias("attempt")).write.mode("append").parquet(f"{path}/attempts")

    def manifest(self) -> DataFrame | None:
        return try_read(self.spark, f"{self.path}/manifest", self.MANIFEST)

    def folder(self, stage: str) -> str:
        """Where this attempt writes a stage."""
        return f"{self.path}/{stage}/{self.attempt}"

    def _stored(self, stage: str, rows: Callable[[], DataFrame]) -> DataFrame:
        known = self.manifest()
        done = known.filter(F.col("stage") == stage).first() if known is not None else None
        if done:
            return self.spark.read.parquet(done.path)
        table = write_table(rows(), self.folder(stage))
        entry = (stage, self.attempt, table.count(), self.folder(stage))
        self.spark.createDataFrame([entry], self.MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.path}/manifest")
        return table

    @cached_property
    def store(self) -> DataFrame:
        return self._stored("documents", lambda: FilingRetrieval.store.func(self))

    @cached_property
    def chunks(self) -> DataFrame:
        return self._stored("chunks", lambda: FilingRetrieval.chunks.func(self))

    @cached_property
    def _doc_index_terms(self) -> index.Index:
        build = lambda: index.document_index(self.chunks, "cik_norm").postings
        return index.Index(self._stored("index", build), ("cik_norm",), ("cik_norm",), False)

    @cached_property
    def hits(self) -> DataFrame:
        return self._stored("hits", lambda: FilingRetrieval.hits.func(self))

    @cached_property
    def rule_extractions(self) -> DataFrame:
        return self._stored("extractions", lambda: FilingRetrieval.rule_extractions.func(self))

    @cached_property
    def comparisons(self) -> DataFrame:
        return self._stored("comparisons", lambda: evaluation.score(
            self.rule_extractions.select(*FACT_KEY, "value_json", "var_type"), evaluation.ingest_truth(self.tables.annotations),
            self.specs, var_type_col="var_type"))

    def report(self) -> DataFrame:
        """Accuracy per variable, also written at the run's path; runs the stages that are missing."""
        self.store, self.chunks, self._doc_index_terms, self.hits, self.rule_extractions
        return write_table(evaluation.accuracy_by_variable(self.comparisons), f"{self.path}/report/{self.attempt}")


# ----------------------------------------------------------------- model runs

def prepare_model_run(spark: SparkSession, root: str, model: str = "llama-3.1-8b-instant",
                      temperature: float = 0.0) -> DataFrame:
    """The model requests that planned tasks still need, each with the tasks it serves.

    A prompt that any good reply answers for one of its tasks is left out, and
    failed attempts do not count.  The requests are also written as JSON lines
    in the form chat models take.
    """
    r = FilingRetrieval(spark, root)
    answered = (replies.classified(r.tables.model_replies).filter(F.col("outcome") == "ok")
                .select(*FACT_KEY).distinct().withColumn("_answered", F.lit(True)))
    prompt = ["system_prompt", "user_prompt"]
    open_prompts = (r.prompts.join(answered, FACT_KEY, "left").groupBy(*prompt)
                    .agg(F.max("_answered").alias("_answered"),
                         F.array_sort(F.collect_list(F.struct("request_id", "obs_year", "variable"))).alias("tasks"))
                    .filter(F.col("_answered").isNull()))
    requests = write_table(open_prompts.select(*prompt, F.lit(model).alias("model"),
                                               F.lit(float(temperature)).alias("temperature"), "tasks"),
                           f"{r.work}/model_requests")
    messages = F.array(*[F.struct(F.lit(role).alias("role"), F.col(f"{role}_prompt").alias("content"))
                         for role in ("system", "user")])
    requests.select("model", "temperature", messages.alias("messages")).write.json(f"{r.work}/model_requests_json")
    return requests


def schedule_model_run(spark: SparkSession, root: str, interval: int = 10) -> DataFrame:
    """When the last outstanding model call of each run request goes out, at one call every ``interval`` seconds.

    Prompts are sent once each, in the order of their earliest task.  Every
    prompt is stored with its second; ``inference.answer_on_schedule`` sends them so.
    """
    prompts, r = prepare_model_run(spark, root), FilingRetrieval(spark, root)
    asked = r.tables.filing_requests.select("request_id", "requested_at")
    # A task has one prompt, so a prompt's first task names it.
    name = F.col("tasks")[0].alias("prompt")
    tasks = prompts.select(name, F.explode("tasks").alias("t")).select("prompt", "t.*").join(asked, "request_id")
    turn = F.min(F.struct("requested_at", "request_id", "obs_year", "variable")).alias("turn")
    slots = numbered(tasks.groupBy("prompt").agg(turn), ["turn"]).select("prompt", (F.col("place") * interval).alias("second"))
    slots = write_table(slots, f"{r.work}/slots")
    write_table(prompts.withColumn("prompt", name).join(slots, "prompt").drop("prompt", "tasks"), f"{r.work}/model_schedule")
    last = tasks.select("request_id", "prompt").distinct().join(slots, "prompt").groupBy("request_id").agg(
        F.count("*").alias("prompts"), F.max("second").alias("last_call_s"))
    return r.tasks.select("request_id").distinct().join(last, "request_id", "left").select(
        "request_id", F.coalesce("prompts", F.lit(0)).alias("prompts"), F.col("last_call_s").cast("long").alias("last_call_s"))


def combined_extraction_run(spark: SparkSession, root: str, corpus: str = "prose_") -> DataFrame:
    """One value per task with its origin: the rules, the first good model reply, or none yet (``open``).

    A model reply counts only where the rules find nothing.  The distinct prompts
    of open tasks are stored for the next model run.  Truth is never read.
    """
    r = FilingRetrieval(spark, root, prefix=corpus)
    rules = write_table(r.rule_extractions.select("request_id", *FACT_KEY, F.col("value_json").alias("_rule")), f"{r.work}/rule_values")
    replied = (replies.classified(r.tables.model_replies).filter(F.col("outcome") == "ok").groupBy(*FACT_KEY)
               .agg(F.min(F.struct("sent_at", "reply_id", "value_json")).alias("_reply")))
    found = F.col("_rule").isNotNull() & (F.col("_rule") != "[]")
    said = F.col("_reply.value_json")
    values = rules.join(replied, FACT_KEY, "left").select(
        "request_id", "obs_year", "variable",
        F.when(found, "rules").when(F.col("_reply").isNotNull(), "model").otherwise("open").alias("route"),
        F.when(found, F.col("_rule")).when(~evaluation.is_json_null(said), said).alias("value_json"))
    values = write_table(values, f"{r.work}/values")
    waiting = values.filter(F.col("route") == "open").select("request_id", "obs_year", "variable")
    write_table(r.prompts.join(waiting, ["request_id", "obs_year", "variable"], "left_semi")
                .select("system_prompt", "user_prompt").distinct(), f"{r.work}/open_prompts")
    return values


def _route_accuracy(spark: SparkSession, root: str, corpus: str, prefix: str) -> DataFrame:
    r = FilingRetrieval(spark, root, prefix=prefix)
    ok = F.col("outcome") == "ok"
    logged = replies.classified(r.tables.model_replies).groupBy(*FACT_KEY).agg(
        F.min(F.when(ok, F.struct("sent_at", "reply_id", "value_json")))["value_json"].alias("model"))
    both = r.rule_extractions.withColumnRenamed("value_json", "rules").join(logged, FACT_KEY)
    answers = both.select(*FACT_KEY, "var_type", F.explode(F.array(*[
        F.struct(F.lit(route).alias("route"), F.col(route).alias("value_json")) for route in ("rules", "model")]))
        .alias("a")).select(*FACT_KEY, "var_type", "a.*")
    scored = evaluation.score(answers, evaluation.ingest_truth(r.tables.annotations), r.specs, var_type_col="var_type")
    return evaluation.accuracy(scored, "route", "variable").select(F.lit(corpus).alias("corpus"), "*")


def extraction_run_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of rules and of logged model answers on the same tasks, per corpus and variable.

    One corpus states its figures in anchored sentences, the other in running prose.
    """
    return _route_accuracy(spark, root, "anchored", "").unionByName(_route_accuracy(spark, root, "prose", "prose_"))


def compare_run_settings(spark: SparkSession, root: str, sizes: tuple[int, ...] = (1000, 2000, 4000),
                         context_chunks: tuple[int, ...] = (2, 5)) -> DataFrame:
    """Accuracy and mean context length per variable for every chunk size and number of context chunks.

    Neighbouring chunks overlap by a tenth of their size.  Truth is read only to score.
    """
    def accuracy(r: FilingRetrieval, texts: DataFrame, size: int, chunks: int) -> DataFrame:
        contexts = extraction.as_contexts(texts, n=chunks)
        found = extraction.extract_by_rules(r.tasks, contexts, r.specs).select(*FACT_KEY, "value_json", "var_type")
        scored = evaluation.score(found, evaluation.ingest_truth(r.tables.annotations), r.specs, var_type_col="var_type")
        length = contexts.select("cik_norm", "variable", F.length("context").alias("_chars"))
        lengths = r.tasks.join(length, ["cik_norm", "variable"], "left").groupBy("variable").agg(
            F.avg(F.coalesce("_chars", F.lit(0))).alias("context_chars"))
        result = evaluation.accuracy_by_variable(scored).join(lengths, "variable").select(
            F.lit(size).alias("chunk_size"), F.lit(chunks).alias("context_chunks"), "variable", "total", "matches", "accuracy", "context_chars")
        return write_table(result, f"{r.work}/accuracy-{chunks}")

    results = []
    for size in sizes:
        r = FilingRetrieval(spark, root, size=size, overlap=size // 10)
        # The longest contexts hold the shorter ones, so chunks are looked up once.
        texts = write_table(extraction.hit_texts(r.hits, r.chunks, n=max(context_chunks)), f"{r.work}/hit_texts")
        results += [accuracy(r, texts, size, n) for n in context_chunks]
    return reduce(DataFrame.unionByName, results)


# ------------------------------------------------------------ sources of truth

def locate_truth_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every expected value with the chunks of its filing that state it."""
    t = Tables(spark, root)
    truth = evaluation.ingest_truth(t.annotations).select(*FACT_KEY, "value_json")
    annotated = t.filings.join(t.annotations.select("file_name"), "file_name", "left_semi")
    docs = documents.filing_documents(annotated).select("file_name", "text")
    chunks = write_table(chunking.chunk_documents(docs, ["file_name"]), fresh_dir(spark, "annotated_chunks"))
    return tracing.truth_sources(chunks, truth, t.variable_specs, "file_name")


def find_wrong_truth(spark: SparkSession, root: str) -> DataFrame:
    """Hand-captured figures whose own filing states another one, and how many model replies support either."""
    t = Tables(spark, root)
    truth = evaluation.ingest_truth(t.annotations).select(*FACT_KEY, F.col("value_json").alias("expected"))
    annotated = t.filings.join(t.annotations.select("file_name"), "file_name", "left_semi")
    stated = extraction.year_series_facts(documents.filing_documents(annotated).select("file_name", "text"), t.variable_specs, "file_name")
    agrees = lambda said, expected: F.coalesce(evaluation.compare(said, expected, F.lit("numeric"))["match"], F.lit(False))
    both = truth.join(stated.select(*FACT_KEY, F.col("value").alias("stated")), FACT_KEY).withColumn("_stated", decimal_json(F.col("stated")))
    wrong = write_table(both.filter(~agrees(F.col("_stated"), F.col("expected"))), fresh_dir(spark, "wrong_truth"))
    said = replies.classified(t.model_replies.join(wrong, FACT_KEY, "left_semi")).filter(F.col("outcome") == "ok")
    votes = said.select(*FACT_KEY, "value_json").join(wrong, FACT_KEY).groupBy(*FACT_KEY).agg(
        F.count_if(agrees(F.col("value_json"), F.col("_stated"))).alias("for_stated"),
        F.count_if(agrees(F.col("value_json"), F.col("expected"))).alias("for_expected"))
    return wrong.join(votes, FACT_KEY, "left").select(
        *FACT_KEY, "expected", "stated", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("for_stated", "for_expected")])


def trace_lost_answers(spark: SparkSession, root: str) -> DataFrame:
    """For every expected value of a task: read correctly, or the stage that lost it."""
    r = FilingRetrieval(spark, root)
    answers = r.rule_extractions.dropDuplicates(TASK_KEY).select(
        *TASK_KEY, "file_name", "var_type", "value_json", "ids")
    scored = evaluation.score(answers, evaluation.ingest_truth(r.tables.annotations), r.specs, var_type_col="var_type")
    known = write_table(scored.filter(~evaluation.is_json_null(F.col("expected")))
                        .select(*TASK_KEY, "extracted", "match", "ids", F.col("expected").alias("value_json")),
                        f"{r.work}/scored_answers")
    traced = tracing.truth_sources(r.chunks, known, r.specs, "cik_norm")
    return traced.select(*TASK_KEY, F.col("value_json").alias("expected"), "extracted", tracing.loss_stage(
        F.col("match"), F.col("source_chunk_ids"), F.col("ids")).alias("stage"))
