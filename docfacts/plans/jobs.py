"""Jobs over a folder of tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding ``filings.parquet``, ``filing_requests.parquet``
and the other input tables.  Jobs that keep state write it under the session's
storage root (see :mod:`docfacts.session`), in a fresh folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfacts.functions.median import median
from docfacts.functions.text import explode_tokens, norm_cik
from docfacts.operators import (chunking, documents, evaluation, extraction, index, inference,
                                replies, retrieval)
from docfacts.plans import corpus
from docfacts.plans.corpus import FilingCorpus, FilingRetrieval
from docfacts.sources import reports
from docfacts.sources.stores import try_read
from docfacts.sources.tables import MODEL_REPLIES
from docfacts.streaming import jobs as streams
from docfacts.session import fresh_dir, input_dir, stream_dir
from docfacts.sources.stores import write_table
from docfacts.sources.tables import Tables

TOP_K = 5


# ---------------------------------------------------------------- documents

def build_document_store(spark: SparkSession, root: str) -> DataFrame:
    """One assembled document per requested filer, with status ok/empty/not_found."""
    return FilingCorpus(spark, root).store


def first_filing_per_filer(spark: SparkSession, root: str) -> DataFrame:
    """One document for every filer of the corpus, stored partitioned by doc_year."""
    docs = documents.corpus_documents(Tables(spark, root).filings)
    return write_table(docs, fresh_dir(spark, "corpus_documents"), partition_by=["doc_year"])


def validate_filings(spark: SparkSession, root: str) -> DataFrame:
    """Unusable filing rows with their first failing reason, kept in a quarantine table."""
    bad = documents.validate_filings(Tables(spark, root).filings)
    return write_table(bad, fresh_dir(spark, "filings_quarantine"))


def duplicate_filings(spark: SparkSession, root: str) -> DataFrame:
    """File names occurring more than once in the raw corpus."""
    return documents.duplicate_filings(Tables(spark, root).filings)


def section_length_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null, empty, blank and filled counts and lengths of the 20 report sections."""
    return documents.section_length_profile(Tables(spark, root).filings)


def filer_filing_history(spark: SparkSession, root: str) -> DataFrame:
    """Each filer's filings in loader order, marking the one the loader picks."""
    return documents.filer_filing_history(Tables(spark, root).filings)


def filer_request_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per requested filer: request counts, teams, first/last time, filing present."""
    t = Tables(spark, root)
    return documents.filer_request_activity(t.filing_requests, t.filings)


# ----------------------------------------------------------------- chunking

def split_sections(spark: SparkSession, root: str) -> DataFrame:
    """Header and body pieces of every assembled document."""
    return chunking.split_sections(FilingCorpus(spark, root).documents, ["cik_norm"])


def chunk_filing_documents(spark: SparkSession, root: str) -> DataFrame:
    """Chunks (2000 / 200) of every ok document, tagged with the filing year."""
    return FilingCorpus(spark, root).chunks


def chunk_size_profile(spark: SparkSession, root: str) -> DataFrame:
    """Chunk counts, empty chunks and kept text versus document length."""
    corpus = FilingCorpus(spark, root)
    return chunking.chunk_profile(corpus.chunks, corpus.documents, "cik_norm")


def chunk_corpus_documents(spark: SparkSession, root: str) -> DataFrame:
    """Chunks (2000 / 200) of every text of the documents corpus."""
    docs = Tables(spark, root).documents.select("doc_id", "text")
    return chunking.chunk_documents(docs, ["doc_id"])


def _corpus_chunks(spark: SparkSession, root: str) -> DataFrame:
    return write_table(chunk_corpus_documents(spark, root), fresh_dir(spark, "corpus_chunks"))


# -------------------------------------------------------------------- index

def index_filing_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Per-document TF-IDF postings with norms, written for reuse by searches."""
    idx = FilingCorpus(spark, root).document_index()
    cols = ["cik_norm", "chunk_id", "term", "tf", "idf", "weight", "norm"]
    return write_table(idx.postings.select(*cols), fresh_dir(spark, "filing_index"))


def hashed_term_index(spark: SparkSession, root: str) -> DataFrame:
    """Per-document index over HashingTF buckets (2^18), colliding terms added up."""
    idx = FilingCorpus(spark, root).document_index(hashed=True)
    return idx.postings.select("cik_norm", "chunk_id", F.col("term").alias("bucket"),
                               "tf", "idf", "weight", "norm")


def corpus_idf(spark: SparkSession, root: str) -> DataFrame:
    """IDF of every term over all chunks of the documents corpus."""
    return index.corpus_idf(_corpus_chunks(spark, root))


# ---------------------------------------------------------------- retrieval

def _benchmark_search(spark: SparkSession, root: str, hashed: bool) -> DataFrame:
    idx = corpus.stored_index(spark, "documents_index", [Tables(spark, root).documents],
                              lambda: _corpus_chunks(spark, root), ["doc_id"], hashed)
    queries = Tables(spark, root).benchmark
    qterms = retrieval.query_term_counts(queries, ["item_id"], "text", hashed=hashed)
    return retrieval.corpus_search(idx, qterms, ["item_id"], TOP_K)


def benchmark_chunk_search(spark: SparkSession, root: str) -> DataFrame:
    """Five most similar corpus chunks of each benchmark passage, by TF-IDF cosine."""
    return _benchmark_search(spark, root, hashed=False)


def benchmark_hashed_search(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passage search with terms replaced by HashingTF buckets."""
    return _benchmark_search(spark, root, hashed=True)


def benchmark_self_retrieval(spark: SparkSession, root: str) -> DataFrame:
    """Share of the benchmark passages copied into documents whose best hit is such a document."""
    t = Tables(spark, root)
    copies = write_table(retrieval.passage_copies(t.benchmark, t.documents), fresh_dir(spark, "passage_copies"))
    best = benchmark_chunk_search(spark, root).filter(F.col("rank") == 1).select("item_id", "doc_id")
    found = copies.join(best, ["item_id", "doc_id"], "left_semi").agg(F.count_distinct("item_id").alias("found"))
    totals = copies.agg(F.count_distinct("item_id").alias("copied"))
    return (t.benchmark.agg(F.count("*").alias("passages")).crossJoin(totals).crossJoin(found)
            .withColumn("share", F.coalesce(F.try_divide("found", "copied").cast("double"), F.lit(0.0))))


# ----------------------------------------------------- filing retrieval jobs

def _retrieval(spark: SparkSession, root: str):
    return FilingRetrieval(spark, root)


def _filing_queries(r) -> DataFrame:
    return r.queries.filter(F.col("query").isNotNull())


def _corpus_query_search(spark: SparkSession, root: str, hashed: bool = False,
                         candidates=None, r=None) -> DataFrame:
    r = r or _retrieval(spark, root)
    idx = r.corpus_index(hashed)
    qterms = retrieval.query_term_counts(_filing_queries(r), ["variable", "query_pos"], hashed=hashed)
    return retrieval.corpus_search(idx, qterms, ["variable", "query_pos"], TOP_K, candidates)


def corpus_search_queries(spark: SparkSession, root: str) -> DataFrame:
    """Top-5 filing chunks of every configured query with one corpus-wide IDF."""
    return _corpus_query_search(spark, root)


def retrieve_by_year(spark: SparkSession, root: str, year: int = 2006) -> DataFrame:
    """Corpus-wide query search restricted to filings of one year (IDF not refitted)."""
    return _corpus_query_search(spark, root, candidates=F.col("doc_year") == year)


def retrieve_variable_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per document and variable: its queries' top-5 lists merged into at most ten hits."""
    return _retrieval(spark, root).hits


def retrieval_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per document and configured variable: merged hit count and best score (0 if none)."""
    r = _retrieval(spark, root)
    pairs = r.documents.select("cik_norm").crossJoin(r.variables.select("variable"))
    agg = r.hits.groupBy("cik_norm", "variable").agg(F.count("*").alias("hits"),
                                                       F.max("score").alias("top_score"))
    return pairs.join(agg, ["cik_norm", "variable"], "left").select(
        "cik_norm", "variable", F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
        F.coalesce("top_score", F.lit(0.0)).alias("top_score"))


def query_hit_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per document and variable: distinct, listed and shared chunks of its queries' top-5 lists."""
    return retrieval.query_hit_overlap(_retrieval(spark, root).query_hits(), "cik_norm")


def query_term_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Every query term with its corpus document frequency, IDF and weight."""
    r = _retrieval(spark, root)
    idx = r.corpus_index()
    qterms = retrieval.query_term_counts(_filing_queries(r), ["variable", "query_pos"])
    n = idx.n_chunks
    j = qterms.join(idx.terms.select("term", "df"), "term", "left")
    df = F.coalesce("df", F.lit(0)).cast("long")
    idf = F.log(F.lit(n + 1.0) / (df + 1))
    return j.select("variable", "query_pos", "term", F.col("qtf").cast("long").alias("tf"),
                    df.alias("df"), idf.alias("idf"), (F.col("qtf") * idf).alias("weight"))


def hashed_vs_term_hits(spark: SparkSession, root: str) -> DataFrame:
    """How far hashed-bucket scoring moves each query's corpus top 5 from exact-term scoring."""
    r = _retrieval(spark, root)
    q = ["variable", "query_pos"]
    term = _corpus_query_search(spark, root, r=r).withColumn("_t", F.lit(True))
    hashed = _corpus_query_search(spark, root, hashed=True, r=r).withColumn("_h", F.lit(True))
    keys = [*q, "cik_norm", "chunk_id"]
    j = term.select(*keys, "_t", F.col("rank").alias("_tr")).join(
        hashed.select(*keys, "_h", F.col("rank").alias("_hr")), keys, "full")
    firsts = j.groupBy(*q).agg(
        F.max(F.when(F.col("_tr") == 1, F.struct("cik_norm", "chunk_id"))).alias("_t1"),
        F.max(F.when(F.col("_hr") == 1, F.struct("cik_norm", "chunk_id"))).alias("_h1"),
        F.count_if(F.col("_t") & F.col("_h")).cast("int").alias("in_both"),
        F.count_if(F.col("_t") & F.col("_h").isNull()).cast("int").alias("term_only"),
        F.count_if(F.col("_h") & F.col("_t").isNull()).cast("int").alias("hashed_only"))
    queries = _filing_queries(r).select(*q)
    out = queries.join(firsts, q, "left")
    return out.select(*q, *[F.coalesce(c, F.lit(0)).cast("int").alias(c)
                            for c in ("in_both", "term_only", "hashed_only")],
                      F.coalesce(F.col("_t1").isNotNull() & F.col("_h1").isNotNull()
                                 & (F.col("_t1") == F.col("_h1")), F.lit(False)).alias("same_first"))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of merged hit scores per variable."""
    hits = _retrieval(spark, root).hits
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], 10000)
    return hits.groupBy("variable").agg(F.count("*").alias("hits"), q.alias("q")).select(
        "variable", "hits", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def top_terms_per_document(spark: SparkSession, root: str) -> DataFrame:
    """Ten most characteristic terms of each corpus document by document-level TF-IDF.

    Each document is indexed as a single chunk of a corpus-scope index, so
    ``idf = ln((D + 1) / (df + 1))`` over documents.
    """
    docs = Tables(spark, root).documents.select("doc_id", F.lit(0).cast("long").alias("chunk_id"), "text")
    weighted, *_ = index.corpus_weights(docs, ["doc_id"], fresh_dir(spark, "document_terms"))
    win = Window.partitionBy("doc_id").orderBy(F.col("weight").desc(), "term")
    return (weighted.filter(F.col("weight") > 0)
            .withColumn("rank", F.row_number().over(win).cast("int"))
            .filter(F.col("rank") <= 10).select("doc_id", "rank", "term", "weight"))


def approx_distinct_terms(spark: SparkSession, root: str) -> DataFrame:
    """Estimated vocabulary size of the corpus documents of each filing year."""
    docs = documents.corpus_documents(Tables(spark, root).filings).filter(F.col("status") == "ok")
    per_year = docs.groupBy("doc_year").agg(F.count("*").alias("documents"))
    terms = (explode_tokens(docs, ["doc_year"], F.col("text"), distinct=True)
             .groupBy("doc_year").agg(F.approx_count_distinct("term", 0.01).alias("distinct_terms")))
    return per_year.join(terms, "doc_year", "left").select(
        "doc_year", "documents", F.coalesce("distinct_terms", F.lit(0)).cast("long").alias("distinct_terms"))


_INDEX_SCHEMA = T.StructType([
    T.StructField("cik_norm", T.StringType()), T.StructField("chunk_id", T.LongType()),
    T.StructField("term", T.StringType()), T.StructField("tf", T.LongType()),
    T.StructField("idf", T.DoubleType()), T.StructField("weight", T.DoubleType()),
    T.StructField("norm", T.DoubleType()),
])


def append_document_index(spark: SparkSession, root: str) -> DataFrame:
    """Index the filers of later requests into an existing per-document index.

    Requests before the median request time are indexed first; the second
    batch adds only documents not yet indexed and returns their rows.  IDF is
    per document, so earlier rows never change.
    """
    t = Tables(spark, root)
    req = t.filing_requests
    at = F.unix_micros("requested_at")
    middle = F.lit(median(req.select(at.alias("at")), "at"))
    first, second = req.filter(at < middle), req.filter(at >= middle)
    work = fresh_dir(spark, "append_index")
    index_path = f"{work}/index"

    def index_batch(batch: DataFrame, n: int) -> DataFrame:
        store = corpus.build_document_store(t.filings, batch, f"{work}/store")
        docs = store.filter(F.col("status") == "ok").select("cik_norm", "text")
        indexed = try_read(spark, index_path, _INDEX_SCHEMA)
        if indexed is not None:
            docs = docs.join(indexed.select("cik_norm").distinct(), "cik_norm", "left_anti")
        new_docs = write_table(docs, f"{work}/new_documents_{n}")
        cut = chunking.chunk_documents(new_docs, ["cik_norm"])
        postings = index.document_index(cut, "cik_norm").postings.select(*_INDEX_SCHEMA.fieldNames())
        postings.write.mode("append").parquet(index_path)
        return new_docs.select("cik_norm")

    index_batch(first, 1)
    added = index_batch(second, 2)
    return spark.read.schema(_INDEX_SCHEMA).parquet(index_path).join(added, "cik_norm", "left_semi")


# ----------------------------------------------------------------- extraction

def plan_extraction_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Tasks per valid request, allowed observation year and configured variable.

    Rejected requests (no_target, not_found, empty, invalid_years) are written
    to their own table.
    """
    r = _retrieval(spark, root)
    tasks, rejected = r.planned
    write_table(rejected, f"{r.work}/rejected_requests")
    return tasks.select("request_id", "obs_year", "variable", "cik_norm", "doc_year", "var_pos",
                        "var_type", "mode")


def assemble_task_contexts(spark: SparkSession, root: str) -> DataFrame:
    """Every task with its document's two best hits for its variable as context."""
    return _retrieval(spark, root).task_contexts.select(
        "request_id", "obs_year", "variable", "cik_norm", "context", "ids")


def render_prompts(spark: SparkSession, root: str) -> DataFrame:
    """System and user prompt of every task from its variable's templates."""
    return _retrieval(spark, root).prompts.select(
        "request_id", "obs_year", "variable", "kind", "system_prompt", "user_prompt")


def distinct_prompts(spark: SparkSession, root: str) -> DataFrame:
    """The distinct prompts that must be sent, with how many tasks share each."""
    return extraction.distinct_prompts(_retrieval(spark, root).prompts).select(
        "system_prompt", "user_prompt", "variable", "tasks", "first_request_id")


def extract_facts_by_rules(spark: SparkSession, root: str) -> DataFrame:
    """Each task's value read by native rules from its two best context chunks."""
    return _retrieval(spark, root).rule_extractions.select(
        "request_id", "cik_norm", "obs_year", "variable", "tag", "value_json", "source_text", "ids")


def amount_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Every dollar amount in millions or billions of the assembled documents."""
    return extraction.amount_mentions(FilingCorpus(spark, root).documents)


def year_series_facts(spark: SparkSession, root: str) -> DataFrame:
    """Year-by-year numeric facts after each variable's anchor, over whole documents."""
    c = FilingCorpus(spark, root)
    return extraction.year_series_facts(c.documents, c.tables.variable_specs)


def rejected_fact_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Sentences holding an anchor that cannot be read as a year-by-year series."""
    c = FilingCorpus(spark, root)
    return extraction.rejected_fact_sentences(c.documents, c.tables.variable_specs)


def segment_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary labels of each categorical variable that each document mentions."""
    c = FilingCorpus(spark, root)
    return extraction.segment_mentions(c.documents, c.tables.variable_specs)


def segment_label_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Documents mentioning each label per filing year, and their share."""
    c = FilingCorpus(spark, root)
    m = extraction.segment_mentions(c.documents, c.tables.variable_specs)
    return extraction.segment_label_frequency(m, c.documents)


def fact_coverage_by_variable(spark: SparkSession, root: str) -> DataFrame:
    """Share of documents per filing year where each numeric variable's fact is found."""
    c = FilingCorpus(spark, root)
    facts = extraction.year_series_facts(c.documents, c.tables.variable_specs)
    return extraction.fact_coverage(facts, c.documents, c.tables.variable_specs).select(
        "variable", "doc_year", "documents", "with_fact", "full_series", "share")


def _facts_of_filings(t: Tables) -> DataFrame:
    """Year-by-year facts of every filing, with its filer and year."""
    docs = documents.filing_documents(t.filings.filter(norm_cik(F.col("cik")) != ""))
    filing = F.struct("cik_norm", "doc_year", "file_name").alias("filing")
    facts = extraction.year_series_facts(docs.select(filing, "text"), t.variable_specs, key="filing")
    return facts.select("filing.*", "variable", "obs_year", "value")


def restated_facts(spark: SparkSession, root: str) -> DataFrame:
    """Filers whose filings state different values for one variable and year."""
    g = _facts_of_filings(Tables(spark, root)).groupBy("cik_norm", "variable", "obs_year").agg(
        F.count("*").alias("filings"), F.count_distinct("value").alias("distinct_values"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    return g.filter((F.col("filings") >= 2) & (F.col("distinct_values") > 1))


def filer_fact_history(spark: SparkSession, root: str) -> DataFrame:
    """One history per filer and variable over all its filings, the newest filing's figure counting."""
    newest = F.max_by(F.struct("value", "doc_year", "file_name"), F.struct("doc_year", "file_name"))
    history = (_facts_of_filings(Tables(spark, root)).groupBy("cik_norm", "variable", "obs_year")
               .agg(newest.alias("n")).select("cik_norm", "variable", "obs_year", "n.*"))
    by_year = Window.partitionBy("cik_norm", "variable").orderBy("obs_year")
    follows = F.lag("obs_year").over(by_year) == F.col("obs_year") - 1
    return history.select("cik_norm", "variable", "obs_year", "value",
                          F.when(follows, F.col("value") - F.lag("value").over(by_year)).alias("change"),
                          "doc_year", "file_name")


# ----------------------------------------------------------------- evaluation

def _truth(t: Tables) -> DataFrame:
    return evaluation.ingest_truth(t.annotations)


def _comparisons(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return evaluation.score_extractions(t.extracted_values, _truth(t), t.variable_specs)


def ingest_truth_sets(spark: SparkSession, root: str) -> DataFrame:
    """One expected value per file, observation year and variable (later entries win)."""
    return _truth(Tables(spark, root))


def truth_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Truth records with repeated or missing years, unknown variables or unusable values."""
    t = Tables(spark, root)
    return evaluation.truth_quality(t.annotations, t.variable_specs)


def upsert_extractions(spark: SparkSession, root: str) -> DataFrame:
    """The current extraction table: the latest row of every key over all runs.

    Runs are merged into the stored current table by key; merging a run that
    is already in it changes nothing.
    """
    key = ["cik", "file_name", "obs_year", "variable"]
    incoming = Tables(spark, root).extracted_values
    return merge_extractions(incoming, key, input_dir(spark, "current_extractions", incoming))


def merge_extractions(incoming: DataFrame, key: list[str], path: str) -> DataFrame:
    """Merge rows into the current table stored at ``path`` and return it.

    Only rows that replace or add a key are appended, and a key's latest stored
    row is its current one, so merging a run again writes nothing.
    """
    latest = evaluation.latest_extractions(incoming, key)
    stored = try_read(incoming.sparkSession, path, incoming.schema)
    if stored is not None:
        known = evaluation.latest_extractions(stored, key).select(
            *[F.col(c).alias(f"_{c}") for c in key], F.struct("run_at", "run_id").alias("_at"))
        same = F.lit(True)
        for c in key:
            same = same & F.equal_null(F.col(c), F.col(f"_{c}"))
        latest = latest.join(known, same & (F.struct("run_at", "run_id") <= F.col("_at")), "left_anti")
    latest.write.mode("append").parquet(path)
    return evaluation.latest_extractions(incoming.sparkSession.read.schema(incoming.schema).parquet(path), key)


def score_extractions(spark: SparkSession, root: str) -> DataFrame:
    """Latest extraction of every key compared with its truth."""
    return _comparisons(spark, root)


def accuracy_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy per variable and year, per variable, and overall."""
    return evaluation.accuracy_by_group(_comparisons(spark, root))


def run_accuracy_history(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of each past extraction run on its own rows."""
    t = Tables(spark, root)
    return evaluation.run_accuracy_history(t.extracted_values, _truth(t), t.variable_specs)


def extraction_drift_between_runs(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose value changed between consecutive runs that extracted them."""
    return evaluation.extraction_drift(Tables(spark, root).extracted_values)


def run_summary_records(spark: SparkSession, root: str) -> DataFrame:
    """Per document: comparisons, matches, accuracy, years and variables covered."""
    return evaluation.run_summary_records(_comparisons(spark, root))


def truth_extraction_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per variable: keys with both an extraction and truth, or only one of them."""
    t = Tables(spark, root)
    return evaluation.truth_extraction_coverage(t.extracted_values, _truth(t))


def label_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Per categorical variable and label: extracted, expected and both counts."""
    t = Tables(spark, root)
    return evaluation.label_confusion(t.extracted_values, _truth(t), t.variable_specs)


def numeric_error_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Relative-error buckets of current numeric extractions per variable."""
    return evaluation.numeric_error_distribution(_comparisons(spark, root),
                                                 Tables(spark, root).variable_specs)


def write_result_reports(spark: SparkSession, root: str) -> DataFrame:
    """Write the flat CSV report and the nested JSON summary; return the flat rows."""
    comparisons = _comparisons(spark, root)
    out = fresh_dir(spark, "reports")
    flat = evaluation.results_table(comparisons, Tables(spark, root).variable_specs)
    reports.write_csv_report(flat, f"{out}/results_csv")
    reports.write_json_summary(evaluation.run_summary(comparisons), f"{out}/summary_json")
    return evaluation.in_report_order(reports.read_csv_report(spark, f"{out}/results_csv"),
                                      Tables(spark, root).variable_specs)


def score_rule_extractions(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy per variable of the rule-based extractions of all planned tasks."""
    r = _retrieval(spark, root)
    ex = r.rule_extractions.select("file_name", "obs_year", "variable", "value_json", "var_type")
    scored = evaluation.score(ex, _truth(r.tables), r.specs, var_type_col="var_type")
    return evaluation.accuracy_by_variable(scored)


# -------------------------------------------------------------------- replies

def validate_model_replies(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every distinct reply; replies that are not ok go to quarantine."""
    v = write_table(replies.validate_replies(Tables(spark, root).model_replies),
                    fresh_dir(spark, "validated_replies"))
    v.filter(F.col("outcome") != "ok").write.parquet(fresh_dir(spark, "replies_quarantine"))
    return v


def replay_model_replies(spark: SparkSession, root: str) -> DataFrame:
    """One extraction per task from the logged replies."""
    return replies.replay(Tables(spark, root).model_replies).drop("model")


def resume_model_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Tasks still needing a call, with the attempts they have used.

    The reply log is written out first, so the list is computed from stored
    replies and a restart never repeats a successful (paid) call.
    """
    log = write_table(Tables(spark, root).model_replies.select(*MODEL_REPLIES.fieldNames()),
                      fresh_dir(spark, "reply_log"))
    return replies.resume(log)


def reply_format_mix(spark: SparkSession, root: str) -> DataFrame:
    """Forms model replies take per backend model, with counts and shares."""
    return replies.reply_format_mix(Tables(spark, root).model_replies)


def request_call_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per request: calls, retries, back-off wait and transport errors."""
    return replies.request_call_stats(Tables(spark, root).model_replies)


def request_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per request: planned tasks answered, exhausted, retrying or not started."""
    r = _retrieval(spark, root)
    log = r.tables.model_replies
    planned = r.tasks.select("request_id", "obs_year", "variable", "file_name")
    t = replies.task_outcomes(replies.classified(log))
    state = t.select(*replies.TASK, F.col("used").isNotNull().alias("_ok"), "attempts")
    j = planned.join(state, replies.TASK, "left")
    budget = replies.MAX_ATTEMPTS
    return j.groupBy("request_id").agg(
        F.count("*").alias("planned"),
        F.count_if(F.col("_ok")).alias("answered"),
        F.count_if(~F.col("_ok") & (F.col("attempts") >= budget)).alias("exhausted"),
        F.count_if(~F.col("_ok") & (F.col("attempts") < budget)).alias("retrying"),
        F.count_if(F.col("_ok").isNull()).alias("not_started"))


def model_accuracy_by_backend(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of logged model extractions per backend model and variable."""
    t = Tables(spark, root)
    tasks = replies.replay(t.model_replies)
    scored = evaluation.score(tasks, _truth(t), t.variable_specs)
    return scored.groupBy("model", "variable").agg(
        F.count("*").alias("tasks"), F.count_if(F.col("extracted").isNotNull()).alias("ok_tasks"),
        F.count_if("match").alias("matches")).withColumn(
        "accuracy", (F.col("matches") / F.col("tasks")).cast("double"))


def late_replies(spark: SparkSession, root: str) -> DataFrame:
    """Per day of sending: replies, those more than an hour late, and the worst delay."""
    return replies.late_replies(Tables(spark, root).model_replies)


def approx_reply_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and tail reply latency per backend model and day."""
    return replies.latency_quantiles(Tables(spark, root).model_replies)


def reply_health_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour of sending: calls, errors, bad replies, ok and mean latency (streamed)."""
    return streams.reply_health_stream(spark, root, stream_dir(spark, "reply_health", root))


# ------------------------------------------------------------------ inference

def _answers(r, prompts: DataFrame, factory, log: str | None) -> DataFrame:
    """Final answer of each distinct prompt.

    ``log`` is the folder where replies are kept and found again.  Without one, the
    offline reader's replies stay with the input files, and a backend's with the run.
    """
    if log is None:
        log = f"{r.work}/model_log" if factory else input_dir(r.spark, "passage_reader", r.tables.filings)
    attempts = inference.answer_prompts(prompts, factory or inference.passage_reader, log)
    asked = prompts.select(*inference.PROMPT).distinct()
    return inference.final_attempts(attempts.join(asked, inference.PROMPT, "left_semi"), inference.PROMPT)


def _model_extractions(r, prompts: DataFrame, factory, log: str | None = None) -> DataFrame:
    """Send each distinct prompt once and give each task its answer."""
    return prompts.join(_answers(r, prompts, factory, log), inference.PROMPT, "left").select(
        "request_id", "cik_norm", "obs_year", "variable", F.col("kind").alias("tag"),
        F.when(F.col("outcome") == "ok", F.col("value_json")).alias("value_json"),
        F.when(F.col("outcome") == "ok", F.col("source_text")).alias("source_text"), "ids",
        F.when(F.col("outcome") != "ok", F.col("outcome")).alias("error"), "attempts")


def extract_facts_by_model(spark: SparkSession, root: str, factory=None, log: str | None = None) -> DataFrame:
    """Each task's value from a language-model backend (offline passage reader by default)."""
    r = _retrieval(spark, root)
    return _model_extractions(r, r.prompts, factory, log)


def open_vocabulary_segments(spark: SparkSession, root: str, factory=None, log: str | None = None) -> DataFrame:
    """Business segments named by a model for each segments task, with no vocabulary given."""
    r = _retrieval(spark, root)
    return _model_extractions(r, r.prompts.filter(F.col("kind") == "segments"), factory, log)


def retry_model_calls(spark: SparkSession, root: str, factory=None, log: str | None = None) -> DataFrame:
    """Answers for the planned tasks that have no good reply yet and attempts left.

    Tasks with the same prompt share one call and its retries.
    """
    r = _retrieval(spark, root)
    state = replies.task_outcomes(replies.classified(r.tables.model_replies))
    pending = (r.prompts.join(state, replies.TASK, "left")
               .filter(F.col("used").isNull() & (F.coalesce("attempts", F.lit(0)) < replies.MAX_ATTEMPTS))
               .select(*replies.TASK, *inference.PROMPT))
    pending = write_table(pending, f"{r.work}/pending_tasks")
    answers = _answers(r, pending, factory, log).withColumnRenamed("attempts", "calls")
    return pending.join(answers, inference.PROMPT).select(
        *replies.TASK, "calls", "outcome", "value_json", "source_text", "error",
        F.when(F.col("outcome") == "ok", "answered").otherwise("exhausted").alias("status"))


def extraction_run(spark: SparkSession, root: str, factory=None) -> DataFrame:
    """End-to-end run: documents, chunks, index, retrieval, extraction, scoring, reports.

    Extraction uses the native rules, or a model backend when ``factory`` is
    given.  Writes the CSV and JSON reports and returns the flat result rows.
    """
    r = _retrieval(spark, root)
    if factory is None:
        ex = r.rule_extractions.select("file_name", "obs_year", "variable", "value_json", "var_type")
    else:
        m = _model_extractions(r, r.prompts, factory)
        ex = m.join(r.tasks.select("request_id", "obs_year", "variable", "file_name", "var_type"),
                    ["request_id", "obs_year", "variable"]).select(
            "file_name", "obs_year", "variable", "value_json", "var_type")
    ex = ex.dropDuplicates(["file_name", "obs_year", "variable"])
    scored = evaluation.score(ex, _truth(r.tables), r.specs, var_type_col="var_type")
    comparisons = write_table(scored.select(*evaluation.COMPARISON_COLUMNS), f"{r.work}/comparisons")
    flat = evaluation.results_table(comparisons, r.specs)
    reports.write_csv_report(flat, f"{r.work}/results_csv")
    reports.write_json_summary(evaluation.run_summary(comparisons), f"{r.work}/summary_json")
    return evaluation.in_report_order(reports.read_csv_report(spark, f"{r.work}/results_csv"), r.specs)


def extraction_run_record(spark: SparkSession, root: str) -> DataFrame:
    """The one record of a rule-based run: time, years, comparisons, matches and accuracy.

    The record is written as JSON beside the run's comparisons by observation year.
    """
    r = _retrieval(spark, root)
    ex = r.rule_extractions.select("file_name", "obs_year", "variable", "value_json", "var_type")
    scored = evaluation.score(ex, _truth(r.tables), r.specs, var_type_col="var_type")
    comparisons = write_table(scored.select(*evaluation.COMPARISON_COLUMNS), f"{r.work}/comparisons",
                              partition_by=["obs_year"])
    record = write_table(evaluation.run_record(comparisons), f"{r.work}/run_record")
    record.write.mode("overwrite").json(f"{r.work}/run_record_json")
    return record


# ------------------------------------------------------------------ streaming

def stream_parse_replies(spark: SparkSession, root: str) -> DataFrame:
    """Current parsed extraction per task, kept up to date from a reply stream."""
    return streams.parse_replies_stream(spark, root, stream_dir(spark, "replies", root))


def stream_extraction_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current extraction per key, kept up to date from a stream of extraction records."""
    return streams.extraction_upsert_stream(spark, root, stream_dir(spark, "upsert", root))


def stream_document_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One document per filer, kept up to date from a stream of raw filings."""
    return streams.document_ingest_stream(spark, root, stream_dir(spark, "documents", root))


def daily_accuracy_stream(spark: SparkSession, root: str) -> DataFrame:
    """Extraction accuracy per day of run_at, from a stream of extraction records."""
    t = Tables(spark, root)
    return streams.daily_accuracy_stream(spark, root, _truth(t), t.variable_specs,
                                         stream_dir(spark, "daily", root))
