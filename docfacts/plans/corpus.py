"""Shared stages of the filing jobs: store, chunks and indexes, written once per run."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfacts.operators import chunking, documents, extraction, index, retrieval
from docfacts.session import fresh_dir, input_dir
from docfacts.sources.stores import append_missing, only_keys, try_read, write_table
from docfacts.sources.tables import Tables

DOCUMENT_STORE = T.StructType([
    T.StructField("cik_norm", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("cik", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("doc_year", T.IntegerType()),
])


CHUNKS = T.StructType([
    T.StructField("cik_norm", T.StringType()),
    T.StructField("chunk_id", T.LongType()),
    T.StructField("doc_year", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("char_start", T.LongType()),
])


def stored_index(spark: SparkSession, name: str, inputs: list[DataFrame], chunks: Callable[[], DataFrame],
                 keys: list[str], hashed: bool = False, carry: list[str] | None = None) -> index.Index:
    """The corpus index that an earlier run over the same input files finished, or a new one.

    A finished index is entered in a small table, so half-written ones are never read.
    """
    entries = input_dir(spark, name + ("-hashed" if hashed else ""), *inputs)
    known = try_read(spark, entries, "path string, n_chunks bigint, buckets int")
    found = known.orderBy("path").first() if known is not None else None
    if found:
        return index.open_corpus_index(spark, found.path, keys, found.n_chunks, found.buckets, hashed)
    new = index.corpus_index(chunks(), keys, hashed, carry)
    spark.range(1).select(F.lit(new.path).alias("path"), F.lit(new.n_chunks).cast("long").alias("n_chunks"),
                          F.lit(new.buckets).alias("buckets")).write.mode("append").parquet(entries)
    return new


def build_document_store(filings: DataFrame, requests: DataFrame, path: str) -> DataFrame:
    """One assembled document per requested filer, kept in the store at ``path``.

    Filers already in the store are not rebuilt; not_found and empty targets
    are stored with their status.  Returns the store rows of the requested
    filers.
    """
    targets = documents.request_targets(requests)
    store = append_missing(lambda missing: documents.assemble_documents(missing, filings),
                           path, ["cik_norm"], targets, DOCUMENT_STORE, partition_by=["doc_year"])
    return only_keys(store, targets, ["cik_norm"]).select(*documents.DOCUMENT_COLUMNS)


class FilingCorpus:
    """The requested filers' documents, chunks and indexes for one folder of tables.

    Stages are written under ``work`` (a fresh folder per run by default).  The
    document store outlives the run: later runs over the same filings find it
    and append only filers not stored yet.
    """

    def __init__(self, spark: SparkSession, root: str, size: int = chunking.DEFAULT_SIZE,
                 overlap: int = chunking.DEFAULT_OVERLAP, work: str | None = None, prefix: str = ""):
        self.spark = spark
        self.tables = Tables(spark, root, prefix)
        self.size = size
        self.overlap = overlap
        self.work = work or fresh_dir(spark, "filings")

    @cached_property
    def store(self) -> DataFrame:
        return build_document_store(self.tables.filings, self.tables.filing_requests,
                                    input_dir(self.spark, "documents", self.tables.filings))

    @cached_property
    def documents(self) -> DataFrame:
        """Status 'ok' documents."""
        return self.store.filter(F.col("status") == "ok")

    @cached_property
    def chunks(self) -> DataFrame:
        """Chunks of the ok documents, kept like the documents: only new filers are cut."""
        docs = self.documents.select("cik_norm", "doc_year", "text")

        def cut(missing: DataFrame) -> DataFrame:
            return chunking.chunk_documents(only_keys(docs, missing, ["cik_norm"]), ["cik_norm", "doc_year"],
                                            size=self.size, overlap=self.overlap)
        path = input_dir(self.spark, f"chunks-{self.size}-{self.overlap}", self.tables.filings)
        wanted = docs.select("cik_norm")
        stored = append_missing(cut, path, ["cik_norm"], wanted, CHUNKS)
        return only_keys(stored, wanted, ["cik_norm"])

    def document_index(self, hashed: bool = False) -> index.Index:
        return self._doc_index_hashed if hashed else self._doc_index_terms

    @cached_property
    def _doc_index_terms(self) -> index.Index:
        return index.document_index(self.chunks, "cik_norm")

    @cached_property
    def _doc_index_hashed(self) -> index.Index:
        return index.document_index(self.chunks, "cik_norm", hashed=True)

    def corpus_index(self, hashed: bool = False) -> index.Index:
        return self._corpus_hashed if hashed else self._corpus_terms

    @cached_property
    def _corpus_terms(self) -> index.Index:
        return self._stored_corpus_index(False)

    @cached_property
    def _corpus_hashed(self) -> index.Index:
        return self._stored_corpus_index(True)

    def _stored_corpus_index(self, hashed: bool) -> index.Index:
        name = f"filing_index-{self.size}-{self.overlap}"
        return stored_index(self.spark, name, [self.tables.filings, self.tables.filing_requests],
                            lambda: self.chunks, ["cik_norm"], hashed, carry=["doc_year"])


class FilingRetrieval(FilingCorpus):
    """Adds configured variables, per-document hits, tasks and contexts."""

    top_k = 5

    @cached_property
    def specs(self) -> DataFrame:
        return self.tables.variable_specs

    @cached_property
    def queries(self) -> DataFrame:
        return self.tables.search_queries.dropDuplicates(["variable", "query_pos"])

    @cached_property
    def variables(self) -> DataFrame:
        return extraction.configured_variables(self.specs, self.queries)

    @cached_property
    def variable_queries(self) -> DataFrame:
        return self.queries.join(self.variables.select("variable"), "variable", "left_semi")

    def query_hits(self, hashed: bool = False) -> DataFrame:
        """Per document and query: its top-k chunks (document-scope IDF)."""
        qterms = retrieval.query_term_counts(self.variable_queries, ["variable", "query_pos"],
                                                   hashed=hashed)
        return retrieval.document_search(self.document_index(hashed), qterms,
                                               ["variable", "query_pos"], self.top_k)

    @cached_property
    def hits(self) -> DataFrame:
        merged = retrieval.merge_variable_hits(self.query_hits(), "cik_norm",
                                                     self.variable_queries, self.top_k)
        return write_table(merged, f"{self.work}/variable_hits")

    @cached_property
    def planned(self):
        return extraction.plan_tasks(self.tables.filing_requests, self.store, self.variables)

    @cached_property
    def tasks(self) -> DataFrame:
        return self.planned[0]

    @cached_property
    def contexts(self) -> DataFrame:
        return extraction.task_contexts(self.hits, self.chunks)

    @cached_property
    def task_contexts(self) -> DataFrame:
        return extraction.attach_contexts(self.tasks, self.contexts)

    @cached_property
    def prompts(self) -> DataFrame:
        return extraction.render_prompts(self.task_contexts, self.specs)

    @cached_property
    def rule_extractions(self) -> DataFrame:
        return extraction.extract_by_rules(self.tasks, self.contexts, self.specs)
