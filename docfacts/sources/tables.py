"""Explicit schemas and readers for the tables the jobs consume.

Every reader takes the folder holding ``<name>.parquet`` files; nothing here
infers a schema, so a malformed file fails loudly instead of drifting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 20 report sections of a filing, in the order documents are assembled.
SECTION_KEYS = ["1", "1a", "1b", "2", "3", "4", "5", "6", "7", "7a",
                "8", "9", "9a", "9b", "10", "11", "12", "13", "14", "15"]
SECTION_COLUMNS = [f"section_{k}" for k in SECTION_KEYS]

FILINGS = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("file_name", "cik", "year", "company", "split")]
    + [T.StructField(c, T.StringType()) for c in SECTION_COLUMNS])

TRUTH_VARIABLE = T.StructType([
    T.StructField("variable", T.StringType()),
    T.StructField("value_json", T.StringType()),
    T.StructField("source_chunk_ids", T.ArrayType(T.LongType())),
])
TRUTH_ENTRY = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("filing_date", T.StringType()),
    T.StructField("variables", T.ArrayType(TRUTH_VARIABLE)),
])
ANNOTATIONS = T.StructType([
    T.StructField("truth_id", T.LongType()),
    T.StructField("cik", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("doc_year", T.IntegerType()),
    T.StructField("source", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("entries", T.ArrayType(TRUTH_ENTRY)),
])

FILING_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("target_cik", T.StringType()),
    T.StructField("years", T.ArrayType(T.IntegerType())),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("requested_by", T.StringType()),
])

MODEL_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("cik", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("obs_year", T.IntegerType()),
    T.StructField("variable", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("model", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("raw_reply", T.StringType()),
    T.StructField("error", T.StringType()),
])

EXTRACTED_VALUES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("run_at", T.TimestampType()),
    T.StructField("cik", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("obs_year", T.IntegerType()),
    T.StructField("variable", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("value_json", T.StringType()),
    T.StructField("source_text", T.StringType()),
    T.StructField("ids", T.ArrayType(T.LongType())),
    T.StructField("error", T.StringType()),
])

VARIABLE_SPECS = T.StructType([
    T.StructField("variable", T.StringType()),
    T.StructField("var_pos", T.IntegerType()),
    T.StructField("var_type", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("anchor", T.StringType()),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("system_template", T.StringType()),
    T.StructField("user_template", T.StringType()),
])

SEARCH_QUERIES = T.StructType([
    T.StructField("variable", T.StringType()),
    T.StructField("query_pos", T.IntegerType()),
    T.StructField("query", T.StringType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

BENCHMARK = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("text", T.StringType()),
])

SCHEMAS = {
    "filings": FILINGS,
    "annotations": ANNOTATIONS,
    "filing_requests": FILING_REQUESTS,
    "model_replies": MODEL_REPLIES,
    "extracted_values": EXTRACTED_VALUES,
    "variable_specs": VARIABLE_SPECS,
    "search_queries": SEARCH_QUERIES,
    "documents": DOCUMENTS,
    "benchmark": BENCHMARK,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, prefix: str = "") -> DataFrame:
    """Read ``<root>/<prefix><name>.parquet`` with the schema declared for ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, prefix + name))


# Tables that every corpus in a folder has of its own; the others serve all of them.
CORPUS_TABLES = ("filings", "annotations", "filing_requests", "model_replies")


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).filings``.

    A second corpus in the folder has its own tables under a prefix, such as
    ``prose_filings``; ``Tables(spark, root, "prose_").filings`` reads them.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root
        self.prefix = prefix

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name, self.prefix if name in CORPUS_TABLES else "")
