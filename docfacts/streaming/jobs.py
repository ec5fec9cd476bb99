"""Streaming versions of the reply, extraction and document jobs.

Each stream reads one table's Parquet files as they arrive (in any order and
batching), keeps its state in a checkpoint, and writes changed keys into a
:class:`~docfacts.sources.keyed.KeyedTable` from ``foreachBatch``.  No
watermark drops rows: the final table covers every row however late it
arrives, which is what the batch jobs compute over the whole table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfacts.functions.time import utc_date
from docfacts.operators import documents, evaluation, replies
from docfacts.sources.keyed import KeyedTable, latest_batch
from docfacts.sources.tables import SCHEMAS

FILES_PER_BATCH = 1000


def read_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream a table of ``folder``: its ``<table>*.parquet`` files, or the files in a folder of that name."""
    return (spark.readStream.schema(SCHEMAS[table])
            .option("maxFilesPerTrigger", FILES_PER_BATCH)
            .parquet(f"{folder}/{table}*.parquet"))


def _run(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Give everything that has arrived to ``sink`` in micro-batches, going on where the last run stopped."""
    q = (stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()


REPLAY_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("obs_year", T.IntegerType()), T.StructField("variable", T.StringType()),
    T.StructField("attempts", T.IntegerType()), T.StructField("value_json", T.StringType()),
    T.StructField("source_text", T.StringType()), T.StructField("error", T.StringType()),
])


def parse_replies_stream(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Current parsed extraction per task from a stream of model replies."""
    table = KeyedTable(f"{work}/replay", REPLAY_SCHEMA, latest_batch(replies.TASK))
    rows = read_stream(spark, folder, "model_replies").dropDuplicates(["reply_id"])
    c = rows.withColumn("_c", replies.classify_reply(F.col("raw_reply"), F.col("error"))) \
        .select("*", "_c.*").drop("_c")
    ok = F.col("outcome") == "ok"
    agg = c.groupBy(*replies.TASK).agg(
        F.count("*").cast("int").alias("attempts"),
        F.min(F.when(ok, F.struct("sent_at", "reply_id", "value_json", "source_text"))).alias("used"),
        F.max(F.struct("sent_at", "reply_id", "outcome")).alias("last"))
    out = agg.select(*replies.TASK, "attempts", F.col("used.value_json").alias("value_json"),
                     F.col("used.source_text").alias("source_text"),
                     F.when(F.col("used").isNull(), F.col("last.outcome")).alias("error"))
    _run(out, table.upsert, f"{work}/checkpoint-replay")
    return table.current(spark)


def extraction_upsert_stream(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Current extraction per key from a stream of extraction records.

    Each batch stores its own latest record of every key, and the latest of
    those is the current one, so the stream itself keeps no state.
    """
    def latest(rows: DataFrame) -> DataFrame:
        return evaluation.latest_extractions(rows, ["cik", "file_name", "obs_year", "variable"])

    table = KeyedTable(f"{work}/current", SCHEMAS["extracted_values"], latest)
    _run(read_stream(spark, folder, "extracted_values"), lambda batch, n: table.upsert(latest(batch), n),
         f"{work}/checkpoint-upsert")
    return table.current(spark)


DAILY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("total", T.LongType()),
    T.StructField("matches", T.LongType()), T.StructField("accuracy", T.DoubleType()),
])


def daily_accuracy_stream(spark: SparkSession, folder: str, truth: DataFrame, specs: DataFrame,
                          work: str) -> DataFrame:
    """Accuracy per UTC day of run_at as extraction records stream in.

    Exact repeats count once; the stream remembers rows by a SHA-256 digest, not by their text.
    """
    table = KeyedTable(f"{work}/daily", DAILY_SCHEMA, latest_batch(["day"]))
    # Fields are named and nulls left out, so different rows have different JSON.
    whole = F.to_json(F.struct("*"), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    rows = (read_stream(spark, folder, "extracted_values").withColumn("_digest", F.unhex(F.sha2(whole, 256)))
            .dropDuplicates(["_digest"]).drop("_digest"))
    scored = evaluation.score(rows, truth, specs)
    agg = scored.groupBy(utc_date(F.col("run_at")).alias("day")).agg(
        F.count("*").alias("total"), F.count_if("match").alias("matches"))
    out = agg.withColumn("accuracy", (F.col("matches") / F.col("total")).cast("double"))
    _run(out, table.upsert, f"{work}/checkpoint-daily")
    return table.current(spark)


HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("calls", T.LongType()),
    T.StructField("transport_errors", T.LongType()), T.StructField("bad_replies", T.LongType()),
    T.StructField("ok", T.LongType()), T.StructField("mean_latency_s", T.DoubleType()),
])


def reply_health_stream(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Calls, errors, bad replies and mean latency per UTC hour of sent_at, as a stream."""
    table = KeyedTable(f"{work}/hourly", HOURLY_SCHEMA, latest_batch(["window_start"]))
    rows = read_stream(spark, folder, "model_replies").dropDuplicates(["reply_id"])
    c = rows.withColumn("_c", replies.classify_reply(F.col("raw_reply"), F.col("error"))) \
        .select("*", "_c.*").drop("_c")
    _run(replies.hourly_health(c), table.upsert, f"{work}/checkpoint-hourly")
    return table.current(spark)


FIRST_FILING_SCHEMA = T.StructType([
    T.StructField("cik_norm", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("cik", T.StringType()), T.StructField("company", T.StringType()),
    T.StructField("split", T.StringType()), T.StructField("doc_year", T.IntegerType()),
    T.StructField("text", T.StringType()),
])


def document_ingest_stream(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """One document per filer from a stream of raw filings.

    Rows failing validation are written to a quarantine table per micro-batch;
    rows that carry a filer id still compete for their filer's document, as in
    the batch job.  Each batch stores the first filing of every filer in it, and
    the first of those is the current one, so an earlier filing arriving late
    replaces it and no text is kept in streaming state.
    """
    table = KeyedTable(f"{work}/documents", FIRST_FILING_SCHEMA, documents.earliest_of_each)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        documents.validate_filings(batch).write.mode("overwrite").parquet(f"{work}/quarantine/batch_id={batch_id}")
        table.upsert(documents.first_filings(batch), batch_id)

    _run(read_stream(spark, folder, "filings"), ingest, f"{work}/checkpoint-documents")
    return documents.as_corpus_documents(table.current(spark))
