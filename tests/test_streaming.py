import os
import shutil
import tempfile

import numpy as np
import pyarrow.parquet as pq

from docfacts.operators import documents, evaluation, replies
from docfacts.sources.tables import Tables
from docfacts.streaming import jobs as streams


def _split_table(src, name, parts):
    """Spread a table's rows over ``parts`` files in shuffled order, keeping its schema."""
    folder = tempfile.mkdtemp(prefix="stream-parts-")
    t = pq.read_table(src)
    order = np.random.default_rng(7).permutation(t.num_rows)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"{name}-{i}.parquet")
        pq.write_table(t.take(order[i::parts]), p)
        paths.append(p)
    return paths


def _in_two_phases(paths, run):
    """Run a stream on the first half of the files, then again after the rest arrive."""
    inbox = tempfile.mkdtemp(prefix="stream-in-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    half = len(paths) // 2
    for p in paths[:half]:
        shutil.copy(p, inbox)
    run(inbox, work)
    for p in paths[half:]:
        shutil.copy(p, inbox)
    run(inbox, work)
    return run(inbox, work)


def _same(a, b):
    assert sorted(a, key=repr) == sorted(b, key=repr)


def test_reply_stream_equals_batch_across_restarts(spark, sf001):
    paths = _split_table(f"{sf001}/model_replies.parquet", "model_replies", 4)
    # A reply delivered twice arrives in a later file as an exact copy.
    paths.append(paths[0].replace("-0.parquet", "-9.parquet"))
    shutil.copy(paths[0], paths[-1])
    got = _in_two_phases(paths, lambda i, w: streams.parse_replies_stream(spark, i, w).collect())
    _same(got, replies.replay(Tables(spark, sf001).model_replies).drop("model").collect())


def test_upsert_stream_equals_batch(spark, sf001):
    paths = _split_table(f"{sf001}/extracted_values.parquet", "extracted_values", 4)
    got = _in_two_phases(paths, lambda i, w: streams.extraction_upsert_stream(spark, i, w).collect())
    key = ["cik", "file_name", "obs_year", "variable"]
    want = evaluation.latest_extractions(Tables(spark, sf001).extracted_values, key).collect()
    # Rows tying on (run_at, run_id) may resolve to either copy, so compare the
    # key with the winning run.
    pick = lambda rows: sorted((tuple(r[c] for c in key), r.run_id, r.run_at) for r in rows)
    assert pick(got) == pick(want)


def test_document_ingest_stream_equals_batch(spark, odd):
    paths = _split_table(f"{odd}/filings.parquet", "filings", 4)
    got = _in_two_phases(paths, lambda i, w: streams.document_ingest_stream(spark, i, w).collect())
    _same(got, documents.corpus_documents(Tables(spark, odd).filings).collect())


def test_daily_accuracy_stream_equals_batch(spark, odd):
    from pyspark.sql import functions as F
    t = Tables(spark, odd)
    truth = evaluation.ingest_truth(t.annotations)
    paths = _split_table(f"{odd}/extracted_values.parquet", "extracted_values", 3)
    got = _in_two_phases(paths, lambda i, w: streams.daily_accuracy_stream(
        spark, i, truth, t.variable_specs, w).collect())
    scored = evaluation.score(t.extracted_values.distinct(), truth, t.variable_specs)
    want = scored.groupBy(F.to_date(F.col("run_at")).alias("day")).agg(
        F.count("*").alias("total"), F.count_if("match").alias("matches")).withColumn(
        "accuracy", (F.col("matches") / F.col("total")).cast("double")).collect()
    _same(got, want)
