"""Task code travels with the tasks: executors need not have the package installed."""

import os
import subprocess
import sys
from pathlib import Path

JOB = """
import sys
sys.path.append(sys.argv[1])  # for this process alone
from pyspark.sql import SparkSession, functions as F
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())

def importable(batches):
    import importlib.util
    import pandas as pd
    for b in batches:
        yield pd.DataFrame({"found": [importlib.util.find_spec("docfacts") is not None]})

assert not any(r.found for r in spark.range(1).mapInPandas(importable, "found boolean").collect())
from docfacts.llm import hard_negatives, language, near_duplicates, pieces, token_links
docs = spark.createDataFrame([(i, f"some words of text number {i % 3}", "en", "s") for i in range(9)], "doc_id long, text string, lang string, source string")
docs.write.parquet(sys.argv[2] + "/documents.parquet")
vectors = spark.createDataFrame([(i, [1.0, float(i)], i % 2) for i in range(9)], "vec_id long, embedding array<double>, label int")
for rows in (near_duplicates.near_duplicate_groups(docs), language.document_languages(spark, sys.argv[2]), pieces.encode_documents(docs),
             token_links.token_links(docs), hard_negatives.hard_negatives(vectors, F.col("vec_id") == 4)):
    assert rows.count()
"""


def test_workers_without_the_package(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    repo = str(Path(__file__).parents[2])
    run = subprocess.run([sys.executable, "-c", JOB, repo, str(tmp_path)], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert run.returncode == 0, run.stderr[-3000:]
