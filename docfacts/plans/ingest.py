"""Jobs that read raw files: filings as JSON lines per split, ground truth as nested JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfacts.operators import documents, evaluation
from docfacts.session import fresh_dir
from docfacts.sources.files import read_filing_lines, read_ground_truth_json
from docfacts.sources.stores import write_table


def filings_from_files(spark: SparkSession, paths_by_split: dict[str, str], quarantine: str | None = None) -> DataFrame:
    """Every line of the split files: its filing with the combined text, or ``readable`` false and nulls.

    Broken lines are kept as they stand, with their split, in the table ``quarantine``.
    """
    lines = read_filing_lines(spark, paths_by_split)
    broken = lines.filter(F.col("broken").isNotNull()).select("split", F.col("broken").alias("line"))
    write_table(broken, quarantine or fresh_dir(spark, "broken_filing_lines"))
    readable = F.col("broken").isNull()
    return lines.select("split", readable.alias("readable"), "file_name", "cik", "year", "company",
                        F.when(readable, documents.combined_text()).alias("text"))


def truth_from_files(spark: SparkSession, path: str) -> DataFrame:
    """One typed expected value per filing, observation year and variable, from nested JSON files."""
    return evaluation.typed_truth(evaluation.ingest_truth(read_ground_truth_json(spark, path)))
