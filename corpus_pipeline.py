"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage is a function of ``(spark, docs, folder)`` and works on everything
its predecessor kept; :func:`run` writes every stage's rows and reads them again
for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docfacts.llm import mixing, near_duplicates, packing, passages, quality
from docfacts.session import fresh_dir
from docfacts.sources.stores import write_table


def reject_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the current quality policy rejects."""
    return quality.keep_good(docs)


def remove_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave repeated passages in one place only."""
    return passages.drop_repeated_passages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, by the whole texts as well as by what is left of them."""
    return near_duplicates.keep_one_of_each(docs, spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out sources to their target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the mix into sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", reject_poor_texts),
    ("line dedup", remove_passages),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences from the ``documents`` table in ``folder``."""
    docs, root = spark.read.parquet(f"{folder}/documents.parquet"), fresh_dir(spark, "pipeline")
    for k, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, folder), f"{root}/{k}")
    return docs
