"""Where expected values stand in the text, and where an extraction lost them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfacts.functions.text import decimal_json
from docfacts.operators.evaluation import compare, expected_labels
from docfacts.operators.extraction import stated_amounts


def truth_sources(chunks: DataFrame, truth: DataFrame, specs: DataFrame, key: str) -> DataFrame:
    """``truth`` with ``source_chunk_ids``: the chunks of its document that state each value.

    ``chunks`` has ``key``, ``chunk_id`` and ``text``; ``truth`` has ``key``,
    ``obs_year``, ``variable`` and ``value_json``.  A chunk states a number when an
    accepted sentence pairs the year with a matching amount, and a list when it
    contains every item, ignoring case.  Values that no chunk states, unusable
    values, empty lists and variables without a spec have an empty list.
    """
    place = chunks.select(F.struct(key, "chunk_id").alias("_at"), "text")
    amounts = stated_amounts(place, specs, "_at").select(
        F.col(f"_at.{key}").alias(key), F.col("_at.chunk_id").alias("chunk_id"),
        "variable", "obs_year", decimal_json(F.col("value")).alias("_stated"))
    rows = [key, "obs_year", "variable"]
    numbers = (truth.join(amounts, rows)
               .filter(compare(F.col("_stated"), F.col("value_json"), F.lit("numeric"))["match"])
               .select(*rows, "chunk_id"))

    lists = specs.filter(F.col("var_type") == "categorical").select("variable")
    labelled = (truth.join(lists, "variable", "left_semi")
                .withColumn("_labels", expected_labels(F.col("value_json"))).filter(F.size("_labels") > 0))
    # One row per document, so that each chunk is searched once for all of its document's lists.
    wanted = labelled.groupBy(key).agg(F.collect_list(F.struct("obs_year", "variable", "_labels")).alias("_wanted"))
    low = chunks.select(key, "chunk_id", F.lower("text").alias("_low"))
    found = low.join(wanted, key).select(key, "chunk_id", F.explode(F.filter(
        "_wanted", lambda w: F.forall(w["_labels"], lambda item: F.contains(F.col("_low"), item)))).alias("w"))
    named = found.select(key, F.col("w.obs_year").alias("obs_year"), F.col("w.variable").alias("variable"), "chunk_id")

    ids = numbers.unionByName(named).groupBy(*rows).agg(
        F.sort_array(F.collect_set("chunk_id")).alias("source_chunk_ids"))
    return truth.join(ids, rows, "left").withColumn(
        "source_chunk_ids", F.coalesce("source_chunk_ids", F.array().cast("array<bigint>")))


def loss_stage(match, sources, context_ids):
    """The first stage at which an expected value was lost, or 'correct'."""
    return (F.when(match, "correct").when(F.size(sources) == 0, "not_stated")
            .when(~F.arrays_overlap(sources, context_ids), "not_retrieved").otherwise("misread"))
