"""A membership filter of fixed size, so that a semi-join can drop most rows before any shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 17  # 64 bits each: at most this many rows are broadcast, whatever the size of the keys


def _marked(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """The rows with ``_hit``: whether the place of their ``key`` is taken by one of ``keys``."""
    place = lambda k: F.pmod(F.xxhash64(F.lit("prefilter"), k), F.lit(WORDS * 64))
    k = keys.columns[0]
    bits = (keys.select(place(F.col(k)).alias("p"))
            .groupBy(F.expr("p div 64").alias("_word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(p % 64 as int))")).alias("_bits")))
    probe = rows.withColumn("_place", place(key))
    hit = F.expr("coalesce((shiftrightunsigned(_bits, cast(_place % 64 as int)) & 1L) = 1, false)")
    return (probe.join(F.broadcast(bits), F.expr("_place div 64 = _word"), "left").withColumn("_hit", hit)
            .drop("_place", "_word", "_bits"))


def maybe_in(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` is in the single column of ``keys``, and some others.

    No wanted row is ever lost; a real join must follow.  With more keys than
    bits the filter lets more rows through and stays right.
    """
    return _marked(rows, key, keys).filter("_hit").drop("_hit")


def surely_not_in(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """The rows that ``maybe_in`` leaves out."""
    return _marked(rows, key, keys).filter("not _hit").drop("_hit")
