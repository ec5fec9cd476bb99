"""Exact median of a column of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGES = 4096


def median(rows: DataFrame, column: str) -> float | None:
    """The median of a long column, halfway between the middle two of an even number; null without values.

    Values are counted in equal ranges, then again within the range that holds
    the middle, until it is a single value.  Only counts leave the tasks.
    """
    low, high, n = rows.agg(F.min(column), F.max(column), F.count(column)).first()
    if not n:
        return None
    value, before = F.col(column), (n - 1) // 2  # values in front of the lower middle
    while low < high:
        width = -(-(high - low + 1) // RANGES)
        ranges = (rows.filter(value.between(low, high)).groupBy(F.expr(f"({column} - {low}L) div {width}L").alias("at"))
                  .agg(F.count("*").alias("n")).orderBy("at").collect())
        for r in ranges:
            if before < r.n:
                break
            before -= r.n
        low, high = low + r["at"] * width, min(high, low + (r["at"] + 1) * width - 1)
    if n % 2:
        return float(low)
    up_to, above = rows.agg(F.count_if(value <= low), F.min(F.when(value > low, value))).first()
    return float(low) if up_to > n // 2 else (low + above) / 2
