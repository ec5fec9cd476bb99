"""Row numbers over a whole table without bringing it into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docfacts.session import fresh_dir
from docfacts.sources.stores import write_table


def numbered(rows: DataFrame, order: list[str], name: str = "place") -> DataFrame:
    """The rows with their position, from 0, in the given order, which should have no ties.

    Rows are dealt over ranges of the order and counted within them; only the
    ranges' totals are added up in one place.
    """
    placed = write_table(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()),
                         fresh_dir(rows.sparkSession, "places"))
    earlier = Window.partitionBy(F.lit(0)).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("_range").agg(F.count("*").alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return placed.withColumn(name, within).join(before, "_range").withColumn(
        name, F.col(name) + F.col("_before")).drop("_range", "_before")
