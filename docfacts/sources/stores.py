"""Stored tables that jobs write and later runs reuse.

Tables are Parquet folders.  Appends add only keys not yet stored, so a rerun
of the same requests writes nothing new; readers always use explicit schemas.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from docfacts.session import fresh_dir


def try_read(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def append_missing(new_rows_for, path: str, keys: list[str], wanted: DataFrame,
                   schema: T.StructType, partition_by: list[str] | None = None) -> DataFrame:
    """Append rows for the keys of ``wanted`` that ``path`` does not hold yet.

    ``new_rows_for(missing_keys)`` builds the rows; the whole stored table is
    returned.  Keys already stored are never rebuilt or rewritten.
    """
    spark = wanted.sparkSession
    existing = try_read(spark, path, schema)
    missing = wanted if existing is None else wanted.join(
        existing.select(*keys), keys, "left_anti")
    writer = new_rows_for(missing).select(*schema.fieldNames()).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(schema).parquet(path)


def only_keys(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """The ``rows`` whose keys are among ``wanted``.

    Where that holds for every row they are returned as they are, because a join
    can shuffle all their text.  Otherwise the planner knows how small the keys are.
    """
    wanted = write_table(wanted.select(*keys).distinct(), fresh_dir(rows.sparkSession, "wanted_keys"))
    others = rows.select(*keys).join(wanted, keys, "left_anti")
    return rows if others.isEmpty() else rows.join(wanted, keys, "left_semi")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back (lineage cut)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_bucketed(df: DataFrame, path: str, keys: list[str], buckets: int, sort_by: str) -> None:
    """Write ``df``, partitioned by a hash of ``keys`` into ``buckets``, for :func:`read_bucketed`.

    Files are sorted, so that a filter on ``sort_by`` reads only the pages that can match.
    """
    name = f"written_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, *keys).sortBy(sort_by).option("path", path).saveAsTable(name)
    df.sparkSession.sql(f"DROP TABLE {name}")  # the catalog's entry; the files stay


def read_bucketed(spark: SparkSession, path: str, keys: list[str], buckets: int) -> DataFrame:
    """A bucketed table by its path; groupings and joins that include ``keys`` need no shuffle."""
    name = f"read_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({', '.join(keys)}) "
              f"INTO {buckets} BUCKETS LOCATION '{path}'")
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table
