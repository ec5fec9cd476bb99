"""A table updated by key from streaming micro-batches.

Each micro-batch writes its rows into its own ``batch_id=<n>`` folder with
overwrite semantics, so replaying a batch after a restart rewrites the same
folder instead of adding rows.  The current table is one row per key, merged
from the rows of all batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfacts.sources.stores import try_read


def latest_batch(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge by taking each key's row from the last batch that wrote one.

    Fits streaming aggregations in update mode, which emit the full current row
    of every changed key.
    """
    def merge(rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in keys and c != "batch_id"]
        return (rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch_id").alias("_r"))
                .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest]))
    return merge


class KeyedTable:
    """``merge`` turns the rows of all batches, with their ``batch_id``, into one row per key."""

    def __init__(self, path: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame]):
        self.path = path
        self.schema = schema
        self.merge = merge

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        (batch.select(*self.schema.fieldNames()).write.mode("overwrite")
         .parquet(f"{self.path}/batch_id={batch_id}"))

    def current(self, spark: SparkSession) -> DataFrame:
        full = T.StructType(list(self.schema.fields) + [T.StructField("batch_id", T.LongType())])
        rows = try_read(spark, self.path, full)
        if rows is None:
            return spark.createDataFrame([], self.schema)
        return self.merge(rows).select(*self.schema.fieldNames())
