"""Report sinks: the flat CSV results report and the nested JSON run summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_REPORT = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("variable", T.StringType()),
    T.StructField("extracted", T.StringType()),
    T.StructField("expected", T.StringType()),
    T.StructField("match", T.BooleanType()),
])


def write_csv_report(flat: DataFrame, path: str) -> None:
    """Header line plus one row per comparison, overwriting earlier output.

    Values are JSON text, quoted and escaped so that commas and quotes inside
    them survive; an empty field reads back as null.
    """
    (flat.select(*CSV_REPORT.fieldNames()).write.mode("overwrite")
     .option("header", True).option("escape", '"').option("nullValue", None)
     .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv_report(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(CSV_REPORT).option("header", True).option("escape", '"')
            .option("multiLine", True).csv(path))


def write_json_summary(summary: DataFrame, path: str) -> None:
    """One JSON record per document with totals and results grouped by year."""
    summary.write.mode("overwrite").json(path)
