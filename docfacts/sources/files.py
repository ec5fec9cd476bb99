"""File-format sources: filings as JSON Lines per corpus split, ground truth as nested JSON.

Filing records may be missing any field and may hold ``cik`` or ``year`` as
numbers; reading with an explicit all-string schema keeps them as written.
Ground truth is one multi-line JSON document per file holding metadata and a
list of entries, each with a map from variable name to its value (a number, a
string or a list), kept as JSON text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfacts.sources.tables import ANNOTATIONS, FILINGS

SPLIT_ORDER = ("train", "validation", "test")

GROUND_TRUTH_FILE = T.StructType([
    T.StructField("metadata", T.StructType([
        T.StructField("truth_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("filing_type", T.StringType()),
        T.StructField("doc_year", T.IntegerType()),
        T.StructField("notes", T.StringType()),
        T.StructField("cik", T.StringType()),
        T.StructField("file_name", T.StringType()),
    ])),
    T.StructField("ground_truth", T.ArrayType(T.StructType([
        T.StructField("year", T.IntegerType()),
        T.StructField("filing_date", T.StringType()),
        T.StructField("variables", T.MapType(T.StringType(), T.StructType([
            T.StructField("value", T.VariantType()),
            T.StructField("source_chunk_ids", T.ArrayType(T.LongType())),
        ]))),
    ]))),
])


def read_filing_lines(spark: SparkSession, paths_by_split: dict[str, str]) -> DataFrame:
    """One row per line of the filing splits, in split order, with ``split`` and ``split_pos``.

    ``broken`` is the line as it stands where it is no whole JSON object; its
    other columns are then null, even those that could be read.  Otherwise
    ``broken`` is null.  Repeated lines all count, blank ones are no records, and
    a record that lacks a column has a null there.
    """
    fields = [f for f in FILINGS.fields if f.name != "split"]
    record = T.StructType([*fields, T.StructField("_broken", T.StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_broken", "allowSingleQuotes": "false"}
    line = F.btrim("value", F.lit(" \t\r"))
    whole = (line.startswith("{") & line.endswith("}") & F.col("r").isNotNull() & F.col("r._broken").isNull())
    parts = []
    for split, path in paths_by_split.items():
        pos = SPLIT_ORDER.index(split) if split in SPLIT_ORDER else len(SPLIT_ORDER)
        parsed = spark.read.text(path, lineSep="\n").filter(line != "").select("value", F.from_json("value", record, options).alias("r"))
        parts.append(parsed.withColumn("_whole", whole).select(
            *[F.when(F.col("_whole"), F.col(f"r.{f.name}")).alias(f.name) for f in fields],
            F.lit(split).alias("split"), F.lit(pos).alias("split_pos"), F.when(~F.col("_whole"), F.col("value")).alias("broken")))
    return reduce(DataFrame.unionByName, parts).select(*FILINGS.fieldNames(), "split_pos", "broken")


def read_filings_jsonl(spark: SparkSession, paths_by_split: dict[str, str]) -> DataFrame:
    """The readable filings of the splits as a bag union, tagged with ``split`` and ``split_pos``."""
    return read_filing_lines(spark, paths_by_split).filter(F.col("broken").isNull()).drop("broken")


def read_ground_truth_json(spark: SparkSession, path: str) -> DataFrame:
    """Ground-truth files as annotation records, one per filing, with entries in file order.

    Of several files about one filing the one with the largest ``truth_id``
    counts, and the last by its path where that does not decide.  Values are read
    as variants, so numbers, strings, lists and ``null`` keep their JSON type and
    become the JSON text of ``value_json``.
    """
    raw = spark.read.option("multiLine", True).option("recursiveFileLookup", True).schema(GROUND_TRUTH_FILE).json(path)
    entries = F.transform("ground_truth", lambda e: F.struct(
        e["year"].alias("year"), e["filing_date"].alias("filing_date"),
        F.transform(F.map_entries(e["variables"]), lambda kv: F.struct(
            kv["key"].alias("variable"),
            F.to_json(kv["value"]["value"]).alias("value_json"),
            kv["value"]["source_chunk_ids"].alias("source_chunk_ids"))).alias("variables")))
    records = raw.select(
        "metadata.truth_id", "metadata.cik", "metadata.file_name", "metadata.company", "metadata.doc_year",
        "metadata.source", "metadata.notes", entries.alias("entries"), F.input_file_name().alias("_path"))
    newest = F.max_by(F.struct(*[c for c in ANNOTATIONS.fieldNames() if c != "file_name"]), F.struct("truth_id", "_path"))
    return (records.groupBy("file_name").agg(newest.alias("r")).select("file_name", "r.*")
            .withColumn("truth_id", F.coalesce("truth_id", F.xxhash64("file_name"))).select(*ANNOTATIONS.fieldNames()))
