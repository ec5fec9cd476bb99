"""From raw filing rows to one assembled document per filer.

A filer is identified by its CIK with leading zeros removed (``cik_norm``).
Its document is the first filing in split order (train, validation, test),
then by file name, with the 20 report sections joined in item order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfacts.functions.text import (is_bad_year, is_blank, norm_cik, split_rank,
                                     strip, year_or_default)
from docfacts.session import fresh_dir
from docfacts.sources.stores import write_table
from docfacts.sources.tables import SECTION_COLUMNS, SECTION_KEYS

DOCUMENT_COLUMNS = ["cik_norm", "status", "cik", "company", "file_name", "doc_year", "text"]


def combined_text() -> Column:
    """The filing's sections, each as 'SECTION_<K>' + newline + value, joined
    by a blank line; null and empty sections are skipped, whitespace-only ones
    kept, and the result is stripped."""
    parts = [F.when(F.col(c).isNotNull() & (F.col(c) != ""),
                    F.concat(F.lit(f"SECTION_{k.upper()}\n"), F.col(c)))
             for k, c in zip(SECTION_KEYS, SECTION_COLUMNS)]
    return strip(F.concat_ws("\n\n", *parts))


def prepare_filings(filings: DataFrame) -> DataFrame:
    """Filing rows with their filer key, split order, year and combined text."""
    return filings.select(
        norm_cik(F.col("cik")).alias("cik_norm"),
        split_rank(F.col("split")).alias("split_rank"),
        "file_name", "cik", "company", "split", "year",
        year_or_default(F.col("year")).alias("doc_year"),
        combined_text().alias("text"))


def first_filings(filings: DataFrame, filers: DataFrame | None = None) -> DataFrame:
    """The first filing of each filer, or of each of ``filers``, by split order, then file name, with its text.

    Filings are chosen on their names alone, and only the chosen ones have their
    text read and assembled.  Grouped minima combine partially on the map side,
    so a filer that holds a large share of all rows never lands whole in one task.
    """
    key, place = norm_cik(F.col("cik")), F.struct(split_rank(F.col("split")).alias("rank"), "file_name")
    named = filings.select(key.alias("_filer"), place.alias("_place")).filter(F.col("_filer") != "")
    if filers is not None:
        named = named.join(filers.select(F.col("cik_norm").alias("_filer")), "_filer", "left_semi")
    chosen = named.groupBy("_filer").agg(F.min("_place").alias("_place")).select(
        "_filer", F.col("_place.rank").alias("_rank"), F.col("_place.file_name").alias("_name"))
    # Written, so that the planner sees how small it is and shuffles no other filing.
    chosen = write_table(chosen, fresh_dir(filings.sparkSession, "first_filings"))
    prepared = prepare_filings(filings.join(
        chosen, (key == F.col("_filer")) & (split_rank(F.col("split")) == F.col("_rank"))
        & (F.col("file_name") == F.col("_name")), "left_semi"))
    return earliest_of_each(prepared.filter(F.col("cik_norm") != ""))


def earliest_of_each(prepared: DataFrame) -> DataFrame:
    """The first of each filer's prepared filings.

    Rows tied on split and file name are resolved by content, so reruns agree.
    """
    payload = F.struct("file_name", "cik", "company", "split", "doc_year", "text")
    return prepared.groupBy("cik_norm").agg(F.min_by(payload, filing_order()).alias("d")).select("cik_norm", "d.*")


def filing_order() -> Column:
    """What a filer's document is chosen by: the smallest counts."""
    return F.struct(split_rank(F.col("split")).alias("rank"), "file_name", "text", "cik", "company")


def filing_documents(filings: DataFrame) -> DataFrame:
    """One document per file name: its first row by split order, with text, year and filer."""
    prepared = prepare_filings(filings)
    return (prepared.groupBy("file_name")
            .agg(F.min_by(F.struct("cik_norm", "doc_year", "text"), F.struct("split_rank", "text", "cik_norm"))
                 .alias("d"))
            .select("file_name", "d.*"))


def with_status(docs: DataFrame) -> DataFrame:
    return docs.withColumn(
        "status", F.when(F.col("file_name").isNull(), "not_found")
        .when(F.col("text") == "", "empty").otherwise("ok"))


def request_targets(requests: DataFrame) -> DataFrame:
    """Distinct non-empty normalised target CIKs of run requests."""
    return (requests.select(norm_cik(F.col("target_cik")).alias("cik_norm"))
            .filter(F.col("cik_norm") != "").distinct())


def assemble_documents(targets: DataFrame, filings: DataFrame) -> DataFrame:
    """One document per target filer with status ok, empty or not_found.

    Filing rows are narrowed to the targets before their text is assembled.
    """
    docs = targets.join(first_filings(filings, targets), "cik_norm", "left")
    return with_status(docs).select(*DOCUMENT_COLUMNS)


def corpus_documents(filings: DataFrame) -> DataFrame:
    """One document for every filer in the corpus (status ok or empty)."""
    return as_corpus_documents(first_filings(filings))


def as_corpus_documents(chosen: DataFrame) -> DataFrame:
    """The filers' first filings as rows of the corpus document table."""
    return (with_status(chosen)
            .select("cik_norm", "status", "file_name", "company", "doc_year",
                    F.length("text").cast("long").alias("n_chars"), "text"))


def validate_filings(filings: DataFrame) -> DataFrame:
    """Unusable filing rows with the first reason each fails.

    Reasons in order: missing_cik, bad_year, no_text.  One output row per
    failing input row.
    """
    reason = (F.when(norm_cik(F.col("cik")) == "", "missing_cik")
              .when(is_bad_year(F.col("year")), "bad_year")
              .when(combined_text() == "", "no_text"))
    return (filings.select("file_name", "split", "cik", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def duplicate_filings(filings: DataFrame) -> DataFrame:
    """File names occurring more than once, with copies, variants and splits.

    Copies and splits need only two columns; the exact count of distinct
    variants (all columns but split, nulls equal) is computed only for the
    file names that repeat.
    """
    counts = (filings.groupBy("file_name")
              .agg(F.count("*").alias("copies"), F.collect_set("split").alias("_splits"))
              .filter(F.col("copies") > 1))
    content = [c for c in filings.columns if c != "split"]
    variants = (filings.join(counts.select("file_name"), "file_name", "left_semi")
                .select(*content).distinct()
                .groupBy("file_name").agg(F.count("*").alias("variants")))
    order = F.array(*[F.lit(s) for s in ("train", "validation", "test")])
    return (counts.join(variants, "file_name")
            .select("file_name", "copies", "variants",
                    F.filter(order, lambda s: F.array_contains(F.col("_splits"), s)).alias("splits")))


def section_length_profile(filings: DataFrame) -> DataFrame:
    """Per report section: nulls, empties, blanks, filled, mean and max length."""
    aggs = []
    for c in SECTION_COLUMNS:
        col = F.col(c)
        filled = col.isNotNull() & (col != "") & ~is_blank(col)
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__nulls"),
            F.count_if(col == "").alias(f"{c}__empties"),
            F.count_if((col != "") & is_blank(col)).alias(f"{c}__blanks"),
            F.count_if(filled).alias(f"{c}__filled"),
            F.avg(F.when(filled, F.length(col))).alias(f"{c}__mean"),
            F.max(F.when(filled, F.length(col))).alias(f"{c}__max"),
        ]
    wide = filings.agg(*aggs)
    stack = ", ".join(
        f"'{c.upper()}', `{c}__nulls`, `{c}__empties`, `{c}__blanks`, `{c}__filled`, "
        f"`{c}__mean`, `{c}__max`" for c in SECTION_COLUMNS)
    return wide.selectExpr(
        f"stack({len(SECTION_COLUMNS)}, {stack}) as "
        "(section, nulls, empties, blanks, filled, mean_chars, max_chars)").select(
        "section", F.col("nulls").cast("long"), F.col("empties").cast("long"),
        F.col("blanks").cast("long"), F.col("filled").cast("long"),
        F.col("mean_chars").cast("double"), F.col("max_chars").cast("long"))


def filer_filing_history(filings: DataFrame) -> DataFrame:
    """Each filer's distinct filing rows in loader order, marking the one picked.

    Exact repeated rows count once.  Whole rows are compared only where a file
    name repeats, so hardly any section text is shuffled.
    """
    repeated = filings.groupBy("file_name").agg(F.count("*").alias("_n")).filter("_n > 1").select("file_name")
    names = ["cik", "file_name", "split", "year"]
    rows = filings.select(*names).join(repeated, "file_name", "left_anti").select(*names).unionByName(
        filings.join(repeated, "file_name", "left_semi").distinct().select(*names))
    rows = rows.select(
        norm_cik(F.col("cik")).alias("cik_norm"), "file_name", "split",
        year_or_default(F.col("year")).alias("doc_year"),
        F.split_part(F.col("file_name"), F.lit("_"), F.lit(2)).alias("form"),
        split_rank(F.col("split")).alias("_rank")).filter(F.col("cik_norm") != "")
    # Ranks count up inside ranges of the loader order, so a filer with very many filings spreads over tasks.
    order = ["_rank", "file_name"]
    placed = write_table(rows.repartitionByRange("cik_norm", *order).withColumn("_range", F.spark_partition_id()),
                         fresh_dir(filings.sparkSession, "filing_order"))
    earlier = Window.partitionBy("cik_norm").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("cik_norm", "_range").agg(F.count("*").alias("_n")).select(
        "cik_norm", "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.rank().over(Window.partitionBy("cik_norm", "_range").orderBy(*order))
    return (placed.withColumn("_within", within).join(before, ["cik_norm", "_range"])
            .withColumn("pick_rank", (F.col("_before") + F.col("_within")).cast("int"))
            .select("cik_norm", "file_name", "split", "doc_year", "form", "pick_rank",
                    (F.col("pick_rank") == 1).alias("picked")))


def filer_request_activity(requests: DataFrame, filings: DataFrame) -> DataFrame:
    """Per requested filer: requests, teams, first and last time, filing present."""
    req = (requests.select(norm_cik(F.col("target_cik")).alias("cik_norm"),
                           "requested_by", "requested_at")
           .filter(F.col("cik_norm") != ""))
    per = req.groupBy("cik_norm").agg(
        F.count("*").alias("requests"),
        F.count_distinct("requested_by").alias("teams"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"))
    filers = filings.select(norm_cik(F.col("cik")).alias("cik_norm")).distinct() \
        .withColumn("has_filing", F.lit(True))
    return (per.join(filers, "cik_norm", "left")
            .select("cik_norm", "requests", "teams", "first_at", "last_at",
                    F.coalesce("has_filing", F.lit(False)).alias("has_filing")))
