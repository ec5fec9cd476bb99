"""Jobs over tables that keep growing: each batch is worked in without redoing earlier ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfacts.operators import documents, extraction, retrieval
from docfacts.operators.growing_index import GrowingIndex
from docfacts.session import fresh_dir
from docfacts.sources.stores import try_read, write_table
from docfacts.sources.tables import Tables

BATCHES = 3


def search_growing_corpus(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Best five chunks of each benchmark passage after each of three batches of documents.

    A document's batch follows from its id.  ``path`` is where the index is kept.
    """
    tables, grown = Tables(spark, root), GrowingIndex(spark, path or fresh_dir(spark, "growing_index"), "doc_id")
    qterms = retrieval.query_term_counts(tables.benchmark, ["item_id"], "text")
    hits = []
    for batch in range(BATCHES):
        grown.add(tables.documents.filter(F.pmod("doc_id", F.lit(BATCHES)) == batch))
        if grown.segments():
            found = grown.search(qterms, ["item_id"]).select(F.lit(batch + 1).alias("batch"), "*")
            hits.append(write_table(found, fresh_dir(spark, "growing_hits")))
    if not hits:
        return spark.createDataFrame([], "batch int, item_id bigint, rank int, doc_id bigint, chunk_id bigint, score double")
    return reduce(DataFrame.unionByName, hits)


class FilerFigures:
    """The figures of every filer's document at ``path``, kept current while filings arrive in batches.

    A batch reads only the documents that it brings or replaces.  Its documents
    and changes are entered in the manifest together once both are stored, so a
    batch that was interrupted is done anew and one delivered again changes nothing.
    """

    KEY = ["cik_norm", "variable", "obs_year"]
    MANIFEST = "batch string, place int, path string"

    def __init__(self, spark: SparkSession, path: str, specs: DataFrame):
        self.spark, self.path, self.specs = spark, path, specs

    def _stored(self, name: str) -> DataFrame | None:
        """The rows of all finished batches, with the place of their batch."""
        known = try_read(self.spark, f"{self.path}/manifest", self.MANIFEST)
        parts = [self.spark.read.parquet(f"{b.path}/{name}").withColumn("_place", F.lit(b.place))
                 for b in (known.orderBy("place").collect() if known is not None else [])]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def current(self) -> DataFrame | None:
        """Each filer's figures after all batches so far; None before the first."""
        changes = self._stored("changes")
        if changes is None:
            return None
        last = F.max_by(F.struct("new_value"), "_place")["new_value"].alias("value")
        return changes.groupBy(*self.KEY).agg(last).filter(F.col("value").isNotNull())

    def apply(self, batch: str, filings: DataFrame) -> DataFrame:
        """Work a batch of filings in; returns each figure it adds, changes or removes."""
        known = try_read(self.spark, f"{self.path}/manifest", self.MANIFEST)
        work, place = fresh_dir(self.spark, "filer_figures"), 1 + (known.count() if known is not None else 0)
        new, stored = documents.first_filings(filings).withColumn("_order", documents.filing_order()), self._stored("documents")
        if stored is not None:
            held = stored.groupBy("cik_norm").agg(F.min(documents.filing_order()).alias("_held"))
            new = new.join(held, "cik_norm", "left").filter(F.col("_held").isNull() | (F.col("_order") < F.col("_held"))).drop("_held")
        new = write_table(new.drop("_order"), f"{work}/documents")
        read = extraction.year_series_facts(new, self.specs).select(*self.KEY, F.col("value").alias("new_value"))
        before = self.current()
        if before is None:
            before = read.select(*self.KEY, F.col("new_value").alias("value")).limit(0)
        old = before.join(new.select("cik_norm"), "cik_norm", "left_semi").withColumnRenamed("value", "old_value")
        changes = old.join(read, self.KEY, "full").filter(~F.equal_null("old_value", "new_value"))
        changes = write_table(changes.select(*self.KEY, "old_value", "new_value"), f"{work}/changes")
        self.spark.createDataFrame([(batch, place, work)], self.MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.path}/manifest")
        return changes


def refresh_filer_facts(spark: SparkSession, root: str, path: str | None = None,
                        splits: tuple[str, ...] = ("test", "validation", "train")) -> DataFrame:
    """Every figure that each batch of filings, one split after the other, adds, changes or removes."""
    t = Tables(spark, root)
    figures = FilerFigures(spark, path or fresh_dir(spark, "filer_facts"), t.variable_specs)
    return reduce(DataFrame.unionByName, [
        figures.apply(split, t.filings.filter(F.col("split") == split)).select(F.lit(n).alias("batch"), "*")
        for n, split in enumerate(splits, 1)])
