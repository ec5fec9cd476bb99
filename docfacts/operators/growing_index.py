"""A corpus index that grows by segments and still ranks like one built at once.

A segment holds the term counts of the documents that arrived together, and how
many of its chunks hold each term.  No weight is stored: a search adds up the
segments' chunk and document frequencies and weighs the stored counts with them.
Added documents therefore leave all earlier segments as they are.

A finished segment is entered in a small table, so half-written ones are never
read.  Documents that a segment holds already are not added again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfacts.operators import chunking, retrieval
from docfacts.operators.index import chunk_term_counts, term_partitions, with_idf
from docfacts.session import fresh_dir
from docfacts.sources.stores import read_bucketed, try_read, write_bucketed, write_table

ENTRIES = "path string, n_chunks bigint, buckets int"


class GrowingIndex:
    """The index at ``path`` over documents with a ``key`` and their ``text``."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path, key

    def segments(self) -> list:
        """The finished segments: path, chunks and buckets."""
        entries = try_read(self.spark, f"{self.path}/entries", ENTRIES)
        return entries.orderBy("path").collect() if entries is not None else []

    def _all(self, name: str) -> DataFrame | None:
        parts = [self.spark.read.parquet(f"{s.path}/{name}") for s in self.segments()]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def add(self, docs: DataFrame) -> None:
        """Index the documents that no segment holds yet, as one new segment."""
        known = self._all("chunks")
        if known is not None:
            docs = docs.join(known.select(self.key).distinct(), self.key, "left_anti")
        segment = fresh_dir(self.spark, "index_segment")
        chunks = write_table(chunking.chunk_documents(docs.select(self.key, "text"), [self.key]), f"{segment}/chunks")
        n, buckets = term_partitions(chunks)
        if not n:
            return
        counts = chunk_term_counts(chunks.repartition(buckets, self.key), [self.key])
        write_bucketed(counts, f"{segment}/postings", [self.key], buckets, sort_by="chunk_id")
        held = self.spark.read.parquet(f"{segment}/postings").groupBy("term").agg(F.count("*").alias("df"))
        write_table(held, f"{segment}/vocabulary")
        entry = self.spark.range(1).select(F.lit(segment).alias("path"), F.lit(n).cast("long").alias("n_chunks"),
                                           F.lit(buckets).alias("buckets"))
        entry.write.mode("append").parquet(f"{self.path}/entries")

    def search(self, qterms: DataFrame, qkeys: list[str], k: int = 5) -> DataFrame:
        """Top-``k`` chunks of every query in all segments, weighted as one corpus; see ``query_term_counts``."""
        segments = self.segments()
        n = sum(s.n_chunks for s in segments)
        if not n:
            raise ValueError("nothing has been indexed yet")
        idf = F.log(F.lit(n + 1.0) / (F.col("df") + 1))
        terms = write_table(self._all("vocabulary").groupBy("term").agg(F.sum("df").alias("df")).select("term", "df", idf.alias("idf")),
                            fresh_dir(self.spark, "index_weights"))
        vectors = retrieval.query_vectors(terms, n, qterms, qkeys)
        norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy(self.key, "chunk_id")))

        def best(segment) -> DataFrame:
            counts = read_bucketed(self.spark, f"{segment.path}/postings", [self.key], segment.buckets)
            weighted = with_idf(counts, terms).withColumn("weight", F.col("tf") * F.col("idf"))
            return retrieval.best_chunks(weighted.withColumn("unit", F.try_divide("weight", norm)), vectors, qkeys, [self.key], k)
        return retrieval.rank_chunks(reduce(DataFrame.unionByName, map(best, segments)).drop("rank"), qkeys, [self.key], k)
