"""Connected components of a table of links, as DataFrame steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfacts.session import fresh_dir
from docfacts.sources.stores import write_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node in ``links``.

    ``links`` has columns ``a`` and ``b`` of one orderable type; nulls and loops
    are ignored, and repeated links do no harm.  Each round hangs the larger
    neighbours of a node under its smallest one, then does the same among the
    smaller neighbours, until every node hangs under its component's smallest.
    Rounds grow with the logarithm of the largest component, hot nodes are only
    ever aggregated with ``min``, and each round is a written table.
    """
    spark, root = links.sparkSession, fresh_dir(links.sparkSession, "components")

    def hang(edges: DataFrame, smaller: bool) -> DataFrame:
        ends = edges if smaller else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # a: the node, b: its neighbours (only smaller ones in the second half-step)
        least = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        near = ends.join(least, "a")
        moved = near.filter(F.col("b") != F.col("m")) if smaller else near.filter(F.col("b") > F.col("a"))
        out = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
        if smaller:
            out = out.unionByName(least.select("a", F.col("m").alias("b")))
        return out.filter(F.col("a") != F.col("b")).distinct()

    edges = links.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, n, last = write_table(edges, f"{root}/0"), 0, None
    while True:
        n += 1
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            break
        last = state
        edges = write_table(hang(hang(edges, smaller=False), smaller=True), f"{root}/{n}")
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return nodes.unionByName(roots)
