"""Approximate nearest neighbours by inner product, with an inverted multi-index.

Vectors are cut into halves, each half has its own centroids, and a pair of
centroids is a cell.  A query walks the pairs from the best summed inner product
down, with a heap, until the cells it has opened hold a set share of all
vectors; those are ranked by their exact inner product in double precision.

The centroids are fitted on at most ``SAMPLE`` vectors; every vector is indexed.
Vectors that are null, zero, or hold null or non-finite components take no part,
nor do those whose length is not the table's commonest.  Rows that repeat an id
count once.  Cells and queries are searched in blocks of bounded size, so equal
vectors, however many, never meet in one task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfacts.functions.shipping import ship_by_value
from docfacts.session import fresh_dir
from docfacts.sources.stores import write_table

ship_by_value(__name__)

CENTROIDS = 32  # per half; a set of them fits the bits of a long
SAMPLE = 20_000
SHARE = 0.55  # of all vectors that a query compares; embeddings without clear clusters need so many
BLOCK = 4096
SEED = 11


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def fit_centroids(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's k-means from randomly chosen distinct points."""
    rng = np.random.default_rng(SEED)
    points = np.unique(x, axis=0)
    centres = points[rng.permutation(len(points))[:k]]
    for _ in range(rounds):
        own = _closest(x, centres)
        for c in range(len(centres)):
            if (own == c).any():
                centres[c] = x[own == c].mean(axis=0)
    return centres


def _closest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)


def open_cells(one: np.ndarray, two: np.ndarray, held: np.ndarray, wanted: int) -> dict[int, int]:
    """Cells to search: for each first-half centroid, the bits of its second-half centroids.

    ``one`` and ``two`` are the query's inner products with the centroids of each
    half, ``held`` the vectors in each cell.
    """
    by_one, by_two = np.argsort(-one, kind="stable"), np.argsort(-two, kind="stable")
    heap, opened, count = [(-(one[by_one[0]] + two[by_two[0]]), 0, 0)], {}, 0
    while heap and count < wanted:
        _, i, j = heapq.heappop(heap)
        a, b = int(by_one[i]), int(by_two[j])
        if held[a, b]:
            opened[a] = opened.get(a, 0) | 1 << b
            count += held[a, b]
        if j + 1 < len(two):
            heapq.heappush(heap, (-(one[by_one[i]] + two[by_two[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(one):
            heapq.heappush(heap, (-(one[by_one[i + 1]] + two[by_two[0]]), i + 1, 0))
    return opened


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that take part."""
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.select("vec_id", "embedding").filter(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).dropDuplicates(["vec_id"])
    size = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("embedding") == (size.n if size else 0))


def nearest(vectors: DataFrame, every: int = 20, k: int = 20, share: float = SHARE) -> DataFrame:
    """The ``k`` nearest vectors found for each query: the rows whose ``vec_id`` is divisible by ``every``."""
    spark, root = vectors.sparkSession, fresh_dir(vectors.sparkSession, "nearest")
    rows = write_table(usable(vectors), f"{root}/vectors")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    result = "query_id bigint, vec_id bigint, score double"
    if not len(sample):
        return spark.createDataFrame([], result).select("query_id", F.lit(0).alias("rank"), "vec_id", "score")
    x = _matrix(sample["embedding"])
    cut = max(1, x.shape[1] // 2)
    one, two = fit_centroids(x[:, :cut], CENTROIDS), fit_centroids(x[:, cut:], CENTROIDS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = _matrix(b.column(1))
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array(_closest(x[:, :cut], one), pa.int32()), pa.array(_closest(x[:, cut:], two), pa.int32())],
                ["vec_id", "embedding", "i", "j"])

    kind = rows.schema["embedding"].dataType.simpleString()
    index = write_table(rows.mapInArrow(place, f"vec_id bigint, embedding {kind}, i int, j int"), f"{root}/index")
    held = np.zeros((len(one), len(two)), np.int64)
    for r in index.groupBy("i", "j").count().collect():  # at most CENTROIDS squared
        held[r.i, r.j] = r["count"]
    blocks = np.maximum(1, -(-held.sum(axis=1) // BLOCK))
    wanted = max(k + 1, int(np.ceil(share * held.sum())))
    queries = index.filter(F.col("vec_id") % every == 0)
    parts = max(1, -(-queries.count() // BLOCK))
    deal = lambda n, salt: F.pmod(F.xxhash64(F.lit(salt), "vec_id"), n).cast("int")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = _matrix(b.column(1))
            opened = [open_cells(p, q, held, wanted) for p, q in zip(x[:, :cut] @ one.T, x[:, cut:] @ two.T, strict=True)]
            found = [(n, a, block, bits) for n, cells in enumerate(opened)
                     for a, bits in cells.items() for block in range(blocks[a])]
            at, i, block, bits = (np.array(c, np.int64) for c in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays(
                [b.column(0).take(pa.array(at)), b.column(1).take(pa.array(at)), b.column(2).take(pa.array(at)),
                 pa.array(i, pa.int32()), pa.array(block, pa.int32()), pa.array(bits)],
                ["query_id", "query", "part", "i", "block", "bits"])

    asked = queries.select("vec_id", "embedding", deal(F.lit(parts), "part").alias("part")).mapInArrow(
        walk, f"query_id bigint, query {kind}, part int, i int, block int, bits bigint")
    per_cell = F.element_at(F.array(*[F.lit(int(n)) for n in blocks]), F.col("i") + 1)
    stored = index.select("*", deal(per_cell, "block").alias("block"),
                          F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))

    def compare(asked: pa.Table, stored: pa.Table) -> pa.Table:
        out = [(np.array([], np.int64), np.array([], np.int64), np.array([]))]
        if len(asked) and len(stored):
            x, q = _matrix(stored["embedding"]), _matrix(asked["query"])
            ids, j = stored["vec_id"].to_numpy(), stored["j"].to_numpy()
            for query_id, vector, bits in zip(asked["query_id"].to_numpy(), q, asked["bits"].to_numpy(), strict=True):
                near = np.flatnonzero((bits >> j & 1).astype(bool) & (ids != query_id))
                rough = x[near] @ vector
                if len(near) > k:  # rounding may differ between equal rows, so keep what is about as near
                    near = near[rough >= np.partition(rough, -k)[-k] - 1e-9 * (1 + np.abs(rough).max())]
                score = (x[near] * vector).sum(axis=1)
                best = np.lexsort((ids[near], -score))[:k]
                out.append((np.full(len(best), query_id), ids[near][best], score[best]))
        return pa.table({n: np.concatenate(c) for n, c in zip(("query_id", "vec_id", "score"), zip(*out, strict=True), strict=True)})

    keys = ["i", "block", "part"]
    found = asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(compare, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"))
