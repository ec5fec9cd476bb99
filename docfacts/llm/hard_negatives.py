"""Hard negatives: rows of other labels that score almost as high as an anchor's own kind.

Vectors become whole numbers, ``floor(256 * x)``, and a row's score is its inner
product with the anchor.  Blocks of rows are stored by dimension and read one group
of dimensions after the other, those first in which the anchor is largest.  What the
unread dimensions can still add lies between bounds that follow from each
dimension's smallest and largest value in the block.  Rows whose score can no
longer matter leave the candidate bitmap, and the scores of those that remain are
exact in the end.

A first search finds each anchor's positives, a second one the negatives within
the window of every positive.  Anchors and rows meet in blocks of bounded size,
however many rows share a label.

Rows without an id or label take no part, nor do those whose vector is null or
holds null or non-finite numbers.  Of rows that share an id, the first by label and
vector counts.  Vectors are compared with those of their own length.  Equal scores
are ranked by id.  Scores are exact up to 2**53.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfacts.functions.shipping import ship_by_value
from docfacts.session import fresh_dir
from docfacts.sources.stores import write_table

ship_by_value(__name__)

BLOCK = 1 << 14  # rows, and anchors, that one task compares at a time
STEP = 8  # dimensions read between two looks at the bounds

POSITIVES = "anchor_id bigint, positive_id bigint, positive_score bigint"
NEGATIVES = f"{POSITIVES}, negative_id bigint, negative_score bigint"


def vertical_scan(columns: np.ndarray, anchor: np.ndarray, alive: np.ndarray,
                  useful: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The rows of the bitmap ``alive`` that stay useful to the end, and their scores.

    ``columns`` has a line per dimension.  ``useful`` gets the least and the largest
    score that each row can still reach and says which rows to keep.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort([anchor * columns.min(axis=1), anchor * columns.max(axis=1)], axis=0)[:, order]
    least, most = np.append(ends, [[0], [0]], axis=1)[:, ::-1].cumsum(axis=1)[:, ::-1]
    rows = np.flatnonzero(alive)
    score = np.zeros(len(rows))
    for at in range(0, len(order), STEP):
        if not len(rows):
            break
        dims = order[at:at + STEP]
        score += anchor[dims] @ columns[dims[:, None], rows]
        rest = min(at + STEP, len(order))
        keep = useful(score + least[rest], score + most[rest])
        rows, score = rows[keep], score[keep]
    return rows, score


def _kth(values: np.ndarray, k: int) -> float:
    """The ``k``-th largest value, or less than any if there are fewer."""
    return np.partition(values, -k)[-k] if len(values) >= k else -np.inf


def _columns(table: pa.Table, size: int) -> np.ndarray:
    flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.ascontiguousarray(np.floor(256 * flat).reshape(len(table), size).T)


def _table(schema: str, found: list[tuple]) -> pa.Table:
    names = [c.split()[0] for c in schema.split(", ")]
    columns = zip(*found, strict=True) if found else [[]] * len(names)
    return pa.table({n: pa.array(np.asarray(c, np.int64)) for n, c in zip(names, columns, strict=True)})


def _best(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -score))[:k]


def numbered_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label``, ``embedding`` and its ``size`` of the rows that take part, one for each id."""
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    return (rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("r"))
            .select("vec_id", "r.label", "r.embedding", F.size("r.embedding").alias("size")))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   share: int = 80) -> DataFrame:
    """For each anchor and positive the best ``negatives`` that score ``share`` % of the positive or more, but no more than it.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on ``vec_id``.
    """
    root = fresh_dir(vectors.sparkSession, "hard-negatives")
    rows = write_table(numbered_vectors(vectors), f"{root}/vectors")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if(is_anchor)).first()
    parts, anchor_parts = (max(1, -(-n // BLOCK)) for n in (n_rows, n_anchors))
    deal = lambda n, salt: F.pmod(F.xxhash64(F.lit(salt), "vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    blocks = rows.withColumn("part", deal(parts, "row")).withColumn("anchors", every(anchor_parts))
    # Read anew: a table isn't cogrouped with itself.
    anchors = vectors.sparkSession.read.parquet(f"{root}/vectors").filter(is_anchor).withColumn("anchors", deal(anchor_parts, "anchor"))

    def nearest(keys: tuple, asked: pa.Table, stored: pa.Table) -> pa.Table:
        found, size = [], keys[0].as_py()
        if len(asked) and len(stored):
            columns, queries, ids = _columns(stored, size), _columns(asked, size).T, stored["vec_id"].to_numpy()
            for anchor_id, query in zip(asked["vec_id"].to_numpy(), queries, strict=True):
                at, score = vertical_scan(columns, query, ids != anchor_id, lambda low, high: high >= _kth(low, positives))
                found += [(anchor_id, ids[at[i]], score[i]) for i in _best(score, ids[at], positives)]
        return _table(POSITIVES, found)

    keys = ["size", "part", "anchors"]
    by_score = lambda group, kind: F.row_number().over(
        Window.partitionBy(*group).orderBy(F.desc(f"{kind}_score"), f"{kind}_id"))
    own = (anchors.withColumn("part", every(parts)).groupBy("size", "label", "part", "anchors")
           .cogroup(blocks.groupBy("size", "label", "part", "anchors")).applyInArrow(nearest, POSITIVES)
           .withColumn("rank", by_score(["anchor_id"], "positive")).filter(F.col("rank") <= positives))
    own = write_table(own.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("scores")), f"{root}/positives")

    def within(keys: tuple, asked: pa.Table, stored: pa.Table) -> pa.Table:
        found, size = [], keys[0].as_py()
        if len(asked) and len(stored):
            columns, queries = _columns(stored, size), _columns(asked, size).T
            ids, labels = stored["vec_id"].to_numpy(), stored["label"].to_numpy()
            for anchor_id, label, query, positive_ids, scores in zip(
                    asked["vec_id"].to_numpy(), asked["label"].to_numpy(), queries,
                    asked["positive_ids"].to_pylist(), asked["scores"].to_pylist(), strict=True):
                floor, top, low_top = share * min(scores), max(scores), min(scores)

                def useful(low: np.ndarray, high: np.ndarray) -> np.ndarray:
                    # Rows surely below the lowest positive push out worse ones in every window.
                    enough = _kth(low[high <= low_top], negatives)
                    return (100 * high >= floor) & (low <= top) & (high >= enough)
                at, score = vertical_scan(columns, query, labels != label, useful)
                for positive_id, p in zip(positive_ids, scores, strict=True):
                    fits = np.flatnonzero((share * p <= 100 * score) & (score <= p))
                    found += [(anchor_id, positive_id, p, ids[at[i]], score[i])
                              for i in fits[_best(score[fits], ids[at[fits]], negatives)]]
        return _table(NEGATIVES, found)

    windows = anchors.join(own, "vec_id").withColumn("part", every(parts))
    return (windows.groupBy(*keys).cogroup(blocks.groupBy(*keys)).applyInArrow(within, NEGATIVES)
            .withColumn("rank", by_score(["anchor_id", "positive_id"], "negative")).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.

    Labels of every seventh row are moved on by one, so that close rows of other labels exist.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(spark.read.parquet(f"{folder}/embeddings.parquet").withColumn("label", moved), F.col("vec_id") % 100 == 0)
