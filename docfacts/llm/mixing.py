"""Mix document sources to target weights.

Each source gets a share of a word budget by weight, at most twice its own size.
Documents lie in hashed blocks.  A source repeats all its blocks as often as its
target holds its size, then takes blocks in random order until the rest is met;
only the last of them is taken in part.  A splitting tree deals every source's
block quota exactly over the output shards (multivariate hypergeometric draws),
shards draw disjoint ranges of the permuted blocks, and rows are shuffled within
their shard.  All draws depend on the seed and the data alone, so reruns agree.

A null source is a source of its own, a null or blank text has no words and is
taken with its block, repeated rows are taken alike, and an empty table gives an
empty mix.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfacts.llm.columns import word_count
from docfacts.session import fresh_dir
from docfacts.sources.stores import write_table

WEIGHTS = (3, 1, 2)  # of the sources in code-point order, repeating
BUDGET = 1.5  # words of the mix for each word of the input
MOST_REPEATS = 2
BLOCK_ROWS = 2000
SHARDS = 16
SEED = 7


def _turn(*keys) -> Column:
    """A random but repeatable place in the order."""
    return F.xxhash64(F.lit(SEED), *keys)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words per source from ``source`` and ``source_size``, one row each.

    Sources that would need more than ``MOST_REPEATS`` times their size are held
    there; walking them in the order in which they reach that limit finds the one
    level that shares the excess among the others by weight.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in WEIGHTS]), (place - 1) % len(WEIGHTS) + 1)
    s = sizes.withColumn("place", place).withColumn("weight", weight)
    s = s.withColumn("most", (F.col("source_size") * MOST_REPEATS).cast("double"))
    s = s.withColumn("budget", F.sum("source_size").over(everything) * BUDGET)
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "place")
    before = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    s = s.withColumn("level", (F.col("budget") - before) / rest)
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    return s.withColumn("target", F.least("most", F.coalesce(level * F.col("weight"), F.col("most")))).select(
        "place", "source", "source_size", "target")


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Deal block counts per source over shards of equal size by repeated halving."""
    if shards == 1:
        return [quotas]
    left, total = shards // 2, int(quotas.sum())
    drawn = rng.multivariate_hypergeometric(quotas, total * left // shards, method="marginals")
    return split_quotas(drawn, left, rng) + split_quotas(quotas - drawn, shards - left, rng)


def plan_mix(rows: DataFrame, shards: int = SHARDS) -> tuple[DataFrame, int]:
    """The block table of the mix, and the number of blocks per source.

    ``rows`` has ``doc_id``, ``source`` and ``size``.  Each block row says how often
    it is taken, up to which place its documents come once more, and in which
    shards its copies lie.  One row per source reaches the driver.
    """
    spark, root = rows.sparkSession, fresh_dir(rows.sparkSession, "mix")
    rows = write_table(rows, f"{root}/sizes")
    n_blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    rows = rows.withColumn("block", block_of(F.col("doc_id"), n_blocks))
    blocks = rows.groupBy("source", "block").agg(F.sum("size").alias("words"))
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")))
    blocks = blocks.join(targets, blocks["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    full = F.when(F.col("source_size") == 0, F.lit(1)).otherwise(F.floor(F.col("target") / F.col("source_size")))
    blocks = blocks.withColumn("full", full.cast("int")).withColumn(
        "rest", F.col("target") - F.col("full") * F.col("source_size"))
    order = Window.partitionBy("place").orderBy(_turn("place", "block"), "block")
    blocks = blocks.withColumn("rank", F.row_number().over(order) - 1).withColumn(
        "before", F.sum("words").over(order) - F.col("words"))
    blocks = write_table(blocks, f"{root}/blocks")

    # The block in which the target falls is taken document by document.
    split = blocks.filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest")))
    cut = split.select(F.col("source").alias("s"), F.col("block").alias("b"), "place", "before", "rest")
    inside = Window.partitionBy("place").orderBy(_turn("doc_id", F.lit(1)))
    run = rows.join(cut, rows["source"].eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
    run = run.withColumn("middle", F.col("before") + F.sum("size").over(inside) - F.col("size") / 2)
    last = (run.filter(F.col("middle") <= F.col("rest")).groupBy("place")
            .agg(F.max(_turn("doc_id", F.lit(1))).alias("upto")))

    whole = (F.col("before") + F.col("words") <= F.col("rest")) & (F.col("rest") > 0)
    part = (F.col("before") < F.col("rest")) & ~whole
    blocks = (blocks.join(last, "place", "left")
              .withColumn("copies", F.col("full") + F.when(whole | part, 1).otherwise(0))
              .withColumn("upto", F.when(whole, F.lit(2**63 - 1)).when(part, F.col("upto"))))
    quotas = [(r.place, r.n) for r in blocks.groupBy("place").agg(F.sum("copies").cast("long").alias("n")).collect()]
    counts = np.zeros(max([0, *(p for p, _ in quotas)]), np.int64)
    for place, n in quotas:
        counts[place - 1] = n
    dealt = split_quotas(counts, shards, np.random.default_rng(SEED)) if len(counts) else []
    ends = np.cumsum(dealt, axis=0).T.tolist() if dealt else [[0]]
    ends_of = F.element_at(F.from_json(F.lit(json.dumps(ends)), "array<array<bigint>>"), F.col("place"))
    earlier = F.coalesce(F.sum("copies").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    drawn = F.transform(F.sequence(F.lit(1), F.col("copies")), lambda c: F.size(
        F.filter(F.col("ends"), lambda e: e < F.col("earlier") + c)))
    table = blocks.withColumn("ends", ends_of).withColumn("earlier", earlier).select(
        F.col("source").alias("mix_source"), F.col("block").alias("mix_block"), "source_size", "target", "full", "upto",
        F.when(F.col("copies") > 0, drawn).otherwise(F.array().cast("array<int>")).alias("shards"))
    return write_table(table, f"{root}/plan"), n_blocks


def block_of(doc_id: Column, n_blocks: int) -> Column:
    return F.pmod(_turn(doc_id), F.lit(n_blocks)).cast("int")


def _copies() -> Column:
    """Shards of a document's copies: the last copy of a partly taken block holds only its first documents."""
    extra = F.coalesce(_turn("doc_id", F.lit(1)) <= F.col("upto"), F.lit(False))
    return F.slice("shards", F.lit(1), F.col("full") + F.when(extra, 1).otherwise(0))


def _with_plan(docs: DataFrame, plan: DataFrame, n_blocks: int) -> DataFrame:
    return docs.join(plan, docs["source"].eqNullSafe(plan["mix_source"])
                     & (block_of(docs["doc_id"], n_blocks) == plan["mix_block"]))


def mix(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The mix itself: a row, with the columns of ``docs``, for every copy taken, shuffled within its shard."""
    sizes = docs.select("doc_id", "source", word_count(docs["text"]).alias("size"))
    plan, n_blocks = plan_mix(sizes, shards)
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["doc_id"], docs["source"])
    taken = _with_plan(packed, plan, n_blocks).select("row", F.posexplode(_copies()).alias("copy", "shard"))
    parts = max(64, n_blocks)  # of a shard, so that tasks stay small however large the mix
    return (taken.repartition(F.col("shard"), F.pmod(_turn("row.doc_id"), F.lit(parts)))
            .sortWithinPartitions("shard", _turn("row.doc_id", "copy")).select("row.*"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that the mix takes, with its source's size and target."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = write_table(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")),
                        f"{fresh_dir(spark, 'mix')}/words")
    plan, n_blocks = plan_mix(sizes)
    copies = _copies()
    return _with_plan(sizes, plan, n_blocks).select(
        "doc_id", "size", F.col("source_size").cast("long").alias("source_size"), "target",
        (F.col("size") * F.size(copies)).cast("long").alias("taken"), "source", copies.alias("shards"))
