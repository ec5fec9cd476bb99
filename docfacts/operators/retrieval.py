"""Cosine search of query tables against a TF-IDF index.

A query is weighted with the index's IDF (an unseen term weighs ``ln(N + 1)``
and counts in the query norm).  ``score = dot / (chunk norm * query norm)``,
0 when a norm is 0.  Results keep ``score > 0`` and are ranked per query by
the score rounded to 9 places (descending), then the chunk key, so ties have a
total order that does not depend on partitioning.

Scoring is a join of the query terms to the postings on ``term``.  Query terms
are written first, so the planner broadcasts them if they are small in bytes and
shuffles both sides otherwise.  Postings lie bucketed by document, so scores then
add up where they are read.  Ranking filters on ``row_number() <= k``, which Spark
evaluates as a per-group limit before the shuffle: only each task's best chunks of
a query ever move.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfacts.functions.text import explode_tokens, is_blank, tokens
from docfacts.operators.index import Index, hashed_counts
from docfacts.session import fresh_dir
from docfacts.sources.stores import write_table

PUSHED_TERMS = 200  # query terms that a scan of postings is told at most


def query_term_counts(queries: DataFrame, qkeys: list[str], text_col: str = "query",
                      hashed: bool = False) -> DataFrame:
    """(qkeys..., term, qtf, qsq): term counts of each query and its sum of qtf^2."""
    present = queries.filter(F.col(text_col).isNotNull())
    if hashed:
        tok = present.select(*qkeys, tokens(F.col(text_col)).alias("_tokens"))
        counts = hashed_counts(tok, "_tokens", qkeys).withColumnRenamed("tf", "qtf")
    else:
        counts = (explode_tokens(present, qkeys, F.col(text_col))
                  .groupBy(*qkeys, "term").agg(F.count("*").alias("qtf")))
    qsq = F.sum(F.col("qtf") * F.col("qtf")).over(Window.partitionBy(*qkeys))
    return counts.withColumn("qsq", qsq)


def _rank(scored: DataFrame, group: list[str], order: list[str], k: int) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(F.round("score", 9).desc(), *order)
    return (scored.filter(F.col("score") > 0)
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k))


def query_vectors(terms: DataFrame, n_chunks: int, qterms: DataFrame, qkeys: list[str]) -> DataFrame:
    """(qkeys..., term, qunit): query weights by the corpus's IDF, divided by the query's norm."""
    unseen = F.log(F.lit(n_chunks + 1.0))
    qv = (qterms.join(terms.select("term", "idf"), "term", "left")
          .withColumn("qw", F.col("qtf") * F.coalesce("idf", unseen)))
    qnorm = F.sqrt(F.sum(F.col("qw") * F.col("qw")).over(Window.partitionBy(*qkeys)))
    qv = qv.select(*qkeys, "term", F.try_divide("qw", qnorm).alias("qunit"))
    # Written, so that the planner knows its size.
    return write_table(qv, fresh_dir(terms.sparkSession, "query_vectors"))


def best_chunks(postings: DataFrame, vectors: DataFrame, qkeys: list[str], keys: list[str], k: int) -> DataFrame:
    """The top-``k`` chunks of every query among ``postings``, whose ``unit`` is a weight divided by its chunk's norm."""
    scored = (postings.filter(F.col("unit") != 0).select(*keys, "chunk_id", "term", "unit").join(vectors, "term")
              .groupBy(*qkeys, *keys, "chunk_id").agg(F.sum(F.col("unit") * F.col("qunit")).alias("score")))
    return rank_chunks(scored, qkeys, keys, k)


def rank_chunks(scored: DataFrame, qkeys: list[str], keys: list[str], k: int) -> DataFrame:
    return _rank(scored, qkeys, [*keys, "chunk_id"], k).select(*qkeys, "rank", *keys, "chunk_id", "score")


def corpus_search(index: Index, qterms: DataFrame, qkeys: list[str], k: int = 5,
                  candidates=None) -> DataFrame:
    """Top-``k`` chunks of the whole index for every query.

    ``candidates`` optionally restricts which postings may score (for example
    one filing year); IDF and norms stay those fitted on the whole index.
    Returns qkeys..., rank, keys..., chunk_id, score.
    """
    vectors = query_vectors(index.terms, index.n_chunks, qterms, qkeys)
    post = index.postings if candidates is None else index.postings.filter(candidates)
    return best_chunks(only_terms(post, vectors), vectors, qkeys, list(index.keys), k)


def only_terms(postings: DataFrame, vectors: DataFrame) -> DataFrame:
    """The postings of the queries' terms, picked while reading where the terms are few.

    Postings are sorted by term, so the scan then skips the pages of all others.
    With many terms the join that follows picks them.
    """
    terms = [r.term for r in vectors.select("term").distinct().limit(PUSHED_TERMS + 1).collect()]
    if not 0 < len(terms) <= PUSHED_TERMS:
        return postings
    # Single comparisons reach the scan one by one; a long IN list only as a range.
    return postings.filter(reduce(Column.__or__, [F.col("term") == t for t in terms]))


def document_search(index: Index, qterms: DataFrame, qkeys: list[str], k: int = 5) -> DataFrame:
    """Top-``k`` chunks of each document for every query, with per-document IDF.

    The query vector differs per document.  Its norm is the sum of squared
    weights of the query terms the document holds plus ``ln(N + 1)^2`` times
    the (integer) sum of qtf^2 of the terms it lacks, so unseen terms are
    counted without pairing every document with every query up front.  All
    groupings are keyed by the document, which the index is partitioned on.
    Returns key, qkeys..., rank, chunk_id, score.
    """
    key = index.keys[0]
    qt = write_table(qterms, fresh_dir(qterms.sparkSession, "query_terms"))  # so that the planner knows its size
    rows = (index.postings.select(key, "chunk_id", "term", "weight", "norm", "idf", "n_chunks")
            .join(qt, "term"))
    rows = rows.withColumn("qw", F.col("qtf") * F.col("idf"))
    first = F.row_number().over(Window.partitionBy(key, *qkeys, "term").orderBy("chunk_id")) == 1
    rows = rows.withColumn("_first", first)
    per_chunk = rows.groupBy(key, *qkeys, "chunk_id").agg(
        F.sum(F.col("weight") * F.col("qw")).alias("dot"),
        F.first("norm").alias("norm"), F.first("n_chunks").alias("n_chunks"),
        F.first("qsq").alias("qsq"),
        F.sum(F.when(F.col("_first"), F.col("qw") * F.col("qw")).otherwise(0.0)).alias("_seen_sq"),
        F.sum(F.when(F.col("_first"), F.col("qtf") * F.col("qtf")).otherwise(0)).alias("_seen_tf2"))
    wq = Window.partitionBy(key, *qkeys)
    unseen = F.log(F.col("n_chunks") + 1.0)
    qn2 = (F.sum("_seen_sq").over(wq)
           + unseen * unseen * (F.col("qsq") - F.sum("_seen_tf2").over(wq)))
    scored = per_chunk.withColumn("qnorm", F.sqrt(qn2))
    score = F.when((F.col("norm") > 0) & (F.col("qnorm") > 0),
                   F.col("dot") / (F.col("norm") * F.col("qnorm"))).otherwise(F.lit(0.0))
    ranked = _rank(scored.withColumn("score", score), [key, *qkeys], ["chunk_id"], k)
    return ranked.select(key, *qkeys, "rank", "chunk_id", "score")


def merge_variable_hits(per_query: DataFrame, key: str, queries: DataFrame,
                        k: int = 5) -> DataFrame:
    """Union each variable's per-query top-``k`` lists into one list of ``2k``.

    A chunk reached by several queries keeps the score and query of its lowest
    ``query_pos``; the merged list is ordered by rounded score, query_pos,
    rank within that query, then chunk_id.
    """
    texts = (queries.select("variable", "query_pos", "query").dropDuplicates(
        ["variable", "query_pos"]))
    hits = per_query.withColumnRenamed("rank", "query_rank").join(texts, ["variable", "query_pos"])
    first = Window.partitionBy(key, "variable", "chunk_id").orderBy("query_pos")
    hits = hits.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") == 1)
    w = Window.partitionBy(key, "variable").orderBy(
        F.round("score", 9).desc(), "query_pos", "query_rank", "chunk_id")
    return (hits.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= 2 * k)
            .select(key, "variable", "rank", "chunk_id", "score", "query", "query_pos"))


def query_hit_overlap(per_query: DataFrame, key: str) -> DataFrame:
    """Per document and variable: distinct chunks, listed entries, shared chunks."""
    per_chunk = per_query.groupBy(key, "variable", "chunk_id").agg(
        F.count("*").alias("_lists"))
    return per_chunk.groupBy(key, "variable").agg(
        F.count("*").alias("distinct_chunks"),
        F.sum("_lists").cast("long").alias("listed"),
        F.count_if(F.col("_lists") >= 2).alias("shared"))


ANCHOR_WORDS = 5


def passage_copies(passages: DataFrame, docs: DataFrame) -> DataFrame:
    """(item_id, doc_id) where the document contains the passage's whole text unchanged.

    A passage's first and last words may be cut out of longer ones, but those
    between stand whole in every copy.  Up to five of them, hashed, find the
    documents to compare; passages of one or two words have none and are searched
    for directly.  Blank passages are never copied.
    """
    words = F.split(F.col("text"), r"\s+")
    inner = F.slice(words, 2, F.least(F.size(words) - 2, F.lit(ANCHOR_WORDS)))
    present = passages.select("item_id", "text", words.alias("_words")).filter(~is_blank(F.col("text")))
    anchored = present.filter(F.size("_words") > 2).select(
        "item_id", F.col("text").alias("passage"), F.size(inner).alias("_n"), F.xxhash64(inner).alias("_anchor"))
    lengths = [row["_n"] for row in anchored.select("_n").distinct().collect()]  # five at most
    runs = F.flatten(F.transform(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("_words") - n + 1, F.lit(1))),
        lambda i: F.struct(n.alias("_n"), F.xxhash64(F.slice("_words", i, n)).alias("_anchor")))))
    places = (docs.select("doc_id", words.alias("_words")).filter(F.col("_words").isNotNull())
              .select("doc_id", F.explode(runs).alias("r")).select("doc_id", "r.*"))
    near = places.join(anchored.select("item_id", "_n", "_anchor"), ["_n", "_anchor"]).select("item_id", "doc_id").distinct()
    # Written, so that the planner sees how few they are and shuffles no document.
    near = write_table(near.join(anchored.select("item_id", "passage"), "item_id"), fresh_dir(docs.sparkSession, "near_passages"))
    texts = docs.select("doc_id", "text")
    long = near.join(texts, "doc_id").filter(F.contains("text", "passage")).select("item_id", "doc_id")
    short = present.filter(F.size("_words") <= 2).select("item_id", F.col("text").alias("passage"))
    return long.unionByName(short.join(texts, F.contains("text", "passage")).select("item_id", "doc_id"))
