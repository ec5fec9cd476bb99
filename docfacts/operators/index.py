"""TF-IDF indexes over chunk tables.

Two scopes are supported:

* document scope (:func:`document_index`): IDF is fitted within each document,
  so ``N`` is the document's chunk count.  Chunks are hash-partitioned by the
  document key once; every later grouping and window is keyed by a superset of
  that key and runs without another shuffle.
* corpus scope (:func:`corpus_index`): one IDF over all chunks.

Terms are either exact tokens or, in hashed mode, buckets of Spark ML's
``HashingTF`` (MurmurHash3 x86 32-bit, seed 42, 2^18 buckets), where colliding
terms add up.  ``idf = ln((N + 1) / (df + 1))``; ``weight = tf * idf``;
``norm`` is the L2 norm of a chunk's weights.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfacts.functions.text import explode_tokens, tokens
from docfacts.session import fresh_dir
from docfacts.sources.stores import read_bucketed, write_bucketed, write_table

NUM_FEATURES = 1 << 18
COMMON_TERMS = 1 << 17  # terms whose weights are broadcast at most
PARTITION_CHARS = 1 << 23  # characters of text whose terms one task groups and sorts


def hashed_counts(df: DataFrame, token_col: str, keep: list[str],
                  num_features: int = NUM_FEATURES) -> DataFrame:
    """Explode a token array into (keep..., term, tf) rows of HashingTF buckets."""
    htf = HashingTF(numFeatures=num_features, inputCol=token_col, outputCol="_tf")
    vec = F.unwrap_udt(F.col("_tf"))
    out = htf.transform(df.select(*keep, token_col))
    zipped = F.arrays_zip(vec["indices"].alias("i"), vec["values"].alias("v"))
    return (out.select(*keep, F.explode_outer(zipped).alias("e")).filter(F.col("e").isNotNull())
            .select(*keep, F.col("e.i").cast("int").alias("term"),
                    F.col("e.v").cast("long").alias("tf")))


def term_partitions(chunks: DataFrame) -> tuple[int, int]:
    """The number of chunks, and of partitions to deal them to.

    Terms take many times the room of their text, so partitions are counted by
    characters: a longer table has more of them, not larger ones.
    """
    n, chars = chunks.agg(F.count("*"), F.sum(F.length("text").cast("long"))).first()
    least = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return n, max(least, -(-(chars or 0) // PARTITION_CHARS))


def chunk_term_counts(chunks: DataFrame, keys: list[str], hashed: bool = False,
                      carry: list[str] | None = None) -> DataFrame:
    """(keys..., chunk_id, carry..., term, tf) for every term present in a chunk."""
    carry = carry or []
    keep = [*keys, "chunk_id", *carry]
    if hashed:
        tok = chunks.select(*keep, tokens(F.col("text")).alias("_tokens"))
        return hashed_counts(tok, "_tokens", keep)
    return (explode_tokens(chunks, keep, F.col("text"))
            .groupBy(*keep, "term").agg(F.count("*").alias("tf")))


@dataclass(frozen=True)
class Index:
    """Postings with their weights; ``n_chunks`` is the scope's chunk count.

    ``postings`` columns: keys..., chunk_id, carry..., term, tf, df, idf, weight,
    and ``n_chunks`` and ``norm`` (document scope) or ``unit`` (corpus scope).
    """
    postings: DataFrame
    keys: tuple[str, ...]
    scope: tuple[str, ...]
    hashed: bool
    n_chunks: int | None = None
    terms: DataFrame | None = None
    path: str | None = None
    buckets: int | None = None


def _weigh(df: DataFrame) -> DataFrame:
    idf = F.log((F.col("n_chunks") + 1) / (F.col("df") + 1))
    return df.withColumn("idf", idf).withColumn("weight", F.col("tf") * F.col("idf"))


def document_index(chunks: DataFrame, key: str, hashed: bool = False,
                   carry: list[str] | None = None) -> Index:
    """Index with IDF fitted within each document ``key``."""
    carry = carry or []
    by_doc = chunks.repartition(term_partitions(chunks)[1], key)
    by_doc = by_doc.withColumn("n_chunks", F.count(F.lit(1)).over(Window.partitionBy(key)))
    counts = chunk_term_counts(by_doc, [key], hashed, carry=[*carry, "n_chunks"])
    counts = counts.withColumn("df", F.count(F.lit(1)).over(Window.partitionBy(key, "term")))
    weighted = _weigh(counts)
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy(key, "chunk_id")))
    postings = weighted.withColumn("norm", F.coalesce(norm, F.lit(0.0)))
    return Index(postings, (key,), (key,), hashed)


def with_idf(counts: DataFrame, terms: DataFrame) -> DataFrame:
    """``counts`` with the columns of ``terms``, a stored vocabulary with the ``df`` of every term.

    Terms that very many chunks hold are broadcast; a term must be held so often
    for it that there are ``COMMON_TERMS`` of them at most.  Only the rows of the
    others are shuffled by term, so no task gets all rows of a frequent one.
    """
    held = terms.agg(F.sum("df")).first()[0] or 0
    many = max(1, -(-held // COMMON_TERMS))
    common = F.broadcast(terms.filter(F.col("df") >= many))
    joined = counts.join(common, "term")
    if many == 1:
        return joined
    rare = counts.join(common.select("term"), "term", "left_anti").join(terms.filter(F.col("df") < many), "term")
    return joined.unionByName(rare)


def corpus_weights(chunks: DataFrame, keys: list[str], work: str, hashed: bool = False,
                   carry: list[str] | None = None) -> tuple[DataFrame, DataFrame, int, int]:
    """Weighted terms of every chunk, the vocabulary, the chunk count and that of partitions, with one IDF over all chunks.

    Token-free and empty chunks count too.  Term counts and the vocabulary are
    written under ``work``, so the planner knows their size when it joins them.
    """
    n, parts = term_partitions(chunks)
    counts = write_table(chunk_term_counts(chunks.repartition(parts, *keys), keys, hashed, carry=carry), f"{work}/term_counts")
    terms = counts.groupBy("term").agg(F.count("*").alias("df")).withColumn(
        "idf", F.log(F.lit(n + 1.0) / (F.col("df") + 1)))
    terms = write_table(terms, f"{work}/vocabulary")
    return with_idf(counts, terms).withColumn("weight", F.col("tf") * F.col("idf")), terms, n, parts


def corpus_index(chunks: DataFrame, keys: list[str], hashed: bool = False,
                 carry: list[str] | None = None, work: str | None = None) -> Index:
    """Index with one IDF over every chunk of ``chunks``, written under ``work``.

    ``unit`` is a term's weight divided by its chunk's norm, so a search only adds
    up products.  Postings are bucketed by document, so it adds them up in place.
    """
    spark = chunks.sparkSession
    work = work or fresh_dir(spark, "corpus_index")
    weighted, _, n, buckets = corpus_weights(chunks, keys, work, hashed, carry)
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy(*keys, "chunk_id")))
    # Weights follow from the counts, so only these are shuffled.
    dealt = _weigh(weighted.drop("idf", "weight").repartition(buckets, *keys).withColumn("n_chunks", F.lit(float(n))))
    postings = dealt.drop("n_chunks").withColumn("unit", F.coalesce(F.try_divide(F.col("weight"), norm), F.lit(0.0)))
    write_bucketed(postings, f"{work}/postings", keys, buckets, sort_by="term")
    return open_corpus_index(spark, work, keys, n, buckets, hashed)


def open_corpus_index(spark: SparkSession, work: str, keys: list[str], n_chunks: int, buckets: int,
                      hashed: bool = False) -> Index:
    """The index that :func:`corpus_index` wrote under ``work``."""
    return Index(read_bucketed(spark, f"{work}/postings", keys, buckets), tuple(keys), (), hashed, n_chunks,
                 spark.read.parquet(f"{work}/vocabulary"), work, buckets)


def corpus_idf(chunks: DataFrame, hashed: bool = False) -> DataFrame:
    """(term, df, n_chunks, idf) over every chunk of a chunk table.

    Each chunk contributes its distinct terms once; the count per term is
    combined map-side before the shuffle, so frequent terms cost no skew.
    """
    n = chunks.count()
    if hashed:
        tok = chunks.select(tokens(F.col("text")).alias("_tokens"))
        terms = hashed_counts(tok.withColumn("_row", F.monotonically_increasing_id()),
                              "_tokens", ["_row"]).select("term")
    else:
        terms = explode_tokens(chunks, [], F.col("text"), distinct=True)
    return (terms.groupBy("term").agg(F.count("*").alias("df"))
            .withColumn("n_chunks", F.lit(n).cast("long"))
            .withColumn("idf", F.log((F.col("n_chunks") + 1) / (F.col("df") + 1))))
