"""Remove passages that stand in several places of the corpus.

A passage is a run of lines, at least two of them not blank and with ten words or
more between them, or a single line of fifty words or more.  Neighbouring lines are
compared in twos and, where those recur, in threes, by their SHA-256.  Twos make a run
only where the three lines around their common line stand together elsewhere too.  Where
they don't, the text joins parts of different places, and a part goes only with two lines
of its own: after "A B x" and "y B C", the text "A B C" stays.  The first place (smallest
document id, then position) of a passage stays.

Null and empty texts stay as they are, as do rows without an id.  Rows that
repeat an id and its text count as one document.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfacts.llm.columns import SPACES, let, word_count
from docfacts.llm.prefilter import maybe_in, surely_not_in
from docfacts.session import fresh_dir
from docfacts.sources.stores import write_table

LONG_LINE = 50  # words that make a single line a passage
LEAST_WORDS = 10  # words of a passage of several lines
_LONG = rf"^[ \x09-\x0D]*+(?:[^ \x09-\x0D]++[ \x09-\x0D]++){{{LONG_LINE - 1}}}[^ \x09-\x0D]"


def units(text: Column) -> Column:
    """Pairs of neighbouring lines, blank ones between them included, and long lines.

    ``[start, end, text, more]`` structs; ``more`` is what follows a pair up to the end of the next line.
    """
    def placed(lines: Column) -> Column:
        filled = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: F.ltrim(F.get(lines, i), F.lit(SPACES)) != "")
        part = lambda start, end: F.array_join(F.slice(lines, start + 1, end - start + 1), "\n")
        unit = lambda start, end, more: F.struct(
            start.alias("start"), end.alias("end"), part(start, end).alias("text"), more.alias("more"))
        return let(filled, lambda at: F.concat(
            F.transform(F.slice(at, F.lit(2), F.size(at)), lambda end, k: unit(
                F.get(at, k), end, F.when(k + 2 < F.size(at), part(end + 1, F.get(at, k + 2))))),
            F.transform(F.filter(at, lambda i: (F.length(F.get(lines, i)) >= 2 * LONG_LINE - 1) & F.get(lines, i).rlike(_LONG)),
                        lambda i: unit(i, i, F.lit(None).cast("string")))))
    return let(F.split(text, "\n", -1), placed)


def _runs(later: DataFrame) -> DataFrame:
    """The lines of each document that go, given its pairs, threes and long lines that stand elsewhere."""
    pair = F.col("middle").isNull() & (F.col("end") > F.col("start"))
    at = (later.repartition("doc_id", "print").groupBy("doc_id", "print", F.coalesce("middle", "start").alias("at")).agg(
        F.max(F.when(F.col("middle").isNull(), F.col("end"))).alias("end"),
        F.max(F.col("middle").isNotNull()).alias("joined"),
        F.max(F.col("start") == F.col("end")).alias("long"),
        F.max(F.when(pair, F.col("n_first"))).alias("n_first"), F.max(F.when(pair, F.col("n_rest"))).alias("n_rest"))
        .filter("end is not null"))
    order = Window.partitionBy("doc_id", "print").orderBy("at")
    run = Window.partitionBy("doc_id", "print", "run")
    # A long line that begins no pair does not go on with the pair before it.
    touches = F.coalesce((F.lag("end").over(order) == F.col("at")) & (F.col("end") > F.col("at")), F.lit(False))
    own = F.count("*").over(run) + 1 - F.sum(F.col("split").cast("int") + F.col("split_after").cast("int")).over(run)
    n_words = F.sum("n_first").over(run) + F.max_by("n_rest", "at").over(run)
    runs = (at.withColumn("touches", touches)
            .withColumn("split", F.col("touches") & ~F.col("joined"))
            .withColumn("split_after", F.coalesce(F.lead("split").over(order), F.lit(False)))
            .withColumn("run", F.sum((~(F.col("touches") & F.col("joined"))).cast("int")).over(order))
            .withColumn("goes", (own >= 2) & (n_words >= LEAST_WORDS)))
    lines = F.when(F.col("goes"), F.sequence("at", "end")).when(F.col("long"), F.array("at"))
    return (runs.withColumn("lines", lines).filter("lines is not null").groupBy("doc_id", "print")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("lines")))).alias("gone")))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines, by position, that belong to passages standing earlier in the corpus.

    ``doc_id`` and ``print``, a hash of the text, name the document: rows may share an id.
    """
    root = fresh_dir(docs.sparkSession, "passages")
    placed = (docs.filter(F.col("doc_id").isNotNull()
                          & (F.col("text").contains("\n") | (F.length("text") >= 2 * LONG_LINE - 1)))
              .select("doc_id", F.xxhash64("text").alias("print"), F.explode(units(F.col("text"))).alias("u"))
              .select("doc_id", "print", "u.*"))
    hashed = placed.select(F.xxhash64("text").alias("h"))
    twice = write_table(hashed.groupBy("h").agg(F.count("*").alias("n")).filter("n > 1").select("h"), f"{root}/hashes")
    # Only units whose hash recurs are compared further, by digests that are smaller to shuffle than texts.
    digest = lambda text: F.unhex(F.sha2(text, 256)).alias("digest")
    n_first = word_count(F.substring_index("text", "\n", 1))
    two = F.struct(digest(F.col("text")), F.lit(None).cast("int").alias("middle"))
    three = F.struct(digest(F.concat_ws("\n", "text", "more")), F.col("end").alias("middle"))
    again = (maybe_in(placed, F.xxhash64("text"), twice)
             .select("doc_id", "print", "start", "end", n_first.alias("n_first"), (word_count(F.col("text")) - n_first).alias("n_rest"),
                     F.explode(F.when(F.col("more").isNull(), F.array(two)).otherwise(F.array(two, three))).alias("u"))
             .select("doc_id", "print", "start", "end", "n_first", "n_rest", "u.*"))
    first = (again.groupBy("digest").agg(F.min(F.struct("doc_id", "print", "start", "end")).alias("first"), F.count("*").alias("n"))
             .filter("n > 1").select(F.col("digest").alias("d"), "first"))
    # A pair that overlaps its own first place, as in three equal lines, is no second copy.
    later = again.join(first, F.col("digest") == F.col("d")).filter(
        (F.col("doc_id") != F.col("first.doc_id")) | (F.col("print") != F.col("first.print"))
        | (F.col("start") > F.when(F.col("middle").isNull(), F.col("first.end")).otherwise(F.col("first.start"))))
    return write_table(_runs(later), f"{root}/gone")


def _cleaned(docs: DataFrame) -> DataFrame:
    found = repeated_lines(docs)
    gone = found.select(F.col("doc_id").alias("_gone_id"), F.col("print").alias("_gone_print"), F.col("gone").alias("_gone"))
    kept = let(F.split(F.col("text"), "\n", -1), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone")), lambda i: F.get(lines, i)), "\n"))
    left = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept)
    same = (F.col("doc_id") == F.col("_gone_id")) & (F.xxhash64(F.col("text")) == F.col("_gone_print"))
    ids = found.select("doc_id")
    touched = maybe_in(docs, docs["doc_id"], ids)  # only these texts are shuffled
    rest = surely_not_in(docs, docs["doc_id"], ids).withColumns(
        {"_gone": F.lit(None).cast("array<int>"), "_left": F.col("text")})
    return touched.join(gone, same, "left").drop(*[c for c in gone.columns if c != "_gone"]).withColumn("_left", left).unionByName(rest)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents without their repeated passages.

    A document goes when nothing is left of it: it was made of such passages only.
    """
    out = _cleaned(docs).filter(F.col("_gone").isNull() | (F.btrim("_left", F.lit(SPACES)) != ""))
    return out.select(*[F.col("_left").alias(c) if c == "text"
                        else F.length("_left").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the text that is left and the number of passages, runs of lines, removed."""
    rows = _cleaned(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    runs = F.size(F.array_except("_gone", F.transform("_gone", lambda i: i + 1)))
    return rows.select("doc_id", F.when(F.col("_gone").isNull(), 0).otherwise(runs).alias("n_removed"), F.col("_left").alias("text"))
