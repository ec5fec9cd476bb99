"""Pack documents into training sequences of bounded length.

Documents longer than a sequence are cut between words.  Pieces are dealt over
shards, and each shard packs its pieces by best fit, longest first: bins are
ordered by the room they have left, and the search goes on from the tightest bin
that has room to the next until one is compatible.  A bin carries bitmaps of its
sources and duplicate clusters; it takes no two copies of a text and at most
``PER_SOURCE`` pieces of one source.

Texts that are null or blank have nothing to pack.  A null source or cluster is
a value like any other, repeated rows are copies of each other, and an empty
table gives no sequences.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfacts.functions.shipping import ship_by_value
from docfacts.llm.columns import let, word_count, words
from docfacts.session import fresh_dir
from docfacts.sources.stores import write_table

ship_by_value(__name__)

CAPACITY = 2048  # words in a sequence
PER_SOURCE = 2
SHARD_PIECES = 4000


def best_fit(pieces: list[tuple[int, object, object]], capacity: int, per_source: int = PER_SOURCE) -> list[int]:
    """The bin of every piece ``(size, source, cluster)``."""
    ordered: list[tuple[int, int]] = []  # room left and bin, in order
    in_bin, sources, clusters = [], {}, {}  # bitmaps of each bin; numbers of sources and clusters
    placed = [0] * len(pieces)
    for at in sorted(range(len(pieces)), key=lambda i: -pieces[i][0]):
        size, source, cluster = pieces[at]
        slots = ((1 << per_source) - 1) << per_source * sources.setdefault(source, len(sources))
        copy = 1 << clusters.setdefault(cluster, len(clusters))
        k = bisect_left(ordered, (size, -1))
        while k < len(ordered):
            held, copies = in_bin[ordered[k][1]]
            if held & slots != slots and not copies & copy:
                break
            k += 1
        if k < len(ordered):
            room, b = ordered.pop(k)
        else:
            room, b = capacity, len(in_bin)
            in_bin.append((0, 0))
        held, copies = in_bin[b]
        free = slots & ~held
        in_bin[b] = held | free & -free, copies | copy
        placed[at] = b
        if room > size:
            insort(ordered, (room - size, b))
    return placed


def pieces_of(text: Column, n_words: Column, capacity: int) -> Column:
    """The text cut after every ``capacity`` words; the pieces join to the text."""
    blank, word = r"[ \x09-\x0D]", r"[^ \x09-\x0D]"
    cut = rf"{blank}*+(?:{word}++{blank}*+){{1,{capacity}}}+"
    return F.when(n_words <= capacity, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(cut), F.lit(0)))


MEMBER = "struct<doc_id:{id},source:{source},piece:int,n_words:int>"


def pack(docs: DataFrame, cluster: Column | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Sequences ``bin_id``, ``n_words``, ``members`` and ``text``.

    ``cluster`` tells copies of a text; by default texts with the same words in
    the same order, whatever their case, are copies.
    """
    if cluster is None:
        cluster = F.xxhash64(words(F.lower(docs["text"])))
    kinds = {"id": docs.schema["doc_id"].dataType.simpleString(), "source": docs.schema["source"].dataType.simpleString()}
    sized = docs.select(docs["doc_id"], docs["source"], cluster.alias("cluster"), let(word_count(docs["text"]), lambda n: F.struct(
        n.alias("n"), pieces_of(docs["text"], n, capacity).alias("pieces"))).alias("t")).filter("t.n > 0")
    pieces = sized.select("doc_id", "source", "cluster", "t.n", F.posexplode("t.pieces").alias("piece", "text")).withColumn(
        "n_words", F.least(F.lit(capacity), F.col("n") - F.col("piece") * capacity).cast("int")).drop("n")
    pieces = write_table(pieces, f"{fresh_dir(docs.sparkSession, 'packing')}/pieces")
    shards = max(1, -(-pieces.count() // SHARD_PIECES))
    member = MEMBER.format(**kinds)

    def run(table: pa.Table) -> pa.Table:
        sizes, sources, clusters = (table[c].to_pylist() for c in ("n_words", "source", "cluster"))
        # Rows arrive in any order; a fixed one makes a repeated task fill the same bins.
        fixed = pc.sort_indices(table, [(c, "ascending") for c in ("doc_id", "piece", "source", "cluster", "text")]).to_pylist()
        bins: dict[int, list[int]] = {}
        for at, b in zip(fixed, best_fit([(sizes[i], sources[i], clusters[i]) for i in fixed], capacity), strict=True):
            bins.setdefault(b, []).append(at)
        texts, first = table["text"], table["shard"][0].as_py() << 32
        members = table.select(["doc_id", "source", "piece", "n_words"]).to_struct_array().combine_chunks()
        order = [i for rows in bins.values() for i in rows]
        ends = [0]
        for rows in bins.values():
            ends.append(ends[-1] + len(rows))
        return pa.table({"bin_id": pa.array([first + b for b in bins], pa.int64()),
                         "n_words": pa.array([sum(sizes[i] for i in rows) for rows in bins.values()], pa.int32()),
                         "members": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), members.take(pa.array(order, pa.int64()))),
                         "text": pa.array(["\n".join(texts[i].as_py() for i in rows) for rows in bins.values()], pa.string())})

    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece", "cluster"), F.lit(shards)))
    return dealt.groupBy("shard").applyInArrow(run, f"bin_id bigint, n_words int, members array<{member}>, text string")


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the corpus packed into sequences."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"))
