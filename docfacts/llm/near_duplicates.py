"""Groups of near-duplicate documents: an exact Jaccard join of word shingles.

Two documents link when their sets of five-word shingles overlap by 0.8 or more;
a group is everything reachable by links.  The join finds all links without
comparing all pairs:

* Within a band of set sizes, shingles fall into segments, and a segment's
  parity sketch is the XOR of its shingle hashes.  A shingle that only one of two
  documents has changes one segment at most, so documents that link agree in
  most segments.  Each document therefore needs only as many segment keys as
  links may differ in, plus one: the fullest segments first, which chance and
  common passages rarely make equal.
* Small sets have keys for every way to leave out as many shingles as a link allows.
* Documents that share a key are tested against the first of them, so that copies
  hang together without being expanded into all pairs.  Only those that remain
  outside its group are compared with the other documents of the key, and a pair
  is compared for one of the keys it shares.
* A bit sketch, whose Hamming distance never exceeds the number of differing
  shingles, rules most pairs out.
* The shingle sets of the pairs that remain decide.

Equal sets count as one node, known by a 64-bit fingerprint.  A document with
fewer than five words has one shingle, its whole text; one without words has
none and is a group of its own.  Repeated rows are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfacts.functions.shipping import ship_by_value
from docfacts.llm.components import connected_components
from docfacts.llm.prefilter import maybe_in
from docfacts.session import fresh_dir
from docfacts.sources.stores import write_table

ship_by_value(__name__)

SHINGLE = 5
PIECE = 1 << 18  # bytes hashed at a time, unless one word is longer
GROUP = 1 << 20  # bytes of texts taken together, unless one is longer
SKETCH_WORDS = 16
LISTED = 64  # keys of a document among which the one to compare a pair for is chosen
SMALL, FIRST_BAND = 14, 12  # sizes up to the first and from the second have their own kind of keys
_U = np.uint64


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(31))) * _U(0x7FB5D329728EA185)
    x = (x ^ (x >> _U(27))) * _U(0x81DADEF4BC2DD44D)
    return x ^ (x >> _U(33))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    base = 0x9E3779B97F4A7C1B
    return tuple(np.cumprod(np.concatenate([np.ones(1, _U), np.full(n, b, _U)]))
                 for b in (base, pow(base, -1, 1 << 64)))


def _word_hashes(raw: np.ndarray, start: np.ndarray, end: np.ndarray, powers: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """A hash of each word's bytes, wherever the word stands; read in pieces, so that memory stays small."""
    values, words, at = _mix(np.arange(1, 257, dtype=_U)), np.empty(len(start), _U), 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + PIECE, side="right")))
        piece, first = raw[start[at]:end[to - 1]], start[at]
        up, down = powers if len(piece) <= PIECE else _powers(len(piece))
        sums = np.concatenate([np.zeros(1, _U), np.cumsum(values[piece] * up[:len(piece)])])
        words[at:to] = (sums[end[at:to] - first] - sums[start[at:to] - first]) * down[start[at:to] - first]
        at = to
    return _mix(words)


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    at, powers = 0, _powers(PIECE)
    while at < len(texts):
        raws, total = [], 0
        while at < len(texts) and (not raws or total + len(texts[at]) < GROUP):
            raws.append(texts[at].encode("utf-8", "surrogatepass"))
            total += len(raws[-1]) + 1
            at += 1
        raw = np.frombuffer(b" ".join([b"", *raws, b""]), np.uint8)
        raw = raw + ((raw >= 65) & (raw <= 90)).view(np.uint8) * np.uint8(32)
        blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
        start, end = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1, np.flatnonzero(~blank[:-1] & blank[1:]) + 1
        words = _word_hashes(raw, start, end, powers)
        grams = np.zeros(len(words), _U)
        for k in range(SHINGLE):
            grams[:max(0, len(words) - k)] += words[k:] * _U(2 * k * 0x51_7C_C1_B7_27 + 0x2545F4914F6CDD1D)
        first = np.searchsorted(start, np.cumsum([1, *(len(r) + 1 for r in raws)]))
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a < SHINGLE:  # the sum above may reach into the next text
                own = [int(w) * (2 * k * 0x51_7C_C1_B7_27 + 0x2545F4914F6CDD1D) for k, w in enumerate(words[a:b])]
                yield _mix(np.array([sum(own) & (2**64 - 1)] if own else [], _U))
            else:
                yield np.unique(_mix(grams[a:b - SHINGLE + 1]))


def _segment_keys(s: np.ndarray, mixed: np.ndarray, band: int, differ: int) -> np.ndarray:
    """Keys of the ``differ + 1`` segments that come first: fullest, then by value, empty ones last."""
    n = int(0.64 * (FIRST_BAND << band)) + 3
    segment = ((s >> _U(32)) * _U(n)) >> _U(32)
    start = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
    held = np.diff(np.append(start, len(s)))
    keys = np.bitwise_xor.reduceat(mixed, start) + segment[start] * _U(0xD6E8FEB86659FD93) + _U(band)
    keys = _mix(keys)[np.lexsort((keys, -held))[:differ + 1]]
    if len(keys) <= differ:
        empty = np.setdiff1d(np.arange(n, dtype=_U), segment[start])[:differ + 1 - len(keys)]
        keys = np.concatenate([keys, _mix(empty * _U(0xA0761D6478BD642F) + _U(band))])
    return keys


def join_keys(s: np.ndarray) -> np.ndarray:
    """Keys of a shingle set: two sets that link have one in common."""
    n, mixed, keys = len(s), _mix(s + _U(1)), []
    if n <= SMALL:
        whole = mixed.sum(dtype=_U)
        keys.append(np.array([whole], _U))
        if n >= 5:
            keys.append(whole - mixed)
        if n >= 10:
            i, j = np.triu_indices(n, 1)
            keys.append(whole - mixed[i] - mixed[j])
    if n >= FIRST_BAND:
        band = (n // FIRST_BAND).bit_length() - 1
        keys.append(_segment_keys(s, mixed, band, (n + 5 * n // 4) // 9))
        if band and 4 * n <= 5 * (FIRST_BAND << band):  # it may link with smaller sets of the band below
            keys.append(_segment_keys(s, mixed, band - 1, 2 * n // 9))
    return np.concatenate(keys)


def fingerprint(s: np.ndarray) -> int:
    return int(_mix(_mix(s + _U(2)).sum(dtype=_U, keepdims=True) + _U(len(s)))[0].astype(np.int64)) if len(s) else 0


def _sketch(s: np.ndarray) -> list[int]:
    odd = np.bincount((s & _U(64 * SKETCH_WORDS - 1)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    flat = np.concatenate(parts).view(np.int64) if parts else np.array([], np.int64)
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, parts)]).astype(np.int32), flat)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            sizes, nodes, sketches, keys, seen = [], [], [], [], {0}
            for s in shingle_sets([t or "" for t in part.column(1).to_pylist()]):
                node = fingerprint(s)
                new = node not in seen  # copies nearby need their keys once
                seen.add(node)
                sizes.append(len(s))
                nodes.append(node)
                sketches.append(_sketch(s) if new else np.array([], np.int64))
                keys.append(join_keys(s) if new else np.array([], _U))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), _lists(sketches), _lists(keys)],
                ["doc_id", "n", "node", "sketch", "keys"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            found = {fingerprint(s): s for s in shingle_sets([t or "" for t in batch.column(0).slice(at, 500).to_pylist()])}
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), _lists(list(found.values()))], ["node", "s"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key and node: every further node of a key with the key's first."""
    last_key, last_node, first = None, None, None
    for batch in batches:
        if not len(batch):
            continue
        key, node = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        before = np.concatenate([[key[0] if last_key is None else last_key], key[:-1]])
        new = key != before
        new[0] |= last_key is None
        again = np.concatenate([[last_node == node[0]], node[1:] == node[:-1]]) & ~new
        head = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
        heads = np.where(head >= 0, node[head], first if first is not None else 0)
        last_key, last_node, first = key[-1], node[-1], heads[-1]
        pick = ~new & ~again
        yield pa.RecordBatch.from_arrays([pa.array(x[pick]) for x in (key, heads, node)], ["key", "a", "b"])


def _free(spark: SparkSession, *tables: str) -> None:
    """Remove tables that this run wrote and no later step reads."""
    for table in tables:
        path = spark._jvm.org.apache.hadoop.fs.Path(table)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def _linked(shared: Column, n_a: Column, n_b: Column) -> Column:
    return 100 * shared >= 80 * (n_a + n_b - shared)


def _may_link(a: str, b: str) -> Column:
    """Sizes and bit sketches allow a link."""
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    apart = sum((F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    return (5 * F.least(n_a, n_b) >= 4 * F.greatest(n_a, n_b)) & (9 * apart <= n_a + n_b)


def _verified(docs: DataFrame, first: DataFrame, pairs: DataFrame, path: str) -> DataFrame:
    """The pairs ``a``, ``b`` of nodes that link, by their whole shingle sets."""
    pairs = write_table(pairs, f"{path}-pairs")
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    ids = write_table(first.join(nodes, "node").select("doc_id"), f"{path}-ids")
    sets = (maybe_in(docs.select("doc_id", "text"), F.col("doc_id"), ids).select("text")
            .mapInArrow(_sets, "node bigint, s array<bigint>").join(nodes, "node", "left_semi").dropDuplicates(["node"]))
    sets = write_table(sets, f"{path}-sets")
    one, two = (sets.select(F.col("node").alias(x), F.col("s").alias(f"s_{x}")) for x in "ab")
    both = pairs.join(one, "a").join(two, "b")
    shared = F.size(F.array_intersect("s_a", "s_b"))
    links = write_table(both.filter(_linked(shared, F.size("s_a"), F.size("s_b"))).select("a", "b"), f"{path}-links")
    _free(docs.sparkSession, f"{path}-pairs", f"{path}-ids", f"{path}-sets")
    return links


def _merged(found: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``found``, joined where ``links`` lead from one to another.

    However many links two components have, they count as one.
    """
    ends = links
    for x in "ab":
        ends = ends.join(found.select(F.col("node").alias(x), F.col("component").alias(f"c_{x}")), x, "left")
    ends = ends.select(F.coalesce("c_a", "a").alias("a"), F.coalesce("c_b", "b").alias("b")).distinct()
    whole = connected_components(ends).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    lone = whole.join(found.select("component").distinct(), "component", "left_anti").select(F.col("component").alias("node"), "whole")
    return found.join(whole, "component", "left").select("node", F.coalesce("whole", "component").alias("component")).union(lone)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (its group's smallest ``doc_id``) per row of ``docs``."""
    root = fresh_dir(docs.sparkSession, "near-duplicates")
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = write_table(docs.select("doc_id", "text").mapInArrow(
        _profiles, f"doc_id {kind}, n bigint, node bigint, sketch array<bigint>, keys array<bigint>"), f"{root}/profiles")
    groups = write_table(
        rows.select(F.explode("keys").alias("key"), "node").repartition("key").sortWithinPartitions("key", "node")
        .mapInArrow(_shared, "key bigint, a bigint, b bigint"), f"{root}/shared")
    # One row for every node that shares a key; sketches stand only where a batch first met the node.
    met = groups.select(F.col("a").alias("node")).union(groups.select("b")).distinct()
    nodes = write_table(rows.filter(F.size("sketch") > 0).join(met, "node", "left_semi").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("sketch").alias("sketch")), f"{root}/nodes")
    facts = nodes.select("node", F.struct("n", "sketch").alias("f"))
    rows = write_table(rows.select("doc_id", "n", "node"), f"{root}/rows")
    _free(docs.sparkSession, f"{root}/profiles")  # its keys take about as much room as the texts

    def with_facts(pairs: DataFrame) -> DataFrame:
        for x in "ab":
            pairs = pairs.join(facts.select(F.col("node").alias(x), F.col("f").alias(f"f_{x}")), x)
        return pairs

    near = with_facts(groups.select("a", "b").distinct()).filter(_may_link("f_a", "f_b")).select("a", "b")
    links = _verified(docs, nodes, near, f"{root}/first")
    found = write_table(connected_components(links), f"{root}/found")

    # Keys whose nodes are not all connected yet: those outside the first one's component against all others.
    members = groups.select("key", F.col("b").alias("node"), "a").union(groups.select("key", F.col("a").alias("node"), "a").distinct())
    placed = found.select(F.col("node").alias("a"), F.col("component").alias("centre"))
    members = members.join(found, "node", "left").join(placed, "a", "left").select(
        "key", "node", F.coalesce("component", "node").alias("component"), F.coalesce("centre", "a").alias("centre"))
    open_keys = members.groupBy("key").agg(F.max(F.col("component") != F.col("centre")).alias("open")).filter("open")
    members = write_table(members.join(open_keys.select("key"), "key"), f"{root}/open")
    keys = members.groupBy("node").agg(F.slice(F.sort_array(F.collect_set("key")), 1, LISTED).alias("keys"))
    members = write_table(members.join(facts, "node").join(keys, "node"), f"{root}/compared")
    one, two = (members.select("key", F.col("node").alias(x), F.col("component").alias(f"c_{x}"), F.col("keys").alias(f"keys_{x}"),
                               F.col("f").alias(f"f_{x}"), (F.col("component") != F.col("centre")).alias(f"out_{x}")) for x in "ab")
    once = F.coalesce(F.array_min(F.array_intersect("keys_a", "keys_b")), one["key"]) == one["key"]
    across = (one.filter("out_a").join(two, (one["key"] == two["key"]) & (F.col("c_a") != F.col("c_b"))
                                       & (~F.col("out_b") | (F.col("a") < F.col("b"))) & _may_link("f_a", "f_b") & once)
              .select("a", "b").distinct())
    more = _verified(docs, nodes, across, f"{root}/across")
    _free(docs.sparkSession, f"{root}/shared", f"{root}/open", f"{root}/compared")
    group = write_table(_merged(found, more), f"{root}/groups")

    placed = rows.select("doc_id", "n", "node").join(group, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = placed.filter("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _row(text: Column) -> Column:
    """What names a document where ids may be missing or shared; rows without an id come last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.xxhash64(text).alias("print"))


def _earlier_texts(docs: DataFrame, before: DataFrame, root: str) -> DataFrame:
    """The texts of ``before`` from which lines are missing in ``docs``, under the name of the row in ``docs``."""
    marked = [d.select("doc_id", F.xxhash64("text").alias("print")) for d in (docs, before)]
    ids = write_table(marked[0].join(marked[1], ["doc_id", "print"], "left_anti").select("doc_id").distinct(), f"{root}/cut")
    now, was = (maybe_in(d.select("doc_id", F.col("text").alias(name)), F.col("doc_id"), ids).distinct()
                for d, name in ((docs, "rest"), (before, "text")))
    missing = F.size(F.array_except(F.split("rest", "\n", -1), F.split("text", "\n", -1))) == 0
    return now.join(was, "doc_id").filter((F.col("rest") != F.col("text")) & missing).select(
        F.struct(_row(F.col("rest")).alias("row"), F.lit(True).alias("earlier")).alias("doc_id"), "text")


def keep_one_of_each(docs: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """The documents without near-duplicates: the smallest id of each group stays, repeated rows once.

    Where lines were removed from the texts, ``before`` has the documents as they
    were.  Near copies by those texts go as well, or else their differing lines
    would stay as fragments.
    """
    root = fresh_dir(docs.sparkSession, "one-of-each")
    texts = docs.select(F.struct(_row(F.col("text")).alias("row"), F.lit(False).alias("earlier")).alias("doc_id"), "text")
    if before is not None:
        texts = write_table(texts.unionByName(_earlier_texts(docs, before, root)), f"{root}/texts")
    rows = write_table(near_duplicate_groups(texts).select("doc_id.*", F.col("component_id").alias("group")), f"{root}/groups")
    now, was = rows.filter("not earlier"), rows.filter("earlier")
    least = lambda members: members.groupBy("group").agg(F.min("row").alias("row")).select("row")
    firsts = least(was.unionByName(now.join(was, "row", "left_anti")))
    kept = least(now.join(firsts, "row", "left_semi")).select(F.col("row.doc_id").alias("_kept"), F.col("row.print").alias("_print"))
    same = docs["doc_id"].eqNullSafe(F.col("_kept")) & (F.xxhash64(docs["text"]) == F.col("_print"))
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document of the corpus."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
