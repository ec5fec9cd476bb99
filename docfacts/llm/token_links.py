"""Align the tokens that two tokenizers cut a text into, and count which ids go together.

Both tokenizers cover the same bytes.  Places where a token of each ends split the
text into groups, and every token of one side in a group is linked with every token
of the other.  The common ends are found by a galloping intersection: each end of
the shorter list is looked up in the longer one from the last place on, first in
steps that double and then by halving.  Many stretches of the lists advance side by
side.  Positions of the common ends cut the groups, and their differences give the
numbers of tokens that overlap.

How many documents link a pair of ids is counted over the whole corpus.  Pairs that
many documents hold are joined back by a broadcast, whose size is bounded by the
count that a pair must reach; only the others are shuffled.

Null and empty texts have no tokens, nor do those that one of the tokenizers
changes; their numbers are zero and their digest is empty.  Repeated rows are
documents of their own.  Long texts are tokenized in blocks cut between words.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfacts.functions.shipping import ship_by_value
from docfacts.llm.pieces import BLOCK, blocks, default_model
from docfacts.session import fresh_dir
from docfacts.sources.stores import write_table

ship_by_value(__name__)

LANES = 1024  # stretches of the shorter list that advance together
LONG_RUN = 900_000  # white space without a break that the faster tokenizer cannot take
EXPANDED = 4096  # links of a group listed one by one; larger groups are counted by distinct ids
COMMON = 1 << 18  # id pairs that are broadcast at most

# How byte-level vocabularies split a text before merging: contractions, words, numbers, other signs, white space.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_RUN = re.compile(rf"\s{{{LONG_RUN}}}")
_BETWEEN = re.compile("(?<=[A-Za-z]) (?=[A-Za-z])")  # both tokenizers begin a token here


def byte_vocabulary(path: str) -> dict[bytes, int]:
    """The tokens of a byte-level BPE file with their ids, which follow the order of the merges."""
    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    # Bytes that are printable characters stand for themselves, the others for those from 256 on.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(shown)))}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    if [model["vocab"][a + b] for a, b in merges] != list(range(256, 256 + len(merges))):
        raise ValueError(f"{path}: ids do not follow the order of the merges")
    return {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if all(c in byte for c in token)}


def _gallop(values: np.ndarray, wanted: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The first places from ``at`` on whose value is not below ``wanted``; the last value is above all."""
    low, high, step = at - 1, at.copy(), 1
    while (behind := values[high] < wanted).any():
        low[behind] = high[behind]
        high[behind] = np.minimum(high[behind] + step, len(values) - 1)
        step *= 2
    while (apart := np.flatnonzero(high - low > 1)).size:
        middle = (low[apart] + high[apart]) >> 1
        below = values[middle] < wanted[apart]
        low[apart[below]], high[apart[~below]] = middle[below], middle[~below]
    return high


def common_ends(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in both rising lists of the values they share."""
    if len(one) > len(two):
        return common_ends(two, one)[::-1]
    if not len(one):
        return np.array([], np.int64), np.array([], np.int64)
    values = np.append(two, np.iinfo(np.int64).max)
    length = -(-len(one) // LANES)
    lanes = np.arange(0, len(one), length)
    at, place = np.searchsorted(two, one[lanes]), np.empty(len(one), np.int64)
    for k in range(length):
        here = lanes[lanes + k < len(one)] + k
        at = _gallop(values, one[here], at[:len(here)])
        place[here] = at
    hit = np.flatnonzero(values[place] == one)
    return hit, place[hit]


class Aligner:
    """Tokens of both tokenizers, their groups and their links."""

    def __init__(self, path: str, vocabulary: dict[bytes, int], pieces: str):
        import sentencepiece
        import tiktoken
        self.path = path
        self.one = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        self.two = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.second = self.two.get_piece_size()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.sizes = sizes, np.array([1 if self.two.is_byte(i) else len(self.two.id_to_piece(i).replace("▁", " ").encode())
                                      for i in range(self.second)])
        number = lambda n, end: np.array([b"%d%c" % (i, c) for i in range(n) for c in end], object)
        self.names = number(len(sizes), b",|"), number(self.second, b",;")

    def _tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text that begins with a space; none if a tokenizer changes it."""
        one = self._whole(text) if len(text) > LONG_RUN and _RUN.search(text) else self.one.encode_to_numpy(text)
        two = np.array(self.two.encode(text[1:]), np.int64)
        # A changed text has another length: only the sign for a space is ever replaced, by a shorter one.
        same = self.sizes[0][one].sum() == len(text.encode()) == self.sizes[1][two].sum()
        return (one.astype(np.int64), two) if same else (np.array([], np.int64),) * 2

    def _whole(self, text: str) -> np.ndarray:
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = True
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.int64)

    def align(self, texts: list[str]) -> list[tuple[int, int, int, int, bytes, np.ndarray, np.ndarray]]:
        """Per text: tokens of both sides, groups, links, the groups as text, linked pairs and how often each is."""
        ids = [self._tokens(t) for t in texts]
        flat = [np.concatenate([pair[k] for pair in ids]) for k in (0, 1)]
        count = [np.array([len(pair[k]) for pair in ids]) for k in (0, 1)]
        starts = [np.append(0, np.cumsum(c)) for c in count]
        # Every text ends with a common end, so no group reaches into the next one.
        last = common_ends(*(np.cumsum(size[i]) for size, i in zip(self.sizes, flat)))
        held = [np.diff(at, prepend=-1) for at in last]
        text_of = np.searchsorted(starts[0], last[0], side="right") - 1

        group = [np.repeat(np.arange(len(last[0])), h) for h in held]
        ends = [np.isin(np.arange(len(i)), at).astype(int) for i, at in zip(flat, last)]
        shown = np.empty(len(flat[0]) + len(flat[1]), object)
        shown[np.arange(len(flat[0])) + (last[1] - held[1] + 1)[group[0]]] = self.names[0][2 * flat[0] + ends[0]]
        shown[np.arange(len(flat[1])) + (last[0] + 1)[group[1]]] = self.names[1][2 * flat[1] + ends[1]]

        links = held[0] * held[1]
        few = np.flatnonzero(links <= EXPANDED)
        k = np.arange(links[few].sum()) - np.repeat(np.cumsum(links[few]) - links[few], links[few])
        few = np.repeat(few, links[few])
        ones = flat[0][last[0][few] - held[0][few] + 1 + k // held[1][few]]
        twos = flat[1][last[1][few] - held[1][few] + 1 + k % held[1][few]]
        found = [(text_of[few], ones * self.second + twos, np.ones(len(few), np.int64))]
        for g in np.flatnonzero(links > EXPANDED):
            (a, n_a), (b, n_b) = (np.unique(i[at[g] - h[g] + 1:at[g] + 1], return_counts=True)
                                  for i, at, h in zip(flat, last, held))
            found.append((np.full(len(a) * len(b), text_of[g]), (a[:, None] * self.second + b).ravel(),
                          (n_a[:, None] * n_b).ravel()))
        text, pair, times = (np.concatenate(c) for c in zip(*found))
        text, pair, times = _summed(text, pair, times)
        cut = np.searchsorted(text, np.arange(len(texts) + 1))
        groups, total = (np.bincount(text_of, w, len(texts)).astype(np.int64) for w in (None, links))
        return [(count[0][t], count[1][t], groups[t], total[t],
                 b"".join(shown[starts[0][t] + starts[1][t]:starts[0][t + 1] + starts[1][t + 1]]),
                 pair[cut[t]:cut[t + 1]], times[cut[t]:cut[t + 1]]) for t in range(len(texts))]

    def profile(self, texts: list[str | None]) -> Iterator[tuple]:
        """As :meth:`align` for texts of any length, with a digest of the groups."""
        at = 0
        while at < len(texts):
            if texts[at] and len(texts[at]) > BLOCK:
                yield self._long(texts[at])
                at += 1
                continue
            end, total = at, 0
            while end < len(texts) and (total := total + len(texts[end] or "")) <= BLOCK:
                end += 1
            for n_a, n_b, groups, links, shown, pair, times in self.align([" " + t if t else "" for t in texts[at:end]]):
                yield n_a, n_b, groups, links, hashlib.sha256(shown[:-1]).hexdigest() if shown else "", pair, times
            at = end

    def _long(self, text: str) -> tuple:
        digest, numbers, pairs = hashlib.sha256(), np.zeros(4, np.int64), (np.array([], np.int64),) * 2
        for k, part in enumerate(blocks(" " + text, BLOCK, _BETWEEN)):
            *new, shown, pair, times = self.align([part])[0]
            if not shown:
                return 0, 0, 0, 0, "", np.array([], np.int64), np.array([], np.int64)
            digest.update(b";"[:k] + shown[:-1])
            numbers += new
            both = [np.concatenate(c) for c in zip(pairs, (pair, times))]
            pairs = _summed(np.zeros(len(both[0]), np.int64), *both)[1:]
        return *numbers, digest.hexdigest(), *pairs


def _summed(text: np.ndarray, pair: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each pair of a text once, with the sum of its times."""
    order = np.lexsort((pair, text))
    text, pair = text[order], pair[order]
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (pair[1:] != pair[:-1])))[:len(text)]
    return text[first], pair[first], np.add.reduceat(times[order], first) if len(first) else times


def token_links(docs: DataFrame, vocabulary: str | None = None, pieces: str | None = None) -> DataFrame:
    """Per row of ``docs``: its tokens, groups and links, and how common its links are in the corpus.

    ``vocabulary`` is a byte-level BPE file, ``pieces`` a SentencePiece model that puts a space before a text.
    """
    pieces = pieces or default_model()
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ranks = byte_vocabulary(vocabulary)
    root, kind = fresh_dir(docs.sparkSession, "token-links"), docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(vocabulary, ranks, pieces)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                *numbers, shown, pair, times = zip(*aligner.profile(part.column(2).to_pylist()), strict=True)
                ends = np.append(0, np.cumsum(list(map(len, pair)))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *(pa.array(n, pa.int64()) for n in numbers), pa.array(shown, pa.string()),
                     *(pa.ListArray.from_arrays(ends, np.concatenate(c)) for c in (pair, times))],
                    ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    profiles = write_table(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        run, f"row bigint, doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
             "groups_sha256 string, pairs array<bigint>, times array<bigint>"), f"{root}/profiles")

    counts = profiles.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("held"))
    import sentencepiece
    second = sentencepiece.SentencePieceProcessor(model_file=pieces).get_piece_size()
    highest = F.max("held").over(Window.partitionBy(F.expr(f"pair div {second}")))  # one row for each id of the other side at most
    counts = write_table(counts.withColumn("best", F.col("held") == highest), f"{root}/counts")
    # At most COMMON pairs are held by this many documents or more.
    many = max(1, -(-(counts.agg(F.sum("held")).first()[0] or 0) // COMMON))
    common = F.broadcast(counts.filter(F.col("held") >= many))
    links = profiles.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("n"))))
    sums = lambda joined: joined.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("held")).alias("count_sum"))
    scored = sums(links.join(common, "pair"))
    if many > 1:
        rare = links.join(common, "pair", "left_anti").join(counts.filter(F.col("held") < many), "pair")
        scored = scored.unionByName(sums(rare)).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return profiles.drop("pairs", "times").join(scored, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def document_token_links(spark: SparkSession, folder: str) -> DataFrame:
    """Token links of every document of the corpus."""
    return token_links(spark.read.parquet(f"{folder}/documents.parquet"))
