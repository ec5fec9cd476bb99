"""Encode texts with a SentencePiece BPE model and decode the ids, by vectorised merge rounds.

Encoding joins neighbouring symbols, best-scored pair first and the leftmost of
equals, until no pair is in the vocabulary.  Pieces never reach across the start
of a word, so words are encoded on their own, each distinct one once.  All new
words of a batch lie in one flat array of symbols.  A round finds the best pair of
every word by a segmented minimum, joins its places from the left in all words at
once, and closes the gaps.  Where a join makes a pair that must come before the
word's further joins, these wait for the next round, so the ids are those that
joining one pair at a time gives.

Null and empty texts have no pieces, only the begin and end ids where they are
asked for.  Equal texts have equal ids, and repeated rows stay repeated.  Texts of
any length are encoded whole, in blocks cut between words.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from docfacts.functions.shipping import ship_by_value

ship_by_value(__name__)

SPACE = "▁"  # stands for a space in pieces
NEVER = np.int32(2**31 - 1)  # rank of a pair that is no piece
KNOWN_WORDS = 400_000  # remembered per task, then forgotten; longer words are never kept
WORD_CHARS = 40
BLOCK = 1 << 20  # characters encoded at a time

_WORDS = re.compile(r"\n| *[^ \n]+| +")
_BETWEEN = re.compile(r"(?<=[^ ]) ")


def blocks(text: str, size: int = BLOCK, between: re.Pattern = _BETWEEN) -> Iterator[str]:
    """The text in parts of about ``size`` characters, cut only where ``between`` matches."""
    at = 0
    while len(text) - at > size and (cut := between.search(text, at + size)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def _utf8(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of UTF-8 bytes of each code point, and all the bytes."""
    size = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
    k = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    size_, point = np.repeat(size, size), np.repeat(points.astype(np.int64), size)
    part = point >> 6 * (size_ - 1 - k)
    lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[size_]
    return size, np.where(k == 0, part | lead, part & 0x3F | 0x80)


class PieceModel:
    """Encoder and decoder of one BPE model with byte fallback and unchanged (identity) text."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        kinds = model.SentencePiece
        normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        byte = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        control = [i for i, p in enumerate(model.pieces) if p.type in (kinds.CONTROL, kinds.UNKNOWN)]
        plain = (model.trainer_spec.model_type == model.trainer_spec.BPE and not model.normalizer_spec.precompiled_charsmap
                 and model.normalizer_spec.add_dummy_prefix and not model.normalizer_spec.remove_extra_whitespaces
                 and len(byte) == 256 and len(normal) + len(byte) + len(control) == len(model.pieces))
        if not plain or any(SPACE in p.lstrip(SPACE) or "\n" in p for p in normal):
            raise ValueError(f"{path} is no BPE model with byte fallback, unchanged text and pieces within words")
        self.begin, self.end = model.trainer_spec.bos_id, model.trainer_spec.eos_id

        chars = sorted({c for p in normal for c in p})
        # Symbols are piece ids; characters that are no piece themselves follow them.
        own = {c: len(model.pieces) + k for k, c in enumerate(chars)} | {c: normal[c] for c in chars if c in normal}
        self.base = len(model.pieces) + len(chars) + 1
        self.points = np.array([ord(c) for c in chars], np.int64)
        self.symbols = np.array([own[c] for c in chars], np.int64)
        order = {s: k for k, s in enumerate(sorted({-p.score for p in model.pieces}))}
        symbols = own | normal
        pairs = sorted((symbols[p[:k]] * self.base + symbols[p[k:]], i, order[-model.pieces[i].score])
                       for p, i in normal.items() for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols)
        self.pairs, self.made, self.ranks = (np.array(c, t) for c, t in zip(zip(*pairs), (np.int64, np.int64, np.int32)))
        self.beside = np.array(sorted({ord(a) << 32 | ord(b) for p in normal for a, b in zip(p, p[1:])}), np.int64)
        self.bytes = np.array([byte[b] for b in range(256)], np.int64)
        self.surface = [p.piece.replace(SPACE, " ").encode() for p in model.pieces]
        for b, i in byte.items():
            self.surface[i] = bytes([b])
        self.spaced = np.array([p.piece.startswith(SPACE) for p in model.pieces])
        self.silent = np.array([p.type == kinds.CONTROL for p in model.pieces])
        for i in control:
            self.surface[i] = " ⁇ ".encode() if model.pieces[i].type == kinds.UNKNOWN else b""
        self.words: dict[str, bytes] = {}

    def _joined(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair of symbols."""
        key = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NEVER), self.made[at]

    def _merged(self, sym: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols left when no pair remains, with their places; ``first`` marks where words begin."""
        place, done = np.arange(len(sym)), []
        rank, made = self._joined(sym, np.append(sym[1:], -1))
        rank[np.append(first[1:], True)] = NEVER
        while len(sym):
            word = np.cumsum(first) - 1
            best = np.minimum.reduceat(rank, np.flatnonzero(first))[word]
            open_ = best != NEVER
            if not open_.all():
                done.append((place[~open_], sym[~open_]))
                sym, first, place, rank, made, word, best = (
                    x[open_] for x in (sym, first, place, rank, made, word, best))
                if not len(sym):
                    break
            # Of pairs that overlap, every second one from the left.
            n, pick = np.arange(len(sym)), rank == best
            run = np.maximum.accumulate(np.where(pick & ~np.append(False, pick[:-1]), n, 0))
            pick &= (n - run) % 2 == 0
            at = np.flatnonzero(pick)
            new, low = made[at], best[at]
            # A join that makes a pair as good as itself ends the word's round.
            before = np.where(pick[at - 2] & (at >= 2), made[at - 2], sym[at - 1])
            left = np.where(first[at], NEVER, self._joined(before, new)[0])
            after = np.minimum(at + 2, len(sym) - 1)
            right = np.where((at + 2 >= len(sym)) | first[after], NEVER, self._joined(new, sym[after])[0])
            soon = at[np.minimum(left, right) <= low]
            if len(soon):
                stop = np.full(word[-1] + 1, len(sym))
                np.minimum.at(stop, word[soon], soon)
                at = at[at <= stop[word[at]]]
            sym[at] = made[at]
            keep, changed = np.ones(len(sym), bool), np.zeros(len(sym), bool)
            keep[at + 1], changed[at] = False, True
            sym, first, place, rank, made, changed = (x[keep] for x in (sym, first, place, rank, made, changed))
            redo = np.flatnonzero(changed | np.append(changed[1:], False))
            after = np.minimum(redo + 1, len(sym) - 1)
            rank[redo], made[redo] = self._joined(sym[redo], sym[after])
            rank[redo[(redo + 1 >= len(sym)) | first[after]]] = NEVER
        places, symbols = (np.concatenate(c) for c in zip(*done))
        order = np.argsort(places)
        return places[order], symbols[order]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, which begins with its spaces, as 32-bit little-endian numbers."""
        points = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), np.uint32).astype(np.int64)
        starts = np.cumsum([0, *map(len, words)])
        at = np.minimum(np.searchsorted(self.points, points), len(self.points) - 1)
        sym = np.where(self.points[at] == points, self.symbols[at], self.base - 1)
        # Characters that stand side by side in no piece are never joined.
        beside = points[:-1] << 32 | points[1:]
        near = np.minimum(np.searchsorted(self.beside, beside), len(self.beside) - 1)
        first = np.append(True, self.beside[near] != beside)
        first[starts[:-1]] = True
        place, sym = self._merged(sym, first)
        lone = sym >= len(self.surface)  # characters without a piece become bytes
        size, raw = _utf8(points[place[lone]])
        count = np.ones(len(sym), np.int64)
        count[lone] = size
        ids = np.repeat(sym, count)
        ids[np.repeat(lone, count)] = self.bytes[raw]
        ends = np.append(0, np.cumsum(count))[np.searchsorted(place, starts)] * 4
        flat = ids.astype("<u4").tobytes()
        return [flat[a:b] for a, b in zip(ends[:-1], ends[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text without begin and end, as 32-bit little-endian numbers."""
        out, at = [], 0
        while at < len(texts):
            if len(texts[at]) > BLOCK:
                # Later blocks begin with the space that separates their first word.
                out.append(b"".join(ids for k, part in enumerate(blocks(texts[at], BLOCK))
                                    for ids in self._encode([part if k else " " + part])))
                at += 1
                continue
            end, total = at, 0
            while end < len(texts) and (total := total + len(texts[end])) <= BLOCK:
                end += 1
            out += self._encode([" " + t if t else "" for t in texts[at:end]])
            at = end
        return out

    def _encode(self, texts: list[str]) -> list[bytes]:
        parts = [_WORDS.findall(t.replace(SPACE, " ")) for t in texts]
        new = list(set().union(*parts) - self.words.keys())
        if new:
            self.words.update(zip(new, self.encode_words(new)))
        out = [b"".join(map(self.words.__getitem__, p)) for p in parts]
        for w in new:
            if len(w) > WORD_CHARS:
                del self.words[w]
        if len(self.words) > KNOWN_WORDS:
            self.words.clear()
        return out

    def framed(self, ids: bytes) -> bytes:
        """The ids between the begin and end ids."""
        return self.begin.to_bytes(4, "little") + ids + self.end.to_bytes(4, "little")

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that form no character become U+FFFD, one each."""
        codecs.register_error("each-byte", lambda e: ("�", e.start + 1))
        found = np.frombuffer(ids, "<u4")
        silent = self.silent[found]
        # Control ids are invisible, but no character reaches across them.
        text = "".join(b"".join(map(self.surface.__getitem__, part.tolist())).decode(errors="each-byte")
                       for part in np.split(found, np.flatnonzero(silent)))
        # The encoder puts a space before the text.
        return text[1:] if self.spaced[found[~silent][:1]].any() else text


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _texts(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[tuple[pa.Array, list[str]]]:
    for batch in batches:
        for at in range(0, len(batch), rows):
            part = batch.slice(at, rows)
            yield part.column(0), [t or "" for t in part.column(1).to_pylist()]


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``, begin and end included, for every row of ``docs``."""
    coder, kind = PieceModel(model or default_model()), docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, texts in _texts(batches):
            ids = [coder.framed(i) for i in coder.encode(texts)]
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [doc_id, pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), "<i4"))], ["doc_id", "ids"])
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode_documents(rows: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` for every row of ``doc_id`` and ``ids``; null ids give an empty text."""
    coder, kind = PieceModel(model or default_model()), rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [coder.decode(np.array(ids.as_py() or [], "<u4").tobytes()) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])
    return rows.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, text string")


def document_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Per document of the corpus: number of ids, and digests of the ids and of the text they decode to."""
    docs, coder = spark.read.parquet(f"{folder}/documents.parquet"), PieceModel(model or default_model())
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, texts in _texts(batches):
            ids = [coder.framed(i) for i in coder.encode(texts)]
            yield pa.RecordBatch.from_arrays([
                doc_id, pa.array([len(i) // 4 for i in ids], pa.int64()),
                pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
                pa.array([hashlib.sha256(coder.decode(i).encode()).hexdigest() for i in ids], pa.string()),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
