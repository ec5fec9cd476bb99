"""Section-aware greedy chunking of long texts.

A text is split at item-header lines (the header becomes its own piece and the
newline before it is lost), whitespace-only pieces are dropped, and pieces are
packed greedily into chunks of at most ``size`` code points.  A buffer that
grows past ``size`` is cut at the best natural boundary in its first ``size``
characters, and ``overlap`` characters are carried into the next chunk.

Each cut depends on the previous one, so the loop is sequential within a
document; documents are independent and are chunked in parallel with
``mapInPandas`` (Arrow batches, no shuffle).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfacts.functions.shipping import ship_by_value
from docfacts.functions.text import is_blank

ship_by_value(__name__)

# Item headers such as "ITEM 7. MANAGEMENT ..." preceded by a newline.
HEADER_PATTERN = r"\n(ITEM\s+\d+[A-Z]?\.?\s*[A-Z][^\n]+)"
_HEADER_RE = re.compile(HEADER_PATTERN, re.IGNORECASE)
_HEADER_JAVA = "(?iU)" + HEADER_PATTERN

# Cut points tried in order when a buffer is too long.
SEPARATORS = ("\n\n", "\n", ". ", ", ")

DEFAULT_SIZE = 2000
DEFAULT_OVERLAP = 200


def text_pieces(text: str) -> list[str]:
    """Header and body pieces of a text, whitespace-only pieces dropped."""
    return [p for p in _HEADER_RE.split(text) if p.strip()]


def chunk_text(text: str | None, size: int = DEFAULT_SIZE,
               overlap: int = DEFAULT_OVERLAP) -> list[str]:
    """Chunks of one text, in order; empty chunks are kept (they take an id)."""
    if not 0 <= overlap <= size // 2:
        raise ValueError("overlap must lie between 0 and size // 2")
    if text is None:
        return []
    out: list[str] = []
    buf = ""
    for piece in text_pieces(text):
        if buf and len(buf) + len(piece) > size:
            out.append(buf.strip())
            buf = buf[-overlap:] if overlap and len(buf) > overlap else ""
        buf += piece
        start = 0
        while len(buf) - start > size:
            end = start + size
            cut = end
            for sep in SEPARATORS:
                i = buf.rfind(sep, start, end)
                if i - start > size // 2:
                    cut = i + len(sep)
                    break
            out.append(buf[start:cut].strip())
            start = cut - overlap
        if start:
            buf = buf[start:]
    if buf.strip():
        out.append(buf.strip())
    return out


# Chunks per output batch, so a batch of long documents never becomes one huge frame.
OUTPUT_BATCH_CHUNKS = 4096


def _chunk_batches(key_cols: list[str], text_col: str, size: int, overlap: int):
    def frame(rows, ids, texts, starts):
        out = pd.DataFrame(rows)
        out["chunk_id"] = pd.Series(ids, dtype="int64")
        out["text"] = pd.Series(texts, dtype="object")
        out["char_start"] = pd.Series(starts, dtype="int64")
        return out

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            keys = [pdf[c].tolist() for c in key_cols]
            rows: dict[str, list] = {c: [] for c in key_cols}
            ids: list[int] = []
            texts: list[str] = []
            starts: list[int] = []
            for i, text in enumerate(pdf[text_col].tolist()):
                offset = 0
                for n, chunk in enumerate(chunk_text(text, size, overlap)):
                    for c, vals in zip(key_cols, keys):
                        rows[c].append(vals[i])
                    ids.append(n)
                    texts.append(chunk)
                    starts.append(offset)
                    offset += len(chunk)
                if len(ids) >= OUTPUT_BATCH_CHUNKS:
                    yield frame(rows, ids, texts, starts)
                    rows, ids, texts, starts = {c: [] for c in key_cols}, [], [], []
            if ids:
                yield frame(rows, ids, texts, starts)
    return run


def chunk_documents(docs: DataFrame, key_cols: list[str], text_col: str = "text",
                    size: int = DEFAULT_SIZE, overlap: int = DEFAULT_OVERLAP) -> DataFrame:
    """One row per chunk: the key columns, ``chunk_id``, ``text``, ``char_start``.

    ``char_start`` is the summed length of the document's earlier chunks; as
    overlaps count twice it is not an offset into the document.  Documents are
    chunked where they are read (no shuffle); the result does not depend on
    how documents are spread over tasks.
    """
    if not 0 <= overlap <= size // 2:
        raise ValueError("overlap must lie between 0 and size // 2")
    src = docs.select(*key_cols, text_col)
    fields = [src.schema[c] for c in key_cols] + [
        T.StructField("chunk_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("char_start", T.LongType())]
    return src.mapInPandas(_chunk_batches(key_cols, text_col, size, overlap),
                           T.StructType(fields))


def split_sections(docs: DataFrame, key_cols: list[str], text_col: str = "text") -> DataFrame:
    """The pieces the chunker packs: one row per non-blank piece.

    Bodies come from ``split`` and headers from ``regexp_extract_all`` on the
    same pattern, interleaved in text order (JVM-side, no Python).
    """
    bodies = F.split(F.col(text_col), _HEADER_JAVA, -1)
    headers = F.regexp_extract_all(F.col(text_col), F.lit(_HEADER_JAVA), 1)
    pairs = F.arrays_zip(bodies.alias("b"), headers.alias("h"))
    pieces = F.flatten(F.transform(pairs, lambda x: F.array(
        F.struct(x["b"].alias("text"), F.lit(False).alias("is_header")),
        F.struct(x["h"].alias("text"), F.lit(True).alias("is_header")))))
    kept = F.filter(pieces, lambda p: p["text"].isNotNull() & ~is_blank(p["text"]))
    return (docs.select(*key_cols, F.posexplode(kept).alias("piece_no", "p"))
            .select(*key_cols, F.col("piece_no").cast("long"), "p.is_header", "p.text"))


def chunk_profile(chunks: DataFrame, docs: DataFrame, key: str) -> DataFrame:
    """Per document: chunks, empty chunks, longest chunk, document and chunk lengths."""
    per = chunks.groupBy(key).agg(
        F.count("*").alias("chunks"),
        F.count_if(F.col("text") == "").alias("empty_chunks"),
        F.max(F.length("text")).cast("long").alias("max_len"),
        F.sum(F.length("text")).cast("long").alias("chunk_chars"))
    lengths = docs.select(key, F.length("text").cast("long").alias("doc_chars"))
    return (lengths.join(per, key, "left")
            .select(key, F.coalesce("chunks", F.lit(0)).cast("long").alias("chunks"),
                    F.coalesce("empty_chunks", F.lit(0)).cast("long").alias("empty_chunks"),
                    F.coalesce("max_len", F.lit(0)).cast("long").alias("max_len"),
                    "doc_chars",
                    F.coalesce("chunk_chars", F.lit(0)).cast("long").alias("chunk_chars")))
