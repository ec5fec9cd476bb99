"""Language identification by rank-order profiles.

A language's profile is its most frequent letter n-grams in order.  A text gets
the language whose profile puts the text's own most frequent n-grams least out
of place.  N-grams of one to three letters are counted in hashed buckets, so a
text of any length is counted in fixed memory.

A text that is null or has no letter is ``und`` with score 0, as is every text
when nothing was labelled.  Ties go to the language first in code-point order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfacts.functions.shipping import ship_by_value

ship_by_value(__name__)

BUCKET_BITS = 15
PROFILE = 400  # n-grams in a profile
PIECE = 1 << 20  # characters counted at a time


_TABLES: dict[str, np.ndarray] = {}  # travels with task code, unlike functools.cache, which is found by name


def _letters() -> np.ndarray:
    if "letters" not in _TABLES:
        _TABLES["letters"] = np.array([chr(c).isalpha() for c in range(0x110000)])
    return _TABLES["letters"]


def gram_counts(text: str) -> np.ndarray:
    """How often each n-gram bucket occurs; word edges count as a blank."""
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    text = f" {text.lower()} "
    for at in range(0, len(text), PIECE):
        codes = np.frombuffer(text[at:at + PIECE + 2].encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[codes]
        c = np.where(letter, codes, 32).astype(np.uint64)
        one, two = c[:PIECE][letter[:PIECE]], (c[:-1] << np.uint64(21)) + c[1:]
        two = two[:PIECE][(letter[:-1] | letter[1:])[:PIECE]]
        three = ((c[:-2] << np.uint64(42)) + (c[1:-1] << np.uint64(21)) + c[2:])[letter[1:-1]]
        for grams in (one, two, three):
            spread = (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)
            counts += np.bincount(spread.astype(np.int64), minlength=len(counts))
    return counts


def _top(counts: np.ndarray) -> np.ndarray:
    there = np.flatnonzero(counts)
    return there[np.lexsort((there, -counts[there]))[:PROFILE]]


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    by_lang: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1), strict=True):
            counts = gram_counts(text.as_py())
            if lang.as_py() in by_lang:
                by_lang[lang.as_py()] += counts
            else:
                by_lang[lang.as_py()] = counts
    for lang, counts in by_lang.items():
        there = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(there), pa.string()),
                                          "bucket": there, "n": counts[there]})


def learn_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Profile of every language in ``labelled`` (``lang``, ``text``), over all its texts.

    At most ``PROFILE`` numbers per language reach the driver; languages are few.
    """
    counted = (labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
               .mapInArrow(_count_batches, "lang string, bucket bigint, n bigint")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "bucket")
    rows = counted.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= PROFILE).collect()
    profiles: dict[str, np.ndarray] = {}
    for r in sorted(rows, key=lambda r: r.lang):
        profiles.setdefault(r.lang, np.full(1 << BUCKET_BITS, PROFILE, np.int32))[r.bucket] = r.place - 1
    return profiles


def closest(text: str | None, langs: list[str], places: np.ndarray) -> tuple[str, float]:
    """The language with the smallest out-of-place distance, and 1 minus that distance's share of the worst."""
    top = _top(gram_counts(text)) if text and langs else np.array([], np.int64)
    if not len(top):
        return "und", 0.0
    found = places[:, top]
    away = np.where(found == PROFILE, PROFILE, np.abs(found - np.arange(len(top)))).sum(axis=1)
    best = int(away.argmin())
    return langs[best], float(1 - away[best] / (PROFILE * len(top)))


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], keep: list[Column]) -> DataFrame:
    """The ``keep`` columns with ``lang_pred`` and ``score`` for every row's ``text``."""
    langs = list(profiles)
    places = np.stack([profiles[x] for x in langs]) if langs else np.zeros((0, 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [closest(t.as_py(), langs, places) for t in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], [*batch.schema.names[:-1], "lang_pred", "score"])

    rows = docs.select(*keep, F.col("text").alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(run, f"{schema}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of the documents is held out of the learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    profiles = learn_profiles(docs.filter(~held_out))
    return identify(docs, profiles, [F.col("doc_id"), held_out.alias("held_out")])
