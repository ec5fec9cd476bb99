"""Column helpers shared by the text operators; everything here runs inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for a null or blank text."""
    return let(F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES)),
               lambda t: F.when(t == "", F.array().cast("array<string>"))
               .otherwise(F.split(t, r"[ \x09-\x0D]+", -1)))


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for null."""
    return F.size(words(text)).cast("long")


def running_sums(values: Column, block: int = 256) -> Column:
    """Running totals of an array of longs.

    Appending to an array copies it, so sums are built in blocks and the block
    offsets are added afterwards; long arrays then stay close to linear time.
    """
    def sums(items: Column) -> Column:
        start = F.struct(F.array().cast("array<bigint>").alias("out"), F.lit(0).cast("long").alias("total"))
        return F.aggregate(items, start, lambda acc, x: F.struct(
            F.array_append(acc["out"], acc["total"] + x).alias("out"),
            (acc["total"] + x).alias("total")), lambda acc: acc["out"])

    def joined(blocks: Column) -> Column:
        return let(sums(F.transform(blocks, lambda b: F.element_at(b, -1))), lambda ends: F.flatten(
            F.transform(blocks, lambda b, i: F.transform(
                b, lambda x: x + F.when(i == 0, F.lit(0).cast("long")).otherwise(F.get(ends, i - 1))))))

    def total(held: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor((F.size(held) - 1) / block).cast("int"))
        cut = F.transform(starts, lambda k: sums(F.slice(held, k * block + 1, F.lit(block))))
        return F.when(F.size(held) == 0, F.array().cast("array<bigint>")).otherwise(let(cut, joined))
    return let(values, total)  # computed once, not for every block
