"""String expressions with the exact semantics the jobs rely on.

Spark's ``trim`` removes only spaces and its ``split`` drops captured groups, so
these helpers spell out the intended behaviour as regular expressions that run
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.strip() sees it: Unicode White_Space plus the
# four ASCII separator controls U+001C..U+001F.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
              "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")

# Tokens: maximal runs of ASCII letters, digits and underscore after
# lower-casing; every other character separates.
TOKEN_PATTERN = r"[a-z0-9_]+"

# A dollar amount stated in millions or billions, e.g. "$355 million",
# "$(1,495) million", "$(1.82) billion".
AMOUNT_PATTERN = r"\$\(?[0-9][0-9,]*(\.[0-9]+)?\)?\s+(million|billion)"

# Sentence boundaries for fact reading: a newline, or a period followed by
# whitespace (so "1.82" stays whole).
SENTENCE_SPLIT_PATTERN = r"\n|\.\s"

# Four-digit numbers read as years.
YEAR_PATTERN = r"\b[0-9]{4}\b"

# An integer written as text, after stripping.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# A plain decimal number written as text, after stripping.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def strip(c: Column) -> Column:
    """Remove leading and trailing whitespace as Python's ``str.strip`` does."""
    return F.btrim(c, F.lit(WHITESPACE))


def is_blank(c: Column) -> Column:
    """True for '' and whitespace-only strings; null stays null."""
    return strip(c) == ""


def norm_cik(c: Column) -> Column:
    """Filer id without leading zeros; null becomes ''. Nothing else is trimmed."""
    return F.coalesce(F.regexp_replace(c, "^0+", ""), F.lit(""))


def tokens(c: Column) -> Column:
    """Lower-cased ASCII word tokens of a text, in order."""
    return F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0)


def explode_tokens(df, keep: list[str], text: Column, name: str = "term", distinct: bool = False):
    """One row per token of ``text`` (per distinct token when ``distinct``).

    ``explode_outer`` plus a null filter keeps Spark from inferring a
    ``size(...) > 0`` filter that would run the tokenising regex twice.
    """
    arr = tokens(text)
    if distinct:
        arr = F.array_distinct(arr)
    return (df.select(*keep, F.explode_outer(arr).alias(name))
            .filter(F.col(name).isNotNull()))


def year_or_default(c: Column, default: int = 2006) -> Column:
    """Year text (stripped) as an integer, or ``default`` when null or not an integer."""
    s = strip(c)
    return F.coalesce(
        F.when(s.rlike(INTEGER_PATTERN), s.try_cast("int")), F.lit(default)).cast("int")


def is_bad_year(c: Column) -> Column:
    """A year that is present but whose stripped text is not an integer."""
    s = strip(c)
    return c.isNotNull() & ~(s.rlike(INTEGER_PATTERN) & s.try_cast("int").isNotNull())


def split_rank(c: Column) -> Column:
    """Corpus split order used to pick a filer's first filing."""
    return (F.when(c == "train", 0).when(c == "validation", 1)
            .when(c == "test", 2).otherwise(3))


def amount_millions(raw: Column) -> Column:
    """Value in millions of a matched amount, as an exact DECIMAL(24,6)."""
    digits = F.regexp_replace(
        F.regexp_extract(raw, r"^\$\(?([0-9][0-9,]*(\.[0-9]+)?)", 1), ",", "")
    base = digits.try_cast("decimal(33,9)")  # billions have three more places than the result
    scaled = F.when(raw.endswith("billion"), base * F.lit(1000).cast("decimal(4,0)")).otherwise(base)
    signed = F.when(raw.startswith("$("), -scaled).otherwise(scaled)
    return signed.cast("decimal(24,6)")


def decimal_json(c: Column) -> Column:
    """A decimal as a JSON number without trailing zeros ("1820", "-1.5")."""
    s = c.cast("string")
    s = F.when(s.contains("."), F.regexp_replace(F.regexp_replace(s, "0+$", ""), r"\.$", "")).otherwise(s)
    return F.when(s == "-0", F.lit("0")).otherwise(s)


def match_positions(text: Column, pattern: str) -> Column:
    """Array of struct(pos, raw) for each non-overlapping match, left to right.

    ``pos`` is the 0-based code-point offset of the match.  Built from
    ``split`` (the text between matches) and ``regexp_extract_all`` (the
    matches), whose lengths add up to each offset.
    """
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    init = F.struct(F.lit(0).cast("long").alias("at"),
                    F.array().cast("array<struct<pos:bigint,raw:string>>").alias("out"))

    def step(acc, x):
        start = acc["at"] + F.length(x["g"])
        return F.struct(
            (start + F.length(x["m"])).cast("long").alias("at"),
            F.concat(acc["out"], F.array(F.struct(start.cast("long").alias("pos"),
                                                  x["m"].alias("raw")))).alias("out"))

    zipped = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("g"), found.alias("m"))
    return F.when(F.size(found) > 0, F.aggregate(zipped, init, step)["out"]) \
        .otherwise(F.array().cast("array<struct<pos:bigint,raw:string>>"))
