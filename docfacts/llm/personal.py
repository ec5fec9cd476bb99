"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words score them.

Emails, IP addresses, payment cards and phone numbers are always reported once
their check passes.  Account numbers (IBAN) need a valid checksum, and national
ids need a telling word in front of them or of their list.  Offsets are code points, ends are
exclusive.  A null text counts as empty; repeated rows are searched one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfacts.llm.columns import let, running_sums

_LOCAL = "[A-Za-z0-9._%+-]"


def _digits(s: Column) -> Column:
    return F.regexp_replace(s, "[^0-9]", "")


def _n_digits(s: Column, least: int, most: int) -> Column:
    return F.length(_digits(s)).between(least, most)


def _mod97(s: Column) -> Column:
    """Remainder of an IBAN's number: country and check digits moved to the end, A = 10 ... Z = 35."""
    s = F.replace(s, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substr(s, F.lit(5)), F.substr(s, F.lit(1), F.lit(4))), "")

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code == 0, rest).when(code < 65, (rest * 10 + code - 48) % 97).otherwise(
            (rest * 100 + code - 55) % 97)
    return F.aggregate(moved, F.lit(0), step)


# Countries by the length of their account numbers.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}


def _iban_pattern() -> str:
    """Account numbers of exactly their country's length, in groups of four that spaces may part."""
    kinds = [rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}}"
             + (rf" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "") for n, countries in IBAN_LENGTHS.items()]
    return rf"(?<![A-Z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(kinds)})(?![A-Z0-9])"


# Kind, pattern, check of a match, words that make it likelier, score without and with such a word.
# Possessive quantifiers and the look-behinds keep long runs of letters or digits in linear time.
KINDS = (
    ("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
     lambda s: F.lit(True), "mail|contact|write", 0.9, 1.0),
    ("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
     lambda s: s.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])?+(?:\.|$)){4}"),
     r"\bip\b|address|host|server", 0.7, 0.9),
    ("card", r"[0-9](?:[ -]?[0-9])++",
     lambda s: _n_digits(s, 12, 19) & F.call_function("luhn_check", _digits(s)), "card|visa|credit|payment", 0.7, 1.0),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]",
     lambda s: _n_digits(s, 9, 15), "phone|call|tel|mobile|fax", 0.7, 1.0),
    ("iban", _iban_pattern(), lambda s: _mod97(s) == 1,
     "iban|account|bank", 0.8, 1.0),
    ("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
     lambda s: ~s.rlike("^(?:000|666|9)|-00-|-0000$"), "ssn|social security|national id", 0.2, 0.9),
)
BASE_KINDS = ("email", "ip", "card", "phone")
NEARBY = 48
LEAST_SCORE = 0.5
_BETWEEN = r"^[^\p{L}\p{N}]{0,16}(?:(?:and|or)[^\p{L}\p{N}]{1,16})?$"  # what stands between the items of a list


def _spans(text: Column, order: int) -> Column:
    """Checked matches of one kind: start, order, end, kind, value and score."""
    kind, pattern, valid, context, plain, likely = KINDS[order]

    def placed(hits: Column, gaps: Column) -> Column:
        ends = running_sums(F.zip_with(F.slice(gaps, F.lit(1), F.size(hits)), hits,
                                       lambda g, h: (F.length(g) + F.length(h)).cast("long")))
        # Matches have five characters or more, so the last ten fill what is nearby.
        back = lambda i: F.concat_ws("", *[F.get(x, i - k) for k in range(10, 0, -1) for x in (gaps, hits)], F.get(gaps, i))
        before = lambda i: F.when(F.length(F.get(gaps, i)) >= NEARBY, F.get(gaps, i)).otherwise(back(i))
        told = lambda i: F.lower(F.right(before(i), F.lit(NEARBY))).rlike(context)
        # All items of a list share the words in front of its first one.
        opens = lambda i: (i == 0) | ~F.get(gaps, i).rlike(_BETWEEN)
        lists = running_sums(F.transform(hits, lambda h, i: opens(i).cast("long")))
        firsts = F.filter(F.sequence(F.lit(0), F.size(hits) - 1), opens)
        near = lambda x, i: told(i) | let(F.get(x["firsts"], F.get(x["lists"], i).cast("int") - 1), told)
        return let(ends, lambda e: let(F.struct(lists.alias("lists"), firsts.alias("firsts")), lambda x: F.transform(hits, lambda h, i: F.struct(
            (F.get(e, i) - F.length(h)).alias("start"), F.lit(order).alias("order"),
            F.get(e, i).alias("end"), F.lit(kind).alias("kind"), h.alias("value"),
            F.when(near(x, i), F.lit(likely)).otherwise(F.lit(plain)).alias("score")))))

    found = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hits: F.when(
        F.size(hits) > 0, let(F.split(text, pattern, -1), lambda gaps: placed(hits, gaps))))
    return F.filter(F.coalesce(found, F.array()), lambda s: valid(s["value"]) & (s["score"] >= LEAST_SCORE))


def find_spans(text: Column) -> Column:
    """All personal data of a text as an array of spans, ordered by start, then kind."""
    text = F.coalesce(text, F.lit(""))
    # Every kind needs an at sign or a digit, which few texts lack and the scan finds quickly.
    any_kind = F.sort_array(F.concat(*[_spans(text, i) for i in range(len(KINDS))]))
    return F.when(text.rlike("[0-9@]"), any_kind).otherwise(F.filter(_spans(F.lit(""), 0), lambda s: F.lit(False)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, spans and a digest of the personal data in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = docs.select("doc_id", find_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(k) for k in BASE_KINDS],
                        F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"),
                        F.transform("found", lambda s: s["score"]).alias("scores"))
