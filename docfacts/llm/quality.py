"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the measurements
and one bit per failed rule; a policy is a set of rules under a version name, so
documents can be judged by another policy, and the effect of leaving a rule out
can be computed, without reading any text again.

Null texts count as empty.  Repeated rows are judged one by one, an empty table
gives an empty ledger, and columns other than the id and the text are not used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfacts.llm.columns import SPACES, let, words

WINDOW = 8


def _covered(hashes: Column) -> Column:
    """Words lying in a window whose hash occurs twice or more."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(s: Column) -> Column:
        twin = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
        at = F.transform(s, lambda x, k: F.when((F.when(k > 0, twin(x, k - 1)).otherwise(False))
                                                | twin(x, k + 1), x["i"]))
        return F.sort_array(F.filter(at, lambda i: i.isNotNull()))

    def total(p: Column) -> Column:
        reach = F.transform(p, lambda i, k: F.least(
            F.coalesce(F.get(p, k + 1) - i, F.lit(WINDOW)), F.lit(WINDOW)).cast("long"))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda a, x: a + x)

    return let(placed, lambda s: let(repeated(s), total))


def repeated_words(ws: Column) -> Column:
    """Words in eight-word windows that the text holds twice or more, the first included."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(ws) - (WINDOW - 1)),
                         lambda i: F.xxhash64(F.slice(ws, i, F.lit(WINDOW))))
    counted = let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(_covered(h)))
    return F.when(F.size(ws) <= WINDOW, F.lit(0).cast("long")).otherwise(counted)


def measure(text: Column) -> Column:
    """All measurements of a text as one struct of longs."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda l: F.btrim(l, F.lit(SPACES)) != "")
    of_words = let(words(text), lambda ws: F.struct(
        F.size(ws).cast("long").alias("n_words"),
        F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
        repeated_words(ws).alias("n_repeat_words")))
    of_lines = let(lines, lambda ls: F.struct(
        F.size(ls).cast("long").alias("n_lines"),
        (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines")))
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))
    return let(F.struct(of_words.alias("w"), of_lines.alias("l")), lambda m: F.struct(
        m["w"]["n_words"].alias("n_words"), m["w"]["word_chars"].alias("word_chars"),
        symbols.cast("long").alias("n_symbols"), m["l"]["n_lines"].alias("n_lines"),
        m["l"]["n_dup_lines"].alias("n_dup_lines"), m["w"]["n_repeat_words"].alias("n_repeat_words")))


# Rules in bit order: name and failing condition over the measurements.  New rules go to the end,
# so that the bits of stored ledgers keep their meaning.
RULES = (
    ("too_few_words", lambda m: m["n_words"] < 20),
    ("repeats_itself", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
    ("many_symbols", lambda m: 2 * m["n_symbols"] > m["n_words"]),
    ("same_lines", lambda m: 100 * m["n_dup_lines"] > 60 * m["n_lines"]),
    ("no_real_words", lambda m: (m["word_chars"] > 25 * m["n_words"]) | (m["word_chars"] < 2 * m["n_words"])),
)

# Policies by version: the rules that reject a document.
POLICIES = {
    "base": ("too_few_words", "repeats_itself"),
    "v1": tuple(name for name, _ in RULES),
}


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << i for i, (name, _) in enumerate(RULES) if name in POLICIES[policy])


def fail_bits(measures: Column) -> Column:
    bits = F.lit(0).cast("long")
    for i, (_, fails) in enumerate(RULES):
        bits = bits + F.when(fails(measures), F.lit(1 << i)).otherwise(0)
    return bits


def ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``fail_bits`` of every document."""
    return (docs.select("doc_id", measure(F.col("text")).alias("m"))
            .select("doc_id", "m.*", fail_bits(F.col("m")).alias("fail_bits")))


def passes(bits: Column, policy: str) -> Column:
    """True where no rule of the policy failed."""
    return bits.bitwiseAND(F.lit(mask(policy))) == 0


def keep_good(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents that the policy keeps, with all their columns."""
    return docs.filter(passes(let(measure(docs["text"]), fail_bits), policy))


def ablation(rows: DataFrame, policy: str = "v1") -> DataFrame:
    """For each rule of a policy: documents it fails, and documents that only it rejects.

    Equal bit patterns are counted first, so the rules are compared on a few rows.
    """
    patterns = (rows.select(F.col("fail_bits").bitwiseAND(F.lit(mask(policy))).alias("bits"))
                .groupBy("bits").agg(F.count("*").alias("n")))
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                                for i, (name, _) in enumerate(RULES) if name in POLICIES[policy]]))
    failed = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (patterns.select("bits", "n", rules.alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(failed, F.col("n")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_by_this")))


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and verdict of every document of the corpus."""
    rows = ledger(spark.read.parquet(f"{folder}/documents.parquet"))
    base = ~passes(F.col("fail_bits"), "base")
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       base.alias("base_failed"), passes(F.col("fail_bits"), "v1").alias("kept"),
                       "n_lines", "fail_bits")
