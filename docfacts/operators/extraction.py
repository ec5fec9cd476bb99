"""Extraction tasks, their contexts and prompts, and rule-based fact reading.

Tasks are (request, observation year, variable).  A task's context is its
document's two best hits for the variable.  Facts are read natively: a numeric
fact is a sentence that holds a variable's anchor phrase, the years before it
and as many dollar amounts after it, paired by position; a categorical fact is
the variable's vocabulary labels found in the text.  Truth is never read here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfacts.functions.text import (AMOUNT_PATTERN, SENTENCE_SPLIT_PATTERN, YEAR_PATTERN,
                                     amount_millions, decimal_json, match_positions, norm_cik)

YEARS_PER_FILING = 5
CONTEXT_CHUNKS = 2


def configured_variables(specs: DataFrame, queries: DataFrame) -> DataFrame:
    """Variables with a spec and at least one query row (a null query counts)."""
    return specs.join(queries.select("variable").distinct(), "variable", "left_semi")


def plan_tasks(requests: DataFrame, store: DataFrame, variables: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(tasks, rejected) for run requests against the document store.

    A request is rejected as no_target, not_found, empty or invalid_years; a
    valid one gives one task per allowed observation year and variable.
    """
    docs = store.select("cik_norm", "status", "doc_year", "file_name")
    req = requests.select("request_id", norm_cik(F.col("target_cik")).alias("cik_norm"), "years")
    j = req.join(docs, "cik_norm", "left")
    lo = F.col("doc_year") - (YEARS_PER_FILING - 1)
    hi = F.col("doc_year")
    given = F.array_distinct("years")
    bad_years = F.col("years").isNotNull() & (
        (F.size("years") == 0)
        | F.exists("years", lambda y: y.isNull() | (y < lo) | (y > hi)))
    reason = (F.when(F.col("cik_norm") == "", "no_target")
              .when(F.col("status").isNull() | (F.col("status") == "not_found"), "not_found")
              .when(F.col("status") == "empty", "empty")
              .when(bad_years, "invalid_years"))
    j = j.withColumn("reason", reason)
    rejected = j.filter(F.col("reason").isNotNull()).select("request_id", "cik_norm", "reason")
    valid = j.filter(F.col("reason").isNull()).withColumn(
        "obs_years", F.when(F.col("years").isNull(), F.sequence(lo, hi)).otherwise(given))
    per_year = valid.select("request_id", "cik_norm", "doc_year", "file_name",
                            F.explode("obs_years").alias("obs_year"))
    vars_ = variables.select("variable", "var_pos", "var_type", "mode")
    tasks = per_year.crossJoin(vars_).select(
        "request_id", "obs_year", "variable", "cik_norm", "doc_year", "var_pos", "var_type",
        "mode", "file_name")
    return tasks, rejected


def hit_texts(hits: DataFrame, chunks: DataFrame, key: str = "cik_norm", n: int = CONTEXT_CHUNKS) -> DataFrame:
    """Per document and variable: ``parts``, the best ``n`` hits by rank with their text.

    Hits are gathered by document before they meet its chunks, so the text is
    shuffled once, by document, and not again for every variable it serves.
    """
    listed = F.collect_list(F.struct("variable", "rank", "chunk_id")).alias("_hits")
    by_doc = hits.filter(F.col("rank") <= n).groupBy(key).agg(listed)
    here = F.filter("_hits", lambda h: h["chunk_id"] == F.col("chunk_id"))
    best = chunks.select(key, "chunk_id", "text").join(by_doc, key).select(
        key, "chunk_id", "text", F.explode(here).alias("_hit")).select(key, "_hit.variable", "_hit.rank", "chunk_id", "text")
    parts = F.array_sort(F.collect_list(F.struct("rank", "chunk_id", "text")))
    return best.groupBy(key, "variable").agg(parts.alias("parts"))


def as_contexts(texts: DataFrame, key: str = "cik_norm", n: int = CONTEXT_CHUNKS) -> DataFrame:
    """'Part <id>: <text>' lines of the best ``n`` hits of :func:`hit_texts`, and their ids."""
    return texts.select(key, "variable", F.filter("parts", lambda p: p["rank"] <= n).alias("_p")).select(
        key, "variable",
        F.array_join(F.transform("_p", lambda p: F.concat(
            F.lit("Part "), p["chunk_id"].cast("string"), F.lit(": "), p["text"])), "\n").alias("context"),
        F.transform("_p", lambda p: p["chunk_id"]).alias("ids"))


def task_contexts(hits: DataFrame, chunks: DataFrame, key: str = "cik_norm",
                  n: int = CONTEXT_CHUNKS) -> DataFrame:
    """Per document and variable: 'Part <id>: <text>' lines of the best ``n`` hits and their ids."""
    return as_contexts(hit_texts(hits, chunks, key, n), key, n)


def attach_contexts(tasks: DataFrame, contexts: DataFrame, key: str = "cik_norm") -> DataFrame:
    """Tasks with their context and ids; '' and [] when the variable has no hits."""
    return (tasks.join(contexts, [key, "variable"], "left")
            .withColumn("context", F.coalesce("context", F.lit("")))
            .withColumn("ids", F.coalesce("ids", F.array().cast("array<bigint>"))))


def prompt_kind(mode: Column) -> Column:
    return (F.when(mode == "segments", "segments")
            .when(F.lower(mode).contains("fas"), "fas").otherwise("hedging"))


def fill_template(template: Column, context: Column, anchor: Column, year: Column) -> Column:
    """Fill the '%s' slots left to right: context, anchor (three slots only), year."""
    parts = F.split(template, "%s", -1)
    n = F.size(parts) - 1
    fills = F.when(n == 3, F.array(context, F.coalesce(anchor, F.lit("None")), year)) \
        .otherwise(F.slice(F.array(context, year), 1, F.least(n, F.lit(2))))
    body = F.array_join(F.flatten(F.transform(
        F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
        lambda i: F.array(F.get(parts, i), F.coalesce(F.get(fills, i), F.lit(""))))), "")
    return F.when(n <= 0, template).otherwise(F.concat(body, F.get(parts, n)))


def render_prompts(task_ctx: DataFrame, specs: DataFrame) -> DataFrame:
    """System and user prompt of every task, from its variable's templates."""
    tmpl = specs.select("variable", "anchor", "system_template", "user_template")
    j = task_ctx.join(tmpl, "variable")
    return j.select(
        "request_id", "obs_year", "variable", prompt_kind(F.col("mode")).alias("kind"),
        F.col("system_template").alias("system_prompt"),
        fill_template(F.col("user_template"), F.col("context"), F.col("anchor"),
                      F.col("obs_year").cast("string")).alias("user_prompt"),
        *[c for c in ("cik_norm", "file_name", "var_type", "ids") if c in j.columns])


def distinct_prompts(prompts: DataFrame) -> DataFrame:
    """Distinct (system, user) prompt pairs with the number of tasks sharing each."""
    return prompts.groupBy("system_prompt", "user_prompt").agg(
        F.first("variable").alias("variable"), F.count("*").alias("tasks"),
        F.min("request_id").alias("first_request_id"))


# ---------------------------------------------------------------- rule reading

def sentence_facts(sentence: Column, anchor: Column) -> Column:
    """struct(has_anchor, years, amounts) of one sentence for one anchor."""
    at = F.instr(sentence, anchor)
    before = F.substr(sentence, F.lit(1), F.greatest(at - 1, F.lit(0)))
    after = F.substr(sentence, at + F.length(anchor))
    years = F.transform(F.regexp_extract_all(before, F.lit(YEAR_PATTERN), 0), lambda y: y.cast("int"))
    amounts = F.regexp_extract_all(after, F.lit(AMOUNT_PATTERN), 0)
    has = anchor.isNotNull() & (at > 0)
    return F.struct(
        has.alias("has_anchor"),
        F.when(has, years).otherwise(F.array().cast("array<int>")).alias("years"),
        F.when(has, amounts).otherwise(F.array().cast("array<string>")).alias("amounts"))


def _accepted(f) -> Column:
    return f["has_anchor"] & (F.size(f["years"]) == F.size(f["amounts"])) & (F.size(f["years"]) > 0)


def context_facts(context: Column, anchor: Column) -> Column:
    """Every year-amount pair of a context's accepted sentences, in order, as struct(year, value, sentence)."""
    sents = F.split(context, SENTENCE_SPLIT_PATTERN, -1)
    facts = F.transform(sents, lambda s: F.struct(s.alias("s"), sentence_facts(s, anchor).alias("f")))
    return F.flatten(F.transform(F.filter(facts, lambda x: _accepted(x["f"])), lambda x: F.transform(
        x["f"]["years"], lambda year, i: F.struct(
            year.alias("year"), amount_millions(F.get(x["f"]["amounts"], i)).alias("value"), x["s"].alias("sentence")))))


def fact_of_year(facts: Column, year: Column) -> Column:
    """struct(year, value, sentence) of the first fact about a year, or null."""
    return F.get(F.filter(facts, lambda f: f["year"] == year), 0)


def labels_in(text: Column, labels: Column) -> Column:
    """Vocabulary labels contained in the text ignoring case, in label order."""
    low = F.lower(text)
    return F.filter(labels, lambda l: l.isNotNull() & F.contains(low, F.lower(l)))


def extract_by_rules(tasks: DataFrame, contexts: DataFrame, specs: DataFrame, key: str = "cik_norm") -> DataFrame:
    """One extraction per task, read by native rules from its document's context for the variable.

    A context is read once, for all years and requests; tasks only look their
    year up among the facts found.
    """
    is_cat = F.col("var_type") == "categorical"
    read = contexts.join(specs.select("variable", "var_type", "anchor", "labels"), "variable").select(
        key, "variable", F.col("ids").alias("_ids"),
        F.when(~is_cat, context_facts(F.col("context"), F.col("anchor"))).alias("_facts"),
        F.when(is_cat, labels_in(F.col("context"), F.col("labels"))).alias("_labels"))
    j = (tasks.join(specs.select("variable"), "variable", "left_semi").join(read, [key, "variable"], "left")
         .withColumn("_fact", fact_of_year(F.col("_facts"), F.col("obs_year"))))
    named = F.to_json(F.coalesce("_labels", F.array().cast("array<string>")))
    return j.select(
        "request_id", "cik_norm", "obs_year", "variable", F.col("mode").alias("tag"),
        F.when(is_cat, named).otherwise(decimal_json(F.col("_fact.value"))).alias("value_json"),
        F.when(~is_cat, F.col("_fact.sentence")).alias("source_text"),
        F.coalesce("_ids", F.array().cast("array<bigint>")).alias("ids"),
        *[c for c in ("file_name", "var_type") if c in j.columns])


def document_sentences(docs: DataFrame, key: str = "cik_norm") -> DataFrame:
    """(key, sentence_no, sentence) of every document's text."""
    return docs.select(key, F.posexplode(F.split("text", SENTENCE_SPLIT_PATTERN, -1))
                       .alias("sentence_no", "sentence")).withColumn(
        "sentence_no", F.col("sentence_no").cast("long"))


def anchored_sentences(docs: DataFrame, specs: DataFrame, key: str = "cik_norm") -> DataFrame:
    """Sentences holding a numeric variable's anchor, with their years and amounts."""
    numeric = (specs.filter((F.col("var_type") == "numeric") & F.col("anchor").isNotNull())
                                .select("variable", "anchor"))
    sents = document_sentences(docs, key)
    j = sents.join(numeric, F.col("sentence").contains(F.col("anchor")))
    return j.withColumn("f", sentence_facts(F.col("sentence"), F.col("anchor"))) \
        .withColumn("accepted", _accepted(F.col("f")))


def stated_amounts(docs: DataFrame, specs: DataFrame, key: str = "cik_norm") -> DataFrame:
    """(key, variable, obs_year, sentence_no, pos, value): every year-amount pair of accepted sentences."""
    acc = anchored_sentences(docs, specs, key).filter("accepted")
    pairs = acc.select(key, "variable", "sentence_no",
                       F.posexplode(F.arrays_zip(F.col("f.years").alias("y"),
                                                 F.col("f.amounts").alias("a"))).alias("pos", "p"))
    return pairs.select(key, "variable", F.col("p.y").alias("obs_year"), "sentence_no", "pos",
                        amount_millions(F.col("p.a")).alias("value"))


def year_series_facts(docs: DataFrame, specs: DataFrame, key: str = "cik_norm") -> DataFrame:
    """(key, variable, obs_year, value, sentence_no): the first accepted sentence per year."""
    pairs = stated_amounts(docs, specs, key)
    first = F.min_by(F.struct("value", "sentence_no"), F.struct("sentence_no", "pos"))
    return (pairs.groupBy(key, "variable", "obs_year").agg(first.alias("m"))
            .select(key, "variable", "obs_year", "m.value", "m.sentence_no"))


def rejected_fact_sentences(docs: DataFrame, specs: DataFrame, key: str = "cik_norm") -> DataFrame:
    """Sentences with an anchor that cannot be read as a year-by-year series."""
    rej = anchored_sentences(docs, specs, key).filter(~F.col("accepted"))
    return rej.select(key, "variable", "sentence_no",
                      F.size("f.years").cast("int").alias("n_years"),
                      F.size("f.amounts").cast("int").alias("n_amounts"), "sentence")


def amount_mentions(docs: DataFrame, key: str = "cik_norm") -> DataFrame:
    """Every dollar amount in millions or billions, with its offset and value in millions."""
    found = docs.select(key, F.explode(match_positions(F.col("text"), AMOUNT_PATTERN)).alias("m"))
    return found.select(key, F.col("m.pos").alias("pos"), F.col("m.raw").alias("raw"),
                        amount_millions(F.col("m.raw")).alias("millions"))


def segment_mentions(docs: DataFrame, specs: DataFrame, key: str = "cik_norm") -> DataFrame:
    """Per document and categorical variable: the vocabulary labels its text mentions."""
    cats = (specs.filter((F.col("var_type") == "categorical") & F.col("labels").isNotNull())
                             .select("variable", "labels"))
    j = docs.select(key, "text").crossJoin(cats)
    found = j.select(key, "variable", labels_in(F.col("text"), F.col("labels")).alias("labels"))
    return (found.filter(F.size("labels") > 0)
            .select(key, "variable", "labels", F.size("labels").cast("int").alias("n_labels")))


def segment_label_frequency(mentions: DataFrame, docs: DataFrame, key: str = "cik_norm") -> DataFrame:
    """Per variable, filing year and label: documents mentioning it and their share."""
    per_year = docs.groupBy("doc_year").agg(F.count("*").alias("_docs"))
    m = mentions.join(docs.select(key, "doc_year"), key)
    g = (m.select(key, "variable", "doc_year", F.explode("labels").alias("label"))
         .groupBy("variable", "doc_year", "label").agg(F.count_distinct(key).alias("documents")))
    return g.join(per_year, "doc_year").select(
        "variable", "doc_year", "label", "documents",
        (F.col("documents") / F.col("_docs")).cast("double").alias("share"))


def fact_coverage(facts: DataFrame, docs: DataFrame, specs: DataFrame, key: str = "cik_norm") -> DataFrame:
    """Per numeric variable and filing year: documents with a fact and with a full series.

    Facts are counted per document first; only the per-year document totals
    (years x variables, both small) are paired with the variables.
    """
    numeric = (specs.filter((F.col("var_type") == "numeric") & F.col("anchor").isNotNull())
                                .select("variable"))
    d = docs.select(key, "doc_year")
    in_window = ((F.col("obs_year") >= F.col("doc_year") - (YEARS_PER_FILING - 1))
                 & (F.col("obs_year") <= F.col("doc_year")))
    per_doc = (facts.join(d, key).groupBy(key, "doc_year", "variable")
               .agg(F.count_distinct(F.when(in_window, F.col("obs_year"))).alias("_years")))
    found = per_doc.groupBy("variable", "doc_year").agg(
        F.count("*").alias("with_fact"),
        F.count_if(F.col("_years") == YEARS_PER_FILING).alias("full_series"))
    per_year = d.groupBy("doc_year").agg(F.count("*").alias("documents"))
    grid = per_year.crossJoin(numeric)
    return (grid.join(found, ["variable", "doc_year"], "left")
            .select("variable", "doc_year", "documents",
                    F.coalesce("with_fact", F.lit(0)).cast("long").alias("with_fact"),
                    F.coalesce("full_series", F.lit(0)).cast("long").alias("full_series"))
            .withColumn("share", (F.col("with_fact") / F.col("documents")).cast("double")))
