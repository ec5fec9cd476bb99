"""Ground truth, comparison of extractions with truth, and accuracy reports.

Values are JSON text.  They are parsed into Spark variants; a numeric side
must be a JSON number or a string holding a plain decimal number, and a
categorical side a JSON list of strings.  The comparison is one ``when``
chain returning a struct, so scoring stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfacts.functions.text import DECIMAL_PATTERN, norm_cik, strip

NUMERIC_TOLERANCE = 0.01
JACCARD_THRESHOLD = 0.5
KEY = ["file_name", "obs_year", "variable"]
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

# Lexical forms of the JSON values a comparison accepts, so text with trailing
# garbage (which Spark's variant parser tolerates) is rejected.  Repeated groups
# are possessive, so long values need no more stack than short ones.
_JSON_WS = r"[ \t\n\r]*"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
JSON_NUMBER_TEXT = rf"^{_JSON_WS}-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?{_JSON_WS}$"
JSON_STRING_TEXT = rf"^{_JSON_WS}{_JSON_STRING}{_JSON_WS}$"
JSON_STRING_LIST_TEXT = (rf"^{_JSON_WS}\[{_JSON_WS}(?:{_JSON_STRING}{_JSON_WS}"
                         rf"(?:,{_JSON_WS}{_JSON_STRING}{_JSON_WS})*+)?\]{_JSON_WS}$")
JSON_NULL_TEXT = rf"^{_JSON_WS}null{_JSON_WS}$"


# ------------------------------------------------------------------- truth

def _last_by(arr: Column, same) -> Column:
    """Elements of ``arr`` that no later element matches under ``same``."""
    n = F.size(arr)
    idx = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    return F.transform(
        F.filter(idx, lambda i: (i <= n) & ~F.exists(
            F.slice(arr, i + 1, F.greatest(n - i, F.lit(0))), lambda later: same(later, F.get(arr, i - 1))
        )), lambda i: F.get(arr, i - 1))


def ingest_truth(annotations: DataFrame) -> DataFrame:
    """One expected value per (file_name, obs_year, variable).

    The record with the largest truth_id of a file_name counts; within it the
    last entry of a year and, inside that entry, the last occurrence of a
    variable win.  Entries with a null year are ignored.  Values are copied as
    stored, JSON ``null`` text included.
    """
    payload = F.struct("cik", "doc_year", "entries")
    latest = (annotations.groupBy("file_name")
              .agg(F.max_by(payload, "truth_id").alias("r"))
              .select("file_name", "r.*"))
    entries = F.filter("entries", lambda e: e["year"].isNotNull())
    kept = _last_by(entries, lambda a, b: a["year"] == b["year"])
    per_entry = latest.select("file_name", "cik", "doc_year", F.explode(kept).alias("e"))
    vars_ = _last_by(F.col("e.variables"), lambda a, b: F.equal_null(a["variable"], b["variable"]))
    rows = per_entry.select("file_name", "cik", "doc_year", F.col("e.year").alias("obs_year"),
                            F.explode(vars_).alias("v"))
    return rows.select("file_name", "obs_year", F.col("v.variable").alias("variable"),
                       norm_cik(F.col("cik")).alias("cik_norm"), "doc_year",
                       F.col("v.value_json").alias("value_json"))


def typed_truth(truth: DataFrame) -> DataFrame:
    """Expected values by their JSON type: ``number``, ``text`` or ``items``, a list of strings.

    Strings stay as they are, those that hold a number included.  Any other value
    leaves all three null.
    """
    v = F.try_parse_json("value_json")
    kind = F.schema_of_variant(v)
    items = F.try_variant_get(v, "$", "array<variant>")
    strings = kind.isin("ARRAY<STRING>", "ARRAY<VOID>") & F.forall(items, lambda x: F.schema_of_variant(x) == "STRING")
    return truth.select(
        "file_name", "obs_year", "variable",
        F.when(kind.rlike(_NUMBER_TYPES), F.try_variant_get(v, "$", "double")).alias("number"),
        F.when(kind == "STRING", F.try_variant_get(v, "$", "string")).alias("text"),
        F.when(strings, F.try_variant_get(v, "$", "array<string>")).alias("items"))


# --------------------------------------------------------------- comparison

def _number(v: Column, raw: Column | None = None) -> Column:
    """A JSON number, or a JSON string holding a plain decimal number, as a double."""
    t = F.schema_of_variant(v)
    s = strip(F.try_variant_get(v, "$", "string"))
    num_ok = t.rlike(_NUMBER_TYPES)
    str_ok = t == "STRING"
    if raw is not None:
        num_ok = num_ok & raw.rlike(JSON_NUMBER_TEXT)
        str_ok = str_ok & raw.rlike(JSON_STRING_TEXT)
    return (F.when(num_ok, F.try_variant_get(v, "$", "double"))
            .when(str_ok & s.rlike(DECIMAL_PATTERN), s.try_cast("double")))


def _string_list(v: Column, raw: Column | None = None) -> Column:
    """A JSON list of strings as a set of lower-cased, stripped strings."""
    t = F.schema_of_variant(v)
    arr = F.try_variant_get(v, "$", "array<variant>")
    ok = t.isin("ARRAY<STRING>", "ARRAY<VOID>") & F.forall(
        arr, lambda x: F.schema_of_variant(x) == "STRING")
    if raw is not None:
        ok = ok & raw.rlike(JSON_STRING_LIST_TEXT)
    items = F.transform(arr, lambda x: strip(F.lower(F.try_variant_get(x, "$", "string"))))
    return F.when(ok, F.array_distinct(items))


def expected_labels(value_json: Column) -> Column:
    """The lower-cased, stripped items of a JSON list of strings; null for any other value."""
    return _string_list(F.try_parse_json(value_json), value_json)


def is_json_null(value_json: Column) -> Column:
    """True for an absent value and for the JSON text ``null``."""
    return value_json.isNull() | value_json.rlike(JSON_NULL_TEXT)


def compare(extracted: Column, expected: Column, var_type: Column) -> Column:
    """struct(match, relative_error, jaccard, common, error) of one comparison."""
    e = F.try_parse_json(extracted)
    g = F.try_parse_json(expected)
    en, gn = _number(e, extracted), _number(g, expected)
    es, gs = _string_list(e, extracted), _string_list(g, expected)
    common = F.array_sort(F.array_intersect(es, gs))
    union = F.array_union(es, gs)
    jac = F.when(F.size(union) == 0, F.lit(0.0)).otherwise(F.size(common) / F.size(union))
    rel = F.abs(en - gn) / F.abs(gn)
    error = (F.when(extracted.isNull(), "extraction_failed")
             .when(is_json_null(expected), "missing_ground_truth")
             .when(~var_type.isin("numeric", "categorical") | var_type.isNull(), "unknown_type")
             .when((var_type == "numeric") & (en.isNull() | gn.isNull()), "invalid_value")
             .when((var_type == "categorical") & (es.isNull() | gs.isNull()), "invalid_value"))
    numeric = var_type == "numeric"
    zero = gn == 0
    match = (F.when(error.isNotNull(), F.lit(False))
             .when(numeric & zero, en == 0)
             .when(numeric, rel <= NUMERIC_TOLERANCE)
             .otherwise(jac >= JACCARD_THRESHOLD))
    ok = error.isNull()
    return F.struct(
        match.alias("match"),
        F.when(ok & numeric & ~zero, rel).alias("relative_error"),
        F.when(ok & ~numeric, jac.cast("double")).alias("jaccard"),
        F.when(ok & ~numeric, common).alias("common"),
        error.alias("error"))


COMPARISON_COLUMNS = ["file_name", "obs_year", "variable", "extracted", "expected", "match",
                      "relative_error", "jaccard", "common", "error"]


def score(extractions: DataFrame, truth: DataFrame, specs: DataFrame,
          var_type_col: str | None = None) -> DataFrame:
    """Compare each extraction row (value_json) with its truth on file_name, obs_year, variable."""
    t = truth.select(*KEY, F.col("value_json").alias("expected"))
    j = (extractions.drop("error", "match", "relative_error", "jaccard", "common")
         .withColumnRenamed("value_json", "extracted").join(t, KEY, "left"))
    if var_type_col is None:
        types = specs.select("variable", F.col("var_type").alias("_var_type"))
        j = j.join(types, "variable", "left")
        var_type_col = "_var_type"
    c = compare(F.col("extracted"), F.col("expected"), F.col(var_type_col))
    return j.withColumn("_c", c).select("*", "_c.*").drop("_c")


def latest_extractions(extracted: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Per key, the row with the latest run_at, then the largest run_id.

    Done as a grouped ``max_by`` so a key repeated across many runs is
    combined map-side; exact repeats collapse on the way.
    """
    key = key or KEY
    rest = [c for c in extracted.columns if c not in key]
    order = F.struct("run_at", "run_id", *[c for c in ("request_id", "value_json") if c in rest])
    return (extracted.groupBy(*key)
            .agg(F.max_by(F.struct(*rest), order).alias("_r"))
            .select(*key, *[F.col(f"_r.{c}").alias(c) for c in rest])
            .select(*extracted.columns))


def score_extractions(extracted: DataFrame, truth: DataFrame, specs: DataFrame) -> DataFrame:
    latest = latest_extractions(extracted)
    return score(latest, truth, specs).select(*COMPARISON_COLUMNS)


def accuracy(df: DataFrame, *groups: str) -> DataFrame:
    """total, matches and matches/total per group (failures count in the total)."""
    return df.groupBy(*groups).agg(
        F.count("*").alias("total"), F.count_if("match").alias("matches")).withColumn(
        "accuracy", F.coalesce(F.try_divide(F.col("matches"), F.col("total")).cast("double"), F.lit(0.0)))


def accuracy_by_variable(scored: DataFrame) -> DataFrame:
    """Per variable: comparisons, matches, their share, failed extractions and missing truth."""
    return scored.groupBy("variable").agg(
        F.count("*").alias("total"), F.count_if("match").alias("matches"),
        F.count_if(F.col("error") == "extraction_failed").alias("failed"),
        F.count_if(F.col("error") == "missing_ground_truth").alias("no_truth")).select(
        "variable", "total", "matches", (F.col("matches") / F.col("total")).cast("double").alias("accuracy"),
        "failed", "no_truth")


def accuracy_by_group(comparisons: DataFrame) -> DataFrame:
    """Accuracy per (variable, obs_year), per variable, and overall (ROLLUP)."""
    return comparisons.rollup("variable", "obs_year").agg(
        F.count("*").alias("total"), F.count_if("match").alias("matches")).withColumn(
        "accuracy", (F.col("matches") / F.col("total")).cast("double"))


def per_run_rows(extracted: DataFrame) -> DataFrame:
    """One row per (run_id, key): the smaller value_json (nulls first) of a repeated key."""
    key = ["run_id", "cik", "file_name", "obs_year", "variable"]
    rest = [c for c in extracted.columns if c not in key]
    order = F.struct(F.col("value_json").isNotNull(), F.col("value_json"))
    return (extracted.groupBy(*key).agg(F.min_by(F.struct(*rest), order).alias("_r"))
            .select(*key, *[F.col(f"_r.{c}").alias(c) for c in rest]))


def run_accuracy_history(extracted: DataFrame, truth: DataFrame, specs: DataFrame) -> DataFrame:
    rows = per_run_rows(extracted)
    scored = score(rows, truth, specs)
    return scored.groupBy("run_id").agg(
        F.min("run_at").alias("run_at"), F.count("*").alias("total"),
        F.count_if("match").alias("matches"),
        F.count_if(F.col("error") == "extraction_failed").alias("failed")).select(
        "run_id", "run_at", "total", "matches",
        (F.col("matches") / F.col("total")).cast("double").alias("accuracy"), "failed")


def extraction_drift(extracted: DataFrame) -> DataFrame:
    """Consecutive runs of a key whose value_json differs (null-safe, exact text)."""
    key = ["cik", "file_name", "obs_year", "variable"]
    rows = per_run_rows(extracted)
    w = Window.partitionBy(*key).orderBy("run_at", "run_id")
    prev = rows.select(*key, "run_id", "value_json",
                       F.lag("run_id").over(w).alias("prev_run_id"),
                       F.lag("value_json").over(w).alias("prev_value"))
    return (prev.filter(F.col("prev_run_id").isNotNull()
                        & ~F.equal_null(F.col("prev_value"), F.col("value_json")))
            .select(*key, "prev_run_id", "run_id", "prev_value", F.col("value_json").alias("value")))


def run_summary_records(comparisons: DataFrame) -> DataFrame:
    return comparisons.groupBy("file_name").agg(
        F.count("*").alias("total"), F.count_if("match").alias("matches"),
        F.array_sort(F.collect_set("obs_year")).alias("years"),
        F.array_sort(F.collect_set("variable")).alias("variables")).select(
        "file_name", "total", "matches",
        F.coalesce(F.try_divide(F.col("matches"), F.col("total")), F.lit(0.0)).cast("double").alias("accuracy"),
        "years", "variables")


def truth_extraction_coverage(extracted: DataFrame, truth: DataFrame) -> DataFrame:
    e = extracted.select(*KEY).distinct().withColumn("_e", F.lit(True))
    t = truth.select(*KEY).distinct().withColumn("_t", F.lit(True))
    j = e.join(t, KEY, "full")
    return j.groupBy("variable").agg(
        F.count_if(F.col("_e") & F.col("_t")).alias("both"),
        F.count_if(F.col("_e") & F.col("_t").isNull()).alias("extraction_only"),
        F.count_if(F.col("_t") & F.col("_e").isNull()).alias("truth_only"))


def label_confusion(extracted: DataFrame, truth: DataFrame, specs: DataFrame) -> DataFrame:
    latest = latest_extractions(extracted)
    cats = specs.filter(F.col("var_type") == "categorical").select("variable")
    j = (latest.join(cats, "variable", "left_semi")
         .withColumnRenamed("value_json", "extracted")
         .join(truth.select(*KEY, F.col("value_json").alias("expected")), KEY, "left")
         .withColumn("_c", compare(F.col("extracted"), F.col("expected"), F.lit("categorical")))
         .filter(F.col("_c.error").isNull()))
    es = _string_list(F.try_parse_json(F.col("extracted")))
    gs = _string_list(F.try_parse_json(F.col("expected")))
    rows = j.select("variable", es.alias("es"), gs.alias("gs")).select(
        "variable", "es", "gs", F.explode(F.array_union("es", "gs")).alias("label"))
    return rows.groupBy("variable", "label").agg(
        F.count_if(F.array_contains("es", F.col("label"))).alias("extracted"),
        F.count_if(F.array_contains("gs", F.col("label"))).alias("expected"),
        F.count_if(F.array_contains("es", F.col("label")) & F.array_contains("gs", F.col("label")))
        .alias("both"))


def numeric_error_distribution(comparisons: DataFrame, specs: DataFrame) -> DataFrame:
    nums = specs.filter(F.col("var_type") == "numeric").select("variable")
    c = comparisons.join(nums, "variable", "left_semi")
    r = F.col("relative_error")
    bucket = (F.when(F.col("error").isNotNull(), "error")
              .when(r.isNull(), "zero_truth")
              .when(r == 0, "exact").when(r <= 0.01, "le_1pct").when(r <= 0.05, "le_5pct")
              .when(r <= 0.5, "le_50pct").otherwise("gt_50pct"))
    return c.groupBy("variable", bucket.alias("bucket")).agg(F.count("*").alias("count"))


def results_table(comparisons: DataFrame, specs: DataFrame) -> DataFrame:
    """Flat report rows in file, year and variable-declaration order."""
    pos = specs.select("variable", "var_pos")
    j = comparisons.join(pos, "variable", "left")
    return (j.orderBy("file_name", "obs_year", F.col("var_pos").asc_nulls_last(), "variable")
            .select("file_name", F.col("obs_year").alias("year"), "variable", "extracted", "expected",
                    "match"))


def in_report_order(report: DataFrame, specs: DataFrame) -> DataFrame:
    """Report rows read back from several files, in the order they were written."""
    pos = specs.select(F.col("variable").alias("_variable"), "var_pos")
    return (report.join(pos, F.col("variable") == F.col("_variable"), "left")
            .orderBy("file_name", "year", F.col("var_pos").asc_nulls_last(), "variable").select(*report.columns))


def run_record(comparisons: DataFrame) -> DataFrame:
    """One row for a whole run, also when it compared nothing."""
    return comparisons.agg(
        F.current_timestamp().alias("run_at"), F.sort_array(F.collect_set("obs_year")).alias("years"),
        F.count("*").alias("total"), F.count_if("match").alias("matches")).withColumn(
        "accuracy", F.coalesce(F.try_divide("matches", "total").cast("double"), F.lit(0.0)))


def run_summary(comparisons: DataFrame) -> DataFrame:
    """Nested summary: one record per file_name with totals and results grouped by year."""
    result = F.struct("variable", "extracted", "expected", "match", "relative_error",
                      "jaccard", "common", "error")
    per_year = comparisons.groupBy("file_name", "obs_year").agg(
        F.collect_list(result).alias("results"),
        F.count("*").alias("_n"), F.count_if("match").alias("_m"))
    return per_year.groupBy("file_name").agg(
        F.sum("_n").alias("total"), F.sum("_m").alias("matches"),
        F.array_sort(F.collect_list(F.struct(F.col("obs_year").alias("year"),
                                             F.col("results")))).alias("results_by_year")).select(
        "file_name", "total", "matches",
        (F.col("matches") / F.col("total")).cast("double").alias("accuracy"), "results_by_year")


def truth_quality(annotations: DataFrame, specs: DataFrame) -> DataFrame:
    """Per truth record: repeated and missing years, unknown variables, null and unusable values."""
    e = annotations.select("truth_id", "file_name", "doc_year",
                           F.posexplode_outer("entries").alias("epos", "e"))
    years = e.groupBy("truth_id", "file_name", "doc_year").agg(
        F.collect_list(F.struct("epos", F.col("e.year").alias("year"))).alias("ys"))
    ys = F.transform(F.array_sort("ys"), lambda s: s["year"])
    expected_years = F.sequence(F.col("doc_year") - 4, F.col("doc_year"))
    n = F.size(ys)
    repeated = F.when(n > 0, F.size(F.filter(F.sequence(F.lit(1), n), lambda i: (
        F.get(ys, i - 1).isNotNull()
        & F.array_contains(F.slice(ys, 1, i - 1), F.get(ys, i - 1)))))).otherwise(0)
    missing = F.size(F.filter(expected_years,
                              lambda y: ~F.coalesce(F.array_contains(ys, y), F.lit(False))))
    per_rec = years.select("truth_id", "file_name", repeated.cast("int").alias("repeated_years"),
                           missing.cast("int").alias("missing_years"))
    v = (e.select("truth_id", F.explode_outer("e.variables").alias("v"))
         .filter(F.col("v").isNotNull())
         .join(specs.select(F.col("variable").alias("_sv"), "var_type"),
               F.col("v.variable") == F.col("_sv"), "left"))
    raw = F.col("v.value_json")
    val = F.try_parse_json(raw)
    is_null = is_json_null(raw)
    usable = (F.when(F.col("var_type") == "numeric", _number(val, raw).isNotNull())
              .when(F.col("var_type") == "categorical", _string_list(val, raw).isNotNull())
              .otherwise(F.lit(True)))
    counts = v.groupBy("truth_id").agg(
        F.count_if(F.col("_sv").isNull()).alias("unknown_variables"),
        F.count_if(is_null).alias("null_values"),
        F.count_if(F.col("_sv").isNotNull() & ~is_null & ~usable).alias("invalid_values"))
    j = per_rec.join(counts, "truth_id", "left").select(
        "truth_id", "file_name", "repeated_years", "missing_years",
        *[F.coalesce(c, F.lit(0)).cast("int").alias(c)
          for c in ("unknown_variables", "null_values", "invalid_values")])
    return j.filter((F.col("repeated_years") > 0) | (F.col("missing_years") > 0)
                    | (F.col("unknown_variables") > 0) | (F.col("null_values") > 0)
                    | (F.col("invalid_values") > 0))
