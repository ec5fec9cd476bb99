"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the input tables registered as views
under their own names (``filings``, ``filing_requests``, ...).  The test suite
runs them in DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

from docfacts.sources.tables import SECTION_KEYS

# Whitespace removed by stripping: Unicode White_Space plus U+001C..U+001F.
_WS = (r"[\t\n\x0b\f\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}"
       r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _norm_cik(x: str) -> str:
    return f"coalesce(regexp_replace({x}, '^0+', ''), '')"


def _year(x: str) -> str:
    s = _strip(x)
    return (f"coalesce(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') "
            f"THEN try_cast({s} AS INTEGER) END, 2006)")


def _combined_text() -> str:
    parts = ", ".join(
        f"CASE WHEN section_{k} <> '' THEN 'SECTION_{k.upper()}' || chr(10) || section_{k} END"
        for k in SECTION_KEYS)
    return _strip(f"concat_ws(chr(10) || chr(10), {parts})")


_SPLIT_RANK = ("CASE split WHEN 'train' THEN 0 WHEN 'validation' THEN 1 "
               "WHEN 'test' THEN 2 ELSE 3 END")

_PREPARED = f"""
prepared AS (
  SELECT {_norm_cik('cik')} AS cik_norm, {_SPLIT_RANK} AS split_rank, file_name, cik, company,
         split, year, {_year('year')} AS doc_year, {_combined_text()} AS text
  FROM filings)"""

_TARGETS = f"""
targets AS (
  SELECT DISTINCT {_norm_cik('target_cik')} AS cik_norm FROM filing_requests
  WHERE {_norm_cik('target_cik')} <> '')"""

_CHOSEN = """
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cik_norm ORDER BY split_rank, file_name, text) AS rn
    FROM prepared WHERE cik_norm <> '') WHERE rn = 1)"""

_STORE = f"""
{_PREPARED},
{_TARGETS},
{_CHOSEN},
store AS (
  SELECT t.cik_norm,
         CASE WHEN c.file_name IS NULL THEN 'not_found' WHEN c.text = '' THEN 'empty' ELSE 'ok' END AS status,
         c.cik, c.company, c.file_name, c.doc_year, c.text
  FROM targets t LEFT JOIN chosen c USING (cik_norm))"""

BUILD_DOCUMENT_STORE_SQL = f"""
WITH {_STORE}
SELECT cik_norm, status, cik, company, file_name, doc_year, text FROM store
"""

FIRST_FILING_PER_FILER_SQL = f"""
WITH {_PREPARED}, {_CHOSEN}
SELECT cik_norm, CASE WHEN text = '' THEN 'empty' ELSE 'ok' END AS status, file_name, company,
       doc_year, CAST(length(text) AS BIGINT) AS n_chars, text
FROM chosen
"""

VALIDATE_FILINGS_SQL = f"""
SELECT file_name, split, cik, reason FROM (
  SELECT file_name, split, cik,
    CASE WHEN {_norm_cik('cik')} = '' THEN 'missing_cik'
         WHEN year IS NOT NULL AND (NOT regexp_full_match({_strip('year')}, '[+-]?[0-9]+')
              OR try_cast({_strip('year')} AS INTEGER) IS NULL) THEN 'bad_year'
         WHEN {_combined_text()} = '' THEN 'no_text' END AS reason
  FROM filings) WHERE reason IS NOT NULL
"""

DUPLICATE_FILINGS_SQL = """
WITH g AS (
  SELECT file_name, count(*) AS copies, list(DISTINCT split) AS s FROM filings GROUP BY file_name
  HAVING count(*) > 1),
v AS (
  SELECT file_name, count(*) AS variants FROM (
    SELECT DISTINCT * EXCLUDE (split) FROM filings WHERE file_name IN (SELECT file_name FROM g))
  GROUP BY file_name)
SELECT g.file_name, g.copies, v.variants,
  list_filter(['train', 'validation', 'test'], lambda x: list_contains(g.s, x)) AS splits
FROM g JOIN v USING (file_name)
"""

SECTION_LENGTH_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT 'SECTION_{k.upper()}' AS section,
  count(*) FILTER (WHERE section_{k} IS NULL) AS nulls,
  count(*) FILTER (WHERE section_{k} = '') AS empties,
  count(*) FILTER (WHERE section_{k} <> '' AND {_strip(f'section_{k}')} = '') AS blanks,
  count(*) FILTER (WHERE {_strip(f'section_{k}')} <> '') AS filled,
  avg(length(section_{k})) FILTER (WHERE {_strip(f'section_{k}')} <> '') AS mean_chars,
  CAST(max(length(section_{k})) FILTER (WHERE {_strip(f'section_{k}')} <> '') AS BIGINT) AS max_chars
FROM filings""" for k in SECTION_KEYS)

FILER_FILING_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM filings),
r AS (
  SELECT {_norm_cik('cik')} AS cik_norm, file_name, split, {_year('year')} AS doc_year,
         split_part(file_name, '_', 2) AS form, {_SPLIT_RANK} AS sr FROM d)
SELECT cik_norm, file_name, split, doc_year, form,
       CAST(rank() OVER (PARTITION BY cik_norm ORDER BY sr, file_name) AS INTEGER) AS pick_rank,
       rank() OVER (PARTITION BY cik_norm ORDER BY sr, file_name) = 1 AS picked
FROM r WHERE cik_norm <> ''
"""

FILER_REQUEST_ACTIVITY_SQL = f"""
WITH r AS (
  SELECT {_norm_cik('target_cik')} AS cik_norm, requested_by, requested_at FROM filing_requests),
f AS (SELECT DISTINCT {_norm_cik('cik')} AS cik_norm FROM filings)
SELECT r.cik_norm, count(*) AS requests, count(DISTINCT requested_by) AS teams,
       timezone('UTC', min(requested_at)) AS first_at, timezone('UTC', max(requested_at)) AS last_at,
       bool_or(f.cik_norm IS NOT NULL) AS has_filing
FROM r LEFT JOIN f USING (cik_norm)
WHERE r.cik_norm <> ''
GROUP BY r.cik_norm
"""


# ------------------------------------------------------------- truth, scores

_JSON_WS = r"[ \t\n\r]*"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*"'
_NUMBER_RE = rf"{_JSON_WS}-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?{_JSON_WS}"
_STRING_RE = rf"{_JSON_WS}{_JSON_STRING}{_JSON_WS}"
_LIST_RE = (rf"{_JSON_WS}\[{_JSON_WS}(?:{_JSON_STRING}{_JSON_WS}"
            rf"(?:,{_JSON_WS}{_JSON_STRING}{_JSON_WS})*)?\]{_JSON_WS}")
_DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _num(x: str) -> str:
    inner = _strip(f"json_extract_string({x}, '$')")
    return (f"(CASE WHEN regexp_full_match({x}, '{_NUMBER_RE}') THEN TRY_CAST(trim({x}) AS DOUBLE) "
            f"WHEN regexp_full_match({x}, '{_STRING_RE}') AND regexp_full_match({inner}, '{_DECIMAL_RE}') "
            f"THEN TRY_CAST({inner} AS DOUBLE) END)")


def _labels(x: str) -> str:
    items = f"CAST(json_extract_string({x}, '$[*]') AS VARCHAR[])"
    return (f"(CASE WHEN regexp_full_match({x}, '{_LIST_RE}') THEN "
            f"list_distinct(list_transform({items}, lambda e: {_strip('lower(e)')})) END)")


_TRUTH = """
truth AS (
  WITH latest AS (
    SELECT * FROM annotations
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY truth_id DESC) = 1),
  e AS (SELECT file_name, cik, doc_year, unnest(entries) AS e, generate_subscripts(entries, 1) AS epos
        FROM latest),
  e2 AS (SELECT * FROM e WHERE e.year IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY file_name, e.year ORDER BY epos DESC) = 1),
  v AS (SELECT file_name, cik, doc_year, e.year AS obs_year, unnest(e.variables) AS v,
               generate_subscripts(e.variables, 1) AS vpos FROM e2),
  v2 AS (SELECT * FROM v
         QUALIFY row_number() OVER (PARTITION BY file_name, obs_year, v.variable ORDER BY vpos DESC) = 1)
  SELECT file_name, obs_year, v.variable AS variable,
         coalesce(regexp_replace(cik, '^0+', ''), '') AS cik_norm, doc_year, v.value_json AS value_json
  FROM v2)"""

INGEST_TRUTH_SETS_SQL = f"""
WITH {_TRUTH}
SELECT * FROM truth
"""


def _compared(rows: str, extra: tuple[str, ...] = ()) -> str:
    """SQL of comparisons for ``rows`` (file_name, obs_year, variable, extracted, var_type).

    ``extra`` columns of ``rows`` are carried into the ``scored`` result.
    """
    carry = "".join(f"{c}, " for c in extra)
    en, gn = _num("extracted"), _num("expected")
    es, gs = _labels("extracted"), _labels("expected")
    return f"""
  p AS (
    SELECT r.*, t.value_json AS expected FROM {rows} r
    LEFT JOIN truth t USING (file_name, obs_year, variable)),
  q AS (
    SELECT *, {en} AS en, {gn} AS gn, {es} AS es, {gs} AS gs FROM p),
  c AS (
    SELECT *,
      CASE WHEN extracted IS NULL THEN 'extraction_failed'
           WHEN expected IS NULL OR regexp_full_match(expected, '{_JSON_WS}null{_JSON_WS}') THEN 'missing_ground_truth'
           WHEN var_type IS NULL OR var_type NOT IN ('numeric', 'categorical') THEN 'unknown_type'
           WHEN var_type = 'numeric' AND (en IS NULL OR gn IS NULL) THEN 'invalid_value'
           WHEN var_type = 'categorical' AND (es IS NULL OR gs IS NULL) THEN 'invalid_value' END AS error,
      abs(en - gn) / abs(gn) AS rel,
      list_sort(list_intersect(es, gs)) AS com,
      len(list_distinct(list_concat(es, gs))) AS uni
    FROM q),
  scored AS (
    SELECT {carry}file_name, obs_year, variable, extracted, expected,
      CASE WHEN error IS NOT NULL THEN false
           WHEN var_type = 'numeric' AND gn = 0 THEN en = 0
           WHEN var_type = 'numeric' THEN rel <= 0.01
           ELSE (CASE WHEN uni = 0 THEN 0.0 ELSE len(com) / uni END) >= 0.5 END AS match,
      CASE WHEN error IS NULL AND var_type = 'numeric' AND gn <> 0 THEN rel END AS relative_error,
      CASE WHEN error IS NULL AND var_type = 'categorical'
           THEN (CASE WHEN uni = 0 THEN 0.0 ELSE len(com) / uni END) END AS jaccard,
      CASE WHEN error IS NULL AND var_type = 'categorical' THEN com END AS common,
      error
    FROM c)"""


_LATEST = """
  latest AS (
    SELECT ev.file_name, ev.obs_year, ev.variable, ev.value_json AS extracted, s.var_type, ev.run_at,
           ev.run_id
    FROM (SELECT * FROM extracted_values QUALIFY row_number() OVER (
            PARTITION BY file_name, obs_year, variable
            ORDER BY run_at DESC, run_id DESC, request_id DESC, value_json DESC NULLS LAST) = 1) ev
    LEFT JOIN variable_specs s ON s.variable = ev.variable)"""

_SCORED = f"WITH {_TRUTH}, {_LATEST}, {_compared('latest')}"

SCORE_EXTRACTIONS_SQL = f"""
{_SCORED}
SELECT * FROM scored
"""

ACCURACY_BY_GROUP_SQL = f"""
{_SCORED}
SELECT variable, obs_year, count(*) AS total, count(*) FILTER (WHERE match) AS matches,
       CAST(count(*) FILTER (WHERE match) AS DOUBLE) / count(*) AS accuracy
FROM scored GROUP BY ROLLUP (variable, obs_year)
"""

RUN_SUMMARY_RECORDS_SQL = f"""
{_SCORED}
SELECT file_name, count(*) AS total, count(*) FILTER (WHERE match) AS matches,
       CAST(count(*) FILTER (WHERE match) AS DOUBLE) / count(*) AS accuracy,
       list_sort(list_distinct(list(obs_year))) AS years,
       list_sort(list_distinct(list(variable))) AS variables
FROM scored GROUP BY file_name
"""

NUMERIC_ERROR_DISTRIBUTION_SQL = f"""
{_SCORED}
SELECT variable, bucket, count(*) AS count FROM (
  SELECT variable,
    CASE WHEN error IS NOT NULL THEN 'error' WHEN relative_error IS NULL THEN 'zero_truth'
         WHEN relative_error = 0 THEN 'exact' WHEN relative_error <= 0.01 THEN 'le_1pct'
         WHEN relative_error <= 0.05 THEN 'le_5pct' WHEN relative_error <= 0.5 THEN 'le_50pct'
         ELSE 'gt_50pct' END AS bucket
  FROM scored WHERE variable IN (SELECT variable FROM variable_specs WHERE var_type = 'numeric'))
GROUP BY variable, bucket
"""

TRUTH_EXTRACTION_COVERAGE_SQL = f"""
WITH {_TRUTH},
e AS (SELECT DISTINCT file_name, obs_year, variable FROM extracted_values),
t AS (SELECT DISTINCT file_name, obs_year, variable FROM truth),
j AS (SELECT coalesce(e.variable, t.variable) AS variable, e.file_name IS NOT NULL AS has_e,
             t.file_name IS NOT NULL AS has_t
      FROM e FULL JOIN t ON e.file_name = t.file_name AND e.obs_year = t.obs_year
                          AND e.variable IS NOT DISTINCT FROM t.variable)
SELECT variable, count(*) FILTER (WHERE has_e AND has_t) AS both,
       count(*) FILTER (WHERE has_e AND NOT has_t) AS extraction_only,
       count(*) FILTER (WHERE has_t AND NOT has_e) AS truth_only
FROM j GROUP BY variable
"""

_PER_RUN = """
  per_run AS (
    SELECT ev.* EXCLUDE (error), s.var_type, ev.value_json AS extracted FROM (
      SELECT * FROM (SELECT DISTINCT * FROM extracted_values)
      QUALIFY row_number() OVER (PARTITION BY run_id, cik, file_name, obs_year, variable
                                 ORDER BY value_json ASC NULLS FIRST) = 1) ev
    LEFT JOIN variable_specs s ON s.variable = ev.variable)"""

RUN_ACCURACY_HISTORY_SQL = f"""
WITH {_TRUTH}, {_PER_RUN}, {_compared('per_run', ('run_id', 'run_at'))}
SELECT run_id, timezone('UTC', min(run_at)) AS run_at, count(*) AS total, count(*) FILTER (WHERE match) AS matches,
       CAST(count(*) FILTER (WHERE match) AS DOUBLE) / count(*) AS accuracy,
       count(*) FILTER (WHERE error = 'extraction_failed') AS failed
FROM scored GROUP BY run_id
"""

EXTRACTION_DRIFT_BETWEEN_RUNS_SQL = f"""
WITH {_PER_RUN},
l AS (SELECT cik, file_name, obs_year, variable, run_id, value_json,
             lag(run_id) OVER w AS prev_run_id, lag(value_json) OVER w AS prev_value
      FROM per_run WINDOW w AS (PARTITION BY cik, file_name, obs_year, variable ORDER BY run_at, run_id))
SELECT cik, file_name, obs_year, variable, prev_run_id, run_id, prev_value, value_json AS value
FROM l WHERE prev_run_id IS NOT NULL AND prev_value IS DISTINCT FROM value_json
"""


# ----------------------------------------------------------------- reply log

LATE_REPLIES_SQL = """
WITH d AS (SELECT DISTINCT ON (reply_id) * FROM model_replies WHERE received_at IS NOT NULL),
x AS (SELECT CAST(timezone('UTC', sent_at) AS DATE) AS day,
             (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS delay FROM d)
SELECT day, count(*) AS replies, count(*) FILTER (WHERE delay > 3600) AS late,
       CAST(max(delay) AS DOUBLE) AS max_delay_s
FROM x GROUP BY day
"""

REQUEST_CALL_STATS_SQL = """
WITH d AS (SELECT DISTINCT ON (reply_id) * FROM model_replies),
t AS (SELECT request_id, file_name, obs_year, variable, count(*) AS k,
             count(*) FILTER (WHERE error IS NOT NULL) AS errors
      FROM d GROUP BY ALL)
SELECT request_id, count(*) AS tasks, CAST(sum(k) AS BIGINT) AS calls,
       CAST(sum(k) - count(*) AS BIGINT) AS retries,
       CAST(sum(CASE WHEN k <= 1 THEN 0 WHEN k = 2 THEN 2 ELSE 6 END) AS BIGINT) AS wait_s,
       CAST(sum(errors) AS BIGINT) AS transport_errors
FROM t GROUP BY request_id
"""

# --------------------------------------------------------- tasks and facts

PLAN_EXTRACTION_TASKS_SQL = f"""
WITH {_STORE},
vars AS (
  SELECT * FROM variable_specs WHERE variable IN (SELECT variable FROM search_queries)),
r AS (
  SELECT q.request_id, {_norm_cik('q.target_cik')} AS cik_norm, q.years, s.status, s.doc_year
  FROM filing_requests q LEFT JOIN store s ON s.cik_norm = {_norm_cik('q.target_cik')}),
ok AS (
  SELECT request_id, cik_norm, doc_year,
    CASE WHEN years IS NULL THEN range(doc_year - 4, doc_year + 1) ELSE list_distinct(years) END AS ys
  FROM r
  WHERE cik_norm <> '' AND status = 'ok'
    AND (years IS NULL OR (len(years) > 0 AND list_bool_and(list_transform(years,
         lambda y: y IS NOT NULL AND y BETWEEN doc_year - 4 AND doc_year)))))
SELECT ok.request_id, CAST(unnest(ys) AS INTEGER) AS obs_year, v.variable, ok.cik_norm, ok.doc_year,
       v.var_pos, v.var_type, v.mode
FROM ok, vars v
"""

_SENTENCES = rf"""
{_STORE},
docs AS (SELECT cik_norm, text FROM store WHERE status = 'ok'),
sent AS (
  SELECT cik_norm, unnest(string_split_regex(text, '\n|\.\s')) AS sentence,
         CAST(generate_subscripts(string_split_regex(text, '\n|\.\s'), 1) - 1 AS BIGINT) AS sentence_no
  FROM docs),
anch AS (
  SELECT s.cik_norm, v.variable, s.sentence_no, s.sentence,
    regexp_extract_all(substr(s.sentence, 1, instr(s.sentence, v.anchor) - 1), '\b[0-9]{{4}}\b') AS ys,
    regexp_extract_all(substr(s.sentence, instr(s.sentence, v.anchor) + length(v.anchor)),
                       '\$\(?[0-9][0-9,]*(\.[0-9]+)?\)?\s+(million|billion)') AS am
  FROM sent s JOIN variable_specs v
    ON v.var_type = 'numeric' AND v.anchor IS NOT NULL AND contains(s.sentence, v.anchor))"""

_MILLIONS = (r"CAST(CAST(replace(regexp_extract(a, '^\$\(?([0-9][0-9,]*(\.[0-9]+)?)', 1), ',', '') "
             "AS DECIMAL(24,6)) * CASE WHEN ends_with(a, 'billion') THEN 1000 ELSE 1 END "
             "* CASE WHEN starts_with(a, '$(') THEN -1 ELSE 1 END AS DECIMAL(24,6))")

YEAR_SERIES_FACTS_SQL = f"""
WITH {_SENTENCES},
pairs AS (
  SELECT cik_norm, variable, sentence_no, CAST(unnest(ys) AS INTEGER) AS obs_year,
         unnest(am) AS a, generate_subscripts(ys, 1) AS pos
  FROM anch WHERE len(ys) = len(am) AND len(ys) > 0)
SELECT cik_norm, variable, obs_year, {_MILLIONS} AS value, sentence_no
FROM pairs
QUALIFY row_number() OVER (PARTITION BY cik_norm, variable, obs_year ORDER BY sentence_no, pos) = 1
"""

REJECTED_FACT_SENTENCES_SQL = f"""
WITH {_SENTENCES}
SELECT cik_norm, variable, sentence_no, CAST(len(ys) AS INTEGER) AS n_years,
       CAST(len(am) AS INTEGER) AS n_amounts, sentence
FROM anch WHERE NOT (len(ys) = len(am) AND len(ys) > 0)
"""

SEGMENT_MENTIONS_SQL = f"""
WITH {_STORE},
docs AS (SELECT cik_norm, text FROM store WHERE status = 'ok'),
m AS (
  SELECT d.cik_norm, v.variable,
         list_filter(v.labels, lambda l: l IS NOT NULL AND contains(lower(d.text), lower(l))) AS labels
  FROM docs d, variable_specs v WHERE v.var_type = 'categorical' AND v.labels IS NOT NULL)
SELECT cik_norm, variable, labels, CAST(len(labels) AS INTEGER) AS n_labels FROM m WHERE len(labels) > 0
"""

TOP_TERMS_PER_DOCUMENT_SQL = """
WITH n AS (SELECT count(*) AS d FROM documents),
t AS (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS term FROM documents),
tf AS (SELECT doc_id, term, count(*) AS tf FROM t GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
w AS (SELECT tf.doc_id, tf.term, tf.tf * ln((n.d + 1.0) / (df.df + 1)) AS weight
      FROM tf JOIN df USING (term), n)
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY weight DESC, term) AS INTEGER) AS rank,
       term, weight
FROM w WHERE weight > 0
QUALIFY rank <= 10
"""

SEGMENT_LABEL_FREQUENCY_SQL = f"""
WITH {_STORE},
docs AS (SELECT cik_norm, doc_year, text FROM store WHERE status = 'ok'),
per_year AS (SELECT doc_year, count(*) AS n FROM docs GROUP BY doc_year),
m AS (
  SELECT d.cik_norm, d.doc_year, v.variable, unnest(
         list_filter(v.labels, lambda l: l IS NOT NULL AND contains(lower(d.text), lower(l)))) AS label
  FROM docs d, variable_specs v WHERE v.var_type = 'categorical' AND v.labels IS NOT NULL)
SELECT m.variable, m.doc_year, m.label, count(DISTINCT m.cik_norm) AS documents,
       CAST(count(DISTINCT m.cik_norm) AS DOUBLE) / any_value(p.n) AS share
FROM m JOIN per_year p USING (doc_year)
GROUP BY m.variable, m.doc_year, m.label
"""

FACT_COVERAGE_BY_VARIABLE_SQL = f"""
WITH {_SENTENCES},
pairs AS (
  SELECT cik_norm, variable, sentence_no, CAST(unnest(ys) AS INTEGER) AS obs_year
  FROM anch WHERE len(ys) = len(am) AND len(ys) > 0),
facts AS (SELECT DISTINCT cik_norm, variable, obs_year FROM pairs),
d AS (SELECT cik_norm, doc_year FROM store WHERE status = 'ok'),
v AS (SELECT variable FROM variable_specs WHERE var_type = 'numeric' AND anchor IS NOT NULL),
per_doc AS (
  SELECT d.cik_norm, d.doc_year, v.variable,
         (SELECT count(*) FROM facts f WHERE f.cik_norm = d.cik_norm AND f.variable = v.variable) AS n_any,
         (SELECT count(*) FROM facts f WHERE f.cik_norm = d.cik_norm AND f.variable = v.variable
            AND f.obs_year BETWEEN d.doc_year - 4 AND d.doc_year) AS n_years
  FROM d, v)
SELECT variable, doc_year, count(*) AS documents, count(*) FILTER (WHERE n_any > 0) AS with_fact,
       count(*) FILTER (WHERE n_years = 5) AS full_series,
       CAST(count(*) FILTER (WHERE n_any > 0) AS DOUBLE) / count(*) AS share
FROM per_doc GROUP BY variable, doc_year
"""

LABEL_CONFUSION_SQL = f"""
{_SCORED},
cats AS (SELECT variable, es, gs FROM q
      WHERE var_type = 'categorical' AND extracted IS NOT NULL AND expected IS NOT NULL
        AND NOT regexp_full_match(expected, '{_JSON_WS}null{_JSON_WS}') AND es IS NOT NULL AND gs IS NOT NULL),
l AS (SELECT variable, es, gs, unnest(list_distinct(list_concat(es, gs))) AS label FROM cats)
SELECT variable, label, count(*) FILTER (WHERE list_contains(es, label)) AS extracted,
       count(*) FILTER (WHERE list_contains(gs, label)) AS expected,
       count(*) FILTER (WHERE list_contains(es, label) AND list_contains(gs, label)) AS both
FROM l GROUP BY variable, label
"""

UPSERT_EXTRACTIONS_SQL = """
SELECT * REPLACE (timezone('UTC', run_at) AS run_at) FROM extracted_values
QUALIFY row_number() OVER (
  PARTITION BY cik, file_name, obs_year, variable
  ORDER BY run_at DESC, run_id DESC, request_id DESC, value_json DESC NULLS LAST, tag DESC,
           source_text DESC NULLS LAST, error DESC NULLS LAST) = 1
"""

_AMOUNT_RE = r"\$\(?[0-9][0-9,]*(\.[0-9]+)?\)?\s+(million|billion)"

AMOUNT_MENTIONS_SQL = rf"""
WITH {_STORE},
x AS (SELECT cik_norm, string_split_regex(text, '{_AMOUNT_RE}') AS gaps,
             regexp_extract_all(text, '{_AMOUNT_RE}') AS ms
      FROM store WHERE status = 'ok'),
y AS (SELECT cik_norm, gaps, ms, unnest(ms) AS a, generate_subscripts(ms, 1) AS i FROM x WHERE len(ms) > 0)
SELECT cik_norm,
       CAST(list_sum(list_transform(list_slice(gaps, 1, i), lambda g: length(g)))
            + coalesce(list_sum(list_transform(list_slice(ms, 1, i - 1), lambda m: length(m))), 0)
            AS BIGINT) AS pos,
       a AS raw, {_MILLIONS} AS millions
FROM y
"""
