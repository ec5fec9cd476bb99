from decimal import Decimal

from pyspark.sql import functions as F

from docfacts.operators import extraction

# A made-up passage in the shape of a filing's year-by-year fact sentence.
HEDGING = ("For 2006, 2005, 2004, 2003 and 2002, respectively, the effect was $(1.82) billion, "
           "$2.01 billion, $(122) million, $(1.01) billion and $220 million.")


def _one(spark, **cols):
    names = list(cols)
    return spark.createDataFrame([tuple(cols.values())], ", ".join(f"{n} string" for n in names))


def test_year_amount_pairs_by_position(spark):
    df = _one(spark, context="Part 3: intro\nPart 4: " + HEDGING, anchor="the effect was")
    want = {2006: Decimal("-1820"), 2005: Decimal("2010"), 2004: Decimal("-122"),
            2003: Decimal("-1010"), 2002: Decimal("220")}
    for year, value in want.items():
        r = df.select(extraction.fact_of_year(extraction.context_facts(F.col("context"), F.col("anchor")),
                                              F.lit(year)).alias("v")).first().v
        assert r.value == value
        assert r.sentence == "Part 4: " + HEDGING


def test_sentence_without_years_is_rejected(spark):
    df = _one(spark, context="The effect was $(1.82) billion", anchor="The effect was")
    assert df.select(extraction.context_facts(F.col("context"), F.col("anchor")).alias("v")).first().v == []


def test_amount_positions(spark):
    text = "Paid $355 million, then $(1,495) million and $(1.82) billion; $7 thousand."
    df = spark.createDataFrame([("k", text)], "cik_norm string, text string")
    rows = extraction.amount_mentions(df).orderBy("pos").collect()
    assert [(r.pos, r.raw, r.millions) for r in rows] == [
        (5, "$355 million", Decimal("355")), (24, "$(1,495) million", Decimal("-1495")),
        (45, "$(1.82) billion", Decimal("-1820"))]
    for r in rows:
        assert text[r.pos:r.pos + len(r.raw)] == r.raw


def test_fill_template_and_kind(spark):
    df = spark.createDataFrame([("A %s B '%s' C %s", "ctx", "anchor", "2004", "FAS-142 notes"),
                                ("P %s Q %s", "ctx", None, "2005", "segments"),
                                ("P %s Q %s", "ctx", None, "2005", "Segments")],
                               "t string, c string, a string, y string, mode string")
    out = df.select(extraction.fill_template(F.col("t"), F.col("c"), F.col("a"), F.col("y")).alias("u"),
                    extraction.prompt_kind(F.col("mode")).alias("k")).collect()
    assert [r.u for r in out] == ["A ctx B 'anchor' C 2004", "P ctx Q 2005", "P ctx Q 2005"]
    assert [r.k for r in out] == ["fas", "segments", "hedging"]


def test_labels_in_order_ignoring_case(spark):
    df = spark.createDataFrame([("our RETIREMENT services and asset management",
                                 ["Asset Management", "Reinsurance", "Retirement Services", None])],
                               "text string, labels array<string>")
    got = df.select(extraction.labels_in(F.col("text"), F.col("labels")).alias("l")).first().l
    assert got == ["Asset Management", "Retirement Services"]


def test_rules_never_read_truth(spark, sf001, tmp_path):
    """Extraction is the same when the truth table is absent from the folder."""
    import os
    from docfacts.plans import jobs
    for name in os.listdir(sf001):
        if name != "annotations.parquet":
            os.symlink(os.path.join(sf001, name), tmp_path / name)
    a = jobs.extract_facts_by_rules(spark, sf001).collect()
    b = jobs.extract_facts_by_rules(spark, str(tmp_path)).collect()
    assert sorted(a, key=repr) == sorted(b, key=repr)


def test_a_context_serves_all_tasks_of_its_document(spark):
    specs = spark.createDataFrame(
        [("hedge", "numeric", "the effect was", None), ("names", "categorical", None, ["Retail", "energy", "x"]), ("odd", "other", None, None)],
        "variable string, var_type string, anchor string, labels array<string>")
    # A made-up second sentence about a year that the first one states already.
    context = "Part 4: " + HEDGING + " In 2006 and 2001 the effect was $1 million and $2 million\nRETAIL, Energy"
    contexts = spark.createDataFrame([("1", v, context, [4]) for v in ("hedge", "names", "odd")],
                                     "cik_norm string, variable string, context string, ids array<bigint>")
    asked = [("1", y, v) for y in (2006, 2001, 1999) for v in ("hedge", "names", "odd")] + [("2", 2006, "hedge"), ("2", 2006, "names")]
    kinds = {"hedge": "numeric", "names": "categorical", "odd": "other"}
    tasks = spark.createDataFrame([(n, c, y, v, kinds[v], "m") for n in (1, 2) for c, y, v in asked],
                                  "request_id long, cik_norm string, obs_year int, variable string, var_type string, mode string")
    rows = extraction.extract_by_rules(tasks, contexts, specs).collect()
    names = '["Retail","energy"]'
    want = {("1", 2006, "hedge"): ("-1820", [4]), ("1", 2001, "hedge"): ("2", [4]), ("2", 2006, "names"): ("[]", []), ("2", 2006, "hedge"): (None, []),
            **{("1", y, "names"): (names, [4]) for y in (2006, 2001, 1999)}}
    got = {(r.request_id, r.cik_norm, r.obs_year, r.variable): (r.value_json, r.ids) for r in rows}
    assert got == {(n, *k): want.get(k, (None, [4])) for n in (1, 2) for k in asked} and len(rows) == len(got)


def test_context_texts_are_shuffled_once(spark, capsys):
    chunks = spark.createDataFrame([("d", 0, "zero"), ("d", 1, "one"), ("d", 2, "two"), ("e", 0, "other")],
                                   "cik_norm string, chunk_id long, text string")
    hits = spark.createDataFrame([("d", "x", 1, 2), ("d", "x", 2, 0), ("d", "y", 1, 0), ("d", "x", 3, 1)],
                                 "cik_norm string, variable string, rank int, chunk_id long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        contexts = extraction.task_contexts(hits, chunks)
        contexts.explain()
        assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2  # the hits and the chunks
        found = {r.variable: (r.context, r.ids) for r in contexts.collect()}
        assert found == {"x": ("Part 2: two\nPart 0: zero", [2, 0]), "y": ("Part 0: zero", [0])}
        longer = extraction.hit_texts(hits, chunks, n=3)
        assert {r.variable: (r.context, r.ids) for r in extraction.as_contexts(longer, n=2).collect()} == found
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
