import pytest
from pyspark.sql import functions as F

from docfacts.operators import evaluation


CASES = [
    ("numeric", "101", "100", True, None),
    ("numeric", "1.01", "1", False, None),
    ("numeric", "91", "-91", False, None),
    ("numeric", '"355"', "355", True, None),
    ("numeric", "0", "0", True, None),
    ("numeric", "0.001", "0", False, None),
    ("numeric", '"1,000"', "1000", False, "invalid_value"),
    ("numeric", "5", None, False, "missing_ground_truth"),
    ("numeric", "5", "null", False, "missing_ground_truth"),
    ("numeric", None, "5", False, "extraction_failed"),
    ("categorical", '[" A ", "a", "b"]', '["a", "B"]', True, None),
    ("categorical", '["a", "b"]', '["a", "b", "c", "d"]', True, None),
    ("categorical", '["a", "x"]', '["a", "b"]', False, None),
    ("categorical", "[]", "[]", False, None),
    ("categorical", '["a", 1]', '["a"]', False, "invalid_value"),
    ("categorical", '"a"', '["a"]', False, "invalid_value"),
    ("numeric", "355 million", "355", False, "invalid_value"),
    ("categorical", '["a"] and more', '["a"]', False, "invalid_value"),
    ("numeric", '" 12.5 "', "12.5", True, None),
    ("ratio", "1", "1", False, "unknown_type"),
]


@pytest.mark.parametrize("var_type,extracted,expected,match,error", CASES)
def test_comparisons(spark, var_type, extracted, expected, match, error):
    df = spark.createDataFrame([(extracted, expected, var_type)], "e string, g string, t string")
    r = df.select(evaluation.compare(F.col("e"), F.col("g"), F.col("t")).alias("c")).first().c
    assert r.match is match
    assert r.error == error


def test_relative_error_and_common(spark):
    df = spark.createDataFrame([("101", "100", "numeric"), ('["b", "a", "c"]', '["c", "a"]', "categorical"),
                                ("0", "0", "numeric")], "e string, g string, t string")
    rows = df.select(evaluation.compare(F.col("e"), F.col("g"), F.col("t")).alias("c")).collect()
    assert abs(rows[0].c.relative_error - 0.01) < 1e-12
    assert rows[1].c.common == ["a", "c"] and abs(rows[1].c.jaccard - 2 / 3) < 1e-12
    assert rows[2].c.relative_error is None


def test_truth_later_entries_override(spark):
    # Truth records made up for the test: a repeated year, a repeated
    # variable, a null year and an older record of the same file.
    from docfacts.sources.tables import ANNOTATIONS
    v = lambda name, val: (name, val, [])
    rec = (1, "0005", "f1", None, 2006, "a", None, [
        (2005, None, [v("x", "1"), v("y", "2")]),
        (2005, None, [v("x", "3"), v("x", "4")]),
        (None, None, [v("x", "9")]),
        (2004, None, [v("y", "null")])])
    older = (0, "5", "f1", None, 2006, "a", None, [(2003, None, [v("x", "7")])])
    df = spark.createDataFrame([rec, older], ANNOTATIONS)
    got = sorted((r.obs_year, r.variable, r.value_json, r.cik_norm)
                 for r in evaluation.ingest_truth(df).collect())
    assert got == [(2004, "y", "null", "5"), (2005, "x", "4", "5")]


def test_latest_extraction_wins_in_any_order(spark, sf001):
    from docfacts.sources.tables import Tables
    ev = Tables(spark, sf001).extracted_values
    a = evaluation.latest_extractions(ev).collect()
    b = evaluation.latest_extractions(ev.unionByName(ev).repartition(5)).collect()
    assert sorted(a, key=repr) == sorted(b, key=repr)


def test_utc_day_ignores_session_time_zone(spark):
    from docfacts.functions.time import utc_date
    df = spark.sql("select timestamp'2026-03-01 23:30:00 UTC' as t")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert str(df.select(utc_date(F.col("t")).alias("d")).first().d) == "2026-03-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
