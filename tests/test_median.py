import statistics

import pytest

from docfacts.functions.median import median


@pytest.mark.parametrize("values", [
    [5], [1, 2], [7, 7, 7, 9], [3, 1, 2], [-10**15, 4, 10**15, 5], [None, 8, None, 2, 2],
    [i * i * 10**9 for i in range(101)], [1] * 50 + [10**12] * 50,
])
def test_median_equals_sorting(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    assert median(rows, "v") == statistics.median([v for v in values if v is not None])


def test_no_values(spark):
    assert median(spark.createDataFrame([(None,)], "v long"), "v") is None
