"""Upper-median imputation, checked against a brute-force sort."""

from __future__ import annotations

import math
import random

import pytest

from farebox.operators.imputation import (
    approx_upper_medians,
    fill_values,
    impute,
    upper_medians,
)


def _brute(values):
    present = sorted(v for v in values if v is not None and not math.isnan(v))
    return present[len(present) // 2]


@pytest.mark.parametrize("values, expected", [
    ([1.0, 2.0, 3.0, 4.0, None], 3.0),
    ([1.0, 2.0, 3.0, 4.0, 5.0, None], 3.0),
    ([1.0, 1.0, 9.0, 9.0, None], 9.0),
    ([5.0, float("nan"), None, 2.0], 5.0),
])
def test_upper_median_cases(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    m = upper_medians(df, ["x"]).first()
    assert m["fill_value"] == expected
    assert m["missing_count"] == sum(1 for v in values if v is None or math.isnan(v))


def test_all_missing_column_is_an_error_naming_it(spark):
    df = spark.createDataFrame([(None, 1), (None, 2)], "empty double, full int")
    with pytest.raises(ValueError, match="empty"):
        fill_values(upper_medians(df, ["empty", "full"]))


def test_exact_even_when_the_approximate_bracket_misses(spark):
    rng = random.Random(5)
    values = [float(rng.randint(0, 50)) for _ in range(2001)] + [None] * 13
    df = spark.createDataFrame([(v,) for v in values], "x double")
    # A tiny accuracy makes the approximate bracket unreliable; the answer stays exact.
    for accuracy in (10, 100_000):
        assert upper_medians(df, ["x"], accuracy=accuracy).first()["fill_value"] == _brute(values)


def test_impute_keeps_types_and_present_values(spark):
    df = spark.createDataFrame([(1, 2.0), (None, float("nan")), (3, -4.0), (4, None)],
                               "a bigint, b double")
    out = impute(df, fill_values(upper_medians(df, ["a", "b"])))
    assert [f.dataType for f in out.schema] == [f.dataType for f in df.schema]
    assert [tuple(r) for r in out.collect()] == [(1, 2.0), (3, 2.0), (3, -4.0), (4, 2.0)]


def test_approx_median_within_one_percent_of_rank(spark):
    values = [float(i) for i in range(10_000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = approx_upper_medians(df, ["x"]).first()["fill_value"]
    assert abs(got - 5000) <= 100
