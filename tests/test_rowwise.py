"""Row-wise functions on hand-derived cases, missing values included."""

import math

from pyspark.sql import functions as F

from featurekit.functions import (
    clip,
    positive_flag,
    row_mean,
    row_missing_count,
    row_product,
    row_std,
    row_sum,
    safe_divide,
)


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


def test_row_sum_counts_missing_as_zero(spark):
    df = spark.createDataFrame([(1, None, 1), (None, None, None)], "a long, b long, c long")
    assert [r[0] for r in df.select(row_sum(["a", "b", "c"])).collect()] == [2, 0]


def test_ext_source_statistics(spark):
    df = spark.createDataFrame([(0.25, 0.75, None), (0.5, None, None), (None, None, None)], "a double, b double, c double")
    cols = ["a", "b", "c"]
    rows = df.select(row_mean(cols), row_std(cols), row_missing_count(cols), row_product(cols)).collect()
    expected = [(0.5, 0.25, 1, 0.1875), (0.5, 0.0, 2, 0.5), (None, None, 3, 1.0)]
    for got, exp in zip(rows, expected):
        assert all(close(g, e) if isinstance(e, float) or e is None else g == e for g, e in zip(got, exp))


def test_safe_divide_gives_missing_on_zero_or_missing(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 0.0), (0.0, 0.0), (None, 2.0), (1.0, -0.0)], "n double, d double")
    assert [r[0] for r in df.select(safe_divide("n", "d")).collect()] == [0.5, None, None, None, None]


def test_safe_divide_integer_inputs(spark):
    df = spark.createDataFrame([(1, 4), (3, 0)], "n long, d long")
    assert [r[0] for r in df.select(safe_divide("n", "d")).collect()] == [0.25, None]


def test_positive_flag_missing_is_zero(spark):
    df = spark.createDataFrame([(5.0,), (0.0,), (-5.0,), (None,), (float("nan"),), (float("inf"),)], "x double")
    assert [r[0] for r in df.select(positive_flag("x")).collect()] == [1, 0, 0, 0, 0, 1]


def test_clip_keeps_missing_and_missing_bounds_clip_nothing(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (9.0,), (None,)], "x double")
    assert [r[0] for r in df.select(clip("x", 1.0, 3.0)).collect()] == [1.0, 2.0, 3.0, None]
    assert [r[0] for r in df.select(clip("x", None, None)).collect()] == [0.0, 2.0, 9.0, None]


def test_names_with_dots_and_spaces(spark):
    df = spark.createDataFrame([(1, 2)], "`a.b` long, `c d` long")
    assert df.select(row_sum(["a.b", "c d"]).alias("s")).first()["s"] == 3
    assert df.select(F.lit(1)).count() == 1


def test_nan_becomes_missing_in_cleaning(spark):
    from featurekit.operators.cleaning import nan_to_null

    df = spark.createDataFrame([(float("nan"), 1), (float("inf"), 2), (None, 3)], "x double, n long")
    assert [tuple(r) for r in nan_to_null(df).collect()] == [(None, 1), (float("inf"), 2), (None, 3)]
