"""Statistics against brute-force computations on small made-up tables."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurekit.operators import stats


def exact_quantile(values, p):
    v = sorted(x for x in values if x is not None)
    if not v:
        return None
    pos = (len(v) - 1) * p
    k = math.floor(pos)
    frac = pos - k
    if frac == 0 or k + 1 >= len(v):
        return float(v[k])
    return float(v[k] + (v[k + 1] - v[k]) * frac)


def test_hand_quantiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    q = stats.exact_quantiles(df, ["x"], [0.01, 0.5, 0.99])
    assert math.isclose(q["x"][0.01], 1.03)
    assert q["x"][0.5] == 2.5
    assert math.isclose(q["x"][0.99], 3.97)


def test_long_column_median_interpolates(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "x long")
    assert stats.exact_medians(df, ["x"])["x"] == 2.5


def test_all_missing_gives_none(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "x double, y double")
    q = stats.exact_quantiles(df, ["x", "y"], [0.5])
    assert q["x"][0.5] is None and q["y"][0.5] == 1.5


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_match_brute_force_with_ties_and_skew(spark, seed):
    rng = random.Random(seed)
    n = 3000
    # A third of the rows share one hot value; the rest are spread with ties.
    rows = [(5.0 if rng.random() < 0.33 else float(rng.randint(0, 400)), rng.gauss(0, 1), None if rng.random() < 0.2 else rng.random())
            for _ in range(n)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(7)
    probs = [0.0, 0.01, 0.25, 0.5, 0.99, 1.0]
    got = stats.exact_quantiles(df, ["a", "b", "c"], probs, accuracy=100)
    for i, c in enumerate(["a", "b", "c"]):
        col = [r[i] for r in rows]
        for p in probs:
            assert math.isclose(got[c][p], exact_quantile(col, p), rel_tol=1e-12, abs_tol=1e-12), (c, p)


def test_quantiles_agree_with_spark_percentile(spark):
    rng = np.random.default_rng(7)
    vals = rng.lognormal(10, 2, 2000).tolist()
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    ours = stats.exact_quantiles(df, ["x"], [0.01, 0.99])
    ref = df.agg(F.percentile("x", [0.01, 0.99])).first()[0]
    assert math.isclose(ours["x"][0.01], ref[0], rel_tol=1e-12)
    assert math.isclose(ours["x"][0.99], ref[1], rel_tol=1e-12)


def test_modes_break_ties_by_smallest_value(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("a",), (None,)], "c string")
    m = stats.modes_from_counts(stats.category_counts(df, ["c"])).first()
    assert (m["mode"], m["mode_count"]) == ("a", 2)


def test_cardinality_counts_missing_once(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "c string")
    assert stats.cardinality_from_counts(stats.category_counts(df, ["c"])).first()["distinct_values"] == 3


def test_shares_present_only_and_all_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "c string")
    counts = stats.category_counts(df, ["c"])
    allrows = {r["category"]: r["share"] for r in stats.shares(counts, present_only=False).collect()}
    present = {r["category"]: r["share"] for r in stats.shares(counts, present_only=True).collect()}
    assert allrows == {"a": 0.5, "b": 0.25, None: 0.25}
    assert present == {"a": 2 / 3, "b": 1 / 3}


def test_missing_rates(spark):
    df = spark.createDataFrame([(None if i < 3 else 1, None if i < 2 else 1) for i in range(20)], "a long, b long")
    rates = {r["column_name"]: r["missing_rate"] for r in stats.missing_rates(df, ["a", "b"]).collect()}
    assert rates == {"a": 0.15, "b": 0.1}


def test_results_survive_repartitioning(spark):
    rows = [(float(i % 17), str(i % 5)) for i in range(500)]
    a = spark.createDataFrame(rows, "x double, c string")
    b = a.repartition(13)
    assert stats.exact_medians(a, ["x"]) == stats.exact_medians(b, ["x"])
    ca = sorted(map(tuple, stats.category_counts(a, ["c"]).collect()))
    cb = sorted(map(tuple, stats.category_counts(b, ["c"]).collect()))
    assert ca == cb


def test_quantiles_of_columns_with_few_values(spark):
    # One value only, a median between two values, mostly one value, and both zeros.
    rows = [(3.0, float(i % 2), float(i % 50 == 0), -0.0 if i % 2 else 0.0) for i in range(1000)]
    got = stats.exact_quantiles(spark.createDataFrame(rows, "a double, b double, c double, d double"), list("abcd"), [0.25, 0.5, 0.985], accuracy=100)
    for i, c in enumerate("abcd"):
        expected = np.quantile([r[i] for r in rows], [0.25, 0.5, 0.985]).tolist()
        assert list(got[c].values()) == pytest.approx(expected, abs=1e-12)
    assert str(got["d"][0.5]) == "0.0"


def test_values_settled_by_counts_make_no_rows(spark, monkeypatch):
    def no_rows(*args):
        raise AssertionError("values were put into rows of their own")

    monkeypatch.setattr(stats.F, "inline", no_rows)
    flags = spark.range(1000).select((F.col("id") % 10 == 0).cast("long").alias("flag"))
    assert stats.exact_medians(flags, ["flag"], accuracy=100) == {"flag": 0.0}


def test_quantiles_with_many_ties_match_sorting(spark):
    rng = random.Random(11)
    rows = [(float(rng.randint(0, 50)), rng.random()) for _ in range(2000)]
    got = stats.exact_quantiles(spark.createDataFrame(rows, "a double, b double"), ["a", "b"], [0.0, 0.01, 0.5, 1.0], accuracy=50)
    for i, c in enumerate("ab"):
        values = sorted(r[i] for r in rows)
        for p, found in got[c].items():
            k, frac = divmod(p * (len(values) - 1), 1)
            after = values[min(int(k) + 1, len(values) - 1)]
            assert found == pytest.approx(values[int(k)] + (after - values[int(k)]) * frac)


from hypothesis import given, settings
from hypothesis import strategies as st


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=60),
       st.sampled_from([0.0, 0.01, 0.3, 0.5, 0.99, 1.0]))
def test_exact_quantile_property(spark, values, p):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = stats.exact_quantiles(df, ["x"], [p], accuracy=20)["x"][p]
    exp = exact_quantile(values, p)
    assert (got is None and exp is None) or math.isclose(got, exp, rel_tol=1e-12, abs_tol=1e-9)


def test_per_column_probabilities(spark):
    df = spark.createDataFrame([(float(i), float(-i)) for i in range(11)], "a double, b double")
    q = stats.exact_quantiles(df, ["a", "b"], {"a": [0.5], "b": [0.1, 0.9]})
    assert q == {"a": {0.5: 5.0}, "b": {0.1: -9.0, 0.9: -1.0}}
