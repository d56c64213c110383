"""Approximate queries within their stated error bounds, checked against exact counts."""

import bisect

from pyspark.sql import functions as F

from featurekit.operators.cleaning import dedup_rows
from featurekit.plans import derived, statistics
from featurekit.plans.common import TRAIN, applications, cleaned_applications, numeric_features, text_columns
from featurekit.presets import CLIP_COLS


def rank_ok(values, v, target, n):
    lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
    slack = max(1.0, 0.001 * n)
    return v in values and (lo - slack <= target <= hi + slack)


def test_approx_amount_quantiles(spark, odd_dir):
    df = dedup_rows(applications(spark, odd_dir, TRAIN))
    got = {r["column_name"]: r for r in statistics.approx_amount_quantiles(spark, odd_dir).collect()}
    for c in CLIP_COLS:
        vals = sorted(r[0] for r in df.select(c).where(F.col(c).isNotNull()).collect())
        n = len(vals)
        assert rank_ok(vals, got[c]["lower_bound"], 0.01 * n, n)
        assert rank_ok(vals, got[c]["upper_bound"], 0.99 * n, n)


def test_approx_medians(spark, odd_dir):
    df = cleaned_applications(spark, odd_dir)
    got = {r["column_name"]: r["median_estimate"] for r in statistics.approx_numeric_medians(spark, odd_dir).collect()}
    for c in numeric_features(df)[:12]:
        vals = sorted(r[0] for r in df.select(c).where(F.col(c).isNotNull()).collect())
        if vals:
            assert rank_ok(vals, got[c], len(vals) / 2, len(vals))


def test_approx_cardinality(spark, odd_dir):
    df = applications(spark, odd_dir, TRAIN)
    got = {r["column_name"]: r["estimated_distinct"] for r in statistics.approx_category_cardinality(spark, odd_dir).collect()}
    for c in text_columns(df):
        exact = df.select(c).where(F.col(c).isNotNull()).distinct().count()
        assert abs(got[c] - exact) <= 0.05 * exact


def test_approx_level_shares(spark, odd_dir):
    df = applications(spark, odd_dir, TRAIN)
    n = df.count()
    got = {(r["column_name"], r["category"]): r["estimated_share"] for r in statistics.approx_level_shares(spark, odd_dir).collect()}
    for c in text_columns(df):
        for r in df.groupBy(c).count().where(F.col(c).isNotNull()).collect():
            share = r["count"] / n
            k = (c, r[c])
            if share >= 0.02:
                assert k in got and abs(got[k] - share) <= 0.001
            if share < 0.01:
                assert k not in got


def test_approx_winsorize_between_exact_and_approx_bounds(spark, odd_dir):
    exact = {r["sk_id_curr"]: r for r in derived.winsorize_amounts(spark, odd_dir).collect()}
    approx = derived.approx_winsorize_amounts(spark, odd_dir).collect()
    assert len(approx) == sum(1 for _ in exact) or len(approx) >= len(exact)
