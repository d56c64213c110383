"""Plan shape: built-in expressions only, no single-task windows, and fits whose
job count does not grow with the table's width."""

import re

import pytest

from featurekit.operators import stats
from featurekit.operators.encoding import fit_categories
from featurekit.plans import encoders, history


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_scan_reads_only_needed_columns(spark, small_dir):
    text = history.payment_flag_counts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ingested_at" not in text and "sk_id_prev" not in text
    assert "IsNotNull(sk_id_curr)" in text


_GROUPS = iter(range(1_000_000))


def jobs_during(spark, action) -> int:
    sc = spark.sparkContext
    tracker = sc.statusTracker()
    group = f"count-{next(_GROUPS)}"
    sc.setJobGroup(group, "counting jobs")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(tracker.getJobIdsForGroup(group))


def wide_table(spark, width: int):
    cols = ", ".join(f"c{i} string, x{i} double" for i in range(width))
    rows = [tuple(v for i in range(width) for v in (f"l{(r + i) % 7}", float((r * (i + 1)) % 13))) for r in range(200)]
    return spark.createDataFrame(rows, cols)


def test_fit_job_count_independent_of_width(spark):
    # A size-checked collect may take a few incremental jobs (one per partition
    # batch); what must not happen is one pass per column.
    narrow, wide = wide_table(spark, 2), wide_table(spark, 24)
    n_cat = [jobs_during(spark, lambda d=d: fit_categories(d, [c for c in d.columns if c.startswith("c")])) for d in (narrow, wide)]
    n_q = [jobs_during(spark, lambda d=d: stats.exact_quantiles(d, [c for c in d.columns if c.startswith("x")], [0.01, 0.5, 0.99])) for d in (narrow, wide)]
    assert n_cat[1] <= n_cat[0] + 2
    assert n_q[1] <= n_q[0] + 2
