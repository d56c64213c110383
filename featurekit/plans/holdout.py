"""Applying training state to the holdout, and comparing the two tables.

Training state is fitted once on the cleaned training table; the holdout is
then transformed by projections with that state, so both matrices share one
scale and one schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.functions import col
from featurekit.operators import stats
from featurekit.operators.cleaning import pack_list, sentinels_to_null
from featurekit.operators.encoding import BINARY, binary_code, check_modes, fill_modes, fit_modes
from featurekit.plans.common import (
    HOLDOUT,
    TRAIN,
    applications,
    cleaned_applications,
    numeric_features,
    text_columns,
)
from featurekit.plans.derived import clip_columns, fill_numeric, fit_clip_bounds
from featurekit.plans.encoders import _long, fit_table_categories, one_hot_items
from featurekit.plans.sqltext import NUMERIC_FEATURES, SENTINEL_REPLACE, TEXT_COLS, cleaned_cte, per_column
from featurekit.presets import CLIP_COLS, DOCUMENT_FLAG_COLS, ID_COL, LOAN_SPEC
from featurekit.session import materialize


def clip_holdout_with_training_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout money columns clipped to the exact 1% / 99% bounds of the training table."""
    bounds = fit_clip_bounds(materialize(cleaned_applications(spark, base_dir, TRAIN).select(*CLIP_COLS)))
    hold = cleaned_applications(spark, base_dir, HOLDOUT)
    return clip_columns(hold.select(ID_COL, *CLIP_COLS), bounds)


def _clip_train_sql() -> str:
    def one(c):
        lo = f"(SELECT quantile_cont({c}, 0.01) FROM t)"
        hi = f"(SELECT quantile_cont({c}, 0.99) FROM t)"
        return f"CASE WHEN {c} < {lo} THEN {lo} WHEN {c} > {hi} THEN {hi} ELSE {c} END AS {c}"

    return (
        f"WITH {cleaned_cte('loan_applications', 't')}, {cleaned_cte('holdout_applications', 'h')}\n"
        f"SELECT sk_id_curr, {', '.join(one(c) for c in CLIP_COLS)} FROM h"
    )


CLIP_HOLDOUT_WITH_TRAINING_BOUNDS_SQL = _clip_train_sql()


def impute_holdout_with_training_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout gaps filled with the training medians (numeric) and modes (text)."""
    train = materialize(cleaned_applications(spark, base_dir, TRAIN))
    num = numeric_features(train)
    txt = text_columns(train)
    medians = stats.exact_medians(train, num)
    modes, _, _ = fit_modes(train, txt)
    check_modes(modes, txt)
    hold = cleaned_applications(spark, base_dir, HOLDOUT)
    num_h = [c for c in num if c in hold.columns]
    filled = fill_modes(fill_numeric(hold.select(ID_COL, *num_h, *txt), {c: medians[c] for c in num_h}), modes)
    return pack_list(filled, DOCUMENT_FLAG_COLS, "flag_documents")


def _impute_train_sql() -> str:
    nums = ", ".join(
        f"coalesce(CAST({c} AS DOUBLE), (SELECT median(CAST({c} AS DOUBLE)) FROM t)) AS {c}"
        for c in NUMERIC_FEATURES
        if c not in DOCUMENT_FLAG_COLS
    )
    docs = ", ".join(
        f"coalesce(CAST({c} AS DOUBLE), (SELECT median(CAST({c} AS DOUBLE)) FROM t))" for c in DOCUMENT_FLAG_COLS
    )
    txt = ", ".join(
        f"coalesce({c}, (SELECT {c} FROM t WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)) AS {c}"
        for c in TEXT_COLS
    )
    return (
        f"WITH {cleaned_cte('loan_applications', 't')}, {cleaned_cte('holdout_applications', 'h')}\n"
        f"SELECT sk_id_curr, {nums}, [{docs}] AS flag_documents, {txt} FROM h"
    )


IMPUTE_HOLDOUT_WITH_TRAINING_STATE_SQL = _impute_train_sql()


def _holdout_with_training_modes(spark: SparkSession, base_dir: str):
    _, st = fit_table_categories(spark, base_dir, TRAIN)
    hold = fill_modes(cleaned_applications(spark, base_dir, HOLDOUT), st.modes)
    return hold, st


def binary_encode_holdout_with_training_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout two-level columns coded with the training labels; unseen values give missing."""
    hold, st = _holdout_with_training_modes(spark, base_dir)
    items = [
        F.struct(F.lit(c).alias("column_name"), binary_code(c, st.levels[c]).alias("code"))
        for c in st.columns_with(BINARY)
    ]
    return _long(hold, items, "sk_id_curr bigint, column_name string, code bigint", spark)


def one_hot_holdout_with_training_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout indicators for the training one-hot levels; unseen values are all zeros."""
    hold, st = _holdout_with_training_modes(spark, base_dir)
    return _long(
        hold, one_hot_items(st), "sk_id_curr bigint, column_name string, level string, indicator bigint", spark
    )


def holdout_unseen_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present holdout values that no training row holds in the same column.

    Both sides are count tables (one row per column and value), so the anti join
    carries no hot keys.
    """
    train = sentinels_to_null(applications(spark, base_dir, TRAIN), LOAN_SPEC.sentinels)
    hold = sentinels_to_null(applications(spark, base_dir, HOLDOUT), LOAN_SPEC.sentinels)
    cols = text_columns(hold)
    seen = stats.category_counts(train, cols).where(F.col("category").isNotNull()).select("column_name", "category")
    counts = stats.category_counts(hold, cols).where(F.col("category").isNotNull())
    return counts.join(seen, ["column_name", "category"], "left_anti").select(
        "column_name", "category", F.col("row_count").alias("holdout_rows")
    )


HOLDOUT_UNSEEN_LEVELS_SQL = f"""
WITH t AS (SELECT * {SENTINEL_REPLACE} FROM loan_applications),
h AS (SELECT * {SENTINEL_REPLACE} FROM holdout_applications)
{per_column(TEXT_COLS, "SELECT '{c}' AS column_name, {c} AS category, count(*) AS holdout_rows FROM h WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM t WHERE {c} IS NOT NULL) GROUP BY {c}")}
"""


def category_drift_train_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of every text value (missing included) in training and holdout, and the change."""
    train = cleaned_applications(spark, base_dir, TRAIN)
    hold = cleaned_applications(spark, base_dir, HOLDOUT)
    cols = text_columns(hold)
    ts = stats.shares(stats.category_counts(train, cols), present_only=False).select(
        "column_name", F.col("category").alias("t_cat"), F.col("share").alias("train_share")
    )
    hs = stats.shares(stats.category_counts(hold, cols), present_only=False).select(
        F.col("column_name").alias("h_col"), F.col("category").alias("h_cat"), F.col("share").alias("holdout_share")
    )
    cond = (ts["column_name"] == hs["h_col"]) & ts["t_cat"].eqNullSafe(hs["h_cat"])
    j = ts.join(hs, cond, "full_outer")
    tr = F.coalesce(F.col("train_share"), F.lit(0.0))
    ho = F.coalesce(F.col("holdout_share"), F.lit(0.0))
    return j.select(
        F.coalesce(F.col("column_name"), F.col("h_col")).alias("column_name"),
        F.when(F.col("column_name").isNotNull(), F.col("t_cat")).otherwise(F.col("h_cat")).alias("category"),
        tr.alias("train_share"),
        ho.alias("holdout_share"),
        (ho - tr).alias("share_diff"),
    )


CATEGORY_DRIFT_TRAIN_HOLDOUT_SQL = f"""
WITH {cleaned_cte('loan_applications', 't')}, {cleaned_cte('holdout_applications', 'h')},
ts AS ({per_column(TEXT_COLS, "SELECT '{c}' AS column_name, {c} AS category, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM t) AS s FROM t GROUP BY {c}")}),
hs AS ({per_column(TEXT_COLS, "SELECT '{c}' AS column_name, {c} AS category, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM h) AS s FROM h GROUP BY {c}")})
SELECT coalesce(ts.column_name, hs.column_name) AS column_name,
       CASE WHEN ts.column_name IS NOT NULL THEN ts.category ELSE hs.category END AS category,
       coalesce(ts.s, 0) AS train_share, coalesce(hs.s, 0) AS holdout_share,
       coalesce(hs.s, 0) - coalesce(ts.s, 0) AS share_diff
FROM ts FULL OUTER JOIN hs ON ts.column_name = hs.column_name AND ts.category IS NOT DISTINCT FROM hs.category
"""


def medians_and_missing_rates(df: DataFrame, cols) -> tuple[dict, dict]:
    """Exact medians and missing rates; the row count rides in the median sketch pass."""
    present: dict = {}
    rows: list = []
    med = stats.exact_medians(df, cols, counts_out=present, extra_aggs=[F.count(F.lit(1))], extra_out=rows)
    if not rows:
        rates = {r["column_name"]: r["missing_rate"] for r in stats.missing_rates(df, cols).collect()}
        return med, rates
    n = rows[0]
    return med, {c: ((n - present[c]) / n if n else None) for c in cols}


def numeric_drift_train_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and missing rate of every numeric feature in training and holdout."""
    train = materialize(cleaned_applications(spark, base_dir, TRAIN))
    hold = materialize(cleaned_applications(spark, base_dir, HOLDOUT))
    cols = [c for c in numeric_features(hold) if c in train.columns]
    tm, tr = medians_and_missing_rates(train, cols)
    hm, hr = medians_and_missing_rates(hold, cols)
    rows = [(c, tm[c], hm[c], tr[c], hr[c]) for c in cols]
    return spark.createDataFrame(
        rows,
        "column_name string, train_median double, holdout_median double, train_missing_rate double, "
        "holdout_missing_rate double",
    )


NUMERIC_DRIFT_TRAIN_HOLDOUT_SQL = f"""
WITH {cleaned_cte('loan_applications', 't')}, {cleaned_cte('holdout_applications', 'h')}
{per_column(NUMERIC_FEATURES,
  "SELECT '{c}' AS column_name, (SELECT median(CAST({c} AS DOUBLE)) FROM t) AS train_median, "
  "(SELECT median(CAST({c} AS DOUBLE)) FROM h) AS holdout_median, "
  "(SELECT CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / count(*) FROM t) AS train_missing_rate, "
  "(SELECT CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / count(*) FROM h) AS holdout_missing_rate")}
"""


def _holdout_encoder_sqls() -> dict[str, str]:
    from featurekit.plans.sqltext import filled_cte, levels

    head = (
        f"WITH {cleaned_cte('loan_applications', 'c')}, {filled_cte('c', 'f', 'c')}, "
        f"{cleaned_cte('holdout_applications', 'hc')}, {filled_cte('hc', 'h', 'c')}"
    )
    binary = per_column(
        TEXT_COLS,
        "SELECT sk_id_curr, '{c}' AS column_name, CAST(CASE WHEN {c} = (SELECT min({c}) FROM f) THEN 0 "
        "WHEN {c} = (SELECT max({c}) FROM f) THEN 1 END AS BIGINT) AS code FROM h WHERE " + levels("{c}") + " = 2",
    )
    one_hot = per_column(
        TEXT_COLS,
        "SELECT h.sk_id_curr, '{c}' AS column_name, l.level, CAST(coalesce(h.{c} = l.level, false) AS BIGINT) AS indicator "
        "FROM h, (SELECT DISTINCT {c} AS level FROM f) l WHERE " + levels("{c}") + " BETWEEN 3 AND 5",
    )
    return {"binary": f"{head}\n{binary}", "one_hot": f"{head}\n{one_hot}"}


_HOLDOUT_SQLS = _holdout_encoder_sqls()
BINARY_ENCODE_HOLDOUT_WITH_TRAINING_LABELS_SQL = _HOLDOUT_SQLS["binary"]
ONE_HOT_HOLDOUT_WITH_TRAINING_LEVELS_SQL = _HOLDOUT_SQLS["one_hot"]
