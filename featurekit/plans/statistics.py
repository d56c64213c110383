"""Column-statistics reports over the application tables.

Exact statistics use one long count table (text columns) or one wide aggregate
plus one bracketed selection pass (quantiles); approximate ones use a single
sketch pass and suit tables too large for exact counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.functions import col
from featurekit.operators import stats
from featurekit.operators.cleaning import column_kind, dedup_rows, sentinels_to_null
from featurekit.operators.relational import bureau_overdue, payment_counts
from featurekit.operators.separation import label_separation
from featurekit.plans.common import (
    BUREAU,
    PAYMENTS,
    TRAIN,
    applications,
    cleaned_applications,
    long_frame,
    numeric_features,
    text_columns,
)
from featurekit.plans.derived import ext_source_columns, ratio_columns
from featurekit.plans.sqltext import (
    NUMERIC_FEATURES,
    TEXT_COLS,
    TRAIN_COLS,
    cleaned_cte,
    dedup_cte,
    per_column,
)
from featurekit.presets import CLIP_COLS, ID_COL, LABEL_COL, LOAN_SPEC
from featurekit.session import materialize
from featurekit.sources.tables import read_table

CLIP_PROBS = (LOAN_SPEC.clip_lower, LOAN_SPEC.clip_upper)


def column_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every training column with its position and kind, from the schema alone."""
    df = applications(spark, base_dir, TRAIN)
    rows = [(f.name, i + 1, column_kind(f.dataType)) for i, f in enumerate(df.schema.fields)]
    return long_frame(spark, rows, "column_name string, position bigint, kind string")


def missing_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing share of every feature column of the cleaned training table and its indicator choice."""
    df = cleaned_applications(spark, base_dir)
    cols = [c for c in df.columns if c not in (ID_COL, LABEL_COL)]
    return stats.missing_rates(df, cols).select(
        "column_name",
        "missing_rate",
        (F.col("missing_rate") >= F.lit(LOAN_SPEC.missing_threshold)).alias("needs_indicator"),
    )


MISSING_RATES_SQL = f"""
WITH {cleaned_cte()}
{per_column([c for c in TRAIN_COLS if c not in (ID_COL, LABEL_COL)],
  "SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / count(*) AS missing_rate, "
  "CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / count(*) >= 0.15 AS needs_indicator FROM c")}
"""


def quantile_frame(spark: SparkSession, q: dict, lo: float, hi: float) -> DataFrame:
    rows = [(c, q[c][lo], q[c][hi]) for c in q]
    return long_frame(spark, rows, "column_name string, lower_bound double, upper_bound double")


def amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact 1% and 99% quantiles of the four money columns (the winsorizing bounds)."""
    df = materialize(dedup_rows(applications(spark, base_dir, TRAIN)).select(*CLIP_COLS))
    q = stats.exact_quantiles(df, CLIP_COLS, CLIP_PROBS)
    return quantile_frame(spark, q, *CLIP_PROBS)


AMOUNT_QUANTILES_SQL = f"""
WITH {dedup_cte()}
{per_column(CLIP_COLS, "SELECT '{c}' AS column_name, quantile_cont({c}, 0.01) AS lower_bound, "
                        "quantile_cont({c}, 0.99) AS upper_bound FROM c")}
"""


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 1% and 99% quantiles of the money columns, one sketch pass."""
    df = dedup_rows(applications(spark, base_dir, TRAIN))
    q = stats.approx_quantiles(df, CLIP_COLS, CLIP_PROBS)
    return quantile_frame(spark, q, *CLIP_PROBS)


def numeric_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median and present count of every numeric feature of the cleaned training table."""
    df = cleaned_applications(spark, base_dir)
    cols = numeric_features(df)
    counts: dict = {}
    med = stats.exact_medians(materialize(df.select(*[col(c) for c in cols])), cols, counts_out=counts)
    return long_frame(
        spark, [(c, med[c], counts[c]) for c in cols], "column_name string, median double, present_count bigint"
    )


NUMERIC_MEDIANS_SQL = f"""
WITH {cleaned_cte()}
{per_column(NUMERIC_FEATURES, "SELECT '{c}' AS column_name, median(CAST({c} AS DOUBLE)) AS median, "
                               "count({c}) AS present_count FROM c")}
"""


def approx_numeric_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate medians of the numeric features, one sketch pass."""
    df = cleaned_applications(spark, base_dir)
    cols = numeric_features(df)
    q = stats.approx_quantiles(df, cols, [0.5])
    return long_frame(spark, [(c, q[c][0.5]) for c in cols], "column_name string, median_estimate double")


def categorical_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most frequent value of every text column; ties go to the smallest."""
    df = cleaned_applications(spark, base_dir)
    cols = text_columns(df)
    modes = stats.modes_from_counts(stats.category_counts(df, cols))
    names = stats.column_names_frame(spark, cols)
    return names.join(F.broadcast(modes), "column_name", "left").select(
        "column_name", "mode", F.coalesce(F.col("mode_count"), F.lit(0)).cast("long").alias("mode_count")
    )


CATEGORICAL_MODES_SQL = f"""
WITH {cleaned_cte()}
{per_column(TEXT_COLS,
  "SELECT '{c}' AS column_name, (SELECT {c} FROM c WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS mode, "
  "coalesce((SELECT count(*) FROM c WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1), 0) AS mode_count")}
"""


def category_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct values per text column, missing counted as one value."""
    df = cleaned_applications(spark, base_dir)
    return stats.cardinality_from_counts(stats.category_counts(df, text_columns(df))).select(
        "column_name", F.col("distinct_values").cast("long")
    )


CATEGORY_CARDINALITY_SQL = f"""
WITH {cleaned_cte()}
{per_column(TEXT_COLS, "SELECT '{c}' AS column_name, count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM c")}
"""


def approx_category_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct present values per text column (1% standard error)."""
    df = applications(spark, base_dir, TRAIN)
    cols = text_columns(df)
    row = df.agg(*[F.approx_count_distinct(col(c), 0.01).alias(f"e{i}") for i, c in enumerate(cols)])
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"e{i}").cast("double").alias("estimated_distinct"))
                    for i, c in enumerate(cols)
                ]
            )
        )
    )


def category_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per value of every text column of the table as given, with the row total."""
    df = applications(spark, base_dir, TRAIN)
    s = stats.shares(stats.category_counts(df, text_columns(df)), present_only=False)
    return s.select("column_name", "category", "row_count", F.col("total").cast("long").alias("total_rows"))


CATEGORY_VALUE_COUNTS_SQL = f"""
WITH c AS (SELECT * FROM loan_applications), n AS (SELECT count(*) AS total_rows FROM c)
{per_column(TEXT_COLS, "SELECT '{c}' AS column_name, {c} AS category, count(*) AS row_count, (SELECT total_rows FROM n) AS total_rows FROM c GROUP BY {c}")}
"""


def category_shares_present(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each present value among the present values of its text column."""
    df = cleaned_applications(spark, base_dir)
    s = stats.shares(stats.category_counts(df, text_columns(df)), present_only=True)
    return s.select("column_name", "category", "share")


CATEGORY_SHARES_PRESENT_SQL = f"""
WITH {cleaned_cte()}
{per_column(TEXT_COLS, "SELECT '{c}' AS column_name, {c} AS category, CAST(count(*) AS DOUBLE) / (SELECT count({c}) FROM c) AS share FROM c WHERE {c} IS NOT NULL GROUP BY {c}")}
"""


def target_rate_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applications and label rate per text column and value, missing as its own value."""
    df = cleaned_applications(spark, base_dir)
    long = stats.unpivot_text(df, text_columns(df), ids=[LABEL_COL])
    return long.groupBy("column_name", "category").agg(
        F.count(F.lit(1)).alias("applications"), F.avg(F.col(LABEL_COL).cast("double")).alias("target_rate")
    )


TARGET_RATE_BY_CATEGORY_SQL = f"""
WITH {cleaned_cte()}
{per_column(TEXT_COLS, "SELECT '{c}' AS column_name, {c} AS category, count(*) AS applications, avg(CAST(target AS DOUBLE)) AS target_rate FROM c GROUP BY {c}")}
"""


def level_shares(df: DataFrame, cols: list[str], report_at: float, tracked: int = 10_000) -> DataFrame:
    """Estimated share of rows of each value that holds at least ``report_at`` of them, per column, in one pass.

    A frequent-items sketch of ``tracked`` values per column never lets go of a
    frequent one. Its counts are off by at most 3.5 / ``tracked`` of the rows.
    """
    most = int(1 / report_at) + 2  # missing values may take one of the places
    found = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.call_function("approx_top_k", col(c), F.lit(most), F.lit(tracked)).alias(f"top_{i}") for i, c in enumerate(cols)],
    )
    tops = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"top_{i}").alias("top")) for i, c in enumerate(cols)])
    items = found.select("rows", F.inline(tops)).select("rows", "column_name", F.inline("top"))
    shares = items.where("item is not null").select("column_name", F.col("item").alias("category"), (F.col("count") / F.col("rows")).alias("estimated_share"))
    return shares.where(F.col("estimated_share") >= report_at)


def approx_level_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Levels that hold at least about 1.5% of the labelled applications, per text column, without an exact count."""
    df = applications(spark, base_dir, TRAIN)
    return level_shares(df, text_columns(df), report_at=0.015)


def feature_label_separation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each number known about distinct applications separates repayment difficulty from the rest, alone.

    Besides the numeric columns: external-score statistics, ratios, and history
    counts, which are missing for applicants without payment or bureau rows.
    """
    df = sentinels_to_null(dedup_rows(applications(spark, base_dir, TRAIN)), LOAN_SPEC.sentinels)
    known = df.select("*", *ext_source_columns(), *ratio_columns(df))
    for side in (payment_counts(read_table(spark, base_dir, PAYMENTS)), bureau_overdue(read_table(spark, base_dir, BUREAU))):
        known = known.join(side, ID_COL, "left")
    return label_separation(known, numeric_features(known), LABEL_COL)


COLUMN_KINDS_SQL = """
SELECT column_name, CAST(ordinal_position AS BIGINT) AS position,
       CASE WHEN data_type IN ('VARCHAR', 'BOOLEAN') THEN 'categorical'
            WHEN data_type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT', 'HUGEINT', 'DOUBLE', 'FLOAT', 'REAL')
                 OR data_type LIKE 'DECIMAL%' THEN 'numeric'
            ELSE 'other' END AS kind
FROM information_schema.columns WHERE table_name = 'loan_applications'
"""
