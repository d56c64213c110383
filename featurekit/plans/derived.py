"""Per-application derived features: row statistics, ratios, clipping, imputation
and missing indicators, each fitted on the table it transforms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.functions import clip, col, row_mean, row_missing_count, row_product, row_std, safe_divide
from featurekit.operators import stats
from featurekit.operators.cleaning import dedup_rows
from featurekit.operators.encoding import check_modes, fill_modes, fit_modes
from featurekit.plans.common import TRAIN, applications, cleaned_applications, numeric_features, text_columns
from featurekit.plans.sqltext import NUMERIC_FEATURES, TEXT_COLS, TRAIN_COLS, cleaned_cte, dedup_cte
from featurekit.presets import CLIP_COLS, EXT_SOURCE_COLS, ID_COL, LABEL_COL, LOAN_SPEC, RATIOS
from featurekit.session import materialize

CLIP_PROBS = (LOAN_SPEC.clip_lower, LOAN_SPEC.clip_upper)


def ext_source_columns(cols=EXT_SOURCE_COLS) -> list:
    """Mean, population deviation, missing count and product of the external scores."""
    return [
        row_mean(cols).alias("ext_source_mean"),
        row_std(cols).alias("ext_source_std"),
        row_missing_count(cols).cast("long").alias("ext_source_n_missing"),
        row_product(cols).alias("ext_source_product"),
    ]


def ratio_columns(df: DataFrame, ratios=None) -> list:
    """The affordability ratios whose inputs the table has (others are skipped)."""
    ratios = RATIOS if ratios is None else ratios
    have = set(df.columns)
    return [safe_divide(n, d).alias(name) for name, (n, d) in ratios.items() if n in have and d in have]


def ext_source_row_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct application: statistics of the three external scores."""
    df = dedup_rows(applications(spark, base_dir, TRAIN))
    return df.select(ID_COL, *ext_source_columns())


EXT_SOURCE_ROW_STATISTICS_SQL = f"""
WITH {dedup_cte()},
s AS (SELECT sk_id_curr, ext_source_1 AS a, ext_source_2 AS b, ext_source_3 AS x,
             (CASE WHEN ext_source_1 IS NULL THEN 0 ELSE 1 END + CASE WHEN ext_source_2 IS NULL THEN 0 ELSE 1 END
              + CASE WHEN ext_source_3 IS NULL THEN 0 ELSE 1 END) AS n
      FROM c),
m AS (SELECT *, (coalesce(a, 0) + coalesce(b, 0) + coalesce(x, 0)) / nullif(CAST(n AS DOUBLE), 0) AS mean FROM s)
SELECT sk_id_curr, mean AS ext_source_mean,
       sqrt((coalesce((a - mean) * (a - mean), 0) + coalesce((b - mean) * (b - mean), 0)
             + coalesce((x - mean) * (x - mean), 0)) / nullif(CAST(n AS DOUBLE), 0)) AS ext_source_std,
       CAST(3 - n AS BIGINT) AS ext_source_n_missing,
       coalesce(a, 1.0) * coalesce(b, 1.0) * coalesce(x, 1.0) AS ext_source_product
FROM m
"""


def application_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cleaned application: the six ratios, missing on a zero denominator."""
    df = cleaned_applications(spark, base_dir)
    return df.select(ID_COL, *ratio_columns(df))


APPLICATION_RATIOS_SQL = f"""
WITH {cleaned_cte()}
SELECT sk_id_curr,
{", ".join(f"CAST({n} AS DOUBLE) / nullif(CAST({d} AS DOUBLE), 0) AS {name}" for name, (n, d) in RATIOS.items())}
FROM c
"""


def clip_columns(df: DataFrame, bounds: dict[str, tuple]) -> DataFrame:
    """Clip the named columns to their bounds, in place."""
    return df.select(
        *[clip(c, *bounds[c]).alias(c) if c in bounds else col(c) for c in df.columns]
    )


def fit_clip_bounds(df: DataFrame, cols=CLIP_COLS, probs=CLIP_PROBS) -> dict[str, tuple]:
    """Exact lower and upper quantile bounds for the columns the table has."""
    cols = [c for c in cols if c in df.columns]
    q = stats.exact_quantiles(df, cols, probs)
    return {c: (q[c][probs[0]], q[c][probs[1]]) for c in cols}


def winsorize_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The money columns of each distinct application clipped to their own 1% / 99% quantiles."""
    df = materialize(dedup_rows(applications(spark, base_dir, TRAIN)).select(ID_COL, *CLIP_COLS))
    bounds = fit_clip_bounds(df)
    return clip_columns(df, bounds)


def _clip_sql(cte: str, source: str) -> str:
    def one(c):
        lo = f"(SELECT quantile_cont({c}, 0.01) FROM b)"
        hi = f"(SELECT quantile_cont({c}, 0.99) FROM b)"
        return f"CASE WHEN {c} < {lo} THEN {lo} WHEN {c} > {hi} THEN {hi} ELSE {c} END AS {c}"

    return f"WITH {cte}\nSELECT sk_id_curr, {', '.join(one(c) for c in CLIP_COLS)} FROM {source}"


WINSORIZE_AMOUNTS_SQL = _clip_sql(dedup_cte(name="b"), "b")


def fill_numeric(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Cast the numeric columns to double and fill their gaps with the medians."""
    return df.select(
        *[
            (F.coalesce(col(c).cast("double"), F.lit(medians[c])) if medians[c] is not None else col(c).cast("double")).alias(c)
            if c in medians
            else col(c)
            for c in df.columns
        ]
    )


def impute_numeric_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every numeric feature of the cleaned table as double with gaps filled by its exact median."""
    df = cleaned_applications(spark, base_dir)
    cols = numeric_features(df)
    df = materialize(df.select(ID_COL, *cols))
    med = stats.exact_medians(df, cols)
    return fill_numeric(df, med)


IMPUTE_NUMERIC_MEDIANS_SQL = f"""
WITH {cleaned_cte()}
SELECT sk_id_curr,
{", ".join(f"coalesce(CAST({c} AS DOUBLE), (SELECT median(CAST({c} AS DOUBLE)) FROM c)) AS {c}" for c in NUMERIC_FEATURES)}
FROM c
"""


def impute_categorical_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text column of the cleaned table with gaps filled by its mode (an empty column fails)."""
    df = cleaned_applications(spark, base_dir)
    cols = text_columns(df)
    modes, _, _ = fit_modes(df, cols)
    check_modes(modes, cols)
    return fill_modes(df.select(ID_COL, *cols), modes)


def _mode_expr(c: str, source: str = "c") -> str:
    return f"(SELECT {c} FROM {source} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"


IMPUTE_CATEGORICAL_MODES_SQL = f"""
WITH {cleaned_cte()}
SELECT sk_id_curr, {", ".join(f"coalesce({c}, {_mode_expr(c)}) AS {c}" for c in TEXT_COLS)}
FROM c
"""


def indicator_choice(df: DataFrame, cols, threshold: float) -> list[str]:
    """Columns whose missing share is at least ``threshold``, in column order."""
    rates = {r["column_name"]: r["missing_rate"] for r in stats.missing_rates(df, cols).collect()}
    return [c for c in cols if rates[c] is not None and rates[c] >= threshold]


def add_missing_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long table of 0/1 missing indicators for the feature columns that earn one."""
    df = cleaned_applications(spark, base_dir)
    cols = [c for c in df.columns if c not in (ID_COL, LABEL_COL)]
    chosen = indicator_choice(df, cols, LOAN_SPEC.missing_threshold)
    suffix = LOAN_SPEC.indicator_suffix
    if not chosen:
        return spark.createDataFrame(
            [], "sk_id_curr bigint, column_name string, indicator_name string, indicator bigint"
        )
    return df.select(
        ID_COL,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(c + suffix).alias("indicator_name"),
                        col(c).isNull().cast("long").alias("indicator"),
                    )
                    for c in chosen
                ]
            )
        ),
    )


ADD_MISSING_INDICATORS_SQL = f"""
WITH {cleaned_cte()}
{chr(10).join(
    ("UNION ALL " if i else "") +
    f"SELECT sk_id_curr, '{c}' AS column_name, '{c}_missing_indicator' AS indicator_name, "
    f"CAST({c} IS NULL AS BIGINT) AS indicator FROM c "
    f"WHERE (SELECT CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / count(*) FROM c) >= 0.15"
    for i, c in enumerate([c for c in TRAIN_COLS if c not in (ID_COL, LABEL_COL)])
)}
"""


def approx_winsorize_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The money columns clipped to approximate 1% / 99% bounds (one sketch pass for the bounds)."""
    df = dedup_rows(applications(spark, base_dir, TRAIN))
    q = stats.approx_quantiles(df, CLIP_COLS, CLIP_PROBS)
    bounds = {c: (q[c][CLIP_PROBS[0]], q[c][CLIP_PROBS[1]]) for c in CLIP_COLS}
    return clip_columns(df.select(ID_COL, *CLIP_COLS), bounds)
