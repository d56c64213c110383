"""Category-encoding reports: encoder choice, binary codes, one-hot indicators,
rare-level collapse and frequency codes, plus storing and reloading the codes
and applying them to the holdout.

Per-row encoder outputs are long tables (one row per application and encoded
column), so their schema does not depend on which columns the data selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.functions import col
from featurekit.operators import stats
from featurekit.operators.encoding import (
    BINARY,
    FREQUENCY,
    ONE_HOT,
    CategoryState,
    binary_code,
    fill_modes,
    fit_categories,
    fit_modes,
    frequency_code,
    join_rare_flags,
    state_from_encodings,
)
from featurekit.plans.common import HOLDOUT, TRAIN, cleaned_applications, text_columns
from featurekit.plans.sqltext import TEXT_COLS, cleaned_cte
from featurekit.presets import ID_COL, LOAN_SPEC
from featurekit.session import materialize
from featurekit.sources.state import load_encodings, save_encodings
from featurekit.sources.versions import add_version, newest, shared_store

#: Names under which stores hold frequency codes and the report of levels without one.
ENCODINGS, UNSEEN = "frequency-encodings", "unseen-levels"

ENCODINGS_SCHEMA = "column_name string, category string, is_rare boolean, frequency double"


def fit_table_categories(spark: SparkSession, base_dir: str, table: str = TRAIN,
                         modes: dict | None = None) -> tuple[DataFrame, CategoryState]:
    """The cleaned table (materialised) and the category state fitted on it."""
    df = materialize(cleaned_applications(spark, base_dir, table))
    state = fit_categories(
        df,
        text_columns(df),
        max_one_hot=LOAN_SPEC.max_one_hot,
        rare_threshold=LOAN_SPEC.rare_threshold,
        rare_label=LOAN_SPEC.rare_label,
        modes=modes,
    )
    return df, state


def empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def choose_category_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encoder per text column from its level count after the mode fill."""
    _, st = fit_table_categories(spark, base_dir)
    rows = [(c, st.level_counts[c], st.encoders[c]) for c in st.columns]
    return spark.createDataFrame(rows, "column_name string, level_count bigint, encoding string")


def _long(df: DataFrame, items, schema: str, spark: SparkSession) -> DataFrame:
    if not items:
        return empty(spark, schema)
    return df.select(ID_COL, F.inline(F.array(*items)))


def binary_encode_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """0/1 code of every two-level text column per application."""
    df, st = fit_table_categories(spark, base_dir)
    filled = fill_modes(df, st.modes)
    items = [
        F.struct(F.lit(c).alias("column_name"), binary_code(c, st.levels[c]).alias("code"))
        for c in st.columns_with(BINARY)
    ]
    return _long(filled, items, "sk_id_curr bigint, column_name string, code bigint", spark)


def one_hot_items(st: CategoryState) -> list:
    items = []
    for c in st.columns_with(ONE_HOT):
        for lv in st.levels[c]:
            items.append(
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(lv).alias("level"),
                    F.coalesce((col(c) == F.lit(lv)).cast("long"), F.lit(0)).alias("indicator"),
                )
            )
    return items


def one_hot_encode_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """One 0/1 indicator per level of every three-to-five-level text column."""
    df, st = fit_table_categories(spark, base_dir)
    return _long(
        fill_modes(df, st.modes), one_hot_items(st),
        "sk_id_curr bigint, column_name string, level string, indicator bigint", spark,
    )


def collapse_rare_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Levels under the rare threshold replaced by RARE in the high-cardinality columns."""
    df, st = fit_table_categories(spark, base_dir)
    items = []
    for c in st.columns_with(FREQUENCY):
        frequent = list(st.frequent_codes[c])
        value = F.when(col(c).isin(frequent), col(c)).otherwise(F.lit(st.rare_label)) if frequent else F.lit(st.rare_label)
        items.append(F.struct(F.lit(c).alias("column_name"), value.alias("value")))
    return _long(fill_modes(df, st.modes), items, "sk_id_curr bigint, column_name string, value string", spark)


def frequency_encode_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of rows holding each row's collapsed value, per high-cardinality column."""
    df, st = fit_table_categories(spark, base_dir)
    items = [
        F.struct(
            F.lit(c).alias("column_name"),
            frequency_code(c, st.frequent_codes[c], st.rare_codes[c], st.rare_label, True).alias(
                "frequency"
            ),
        )
        for c in st.columns_with(FREQUENCY)
    ]
    return _long(fill_modes(df, st.modes), items, "sk_id_curr bigint, column_name string, frequency double", spark)


def save_frequency_encodings(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Fit rare flags and frequency codes on the training table and store them as the newest version; returns what was stored.

    Without ``store`` they go to the folder that all runs on the cluster share.
    """
    _, st = fit_table_categories(spark, base_dir)
    codes = st.encodings if st.encodings is not None else empty(spark, ENCODINGS_SCHEMA)
    return load_encodings(spark, add_version(spark, store or shared_store(spark), ENCODINGS, lambda path: save_encodings(codes, path)))


def stored_encodings(spark: SparkSession, store: str | None = None) -> DataFrame:
    """The newest frequency codes that a run has stored."""
    store = store or shared_store(spark)
    path = newest(spark, store, ENCODINGS)
    if path is None:
        raise FileNotFoundError(f"no frequency codes in {store}")
    return load_encodings(spark, path)


def load_frequency_encodings(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Store the fitted codes, then return them as a separate reader finds them."""
    save_frequency_encodings(spark, base_dir, store)
    return stored_encodings(spark, store)


def apply_encodings_long(df: DataFrame, encodings: DataFrame, cols) -> DataFrame:
    """(id, column_name, frequency) per row and encoded column; unseen levels give missing.

    Frequent levels (the hot ones) are coded by literals; only other values are
    looked up in the stored table.
    """
    st = state_from_encodings(encodings, LOAN_SPEC.rare_label)
    with_flags = join_rare_flags(df, st)
    items = [
        F.struct(
            F.lit(c).alias("column_name"),
            frequency_code(c, st.frequent_codes[c], st.rare_codes[c], st.rare_label, False).alias(
                "frequency"
            ),
        )
        for c in cols
    ]
    return with_flags.select(ID_COL, F.inline(F.array(*items)))


def encode_with_stored(df: DataFrame, store: str | None = None) -> DataFrame:
    """A cleaned table's high-cardinality columns under the stored codes; its own modes fill its gaps."""
    encodings = stored_encodings(df.sparkSession, store)
    coded = {r["column_name"] for r in encodings.select("column_name").distinct().collect()}
    own_modes, _, _ = fit_modes(df, text_columns(df))
    cols = [c for c in text_columns(df) if c in coded]
    if not cols:
        return empty(df.sparkSession, "sk_id_curr bigint, column_name string, frequency double")
    return apply_encodings_long(fill_modes(df, own_modes), encodings, cols)


def apply_saved_encodings_holdout(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Stored training codes applied to the holdout; how many rows have unseen levels is stored beside the codes."""
    save_frequency_encodings(spark, base_dir, store)
    encoded = materialize(encode_with_stored(materialize(cleaned_applications(spark, base_dir, HOLDOUT)), store))
    add_version(spark, store or shared_store(spark), UNSEEN, lambda path: unseen_after_encoding(encoded).write.parquet(path))
    return encoded


def unseen_after_encoding(encoded: DataFrame) -> DataFrame:
    """Per encoded column, the rows left missing by levels that training never saw."""
    return encoded.groupBy("column_name").agg(F.count_if(F.col("frequency").isNull()).alias("unseen_rows"))


def _freq_sql() -> str:
    """Frequency codes fitted on the cleaned, mode-filled training table."""
    filled = ", ".join(
        f"coalesce({c}, (SELECT {c} FROM c WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)) AS {c}"
        for c in TEXT_COLS
    )
    counts = "\nUNION ALL\n".join(f"SELECT '{c}' AS column_name, {c} AS category, count(*) AS n FROM f GROUP BY {c}" for c in TEXT_COLS)
    return f"""
WITH {cleaned_cte()},
f AS (SELECT {filled} FROM c),
k AS ({counts}),
t AS (SELECT column_name, count(*) AS levels, sum(n) AS total FROM k GROUP BY column_name),
s AS (SELECT k.column_name, k.category, k.n, t.total, CAST(k.n AS DOUBLE) / t.total < 0.02 AS is_rare
      FROM k JOIN t USING (column_name) WHERE t.levels > 5),
b AS (SELECT column_name, sum(CASE WHEN is_rare OR category = 'RARE' THEN n ELSE 0 END) AS bucket FROM s GROUP BY column_name)
SELECT s.column_name, s.category, s.is_rare,
       CASE WHEN s.is_rare OR s.category = 'RARE' THEN CAST(b.bucket AS DOUBLE) / s.total
            ELSE CAST(s.n AS DOUBLE) / s.total END AS frequency
FROM s JOIN b USING (column_name)
"""


SAVE_FREQUENCY_ENCODINGS_SQL = _freq_sql()
LOAD_FREQUENCY_ENCODINGS_SQL = SAVE_FREQUENCY_ENCODINGS_SQL


def _encoder_sqls() -> dict[str, str]:
    from featurekit.plans.sqltext import filled_cte, frequency_codes_cte, levels, per_column

    head = f"WITH {cleaned_cte()}, {filled_cte()}"
    choose = per_column(
        TEXT_COLS,
        "SELECT '{c}' AS column_name, count(DISTINCT {c}) AS level_count, CASE WHEN count(DISTINCT {c}) <= 1 THEN 'unchanged' "
        "WHEN count(DISTINCT {c}) = 2 THEN 'binary' WHEN count(DISTINCT {c}) <= 5 THEN 'one_hot' ELSE 'frequency' END "
        "AS encoding FROM f",
    )
    binary = per_column(
        TEXT_COLS,
        "SELECT sk_id_curr, '{c}' AS column_name, CAST(CASE WHEN {c} = (SELECT min({c}) FROM f) THEN 0 "
        "WHEN {c} = (SELECT max({c}) FROM f) THEN 1 END AS BIGINT) AS code FROM f WHERE " + levels("{c}") + " = 2",
    )
    one_hot = per_column(
        TEXT_COLS,
        "SELECT f.sk_id_curr, '{c}' AS column_name, l.level, CAST(f.{c} = l.level AS BIGINT) AS indicator "
        "FROM f, (SELECT DISTINCT {c} AS level FROM f) l WHERE " + levels("{c}") + " BETWEEN 3 AND 5",
    )
    freq_head = f"{head}, {frequency_codes_cte()}"
    collapse = per_column(
        TEXT_COLS,
        "SELECT f.sk_id_curr, '{c}' AS column_name, CASE WHEN q.is_rare THEN 'RARE' ELSE f.{c} END AS value "
        "FROM f JOIN q ON q.column_name = '{c}' AND q.category = f.{c}",
    )
    frequency = per_column(
        TEXT_COLS,
        "SELECT f.sk_id_curr, '{c}' AS column_name, q.frequency FROM f JOIN q ON q.column_name = '{c}' AND q.category = f.{c}",
    )
    return {
        "choose_category_encoding": f"{head}\n{choose}",
        "binary_encode_categories": f"{head}\n{binary}",
        "one_hot_encode_categories": f"{head}\n{one_hot}",
        "collapse_rare_levels": f"{freq_head}\n{collapse}",
        "frequency_encode_levels": f"{freq_head}\n{frequency}",
    }


def _holdout_frequency_sql() -> str:
    from featurekit.plans.sqltext import filled_cte, frequency_codes_cte, per_column

    hold = cleaned_cte("holdout_applications", "hc")
    body = per_column(
        TEXT_COLS,
        "SELECT h.sk_id_curr, '{c}' AS column_name, q.frequency FROM h LEFT JOIN q ON q.column_name = '{c}' "
        "AND q.category = h.{c} WHERE '{c}' IN (SELECT column_name FROM q)",
    )
    return (
        f"WITH {cleaned_cte()}, {filled_cte()}, {frequency_codes_cte()}, {hold}, "
        f"{filled_cte('hc', 'h', 'hc')}\n{body}"
    )


_SQLS = _encoder_sqls()
CHOOSE_CATEGORY_ENCODING_SQL = _SQLS["choose_category_encoding"]
BINARY_ENCODE_CATEGORIES_SQL = _SQLS["binary_encode_categories"]
ONE_HOT_ENCODE_CATEGORIES_SQL = _SQLS["one_hot_encode_categories"]
COLLAPSE_RARE_LEVELS_SQL = _SQLS["collapse_rare_levels"]
FREQUENCY_ENCODE_LEVELS_SQL = _SQLS["frequency_encode_levels"]
APPLY_SAVED_ENCODINGS_HOLDOUT_SQL = _holdout_frequency_sql()
