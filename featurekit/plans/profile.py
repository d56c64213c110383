"""Profiles: levels with counts and shares per text column, missing counts per
numeric column, the total missing count and one exported JSON document.

The level table stays distributed. The document is written as sorted lines, one
for each level, so that a column may have any number of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurekit.operators import stats
from featurekit.operators.cleaning import columns_by_kind, string_columns
from featurekit.plans.common import TRAIN, applications
from featurekit.plans.sqltext import NUMERIC_COLS, TEXT_COLS, per_column
from featurekit.session import materialize

MISSING_KEY = "NaN"


def categorical_levels(df: DataFrame) -> DataFrame:
    """(column_name, category, row_count, proportion, num_categories) over all rows."""
    cols = string_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "column_name string, category string, row_count bigint, proportion double, num_categories bigint"
        )
    counts = stats.category_counts(df, cols)
    s = stats.shares(counts, present_only=False)
    card = stats.cardinality_from_counts(counts)
    return s.join(F.broadcast(card), "column_name").select(
        "column_name",
        "category",
        "row_count",
        F.col("share").alias("proportion"),
        F.col("distinct_values").cast("long").alias("num_categories"),
    )


def numeric_missing(df: DataFrame) -> DataFrame:
    """(column_name, value_count, value_proportion, nan_count, nan_proportion) per numeric column."""
    cols = columns_by_kind(df, "numeric")
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "column_name string, value_count bigint, value_proportion double, nan_count bigint, nan_proportion double"
        )
    return stats.null_counts(df, cols).select(
        "column_name",
        "value_count",
        (F.col("value_count") / F.col("row_count")).alias("value_proportion"),
        "nan_count",
        (F.col("nan_count") / F.col("row_count")).alias("nan_proportion"),
    )


def total_missing(df: DataFrame) -> DataFrame:
    """One row: missing cells over all numeric columns, their number and the row count."""
    cols = columns_by_kind(df, "numeric")
    if not cols:
        return df.agg(F.lit(0).cast("long").alias("total_missing"), F.lit(0).cast("long").alias("numeric_columns"),
                      F.count(F.lit(1)).alias("row_count"))
    return numeric_missing_totals(df, cols)


def numeric_missing_totals(df: DataFrame, cols) -> DataFrame:
    nc = stats.null_counts(df, cols)
    return nc.agg(
        F.sum("nan_count").cast("long").alias("total_missing"),
        F.count(F.lit(1)).alias("numeric_columns"),
        F.max("row_count").alias("row_count"),
    )


def keyed_levels(df: DataFrame) -> DataFrame:
    """Levels under their keys in the document: the text "NaN" and missing values share one."""
    key = F.coalesce(F.col("category"), F.lit(MISSING_KEY))
    return categorical_levels(df).groupBy("column_name", key.alias("k")).agg(
        F.sum("row_count").alias("count"), F.sum("proportion").alias("proportion"), F.max("num_categories").alias("num_categories")
    )


def profile_entries(df: DataFrame) -> DataFrame:
    """(section, column_name, entry) with each entry a JSON object, as in the exported document."""
    cat = keyed_levels(df).groupBy("column_name").agg(
        F.max("num_categories").alias("num_categories"),
        F.map_from_entries(F.collect_list(F.struct("k", F.struct("count", "proportion").alias("v")))).alias("categories"),
    )
    cat_entries = cat.select(
        F.lit("categorical_features").alias("section"),
        "column_name",
        F.to_json(F.struct("num_categories", "categories")).alias("entry"),
    )
    num_entries = numeric_missing(df).select(
        F.lit("numeric_features").alias("section"),
        "column_name",
        F.to_json(F.struct("value_count", "value_proportion", "nan_count", "nan_proportion")).alias("entry"),
    )
    return cat_entries.unionByName(num_entries)


def total_missing_entry(df: DataFrame) -> DataFrame:
    """The missing cells of all numeric columns together, as one more profile entry."""
    return total_missing(df).select(
        F.lit("total").alias("section"), F.lit("numeric_features").alias("column_name"),
        F.to_json(F.struct("total_missing", "numeric_columns", "row_count")).alias("entry"),
    )


def document_lines(df: DataFrame, with_total: bool) -> DataFrame:
    """The profile document as lines in no order: a place (section, column_name, step, k), the text, and which brackets it opens or closes."""

    def quoted(text: Column) -> Column:
        inside = F.to_json(F.array(text))
        return F.substr(inside, F.lit(2), F.length(inside) - 2)

    def line(rows: DataFrame, section: int, step: int, *text: Column, opens: bool = False, closes: bool = False) -> DataFrame:
        place = [F.col(c) if c in rows.columns else F.lit("").alias(c) for c in ("column_name", "k")]
        return rows.select(
            F.lit(section).alias("section"), F.lit(step).alias("step"), *place, F.concat(*text).alias("value"), F.lit(opens).alias("opens"), F.lit(closes).alias("closes")
        )

    levels = materialize(keyed_levels(df))
    name, once = quoted(F.col("column_name")), df.sparkSession.range(1)
    heads = levels.groupBy("column_name").agg(F.max("num_categories").alias("n"))
    parts = [
        line(once, 0, 0, F.lit('{"categorical_features":{'), opens=True),
        line(heads, 1, 0, name, F.lit(':{"num_categories":'), F.col("n").cast("string"), F.lit(',"categories":{'), opens=True),
        line(levels, 1, 1, quoted(F.col("k")), F.lit(":"), F.to_json(F.struct("count", "proportion"))),
        line(heads, 1, 2, F.lit("}}"), closes=True),
        line(once, 2, 0, F.lit('},"numeric_features":{'), opens=True, closes=True),
        line(numeric_missing(df), 3, 0, name, F.lit(":"), F.to_json(F.struct("value_count", "value_proportion", "nan_count", "nan_proportion"))),
        line(once, 4, 0, F.lit("}"), closes=True),
        line(once, 6, 0, F.lit("}"), closes=True),
    ]
    if with_total:
        total = F.to_json(F.struct("total_missing", "numeric_columns", "row_count"))
        parts.append(line(total_missing(df), 5, 0, F.lit('"total":{"numeric_features":'), total, F.lit("}")))
    return reduce(DataFrame.unionByName, parts)


def write_profile_document(df: DataFrame, path: str, with_total: bool = False) -> None:
    """Write the profile of ``df`` as one UTF-8 JSON file with the sections as top-level keys.

    One file is written by one task. It sorts the lines, on disk if need be, and
    passes them on one by one.
    """
    order = Window.orderBy("section", "column_name", "step", "k")
    first = F.col("closes") | F.coalesce(F.lag("opens").over(order), F.lit(True))
    text = F.when(first, F.col("value")).otherwise(F.concat(F.lit(","), "value"))
    document_lines(df, with_total).select(text.alias("value")).write.mode("overwrite").text(path)


def categorical_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Levels of every text column of the labelled applications with counts and shares."""
    return categorical_levels(applications(spark, base_dir, TRAIN))


CATEGORICAL_PROFILE_SQL = f"""
WITH c AS (SELECT * FROM loan_applications)
{per_column(TEXT_COLS, "SELECT '{c}' AS column_name, {c} AS category, count(*) AS row_count, "
                       "CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM c) AS proportion, "
                       "(SELECT count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) FROM c) AS num_categories "
                       "FROM c GROUP BY {c}")}
"""


def numeric_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present and missing counts and shares of every numeric column, id and label included."""
    return numeric_missing(applications(spark, base_dir, TRAIN))


NUMERIC_PROFILE_SQL = f"""
WITH c AS (SELECT * FROM loan_applications)
{per_column(NUMERIC_COLS, "SELECT '{c}' AS column_name, count({c}) AS value_count, CAST(count({c}) AS DOUBLE) / count(*) AS value_proportion, "
                          "count(*) - count({c}) AS nan_count, CAST(count(*) - count({c}) AS DOUBLE) / count(*) AS nan_proportion FROM c")}
"""


def total_numeric_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing cells across all numeric columns of the labelled applications."""
    return total_missing(applications(spark, base_dir, TRAIN))


TOTAL_NUMERIC_MISSING_SQL = (
    "SELECT CAST(" + " + ".join(f"(count(*) - count({c}))" for c in NUMERIC_COLS) + " AS BIGINT) AS total_missing, "
    f"CAST({len(NUMERIC_COLS)} AS BIGINT) AS numeric_columns, count(*) AS row_count FROM loan_applications"
)


def export_profile_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile entries of the labelled applications, one JSON object per column."""
    return profile_entries(applications(spark, base_dir, TRAIN))


def run_export_profile_document(spark: SparkSession, base_dir: str, out_path: str) -> DataFrame:
    """Write the profile of the labelled applications as one JSON document, and return its entries."""
    write_profile_document(applications(spark, base_dir, TRAIN), out_path)
    return export_profile_document(spark, base_dir)
