"""Shared inputs of the report and job queries.

Every query takes ``(spark, base_dir)``, where ``base_dir`` holds one Parquet
table per name, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from featurekit.operators.cleaning import columns_by_kind, dedup_rows, nan_to_null, sentinels_to_null, string_columns
from featurekit.presets import DOCUMENT_FLAG_COLS, ID_COL, LABEL_COL, LOAN_SPEC
from featurekit.sources.tables import read_table

TRAIN = "loan_applications"
HOLDOUT = "holdout_applications"
PAYMENTS = "instalment_payments"
BUREAU = "bureau_records"
INTAKE = "intake_csv_records"


def applications(spark: SparkSession, base_dir: str, table: str = TRAIN) -> DataFrame:
    return read_table(spark, base_dir, table)


def cleaned(df: DataFrame) -> DataFrame:
    """Exact repeats removed, then NaN and placeholder values nulled (in that order)."""
    return sentinels_to_null(nan_to_null(dedup_rows(df)), LOAN_SPEC.sentinels)


def cleaned_applications(spark: SparkSession, base_dir: str, table: str = TRAIN) -> DataFrame:
    return cleaned(applications(spark, base_dir, table))


def numeric_features(df: DataFrame) -> list[str]:
    """Numeric columns other than the id and label, in table order."""
    return columns_by_kind(df, "numeric", exclude=(ID_COL, LABEL_COL))


def text_columns(df: DataFrame) -> list[str]:
    """Text columns other than the id and label, in table order."""
    return string_columns(df, exclude=(ID_COL, LABEL_COL))


def long_frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A small result table built from driver-side values (one row per column or statistic)."""
    return spark.createDataFrame(rows, schema)


DOCUMENT_FLAGS = DOCUMENT_FLAG_COLS
DOUBLE = T.DoubleType()
