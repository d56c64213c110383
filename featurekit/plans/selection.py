"""Feature selection: keep the id, label and modelling attributes and fold the
contact and document flags into two sums.

One projection over the raw table; column pruning means the scan reads only
the kept attributes and the 26 flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurekit.operators.cleaning import fold_flags
from featurekit.plans.common import HOLDOUT, TRAIN, applications
from featurekit.presets import LOAN_SPEC, FeatureSpec
from featurekit.sources.csv import csv_sink


def selection_job(raw: DataFrame, spec: FeatureSpec = LOAN_SPEC) -> DataFrame:
    """Id, any label the table has, the attributes, then contact_flags_sum and document_flags_sum."""
    spec = spec.for_table(raw.columns)
    keep = [*spec.id_cols, *spec.label_cols, *spec.attribute_cols]
    return fold_flags(
        raw,
        keep,
        {"contact_flags_sum": spec.contact_flag_cols, "document_flags_sum": spec.document_flag_cols},
    )


def select_application_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selected features of the labelled applications, one row per input row."""
    return selection_job(applications(spark, base_dir, TRAIN))


def select_holdout_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selected features of the holdout applications, one row per input row."""
    return selection_job(applications(spark, base_dir, HOLDOUT))


def run_selection(spark: SparkSession, base_dir: str, table: str, out_path: str) -> DataFrame:
    """Select the features of ``table`` and write them as a headed CSV folder."""
    selected = selection_job(applications(spark, base_dir, table))
    csv_sink(selected, out_path)
    return selected


def _selection_sql(table: str, label: bool) -> str:
    from featurekit.presets import ATTRIBUTE_COLS, CONTACT_FLAG_COLS, DOCUMENT_FLAG_COLS

    keep = ["sk_id_curr", *(["target"] if label else []), *ATTRIBUTE_COLS]
    contact = " + ".join(f"coalesce({c}, 0)" for c in CONTACT_FLAG_COLS)
    docs = " + ".join(f"coalesce({c}, 0)" for c in DOCUMENT_FLAG_COLS)
    return (
        f"SELECT {', '.join(keep)}, CAST({contact} AS BIGINT) AS contact_flags_sum, "
        f"CAST({docs} AS BIGINT) AS document_flags_sum FROM {table}"
    )


SELECT_APPLICATION_FEATURES_SQL = _selection_sql("loan_applications", True)
SELECT_HOLDOUT_FEATURES_SQL = _selection_sql("holdout_applications", False)
