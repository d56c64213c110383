"""End-to-end feature matrices: raw applications and history to model-ready rows.

Training: select, fit and apply the preprocessing, attach the three history
aggregates and fill applicants without history with the median over the
matrix rows that have it. Holdout and intake deliveries reuse the whole
training state (including the history fill values), so every matrix has the
training schema.

History is aggregated to one row per applicant before any join, and each
aggregate is checked to hold one row per id. Ids resubmitted with different
values stay separate matrix rows; ``strict_keys`` makes them an error instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurekit.functions import col
from featurekit.operators import stats
from featurekit.operators.relational import DuplicateKeyError, fill_with_values, repeated_keys, validate_unique_keys
from featurekit.plans.common import BUREAU, HOLDOUT, PAYMENTS, TRAIN, applications
from featurekit.plans.history import history_aggregates
from featurekit.plans.intake import declared_intake
from featurekit.plans.preprocess import (
    PreprocessState,
    fit_and_clean,
    load_state,
    preprocess_training_features,
    save_state,
    transform_cleaned,
    transform_preprocess,
)
from featurekit.plans.profile import profile_entries, total_missing_entry, write_profile_document
from featurekit.plans.selection import selection_job
from featurekit.presets import HISTORY_COLS, ID_COL
from featurekit.session import materialize
from featurekit.sources.scratch import scratch_dir
from featurekit.sources.tables import read_table


def checked_history(spark: SparkSession, base_dir: str, key: str = ID_COL) -> tuple[DataFrame, DataFrame]:
    """The materialised payment and bureau aggregates, checked to hold one row per id.

    Computed once per run and handed to every matrix built in it, so the
    history tables are read once however many deliveries are encoded.
    """
    pay, bur = history_aggregates(read_table(spark, base_dir, PAYMENTS), read_table(spark, base_dir, BUREAU))
    validate_unique_keys([("payment aggregate", pay), ("bureau aggregate", bur)], key)
    return pay, bur


def attach_history(matrix: DataFrame, history: tuple[DataFrame, DataFrame], key: str = ID_COL,
                   strict_keys: bool = False) -> DataFrame:
    """Left-join the per-applicant history aggregates, keeping the matrix column order."""
    if strict_keys:
        sample = repeated_keys(matrix.select(key), key).limit(5).collect()
        if sample:
            raise DuplicateKeyError(f"matrix repeats ids {[r[key] for r in sample]}")
    pay, bur = history
    out = matrix
    for side in (pay, bur):
        out = out.join(side, key, "left")
    return out.select(*[col(c) for c in matrix.columns], *[col(c).cast("double").alias(c) for c in HISTORY_COLS])


def fit_training_matrix(spark: SparkSession, base_dir: str, strict_keys: bool = False,
                        history: tuple[DataFrame, DataFrame] | None = None
                        ) -> tuple[DataFrame, PreprocessState]:
    """The 71-feature training matrix and the full training state (history fills included).

    ``history`` may pass in aggregates from ``checked_history`` to share them
    with other matrices of the same run.
    """
    selected = selection_job(applications(spark, base_dir, TRAIN))
    state, cleaned = fit_and_clean(selected)
    processed = transform_cleaned(cleaned, state, fitted_on_this=True)
    history = history or checked_history(spark, base_dir)
    # The medians need no features, which are left to whoever reads the matrix.
    known = materialize(attach_history(processed.select(ID_COL), history, strict_keys=strict_keys))
    state.history_medians = stats.exact_medians(known, list(HISTORY_COLS))
    return fill_with_values(attach_history(processed, history), state.history_medians), state


def apply_training_state(spark: SparkSession, base_dir: str, raw: DataFrame, state: PreprocessState,
                         history: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """A new delivery of raw applications encoded with the training state, history attached and filled."""
    processed = transform_preprocess(selection_job(raw), state, fitted_on_this=False)
    joined = attach_history(processed, history or checked_history(spark, base_dir))
    return fill_with_values(joined, state.history_medians)


def build_training_feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw labelled applications plus history to the model-ready training matrix."""
    matrix, _ = fit_training_matrix(spark, base_dir)
    return matrix


def build_holdout_feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw holdout applications plus history to a matrix with the training schema and state."""
    history = checked_history(spark, base_dir)
    _, state = fit_training_matrix(spark, base_dir, history=history)
    return apply_training_state(spark, base_dir, applications(spark, base_dir, HOLDOUT), state, history)


def build_intake_feature_matrix(spark: SparkSession, base_dir: str, state_path: str | None = None) -> DataFrame:
    """A raw CSV delivery parsed and encoded with the stored training state.

    The training state is fitted and stored (unless ``state_path`` already holds
    one), then read back, so scoring never depends on in-memory fit results.
    Records whose field count differs from their header are set aside.
    """
    path = state_path or scratch_dir(spark, "training-state")
    history = checked_history(spark, base_dir)
    if state_path is None:
        _, fitted = fit_training_matrix(spark, base_dir, history=history)
        save_state(spark, fitted, path)
    state = load_state(spark, path)
    typed, quarantine = declared_intake(spark, base_dir)
    bad = quarantine.select("file_name", "record_no")
    complete = typed.join(bad, ["file_name", "record_no"], "left_anti").drop("file_name", "record_no")
    return apply_training_state(spark, base_dir, complete, state, history)


def profile_processed_features(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Levels, missing counts and the total missing count of the preprocessed training features.

    The profile is also written as one JSON document, to ``out_path`` or a new shared folder.
    """
    features = materialize(preprocess_training_features(spark, base_dir))
    write_profile_document(features, out_path or scratch_dir(spark, "feature-profile"), with_total=True)
    return profile_entries(features).unionByName(total_missing_entry(features))

