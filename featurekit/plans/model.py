"""A repayment-difficulty classifier trained on the training feature matrix.

Distributed MLlib logistic regression over the numeric matrix columns. The
training rows are split by a hash of the applicant id (a fifth held out), so
the split is stable across runs and partitionings; the held-out area under the
ROC curve is reported. Holdout applicants are scored with the same model.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.functions import col
from featurekit.operators.cleaning import column_kind
from featurekit.operators.separation import label_separation
from featurekit.plans.common import HOLDOUT, applications
from featurekit.plans.matrix import apply_training_state, checked_history, fit_training_matrix
from featurekit.plans.preprocess import PreprocessState
from featurekit.presets import ID_COL, LABEL_COL
from featurekit.session import materialize

VALIDATION_SHARE_BUCKETS = 5


class RiskModel(NamedTuple):
    """A fitted classifier with the training state and history aggregates that its features come from."""

    weights: dict[str, float]
    intercept: float
    state: PreprocessState
    history: tuple[DataFrame, DataFrame]

    @property
    def features(self) -> list[str]:
        return list(self.weights)

    def probability(self) -> Column:
        """Probability of repayment difficulty from the columns of `model_input`.

        Written out, because a fitted model object drags its whole session into
        every task once that session has observed a query.
        """
        log_odds = reduce(lambda total, name: total + col(name) * self.weights[name], self.weights, F.lit(self.intercept))
        return 1 / (1 + F.exp(-log_odds))


def model_features(matrix: DataFrame) -> list[str]:
    return [
        f.name for f in matrix.schema.fields
        if f.name not in (ID_COL, LABEL_COL) and column_kind(f.dataType) == "numeric"
    ]


def model_input(matrix: DataFrame, features: list[str], keep: tuple[str, ...] = (ID_COL, LABEL_COL)) -> DataFrame:
    """Numeric features as doubles; a level unseen in training (missing code) counts as frequency 0."""
    return matrix.select(
        *[col(c) for c in matrix.columns if c in keep],
        *[F.coalesce(col(c).cast("double"), F.lit(0.0)).alias(c) for c in features],
    )


def is_validation(key: str = ID_COL):
    return F.pmod(F.xxhash64(col(key)), F.lit(VALIDATION_SHARE_BUCKETS)) == 0


def train_default_risk_model(spark: SparkSession, base_dir: str) -> RiskModel:
    """The classifier, fitted on the training applicants that are not held out."""
    history = checked_history(spark, base_dir)
    matrix, state = fit_training_matrix(spark, base_dir, history=history)
    return fit_risk_model(matrix, state, history)[0]


def fit_risk_model(matrix: DataFrame, state: PreprocessState, history: tuple[DataFrame, DataFrame]) -> tuple[RiskModel, DataFrame]:
    """The fitted model, and its materialised input with the held-out rows."""
    features = model_features(matrix)
    data = materialize(model_input(matrix, features).withColumn("label", col(LABEL_COL).cast("double")))
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )
    fitted = pipe.fit(data.where(~is_validation())).stages[-1]
    return RiskModel(dict(zip(features, map(float, fitted.coefficients))), float(fitted.intercept), state, history), data


def held_out_auc(risk: RiskModel, data: DataFrame) -> float | None:
    """Area under the ROC curve over the held-out rows; None if they don't show both labels."""
    scored = data.where(is_validation()).select("label", risk.probability().alias("score"))
    return label_separation(scored, ["score"], "label").first()["auc"]


def default_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout applicants scored with the probability of repayment difficulty."""
    history = checked_history(spark, base_dir)
    risk, data = fit_risk_model(*fit_training_matrix(spark, base_dir, history=history), history)
    hold = apply_training_state(spark, base_dir, applications(spark, base_dir, HOLDOUT), risk.state, history)
    scored = model_input(hold, risk.features).select(ID_COL, risk.probability().alias("difficulty_probability"))
    return scored.select(
        ID_COL,
        "difficulty_probability",
        (F.col("difficulty_probability") > 0.5).cast("long").alias("predicted_difficulty"),
        F.lit(held_out_auc(risk, data)).cast("double").alias("validation_auc"),
    )


def default_risk_model_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out quality of the classifier: AUC, fit and held-out row counts, held-out label rate."""
    history = checked_history(spark, base_dir)
    risk, data = fit_risk_model(*fit_training_matrix(spark, base_dir, history=history), history)
    counts = data.agg(
        F.count_if(~is_validation()).alias("fit"), F.count_if(is_validation()).alias("held"), F.avg(F.when(is_validation(), F.col("label"))).alias("rate")
    ).first()
    rows = [
        ("validation_auc", held_out_auc(risk, data)),
        ("training_rows", float(counts["fit"])),
        ("validation_rows", float(counts["held"])),
        ("validation_label_rate", counts["rate"]),
        ("features", float(len(risk.features))),
    ]
    return spark.createDataFrame(rows, "metric string, value double")
