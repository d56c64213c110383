"""Scoring new applications as their raw CSV files land, with what an earlier run fitted and stored.

A stored version holds the classifier, the training state and the history of all
applicants. The stream only applies them, record by record, so a record's score
depends on nothing else in the delivery.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from featurekit.operators.relational import fill_with_values
from featurekit.plans.matrix import attach_history
from featurekit.plans.model import RiskModel, model_input, train_default_risk_model
from featurekit.plans.preprocess import clean, load_state, save_state, transform_cleaned
from featurekit.plans.selection import selection_job
from featurekit.presets import ID_COL
from featurekit.sources.csv import typed_records, wrong_field_counts
from featurekit.sources.state import load_json, save_json
from featurekit.sources.versions import add_version, newest
from featurekit.streaming.history import BATCH_COL

RISK_MODEL = "risk-model"


def store_risk_model(spark: SparkSession, base_dir: str, store: str) -> str:
    """Train the risk model and store it with all that scoring needs as the newest version; returns its folder."""
    trained = train_default_risk_model(spark, base_dir)

    def write(folder: str) -> None:
        save_json(spark, {"weights": trained.weights, "intercept": trained.intercept}, f"{folder}/model")
        save_state(spark, trained.state, f"{folder}/state")
        for name, side in zip(("payments", "bureau"), trained.history):
            side.write.parquet(f"{folder}/{name}")

    return add_version(spark, store, RISK_MODEL, write)


def load_risk_model(spark: SparkSession, store: str) -> RiskModel:
    """The newest complete risk model of a store."""
    folder = newest(spark, store, RISK_MODEL)
    if folder is None:
        raise FileNotFoundError(f"no complete risk model in {store}")
    history = tuple(spark.read.parquet(f"{folder}/{name}") for name in ("payments", "bureau"))
    model = load_json(spark, f"{folder}/model")
    return RiskModel(model["weights"], model["intercept"], load_state(spark, f"{folder}/state"), history)


def scored(applications: DataFrame, risk: RiskModel) -> DataFrame:
    """``file_name``, ``record_no``, the applicant and the probability of repayment difficulty of every raw application."""
    record = F.struct("file_name", "record_no", F.col(ID_COL).alias("applicant"))
    selected = clean(selection_job(applications.withColumn(ID_COL, record)), risk.state.spec, dedup=False)
    encoded = transform_cleaned(selected, risk.state, fitted_on_this=False)
    encoded = encoded.withColumn("record", F.col(ID_COL)).withColumn(ID_COL, F.col("record.applicant"))
    full = fill_with_values(attach_history(encoded, risk.history), risk.state.history_medians)
    values = model_input(full, risk.features, keep=("record",))
    return values.select("record.file_name", "record.record_no", F.col("record.applicant").alias(ID_COL), risk.probability().alias("score"))


def start_scoring(
    records: DataFrame, risk: RiskModel, schema: T.StructType, table_path: str, quarantine_path: str, checkpoint_path: str
) -> StreamingQuery:
    """Score all delivery records that have landed, and stop.

    Complete records are scored, with fields that don't fit the declared
    ``schema`` as missing. Records with a wrong number of fields or without a
    header go to the quarantine with their raw text. Each micro-batch writes to
    its own folders, so a batch that runs again replaces its output.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            typed, data = typed_records(batch, schema)
            wrong = wrong_field_counts(data)
            complete = typed.join(wrong.select("file_name", "record_no"), ["file_name", "record_no"], "left_anti")
            scored(complete, risk).write.mode("overwrite").parquet(f"{table_path}/{BATCH_COL}={batch_id}")
            wrong.write.mode("overwrite").parquet(f"{quarantine_path}/{BATCH_COL}={batch_id}")
        finally:
            batch.unpersist()

    return records.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write_batch).trigger(availableNow=True).start()
