"""Preprocessing and feature matrices on the small tables."""

import pytest
from pyspark.sql import functions as F

from featurekit.operators.cleaning import pack_list
from featurekit.operators.relational import DuplicateKeyError
from featurekit.plans import matrix, profile, statistics
from featurekit.plans.common import TRAIN, applications
from featurekit.presets import DOCUMENT_FLAG_COLS


def null_columns(df):
    row = df.select([F.count_if(F.col(f"`{c}`").isNull()).alias(str(i)) for i, c in enumerate(df.columns)]).first()
    return {df.columns[i]: v for i, v in enumerate(row) if v}


def test_holdout_and_intake_share_training_schema(spark, small_dir):
    train = matrix.build_training_feature_matrix(spark, small_dir)
    hold = matrix.build_holdout_feature_matrix(spark, small_dir)
    intake = matrix.build_intake_feature_matrix(spark, small_dir)
    assert [c for c in train.columns if c != "target"] == hold.columns == intake.columns
    assert null_columns(train) == {}


def test_training_state_is_fitted_without_building_the_matrix(spark, small_dir, monkeypatch):
    def costly(*args, **kwargs):
        return transform(*args, **kwargs).withColumn("costly", F.raise_error(F.lit("computed")).cast("long"))

    transform = matrix.transform_cleaned
    monkeypatch.setattr(matrix, "transform_cleaned", costly)
    _, state = matrix.fit_training_matrix(spark, small_dir)
    assert len(state.history_medians) == 3 and None not in state.history_medians.values()


def test_strict_keys_reject_resubmitted_ids(spark, odd_dir):
    with pytest.raises(DuplicateKeyError):
        matrix.fit_training_matrix(spark, odd_dir, strict_keys=True)


def test_profile_document_is_valid_json(spark, small_dir, tmp_out):
    import json

    entries = profile.run_export_profile_document(spark, small_dir, tmp_out + "/doc")
    text = "".join(r["value"] for r in spark.read.text(tmp_out + "/doc").collect())
    doc = json.loads(text)
    assert set(doc) == {"categorical_features", "numeric_features"}
    assert len(doc["categorical_features"]) + len(doc["numeric_features"]) == entries.count()
    gender = doc["categorical_features"]["code_gender"]
    assert gender["num_categories"] == len(gender["categories"])
    assert sum(v["count"] for v in gender["categories"].values()) == applications(spark, small_dir, TRAIN).count()


def test_processed_features_are_exported_with_their_total(spark, small_dir, tmp_out):
    import json

    matrix.profile_processed_features(spark, small_dir, tmp_out + "/features")
    doc = json.loads("".join(r["value"] for r in spark.read.text(tmp_out + "/features").collect()))
    total = doc["total"]["numeric_features"]
    assert total["numeric_columns"] == len(doc["numeric_features"]) > 0
    assert total["total_missing"] == sum(e["nan_count"] for e in doc["numeric_features"].values())


def test_profile_holds_every_level_of_a_wide_column(spark):
    import json

    from featurekit.plans.profile import profile_entries

    df = spark.range(100_001).selectExpr("cast(id as string) as c")
    entry = json.loads(profile_entries(df).where("column_name = 'c'").first()["entry"])
    assert entry["num_categories"] == len(entry["categories"]) == 100_001


def test_dedup_packs_document_flags(spark, small_dir):
    df = applications(spark, small_dir, TRAIN)
    packed = pack_list(df, DOCUMENT_FLAG_COLS, "flag_documents")
    assert packed.schema["flag_documents"].dataType.simpleString() == "array<bigint>"
    assert len(packed.columns) == len(df.columns) - len(DOCUMENT_FLAG_COLS) + 1


def test_column_kinds_ignore_values(spark, small_dir):
    kinds = {r["column_name"]: r["kind"] for r in statistics.column_kinds(spark, small_dir).collect()}
    assert kinds["sk_id_curr"] == "numeric" and kinds["code_gender"] == "categorical"


def test_dedup_job_observes_counts_while_writing(spark, odd_dir, tmp_out):
    from featurekit.plans.reports import run_dedup_applications

    audit = {r["stage"]: r["row_count"] for r in run_dedup_applications(spark, odd_dir, tmp_out + "/dedup").collect()}
    raw = applications(spark, odd_dir, TRAIN)
    assert audit == {"input": raw.count(), "deduplicated": raw.dropDuplicates().count()}
    assert spark.read.parquet(tmp_out + "/dedup").count() == audit["deduplicated"]


def test_intake_selection_job_writes_both_outputs(spark, small_dir, tmp_out):
    from featurekit.plans.intake import run_select_intake

    selected = run_select_intake(spark, small_dir, tmp_out + "/sel", tmp_out + "/quar")
    assert spark.read.option("header", True).csv(tmp_out + "/sel").count() == selected.count()
    q = spark.read.parquet(tmp_out + "/quar")
    assert "record_text" in q.columns


def test_profile_counts_missing_and_the_text_nan_together(spark):
    import json

    from featurekit.plans.profile import profile_entries

    df = spark.createDataFrame([("NaN",), (None,), ("b",)], "c string")
    entry = json.loads(profile_entries(df).where("column_name = 'c'").first()["entry"])
    assert entry["categories"]["NaN"]["count"] == 2 and entry["categories"]["b"]["count"] == 1
