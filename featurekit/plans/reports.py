"""Cleaning audits: deduplication, placeholder values, repeated join keys and
table shapes per stage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from featurekit.operators.cleaning import dedup_rows, pack_list, sentinels_to_null
from featurekit.operators.relational import repeated_keys
from featurekit.plans.common import HOLDOUT, TRAIN, applications
from featurekit.plans.sqltext import SENTINEL_REPLACE
from featurekit.presets import APPLICATION_TABLES, DOCUMENT_FLAG_COLS, ID_COL, LOAN_SPEC


def dedup_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct rows of the labelled applications (document flags packed into one list)."""
    return pack_list(dedup_rows(applications(spark, base_dir, TRAIN)), DOCUMENT_FLAG_COLS, "flag_documents")


DEDUP_APPLICATIONS_SQL = (
    "SELECT * EXCLUDE ("
    + ", ".join(DOCUMENT_FLAG_COLS)
    + "), ["
    + ", ".join(DOCUMENT_FLAG_COLS)
    + "] AS flag_documents FROM (SELECT DISTINCT * FROM loan_applications) d"
)


def null_sentinel_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three cleaned placeholder columns of every labelled application."""
    cols = [ID_COL, *LOAN_SPEC.sentinels]
    return sentinels_to_null(applications(spark, base_dir, TRAIN).select(*cols), LOAN_SPEC.sentinels)


NULL_SENTINEL_VALUES_SQL = (
    f"SELECT sk_id_curr, days_employed, code_gender, name_family_status FROM (SELECT * {SENTINEL_REPLACE} "
    "FROM loan_applications) c"
)


def find_repeated_join_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids that still occur more than once after exact repeats are removed, per table."""
    parts = [
        repeated_keys(dedup_rows(applications(spark, base_dir, t)), ID_COL).select(
            F.lit(t).alias("table_name"), ID_COL, "row_count"
        )
        for t in APPLICATION_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


FIND_REPEATED_JOIN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, sk_id_curr, count(*) AS row_count FROM (SELECT DISTINCT * FROM {t}) d "
    "GROUP BY sk_id_curr HAVING count(*) > 1"
    for t in APPLICATION_TABLES
)


def stage_shapes_of(stages: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Row and column counts of named tables at named stages, as one audit table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"),
            F.lit(stage).alias("stage"),
            "row_count",
            F.lit(len(df.columns)).cast("long").alias("column_count"),
        )
        for (table, stage), df in stages.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def stage_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and columns of each application table as read and after deduplication."""
    stages = {}
    for t in (TRAIN, HOLDOUT):
        raw = applications(spark, base_dir, t)
        stages[(t, "input")] = raw
        stages[(t, "deduplicated")] = dedup_rows(raw)
    return stage_shapes_of(stages)


STAGE_SHAPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{stage}' AS stage, count(*) AS row_count, CAST({n} AS BIGINT) AS column_count "
    f"FROM {src}"
    for t, n in (("loan_applications", 72), ("holdout_applications", 71))
    for stage, src in (("input", t), ("deduplicated", f"(SELECT DISTINCT * FROM {t}) d"))
)


def run_dedup_applications(spark: SparkSession, base_dir: str, out_path: str) -> DataFrame:
    """Write the distinct labelled applications and return the row counts before and after.

    Both counts are observed while the output is written (one pass, no extra
    count jobs), then returned as a two-row audit table.
    """
    raw = applications(spark, base_dir, TRAIN)
    before, after = Observation("rows_read"), Observation("rows_written")
    deduped = dedup_rows(raw.observe(before, F.count(F.lit(1)).alias("rows"))).observe(
        after, F.count(F.lit(1)).alias("rows")
    )
    deduped.write.mode("overwrite").parquet(out_path)
    return spark.createDataFrame(
        [(TRAIN, "input", int(before.get["rows"]), len(raw.columns)),
         (TRAIN, "deduplicated", int(after.get["rows"]), len(raw.columns))],
        "table_name string, stage string, row_count bigint, column_count bigint",
    )
