"""Persisting fitted state so another run (or another dataset) can reuse it.

Small state (choices, bounds, fill values, labels, levels) is one JSON
document; the frequency codes, whose rare lists are unbounded, are a Parquet
table of (column_name, category, is_rare, frequency).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ENCODINGS_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), False),
        T.StructField("category", T.StringType(), True),
        T.StructField("is_rare", T.BooleanType(), True),
        T.StructField("frequency", T.DoubleType(), True),
    ]
)


def save_encodings(encodings: DataFrame, path: str) -> None:
    """Write the frequency-code table, replacing earlier output."""
    encodings.select("column_name", "category", "is_rare", "frequency").write.mode("overwrite").parquet(path)


def load_encodings(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored frequency-code table back with its declared schema."""
    return spark.read.schema(ENCODINGS_SCHEMA).parquet(path)


def save_json(spark: SparkSession, document: dict, path: str) -> None:
    """Write one small JSON document as a single-line text file in ``path``."""
    text = json.dumps(document, ensure_ascii=False, sort_keys=True)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def load_json(spark: SparkSession, path: str) -> dict:
    """Read a document written by ``save_json``."""
    rows = spark.read.text(path).collect()
    return json.loads("".join(r["value"] for r in rows))
