"""Results that a later run finds: every write gets a folder of its own, and is listed once it is complete.

Readers take the newest listed version. A run that fails half-way leaves an
unlisted folder behind, and nothing that was written before is ever changed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.session import shared_dir

LISTED = "written_at long, folder string"


def shared_store(spark: SparkSession) -> str:
    """The folder that all runs on this cluster share, where results go and are looked for unless a caller names another."""
    return f"{shared_dir(spark)}/featurekit-store"


def newest(spark: SparkSession, store: str, name: str) -> str | None:
    """The folder of the newest complete version of ``name``, or None."""
    try:
        found = spark.read.schema(LISTED).json(f"{store}/{name}/versions").agg(F.max_by("folder", "written_at")).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return found and f"{store}/{name}/{found}"


def add_version(spark: SparkSession, store: str, name: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder, then list it as the newest version of ``name``; returns the folder."""
    folder = f"data-{uuid.uuid4().hex}"
    write(f"{store}/{name}/{folder}")
    spark.createDataFrame([(time.time_ns(), folder)], LISTED).coalesce(1).write.mode("append").json(f"{store}/{name}/versions")
    return f"{store}/{name}/{folder}"


def stage_result(spark: SparkSession, store: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table of a finished stage, which is built and written only if ``store`` has none yet."""
    path = newest(spark, store, name) or add_version(spark, store, name, lambda folder: build().write.parquet(folder))
    return spark.read.parquet(path)
