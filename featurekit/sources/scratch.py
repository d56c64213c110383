"""Output folders for jobs that must write and read back within one run."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from featurekit.session import shared_dir


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the session's shared folder."""
    return f"{shared_dir(spark)}/featurekit-{purpose}-{uuid.uuid4().hex}"
