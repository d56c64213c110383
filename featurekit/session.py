"""Session helpers shared by the jobs.

Nothing here changes session settings. Jobs that reuse an intermediate result
across several actions materialise it once: into the cluster's reliable
checkpoint folder when one is configured, else into the executors' block
managers (memory, spilling to disk), which Spark can rebuild from lineage if an
executor is lost.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The reliable checkpoint folder the session names, if any."""
    try:
        d = spark.sparkContext.getCheckpointDir()
    except Exception:
        d = None
    return d or spark.conf.get("spark.checkpoint.dir", None) or None


def shared_dir(spark: SparkSession) -> str:
    """The folder for tables that all machines of the session read and write: its checkpoint folder.

    Without one, a session that runs on a single machine uses its warehouse
    folder. On a cluster that is an error, because other machines may not see it.
    """
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for reuse by several later actions.

    With a checkpoint folder this writes a reliable checkpoint and cuts the
    lineage; without one it persists to memory and disk.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
        return df.checkpoint(eager=True)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    return cached


def release(df: DataFrame) -> None:
    """Drop a cached intermediate; checkpointed data is left to Spark's cleaner."""
    if df.storageLevel != StorageLevel.NONE:
        df.unpersist()
