"""Loading delivered CSV files as they land, each exactly once.

The stream carries delivery records (file_name, record_no, record_text), a
landed file's records arriving together. Every micro-batch is parsed with the
declared schema, records whose field count differs from their header are
written to the quarantine with their raw text, and the rest are loaded. Both
outputs are written per batch id, so a batch replayed after a restart replaces
its own output and no file is loaded twice; the file source's checkpoint keeps
the set of files already consumed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from featurekit.operators.cleaning import pack_list
from featurekit.presets import DOCUMENT_FLAG_COLS
from featurekit.sources.csv import field_count_mismatches, typed_records, wrong_field_counts
from featurekit.streaming.history import BATCH_COL, history_stream

#: Landed Parquet files that one micro-batch of delivery records takes together; their text is many times as large.
BYTES_PER_BATCH = 64 << 20

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("record_no", T.LongType(), False),
        T.StructField("record_text", T.StringType(), False),
    ]
)


def record_stream(spark: SparkSession, landing_path: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Delivery records from Parquet files as they land, up to ``bytes_per_batch`` in a micro-batch.

    Each landed file must hold whole delivered files (header and records
    together), since a micro-batch pairs records with headers it contains.
    """
    return history_stream(spark, landing_path, RECORD_SCHEMA, bytes_per_batch)


def load_batch(batch: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(loaded rows, reported records) of one micro-batch of delivery records.

    Complete records are all loaded. Those with a field that doesn't fit its
    declared type have a missing value there, and are reported as well.
    """
    typed, data = typed_records(batch, schema)
    quarantine = field_count_mismatches(data)
    bad = wrong_field_counts(data).select("file_name", "record_no")
    loaded = typed.join(bad, ["file_name", "record_no"], "left_anti")
    flags = [c for c in DOCUMENT_FLAG_COLS if c in loaded.columns]
    return (pack_list(loaded, flags, "flag_documents") if flags else loaded), quarantine


def start_intake(records: DataFrame, schema: T.StructType, table_path: str, quarantine_path: str,
                 checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Start the intake stream; loaded rows and quarantined records go to per-batch folders."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The emptiness check and both writes reuse one read of the landed
        # files; a lost executor's blocks are rebuilt from the source files.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if batch.isEmpty():
                return
            loaded, quarantine = load_batch(batch, schema)
            loaded.write.mode("overwrite").parquet(f"{table_path}/{BATCH_COL}={batch_id}")
            quarantine.write.mode("overwrite").parquet(f"{quarantine_path}/{BATCH_COL}={batch_id}")
        finally:
            batch.unpersist()

    writer = records.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_loaded(spark: SparkSession, table_path: str) -> DataFrame:
    """Every loaded row across batches."""
    return spark.read.parquet(table_path).drop(BATCH_COL)
