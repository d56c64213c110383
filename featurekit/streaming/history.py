"""Incremental history aggregates with Structured Streaming.

Each job reads history rows as they land, keeps per-applicant running totals
in Spark's checkpointed state store (no watermark: no row is ever too late to
count, and the state is bounded by the number of applicants), and emits the
changed applicants after every micro-batch.

The result is an upsert table keyed by ``sk_id_curr``: every micro-batch
writes the new values of the applicants it changed into its own folder,
overwriting that folder if the batch is replayed after a failure, so a restart
never double-counts. Reading the table keeps each applicant's row from the
latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featurekit.operators.relational import payment_flags
from featurekit.presets import ID_COL

BATCH_COL = "batch_id"

#: Landed Parquet files that one micro-batch of history rows takes together.
BYTES_PER_BATCH = 1 << 30


def payment_count_updates(payments: DataFrame) -> DataFrame:
    """Running payment rows, late rows and underpaid rows per applicant (a streaming aggregate)."""
    f = payment_flags(payments)
    return (
        payments.where(F.col(ID_COL).isNotNull())
        .groupBy(ID_COL)
        .agg(
            F.count(F.lit(1)).alias("payment_rows"),
            F.sum(f["payment_delay_flag"]).cast("long").alias("payment_delay_count"),
            F.sum(f["payment_diff_flag"]).cast("long").alias("payment_diff_count"),
        )
    )


def bureau_overdue_updates(bureau: DataFrame) -> DataFrame:
    """Running bureau rows and overdue-day totals per applicant (all missing gives 0)."""
    return bureau.groupBy(ID_COL).agg(
        F.count(F.lit(1)).alias("bureau_rows"),
        F.coalesce(F.sum(F.col("credit_day_overdue").cast("long")), F.lit(0)).cast("long").alias(
            "credit_day_overdue_sum"
        ),
    )


def history_updates(payments: DataFrame, bureau: DataFrame) -> DataFrame:
    """Running late, underpaid and overdue totals per applicant from both history streams."""
    f = payment_flags(payments)
    pay = payments.where(F.col(ID_COL).isNotNull()).select(
        F.col(ID_COL),
        f["payment_delay_flag"].alias("d"),
        f["payment_diff_flag"].alias("u"),
        F.lit(None).cast("long").alias("o"),
    )
    bur = bureau.where(F.col(ID_COL).isNotNull()).select(
        F.col(ID_COL), F.lit(0).cast("long").alias("d"), F.lit(0).cast("long").alias("u"),
        F.col("credit_day_overdue").cast("long").alias("o"),
    )
    return pay.unionByName(bur).groupBy(ID_COL).agg(
        F.sum("d").cast("long").alias("payment_delay_count"),
        F.sum("u").cast("long").alias("payment_diff_count"),
        F.coalesce(F.sum("o"), F.lit(0)).cast("long").alias("credit_day_overdue_sum"),
    )


def upsert_batches(updates: DataFrame, table_path: str, checkpoint_path: str,
                   available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Run ``updates`` in update mode, writing each batch's changed keys to its own folder."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/{BATCH_COL}={batch_id}")

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(
        write_batch
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def latest_rows(log: DataFrame, key: str = ID_COL) -> DataFrame:
    """Each key's row from the latest batch that changed it, batch id kept.

    ``max_by`` is combined map-side, so a key changed in every batch stays one
    row per task before the shuffle.
    """
    values = [c for c in log.columns if c not in (key, BATCH_COL)]
    latest = F.max_by(F.struct(*values, F.col(BATCH_COL)), F.col(BATCH_COL))
    return log.groupBy(key).agg(latest.alias("v")).select(key, *[F.col(f"v.{c}").alias(c) for c in values + [BATCH_COL]])


def upsert_log(spark: SparkSession, table_path: str, snapshot_path: str | None = None) -> DataFrame:
    """The batches of the upsert table, or a snapshot plus only the batches written after it.

    Batch folders are partitions, so the filter on the batch id skips the
    folders a snapshot already holds.
    """
    log = spark.read.parquet(table_path)
    if snapshot_path is None:
        return log
    snap = spark.read.parquet(snapshot_path)
    last = snap.agg(F.max(BATCH_COL)).first()[0]
    if last is None:
        return log
    return snap.select(*log.columns).unionByName(log.where(F.col(BATCH_COL) > F.lit(last)))


def read_upserted(spark: SparkSession, table_path: str, key: str = ID_COL,
                  snapshot_path: str | None = None) -> DataFrame:
    """The upsert table: each key's values from the latest batch that changed it."""
    return latest_rows(upsert_log(spark, table_path, snapshot_path), key).drop(BATCH_COL)


def compact_upserts(spark: SparkSession, table_path: str, out_path: str, key: str = ID_COL,
                    previous_snapshot: str | None = None) -> None:
    """Fold the upsert table into a snapshot of each key's latest row at ``out_path``.

    Reads then combine the snapshot with only the later batches
    (``read_upserted(..., snapshot_path=out_path)``), so their cost stops
    growing with the stream's age. ``out_path`` must be a new folder; a
    ``previous_snapshot`` is folded in with the batches written after it.
    """
    latest_rows(upsert_log(spark, table_path, previous_snapshot), key).write.mode("errorifexists").parquet(out_path)


def history_stream(spark: SparkSession, landing_path: str, schema, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """History rows read from Parquet files as they land.

    A micro-batch takes files up to ``bytes_per_batch``, so that the number of
    batches, each with its fixed cost, follows the data and not the number of files.
    """
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).option(
        "recursiveFileLookup", "true"
    ).parquet(landing_path)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now run to consume everything that has landed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
