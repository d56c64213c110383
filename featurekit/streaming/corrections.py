"""Per-applicant history that stays right while rows are delivered again with corrected values.

Four streams of history rows become one stream of entries: originals, and
corrections that replace everything delivered for the same record, an instalment
or a bureau record. Every micro-batch adds its entries to a log beside the result
table. Joins with that log tell what a correction replaces, also from another
applicant, and which originals come too late to count, so the order of arrival
never matters. The changes are then added to the totals of the applicants they touch.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featurekit.operators.relational import payment_flags
from featurekit.presets import HISTORY_COLS, ID_COL
from featurekit.streaming.history import BATCH_COL, latest_rows, upsert_log

#: What a record adds to its applicant: rows, late rows, underpaid rows, overdue days.
VALUES = ["history_rows", *HISTORY_COLS]

#: What tells records apart: an instalment by its loan and number, a bureau record by its id alone.
RECORD = ["kind", "loan", "record"]

#: Parts the log into originals and corrections.
CORRECTS = "corrects"

LOG = f"kind string, loan long, record long, correction_no long, {ID_COL} long, " + ", ".join(f"{v} long" for v in VALUES) + f", {BATCH_COL} long, {CORRECTS} boolean"


def _entries(rows: DataFrame, kind: str, loan: Column, record: str, values: dict) -> DataFrame:
    number = F.col("correction_no") if "correction_no" in rows.columns else F.lit(None)
    return rows.select(
        F.lit(kind).alias("kind"), loan.cast("long").alias("loan"), F.col(record).cast("long").alias("record"),
        number.cast("long").alias("correction_no"), F.col(ID_COL).cast("long").alias(ID_COL),
        *[F.coalesce(values.get(v, F.lit(0)), F.lit(0)).cast("long").alias(v) for v in VALUES],
    )


def payment_entries(payments: DataFrame) -> DataFrame:
    """Payment rows, or corrections of them (with ``correction_no``), by loan and instalment."""
    flags = payment_flags(payments)
    values = {"history_rows": F.lit(1), "payment_delay_count": flags["payment_delay_flag"], "payment_diff_count": flags["payment_diff_flag"]}
    return _entries(payments, "payment", F.col("sk_id_prev"), "num_instalment_number", values)


def bureau_entries(bureau: DataFrame) -> DataFrame:
    """Bureau records, or corrections of them (with ``correction_no``)."""
    values = {"history_rows": F.lit(1), "credit_day_overdue_sum": F.col("credit_day_overdue")}
    return _entries(bureau, "bureau", F.lit(0), "sk_id_bureau", values)


def history_changes(entries: DataFrame) -> DataFrame:
    """The entries of a stream that can change the totals of an applicant: originals of a known one, and all corrections."""
    return entries.where(F.col(ID_COL).isNotNull() | F.col("correction_no").isNotNull())


def standing_corrections(log: DataFrame, batch_id: int) -> DataFrame:
    """The correction that stands for each corrected record ``now``, and the one ``before`` this micro-batch, null if none."""
    found = F.struct("correction_no", ID_COL, *VALUES)
    before = F.when(F.col(BATCH_COL) < batch_id, found)
    return log.where(F.col(CORRECTS)).groupBy(*RECORD).agg(F.max(found).alias("now"), F.max(before).alias("before"))


def batch_changes(log: DataFrame, standing: DataFrame, batch_id: int) -> DataFrame:
    """What the entries of one micro-batch add to applicants' totals, and what they take back.

    ``log`` has the entries up to this micro-batch, ``standing`` its `standing_corrections`.
    """

    def counted(rows: DataFrame, sign: int = 1, of: str = "") -> DataFrame:
        return rows.select(F.col(f"{of}{ID_COL}").alias(ID_COL), *[(F.lit(sign) * F.col(f"{of}{v}")).alias(v) for v in VALUES])

    originals = log.where(~F.col(CORRECTS))
    uncorrected = originals.where(F.col(BATCH_COL) == batch_id).join(standing, RECORD, "left_anti")
    first_corrected = standing.where(F.col("before").isNull())
    replaced = originals.where(F.col(BATCH_COL) < batch_id).join(first_corrected, RECORD, "left_semi")
    newer = standing.where(F.col("before").isNull() | (F.col("now.correction_no") > F.col("before.correction_no")))
    changes = counted(uncorrected).union(counted(replaced, -1)).union(counted(newer, of="now."))
    changes = changes.union(counted(newer.where(F.col("before").isNotNull()), -1, "before."))
    return changes.where(F.col(ID_COL).isNotNull()).groupBy(ID_COL).agg(*[F.sum(v).alias(v) for v in VALUES])


def upsert_changes(changes: DataFrame, table_path: str, checkpoint_path: str, snapshot_path: str | None = None) -> StreamingQuery:
    """Add all changes that have landed to an upsert table keyed by applicant, and stop.

    Each micro-batch writes the new totals of the applicants it touches to its
    own folder, and its entries to one in ``table_path``_entries. It reads what
    earlier batches wrote only, so a batch that runs again after a failure
    replaces its own output and counts once. A snapshot of the table
    (`compact_upserts`) saves reading the batches folded into it.
    """
    spark = changes.sparkSession
    log_path = f"{table_path}_entries"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parted = batch.withColumn(CORRECTS, F.col("correction_no").isNotNull())
        parted.write.mode("overwrite").partitionBy(CORRECTS).parquet(f"{log_path}/{BATCH_COL}={batch_id}")
        log = spark.read.schema(LOG).parquet(log_path).where(F.col(BATCH_COL) <= batch_id)
        standing = standing_corrections(log, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        new = totals = batch_changes(log, standing, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if batch_id > 0:
                before = upsert_log(spark, table_path, snapshot_path).where(F.col(BATCH_COL) < batch_id)
                before = latest_rows(before.join(new.select(ID_COL), ID_COL, "left_semi")).drop(BATCH_COL)
                totals = new.unionByName(before).groupBy(ID_COL).agg(*[F.sum(v).alias(v) for v in VALUES])
            totals.write.mode("overwrite").parquet(f"{table_path}/{BATCH_COL}={batch_id}")
        finally:
            new.unpersist()
            standing.unpersist()

    writer = changes.writeStream.outputMode("append").option("checkpointLocation", checkpoint_path)
    return writer.foreachBatch(write_batch).trigger(availableNow=True).start()


def corrected_history(upserted: DataFrame) -> DataFrame:
    """The history columns of applicants that have standing rows, from the table read by `read_upserted`."""
    return upserted.where("history_rows > 0").select(ID_COL, *HISTORY_COLS)


CORRECTED_HISTORY_SQL = """
WITH payments AS (
  SELECT sk_id_prev, num_instalment_number, sk_id_curr, days_entry_payment - days_instalment AS delay, amt_instalment - amt_payment AS diff
  FROM instalment_payments p
  WHERE NOT EXISTS (SELECT 1 FROM payment_corrections c
                    WHERE c.sk_id_prev = p.sk_id_prev AND c.num_instalment_number = p.num_instalment_number)
  UNION ALL
  SELECT sk_id_prev, num_instalment_number, sk_id_curr, days_entry_payment - days_instalment, amt_instalment - amt_payment
  FROM payment_corrections
  QUALIFY row_number() OVER (PARTITION BY sk_id_prev, num_instalment_number ORDER BY correction_no DESC) = 1),
bureau AS (
  SELECT sk_id_bureau, sk_id_curr, credit_day_overdue FROM bureau_records b
  WHERE NOT EXISTS (SELECT 1 FROM bureau_corrections c WHERE c.sk_id_bureau = b.sk_id_bureau)
  UNION ALL
  SELECT sk_id_bureau, sk_id_curr, credit_day_overdue FROM bureau_corrections
  QUALIFY row_number() OVER (PARTITION BY sk_id_bureau ORDER BY correction_no DESC) = 1),
standing AS (
  SELECT sk_id_curr, CASE WHEN delay > 0 AND NOT isnan(delay) THEN 1 ELSE 0 END AS late,
         CASE WHEN diff > 0 AND NOT isnan(diff) THEN 1 ELSE 0 END AS underpaid, 0 AS overdue FROM payments
  UNION ALL
  SELECT sk_id_curr, 0, 0, coalesce(credit_day_overdue, 0) FROM bureau)
SELECT sk_id_curr, CAST(sum(late) AS BIGINT) AS payment_delay_count, CAST(sum(underpaid) AS BIGINT) AS payment_diff_count,
       CAST(sum(overdue) AS BIGINT) AS credit_day_overdue_sum
FROM standing WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""
