"""Applicants' history as it was known at the end of each month.

Rows arrive over time, and corrections replace what was delivered before for the
same instalment or bureau record. Every row stands from the month in which it
became known until the month in which a correction of it did, so each row is
handled once, however many months are rebuilt: it adds to its applicant's totals
in the first month and takes the same away in the other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurekit.functions import col
from featurekit.operators.relational import payment_flags
from featurekit.plans.common import BUREAU, PAYMENTS
from featurekit.presets import HISTORY_COLS, ID_COL
from featurekit.sources.tables import read_table

#: What a row adds to its applicant: itself, and what it counts for in each history column.
VALUES = ["history_rows", *HISTORY_COLS]


def month_of(time: str) -> Column:
    """The first day of the month of a point in time, by UTC whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(col(time)) / 86400).cast("int")), "month")


def history_rows(rows: DataFrame, record: Sequence[str], values: Mapping[str, Column], first: date, last: date) -> DataFrame:
    """Rows known by the end of ``last``: record, month (``first`` for earlier ones), applicant and `VALUES`."""
    number = ["correction_no"] if "correction_no" in rows.columns else []
    counted = [F.coalesce(values.get(v, F.lit(0)), F.lit(0)).cast("long").alias(v) for v in HISTORY_COLS]
    month = F.greatest(month_of("ingested_at"), F.lit(first)).alias("month")
    return rows.select(*record, *number, month, ID_COL, F.lit(1).cast("long").alias("history_rows"), *counted).where(F.col("month") <= F.lit(last))


def standing_rows(originals: DataFrame, corrections: DataFrame, record: Sequence[str]) -> DataFrame:
    """Originals and corrections with the months in which they stand: from ``month`` to before ``until``, null if still standing.

    Of the corrections known of a record, that with the highest number stands.
    Only the highest of each month can, so a record keeps one per month however
    often it is corrected.
    """
    highest = corrections.groupBy(*record, "month").agg(F.max(F.struct("correction_no", ID_COL, *VALUES)).alias("top"))
    by_month = Window.partitionBy(*record).orderBy("month")
    before = F.max("top.correction_no").over(by_month.rowsBetween(Window.unboundedPreceding, -1))
    higher = highest.withColumn("before", before).where("before is null or top.correction_no > before")
    replacing = higher.withColumn("until", F.lead("month").over(by_month))
    corrected = higher.groupBy(*record).agg(F.min("month").alias("until"))
    kept = originals.join(corrected, list(record), "left").where("until is null or month < until")
    columns = ["month", "until", ID_COL, *VALUES]
    return kept.select(*columns).unionByName(replacing.select("month", "until", "top.*").select(*columns))


def totals_by_month(standing: DataFrame, last: date) -> DataFrame:
    """One row per month and applicant with standing rows: ``month_end``, applicant and history columns."""
    changes = standing.where(col(ID_COL).isNotNull()).select(
        ID_COL, *VALUES, F.inline(F.array(*[F.struct(F.col(month).alias("changed"), F.lit(sign).alias("sign")) for month, sign in (("month", 1), ("until", -1))]))
    )
    changes = changes.where("changed is not null").groupBy(ID_COL, "changed").agg(*[F.sum(F.col(v) * F.col("sign")).alias(v) for v in VALUES])
    by_month = Window.partitionBy(ID_COL).orderBy("changed")
    running = changes.select(
        ID_COL, "changed", F.lead("changed").over(by_month).alias("next"),
        *[F.sum(v).over(by_month.rowsBetween(Window.unboundedPreceding, 0)).alias(v) for v in VALUES],
    )
    until = F.coalesce(F.add_months("next", -1), F.lit(last))
    months = F.explode(F.sequence("changed", until, F.expr("interval 1 month"))).alias("month")
    return running.where("history_rows > 0").select(months, ID_COL, *HISTORY_COLS).select(F.last_day("month").alias("month_end"), ID_COL, *HISTORY_COLS)


def history_by_month(payments: DataFrame, payment_corrections: DataFrame, bureau: DataFrame, bureau_corrections: DataFrame, first: date, last: date) -> DataFrame:
    """The history columns of every applicant at the end of each month from ``first`` to ``last``, both first days of a month.

    Rows that arrive later never change an earlier month. Rows without applicant
    count for nobody, but a correction without one still replaces its record.
    """
    instalment, credit = ["sk_id_prev", "num_instalment_number"], ["sk_id_bureau"]

    def paid(rows: DataFrame) -> DataFrame:
        flags = payment_flags(rows)
        return history_rows(rows, instalment, {"payment_delay_count": flags["payment_delay_flag"], "payment_diff_count": flags["payment_diff_flag"]}, first, last)

    def owed(rows: DataFrame) -> DataFrame:
        return history_rows(rows, credit, {"credit_day_overdue_sum": F.col("credit_day_overdue")}, first, last)

    standing = standing_rows(paid(payments), paid(payment_corrections), instalment)
    return totals_by_month(standing.unionByName(standing_rows(owed(bureau), owed(bureau_corrections), credit)), last)


def history_at_month_ends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every applicant's payment and bureau history as it was known at each month's end of 2024."""
    tables = [read_table(spark, base_dir, name) for name in (PAYMENTS, "payment_corrections", BUREAU, "bureau_corrections")]
    return history_by_month(*tables, first=date(2024, 1, 1), last=date(2024, 12, 1))


HISTORY_AT_MONTH_ENDS_SQL = """
WITH months AS (SELECT m, m + INTERVAL 1 MONTH AS next FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) g(m)),
p AS (SELECT *, ingested_at AT TIME ZONE 'UTC' AS known FROM instalment_payments),
pc AS (SELECT *, ingested_at AT TIME ZONE 'UTC' AS known FROM payment_corrections),
b AS (SELECT *, ingested_at AT TIME ZONE 'UTC' AS known FROM bureau_records),
bc AS (SELECT *, ingested_at AT TIME ZONE 'UTC' AS known FROM bureau_corrections),
top_pc AS (SELECT * FROM months JOIN pc ON known < next
           QUALIFY row_number() OVER (PARTITION BY m, sk_id_prev, num_instalment_number ORDER BY correction_no DESC) = 1),
top_bc AS (SELECT * FROM months JOIN bc ON known < next
           QUALIFY row_number() OVER (PARTITION BY m, sk_id_bureau ORDER BY correction_no DESC) = 1),
payments AS (
  SELECT m, sk_id_curr, days_entry_payment - days_instalment AS delay, amt_instalment - amt_payment AS diff
  FROM (SELECT * FROM months JOIN p ON known < next) k ANTI JOIN top_pc USING (m, sk_id_prev, num_instalment_number)
  UNION ALL
  SELECT m, sk_id_curr, days_entry_payment - days_instalment, amt_instalment - amt_payment FROM top_pc),
standing AS (
  SELECT m, sk_id_curr, CASE WHEN delay > 0 AND NOT isnan(delay) THEN 1 ELSE 0 END AS late,
         CASE WHEN diff > 0 AND NOT isnan(diff) THEN 1 ELSE 0 END AS underpaid, 0 AS overdue FROM payments
  UNION ALL
  SELECT m, sk_id_curr, 0, 0, coalesce(credit_day_overdue, 0)
  FROM (SELECT * FROM months JOIN b ON known < next) k ANTI JOIN top_bc USING (m, sk_id_bureau)
  UNION ALL
  SELECT m, sk_id_curr, 0, 0, coalesce(credit_day_overdue, 0) FROM top_bc)
SELECT last_day(m) AS month_end, sk_id_curr, CAST(sum(late) AS BIGINT) AS payment_delay_count,
       CAST(sum(underpaid) AS BIGINT) AS payment_diff_count, CAST(sum(overdue) AS BIGINT) AS credit_day_overdue_sum
FROM standing WHERE sk_id_curr IS NOT NULL GROUP BY m, sk_id_curr
"""
