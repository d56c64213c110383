"""Repayment-history aggregates and the enrichment of applications with them.

The enrichment aggregates each history table to one row per applicant first,
checks that every joined side holds one row per id, left-joins the aggregates
to the distinct application ids and fills ids without history with the exact
median over the ids that have it. Payment rows are never joined directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.functions import col
from featurekit.operators import stats
from featurekit.operators.cleaning import dedup_rows
from featurekit.operators.relational import (
    bureau_overdue,
    fill_with_values,
    left_enrich,
    payment_counts,
    payment_flags,
    repeated_keys,
)
from featurekit.plans.common import BUREAU, HOLDOUT, PAYMENTS, TRAIN, applications, long_frame
from featurekit.plans.selection import SELECT_APPLICATION_FEATURES_SQL, selection_job
from featurekit.presets import HISTORY_COLS, ID_COL, LABEL_COL
from featurekit.session import materialize
from featurekit.sources.csv import csv_sink
from featurekit.sources.scratch import scratch_dir
from featurekit.sources.tables import read_table

PREVIEW_ROWS = 1000


# --------------------------------------------------------------------------- per-row and per-key


def payment_lateness_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per payment row: days late, amount short and their 0/1 flags (missing gives 0)."""
    pay = read_table(spark, base_dir, PAYMENTS)
    f = payment_flags(pay)
    return pay.select(
        "sk_id_prev",
        "sk_id_curr",
        "num_instalment_number",
        f["payment_delay"].cast("double").alias("payment_delay"),
        f["payment_diff"].cast("double").alias("payment_diff"),
        f["payment_delay_flag"].alias("payment_delay_flag"),
        f["payment_diff_flag"].alias("payment_diff_flag"),
    )


PAYMENT_LATENESS_FLAGS_SQL = """
SELECT sk_id_prev, sk_id_curr, num_instalment_number,
       days_entry_payment - days_instalment AS payment_delay,
       amt_instalment - amt_payment AS payment_diff,
       CAST(CASE WHEN days_entry_payment - days_instalment > 0 THEN 1 ELSE 0 END AS BIGINT) AS payment_delay_flag,
       CAST(CASE WHEN amt_instalment - amt_payment > 0 THEN 1 ELSE 0 END AS BIGINT) AS payment_diff_flag
FROM instalment_payments
"""


def payment_flag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per applicant in the payment history: rows, late rows and underpaid rows."""
    return payment_counts(read_table(spark, base_dir, PAYMENTS), with_rows=True).select(
        ID_COL, "payment_rows", "payment_delay_count", "payment_diff_count"
    )


PAYMENT_FLAG_COUNTS_SQL = """
SELECT sk_id_curr, count(*) AS payment_rows,
       CAST(sum(CASE WHEN days_entry_payment - days_instalment > 0 THEN 1 ELSE 0 END) AS BIGINT) AS payment_delay_count,
       CAST(sum(CASE WHEN amt_instalment - amt_payment > 0 THEN 1 ELSE 0 END) AS BIGINT) AS payment_diff_count
FROM instalment_payments WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""


def bureau_overdue_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per applicant in the bureau records: rows and total overdue days (all missing gives 0)."""
    return bureau_overdue(read_table(spark, base_dir, BUREAU), with_rows=True).select(
        ID_COL, "bureau_rows", F.col("credit_day_overdue_sum").cast("long").alias("credit_day_overdue_sum")
    )


BUREAU_OVERDUE_SUMS_SQL = """
SELECT sk_id_curr, count(*) AS bureau_rows,
       CAST(coalesce(sum(credit_day_overdue), 0) AS BIGINT) AS credit_day_overdue_sum
FROM bureau_records GROUP BY sk_id_curr
"""


def loan_payment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per earlier loan: rows, late and underpaid rows, amount paid and worst delay."""
    pay = read_table(spark, base_dir, PAYMENTS)
    f = payment_flags(pay)
    return pay.groupBy("sk_id_prev").agg(
        F.max("sk_id_curr").alias("sk_id_curr"),
        F.count(F.lit(1)).alias("payment_rows"),
        F.sum(f["payment_delay_flag"]).cast("long").alias("late_rows"),
        F.sum(f["payment_diff_flag"]).cast("long").alias("underpaid_rows"),
        F.sum("amt_payment").alias("amt_paid"),
        F.max(f["payment_delay"]).cast("double").alias("max_delay_days"),
    )


LOAN_PAYMENT_SUMMARY_SQL = """
SELECT sk_id_prev, max(sk_id_curr) AS sk_id_curr, count(*) AS payment_rows,
       CAST(sum(CASE WHEN days_entry_payment - days_instalment > 0 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(sum(CASE WHEN amt_instalment - amt_payment > 0 THEN 1 ELSE 0 END) AS BIGINT) AS underpaid_rows,
       sum(amt_payment) AS amt_paid,
       max(days_entry_payment - days_instalment) AS max_delay_days
FROM instalment_payments GROUP BY sk_id_prev
"""


def instalment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per instalment, the sum of its payments after re-delivered rows are removed."""
    pay = dedup_rows(read_table(spark, base_dir, PAYMENTS))
    keys = ["sk_id_prev", "num_instalment_version", "num_instalment_number"]
    agg = pay.groupBy(*keys).agg(
        F.max("amt_instalment").alias("amt_due"),
        F.count(F.lit(1)).alias("payment_rows"),
        F.coalesce(F.sum("amt_payment"), F.lit(0.0)).alias("amt_paid"),
        F.max("days_entry_payment").alias("last_payment_day"),
    )
    return agg.select(
        *keys, "amt_due", "payment_rows", "amt_paid",
        (F.col("amt_due") - F.col("amt_paid")).alias("shortfall"), "last_payment_day",
    )


INSTALMENT_RECONCILIATION_SQL = """
SELECT sk_id_prev, num_instalment_version, num_instalment_number,
       max(amt_instalment) AS amt_due, count(*) AS payment_rows,
       coalesce(sum(amt_payment), 0) AS amt_paid,
       max(amt_instalment) - coalesce(sum(amt_payment), 0) AS shortfall,
       max(days_entry_payment) AS last_payment_day
FROM (SELECT DISTINCT * FROM instalment_payments) p
GROUP BY sk_id_prev, num_instalment_version, num_instalment_number
"""


def bureau_credit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per applicant: reported credits, active ones, total amount and debt, worst overdue."""
    bur = read_table(spark, base_dir, BUREAU)
    return bur.groupBy(ID_COL).agg(
        F.count(F.lit(1)).alias("credits"),
        F.count_if(F.col("credit_active") == F.lit("Active")).alias("active_credits"),
        F.sum("amt_credit_sum").alias("amt_credit_sum_total"),
        F.sum("amt_credit_sum_debt").alias("amt_debt_total"),
        F.max(F.col("credit_day_overdue").cast("long")).alias("max_day_overdue"),
    )


BUREAU_CREDIT_SUMMARY_SQL = """
SELECT sk_id_curr, count(*) AS credits,
       count(*) FILTER (WHERE credit_active = 'Active') AS active_credits,
       sum(amt_credit_sum) AS amt_credit_sum_total,
       sum(amt_credit_sum_debt) AS amt_debt_total,
       CAST(max(credit_day_overdue) AS BIGINT) AS max_day_overdue
FROM bureau_records GROUP BY sk_id_curr
"""


def orphan_history_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment and bureau rows whose applicant is in no application table.

    History rows are first counted per key (a map-side combine, so a very busy
    applicant is one row), then left-joined to the application ids: both join
    sides hold one row per key.
    """
    known = (
        applications(spark, base_dir, TRAIN).select(ID_COL)
        .unionByName(applications(spark, base_dir, HOLDOUT).select(ID_COL))
        .distinct()
    )
    known = known.withColumn("__known", F.lit(True))
    parts = []
    for name in (PAYMENTS, BUREAU):
        hist = read_table(spark, base_dir, name).select(ID_COL)
        per_key = hist.groupBy(ID_COL).agg(F.count(F.lit(1)).alias("rows"))
        flagged = per_key.join(known, ID_COL, "left")
        orphan = F.col(ID_COL).isNotNull() & F.col("__known").isNull()
        parts.append(
            flagged.agg(
                F.coalesce(F.sum(F.when(orphan, F.col("rows"))), F.lit(0)).cast("long").alias("orphan_rows"),
                F.count_if(orphan).alias("orphan_applicants"),
                F.coalesce(F.sum(F.when(F.col(ID_COL).isNull(), F.col("rows"))), F.lit(0)).cast("long").alias(
                    "null_key_rows"
                ),
            ).select(F.lit(name).alias("table_name"), "orphan_rows", "orphan_applicants", "null_key_rows")
        )
    return parts[0].unionByName(parts[1])


ORPHAN_HISTORY_ROWS_SQL = """
WITH known AS (SELECT sk_id_curr FROM loan_applications UNION SELECT sk_id_curr FROM holdout_applications)
SELECT 'instalment_payments' AS table_name,
       count(*) FILTER (WHERE p.sk_id_curr IS NOT NULL AND p.sk_id_curr NOT IN (SELECT sk_id_curr FROM known)) AS orphan_rows,
       count(DISTINCT p.sk_id_curr) FILTER (WHERE p.sk_id_curr IS NOT NULL AND p.sk_id_curr NOT IN (SELECT sk_id_curr FROM known)) AS orphan_applicants,
       count(*) FILTER (WHERE p.sk_id_curr IS NULL) AS null_key_rows
FROM instalment_payments p
UNION ALL
SELECT 'bureau_records',
       count(*) FILTER (WHERE b.sk_id_curr NOT IN (SELECT sk_id_curr FROM known)),
       count(DISTINCT b.sk_id_curr) FILTER (WHERE b.sk_id_curr NOT IN (SELECT sk_id_curr FROM known)),
       count(*) FILTER (WHERE b.sk_id_curr IS NULL)
FROM bureau_records b
"""


# --------------------------------------------------------------------------- enrichment


def history_aggregates(payments: DataFrame, bureau: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per applicant for each history table, materialised for the checks and joins."""
    pay = materialize(payment_counts(payments))
    bur = materialize(bureau_overdue(bureau))
    return pay, bur


def enrich_with(base: DataFrame, aggregates: tuple[DataFrame, DataFrame], key: str = ID_COL) -> DataFrame:
    """Attach ready history aggregates to ``base`` and fill gaps with medians.

    Every side must hold one row per key, which is checked before the join. The
    medians are exact and taken over the base rows that have history, so orphan
    history never moves them. They are taken from a table of the keys and their
    history, so that the other columns of ``base`` take part in one join only.
    """
    joined = left_enrich(base.select(col(key)), aggregates, key)
    history = materialize(joined.select(col(key), *[col(c).cast("double").alias(c) for c in HISTORY_COLS]))
    medians = stats.exact_medians(history, list(HISTORY_COLS))
    if base.columns != [key]:
        history = base.join(history, key, "left").select(*[col(c) for c in base.columns], *HISTORY_COLS)
    return fill_with_values(history, medians)


def enrich(base: DataFrame, payments: DataFrame, bureau: DataFrame, key: str = ID_COL) -> DataFrame:
    """Aggregate both history tables and attach them to ``base`` (see `enrich_with`)."""
    return enrich_with(base, history_aggregates(payments, bureau), key)


def enrich_ids(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    base = applications(spark, base_dir, table).select(ID_COL).distinct()
    return enrich(base, read_table(spark, base_dir, PAYMENTS), read_table(spark, base_dir, BUREAU))


def matrix_with_repeats_set_aside(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """The selected training features with history, written; ids on several different rows are quarantined.

    ``out_dir`` gets the matrix in ``matrix`` and all rows of rejected ids in
    ``quarantine``, so every applicant is in exactly one of them. Returns the
    matrix as written.
    """
    selected = materialize(dedup_rows(selection_job(applications(spark, base_dir, TRAIN))))
    repeated = repeated_keys(selected, ID_COL).select(ID_COL)
    selected.join(repeated, ID_COL, "left_semi").write.parquet(f"{out_dir}/quarantine")
    base = selected.join(repeated, ID_COL, "left_anti")
    enriched = enrich(base, read_table(spark, base_dir, PAYMENTS), read_table(spark, base_dir, BUREAU))
    enriched.write.parquet(f"{out_dir}/matrix")
    return spark.read.parquet(f"{out_dir}/matrix")


def enrich_feature_matrix_repeated_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label and history of every applicant whose id is on one row of the training matrix."""
    matrix = matrix_with_repeats_set_aside(spark, base_dir, scratch_dir(spark, "history-matrix"))
    return matrix.select(ID_COL, F.col(LABEL_COL).cast("long").alias(LABEL_COL), *HISTORY_COLS)


def enrich_training_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """History aggregates for every distinct labelled applicant, gaps filled with medians."""
    return enrich_ids(spark, base_dir, TRAIN)


def enrich_holdout_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """History aggregates for every distinct holdout applicant, medians over the holdout."""
    return enrich_ids(spark, base_dir, HOLDOUT)


def preview(df: DataFrame, order_by=(ID_COL,), n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows in an explicit order (planned as a distributed top-N)."""
    return df.orderBy(*[col(c) for c in order_by]).limit(n)


def preview_enriched_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 1000 enriched training rows with the smallest applicant ids."""
    return preview(enrich_training_history(spark, base_dir))


def history_fill_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three fill values used for training applicants without history."""
    base = applications(spark, base_dir, TRAIN).select(ID_COL).distinct()
    pay = payment_counts(read_table(spark, base_dir, PAYMENTS))
    bur = bureau_overdue(read_table(spark, base_dir, BUREAU))
    # Distinct ids joined to per-id aggregates: one row per id by construction.
    joined = materialize(
        left_enrich(base, [pay, bur], ID_COL, validate=False).select(
            ID_COL, *[col(c).cast("double").alias(c) for c in HISTORY_COLS]
        )
    )
    m = stats.exact_medians(joined, list(HISTORY_COLS))
    return long_frame(
        spark,
        [(m["payment_delay_count"], m["payment_diff_count"], m["credit_day_overdue_sum"])],
        "payment_delay_median double, payment_diff_median double, credit_day_overdue_median double",
    )


def history_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many distinct training applicants have payment history, bureau history, both or neither."""
    base = applications(spark, base_dir, TRAIN).select(ID_COL).distinct()
    pay_ids = read_table(spark, base_dir, PAYMENTS).select(ID_COL).where(F.col(ID_COL).isNotNull()).distinct()
    bur_ids = read_table(spark, base_dir, BUREAU).select(ID_COL).where(F.col(ID_COL).isNotNull()).distinct()
    flagged = base.join(pay_ids.withColumn("p", F.lit(1)), ID_COL, "left").join(
        bur_ids.withColumn("b", F.lit(1)), ID_COL, "left"
    )
    has_p, has_b = F.col("p").isNotNull(), F.col("b").isNotNull()
    return flagged.agg(
        F.count(F.lit(1)).alias("applicants"),
        F.count_if(has_p).alias("with_payments"),
        F.count_if(has_b).alias("with_bureau"),
        F.count_if(has_p & has_b).alias("with_both"),
        F.count_if(~has_p & ~has_b).alias("with_neither"),
    )


def write_enrichment(enriched: DataFrame, out_dir: str, name: str) -> None:
    """Write the enriched table and its ordered 1000-row preview as headed CSV."""
    csv_sink(enriched, f"{out_dir}/{name}")
    csv_sink(preview(enriched), f"{out_dir}/{name}_{PREVIEW_ROWS}", single_file=True)


def _enrich_sql(table: str) -> str:
    return f"""
WITH base AS (SELECT DISTINCT sk_id_curr FROM {table}),
pay AS (
  SELECT sk_id_curr,
         sum(CASE WHEN days_entry_payment - days_instalment > 0 THEN 1 ELSE 0 END) AS d,
         sum(CASE WHEN amt_instalment - amt_payment > 0 THEN 1 ELSE 0 END) AS f
  FROM instalment_payments WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr),
bur AS (SELECT sk_id_curr, coalesce(sum(credit_day_overdue), 0) AS s FROM bureau_records GROUP BY sk_id_curr),
j AS (
  SELECT b.sk_id_curr, CAST(p.d AS DOUBLE) AS d, CAST(p.f AS DOUBLE) AS f, CAST(u.s AS DOUBLE) AS s
  FROM base b LEFT JOIN pay p ON b.sk_id_curr = p.sk_id_curr LEFT JOIN bur u ON b.sk_id_curr = u.sk_id_curr)
SELECT sk_id_curr,
       coalesce(d, (SELECT median(d) FROM j)) AS payment_delay_count,
       coalesce(f, (SELECT median(f) FROM j)) AS payment_diff_count,
       coalesce(s, (SELECT median(s) FROM j)) AS credit_day_overdue_sum
FROM j
"""


ENRICH_TRAINING_HISTORY_SQL = _enrich_sql(TRAIN)
ENRICH_HOLDOUT_HISTORY_SQL = _enrich_sql(HOLDOUT)
PREVIEW_ENRICHED_ROWS_SQL = f"SELECT * FROM ({ENRICH_TRAINING_HISTORY_SQL}) e ORDER BY sk_id_curr LIMIT 1000"

ENRICH_FEATURE_MATRIX_REPEATED_IDS_SQL = f"""
WITH once AS (SELECT sk_id_curr, any_value(target) AS target FROM ({SELECT_APPLICATION_FEATURES_SQL.strip()}) s
              GROUP BY sk_id_curr HAVING count(DISTINCT s) = 1)
SELECT e.sk_id_curr, o.target, payment_delay_count, payment_diff_count, credit_day_overdue_sum
FROM ({_enrich_sql("once")}) e JOIN once o USING (sk_id_curr)
"""

HISTORY_FILL_MEDIANS_SQL = """
WITH base AS (SELECT DISTINCT sk_id_curr FROM loan_applications),
pay AS (
  SELECT sk_id_curr,
         sum(CASE WHEN days_entry_payment - days_instalment > 0 THEN 1 ELSE 0 END) AS d,
         sum(CASE WHEN amt_instalment - amt_payment > 0 THEN 1 ELSE 0 END) AS f
  FROM instalment_payments WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr),
bur AS (SELECT sk_id_curr, coalesce(sum(credit_day_overdue), 0) AS s FROM bureau_records GROUP BY sk_id_curr)
SELECT median(CAST(p.d AS DOUBLE)) AS payment_delay_median,
       median(CAST(p.f AS DOUBLE)) AS payment_diff_median,
       median(CAST(u.s AS DOUBLE)) AS credit_day_overdue_median
FROM base b LEFT JOIN pay p ON b.sk_id_curr = p.sk_id_curr LEFT JOIN bur u ON b.sk_id_curr = u.sk_id_curr
"""

HISTORY_COVERAGE_SQL = """
WITH base AS (SELECT DISTINCT sk_id_curr FROM loan_applications),
p AS (SELECT DISTINCT sk_id_curr FROM instalment_payments WHERE sk_id_curr IS NOT NULL),
b AS (SELECT DISTINCT sk_id_curr FROM bureau_records),
f AS (SELECT base.sk_id_curr, p.sk_id_curr IS NOT NULL AS hp, b.sk_id_curr IS NOT NULL AS hb
      FROM base LEFT JOIN p ON base.sk_id_curr = p.sk_id_curr LEFT JOIN b ON base.sk_id_curr = b.sk_id_curr)
SELECT count(*) AS applicants, count(*) FILTER (WHERE hp) AS with_payments,
       count(*) FILTER (WHERE hb) AS with_bureau, count(*) FILTER (WHERE hp AND hb) AS with_both,
       count(*) FILTER (WHERE NOT hp AND NOT hb) AS with_neither
FROM f
"""
