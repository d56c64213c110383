"""History aggregates and validated one-to-one left joins.

History tables are aggregated to one row per key *before* they are joined, so
the join moves one row per applicant instead of every payment row. Sums and
counts are combined map-side, which keeps an applicant holding a tenth of all
payment rows from overloading one task.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekit.functions import col, difference, positive_flag


class DuplicateKeyError(ValueError):
    """A side of a one-to-one join repeats a key."""


def payment_flags(payments: DataFrame) -> dict[str, Column]:
    """Per-row lateness and shortfall: differences and their 0/1 positive flags."""
    delay = difference("days_entry_payment", "days_instalment")
    diff = difference("amt_instalment", "amt_payment")
    return {
        "payment_delay": delay,
        "payment_diff": diff,
        "payment_delay_flag": positive_flag(delay),
        "payment_diff_flag": positive_flag(diff),
    }


def grouped_flag_counts(df: DataFrame, key: str, flags: Mapping[str, Column],
                        row_count: str | None = None) -> DataFrame:
    """Per key, the number of rows where each flag is 1; rows with a missing key are dropped."""
    aggs = []
    if row_count:
        aggs.append(F.count(F.lit(1)).alias(row_count))
    aggs += [F.sum(flag).cast("long").alias(name) for name, flag in flags.items()]
    return df.where(col(key).isNotNull()).groupBy(col(key).alias(key)).agg(*aggs)


def grouped_sums(df: DataFrame, key: str, sums: Mapping[str, str], row_count: str | None = None) -> DataFrame:
    """Per key, the sum of each column with missing skipped; an all-missing group sums to 0."""
    aggs = []
    if row_count:
        aggs.append(F.count(F.lit(1)).alias(row_count))
    aggs += [F.coalesce(F.sum(col(c)), F.lit(0)).alias(name) for name, c in sums.items()]
    return df.where(col(key).isNotNull()).groupBy(col(key).alias(key)).agg(*aggs)


def payment_counts(payments: DataFrame, key: str = "sk_id_curr", with_rows: bool = False) -> DataFrame:
    """Late and underpaid payment rows per applicant (each split part counts)."""
    f = payment_flags(payments)
    return grouped_flag_counts(
        payments,
        key,
        {"payment_delay_count": f["payment_delay_flag"], "payment_diff_count": f["payment_diff_flag"]},
        row_count="payment_rows" if with_rows else None,
    )


def bureau_overdue(bureau: DataFrame, key: str = "sk_id_curr", with_rows: bool = False) -> DataFrame:
    """Total current overdue days per applicant over its bureau records."""
    return grouped_sums(
        bureau.select(col(key), col("credit_day_overdue").cast("long").alias("credit_day_overdue")),
        key,
        {"credit_day_overdue_sum": "credit_day_overdue"},
        row_count="bureau_rows" if with_rows else None,
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys that occur more than once, with their row counts (missing keys count as one key)."""
    return df.groupBy(col(key).alias(key)).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def validate_unique_keys(frames: Sequence[tuple[str, DataFrame]], key: str) -> None:
    """Fail, naming the table, if any of the labelled tables repeats a key.

    All tables are checked in one job. Runs as an action: a lazily attached
    assertion column would be pruned away.
    """
    bad = None
    for label, df in frames:
        part = repeated_keys(df.select(key), key).select(F.lit(label).alias("side"), col(key).alias("key"))
        bad = part if bad is None else bad.unionByName(part)
    if bad is None:
        return
    sample = bad.limit(5).collect()
    if sample:
        side = sample[0]["side"]
        keys = [r["key"] for r in sample if r["side"] == side]
        raise DuplicateKeyError(f"{side} of the join on {key} repeats keys, e.g. {keys}")


def validate_one_to_one(left: DataFrame, right: DataFrame, key: str) -> None:
    """Fail if either side repeats a key, whether or not it matches the other side."""
    validate_unique_keys([("left side", left), ("right side", right)], key)


def left_enrich(base: DataFrame, others: Sequence[DataFrame], key: str, validate: bool = True) -> DataFrame:
    """Chain left equi-joins on ``key``, keeping every base row and the base column order.

    With ``validate``, the base and every joined table must hold one row per
    key; a left join with such a table keeps the base's keys unique, so one
    check before joining covers the whole chain.
    """
    if validate:
        validate_unique_keys(
            [("left side", base)] + [(f"right side {i + 1}", other) for i, other in enumerate(others)], key
        )
    out = base
    for other in others:
        out = out.join(other, on=key, how="left")
    base_cols = list(base.columns)
    added = [c for c in out.columns if c not in base_cols]
    return out.select(*[col(c) for c in base_cols + added])


def fill_with_values(df: DataFrame, fills: Mapping[str, float | None], cast: str = "double") -> DataFrame:
    """Cast the named columns and replace their missing values by fixed fill values."""
    return df.select(
        *[
            (
                F.coalesce(col(c).cast(cast), F.lit(fills[c]).cast(cast)) if fills[c] is not None else col(c).cast(cast)
            ).alias(c)
            if c in fills
            else col(c)
            for c in df.columns
        ]
    )
