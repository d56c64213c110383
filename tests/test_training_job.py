"""The job from CSV files to the training matrix against the same steps in pandas, its restart, and its stored state."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from featurekit.presets import CLIP_COLS, EXT_SOURCE_COLS, RATIOS, SENTINELS
from featurekit.sources.csv import csv_sink
from featurekit.sources.versions import newest

TABLES = ("loan_applications", "instalment_payments", "bureau_records")


def in_pandas(data_dir, selected):
    """Ids, labels and features by the documented steps, one applicant column at a time."""
    d = selected.drop_duplicates().reset_index(drop=True)
    for c, values in SENTINELS.items():
        d[c] = d[c].where(~d[c].isin(values))
    text = [c for c in d.columns if d[c].map(lambda v: isinstance(v, str)).any()]
    features = [c for c in d.columns if c not in ("sk_id_curr", "target")]
    flagged = [c for c in features if d[c].isna().mean() >= 0.15]
    numbers = d[[c for c in features if c not in text]].astype(float)
    ext = d[list(EXT_SOURCE_COLS)].astype(float)
    numbers["ext_source_mean"], numbers["ext_source_std"] = ext.mean(axis=1), ext.std(axis=1, ddof=0)
    numbers["ext_source_product"] = ext.prod(axis=1)
    for name, (a, b) in RATIOS.items():
        numbers[name] = d[a].astype(float) / d[b].astype(float).replace(0, np.nan)
    for c in CLIP_COLS:
        numbers[c] = numbers[c].clip(*numbers[c].quantile([0.01, 0.99]))
    out = numbers.fillna(numbers.median())
    out["ext_source_n_missing"] = ext.isna().sum(axis=1)
    for c in flagged:
        out[f"{c}_missing_indicator"] = d[c].isna().astype(int)
    for c in text:
        filled = d[c].fillna(min(d[c].mode()))
        levels = sorted(filled.unique())
        if len(levels) == 2:
            out[c] = (filled == levels[1]).astype(int)
        elif 3 <= len(levels) <= 5:
            for level in levels:
                out[f"{c}_{level}"] = (filled == level).astype(int)
        elif len(levels) > 5:
            merged = filled.where(filled.map(filled.value_counts(normalize=True)) >= 0.02, "RARE")
            out[c] = merged.map(merged.value_counts(normalize=True))
    out = pd.concat([d[["sk_id_curr", "target"]], out], axis=1)
    out = out[~out["sk_id_curr"].duplicated(keep=False)]
    pay = pd.read_parquet(f"{data_dir}/instalment_payments.parquet").dropna(subset=["sk_id_curr"])
    pay["payment_delay_count"] = pay["days_entry_payment"] - pay["days_instalment"] > 0
    pay["payment_diff_count"] = pay["amt_instalment"] - pay["amt_payment"] > 0
    bureau = pd.read_parquet(f"{data_dir}/bureau_records.parquet")
    for frame, columns in ((pay, ["payment_delay_count", "payment_diff_count"]), (bureau, ["credit_day_overdue"])):
        out = out.merge(frame.groupby("sk_id_curr")[columns].sum(), how="left", left_on="sk_id_curr", right_index=True)
    out = out.rename(columns={"credit_day_overdue": "credit_day_overdue_sum"})
    return out.fillna(out.median())


@pytest.fixture()
def delivery(spark, small_dir, tmp_out):
    tables = {t: spark.read.parquet(f"{small_dir}/{t}.parquet") for t in TABLES}
    for name, table in tables.items():
        csv_sink(table, f"{tmp_out}/{name}")
    return {t: f"{tmp_out}/{t}" for t in TABLES}, {t: table.schema for t, table in tables.items()}


def test_frequency_codes_are_found_later_and_unseen_levels_counted(spark, tmp_out):
    from featurekit.plans import encoders

    levels = [f"level {i}" for i in range(8)]
    # Made-up applications; the holdout has one level that training lacks, on three rows.
    rows = {"loan_applications": [(i, levels[i % 8]) for i in range(80)], "holdout_applications": [(i, levels[i % 8] if i > 2 else "new") for i in range(40)]}
    for name, own in rows.items():
        spark.createDataFrame(own, "sk_id_curr long, organization_type string").write.parquet(f"{tmp_out}/{name}.parquet")
    encoded = encoders.apply_saved_encodings_holdout(spark, tmp_out, f"{tmp_out}/store")
    assert {r.frequency for r in encoded.collect()} == {None, 0.125}
    assert encoders.stored_encodings(spark.newSession(), f"{tmp_out}/store").count() == 8
    unseen = spark.read.parquet(newest(spark, f"{tmp_out}/store", encoders.UNSEEN)).collect()
    assert [tuple(r) for r in unseen] == [("organization_type", 3)]
