"""The area under the ROC curve of many columns against comparing all pairs of rows."""

import math
import random
from featurekit.plans.statistics import feature_label_separation


def all_pairs(values, labels):
    known = [(v, y) for v, y in zip(values, labels) if v is not None and not math.isnan(v)]
    good, bad = [v for v, y in known if y == 0], [v for v, y in known if y == 1]
    won = sum((b > g) + (b == g) / 2 for b in bad for g in good)
    return len(known), won / (len(good) * len(bad)) if good and bad else None


def test_application_features_equal_pairs(spark, small_dir):
    found = {r.feature: r for r in feature_label_separation(spark, small_dir).collect()}
    rows = spark.read.parquet(f"{small_dir}/loan_applications.parquet").distinct().select("target", "ext_source_3", "days_employed").collect()
    labels = [r.target for r in rows]
    employed = [None if r.days_employed == 365243 else r.days_employed for r in rows]
    for name, values in (("ext_source_3", [r.ext_source_3 for r in rows]), ("days_employed", employed)):
        count, auc = all_pairs(values, labels)
        assert found[name].present_count == count and math.isclose(found[name].auc, auc, abs_tol=1e-12)
    assert {"payment_delay_count", "credit_day_overdue_sum", "credit_income_ratio", "ext_source_std"} <= found.keys()
