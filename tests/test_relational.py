"""History aggregates and the validated enrichment on the hand-derived case."""

import pytest
from pyspark.sql import functions as F

from featurekit.operators.relational import DuplicateKeyError, left_enrich, validate_one_to_one
from featurekit.plans.history import enrich, enrich_with, matrix_with_repeats_set_aside


def test_enrichment_hand_case(spark):
    base = spark.createDataFrame([(1,), (2,), (3,)], "sk_id_curr long")
    bureau = spark.createDataFrame([(1, 10), (1, 5), (3, None)], "sk_id_curr long, credit_day_overdue long")
    payments = spark.createDataFrame(
        [
            (1, -30.0, -25.0, 100.0, 60.0),
            (1, -30.0, -35.0, 100.0, 40.0),
            (2, -10.0, -10.0, 50.0, 50.0),
            (2, -5.0, None, 50.0, None),
            (9, -9.0, -1.0, 10.0, 10.0),
            (None, -9.0, -1.0, 10.0, 5.0),
        ],
        "sk_id_curr long, days_instalment double, days_entry_payment double, amt_instalment double, amt_payment double",
    )
    out = {r["sk_id_curr"]: tuple(r)[1:] for r in enrich(base, payments, bureau).collect()}
    assert out == {1: (1.0, 2.0, 15.0), 2: (0.0, 0.0, 7.5), 3: (0.5, 1.0, 0.0)}


def test_medians_are_taken_without_the_other_columns(spark):
    base = spark.createDataFrame([(1,), (2,), (None,)], "sk_id_curr long")
    pay = spark.createDataFrame([(1, 4, 2)], "sk_id_curr long, payment_delay_count long, payment_diff_count long")
    bureau = spark.createDataFrame([(2, 7)], "sk_id_curr long, credit_day_overdue_sum long")
    costly = base.withColumn("feature", F.raise_error(F.lit("computed")).cast("long"))
    assert enrich_with(costly, (pay, bureau)).columns[:2] == ["sk_id_curr", "feature"]
    found = enrich_with(base.withColumn("feature", F.lit(5)), (pay, bureau)).collect()
    assert {tuple(r) for r in found} == {(1, 5, 4.0, 2.0, 7.0), (2, 5, 4.0, 2.0, 7.0), (None, 5, 4.0, 2.0, 7.0)}


def test_repeated_key_fails_even_without_match(spark):
    left = spark.createDataFrame([(1,), (1,)], "k long")
    right = spark.createDataFrame([(2,)], "k long")
    with pytest.raises(DuplicateKeyError):
        validate_one_to_one(left, right, "k")


def test_missing_keys_count_as_repeats(spark):
    left = spark.createDataFrame([(None,), (None,)], "k long")
    right = spark.createDataFrame([(2,)], "k long")
    with pytest.raises(DuplicateKeyError):
        validate_one_to_one(left, right, "k")


def test_chained_enrichment_checks_every_table(spark):
    base = spark.createDataFrame([(1,), (2,)], "k long")
    first = spark.createDataFrame([(1, 10)], "k long, a long")
    second = spark.createDataFrame([(2, 5), (3, 6), (3, 7)], "k long, b long")
    with pytest.raises(DuplicateKeyError, match="right side 2"):
        left_enrich(base, [first, second], "k")
    with pytest.raises(DuplicateKeyError, match="left side"):
        left_enrich(base.unionByName(base), [first], "k")
    out = sorted(tuple(r) for r in left_enrich(base, [first, second.where("b < 7")], "k").collect())
    assert out == [(1, 10, None), (2, None, 5)]


def test_enrichment_rejects_repeated_base_ids(spark):
    base = spark.createDataFrame([(1,), (1,)], "sk_id_curr long")
    bureau = spark.createDataFrame([(1, 10)], "sk_id_curr long, credit_day_overdue long")
    payments = spark.createDataFrame(
        [(1, -30.0, -25.0, 100.0, 60.0)],
        "sk_id_curr long, days_instalment double, days_entry_payment double, amt_instalment double, amt_payment double",
    )
    with pytest.raises(DuplicateKeyError):
        enrich(base, payments, bureau)


def test_enrichment_rejects_repeated_ids_in_an_aggregate(spark):
    base = spark.createDataFrame([(1,)], "sk_id_curr long")
    pay = spark.createDataFrame([(1, 2, 3)], "sk_id_curr long, payment_delay_count long, payment_diff_count long")
    bureau = spark.createDataFrame([(1, 4), (1, 5)], "sk_id_curr long, credit_day_overdue_sum long")
    with pytest.raises(DuplicateKeyError, match="right side 2"):
        enrich_with(base, (pay, bureau))


def test_every_applicant_is_in_the_matrix_once_or_set_aside(spark, odd_dir, tmp_out):
    matrix = matrix_with_repeats_set_aside(spark, odd_dir, tmp_out + "/history")
    aside = {r[0] for r in spark.read.parquet(tmp_out + "/history/quarantine").select("sk_id_curr").collect()}
    kept = [r[0] for r in matrix.select("sk_id_curr").collect()]
    applicants = {r[0] for r in spark.read.parquet(f"{odd_dir}/loan_applications.parquet").select("sk_id_curr").collect()}
    assert aside and len(kept) == len(set(kept)) and aside.isdisjoint(kept) and aside | set(kept) == applicants


def test_hot_applicant_history_is_exact(spark):
    # One applicant holds a third of the payment rows; the partial aggregate must
    # give the same counts however the rows are partitioned.
    from featurekit.operators.relational import payment_counts

    rows = [(1 if i % 3 == 0 else i, -10.0, -10.0 + (i % 4), 100.0, 100.0 - (i % 5)) for i in range(3000)]
    df = spark.createDataFrame(
        rows, "sk_id_curr long, days_instalment double, days_entry_payment double, amt_instalment double, amt_payment double"
    )
    expected = {}
    for k, due, paid, amt, pay in rows:
        late, short = int(paid - due > 0), int(amt - pay > 0)
        a, b = expected.get(k, (0, 0))
        expected[k] = (a + late, b + short)
    for parts in (1, 7, 32):
        got = {r["sk_id_curr"]: (r["payment_delay_count"], r["payment_diff_count"]) for r in payment_counts(df.repartition(parts)).collect()}
        assert got == expected
