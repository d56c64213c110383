"""History at month ends on made-up rows: corrections that arrive out of order, for other applicants, or at a month's edge."""

from datetime import date, datetime, timezone

from featurekit.plans.month_ends import history_by_month

PAID = "sk_id_prev long, num_instalment_number long, sk_id_curr long, days_instalment double, days_entry_payment double, amt_instalment double, amt_payment double, ingested_at timestamp"
OWED = "sk_id_bureau long, sk_id_curr long, credit_day_overdue long, ingested_at timestamp"
LATE, ON_TIME = (-30.0, -20.0, 100.0, 100.0), (-30.0, -30.0, 100.0, 100.0)


def at(month, day=15, *time):
    return datetime(2024, month, day, *time, tzinfo=timezone.utc)


def tables(spark, payments=(), payment_corrections=(), bureau=(), bureau_corrections=()):
    return [
        spark.createDataFrame(list(payments), PAID), spark.createDataFrame(list(payment_corrections), f"{PAID}, correction_no long"),
        spark.createDataFrame(list(bureau), OWED), spark.createDataFrame(list(bureau_corrections), f"{OWED}, correction_no long"),
    ]


def by_month(frames, first=1, last=4):
    found = history_by_month(*frames, date(2024, first, 1), date(2024, last, 1)).collect()
    rows = {(r.month_end.month, r.sk_id_curr): tuple(r)[2:] for r in found}
    assert len(rows) == len(found)
    return rows


def test_rows_stand_until_they_are_corrected(spark):
    frames = tables(
        spark,
        payments=[(1, 1, 7, *LATE, at(1, 31, 23, 59, 59)), (1, 1, 7, *LATE, at(2, 1)), (2, 1, None, *LATE, at(1))],
        payment_corrections=[(1, 1, 8, *LATE, at(3), 2), (1, 1, 7, *ON_TIME, at(4), 1), (1, 1, 8, *LATE, at(4), 2)],
        bureau=[(5, 9, 3, at(2)), (6, 9, None, at(2))],
        bureau_corrections=[(5, 9, 4, at(2), 1), (77, 8, 2, at(4), 1)],
    )
    assert by_month(frames) == {
        (1, 7): (1, 0, 0), (2, 7): (2, 0, 0),
        (3, 8): (1, 0, 0), (4, 8): (1, 0, 2),
        (2, 9): (0, 0, 4), (3, 9): (0, 0, 4), (4, 9): (0, 0, 4),
    }
    assert by_month(frames, last=2) == {key: row for key, row in by_month(frames).items() if key[0] <= 2}
    assert by_month(frames, first=3) == {key: row for key, row in by_month(frames).items() if key[0] >= 3}


def test_months_by_utc_and_empty_tables(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert by_month(tables(spark, bureau=[(1, 1, 1, at(2, 29, 23, 59, 59))])) == {(m, 1): (0, 0, 1) for m in (2, 3, 4)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert by_month(tables(spark)) == {}
