"""Corrected history rows in several orders of arrival, with restarts, against SQL over all rows at once."""

import duckdb
import pytest

from featurekit.streaming import corrections as sc
from featurekit.streaming.history import read_upserted, run_to_completion

PAID = "num_instalment_number long, sk_id_curr long, days_instalment double, days_entry_payment double, amt_instalment double, amt_payment double"
SCHEMAS = {
    "instalment_payments": f"sk_id_prev long, {PAID}",
    "payment_corrections": f"sk_id_prev long, correction_no long, {PAID}",
    "bureau_records": "sk_id_bureau long, sk_id_curr long, credit_day_overdue long",
    "bureau_corrections": "sk_id_bureau long, correction_no long, sk_id_curr long, credit_day_overdue long",
}

NAN = float("nan")
LATE, SHORT = (-30.0, -20.0, 100.0, 100.0), (-30.0, -30.0, 100.0, 60.0)

#: Made-up rows: repeats, payments without applicant, unpaid and NaN amounts, copies of corrections, corrections that name
#: another applicant or correct nothing delivered, and applicants 5 and 8, who are left without rows.
ROWS = {
    "instalment_payments": [
        (1, 1, 1, *LATE), (1, 1, 1, *LATE), (1, 1, None, *SHORT), (1, 2, 1, *SHORT), (2, 1, 5, *LATE),
        (3, 1, 2, -1.0, None, 10.0, None), (3, 2, 2, -1.0, NAN, 10.0, NAN), (4, 1, None, *LATE),
    ],
    "payment_corrections": [
        (1, 2, 1, 1, *LATE), (1, 3, 1, 1, *SHORT), (1, 3, 1, 1, *SHORT), (1, 1, 1, 1, -1.0, None, 5.0, None),
        (2, 1, 1, 6, *LATE), (9, 1, 1, 7, *SHORT), (4, 1, 1, 3, *LATE),
    ],
    "bureau_records": [(100, 1, 5), (101, 2, None), (133, 8, 9), (134, 4, 7)],
    "bureau_corrections": [(133, 1, 2, 4), (133, 2, 1, 3), (100, 1, 1, None), (500, 1, 9, 2)],
}


def expected(rows):
    con = duckdb.connect()
    for name, schema in SCHEMAS.items():
        con.execute(f"CREATE TABLE {name} ({schema.replace(' long', ' BIGINT')})")
        con.executemany(f"INSERT INTO {name} VALUES ({', '.join('?' * len(rows[name][0]))})", rows[name])
    return sorted(con.execute(sc.CORRECTED_HISTORY_SQL).fetchall())


@pytest.mark.parametrize("wave_of", [lambda table, i: i % 2, lambda table, i: "corrections" not in table])
def test_any_order_of_arrival_gives_the_same_table(spark, tmp_out, wave_of):
    make = {True: sc.payment_entries, False: sc.bureau_entries}
    for wave in (0, 1, 2):  # nothing lands before the last start
        entries = None
        for name, schema in SCHEMAS.items():
            landed = [row for i, row in enumerate(ROWS[name]) if int(wave_of(name, i)) == wave]
            spark.createDataFrame(landed, schema).coalesce(1).write.parquet(f"{tmp_out}/{name}/wave={wave}")
            stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{tmp_out}/{name}")
            own = make["payment" in name](stream)
            entries = own if entries is None else entries.union(own)
        run_to_completion(sc.upsert_changes(sc.history_changes(entries), f"{tmp_out}/table", f"{tmp_out}/progress"))
    found = sorted(map(tuple, sc.corrected_history(read_upserted(spark, f"{tmp_out}/table")).collect()))
    assert found == expected(ROWS)
    assert not {5, 8} & {row[0] for row in found}


def test_a_batch_takes_back_what_its_corrections_replace(spark):
    """Made-up entries: in the second batch, one record is corrected first, one again, one by an older number, and an original comes too late."""
    rows = [
        ("payment", 1, 1, None, 7, 1, 1, 0, 0, 0, False), ("payment", 1, 1, None, 8, 1, 0, 1, 0, 0, False), ("payment", 1, 1, 1, 9, 1, 0, 0, 0, 1, True),
        ("bureau", 0, 5, 1, 7, 1, 0, 0, 4, 0, True), ("bureau", 0, 5, 3, 7, 1, 0, 0, 6, 1, True), ("bureau", 0, 5, None, 7, 1, 0, 0, 90, 1, False),
        ("bureau", 0, 6, 2, 7, 1, 0, 0, 5, 0, True), ("bureau", 0, 6, 1, 8, 1, 0, 0, 50, 1, True),
    ]
    log = spark.createDataFrame(rows, sc.LOG)
    changes = sc.batch_changes(log, sc.standing_corrections(log, 1), 1)
    assert sorted(map(tuple, changes.collect())) == [(7, -1, -1, 0, 2), (8, -1, 0, -1, 0), (9, 1, 0, 0, 0)]
