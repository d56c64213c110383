"""The preview of a CSV delivery against its files read line by line."""

import csv
import os

from featurekit.plans.intake import first_records, write_preview
from featurekit.sources.csv import NA_TOKENS


def test_preview_keeps_file_order_however_files_are_split(spark, tmp_out):
    # Made-up files: a name that sorts after a longer one's start, quoted commas, missing values, a truncated record and no records.
    files = {
        "b.csv": ["ID,NAME,NOTE"] + [f'{i},"n, {i}"," said ""{i}"" "' for i in range(700)],
        "a.csv": ["ID,NAME,NOTE", "1,NA,", "2", *(f"{i}, x ,é" for i in range(3, 400))],
        "a.csv.2": ["ID,NAME,NOTE"],
        "c.csv": ["ID,NAME,NOTE"] + ["9,,nan"] * 50,
    }
    for name, lines in files.items():
        os.makedirs(f"{tmp_out}/files/file_name={name}")
        with open(f"{tmp_out}/files/file_name={name}/data.csv", "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    expected = []
    for name in sorted(files):
        for place, fields in enumerate(csv.reader(files[name][1:]), 1):
            expected.append((len(expected) + 1, name, place, [None if f in NA_TOKENS else f for f in fields]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("900", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found = sorted(map(tuple, first_records(spark, f"{tmp_out}/files").collect()))
            assert found == expected[:1000]
            assert sorted(map(tuple, first_records(spark, f"{tmp_out}/files", 5000).collect())) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    write_preview(spark, f"{tmp_out}/files", f"{tmp_out}/preview", 10)
    rows = spark.read.option("header", True).csv(f"{tmp_out}/preview_10")
    assert rows.columns == ["file_name", "record_no", "ID", "NAME", "NOTE"]
    assert [r.ID for r in rows.collect()] == [str(i) for i in range(1, 11)]
