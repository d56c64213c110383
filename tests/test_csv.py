"""CSV parsing and writing: quoting, missing tokens, truncated records, round trips."""

import csv

from featurekit.sources.csv import csv_scan, csv_sink, field_count_mismatches, typed_records

# Made-up delivery records for the test: quoted commas, doubled quotes, missing
# tokens, a truncated record and a field with surrounding spaces.
RECORDS = [
    ("f1.csv", 0, "ID,NAME,AMOUNT,NOTE"),
    ("f1.csv", 1, '1,"Smith, J",10.5,"said ""hi"""'),
    ("f1.csv", 2, "2,NA,,None"),
    ("f1.csv", 3, "3, padded ,7"),
    ("f1.csv", 4, '4,"",#N/A,n/a'),
    ("f2.csv", 0, "ID,NAME,AMOUNT,NOTE"),
    ("f2.csv", 1, "5,x,1e3,"),
    ("f2.csv", 2, "6,y,-2,z,extra"),
]


def records(spark):
    return spark.createDataFrame(RECORDS, "file_name string, record_no long, record_text string")


def test_typed_records_match_python_csv(spark):
    typed, _ = typed_records(records(spark))
    assert [f.dataType.simpleString() for f in typed.schema.fields] == ["string", "bigint", "bigint", "string", "double", "string"]
    got = {(r["file_name"], r["record_no"]): tuple(r)[2:] for r in typed.collect()}
    na = {"", "NA", "None", "#N/A", "n/a"}
    for fn, no, text in RECORDS:
        if no == 0:
            continue
        fields = next(csv.reader([text]))[:4]
        fields += [""] * (4 - len(fields))
        exp = [None if f in na else f for f in fields]
        g = got[(fn, no)]
        assert g[0] == int(exp[0])
        assert g[1] == exp[1]
        assert g[2] == (float(exp[2]) if exp[2] is not None else None)
        assert g[3] == exp[3]


def test_field_count_mismatches(spark):
    _, data = typed_records(records(spark))
    bad = sorted((r["file_name"], r["record_no"], r["field_count"], r["expected_count"]) for r in field_count_mismatches(data).collect())
    assert bad == [("f1.csv", 3, 3, 4), ("f2.csv", 2, 5, 4)]


def test_declared_schema_by_header_name(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("amount", T.DoubleType()), T.StructField("id", T.LongType())])
    typed, _ = typed_records(records(spark), schema)
    assert typed.columns == ["file_name", "record_no", "amount", "id"]
    assert typed.where("id = 5").first()["amount"] == 1000.0


def test_round_trip_keeps_strings_nulls_and_doubles(spark, tmp_out):
    # Made-up text values covering commas, quotes, spaces, line breaks, empty strings and non-ASCII letters.
    rows = [(1, "a,b", 0.1), (2, 'say "x"', 1e-300), (3, "  lead and trail  ", None), (4, "", 2.0 / 3.0),
            (5, None, -0.0), (6, "Ärzte\nzweite Zeile", 123456789.123456789)]
    df = spark.createDataFrame(rows, "id long, s string, x double")
    csv_sink(df, tmp_out + "/rt")
    back = csv_scan(spark, tmp_out + "/rt", df.schema, multiline=True, exact_text=True)
    assert sorted(back.collect(), key=lambda r: r["id"]) == sorted(df.collect(), key=lambda r: r["id"])


def test_scan_infers_types_and_missing_tokens(spark, tmp_out):
    path = tmp_out + "/inf"
    import os

    os.makedirs(path)
    # Made-up CSV file for the test.
    with open(path + "/part-0.csv", "w") as f:
        f.write("id,amount,code,empty\n1,2.5,NA,\n2,N/A,x,\n3,1e3,\"y, z\",NaN\n")
    df = csv_scan(spark, path)
    assert [t.simpleString() for t in (f.dataType for f in df.schema.fields)] == ["bigint", "double", "string", "double"]
    rows = sorted(map(tuple, df.collect()))
    assert rows == [(1, 2.5, None, None), (2, None, "x", None), (3, 1000.0, "y, z", None)]


def test_selection_job_writes_csv(spark, small_dir, tmp_out):
    from featurekit.plans.selection import run_selection

    out = run_selection(spark, small_dir, "holdout_applications", tmp_out + "/sel")
    back = csv_scan(spark, tmp_out + "/sel", out.schema)
    assert back.exceptAll(out).count() == 0 and out.exceptAll(back).count() == 0


def test_enrichment_writes_table_and_preview(spark, small_dir, tmp_out):
    from featurekit.plans.history import enrich_training_history, write_enrichment

    enriched = enrich_training_history(spark, small_dir)
    write_enrichment(enriched, tmp_out, "train_history")
    full = csv_scan(spark, tmp_out + "/train_history", enriched.schema)
    head = csv_scan(spark, tmp_out + "/train_history_1000", enriched.schema)
    assert full.count() == enriched.count()
    ids = sorted(r[0] for r in enriched.select("sk_id_curr").collect())[:1000]
    assert sorted(r[0] for r in head.select("sk_id_curr").collect()) == ids


def test_every_record_is_split_or_set_aside(spark):
    """Made-up records: empty and quoted first fields, a file without header, a number that is none, and 70 layouts."""
    from pyspark.sql import types as T

    rows = [("a", 0, "X,Y,Z"), ("a", 1, ",a,b"), ("a", 2, ",,"), ("a", 3, '"q,1",,2'), ("a", 4, ",5"), ("lost", 1, "1,2,3")]
    rows += [(f"f{i}", n, text) for i in range(70) for n, text in ((0, f"X,C{i}"), (1, f"{i},v"))]
    df = spark.createDataFrame(rows, "file_name string, record_no long, record_text string")
    typed, data = typed_records(df)
    assert len(typed.columns) == 2 + 3 + 70
    assert {r.record_no: (r.x, r.y, r.z) for r in typed.where("file_name = 'a'").collect()} == {
        1: (None, "a", "b"), 2: (None, None, None), 3: ("q,1", None, "2"), 4: (None, "5", None)
    }
    assert {(r.file_name, r.record_no) for r in field_count_mismatches(data).collect()} == {("a", 4), ("lost", 1)}
    _, data = typed_records(df.where("file_name = 'a'"), T.StructType([T.StructField("x", T.LongType())]))
    assert {r.record_no for r in field_count_mismatches(data).collect()} == {3, 4}


def test_records_are_split_once(spark):
    """No filter and no function that runs for each column may split the text of a record again."""
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("amount", T.DoubleType())])
    typed, data = typed_records(records(spark), schema)
    for found in (typed, field_count_mismatches(data)):
        steps = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
        splits = [step for step in steps if "regexp_extract_all" in step]
        assert splits and all("Generate explode(" in step and step.count("regexp_extract_all") == 1 for step in splits)
