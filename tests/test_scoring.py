"""A stored risk model applied to CSV records as they land, and how well the model ranks."""

import csv
import io
import math

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from featurekit.plans.model import default_risk_model_evaluation
from featurekit.streaming import intake as si
from featurekit.streaming import scoring as ss
from featurekit.streaming.history import run_to_completion


@pytest.fixture()
def signalled(spark, small_dir, tmp_out):
    """The given tables, with a label that follows one external score (changed for the test)."""
    for name in ("loan_applications", "instalment_payments", "bureau_records"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name == "loan_applications":
            more = spark.range(8).select(F.col("id").alias("copy"))
            table = table.crossJoin(more).withColumn("sk_id_curr", F.col("sk_id_curr") * 10 + F.col("copy"))
            spread = F.pmod(F.xxhash64("sk_id_curr"), F.lit(1000)) / 1000
            table = table.withColumn("ext_source_2", spread).withColumn("target", (spread < 0.3).cast("long")).drop("copy")
        table.write.parquet(f"{tmp_out}/{name}.parquet")
    return tmp_out


def test_model_beats_chance_on_a_known_signal(spark, signalled):
    spark.range(3).observe(Observation(), F.count("id").alias("n")).count()  # a session that has observed a query
    found = {r.metric: r.value for r in default_risk_model_evaluation(spark, signalled).collect()}
    assert found["validation_auc"] > 0.9
    assert found["training_rows"] > found["validation_rows"] > 0


def test_each_complete_record_is_scored_once_whatever_lands_with_it(spark, small_dir, tmp_out):
    schema = spark.read.parquet(f"{small_dir}/holdout_applications.parquet").schema
    records = [tuple(r) for r in spark.read.parquet(f"{small_dir}/intake_csv_records.parquet").orderBy("file_name", "record_no").collect()]
    name, header = records[0][0], records[0][2]
    body = [r[2] for r in records if r[0] == name and r[1] > 0 and len(next(csv.reader([r[2]]))) == len(header.split(","))]
    n = len(body)
    # Made-up files: the same applicants twice, a truncated record, text where a number belongs, and a file without header.
    odd = io.StringIO()
    csv.writer(odd).writerow("many" if name == "CNT_CHILDREN" else field for name, field in zip(*csv.reader([header, body[0]])))
    files = {"a.csv": [header, *body[:5]], "b.csv": [header, *body, "1,2,3", odd.getvalue().strip()]}
    landed = {f: [(f, i, text) for i, text in enumerate(lines)] for f, lines in files.items()}
    landed["c.csv"] = [("c.csv", 1, body[0])]
    ss.store_risk_model(spark, small_dir, f"{tmp_out}/store")
    for name, rows in landed.items():
        spark.createDataFrame(rows, si.RECORD_SCHEMA).coalesce(1).write.parquet(f"{tmp_out}/landing/{name}")
        risk = ss.load_risk_model(spark, f"{tmp_out}/store")
        for _ in range(2):  # the second start finds nothing new
            stream = si.record_stream(spark, f"{tmp_out}/landing")
            run_to_completion(ss.start_scoring(stream, risk, schema, f"{tmp_out}/scores", f"{tmp_out}/aside", f"{tmp_out}/progress"))
    found = {(r.file_name, r.record_no): r for r in si.read_loaded(spark, f"{tmp_out}/scores").collect()}
    assert si.read_loaded(spark, f"{tmp_out}/scores").count() == len(found)
    assert set(found) == {("a.csv", i) for i in range(1, 6)} | {("b.csv", i) for i in (*range(1, n + 1), n + 2)}
    assert all(math.isclose(found["a.csv", i].score, found["b.csv", i].score, rel_tol=1e-12) for i in range(1, 6))
    assert all(0 <= r.score <= 1 for r in found.values()) and len({r.score for r in found.values()}) > 3
    aside = {(r.file_name, r.record_no, r.record_text) for r in spark.read.parquet(f"{tmp_out}/aside").collect()}
    assert aside == {("b.csv", n + 1, "1,2,3"), ("c.csv", 1, body[0])}
