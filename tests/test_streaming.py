"""Streaming jobs over small landing folders written by the test, in two waves with a restart."""

from pyspark.sql import functions as F

from featurekit.streaming import history as sh
from featurekit.streaming import intake as si

PAY_SCHEMA = (
    "sk_id_prev long, sk_id_curr long, num_instalment_version double, num_instalment_number long, "
    "days_instalment double, days_entry_payment double, amt_instalment double, amt_payment double"
)
BUR_SCHEMA = "sk_id_bureau long, sk_id_curr long, credit_day_overdue long"

WAVE1 = [(1, 1, 1.0, 1, -30.0, -25.0, 100.0, 60.0), (1, 1, 1.0, 1, -30.0, -35.0, 100.0, 40.0), (2, 2, 1.0, 1, -10.0, -10.0, 50.0, 50.0)]
WAVE2 = [(2, 2, 1.0, 2, -5.0, None, 50.0, None), (3, None, 1.0, 1, -9.0, -1.0, 10.0, 5.0), (1, 1, 1.0, 1, -30.0, -25.0, 100.0, 60.0)]


def stream_of(spark, path, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(path)


def test_payment_counts_survive_restart(spark, tmp_out):
    land, table, ckpt = tmp_out + "/land", tmp_out + "/table", tmp_out + "/ckpt"
    spark.createDataFrame(WAVE1, PAY_SCHEMA).write.parquet(land + "/w1")
    sh.run_to_completion(sh.upsert_batches(sh.payment_count_updates(stream_of(spark, land, PAY_SCHEMA)), table, ckpt))
    first = {r["sk_id_curr"]: tuple(r)[1:] for r in sh.read_upserted(spark, table).collect()}
    assert first == {1: (2, 1, 2), 2: (1, 0, 0)}
    spark.createDataFrame(WAVE2, PAY_SCHEMA).write.parquet(land + "/w2")
    for _ in range(2):  # the second restart finds nothing new and must change nothing
        sh.run_to_completion(sh.upsert_batches(sh.payment_count_updates(stream_of(spark, land, PAY_SCHEMA)), table, ckpt))
        out = {r["sk_id_curr"]: tuple(r)[1:] for r in sh.read_upserted(spark, table).collect()}
        assert out == {1: (3, 2, 3), 2: (2, 0, 0)}


def test_many_small_files_share_a_batch(spark, tmp_out):
    spark.createDataFrame(WAVE1 + WAVE2, PAY_SCHEMA).repartition(6).write.parquet(tmp_out + "/land")
    query = sh.upsert_batches(sh.payment_count_updates(sh.history_stream(spark, tmp_out + "/land", PAY_SCHEMA)), tmp_out + "/table", tmp_out + "/ckpt")
    sh.run_to_completion(query)
    assert spark.read.parquet(tmp_out + "/table").select(sh.BATCH_COL).distinct().count() == 1
    assert sorted(map(tuple, sh.read_upserted(spark, tmp_out + "/table").collect())) == [(1, 3, 2, 3), (2, 2, 0, 0)]


def test_compacted_reads_match_full_log(spark, tmp_out):
    land, table, ckpt = tmp_out + "/land", tmp_out + "/table", tmp_out + "/ckpt"

    def run():
        updates = sh.payment_count_updates(stream_of(spark, land, PAY_SCHEMA))
        sh.run_to_completion(sh.upsert_batches(updates, table, ckpt))

    spark.createDataFrame(WAVE1, PAY_SCHEMA).write.parquet(land + "/w1")
    run()
    sh.compact_upserts(spark, table, tmp_out + "/snap1")
    spark.createDataFrame(WAVE2, PAY_SCHEMA).write.parquet(land + "/w2")
    run()
    full = sorted(tuple(r) for r in sh.read_upserted(spark, table).collect())
    assert full == [(1, 3, 2, 3), (2, 2, 0, 0)]
    assert sorted(tuple(r) for r in sh.read_upserted(spark, table, snapshot_path=tmp_out + "/snap1").collect()) == full
    sh.compact_upserts(spark, table, tmp_out + "/snap2", previous_snapshot=tmp_out + "/snap1")
    assert sorted(tuple(r) for r in sh.read_upserted(spark, table, snapshot_path=tmp_out + "/snap2").collect()) == full


def test_history_upsert_combines_both_streams(spark, tmp_out):
    pay, bur = tmp_out + "/pay", tmp_out + "/bur"
    spark.createDataFrame(WAVE1 + WAVE2, PAY_SCHEMA).write.parquet(pay + "/w1")
    spark.createDataFrame([(10, 1, 5), (11, 1, None), (12, 7, None)], BUR_SCHEMA).write.parquet(bur + "/w1")
    updates = sh.history_updates(stream_of(spark, pay, PAY_SCHEMA), stream_of(spark, bur, BUR_SCHEMA))
    sh.run_to_completion(sh.upsert_batches(updates, tmp_out + "/t", tmp_out + "/c"))
    out = {r["sk_id_curr"]: tuple(r)[1:] for r in sh.read_upserted(spark, tmp_out + "/t").collect()}
    assert out == {1: (2, 3, 5), 2: (0, 0, 0), 7: (0, 0, 0)}


def test_intake_stream_loads_each_file_once(spark, tmp_out):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    # Made-up delivery records for the test; record 2 of b.csv is truncated.
    recs = [("a.csv", 0, "ID,NAME"), ("a.csv", 1, '1,"x, y"'), ("b.csv", 0, "ID,NAME"), ("b.csv", 1, "2,NA"), ("b.csv", 2, "3")]
    land = tmp_out + "/land"
    for i, fname in enumerate(["a.csv", "b.csv"]):
        # One landed Parquet file per delivered file, so its header and records arrive together.
        spark.createDataFrame([r for r in recs if r[0] == fname], si.RECORD_SCHEMA).coalesce(1).write.parquet(f"{land}/f{i}")
        for _ in range(2):
            q = si.start_intake(si.record_stream(spark, land), schema, tmp_out + "/t", tmp_out + "/q", tmp_out + "/c")
            sh.run_to_completion(q)
    loaded = sorted((r["file_name"], r["record_no"], r["id"], r["name"]) for r in si.read_loaded(spark, tmp_out + "/t").collect())
    assert loaded == [("a.csv", 1, 1, "x, y"), ("b.csv", 1, 2, None)]
    quarantined = spark.read.parquet(tmp_out + "/q").select("file_name", "record_no", "record_text").collect()
    assert [tuple(r) for r in quarantined] == [("b.csv", 2, "3")]
    assert F is not None
