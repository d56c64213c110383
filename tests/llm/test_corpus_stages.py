"""Stages of the corpus pipeline on small rows."""

import base64
import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_exact_copies_keep_their_lines_and_boilerplate_goes(spark):
    rows = [(i, "one text\nin many copies") for i in range(12)] + [(20 + i, f"own {i}\nmenu") for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in corpus_pipeline.drop_boilerplate(spark, docs, "").collect()}
    assert got == {i: "one text\nin many copies" if i < 20 else f"own {i - 20}" for i, _ in rows}


def test_noise_has_no_language_and_clean_texts_stay(spark, data_root):
    """Encoded random bytes, made up for the test, among documents."""
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang").where(F.length("text") > 200)
    draw = random.Random(4)
    noise = [(-i, base64.b64encode(draw.randbytes(3000)).decode(), None) for i in range(1, 21)]
    both = docs.unionByName(spark.createDataFrame(noise, docs.schema))
    kept = [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, both, "").select("doc_id").collect()]
    assert sum(i < 0 for i in kept) <= 5 and sum(i >= 0 for i in kept) > 0.99 * docs.count()


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    text = lambda name: " ".join(f"{name}{k}" for k in range(40))
    rows = [(7, text("a")), (7, text("a")), (None, text("a")), (9, text("a") + " end"), (None, text("b")), (None, text("c")), (None, text("c")), (7, text("d"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(got, key=lambda r: r[1]) == [(7, text("a")), (None, text("b")), (None, text("c")), (7, text("d"))]
