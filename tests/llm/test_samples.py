"""Bounded samples of labelled rows."""

from pyspark.sql import functions as F

from featurekit.llm.samples import lowest


def test_lowest_hashes_of_each_label(spark):
    """Large labels lose most rows but none of the wanted ones; small labels lose none; repeated rows count once."""
    rows = spark.range(20_000).select(F.when(F.col("id") < 30, "few").otherwise("many").alias("label"), F.xxhash64("id").alias("h"))
    copies = spark.range(5000).select(F.lit("few").alias("label"), F.lit(5).cast("long").alias("h"))
    rows = rows.union(copies)
    kept = {x: {r.h for r in lowest(rows, "label", "h", 100).where(F.col("label") == x).collect()} for x in ("few", "many")}
    given = {x: sorted({r.h for r in rows.where(F.col("label") == x).collect()}) for x in ("few", "many")}
    assert kept["few"] == set(given["few"])
    assert set(given["many"][:100]) <= kept["many"] and len(kept["many"]) < 300
    assert lowest(rows.limit(0), "label", "h", 100).count() == 0
