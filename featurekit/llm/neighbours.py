"""Values of the next row in an order, without sorting all rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of ids for each shuffle partition.
RANGES = 4


def with_next(rows: DataFrame, id: str, values: dict[str, Column], following: dict[str, str]) -> DataFrame:
    """``rows`` with ``values``, and with those of the row that has the next smaller id, named by ``following``.

    After the smallest id comes the largest; null is smaller than any other.
    Rows of equal ids follow each other. Rows move once, to the range of their id,
    where ``values`` are computed and a copy of the last row of the range below
    waits for the smallest. Only the largest id of each range is gathered; their
    number depends on the shuffle partitions alone. ``id`` is a whole number.
    """
    spark = rows.sparkSession
    ranges = RANGES * int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(id).cast("long"), F.lit(-(1 << 63)))
    keyed = rows.withColumn("_key", key)
    bounds = sorted(set(keyed.approxQuantile("_key", [i / ranges for i in range(1, ranges)], 0.25 / ranges)))
    below = F.filter(F.array(*map(F.lit, bounds)).cast("array<double>"), lambda bound: bound < F.col("_key"))
    keyed = keyed.withColumn("_range", F.size(below))
    largest = sorted(map(tuple, keyed.groupBy("_range").agg(F.max("_key")).collect()))
    waiting = [(last, number) for (_, last), (number, _) in zip([largest[-1], *largest], largest)] if largest else []
    copies = keyed.join(F.broadcast(spark.createDataFrame(waiting, "_key long, _for int")), "_key")
    copies = copies.withColumn("_range", F.col("_for")).select(*rows.columns, "_key", "_range", F.lit(0).alias("_own"))
    both = keyed.select("*", F.lit(1).alias("_own")).union(copies.select(*rows.columns, "_key", "_range", "_own"))
    order = Window.partitionBy("_range").orderBy("_own", "_key")
    sorted_rows = both.repartition("_range").sortWithinPartitions("_range", "_own", "_key").withColumns(values)
    return sorted_rows.withColumns({name: F.lag(c).over(order) for c, name in following.items()}).where("_own = 1").drop("_key", "_range", "_own")
