"""Places of rows in a sorted order, counted without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurekit.llm.tables import written

#: Bits of a written row number that count the rows of one partition.
ROW_BITS = 33


def placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``tree``, ``place`` and ``total``, which replace columns of these names.

    ``place`` counts the rows of a group from 0 in the given order, nulls first,
    ``total`` is their number, and ``tree`` a number for each group that ascends
    with it. Groups may be null and of any size: rows are sorted in ranges, and
    only the row count of each group and range is added up across ranges.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    kept = [c for c in rows.columns if c not in ("tree", "place", "total")]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged = written(ranged.select(*kept, F.monotonically_increasing_id().alias("_row")), "ordered-rows")
    ranged = ranged.withColumn("_part", F.shiftright("_row", ROW_BITS))
    spans = ranged.groupBy(F.col(group).alias("_group"), "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    own = Window.partitionBy("_group")
    before = F.sum("_n").over(own.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.select(
        "_group", "_part", "_first", F.coalesce(before, F.lit(0)).alias("_before"),
        F.min("_first").over(own).alias("tree"), F.sum("_n").over(own).alias("total"),
    ).withColumnRenamed("_part", "_of")
    same = (F.col("_part") == F.col("_of")) & F.col(group).eqNullSafe(F.col("_group"))
    return ranged.join(spans, same).select(*kept, "tree", (F.col("_row") - F.col("_first") + F.col("_before")).alias("place"), "total")
