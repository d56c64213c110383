"""Bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lowest(rows: DataFrame, label: str, spread: str, wanted: int) -> DataFrame:
    """The rows of each label whose ``spread``, a 64-bit hash, is low enough for about twice ``wanted`` different ones.

    Ranking the rest to find the first ``wanted`` then takes few rows, however
    many a label has. Labels with fewer hashes than that keep all rows. There is
    a limit for each label, as there is a weight for each in a model of them.
    """
    found = rows.groupBy(F.col(label).alias("of")).agg(F.approx_count_distinct(spread).alias("hashes"))
    share = F.least(2.0 * wanted / F.col("hashes"), F.lit(1.0))
    limits = found.select("of", ((share - 0.5) * 2.0**64).alias("limit"))
    return rows.join(F.broadcast(limits), F.col(label) == F.col("of")).where(F.col(spread) <= F.col("limit")).select(*rows.columns)
