"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekit.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); the component is its smallest node.

    Nodes take the smallest label among their neighbours and then their label's
    own label, which lets labels jump; rounds end when none changes. Links and
    labels stay distributed.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = written(both, "links")
    labels = written(
        both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component")), "labels"
    )
    while True:
        around = both.join(labels, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "component")
        least = around.union(labels).groupBy("node").agg(F.min("component").alias("component"))
        own = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        jumped = least.join(own, "component", "left").select("node", F.least("component", "further").alias("component"))
        new = written(jumped, "labels")
        old = labels.withColumnRenamed("component", "before")
        if new.join(old, "node").where("component != before").isEmpty():
            return new
        labels = new
