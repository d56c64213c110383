"""Repeats of documents that bring every source to its weight in a training mix.

Every document gets the whole copies that its source's target allows. What is
then still wanted of a source is drawn by Pareto sampling: documents are ranked
by their random odds divided by their odds of inclusion, and taken from the
front until the wanted number of words is reached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurekit.llm.places import placed
from featurekit.llm.tables import written
from featurekit.sources.tables import read_table

#: Ranges of ranks whose words are counted before documents are looked at singly.
RANGES = 1 << 16

#: Documents of each size class (powers of two) that may fill the last gap of a source.
FILLERS = 64

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``, which shares the total of all sizes by weight.

    Sources take the weights in turn, ordered by code point, null last. A target
    stops at ``most`` times the size of its source; the excess is shared again
    by weight among the others until none is above.
    """
    ordered = placed(sizes.select("source", "source_size", F.lit(0).alias("all"), F.isnull("source").alias("last")), "all", ["last", "source"])
    turn = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights)).cast("int"))
    weighted = written(ordered.select("source", "source_size", turn.alias("weight")), "source-weights")
    level = 0.0
    while True:
        above = level * F.col("weight") > most * F.col("source_size")
        found = weighted.agg(
            F.sum(F.when(above, -(most - 1) * F.col("source_size")).otherwise(F.col("source_size"))).alias("left"),
            F.sum(F.when(~above, F.col("weight"))).alias("weight"),
        ).first()
        if not found.weight or found.left / found.weight <= level:
            break
        level = found.left / found.weight
    return weighted.select("source", "source_size", F.least(level * F.col("weight"), (most * F.col("source_size")).cast("double")).alias("target"))


def _with_source(rows: DataFrame, values: DataFrame) -> DataFrame:
    """``rows`` beside the values of their source, which may be null."""
    return rows.join(values.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _fillers(gap: Column, candidates: Column) -> Column:
    """The draws of candidates (size, rank, draw), largest first, that fit into the gap one after another."""
    start = F.struct(gap.alias("gap"), F.array().cast("array<long>").alias("taken"))

    def step(held: Column, c: Column) -> Column:
        taken = F.struct((held["gap"] - c["size"]).alias("gap"), F.array_append(held["taken"], c["draw"]).alias("taken"))
        return F.when(c["size"] <= held["gap"], taken).otherwise(held)

    return F.aggregate(F.sort_array(candidates, asc=False), start, step)["taken"]


def mixed_copies(
    docs: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text", weights: Sequence[float] = (1, 2, 3), most: int = 3, seed: int = 0
) -> DataFrame:
    """How often each document is taken so that every source comes to its target (see `source_targets`).

    Sizes are numbers of words; a null text has none. A document is taken whole:
    as often as its target holds its source, rounded down, and once more if it is
    drawn. Its odds of that are those of its source, less the share of the wanted
    words that it would fill alone. Since documents are drawn until the wanted
    words are reached, a few small ones fill the gap that is left before a large one.

    Returns id, size, source_size, target, copies and taken (words, repeats
    counted), one row for each input row. The draw depends only on ``seed`` and
    the row's id, source and text, so reruns agree, and rows equal in all three
    are taken equally often. Ids and sources may be null. Other columns are
    ignored; an empty table gives no rows.
    """
    named = docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{source}`").alias("source"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    draw = F.xxhash64(F.lit(seed), "id", "source", "text")
    sized = written(named.select("id", "source", F.regexp_count("text", F.lit(WORD)).cast("long").alias("size"), draw.alias("draw")), "document-sizes")

    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    copies = F.coalesce(F.floor(F.try_divide(F.round("target"), F.col("source_size"))), F.lit(0))
    goals = targets.withColumn("copies", copies).withColumn("wanted", F.round("target").cast("long") - F.col("copies") * F.col("source_size"))
    goals = written(goals, "source-goals")

    chance = (F.shiftrightunsigned("draw", 12) + 0.5) / float(1 << 52)
    room = F.greatest(1 - F.try_divide(F.col("size"), F.col("wanted")), F.lit(1e-6))
    odds = F.col("wanted") / (F.col("source_size") - F.col("wanted")) * room
    drawn = _with_source(sized, goals).where("wanted > 0 and size > 0")
    ranked = drawn.select("source", "size", "draw", "wanted", (chance / (chance + (1 - chance) * odds)).alias("rank"))
    ranked = written(ranked.withColumn("range", F.floor(F.col("rank") * RANGES)), "ranked-documents")

    words = ranked.groupBy("source", "wanted", "range").agg(F.sum("size").alias("size"))
    words = words.withColumn("end", F.sum("size").over(Window.partitionBy("source").orderBy("range")))
    full = words.where("end > wanted").groupBy("source").agg(F.min(F.struct("range", (F.col("end") - F.col("size")).alias("before"))).alias("full"))
    full = full.select("source", F.col("full.range").alias("full"), "full.before")
    last = _with_source(ranked, full).where(F.col("range") == F.col("full"))
    last = last.withColumn("end", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank")))
    fits = F.col("end") <= F.col("wanted")
    cuts = last.groupBy("source", "full").agg(
        F.coalesce(F.max(F.when(fits, F.col("rank"))), F.lit(-1.0)).alias("cut"),
        F.min(F.col("wanted") - F.when(fits, F.col("end")).otherwise(F.col("before"))).alias("gap"),
    )
    cuts = written(cuts, "source-cuts")

    in_front = (F.col("range") < F.col("full")) | (F.col("rank") <= F.col("cut"))
    left = _with_source(ranked, cuts).where(~in_front & (F.col("size") <= F.col("gap")))
    left = left.select("source", "gap", "size", "rank", "draw", F.floor(F.log2("size")).alias("class"))
    nearest = Window.partitionBy("source", "class").orderBy("rank", "draw")
    left = left.withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") <= FILLERS)
    fillers = left.groupBy("source").agg(_fillers(F.first("gap"), F.collect_list(F.struct("size", "rank", "draw"))).alias("fillers"))
    further = _with_source(ranked, cuts).where(in_front).select("draw").union(fillers.select(F.explode("fillers")))
    further = further.distinct().withColumn("once_more", F.lit(1))
    copies = F.col("copies") + F.coalesce("once_more", F.lit(0))
    return _with_source(sized, goals).join(further, "draw", "left").select(
        F.col("id").alias(id), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the number of its words that a mix of all sources by weight takes."""
    return mixed_copies(read_table(spark, base_dir, "documents"))
