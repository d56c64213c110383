"""Removal of lines that many documents share, such as menus, footers and licence texts."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.llm.tables import unpacked, whole_rows, written
from featurekit.sources.tables import read_table

#: Lines that are looked up apart from all others.
FREQUENT = 1000

WHITE = " \t\n\x0b\f\r"


def _text(text: str) -> Column:
    return F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))


def line_hashes(text: Column, min_chars: int) -> Column:
    """A hash per line of its key (ends stripped, A-Z in lower case); null for keys that are too short to count."""
    lines = F.split(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), "\n", -1)
    keys = F.transform(lines, lambda line: F.btrim(line, F.lit(WHITE)))
    return F.transform(keys, lambda key: F.when(F.length(key) >= min_chars, F.xxhash64(key)))


def drop_common_lines(
    docs: DataFrame, id: str = "doc_id", text: str = "text", min_chars: int = 1, min_documents: int = 10, copies_count: bool = True
) -> DataFrame:
    """``docs`` without the lines whose key occurs in at least ``min_documents`` rows.

    Adds ``n_lines`` (before dropping) and ``n_dropped``; every other column and
    every row stays, also when all of its lines go. A null or empty text is one
    empty line and becomes an empty text. Repeated rows count as documents of
    their own and get the same result; ids may be null. Columns that are already
    called ``n_lines`` or ``n_dropped`` are replaced. Unless ``copies_count``,
    rows with equal texts count once, so that copies alone make no line common.

    Lines are hashed once into a narrow table. Counting combines rows before the
    shuffle, so a line found everywhere is one row per task; only positions of
    dropped lines, never texts, are joined and grouped.
    """
    key = [F.col(f"`{id}`").alias("id"), F.xxhash64(_text(text)).alias("text_hash")]
    hashed = written(docs.select(*key, line_hashes(_text(text), min_chars).alias("hashes")), "line-hashes")
    counted = hashed if copies_count else hashed.dropDuplicates(["text_hash"])
    common = written(
        counted.select(F.explode(F.array_distinct("hashes")).alias("hash"))
        .where("hash is not null")
        .groupBy("hash")
        .count()
        .where(F.col("count") >= min_documents),
        "common-lines",
    )
    # The most frequent lines are looked up by broadcast, so that their rows needn't meet in one task.
    frequent = common.orderBy(F.desc("count"), "hash").limit(FREQUENT).select("hash", F.lit(True).alias("frequent"))
    lines = (
        hashed.dropDuplicates(["id", "text_hash"])
        .select("id", "text_hash", F.posexplode("hashes").alias("position", "hash"))
        .where("hash is not null")
        .join(F.broadcast(frequent), "hash", "left")
        .withColumn("meets", F.when(F.col("frequent"), F.col("text_hash")).otherwise(F.col("hash")))
    )
    dropped = (
        lines.join(common.select(F.col("hash").alias("common")), F.col("meets") == F.col("common"), "left")
        .where("frequent or common is not null")
        .groupBy("id", "text_hash")
        .agg(F.collect_list("position").alias("positions"))
        .select(F.col("id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash"), "positions")
    )
    rows = whole_rows(docs, id=key[0], text_hash=key[1], text=_text(text)).join(
        dropped, F.col("id").eqNullSafe(F.col("dropped_id")) & (F.col("text_hash") == F.col("dropped_hash")), "left"
    )
    lines = F.split("text", "\n", -1)
    n_lines = F.size(lines)
    positions = F.coalesce("positions", F.array().cast("array<int>"))
    kept = F.array_except(F.sequence(F.lit(0), n_lines - 1), positions)
    return unpacked(
        rows,
        docs.columns,
        **{
            text: F.when(F.size(positions) == 0, F.col("text")).otherwise(
                F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
            ),
            "n_lines": n_lines.cast("long"),
            "n_dropped": F.size(positions).cast("long"),
        },
    )


def common_line_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many lines it had, how many were boilerplate, and a digest of the rest."""
    kept = drop_common_lines(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
