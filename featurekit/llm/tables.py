"""Intermediate tables, and results that keep the columns of their input."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekit.sources.scratch import scratch_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a Parquet table in the cluster's shared checkpoint folder.

    Later stages read it back instead of recomputing it, also after executors
    are lost, and read only the columns they need.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_keys(df: DataFrame, purpose: str) -> DataFrame:
    """Every row of a table as one ``row`` column, beside a ``key`` that tells it apart: its place in the Parquet files.

    Tables that were computed and not read from files are written first.
    """
    key = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    try:
        return whole_rows(df, key=key)
    except AnalysisException:
        return whole_rows(written(df, purpose), key=key)


def whole_rows(df: DataFrame, **named: Column) -> DataFrame:
    """Every row as one ``row`` column beside the named ones, so that no column name can clash."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), *[c.alias(n) for n, c in named.items()])


def unpacked(df: DataFrame, columns: list[str], **named: Column) -> DataFrame:
    """The original columns of `whole_rows`, with the named ones replaced in place or added at the end."""
    new = {n.lower(): c.alias(n) for n, c in named.items()}
    kept = [new.pop(c.lower(), F.col(f"row.`{c}`")) for c in columns]
    return df.select(*kept, *new.values())


def rows_with_text(df: DataFrame) -> DataFrame:
    """``row`` and, unless it is a field of it, ``text`` as a string."""
    return df.select("row", F.col("text").cast("string").alias("text")) if "text" in df.columns else df.select("row")
