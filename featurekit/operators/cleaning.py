"""Column selection, deduplication, sentinel cleaning and schema helpers."""

from __future__ import annotations

from typing import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekit.functions import col, null_if_in, quote, row_sum

CATEGORICAL_TYPES = (T.StringType, T.BooleanType)


def require_columns(df: DataFrame, cols: Iterable[str], what: str = "input") -> None:
    """Fail with the names of any listed columns the table lacks."""
    present = set(df.columns)
    missing = [c for c in cols if c not in present]
    if missing:
        raise ValueError(f"{what} is missing required columns: {missing}")


def select_features(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep the listed columns in list order; an absent column is an error."""
    cols = list(cols)
    require_columns(df, cols)
    return df.select(*[col(c) for c in cols])


def feature_columns(df: DataFrame, id_cols: Iterable[str] = (), label_cols: Iterable[str] = ()) -> list[str]:
    """Every column except the id and label columns, in table order."""
    shield = set(id_cols) | set(label_cols)
    return [c for c in df.columns if c not in shield]


def column_kind(dtype: T.DataType) -> str:
    """'categorical' for text and booleans, 'numeric' for numbers, else 'other'."""
    if isinstance(dtype, CATEGORICAL_TYPES):
        return "categorical"
    if isinstance(dtype, T.NumericType):
        return "numeric"
    return "other"


def columns_by_kind(df: DataFrame, kind: str, exclude: Iterable[str] = ()) -> list[str]:
    """Names of the columns of one kind, in table order, without ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if column_kind(f.dataType) == kind and f.name not in skip]


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of the text columns (booleans are left out: they are not level-counted)."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in skip]


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one of each set of rows equal in every column, missing equal to missing.

    Planned as a hash aggregate on all columns with a map-side partial step, so a
    row repeated many times is collapsed in each task before the shuffle.
    """
    return df.dropDuplicates()


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating NaN becomes missing, so there is one kind of missing value.

    In Spark NaN is a value (counted, ordered above every number, positive);
    the features treat it as missing. Infinities stay values.
    """
    return df.select(
        *[
            F.when(F.isnan(col(f.name)), F.lit(None).cast(f.dataType)).otherwise(col(f.name)).alias(f.name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType))
            else col(f.name)
            for f in df.schema.fields
        ]
    )


def sentinels_to_null(df: DataFrame, sentinels: Mapping[str, Iterable]) -> DataFrame:
    """Turn exact placeholder matches into missing; absent columns are skipped."""
    present = set(df.columns)
    return df.select(
        *[
            null_if_in(c, sentinels[c]).alias(c) if c in sentinels and c in present else col(c)
            for c in df.columns
        ]
    )


def fold_flags(df: DataFrame, keep: Iterable[str], sums: Mapping[str, Iterable[str]]) -> DataFrame:
    """Keep ``keep`` and append one row sum per group of flag columns (missing as 0)."""
    keep = list(keep)
    groups = {name: list(cols) for name, cols in sums.items()}
    require_columns(df, keep + [c for cols in groups.values() for c in cols])
    return df.select(
        *[col(c) for c in keep],
        *[row_sum(cols).cast("long").alias(name) for name, cols in groups.items()],
    )


def pack_list(df: DataFrame, cols: Iterable[str], name: str, cast: str | None = None) -> DataFrame:
    """Replace a run of columns by one array column at the first one's position.

    Missing values stay as missing elements.
    """
    cols = list(cols)
    require_columns(df, cols)
    members = set(cols)
    out = []
    for c in df.columns:
        if c == cols[0]:
            elems = [col(x).cast(cast) if cast else col(x) for x in cols]
            out.append(F.array(*elems).alias(name))
        elif c not in members:
            out.append(col(c))
    return df.select(*out)
