"""Column statistics over whole tables.

Two shapes keep every statistic distributed however wide or large the table is:

* **Wide single-row aggregates** (missing counts, approximate quantiles): one
  scan, one partial aggregate per task, one tiny merge.
* **Long count tables** ``(column_name, category, row_count)``: the text columns
  are unpivoted and counted with a map-side partial aggregate, so a level that
  holds a third of all rows is collapsed in each task before the shuffle. Modes,
  cardinalities, shares and frequency codes are all derived from this one table.

Exact quantiles never send a whole column to one task. A first pass brackets
every target rank with ``percentile_approx``; a second pass counts the rows below
each bracket and groups the values inside it, so the exact order statistic is
picked from a slice of about ``6 n / accuracy`` distinct values. A bracket that
misses its rank is widened and retried, so the answer is always exact.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekit.functions import col

DEFAULT_ACCURACY = 10000
# Bracket half-widths tried in turn, in units of the sketch's rank error 1/accuracy.
_BRACKET_WIDTHS = (3.0, 30.0, 300.0)


# --------------------------------------------------------------------------- long tables


def unpivot_text(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = (),
                 name_col: str = "column_name", value_col: str = "category") -> DataFrame:
    """One row per (row, column): the id columns, the column's name and its value as text.

    Missing values are kept as NULL rows.
    """
    cols = list(cols)
    if not cols:
        raise ValueError("unpivot needs at least one column")
    cast = df.select(*[col(i) for i in ids], *[col(c).cast("string").alias(c) for c in cols])
    return cast.unpivot(list(ids), cols, name_col, value_col)


def category_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per value of each column, missing included as a NULL category.

    Columns: column_name, category, row_count.
    """
    return (
        unpivot_text(df, cols)
        .groupBy("column_name", "category")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def column_names_frame(spark: SparkSession, cols: Sequence[str]) -> DataFrame:
    """A one-column table of column names (bounded by the table's width)."""
    schema = T.StructType([T.StructField("column_name", T.StringType(), False)])
    return spark.createDataFrame([(c,) for c in cols], schema)


def column_totals(counts: DataFrame, present_only: bool = False) -> DataFrame:
    """Rows per column from a count table, as (column_name, total).

    No filter is applied below the aggregate, so this branch and the level
    branch share the count table's shuffle (Spark reuses the exchange).
    """
    rows = F.when(F.col("category").isNotNull(), F.col("row_count")) if present_only else F.col("row_count")
    return counts.groupBy("column_name").agg(F.sum(rows).alias("total"))


def shares(counts: DataFrame, present_only: bool) -> DataFrame:
    """Share of each level among all rows, or among present rows only.

    The per-column totals table has one row per column, so it is broadcast back
    to the levels instead of running a window that would hold a column's whole
    level list in one task.
    """
    totals = column_totals(counts, present_only=present_only)
    src = counts.where(F.col("category").isNotNull()) if present_only else counts
    return src.join(F.broadcast(totals), "column_name").select(
        "column_name",
        "category",
        "row_count",
        (F.col("row_count") / F.col("total")).alias("share"),
        F.col("total"),
    )


def modes_from_counts(counts: DataFrame) -> DataFrame:
    """Most frequent present value per column; ties go to the smallest by binary order.

    Columns: column_name, mode, mode_count (only columns with a present value).
    """
    best = F.min(F.struct((-F.col("row_count")).alias("neg"), F.col("category").alias("cat")))
    return (
        counts.where(F.col("category").isNotNull())
        .groupBy("column_name")
        .agg(best.alias("m"))
        .select("column_name", F.col("m.cat").alias("mode"), (-F.col("m.neg")).alias("mode_count"))
    )


def cardinality_from_counts(counts: DataFrame) -> DataFrame:
    """Distinct values per column with missing counted as one value."""
    return counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))


def fill_counts_with_mode(counts: DataFrame) -> DataFrame:
    """The count table after each column's missing values are filled with its mode.

    The NULL row's count moves onto the mode's row; columns without a present
    value keep their NULL row (filling them is an error raised by the caller).
    """
    modes = modes_from_counts(counts).select("column_name", "mode")
    joined = counts.join(F.broadcast(modes), "column_name", "left")
    level = F.when(F.col("category").isNull() & F.col("mode").isNotNull(), F.col("mode")).otherwise(
        F.col("category")
    )
    return (
        joined.select("column_name", level.alias("category"), "row_count")
        .groupBy("column_name", "category")
        .agg(F.sum("row_count").alias("row_count"))
    )


# --------------------------------------------------------------------------- wide aggregates


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Present and missing counts per column in one scan.

    Columns: column_name, value_count, nan_count, row_count.
    """
    cols = list(cols)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count(col(c)).alias(f"__v{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    stack = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"__v{i}").alias("value_count"),
                    (F.col("__rows") - F.col(f"__v{i}")).alias("nan_count"),
                    F.col("__rows").alias("row_count"),
                )
                for i, c in enumerate(cols)
            ]
        )
    )
    return wide.select(stack)


def missing_rates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Missing share per column: (column_name, missing_rate)."""
    return null_counts(df, cols).select(
        "column_name", (F.col("nan_count") / F.col("row_count")).alias("missing_rate")
    )


# --------------------------------------------------------------------------- quantiles


@dataclass(frozen=True)
class _Target:
    tid: int
    column: str
    prob: float
    n: int
    k: int
    frac: float


def interpolate(lo: float, hi: float, frac: float) -> float:
    """Linear interpolation between neighbouring order statistics."""
    if frac == 0.0 or lo == hi:
        return float(lo)
    return float(lo + (hi - lo) * frac)


def _positions(n: int, p: float) -> tuple[int, float]:
    pos = (n - 1) * p
    k = math.floor(pos)
    return int(k), float(pos - k)


def _approx_values(df: DataFrame, cols: Sequence[str], qs: Sequence[float], accuracy: int,
                   extra_aggs: Sequence[Column] = ()):
    aggs = []
    for i, c in enumerate(cols):
        x = col(c).cast("double")
        aggs.append(F.count(x).alias(f"n{i}"))
        aggs.append(F.percentile_approx(x, list(qs), accuracy).alias(f"q{i}"))
    aggs += [a.alias(f"x{j}") for j, a in enumerate(extra_aggs)]
    return df.agg(*aggs).first()


def _select_ranks(df: DataFrame, targets: Sequence[_Target], brackets: dict[int, tuple[float, float]]) -> dict:
    """Exact k-th and (k+1)-th values per target, from the rows inside each bracket.

    One wide aggregate counts the rows below every bracket and, where both ends
    are one value, the rows that hold it; that settles columns of few distinct
    values. Of the others, only values inside a bracket become rows of their own.
    """
    value = {t.tid: col(t.column).cast("double") for t in targets}
    single = [t for t in targets if brackets[t.tid][0] == brackets[t.tid][1]]
    counts = df.agg(
        *[F.count_if(value[t.tid] < F.lit(brackets[t.tid][0])).alias(f"b{t.tid}") for t in targets],
        *[F.count_if(value[t.tid] == F.lit(brackets[t.tid][0])).alias(f"e{t.tid}") for t in single],
    ).first()
    out = {}
    for t in single:
        below, value_here = counts[f"b{t.tid}"], brackets[t.tid][0] + 0.0  # never a negative zero
        if below <= t.k and min(t.k + 1, t.n - 1) < below + counts[f"e{t.tid}"]:
            out[t.tid] = {"vk": value_here, "vk1": value_here, "nb": below}
    inside = [
        F.when(
            value[t.tid].between(*map(F.lit, brackets[t.tid])),
            F.struct(F.lit(t.tid).alias("t"), F.lit(t.k - counts[f"b{t.tid}"]).cast("long").alias("k"), value[t.tid].alias("v")),
        )
        for t in targets if t.tid not in out
    ]
    if not inside:
        return out
    grouped = df.select(F.inline(F.array_compact(F.array(*inside)))).groupBy("t", "k", "v").agg(F.count(F.lit(1)).alias("n"))
    run = F.sum("n").over(Window.partitionBy("t").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = grouped.withColumn("run", run).groupBy("t").agg(
        F.min(F.when(F.col("run") > F.col("k"), F.col("v"))).alias("vk"),
        F.min(F.when(F.col("run") > F.col("k") + 1, F.col("v"))).alias("vk1"),
    )
    return out | {r["t"]: {"vk": r["vk"], "vk1": r["vk1"], "nb": counts[f"b{r['t']}"]} for r in ranked.collect()}


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float] | Mapping[str, Sequence[float]],
                    accuracy: int = DEFAULT_ACCURACY, counts_out: dict | None = None,
                    extra_aggs: Sequence[Column] = (), extra_out: list | None = None,
                    order_stats_out: dict | None = None
                    ) -> dict[str, dict[float, float | None]]:
    """Exact quantiles of the present values, interpolated at position p(n-1).

    Returns {column: {p: value}}; a column without present values gives None.
    Runs one approximate pass and one (rarely more) bracketed exact pass for all
    columns together, so callers should hand in a materialised table. The
    present-value count of each column, a by-product of the first pass, is
    stored in ``counts_out`` when given. ``extra_aggs`` ride along in the first
    pass over ``df``; their values are appended to ``extra_out`` in order
    (nothing is appended when there is no column to compute).

    ``probs`` may map each column to its own probabilities. ``order_stats_out``
    receives ``{(column, p): (lower, upper, frac)}``, the neighbouring order
    statistics each result interpolates between, so a caller can derive the
    exact quantile of any monotone transform of a column (such as clipping).
    """
    cols = list(dict.fromkeys(cols))
    if isinstance(probs, Mapping):
        col_probs = {c: list(dict.fromkeys(float(p) for p in probs.get(c, ()))) for c in cols}
    else:
        shared = list(dict.fromkeys(float(p) for p in probs))
        col_probs = {c: shared for c in cols}
    probs = sorted({p for ps in col_probs.values() for p in ps})
    out: dict[str, dict[float, float | None]] = {c: {p: None for p in col_probs[c]} for c in cols}
    if not cols or not probs:
        return out
    eps = 1.0 / accuracy
    pending = None
    for width in _BRACKET_WIDTHS:
        qs = sorted({min(1.0, max(0.0, p + s * width * eps)) for p in probs for s in (-1.0, 1.0)})
        if pending is None:
            row = _approx_values(df, cols, qs, accuracy, extra_aggs)
            if extra_out is not None:
                extra_out.extend(row[f"x{j}"] for j in range(len(extra_aggs)))
            counts = {c: int(row[f"n{i}"]) for i, c in enumerate(cols)}
            if counts_out is not None:
                counts_out.update(counts)
            targets = []
            for c in cols:
                if counts[c] == 0:
                    continue
                for p in col_probs[c]:
                    k, frac = _positions(counts[c], p)
                    targets.append(_Target(len(targets), c, p, counts[c], k, frac))
            approx = {c: dict(zip(qs, row[f"q{i}"] or [])) for i, c in enumerate(cols)}
        else:
            sub = [c for c in dict.fromkeys(t.column for t in pending)]
            row = _approx_values(df, sub, qs, accuracy)
            approx = {c: dict(zip(qs, row[f"q{i}"] or [])) for i, c in enumerate(sub)}
        todo = targets if pending is None else pending
        if not todo:
            return out
        brackets = {}
        for t in todo:
            # Open where a sketch may miss: at either end, and around brackets too narrow for both neighbours.
            low, high = t.prob - width * eps, t.prob + width * eps
            if width * eps * t.n < 2:
                low, high = 0.0, 1.0
            brackets[t.tid] = (
                float(approx[t.column][low]) if low > 0 else -math.inf,
                float(approx[t.column][high]) if high < 1 else math.inf,
            )
        found = _select_ranks(df, todo, brackets)
        pending = []
        for t in todo:
            r = found.get(t.tid)
            ok = (
                r is not None
                and r["vk"] is not None
                and r["nb"] <= t.k
                and (t.frac == 0.0 or t.k + 1 >= t.n or r["vk1"] is not None)
            )
            if ok:
                hi_v = r["vk1"] if (t.frac != 0.0 and r["vk1"] is not None) else r["vk"]
                out[t.column][t.prob] = interpolate(r["vk"], hi_v, t.frac)
                if order_stats_out is not None:
                    order_stats_out[(t.column, t.prob)] = (float(r["vk"]), float(hi_v), t.frac)
            else:
                pending.append(t)
        if not pending:
            return out
    raise RuntimeError("exact quantile selection did not converge")


def exact_medians(df: DataFrame, cols: Sequence[str], accuracy: int = DEFAULT_ACCURACY,
                  counts_out: dict | None = None, extra_aggs: Sequence[Column] = (),
                  extra_out: list | None = None) -> dict[str, float | None]:
    """Exact medians; an even count averages the two middle values."""
    q = exact_quantiles(df, cols, [0.5], accuracy, counts_out, extra_aggs, extra_out)
    return {c: v[0.5] for c, v in q.items()}


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                     accuracy: int = DEFAULT_ACCURACY) -> dict[str, dict[float, float | None]]:
    """Approximate quantiles (Greenwald-Khanna sketch, rank error about n/accuracy).

    Each result is a present value of its column; one scan, no shuffle of values.
    """
    cols = list(dict.fromkeys(cols))
    probs = [float(p) for p in probs]
    if not cols:
        return {}
    row = df.agg(
        *[F.percentile_approx(col(c).cast("double"), probs, accuracy).alias(f"q{i}") for i, c in enumerate(cols)]
    ).first()
    out = {}
    for i, c in enumerate(cols):
        vals = row[f"q{i}"]
        out[c] = {p: (None if vals is None else float(vals[j])) for j, p in enumerate(probs)}
    return out
