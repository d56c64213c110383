"""Fitted category encoders: mode fill, binary, one-hot, rare collapse and frequency codes.

``fit_categories`` derives everything from one long count table, computed once:

* mode per column (most frequent present value, ties to the smallest),
* level count after the mode fill, which picks the encoder,
* the two binary labels and the three to five one-hot levels,
* frequency codes: a level whose share of rows is below the threshold is rare;
  rare levels and a literal ``RARE`` value share one bucket code.

Only bounded state reaches the driver: one mode per column, at most
``max_one_hot`` levels per small column and at most ``1 / rare_threshold``
frequent levels per large column. Rare levels are unbounded (an identifier-like
column has millions), so they stay in the ``encodings`` table and are joined
when there are too many for an ``isin`` list.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekit.functions import col
from featurekit.operators import stats
from featurekit.session import materialize

UNCHANGED, BINARY, ONE_HOT, FREQUENCY = "unchanged", "binary", "one_hot", "frequency"


def encoder_for(level_count: int, max_one_hot: int = 5) -> str:
    """The encoder chosen for a column with ``level_count`` levels after the fill."""
    if level_count <= 1:
        return UNCHANGED
    if level_count == 2:
        return BINARY
    if level_count <= max_one_hot:
        return ONE_HOT
    return FREQUENCY


@dataclass
class CategoryState:
    """Everything fitted on the category columns of one table."""

    columns: list[str]
    modes: dict[str, str | None]
    mode_counts: dict[str, int]
    level_counts: dict[str, int]
    encoders: dict[str, str]
    levels: dict[str, list[str]]
    frequent_codes: dict[str, dict[str, float]]
    rare_codes: dict[str, float | None]
    rare_counts: dict[str, int]
    encodings: DataFrame | None = None
    rare_label: str = "RARE"
    extra: dict = field(default_factory=dict)

    def columns_with(self, encoder: str) -> list[str]:
        return [c for c in self.columns if self.encoders.get(c) == encoder]


def fill_modes(df: DataFrame, modes: dict[str, str | None]) -> DataFrame:
    """Replace missing values by the fitted mode, keeping the column order."""
    return df.select(
        *[
            F.coalesce(col(c), F.lit(modes[c])).alias(c) if modes.get(c) is not None else col(c)
            for c in df.columns
        ]
    )


def check_modes(modes: dict[str, str | None], cols: Sequence[str]) -> None:
    """Fail, naming the columns, when a column has no present value to fill with."""
    empty = [c for c in cols if modes.get(c) is None]
    if empty:
        raise ValueError(f"category columns without any present value cannot be mode-filled: {empty}")


def fit_modes(df: DataFrame, cols: Sequence[str], counts: DataFrame | None = None
              ) -> tuple[dict[str, str | None], dict[str, int], DataFrame]:
    """Modes and their counts per column, plus the (materialised) count table.

    ``counts`` may pass in an already materialised count table of ``df``.
    """
    if counts is None:
        counts = materialize(stats.category_counts(df, cols))
    rows = stats.modes_from_counts(counts).collect()
    modes = {c: None for c in cols}
    mode_counts = {c: 0 for c in cols}
    for r in rows:
        modes[r["column_name"]] = r["mode"]
        mode_counts[r["column_name"]] = int(r["mode_count"])
    return modes, mode_counts, counts


def frequency_table(filled_counts: DataFrame, freq_cols: Sequence[str], rare_threshold: float,
                    rare_label: str) -> DataFrame:
    """(column_name, category, is_rare, frequency) for the frequency-encoded columns.

    A level is rare when its share of all rows is strictly below the threshold.
    Rare levels and a literal ``rare_label`` value share the bucket's combined share.
    """
    base = filled_counts.where(F.col("column_name").isin(list(freq_cols)))
    totals = base.groupBy("column_name").agg(F.sum("row_count").alias("total"))
    with_share = base.join(F.broadcast(totals), "column_name").withColumn(
        "share", F.col("row_count") / F.col("total")
    )
    flagged = with_share.withColumn("is_rare", F.col("share") < F.lit(float(rare_threshold)))
    in_bucket = F.col("is_rare") | (F.col("category") == F.lit(rare_label))
    bucket = flagged.groupBy("column_name").agg(
        F.sum(F.when(in_bucket, F.col("row_count")).otherwise(F.lit(0))).alias("bucket_rows")
    )
    return flagged.join(F.broadcast(bucket), "column_name").select(
        "column_name",
        "category",
        "is_rare",
        F.when(in_bucket, F.col("bucket_rows") / F.col("total")).otherwise(F.col("share")).alias("frequency"),
    )


def check_one_hot_names(columns: Sequence[str], levels: dict[str, list[str]]) -> None:
    """Fail, naming the columns, when indicators would share a name with each other or with a column that stays."""
    names = [c for c in columns if c not in levels] + [f"{c}_{level}" for c, own in levels.items() for level in own]
    seen: dict[str, list[str]] = {}
    for name in names:
        seen.setdefault(name.lower(), []).append(name)
    clashing = [name for same in seen.values() if len(same) > 1 for name in same]
    if clashing:
        raise ValueError(f"one-hot encoding gives columns with the same name, apart from case: {clashing}")


def fit_categories(df: DataFrame, cols: Sequence[str], max_one_hot: int = 5, rare_threshold: float = 0.02,
                   rare_label: str = "RARE", modes: dict[str, str | None] | None = None) -> CategoryState:
    """Fit modes, encoder choice, labels, levels and frequency codes on ``df``.

    ``modes`` may be given to fill with another table's modes (a holdout filled
    with training modes); otherwise the table's own modes are used.
    """
    cols = list(cols)
    own_modes, mode_counts, counts = fit_modes(df, cols)
    use_modes = own_modes if modes is None else modes
    check_modes(use_modes, cols)
    if modes is None:
        filled = stats.fill_counts_with_mode(counts)
    else:
        mode_df = df.sparkSession.createDataFrame(
            [(c, use_modes[c]) for c in cols], "column_name string, mode string"
        )
        level = F.coalesce(F.col("category"), F.col("mode"))
        filled = (
            counts.join(F.broadcast(mode_df), "column_name")
            .select("column_name", level.alias("category"), "row_count")
            .groupBy("column_name", "category")
            .agg(F.sum("row_count").alias("row_count"))
        )
    filled = materialize(filled)
    level_counts = {c: 0 for c in cols}
    for r in filled.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect():
        level_counts[r["column_name"]] = int(r["n"])
    encoders = {c: encoder_for(level_counts[c], max_one_hot) for c in cols}
    small = [c for c in cols if encoders[c] in (BINARY, ONE_HOT)]
    levels: dict[str, list[str]] = {c: [] for c in small}
    if small:
        for r in filled.where(F.col("column_name").isin(small)).select("column_name", "category").collect():
            levels[r["column_name"]].append(r["category"])
        for c in small:
            levels[c] = sorted(levels[c])
        check_one_hot_names(df.columns, {c: levels[c] for c in small if encoders[c] == ONE_HOT})
    freq_cols = [c for c in cols if encoders[c] == FREQUENCY]
    frequent_codes: dict[str, dict[str, float]] = {c: {} for c in freq_cols}
    rare_codes: dict[str, float | None] = {c: None for c in freq_cols}
    rare_counts: dict[str, int] = {c: 0 for c in freq_cols}
    encodings = None
    if freq_cols:
        encodings = materialize(frequency_table(filled, freq_cols, rare_threshold, rare_label))
        summary = encodings.groupBy("column_name").agg(
            F.sum(F.col("is_rare").cast("long")).alias("n_rare"),
            F.max(F.when(F.col("is_rare") | (F.col("category") == F.lit(rare_label)), F.col("frequency"))).alias(
                "bucket"
            ),
        )
        for r in summary.collect():
            rare_counts[r["column_name"]] = int(r["n_rare"] or 0)
            rare_codes[r["column_name"]] = r["bucket"]
        for r in encodings.where(~F.col("is_rare")).select("column_name", "category", "frequency").collect():
            frequent_codes[r["column_name"]][r["category"]] = float(r["frequency"])
    return CategoryState(
        columns=cols,
        modes=use_modes,
        mode_counts=mode_counts,
        level_counts=level_counts,
        encoders=encoders,
        levels=levels,
        frequent_codes=frequent_codes,
        rare_codes=rare_codes,
        rare_counts=rare_counts,
        encodings=encodings,
        rare_label=rare_label,
        extra={"counts": counts, "filled_counts": filled},
    )


def state_from_encodings(encodings: DataFrame, rare_label: str = "RARE") -> CategoryState:
    """A frequency-only category state rebuilt from a stored code table.

    Frequent levels (at most ``1 / rare_threshold`` per column) and the bucket
    code come to the driver; rare levels stay in the table and are joined.
    """
    in_bucket = F.col("is_rare") | (F.col("category") == F.lit(rare_label))
    summary = encodings.groupBy("column_name").agg(
        F.sum(F.col("is_rare").cast("long")).alias("n_rare"),
        F.max(F.when(in_bucket, F.col("frequency"))).alias("bucket"),
    ).collect()
    cols = sorted(r["column_name"] for r in summary)
    rare_counts = {r["column_name"]: int(r["n_rare"] or 0) for r in summary}
    rare_codes = {r["column_name"]: r["bucket"] for r in summary}
    frequent: dict[str, dict[str, float]] = {c: {} for c in cols}
    for r in encodings.where(~F.col("is_rare")).select("column_name", "category", "frequency").collect():
        frequent[r["column_name"]][r["category"]] = float(r["frequency"])
    return CategoryState(
        columns=cols,
        modes={},
        mode_counts={},
        level_counts={},
        encoders={c: FREQUENCY for c in cols},
        levels={},
        frequent_codes=frequent,
        rare_codes=rare_codes,
        rare_counts=rare_counts,
        encodings=encodings,
        rare_label=rare_label,
    )


# --------------------------------------------------------------------------- apply


def binary_code(c: str, levels: Sequence[str]) -> Column:
    """0 for the smaller label, 1 for the larger, missing for anything else."""
    lo, hi = levels
    x = col(c)
    return F.when(x == F.lit(lo), F.lit(0)).when(x == F.lit(hi), F.lit(1)).cast("long")


def one_hot_columns(c: str, levels: Sequence[str]) -> list[Column]:
    """One 0/1 column per level, named ``<column>_<level>``; no level is omitted."""
    x = col(c)
    return [F.coalesce((x == F.lit(lv)).cast("long"), F.lit(0)).alias(f"{c}_{lv}") for lv in levels]


def frequency_code(c: str, frequent: dict[str, float], rare_code: float | None, rare_label: str,
                   all_seen: bool) -> Column:
    """Frequency code of a value: its own share if frequent, the bucket's if rare.

    With ``all_seen`` (the table the codes were fitted on) every other value is
    rare. Otherwise ``join_rare_flags`` has marked the rare values, and others
    were never seen and give missing.
    """
    x = col(c)
    expr = None
    for level, code in frequent.items():
        cond = x == F.lit(level)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    if rare_code is not None:
        if all_seen:
            rare_cond = x.isNotNull()
        else:
            rare_cond = F.col("__rare_" + c).isNotNull() | (x == F.lit(rare_label))
        expr = F.when(rare_cond, F.lit(rare_code)) if expr is None else expr.when(rare_cond, F.lit(rare_code))
    if expr is None:
        return F.lit(None).cast("double")
    return expr.cast("double")


def join_rare_flags(df: DataFrame, state: CategoryState) -> DataFrame:
    """Attach a ``__rare_<col>`` marker to rows whose value is a rare level of the fit.

    Frequent values have a code already and are not looked up, so no key of the
    join holds a large share of the rows.
    """
    for c in state.columns_with(FREQUENCY):
        tab = state.encodings.where((F.col("column_name") == F.lit(c)) & F.col("is_rare")).select(
            F.col("category").alias("__k_" + c), F.lit(True).alias("__rare_" + c)
        )
        frequent = list(state.frequent_codes[c])
        key = F.when(~col(c).isin(frequent), col(c)) if frequent else col(c)
        df = df.join(tab, key == F.col("__k_" + c), "left").drop("__k_" + c)
    return df


def apply_categories(df: DataFrame, state: CategoryState, all_seen: bool,
                     keep: Sequence[str] | None = None) -> DataFrame:
    """Fill and encode the category columns in one projection.

    Binary and frequency columns are replaced in place, one-hot sources are
    removed and their indicator columns appended last, sorted by level.
    """
    df = fill_modes(df, {c: state.modes.get(c) for c in state.columns})
    if not all_seen:
        df = join_rare_flags(df, state)
    out = []
    for c in df.columns if keep is None else keep:
        enc = state.encoders.get(c)
        if enc == BINARY:
            out.append(binary_code(c, state.levels[c]).alias(c))
        elif enc == ONE_HOT:
            continue
        elif enc == FREQUENCY:
            out.append(
                frequency_code(
                    c, state.frequent_codes[c], state.rare_codes[c], state.rare_label, all_seen
                ).alias(c)
            )
        elif c.startswith("__rare_"):
            continue
        else:
            out.append(col(c))
    for c in state.columns_with(ONE_HOT):
        out.extend(one_hot_columns(c, state.levels[c]))
    return df.select(*out)
