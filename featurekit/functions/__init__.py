"""Row-wise Column builders: sums, means, deviations, ratios, flags and clipping."""

from featurekit.functions.rowwise import (
    clip,
    col,
    difference,
    null_if_in,
    positive_flag,
    quote,
    row_mean,
    row_missing_count,
    row_present_count,
    row_product,
    row_std,
    row_sum,
    safe_divide,
)

__all__ = [
    "clip",
    "col",
    "difference",
    "null_if_in",
    "positive_flag",
    "quote",
    "row_mean",
    "row_missing_count",
    "row_present_count",
    "row_product",
    "row_std",
    "row_sum",
    "safe_divide",
]
