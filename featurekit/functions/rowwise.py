"""Row-wise Column builders.

Every function returns a plain ``Column`` built from Spark's own expressions, so
the work stays inside whole-stage code generation. Missing values are SQL NULL.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Union[str, Column]


def quote(name: str) -> str:
    """Backtick-quote a column name so dots, spaces and slashes are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(c: ColumnLike) -> Column:
    """A Column for a name taken literally, or the Column itself."""
    return F.col(quote(c)) if isinstance(c, str) else c


def _cols(cols: Iterable[ColumnLike]) -> list[Column]:
    out = [col(c) for c in cols]
    if not out:
        raise ValueError("a row reduction needs at least one column")
    return out


def row_sum(cols: Iterable[ColumnLike]) -> Column:
    """Sum across a row with missing counted as 0; all missing gives 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0)) for c in _cols(cols)])


def row_present_count(cols: Iterable[ColumnLike]) -> Column:
    """Number of present values across a row."""
    return reduce(lambda a, b: a + b, [c.isNotNull().cast("long") for c in _cols(cols)])


def row_missing_count(cols: Iterable[ColumnLike]) -> Column:
    """Number of missing values across a row."""
    return reduce(lambda a, b: a + b, [c.isNull().cast("long") for c in _cols(cols)])


def row_mean(cols: Iterable[ColumnLike]) -> Column:
    """Mean of the present values; missing when none is present."""
    cs = _cols(cols)
    total = reduce(lambda a, b: a + b, [F.coalesce(c.cast("double"), F.lit(0.0)) for c in cs])
    return F.try_divide(total, row_present_count(cs).cast("double"))


def row_std(cols: Iterable[ColumnLike]) -> Column:
    """Population standard deviation of the present values (divides by the count).

    Two-pass form: the mean first, then squared deviations, which never goes
    negative the way E[x^2] - E[x]^2 can. One present value gives 0, none gives
    missing.
    """
    cs = _cols(cols)
    mean = row_mean(cs)
    sq = reduce(
        lambda a, b: a + b,
        [F.coalesce((c.cast("double") - mean) * (c.cast("double") - mean), F.lit(0.0)) for c in cs],
    )
    return F.sqrt(F.try_divide(sq, row_present_count(cs).cast("double")))


def row_product(cols: Iterable[ColumnLike]) -> Column:
    """Product of the present values; all missing gives 1.0."""
    return reduce(lambda a, b: a * b, [F.coalesce(c.cast("double"), F.lit(1.0)) for c in _cols(cols)])


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """True division; a zero denominator or a missing operand gives missing."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def difference(a: ColumnLike, b: ColumnLike) -> Column:
    """a - b, missing if either side is missing."""
    return col(a) - col(b)


def positive_flag(c: ColumnLike) -> Column:
    """1 where the value is strictly positive, else 0; missing and NaN give 0."""
    return F.when((col(c) > 0) & ~F.isnan(col(c)), F.lit(1)).otherwise(F.lit(0)).cast("long")


def clip(c: ColumnLike, lower=None, upper=None) -> Column:
    """Clamp to [lower, upper]; missing stays missing and a missing bound clips nothing."""
    x = col(c)
    out = x
    if lower is not None and upper is not None:
        out = F.when(x < F.lit(lower), F.lit(lower)).when(x > F.lit(upper), F.lit(upper)).otherwise(x)
    elif lower is not None:
        out = F.when(x < F.lit(lower), F.lit(lower)).otherwise(x)
    elif upper is not None:
        out = F.when(x > F.lit(upper), F.lit(upper)).otherwise(x)
    return out


def null_if_in(c: ColumnLike, values: Iterable) -> Column:
    """Missing where the value equals one of ``values`` exactly, else unchanged."""
    vals = list(values)
    x = col(c)
    if not vals:
        return x
    return F.when(x.isin(vals), F.lit(None)).otherwise(x)
