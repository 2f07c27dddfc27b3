"""Missing-value rules as Column expressions.

Rasters and model output encode "no value" in four ways: SQL null, NaN, a huge fill
value (1e20, 9.96921e36, 1.70141e38) and sentinels such as -9999. Everything is turned
into SQL ``NULL`` as early as possible, because Spark's ``sum``/``avg`` skip nulls but
propagate NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nunatak.functions.cols import as_col


def valid(c, fill_at: float | None = None) -> Column:
    """``c`` as double, null when null, NaN, or (if given) at least ``fill_at``.

    The fill comparison is done on the double value with ``>=``, so a float32 fill value
    such as 1.70141e38 is caught even though it is not equal to the double literal.
    """
    x = as_col(c).cast("double")
    bad = F.isnan(x)
    if fill_at is not None:
        bad = bad | (x >= F.lit(float(fill_at)))
    return F.when(x.isNull() | bad, F.lit(None).cast("double")).otherwise(x)


def is_nan(c) -> Column:
    """True only for NaN (null stays false)."""
    x = as_col(c)
    return F.coalesce(F.isnan(x), F.lit(False))


def is_fill(c, fill_at: float) -> Column:
    """True for values at least ``fill_at`` (NaN excluded)."""
    x = as_col(c)
    return F.coalesce((x >= F.lit(float(fill_at))) & ~F.isnan(x), F.lit(False))


def fill_missing(c, value) -> Column:
    """Missing (null) becomes ``value``."""
    return F.coalesce(as_col(c), F.lit(value))


def mask_to_null(c, cond: Column) -> Column:
    """``c`` where ``cond`` is false, null where it is true."""
    return F.when(cond, F.lit(None)).otherwise(as_col(c))


def clean_label(c) -> Column:
    """Label compared without case and surrounding blanks."""
    return F.lower(F.trim(as_col(c)))
