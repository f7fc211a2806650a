"""Division, basis points and accuracy with the model's NULL rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BPS = 10000.0


def dbl(col: Column | str) -> Column:
    """Decimal money to double; ratios are computed in double."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")


def div(num: Column | str, den: Column | str) -> Column:
    """Double division that is NULL when the divisor is 0 or NULL."""
    n, d = dbl(num), dbl(den)
    return F.when(d != 0, n / d)


def growth(current: Column | str, prior: Column | str) -> Column:
    """current / prior - 1, NULL on a zero or NULL prior."""
    return div(current, prior) - F.lit(1.0)


def bps_change(current: Column | str, prior: Column | str) -> Column:
    """Change of a fraction in basis points."""
    return (dbl(current) - dbl(prior)) * F.lit(BPS)


def accuracy(actual: Column | str, forecast: Column | str, zero_forecast_is_null: bool) -> Column:
    """max(0, 1 - |actual - forecast| / |forecast|).

    With a zero forecast the error ratio is undefined.  Some marts report that
    as accuracy 0 and others as NULL, so the caller says which.
    """
    err = div(F.abs(dbl(actual) - dbl(forecast)), F.abs(dbl(forecast)))
    acc = F.greatest(F.lit(0.0), F.lit(1.0) - err)
    if zero_forecast_is_null:
        return F.when(err.isNotNull(), acc)
    return F.coalesce(acc, F.lit(0.0))


def money(col: Column | str, precision: int = 38) -> Column:
    """Cast to the model's decimal money type of the given precision."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(f"decimal({precision},2)")
