"""Identifiers and display strings built from columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def period_digits(period: Column | str) -> Column:
    """'2025-01' -> '202501'."""
    return F.regexp_replace(_c(period), "-", "")


def slug(col: Column | str) -> Column:
    """Upper case, each run of characters other than A-Z and 0-9 as '_', ends trimmed."""
    replaced = F.regexp_replace(F.upper(_c(col)), "[^A-Z0-9]+", "_")
    return F.regexp_replace(replaced, "^_+|_+$", "")


def fixed(col: Column | str, decimals: int) -> Column:
    """Fixed-point text rounded half to even, no thousands separator, no exponent."""
    return F.regexp_replace(F.format_number(_c(col).cast("double"), decimals), ",", "")


def tenths_half_up(col: Column | str) -> Column:
    """One decimal, rounded half away from zero; a negative value keeps its sign, also as '-0.0'."""
    v = _c(col).cast("double")
    return F.concat(F.when(v < 0, F.lit("-")).otherwise(F.lit("")),
                    F.round(F.abs(v), 1).cast("decimal(38,1)").cast("string"))


def grouped(col: Column | str, decimals: int = 0) -> Column:
    """Fixed-point text rounded half to even with comma thousands."""
    return F.format_number(_c(col).cast("double"), decimals)


def whole_half_up(col: Column | str) -> Column:
    """Round half away from zero to a whole number, printed as plain digits."""
    return F.round(_c(col), 0).cast("decimal(38,0)").cast("string")


def display_value(value: Column | str, unit: Column | str) -> Column:
    """Human-readable value of a citable fact.

    currency: '-$1.3M', '$42.5K' or '$950'; percentage: '62.3%';
    basis_points: '-1,573 bps'; ratio: '0.60x'; count: '1,234'.
    All rounding is half to even.
    """
    v = _c(value).cast("double")
    u = _c(unit)
    mag = F.abs(v)
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    currency = (F.when(mag >= 1_000_000, F.concat(sign, F.lit("$"), fixed(mag / 1_000_000, 1), F.lit("M")))
                .when(mag >= 1_000, F.concat(sign, F.lit("$"), fixed(mag / 1_000, 1), F.lit("K")))
                .otherwise(F.concat(sign, F.lit("$"), grouped(mag, 0))))
    return (F.when(u == "currency", currency)
            .when(u == "percentage", F.concat(fixed(v * 100, 1), F.lit("%")))
            .when(u == "basis_points", F.concat(grouped(v, 0), F.lit(" bps")))
            .when(u == "ratio", F.concat(fixed(v, 2), F.lit("x")))
            .otherwise(grouped(v, 0)))
