"""Ratios and derived counts that are safe from division by zero and overflow."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, rint, try_divide, when


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is zero."""
    return try_divide(100.0 * numerator, denominator)


def relative_change(current: Column, baseline: Column) -> Column:
    """Return the percent change from ``baseline``, or null if the baseline is null or zero."""
    return percentage(current.cast("double") - baseline, baseline)


def relative_change_or_zero(current: Column, baseline: Column) -> Column:
    """Return the percent change from ``baseline``, or 0 if the baseline is null or zero."""
    return when(baseline != 0, relative_change(current, baseline)).otherwise(0.0)


def percentage_to_tenth(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as a percentage, rounded half-even to one decimal place.

    Uses decimal arithmetic because doubles lack the precision to distinguish exact ties from nearby values.
    """
    decimal_pct = try_divide(
        (numerator * 100).cast("decimal(18,0)"), denominator.cast("decimal(18,0)")
    )
    return bround(decimal_pct, 1).cast("double")


def estimate_ridership(share: Column, scale_factor: int) -> Column:
    """Estimate ridership as ``share * scale_factor``, rounded half-even, since profiles only provide shares."""
    return rint(share * scale_factor).try_cast("bigint")


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))
