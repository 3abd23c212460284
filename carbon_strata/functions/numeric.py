"""Ratios, exact decimal rounding and aggregates that are exact on constant input."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide and truncate towards zero, returning null for a zero divisor."""
    return F.call_function("div", dividend, F.nullif(divisor, F.lit(0)))


def _from_hundredths(hundredths: Column, precision: int) -> Column:
    return (hundredths.cast("decimal(20,0)") / 100).cast(f"decimal({precision},2)")


def share_pct(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is not positive."""
    return F.when(total > 0, 100.0 * part / total)


def growth_pct(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous``, or null if ``previous`` is not positive."""
    return F.when(previous > 0, 100.0 * (current / previous - 1))


def half_even_pct(part: Column, total: Column) -> Column:
    """Return one count as a percentage of another, rounded half-even to two decimal places."""
    hundredths = _integer_divide(part * 10_000, total)
    midpoint_offset = 2 * (part * 10_000 - hundredths * total) - total
    should_round_up = (midpoint_offset > 0) | (
        (midpoint_offset == 0) & (hundredths.bitwiseAND(1) == 1)
    )
    return _from_hundredths(hundredths + should_round_up.cast("long"), 5)


def mean_to_two_places(total: Column, count: Column, precision: int) -> Column:
    """Compute the mean from a sum of scale-4 decimals, rounded to two places with ties away from zero.

    Decimal ``avg`` already rounds to eight places, which can cause double rounding just below a midpoint.
    """
    total = total.cast("decimal(34,4)")
    hundredths = _integer_divide(F.abs(total) * 200 + count, count * 2)
    return _from_hundredths(
        F.when(total < 0, -hundredths).otherwise(hundredths), precision
    )


def exact_mean_sort_key(col_name: str) -> Column:
    """Aggregate a scale-4 decimal column into a sort key for its exact mean, or null if it has no values."""
    units = (F.sum(col_name) * 10_000).cast("decimal(38,0)")
    count = F.count(col_name).cast("decimal(13,0)")
    fraction = F.try_divide(F.try_mod(units, count).cast("decimal(25,12)"), count)
    return F.when(
        count > 0,
        F.struct(
            _integer_divide(units, count).alias("units"), fraction.alias("fraction")
        ),
    )


def has_multiple_values(column: Column | str) -> Column:
    """Check whether a group has multiple distinct values. Floating-point error makes variance unreliable here."""
    return F.min(column) < F.max(column)


def stable_mean(column: Column | str) -> Column:
    """Compute the group mean, with no floating-point error for constant input."""
    return F.when(has_multiple_values(column), F.avg(column)).otherwise(F.min(column))


def stable_stddev(column: Column | str) -> Column:
    """Compute the sample standard deviation, returning exactly 0 for constant, single-value or empty groups."""
    return F.when(has_multiple_values(column), F.stddev_samp(column)).otherwise(0.0)


def pearson(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation of two non-null columns per group, or null if either is constant."""
    coefficient = F.try_divide(F.covar_samp(x, y), stable_stddev(x) * stable_stddev(y))
    return F.when(F.abs(coefficient) > 1, F.signum(coefficient)).otherwise(coefficient)
