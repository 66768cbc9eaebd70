"""Decimal-exact sums and rounding for amounts stored as doubles.

Floating-point sums depend on row order, and a rounding tie such as 1.005 is stored slightly too
low to round up. Casting every value to decimal fixes both problems, but makes sums ten times
slower and lets a single outlier fail the job with an overflow. These expressions match the decimal
result using only double arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sum and a division introduce a relative error of a few times 2**-53. Scaling up by slightly more
# makes true ties round up without affecting any other value of up to 14 digits. From 11 billion
# dollars upward the correction would exceed 1/500 of a cent, so decimal rounding is used instead.
_ROUNDING_CORRECTION = 1 + 2.0**-49
_ROUNDING_CORRECTION_LIMIT = 2.0**40


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"IF(abs({column}) < double('inf'), {column}, NULL)")


def exact_sum(amount: str, over: str | None = None) -> Column:
    """Sum a column or SQL expression deterministically, regardless of partitioning or row order.

    Each amount is split into whole cents and a remainder in units of 1e-8. Doubles sum integers
    exactly up to 2**53, which in cents is 90 trillion dollars. ``over`` is an optional SQL window
    specification for a windowed sum.
    """
    over_clause = "" if over is None else f" OVER ({over})"
    cents = f"rint(({amount}) * 100)"
    remainder = f"rint((({amount}) - {cents} / 100) * 1e8)"
    return F.expr(
        f"(sum({cents}){over_clause} + sum({remainder}){over_clause} / 1e6) / 100"
    )


def round_half_up(value: Column, decimals: int = 2) -> Column:
    """Round an exact sum, or a ratio of exact sums and counts, with ties away from zero."""
    scale = 10.0**decimals
    # Adding 0.0 normalizes the -0.0 produced by rounding a tiny negative value.
    rounded = F.rint(value * (scale * _ROUNDING_CORRECTION)) / scale + 0.0
    return F.when(F.abs(value) < _ROUNDING_CORRECTION_LIMIT / scale, rounded).otherwise(
        F.round(value, decimals)
    )


def money_sum(amount: str) -> Column:
    """Return the exact sum of a column or SQL expression, rounded to cents, or 0 if no values."""
    return F.coalesce(round_half_up(exact_sum(amount)), F.lit(0.0))


def ratio(
    numerator: Column | str, denominator: Column | str, decimals: int = 2
) -> Column:
    """Return the rounded quotient, or null if the denominator is 0."""
    return round_half_up(F.try_divide(numerator, denominator), decimals)


def percent(
    part: Column | str, total: Column | str, decimals: int | None = None
) -> Column:
    """Return ``100 * part / total``, rounded if ``decimals`` is set, or null if the total is 0."""
    percentage = F.try_divide(part, total) * 100
    return percentage if decimals is None else round_half_up(percentage, decimals)


def sum_counts(count: str) -> Column:
    """Sum an integer column or SQL expression, returning 0 if there are no values."""
    return F.expr(f"coalesce(sum({count}), 0)")
