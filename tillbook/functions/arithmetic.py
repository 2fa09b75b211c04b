"""Arithmetic helpers. Amounts are decimals, so sums are exact in any order; ratios are doubles."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def cast_money(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used for all reported sums and differences."""
    return _to_column(amount).cast("decimal(38,2)")


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero, e.g. for totals of unmatched rows after a left join."""
    return coalesce(value, lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient, or null if the denominator is zero or null."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return :func:`ratio` as a percentage."""
    return ratio(_to_column(numerator).cast("double") * 100, denominator)


def growth_rate(current: Column | str, previous: Column | str) -> Column:
    """Return the relative change from ``previous`` to ``current``; 0.25 means a 25% increase."""
    return ratio(_to_column(current) - _to_column(previous), previous)
