"""Date and time functions for shop-local timestamps.

Shop timestamps have no time zone. ``date_trunc``, ``date_format`` and ``timestampdiff`` are avoided
because they convert through the session time zone and shift values in a daylight-saving gap.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    explode,
    expr,
    hour,
    inline,
    last_day,
    lit,
    make_dt_interval,
    month,
    quarter,
    sequence,
    struct,
    substring,
    trunc,
    year,
)

_MONTHS_PER_GRAIN = {"month": 1, "quarter": 3, "year": 12}

REPORT_GRAINS = ("month", "quarter", "year")
ALL_GRAINS = ("day", *REPORT_GRAINS)


def to_calendar_date(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(timestamp_col).cast("date")


def day_start(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return to_calendar_date(timestamp_col).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp_col)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("interval second").cast("bigint")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one per calendar month."""
    return year(date_col) * 12 + month(date_col)


def year_month(date_col: str) -> Column:
    """Format a date as ``yyyy-MM``, such as ``2024-02``."""
    return substring(col(date_col).cast("string"), 1, 7)


def period_start(date_col: str, grain: str) -> Column:
    """Return the start date of the day, month, quarter or year containing a date."""
    if grain not in ALL_GRAINS:
        raise ValueError(
            f"Unknown grain {grain!r}; choose from {', '.join(ALL_GRAINS)}"
        )
    return col(date_col) if grain == "day" else trunc(date_col, grain)


def period_end(date_col: str, grain: str) -> Column:
    """Return the end date of the day, month, quarter or year containing a date."""
    start = period_start(date_col, grain)
    return (
        start
        if grain == "day"
        else last_day(add_months(start, _MONTHS_PER_GRAIN[grain] - 1))
    )


def month_start(date_col: str) -> Column:
    """Return the first day of a date's month, aliased as ``month_start``."""
    return period_start(date_col, "month").alias("month_start")


def explode_periods(date_col: str, grains: Sequence[str]) -> Column:
    """Explode a date into one ``(grain, period_start)`` row per grain."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            period_start(date_col, grain).alias("period_start"),
        )
        for grain in grains
    ]
    return inline(array(*periods))


def explode_date_range(start_date: Column | str, end_date: Column | str) -> Column:
    """Generate one ``calendar_date`` row per day, bounds included; no rows if a bound is null."""
    return explode(sequence(start_date, end_date, expr("INTERVAL 1 DAY"))).alias(
        "calendar_date"
    )


def calendar_attributes(date_col: str) -> dict[str, Column]:
    """Derive the date dimension columns from any date column."""
    return {
        "calendar_date": col(date_col),
        "calendar_year": year(date_col),
        "month_number": month(date_col),
        "quarter_number": quarter(date_col),
        "year_month": year_month(date_col),
        "year_month_sort": year(date_col) * 100 + month(date_col),
    }
