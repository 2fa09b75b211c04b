"""Top-down forecast of monthly unit sales per product.

Most products sell too little to estimate their own seasonality. The shop total is therefore
forecast first, by projecting its recent level with the trend and month-of-year factors fitted on
its full history. That total is then allocated to products by their recency-weighted sales shares.
Months with no sales carry no information about demand and are excluded.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from itertools import accumulate
from math import exp, log
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, element_at, lit

from tillbook.frames import explode_rows
from tillbook.functions.arithmetic import zero_if_null, ratio
from tillbook.functions.dates import month_index, month_start
from tillbook.operators.totals import item_totals

# Number of most recent months with sales that are averaged to estimate the level.
_LEVEL_MONTHS = 3

# Monthly exponential decay factor used when computing a product's share.
_SHARE_DECAY = 0.75

# Added to every month's units so that low-volume noise is not mistaken for seasonality.
_SEASONAL_DAMPING_UNITS = 10

# Time in business starts this many months before the first sale, so early months do not dominate.
_HEAD_START_MONTHS = 3


def monthly_units(fact_order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``(product_id, month_start, units)`` for known products, aggregated by order month."""
    return (
        item_totals(fact_order_items, "product_id", month_start("order_date"))
        .join(products, "product_id", "left_semi")
        .select("product_id", "month_start", col("items_sold").alias("units"))
    )


def _seasonal_baseline(
    units_by_age: Mapping[int, int], ages: Sequence[int]
) -> list[float] | None:
    """Return the trend and seasonality baseline for ``ages``, or None if history is insufficient.

    Age 1 is the month before the forecast starts, and ages equal modulo 12 share a seasonal factor.
    The trend is a power law of time in business, so growth slows as the shop matures. Both are
    fitted in log space by least squares, weighted by units. The trend can only be separated from
    seasonality if at least one calendar month is observed in two different years.
    """
    ages_by_month = defaultdict(list)
    for age in sorted(units_by_age):
        ages_by_month[age % 12].append(age)
    if len(ages_by_month) == len(units_by_age) or any(
        age % 12 not in ages_by_month for age in ages
    ):
        return None

    def log_units(age: int) -> float:
        return log(units_by_age[age] + _SEASONAL_DAMPING_UNITS)

    def log_time(age: int) -> float:
        return log(max(units_by_age) - age + _HEAD_START_MONTHS)

    def seasonal_mean(measure: Callable[[int], float], age: int) -> float:
        return fmean(
            list(map(measure, ages_by_month[age % 12])),
            map(units_by_age.get, ages_by_month[age % 12]),
        )

    def centred_log_time(age: int) -> float:
        return log_time(age) - seasonal_mean(log_time, age)

    def weighted_moment(measure: Callable[[int], float]) -> float:
        return sum(
            units * centred_log_time(age) * measure(age)
            for age, units in units_by_age.items()
        )

    growth_exponent = weighted_moment(log_units) / weighted_moment(log_time)
    return [
        exp(seasonal_mean(log_units, age) + growth_exponent * centred_log_time(age))
        for age in ages
    ]


def _forecast_total_units(units_by_age: Mapping[int, int], months_ahead: int) -> float:
    """Forecast the shop's units for one month, using a flat level if seasonality is unknown."""
    recent_ages = sorted(units_by_age)[:_LEVEL_MONTHS]
    level = fmean([units_by_age[age] for age in recent_ages] or [0])
    baseline = _seasonal_baseline(units_by_age, [-months_ahead, *recent_ages])
    return level * baseline[0] / fmean(baseline[1:]) if baseline else level


def forecast_demand(
    units: DataFrame, first_month: date, horizon_months: int = 3
) -> DataFrame:
    """Forecast units for ``horizon_months`` from ``first_month`` for each product with prior sales.

    ``units`` is the output of :func:`monthly_units`. It is read twice, and rows from
    ``first_month`` onwards are ignored.
    """
    if first_month.day != 1 or not 1 <= horizon_months <= 12:
        raise ValueError(
            "A forecast starts on the first of a month and covers 1 to 12 months"
        )
    age = month_index(lit(first_month)) - month_index("month_start")
    history = units.withColumn("age", age).filter("age > 0")
    units_by_age = dict(history.groupBy("age").agg(F.sum("units")).collect())

    # Count shop sales only since a product's first sale, so new products' shares are not diluted.
    ages = range(1, max(units_by_age, default=1) + 1)
    cumulative_shop_units = list(
        accumulate(units_by_age.get(age, 0) * _SHARE_DECAY**age for age in ages)
    )
    product_units = F.sum(col("units") * F.pow(_SHARE_DECAY, "age"))
    share = zero_if_null(
        ratio(product_units, element_at(lit(cumulative_shop_units), F.max("age")))
    )

    forecasts = [
        (
            add_months(lit(first_month), months_ahead),
            col("share") * _forecast_total_units(units_by_age, months_ahead),
        )
        for months_ahead in range(horizon_months)
    ]
    return (
        history.groupBy("product_id")
        .agg(share.alias("share"))
        .select(
            "product_id", explode_rows(["month_start", "forecast_units"], forecasts)
        )
    )


def with_actual_units(forecast: DataFrame, units: DataFrame) -> DataFrame:
    """Join actual unit sales to a forecast for backtesting."""
    return forecast.join(units, ["product_id", "month_start"], "left").select(
        "product_id",
        "month_start",
        zero_if_null("units").alias("actual_units"),
        "forecast_units",
    )
