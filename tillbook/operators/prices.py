"""Product price history, inferred from sales because the shop has no price list."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, min_by, struct

from tillbook.functions.arithmetic import growth_rate, cast_money, ratio
from tillbook.functions.dates import month_index, month_start


def modal_prices(fact_order_items: DataFrame) -> DataFrame:
    """Return units sold and the modal price per product and month; ties take the lowest price."""
    price = cast_money("gross_revenue_usd").alias("price")
    price_counts = fact_order_items.groupBy(
        "product_id", month_start("order_date"), price
    ).count()
    return price_counts.groupBy("product_id", "month_start").agg(
        min_by("price", struct(-col("count"), "price")).alias("usual_price_usd"),
        F.sum("count").alias("units"),
    )


def price_periods(fact_order_items: DataFrame) -> DataFrame:
    """Return each product's periods of constant modal price, with changes in price and demand.

    A month without sales does not end a period, but it lowers ``units_per_month``. Changes are
    fractions of the previous period's value. The windows process one row per product and month,
    so best sellers do not cause skew.
    """
    month_window = Window.partitionBy("product_id").orderBy("month_start")
    period_window = Window.partitionBy("product_id").orderBy("first_month")
    is_new_period = ~col("usual_price_usd").eqNullSafe(
        lag("usual_price_usd").over(month_window)
    )
    num_months = month_index("last_month") - month_index("first_month") + 1

    def compute_change(column: str) -> Column:
        return growth_rate(column, lag(column).over(period_window))

    return (
        modal_prices(fact_order_items)
        .withColumn("is_new", is_new_period)
        .withColumn("period", count_if("is_new").over(month_window))
        .groupBy("product_id", "period", "usual_price_usd")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            F.sum("units").alias("units"),
        )
        .withColumn("units_per_month", ratio("units", num_months))
        .withColumn("price_change", compute_change("usual_price_usd"))
        .withColumn("demand_change", compute_change("units_per_month"))
    )
