"""Add-on recommendations for each product."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    desc_nulls_last,
    explode,
    row_number,
)

from tillbook.frames import grand_total, union_all
from tillbook.functions.arithmetic import zero_if_null, ratio
from tillbook.operators.baskets import (
    add_on_sales,
    basket_roles,
    filter_known_products,
    pair_counts,
)
from tillbook.sources.scratch import materialize

# Smoothing pseudo-count for each product, distributed in proportion to shop-wide add-on sales.
# Products with little history fall back to popular add-ons; those with more rely on their own.
_PRIOR_SALES = 10


def recommend_add_ons(
    fact_order_items: DataFrame, products: DataFrame, before: date, top_k: int = 3
) -> DataFrame:
    """Return the ``top_k`` add-ons for each product, based on orders earlier than ``before``.

    An add-on never bought with a product is scored on popularity alone, so candidates are limited
    to the product's past add-ons and the most popular ones. No other add-on can reach the top k.
    """
    sold_items = filter_known_products(
        fact_order_items.filter(col("order_date") < before), products
    )
    roles = basket_roles(sold_items)
    pairs = pair_counts(roles).filter(col("primary") != col("add_on"))
    popularity = materialize(add_on_sales(roles))

    # Take one extra candidate, because a product cannot be its own add-on.
    popular_add_ons = (
        products.select(col("product_id").alias("add_on"))
        .join(popularity, "add_on", "left")
        .orderBy(desc_nulls_last("add_on_sales"), "add_on")
        .limit(top_k + 1)
    )
    fallbacks = products.select(
        col("product_id").alias("primary"),
        grand_total(popular_add_ons, collect_list("add_on")).alias("favourites"),
    ).select("primary", explode("favourites").alias("add_on"))

    prior_share = ratio("add_on_sales", grand_total(popularity, F.sum("add_on_sales")))
    rank_window = Window.partitionBy("primary").orderBy(desc("score"), "add_on")
    return (
        union_all([pairs, fallbacks.filter(col("primary") != col("add_on"))])
        .groupBy("primary", "add_on")
        .agg(zero_if_null(F.sum("orders_with_pair")).alias("own_sales"))
        .join(popularity, "add_on", "left")
        .withColumn(
            "score", col("own_sales") + _PRIOR_SALES * zero_if_null(prior_share)
        )
        .select("primary", row_number().over(rank_window).alias("offer_rank"), "add_on")
        .filter(col("offer_rank") <= top_k)
        .toDF("product_id", "offer_rank", "add_on_product_id")
    )
