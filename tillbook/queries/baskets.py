"""Cross-sell queries. These read order items directly, so items with no matching order count too."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import baskets
from tillbook.sources.tables import open_tables

_WITH_BASKETS = """
WITH RECURSIVE line AS (
    SELECT order_id, product_id, product_name, is_primary_item
    FROM order_items JOIN products USING (product_id)
), pair AS (
    SELECT order_id, lead.product_id AS lead_id, extra.product_id AS extra_id,
           lead.product_name AS lead_name, extra.product_name AS extra_name
    FROM line lead JOIN line extra USING (order_id)
    WHERE lead.is_primary_item > extra.is_primary_item
)"""


def cross_sell_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders containing each pair of primary product and add-on."""
    tables = open_tables(spark, data_dir)
    return baskets.cross_sell_pairs(tables.items, tables.products)


CROSS_SELL_PAIRS_SQL = f"""{_WITH_BASKETS}
SELECT lead_name AS primary_product, extra_name AS cross_sell_product, count(*) AS orders_with_pair
FROM (SELECT DISTINCT order_id, lead_name, extra_name FROM pair) GROUP BY ALL"""


def cross_sell_attach_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attach rate and lift for each pair of primary product and add-on."""
    tables = open_tables(spark, data_dir)
    return baskets.cross_sell_attach_rates(tables.items, tables.products)


CROSS_SELL_ATTACH_RATES_SQL = f"""{_WITH_BASKETS}, counted AS (
    SELECT lead_id, extra_id, count(DISTINCT order_id) AS together,
           (SELECT count(DISTINCT order_id) FROM line
            WHERE product_id = lead_id AND is_primary_item) AS led,
           (SELECT count(DISTINCT order_id) FROM line
            WHERE product_id = extra_id AND NOT is_primary_item) AS added
    FROM pair GROUP BY lead_id, extra_id
)
SELECT lead_id AS primary_product_id, extra_id AS add_on_product_id, together AS orders_with_pair,
       together / led AS attach_rate,
       attach_rate / (added / (SELECT count(DISTINCT order_id) FROM line)) AS lift
FROM counted"""


def cross_sell_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bundle candidates as connected components of frequently cross-sold products."""
    tables = open_tables(spark, data_dir)
    return baskets.cross_sell_groups(tables.items, tables.products)


CROSS_SELL_GROUPS_SQL = f"""{_WITH_BASKETS}, link AS (
    SELECT here, there
    FROM (SELECT order_id, lead_id AS here, extra_id AS there FROM pair
          UNION SELECT order_id, extra_id, lead_id FROM pair)
    GROUP BY here, there
    HAVING count(*) >= 2
       AND 20 * count(*) >= (SELECT count(DISTINCT order_id) FROM line WHERE product_id = here)
       AND 20 * count(*) >= (SELECT count(DISTINCT order_id) FROM line WHERE product_id = there)
), reach AS (
    SELECT product_id, product_id AS member FROM products
    UNION SELECT product_id, there FROM reach JOIN link ON here = member
)
SELECT product_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY product_id"""
