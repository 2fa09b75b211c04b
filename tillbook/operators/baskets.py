"""Cross-sell analysis: which add-ons are bought with which primary products.

To avoid a full self-join of order items, each order is first deduplicated into its primary products
(normally one) and its add-ons, and only these two sets are joined. A single order therefore never
produces more pairs than the result has rows, regardless of its item count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillbook.frames import grand_total, union_all
from tillbook.functions.arithmetic import zero_if_null, ratio
from tillbook.joins import splittable
from tillbook.operators.graph import connected_components
from tillbook.operators.totals import with_product_name
from tillbook.sources.scratch import checkpoint, materialize

# Orders with more primary products than this are considered large and need a salted join.
_PRIMARIES_PER_SALT_BUCKET = 16
_MAX_SALT_BUCKETS = 1024


def filter_known_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return the items whose product exists in ``products``."""
    return splittable(items.join(products, "product_id", "left_semi"))


def basket_roles(items: DataFrame, product_col: str = "product_id") -> DataFrame:
    """Return the distinct ``(order_id, product, is_primary)`` rows, checkpointed for reuse."""
    roles = items.select("order_id", product_col, "is_primary_item").distinct()
    return checkpoint(splittable(roles.toDF("order_id", "product", "is_primary")))


def _find_large_orders(roles: DataFrame) -> DataFrame:
    counts = (
        roles.filter("is_primary")
        .groupBy("order_id")
        .agg(count("*").alias("primaries"))
    )
    return counts.filter(col("primaries") > _PRIMARIES_PER_SALT_BUCKET)


def basket_pairs(roles: DataFrame) -> DataFrame:
    """Return one ``(order_id, primary, add_on)`` row per order and pair in :func:`basket_roles`.

    A large order has few input rows but produces many pairs. Spark plans by size in bytes, so it
    would broadcast the order or coalesce its partitions. Instead, its primary products are salted
    and its add-ons replicated to every salt bucket, over a fixed number of partitions. Regular
    orders are joined on the order id alone.
    """
    primaries = roles.filter("is_primary").select(
        "order_id", col("product").alias("primary")
    )
    add_ons = roles.filter("NOT is_primary").select(
        "order_id", col("product").alias("add_on")
    )
    if _find_large_orders(roles).isEmpty():
        return primaries.join(add_ons, "order_id")

    large_orders = materialize(_find_large_orders(roles))
    num_partitions = int(roles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = least(
        ceil(col("primaries") / _PRIMARIES_PER_SALT_BUCKET), lit(_MAX_SALT_BUCKETS)
    )
    salted_primaries, replicated_add_ons = (
        df.join(large_orders, "order_id")
        .select(*df.columns, salt.alias("lane"))
        .repartition(num_partitions, "order_id", "lane")
        for df, salt in [
            (primaries, pmod(xxhash64("primary"), num_buckets)),
            (add_ons, explode(sequence(lit(0), num_buckets - 1))),
        ]
    )
    regular_pairs = primaries.join(large_orders, "order_id", "left_anti").join(
        add_ons, "order_id"
    )
    return regular_pairs.unionByName(
        salted_primaries.join(replicated_add_ons, ["order_id", "lane"]).drop("lane")
    )


def pair_counts(roles: DataFrame) -> DataFrame:
    """Return ``(primary, add_on, orders_with_pair)`` for every pair sold at least once."""
    pairs = basket_pairs(roles)
    return pairs.groupBy("primary", "add_on").agg(count("*").alias("orders_with_pair"))


def add_on_sales(roles: DataFrame) -> DataFrame:
    """Count each add-on's pairs with other products, without generating the pairs.

    Returns ``(add_on, add_on_sales)``.
    """
    order_products = roles.groupBy("order_id", col("product").alias("add_on")).agg(
        count_if("is_primary").alias("own"),
        bool_and("is_primary").alias("is_only_primary"),
    )
    primary_counts = roles.groupBy("order_id").agg(
        count_if("is_primary").alias("primaries")
    )
    return (
        order_products.filter("NOT is_only_primary")
        .join(splittable(primary_counts), "order_id")
        .groupBy("add_on")
        .agg(F.sum(col("primaries") - col("own")).alias("add_on_sales"))
        .filter("add_on_sales > 0")
    )


def cross_sell_pairs(items: DataFrame, products: DataFrame) -> DataFrame:
    """Count the orders per directed pair of product names, most common first."""
    named_items = splittable(with_product_name(items, products))
    return (
        pair_counts(basket_roles(named_items, "product_name"))
        .toDF("primary_product", "cross_sell_product", "orders_with_pair")
        .orderBy(desc("orders_with_pair"), "primary_product", "cross_sell_product")
    )


def cross_sell_attach_rates(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the attach rate and lift for each pair of primary product and add-on.

    ``attach_rate`` is the share of the primary product's orders that contain the add-on. ``lift``
    divides it by the share of all orders that contain the add-on.
    """
    roles = basket_roles(filter_known_products(items, products))

    def count_orders_in_role(role: str) -> DataFrame:
        role_rows = roles.filter(col("is_primary") == (role == "primary"))
        return splittable(
            role_rows.groupBy("product").count().toDF(role, f"{role}_orders")
        )

    attach_rate = ratio("orders_with_pair", "primary_orders")
    baseline_rate = ratio(
        "add_on_orders", grand_total(roles, count_distinct("order_id"))
    )
    return (
        pair_counts(roles)
        .join(count_orders_in_role("primary"), "primary")
        .join(count_orders_in_role("add_on"), "add_on")
        .select(
            col("primary").alias("primary_product_id"),
            col("add_on").alias("add_on_product_id"),
            "orders_with_pair",
            attach_rate.alias("attach_rate"),
            ratio(attach_rate, baseline_rate).alias("lift"),
        )
    )


def _count_shared_orders(roles: DataFrame) -> DataFrame:
    """Count orders with one product as primary and the other as add-on, as ``(a, b, shared)``."""
    pair_keys = least("primary", "add_on").alias("a"), greatest(
        "primary", "add_on"
    ).alias("b")
    pairs = basket_pairs(roles).filter(col("primary") != col("add_on"))
    return pairs.groupBy(*pair_keys).agg(count_distinct("order_id").alias("shared"))


def _count_shared_orders_skewed(
    roles: DataFrame, large_orders: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Compute :func:`_count_shared_orders` for at least the pairs that meet both thresholds.

    Uses prefix filtering: if a product needs n shared orders, at least one must be outside its
    n - 1 largest orders. Those orders are therefore skipped when generating candidate pairs, and
    are only checked for the candidates found in other orders.
    """
    large_order_roles = materialize(
        roles.join(large_orders, "order_id").join(thresholds, "product")
    )
    size_window = Window.partitionBy("product").orderBy(desc("primaries"), "order_id")
    ranked = large_order_roles.withColumn("place", dense_rank().over(size_window))
    candidates = union_all(
        [
            _count_shared_orders(
                checkpoint(roles.join(large_orders, "order_id", "left_anti"))
            ),
            _count_shared_orders(checkpoint(ranked.filter("place >= needed"))).drop(
                "shared"
            ),
        ]
    )
    candidates = checkpoint(
        candidates.groupBy("a", "b").agg(F.sum("shared").alias("ordinary"))
    )

    order_products = large_order_roles.select("order_id", "product", "is_primary")
    large_order_counts = (
        candidates.join(order_products.toDF("order_id", "a", "a_leads"), "a")
        .join(order_products.toDF("order_id", "b", "b_leads"), ["order_id", "b"])
        .filter("a_leads != b_leads")
        .groupBy("a", "b")
        .agg(count_distinct("order_id").alias("crowded"))
    )
    shared_count = (zero_if_null("ordinary") + zero_if_null("crowded")).alias("shared")
    return candidates.join(large_order_counts, ["a", "b"], "left").select(
        "a", "b", shared_count
    )


def strong_links(roles: DataFrame, min_orders: int, one_in: int) -> DataFrame:
    """Return pairs ``(a, b)`` of distinct products frequently sold as primary item and add-on.

    A pair must share at least ``min_orders`` orders, in either role, and at least ``1 / one_in``
    of each product's orders.
    """
    min_support = greatest(ceil(count_distinct("order_id") / one_in), lit(min_orders))
    thresholds = materialize(roles.groupBy("product").agg(min_support.alias("needed")))
    if _find_large_orders(roles).isEmpty():
        candidates = _count_shared_orders(roles)
    else:
        candidates = _count_shared_orders_skewed(
            roles, materialize(_find_large_orders(roles)), thresholds
        )
    return (
        candidates.join(thresholds.toDF("a", "a_needs"), "a")
        .join(thresholds.toDF("b", "b_needs"), "b")
        .filter(col("shared") >= greatest("a_needs", "b_needs"))
        .select("a", "b")
    )


def _find_equivalent_products(roles: DataFrame) -> DataFrame:
    """Map each product to its lowest and highest equivalent, ``first_twin`` and ``last_twin``.

    Products are equivalent if they have the same roles in exactly the same orders.
    """
    hashes = [bit_xor(xxhash64(lit(seed), "order_id", "is_primary")) for seed in (1, 2)]
    fingerprints = roles.groupBy("product").agg(
        array(count("*"), *hashes).alias("history")
    )
    id_bounds = F.min("product").alias("first_twin"), F.max("product").alias(
        "last_twin"
    )
    return fingerprints.join(
        splittable(fingerprints.groupBy("history").agg(*id_bounds)), "history"
    )


def cross_sell_groups(
    items: DataFrame, products: DataFrame, min_orders: int = 2, one_in: int = 20
) -> DataFrame:
    """Group products into bundle candidates: the connected components of :func:`strong_links`.

    A group is identified by its lowest product id; an unlinked product forms its own group.

    Near-duplicate large orders link almost all their products. Those products are equivalent and
    have the same links, so only two representatives of each equivalence class are paired. Two are
    needed to tell whether the members of a class are linked to each other.
    """
    roles = basket_roles(filter_known_products(items, products))
    equivalents = materialize(_find_equivalent_products(roles).drop("history"))
    representatives = equivalents.filter("product IN (first_twin, last_twin)")
    representative_roles = checkpoint(
        splittable(roles.join(representatives, "product", "left_semi"))
    )
    links = strong_links(representative_roles, min_orders, one_in)
    components = connected_components(links).select("node", "component")
    members = equivalents.join(components.toDF("first_twin", "group_id"), "first_twin")
    sizes = splittable(members.groupBy("group_id").count())
    groups = members.join(sizes, "group_id").withColumnRenamed("product", "product_id")
    return products.join(groups, "product_id", "left").select(
        "product_id",
        coalesce("group_id", "product_id").alias("group_id"),
        coalesce("count", lit(1)).alias("group_size"),
    )
