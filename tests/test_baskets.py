"""Tests for market basket analysis of primary and add-on products."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

from pyspark.sql.functions import spark_partition_id

from tests.comparison import assert_rows_equal
from tillbook.frames import create_small_df
from tillbook.operators.baskets import (
    add_on_sales,
    basket_pairs,
    basket_roles,
    cross_sell_groups,
    strong_links,
)

SCHEMA = "order_id long, product_id long, is_primary_item boolean"


def compute_basket_roles(spark, items):
    return basket_roles(create_small_df(spark, items, SCHEMA))


def make_large_order(order_id, first_product_id, size):
    return [
        (order_id, first_product_id + offset, offset < size / 2)
        for offset in range(size)
    ]


def groups(spark, items, num_products):
    products_df = spark.range(num_products).toDF("product_id")
    return cross_sell_groups(
        create_small_df(spark, items, SCHEMA), products_df, min_orders=2, one_in=3
    )


def test_large_order_yields_unique_pairs_without_partition_skew(spark):
    primary_ids = range(400)
    add_on_ids = range(390, 420)
    large_order = [(1, key, True) for key in primary_ids] + [
        (1, key, False) for key in add_on_ids
    ]
    small_orders = [
        (2, 7, True),
        (2, 8, False),
        (3, 7, False),
        (3, 8, False),
        (4, 7, True),
    ]
    pairs_df = basket_pairs(compute_basket_roles(spark, large_order * 2 + small_orders))

    assert_rows_equal(pairs_df, [*product([1], primary_ids, add_on_ids), (2, 7, 8)])
    partition_sizes = Counter(
        partition for (partition,) in pairs_df.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_link_requires_min_support_and_confidence_for_both_products(spark):
    def make_item_pair(order_id, primary_id, add_on_id):
        return [(order_id, primary_id, True), (order_id, add_on_id, False)]

    items = [
        # The pair occurs in both directions, in exactly one third of product 1's orders.
        *make_item_pair(1, 1, 2),
        *make_item_pair(2, 2, 1),
        *[(order_id, 1, True) for order_id in range(10, 14)],
        # The pair is one shared order short of the threshold for product 3.
        *make_item_pair(3, 3, 4),
        *make_item_pair(4, 3, 4),
        *[(order_id, 3, True) for order_id in range(20, 25)],
        # The pair occurs in both directions, but within a single order.
        *make_item_pair(5, 5, 6),
        *make_item_pair(5, 6, 5),
    ]
    assert_rows_equal(
        strong_links(compute_basket_roles(spark, items), min_orders=2, one_in=3),
        [(1, 2)],
    )


def test_large_orders_count_towards_links_without_materialising_all_pairs(spark):
    large_orders = (
        make_large_order(1, 0, 80_000)
        + make_large_order(4, 80_000, 80_000)
        + make_large_order(5, 10**6, 60_000)
    )
    small_orders = [(2, 50_000, True), (2, 1, False), (3, 2, True), (3, 3, False)]
    small_orders += [(6, 80_001, True), (6, 150_000, False)]
    links_df = strong_links(
        compute_basket_roles(spark, large_orders + small_orders),
        min_orders=2,
        one_in=20,
    )
    assert_rows_equal(links_df, [(1, 50_000), (80_001, 150_000)])


def test_identical_large_orders_form_one_group(spark):
    result_df = groups(
        spark, make_large_order(1, 5, 60_000) + make_large_order(2, 5, 60_000), 60_005
    )
    assert_rows_equal(
        result_df.drop("product_id").distinct(),
        [*((n, 1) for n in range(5)), (5, 60_000)],
    )


def test_groups_with_large_orders_match_brute_force(spark):
    rng, product_ids = random.Random(1), range(400)
    order_sizes = [70] * 5 + [2] * 150
    orders = enumerate(rng.sample(product_ids, size) for size in order_sizes)
    items = [
        (order_id, key, rng.random() < 0.5) for order_id, keys in orders for key in keys
    ]
    primary_orders = defaultdict(set)
    add_on_orders = defaultdict(set)
    for order_id, key, is_primary in items:
        (primary_orders if is_primary else add_on_orders)[key].add(order_id)

    group_ids = list(product_ids)
    for a, b in combinations(product_ids, 2):
        support = len(
            primary_orders[a] & add_on_orders[b] | primary_orders[b] & add_on_orders[a]
        )
        if support >= 2 and all(
            3 * support >= len(primary_orders[key] | add_on_orders[key])
            for key in (a, b)
        ):
            low, high = sorted([group_ids[a], group_ids[b]])
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    assert len(set(group_ids)) < len(product_ids) - 20
    assert_rows_equal(
        groups(spark, items, 400),
        zip(product_ids, group_ids, map(group_ids.count, group_ids)),
    )


def test_add_on_sales_count_pairs_with_other_products(spark):
    items = [
        (1, 1, True),
        (1, 2, True),
        (1, 2, False),
        (1, 3, False),
        (2, 3, True),
        (2, 3, False),
    ]
    assert_rows_equal(
        add_on_sales(compute_basket_roles(spark, [*items, (3, 4, False)])),
        [(2, 1), (3, 2)],
    )
