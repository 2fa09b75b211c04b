"""Tests for the Bloom filter that lets unmatched rows bypass a shuffle join."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from tests.comparison import assert_rows_equal, collect_rows
from tillbook import joins
from tillbook.llm.common.lookups import sparse_lookup_join
from tillbook.llm.common.sieve import Sieve

NUM_KEYS = 50_000


@pytest.mark.parametrize(
    "limit, by_chance", [(80_000, 0.015), (45_000, 0.07), (25_000, 0.26)]
)
def test_bloom_filter_fits_broadcast_limit_with_no_false_negatives(
    spark, monkeypatch, limit, by_chance
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    bloom_filter = Sieve.of(spark.range(NUM_KEYS), "id", NUM_KEYS)
    assert bloom_filter.bitmaps.agg(F.sum(length("_bitmap"))).first()[0] <= limit

    # Probe with int keys, because Spark hashes the same value differently as an int and a long.
    candidates_df, unmatched_df = bloom_filter.split(
        spark.range(3 * NUM_KEYS).select(col("id").cast("int"))
    )
    assert candidates_df.filter(col("id") < NUM_KEYS).count() == NUM_KEYS
    assert candidates_df.count() < NUM_KEYS + by_chance * 2 * NUM_KEYS
    assert candidates_df.count() + unmatched_df.count() == 3 * NUM_KEYS


def test_bloom_filter_is_skipped_for_too_many_keys(spark):
    assert Sieve.of(spark.range(10**8), "id", 10**8) is None


@pytest.mark.parametrize("how, keys", [("inner", 40), ("left", 40), ("left", 0)])
def test_sparse_lookup_join_matches_plain_join(spark, either_join, how, keys):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 != 0 THEN id % 500 END AS key"
    input_df = spark.range(3000).selectExpr("id", key_expr)
    lookup_df = spark.range(keys).selectExpr(
        "nullif(id % 30, 5) AS key", "-id AS value"
    )
    expected = collect_rows(input_df.join(lookup_df, "key", how))
    assert_rows_equal(
        sparse_lookup_join(input_df, lookup_df, "key", how, salted=how == "left"),
        expected,
    )
