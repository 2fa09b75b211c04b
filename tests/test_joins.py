"""Verify that joins optimized for skewed keys and small batches match a standard join."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparison import assert_rows_equal, get_query_plan, collect_rows
from tillbook.frames import create_small_df
from tillbook.joins import compute_id_ranges, salted_join


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_skewed_keys_without_aqe(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    hot_keys = [7] * 1000
    unmatched_hot_keys = [-7] * 1000
    child_df = create_small_df(
        spark,
        enumerate([*hot_keys, *unmatched_hot_keys, *range(1000)]),
        "id long, key long",
    )
    parent_df = create_small_df(
        spark, [(key, key * 2) for key in range(900)], "key long, value long"
    )

    joined_df = salted_join(child_df, parent_df, "key", how)
    assert_rows_equal(joined_df, collect_rows(child_df.join(parent_df, "key", how)))
    rows_per_partition = Counter(
        partition_id
        for (partition_id,) in collect_rows(joined_df.select(spark_partition_id()))
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", [[], [7, None] * 1000], ids=["even", "hot"])
def test_hash_join_partition_count_scales_with_narrow_parent_size(
    spark, configure, monkeypatch, how, hot
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    monkeypatch.setattr("tillbook.joins._HASHED_ROWS_PER_TASK", 100)
    child_df = create_small_df(
        spark, enumerate([*hot, None, *range(1000)]), "id long, key long"
    )
    parent_df = create_small_df(
        spark, enumerate([7, None, *range(900)]), "value long, key long"
    )

    joined_df = salted_join(child_df, parent_df, "key", how, narrow=True)
    assert "Sort" not in get_query_plan(joined_df)
    assert joined_df.rdd.getNumPartitions() >= 10
    assert_rows_equal(joined_df, collect_rows(child_df.join(parent_df, "key", how)))


def test_id_ranges_cover_all_ids_and_exclude_large_gaps(spark):
    ids = [
        -(2**63),
        0,
        1,
        *range(10**9, 10**9 + 50),
        *(3**n for n in range(20, 40)),
        2**63 - 1,
    ]
    ranges = compute_id_ranges(create_small_df(spark, zip(ids), "id long"), "id")
    assert len(ranges) <= 16
    assert all(any(low <= key <= high for low, high in ranges) for key in ids)
    assert not any(low <= -5 <= high for low, high in ranges)
    assert compute_id_ranges(create_small_df(spark, [], "id long"), "id") == []
