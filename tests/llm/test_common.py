"""Tests for the helpers shared by the corpus operators."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tests.comparison import assert_rows_equal, get_query_plan
from tests.llm.corpora import make_documents_df, words_of
from tillbook.frames import create_small_df
from tillbook.llm.common.binary_files import write_binary_files
from tillbook.llm.common.examples import collect_labelled_examples
from tillbook.llm.common.lookups import lookup_join, prepare_lookup_table
from tillbook.llm.common.ragged import unpack_binary_array
from tillbook.llm.common.tasks import with_arrow_columns, split_batches
from tillbook.llm.common.word_cache import WordCache
from tillbook.llm.common.words import Words, byte_counts, hash_strings

TEXTS = st.lists(st.none() | st.text("ab \t\n\x0b\x00é\x85", max_size=30), min_size=2)


@given(TEXTS)
def test_splits_words_in_sliced_array(texts):
    words = Words.of(pa.array(texts, pa.string())[1:])
    decoded = [word.decode() for word in words.strings.to_pylist()]
    words_per_text = [
        decoded[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert words_per_text == list(map(words_of, texts[1:]))


@given(st.lists(st.binary(max_size=20) | st.text("a\x00", max_size=20).map(str.encode)))
def test_hashes_match_only_for_equal_strings(strings):
    hashes = hash_strings(pa.array(strings, pa.binary())).tolist()
    assert len(set(hashes)) == len(set(strings)) == len(set(zip(strings, hashes)))


@pytest.mark.parametrize("max_bytes, encoded", [(10**6, 3), (0, 6)])
def test_word_cache_reencodes_only_after_eviction(max_bytes, encoded):
    cache_misses, cache = [], WordCache(max_bytes)

    def encode_as_bytes(words):
        cache_misses.extend(words)
        return unpack_binary_array(words)

    for _ in range(2):
        ids, offsets = cache.encode(
            Words.of(pa.array(["ab c ab", None, "c d"])), encode_as_bytes
        )
        assert (bytes(ids.tolist()), offsets.tolist()) == (b"abcabcd", [0, 5, 5, 7])
    assert len(cache_misses) == encoded


def test_split_batches_preserves_rows_and_isolates_oversized_row():
    texts = ["a" * 10] * 20 + ["b" * 1000] + ["c"] * 20
    batches = list(
        split_batches([pa.record_batch({"text": texts})], max_bytes=100, max_rows=8)
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(
        len(batch) == 1 or (len(batch) <= 8 and batch.nbytes <= 100)
        for batch in batches
    )


def test_with_arrow_columns_replaces_existing_column_and_preserves_special_names(spark):
    df = spark.range(1).selectExpr(
        "'abc' text", "1 `a.b`", "2 two", "3 two", "4 SIZE", "5 c0"
    )
    result_df = with_arrow_columns(
        df,
        ["text"],
        lambda texts: [np.diff(unpack_binary_array(texts)[1])],
        "size long",
    )
    assert result_df.columns == ["text", "a.b", "two", "two", "c0", "size"]
    assert_rows_equal(result_df, [("abc", 1, 2, 3, 5, 3)])


def test_write_binary_files_writes_bytes_in_order_and_does_not_overwrite(
    spark, tmp_path
):
    chunks = [bytes([i, 0xFF, 0xC0, 10, 13, 0, 0]) for i in range(30)]
    df = create_small_df(spark, zip(chunks), "chunk binary").repartitionByRange(
        3, "chunk"
    )
    write_binary_files(df.sortWithinPartitions("chunk"), f"{tmp_path}/out", ".bin", 4)
    files = sorted(tmp_path.glob("out/*.bin"))
    assert b"".join(file.read_bytes() for file in files) == b"".join(chunks)
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
    with pytest.raises(FileExistsError):
        write_binary_files(df, f"{tmp_path}/out", ".bin")


def test_shuffle_lookup_join_spreads_skewed_binary_key_across_partitions(
    spark, no_broadcasts, configure
):
    # Lower the minimum size so that small partitions act like large ones that AQE won't coalesce.
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    join_key = (
        when(col("id") % 2 == 0, 0).otherwise(col("id")).cast("string").cast("binary")
    )
    df = spark.range(40_000).withColumn("key", join_key)
    joined_df = lookup_join(df, df.select("key").distinct(), "key", "inner")
    rows_per_partition = Counter(
        joined_df.select(spark_partition_id()).toArrow()[0].to_pylist()
    )
    assert rows_per_partition.total() == 40_000
    assert max(rows_per_partition.values()) < 14_000


def test_large_lookup_table_allows_skew_join_optimization(
    spark, no_broadcasts, configure
):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    df = spark.range(60_000).selectExpr(
        "xxhash64(id) AS value", "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = df.join(prepare_lookup_table(df.groupBy("key").count()), "key")
    summary_df = joined_df.agg(F.max("count"), F.max("value"))
    assert summary_df.collect()[0][0] == 20_000
    assert "skew=true" in get_query_plan(summary_df)


def test_collect_labelled_examples_respects_max_rows_and_skips_invalid_labels(spark):
    docs_df = make_documents_df(
        spark, [(n, "a" * n) for n in range(50)] + [(3, "aaa"), (None, "a")]
    )
    label_rows = [(n, 1) for n in range(3, 60)] + [(0, None), (1, 7), (3, 0), (None, 1)]
    labels_df = create_small_df(spark, label_rows, "doc_id long, quality int")

    features, labels = collect_labelled_examples(
        docs_df, labels_df, byte_counts, max_rows=100
    )
    assert features[:, ord("a")].tolist() == list(range(3, 50))
    assert labels.tolist() == [0] + [1] * 46
    assert (
        len(collect_labelled_examples(docs_df, labels_df, byte_counts, max_rows=10)[0])
        == 10
    )
