"""Exact top-k search by integer inner product over a bit-sliced index.

The index is a table of row blocks, built without a shuffle. Queries are also grouped into blocks,
so neither side has to fit in memory. Query blocks are cross joined with index blocks, each pair
yields a local top ``k`` per query, and these are merged into the global top ``k``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tillbook.llm.common.ragged import row_indices, concat_ranges, unpack_list_array
from tillbook.llm.common.tasks import Columns, map_batches, split_batches
from tillbook.llm.search.slices import Block
from tillbook.sources.scratch import materialize

_BLOCK_BYTES = 16 * 2**20
# The inner product of two vectors is bounded by the larger of their squared norms.
_MAX_SQUARED_NORM = 9e18


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise ``(vec_id, embedding)`` to ``(vec_id, vector)`` using ``floor(x * scale)``.

    Rows are dropped if their id or vector is null, if a component is null or not finite, or if the
    norm is so large that a score could overflow 64 bits.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    valid_df = embeddings.filter(
        isnotnull("vec_id") & (squared_norm < _MAX_SQUARED_NORM)
    )
    vector = transform(scaled, lambda x: floor(x))
    return valid_df.select(
        col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )


def _to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to the longest vector."""
    values, offsets = unpack_list_array(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[row_indices(lengths), concat_ranges(0, lengths)] = values
    return matrix


def build_index(vectors: DataFrame, block_rows: int = 16_384) -> DataFrame:
    """Build an index of quantised vectors, one row per block. It can be stored like any table."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, _BLOCK_BYTES, block_rows):
            block = Block.of(
                batch["vec_id"].to_numpy(), _to_padded_matrix(batch["vector"])
            )
            yield [[block.ids], [block.lowest], [block.slices.tobytes()]]

    schema = "ids array<long>, lowest array<long>, slices binary"
    return map_batches(vectors.select("vec_id", "vector"), build_blocks, schema)


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


def _cross_join_blocks(
    index: DataFrame, queries: DataFrame, block_queries: int
) -> DataFrame:
    """Cross join the index blocks with blocks of about ``block_queries`` queries each."""
    spark = index.sparkSession
    index = materialize(index.select("ids", "lowest", "slices"))
    queries = materialize(
        queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )
    n_index_buckets = max(index.count(), 1)
    n_query_buckets = queries.count() // block_queries + 1

    index = index.withColumns(
        {
            "lane": pmod(xxhash64("ids"), n_index_buckets),
            "group": _explode_range(n_query_buckets),
        }
    )
    query_blocks = (
        queries.groupBy(pmod(xxhash64("vec_id"), n_query_buckets).alias("group"))
        .agg(collect_list(struct("vec_id", "vector")).alias("queries"))
        .withColumn("lane", _explode_range(n_index_buckets))
    )
    # Block pairs are small but CPU-heavy, so AQE must not coalesce their partitions by size.
    n_partitions = min(
        n_index_buckets * n_query_buckets,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    join_keys = ["lane", "group"]
    index = index.repartition(n_partitions, *join_keys)
    query_blocks = query_blocks.repartition(n_partitions, *join_keys)
    return index.hint("merge").join(query_blocks, join_keys)


def search(
    index: DataFrame, queries: DataFrame, k: int, block_queries: int = 1024
) -> DataFrame:
    """Return up to ``k`` best matches per quantised query as ``(query_id, rank, vec_id, score)``.

    Rows with the query's own id are excluded. Ties go to the smaller id, and ranks start at 1.
    Shorter vectors are zero-padded. Duplicate index rows count as separate matches; queries are
    deduplicated by id, keeping the lexicographically greatest vector.
    """

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for ids, lowest, slices, query_block in zip(*batch.columns):
                ids = ids.values.to_numpy()
                lowest = lowest.values.to_numpy()
                block = Block.from_bytes(ids, lowest, slices.as_py())
                query_ids, vectors = query_block.values.flatten()
                yield list(
                    block.search(query_ids.to_numpy(), _to_padded_matrix(vectors), k)
                )

    block_pairs = _cross_join_blocks(index, queries, block_queries).select(
        "ids", "lowest", "slices", "queries"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        map_batches(
            block_pairs, search_blocks, "query_id long, vec_id long, score long"
        )
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )
