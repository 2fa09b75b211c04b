"""Join utilities for skewed keys and tables of very different sizes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    log1p,
    pmod,
    sequence,
    signum,
    when,
)

from tillbook.frames import grand_total
from tillbook.functions.rules import any_of

MAX_BROADCAST_BYTES = 32 * 2**20

_BYTES_PER_NARROW_ROW = 48
_NO_PARTITION_LIMIT = 2**31 - 1
_HOT_KEY_SHARE = 0.01
_SAMPLE_SHARE = 0.01
_MIN_LANES = 128
_MAX_ID_RANGES = 16
_HASHED_ROWS_PER_TASK = 500_000


def splittable(frame: DataFrame) -> DataFrame:
    """Allow adaptive query execution (AQE) to split skewed partitions in an adjacent join.

    AQE splits a skewed join only if both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning. Grouping by the join key just before or after the join
    prevents this. A no-op coalesce keeps the partitions but hides the partitioning from the planner.
    """
    return frame.coalesce(_NO_PARTITION_LIMIT)


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the keys (at most 100) that each account for more than 1% of sampled rows."""
    counts_df = rows.select(key).sample(_SAMPLE_SHARE, seed=0).groupBy(key).count()
    threshold = greatest(
        _HOT_KEY_SHARE * grand_total(counts_df, F.sum("count")), lit(1)
    )
    return [row[0] for row in counts_df.filter(col("count") > threshold).collect()]


def will_be_broadcast(frame: DataFrame) -> bool:
    """Check whether Spark's size estimate is within the session's auto-broadcast threshold."""
    estimated_bytes = frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes))
        <= frame.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _compute_num_partitions(rows: DataFrame) -> int:
    min_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(min_partitions, rows.count() // _HASHED_ROWS_PER_TASK + 1)


def join_totals(rows: DataFrame, totals: DataFrame, key: str) -> DataFrame:
    """Left-join per-key totals to ``rows``, using enough partitions to keep each task small.

    AQE coalesces partitions by compressed size and reduces the smaller branches of a union to one
    task, regardless of their in-memory size. It leaves an explicit partition count unchanged.
    """
    if not will_be_broadcast(rows):
        num_partitions = _compute_num_partitions(rows)
        rows = rows.repartition(num_partitions, key)
        totals = totals.repartition(num_partitions, key)
    return rows.join(totals, key, "left")


def _hash_join(
    children: DataFrame, parents: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Run a shuffle hash join, partitioned to keep each hash table of ``parents`` small."""
    num_partitions = _compute_num_partitions(parents)
    build_df = parents.repartition(num_partitions, *keys).hint("shuffle_hash")
    return children.repartition(num_partitions, *keys).join(build_df, keys, how)


def salted_join(
    children: DataFrame, parents: DataFrame, key: str, how: str, narrow: bool = False
) -> DataFrame:
    """Join child rows to their parents, salting hot keys to spread them across tasks.

    Child rows with a hot key get a salt and their parent row is replicated for each salt value, so
    the result equals a plain join regardless of which keys are sampled. ``how`` is ``inner``,
    ``left``, ``left_semi`` or ``left_anti``. The first column of ``children`` must be its ID.

    Set ``narrow`` if ``parents`` has a few small columns and is cheap to count. This uses a shuffle
    hash join, so ``children`` is not sorted and task memory does not grow with either table.
    """
    if will_be_broadcast(parents):
        return children.join(parents, key, how)
    join_fn = _hash_join if narrow else DataFrame.join
    if not (hot_keys := find_hot_keys(children, key)):
        return join_fn(children, parents, [key], how)
    parallelism = children.sparkSession.sparkContext.defaultParallelism
    is_hot_key = any_of([col(key).eqNullSafe(value) for value in hot_keys])
    num_salts = when(is_hot_key, max(parallelism, _MIN_LANES)).otherwise(1)
    salted_df = children.withColumn(
        "_lane", pmod(F.hash(children.columns[0]), num_salts)
    )
    replicated_df = parents.withColumn(
        "_lane", explode(sequence(lit(0), num_salts - 1))
    )
    return join_fn(salted_df, replicated_df, [key, "_lane"], how).drop("_lane")


def fits_broadcast(rows: int, text_bytes: int = 0) -> bool:
    """Check whether a narrow table can be broadcast, given its row count and text size."""
    return rows * _BYTES_PER_NARROW_ROW + text_bytes <= MAX_BROADCAST_BYTES


def compute_id_ranges(frame: DataFrame, id_col: str) -> list[tuple[int, int]]:
    """Return a bounded number of ranges covering all IDs in ``id_col``, split at the widest gaps."""
    # Use log-scale buckets: fewer than 3,000 cover all 64-bit values.
    value = col(id_col).cast("double")
    bucket = floor(signum(value) * log1p(F.abs(value)) * 32)
    bounds_df = frame.groupBy(bucket).agg(
        F.min(id_col).alias("low"), F.max(id_col).alias("high")
    )
    bucket_ranges = sorted((row.low, row.high) for row in bounds_df.collect())
    if not bucket_ranges:
        return []
    gaps = [(prev[1], curr[0]) for prev, curr in zip(bucket_ranges, bucket_ranges[1:])]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_ID_RANGES - 1]
    )
    lower_bounds = [bucket_ranges[0][0], *(end for _, end in widest_gaps)]
    upper_bounds = [*(start for start, _ in widest_gaps), bucket_ranges[-1][1]]
    return list(zip(lower_bounds, upper_bounds))


def prune_by_id_ranges(table: DataFrame, batch: DataFrame, id_col: str) -> DataFrame:
    """Filter a large stored table to the ID ranges of a much smaller batch.

    The range predicates are pushed down to the scan. IDs increase in arrival order, so a join with
    the result skips most of the table instead of running a full scan for every batch.
    """
    predicates = [
        col(id_col).between(low, high) for low, high in compute_id_ranges(batch, id_col)
    ]
    return table.filter(any_of(predicates) if predicates else lit(False))
