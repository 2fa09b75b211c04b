"""Exactly-once batch merges into stored tables.

Stored rows hold only sums, minima and maxima, so merging new rows in any order gives the same
result as a full rebuild. A child that arrives before its parent is held in a placeholder parent row.
"""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when
from pyspark.sql.types import StructType

from tillbook.frames import create_empty_df
from tillbook.functions.arithmetic import zero_if_null
from tillbook.sources.files import FileSystem
from tillbook.sources.scratch import materialize, work_folder
from tillbook.sources.store import Change, Store

log = logging.getLogger(__name__)

# Up to this table size, a full scan is cheaper than looking up the batch's keys.
MAX_FULL_READ_BYTES = 16 * 2**20

# Batches below this fraction of the table's size use a separate join to select matching rows.
_SMALL_BATCH_FRACTION = 0.25

# Writer ID for manually numbered batches.
MANUAL_WRITER = "manual"

_NEXT_BATCHES_KEY = "next_batches"


def get_next_batch_numbers(store: Store) -> dict[str, int]:
    """Return the next expected batch number for each writer that has merged into the store."""
    return store.notes.get(
        _NEXT_BATCHES_KEY, {MANUAL_WRITER: store.version} if store.version else {}
    )


def apply_batch_once(
    spark: SparkSession,
    target: str,
    batch_number: int,
    merge_fn: Callable[[Change], object],
    writer: str = MANUAL_WRITER,
) -> bool:
    """Apply a batch to the store at ``target``; return ``False`` if it was already applied.

    Each writer, such as a backfill or the stream that follows it, numbers its batches sequentially
    from 0. Each batch creates one store version, so its rows and the writer's progress are
    committed atomically. Every source row must belong to exactly one batch of one writer.
    """
    store = Store(spark, target)
    expected = get_next_batch_numbers(store).get(writer, 0)
    if batch_number < expected:
        log.info("Batch %d is already part of %s", batch_number, target)
        return False
    if batch_number > expected:
        raise ValueError(f"{target} expects batch {expected} next, not {batch_number}")
    with store.change() as change:
        merge_fn(change)
        change.notes[_NEXT_BATCHES_KEY] = get_next_batch_numbers(store) | {
            writer: batch_number + 1
        }
    return True


def read_merged(store: Store, table_name: str, schema: StructType | str) -> DataFrame:
    """Read a merged table, or return an empty DataFrame if the store exists but has no batches."""
    if not store.version and FileSystem(store.spark, store.root).exists(store.root):
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        return create_empty_df(store.spark, parsed_schema)
    return store.read(table_name)


def stored(column: str) -> Column:
    """Reference a column of the matched target row in :func:`merge_into`."""
    return col(f"_stored.{column}")


def sum_on_match(*columns: str) -> dict[str, Column]:
    """Build ``when_matched`` rules that add the batch value to the stored value."""
    return {
        column: zero_if_null(column) + zero_if_null(stored(column))
        for column in columns
    }


def keep_first_on_match(*columns: str) -> dict[str, Column]:
    """Build ``when_matched`` rules that keep the stored value unless it is null."""
    return {column: coalesce(stored(column), column) for column in columns}


def merge_into(
    change: Change,
    table_name: str,
    updates_df: DataFrame,
    key_cols: list[str],
    when_matched: Mapping[str, Column],
) -> DataFrame:
    """Upsert ``updates_df`` (one row per key) into ``table_name`` and return the merged rows.

    For existing keys, ``when_matched`` computes a column from the batch and :func:`stored` values.
    Other columns take the batch value unless it is null. Only rows with keys in the batch are
    written and, for large tables, only those rows are read.
    """
    store = change.store
    if table_name not in store.names:
        return change.upsert(table_name, updates_df, key_cols)

    def merge_column(column: str) -> Column:
        update = when_matched.get(column, coalesce(column, stored(column)))
        value = when(isnull("_stored"), col(column)).otherwise(update)
        return value.cast(updates_df.schema[column].dataType)

    def upsert(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
        value_cols = [column for column in source_df.columns if column not in key_cols]
        stored_df = target_df.select(*key_cols, struct(*value_cols).alias("_stored"))
        merged_df = source_df.join(stored_df, key_cols, "left").withColumns(
            {c: merge_column(c) for c in value_cols}
        )
        return change.upsert(table_name, merged_df.select(*source_df.columns), key_cols)

    if store.size(table_name) <= MAX_FULL_READ_BYTES:
        return upsert(updates_df, store.read(table_name))
    with work_folder(store.spark, "batch") as temp_dir:
        # Materialize the batch to measure its size and avoid recomputing it on each use.
        staged_df = materialize(updates_df, f"{temp_dir.path}/rows")
        batch_bytes = FileSystem(store.spark, temp_dir.path).size(temp_dir.path)
        is_small_batch = batch_bytes < _SMALL_BATCH_FRACTION * store.size(table_name)
        return upsert(
            staged_df, store.lookup(table_name, staged_df, exact=is_small_batch)
        )


def global_batch_number(change: Change) -> Column:
    """Return the batch number across all writers, for ``inserted_in`` and ``changed_in``."""
    return lit(change.store.version).cast("long")


def merge_action(store: Store) -> Column:
    """Return the latest batch's action on each row: ``inserted``, ``updated`` or ``kept``."""
    latest_batch = store.version - 1
    return (
        when(col("inserted_in") == latest_batch, "inserted")
        .when(col("changed_in") == latest_batch, "updated")
        .otherwise("kept")
        .alias("merge_action")
    )
