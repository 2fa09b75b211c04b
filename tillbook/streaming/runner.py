"""Read file streams and merge each micro-batch into a store."""

from collections.abc import Callable, Mapping
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillbook.frames import cached, union_all
from tillbook.incremental.merge import (
    MANUAL_WRITER,
    apply_batch_once,
    get_next_batch_numbers,
)
from tillbook.sources.store import Change, Store


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files_per_batch: int = 1000,
    archive: str | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``folder``, regardless of file age.

    Each trigger lists the whole folder. To keep listing fast, pass an ``archive`` folder outside
    it, to which Spark moves processed files.
    """
    archive_options = (
        {"cleanSource": "archive", "sourceArchiveDir": archive} if archive else {}
    )
    return (
        spark.readStream.schema(schema)
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=max_files_per_batch,
            **archive_options,
        )
        # By default, files last modified a week before the newest one are silently ignored.
        .option("maxFileAge", "36500d")
        .parquet(folder)
    )


def _get_writer_id(spark: SparkSession, target: str) -> str:
    """Return the running query's writer id, which is stable for the lifetime of its checkpoint."""
    writer_id = f"stream {spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
    if set(get_next_batch_numbers(Store(spark, target))) - {writer_id, MANUAL_WRITER}:
        raise ValueError(
            f"{target} was fed by a stream whose progress is gone, and reading its files again "
            "would count them twice. Restore the _progress folder, or rebuild into a new target."
        )
    return writer_id


def start_merge_query(
    streams: Mapping[str, DataFrame],
    target: str,
    merge_fn: Callable[..., object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``merge_fn(change, **batches)`` per micro-batch, with each named stream's new rows.

    The query runs every ``trigger_interval``, such as ``"1 minute"``; without one it stops after
    processing all available data. The checkpoint is stored inside ``target`` to keep the two in
    sync, and a batch replayed after a failure is detected by its number. The target may already
    hold a backfill. If the checkpoint is lost, the query fails before it commits anything.
    """
    tagged = union_all(
        stream.withColumn("_stream", lit(name)) for name, stream in streams.items()
    )

    def merge_streams(batch_df: DataFrame, change: Change) -> None:
        batches = {
            name: batch_df.filter(col("_stream") == name).select(*stream.columns)
            for name, stream in streams.items()
        }
        # Cache the batch so that filtering for each stream does not reread every stream's files.
        with cached(batch_df) if len(streams) > 1 else nullcontext():
            merge_fn(change, **batches)

    def merge_batch(batch_df: DataFrame, batch_number: int) -> None:
        spark = batch_df.sparkSession
        writer_id = _get_writer_id(spark, target)
        apply_batch_once(
            spark, target, batch_number, partial(merge_streams, batch_df), writer_id
        )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        tagged.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", f"{target}/_progress")
        .trigger(**trigger)
        .start()
    )
