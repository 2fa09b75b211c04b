"""Run vectorized code in Spark tasks, using small Arrow batches to bound worker memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from io import BytesIO
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

import tillbook
from tillbook.sources.files import FileSystem
from tillbook.sources.scratch import create_scratch_folder

Columns = Sequence[pa.Array | np.ndarray | Sequence]

MAX_BATCH_BYTES = 2 * 2**20
MAX_BATCH_ROWS = 2048

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_package: WeakSet = WeakSet()


def _distribute_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    package_dir = Path(tillbook.__file__).parent
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = BytesIO()
    with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = (
        f"{create_scratch_folder(spark, 'code')}/{package_dir.name}-{uuid4().hex}.zip"
    )
    FileSystem(spark, path).write_bytes(path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless it is already configured for the session.

    With the default setting, a batch of long texts uses hundreds of megabytes of off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 3 * MAX_BATCH_BYTES)


def split_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = MAX_BATCH_BYTES,
    max_rows: int = MAX_BATCH_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Recursively halve each batch until it fits the limits or contains a single row."""
    for batch in batches:
        if len(batch) > 1 and (len(batch) > max_rows or batch.nbytes > max_bytes):
            middle = len(batch) // 2
            yield from split_batches(
                [batch[:middle], batch[middle:]], max_bytes, max_rows
            )
        elif len(batch):
            yield batch


def rows_to_column_batches(rows: Iterable[tuple]) -> Iterator[Columns]:
    """Group a stream of rows into columnar batches of bounded size."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(
            len(value) for value in row if isinstance(value, str | bytes)
        )
        if batch_bytes >= MAX_BATCH_BYTES or len(batch) >= MAX_BATCH_ROWS:
            yield list(zip(*batch))
            batch, batch_bytes = [], 0
    if batch:
        yield list(zip(*batch))


def map_batches(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    output_schema: str | StructType,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's batches. Its output must match ``output_schema``."""
    _distribute_package(df.sparkSession)
    _limit_arrow_batch_size(df.sparkSession)
    schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in partition_fn(batches):
            arrays = [
                (
                    column.cast(dtype)
                    if isinstance(column, pa.Array)
                    else pa.array(column, dtype)
                )
                for column, dtype in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        # Python workers are reused, so release memory that the next task may need.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def with_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[Column | str],
    batch_fn: Callable[..., Columns],
    added_schema: str,
    drop: Sequence[str] = (),
    max_bytes: int = MAX_BATCH_BYTES,
    max_rows: int = MAX_BATCH_ROWS,
) -> DataFrame:
    """Add the columns in ``added_schema`` by applying ``batch_fn`` to arrays of ``input_cols``.

    Existing columns with the same names are replaced. The task does not return columns in ``drop``.
    """
    new_fields = StructType.fromDDL(added_schema).fields
    excluded_names = {
        name.lower() for name in [*drop, *(field.name for field in new_fields)]
    }
    passthrough_fields = {
        i: field
        for i, field in enumerate(df.schema)
        if field.name.lower() not in excluded_names
    }
    fields = [*passthrough_fields.values(), *new_fields]
    num_passthrough = len(passthrough_fields)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, max_bytes, max_rows):
            yield [
                *batch.columns[:num_passthrough],
                *batch_fn(*batch.columns[num_passthrough:]),
            ]

    # Use positional aliases so that the caller's column names cannot collide or need quoting.
    aliases = [f"c{i}" for i in range(len(df.columns) + len(input_cols))]
    aliased_df = df.select("*", *input_cols).toDF(*aliases)
    input_df = aliased_df.select(
        *[aliases[i] for i in passthrough_fields], *aliases[len(df.columns) :]
    )
    output_schema = StructType(
        [StructField(f"c{i}", field.dataType) for i, field in enumerate(fields)]
    )
    return map_batches(input_df, process_partition, output_schema).toDF(
        *[field.name for field in fields]
    )
