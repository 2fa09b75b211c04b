"""Small helpers for building and combining DataFrames."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(dfs: Iterable[DataFrame]) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row, without a join."""
    union_df = union_all(dfs)
    return union_df.agg(*[F.max(name).alias(name) for name in union_df.columns])


def explode_rows(columns: Sequence[str], rows: Iterable[Sequence]) -> Column:
    """Explode each input row into the given rows of literals or column expressions."""
    structs = [
        struct(
            *[lit(value).alias(name) for name, value in zip(columns, row, strict=True)]
        )
        for row in rows
    ]
    return inline(array(*structs))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame, e.g. for job status, via Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the column names and types of ``schema``."""
    return spark.range(0).select(
        *[lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across jobs and unpersist it on exit.

    The cache is materialized eagerly. Otherwise, branches of a query plan would race to populate it
    and compute the same partitions more than once. Lost partitions are recomputed from lineage.
    """
    frame.persist()
    try:
        frame.select().write.format("noop").mode("append").save()
        yield frame
    finally:
        frame.unpersist()


def grand_total(frame: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all of ``frame`` as a scalar subquery.

    This avoids an unpartitioned window, which would shuffle every row to a single task.
    """
    return frame.agg(agg_expr).scalar()
