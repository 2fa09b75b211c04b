"""Identify the rows of an export that cannot be loaded and assign each a rejection reason.

These functions take typed rows with a unique ``row_id`` and shuffle only IDs and keys. Full rows
are compared only for duplicate keys.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, min_by, struct, when

from tillbook.frames import union_all
from tillbook.joins import splittable
from tillbook.operators.constraints import with_orphan_flag
from tillbook.schema import EXPORT_NAME_COLUMN, Table

# Rejection reasons in order of precedence. A row gets the first one that applies.
REJECTION_REASONS = ("invalid", "conflicting", "duplicate", "orphan")


def find_duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
    """Return the keys that appear in more than one valid row of the same export."""
    counts = df.filter("is_valid").groupBy(EXPORT_NAME_COLUMN, table.key).count()
    return counts.filter("count > 1").drop("count")


def compare_duplicates(
    df: DataFrame, table: Table, duplicate_keys: DataFrame
) -> DataFrame:
    """Return whether the rows ``differ`` and which to keep, per :func:`find_duplicate_keys` key."""
    join_keys = [EXPORT_NAME_COLUMN, table.key]
    row_values = struct(*table.columns)
    duplicates = splittable(
        df.filter("is_valid").join(duplicate_keys, join_keys, "left_semi")
    )
    return duplicates.groupBy(*join_keys).agg(
        (F.min(row_values) != F.max(row_values)).alias("differ"),
        F.min("row_id").alias("kept_row_id"),
    )


def rejected_rows(
    df: DataFrame,
    table: Table,
    duplicate_summary: DataFrame,
    get_parent_rows: Callable[[Table], DataFrame],
) -> DataFrame:
    """Return ``(row_id, outcome)`` for every rejected row.

    ``duplicate_summary`` is the result of :func:`compare_duplicates`. ``get_parent_rows`` returns
    the accepted rows of a parent table, so rejecting a parent cascades to its children.
    """
    valid_rows = df.filter("is_valid")
    duplicates = valid_rows.join(duplicate_summary, [EXPORT_NAME_COLUMN, table.key])
    rejected_duplicates = duplicates.filter(
        col("differ") | (col("row_id") != col("kept_row_id"))
    )
    duplicate_reason = when(col("differ"), "conflicting").otherwise("duplicate")
    orphans = with_orphan_flag(valid_rows, table, get_parent_rows).filter("is_orphan")
    rejections = union_all(
        [
            df.filter("NOT is_valid").select("row_id", lit("invalid").alias("outcome")),
            rejected_duplicates.select("row_id", duplicate_reason.alias("outcome")),
            orphans.select("row_id", lit("orphan").alias("outcome")),
        ]
    )
    precedence = array_position(lit(list(REJECTION_REASONS)), col("outcome"))
    return rejections.groupBy("row_id").agg(
        min_by("outcome", precedence).alias("outcome")
    )
