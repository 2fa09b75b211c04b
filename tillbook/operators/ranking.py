"""Global ranking by a monetary amount without sorting all rows in a single partition."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor

from tillbook.joins import splittable

# A bucket holds at most 100,000 distinct amounts in cents. Populating n buckets takes about
# 250 * n * n dollars, so the bucket count stays small even with trillions in sales.
_BUCKET_WIDTH_USD = 1000


def with_rank(df: DataFrame, amount_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows with a strictly higher ``amount_col``.

    Rows are counted per amount and ranked within range buckets; only one count per bucket is
    shuffled to a single partition. ``df`` is read more than once, so checkpoint it if it is
    expensive to compute.
    """
    amount_counts = (
        df.groupBy(amount_col)
        .count()
        .withColumn("band", floor(col(amount_col) / _BUCKET_WIDTH_USD))
    )

    def count_preceding_rows(window: WindowSpec) -> Column:
        return F.sum("count").over(window) - col("count")

    bucket_offsets = (
        amount_counts.groupBy("band")
        .agg(F.sum("count").alias("count"))
        .select(
            "band",
            count_preceding_rows(Window.orderBy(desc("band"))).alias("in_higher_bands"),
        )
    )
    offset_in_bucket = count_preceding_rows(
        Window.partitionBy("band").orderBy(desc(amount_col))
    )
    ranks = amount_counts.join(bucket_offsets, "band").select(
        amount_col,
        (col("in_higher_bands") + offset_in_bucket + 1).cast("int").alias(rank_col),
    )
    return df.join(splittable(ranks), amount_col)
