"""Lookup joins for attaching computed results to their source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit

from tillbook.joins import fits_broadcast, salted_join
from tillbook.llm.common.sieve import Sieve
from tillbook.sources.scratch import materialize


def _is_small(table: DataFrame, text_bytes: Column | int) -> bool:
    num_rows, total_bytes = table.agg(count("*"), F.sum(lit(text_bytes))).first()
    return fits_broadcast(num_rows, total_bytes or 0)


def prepare_lookup_table(table: DataFrame, text_bytes: Column | int = 0) -> DataFrame:
    """Materialize a narrow table and add a broadcast hint if its measured size is small enough.

    Broadcasting avoids shuffling the texts on the other side of the join. Larger tables use a
    shuffle join that adaptive query execution can split. ``text_bytes`` is the size of each row,
    excluding a few numeric columns.
    """
    lookup_df = materialize(table)
    return broadcast(lookup_df) if _is_small(lookup_df, text_bytes) else lookup_df


def lookup_join(
    rows: DataFrame, table: DataFrame, key: str, how: str, text_bytes: Column | int = 0
) -> DataFrame:
    """Join on a possibly skewed key, broadcasting ``table`` if it fits and salting otherwise.

    The first column of ``rows`` must distinguish rows that share a join key.
    """
    lookup_df = materialize(table)
    if _is_small(lookup_df, text_bytes):
        return rows.join(broadcast(lookup_df), key, how)
    return salted_join(rows, lookup_df, key, how)


def sparse_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str,
    text_bytes: Column | int = 0,
    salted: bool = False,
) -> DataFrame:
    """Run an ``inner`` or ``left`` join for wide ``rows`` that mostly have no match in ``table``.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead, and
    only rows that pass the filter are shuffled. Above roughly 88 million keys, all rows are
    shuffled. Every strategy gives the same result. ``rows`` may be scanned twice. Set ``salted``
    to salt hot keys as in :func:`lookup_join`.
    """
    lookup_df = materialize(table)
    if _is_small(lookup_df, text_bytes):
        return rows.join(broadcast(lookup_df), key, how)

    def shuffle_join(df: DataFrame) -> DataFrame:
        return (
            salted_join(df, lookup_df, key, how)
            if salted
            else df.join(lookup_df, key, how)
        )

    if not (bloom_filter := Sieve.of(lookup_df, key, lookup_df.count())):
        return shuffle_join(rows)
    candidates_df, unmatched_df = bloom_filter.split(rows)
    joined_df = shuffle_join(candidates_df)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how == "left"
        else joined_df
    )
