"""A DataFrame-backed Bloom filter for identifying rows with no join match before a shuffle.

Each key sets three bits in one 4 KB Spark bitmap. This takes about 1/50 of the space of its row,
so the filter can be broadcast even when the source table is far too large to be.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    getbit,
    least,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)
from pyspark.sql.types import DataType

from tillbook.joins import fits_broadcast
from tillbook.sources.scratch import materialize

_BITMAP_BYTES = 4096
_NUM_HASHES = 3
# Bits per key, in order of preference. False positive rates are about 1%, 6% and 25%.
_BITS_PER_KEY = (12, 6, 3)


def _block_index(key: Column, num_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(num_blocks)).alias("_block")


def _bit_positions(key: Column) -> list[Column]:
    hashes = (xxhash64(key, lit(seed)) for seed in range(_NUM_HASHES))
    return [pmod(value, lit(8 * _BITMAP_BYTES)).cast("int") for value in hashes]


def _is_bit_set(bit: Column) -> Column:
    byte = substring("_bitmap", shiftright(bit, 3) + 1, 1)
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), bit % 8).eqNullSafe(1)


@dataclass(frozen=True)
class Sieve:
    """Blocked Bloom filter on a table's ``key`` column: a few false positives, no false negatives."""

    key: str
    key_type: DataType
    blocks: int
    bitmaps: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: str, num_rows: int) -> "Sieve | None":
        """Build the most accurate broadcastable filter for ``num_rows`` rows, or None if none fits."""
        block_counts = (
            num_rows * bits // (8 * _BITMAP_BYTES) + 1 for bits in _BITS_PER_KEY
        )
        num_blocks = next(
            (n for n in block_counts if fits_broadcast(n, n * _BITMAP_BYTES)), None
        )
        if num_blocks is None:
            return None
        bit = explode(array(_bit_positions(col(key)))).alias("bit")
        bitmaps_df = (
            df.select(_block_index(col(key), num_blocks), bit)
            # Shuffling bit positions is cheaper than shuffling every task's partial bitmaps.
            .repartition("_block")
            .groupBy("_block")
            .agg(bitmap_construct_agg("bit").alias("_bitmap"))
        )
        return cls(key, df.schema[key].dataType, num_blocks, materialize(bitmaps_df))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows that may have a matching key and rows that definitely do not."""
        key = col(self.key).cast(self.key_type)
        probe_df = df.select("*", _block_index(key, self.blocks))
        probe_df = probe_df.join(broadcast(self.bitmaps), "_block", "left")
        may_match = least(*map(_is_bit_set, _bit_positions(key)))
        return probe_df.filter(may_match).select(df.columns), probe_df.filter(
            ~may_match
        ).select(df.columns)
