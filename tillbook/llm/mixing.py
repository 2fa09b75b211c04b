"""Mix sources to target weights by systematic sampling, using only built-in Spark functions.

Each source gets a target word count. A cumulative sum of expected copies is computed over its
documents, starting from a random offset, and a document is sampled once for each integer the sum
crosses at that document. Documents are sorted by size, so a source deviates from its target by less
than the size of its longest document.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillbook.llm.common.lookups import prepare_lookup_table
from tillbook.llm.common.words import word_count
from tillbook.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Decimal sums are exact, so the sample does not depend on how the rows are partitioned.
_COPIES_TYPE = "decimal(18, 12)"
_OFFSET_STEPS = 10**9


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        ]
        return coalesce(*cases, lit(0.0))
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit([float(weight) for weight in weights]), source_index % len(weights))


def compute_source_targets(
    sizes: DataFrame, weights: Weights, scale: float, max_repeats: float
) -> DataFrame:
    """Compute ``(source, source_size, target)`` from ``(source, size)`` rows.

    A budget of ``scale`` times the total word count is allocated by weight. Each target is capped
    at ``max_repeats`` times its source's size, and the excess is redistributed to the other
    sources. The unpartitioned windows process only one row per source.
    """
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumns(
            {
                "weight": _source_weight(weights),
                "cap": col("source_size") * float(max_repeats),
            }
        )
    )
    # Water-filling: sources reach their caps in order of cap / weight. A source's level is the
    # words per unit of weight left if all earlier sources are capped. The true level is the maximum.
    fill_order = Window.orderBy(try_divide("cap", "weight").asc_nulls_last(), "source")
    preceding_window = fill_order.rowsBetween(Window.unboundedPreceding, -1)
    global_window = Window.partitionBy()

    def sum_preceding(name: str) -> Column:
        return coalesce(F.sum(name).over(preceding_window), lit(0.0))

    remaining_words = scale * F.sum("source_size").over(global_window) - sum_preceding(
        "cap"
    )
    remaining_weight = F.sum("weight").over(global_window) - sum_preceding("weight")
    level = when(col("weight") > 0, try_divide(remaining_words, remaining_weight))
    allocation = coalesce(col("weight") * F.max("level").over(global_window), lit(0.0))
    target = least("cap", allocation).alias("target")
    return sources.withColumn("level", level).select("source", "source_size", target)


def _assign_sampling_blocks(documents: DataFrame, seed: int) -> DataFrame:
    """Range-partition document sizes in sampling order, so a source can span multiple tasks."""
    return materialize(
        documents.groupBy("doc_id", "source")
        .agg(F.sum(word_count(col("text"))).alias("size"))
        .withColumn("lot", xxhash64("doc_id", lit(seed)))
        .repartitionByRange("source", "size", "lot", "doc_id")
        .withColumn("block", spark_partition_id())
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join on ``keys`` using null-safe equality."""
    renamed = right.withColumnsRenamed({key: f"other_{key}" for key in keys})
    conditions = [col(key).eqNullSafe(col(f"other_{key}")) for key in keys]
    return left.join(renamed, conditions).drop(*[f"other_{key}" for key in keys])


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return ``(doc_id, source, size, source_size, target, copies)`` for each document.

    ``documents`` has the columns ``(doc_id, source, text)``. ``weights`` maps sources to weights,
    defaulting to 0. A sequence of weights is instead assigned round-robin to the sources in code
    point order. Null counts as a source and sorts last.

    A null text has size 0, and a source with no words is never sampled. Rows with the same id and
    source are treated as one document with their total size. Ties on size are broken by a seeded
    hash of the id, so the mix is deterministic for a given seed.
    """
    doc_sizes = _assign_sampling_blocks(documents, seed)
    targets = compute_source_targets(doc_sizes, weights, scale, max_repeats)
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0)).cast(
        _COPIES_TYPE
    )
    source_hash = pmod(xxhash64("source", lit(seed)), _OFFSET_STEPS)
    offset = (source_hash / _OFFSET_STEPS).cast(_COPIES_TYPE)

    source_window = Window.partitionBy("source").orderBy("block")
    preceding_rows = F.sum("count").over(source_window) - col("count")
    blocks = (
        _null_safe_join(
            doc_sizes.groupBy("source", "block").count(), targets, ["source"]
        )
        .withColumn("expected", expected_copies)
        .withColumn(
            "start", offset + col("expected") * preceding_rows.cast("decimal(15, 0)")
        )
    )
    blocks = prepare_lookup_table(blocks, coalesce(octet_length("source"), lit(0)) + 48)

    block_window = Window.partitionBy("source", "block").orderBy(
        "size", "lot", "doc_id"
    )
    running_total = col("start") + F.sum("expected").over(block_window)
    copies = (floor(running_total) - floor(running_total - col("expected"))).cast("int")
    return _null_safe_join(doc_sizes, blocks, ["source", "block"]).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``documents``, unchanged, as many times as :func:`plan_mix` samples it."""
    plan = plan_mix(documents, weights, scale, max_repeats, seed)
    sampled = plan.filter("copies > 0").select("doc_id", "source", "copies")
    rows = documents.select("doc_id", "source", struct("*").alias("row"))
    return (
        _null_safe_join(
            rows,
            prepare_lookup_table(sampled, octet_length("source")),
            ["doc_id", "source"],
        )
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )
