"""Cluster near-duplicate documents using DartMinHash LSH with exact verification.

Two texts share an edge if the frequency-weighted Jaccard similarity of their word shingles meets a
threshold. A cluster (``class`` in column names) is a connected component of that graph. Texts are
compared only if they share an LSH bucket, i.e. match on a whole band of their signatures. Every
match within a bucket is found, regardless of bucket size, without enumerating its pairs:

1. Exact duplicates are collapsed into one node.
2. Each node is compared with the hub (most central node) of each of its buckets. This connects a
   group of near duplicates in a linear number of comparisons.
3. In buckets that still contain several clusters, a node is pruned if it shares too few shingles
   with all other clusters combined. This eliminates texts that only have a passage in common.
4. The remaining nodes are compared block against block, in tiles of bounded size that each return
   at most one edge per node.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillbook.joins import splittable
from tillbook.llm.common.lookups import (
    lookup_join,
    sparse_lookup_join,
    prepare_lookup_table,
)
from tillbook.llm.common.ragged import to_list_array, unpack_list_array
from tillbook.llm.common.tasks import Columns, with_arrow_columns
from tillbook.llm.dedup.darts import compute_dart_signatures
from tillbook.llm.dedup.shingles import Bags, find_component_roots
from tillbook.operators.graph import connected_components
from tillbook.sources.scratch import materialize

# DartMinHash generates over a thousand darts per text, so even a small batch fills the CPU cache.
_TEXTS_PER_PIECE = 64
_DIGEST_BYTES = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, LSH misses 1 in 17,000 pairs at the threshold and 1 in 3.7 million at a
    similarity of 0.85. A block holds about ``block_nodes`` short texts, or fewer long ones.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    block_nodes: int = 512


def _text_digest(text: Column) -> Column:
    return unhex(sha2(coalesce(text, lit("")), 8 * _DIGEST_BYTES))


def _select_texts_with_digest(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", _text_digest(col("text")).alias("digest"), "text")


def compute_signatures(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``(doc_id, digest, weight, buckets)``: each text's shingle count and band hashes."""

    def compute_buckets(texts: pa.Array) -> Columns:
        bags = Bags.of(texts, config.shingle_words)
        num_hashes = config.bands * config.band_size
        signatures = compute_dart_signatures(
            bags.shingles, bags.counts, bags.offsets, num_hashes
        )
        # A dart's id determines its signature position, so sums of different bands do not collide.
        buckets = signatures.reshape(-1, config.band_size).sum(axis=1).view(np.int64)
        offsets = np.arange(len(texts) + 1) * config.bands
        return [np.diff(bags.token_offsets), to_list_array(buckets, offsets)]

    texts = _select_texts_with_digest(documents)
    added_schema = "weight long, buckets array<long>"
    return with_arrow_columns(
        texts,
        ["text"],
        compute_buckets,
        added_schema,
        ["text"],
        max_rows=_TEXTS_PER_PIECE,
    )


def _build_nodes(signatures: DataFrame) -> DataFrame:
    """Return one node per distinct text, with a unique id, its lowest ``doc_id`` and row count."""
    return materialize(
        signatures.groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first("weight").alias("weight"),
            first("buckets").alias("buckets"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _build_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return one row per node in each multi-node bucket, along with that bucket's hub.

    The hub is the node with the largest total bucket size, i.e. the one most similar to the rest.
    """
    node_buckets = nodes.select("node", "weight", explode("buckets").alias("bucket"))
    bucket_sizes = (
        node_buckets.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    centrality = F.sum("size").over(Window.partitionBy("node"))
    collisions = node_buckets.join(prepare_lookup_table(bucket_sizes), "bucket")
    members = materialize(collisions.withColumn("rank", centrality))
    hub = F.max(struct("rank", (-col("weight")).alias("lightness"), "node", "weight"))
    hubs = (
        members.groupBy("bucket")
        .agg(hub.alias("hub"), F.min("weight").alias("lightest"))
        .selectExpr("bucket", "hub.node AS hub", "hub.weight AS hub_weight", "lightest")
    )
    return splittable(members.join(prepare_lookup_table(hubs), "bucket"))


def _build_token_sets(
    documents: DataFrame, nodes: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``(node, tokens)`` for nodes that share a bucket, tokenizing each text only once."""

    def tokenize(texts: pa.Array) -> Columns:
        bags = Bags.of(texts, config.shingle_words)
        return [to_list_array(bags.tokens, bags.token_offsets)]

    doc_id = coalesce(col("doc_id").cast("string"), lit("")).cast("binary")
    join_key = concat("digest", doc_id).alias("row")
    candidates = nodes.join(
        members.select("node").distinct(), "node", "left_semi"
    ).select(join_key, "node")
    texts = _select_texts_with_digest(documents).select(join_key, "text")
    texts = sparse_lookup_join(texts, candidates, "row", "inner", length("row"))
    texts = texts.select("node", "text").dropDuplicates(["node"])
    return materialize(
        with_arrow_columns(texts, ["text"], tokenize, "tokens array<long>", ["text"])
    )


def _meets_jaccard_threshold(
    overlap: Column, weight: Column, other_weight: Column, threshold: float
) -> Column:
    return overlap / (weight + other_weight - overlap) >= threshold


def _find_hub_edges(
    members: DataFrame, token_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the edges between nodes and their hubs. A node has at most one hub per band."""
    weights = col("weight"), col("hub_weight")
    is_candidate = (col("node") != col("hub")) & _meets_jaccard_threshold(
        least(*weights), *weights, threshold
    )
    pairs = members.filter(is_candidate).select("node", "weight", "hub", "hub_weight")
    pairs = materialize(pairs.distinct())
    hubs = pairs.select("hub").distinct()
    hub_tokens = sparse_lookup_join(
        token_sets.toDF("hub", "hub_tokens"), hubs, "hub", "inner"
    )
    overlap = size(array_intersect("tokens", "hub_tokens"))
    return (
        lookup_join(
            pairs, hub_tokens, "hub", "inner", 8 * size("hub_tokens").cast("long")
        )
        .join(token_sets, "node")
        .filter(_meets_jaccard_threshold(overlap, *weights, threshold))
        .selectExpr("node AS a", "hub AS b")
    )


def _classes(edges: DataFrame) -> DataFrame:
    return prepare_lookup_table(connected_components(edges).select("node", "component"))


def _assign_clusters(
    rows: DataFrame, node_col: str, clusters: DataFrame, output_col: str
) -> DataFrame:
    """Add the cluster id of each node in ``node_col``. An isolated node is its own cluster."""
    joined = rows.join(clusters.toDF(node_col, "found"), node_col, "left")
    return splittable(
        joined.withColumn(output_col, coalesce("found", node_col)).drop("found")
    )


def _filter_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that contain more than one cluster."""
    bucket_flags = members.groupBy("bucket").agg(
        (F.min("class") != F.max("class")).alias("is_mixed")
    )
    return members.join(
        prepare_lookup_table(bucket_flags.filter("is_mixed")), "bucket", "left_semi"
    )


def _filter_cross_cluster_candidates(
    members: DataFrame, token_sets: DataFrame, threshold: float
) -> DataFrame:
    """Keep the members that could still have an edge to another cluster in their bucket.

    Prunes by an upper bound on Jaccard similarity. Only tokens that also occur in another cluster
    can overlap. A best-case match contains all of them, so its weight is at least their count and
    at least the minimum weight in the bucket.
    """
    tokens = token_sets.select("node", "class", explode("tokens").alias("token"))
    token_flags = tokens.groupBy("token").agg(
        (F.min("class") != F.max("class")).alias("is_shared")
    )
    shared_tokens = tokens.join(
        prepare_lookup_table(token_flags.filter("is_shared")), "token", "left_semi"
    )
    shared_counts = prepare_lookup_table(
        shared_tokens.groupBy("node").agg(count("*").alias("shared"))
    )
    min_other_weight = greatest("shared", "lightest")
    is_candidate = _meets_jaccard_threshold(
        col("shared"), col("weight"), min_other_weight, threshold
    )
    return materialize(members.join(shared_counts, "node").filter(is_candidate))


def _tiles(members: DataFrame, block_nodes: int) -> DataFrame:
    """Return ``(hub, low, high, node, class)``, with one tile per pair of blocks to compare.

    Buckets with the same hub contain mostly the same nodes, so they are merged. The hub's own
    cluster goes into the last blocks, which do not need to be compared with each other.
    """
    hub_members = _filter_multi_cluster_buckets(members).select(
        "hub", "hub_class", "node", "class", "weight"
    )
    hub_members = materialize(hub_members.distinct())
    in_hub_cluster = col("class") == col("hub_class")
    node_cost = greatest(col("weight") / block_nodes, lit(1))

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, node_cost).otherwise(0)) / block_nodes)

    block_counts = hub_members.groupBy("hub").agg(
        count_blocks(~in_hub_cluster).alias("loose"),
        count_blocks(in_hub_cluster).alias("joined"),
    )
    non_hub_blocks = col("loose")
    hub_blocks = col("joined")
    node_hash = xxhash64("node")
    block = when(
        in_hub_cluster, non_hub_blocks + pmod(node_hash, hub_blocks)
    ).otherwise(pmod(node_hash, non_hub_blocks))
    paired_blocks = sequence(
        lit(0),
        when(in_hub_cluster, non_hub_blocks).otherwise(non_hub_blocks + hub_blocks) - 1,
    )
    return (
        hub_members.join(prepare_lookup_table(block_counts), "hub")
        .select(
            "hub",
            "node",
            "class",
            block.alias("own"),
            explode(paired_blocks).alias("other"),
        )
        .selectExpr(
            "hub", "least(own, other) low", "greatest(own, other) high", "node", "class"
        )
    )


def _find_cross_cluster_edges(
    members: DataFrame, token_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges that merge the clusters connected by similar members of a bucket."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tokens, offsets = unpack_list_array(tile["tokens"].combine_chunks())
        clusters = tile["class"].to_numpy()
        root_clusters = clusters[
            find_component_roots(tokens, offsets, config.threshold)
        ]
        return pa.table({"a": clusters, "b": root_clusters}).filter(
            clusters != root_clusters
        )

    return (
        _tiles(members, config.block_nodes)
        .join(token_sets, "node")
        .groupBy("hub", "low", "high")
        .applyInArrow(find_tile_edges, "a long, b long")
        .distinct()
    )


def _cluster_nodes(
    documents: DataFrame, signatures: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``(digest, doc_id, copies, class)`` for each distinct text."""
    nodes = _build_nodes(signatures)
    members = _build_bucket_members(nodes)
    token_sets = _build_token_sets(documents, nodes, members, config)

    hub_clusters = _classes(_find_hub_edges(members, token_sets, config.threshold))
    members = _assign_clusters(members, "node", hub_clusters, "class")
    members = _assign_clusters(members, "hub", hub_clusters, "hub_class")
    members = materialize(_filter_multi_cluster_buckets(members.filter("size > 2")))
    member_tokens = sparse_lookup_join(
        token_sets, members.select("node", "class").distinct(), "node", "inner"
    )
    candidates = _filter_cross_cluster_candidates(
        members, member_tokens, config.threshold
    )
    merged_clusters = _classes(
        _find_cross_cluster_edges(candidates, member_tokens.drop("class"), config)
    )

    nodes = _assign_clusters(nodes.drop("buckets"), "node", hub_clusters, "class")
    nodes = _assign_clusters(nodes, "class", merged_clusters, "class")
    return materialize(nodes.select("digest", "doc_id", "copies", "class"))


def _find_duplicates(
    documents: DataFrame, signatures: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``(digest, class_id, class_size, is_first)`` for each text in a multi-row cluster."""
    nodes = _cluster_nodes(documents, signatures, config)
    representative = F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias("first")
    clusters = nodes.groupBy("class").agg(
        representative, F.sum("copies").alias("class_size")
    )
    clusters = clusters.filter("class_size > 1")
    return lookup_join(nodes, clusters, "class", "inner", 2 * _DIGEST_BYTES).selectExpr(
        "digest",
        "first.doc_id AS class_id",
        "class_size",
        "digest = first.digest AS is_first",
    )


def find_near_duplicate_clusters(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, class_id, class_size)`` for each ``(doc_id, text)`` row.

    A cluster's id is its lowest ``doc_id``, and its size is its row count. Whole texts are compared
    by their words, without normalization. A text shorter than a shingle matches only texts with the
    same words, and all null, empty and blank texts form one cluster. A row's cluster depends only
    on its text, even if its id is null or duplicated.
    """
    signatures = materialize(compute_signatures(documents, config))
    duplicates = _find_duplicates(documents, signatures, config)
    rows = signatures.select("doc_id", "digest")
    return lookup_join(rows, duplicates, "digest", "left", _DIGEST_BYTES).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id row of each cluster from :func:`find_near_duplicate_clusters`.

    Rows are returned unchanged. Ties on the id are broken arbitrarily.
    """
    duplicates = _find_duplicates(
        documents, compute_signatures(documents, config), config
    )
    digest = _text_digest(col("text")).alias("digest")
    rows = documents.select("doc_id", digest, struct("*").alias("row"))
    rows = sparse_lookup_join(
        rows, duplicates, "digest", "left", _DIGEST_BYTES, salted=True
    )
    representatives = rows.filter("is_first AND doc_id <=> class_id").dropDuplicates(
        ["digest"]
    )
    return (
        rows.filter("class_size IS NULL").unionByName(representatives).select("row.*")
    )
