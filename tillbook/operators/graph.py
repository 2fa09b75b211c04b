"""Connected components by randomised graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each iteration removes a constant fraction of the nodes on average, so a chain of any length takes a
logarithmic number of iterations, and no step collects a node's neighbours in one place.

Random ranking only halves a star graph, so alternate iterations follow the input edge direction,
from ``a`` to ``b``. This merges all nodes that point to the same hub in a single step.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, when, xxhash64

from tillbook.frames import explode_rows
from tillbook.joins import splittable
from tillbook.sources.scratch import checkpoint


def _leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the candidate from its edges with the lowest seeded hash."""
    a, b = col("a"), col("b")
    min_hash_node = when(xxhash64(a, lit(seed)) < xxhash64(b, lit(seed)), a).otherwise(
        b
    )
    candidate = min_hash_node if seed % 2 else b
    candidates = edges.select(
        explode_rows(["node", "offer"], [(a, candidate), (b, candidate)])
    )
    leader = min_by("offer", xxhash64("offer", lit(seed)))
    return candidates.groupBy("node").agg(leader.alias("leader"))


def _relabel_nodes(rows: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    lookup = splittable(leaders.toDF(column, "followed"))
    relabelled = rows.join(lookup, column, "left").withColumn(
        column, coalesce("followed", column)
    )
    return splittable(relabelled.select(*rows.columns))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` for each node in the undirected edge list ``(a, b)``.

    A component is identified by its lowest node id.
    """
    edges = checkpoint(edges.select("a", "b"))
    contractions = []
    for seed in count():
        leaders = checkpoint(_leaders(edges, seed))
        contractions.append(leaders)
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", leaders), "b", leaders
        ).filter("a != b")
        edges = checkpoint(contracted.distinct())
        if edges.isEmpty():
            break

    # Unwind the contractions in reverse order so that the largest table is joined only once.
    roots = contractions.pop()
    while contractions:
        roots = _relabel_nodes(contractions.pop(), "leader", roots)
    roots = checkpoint(roots)
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return roots.join(splittable(components), "leader").select(
        "node", "component", "size"
    )
