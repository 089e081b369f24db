"""Connected components of an undirected graph, as iterated DataFrame joins.

Two steps alternate on the edge list: every node links its larger neighbours
to its smallest one (large star), then every node links its smaller neighbours
and itself to the smallest (small star).  Each pass shortens all paths at
once, so long chains finish in a few passes, whatever the order of their ids.
Passes stop when the edges no longer change; they then form one star around
the smallest node of each component.

Each pass is checkpointed to the shared checkpoint folder, so lineage stays
short and a lost executor recomputes one pass only.  Nodes with very many
neighbours get their smallest neighbour from a broadcast, so no node's edges
are gathered in one task or list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.operators.skew import join_group_totals
from parcelspark.session import stored


def star_edges(memberships: DataFrame, key: str, node: str) -> DataFrame:
    """Link every node sharing ``key`` to the key's smallest node.

    A star instead of all pairs keeps the edge count linear in the group
    size, whatever the size of the largest group.
    """
    m = memberships.select(F.col(key).alias("_k"), F.col(node).alias("_n")).filter(
        F.col("_k").isNotNull() & F.col("_n").isNotNull())
    hub = m.groupBy("_k").agg(F.min("_n").alias("_hub"))
    return (m.join(hub, "_k").filter(F.col("_n") != F.col("_hub"))
            .select(F.col("_hub").alias("src"), F.col("_n").alias("dst")))


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """Return (id, component) for every node of ``edges`` that is not the
    smallest of its component.  ``edges`` has columns src and dst.
    """
    e = stored(edges.select(F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high"))
               .filter(F.col("low") != F.col("high")).distinct(), "edges")
    state = None
    while True:
        after = e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("low", "high"))).first()
        if after == state or after[0] == 0:
            return e.select(F.col("high").alias("id"), F.col("low").alias("component"))
        state = after
        both = e.select(F.col("low").alias("node"), F.col("high").alias("other")).unionByName(
            e.select(F.col("high").alias("node"), F.col("low").alias("other")))
        large = join_group_totals(both, "node", {"least": F.min("other")})
        large = stored(large.filter(F.col("other") > F.col("node"))
                       .select(F.least("node", "least").alias("low"), F.col("other").alias("high"))
                       .distinct(), "edges")
        small = join_group_totals(large, "high", {"least": F.min("low")})
        e = stored(small.select(F.explode(F.array("low", "high")).alias("high"), F.col("least").alias("low"))
                   .filter(F.col("low") != F.col("high")).distinct().select("low", "high"), "edges")


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id") -> DataFrame:
    """Return (``node``, component) with component = smallest node id in it.

    ``nodes`` has a column ``node``; ``edges`` has columns src and dst.  Edge
    ends missing from ``nodes`` are ignored.
    """
    ids = nodes.select(F.col(node).alias("id")).filter(F.col("id").isNotNull()).distinct()
    known = (edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
             .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    labels = smallest_reachable(known)
    return ids.join(labels, "id", "left").select(
        F.col("id").alias(node), F.coalesce("component", "id").alias("component"))


def with_component_sizes(components: DataFrame) -> DataFrame:
    """Add the number of nodes of each component (grouped count joined back)."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component")
