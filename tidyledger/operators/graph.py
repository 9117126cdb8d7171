"""Connected components of records linked through shared keys.

Records (nodes) link to the keys they carry, for example a sale to its parcel
and to its normalized address. Two records are in one component when a path
of shared keys joins them. A key is never expanded into all pairs of its
records: each record of a key is linked to the key's smallest record only,
a star with as many edges as records, so a key held by a million records is
a million edges, not half a trillion.

Components of that record graph come from the alternating large-star and
small-star rounds of Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014): each round is a few aggregations and joins, and the
number of rounds grows with the logarithm of the component size rather than
with its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _canonical(edges: DataFrame) -> DataFrame:
    """Each undirected edge once, as (larger ``u``, smaller ``v``), no loops."""
    return (
        edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node it sees."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _canonical(out)


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("u").agg(F.min("v").alias("m"))
    spokes = edges.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = low.select("u", F.col("m").alias("v"))
    return _canonical(spokes.unionByName(centre))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node has at most one smaller neighbour and no node
    with a larger neighbour has a smaller one: each component is then a star
    around its smallest node, and both steps leave the graph as it is."""
    two_up = edges.groupBy("u").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    if two_up.limit(1).count():
        return False
    centres = edges.select(F.col("v").alias("c")).distinct()
    leaves = edges.select(F.col("u").alias("c"))
    return centres.join(leaves, "c", "left_semi").limit(1).count() == 0


def connected_components(
    edges: DataFrame, node: str = "node", key: str = "key", checkpoint: bool = True
) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``edges`` holds one row per (node, key) link; nodes without links appear
    with a NULL key. Rounds repeat until the graph is a forest of stars
    centred on each component's smallest node, which is exact. Each round's
    edges are checkpointed to the shared checkpoint folder, so lineage stays
    short and a lost executor recomputes one round.

    Returns ``node`` and ``component``.
    """
    links = edges.select(F.col(node).alias("n"), F.col(key).alias("k")).distinct()
    nodes = links.select("n").distinct()
    hubs = links.where(F.col("k").isNotNull()).groupBy("k").agg(F.min("n").alias("hub"))
    graph = _canonical(links.join(hubs, "k").select(F.col("n").alias("u"), F.col("hub").alias("v")))
    graph = graph.checkpoint() if checkpoint else graph.cache()
    while not _is_star_forest(graph):
        graph = _small_star(_large_star(graph))
        graph = graph.checkpoint() if checkpoint else graph.cache()
    centre = graph.select(F.col("u").alias("member"), F.col("v").alias("centre"))
    return nodes.join(centre, nodes["n"] == centre["member"], "left").select(
        F.col("n").alias(node), F.coalesce("centre", "n").alias("component")
    )
