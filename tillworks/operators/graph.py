"""Traversal of chains, trees and graphs of any depth in a logarithmic number of joins.

Each iteration is materialized to scratch storage to truncate the lineage, so query plans stay
small and losing an executor recomputes only one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup
from tillworks.sources.scratch import materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Follow each node's parent pointer to its root.

    `edges` has one row per `node`, with its parent, or null, in `next`. The result has `node`,
    `outcome`, `last_node` and `n_links`. The outcome is 'end' if the path reaches a node with no
    parent, 'dangling' if it reaches one whose parent is missing from `edges`, and 'loop' if it
    enters a cycle, in which case `last_node` and `n_links` are null.

    Uses pointer jumping, which doubles the distance covered in each iteration. Every finite path
    has a shorter one as its suffix, so once an iteration resolves no paths, all the remaining
    ones lead into cycles.
    """
    known_nodes = edges.select(F.col("node").alias("next"), F.lit(True).alias("listed"))
    parent_exists = F.col("listed").isNotNull()
    paths = materialize(
        lookup(edges, known_nodes, "next").select(
            "node",
            F.when(F.col("next").isNull(), "end")
            .when(~parent_exists, "dangling")
            .alias("outcome"),
            F.when(parent_exists, F.col("next"))
            .otherwise(F.col("node"))
            .alias("last_node"),
            parent_exists.cast("long").alias("n_links"),
        )
    )
    is_pending = F.col("outcome").isNull()
    resolved = paths.filter(~is_pending)
    pending = paths.filter(is_pending)
    while True:
        successors = resolved.unionByName(pending).select(
            F.col("node").alias("last_node"),
            F.struct("outcome", "last_node", "n_links").alias("ahead"),
        )
        paths = materialize(
            pending.join(successors, "last_node").select(
                "node",
                "ahead.outcome",
                "ahead.last_node",
                (F.col("n_links") + F.col("ahead.n_links")).alias("n_links"),
            )
        )
        if paths.filter(~is_pending).isEmpty():
            cyclic = paths.select("node", F.lit("loop").alias("outcome"))
            return resolved.unionByName(cyclic, allowMissingColumns=True)
        resolved = resolved.unionByName(paths.filter(~is_pending))
        pending = paths.filter(is_pending)


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return the distinct (`node`, `ancestor`) pairs, including each node paired with itself.

    `edges` has the same schema as in `find_roots`; ancestors with no row in it are excluded. Each
    iteration extends all known paths by twice the previous jump length, until no new pairs are
    found. The traversal therefore terminates even if the graph has cycles.
    """
    jumps = lookup(
        edges, edges.select(F.col("node").alias("next")), "next", "left_semi"
    )
    pairs = edges.select("node", F.col("node").alias("ancestor"))
    while True:
        jumps = materialize(jumps)
        next_hops = jumps.select(F.col("node").alias("via"), F.col("next").alias("to"))
        reachable = pairs.join(next_hops, F.col("ancestor") == F.col("via"))
        reachable = reachable.select("node", F.col("to").alias("ancestor"))
        new_pairs = materialize(reachable.subtract(pairs))
        if new_pairs.isEmpty():
            return pairs
        pairs = pairs.unionByName(new_pairs)
        jumps = jumps.join(next_hops, F.col("next") == F.col("via"))
        jumps = jumps.select("node", F.col("to").alias("next"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of the undirected edges (`a`, `b`) with their component's smallest node.

    The result has `node` and `component` for every node connected to another. Implements the
    alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), using aggregations and joins instead of adjacency lists.
    """
    edges = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = materialize(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    roots = edges.select("low", "low").distinct()
    return edges.select("high", "low").union(roots).toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    minimums = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, minimums, "low").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup(edges, _min_neighbours(edges), "high", "inner")
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    nodes = edges.select(
        F.posexplode(F.array("low", "high")).alias("points_down", "node")
    )
    degrees = nodes.groupBy("node").agg(
        F.count("*").alias("n"), F.max("points_down").alias("down")
    )
    return degrees.filter((F.col("down") == 1) & (F.col("n") > 1)).isEmpty()
