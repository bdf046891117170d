"""Graph traversals implemented as iterative joins.

The number of iterations is logarithmic, rather than linear, in the length of the longest path.
Each iteration is checkpointed to scratch space, so lineage stays short and losing an executor
costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.groups import with_group_aggregates
from chartlake.operators.joins import join_lookup
from chartlake.sources.scratch import Scratch, materialize


def nullify_unknown_parents(edges: DataFrame) -> DataFrame:
    """Return the ``(node, parent)`` edges, with ``parent`` set to null if it isn't a known node."""
    nodes = edges.selectExpr("node AS parent", "node AS known")
    joined = join_lookup(edges, nodes, ["parent"], "left", spread_by="node")
    return joined.selectExpr("node", "known AS parent")


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``root`` reached by following ``parent``, and the ``hops``.

    ``edges`` has one row per node; ``parent`` is another row's node, or null for a root. Root and
    hops are null when the path leads into a cycle.

    Uses pointer jumping: each iteration points an unresolved node at its target's target, doubling
    the distance covered. If an iteration resolves no nodes, the rest can never reach a root.
    """
    with Scratch(edges.sparkSession) as scratch:
        pointers = scratch.keep(
            edges.select(
                "node",
                F.coalesce("parent", "node").alias("target"),
                F.col("parent").isNotNull().cast("bigint").alias("hops"),
                F.col("parent").isNull().alias("arrived"),
            )
        )
        resolved, pending = pointers.filter("arrived"), pointers.filter("NOT arrived")
        while True:
            next_pointers = resolved.unionByName(pending).select(
                F.col("node").alias("target"),
                F.struct("target", "hops", "arrived").alias("ahead"),
            )
            updated = scratch.keep(
                join_lookup(
                    pending, next_pointers, ["target"], spread_by="node"
                ).selectExpr(
                    "node", "ahead.target", "hops + ahead.hops AS hops", "ahead.arrived"
                )
            )
            resolved = resolved.unionByName(updated.filter("arrived"))
            pending = updated.filter("NOT arrived")
            num_resolved, num_updated = updated.agg(
                F.count_if("arrived"), F.count("*")
            ).first()
            if num_resolved in (0, num_updated):
                break
        roots = resolved.selectExpr(
            "node", "target AS root", "cast(hops AS int) AS hops"
        )
        return materialize(
            roots.unionByName(pending.select("node"), allowMissingColumns=True)
        )


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with every ``ancestor``, including itself, and the minimum ``hops``.

    ``edges`` has the same format as in ``find_roots``; cycles are allowed. The number of rows per
    node grows with its depth, which suits hierarchies.
    """
    with Scratch(edges.sparkSession) as scratch:
        self_and_parent = (
            "stack(2, node, 0, nullif(parent, node), 1) AS (ancestor, hops)"
        )
        closure, depth = (
            scratch.keep(edges.selectExpr("node", self_and_parent).dropna()),
            1,
        )
        while not (frontier := closure.filter(F.col("hops") == depth)).isEmpty():
            suffixes = closure.filter("hops > 0").withColumnRenamed("node", "via")
            prefixes = frontier.select("node", F.col("ancestor").alias("via"))
            extended_paths = join_lookup(
                prefixes, suffixes, ["via"], spread_by="node"
            ).select("node", "ancestor", (F.col("hops") + depth).alias("hops"))
            grouped = closure.unionByName(extended_paths).groupBy("node", "ancestor")
            closure, depth = (
                scratch.keep(grouped.agg(F.min("hops").alias("hops"))),
                depth * 2,
            )
        return materialize(closure)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node connected to it by undirected edges ``(a, b)``.

    The smallest node of a ``component`` has no row of its own. This is the alternating large-star
    and small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). It never increases the edge count, and finds the smallest neighbour by partial
    aggregation, so no single task has to hold a node's entire neighbourhood.
    """
    oriented = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    with Scratch(edges.sparkSession) as scratch:
        graph = scratch.keep(oriented.distinct())
        while not _is_star_forest(graph):
            graph = scratch.keep(_small_star(scratch.keep(_large_star(graph))))
        return materialize(graph.selectExpr("high AS node", "low AS component"))


def _large_star(graph: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = graph.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    joined = join_lookup(graph, min_neighbours, ["low"], "left", spread_by="high")
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(graph: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined = with_group_aggregates(graph, ["high"], smallest=F.min("low"))
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(graph: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = graph.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.max("is_high").alias("leaf")
    )
    return degrees.filter("leaf AND edges > 1").isEmpty()
