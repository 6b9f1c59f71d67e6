"""Algorithms for hierarchies and graphs of arbitrary depth, implemented as iterative joins.

Except in ``breadth_first_search``, each iteration doubles the distance covered or shrinks the graph
by a constant factor, so the number of iterations is logarithmic in the length of the longest path.
Every iteration is materialized.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.scratch import materialize, materialize_and_count

# Breadth-first search merges its levels into one table at this count, to keep query plans small.
MAX_SEPARATE_LEVELS = 16


def find_roots(nodes: DataFrame) -> DataFrame:
    """Find the root of each ``node`` by following ``parent`` references with pointer jumping.

    Returns ``node``, its root ``top``, its ``depth`` below the root, and ``dangling``, whether the
    root references a missing parent. All three are null if the path leads into a cycle.
    """
    paths, unresolved_count = materialize_and_count(
        _with_jump_pointer(nodes).select(
            "node",
            "jump",
            col("node").alias("top"),
            col("jump").isNotNull().cast("bigint").alias("depth"),
            col("parent").isNotNull().alias("dangling"),
        ),
        col("jump").isNotNull(),
    )
    prev_unresolved_count = None
    # Each iteration resolves some remaining acyclic paths, so no progress means only cycles remain.
    while unresolved_count not in (0, prev_unresolved_count):
        ancestors = paths.select(col("node").alias("jump"), struct("*").alias("ahead"))
        extended_paths = paths.join(ancestors, "jump", "left").select(
            "node",
            "ahead.jump",
            coalesce("ahead.top", "top").alias("top"),
            (col("depth") + coalesce("ahead.depth", lit(0))).alias("depth"),
            coalesce("ahead.dangling", "dangling").alias("dangling"),
        )
        prev_unresolved_count = unresolved_count
        paths, unresolved_count = materialize_and_count(
            extended_paths, col("jump").isNotNull()
        )
    has_root = col("jump").isNull()
    return paths.select(
        "node",
        *[
            when(has_root, col(name)).alias(name)
            for name in ("top", "depth", "dangling")
        ],
    )


def sum_descendants(nodes: DataFrame, figures: Sequence[str]) -> DataFrame:
    """Sum the ``figures`` columns over the descendants of each ``node``, excluding the node itself.

    The transitive closure of ``parent`` is never built. After ``k`` iterations, a node holds the
    totals of all nodes less than ``2**k`` levels below it and propagates them ``2**k`` levels up.
    Nodes in a cycle would be counted repeatedly, so they use the total of all nodes that reach the
    cycle instead.
    """
    sums = [F.sum(name).alias(name) for name in figures]
    state = _with_jump_pointer(nodes).select(
        "node", "jump", col("node").alias("lowest"), *figures
    )
    state, changed_count = materialize_and_count(
        state.withColumn("landed_on", lit(True))
    )
    while changed_count:
        state, changed_count = materialize_and_count(
            _propagate_totals(state, figures), col("changed")
        )

    # After convergence, only cycle members are jump targets. The minimum node identifies a cycle.
    cycle_nodes = state.filter("landed_on").select("node", col("lowest").alias("loop"))
    cycle_totals = (
        nodes.join(state.select("node", "jump"), "node")
        .join(cycle_nodes.withColumnRenamed("node", "jump"), "jump")
        .groupBy("loop")
        .agg(*sums)
    )
    inclusive_totals = state.filter("NOT landed_on").select("node", *figures)
    inclusive_totals = inclusive_totals.unionByName(
        lookup_join(cycle_nodes, cycle_totals, "loop").drop("loop")
    )
    node_values = nodes.select("node", struct(*figures).alias("own"))
    return inclusive_totals.join(node_values, "node").select(
        "node", *[(col(name) - col("own")[name]).alias(name) for name in figures]
    )


def _propagate_totals(state: DataFrame, figures: Sequence[str]) -> DataFrame:
    ancestors = state.select(
        col("node").alias("jump"), struct("jump", "lowest").alias("ahead")
    )
    propagated_totals = (
        state.filter("jump IS NOT NULL")
        .groupBy(col("jump").alias("node"))
        .agg(struct(*[F.sum(name).alias(name) for name in figures]).alias("handed"))
    )
    incoming = col("handed")
    min_node = least("lowest", "ahead.lowest")
    changed = when(incoming.isNull(), col("landed_on")).otherwise(
        min_node != col("lowest")
    )
    return (
        state.join(propagated_totals, "node", "left")
        .join(ancestors, "jump", "left")
        .select(
            "node",
            "ahead.jump",
            min_node.alias("lowest"),
            *[
                (col(name) + coalesce(incoming[name], lit(0))).alias(name)
                for name in figures
            ],
            incoming.isNotNull().alias("landed_on"),
            changed.alias("changed"),
        )
    )


def _with_jump_pointer(nodes: DataFrame) -> DataFrame:
    """Add ``jump``: the parent if it exists in ``nodes``, otherwise null."""
    parents = nodes.select(col("node").alias("parent"), col("node").alias("jump"))
    return nodes.join(parents, "parent", "left")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to every other reachable ``target``."""
    paths = edges.filter("source != target").select("source", "target").distinct()
    paths, frontier_count = materialize_and_count(paths.withColumn("hops", lit(1)))
    max_hops = 1
    while frontier_count:
        # Any longer shortest path has a prefix that is a shortest path of exactly max_hops hops.
        prefixes = paths.filter(col("hops") == max_hops).select(
            "source", col("target").alias("via")
        )
        extended_paths = (
            prefixes.join(paths.withColumnRenamed("source", "via"), "via")
            .filter("source != target")
            .select("source", "target", (col("hops") + max_hops).alias("hops"))
        )
        max_hops *= 2
        min_hop_paths = (
            paths.union(extended_paths)
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops"))
        )
        paths, frontier_count = materialize_and_count(
            min_hop_paths, col("hops") == max_hops
        )
    return paths


def breadth_first_search(
    start_nodes: DataFrame, step: Callable[[DataFrame], DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Run a breadth-first search over an implicit graph, whose edges are computed on demand.

    ``step`` maps rows to their successors, with the same schema; rows with equal ``keys`` must be
    identical. Returns every reachable row with its minimum number of ``hops``.
    """
    frontier, frontier_count = materialize_and_count(start_nodes)
    levels = [frontier.withColumn("hops", lit(0))]
    hops = 0
    while frontier_count:
        if len(levels) == MAX_SEPARATE_LEVELS:
            levels = [materialize(union_all(levels))]
        visited = union_all(levels).select(*keys)
        unvisited = step(frontier).distinct().join(visited, list(keys), "left_anti")
        frontier, frontier_count = materialize_and_count(unvisited)
        hops += 1
        levels.append(frontier.withColumn("hops", lit(hops)))
    return union_all(levels)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its connected ``component``, identified
    by one of the component's nodes. Isolated nodes are omitted.

    Each iteration relabels every node as its lowest-ranked neighbour under a newly seeded hash,
    until no edges remain (randomised contraction; Bögeholz, Brand and Todor, 2020). On alternate
    iterations a node is excluded from its own neighbourhood, so that all the leaves of a hub merge
    at once. High-degree nodes cost only a partial min aggregation.
    """
    remaining_edges, edge_count = materialize_and_count(_deduplicate_edges(edges))
    mappings = []
    while edge_count:
        mapping = materialize(
            _find_min_rank_neighbours(
                remaining_edges, seed=len(mappings), with_self=len(mappings) % 2 == 1
            )
        )
        mappings.append(mapping)
        contracted_edges = remaining_edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        remaining_edges, edge_count = materialize_and_count(
            _deduplicate_edges(contracted_edges.select("new_a", "new_b"))
        )

    components = (
        mappings.pop() if mappings else remaining_edges.toDF("node", "component")
    )
    for mapping in reversed(mappings):
        components = mapping.join(
            components.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return components


def _find_min_rank_neighbours(
    edges: DataFrame, seed: int, with_self: bool
) -> DataFrame:
    ranked_a, ranked_b = (
        struct(xxhash64(endpoint, lit(seed)).alias("rank"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    )
    candidate = (
        least(ranked_a, ranked_b)
        if with_self
        else when(col("node") == col("a"), ranked_b).otherwise(ranked_a)
    )
    return (
        edges.withColumn("node", explode(array("a", "b")))
        .select("node", candidate.alias("offered"))
        .groupBy("node")
        .agg(min_by("offered.node", "offered.rank").alias("component"))
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.toDF("a", "b")
        .filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
