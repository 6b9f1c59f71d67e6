import pytest
from pyspark.sql.functions import col, collect_list

from tallyhouse.operators import graphs
from tests.support.world import by_key

# Covers a deep chain, a chain with a missing parent, a self-loop with a child, and a long cycle
# with a long chain leading into it.
PARENTS = {
    0: None,
    **{n: n - 1 for n in range(1, 70)},
    **{100: 99, 101: 100},
    **{200: 200, 201: 200},
    **{300 + n: 300 + (n + 1) % 21 for n in range(21)},
    **{n: n + 1 for n in range(260, 300)},
}


def ancestor_path(node: int) -> list[int]:
    path = [node]
    while PARENTS[path[-1]] in PARENTS and PARENTS[path[-1]] not in path:
        path.append(PARENTS[path[-1]])
    return path


@pytest.fixture
def nodes(spark):
    return spark.createDataFrame(PARENTS.items(), "node long, parent long").coalesce(1)


def test_find_roots_traverses_full_ancestor_path(nodes):
    def get_expected_root(node):
        *descendants, root = ancestor_path(node)
        return (
            (None,) * 3
            if PARENTS[root] in PARENTS
            else (root, len(descendants), PARENTS[root] is not None)
        )

    actual = by_key(graphs.find_roots(nodes), "node", "top", "depth", "dangling")
    assert actual == {node: get_expected_root(node) for node in PARENTS}


def test_sum_descendants_counts_each_descendant_once(nodes):
    totals_df = graphs.sum_descendants(
        nodes.withColumn("weight", col("node")), ["weight"]
    )
    assert by_key(totals_df, "node", "weight") == {
        node: sum(other for other in PARENTS if node in ancestor_path(other)[1:])
        for node in PARENTS
    }


def test_shortest_paths_finds_minimum_hops_in_cyclic_graph(spark):
    cycle = [(n, (n + 1) % 12) for n in range(12)]
    edges_df = spark.createDataFrame([*cycle, (0, 6), (3, 3)], "source int, target int")
    paths_df = graphs.shortest_paths(edges_df)
    assert paths_df.count() == 12 * 11
    hops_from_zero = by_key(paths_df.filter("source = 0"), "target", "hops")
    assert hops_from_zero == {n: n if n < 6 else n - 5 for n in range(1, 12)}


def test_breadth_first_search_continues_after_merging_levels(spark, monkeypatch):
    monkeypatch.setattr(graphs, "MAX_SEPARATE_LEVELS", 2)
    visited_df = graphs.breadth_first_search(
        spark.range(1),
        lambda frontier_df: frontier_df.selectExpr("(id + 1) % 5 AS id"),
        ["id"],
    )
    assert by_key(visited_df, "id", "hops") == {n: n for n in range(5)}


def test_connected_components_of_chain_and_star(spark):
    chain = [(n, n + 1) for n in range(40)]
    star = [(n, 100) for n in range(101, 160)]
    edges_df = spark.createDataFrame([*chain, *star, *star, (999, 999)], "a int, b int")
    components_df = (
        graphs.connected_components(edges_df)
        .groupBy("component")
        .agg(collect_list("node"))
    )
    members = sorted(sorted(nodes) for _, nodes in components_df.collect())
    assert members == [list(range(41)), list(range(100, 160))]
