"""Compare graph operators with pure-Python reference implementations."""

import random
from collections import Counter

import pytest

from logweir.operators import components, pagerank, shortest_paths
from logweir.scratch import Snapshot
from tests.support import rows


def name(node_id):
    return f"/{node_id:04d}"


def random_edges(seed, num_nodes, max_edges):
    rng = random.Random(seed)
    return {tuple(map(name, rng.sample(range(num_nodes), 2))) for _ in range(max_edges)}


def chain(length, step=1, start=0):
    return {(name(i), name(i + step)) for i in range(start, start + length)}


def reverse_edges(edges):
    return {(target, source) for source, target in edges}


def make_edges_df(spark, edges):
    return spark.createDataFrame(sorted(edges), "source string, target string")


def breadth_first_search(edges, start):
    tree, frontier = {start: (0, None)}, {start}
    while frontier:
        frontier_edges = sorted(
            (a, b) for a, b in edges if a in frontier and b not in tree
        )
        for source, target in frontier_edges:
            tree.setdefault(target, (tree[source][0] + 1, source))
        frontier = {target for _, target in frontier_edges}
    return sorted(
        (node, *distance_and_parent) for node, distance_and_parent in tree.items()
    )


@pytest.mark.parametrize(
    "edges",
    [
        random_edges(1, 300, 500),
        random_edges(2, 200, 30) | chain(199),
        random_edges(3, 150, 6) | chain(149) | reverse_edges(chain(80, start=40)),
        chain(12) | chain(12, step=2),
        chain(3) | {("/x", "/y"), ("/y", "/z"), ("/z", "/x"), ("/z", name(2))},
    ],
    ids=[
        "sparse",
        "chain with shortcuts",
        "partly two-way",
        "ladder",
        "unreachable cycle",
    ],
)
def test_shortest_paths(spark, edges):
    start = min(edges)[0]
    tree_df = shortest_paths.shortest_path_tree(make_edges_df(spark, edges), start)
    assert rows(tree_df) == breadth_first_search(edges, start)


@pytest.mark.parametrize(
    "edges", [chain(1000), chain(1000) | reverse_edges(chain(1000))]
)
def test_long_chain_converges_in_few_iterations(spark, monkeypatch, edges):
    calls, advance = [], shortest_paths._advance
    monkeypatch.setattr(
        shortest_paths, "_advance", lambda *args: calls.append(1) or advance(*args)
    )
    tree_df = shortest_paths.shortest_path_tree(make_edges_df(spark, edges), name(0))
    assert rows(tree_df) == breadth_first_search(edges, name(0))
    assert len(calls) < 16


@pytest.mark.parametrize(
    "edges",
    [
        random_edges(4, 30, 40) | {(name(0), name(i)) for i in range(1, 25)},
        {("/a", "/b"), ("/b", "/a")},
    ],
    ids=["hub and dead ends", "no dead end"],
)
def test_pagerank(spark, narrow_lanes, edges):
    weighted_edges = [(*edge, i % 4 + 1) for i, edge in enumerate(sorted(edges))]
    nodes = {node for edge in edges for node in edge}
    out_weights = Counter(
        source for source, _, weight in weighted_edges for _ in range(weight)
    )
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        dangling_mass = sum(scores[node] for node in nodes - out_weights.keys())
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target, weight in weighted_edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {node: 0.2 / len(nodes) + 0.8 * contributions[node] for node in nodes}
    edges_df = spark.createDataFrame(
        weighted_edges, "source string, target string, weight bigint"
    )
    assert dict(rows(pagerank.pagerank(edges_df, 7, 0.8))) == pytest.approx(
        scores, rel=1e-12
    )


def shuffled_chain(length):
    order = random.Random(5).sample(range(length), length)
    return set(zip(map(name, order), map(name, order[1:])))


@pytest.mark.parametrize(
    "edges", [random_edges(6, 300, 200), chain(299), shuffled_chain(300), set()]
)
def test_connected_components(spark, edges):
    groups = {name(i): {name(i)} for i in range(300)}
    for a, b in edges:
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    nodes_df = spark.createDataFrame(
        [(node, node) for node in groups], "node string, label string"
    )
    labels_df = components.merge_labels(
        nodes_df, make_edges_df(spark, edges).toDF("a", "b")
    )
    assert rows(labels_df.select("node", "label")) == [
        (node, min(groups[node])) for node in groups
    ]


def test_operators_preserve_shuffle_partitions_and_aqe_settings(spark, monkeypatch):
    conf_keys = ("shuffle.partitions", "adaptive.enabled")
    seen = set()
    original_init = Snapshot.__init__

    def init_spy(*args, **aggregates):
        seen.add(tuple(spark.conf.get(f"spark.sql.{key}") for key in conf_keys))
        original_init(*args, **aggregates)

    monkeypatch.setattr(Snapshot, "__init__", init_spy)
    edges_df = make_edges_df(spark, chain(2))
    shortest_paths.shortest_path_tree(edges_df, name(0))
    pagerank.pagerank(edges_df.selectExpr("*", "1 AS weight"), iterations=1)
    components.merge_labels(edges_df.toDF("label", "other"), edges_df.toDF("a", "b"))
    assert seen == {("8", "true")}
