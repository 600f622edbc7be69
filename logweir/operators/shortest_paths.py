"""Single-source shortest paths in an unweighted graph.

A site's graph has a shallow core and long chains (tails) created by crawlers and pagination.
Breadth-first search (BFS) is best in the core, but would take one job per hop in the tails. Once
the frontier stops growing, each step therefore also applies pointer jumping to bypass nodes with a
single incoming edge. This halves every chain, so a tail of n hops takes about log n steps.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir import session
from logweir.operators import skew
from logweir.scratch import Snapshot, SnapshotSeries


def shortest_path_tree(edges: DataFrame, start: str) -> DataFrame:
    """Return each ``node`` reachable from ``start`` over distinct ``source``, ``target`` edges.

    ``depth`` is the shortest distance in hops, and ``parent`` is the smallest predecessor at the
    previous depth. The start node is always included, with depth 0 and a null parent.
    """
    start_df = edges.sparkSession.range(1, numPartitions=1).select(
        F.lit(start).alias("node"), F.lit(0).cast("bigint").alias("depth")
    )
    edges_snapshot = Snapshot(edges.filter(F.col("target") != start), rows=F.count("*"))
    visited, last_level = _search_core(edges_snapshot, start_df)
    if last_level is not None:
        visited = visited.unionByName(
            _search_tails(edges_snapshot, visited, last_level)
        )
    nearest = F.min(F.struct("depth", "source"))
    return (
        _expand_frontier(edges_snapshot.frame, visited)
        .groupBy("node")
        .agg(nearest["depth"].alias("depth"), nearest["source"].alias("parent"))
        .unionByName(start_df, allowMissingColumns=True)
    )


def _expand_frontier(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    return edges.join(frontier.withColumnRenamed("node", "source"), "source").select(
        F.col("target").alias("node"), (F.col("depth") + 1).alias("depth"), "source"
    )


def _search_core(edges: Snapshot, start_df: DataFrame) -> tuple[DataFrame, int | None]:
    """Run BFS while the frontier grows. Return the depths and the last level (None if empty)."""
    visited = start_df
    max_frontier_size = 0
    snapshots = SnapshotSeries()
    with session.settings(start_df.sparkSession, skew.ITERATIVE_JOB_CONF):
        for level in count(1):
            frontier = visited.filter(F.col("depth") == level - 1)
            candidates = _expand_frontier(edges.frame, frontier).drop("source")
            snapshot = snapshots.store(
                visited.unionByName(candidates)
                .groupBy("node")
                .agg(F.min("depth").alias("depth")),
                width=F.count_if(F.col("depth") == level),
            )
            visited, frontier_size = snapshot.frame, snapshot.measured["width"]
            if frontier_size <= max_frontier_size:
                return visited, level if frontier_size else None
            max_frontier_size = frontier_size


def _search_tails(edges: Snapshot, core: DataFrame, last_level: int) -> DataFrame:
    """Compute the depths of the nodes outside the core.

    The state is a single table of links, each of length ``hops``. A null ``source`` denotes the
    start node, so the length of such a link is the best known depth of its target.
    """
    spark = core.sparkSession
    edge_count = edges.measured["rows"]
    tail_edges = edges.frame.join(
        core.withColumnRenamed("node", "target"), "target", "left_anti"
    )
    depth = F.col("depth")
    candidates = tail_edges.join(
        core.withColumnRenamed("node", "source"), "source", "left"
    ).select(
        F.when(depth.isNull(), F.col("source")).alias("source"),
        "target",
        (F.zeroifnull(depth) + 1).alias("hops"),
        F.lit(None).cast("bigint").alias("known_depth"),
    )
    is_improved = _is_from_start() & ~F.col("hops").eqNullSafe(F.col("known_depth"))
    snapshots = SnapshotSeries()
    for level in count(last_level + 1):
        # Hop counts in a cycle keep doubling, but no shortest path exceeds the edge count.
        shortest_links = (
            candidates.filter(F.col("hops") <= edge_count)
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops"), F.min("known_depth").alias("known_depth"))
        )
        with session.settings(spark, skew.ITERATIVE_JOB_CONF):
            snapshot = snapshots.store(shortest_links, improved=F.count_if(is_improved))
        depths = snapshot.frame.filter(_is_from_start())
        if not snapshot.measured["improved"]:
            return depths.select(
                F.col("target").alias("node"), F.col("hops").alias("depth")
            )
        candidates = _advance(snapshot.frame, level).unionByName(
            depths.withColumn("known_depth", F.col("hops")), allowMissingColumns=True
        )


def _is_from_start() -> Column:
    return F.col("source").isNull()


def _advance(links: DataFrame, settled_depth: int) -> DataFrame:
    """Propagate known depths along the links and bypass sources with a single incoming edge.

    Depths up to ``settled_depth`` cannot improve, so links from those nodes are dropped once
    relaxed. An incoming edge from the link's own target is ignored, so bidirectional chains
    contract as well.
    """
    depth = F.col("depth")
    in_degree = F.col("ways")
    target = F.col("target")
    from_start = F.struct(
        F.lit(None).cast("string").alias("source"), depth.alias("hops")
    )
    same_source = F.struct("source", F.lit(0).cast("bigint").alias("hops"))
    next_source = (
        F.when(depth.isNotNull(), F.when(depth > settled_depth, same_source))
        .when(in_degree > 2, same_source)
        .when((in_degree == 1) | (F.col("other.source") == target), F.col("one"))
        .when(F.col("one.source") == target, F.col("other"))
        .otherwise(same_source)
    )
    return (
        links.join(_summarize_incoming_edges(links), "source")
        .withColumn("way", F.explode(F.array(from_start, next_source)))
        .filter(F.col("way.hops").isNotNull())
        .select("way.source", target, (F.col("way.hops") + F.col("hops")).alias("hops"))
    )


def _summarize_incoming_edges(links: DataFrame) -> DataFrame:
    """Return each node's known depth, in-degree and min/max incoming edge, keyed by ``source``."""
    incoming_edge = F.struct("source", "hops")
    nodes = links.groupBy("target").agg(
        F.min(F.when(_is_from_start(), F.col("hops"))).alias("depth"),
        F.count("*").alias("ways"),
        F.min(incoming_edge).alias("one"),
        F.max(incoming_edge).alias("other"),
    )
    # AQE only splits a skewed join if both sides come directly from a shuffle, hence the rebalance.
    return nodes.withColumnRenamed("target", "source").hint("rebalance")
