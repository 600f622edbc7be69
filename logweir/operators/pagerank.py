"""Weighted PageRank as iterative joins of the scores with a link table that is partitioned once.

A dangling node (one with no outgoing edges) distributes its score evenly over all nodes. Summing
the dangling scores after every iteration would cost a job each time, so a virtual node, the pool,
holds that sum: every link to a dangling node also leads to the pool, and the pool links to every
node. An iteration is then one join and one aggregation, and several can run as a single query.

The outgoing links of hubs and of the pool are salted (the ``lane`` column) to avoid skew, and the
source node's score is replicated to each salt.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions import measures
from logweir.operators import skew
from logweir.scratch import Snapshot, SnapshotSeries

_DANGLING_POOL_ID = -1
_ITERATIONS_PER_SNAPSHOT = 5


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``.

    ``edges`` must hold distinct ``source``, ``target`` pairs with a ``weight``. Scores are
    initialized uniformly and sum to 1 after each iteration.
    """
    edges_snapshot = Snapshot(edges)
    nodes = _index_nodes(edges_snapshot.frame)
    node_count = nodes.measured["count"]
    dangling_count = nodes.measured["dead_ends"]
    if node_count == 0:
        return nodes.frame.select("node", F.lit(0.0).alias("score"))

    num_pool_salts = skew.salt_count(F.lit(node_count))
    links = Snapshot(
        _build_transition_links(edges_snapshot.frame, nodes).unionByName(
            _build_pool_links(nodes.frame, node_count, num_pool_salts)
        ),
        has_hubs=F.max("lane") > 0,
    )
    edges_snapshot.discard()

    pool = edges.sparkSession.range(
        _DANGLING_POOL_ID, _DANGLING_POOL_ID + 1, numPartitions=1
    )
    all_nodes = nodes.frame.select("id", "lanes").unionByName(
        pool.withColumn("lanes", num_pool_salts)
    )
    uniform_score = (
        F.when(F.col("id") == _DANGLING_POOL_ID, dangling_count).otherwise(1)
        / node_count
    )
    scores = _iterate(
        all_nodes.withColumn("score", uniform_score),
        _with_links_into_pool(links.frame, num_pool_salts),
        # Without hubs, each iteration's output is already partitioned by the next join key.
        keys=["id", "lane"] if links.measured["has_hubs"] else ["id"],
        next_score=(1 - damping) * uniform_score + damping * F.col("received"),
        iterations=iterations,
    )
    links.discard()
    return nodes.frame.join(scores, "id").select("node", "score")


def _iterate(
    scores: DataFrame,
    links: DataFrame,
    keys: list[str],
    next_score: Column,
    iterations: int,
) -> DataFrame:
    """Run the PageRank iterations. Lost cache blocks are recomputed from the links snapshot."""
    links = skew.spread(links, *keys).sortWithinPartitions(*keys).persist()
    incoming_score = F.sum(F.col("share") * F.col("score")).alias("received")
    snapshots = SnapshotSeries()
    try:
        for iteration in range(1, iterations + 1):
            scores = (
                scores.select(
                    "id", "score", skew.explode_salts(F.col("lanes")).alias("lane")
                )
                .join(links.hint("merge"), keys)
                .groupBy(F.col("target").alias("id"))
                .agg(incoming_score, F.max("target_lanes").alias("lanes"))
                .select("id", "lanes", next_score.alias("score"))
            )
            if iteration % _ITERATIONS_PER_SNAPSHOT == 0 or iteration == iterations:
                scores = snapshots.store(scores).frame
    finally:
        links.unpersist()
    return scores


def _index_nodes(edges: DataFrame) -> skew.SaltedLookup:
    """Assign each node a numeric ``id`` and a salt count (``lanes``) for its outgoing links."""
    sources = edges.select(
        F.col("source").alias("node"), F.col("weight").alias("out_weight")
    )
    targets = edges.select(F.col("target").alias("node"))
    nodes = (
        sources.unionByName(targets, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *measures.sum_columns("out_weight"),
            F.count("*").alias("degree"),
            skew.salt_count(F.count("out_weight")).alias("lanes"),
            (F.count("out_weight") == 0).alias("is_dead_end"),
        )
        .withColumn("id", F.monotonically_increasing_id())
    )
    return skew.SaltedLookup(
        nodes,
        "node",
        size="degree",
        count=F.count("*"),
        dead_ends=F.count_if("is_dead_end"),
    )


def _build_transition_links(edges: DataFrame, nodes: skew.SaltedLookup) -> DataFrame:
    """Compute the transition probability (``share``) from each node ``id`` to each ``target``."""
    outgoing_links = nodes.attach(edges.withColumnRenamed("source", "node")).select(
        F.col("id").alias("source"),
        skew.assign_salt(F.col("lanes"), "target").alias("lane"),
        (F.col("weight") / F.col("out_weight")).alias("share"),
        F.col("target").alias("node"),
    )
    return _arriving(nodes.attach(outgoing_links))


def _build_pool_links(
    nodes: DataFrame, node_count: int, num_pool_salts: Column
) -> DataFrame:
    """Build a link from the pool to every node."""
    link_columns = {
        "source": F.lit(_DANGLING_POOL_ID),
        "lane": skew.assign_salt(num_pool_salts, "id"),
        "share": F.lit(1 / node_count),
    }
    return _arriving(nodes.withColumns(link_columns))


def _with_links_into_pool(links: DataFrame, num_pool_salts: Column) -> DataFrame:
    """Add links to the pool that carry each node's total ``share`` to dangling nodes.

    The pool always gets a self-link, even if there are no dangling nodes.
    """
    links_to_pool = (
        links.filter(F.col("is_dead_end") | (F.col("id") == _DANGLING_POOL_ID))
        .groupBy("id", "lane")
        .agg(
            F.sum(F.when(F.col("is_dead_end"), F.col("share")).otherwise(0.0)).alias(
                "share"
            ),
            F.lit(_DANGLING_POOL_ID).alias("target"),
            num_pool_salts.alias("target_lanes"),
        )
    )
    return links.drop("is_dead_end").unionByName(links_to_pool)


def _arriving(links_with_target: DataFrame) -> DataFrame:
    return links_with_target.select(
        F.col("source").alias("id"),
        "lane",
        "share",
        F.col("id").alias("target"),
        F.col("lanes").alias("target_lanes"),
        "is_dead_end",
    )
