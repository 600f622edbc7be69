"""Connected components by graph contraction, in O(log n) iterations for components of size n."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir import session
from logweir.operators import skew
from logweir.scratch import Snapshot, SnapshotSeries


def merge_labels(labelled_df: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each ``label`` with the smallest label in its connected component.

    ``edges`` has two label columns, ``a`` and ``b``. Each iteration points every label at its
    smallest neighbour and contracts the resulting trees to their roots, until no edges remain.
    """
    spark = labelled_df.sparkSession
    remaining = _distinct_links(edges)
    while remaining.measured["links"]:
        with session.settings(spark, skew.ITERATIVE_JOB_CONF):
            parents = remaining.frame.groupBy(F.col("b").alias("child")).agg(
                F.min("a").alias("parent")
            )
            roots = _find_roots(parents)
            contracted = _distinct_links(
                _replace_with_parent(
                    _replace_with_parent(remaining.frame, "a", roots), "b", roots
                )
            )
        labelled_df = _replace_with_parent(labelled_df, "label", roots)
        remaining.discard()
        remaining = contracted
    return labelled_df


def _distinct_links(edges: DataFrame) -> Snapshot:
    oriented = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return Snapshot(
        oriented.filter(F.col("a") != F.col("b")).distinct(), links=F.count("*")
    )


def _find_roots(initial_parents: DataFrame) -> DataFrame:
    """Map each child to the root of its tree by pointer jumping until convergence."""
    parents = initial_parents
    snapshots = SnapshotSeries()
    while True:
        snapshot = snapshots.store(
            _replace_with_parent(
                parents.withColumn("former", F.col("parent")), "parent", parents
            ),
            moved=F.count_if(F.col("parent") != F.col("former")),
        )
        parents = snapshot.frame.select("child", "parent")
        if not snapshot.measured["moved"]:
            return parents


def _replace_with_parent(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    joined = df.join(parents.toDF(column, "_parent"), column, "left")
    return joined.withColumn(column, F.coalesce("_parent", column)).drop("_parent")
