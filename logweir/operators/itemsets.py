"""Mine frequent pairs and triples by extending frequent itemsets one item at a time.

Spark's FP-growth has no maximum itemset length, so a few crawlers with the same long basket make it
enumerate every subset. Here, baskets are first pruned to their frequent items, whose number is at
most the mean basket size divided by the minimum support, regardless of basket or table size.
Identical baskets are aggregated into one row, and an itemset is extended only with items that form
a frequent pair with its first item.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions import measures
from logweir.operators import skew
from logweir.scratch import Snapshot, materialize


def find_frequent_itemsets(
    df: DataFrame, min_baskets: int, min_support: float
) -> DataFrame:
    """Find itemsets of size two or three that meet both ``min_baskets`` and ``min_support``.

    ``df`` has an ``item`` column; its other columns form the basket key. The result has the sorted
    ``items``, the number of ``baskets`` containing them, and that fraction of all baskets as ``support``.
    """
    basket_cols = [name for name in df.columns if name != "item"]
    snapshot = Snapshot(df.distinct())
    basket_items = snapshot.frame
    total_baskets = basket_items.select(*basket_cols).distinct().count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets))
    is_frequent = F.col("baskets") >= min_count

    item_counts = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(is_frequent)
    )
    item_lookup = skew.SaltedLookup(
        item_counts.withColumn("id", F.monotonically_increasing_id()), "item", "baskets"
    )
    baskets = materialize(
        item_lookup.attach(basket_items)
        .groupBy(*basket_cols)
        .agg(F.sort_array(F.collect_list("id")).alias("rest"))
        .filter(F.size("rest") > 1)
        .groupBy("rest")
        .agg(F.count("*").alias("baskets"))
    )
    snapshot.discard()

    projected_baskets = _explode_next_item(baskets, "a")
    pairs = materialize(
        _count_support(_explode_next_item(projected_baskets, "b"), "a", "b").filter(
            is_frequent
        )
    )

    extensions = pairs.groupBy("a").agg(F.collect_list("b").alias("partners"))
    first_items = item_lookup.frame.select(
        F.col("id").alias("a"), F.col("baskets").alias("uses")
    )
    pruned_baskets = (
        skew.SaltedLookup(extensions.join(first_items, "a"), "a", size="uses")
        .attach(projected_baskets)
        .withColumn("rest", F.sort_array(F.array_intersect("rest", "partners")))
    )
    triples = _count_support(
        _explode_next_item(_explode_next_item(pruned_baskets, "b"), "c"), "a", "b", "c"
    ).filter(is_frequent)

    itemsets = pairs.unionByName(triples, allowMissingColumns=True)
    for item_col in ("a", "b", "c"):
        item_names = item_lookup.frame.select(
            F.col("id").alias(item_col), F.col("item").alias(f"item_{item_col}")
        )
        itemsets = itemsets.join(item_names, item_col, "left")
    return itemsets.select(
        F.sort_array(F.array_compact(F.array("item_a", "item_b", "item_c"))).alias(
            "items"
        ),
        "baskets",
        F.try_divide("baskets", F.lit(total_baskets)).alias("support"),
    )


def _explode_next_item(baskets: DataFrame, item_col: str) -> DataFrame:
    """Explode ``rest`` into ``item_col``, keeping only the subsequent items in ``rest``."""
    exploded = baskets.select("*", F.posexplode("rest").alias("position", item_col))
    remaining_items = F.slice("rest", F.col("position") + 2, F.size("rest"))
    return exploded.withColumn("rest", remaining_items).drop("position")


def _count_support(baskets: DataFrame, *item_cols: str) -> DataFrame:
    return baskets.groupBy(*item_cols).agg(*measures.sum_columns("baskets"))
