"""Exact set similarity join that finds owners whose item sets have a high Jaccard similarity.

Identical sets are deduplicated first. Candidates then come from prefix filtering: with items sorted
by ascending frequency, two similar sets must share an item in their prefixes (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008). Only prefix items are used as join
keys, so very common items generate no candidates. Most false positives are pruned inside the join
by bounds on size, position and a 64-bit parity signature. The remaining candidates are verified
against the full sets.

Terminology:

posting
    One prefix item of one set, with the set's size and its item count from there on (``rest``).
bucket
    All postings of one item. Candidates are generated only within a bucket.
parity
    A bitmap in which each item flips one bit, chosen by its hash. The Hamming distance between two
    bitmaps is a lower bound on the number of items in which the sets differ.
chunk
    An array holding part of one set's items, so that no set has to fit in one row.
label
    The smallest owner that a set is already known to be connected to.
"""

from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir import session
from logweir.functions import measures
from logweir.operators import components, skew
from logweir.scratch import materialize

# Approximate maximum number of items per array. Larger sets are split into several chunks.
ITEMS_PER_CHUNK = 16_384

# Target number of matches per row and salt in a many-to-many join.
PARTNERS_PER_LANE = 1000

# Above this many comparisons per posting, grouping first merges clusters of near-duplicates.
COMPARISONS_PER_POSTING = 200


class SetIndex:
    """Similarity index over the ``owner``, ``item`` sets that have at least ``min_size`` items.

    ``items`` lists each distinct set once, as ``set_id`` and ``item``. A set's id is its smallest
    owner, and ``owners`` maps every ``owner`` to its ``set_id``.
    """

    def __init__(self, rows: DataFrame, min_size: int, threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("the similarity threshold must be above 0 and at most 1")
        self._spark = rows.sparkSession
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        owner_items = materialize(rows.select("owner", "item").distinct())
        owners = _fingerprint_owner_sets(owner_items, min_size)
        self.owners = owners.frame
        self.items = owners.attach(owner_items).filter(
            F.col("owner") == F.col("set_id")
        )
        self._chunks = _chunks(self.items)

    def similar_owners(self) -> DataFrame:
        """Return similar pairs, ``owner_a`` < ``owner_b``, with ``shared`` and ``similarity``."""
        postings = self._postings().withColumn("label", F.col("set_id"))
        similar_pairs = self._verified(
            self._candidates(postings, _build_bucket_stats(postings))
        )
        identical_pairs = (
            self._sets()
            .filter(F.col("copies") > 1)
            .select(
                F.col("set_id").alias("a"),
                F.col("set_id").alias("b"),
                F.col("size").alias("shared"),
                F.lit(1.0).alias("similarity"),
            )
        )
        return self._owner_pairs(similar_pairs.unionByName(identical_pairs))

    def groups(self) -> skew.SaltedLookup:
        """Return each ``set_id`` with a ``label``: the smallest owner in its connected component.

        Sets already known to be connected need no comparison. While near-duplicates would generate
        too many candidates, each set is compared with one leader per prefix item, which merges such
        clusters at linear cost. Sets that remain unconnected are then compared exactly.
        """
        labels = self._sets().select(
            "set_id",
            F.col("set_id").alias("label"),
            F.greatest("size", "copies").alias("rows"),
        )
        postings = self._postings().withColumn("label", F.col("set_id"))
        buckets = _build_bucket_stats(postings)
        for attempt in count():
            comparisons_before = buckets.measured["comparisons"]
            if (
                comparisons_before
                <= COMPARISONS_PER_POSTING * buckets.measured["postings"]
            ):
                break
            merged = self._merged(labels, self._leader_candidates(postings, attempt))
            labels = merged.frame
            postings = merged.attach(self._postings())
            buckets = _build_bucket_stats(postings)
            if buckets.measured["comparisons"] > 0.9 * comparisons_before:
                break
        return self._merged(labels, self._candidates(postings, buckets))

    def _sets(self) -> DataFrame:
        return self.owners.filter(F.col("owner") == F.col("set_id"))

    def _is_enough(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        union_size = size_a + size_b - overlap
        return (
            overlap * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )

    def _postings(self) -> DataFrame:
        """Return a posting for each prefix item, where overlap with a similar set may begin.

        ``as_smaller`` marks the shorter prefix that suffices if the other set is at least as large.
        """
        size, suffix_size = F.col("size"), F.col("rest")
        return (
            self._chunks.select("*", F.posexplode("items").alias("position", "item_id"))
            .withColumn("rest", size - F.col("private_items") - F.col("position"))
            .filter(self._is_enough(suffix_size, size, suffix_size))
            .select(
                "item_id",
                "set_id",
                self._is_enough(suffix_size, size, size).alias("as_smaller"),
                F.struct("size", "set_id", "rest", "parity").alias("posting"),
            )
        )

    def _candidates(self, postings: DataFrame, buckets: skew.SaltedLookup) -> DataFrame:
        """Generate candidate pairs per bucket, skipping those that share its most common label."""
        bucketed = buckets.attach(postings)
        num_salts = skew.salt_count(F.col("smaller_postings"), PARTNERS_PER_LANE)
        is_main = F.col("label") == F.col("main_label")
        smaller = bucketed.filter("as_smaller").select(
            "item_id",
            skew.assign_salt(num_salts, "set_id").alias("lane"),
            is_main.alias("is_main"),
            F.col("label").alias("label_a"),
            F.col("posting").alias("a"),
        )
        other_is_main = F.explode(
            F.when(is_main, F.lit([False])).otherwise(F.lit([False, True]))
        )
        larger = (
            bucketed.withColumn("lane", skew.explode_salts(num_salts))
            .withColumn("is_main", other_is_main)
            .select("item_id", "lane", "is_main", "label", F.col("posting").alias("b"))
        )
        join_keys = ["item_id", "lane", "is_main"]
        pairs = smaller.join(skew.spread(larger, *join_keys).hint("merge"), join_keys)
        is_new_pair = (F.col("label_a") != F.col("label")) & (F.col("a") < F.col("b"))
        return self._plausible(pairs.filter(is_new_pair))

    def _leader_candidates(self, postings: DataFrame, attempt: int) -> DataFrame:
        leaders = postings.groupBy("item_id").agg(
            F.min_by("posting", F.xxhash64("set_id", F.lit(attempt))).alias("a"),
            F.count("*").alias("postings"),
        )
        pairs = skew.SaltedLookup(leaders, "item_id", size="postings").attach(postings)
        is_follower = F.col("set_id") != F.col("a.set_id")
        return self._plausible(
            pairs.filter(is_follower).withColumnRenamed("posting", "b")
        )

    def _plausible(self, posting_pairs: DataFrame) -> DataFrame:
        """Prune posting pairs with cheap overlap bounds and return the distinct set pairs."""
        size_a, size_b = F.col("a.size"), F.col("b.size")
        hamming_distance = F.bit_count(F.col("a.parity").bitwiseXOR(F.col("b.parity")))
        max_overlap = F.least(
            "a.rest", "b.rest", F.shiftright(size_a + size_b - hamming_distance, 1)
        )
        return (
            posting_pairs.filter(self._is_enough(max_overlap, size_a, size_b))
            .select(
                F.col("a.set_id").alias("a"),
                F.col("b.set_id").alias("b"),
                size_a.alias("size_a"),
                size_b.alias("size_b"),
            )
            .distinct()
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Intersect candidate sets chunk by chunk and keep the pairs that meet the threshold."""
        size_a = F.col("size_a")
        size_b = F.col("size_b")
        overlap = F.col("shared")
        max_chunks = _chunk_count(F.greatest(size_a, size_b))
        pairs = candidates.withColumn("part", skew.explode_salts(max_chunks))
        for side in ("a", "b"):
            chunks = self._chunks.select(
                F.col("set_id").alias(side),
                "chunk",
                F.col("items").alias(f"items_{side}"),
            )
            chunk = F.pmod("part", _chunk_count(F.col(f"size_{side}")))
            pairs = pairs.withColumn("chunk", chunk).join(chunks, [side, "chunk"])
        similar_pairs = (
            pairs.groupBy("a", "b", "size_a", "size_b")
            .agg(F.sum(F.size(F.array_intersect("items_a", "items_b"))).alias("shared"))
            .filter(self._is_enough(overlap, size_a, size_b))
            .select(
                "a",
                "b",
                overlap,
                (overlap / (size_a + size_b - overlap)).alias("similarity"),
            )
        )
        with session.settings(self._spark, skew.SKEW_JOIN_CONF):
            return materialize(similar_pairs)

    def _merged(self, labels: DataFrame, candidates: DataFrame) -> skew.SaltedLookup:
        known_edges = labels.select(
            F.col("label").alias("a"), F.col("set_id").alias("b")
        )
        edges = self._verified(candidates).select("a", "b").unionByName(known_edges)
        merged_labels = components.merge_labels(labels, edges)
        with session.settings(self._spark, skew.SKEW_JOIN_CONF):
            return skew.SaltedLookup(merged_labels, "set_id", size="rows")

    def _owner_pairs(self, set_pairs: DataFrame) -> DataFrame:
        """Expand set pairs into owner pairs, partitioned by blocks of each set's owners."""
        num_salts = skew.salt_count(F.col("copies"), PARTNERS_PER_LANE)
        blocks = self.owners.groupBy(
            "set_id", skew.assign_salt(num_salts, "owner")
        ).agg(F.collect_list("owner"))
        pairs = set_pairs
        for side in ("a", "b"):
            pairs = pairs.join(
                blocks.toDF(side, f"block_{side}", f"owners_{side}"), side
            )
        left_owner = F.col("one")
        right_owner = F.col("other")
        return (
            skew.spread(pairs, "a", "b", "block_a", "block_b")
            .withColumn("one", F.explode("owners_a"))
            .withColumn("other", F.explode("owners_b"))
            .filter((F.col("a") != F.col("b")) | (left_owner < right_owner))
            .select(
                F.least(left_owner, right_owner).alias("owner_a"),
                F.greatest(left_owner, right_owner).alias("owner_b"),
                "shared",
                "similarity",
            )
        )


def _fingerprint_owner_sets(owner_items: DataFrame, min_size: int) -> skew.SaltedLookup:
    """Summarize each owner's set, identifying duplicate sets by a 128-bit fingerprint."""
    halves = ("low", "high")
    fingerprint = [
        F.bit_xor(F.xxhash64(F.lit(half), "item")).alias(half) for half in halves
    ]
    parity_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash("item"), 64)
    )
    profiles = materialize(
        owner_items.groupBy("owner")
        .agg(
            F.count("*").alias("size"),
            F.struct(*fingerprint).alias("fingerprint"),
            F.bit_xor(parity_bit).alias("parity"),
        )
        .filter(F.col("size") >= min_size)
    )
    distinct_sets = profiles.groupBy("fingerprint").agg(
        F.min("owner").alias("set_id"), F.count("*").alias("copies")
    )
    owner_sets = skew.SaltedLookup(distinct_sets, "fingerprint", size="copies").attach(
        profiles
    )
    return skew.SaltedLookup(owner_sets.drop("fingerprint"), "owner", size="size")


def _chunk_count(size: Column) -> Column:
    """Return a power-of-two count, so each chunk of a larger set maps to one of a smaller set."""
    return F.pow(2, F.ceil(F.log2(skew.salt_count(size, ITEMS_PER_CHUNK)))).cast(
        "bigint"
    )


def _chunks(items: DataFrame) -> DataFrame:
    """Materialize sets as item id arrays, rarest first. Items unique to a set are only counted."""
    vocabulary = items.groupBy("item").agg(F.count("*").alias("sets"))
    indexed_vocabulary = vocabulary.withColumn(
        "item_id", F.monotonically_increasing_id()
    )
    is_unique = F.col("sets") == 1
    rarest_first = F.sort_array(
        F.collect_list(F.when(~is_unique, F.struct("sets", "item_id")))
    )
    chunk = skew.assign_salt(_chunk_count(F.col("size")), "item_id").alias("chunk")
    return materialize(
        skew.SaltedLookup(indexed_vocabulary, "item", size="sets")
        .attach(items)
        .groupBy("set_id", "size", "parity", chunk)
        .agg(
            rarest_first["item_id"].alias("items"),
            F.count_if(is_unique).alias("private_items"),
        )
    )


def _build_bucket_stats(postings: DataFrame) -> skew.SaltedLookup:
    """Compute each bucket's posting counts, most common label and remaining comparisons."""
    all_pairs = F.sum("postings") * F.sum("smaller_postings").cast("double")
    main_pairs = F.max_by(
        F.col("postings") * F.col("smaller_postings").cast("double"), "postings"
    )
    buckets = (
        postings.groupBy("item_id", "label")
        .agg(
            F.count("*").alias("postings"),
            F.count_if("as_smaller").alias("smaller_postings"),
        )
        .groupBy("item_id")
        .agg(
            F.count("*").alias("labels"),
            F.max_by("label", "postings").alias("main_label"),
            (all_pairs - main_pairs).alias("comparisons"),
            *measures.sum_columns("postings", "smaller_postings"),
        )
        .filter((F.col("labels") > 1) & (F.col("smaller_postings") > 0))
    )
    totals = {name: F.zeroifnull(F.sum(name)) for name in ("postings", "comparisons")}
    return skew.SaltedLookup(buckets, "item_id", size="postings", **totals)
