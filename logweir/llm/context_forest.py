"""Per-language context trees, materialized as tables so they can scale beyond one machine.

All contexts used to encode a byte share a suffix, so they lie on one *branch* of a tree: the
contexts with the same last two bytes. Branches are hash-partitioned into shards. Given a copy of
the *trunk*, the two levels above the branches, a shard computes the same code lengths for its
n-grams as the full trees would.

Only the highest-order n-grams of a branch are stored and shuffled. The task that processes the
shard sums their counts to derive the lower-order counts.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm import ppm, tasks
from logweir.operators import ordering, skew
from logweir.scratch import Snapshot, materialize

MAX_LANGUAGES = 10_000

_BRANCH_BYTES = 2
_NUM_BRANCHES = 256**_BRANCH_BYTES
_TRUNK_ORDER = _BRANCH_BYTES - 1


class ContextForest:
    """Immutable counts, built from rows of ``lang``, ``gram`` (of the given order) and count ``n``.

    Each task gets about ``rows_per_task`` counts, excluding the trunks, and as many n-grams to score.
    """

    def __init__(self, gram_counts: DataFrame, order: int, rows_per_task: int) -> None:
        total = F.sum("n").alias("n")
        # Approximate counts suffice for lower-order n-grams, as they only set the number of shards.
        lower_order_counts = [
            F.approx_count_distinct(F.xxhash64("lang", _gram_suffix(k)))
            for k in range(_BRANCH_BYTES, order)
        ]
        longest_grams = Snapshot(
            gram_counts.groupBy("lang", "gram").agg(total),
            shards=skew.salt_count(
                sum(lower_order_counts, F.count("*")), rows_per_task
            ),
        )
        trunk_gram = _gram_suffix(_TRUNK_ORDER).alias("gram")
        trunk = materialize(longest_grams.frame.groupBy("lang", trunk_gram).agg(total))
        languages_df = trunk.select("lang").distinct()
        self.languages = sorted(
            row["lang"] for row in languages_df.take(MAX_LANGUAGES + 1)
        )
        if len(self.languages) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        self.order = order
        self._longest = longest_grams.frame
        self._trunk = trunk
        self._shards = min(longest_grams.measured["shards"], _NUM_BRANCHES)
        self._rows_per_task = rows_per_task

    def commonest(self, limit: int) -> DataFrame:
        """Return the ``limit`` most frequent highest-order ``gram`` values across all languages."""
        totals = self._longest.groupBy("gram").sum("n")
        materialized_df = materialize(totals.toDF("gram", "n"))
        return ordering.top_per_group(
            materialized_df, [], [F.desc("n"), "gram"], limit
        ).select("gram")

    def code_lengths(self, occurrences: DataFrame) -> DataFrame:
        """Compute per-language code lengths for a materialized table of ``owner`` and ``gram``.

        Returns ``owner`` and the array ``bits``. An owner has one row per shard that holds any of
        its n-grams, and these rows sum to its total cost. Hot shards are salted and replicated.
        """
        branch = F.shiftright("gram", 8) % _NUM_BRANCHES
        shard = F.pmod(F.xxhash64(branch), self._shards)
        queries = occurrences.select("owner", "gram", shard.alias("shard"))
        num_salts = skew.salt_count(F.count("*"), self._rows_per_task).alias("lanes")
        salt_counts = F.broadcast(materialize(queries.groupBy("shard").agg(num_salts)))

        all_shards = F.sequence(F.lit(0), F.lit(self._shards - 1))
        target_shards = F.when(F.col("in_trunk"), all_shards).otherwise(F.array(shard))
        replicated_counts = (
            self._longest.withColumn("in_trunk", F.lit(False))
            .unionByName(self._trunk.withColumn("in_trunk", F.lit(True)))
            .withColumn("shard", F.explode(target_shards))
            .join(salt_counts, "shard")
            .withColumn("lane", skew.explode_salts(F.col("lanes")))
        )
        salted_queries = queries.join(salt_counts, "shard").withColumn(
            "lane", skew.assign_salt(F.col("lanes"), "owner")
        )
        combined_df = replicated_counts.unionByName(
            salted_queries, allowMissingColumns=True
        ).drop("lanes")
        score_group = partial(_compute_code_lengths, self.languages, self.order)
        return tasks.map_groups(
            combined_df,
            ["shard", "lane"],
            score_group,
            "owner long, bits array<double>",
        )


def _gram_suffix(order: int) -> Column:
    return F.col("gram").bitwiseAND(ppm.mask(order))


def _build_tree(counts: pa.Table, order: int) -> ppm.ContextTree:
    """Build one language's tree for a shard from its trunk and highest-order branch n-grams."""
    grams, n, in_trunk = (column.to_numpy() for column in counts.columns)
    levels = []
    for k in range(order + 1):
        row_mask = in_trunk if k <= _TRUNK_ORDER else ~in_trunk
        suffixes, suffix_indices = np.unique(
            grams[row_mask] & ppm.mask(k), return_inverse=True
        )
        levels.append(
            (
                np.full(len(suffixes), k),
                suffixes,
                np.bincount(suffix_indices, n[row_mask]),
            )
        )
    return ppm.ContextTree(*map(np.concatenate, zip(*levels)), order)


def _compute_code_lengths(
    languages: list[str], order: int, lane: pa.Table
) -> Iterator[tuple]:
    queries = lane.filter(lane["owner"].is_valid())
    owners, owner_indices = np.unique(queries["owner"].to_numpy(), return_inverse=True)
    grams, gram_indices = np.unique(queries["gram"].to_numpy(), return_inverse=True)
    bits = np.empty((len(owners), len(languages)))
    for lang_index, lang in enumerate(languages):
        counts = lane.select(["gram", "n", "in_trunk"]).filter(
            pc.equal(lane["lang"], lang)
        )
        bits[:, lang_index] = np.bincount(
            owner_indices, _build_tree(counts, order).code_lengths(grams)[gram_indices]
        )
    return zip(owners.tolist(), bits)
