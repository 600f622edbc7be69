"""Fuzzy matching of texts at edit distance 1, without pairwise comparison.

Two texts are one edit apart if and only if they share the prefix and suffix around a one-character
gap (a "hole"), where they differ or the shorter text has no character. A hash of that prefix and
suffix therefore serves as a join key. To avoid generating a key for every position of every text,
candidates are first pruned using gaps a quarter of the text wide. Parts whose key occurs on both
sides of the join are recursively quartered until they are short. Part and hole rows carry the
text's id instead of the text, so their size is independent of its length.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions import measures
from logweir.operators import skew
from logweir.scratch import Snapshot, materialize

_NUM_PARTS = 4

# Parts up to this length are expanded directly into one-character holes.
_SHORT_PART_LENGTH = 32


def best_match_one_edit_away(texts: DataFrame) -> DataFrame:
    """Match each non-target text to targets one insertion, deletion or substitution away.

    ``texts`` has the columns ``text`` (unique), ``is_target`` and ``weight``. For each matched
    ``text``, return the number of ``candidates``, the highest-weight candidate as ``match``, and its
    ``weight``. Ties go to the candidate that sorts first.
    """
    indexed_texts = materialize(
        texts.orderBy("text").withColumn("id", F.monotonically_increasing_id())
    )
    holes = materialize(
        _holes(_with_texts(_find_short_shared_parts(indexed_texts), indexed_texts))
    )
    targets = (
        holes.filter("is_target")
        .groupBy("surroundings", F.col("filling").alias("target_filling"))
        .agg(F.count("*").alias("candidates"), *_best_match_aggregates("id"))
    )
    # Deleting any character in a run of repeats gives the same text, so count only the first.
    is_duplicate_edit = (F.col("filling") != "other") & (
        F.col("target_filling") != "other"
    )
    return (
        holes.filter(~F.col("is_target"))
        .drop("weight")
        .join(targets, "surroundings")
        .filter(~is_duplicate_edit)
        .groupBy("id")
        .agg(*measures.sum_columns("candidates"), *_best_match_aggregates("match_id"))
        .join(indexed_texts.select("id", "text"), "id")
        .join(indexed_texts.selectExpr("id AS match_id", "text AS match"), "match_id")
        .filter(F.levenshtein("text", "match", 1) == 1)
        .select("text", "candidates", "match", "weight")
    )


def _find_short_shared_parts(indexed_texts: DataFrame) -> DataFrame:
    """Find short parts (``start`` to ``end``) whose prefix and suffix a target and non-target share.

    Each text is split twice: as the longer text of a pair (length ``width``) and as the shorter.
    """
    length = F.length("text")
    wide_parts = (
        skew.spread(indexed_texts, "id")
        .withColumn("width", F.explode(F.array(length, length + 1)))
        .withColumns({"start": F.lit(0), "end": F.col("width")})
    )
    is_wide = F.col("end") - F.col("start") > _SHORT_PART_LENGTH
    short_parts = []
    while True:
        quarters = Snapshot(_split_into_quarters(wide_parts))
        shared_parts = Snapshot(
            _filter_shared_parts(quarters.frame), wide=F.count_if(is_wide)
        )
        quarters.discard()
        short_parts.append(shared_parts.frame.filter(~is_wide))
        if not shared_parts.measured["wide"]:
            return reduce(DataFrame.unionByName, short_parts)
        wide_parts = _with_texts(shared_parts.frame.filter(is_wide), indexed_texts)


def _split_into_quarters(parts: DataFrame) -> DataFrame:
    start, end = F.col("start"), F.col("end")

    def get_boundary(index: Column) -> Column:
        return start + ((end - start) * index / _NUM_PARTS).cast("int")

    return (
        parts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_NUM_PARTS - 1))))
        .withColumns(
            {
                "start": get_boundary(F.col("part")),
                "end": get_boundary(F.col("part") + 1),
            }
        )
        .filter(start < end)
        .withColumn(
            "surroundings", F.xxhash64("width", *_prefix_and_suffix(start, end))
        )
        .select("id", "is_target", "width", "start", "end", "surroundings")
    )


def _filter_shared_parts(parts: DataFrame) -> DataFrame:
    shared_keys = (
        parts.groupBy("surroundings")
        .agg(F.count("*").alias("texts"), F.count_if("is_target").alias("targets"))
        .filter(F.col("targets").between(1, F.col("texts") - 1))
    )
    matched_parts = skew.SaltedLookup(shared_keys, "surroundings", size="texts").attach(
        parts
    )
    return matched_parts.select("id", "width", "start", "end")


def _with_texts(parts: DataFrame, indexed_texts: DataFrame) -> DataFrame:
    """Join parts to their texts, shuffling each text once and repartitioning for downstream work."""
    return skew.spread(parts, "id").join(indexed_texts.hint("merge"), "id")


def _holes(parts: DataFrame) -> DataFrame:
    position = F.col("position")
    prefix, suffix = _prefix_and_suffix(position, position + 1)
    hole_type = (
        F.when(F.col("width") > F.length("text"), "nothing")
        .when(
            prefix.endswith(F.substr("text", position + 1, F.lit(1))), "same as before"
        )
        .otherwise("other")
    )
    # Candidates are counted by this key without being enumerated, so it must be collision-resistant.
    join_key = F.unhex(F.sha2(F.concat_ws(" ", position, prefix, suffix), 256))
    return parts.withColumn(
        "position", F.explode(F.sequence("start", F.col("end") - 1))
    ).select(
        "id",
        "is_target",
        "weight",
        join_key.alias("surroundings"),
        hole_type.alias("filling"),
    )


def _prefix_and_suffix(start: Column, end: Column) -> list[Column]:
    return [F.left("text", start), F.right("text", F.col("width") - end)]


def _best_match_aggregates(name: str) -> list[Column]:
    return [
        measures.arg_max(name, by="weight").alias("match_id"),
        F.max("weight").alias("weight"),
    ]
