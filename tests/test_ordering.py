"""Tests that sliced windows and salted joins match standard Spark windows and joins."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logweir import session
from logweir.operators import ordering, skew
from tests.support import to_multiset

ORDER_KEYS = ["key"]
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def frame(spark):
    """Return skewed data with hot, null and single-row keys, ordering gaps and null values."""
    rng = random.Random(0)
    positions = rng.sample(range(-5000, 5000), 2500)
    keys = ["hot"] * 4 + [None]
    values = [None, -3, 0, 8]
    rows = [(rng.choice(keys), position, rng.choice(values)) for position in positions]
    return spark.createDataFrame(
        [*rows, ("lone", 0, 1)], "key string, place int, value int"
    )


def make_sliced_order(width):
    return ordering.OrderSpec(
        ORDER_KEYS, ["place"], F.floor(F.col("place") / width) if width else None
    )


def make_reference_window():
    return Window.partitionBy(*ORDER_KEYS).orderBy("place")


@pytest.mark.parametrize("aggregate", [F.sum, F.min, F.max])
@pytest.mark.parametrize("width", [1, 37, 10**6, None])
def test_aggregate_before(frame, aggregate, width):
    value = F.col("value") * F.col("place")
    preceding_window = make_reference_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    result_df = ordering.aggregate_before(
        frame, make_sliced_order(width), aggregate, result=value
    )
    assert to_multiset(result_df) == to_multiset(
        frame.withColumn("result", aggregate(value).over(preceding_window))
    )


@pytest.mark.parametrize("width", [1, 37, 10**6, None])
def test_max_of_preceding_sort_keys_matches_lag(frame, width):
    row = F.struct("place", "value")
    result_df = ordering.aggregate_before(
        frame, make_sliced_order(width), F.max, previous=row
    )
    assert to_multiset(result_df) == to_multiset(
        frame.withColumn("previous", F.lag(row).over(make_reference_window()))
    )


@pytest.mark.parametrize("limit", [3, 1001, 10**6])
def test_ranks_are_consecutive_across_slices(spark, frame, limit):
    sort_cols = [F.desc("value"), "place"]
    ranked_df = frame.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy(*sort_cols))
    )
    with session.settings(spark, NO_COALESCE_CONF):
        top_df = ordering.top_per_group(frame, ORDER_KEYS, sort_cols, limit)
    assert to_multiset(top_df) == to_multiset(ranked_df.filter(F.col("rank") <= limit))


def test_slice_by_range_splits_hot_key(spark, frame):
    with session.settings(spark, NO_COALESCE_CONF):
        sliced_df, order_spec = ordering.slice_by_range(frame, ORDER_KEYS, ["place"])
    assert (
        max(to_multiset(sliced_df.select(order_spec.slice_no)).values())
        < frame.count() / 5
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_unsalted_join_and_reduces_skew(
    spark, frame, narrow_lanes, how
):
    counts_df = frame.groupBy("key").count()
    joined_df = skew.SaltedLookup(counts_df, "key", size="count").attach(frame, how)
    assert to_multiset(joined_df) == to_multiset(frame.join(counts_df, "key", how))
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session.settings(spark, NO_COALESCE_CONF | no_broadcast_conf):
        assert (
            max(to_multiset(joined_df.select(F.spark_partition_id())).values())
            < frame.count() / 2
        )


def test_repeat_rows(spark, narrow_lanes):
    input_df = spark.range(-1, 11).withColumn("copies", F.col("id"))
    assert to_multiset(skew.repeat_rows(input_df, "copies")) == {
        (count,): count for count in range(1, 11)
    }
