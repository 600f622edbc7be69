"""Tests that hot key isolation preserves job results and distributes hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from logweir import catalog, session
from logweir.operators import skew, visits
from logweir.sources import tables
from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    plan,
    record,
    make_records_df,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def hot_gateway(monkeypatch):
    """Lower the skew threshold so only the busiest hosts in the edge-case tables are hot keys."""
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 100)


def test_hot_keys_are_ranked_by_frequency_and_capped(
    spark, awkward_dir, hot_gateway, monkeypatch
):
    df = tables.records(spark, awkward_dir)
    hot_hosts = {
        host for (host,), count in to_multiset(df.select("host")).items() if count > 100
    }
    assert set(skew.hot_keys(df, "host")) == hot_hosts > {"gateway.example"}
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    assert skew.hot_keys(df, "host") == ["gateway.example"]


def test_sampling_detects_key_with_one_third_of_rows(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    assert skew.hot_keys(spark.range(600_000).withColumn("key", key), "key") == [-1]


def test_hot_key_isolation_processes_each_row_once(spark, narrow_lanes, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    keys_df = spark.createDataFrame(
        ["a"] * 6 + ["b"] * 5 + [None] * 9 + ["c"], "string"
    )
    flagged_df = skew.transform_with_hot_key_isolation(
        keys_df, "value", lambda df, hot: df.withColumn("hot", F.lit(hot))
    )
    assert to_multiset(flagged_df) == {
        ("a", True): 6,
        ("b", False): 5,
        (None, False): 9,
        ("c", False): 1,
    }


@pytest.mark.parametrize(
    "name",
    [
        "host_sessions",
        "entry_exit_endpoints",
        "endpoint_transitions",
        "not_found_source_pages",
        "periodic_pollers",
        "repeated_downloads",
    ],
)
@pytest.mark.parametrize(
    ("lanes", "has_burst"),
    [("hot_gateway", False), ("narrow_lanes", False), ("narrow_lanes", True)],
)
def test_results_are_independent_of_hot_key_selection_and_partitioning(
    spark, request, monkeypatch, awkward_dir, name, lanes, has_burst
):
    request.getfixturevalue(lanes)
    monkeypatch.setattr(skew, "is_lopsided", lambda *_: has_burst)
    job = catalog.jobs()[name]
    with session.settings(spark, NO_COALESCE_CONF):
        assert assert_matches_sql(
            job(spark, awkward_dir), catalog.check_sql(job), awkward_dir
        )


@pytest.mark.parametrize(
    ("keys", "expected"), [(10, True), (200, False), (20_000, False)]
)
def test_detects_skew_only_when_key_has_large_share_of_rows(
    spark, hot_gateway, keys, expected
):
    assert skew.is_lopsided(spark.range(40_000), F.col("id") % keys) is expected


@pytest.mark.parametrize("pause", [10, 0], ids=["steady", "stuck clock"])
def test_hot_host_transitions_are_distributed_across_partitions(
    spark, hot_gateway, pause
):
    crawl_df = make_records_df(
        spark, [record(at(pause * page), f"/{page}") for page in range(3000)]
    )
    with session.settings(spark, NO_COALESCE_CONF):
        rows_per_partition = to_multiset(
            visits.steps(crawl_df).select(F.spark_partition_id())
        )
    assert rows_per_partition.total() == 2999
    assert max(rows_per_partition.values()) < 2999 / 4


@pytest.mark.parametrize("name", ["host_sessions", "periodic_pollers"])
def test_hot_rows_are_materialised_so_only_non_hot_rows_rescan_source(
    spark, awkward_dir, hot_gateway, name
):
    with session.settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan_text = plan(catalog.jobs()[name](spark, awkward_dir))
    assert "snapshot" in plan_text and plan_text.count("log_records.parquet") == 1
