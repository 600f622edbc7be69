"""Tests that peak request rates shuffle the log once and keep task sizes bounded under skew."""

import pytest
from pyspark.sql import functions as F

from logweir import catalog
from logweir.operators import skew
from logweir.plans.security import rate_limits
from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    plan,
    record,
    make_records_df,
    rows,
    sum_shuffle_metric,
)

HOST = "192.0.2.7"


def test_unskewed_requests_are_shuffled_and_sorted_once(spark):
    rates_df = rate_limits.compute_peak_rates(
        make_records_df(spark, [record(at(n)) for n in range(500)])
    )
    assert rows(rates_df) == [(HOST, 500, 60, at(59), 0)]
    # The second shuffle and sort process only the host's single aggregated row.
    assert sum_shuffle_metric(rates_df, "shuffleRecordsWritten") == 500 + 1
    assert plan(rates_df).count("Sort [") == 2


def test_hot_key_is_aggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 100)
    records = [record(at(-1))] * 3000 + [record(at(58)), record(at(59))]
    rates_df = rate_limits.compute_peak_rates(
        make_records_df(spark, records).coalesce(4)
    )
    assert rows(rates_df) == [(HOST, 3002, 3001, at(58), 3001)]
    assert sum_shuffle_metric(rates_df, "shuffleRecordsWritten") < 20


@pytest.mark.parametrize(("hosts", "copies"), [(2000, 1), (6000, 1), (2000, 4)])
def test_task_size_is_bounded_as_hosts_and_duplicates_grow(
    spark, monkeypatch, hosts, copies
):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 100)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200)
    df = make_records_df(
        spark, [record(host=f"h{n}.example") for n in range(hosts)] * copies
    )
    task_sizes = to_multiset(
        rate_limits._partition_by_host_and_day(df).select(F.spark_partition_id())
    )
    assert task_sizes.total() == hosts * copies
    assert max(task_sizes.values()) < 2 * skew.ROWS_PER_TASK


@pytest.mark.parametrize(
    "rows_per_lane", [2, skew.ROWS_PER_LANE], ids=["hot", "ordinary"]
)
def test_counts_duplicates_and_ignores_rows_missing_host_or_time(
    spark, monkeypatch, rows_per_lane
):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", rows_per_lane)
    # Synthetic records, most of them intentionally malformed.
    missing_host = [record(host=host) for host in (None, "")]
    invalid_time = [record(log_time=text) for text in (None, "", "2024-01-07 25:00:00")]
    df = make_records_df(
        spark, [*missing_host, *invalid_time, record(at(5)), record(at(65))] * 3
    )
    assert rows(rate_limits.compute_peak_rates(df, limit=2)) == [(HOST, 6, 3, at(5), 6)]
    assert rate_limits.compute_peak_rates(make_records_df(spark, [])).isEmpty()


@pytest.mark.parametrize("max_hot_keys", [1, skew.MAX_HOT_KEYS])
def test_rates_are_independent_of_hot_key_selection(
    spark, monkeypatch, awkward_dir, narrow_lanes, max_hot_keys
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", max_hot_keys)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200)
    job = rate_limits.host_peak_request_rate
    assert assert_matches_sql(
        job(spark, awkward_dir), catalog.check_sql(job), awkward_dir
    )
