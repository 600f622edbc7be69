"""Tests for physical plan properties that cannot be verified from query results alone."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from logweir.functions import clock
from logweir.operators import framing, visits
from logweir.plans.models import segments
from logweir.plans.reports import detail, weekday
from logweir.plans.traffic import volume
from logweir.plans.visits import sessions
from logweir.sources import tables
from logweir.streaming import time_windows
from tests import awkward
from tests.support import to_multiset, plan


@pytest.fixture
def records(spark, awkward_dir):
    return tables.records(spark, awkward_dir)


@pytest.fixture
def unpacked(spark, awkward_dir):
    return framing.unpack_records(tables.messages(spark, awkward_dir))


def test_top_endpoints_use_single_scan_with_column_pruning(records):
    physical_plan = plan(weekday.get_top_endpoints(records))
    assert physical_plan.count("FileScan") == 1
    assert "ReadSchema: struct<endpoint:string,day_of_week:string>" in physical_plan
    assert "row_number(), 1, Partial" in physical_plan


def test_all_standard_reports_share_one_scan(records):
    physical_plan = plan(weekday.summarize_by_weekday(records))
    assert physical_plan.count("FileScan") == 1
    assert (
        "ReadSchema: struct<endpoint:string,status:int,day_of_week:string>"
        in physical_plan
    )


def test_filters_are_pushed_down(records):
    assert "EqualTo(status,404)" in plan(weekday.count_status_responses(records))
    assert "EqualTo(day_of_week,Sun)" in plan(
        detail.filter_by_weekday_and_status(records)
    )


@pytest.mark.parametrize("other_years", [[], [1970], range(1900, 2000)])
def test_date_filter_is_pushed_down(records, other_years):
    dates = [
        "2024-02-29",
        "2024-03-02",
        "2024-03-26",
        *[f"{year}-01-01" for year in other_years],
    ]
    filtered_df = records.filter(clock.starts_with_any_date(F.col("log_time"), dates))
    assert "GreaterThanOrEqual(log_time," in plan(filtered_df)
    expected = [row for row in awkward.records() if row[1].startswith(tuple(dates))]
    assert to_multiset(filtered_df) == Counter(expected)


def test_parsing_avoids_shuffles_and_python_udfs(unpacked):
    physical_plan = plan(unpacked)
    assert "Exchange" not in physical_plan and "Python" not in physical_plan


@pytest.mark.parametrize(
    "consumer",
    [
        lambda df: df.filter(F.col("status") == 404),
        visits.page_requests,
        time_windows.hourly_status_counts,
        time_windows.error_rate_alerts,
    ],
)
def test_downstream_filters_do_not_reparse_lines(unpacked, consumer):
    assert plan(consumer(unpacked)).count("RLIKE") == 1


@pytest.mark.parametrize("analysis", [visits.steps, sessions.sessions])
def test_non_skewed_hosts_are_shuffled_once(records, analysis):
    assert plan(analysis(records)).count("Exchange") == 1


@pytest.mark.parametrize(
    "analysis",
    [sessions.entries_and_exits, volume.daily_summary, segments.host_profiles],
)
def test_aggregations_avoid_sort_aggregate_and_expand(records, analysis):
    physical_plan = plan(analysis(records))
    assert "SortAggregate" not in physical_plan and "Expand" not in physical_plan
