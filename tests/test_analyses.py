"""Tests for the analyses, using synthetic traffic small enough to verify by hand."""

from datetime import datetime

import pytest

from logweir import schemas
from logweir.plans.health import availability, dead_links, outages, spikes
from logweir.plans.quality import audit, topic
from logweir.plans.security import rate_limits
from logweir.plans.traffic import repeats, volume
from logweir.plans.visits import sessions
from tests.support import SUNDAY, at, make_message, record, make_records_df, rows

HOST = "192.0.2.7"


def test_session_ends_only_when_gap_exceeds_30_minutes(spark):
    requests = [record(at(0)), record(at(1800), "/b", 404, size=None), record(at(3601))]
    assert rows(sessions.sessions(make_records_df(spark, requests))) == [
        (HOST, 1, at(0), at(1800), 2, 2, 1, 10),
        (HOST, 2, at(3601), at(3601), 1, 1, 0, 10),
    ]


def test_peak_rate_window_can_span_midnight(spark):
    requests = [record(at(second)) for second in (-31, -30, 0, 29, 29)]
    result_df = rate_limits.compute_peak_rates(
        make_records_df(spark, requests), limit=3
    )
    assert rows(result_df) == [(HOST, 5, 4, at(29), 2)]


def test_404_is_attributed_to_page_with_earlier_timestamp(spark):
    pages = [record(at(0), "/z"), record(at(0), "/y"), record(at(9), "/same-second")]
    not_found = [record(at(9), "/gone", 404), record(at(1810), "/too-late", 404)]
    result_df = dead_links.count_not_found_by_source_page(
        make_records_df(spark, pages + not_found)
    )
    assert rows(result_df) == [("/y", "/gone", 1, 1)]


def test_traffic_gap_can_span_multiple_days(spark):
    requests = [record(at(0)), record(at(600)), record(at(600, days=3))]
    result_df = outages.find_traffic_gaps(make_records_df(spark, requests))
    assert rows(result_df) == [(at(600), at(600, days=3), 3 * 86_400)]


@pytest.mark.parametrize("smallest", [-100, 0, 10**6, 2**62])
def test_size_percentiles_are_exact_at_any_magnitude(spark, smallest):
    responses = [record(size=smallest + step) for step in range(1, 201)]
    (actual,) = rows(volume.compute_size_percentiles(make_records_df(spark, responses)))
    assert actual == (
        "Sun",
        "2xx",
        200,
        *[smallest + rank for rank in (1, 100, 180, 198, 200)],
    )


def test_error_budget_excludes_errors_outside_rolling_window(spark):
    error_day = [record(status=503)] + [record()] * 4
    healthy_days = [
        record(at(days=day), status=404) for day in (1, 2) for _ in range(15)
    ]
    result_df = availability.compute_error_budget(
        make_records_df(spark, error_day + healthy_days), 0.9, days=2
    )
    assert [row[1:] for row in rows(result_df)] == [
        pytest.approx((5, 1, 0.8, 2, 2)),
        pytest.approx((15, 0, 1, 0, 0.5)),
        pytest.approx((15, 0, 1, 0, 0)),
    ]


def run_spike_scenario(spark, requests):
    """Return spike causes against a baseline of 100 gateway requests at 01:00 on three Sundays."""
    baseline = [
        record(at(weeks=week, hours=1), "/", host="gateway") for week in range(3)
    ] * 100
    causes_df = spikes.find_spike_causes(make_records_df(spark, baseline + requests))
    return rows(causes_df.select("hour_start", "top_host", "top_endpoint", "cause"))


@pytest.mark.parametrize(
    "stray", [[], [record(datetime(1970, 1, 4, 1))]], ids=["", "reset clock"]
)
def test_spikes_are_attributed_to_keys_exceeding_their_own_baseline(spark, stray):
    broad_spike = [
        record(at(hours=1), f"/{n}", host=f"{n}.example") for n in range(150)
    ]
    host_spike = [record(at(hours=2), f"/{n}") for n in range(10)]
    endpoint_spike = [
        record(at(hours=3), "/news", host=f"{n}.example") for n in range(10)
    ]
    assert run_spike_scenario(
        spark, broad_spike + host_spike + endpoint_spike + stray
    ) == [
        (at(hours=1), "0.example", "/0", "broad"),
        (at(hours=2), HOST, "/0", "one_host"),
        (at(hours=3), "0.example", "/news", "one_endpoint"),
    ]


def test_spikes_are_not_attributed_to_unknown_host_or_endpoint(spark):
    unknown = [record(at(hours=1), "", host="")] * 50
    assert run_spike_scenario(spark, unknown) == [(at(hours=1), None, None, "broad")]


def test_polling_detection_tolerates_jitter_and_missed_poll_but_ignores_bursts(spark):
    polls = [record(at(300 * i + i % 3), "/health") for i in range(12) if i != 5]
    burst = [record(at(second), "/burst") for second in range(60)]
    result_df = repeats.detect_polling_hosts(make_records_df(spark, polls * 2 + burst))
    assert rows(result_df) == [(HOST, "/health", 300, 10, 0.9)]


@pytest.mark.parametrize("jitter", [0, 1])
def test_detects_fast_pollers_with_correct_periods(spark, jitter):
    periods = (10, 15, 30, 90)
    polls = [
        record(at(period * i + jitter * (i % 2)), f"/{period}")
        for period in periods
        for i in range(12)
    ]
    result_df = repeats.detect_polling_hosts(make_records_df(spark, polls))
    assert rows(result_df) == [
        (HOST, f"/{period}", period, 11, 1) for period in periods
    ]


def test_repeat_download_requires_same_host_and_size_within_one_hour(spark):
    matching = [record(at(second)) for second in (0, 0, 3600, 7201)]
    non_matching = [record(size=11), record(host="other.example"), record(status=304)]
    result_df = repeats.count_repeat_downloads(
        make_records_df(spark, matching + non_matching)
    )
    assert rows(result_df) == [("/a", 6, 2, 20)]


def test_audit_counts_every_quality_issue_per_record(spark):
    valid = [record(), record(status=304, size=None)]
    invalid = [
        record(host="", status=None, day_of_week="Mon"),
        record(endpoint="", size=None),
    ]
    result_df = audit.count_quality_issues(
        make_records_df(spark, [*valid, *invalid, record(log_time="")])
    )
    assert rows(result_df) == [
        (SUNDAY.date(), 4, 1, 1, 1, 1, 0, 1, 0.5),
        (None, 1, *[0] * 7),
    ]


def test_partition_load_is_relative_to_topic_average(spark):
    messages = [
        make_message("abc"),
        make_message(None, 1),
        make_message("a", partition=1),
    ]
    result_df = topic.compute_partition_load(
        spark.createDataFrame(messages, schemas.MESSAGES_SCHEMA)
    )
    assert rows(result_df.drop("topic")) == [(0, 2, 3, 3, 1.5), (1, 1, 1, 1, 0.5)]
