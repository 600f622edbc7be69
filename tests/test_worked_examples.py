"""Tests for catalog jobs on small edge-case inputs with hand-computed expected results.

The traffic is synthetic, and the malformed lines are intentional.
"""

import pytest
from pyspark.sql import functions as F

from logweir import catalog
from logweir.functions import urls
from tests.support import at, line, make_message, record, rows, write_tables

SUN, MON = at().date(), at(days=1).date()
UNDATED_RECORD = record(log_time="2024-02-30 00:00:00")


@pytest.fixture
def job(spark, tmp_path):
    """Return a function that runs a job on landed records or other tables passed by keyword."""

    def run_job(name, records=(), **tables):
        data_dir = write_tables(tmp_path, log_records=records, **tables)
        return rows(catalog.jobs()[name](spark, data_dir))

    return run_job


def make_file_rows(*lines, file_id=1):
    """Build the log_lines rows for one file, in reverse offset order."""
    return [(file_id, 100 * index, text) for index, text in enumerate(lines)][::-1]


def test_endpoint_counts_use_stored_weekday_and_unique_ranks(job):
    requests = [record(endpoint=name) for name in ("/b", "/b", "/a", "/B", "")]
    assert job(
        "endpoint_counts_by_weekday", [*requests, record(day_of_week="sun")]
    ) == [
        ("Sun", "", 1, 2),
        ("Sun", "/B", 1, 3),
        ("Sun", "/a", 1, 4),
        ("Sun", "/b", 2, 1),
        ("sun", "/a", 1, 1),
    ]


def test_top_ten_breaks_ties_by_ascending_endpoint(job):
    requests = [record(endpoint=f"/{name}") for name in "abcdefghijzz"] + [
        record(at(days=1))
    ] * 5
    expected = [*[("Sun", f"/{name}", 1) for name in "abcdefghi"], ("Sun", "/z", 2)]
    assert job("top_endpoints_of_one_weekday", requests) == expected


def test_extract_preserves_duplicate_records(job):
    expected = [record(status=404)] * 2
    excluded = [record(status=None), record(status=404, day_of_week="SUN"), record()]
    assert job("extract_weekday_status_records", expected + excluded) == expected


def test_hour_profile_covers_all_weekday_hours_using_log_time(job):
    first_hour = [
        record(at(3599), "/b", 404, day_of_week="Fri"),
        record(at(0), "", None),
        UNDATED_RECORD,
    ]
    grid = job("weekday_hour_profile", [*first_hour, record(at(3600))])
    assert len(grid) == 168 and ("Fri", 0, 0, 0, None, None) in grid
    assert [row for row in grid if row[2]] == [
        ("Sun", 0, 2, 1, 0.5, ""),
        ("Sun", 1, 1, 0, 0, "/a"),
    ]


def test_parse_quality_counts_missing_fields_only_in_parsed_records(job):
    first_file = make_file_rows(
        f" {line()} ", "　", f"[{at()}]", line(size="-"), line(size=10**30)
    )
    assert job(
        "parse_quality_by_file",
        log_lines=first_file + make_file_rows("noise", file_id=2),
    ) == [
        (1, 5, 1, 4, 0.8, 1, 1, 1, 2),
        (2, 1, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_round_trip_detects_corrupted_frame_with_unchanged_line_count(job):
    lines = make_file_rows("a ||", "é", *[""] * 998, "b || c")
    assert job("framing_round_trip", log_lines=lines) == [
        (1, "newline", 2, 1001, 1001, 0, 6 + 999),
        (1, "pipes", 2, 1001, 1002, 2, 6 + 4 * 999),
    ]


def test_out_of_order_lines_use_running_max_time_per_file(job):
    first_file = make_file_rows(
        line(at(9)), line(at(9)), "noise", line(at(2)), line(at(8)), line(at(10))
    )
    result = job(
        "out_of_order_lines",
        log_lines=first_file + make_file_rows(line(at(0)), file_id=2),
    )
    assert result == [(1, 300, str(at(2)), 7), (1, 400, str(at(8)), 1)]


def test_delay_bucket_lower_bounds_are_inclusive(job):
    value = " || ".join(
        line(at(-delay)) for delay in (-1, 0, 59, 60, 3599, 3600, 86_399, 86_400)
    )
    assert job(
        "arrival_delay_profile", log_messages=[make_message(value, sent=at(0.9))]
    ) == [
        (SUN, "day", 2, 86_399),
        (SUN, "early", 1, -1),
        (SUN, "hour", 2, 3599),
        (SUN, "later", 1, 86_400),
        (SUN, "minute", 2, 59),
    ]


def test_path_prefixes_use_unnormalized_path(job):
    requests = [record(endpoint=name) for name in ("/a/b?c/d", "/a/b#e/", "/a", "a/b")]
    assert job(
        "path_prefix_rollup", [*requests, record(endpoint="//", status=404, size=None)]
    ) == [
        ("/", 0, 4, 3, 1, 30),
        ("//", 1, 1, 1, 1, 0),
        ("/a/", 1, 2, 1, 0, 20),
    ]


def test_route_average_size_ignores_nulls(job):
    requests = [
        record(endpoint="/maps/106/a-1.pdf?x=1", status=404, size=3),
        record(endpoint="/maps/7/b.tar.pdf", status=599, size=4),
        record(endpoint="/maps/7/b.tar.pdf", status=600, size=None),
        record(endpoint="/.hidden", status=None, size=None),
    ]
    assert job("route_template_stats", requests) == [
        ("/.hidden", 1, 1, 0, 0, None),
        ("/maps/{id}/*.pdf", 3, 2, 1, 1, 3.5),
    ]


def test_query_parameter_usage_counts_repeats_within_a_request(job):
    endpoints = ("/s?q=b&q=a=1&&Q", "/s?q=b&q=a=1#&q=b", "/s#?q=b")
    assert job(
        "query_parameter_usage", [record(endpoint=name) for name in endpoints]
    ) == [
        ("Q", 1, 1, 1, "", 1),
        ("q", 4, 2, 2, "a=1", 2),
    ]


def test_endpoint_movers_require_consecutive_weeks(job):
    prior_week = [record(at(-1), name) for name in ("/gone", "/gone", "/same", "/less")]
    later_weeks = [record(at(0), "/same"), record(at(0), ""), record(at(weeks=2))]
    assert job("weekly_endpoint_movers", prior_week + later_weeks) == [
        (SUN, "down", 1, "/gone", 0, 2, -2),
        (SUN, "down", 2, "/less", 0, 1, -1),
        (SUN, "up", 1, "", 1, 0, 1),
    ]


def test_cumulative_share_includes_current_row(job):
    sizes = [("/b", 2), ("/a", 2), ("", 1), ("", 3), ("/none", None)]
    requests = [record(endpoint=name, size=size) for name, size in sizes]
    assert job("endpoint_traffic_concentration", requests) == [
        ("", 2, 4, 1, 0.5),
        ("/a", 1, 2, 2, 0.75),
        ("/b", 1, 2, 3, 1),
        ("/none", 1, 0, 4, 1),
    ]


def test_byte_share_denominator_includes_known_hosts_outside_top_ten(job):
    requests = [record(host=name) for name in [*"abcdefghijklmnop", ""]]
    result = job(
        "top_hosts_by_bytes",
        [*requests, UNDATED_RECORD, record(at(days=1), host="z", size=None)],
    )
    top_ten = [
        (SUN, rank, name, 1, 10, 1 / 16) for rank, name in enumerate("abcdefghij", 1)
    ]
    assert result == [*top_ten, (MON, 1, "z", 1, 0, None)]


def test_moving_average_spans_seven_calendar_days(job):
    first_day = [
        record(status=404),
        record(status=500, size=None),
        record(host="", endpoint=""),
    ]
    later_days = [
        record(at(days=6), status=None),
        record(at(days=7), status=600),
        UNDATED_RECORD,
    ]
    assert job("daily_traffic_summary", first_day + later_days) == [
        (SUN, 3, 1, 1, 20, 1, 1, 3 / 7),
        (at(days=6).date(), 1, 1, 1, 10, 0, 0, 4 / 7),
        (at(days=7).date(), 1, 1, 1, 10, 0, 0, 2 / 7),
    ]


def test_null_cube_dimension_always_indicates_subtotal(job):
    requests = [
        record(status=None, http_method=""),
        record(status=99, host="", http_method=""),
    ]
    assert job("status_method_cube", requests) == [
        (day, method, status, 2, 20, 1)
        for day in ("Sun", None)
        for method in ("", None)
        for status in ("other", None)
    ]


def test_404_share_denominator_includes_endpoints_outside_top_ten(job):
    not_found = [record(endpoint=name, status=404) for name in "abcdefghijklmn"]
    not_found += [record(endpoint="", status=404, host="")] * 2
    other_rows = [
        ("Sun", rank, name, 1, 1, 1 / 16) for rank, name in enumerate("abcdefghi", 2)
    ]
    result = job("top_not_found_endpoints", [*not_found, record(at(days=1))])
    assert result == [("Sun", 1, "", 2, 0, 2 / 16), *other_rows]


def test_only_404s_after_last_success_count_as_failures(job):
    broken = [record(at(1)), record(at(5), status=304), record(at(7), status=301)]
    broken += [record(at(5), status=404), record(at(9), status=404, host="")]
    broken += [record(at(6), status=404)] * 2
    never_served = [record(at(9), "/never", 404)] * 3
    below_threshold = [record(at(0), "/two"), *[record(at(1), "/two", 404)] * 2]
    result = job("newly_broken_endpoints", broken + never_served + below_threshold)
    assert result == [("/a", at(5), at(6), at(9), 3, 1)]


def test_error_windows_merge_across_midnight_but_not_across_healthy_window(job):
    def make_window(start, error_count, ok_count):
        return [record(at(start), status=500)] * error_count + [
            record(at(start), host="fine")
        ] * ok_count

    requests = (
        make_window(-1, 5, 20)
        + make_window(299, 5, 0)
        + make_window(300, 5, 21)
        + make_window(600, 5, 0)
    )
    assert job("server_error_incidents", requests + make_window(900, 4, 0)) == [
        (at(-300), at(300), 30, 10, 1),
        (at(600), at(900), 5, 5, 1),
    ]


def test_scanner_requires_404s_on_ten_endpoints_and_half_of_requests(job):
    def make_scan(host, endpoint_count, other_count):
        not_found = [
            record(at(5), "x" * (n % endpoint_count), 404, host) for n in range(10)
        ]
        return not_found + [
            record(at(n), status=None, host=host) for n in range(other_count)
        ]

    requests = (
        make_scan("yes", 10, 10) + make_scan("few", 9, 0) + make_scan("diluted", 10, 11)
    )
    result = job("scanner_hosts", requests + make_scan("", 10, 0))
    assert result == [("yes", 20, 10, 10, 0.5, at(0), at(9))]


def test_returning_to_entry_page_is_not_a_bounce(job):
    round_trip = [record(at(0), "/a"), record(at(1), "/b"), record(at(1801), "/a")]
    bounce = [record(at(3602), "/a"), record(at(3603), "/a"), record(at(3604), "")]
    same_second = [record(at(9000), "/z"), record(at(9000), "/y")]
    assert job("entry_exit_endpoints", round_trip + bounce + same_second) == [
        ("/a", 2, 2, 1, 0.5),
        ("/y", 1, 0, 0, 0),
        ("/z", 0, 1, 0, None),
    ]


def test_session_is_active_in_its_last_second_and_across_midnight(job):
    spans = {"a": (-20, -10), "b": (-10, 10), "c": (11, 11)}
    requests = [
        record(at(second), host=host) for host, span in spans.items() for second in span
    ]
    assert job("peak_concurrent_sessions", requests) == [
        (at(-1).date(), 2, 2, at(-10)),
        (SUN, 2, 1, at(0)),
    ]


def test_retention_counts_host_returning_after_inactive_week(job):
    visits = {"a": (0, 6, 14), "b": (6,), "c": (7,), "": (0,)}
    requests = [
        record(at(days=day), host=host) for host, days in visits.items() for day in days
    ]
    assert job("weekly_host_retention", requests) == [
        (SUN, 0, 2, 2, 1),
        (SUN, 2, 1, 2, 0.5),
        (at(weeks=1).date(), 0, 1, 1, 1),
    ]


def test_transitions_skip_reloads_and_stop_at_session_boundary(job):
    views = [
        (0, "/b"),
        (0, "/a"),
        (1, "/b"),
        (2, ""),
        (1801, "/a"),
        (1802, "/c"),
        (3603, "/d"),
    ]
    assert job(
        "endpoint_transitions", [record(at(second), name) for second, name in views]
    ) == [
        ("/a", "/b", 1, 1, 0.5),
        ("/a", "/c", 1, 1, 0.5),
        ("/b", "/a", 1, 1, 1),
    ]


def test_funnel_steps_require_strictly_increasing_timestamps(job):
    pages = [
        "/search?q=1",
        "/library/a/",
        "/library/a/index.htm#top",
        "/library/a/b.pdf",
    ]
    seconds_by_host = {
        "all the way": (0, 1800, 3600, 5400),
        "same second": (0, 1, 1, 2),
        "wrong order": (5, 1, 2, 3),
        "new session": (86_399, 86_400, 88_201, 88_202),
    }
    requests = [
        record(at(second), page, host=host)
        for host, seconds in seconds_by_host.items()
        for second, page in zip(seconds, pages)
    ]
    assert job("visit_funnel", [*requests, record(endpoint="/search/more")]) == [
        (SUN, 1, 4, 0.8),
        (SUN, 2, 3, 0.75),
        (SUN, 3, 1, 1 / 3),
        (SUN, 4, 1, 1),
        (MON, 1, 0, 0),
        *[(MON, step, 0, None) for step in (2, 3, 4)],
    ]


@pytest.mark.parametrize(
    "name",
    [
        "compact_landed_table",
        "daily_traffic_summary",
        "endpoint_traffic_concentration",
        "host_sessions",
        "path_prefix_rollup",
        "status_method_cube",
        "stream_hourly_status_counts",
        "top_hosts_by_bytes",
    ],
)
def test_total_bytes_is_null_on_bigint_overflow(spark, tmp_path, name):
    sizes = (2**63 - 1, 10)
    data_dir = write_tables(
        tmp_path,
        log_records=[record(size=size) for size in sizes],
        log_messages=[make_message(" || ".join(line(size=size) for size in sizes))],
    )
    assert set(rows(catalog.jobs()[name](spark, data_dir).select("total_bytes"))) == {
        (None,)
    }


def test_url_functions_parse_endpoint_components(spark):
    expected = {
        "": ("", "", "", False),
        "/1/22//3.tar.gz?a=/b#c": (
            "/1/22//3.tar.gz",
            "a=/b",
            "/{id}/{id}//*.gz",
            False,
        ),
        "/a#b?c=1": ("/a", "", "/a", False),
        "/x.1/٣/7??": ("/x.1/٣/7", "?", "/x.1/٣/{id}", False),
        "/.hidden": ("/.hidden", "", "/.hidden", False),
        "/Logo.PNG?v=2.htm": ("/Logo.PNG", "v=2.htm", "/*.PNG", True),
    }
    url_functions = urls.path, urls.query_string, urls.route, urls.is_page_asset
    endpoints_df = spark.createDataFrame(list(expected), "string")
    result_df = endpoints_df.select(
        "value", *[func(F.col("value")) for func in url_functions]
    )
    assert {row[0]: row[1:] for row in rows(result_df)} == expected
