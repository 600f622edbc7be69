"""Tests for the standard reports and their CSV output."""

import csv
import logging
from pathlib import Path

from logweir.plans.reports import weekday
from logweir.sources import landed
from tests.support import at, record, make_records_df, rows


def read_csv(directory, filename):
    with Path(directory, filename).open(encoding="utf-8", newline="") as file:
        return list(csv.reader(file))


def test_top_endpoints_aggregate_across_weeks_and_break_ties_by_endpoint(spark):
    sundays = [
        record(at(weeks=week), endpoint) for week in (0, 1) for endpoint in ("/b", "/a")
    ]
    mondays = [record(at(days=1), endpoint) for endpoint in ("", "", "/a")]
    records_df = make_records_df(spark, [*sundays, *mondays, record(day_of_week="sun")])
    assert rows(weekday.get_top_endpoints(records_df)) == [
        (1, "Sun", "/a", 2),
        (2, "Mon", "", 2),
    ]


def test_status_counts_omit_weekdays_without_matching_status(spark):
    records_df = make_records_df(
        spark, [record(status=404), record(at(days=1)), record(status=None)]
    )
    assert rows(weekday.count_status_responses(records_df)) == [("Sun", 1)]
    assert rows(weekday.count_status_responses(records_df, 200)) == [("Mon", 1)]


def test_csv_preserves_special_characters_and_sorts_sunday_first(
    spark, tmp_path, caplog
):
    endpoints = [
        "",
        "/a,b",
        '/"quoted"\\',
        "/\u00e9\U0001f600",
        " /padded\t",
        "/two\nlines",
        "#x",
    ]
    records = [
        record(at(days=day), endpoint, 404) for day, endpoint in enumerate(endpoints)
    ]
    with caplog.at_level(logging.INFO, "logweir"):
        weekday.save_reports(make_records_df(spark, records[::-1]), str(tmp_path))
    assert "7 rows" in caplog.text
    assert read_csv(tmp_path, weekday.TOP_ENDPOINT_CSV) == [
        ["day_of_week", "endpoint", "count"],
        *[[row[-1], endpoint, "1"] for row, endpoint in zip(records, endpoints)],
    ]
    assert read_csv(tmp_path, weekday.NOT_FOUND_CSV) == [
        ["day_of_week", "count"],
        *[[row[-1], "1"] for row in records],
    ]


def test_empty_input_overwrites_existing_reports_and_preserves_other_files(
    spark, tmp_path
):
    (tmp_path / "table").mkdir()
    (tmp_path / "notes.txt").write_text("mine")
    weekday.save_reports(make_records_df(spark, [record(status=404)]), str(tmp_path))
    reports_df = weekday.save_reports(
        landed.read(spark, str(tmp_path / "table")), str(tmp_path)
    )
    assert rows(reports_df) == [("row_count", "all", None, 0)]
    assert read_csv(tmp_path, weekday.TOP_ENDPOINT_CSV) == [
        ["day_of_week", "endpoint", "count"]
    ]
    assert read_csv(tmp_path, weekday.NOT_FOUND_CSV) == [["day_of_week", "count"]]
    assert (tmp_path / "notes.txt").read_text() == "mine"
