"""Tests for reading landed tables in place with the current and legacy schemas."""

import pytest

from logweir import catalog
from logweir.plans.reports.runs import report_on_runs
from logweir.streaming.ingest import ingest
from logweir.streaming.live_sessions import track_sessions
from logweir.streaming.runs import DRAIN, RunFolder
from tests.support import (
    SUNDAY,
    at,
    get_file_mtimes,
    line,
    record,
    make_records_df,
    rows,
)

LEGACY_SCHEMA = (
    "host string, timestamp string, method string, endpoint string, protocol string, "
    "status int, content_size int, day_of_week string"
)


@pytest.mark.parametrize("name", ["daily_traffic_summary", "compact_landed_table"])
def test_jobs_read_legacy_schema_in_place(spark, run, name):
    spark.createDataFrame([record()], LEGACY_SCHEMA).write.parquet(run.records)
    result_df = catalog.jobs()[name](spark, run.root).select("log_date", "total_bytes")
    assert rows(result_df) == [(SUNDAY.date(), 10)]


def test_report_covers_all_runs_with_landed_tables_without_modifying_them(
    spark, feed, run
):
    feed.deliver(line(), line(at(5), status=404))
    ingest(feed.messages(), RunFolder(run.save_dir, "new"), DRAIN)
    track_sessions(feed.records(), RunFolder(run.save_dir, "tracker"), DRAIN)
    legacy_df = spark.createDataFrame(
        [record(size=None), record(log_time="x")], LEGACY_SCHEMA
    )
    legacy_df.write.parquet(f"{run.save_dir}/old/parquet")
    mtimes_before = get_file_mtimes(run.save_dir)
    assert rows(report_on_runs(spark, run.save_dir)) == [
        ("new", SUNDAY.date(), "GET", 2, 1, 20, str(at(5))),
        ("old", SUNDAY.date(), "GET", 1, 0, 0, str(at(0))),
        ("old", None, "GET", 1, 0, 10, "x"),
    ]
    assert get_file_mtimes(run.save_dir) == mtimes_before


@pytest.mark.parametrize(
    "columns",
    [
        LEGACY_SCHEMA.replace("timestamp", "moment"),
        LEGACY_SCHEMA.replace("status int", "status string"),
    ],
    ids=["unknown name", "wrong type"],
)
def test_unrecognized_schema_raises(spark, run, columns):
    spark.createDataFrame([record()], columns).write.parquet(run.records)
    with pytest.raises(ValueError, match="not a landed table"):
        report_on_runs(spark, run.save_dir)


def test_table_with_mixed_schemas_raises(spark, run):
    current_df = make_records_df(spark, [record()])
    for df in (current_df, current_df.withColumnRenamed("log_time", "timestamp")):
        df.write.mode("append").parquet(run.records)
    with pytest.raises(ValueError, match="mixes"):
        report_on_runs(spark, run.save_dir)


def test_directory_without_runs_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        report_on_runs(spark, str(tmp_path))
