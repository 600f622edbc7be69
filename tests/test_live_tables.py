"""Tests for incremental table updates across micro-batches, restarts and crashes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from logweir import catalog
from logweir.sources import sharded_table, tables
from logweir.sources.sharded_table import ShardedTable, read_current
from logweir.streaming.daily_counts import track_daily_counts
from logweir.streaming.live_sessions import track_sessions
from logweir.streaming.new_endpoints import track_new_endpoints
from logweir.streaming.runs import DRAIN
from logweir.streaming.time_windows import (
    track_error_rate_alerts,
    track_hourly_status_counts,
)
from logweir.streaming.weekday_reports import track_weekday_reports
from tests import awkward
from tests.support import (
    assert_matches_sql,
    at,
    get_file_mtimes,
    delete_last_commit,
    line,
    record,
    make_records_df,
    rows,
)


@pytest.mark.parametrize(
    ("name", "track", "needs_history"),
    [
        ("stream_weekday_reports", track_weekday_reports, False),
        ("stream_hourly_status_counts", track_hourly_status_counts, False),
        ("stream_error_rate_alerts", track_error_rate_alerts, False),
        ("stream_host_sessions", track_sessions, False),
        ("stream_upsert_daily_counts", track_daily_counts, True),
        ("stream_new_endpoints", track_new_endpoints, True),
    ],
)
def test_batching_and_crash_recovery_do_not_affect_results(
    spark, awkward_dir, feed, run, monkeypatch, name, track, needs_history
):
    monkeypatch.setattr(sharded_table, "LAYERS_PER_FOLD", 3)
    history_args = [tables.records(spark, awkward_dir)] if needs_history else []
    messages = awkward.messages(awkward.lines())
    feed.deliver("no record in this batch")
    feed.deliver_messages(messages[0::3])
    feed.deliver_messages(messages[1::3])
    track(feed.records(), *history_args, run, DRAIN)
    delete_last_commit(run)
    feed.deliver_messages(messages[2::3])
    result_df = track(feed.records(), *history_args, run, DRAIN)
    assert_matches_sql(result_df, catalog.check_sql(catalog.jobs()[name]), awkward_dir)


def test_updated_endpoint_can_replace_unchanged_top_endpoint(spark, feed, run):
    feed.deliver(
        line(endpoint="/b"), line(endpoint="/b"), line(endpoint="/a", status=404)
    )
    assert rows(track_weekday_reports(feed.records(), run, DRAIN)) == [
        ("Sun", 3, "/b", 2, 1)
    ]
    feed.deliver(line(endpoint="/a"))
    track_weekday_reports(feed.records(), run, DRAIN)
    assert rows(read_current(spark, run.path("weekday_reports"))) == [
        ("Sun", 4, "/a", 2, 1)
    ]


def test_alert_is_retracted_when_late_records_lower_error_rate(feed, run):
    feed.deliver(*[line(status=503)] * 5, *[line()] * 15)
    assert track_error_rate_alerts(feed.records(), run, DRAIN).count() == 2
    feed.deliver(line())
    assert track_error_rate_alerts(feed.records(), run, DRAIN).isEmpty()


def test_late_record_merges_sessions_even_if_one_spans_days(feed, run):
    poll_times = [at(3600 + 1800 * i) for i in range(200)]
    feed.deliver(line(at(0)), *map(line, poll_times))
    assert track_sessions(feed.records(), run, DRAIN).count() == 2
    feed.deliver(line(at(1800)))
    sessions_df = track_sessions(feed.records(), run, DRAIN)
    assert rows(sessions_df) == [("192.0.2.7", at(0), poll_times[-1], 202)]


def test_clock_reset_does_not_rewrite_existing_sessions(feed, run):
    feed.deliver(*[line(at(days=day)) for day in range(3)])
    files_before = set(track_sessions(feed.records(), run, DRAIN).inputFiles())
    feed.deliver(line("1969-12-31 23:59:59"))
    feed.deliver(line("1970-01-01 00:00:01"))
    sessions_df = track_sessions(feed.records(), run, DRAIN)
    assert files_before < set(sessions_df.inputFiles())
    assert rows(sessions_df.select("requests")) == [(1,), (1,), (1,), (2,)]


def test_endpoint_stays_new_when_history_grows_between_restarts(spark, feed, run):
    for history in ([record()], [record(), record(endpoint="/new")]):
        feed.deliver(line(), line(endpoint="/new"))
        result_df = track_new_endpoints(
            feed.records(), make_records_df(spark, history), run, DRAIN
        )
    assert rows(result_df) == [("/new", at(0), 2, 0)]


@pytest.mark.parametrize(
    ("track", "needs_history", "rows_written"),
    [
        (track_daily_counts, True, 1),
        (track_new_endpoints, True, 1),
        (track_sessions, False, 2),
    ],
)
def test_single_record_update_to_large_table_writes_only_changed_rows(
    spark, feed, run, track, needs_history, rows_written
):
    history_args = [make_records_df(spark, [record()])] if needs_history else []
    feed.deliver(
        " || ".join(line(endpoint=f"/{n}", host=f"{n}.example") for n in range(5000))
    )
    before_df = track(feed.records(), *history_args, run, DRAIN)
    files_before = set(Path(run.root).rglob("*.parquet"))
    feed.deliver(line(at(9), "/7", host="7.example"))
    after_df = track(feed.records(), *history_args, run, DRAIN)
    new_files = set(Path(run.root).rglob("*.parquet")) - files_before
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == rows_written
    assert after_df.count() == before_df.count() >= 5000
    assert rows(after_df.subtract(before_df).select("requests")) == [(2,)]


def test_single_record_lookup_reads_one_bucket_of_known_endpoints(
    spark, feed, run, narrow_lanes, monkeypatch
):
    read_calls, read = [], ShardedTable.read
    monkeypatch.setattr(
        ShardedTable, "read", lambda *args: read_calls.append(args) or read(*args)
    )
    history_df = make_records_df(spark, [record(endpoint=f"/{n}") for n in range(30)])
    feed.deliver(line(endpoint="/7"))
    assert track_new_endpoints(feed.records(), history_df, run, DRAIN).isEmpty()
    known_endpoints, buckets, _ = read_calls[0]
    assert len(buckets) == 1 and len(known_endpoints.shards()) > 5


def make_counts_table(spark, path):
    return ShardedTable(
        spark, str(path), "id bigint, n bigint", F.col("id") % 2, {"n": "sum"}
    )


def counts(spark, id_range, n=1):
    return spark.range(*id_range, numPartitions=1).withColumn(
        "n", F.lit(n).cast("bigint")
    )


def test_compaction_reduces_layer_count_and_preserves_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharded_table, "LAYERS_PER_FOLD", 2)
    table = make_counts_table(spark, tmp_path)
    table.replace(0, counts(spark, (0, 3)))
    table.add(1, counts(spark, (0, 1), n=-1))
    for batch_id in (2, 3, 4, 5, 5):
        table.add(batch_id, counts(spark, (2, 4)))
    assert [layer.tier for layer in table.commit.layers] == [None, 2, 0]
    assert rows(read_current(spark, str(tmp_path))) == [(1, 1), (2, 5), (3, 4)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = make_counts_table(spark, tmp_path)
    table.replace(0, counts(spark, (0, 2)))
    with pytest.raises(ArithmeticException):
        table.add(1, spark.range(10).selectExpr("id", "1 div (id - 9) AS n"))
    assert rows(read_current(spark, str(tmp_path))) == [(0, 1), (1, 1)]
    assert not make_counts_table(spark, tmp_path).has_applied(1)


def test_lost_checkpoint_raises_instead_of_skipping_batches(spark, tmp_path):
    make_counts_table(spark, tmp_path).add(5, counts(spark, (0, 2)))
    with pytest.raises(RuntimeError, match="ahead of"):
        make_counts_table(spark, tmp_path).add(0, counts(spark, (0, 2)))


def test_writer_deletes_only_its_own_superseded_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharded_table, "RETAINED_COMMITS", 1)
    make_counts_table(spark, tmp_path).replace(0, counts(spark, (0, 2)))
    previous_run_mtimes = get_file_mtimes(tmp_path)
    table = make_counts_table(spark, tmp_path)
    for batch_id in (4, 6, 8):
        table.replace(batch_id, counts(spark, (batch_id, batch_id + 1)))
    assert rows(table.read()) == [(8, 1)]
    assert previous_run_mtimes.items() <= get_file_mtimes(tmp_path).items()
    retained_ids = [
        spark.read.parquet(str(path)).first().id
        for path in Path(tmp_path).rglob("*.parquet")
    ]
    assert sorted(retained_ids) == [0, 1, 6, 8]
