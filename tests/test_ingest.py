"""Tests for streaming ingestion: shutdown, restarts, crash recovery and idle timeouts."""

import gzip
import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from logweir.sources import landed
from logweir.sources.sharded_table import ShardedTable
from logweir.sources.topics import FolderTopic
from logweir.streaming.accounting import BatchCounts, ingest_with_ledger
from logweir.streaming.ingest import ingest
from logweir.streaming.live_sessions import track_sessions
from logweir.streaming.log_folder import ingest_folder
from logweir.streaming.quarantine import ingest_with_quarantine
from logweir.streaming.redelivery import ingest_without_resends
from logweir.streaming.runs import DRAIN, Drain, Follow, RunFolder
from tests.support import (
    at,
    get_file_mtimes,
    delete_last_commit,
    line,
    make_message,
    record,
    make_records_df,
    rows,
)

ALTERNATE_INGEST_MODES = [
    ingest_with_quarantine,
    ingest_with_ledger,
    ingest_without_resends,
]


def test_restart_ingests_only_new_messages(feed, run):
    feed.deliver(line(at(5)), "Bye....")
    assert rows(ingest(feed.messages(), run, DRAIN)) == [record(at(5))]
    feed.deliver(f"{line(at(5))} || {line(at(days=-400))}")
    expected = [record(at(days=-400)), record(at(5)), record(at(5))]
    assert rows(ingest(feed.messages(), run, DRAIN)) == expected
    mtimes_before = get_file_mtimes(run.records)
    assert rows(ingest(feed.messages(), run, DRAIN)) == expected
    assert get_file_mtimes(run.records) == mtimes_before


def test_crash_does_not_duplicate_rows_or_expose_uncommitted_files(spark, feed, run):
    feed.deliver(line())
    ingest(feed.messages(), run, DRAIN)
    part_file = next(Path(run.records).glob("part-*"))
    shutil.copy(part_file, part_file.with_name("part-never-committed.parquet"))
    delete_last_commit(run)
    assert rows(landed.read(spark, run.records)) == [record()]
    assert rows(ingest(feed.messages(), run, DRAIN)) == [record()]


def test_new_run_replays_topic_without_modifying_previous_run(feed, run):
    feed.deliver(line())
    ingest(feed.messages(), run, DRAIN)
    mtimes_before = get_file_mtimes(run.root)
    assert rows(ingest(feed.messages(), RunFolder(run.save_dir), DRAIN)) == [record()]
    assert get_file_mtimes(run.root) == mtimes_before


def test_run_supports_custom_file_system(feed, tmp_path):
    assert (
        RunFolder("/logs/", "a", "hdfs://namenode:9000/").root
        == "hdfs://namenode:9000/logs/a"
    )
    feed.deliver(line())
    run = RunFolder(str(tmp_path / "runs"), file_system="file:///")
    assert rows(ingest(feed.messages(), run, DRAIN)) == [record()]


def test_steady_input_does_not_trigger_idle_timeout(feed, run):
    def publish_slowly():
        for second in range(10):
            feed.deliver(line(at(second)))
            time.sleep(0.6)

    with ThreadPoolExecutor() as pool:
        pool.submit(publish_slowly)
        result_df = ingest(
            feed.messages(), run, Follow(interval_seconds=0.1, idle_seconds=3)
        )
    assert rows(result_df) == [record(at(second)) for second in range(10)]


def test_backlog_is_drained_regardless_of_idle_timeout(feed, run):
    for second in range(3):
        feed.deliver(line(at(second)))
    assert (
        ingest(
            feed.messages(), run, Follow(interval_seconds=0.5, idle_seconds=0)
        ).count()
        == 3
    )


def test_follow_stops_when_no_messages_arrive(feed, run):
    assert ingest(
        feed.messages(), run, Follow(interval_seconds=0.1, idle_seconds=0.5)
    ).isEmpty()


@pytest.mark.parametrize(
    "schedule", [DRAIN, Follow(interval_seconds=0.1, idle_seconds=1)]
)
def test_failed_stream_raises(feed, run, schedule):
    # Write a corrupt input file to make the query fail.
    Path(feed.topic.path, "corrupt.parquet").write_text("not Parquet at all")
    with pytest.raises(StreamingQueryException):
        ingest(feed.messages(), run, schedule)


def test_lines_are_ingested_or_quarantined_exactly_once_after_crash(
    spark, feed, run, monkeypatch
):
    feed.deliver(f"{line()} || \t || noise || {line('2024-02-30 00:00:00')}")
    feed.deliver_messages([make_message("Bye....", 1, b"Stop")])
    original_append = landed.BatchAppender.append

    def fail_on_quarantine_write(appender, *args):
        if appender.path != run.records:
            raise OSError("the disk is full")
        return original_append(appender, *args)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(landed.BatchAppender, "append", fail_on_quarantine_write)
        ingest_with_quarantine(feed.messages(), run, DRAIN)
    quarantine_df = ingest_with_quarantine(feed.messages(), run, DRAIN)
    assert rows(landed.read(spark, run.records)) == [record()]
    assert rows(quarantine_df.select("offset_no", "piece_no", "reason")) == [
        (0, 1, "blank"),
        (0, 2, "no_time"),
        (0, 3, "bad_time"),
        (1, 0, "end_marker"),
    ]


def test_ledger_reports_each_batch_and_counts_replayed_batch_once(spark, feed, run):
    batch_counts = []
    feed.deliver(f"{line()} || noise", None)
    feed.deliver_messages(
        [make_message(line(), 2), make_message("Bye....", 3, b"Stop")]
    )
    ingest_with_ledger(feed.messages(), run, DRAIN, on_batch=batch_counts.append)
    assert batch_counts == [BatchCounts(0, 2, 0, 2, 1), BatchCounts(1, 2, 1, 2, 1)]
    delete_last_commit(run)
    totals_df = ingest_with_ledger(feed.messages(), run, DRAIN)
    assert rows(totals_df) == [("access_log", 0, 4, 1, 4, 2, 3)]
    assert landed.read(spark, run.records).count() == 2


def test_deduplicates_redeliveries_across_batches_and_restarts(feed, run):
    two_line_payload = f"{line()} || {line()}"
    feed.deliver(*[two_line_payload] * 10)
    feed.deliver(two_line_payload, line())
    assert ingest_without_resends(feed.messages(), run, DRAIN).count() == 3
    delete_last_commit(run)
    feed.deliver_messages(
        [
            make_message(two_line_payload, 50, b"key", partition=7),
            make_message(line(), topic="other"),
        ]
    )
    assert ingest_without_resends(feed.messages(), run, DRAIN).count() == 4


def test_digest_reads_are_pruned_to_batch_dates(feed, run, monkeypatch):
    digests_read = []
    original_read = ShardedTable.read

    def read_spy(table, shards=None, like=None):
        digests_read.append(original_read(table, shards).count())
        return original_read(table, shards, like)

    monkeypatch.setattr(ShardedTable, "read", read_spy)
    invalid_time_payload = f"{line('2024-02-30 00:00:00')} || {line()}"
    feed.deliver(
        *[line(at(days=day)) for day in range(30)], invalid_time_payload, b"\xff"
    )
    feed.deliver(line(at(days=2)), line(at(days=40)))
    feed.deliver(invalid_time_payload)
    assert ingest_without_resends(feed.messages(), run, DRAIN).count() == 32
    assert digests_read == [0, 1, 2]


def test_crash_before_digest_write_does_not_duplicate_rows(feed, run, monkeypatch):
    feed.deliver(line(), line())
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ShardedTable, "add", None)
        ingest_without_resends(feed.messages(), run, DRAIN)
    feed.deliver(line())
    assert rows(ingest_without_resends(feed.messages(), run, DRAIN)) == [record()]


@pytest.mark.parametrize("land", ALTERNATE_INGEST_MODES)
def test_reads_each_message_once_without_state_store(feed, run, land):
    progress = []

    class ProgressRecordingDrain(Drain):
        def _wait(self, query):
            super()._wait(query)
            progress.extend(query.recentProgress)

    feed.deliver(line(), "noise", line())
    land(feed.messages(), run, ProgressRecordingDrain())
    assert [(batch.numInputRows, batch.stateOperators) for batch in progress] == [
        (3, [])
    ]


def test_jobs_sharing_a_run_each_consume_all_messages(feed, run):
    feed.deliver(line())
    ingest(feed.messages(), run, DRAIN)
    feed.deliver(line(at(1)))
    assert rows(track_sessions(feed.records(), run, DRAIN)) == [
        ("192.0.2.7", at(0), at(1), 2)
    ]
    assert rows(ingest(feed.messages(), run, DRAIN)) == [record(), record(at(1))]


@pytest.mark.parametrize("other", ALTERNATE_INGEST_MODES)
def test_run_cannot_resume_in_different_ingest_mode(feed, run, other):
    feed.deliver(line())
    ingest(feed.messages(), run, DRAIN)
    feed.deliver(line(at(1)))
    mtimes_before = get_file_mtimes(run.root)
    with pytest.raises(ValueError, match="belongs to the plain ingest"):
        other(feed.messages(), run, DRAIN)
    assert get_file_mtimes(run.root) == mtimes_before
    assert ingest(feed.messages(), run, DRAIN).count() == 2


def test_ingest_rejects_table_written_by_batch_job(spark, feed, run):
    make_records_df(spark, [record()]).write.parquet(run.records)
    with pytest.raises(ValueError, match="belongs to another job"):
        ingest(feed.messages(), run, DRAIN)


def test_ingest_folder_processes_each_file_exactly_once(spark, tmp_path, run):
    log_dir = tmp_path / "logs"
    (log_dir / "web2").mkdir(parents=True)
    (log_dir / "web1.log").write_text(f" {line()}\r\nnoise\n")
    assert rows(ingest_folder(spark, str(log_dir), run, DRAIN)) == [record()]
    backdated_file = log_dir / "web2" / "old.log.gz"
    backdated_file.write_bytes(gzip.compress(line(at(1)).encode()))
    os.utime(backdated_file, (0, 0))
    assert rows(ingest_folder(spark, str(log_dir), run, DRAIN)) == [
        record(),
        record(at(1)),
    ]


def test_folder_topic_accepts_single_file(spark, feed, run):
    feed.deliver(line())
    feed.deliver(line(at(1)))
    first_file = min(Path(feed.topic.path).iterdir())
    topic = FolderTopic(
        str(first_file.rename(first_file.with_name("march,april.parquet")))
    )
    assert rows(ingest(topic.subscribe(spark), run, DRAIN)) == [record()]
