"""Tests for publishing log files as framed messages and restoring their lines."""

import gzip
import shutil
from functools import reduce
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import DataFrame

from logweir import catalog, schemas, scratch, session
from logweir.operators import framing, split_framing
from logweir.plans.intake import load, publish, restore
from logweir.plans.quality.topic import find_offset_gaps
from logweir.sources.log_files import TextFiles
from logweir.sources.topics import FolderTopic
from logweir.streaming.runs import RunFolder
from tests.support import (
    line,
    make_message,
    query_rows,
    record,
    rows,
    sum_shuffle_metric,
)

END_MARKER_ROW = (0, b"Stop", b"Bye....")


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


def log_file(directory, text):
    (directory / "access.log").write_bytes(text.encode())
    return str(directory / "access.log")


def read_stored_messages(spark, topic):
    messages_df = topic.read(spark).select(
        "offset_no", "line_count", "msg_key", "msg_value"
    )
    return [row[1:] for row in rows(messages_df)]


@pytest.mark.parametrize(
    ("text", "size", "values"),
    [
        ("a\nb\nc\nd\ne\nf\ng", 3, [(3, "a || b || c"), (3, "d || e || f"), (1, "g")]),
        ("a\nb\nc\nd\n", 2, [(2, "a || b"), (2, "c || d")]),
        ("\t a \r\n\n\u00e9\u00a0\n", 3, [(3, "a ||  || \u00e9")]),
        ("a\na\n", 0, [(1, "a"), (1, "a")]),
    ],
)
def test_lines_are_stripped_and_packed_in_order(
    spark, tmp_path, topic, text, size, values
):
    publish.publish(spark, log_file(tmp_path, text), topic, size)
    data_rows = [(count, None, value.encode()) for count, value in values]
    assert read_stored_messages(spark, topic) == [*data_rows, END_MARKER_ROW]


def make_small_splits_conf(split_bytes):
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }


@pytest.mark.parametrize("size", [1, 7, 120, 1000, 10_000])
def test_line_order_is_preserved_across_splits_and_files(spark, tmp_path, size):
    logs = {"a": [f"a{i}" for i in range(5000)], "b": ["b0", "b1"], "c": ["c0"]}
    (tmp_path / "older").mkdir()
    (tmp_path / "a.log").write_text("\n".join(logs["a"]))
    (tmp_path / "b.log.gz").write_bytes(gzip.compress("\n".join(logs["b"]).encode()))
    (tmp_path / "older" / "c.log").write_text("c0\n")
    with session.settings(spark, make_small_splits_conf(2000)):
        frames, files = map(rows, TextFiles(str(tmp_path)).frames(spark, size))
    assert sorted((frame_no, lines) for _, frame_no, lines in frames) == sorted(
        (start // size, lines[start : start + size])
        for lines in logs.values()
        for start in range(0, len(lines), size)
    )
    id_name_pairs = {(file_id, lines[0][0]) for file_id, _, lines in frames}
    assert files == sorted(
        (file_id, len(logs[name])) for file_id, name in id_name_pairs
    )


def local_bytes_read(spark):
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
    return statistics.get("file").getLong("bytesRead")


def test_single_split_file_is_read_once(spark, tmp_path, topic):
    text = f"{line()}\n" * 20_000
    path = log_file(tmp_path, text)
    assert TextFiles(path).lines(spark).count() == 20_000
    bytes_before = local_bytes_read(spark)
    with session.settings(spark, make_small_splits_conf(len(text))):
        publish.publish(spark, path, topic)
    assert len(text) <= local_bytes_read(spark) - bytes_before < 1.5 * len(text)
    assert [count for count, *_ in read_stored_messages(spark, topic)] == [
        1000
    ] * 20 + [0]


def test_edge_case_lines_publish_identically_with_one_or_multiple_splits(
    spark, tmp_path
):
    # Synthetic lines: blank, duplicate, padded, and intentionally invalid UTF-8.
    content = b"\n a \r\na\ra\n\xff\n\n\t\nb || c\nlast\n\n"
    (tmp_path / "access.log").write_bytes(content)
    values = [(4, " || a || a || a"), (4, "\ufffd ||  ||  || b || c"), (2, "last || ")]
    for split_bytes in (len(content), len(content) - 1):
        topic = FolderTopic(str(tmp_path / f"topic{split_bytes}"))
        with session.settings(spark, make_small_splits_conf(split_bytes)):
            publish.publish(spark, str(tmp_path / "access.log"), topic, 4)
        assert read_stored_messages(spark, topic) == [
            *[(n, None, text.encode()) for n, text in values],
            END_MARKER_ROW,
        ]


def test_publish_leaves_no_snapshot_in_checkpoint_dir(spark, tmp_path, topic):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR_SETTING))
    snapshots_before = set(checkpoint_dir.glob("snapshot-*"))
    publish.publish(spark, log_file(tmp_path, "a\nb\n"), topic)
    assert set(checkpoint_dir.glob("snapshot-*")) == snapshots_before


def test_large_archive_is_published_in_batches_and_can_be_restored(
    spark, tmp_path, topic, run, monkeypatch
):
    monkeypatch.setattr(split_framing, "SPLITS_AT_ONCE", 3)
    log_dir = tmp_path / "logs"
    pattern = r"web(\d+)\.log$"
    log_dir.mkdir()
    for file_id in range(5):
        (log_dir / f"web{file_id}.log").write_bytes(
            b"a\rb || c\r\n\n d\n"[: 99 * file_id]
        )
    assert len(TextFiles(str(log_dir)).portions(spark)) == 2
    publish.publish(spark, str(log_dir / "web1.log"), topic, 2, file_id_pattern=pattern)
    restored_df = restore.round_trip(
        spark, str(log_dir), topic, run, 2, file_id_pattern=pattern
    )
    lines = [(0, 0, "a"), (0, 1, "b"), (0, 2, "c"), (1, 3, ""), (1, 4, "d")]
    assert rows(restored_df) == [
        (file_id, *row) for file_id in range(1, 5) for row in lines
    ]
    assert read_stored_messages(spark, topic).count(END_MARKER_ROW) == 6


def test_archive_resumes_only_with_its_own_checkpoint(spark, feed, run):
    for expected_count in (1, 2):
        feed.deliver(line())
        assert publish.archive(spark, feed.topic, run).count() == expected_count
    other_run = RunFolder(run.save_dir, "other")
    shutil.copytree(
        run.root, other_run.root, ignore=shutil.ignore_patterns("checkpoints")
    )
    with pytest.raises(ValueError, match="another job"):
        publish.archive(spark, feed.topic, other_run)


def test_files_without_unique_ids_are_rejected(spark, tmp_path, topic):
    with pytest.raises(ValueError, match="id of its own"):
        publish.publish(
            spark, log_file(tmp_path, "a"), topic, file_id_pattern=r"web(\d+)"
        )


def test_lines_are_shuffled_once_except_for_boundary_frames(spark):
    columns = "1L AS file_id", "id * 1000 AS byte_offset", "'x' AS line"
    lines_df = spark.range(20_000).selectExpr(*columns)
    frames_df = framing.frame_lines(lines_df, 10)
    assert rows(frames_df) == [(1, frame_no, ["x"] * 10) for frame_no in range(2000)]
    assert 20_000 < sum_shuffle_metric(frames_df, "shuffleRecordsWritten") < 20_200


@pytest.mark.parametrize("splits_at_once", [1000, 4])
def test_inconsistent_second_scan_raises_instead_of_losing_lines(
    spark, tmp_path, monkeypatch, splits_at_once
):
    monkeypatch.setattr(split_framing, "SPLITS_AT_ONCE", splits_at_once)
    path = log_file(tmp_path, "line\n" * 1000)
    with session.settings(spark, make_small_splits_conf(500)):
        batch_dfs = [
            batch.frames(spark, 10)[0] for batch in TextFiles(path).portions(spark)
        ]
    frames_df = reduce(DataFrame.unionByName, batch_dfs)
    with session.settings(spark, make_small_splits_conf(300)):
        with pytest.raises(PythonException, match="changed while"):
            frames_df.collect()


def test_empty_file_gets_end_marker(spark, tmp_path, topic):
    log_dir = tmp_path / "web logs"
    log_dir.mkdir()
    (log_dir / "empty.log").touch()
    (log_dir / "caf\u00e9 100%.log").write_text("a")
    publish.publish(spark, str(log_dir), topic)
    assert read_stored_messages(spark, topic) == [
        END_MARKER_ROW,
        (1, None, b"a"),
        END_MARKER_ROW,
    ]


def test_end_markers_are_sent_after_all_data(spark, tmp_path, topic):
    publish.publish(spark, log_file(tmp_path, "a\nb\n"), topic, 1)
    *data_rows, end_marker = rows(topic.read(spark).select("offset_no", "msg_time"))
    assert all(msg_time < end_marker[1] for _, msg_time in data_rows)


def test_second_publish_continues_from_last_offset(spark, tmp_path, topic):
    for text in ("a", "b"):
        publish.publish(spark, log_file(tmp_path, text), topic)
    assert read_stored_messages(spark, topic) == [
        (1, None, b"a"),
        END_MARKER_ROW,
        (1, None, b"b"),
        END_MARKER_ROW,
    ]
    assert find_offset_gaps(topic.read(spark)).isEmpty()


def test_missing_input_raises(spark, tmp_path, topic):
    for name in ("absent.log", "absent.parquet"):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            publish.publish(spark, str(tmp_path / name), topic)
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            load.load(spark, str(tmp_path / name), str(tmp_path / "table"))


def test_failed_delivery_raises(spark, tmp_path):
    path = log_file(tmp_path, "a")
    with pytest.raises(Py4JJavaError):
        publish.publish(spark, path, FolderTopic(f"{path}/below-a-file"))


@pytest.mark.parametrize(
    ("value", "delimiter", "pieces"),
    [
        (b" || a ||  || b || ", " || ", ["", "a", "", "b", ""]),
        (b"a||b ||c || || d", " || ", ["a||b ||c", "|| d"]),
        (b"", " || ", [""]),
        (None, " || ", []),
        # Synthetic bytes that are intentionally invalid UTF-8.
        (b"a\xff || \xe2\x82", " || ", ["a\ufffd", "\ufffd"]),
        (b"a || b\nc", "\n", ["a || b", "c"]),
        (b"a.*\\Eb", ".*\\E", ["a", "b"]),
    ],
)
def test_unpack_splits_on_literal_delimiter(spark, value, delimiter, pieces):
    lines_df = framing.unpack(
        spark.createDataFrame([make_message(value)], schemas.MESSAGES_SCHEMA), delimiter
    )
    assert rows(lines_df.select("piece_no", "line")) == list(enumerate(pieces))


def test_subscriber_receives_exactly_the_published_messages(spark, awkward_dir):
    received_df = publish.live_broker_round_trip(spark, awkward_dir).drop("topic")
    expected = query_rows(awkward_dir, catalog.check_sql(publish.publish_log_files))
    assert rows(received_df) == [
        (file_id, seq_no, *rest) for file_id, seq_no, _, *rest in expected
    ]


def test_load_strips_text_lines_without_splitting_them(spark, tmp_path):
    joined_line = f"{line(endpoint='/first')} || {line(endpoint='/second')}"
    path = log_file(tmp_path, f"\t{line()}\r\nnoise\n{joined_line}\n")
    loaded_df = load.load(spark, path, str(tmp_path / "table"))
    assert rows(loaded_df) == [record(), record(endpoint="/first")]
