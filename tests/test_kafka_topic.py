"""Tests for the Kafka adapter, using a fake data source with the connector's schema and options.

No broker is required: the fake stores messages in files and records the options it receives.
"""

import json
import pickle
import time
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from logweir import schemas, session
from logweir.plans.intake import publish, restore
from logweir.sources import topics
from logweir.streaming.ingest import ingest
from logweir.streaming.runs import Follow
from tests.support import line, record, rows, write_tables


def make_fake_connector(storage_dir: Path):
    def load_messages():
        files = sorted(storage_dir.glob("*.sent"))
        sent = [row for path in files for row in pickle.loads(path.read_bytes())]
        return [
            (key, value, "logs", 0, offset, datetime(2024, 1, 7), 0, headers)
            for offset, (key, value, headers) in enumerate(sent)
        ]

    class Writer(DataSourceWriter):
        def write(self, iterator):
            sent = [
                (row.key, row.value, list(map(tuple, row.headers))) for row in iterator
            ]
            (storage_dir / f"{time.time_ns()}.sent").write_bytes(pickle.dumps(sent))
            return WriterCommitMessage()

    class Reader(DataSourceReader):
        def read(self, partition):
            return iter(load_messages())

    class StreamReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            messages = load_messages()
            return iter(messages[start["offset"] :]), {"offset": len(messages)}

        def readBetweenOffsets(self, start, end):
            return iter(load_messages()[start["offset"] : end["offset"]])

    class StandIn(DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int, "
                "headers array<struct<key string, value binary>>"
            )

        def noting(self, operation, result):
            (storage_dir / f"{operation}.json").write_text(
                json.dumps(dict(self.options))
            )
            return result

        def writer(self, schema, overwrite):
            return self.noting("write", Writer())

        def reader(self, schema):
            return self.noting("read", Reader())

        def simpleStreamReader(self, schema):
            return self.noting("subscribe", StreamReader())

    return StandIn


@pytest.fixture
def topic(spark, tmp_path, monkeypatch):
    """Return a topic containing three published lines, batched up to two per message."""
    spark.dataSource.register(make_fake_connector(tmp_path))
    monkeypatch.setattr(topics, "KAFKA_FORMAT", "StandIn")
    topic = topics.KafkaTopic(
        "logs", "broker.example:9092", "reports", {"minPartitions": "64"}
    )
    (tmp_path / "access.log").write_text("\n".join([line()] * 3))
    publish.publish(spark, str(tmp_path / "access.log"), topic, lines_per_message=2)
    return topic


def options(storage_dir, operation):
    return json.loads((storage_dir / f"{operation}.json").read_text())


def test_publish_includes_source_metadata_and_ends_with_stop_marker(
    spark, tmp_path, topic
):
    messages_df = topic.read(spark).select(
        "message_no", "line_count", "msg_key", "offset_no"
    )
    assert [row[:3] for row in rows(messages_df)] == [
        (0, 2, None),
        (1, 1, None),
        (2, 0, b"Stop"),
    ]
    assert rows(messages_df)[-1][-1] == 2
    assert options(tmp_path, "write") == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.acks": "all",
        "topic": "logs",
        "minpartitions": "64",
    }


def test_subscribe_starts_at_earliest_offset(spark, tmp_path, topic, run):
    messages_df = topic.subscribe(spark)
    assert messages_df.schema == schemas.MESSAGES_SCHEMA
    assert rows(ingest(messages_df, run, Follow(0.1, 0.2))) == [record()] * 3
    assert options(tmp_path, "subscribe") == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.group.id": "reports",
        "subscribe": "logs",
        "startingoffsets": "earliest",
        "maxoffsetspertrigger": "10000000",
        "maxrecordsperpartition": "10000",
        "minpartitions": "64",
    }


def test_archive_preserves_headers_needed_to_restore_file(spark, tmp_path, topic, run):
    restored_df = restore.restore_lines(publish.archive(spark, topic, run)).drop(
        "file_id"
    )
    assert rows(restored_df) == [(0, 0, line()), (0, 1, line()), (1, 2, line())]
    assert options(tmp_path, "subscribe")["includeheaders"] == "true"


def test_round_trip_uses_broker_and_consumer_group_from_session_conf(
    spark, tmp_path, topic
):
    data_dir = write_tables(tmp_path, log_lines=[(1, 0, " a"), (1, 3, "b")])
    conf = {
        publish.BROKER_SETTING: "other.example:9092",
        publish.GROUP_SETTING: "audit",
    }
    with session.settings(spark, conf):
        messages = rows(publish.live_broker_round_trip(spark, data_dir))
    assert messages[3:] == [
        ("logs", 0, 3, None, "a || b"),
        ("logs", 0, 4, "Stop", "Bye...."),
    ]
    write_opts = options(tmp_path, "write")
    read_opts = options(tmp_path, "subscribe")
    assert write_opts["kafka.bootstrap.servers"] == "other.example:9092"
    assert (read_opts["subscribe"], read_opts["kafka.group.id"]) == (
        write_opts["topic"],
        "audit",
    )
