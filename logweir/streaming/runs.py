"""Output paths, checkpoints, triggers and stop conditions for streaming jobs."""

import time
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logweir import scratch, session, storage
from logweir.sources import tables

# For state that grows with data volume: store it on disk in RocksDB and checkpoint only changes.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# For state with a few rows per hour of event time: more partitions would only add small files.
CALENDAR_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}


def _start_time() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%fZ")


@dataclass(frozen=True)
class RunFolder:
    """The directory ``[<file_system>/]<save_dir>/<run_id>`` for a run's tables and checkpoints.

    Starting a job with an existing run ID resumes that run. A new ID (the start time by default)
    replays the topic from the earliest offset into new tables without affecting other runs.
    """

    save_dir: str
    run_id: str = field(default_factory=_start_time)
    file_system: str | None = None

    @classmethod
    def in_scratch(cls, spark: SparkSession, label: str) -> "RunFolder":
        """Create a new run in the cluster's shared scratch directory."""
        return cls(scratch.new_scratch_path(spark, label))

    @property
    def root(self) -> str:
        if self.file_system:
            return storage.join(self.file_system, self.save_dir, self.run_id)
        return storage.join(self.save_dir, self.run_id)

    def path(self, name: str) -> str:
        """Return the path of a table in this run."""
        return storage.join(self.root, name)

    @property
    def records(self) -> str:
        """The records table path, named so batch jobs can use the run as their data directory."""
        return tables.path(self.root, "log_records")

    @property
    def reports(self) -> str:
        return self.path("reports")

    def checkpoint(self, table_name: str) -> str:
        """Return the checkpoint location for the job that writes a table. Each job has its own."""
        return self.path(f"checkpoints/{table_name}")

    def claim_records(self, spark: SparkSession, mode: str) -> str:
        """Reserve the records table for one ingestion mode and return its checkpoint location.

        The modes use different commit protocols, so mixing them would hide rows from readers.
        """
        marker_dir = storage.Location(spark, self.path("landed_by"))
        if not marker_dir.names() and not storage.Location(spark, self.records).names():
            (marker_dir / mode).write_text("")
        if (modes := marker_dir.names()) != [mode]:
            owner = f"the {modes[0]} ingest" if modes else "another job"
            raise ValueError(
                f"{self.records} belongs to {owner}; start a new run for a {mode} one"
            )
        return self.checkpoint("log_records")


class Schedule(ABC):
    """The trigger and stop condition for a streaming query."""

    def execute(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        checkpoint: str,
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Run a query from its checkpoint until the stop condition is met. Raises if it fails."""
        writer = writer.option("checkpointLocation", checkpoint)
        overrides = {
            **session.get_unset_defaults(spark, session.SMALL_SPLITS_CONF),
            **(settings or {}),
        }
        with session.settings(spark, overrides):
            query = self._with_trigger(writer).start()
        try:
            self._wait(query)
        finally:
            query.stop()

    @abstractmethod
    def _with_trigger(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Set the writer's trigger."""

    @abstractmethod
    def _wait(self, query: StreamingQuery) -> None:
        """Block until the query should stop."""


@dataclass(frozen=True)
class Drain(Schedule):
    """Process all messages available when the query starts, then stop."""

    def _with_trigger(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.trigger(availableNow=True)

    def _wait(self, query: StreamingQuery) -> None:
        query.awaitTermination()


@dataclass(frozen=True)
class Follow(Schedule):
    """Poll for messages every ``interval_seconds`` and stop after ``idle_seconds`` without any.

    Any message resets the idle timer, and the job only stops immediately after a poll that finds
    no pending data. Set ``idle_seconds`` to ``math.inf`` to run indefinitely.
    """

    interval_seconds: float = 10
    idle_seconds: float = 60

    def _with_trigger(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.trigger(
            processingTime=f"{int(self.interval_seconds * 1000)} milliseconds"
        )

    def _wait(self, query: StreamingQuery) -> None:
        previous_offsets = []
        idle_since = time.monotonic()
        while True:
            query.processAllAvailable()
            latest_offsets = _get_end_offsets(query)
            if latest_offsets != previous_offsets:
                previous_offsets = latest_offsets
                idle_since = time.monotonic()
            elif time.monotonic() - idle_since >= self.idle_seconds:
                return


def _get_end_offsets(query: StreamingQuery) -> list[str]:
    progress = query.lastProgress
    return [source.endOffset for source in progress.sources] if progress else []


DRAIN = Drain()
FOLLOW = Follow()
