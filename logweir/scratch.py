"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet tables. That cuts their lineage, lets them outlive
any executor, and tells the planner their true size when it chooses how to join them.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from logweir import session, storage

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Dictionary encoding takes a third of the write time, which does not pay off for only two reads.
_TEMP_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

# Snapshots created in the innermost snapshot_and_clean_up() or temporary_snapshots() scope.
_intermediates: ContextVar[list["Snapshot"]] = ContextVar("intermediates")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return storage.join(_get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


class Snapshot:
    """A materialized DataFrame, stored until it is discarded or the application exits.

    Keyword arguments are aggregate metrics observed during the write, without an extra pass:
    ``Snapshot(df, rows=F.count("*")).measured["rows"]``.
    """

    def __init__(self, df: DataFrame, **aggregates: Column) -> None:
        spark = df.sparkSession
        self._folder = storage.Location(spark, new_scratch_path(spark, "snapshot"))
        observation = Observation()
        if aggregates:
            metrics = [column.alias(name) for name, column in aggregates.items()]
            df = df.observe(observation, *metrics)
        df.write.options(**_TEMP_WRITE_OPTIONS).parquet(self._folder.uri)
        self._folder.remove_at_exit()
        _intermediates.get([]).append(self)
        self.frame = spark.read.schema(df.schema).parquet(self._folder.uri)
        self.measured = observation.get if aggregates else {}

    def discard(self) -> None:
        """Delete the snapshot's files immediately. ``frame`` cannot be read afterwards."""
        self._folder.remove()


class SnapshotSeries:
    """Snapshots of an iterative computation's state. Only the latest is retained."""

    def __init__(self) -> None:
        self._latest: Snapshot | None = None

    def store(self, df: DataFrame, **aggregates: Column) -> Snapshot:
        """Materialize the next state, then discard the previous snapshot it was computed from."""
        previous, self._latest = self._latest, Snapshot(df, **aggregates)
        if previous:
            previous.discard()
        return self._latest


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame that reads the stored result."""
    return Snapshot(df).frame


def snapshot_and_clean_up(compute: Callable[..., DataFrame], *args: object) -> Snapshot:
    """Snapshot the result of ``compute(*args)``, then discard its intermediate snapshots."""
    snapshots: list[Snapshot] = []
    token = _intermediates.set(snapshots)
    try:
        df = compute(*args)
    finally:
        _intermediates.reset(token)
    result = Snapshot(df)
    for snapshot in snapshots:
        snapshot.discard()
    return result


@contextmanager
def temporary_snapshots() -> Iterator[None]:
    """Discard all snapshots created inside the ``with`` block when it exits."""
    snapshots: list[Snapshot] = []
    token = _intermediates.set(snapshots)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for snapshot in snapshots:
            snapshot.discard()


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, setting the checkpoint directory if needed.

    Faster than :func:`materialize` for small results whose size is not needed for join planning.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_get_checkpoint_dir(spark))
    return df.checkpoint()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not session.is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logweir-"))
    return sc.getCheckpointDir()
