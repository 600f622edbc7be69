"""Tests for the storage and cleanup of intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from logweir import scratch, session


def make_session_without_checkpoint_dir(master):
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_snapshot_is_stored_in_checkpoint_dir_until_discarded(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.iterdir())
    snapshot = scratch.Snapshot(spark.range(5), total=F.sum("id"))
    assert (snapshot.measured, snapshot.frame.count()) == ({"total": 10}, 5)
    assert len(set(checkpoint_dir.iterdir()) - before) == 1
    snapshot.discard()
    assert set(checkpoint_dir.iterdir()) == before


def test_snapshot_and_clean_up_deletes_intermediate_snapshots(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    source = scratch.Snapshot(spark.range(5))
    before = set(checkpoint_dir.iterdir())
    result = scratch.snapshot_and_clean_up(
        lambda df: scratch.materialize(df).limit(3), source.frame
    )
    assert (result.frame.count(), source.frame.count()) == (3, 5)
    assert len(set(checkpoint_dir.iterdir()) - before) == 1


def test_snapshot_series_keeps_only_latest_snapshot(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.iterdir())
    snapshots = scratch.SnapshotSeries()
    df = spark.range(1)
    for _ in range(3):
        df = snapshots.store(df.union(df)).frame
    assert (df.count(), len(set(checkpoint_dir.iterdir()) - before)) == (8, 1)


def test_defaults_do_not_override_explicit_session_settings(spark):
    unset = {"spark.sql.files.maxRecordsPerFile": "5"}
    assert (
        session.get_unset_defaults(spark, unset | {"spark.sql.shuffle.partitions": "3"})
        == unset
    )


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(make_session_without_checkpoint_dir("yarn"), "x")


def test_local_session_does_not_require_checkpoint_dir():
    local_session = make_session_without_checkpoint_dir("local[2]")
    first, second = (
        Path(scratch.new_scratch_path(local_session, "x")) for _ in range(2)
    )
    assert first != second and first.parent == second.parent


def test_temporary_settings_are_reverted_after_exception(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    with pytest.raises(KeyError), session.settings(spark, overrides):
        raise KeyError
    assert spark.conf.getAll == original_conf
