"""Tests for backfilling, compacting and deduplicating landed tables."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from logweir.plans.upkeep import backfill, compact, dedupe
from logweir.sources import landed, tables
from logweir.streaming.ingest import ingest
from logweir.streaming.runs import DRAIN
from tests import awkward
from tests.support import (
    SUNDAY,
    at,
    to_multiset,
    get_file_mtimes,
    line,
    record,
    make_records_df,
    rows,
)


def write_records_table(spark, table_dir, records):
    make_records_df(spark, records).write.parquet(str(table_dir))
    return str(table_dir)


def make_lines_df(spark, lines):
    return spark.createDataFrame([(text,) for text in lines], "line string")


def test_backfill_adds_missing_copies_and_is_idempotent(spark, tmp_path, narrow_lanes):
    null_size = record(size=None)
    other = record(endpoint="/other")
    table_dir = write_records_table(
        spark, tmp_path / "table", [null_size, other, other]
    )
    lines_df = make_lines_df(
        spark, [line(size="-")] * 11 + [f"{line(endpoint='/other')} || {line()}"]
    )
    assert rows(backfill.backfill(lines_df, table_dir)) == [
        (SUNDAY.date(), 3, 13, 11, 14)
    ]
    assert rows(backfill.backfill(lines_df, table_dir)) == [
        (SUNDAY.date(), 14, 13, 0, 14)
    ]
    assert to_multiset(landed.read(spark, table_dir)) == {
        null_size: 11,
        other: 2,
        record(): 1,
    }


def test_maintenance_jobs_can_be_chained(spark, tmp_path):
    compacted_dir = str(tmp_path / "compacted")
    deduped_dir = str(tmp_path / "cleaned")
    compact.compact(
        spark, write_records_table(spark, tmp_path / "table", [record()]), compacted_dir
    )
    lines_df = make_lines_df(spark, [line(), line(), line(at(days=1))])
    monday = at(days=1)
    expected = [(SUNDAY.date(), 1, 2, 1, 2), (monday.date(), 0, 1, 1, 1)]
    assert rows(backfill.backfill(lines_df, compacted_dir)) == expected
    assert set(
        rows(backfill.backfill(lines_df, compacted_dir).select("rows_added"))
    ) == {(0,)}
    dedupe.dedupe(landed.read_external_table(spark, compacted_dir), deduped_dir)
    backfill.backfill(lines_df, deduped_dir)
    assert to_multiset(spark.read.parquet(deduped_dir, mergeSchema=True)) == {
        record(): 2,
        record(monday): 1,
    }


def test_backfill_raises_if_appended_rows_are_missing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landed.RecordAppender, "append", lambda *_: None)
    with pytest.raises(landed.RowCountMismatch):
        backfill.backfill(
            make_lines_df(spark, [line()]),
            write_records_table(spark, tmp_path / "table", []),
        )


def test_backfill_rejects_legacy_schema(spark, tmp_path):
    legacy_df = make_records_df(spark, [record()]).withColumnRenamed(
        "log_time", "timestamp"
    )
    legacy_df.write.parquet(str(tmp_path / "table"))
    with pytest.raises(ValueError, match="writable copy"):
        backfill.backfill(make_lines_df(spark, [line()]), str(tmp_path / "table"))


def test_backfill_rejects_streaming_sink_table(spark, feed, run):
    feed.deliver(line())
    ingest(feed.messages(), run, DRAIN)
    with pytest.raises(ValueError, match="writable copy"):
        backfill.backfill(make_lines_df(spark, [line(at(1))]), run.records)


def test_compaction_preserves_all_rows_across_reruns(spark, awkward_dir, tmp_path):
    for _ in range(2):
        compact.compact(spark, tables.path(awkward_dir, "log_records"), str(tmp_path))
        assert to_multiset(landed.read(spark, str(tmp_path))) == Counter(
            awkward.records()
        )
    assert all(
        len(list(partition.glob("*.parquet"))) == 1
        for partition in tmp_path.glob("log_date=*")
    )


def test_compacting_one_date_leaves_other_partitions_unchanged(spark, tmp_path):
    records = [record(), record(at(days=1))]
    target_dir = tmp_path / "target"
    compact.compact(
        spark, write_records_table(spark, tmp_path / "old", records), str(target_dir)
    )
    monday_mtimes = get_file_mtimes(target_dir / "log_date=2024-01-08")
    new_source_dir = write_records_table(spark, tmp_path / "new", records * 2)
    compact.compact(spark, new_source_dir, str(target_dir), dates=[SUNDAY.date()])
    assert to_multiset(landed.read(spark, str(target_dir))) == {
        records[0]: 2,
        records[1]: 1,
    }
    assert get_file_mtimes(target_dir / "log_date=2024-01-08") == monday_mtimes


def test_large_partition_is_split_into_files_near_target_size(
    spark, sample_dir, tmp_path
):
    same_day_time = F.concat(F.lit("2024-01-07"), F.substring("log_time", 11, 9))
    records_df = tables.records(spark, sample_dir).withColumn("log_time", same_day_time)
    records_df.repartition(32).write.parquet(str(tmp_path / "source"))
    compact.compact(spark, str(tmp_path / "source"), str(tmp_path / "target"), 150_000)
    file_sizes = [
        path.stat().st_size for path in Path(tmp_path, "target").rglob("*.parquet")
    ]
    assert 1 < len(file_sizes) < 32
    assert 50_000 < max(file_sizes) < 300_000


def test_compaction_raises_on_row_count_mismatch(spark, tmp_path):
    target_dir = str(tmp_path / "target")
    compact.compact(
        spark,
        write_records_table(spark, tmp_path / "other", [record(at(days=1))]),
        target_dir,
    )
    with pytest.raises(landed.RowCountMismatch):
        compact.compact(
            spark,
            write_records_table(spark, tmp_path / "source", [record()]),
            target_dir,
        )


@pytest.mark.parametrize("target", ["{}", "file://{}/", "{}/compacted", "{}/.."])
def test_compaction_rejects_overlapping_source_and_target(spark, tmp_path, target):
    with pytest.raises(ValueError, match="apart"):
        compact.compact(spark, str(tmp_path), target.format(tmp_path))


def test_dedupe_writes_each_distinct_record_once(spark, awkward_dir, tmp_path):
    dedupe.dedupe(tables.records(spark, awkward_dir), str(tmp_path / "cleaned"))
    assert to_multiset(landed.read(spark, str(tmp_path / "cleaned"))) == Counter(
        set(awkward.records())
    )
