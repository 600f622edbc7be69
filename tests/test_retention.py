"""Tests for record expiration across reruns, crashes and late-arriving data."""

import pyarrow.parquet as pq
import pytest

from logweir.plans.upkeep.expire import RetainedLog
from logweir.schemas import RECORD_COLUMNS
from logweir.sources.sharded_table import ShardedTable
from tests.support import at, record, make_records_df, rows

OLD_RECORDS = [record(at(86_399), "/old", 404)] * 2
RECENT_RECORDS = [record(at(weeks=1)), record(log_time="")]
CUTOFF = at(weeks=1).date()


@pytest.fixture
def log(spark, tmp_path):
    retained_log = RetainedLog(spark, str(tmp_path))
    retained_log.add(0, make_records_df(spark, OLD_RECORDS + RECENT_RECORDS))
    return retained_log


def test_expired_rows_are_deleted_but_still_counted_in_report(log, tmp_path):
    for _ in range(2):
        log.expire(CUTOFF)
        assert rows(log.weekday_report()) == [("Sun", 2, 2, "/a", 2, 2)]
    tables = [
        pq.ParquetFile(path).read()
        for path in (tmp_path / "records").rglob("*.parquet")
    ]
    assert {tuple(table.column_names) for table in tables} == {RECORD_COLUMNS}
    assert {
        tuple(row.values()) for table in tables for row in table.to_pylist()
    } == set(RECENT_RECORDS)


@pytest.mark.parametrize("failing_step", ["add", "drop"])
def test_crash_does_not_lose_or_duplicate_rows(
    spark, log, tmp_path, monkeypatch, failing_step
):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(ShardedTable, failing_step, None)
        log.expire(CUTOFF)
    reopened_log = RetainedLog(spark, str(tmp_path))
    for _ in range(2):
        reopened_log.add(1, make_records_df(spark, OLD_RECORDS[:1]))
        reopened_log.expire(CUTOFF)
    assert rows(reopened_log.weekday_report()) == [("Sun", 2, 3, "/old", 3, 3)]
    reopened_log.expire(at(weeks=9).date())
    assert rows(reopened_log.weekday_report()) == [("Sun", 1, 4, "/old", 3, 3)]
