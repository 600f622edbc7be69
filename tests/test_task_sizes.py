"""Tests that per-host time-ordered analyses scale by adding tasks while task size stays bounded."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from logweir import catalog
from logweir.operators import skew, visits
from logweir.plans.visits import navigation, sessions
from logweir.sources import tables
from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    plan,
    record,
    make_records_df,
    rows,
)

TASK_ROWS = 100


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", TASK_ROWS)


def rows_per_task(df):
    return to_multiset(df.select(F.spark_partition_id()))


@pytest.mark.parametrize(("hosts", "hot_requests"), [(1000, 0), (3000, 0), (3000, 200)])
def test_sessions_task_size_is_bounded_as_log_grows(
    spark, monkeypatch, hosts, hot_requests
):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", TASK_ROWS)
    records = [record(host=f"h{n}.example") for n in range(hosts)]
    records += [record(at(second)) for second in range(hot_requests)]
    task_sizes = rows_per_task(sessions.sessions(make_records_df(spark, records)))
    assert task_sizes.total() == hosts + bool(hot_requests)
    assert max(task_sizes.values()) < 2 * TASK_ROWS


@pytest.mark.parametrize("hosts", [500, 1500])
def test_steps_task_size_is_bounded_as_log_grows(spark, hosts):
    records = [
        record(at(), page, host=f"h{n}.example")
        for n in range(hosts)
        for page in ("/a", "/b")
    ]
    task_sizes = rows_per_task(visits.steps(make_records_df(spark, records)))
    assert task_sizes.total() == hosts
    assert max(task_sizes.values()) < TASK_ROWS


@pytest.mark.parametrize("pause", [100, 0], ids=["steady", "stuck clock"])
def test_steps_task_size_is_bounded_for_hot_host(spark, monkeypatch, pause):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", TASK_ROWS)
    pages = [f"/{n:04}" for n in range(3000)]
    df = make_records_df(
        spark, [record(at(pause * n), page) for n, page in enumerate(pages)]
    )
    assert max(rows_per_task(visits.steps(df)).values()) < 2 * TASK_ROWS
    assert rows(navigation.transitions(df)) == [
        (*step, 1, 1, 1.0) for step in pairwise(pages)
    ]


def test_hot_host_without_valid_requests_adds_no_steps(spark, narrow_lanes):
    records = [record(host="")] * 9 + [record(at(0), "/a"), record(at(1), "/b")]
    assert rows(navigation.transitions(make_records_df(spark, records))) == [
        ("/a", "/b", 1, 1, 1.0)
    ]


@pytest.mark.parametrize("analysis", [visits.steps, sessions.sessions])
def test_task_sizing_uses_one_shuffle_and_preserves_column_pruning(
    spark, awkward_dir, analysis
):
    plan_text = plan(analysis(tables.records(spark, awkward_dir)))
    assert plan_text.count("Exchange") == plan_text.count("REPARTITION_BY_NUM") == 1
    assert "protocol" not in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "host_sessions",
        "entry_exit_endpoints",
        "endpoint_transitions",
        "not_found_source_pages",
        "periodic_pollers",
        "repeated_downloads",
    ],
)
def test_results_are_independent_of_task_size(spark, monkeypatch, awkward_dir, name):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", TASK_ROWS)
    job = catalog.jobs()[name]
    assert assert_matches_sql(
        job(spark, awkward_dir), catalog.check_sql(job), awkward_dir
    )
