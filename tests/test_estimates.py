"""Compare sketch estimates with exact results on data large enough to force approximation."""

import zlib
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logweir.operators import parsing
from logweir.plans.traffic import estimates
from logweir.sources import tables
from tests import awkward
from tests.support import to_multiset, rows


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory):
    """Write synthetic traffic for four dates, with cardinality far above any sketch's capacity."""
    output_dir = str(tmp_path_factory.mktemp("busy"))
    date = F.date_add(
        F.lit("2024-01-07"), F.lit([0, 6, 7, 28])[(F.col("id") % 4).cast("int")]
    )
    endpoint = F.when(F.rand(1) < 0.5, F.floor(1 / F.rand(2))).otherwise(-F.col("id"))
    records_df = spark.range(0, 300_000, numPartitions=6).select(
        F.concat(F.lit("host"), F.floor(F.rand(3) * 150_000).cast("string")).alias(
            "host"
        ),
        F.concat(date.cast("string"), F.lit(" 12:00:00")).alias("log_time"),
        F.concat(F.lit("/"), endpoint.cast("string")).alias("endpoint"),
        (F.floor(F.exp(F.rand(4) * 42)) + 1).alias("content_size"),
        F.dayname(date).alias("day_of_week"),
        F.lit("GET").alias("http_method"),
        F.lit("HTTP/1.1").alias("protocol"),
        F.lit(200).alias("status"),
    )
    records_df.write.parquet(tables.path(output_dir, "log_records"))
    return output_dir


@pytest.fixture(params=["awkward_dir", "busy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_values_by_key(df, key_col, value_col):
    table = df.select(key_col, value_col).toArrow()
    groups = defaultdict(list)
    for key, value in zip(table[key_col].to_pylist(), table[value_col].to_pylist()):
        groups[key].append(value)
    return groups


def approx_distinct_count(values):
    return pytest.approx(len(set(values) - {""}), rel=0.03, abs=1)


@pytest.mark.parametrize("column", ["host", "endpoint"])
def test_distinct_by_weekday(spark, data_dir, column):
    values_by_day = group_values_by_key(
        tables.records(spark, data_dir), "day_of_week", column
    )
    values_by_day[None] = sum(values_by_day.values(), [])
    actual = estimates.approx_distinct_by_weekday(spark, data_dir).collect()
    assert {row.day_of_week: (row.requests, row[f"{column}s"]) for row in actual} == {
        day: (len(values), approx_distinct_count(values))
        for day, values in values_by_day.items()
    }


def test_rolling_hosts(spark, data_dir):
    known_hosts_df = parsing.with_date(tables.records(spark, data_dir)).filter(
        "host != ''"
    )
    hosts_by_date = group_values_by_key(known_hosts_df, "log_date", "host")

    def expected_host_count(end_date, days):
        window_dates = [
            date for date in hosts_by_date if 0 <= (end_date - date).days < days
        ]
        return approx_distinct_count(
            host for date in window_dates for host in hosts_by_date[date]
        )

    assert rows(estimates.approx_rolling_hosts(spark, data_dir)) == [
        (
            date,
            len(hosts_by_date[date]),
            *[expected_host_count(date, days) for days in (1, 7, 28)],
        )
        for date in sorted(hosts_by_date)
    ]


def test_heavy_hitter_endpoints(spark, data_dir):
    actual = estimates.approx_heavy_endpoints(spark, data_dir).collect()
    records_df = tables.records(spark, data_dir)
    for day, endpoints in group_values_by_key(
        records_df, "day_of_week", "endpoint"
    ).items():
        counts, total = Counter(endpoints), len(endpoints)
        reported = {row.endpoint: row for row in actual if row.day_of_week == day}
        assert {
            endpoint for endpoint, n in counts.items() if n >= 0.01 * total
        } <= reported.keys()
        for endpoint, row in reported.items():
            assert row.weekday_requests == total
            assert counts[endpoint] >= 0.005 * total
            assert abs(row.estimated_count - counts[endpoint]) <= 0.0025 * total


def test_size_quantiles(spark, data_dir):
    non_null_df = parsing.with_date(tables.records(spark, data_dir)).dropna(
        subset="content_size"
    )
    sizes_by_date = group_values_by_key(non_null_df, "log_date", "content_size")
    actual = estimates.approx_size_quantiles(spark, data_dir).collect()
    assert sorted(row.log_date for row in actual) == sorted(sizes_by_date)
    for row in actual:
        sizes = sorted(sizes_by_date[row.log_date])
        assert (row.responses, row.max_size) == (len(sizes), sizes[-1])
        for percentile in (50, 95, 99):
            size = row[f"p{percentile}"]
            tolerance = 0.003 * len(sizes) + 1
            min_rank = bisect_left(sizes, size) + 1
            max_rank = bisect_right(sizes, size)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= percentile * len(sizes) / 100
                <= max_rank + tolerance
            )


@pytest.mark.parametrize("percent", [0, 10, 50, 100])
def test_sample_includes_all_rows_for_sampled_hosts(spark, awkward_dir, percent):
    known_host_rows = [row for row in awkward.records() if row[0]]
    expected = [
        row for row in known_host_rows if zlib.crc32(row[0].encode()) % 100 < percent
    ]
    sample_df = estimates.sample_hosts_consistently(spark, awkward_dir, percent=percent)
    assert to_multiset(sample_df) == Counter(expected)
