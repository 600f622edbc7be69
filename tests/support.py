"""Test data builders and result comparison helpers. All hosts and requests are synthetic."""

import math
import os
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from logweir import schemas
from logweir.operators import framing
from logweir.sources import tables
from logweir.sources.topics import FolderTopic

SUNDAY = datetime(2024, 1, 7)

TABLE_SCHEMAS = {
    "log_lines": schemas.LINES_SCHEMA,
    "log_messages": schemas.MESSAGES_SCHEMA,
    "log_records": schemas.RECORDS_SCHEMA,
    "host_labels": schemas.HOST_LABELS_SCHEMA,
}


def at(seconds=0, **offset):
    """Return the timestamp at the given offset from midnight on ``SUNDAY``."""
    return SUNDAY + timedelta(seconds=seconds, **offset)


def line(time=SUNDAY, endpoint="/a", status=200, host="192.0.2.7", size=10):
    return f'{host} - - [{time}] "GET {endpoint} HTTP/1.1" {status} {size}'


def record(
    time=SUNDAY, endpoint="/a", status=200, host="192.0.2.7", size=10, **overrides
):
    """Build the parsed record for the corresponding :func:`line`, with optional overrides."""
    values = (host, str(time), "GET", endpoint, "HTTP/1.1", status, size, f"{time:%a}")
    return tuple((dict(zip(schemas.RECORD_COLUMNS, values)) | overrides).values())


def make_message(
    value, offset=0, key=None, partition=0, topic="access_log", sent=SUNDAY
):
    payload = value.encode() if isinstance(value, str) else value
    return (
        topic,
        partition,
        offset,
        key,
        payload,
        sent.replace(tzinfo=timezone.utc),
        0,
    )


def make_arrow_table(rows, schema):
    row_dicts = [dict(zip(schema.fieldNames(), row)) for row in rows]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_records_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RECORDS_SCHEMA)


def write_tables(data_dir, **rows):
    """Write every input table to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows.get(name, []), schema),
            tables.path(str(data_dir), name),
        )
    return str(data_dir)


class TopicFeeder:
    """Test producer for a ``FolderTopic`` that writes one file per batch of messages."""

    def __init__(self, spark, folder):
        folder.mkdir()
        self.topic = FolderTopic(str(folder), options={"maxFilesPerTrigger": "1"})
        self._spark = spark
        self._folder = folder
        self._offset = 0
        self._started = folder.stat().st_mtime

    def deliver(self, *values):
        """Publish one message per value."""
        self.deliver_messages(
            [make_message(value, self._offset + n) for n, value in enumerate(values)]
        )

    def deliver_messages(self, messages):
        staging_path = self._folder / "_arriving"
        pq.write_table(
            make_arrow_table(messages, schemas.MESSAGES_SCHEMA), staging_path
        )
        # Set distinct mtimes: Spark orders files by mtime, with only millisecond precision.
        os.utime(staging_path, (0, self._started + self._offset))
        staging_path.rename(self._folder / f"{self._offset:06d}.parquet")
        self._offset += len(messages)

    def messages(self):
        return self.topic.subscribe(self._spark)

    def records(self):
        return framing.unpack_records(self.messages())


def delete_last_commit(run):
    """Delete the last checkpoint commit to simulate a crash just after the batch's sink write."""
    (commits_dir,) = Path(run.root).glob("checkpoints/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def to_multiset(df):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(tuple(row) for row in df.collect())


def rows(df):
    """Collect a DataFrame's rows as sorted tuples, nulls last."""
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def get_file_mtimes(root_dir):
    """Map every file under ``root_dir`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    }


def plan(df):
    """Execute a DataFrame and return its final physical plan, after AQE, as text."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def sum_shuffle_metric(df, metric):
    """Sum a metric over the shuffle exchanges of an already collected DataFrame."""
    exchanges = {}
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            exchanges[node.id()] = node.metrics().apply(metric).value()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return sum(exchanges.values())


def query(data_dir, sql):
    """Run DuckDB SQL over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def query_rows(data_dir, sql):
    return _sorted_rows(query(data_dir, sql))


def assert_matches_sql(df, sql, data_dir):
    """Assert schema and rows match the SQL result within float tolerance; return the row count."""
    actual = df.toArrow()
    expected = query(data_dir, sql)
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )
    return actual.num_rows


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9)
    return actual == expected


def _sorted_rows(table):
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def _sort_key(row):
    return [(value is None, 0 if value is None else value) for value in row]
