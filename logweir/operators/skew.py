"""Joins, windows and row expansions that stay parallel under data skew.

A hot key is one that holds a large share of the rows. Its rows are either salted into groups small
enough for one task, or isolated and processed by a plan that does not need them in one partition.
Other keys incur neither cost. In column and constant names, a "lane" is one salt value of a key.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir import session
from logweir.scratch import Snapshot

# Target number of rows of a single key per task.
ROWS_PER_LANE = 50_000

# Target number of rows, across all keys, for a single task to sort and aggregate.
ROWS_PER_TASK = 250_000

# Maximum number of hot keys to collect or broadcast. Any key past the limit holds less than
# 1 / MAX_HOT_KEYS of the rows and is treated as a regular key, which does not affect correctness.
MAX_HOT_KEYS = 10_000

# For joins of materialized tables: split skewed partitions even if that requires an extra shuffle.
SKEW_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# For iterative jobs: omitting stage ids from class names lets identical steps reuse generated code.
ITERATIVE_JOB_CONF = SKEW_JOIN_CONF | {"spark.sql.codegen.useIdInClassName": "false"}

# Expected number of sampled rows for a key with ROWS_PER_LANE rows during hot key detection.
_SAMPLED_ROWS_PER_SALT = 100

# A task with more than this fraction of a stage's rows becomes a straggler.
_HOT_KEY_SHARE = 0.01

# This many salts per partition are enough to balance the partitions.
_SALTS_PER_PARTITION = 8


def salt_count(rows: Column, rows_per_salt: int | None = None) -> Column:
    """Return the number of salts, at least one, for a key with the given row count."""
    return F.greatest(F.ceil(rows / (rows_per_salt or ROWS_PER_LANE)), F.lit(1))


def task_count(spark: SparkSession, rows: int) -> int | None:
    """Return the number of tasks needed to hold the rows in memory, or None if one is enough.

    The shuffle partition count does not scale with the data, and AQE coalesces partitions by
    compressed size, which for logs is under a tenth of the memory needed to sort and group them.
    """
    if rows <= ROWS_PER_TASK:
        return None
    return max(math.ceil(rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def assign_salt(num_salts: Column, *hash_columns: str) -> Column:
    """Return a hash-based salt for each row on the skewed side of a join."""
    return F.pmod(F.xxhash64(*hash_columns), num_salts)


def explode_salts(num_salts: Column) -> Column:
    """Generate one row per salt for the replicated side of a join."""
    return F.explode(F.sequence(F.lit(0), num_salts - 1))


def hot_keys(df: DataFrame, key: str) -> list:
    """Return the non-null ``key`` values estimated by sampling to exceed ``ROWS_PER_LANE`` rows."""
    hot_df = _estimate_rows_per_key(df, F.col(key)).filter(
        F.col("rows") > ROWS_PER_LANE
    )
    return [row["key"] for row in hot_df.orderBy(F.desc("rows")).take(MAX_HOT_KEYS)]


def estimate_hot_keys_and_row_count(df: DataFrame, key: str) -> tuple[list, int]:
    """Estimate the :func:`hot_keys` and the number of rows with a non-null key from one sample."""
    hot_key_counts = F.collect_list(
        F.when(F.col("rows") > ROWS_PER_LANE, F.struct("rows", "key"))
    )
    top_keys = F.slice(F.sort_array(hot_key_counts, asc=False), 1, MAX_HOT_KEYS)["key"]
    keys, row_count = (
        _estimate_rows_per_key(df, F.col(key)).agg(top_keys, F.sum("rows")).first()
    )
    return keys, round(row_count or 0)


def is_lopsided(df: DataFrame, key: Column) -> bool:
    """Return whether any value of ``key`` is hot and also holds a large share of all rows."""
    max_rows, total_rows = (
        _estimate_rows_per_key(df, key).agg(F.max("rows"), F.sum("rows")).first()
    )
    return max_rows is not None and max_rows > max(
        ROWS_PER_LANE, _HOT_KEY_SHARE * total_rows
    )


def transform_with_hot_key_isolation(
    df: DataFrame, key: str, transform: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Apply ``transform(rows, is_hot)`` to hot and regular keys separately and union the results.

    Regular keys can then use a plain window with one shuffle, and only hot keys need a plan that
    splits them. That shuffle is done here, into :func:`task_count` partitions, and is reused by
    every window and aggregation that includes ``key``.
    """
    keys = hot_keys(df, key)
    num_tasks = task_count(df.sparkSession, df.count())

    def transform_regular_keys(rows: DataFrame) -> DataFrame:
        return transform(rows.repartition(num_tasks, key) if num_tasks else rows, False)

    if not keys:
        return transform_regular_keys(df)
    is_hot = F.col(key).isin(keys)
    regular_df = df.filter(~is_hot | F.col(key).isNull())
    return transform_regular_keys(regular_df).unionByName(
        transform(df.filter(is_hot), True)
    )


def collapse_hot_key_duplicates(rows: DataFrame, is_hot: bool) -> DataFrame:
    """Add a ``count``, collapsing duplicate rows of hot keys since no finer key can split them."""
    return (
        rows.groupBy(*rows.columns).count()
        if is_hot
        else rows.withColumn("count", F.lit(1))
    )


class SaltedLookup(Snapshot):
    """A materialized lookup table with one row per ``key``, for skewed many-to-one joins.

    The ``size`` column estimates how many rows will join to each key. Rows with hot keys are
    salted, and their lookup row is replicated to each salt. AQE cannot be relied on for this,
    because it does not split a skewed join whose partitioning the next step reuses.
    """

    def __init__(
        self, df: DataFrame, key: str, size: str, **aggregates: Column
    ) -> None:
        self._key = key
        max_salts = _SALTS_PER_PARTITION * session.get_shuffle_partitions(
            df.sparkSession
        )
        self._lanes = F.least(salt_count(F.col(size)), F.lit(max_salts))
        super().__init__(df, hot_keys=F.count_if(self._lanes > 1), **aggregates)

    def attach(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join the table to ``rows``, which should be distinct. ``how`` is inner or left."""
        if not self.measured["hot_keys"]:
            return rows.join(self.frame, self._key, how)
        hot_df = (
            self.frame.select(self._key, self._lanes.alias("_lanes"))
            .filter(F.col("_lanes") > 1)
            .orderBy(F.desc("_lanes"))
            .limit(MAX_HOT_KEYS)
        )
        salt = assign_salt(F.coalesce("_lanes", F.lit(1)), *rows.columns)
        salted_df = rows.join(F.broadcast(hot_df), self._key, "left").withColumn(
            "_lane", salt
        )
        replicated_df = self.frame.withColumn("_lane", explode_salts(self._lanes))
        return salted_df.join(replicated_df, [self._key, "_lane"], how).drop(
            "_lane", "_lanes"
        )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, distributing large counts across tasks."""
    num_salts = salt_count(F.col(count_col))
    salted_df = df.filter(F.col(count_col) > 0).withColumn(
        "_lane", explode_salts(num_salts)
    )
    rows_in_salt = F.least(
        F.col(count_col) - F.col("_lane") * ROWS_PER_LANE, F.lit(ROWS_PER_LANE)
    )
    return (
        salted_df.filter(num_salts == 1)
        .unionByName(spread(salted_df.filter(num_salts > 1), *salted_df.columns))
        .withColumn(
            "_copy", F.explode(F.array_repeat(F.lit(True), rows_in_salt.cast("int")))
        )
        .drop(count_col, "_lane", "_copy")
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` to the full shuffle partition count before a row-multiplying step.

    AQE sizes tasks by their input and would give such a step too few partitions.
    """
    return df.repartition(session.get_shuffle_partitions(df.sparkSession), *keys)


def _estimate_rows_per_key(df: DataFrame, key: Column) -> DataFrame:
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / ROWS_PER_LANE)
    sample = df.select(key.alias("key")).sample(fraction, seed=0).dropna()
    return sample.groupBy("key").agg((F.count("*") / fraction).alias("rows"))
