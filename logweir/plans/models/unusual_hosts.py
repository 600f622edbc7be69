"""Score and rank anomalous daily host activity for security review.

The baseline is a histogram of each metric over all host-days. A host-day's score for a metric is
the negative log10 of its right-tail probability, the fraction of host-days in the same or a higher
bin: 3 means one in a thousand. Its anomaly score is the sum of its metric scores (after Li et al.,
"ECOD: Unsupervised Outlier Detection Using Empirical Cumulative Distribution Functions", 2022).

Only the right tail is scored, so low activity is never anomalous. Behaviour that many hosts share,
such as continuous polling, scores low regardless of its distance from the mean.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import measures
from logweir.operators import ordering, parsing
from logweir.scratch import materialize
from logweir.sources import tables

# Daily metrics, most severe first. When metric scores tie, the first is reported as the reason.
METRIC_COLUMNS = (
    "not_found",
    "refused",
    "other_methods",
    "requests_per_hour",
    "endpoints",
    "total_bytes",
    "requests",
)

# Histogram bins are log-scaled and cover every non-negative bigint.
_BINS_PER_DOUBLING = 4
_NUM_BINS = 64 * _BINS_PER_DOUBLING


def aggregate_daily_activity(records: DataFrame) -> DataFrame:
    """Compute :data:`METRIC_COLUMNS` per known ``host`` and ``log_date``.

    ``endpoints`` is an approximate distinct count.
    """
    return (
        parsing.with_time(records.filter(measures.has_host()))
        .groupBy("host", F.col("time").cast("date").alias("log_date"))
        .agg(
            measures.not_found(),
            F.count_if(measures.is_non_404_client_error()).alias("refused"),
            F.count_if(F.col("http_method") != "GET").alias("other_methods"),
            (F.count("*") / measures.count_distinct_hours(F.hour("time"))).alias(
                "requests_per_hour"
            ),
            measures.approx_distinct_endpoints(),
            measures.total_bytes(),
            measures.requests(),
        )
    )


@dataclass(frozen=True)
class NormalActivity:
    """Baseline activity model. ``surprises`` maps each metric to its per-bin anomaly scores."""

    surprises: dict[str, np.ndarray]

    @classmethod
    def fit(cls, daily_activity: DataFrame) -> "NormalActivity":
        """Fit on :func:`aggregate_daily_activity` output in one aggregation of bounded result size."""
        bins = F.posexplode(F.array(*map(_log_scale_bin, METRIC_COLUMNS))).alias(
            "measure_no", "level"
        )
        counts = np.zeros((len(METRIC_COLUMNS), _NUM_BINS))
        for row in (
            daily_activity.select(bins).groupBy("measure_no", "level").count().collect()
        ):
            counts[row["measure_no"], row["level"]] = row["count"]
        # Clamp tail counts to at least 1 so that bins above the observed maximum get a finite score.
        tail_counts = np.maximum(np.cumsum(counts[:, ::-1], axis=1)[:, ::-1], 1)
        return cls(
            dict(zip(METRIC_COLUMNS, np.log10(tail_counts[:, :1] / tail_counts)))
        )

    def score(self, daily_activity: DataFrame) -> DataFrame:
        """Add the anomaly ``score`` and its top metric as ``reason``. Also works on unseen data."""
        scores = [
            F.get(F.lit(self.surprises[name]), _log_scale_bin(name))
            for name in METRIC_COLUMNS
        ]
        max_position = F.array_position(F.array(*scores), F.greatest(*scores)).cast(
            "int"
        )
        reason = F.get(F.lit(list(METRIC_COLUMNS)), max_position - 1)
        return daily_activity.withColumns({"score": sum(scores), "reason": reason})


def score_daily_anomalies(records: DataFrame) -> DataFrame:
    """Return the anomaly score and underlying metrics for each known host and date.

    ``rank`` orders all host-days by descending score, and ``host_rank`` orders them within a host.
    """
    daily_activity = materialize(aggregate_daily_activity(records))
    scored = NormalActivity.fit(daily_activity).score(daily_activity)
    ranked = ordering.with_rank(scored, [], [F.desc("score"), "host", "log_date"])
    host_rank = F.row_number().over(Window.partitionBy("host").orderBy("rank"))
    return ranked.select(
        "host",
        "log_date",
        "score",
        "reason",
        "rank",
        host_rank.alias("host_rank"),
        *METRIC_COLUMNS
    )


def _log_scale_bin(name: str) -> Column:
    log2_value = F.log2(F.greatest(F.col(name), F.lit(0)) + 1.0)
    return F.rint(log2_value * _BINS_PER_DOUBLING).cast("int")


@job
def score_unusual_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unsupervised baseline of client behaviour and rank host-days by anomaly score."""
    return score_daily_anomalies(tables.records(spark, data_dir))
