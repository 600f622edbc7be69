"""Traffic spike detection and attribution to a host or endpoint."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import clock
from logweir.operators import timeline
from logweir.scratch import materialize
from logweir.sources import tables

_CONTRIBUTOR_COLUMNS = ("host", "endpoint")


def find_spike_causes(
    records: DataFrame, spreads: float = 6, weeks: int = 26
) -> DataFrame:
    """Return each spike with the known host and endpoint that most exceeded their own baselines.

    An hour's baseline (``usual``) is the median for the same weekday and hour within ``weeks``
    weeks on either side, excluding dates with no requests. A spike exceeds it by more than
    ``spreads`` median absolute deviations (MAD, floored at 1). ``cause`` is ``one_host`` if one
    host accounts for at least half of the excess, else ``one_endpoint`` if one endpoint does, and
    otherwise ``broad``.
    """
    spikes = materialize(_detect_spikes(records, spreads, weeks))
    attribution_threshold = (F.col("requests") - F.col("usual")) / 2
    cause = (
        F.when(F.col("top_host_excess") >= attribution_threshold, "one_host")
        .when(F.col("top_endpoint_excess") >= attribution_threshold, "one_endpoint")
        .otherwise("broad")
    )
    hour_start = clock.from_epoch_seconds(F.col("spike") * clock.HOUR).alias(
        "hour_start"
    )
    return (
        spikes.select("spike", hour_start, "requests", "usual")
        .join(_find_top_contributors(records, spikes), "spike", "left")
        .withColumn("cause", cause)
        .drop("spike")
    )


def _detect_spikes(records: DataFrame, spreads: float, weeks: int) -> DataFrame:
    radius_hours = weeks * timeline.HOURS_PER_WEEK
    day_window = Window.partitionBy(F.floor(F.col("hour_no") / timeline.HOURS_PER_DAY))
    hour_of_week_window = Window.partitionBy(F.pmod("hour_no", timeline.HOURS_PER_WEEK))
    baseline_window = hour_of_week_window.orderBy("hour_no").rangeBetween(
        -radius_hours, radius_hours
    )
    mad = _median(F.transform("peers.requests", lambda x: F.abs(x - F.col("usual"))))
    return (
        timeline.build_hourly_series(records)
        .counts.withColumn("is_logged", F.max("requests").over(day_window) > 0)
        .filter("is_logged")
        .withColumn(
            "peers",
            F.collect_list(F.struct("hour_no", "requests")).over(baseline_window),
        )
        .withColumn("usual", _median(F.col("peers.requests")))
        .filter(
            F.col("requests") - F.col("usual") > spreads * F.greatest(mad, F.lit(1))
        )
        .selectExpr("hour_no AS spike", "requests", "usual", "peers.hour_no AS peers")
    )


def _find_top_contributors(records: DataFrame, spikes: DataFrame) -> DataFrame:
    """Return each spike's top host and endpoint by positive excess; ties go to the smallest."""
    # Safe to broadcast: there are fewer than 250,000 (spike, hour) pairs per year of logs.
    baseline_hours = spikes.select(
        "spike", F.size("peers").alias("n"), F.explode("peers").alias("hour_no")
    )
    contributor_map = F.create_map(
        *[expr for name in _CONTRIBUTOR_COLUMNS for expr in (F.lit(name), F.col(name))]
    )
    zero_padding = F.array_repeat(
        F.lit(0).cast("bigint"), F.col("n") - F.size("counts")
    )
    excess_counts = (
        timeline.with_hour_no(records)
        .join(F.broadcast(baseline_hours), "hour_no", "left_semi")
        .select("hour_no", F.explode(contributor_map).alias("kind", "suspect"))
        .filter(F.col("suspect") != "")
        .groupBy("hour_no", "kind", "suspect")
        .count()
        .join(F.broadcast(baseline_hours), "hour_no")
        .groupBy("spike", "n", "kind", "suspect")
        .agg(
            F.sum(F.when(F.col("hour_no") == F.col("spike"), F.col("count"))).alias(
                "during"
            ),
            F.collect_list("count").alias("counts"),
        )
        .withColumn(
            "excess", F.col("during") - _median(F.concat("counts", zero_padding))
        )
        .filter(F.col("excess") > 0)
    )
    aggregates = []
    for name in _CONTRIBUTOR_COLUMNS:
        top = F.min(
            F.when(
                F.col("kind") == name, F.struct(-F.col("excess"), "suspect", "excess")
            )
        )
        aggregates.append(top["suspect"].alias(f"top_{name}"))
        aggregates.append(top["excess"].alias(f"top_{name}_excess"))
    return excess_counts.groupBy("spike").agg(*aggregates)


def _median(values: Column) -> Column:
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        sorted_values[F.shiftright(size - 1, 1)] + sorted_values[F.shiftright(size, 1)]
    ) / 2


@job
def traffic_spike_causes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Attribute each traffic spike to a single host, a single endpoint or a broad increase."""
    return find_spike_causes(tables.records(spark, data_dir), **options)
