"""Client behaviour features. None of them is derived from the hostname."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions import clock, measures, urls

FEATURE_COLUMNS = (
    "log_requests",
    "endpoint_ratio",
    "not_found_share",
    "refused_share",
    "cached_share",
    "asset_share",
    "query_share",
    "other_method_share",
    "night_share",
    "hours_of_day",
    "log_size",
    "reads_robots_txt",
)

_NIGHT_END_HOUR = 6


def extract_behaviour_features(records: DataFrame, *keys: str) -> DataFrame:
    """Return one row per ``keys``, with ``requests`` and the non-null :data:`FEATURE_COLUMNS`."""
    endpoint = F.col("endpoint")
    status = F.col("status")
    hour = F.col("hour")
    features = {
        "log_requests": F.log(F.count("*")),
        "endpoint_ratio": measures.approx_distinct_endpoints() / F.count("*"),
        "not_found_share": measures.share(measures.is_not_found()),
        "refused_share": measures.share(measures.is_non_404_client_error()),
        "cached_share": measures.share(status == 304),
        "asset_share": measures.share(urls.is_page_asset(endpoint)),
        "query_share": measures.share(endpoint.contains("?")),
        "other_method_share": measures.share(F.col("http_method") != "GET"),
        "night_share": measures.share(hour < _NIGHT_END_HOUR),
        "hours_of_day": measures.count_distinct_hours(hour),
        "log_size": F.avg(F.log1p("content_size")),
        "reads_robots_txt": F.bool_or(endpoint == "/robots.txt"),
    }
    return (
        records.withColumn("hour", F.hour(clock.parse_timestamp(F.col("log_time"))))
        .groupBy(*keys)
        .agg(
            measures.requests(),
            *[
                F.zeroifnull(features[name].cast("double")).alias(name)
                for name in FEATURE_COLUMNS
            ],
        )
    )
