"""Traffic by folder, route and query parameter.

Each report pre-aggregates by path, endpoint or query string, so only distinct values are parsed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import measures, urls
from logweir.sources import tables


def aggregate_by_folder(records: DataFrame) -> DataFrame:
    """Aggregate requests, distinct paths, 404s and bytes per folder, including its subfolders."""
    return (
        records.filter(F.col("endpoint").startswith("/"))
        .groupBy(urls.path(F.col("endpoint")).alias("path"))
        .agg(measures.requests(), measures.not_found(), measures.total_bytes())
        .select(
            "*",
            F.posexplode(urls.directory_prefixes(F.col("path"))).alias(
                "depth", "folder"
            ),
        )
        .groupBy("folder", "depth")
        .agg(
            *measures.sum_columns("requests"),
            F.count("*").alias("paths"),
            *measures.sum_columns("not_found"),
            measures.sum_bytes(),
        )
    )


def aggregate_by_route(records: DataFrame) -> DataFrame:
    """Aggregate requests, distinct endpoints, errors and mean non-null response size per route."""
    return (
        records.groupBy("endpoint")
        .agg(
            measures.requests(),
            measures.not_found(),
            measures.server_errors(),
            F.sum(F.col("content_size").cast("double")).alias("bytes"),
            F.count("content_size").alias("sizes"),
        )
        .groupBy(urls.route(F.col("endpoint")).alias("route"))
        .agg(
            *measures.sum_columns("requests"),
            F.count("*").alias("endpoints"),
            *measures.sum_columns("not_found", "server_errors"),
            F.try_divide(F.sum("bytes"), F.sum("sizes")).alias("avg_size"),
        )
    )


def summarize_parameter_usage(records: DataFrame) -> DataFrame:
    """Return the occurrence count, request count and most common value of each query parameter."""
    queries = (
        records.filter(F.col("endpoint").contains("?"))
        .groupBy(urls.query_string(F.col("endpoint")).alias("query"))
        .count()
        .withColumn("parameters", urls.parameters(F.col("query")))
    )
    # A request may repeat a parameter, so count requests with one null-valued marker per name.
    request_markers = F.transform(
        F.array_distinct("parameters.param_name"),
        lambda name: F.struct(
            name.alias("param_name"), F.lit(None).cast("string").alias("value")
        ),
    )
    has_value = F.col("value").isNotNull()
    return (
        queries.select("count", F.inline(F.concat("parameters", request_markers)))
        .groupBy("param_name", "value")
        .agg(
            F.sum(F.when(has_value, F.col("count")).otherwise(0)).alias("uses"),
            F.sum(F.when(~has_value, F.col("count"))).alias("requests"),
        )
        .groupBy("param_name")
        .agg(
            *measures.sum_columns("uses", "requests"),
            F.count("value").alias("distinct_values"),
            measures.arg_max("value", by="uses").alias("top_value"),
            F.max("uses").alias("top_value_uses"),
        )
    )


@job
def path_prefix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up requests, 404s and bytes over the site's folder hierarchy."""
    return aggregate_by_folder(tables.records(spark, data_dir))


@job
def route_template_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic and errors per route, merging endpoints that differ in ids and file names."""
    return aggregate_by_route(tables.records(spark, data_dir))


@job
def query_parameter_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which query-string parameters clients send, and their most common values."""
    return summarize_parameter_usage(tables.records(spark, data_dir))
