"""Write weekday reports as single CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir import scratch
from logweir.functions import clock
from logweir.storage import Location

# Use RFC 4180 quoting and disable trimming so that every endpoint round-trips exactly.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_weekday_csv(report: DataFrame, path: str) -> None:
    """Write a materialized report, one row per ``day_of_week``, to the file ``path``, Sunday first.

    An existing report at that path is overwritten only after the new one is fully staged.
    """
    spark = report.sparkSession
    staging = Location(spark, scratch.new_scratch_path(spark, "csv"))
    sort_key = clock.weekday_number(F.col("day_of_week"))
    sorted_df = report.coalesce(1).sortWithinPartitions(
        sort_key.asc_nulls_last(), "day_of_week"
    )
    sorted_df.write.options(**_CSV_OPTIONS).csv(staging.uri)
    (part_file,) = [name for name in staging.names() if name.startswith("part-")]
    (staging / part_file).copy_to(Location(spark, path))
    staging.remove()
