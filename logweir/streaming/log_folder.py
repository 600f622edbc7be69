"""Streaming ingestion of log files from a directory, for deployments without a message broker."""

from pyspark.sql import DataFrame, SparkSession

from logweir.operators import framing, parsing
from logweir.sources.log_files import TextFiles
from logweir.streaming import ingest
from logweir.streaming.runs import FOLLOW, RunFolder, Schedule


def ingest_folder(
    spark: SparkSession, input_dir: str, run: RunFolder, schedule: Schedule = FOLLOW
) -> DataFrame:
    """Ingest each text file in a directory once, and return the run's records table.

    The checkpoint tracks processed files, so a resumed run ingests only new ones.
    """
    lines_df = framing.strip_lines(TextFiles(input_dir).follow(spark))
    return ingest.land(parsing.to_records(lines_df), run, schedule, "folder")
