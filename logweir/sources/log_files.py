"""Raw log sources: UTF-8 text files or a Parquet table of log lines.

Both sources raise an error on a missing path and implement the same three methods:

``lines(spark)``
    Returns ``file_id`` and ``line``, in no particular order.
``portions(spark)``
    Splits the logs into batches of whole files, each small enough to frame in a single pass.
``frames(spark, frame_size)``
    Returns each file's frames of ``frame_size`` consecutive lines, and its line count (``lines``).
"""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir import schemas, session
from logweir.operators import framing, skew, split_framing
from logweir.sources import file_streams

_RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": "true"}


@dataclass(frozen=True)
class LineTable:
    """A Parquet table of ``file_id``, ``byte_offset`` and ``line``."""

    path: str

    def lines(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(schemas.LINES_SCHEMA).parquet(self.path)

    def portions(self, spark: SparkSession) -> list["LineTable"]:
        return [self]

    def frames(
        self, spark: SparkSession, frame_size: int
    ) -> tuple[DataFrame, DataFrame]:
        lines = self.lines(spark)
        line_counts = lines.groupBy("file_id").agg(F.count("*").alias("lines"))
        return framing.frame_lines(lines, frame_size), line_counts


@dataclass(frozen=True)
class TextFiles:
    """Text logs in a file, directory tree or glob, with LF, CR or CRLF line endings.

    A file's ID is the number captured from its URI by the first group of ``id_pattern``, or a hash
    of the URI by default. ``portion`` selects a batch of files as ``(batch_index, num_batches)``.
    """

    path: str
    id_pattern: str | None = None
    portion: tuple[int, int] = (0, 1)

    def lines(self, spark: SparkSession) -> DataFrame:
        return self._scan(self._text(spark))

    def portions(self, spark: SparkSession) -> list["TextFiles"]:
        files = (
            spark.read.format("binaryFile")
            .options(**_RECURSIVE_LOOKUP_OPTIONS)
            .load(self.path)
        )
        num_files, num_distinct_ids, total_bytes = files.agg(
            F.count("*"),
            F.count_distinct(self._file_id(F.col("path"))),
            F.sum("length"),
        ).first()
        if num_distinct_ids < num_files:
            raise ValueError(f"not every file in {self.path} has an id of its own")
        estimated_splits = num_files + (
            total_bytes or 0
        ) / session.get_max_partition_bytes(spark)
        num_batches = max(math.ceil(estimated_splits / split_framing.SPLITS_AT_ONCE), 1)
        return [
            replace(self, portion=(index, num_batches)) for index in range(num_batches)
        ]

    def frames(
        self, spark: SparkSession, frame_size: int
    ) -> tuple[DataFrame, DataFrame]:
        text_df = self._text(spark)
        is_small = F.col("_metadata.file_size") <= session.get_max_partition_bytes(
            spark
        )
        small_file_frames, small_file_counts = split_framing.frame_small_files(
            self._scan(text_df.filter(is_small)), frame_size
        )
        large_file_frames, splits = split_framing.frame_splits(
            self._scan(text_df.filter(~is_small)), frame_size
        )
        line_counts = (
            small_file_counts.unionByName(splits.select("file_id", "lines"))
            .unionByName(self._listed_files(text_df))
            .groupBy("file_id")
            .agg(F.sum("lines").alias("lines"))
        )
        return large_file_frames.unionByName(small_file_frames), line_counts

    def follow(self, spark: SparkSession) -> DataFrame:
        """Stream ``line`` rows from existing and newly arriving files in the directory.

        Each file is read only once, so a log should be moved here only after it is fully written.
        """
        reader = file_streams.create_stream_reader(spark, _RECURSIVE_LOOKUP_OPTIONS)
        return reader.text(file_streams.pattern(spark, self.path)).select(
            _line_column()
        )

    def _text(self, spark: SparkSession) -> DataFrame:
        return spark.read.options(**_RECURSIVE_LOOKUP_OPTIONS).text(self.path)

    def _scan(self, text_df: DataFrame) -> DataFrame:
        lines = text_df.select(
            self._file_id(F.col("_metadata.file_path")),
            F.col("_metadata.file_block_start").alias("split_start"),
            _line_column(),
        )
        # Skip the filter for a single batch, since it recomputes the file ID for every line.
        _, num_batches = self.portion
        return lines.filter(self._is_in_portion()) if num_batches > 1 else lines

    def _listed_files(self, text_df: DataFrame) -> DataFrame:
        """Return one row per file with ``lines`` set to 0, since a scan skips empty files.

        Reuses Spark's existing file listing, which stays in the JVM.
        """
        spark = text_df.sparkSession
        paths = spark._jvm.scala.Predef.genericWrapArray(
            text_df._jdf.inputFiles()
        ).toSeq()
        string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
        paths_df = DataFrame(
            spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
        )
        # Normalize URIs: the listing returns file:///a, while a scan returns file:/a.
        uri = F.replace("value", F.lit(":///"), F.lit(":/"))
        files = paths_df.select(self._file_id(uri), F.lit(0).alias("lines"))
        return files.filter(self._is_in_portion())

    def _file_id(self, uri: Column) -> Column:
        if self.id_pattern is None:
            return F.xxhash64(uri).alias("file_id")
        return (
            F.regexp_extract(uri, self.id_pattern, 1)
            .try_cast("bigint")
            .alias("file_id")
        )

    def _is_in_portion(self) -> Column:
        batch_index, num_batches = self.portion
        return skew.assign_salt(F.lit(num_batches), "file_id") == batch_index


def open_logs(path: str, file_id_pattern: str | None = None) -> LineTable | TextFiles:
    """Return a :class:`LineTable` for a ``.parquet`` path, or :class:`TextFiles` otherwise."""
    if path.rstrip("/").endswith(".parquet"):
        return LineTable(path)
    return TextFiles(path, file_id_pattern)


def _line_column() -> Column:
    return F.make_valid_utf8("value").alias("line")
