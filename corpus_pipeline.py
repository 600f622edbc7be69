"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the input data directory.
All stages except the last preserve the input schema, including extra columns, and update
``n_chars`` when they modify the text. Every stage handles nulls, duplicate rows and empty input.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir import scratch, session
from logweir.llm import decontamination, jobs, packing, quality, secret_scan, simhash
from logweir.llm.columns import temp_column_name


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a classifier trained on the labels in ``sf_dir``. Null text scores as empty."""
    score_col = temp_column_name("score")
    scored_df = quality.score(docs, jobs.train_quality_model(spark, sf_dir), score_col)
    return scored_df.filter(F.col(score_col) >= jobs.QUALITY_THRESHOLD).drop(score_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the lowest id. Texts with no words share a group."""
    return simhash.deduplicate(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove long benchmark matches from the rest.

    Rows with null text are kept.
    """
    benchmark_df = jobs.read(spark, sf_dir, "benchmark")
    return _apply_text_transform(
        docs, lambda df: decontamination.decontaminate(df, benchmark_df)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, preserving all rows and null texts."""
    return _apply_text_transform(docs, secret_scan.redact)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows and return each piece with its token ids. Null text is treated as empty."""
    return jobs.explode_pieces_with_checksums(packing.pack(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet for the next stage."""
    docs = jobs.read(spark, sf_dir, "documents")
    previous_snapshot = None
    for _, stage in STAGES:
        snapshot = scratch.snapshot_and_clean_up(stage, spark, docs, sf_dir)
        if previous_snapshot:
            previous_snapshot.discard()
        docs, previous_snapshot = snapshot.frame, snapshot
    return docs


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    if "n_chars" not in docs.columns:
        return transform(docs)
    old_len_col = temp_column_name("length")
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = F.when(length != F.col(old_len_col), length).otherwise(F.col("n_chars"))
    return (
        transform(docs.withColumn(old_len_col, length))
        .withColumn("n_chars", n_chars)
        .drop(old_len_col)
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="the folder to write the packed pieces to")
    args = parser.parse_args()
    spark = session.start(config={"spark.ui.enabled": "false"})
    run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
