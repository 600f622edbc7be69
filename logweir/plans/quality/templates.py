"""Mine log templates from rejected lines, to show which formats the parser should support next.

Variable fields such as addresses, paths and numbers are masked first. Lines are then clustered into
a ``family`` by rejection reason, punctuation and first token. Each cluster keeps only the frequent
tokens at each position and replaces the rest with the wildcard ``<*>``. This is the frequent-word
clustering of Vaarandi, "A Data Clustering Algorithm for Mining Patterns from Event Logs" (2003). It
needs only counts, with no pairwise comparison of lines.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import clock, fields, measures
from logweir.operators import framing, skew
from logweir.scratch import Snapshot
from logweir.sources import tables

WILDCARD = "<*>"

# Masks for fields that are variable in any log format, applied in order. The second host pattern
# matches IPv6 addresses, and a lone dash after a number is treated as a missing number.
MASKS = (
    (r'"[^"]*"', '"<text>"'),
    (r"(?:\\x\p{XDigit}{2})++", "<bytes>"),
    (r"(?<!\S)/\S*", "<path>"),
    (r"(?<!\S)[\w-]++\.[\w.-]++(?!\S)", "<host>"),
    (r"(?<!\S)(?=\S*::|(?:\w++:){7})[\p{XDigit}:]++(?!\S)", "<host>"),
    (rf"\b(?:{'|'.join(clock.MONTHS)})\b", "<month>"),
    (r"(?<!\S)[+-]\d{4}\b", "<zone>"),
    (r"\d+|(?<=\d )-(?!\S)", "<n>"),
)


def extract_rejected_line_templates(
    lines: DataFrame, min_word_share: float = 0.2
) -> DataFrame:
    """Return one row per ``reason`` and ``template`` for the lines that fail to parse.

    A token is kept in a template if at least ``min_word_share`` of its cluster's lines have it at
    that position. In a multi-line cluster, it must also occur in at least two lines. Every rejected
    line maps to exactly one template, so ``line_share`` sums to 1.
    """
    line = F.col("line")
    rejected = framing.strip_lines(
        lines.filter(fields.extract_timestamp(line).isNull())
    )
    masked_counts = Snapshot(
        rejected.groupBy(
            fields.rejection_reason(line).alias("reason"),
            _mask(line).alias("masked"),
            "file_id",
        ).agg(F.count("*").alias("line_count"), F.min(line).alias("example")),
        line_count=F.sum("line_count"),
    )
    tokens = F.split("masked", " ")
    punctuation = F.regexp_replace("masked", r"[\p{L}<>]+", "")
    tokenized = masked_counts.frame.withColumns(
        {"words": tokens, "family": F.concat_ws(" ", "reason", tokens[0], punctuation)}
    )
    template = F.transform(
        "words",
        lambda token, position: F.when(
            F.array_contains("fixed_words", _word_with_position(token, position)), token
        ).otherwise(WILDCARD),
    )
    return (
        _find_frequent_words(tokenized, min_word_share)
        .attach(tokenized)
        .groupBy("reason", F.array_join(template, " ").alias("template"))
        .agg(
            *measures.sum_columns("line_count"),
            (F.sum("line_count") / masked_counts.measured["line_count"]).alias(
                "line_share"
            ),
            F.count_distinct("file_id").alias("files"),
            F.min("example").alias("example"),
        )
    )


def _mask(line: Column) -> Column:
    return reduce(lambda text, mask: F.regexp_replace(text, *mask), MASKS, line)


def _word_with_position(token: Column, position: Column) -> Column:
    return F.struct(position.alias("position"), token.alias("word"))


def _find_frequent_words(tokenized: DataFrame, min_share: float) -> skew.SaltedLookup:
    """Return a lookup of each cluster's frequent tokens, at most ``1 / min_share`` per position."""
    token_counts = (
        tokenized.select(
            "family", "line_count", F.posexplode("words").alias("position", "word")
        )
        .groupBy("family", "position", "word")
        .agg(*measures.sum_columns("line_count"))
    )
    cluster_sizes = tokenized.groupBy("family").agg(
        F.sum("line_count").alias("family_lines"),
        F.sum(F.size("words")).alias("family_words"),
    )
    min_support = F.greatest(
        F.col("family_lines") * min_share, F.least("family_lines", F.lit(2))
    )
    frequent_tokens = (
        skew.SaltedLookup(cluster_sizes, "family", size="family_words")
        .attach(token_counts)
        .filter(F.col("line_count") >= min_support)
        .groupBy("family", "family_words")
        .agg(
            F.collect_list(_word_with_position(F.col("word"), F.col("position"))).alias(
                "fixed_words"
            )
        )
    )
    return skew.SaltedLookup(frequent_tokens, "family", size="family_words")


@job
def mine_rejected_line_templates(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Mine recurring templates from lines that the parser rejects, with counts and examples."""
    return extract_rejected_line_templates(tables.lines(spark, data_dir), **options)
