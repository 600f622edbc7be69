"""Predict a visitor's next request with a first-order Markov model, for prefetching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import clock, measures
from logweir.operators import ordering, skew, visits
from logweir.scratch import materialize
from logweir.sources import tables


def split_train_test_transitions(
    records: DataFrame, held_out_days: int = 7
) -> tuple[DataFrame, DataFrame]:
    """Return train and test transition counts, holding out the last ``held_out_days`` dates."""
    day = clock.period_index(F.col("second"), clock.DAY)
    (last_day,) = visits.page_requests(records).agg(F.max(day)).first()
    is_held_out = (day > F.lit(last_day) - held_out_days).alias("is_held_out")
    counts = materialize(
        visits.steps(records)
        .groupBy("from_endpoint", "to_endpoint", is_held_out)
        .count()
    )
    train_counts = counts.filter(~F.col("is_held_out"))
    test_counts = counts.filter("is_held_out")
    return train_counts.drop("is_held_out"), test_counts.drop("is_held_out")


def predict_next_endpoints(transition_counts: DataFrame, limit: int = 3) -> DataFrame:
    """Return up to ``limit`` ranked ``next_endpoint`` predictions for each ``from_endpoint``.

    Observed successors are ranked by transition count, then by overall popularity. If too few were
    observed, the remaining ranks fall back to the most popular targets overall.
    """
    target_stats = transition_counts.groupBy("to_endpoint").agg(
        F.sum("count").alias("popularity"), F.count("*").alias("sources")
    )
    popularity_lookup = skew.SaltedLookup(target_stats, "to_endpoint", size="sources")
    fallback_candidates = (
        popularity_lookup.frame.orderBy(F.desc("popularity"), "to_endpoint")
        .limit(limit + 1)
        .agg(
            F.collect_list(
                F.struct("to_endpoint", "popularity", F.lit(0).alias("count"))
            )
        )
    )
    order_by = [F.desc("count"), F.desc("popularity"), "to_endpoint"]
    successors = popularity_lookup.attach(transition_counts)
    observed = ordering.top_per_group(successors, ["from_endpoint"], order_by, limit)
    observed_candidate = F.array(F.struct("to_endpoint", "popularity", "count"))
    candidates = (
        observed.withColumn(
            "guesses", F.concat(observed_candidate, fallback_candidates.scalar())
        )
        .select("from_endpoint", F.inline_outer("guesses"))
        .filter(F.col("to_endpoint") != F.col("from_endpoint"))
        .groupBy("from_endpoint", "to_endpoint", "popularity")
        .agg(*measures.sum_columns("count"))
    )
    ranked = ordering.top_per_group(candidates, ["from_endpoint"], order_by, limit)
    return ranked.select(
        "from_endpoint", "rank", F.col("to_endpoint").alias("next_endpoint")
    )


def compute_hit_rates(
    predictions: DataFrame, transition_counts: DataFrame
) -> DataFrame:
    """Return the count and share of transitions correctly predicted at each ``rank``.

    Transitions with no matching prediction are counted under a null rank.
    """
    actuals = transition_counts.withColumnRenamed("to_endpoint", "next_endpoint")
    counts_by_rank = materialize(
        actuals.join(predictions, ["from_endpoint", "next_endpoint"], "left")
        .groupBy("rank")
        .agg(F.sum("count").alias("transitions"))
    )
    total = counts_by_rank.agg(F.sum("transitions")).scalar()
    return counts_by_rank.withColumn("share", F.col("transitions") / total)


@job
def predict_next_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the top three endpoints to prefetch after each one, holding out the last week."""
    train_counts, _ = split_train_test_transitions(tables.records(spark, data_dir))
    return predict_next_endpoints(train_counts)


@job
def prefetch_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the prefetch model on the last week, reporting the hit rate at each rank."""
    train_counts, test_counts = split_train_test_transitions(
        tables.records(spark, data_dir)
    )
    return compute_hit_rates(predict_next_endpoints(train_counts), test_counts)
