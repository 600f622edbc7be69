"""Funnel analysis of sessions over an ordered list of steps.

Each host's requests are pre-aggregated to one row per time slot. That row holds a transition table
mapping the step reached before the slot to the step reached after it. Each session then applies its
slots' transitions in order, so a hot host's requests are never collected in a single task and the
log is scanned once regardless of the number of steps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.catalog import job
from logweir.functions import clock, urls
from logweir.operators import visits
from logweir.sources import tables

# Default funnel: search -> directory -> index page -> PDF download.
SEARCH_TO_DOWNLOAD_STEPS = (
    "/search",
    "/library/.*/",
    r"/library/.*/index\.htm",
    r"/library/.*\.pdf",
)


def compute_funnel(
    records: DataFrame,
    steps: Sequence[str] = SEARCH_TO_DOWNLOAD_STEPS,
    gap_seconds: int = visits.SESSION_GAP_SECONDS,
) -> DataFrame:
    """Compute session counts and step-to-step conversion rates by session start date and step.

    ``steps`` are regular expressions that must match the full path. A session reaches a step if it
    matches every step up to and including it at strictly increasing timestamps; other requests may
    occur in between. The first step's ``conversion`` is relative to all sessions for that date.
    """
    if not steps:
        raise ValueError("a funnel needs at least one step")
    slots = visits.aggregate_slot_spans(
        visits.get_host_requests(records).withColumn(
            "step", F.explode_outer(_matching_steps(steps))
        ),
        gap_seconds,
        _step_transitions(len(steps)).alias("progress"),
    )
    ordered_transitions = F.sort_array(F.collect_list(F.struct("slot", "progress")))[
        "progress"
    ]
    furthest_step = F.aggregate(
        ordered_transitions, F.lit(0), lambda acc, transition: transition[acc]
    )
    step_counts = [
        F.count_if(F.col("reached") >= step) for step in range(len(steps) + 1)
    ]
    counts = F.col("counts")
    step_no = F.col("step_no")
    return (
        visits.merge_spans(slots, gap_seconds, furthest_step.alias("reached"))
        .groupBy(clock.to_date(F.col("first_second")).alias("log_date"))
        .agg(F.array(*step_counts).alias("counts"))
        .withColumn("step_no", F.explode(F.sequence(F.lit(1), F.lit(len(steps)))))
        .select(
            "log_date",
            "step_no",
            counts[step_no].alias("sessions"),
            F.try_divide(counts[step_no], counts[step_no - 1]).alias("conversion"),
        )
    )


def _matching_steps(steps: Sequence[str]) -> Column:
    path = urls.path(F.col("endpoint"))
    step_numbers = [
        F.when(path.rlike(rf"(?d)\A(?:{step})\z"), n) for n, step in enumerate(steps, 1)
    ]
    return F.array_compact(F.array(*step_numbers))


def _step_transitions(step_count: int) -> Column:
    """Build an array mapping the number of steps completed before a slot to the number after it."""
    # Break timestamp ties by descending step so that a session advances at most one step per second.
    event = F.when(
        F.col("step").isNotNull(), F.struct("second", -F.col("step"), "step")
    )
    ordered_steps = F.sort_array(F.collect_set(event))["step"]

    def advance_step(current_step: Column, step: Column) -> Column:
        return F.when(step == current_step + 1, step).otherwise(current_step)

    start_steps = F.sequence(F.lit(0), F.lit(step_count))
    return F.transform(
        start_steps, lambda start: F.aggregate(ordered_steps, start, advance_step)
    )


@job
def visit_funnel(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the daily search-to-download funnel to show where sessions drop off."""
    return compute_funnel(tables.records(spark, data_dir), **options)
