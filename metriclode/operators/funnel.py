"""Diagnose a small or empty extraction by counting the records remaining after each step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metriclode.functions.columns import zero_if_null
from metriclode.operators import sampling
from metriclode.operators.jobs import is_recent
from metriclode.operators.skew import skew_safe_join
from metriclode.settings import DEFAULTS, Settings
from metriclode.sources.workspace import materialize

STEPS = ("logged", "recent", "labelled", "known_user", "popular", "paired", "sampled")
_STEP_NUMBERS = {name: number for number, name in enumerate(STEPS, start=1)}


def extraction_funnel(
    views: DataFrame, jobs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows, jobs and reports remaining after each extraction step.

    Each log row is tagged once with the last step that it reaches. A job or report takes the
    maximum step of its rows, which avoids a separate distinct count per step.
    """
    tagged = materialize(_tag_last_step_reached(views, jobs, settings))
    pair_no = F.explode(
        F.sequence(F.lit(1), F.least("listings", F.lit(settings.sample_size)))
    )
    pairs = tagged.filter(F.col("last_step") == _STEP_NUMBERS["paired"]).withColumn(
        "pair_no", pair_no
    )
    sampled = sampling.sample_per_report(pairs, settings.sample_size).select(
        *tagged.columns
    )
    return _count(
        tagged.unionByName(
            sampled.withColumn("last_step", F.lit(_STEP_NUMBERS["sampled"]))
        )
    )


def _tag_last_step_reached(
    views: DataFrame, jobs: DataFrame, settings: Settings
) -> DataFrame:
    popular_listings, users = sampling.get_popular_listings_and_users(views, settings)
    listing_counts = popular_listings.groupBy("report_id").agg(
        F.count("*").alias("listings")
    )
    known_users = users.withColumn("is_known", F.lit(True))
    with_user = sampling.join_users(jobs, known_users, settings.fold_case, "left")
    last_step = (
        F.when(~is_recent(settings.months, settings.as_of), _STEP_NUMBERS["logged"])
        .when(F.col("report_id").isNull(), _STEP_NUMBERS["recent"])
        .when(F.col("is_known").isNull(), _STEP_NUMBERS["labelled"])
        .when(F.col("listings").isNull(), _STEP_NUMBERS["known_user"])
        .otherwise(_STEP_NUMBERS["paired"])
    )
    return skew_safe_join(
        with_user, listing_counts, "report_id", "left", ["job_id"]
    ).select(
        "job_id",
        "report_id",
        "listings",
        sampling.sample_key(settings).alias("sample_key"),
        last_step.alias("last_step"),
    )


def _count(tagged: DataFrame) -> DataFrame:
    step = F.col("step_no")
    last_step = F.col("last_step")

    def explode_steps(df: DataFrame, weight: Column, name: str) -> DataFrame:
        steps = df.withColumn("step_no", F.explode(F.sequence(F.lit(1), last_step)))
        return steps.select(step, weight.alias(name))

    def explode_steps_per_key(key: str, name: str) -> DataFrame:
        max_steps = (
            tagged.dropna(subset=key)
            .groupBy(key)
            .agg(F.max(last_step).alias("last_step"))
        )
        return explode_steps(max_steps, F.lit(1), name)

    # Sampled pairs are extra rows that count in the last step only.
    row_weight = (
        F.when(last_step == _STEP_NUMBERS["sampled"], (step == last_step).cast("int"))
        .when(step == _STEP_NUMBERS["paired"], F.col("listings"))
        .otherwise(1)
    )
    all_steps = tagged.sparkSession.range(1, len(STEPS) + 1, numPartitions=1)
    count_columns = ["row_count", "job_count", "report_count"]
    step_name = F.element_at(F.lit(list(STEPS)), step).alias("step_name")
    return (
        all_steps.select(F.col("id").cast("int").alias("step_no"))
        .unionByName(
            explode_steps(tagged, row_weight, "row_count"), allowMissingColumns=True
        )
        .unionByName(
            explode_steps_per_key("job_id", "job_count"), allowMissingColumns=True
        )
        .unionByName(
            explode_steps_per_key("report_id", "report_count"), allowMissingColumns=True
        )
        .groupBy(step)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .select(step, step_name, *zero_if_null(*count_columns))
    )
