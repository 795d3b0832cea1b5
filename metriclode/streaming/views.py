"""Streaming jobs that incrementally update tables from the BI tool's view log.

``views`` is the output of :func:`metriclode.streaming.runner.stream_views`. Each job needs its own
``output_dir`` and resumes from it; for ``every`` see :func:`metriclode.streaming.runner.start`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metriclode.functions.audit import DAY, SECOND, normalize_user, epoch_period_index
from metriclode.functions.columns import fingerprint, let
from metriclode.operators.reports import LISTING_KEY, filter_popular_reports
from metriclode.operators.skew import top_n_per_group
from metriclode.settings import DEFAULTS
from metriclode.sources.filesystem import join_path
from metriclode.sources.keyed_table import (
    AggregateTable,
    AppendTable,
    hash_partitioning,
    range_partitioning,
)
from metriclode.sources.workspace import materialize
from metriclode.streaming.runner import RunningJob, for_each_batch, for_each_update

_PARTITION_LENGTH = 7 * DAY
# Longer periods replicate fewer jobs into the previous period, but join each job to more views.
_SPANS_PER_PERIOD = 8


def track_popular_reports(
    views: DataFrame,
    output_dir: str,
    min_viewers: int = DEFAULTS.min_viewers,
    every: str | None = None,
) -> RunningJob:
    """Maintain a table of popular listings, with viewer counts and the time they became popular.

    Spark's state store holds each viewer's first view of a listing. Each micro-batch writes the new
    viewer count and the earliest viewers per listing without reading the stored table. Late events
    can therefore move ``popular_since`` earlier, and viewers never need to be recounted.
    """
    listing_columns = [*LISTING_KEY, "report_id"]
    key_columns = ["listing_id", *listing_columns]
    # Each micro-batch has a unique timestamp that stays the same when the batch is replayed.
    views_df = views.dropna(subset="viewer").withColumn(
        "batch_time", F.current_timestamp()
    )
    first_views_df = (
        views_df.groupBy(*listing_columns, "viewer")
        .agg(
            F.min("event_time").alias("event_time"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .withColumn("listing_id", fingerprint(*LISTING_KEY))
    )

    def aggregate_by_listing(df: DataFrame) -> DataFrame:
        earliest_views = F.collect_list(F.struct("event_time", "viewer"))
        counts_df = df.groupBy("listing_id").agg(F.count_if("is_new").alias("viewers"))
        return (
            top_n_per_group(df, ["listing_id"], ["event_time", "viewer"], min_viewers)
            .groupBy(*key_columns)
            .agg(earliest_views.alias("earliest"))
            .join(counts_df, "listing_id")
        )

    def deduplicate_by_viewer(sorted_views: Column) -> Column:
        viewers = sorted_views["viewer"]
        return F.filter(
            sorted_views,
            lambda view, i: F.array_position(viewers, view["viewer"]) == i + 1,
        )

    sorted_views = F.sort_array(F.flatten(F.collect_list("earliest")))
    listings_table = AggregateTable(
        views.sparkSession,
        join_path(output_dir, "listings"),
        aggregate_by_listing(first_views_df).schema,
        key_columns,
        hash_partitioning("listing_id"),
        combine=[
            F.slice(let(sorted_views, deduplicate_by_viewer), 1, min_viewers).alias(
                "earliest"
            ),
            F.sum("viewers").alias("viewers"),
        ],
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        listings_table.add(aggregate_by_listing(batch_df), tag)

    def read_popular_listings() -> DataFrame:
        popular_since = F.get("earliest", min_viewers - 1)["event_time"].alias(
            "popular_since"
        )
        popular_df = filter_popular_reports(listings_table.read(), min_viewers)
        return popular_df.select(*listing_columns, "viewers", popular_since)

    return RunningJob(
        for_each_update(first_views_df, process_batch, output_dir, every),
        read_popular_listings,
    )


def match_views_to_jobs(
    views: DataFrame,
    job_events: DataFrame,
    output_dir: str,
    max_delay_seconds: int = 60,
    every: str | None = None,
) -> RunningJob:
    """Append (view, job) pairs where the viewer started a job on the same report shortly after.

    Both streams are appended to one timeline table. Each new event is joined to the other stream's
    events in the same time range, so the result does not depend on arrival order or lateness.
    """
    spark = views.sparkSession
    max_delay = max_delay_seconds * SECOND

    def to_timeline_events(
        df: DataFrame, is_view: bool, id_col: str, user_col: str, time_col: str
    ) -> DataFrame:
        return df.select(
            "report_id",
            normalize_user(user_col).alias("user"),
            F.lit(is_view).alias("is_view"),
            F.col(id_col).alias("row_id"),
            F.unix_micros(time_col).alias("instant"),
        ).dropna()

    events_df = to_timeline_events(
        views, True, "event_id", "viewer", "event_time"
    ).unionByName(
        to_timeline_events(job_events, False, "entry_id", "username", "start_time")
    )
    partitioning = range_partitioning("instant", max(_PARTITION_LENGTH, 2 * max_delay))
    timeline_path = join_path(output_dir, "timeline")
    matches_path = join_path(output_dir, "matches")
    timeline_table = AppendTable(
        spark, timeline_path, events_df.schema, events_df.columns, partitioning
    )
    schema = "event_id bigint, entry_id bigint, report_id string, instant bigint"
    matches_table = AppendTable(
        spark, matches_path, schema, ["event_id", "entry_id"], partitioning
    )

    def read_join_side(side_filter: Column) -> DataFrame:
        new_df = timeline_table.last_load()
        stored_df = timeline_table.read(
            near=new_df.filter(~side_filter), margin=max_delay, before_last=True
        )
        combined_df = new_df.withColumn("is_new", F.lit(True)).union(
            stored_df.withColumn("is_new", F.lit(False))
        )
        return combined_df.filter(side_filter).drop("is_view")

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        timeline_table.append(batch_df, tag)
        pairs_df = materialize(
            _join_within_span(
                read_join_side(F.col("is_view")),
                read_join_side(~F.col("is_view")),
                max_delay,
            )
        )
        matches_table.insert_new(pairs_df, tag, near=pairs_df)

    def read_matches() -> DataFrame:
        matches_df = matches_table.read().withColumn(
            "event_time", F.timestamp_micros("instant")
        )
        return matches_df.drop("instant")

    return RunningJob(
        for_each_batch(events_df, process_batch, output_dir, every), read_matches
    )


def _join_within_span(views: DataFrame, jobs: DataFrame, max_delay: int) -> DataFrame:
    """Range-join views to jobs at most ``max_delay`` later, where either side has ``is_new`` set."""
    join_keys = ["report_id", "user", "period"]
    instant = F.col("instant")
    period_length = max(max_delay * _SPANS_PER_PERIOD, SECOND)

    def bucket_by_period(df: DataFrame, alias: str, *timestamps: Column) -> DataFrame:
        periods = F.array_distinct(
            F.array(*(epoch_period_index(ts, period_length) for ts in timestamps))
        )
        # Repartition on the join keys so that deduplication and the join share one shuffle.
        partitioned_df = df.withColumn("period", F.explode(periods)).repartition(
            *join_keys
        )
        return partitioned_df.distinct().alias(alias).hint("merge")

    return (
        bucket_by_period(views, "visit", instant)
        .join(bucket_by_period(jobs, "job", instant, instant - max_delay), join_keys)
        .filter(F.col("visit.is_new") | F.col("job.is_new"))
        .filter((F.col("job.instant") - F.col("visit.instant")).between(0, max_delay))
        .select(
            F.col("visit.row_id").alias("event_id"),
            F.col("job.row_id").alias("entry_id"),
            "report_id",
            "visit.instant",
        )
        .distinct()
    )
