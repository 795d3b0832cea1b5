"""Draw fixed-size samples of the warehouse jobs run by each popular report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metriclode.functions.audit import normalize_user, stable_hash
from metriclode.operators import reports
from metriclode.operators.jobs import (
    JOB_COST_COLUMNS,
    filter_labelled_jobs,
    filter_recent_jobs,
    get_report_jobs,
)
from metriclode.operators.sieve import mark_possible_matches
from metriclode.operators.skew import with_row_number, skew_safe_join, top_n_per_group
from metriclode.settings import DEFAULTS, Settings
from metriclode.sources.bucketed_table import BucketedTable
from metriclode.sources.keyed_table import KeyedTable
from metriclode.sources.sizes import is_broadcastable, materialize_if_large
from metriclode.sources.workspace import materialize

SAMPLE_COLUMNS = [
    "job_id",
    "username",
    "report_name",
    "asset_owner",
    "report_id",
    "start_time",
    "end_time",
    "runtime_seconds",
    *JOB_COST_COLUMNS,
    "reservation",
    "query_text",
]


def get_popular_listings_and_users(
    views: DataFrame, settings: Settings = DEFAULTS, owners: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the popular listings, optionally filtered by ``owners``, and their viewers."""
    popular = reports.filter_by_owners(
        materialize_if_large(reports.get_popular_listings(views, settings)), owners
    )
    users = materialize_if_large(reports.get_known_users(views, popular))
    return (
        _limit_listings_per_report(popular, 1) if settings.dedupe_reports else popular
    ), users


def _limit_listings_per_report(popular: DataFrame, limit: int) -> DataFrame:
    return top_n_per_group(
        popular, ["report_id"], ["asset_title", "asset_owner"], limit
    ).drop("rank")


def join_users(
    jobs: DataFrame, users: DataFrame, fold_case: bool, how: str
) -> DataFrame:
    """Join jobs to lowercase ``users``, normalizing job usernames only if ``fold_case`` is set."""
    join_key = normalize_user("username") if fold_case else F.col("username")
    lookup = users.withColumnRenamed("username", "_user")
    joined = skew_safe_join(
        jobs.withColumn("_user", join_key), lookup, "_user", how, ["job_id"]
    )
    return joined.drop("_user")


def filter_jobs_by_known_viewers(
    jobs: DataFrame, users: DataFrame, fold_case: bool = False
) -> DataFrame:
    """Keep jobs run by one of ``users``."""
    return join_users(jobs, users, fold_case, "left_semi")


def filter_eligible_jobs(
    jobs: DataFrame, users: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep recent jobs that a report started on behalf of a known user."""
    recent_jobs = filter_labelled_jobs(
        filter_recent_jobs(jobs, settings.months, settings.as_of)
    )
    return filter_jobs_by_known_viewers(recent_jobs, users, settings.fold_case)


def _select_report_labels(popular: DataFrame) -> DataFrame:
    return popular.select(
        "report_id", F.col("asset_title").alias("report_name"), "asset_owner"
    )


def join_report_listings(
    jobs: DataFrame | BucketedTable, popular: DataFrame
) -> DataFrame:
    """Join each job to every popular listing of its report, adding the title and owner.

    Jobs that are bucketed by ``report_id`` are joined without a shuffle.
    """
    if isinstance(jobs, BucketedTable):
        return jobs.join(_select_report_labels(popular))
    return skew_safe_join(
        jobs, _select_report_labels(popular), "report_id", spread_by=["job_id"]
    )


def build_candidate_pairs(
    views: DataFrame, jobs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every (eligible job, popular listing) pair that could be sampled."""
    popular, users = get_popular_listings_and_users(views, settings)
    return join_report_listings(filter_eligible_jobs(jobs, users, settings), popular)


def sample_key(settings: Settings) -> Column:
    """Return the pseudo-random sort key used to sample a report's jobs."""
    received_micros = F.unix_micros("received_at").cast("string")
    if settings.sample_order == "random":
        return F.xxhash64(F.lit(settings.seed), "entry_id", received_micros)
    if settings.sample_order == "delivery_hash":
        return stable_hash("job_id", received_micros)
    return stable_hash("job_id")


def _sample_sort_columns(df: DataFrame) -> list[str]:
    """Return ``sample_key`` plus tie-breakers that make the sort independent of input order."""
    return ["sample_key", *(name for name in SAMPLE_COLUMNS if name in df.columns)]


def rank_jobs_by_hash(pairs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Rank each report's jobs in ``sample_no``. A sample of any size is a prefix of the ranking."""
    keyed = pairs.withColumn("sample_key", sample_key(settings))
    return with_row_number(
        keyed, ["report_id"], _sample_sort_columns(keyed), "sample_no"
    ).drop("sample_key")


def sample_per_report(df: DataFrame, size: int = DEFAULTS.sample_size) -> DataFrame:
    """Return the first ``size`` rows per report by ``sample_key``, numbered in ``sample_no``."""
    return top_n_per_group(
        df, ["report_id"], _sample_sort_columns(df), size, "sample_no"
    )


def sample_pairs(
    jobs: DataFrame, popular: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top (job, popular listing) pairs per report, with their ``sample_key``.

    A pair can only be in the top ``n`` if both its job and its listing are. Both sides are limited
    to ``n`` rows per report before the join, so even the busiest report yields at most ``n * n``
    pairs, and all three rankings share the same partitioning.
    """
    size = settings.sample_size
    top_jobs = sample_per_report(
        jobs.withColumn("sample_key", sample_key(settings)), size
    )
    top_labels = _select_report_labels(_limit_listings_per_report(popular, size))
    return sample_per_report(top_jobs.join(top_labels, "report_id"), size)


def project_sampled_jobs(pairs: DataFrame) -> DataFrame:
    """Select the output columns of a sample."""
    return pairs.select(*SAMPLE_COLUMNS)


def order_samples(sample: DataFrame) -> DataFrame:
    """Sort a sample by report title, then job id."""
    return sample.orderBy("report_name", "job_id")


def sample_popular_report_jobs(
    views: DataFrame,
    jobs: DataFrame,
    settings: Settings = DEFAULTS,
    owners: DataFrame | None = None,
) -> DataFrame:
    """Return a deterministic sample of the recent jobs that known users ran on each popular report.

    Args:
        owners: Owner email addresses that restrict the reports, and therefore the known users.
    """
    popular, users = get_popular_listings_and_users(views, settings, owners)
    if not is_broadcastable(users):
        jobs = _prefilter_sample_candidates(jobs, users, settings)
    candidates = filter_eligible_jobs(jobs, users, settings)
    return project_sampled_jobs(sample_pairs(candidates, popular, settings))


def _prefilter_sample_candidates(
    jobs: DataFrame, users: DataFrame, settings: Settings
) -> DataFrame:
    """Return a small superset of the jobs that will be sampled, without shuffling any SQL text."""
    key = ["report_id", "sample_key"]
    keyed = filter_recent_jobs(jobs, settings.months, settings.as_of)
    keyed = keyed.withColumn("sample_key", sample_key(settings))
    eligible = filter_eligible_jobs(
        keyed.select(*key, "job_id", "username", "received_at"), users, settings
    )
    top_keys = top_n_per_group(
        eligible.select(*key), ["report_id"], ["sample_key"], settings.sample_size
    )
    marked = mark_possible_matches(keyed, top_keys.select(*key), "is_likely")
    return materialize(marked.filter("is_likely").select(*jobs.columns))


def sample_cleaned_report_jobs(
    views: DataFrame, jobs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sample jobs after normalizing and deduplicating reports, users and jobs."""
    viewers = materialize_if_large(reports.get_report_viewers(views))
    viewer_counts = viewers.groupBy("report_id").agg(F.count("*").alias("viewers"))
    popular = reports.filter_popular_reports(
        viewer_counts, settings.min_viewers
    ).select("report_id")
    users = reports.get_distinct_viewers(
        skew_safe_join(viewers, popular, "report_id", "left_semi")
    )

    detail_columns = ["start_time", "runtime_seconds", "query_text"]
    report_jobs = get_report_jobs(jobs, "received_at", "username", *detail_columns)
    recent_jobs = materialize_if_large(
        filter_recent_jobs(report_jobs, settings.months, settings.as_of)
    )
    sample = top_n_per_group(
        filter_jobs_by_known_viewers(
            recent_jobs, materialize_if_large(users), fold_case=True
        ),
        ["report_id"],
        [stable_hash("job_id"), "job_id"],
        settings.sample_size,
        "sample_no",
    )
    return sample.join(
        reports.get_report_names(views).join(popular, "report_id"), "report_id"
    ).select(
        "report_id",
        "sample_no",
        "job_id",
        "username",
        "report_name",
        "report_owner",
        *detail_columns,
    )


def random_sample_per_report(candidates: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows per report uniformly without replacement, reproducibly for a given seed.

    Each row gets an exponentially distributed arrival time derived from the seed and its values,
    and the earliest arrivals are selected. Duplicate rows each need their own chance of selection
    but hash identically, so they are counted and only their first ``size`` order statistics are
    generated: after ``i`` of ``n`` arrivals, the time to the next is exponential with rate
    ``n - i`` (Renyi, 1953).
    """
    row_counts = candidates.groupBy(*candidates.columns).agg(
        F.count("*").alias("copies")
    )
    row_hash = F.xxhash64(F.lit(seed), F.to_json(F.struct(*candidates.columns)))

    def add_interarrival_time(acc: Column, index: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64("identity", index), 11) + 0.5
        ) / 2**53
        return acc - F.log(uniform) / (F.col("copies") - index)

    arrivals = (
        row_counts.withColumn("identity", row_hash)
        .withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.least("copies", F.lit(size)) - 1))
        )
        .withColumn(
            "arrival",
            F.aggregate(
                F.sequence(F.lit(0), "copy"), F.lit(0.0), add_interarrival_time
            ),
        )
    )
    sample = top_n_per_group(
        arrivals, ["report_id"], ["arrival", "identity"], size, "sample_no"
    )
    totals = row_counts.groupBy("report_id").agg(
        F.sum("copies").alias("candidate_count")
    )
    other_columns = [name for name in candidates.columns if name != "report_id"]
    return sample.join(totals, "report_id").select(
        "report_id", "sample_no", "candidate_count", *other_columns
    )


def sample_jobs_at_random(
    views: DataFrame, jobs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sample uniformly from the same candidate pairs as :func:`sample_popular_report_jobs`."""
    candidates = build_candidate_pairs(views, jobs, settings).select(
        "report_id", "job_id", "username", "report_name", "query_text"
    )
    return random_sample_per_report(candidates, settings.sample_size, settings.seed)


def _union_with_side(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.withColumn("side", F.lit(-1)).unionByName(
        new.withColumn("side", F.lit(1))
    )


def compare_samples(old: DataFrame, new: DataFrame) -> DataFrame:
    """Label each sampled job as added, dropped or kept, and flag reports whose jobs changed."""
    change_kind = (
        F.when(F.min("side") > 0, "added")
        .when(F.max("side") < 0, "dropped")
        .otherwise("kept")
    )
    changes = (
        _union_with_side(old, new)
        .groupBy("report_id", "job_id")
        .agg(change_kind.alias("change_kind"))
    )
    # Window partitions stay small: each report has at most two samples' worth of rows.
    report_changed = F.bool_or(F.col("change_kind") != "kept").over(
        Window.partitionBy("report_id")
    )
    return changes.withColumn("report_changed", report_changed)


def replace_stored_sample(table: KeyedTable, new: DataFrame) -> None:
    """Sync a sample table keyed by report with ``new``, writing only the reports that changed."""
    changed_reports = materialize(
        _union_with_side(table.read(), new)
        .groupBy(*SAMPLE_COLUMNS)
        .agg(F.sum("side").alias("surplus"))
        .filter(F.col("surplus") != 0)
        .select("report_id")
        .distinct()
    )
    if not changed_reports.isEmpty():
        table.upsert(
            new.join(changed_reports, "report_id", "left_semi"), deleted=changed_reports
        )
