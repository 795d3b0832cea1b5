"""Intermediate DataFrames of the larger jobs, exposed for debugging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metriclode.functions.prompts import records_to_json
from metriclode.operators import (
    answers,
    catalog_updates,
    consolidation,
    dashboards,
    jobs,
    metrics,
    reports,
    requests,
    sampling,
    standardization,
)
from metriclode.operators.inference import unpack_requests
from metriclode.operators.responders import requests_folder
from metriclode.plans import inputs
from metriclode.settings import DEFAULTS, Settings
from metriclode.sources.files import read_requests_jsonl, write_requests_jsonl
from metriclode.sources.filesystem import join_path
from metriclode.sources.tables import read_table, read_view_log
from metriclode.sources.workspace import resolve_output_folder


def count_report_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct viewers per report listing, without applying the popularity threshold."""
    return reports.count_report_viewers(read_view_log(spark, data_dir))


def owners_popular_reports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the popular listings whose owner is in the owner list."""
    popular_df = reports.get_popular_listings(
        read_view_log(spark, data_dir, settings), settings
    )
    return reports.filter_by_owners(
        popular_df, read_table(spark, data_dir, "owner_list")
    )


def views_of_popular_reports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the view log filtered to popular reports."""
    views_df = read_view_log(spark, data_dir, settings)
    popular_df = reports.get_popular_listings(views_df, settings)
    return reports.filter_popular_report_views(views_df, popular_df).select(
        *views_df.columns
    )


def known_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the viewers of any popular report. Extraction only considers these users' jobs."""
    views_df = read_view_log(spark, data_dir, settings)
    return reports.get_known_users(
        views_df, reports.get_popular_listings(views_df, settings)
    )


def recent_jobs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the job log entries within the lookback window."""
    return inputs.load_recent_jobs(spark, data_dir, settings)


def labelled_jobs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the job log entries labelled with a report id."""
    return jobs.filter_labelled_jobs(inputs.load_jobs(spark, data_dir, settings))


def eligible_jobs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the recent, labelled job log entries of known users."""
    views_df, job_log_df = inputs.load_recent_logs(spark, data_dir, settings)
    _, users_df = sampling.get_popular_listings_and_users(views_df, settings)
    return sampling.filter_eligible_jobs(job_log_df, users_df, settings)


def sample_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all (eligible job, popular listing) pairs that are candidates for sampling."""
    views_df, job_log_df = inputs.load_recent_logs(spark, data_dir, settings)
    return sampling.project_sampled_jobs(
        sampling.build_candidate_pairs(views_df, job_log_df, settings)
    )


def ranked_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sample candidates with their sampling rank within each report."""
    views_df, job_log_df = inputs.load_recent_logs(spark, data_dir, settings)
    pairs_df = sampling.build_candidate_pairs(views_df, job_log_df, settings)
    return sampling.rank_jobs_by_hash(pairs_df, settings).select(
        *sampling.SAMPLE_COLUMNS, "sample_no"
    )


def ordered_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sorted sample without exporting it."""
    return sampling.order_samples(inputs.load_sample(spark, data_dir, settings))


def named_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join saved metrics to their dashboard names, giving the consolidation stage's input."""
    dashboards_df, metrics_df, _ = inputs.load_saved_catalog(spark, data_dir)
    return requests.attach_dashboard_name(metrics_df, dashboards_df)


def domain_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join saved consolidated metrics to domains, giving the standardization stage's input."""
    dashboards_df, _, consolidated_df = inputs.load_saved_catalog(spark, data_dir)
    return requests.attach_business_domain(consolidated_df, dashboards_df)


def unique_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate saved dashboards by id, keeping the first row ordered by name and domain."""
    return catalog_updates.deduplicate_dashboards(
        read_table(spark, data_dir, "saved_dashboards")
    )


def _serialize_items(packed_df: DataFrame) -> DataFrame:
    return packed_df.withColumn("items", records_to_json("items"))


def packed_sql_samples(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the JSON payload of each identification prompt."""
    return _serialize_items(
        requests.pack_sql_samples(inputs.load_sample(spark, data_dir, settings))
    )


def packed_dashboard_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the JSON payload of each consolidation prompt, chunking large dashboards."""
    named_metrics_df = named_metrics(spark, data_dir)
    return _serialize_items(
        requests.pack_dashboard_metrics(named_metrics_df, settings.chunk_size)
    )


def packed_domain_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the JSON payload of each standardization prompt."""
    domain_metrics_df = domain_metrics(spark, data_dir)
    return _serialize_items(
        requests.pack_domain_metrics(domain_metrics_df, settings.chunk_size)
    )


def export_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the recorded requests as a JSON Lines batch for resubmission, and read it back."""
    path = requests_folder(resolve_output_folder(spark, output_dir, "request-export"))
    write_requests_jsonl(unpack_requests(read_table(spark, data_dir, "requests")), path)
    return unpack_requests(read_requests_jsonl(spark, path)).drop("chunk_no")


def rejected_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the unusable recorded responses, with their rejection reason and raw text."""
    path = join_path(resolve_output_folder(spark, output_dir, "triage"), "answers")
    triaged_df = inputs.load_triaged(spark, data_dir).drop("document")
    _, rejected_df = answers.split_bad_responses(triaged_df, path)
    return rejected_df.select(
        "prediction_id", "stage", "request_key", "status", "error", "response_text"
    )


def data_source_lists(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each dashboard's source tables concatenated into a single string."""
    facts_df = inputs.load_facts(spark, data_dir, settings, "sources")
    return dashboards.list_data_sources(metrics.extract_source_tables(facts_df))


def consolidation_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score how much each dashboard would benefit from consolidating its mined metric variants."""
    metrics_df = metrics.identify_metrics(
        inputs.load_facts(spark, data_dir, settings, "metrics")
    )
    return dashboards.score_consolidation(metrics.assign_base_metric(metrics_df))


def metric_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source metric ids and source tables per dashboard and base metric."""
    return consolidation.build_metric_lineage(
        read_table(spark, data_dir, "saved_metrics")
    )


def metric_types(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each metric definition as core to its domain or dashboard-specific."""
    definitions_df = inputs.load_definitions(spark, data_dir)
    return standardization.classify_metric_type(
        definitions_df, settings.min_core_dashboards
    )
