"""End-to-end model-based and rule-based pipelines that build the catalog from the audit logs."""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metriclode import schemas
from metriclode.functions.sql_outline import extract_core_expression
from metriclode.operators import (
    answers,
    reconciliation,
    reports,
    requests,
    rule_catalog,
)
from metriclode.operators.catalog_checks import count_catalog_rows
from metriclode.operators.catalog_updates import deduplicate_dashboards
from metriclode.operators.inference import ModelClient
from metriclode.operators.jobs import filter_labelled_jobs
from metriclode.operators.responders import (
    Responder,
    live_answers,
    recorded_answers,
    requests_folder,
)
from metriclode.operators.skew import skew_safe_join
from metriclode.operators.standardization import (
    get_dashboard_domains,
    build_domain_definitions,
)
from metriclode.operators.statements import count_report_statements
from metriclode.plans.inputs import load_logs, load_sample, load_template
from metriclode.settings import DEFAULTS, Settings
from metriclode.sources.files import (
    read_requests_jsonl,
    save_table,
    write_csv,
    write_tables_concurrently,
    write_requests_jsonl,
)
from metriclode.sources.filesystem import (
    Location,
    is_complete,
    join_path,
    mark_complete,
)
from metriclode.sources.sizes import materialize_if_large
from metriclode.sources.tables import read_table
from metriclode.sources.workspace import materialize, resolve_output_folder
from metriclode.vocabulary import CONSOLIDATION, IDENTIFICATION, STAGES, STANDARDIZATION

_log = logging.getLogger(__name__)

Catalog = dict[str, DataFrame]


def build_metric_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the rule-based catalog for popular reports and save its five tables as CSV.

    Returns the recommended definitions.
    """
    views, jobs = load_logs(spark, data_dir, settings)
    popular_ids = reports.get_popular_listings(views, settings).select("report_id")
    queries = filter_labelled_jobs(jobs).select("report_id", "query_text")
    catalog = rule_catalog.build_metric_catalog(
        count_report_statements(
            skew_safe_join(
                queries, materialize_if_large(popular_ids), "report_id", "left_semi"
            )
        ),
        materialize_if_large(reports.get_report_names(views)),
        read_table(spark, data_dir, "domain_keywords"),
        settings.min_core_dashboards,
    )
    write_tables_concurrently(
        catalog, resolve_output_folder(spark, output_dir, "rule-catalog"), write_csv
    )
    return catalog["domain_recommendations"]


def run_model_stages(
    spark: SparkSession,
    data_dir: str,
    respond: Responder,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    run_id: str | None = None,
    reconcile: bool = False,
) -> Catalog:
    """Run the extraction and the three model stages, and save the five tables as CSV.

    All output is written to ``<output_dir>/<run_id>`` to isolate runs from each other.

    Args:
        run_id: The run to start or resume. By default, the latest run in ``output_dir`` with the
            same input and settings is resumed if it is incomplete; otherwise a new run starts.
        reconcile: Merge responses across each group's chunks, producing one consolidated metric
            per dashboard and base ID, and one recommendation per domain and logic.
    """
    folder = resolve_output_folder(spark, output_dir, "model-catalog")
    run_dir = join_path(
        folder, run_id or _resolve_run_id(spark, folder, f"{data_dir} {settings}")
    )
    _log.info("catalogue run in %s", run_dir)
    prompts = {
        stage: load_template(spark, data_dir, stage, settings) for stage in STAGES
    }
    catalog: Catalog = {}

    def build_identification_batch() -> DataFrame:
        sample = load_sample(spark, data_dir, settings)
        return requests.identification_requests(
            sample, prompts[IDENTIFICATION], settings
        )

    def build_consolidation_batch() -> DataFrame:
        return requests.consolidation_requests(
            _with_sql_core(catalog["metrics"]),
            deduplicate_dashboards(catalog["dashboards"]),
            prompts[CONSOLIDATION],
            settings,
            settings.chunk_size,
        )

    def build_standardization_batch() -> DataFrame:
        domains = get_dashboard_domains(catalog["dashboards"])
        return requests.standardization_requests(
            catalog["consolidated_metrics"],
            domains,
            prompts[STANDARDIZATION],
            settings,
            reconcile,
        )

    def reconcile_table(name: str, table: DataFrame) -> DataFrame:
        if reconcile and name == "consolidated_metrics":
            return reconciliation.merge_consolidated_metrics(
                materialize(table), catalog["metrics"]
            )
        if reconcile and name == "domain_recommendations":
            return _build_reconciled_library(table, catalog, run_dir)
        return table

    for stage, make_requests in zip(
        STAGES,
        (
            build_identification_batch,
            build_consolidation_batch,
            build_standardization_batch,
        ),
    ):
        catalog |= _run_stage(
            spark, stage, make_requests, respond, reconcile_table, run_dir
        )
    mark_complete(spark, run_dir)
    return catalog


def _resolve_run_id(spark: SparkSession, folder: str, description: str) -> str:
    """Return the ID of the run to resume or start. Runs are numbered per input description."""
    prefix = f"run-{hashlib.sha256(description.encode()).hexdigest()[:8]}-"
    matches = (
        re.fullmatch(rf"{prefix}(\d+)", name)
        for name in Location(spark, folder).names()
    )
    run_number = max((int(match[1]) for match in matches if match), default=1)
    run_number += is_complete(spark, join_path(folder, f"{prefix}{run_number:05d}"))
    return f"{prefix}{run_number:05d}"


def _build_reconciled_library(
    recommendations: DataFrame, catalog: Catalog, run_dir: str
) -> DataFrame:
    parsed_df = materialize(reconciliation.with_recommended_logic(recommendations))
    missing_logic_df = parsed_df.filter(F.isnull("logic")).drop("logic")
    write_csv(missing_logic_df, join_path(run_dir, "recommendations_without_logic"))
    definitions = build_domain_definitions(
        catalog["consolidated_metrics"], catalog["dashboards"]
    )
    return reconciliation.reconcile_recommendations(
        parsed_df.dropna(subset="logic"), definitions
    )


def _with_sql_core(metrics: DataFrame) -> DataFrame:
    """Add ``metric_sql_core``: identification returns queries, but consolidation compares expressions."""
    query = F.col("sql_logic")
    return metrics.withColumn(
        "metric_sql_core", F.coalesce(extract_core_expression(query), query)
    )


def _create_empty_answers(spark: SparkSession) -> DataFrame:
    key_fields = "prediction_id bigint, request_key string, processed_at timestamp"
    return spark.createDataFrame(
        [], f"{key_fields}, json_text string, document string"
    ).limit(0)


def _fetch_usable_answers(
    spark: SparkSession, stage: str, respond: Responder, folder: str
) -> DataFrame:
    """Fetch responses to a stage's saved requests, quarantine rejected ones and return the rest."""
    triaged = answers.triage_responses(
        respond(spark, stage, folder).withColumn("stage", F.lit(stage))
    )
    projected = answers.select_ingestion_columns(triaged, stage)
    usable, _ = answers.split_bad_responses(projected, join_path(folder, "answers"))
    return usable


def _run_stage(
    spark: SparkSession,
    stage: str,
    make_requests: Callable[[], DataFrame],
    respond: Responder,
    finish: Callable[[str, DataFrame], DataFrame],
    run_dir: str,
) -> Catalog:
    folder = join_path(run_dir, stage)
    if is_complete(spark, folder):
        _log.info("%s is already finished", stage)
        table_names = answers.STAGE_TABLE_BUILDERS[stage]
        return {
            name: spark.read.parquet(join_path(folder, name)) for name in table_names
        }

    # Reuse existing requests even if the logs have grown, because stored responses refer to them.
    if not is_complete(spark, requests_folder(folder)):
        write_requests_jsonl(make_requests(), requests_folder(folder))
    if read_requests_jsonl(spark, requests_folder(folder)).isEmpty():
        _log.warning("%s is skipped because it has no input", stage)
        usable = _create_empty_answers(spark)
    else:
        usable = _fetch_usable_answers(spark, stage, respond, folder)
    parsed = answers.build_stage_tables(usable, stage)
    tables = write_tables_concurrently(
        {name: finish(name, parsed[name]) for name in parsed}, folder, save_table
    )
    write_tables_concurrently(tables, run_dir, write_csv)
    mark_complete(spark, folder)
    return tables


def run_catalog_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    run_id: str | None = None,
) -> DataFrame:
    """Build the catalog from recorded model responses and return the saved row counts."""
    respond = recorded_answers(read_table(spark, data_dir, "predictions"))
    return count_catalog_rows(
        run_model_stages(spark, data_dir, respond, output_dir, settings, run_id)
    )


def build_catalog_with_model(
    spark: SparkSession,
    data_dir: str,
    client: ModelClient,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    run_id: str | None = None,
) -> DataFrame:
    """Build the catalog by calling a model at each stage; return the recommended definitions.

    Raises:
        FailedCalls: If any model calls fail. Rerunning with the same arguments retries only the
            failed calls and resumes the run.
    """
    respond = live_answers(client)
    catalog = run_model_stages(
        spark, data_dir, respond, output_dir, settings, run_id, reconcile=True
    )
    return catalog["domain_recommendations"]


def analyze_owner_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    emails: Sequence[str] | None = None,
    respond: Responder | None = None,
) -> DataFrame:
    """Identify and save the metrics in the given owners' reports, and summarize the run.

    Nothing is written if those owners have no reports with sampled jobs.

    Args:
        emails: Owner emails. Defaults to the ``owner_list`` table; an empty list selects all owners.
        respond: Source of model responses. Defaults to the recorded ``predictions`` table.
    """
    if emails is None:
        owners = read_table(spark, data_dir, "owner_list")
    else:
        owners = spark.createDataFrame(
            [(email,) for email in emails], schemas.TABLES["owner_list"]
        )
    template = load_template(spark, data_dir, IDENTIFICATION, settings)
    sample = load_sample(spark, data_dir, settings, owners)
    batch = materialize(requests.identification_requests(sample, template, settings))
    if batch.isEmpty():
        _log.warning("the extraction is empty; nothing is written")
        return _get_report_outcomes(batch, _create_empty_answers(spark))

    folder = resolve_output_folder(spark, output_dir, "owner-reports")
    stage_folder = join_path(folder, IDENTIFICATION)
    write_requests_jsonl(batch, requests_folder(stage_folder))
    respond = respond or recorded_answers(read_table(spark, data_dir, "predictions"))
    latest_responses = materialize(
        answers.get_latest_responses(
            _fetch_usable_answers(spark, IDENTIFICATION, respond, stage_folder)
        )
    )
    write_tables_concurrently(
        answers.build_stage_tables(latest_responses, IDENTIFICATION), folder, write_csv
    )

    outcomes = save_table(
        _get_report_outcomes(batch, latest_responses),
        join_path(folder, "report_outcomes"),
    )
    totals = outcomes.agg(
        F.count("*").alias("requests"),
        F.count("prediction_id").alias("answers"),
        F.coalesce(F.sum("metric_count"), F.lit(0)).alias("metrics"),
    )
    write_csv(totals, join_path(folder, "run_summary"))
    _log.info("%d requests, %d answers, %d metrics", *totals.first())
    return outcomes


def _get_report_outcomes(batch: DataFrame, latest_responses: DataFrame) -> DataFrame:
    responses_df = answers.with_dashboard_labels(latest_responses).select(
        "request_key",
        "prediction_id",
        "business_domain",
        answers.listed_metric_count().alias("metric_count"),
    )
    requests_df = batch.select(
        "request_key", F.size("job_ids").cast("long").alias("sampled_rows")
    )
    return requests_df.join(responses_df, "request_key", "left").withColumnRenamed(
        "request_key", "dashboard_id"
    )
