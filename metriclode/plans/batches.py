"""Per-stage batch jobs that write requests, run inference and ingest model responses."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metriclode.operators import answers, inference, open_tables, requests, salvage
from metriclode.operators.answer_records import RECORD_TABLES, extract_response_records
from metriclode.operators.answer_tree import TreePrompts, analyze_groups_hierarchically
from metriclode.operators.inference import ModelClient
from metriclode.operators.responders import requests_folder
from metriclode.plans.governance import build_governed_library
from metriclode.plans.inputs import (
    load_predictions,
    load_sample,
    load_template,
    load_triaged,
    load_usable,
)
from metriclode.settings import DEFAULTS, Settings
from metriclode.sources.files import (
    save_table,
    write_csv,
    write_tables_concurrently,
    write_parquet,
    write_requests_jsonl,
    write_stage_outputs,
)
from metriclode.sources.filesystem import join_path
from metriclode.sources.prediction_files import read_predictions_jsonl
from metriclode.sources.tables import read_table
from metriclode.sources.templates import BUNDLED_TEMPLATES, read_prompt_file
from metriclode.sources.workspace import (
    materialize,
    resolve_output_folder,
    release_materialized,
)
from metriclode.vocabulary import CONSOLIDATION, IDENTIFICATION, STANDARDIZATION

DASHBOARD_REVIEW_PROMPTS = TreePrompts(
    read_prompt_file(BUNDLED_TEMPLATES, "dashboard_review"),
    read_prompt_file(BUNDLED_TEMPLATES, "review_merge"),
    "metric_count bigint, redundant_metrics array<string>, summary string",
)
DOMAIN_REVIEW_PROMPTS = TreePrompts(
    read_prompt_file(BUNDLED_TEMPLATES, "domain_review"),
    read_prompt_file(BUNDLED_TEMPLATES, "review_merge"),
    "metric_count bigint, core_metrics array<string>, conflicts array<string>, summary string",
)


def _write_batch(batch: DataFrame, stage: str, output_dir: str | None) -> DataFrame:
    materialized_batch = materialize(batch)
    folder = join_path(
        resolve_output_folder(batch.sparkSession, output_dir, f"{stage}-requests"),
        stage,
    )
    write_requests_jsonl(materialized_batch, requests_folder(folder))
    return materialized_batch


def build_identification_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the identification batch: one request per popular report, with its sampled SQL."""
    template = load_template(spark, data_dir, IDENTIFICATION, settings)
    sample = load_sample(spark, data_dir, settings)
    batch = requests.identification_requests(sample, template, settings)
    return _write_batch(batch, IDENTIFICATION, output_dir)


def _build_downstream_batch(
    spark: SparkSession,
    stage: str,
    data_dir: str,
    catalog_dir: str | None,
    settings: Settings,
    max_items: int | None = None,
) -> DataFrame:
    """Build consolidation or standardization requests, including each request's ``sql_cores``."""
    read_saved = partial(read_table, spark, catalog_dir or data_dir)
    common_args = (
        read_saved("saved_dashboards"),
        load_template(spark, data_dir, stage, settings),
        settings,
    )
    if stage == CONSOLIDATION:
        return requests.consolidation_requests(
            read_saved("saved_metrics"), *common_args, max_items
        )
    return requests.standardization_requests(
        read_saved("saved_consolidated"), *common_args
    )


def build_consolidation_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    max_items: int | None = None,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Write the consolidation batch: one request per dashboard, with its saved metrics.

    Args:
        max_items: Maximum metrics per request. Larger dashboards are split across requests.
        catalog_dir: Location of the ingested identification results. Defaults to ``data_dir``.
    """
    batch = _build_downstream_batch(
        spark, CONSOLIDATION, data_dir, catalog_dir, settings, max_items
    )
    return _write_batch(batch.drop("sql_cores"), CONSOLIDATION, output_dir)


def build_standardization_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Write the standardization batch: each domain's consolidated metrics, in prompt-sized chunks.

    Args:
        catalog_dir: Location of the earlier stages' ingested results. Defaults to ``data_dir``.
    """
    batch = _build_downstream_batch(
        spark, STANDARDIZATION, data_dir, catalog_dir, settings
    )
    return _write_batch(batch.drop("sql_cores"), STANDARDIZATION, output_dir)


def batch_infer(
    spark: SparkSession,
    data_dir: str,
    client: ModelClient,
    output_dir: str | None = None,
) -> DataFrame:
    """Send every row of the requests table to a model and store the response or error."""
    requests_df = read_table(spark, data_dir, "requests").select(
        "request_id", "request_key", "request"
    )
    path = join_path(resolve_output_folder(spark, output_dir, "inference"), "responses")
    return inference.batch_infer(inference.unpack_requests(requests_df), client, path)


def resume_batch_inference(
    spark: SparkSession,
    data_dir: str,
    client: ModelClient,
    output_dir: str | None = None,
) -> DataFrame:
    """Resume an interrupted or partly failed batch, sending only requests with no usable response."""
    requests_df = inference.unpack_requests(read_table(spark, data_dir, "requests"))
    path = join_path(
        resolve_output_folder(spark, output_dir, "resumed-inference"), "new_responses"
    )
    return inference.resume_batch_inference(
        requests_df, load_triaged(spark, data_dir), client, path
    )


def analyze_whole_dashboards(
    spark: SparkSession,
    data_dir: str,
    client: ModelClient,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    prompts: TreePrompts = DASHBOARD_REVIEW_PROMPTS,
) -> DataFrame:
    """Produce one model analysis per dashboard, covering any number of metric variants."""
    metric_cols = dict.fromkeys(["base_metric_id", *requests.METRIC_FIELDS])
    items = read_table(spark, data_dir, "saved_metrics").select(
        "dashboard_id", *metric_cols
    )
    folder = resolve_output_folder(spark, output_dir, "dashboard-analysis")
    return analyze_groups_hierarchically(
        items, "dashboard_id", prompts, client, folder, settings
    )


def analyze_whole_domains(
    spark: SparkSession,
    data_dir: str,
    client: ModelClient,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    prompts: TreePrompts = DOMAIN_REVIEW_PROMPTS,
) -> DataFrame:
    """Produce one model analysis per business domain, covering any number of metrics."""
    read_saved = partial(read_table, spark, data_dir)
    domain_metrics = requests.attach_business_domain(
        read_saved("saved_consolidated"), read_saved("saved_dashboards")
    )
    *other_cols, sql_core_col = requests.CONSOLIDATED_FIELDS
    items = domain_metrics.select("business_domain", sql_core_col, *other_cols)
    folder = resolve_output_folder(spark, output_dir, "domain-analysis")
    return analyze_groups_hierarchically(
        items, "business_domain", prompts, client, folder, settings
    )


def load_prediction_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a batch service's output shards from ``data_dir`` into a table with one row per line.

    Malformed lines go to the ``verdict=broken`` partition with their source file and raw text.
    """
    lines = read_predictions_jsonl(spark, data_dir)
    classified_lines = lines.withColumn(
        "verdict", F.when(F.col("is_broken"), "broken").otherwise("intact")
    )
    path = join_path(
        resolve_output_folder(spark, output_dir, "prediction-files"), "prediction_lines"
    )
    return save_table(classified_lines, path, partition_by="verdict").drop(
        "verdict", "raw_line"
    )


def triage_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract and validate each response's JSON, storing usable and rejected rows separately."""
    path = join_path(resolve_output_folder(spark, output_dir, "triage"), "answers")
    usable, rejected = answers.split_bad_responses(
        load_triaged(spark, data_dir).drop("document"), path
    )
    return usable.unionByName(rejected).select(
        "prediction_id", "stage", "request_key", "status", "json_text"
    )


def _ingest(
    spark: SparkSession, data_dir: str, stage: str, output_dir: str | None
) -> dict[str, DataFrame]:
    folder = resolve_output_folder(spark, output_dir, f"{stage}-results")
    triaged = answers.select_ingestion_columns(
        load_triaged(spark, data_dir, stage), stage
    )
    usable, _ = answers.split_bad_responses(
        triaged, join_path(folder, stage, "answers")
    )
    # Materialize the tables so that checking, writing and returning them parses the JSON only once.
    tables = {
        name: materialize(df)
        for name, df in answers.build_stage_tables(usable, stage).items()
    }
    write_stage_outputs(tables, folder)
    return tables


def ingest_identification_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save identification responses as the metrics and dashboards tables; return the metrics."""
    return _ingest(spark, data_dir, IDENTIFICATION, output_dir)["metrics"]


def ingest_consolidation_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save consolidation responses as consolidated metrics and analyses; return the metrics."""
    return _ingest(spark, data_dir, CONSOLIDATION, output_dir)["consolidated_metrics"]


def ingest_standardization_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save standardization responses as the recommended metrics for each domain."""
    return _ingest(spark, data_dir, STANDARDIZATION, output_dir)[
        "domain_recommendations"
    ]


def tabulate_answer_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save responses as Parquet tables with an inferred, typed column for every JSON field.

    The four tables are written to ``answer_fields``, then read back and returned in long format.
    """

    def write_and_unpivot(df: DataFrame, path: str) -> DataFrame:
        write_parquet(
            open_tables.to_typed_columns(df, open_tables.infer_columns(df)), path
        )
        return open_tables.unpivot_to_cells(spark.read.parquet(path)).drop(
            "request_key"
        )

    # Sort by output table so each table's scan of the materialized data can skip unrelated pages.
    sorted_records = extract_response_records(
        load_usable(spark, data_dir)
    ).sortWithinPartitions("output_table")
    records = materialize(sorted_records)
    table_col = F.col("output_table")
    tables = {
        name: records.filter(table_col == name).drop("output_table")
        for name in RECORD_TABLES
    }
    folder = join_path(
        resolve_output_folder(spark, output_dir, "answer-fields"), "answer_fields"
    )
    cells_by_table = write_tables_concurrently(tables, folder, write_and_unpivot)
    release_materialized(records)
    tagged_dfs = (
        df.select(F.lit(name).alias("output_table"), "*")
        for name, df in cells_by_table.items()
    )
    return reduce(DataFrame.union, tagged_dfs)


def salvage_cut_off_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover complete metrics from responses truncated at the token limit; save them separately."""
    recovered = salvage.recover_metrics(
        salvage.filter_truncated_answers(load_predictions(spark, data_dir))
    )
    folder = resolve_output_folder(spark, output_dir, "salvage")
    return save_table(recovered, join_path(folder, "salvaged_metrics"))


def chain_saved_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest the first two stages' responses and run the downstream jobs on their CSV output.

    Returns the item count per ``next_job``, ``group_key`` and ``sql_core``.
    """
    folder = resolve_output_folder(spark, output_dir, "chained-stages")
    for stage in (IDENTIFICATION, CONSOLIDATION):
        for name, table in _ingest(spark, data_dir, stage, folder).items():
            if table.isEmpty():
                write_csv(table, join_path(folder, name))

    counts = build_governed_library(spark, folder, folder, settings).select(
        F.lit("library"), "business_domain", "governed_sql_core", "member_count"
    )
    for stage in (CONSOLIDATION, STANDARDIZATION):
        batch = _write_batch(
            _build_downstream_batch(spark, stage, data_dir, folder, settings),
            stage,
            folder,
        )
        items = batch.select(F.lit(stage), "request_key", F.explode("sql_cores"))
        counts = counts.union(items.groupBy(*items.columns).count())
    return counts.toDF("next_job", "group_key", "sql_core", "item_count")


def identified_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each dashboard's ID, name and domain from the identification responses."""
    return answers.distinct_dashboards(load_usable(spark, data_dir, IDENTIFICATION))


def dashboard_analysis_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each dashboard's governance summary from consolidation, regardless of its schema."""
    return answers.project_dashboard_analysis(
        load_usable(spark, data_dir, CONSOLIDATION)
    )
