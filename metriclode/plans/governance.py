"""Consolidate, standardize, validate and update a saved catalog."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metriclode.operators import (
    catalog_checks,
    catalog_updates,
    consolidation,
    reconciliation,
    standardization,
)
from metriclode.operators.answers import explode_domain_recommendations
from metriclode.operators.itemsets import mine_closed_itemsets
from metriclode.operators.metrics import identify_metrics
from metriclode.operators.set_cover import greedy_cover
from metriclode.plans.inputs import (
    load_definitions,
    load_facts,
    load_saved_catalog,
    load_usable,
    load_views,
)
from metriclode.settings import DEFAULTS, Settings
from metriclode.sources.files import read_dashboards_csv, save_table, write_csv
from metriclode.sources.filesystem import join_path
from metriclode.sources.keyed_table import KeyedTable
from metriclode.sources.tables import read_table
from metriclode.sources.workspace import materialize, resolve_output_folder
from metriclode.vocabulary import IDENTIFICATION, STANDARDIZATION


def consolidate_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each dashboard's variants into one metric per concept, and save them with lineage."""
    consolidated = consolidation.consolidate_metrics(
        read_table(spark, data_dir, "saved_metrics")
    )
    folder = resolve_output_folder(spark, output_dir, "consolidation")
    return save_table(consolidated, join_path(folder, "consolidated_metrics"))


def governance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prioritize dashboards for review by redundancy, flagged logic and complexity."""
    return consolidation.build_governance_report(
        read_table(spark, data_dir, "saved_metrics")
    )


def frequent_metric_bundles(
    spark: SparkSession,
    data_dir: str,
    min_dashboards: int = 3,
    min_support: float = 0.001,
) -> DataFrame:
    """Find frequent itemsets of base metrics that a single shared data model could serve.

    Only closed itemsets are returned: those with no superset on the same dashboards.
    """
    concepts = consolidation.get_dashboard_concepts(
        read_table(spark, data_dir, "saved_metrics")
    )
    itemsets = mine_closed_itemsets(
        concepts.toDF("basket", "item"), min_dashboards, min_support
    )
    return itemsets.filter(F.size("items") > 1).select(
        F.col("items").alias("base_metric_ids"),
        F.size("items").alias("bundle_size"),
        F.col("baskets").alias("dashboard_count"),
        F.col("share").alias("support"),
        F.col("example").alias("example_dashboard_id"),
    )


def match_equivalent_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the metrics within each domain that share the same SQL logic."""
    return standardization.match_equivalent_metrics(load_definitions(spark, data_dir))


def match_metrics_by_meaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group semantically equivalent metrics within each domain, even if their SQL differs."""
    return standardization.match_metrics_by_meaning(load_definitions(spark, data_dir))


def build_governed_library(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish one authoritative definition per metric and domain, overwriting previous output."""
    definitions = load_definitions(spark, data_dir)
    library = standardization.build_governed_library(
        definitions, settings.min_core_dashboards
    )
    folder = resolve_output_folder(spark, output_dir, "governed-library")
    return save_table(library, join_path(folder, "domain_recommendations"))


def plan_library_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order each domain's definitions by incremental dashboard coverage (greedy set cover)."""
    usages = load_definitions(spark, data_dir).select(
        "business_domain", "logic", "dashboard_id"
    )
    return greedy_cover(usages.toDF("group", "choice", "element")).withColumnsRenamed(
        {
            "group": "business_domain",
            "choice": "governed_sql_core",
            "size": "dashboard_count",
            "gain": "new_dashboards",
            "covered": "covered_dashboards",
            "share": "covered_share",
        }
    )


def _load_latest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    exploded = explode_domain_recommendations(
        load_usable(spark, data_dir, STANDARDIZATION)
    )
    latest = reconciliation.get_latest_per_request(
        exploded, read_table(spark, data_dir, "predictions")
    )
    return reconciliation.with_recommended_logic(latest)


def reconcile_domain_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge standardization responses into one definition per calculation, and flag conflicts.

    Only the latest response to each request is used. Recommendations with missing or malformed
    SQL are saved separately as ``recommendations_without_logic``.
    """
    folder = resolve_output_folder(spark, output_dir, "reconciled-library")
    latest = materialize(_load_latest_recommendations(spark, data_dir))
    has_logic = ~F.isnull("logic")
    invalid = latest.filter(~has_logic).drop("logic")
    save_table(invalid, join_path(folder, "recommendations_without_logic"))
    reconciled = reconciliation.reconcile_recommendations(
        latest.filter(has_logic), load_definitions(spark, data_dir)
    )
    return save_table(reconciled, join_path(folder, "domain_recommendations"))


def audit_library_adoption(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each dashboard's logged metrics with its domain's recommended definitions."""
    return reconciliation.classify_library_adoption(
        identify_metrics(load_facts(spark, data_dir, settings, "metrics")),
        read_table(spark, data_dir, "saved_dashboards"),
        materialize(
            _load_latest_recommendations(spark, data_dir).dropna(subset="logic")
        ),
    )


def metric_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find metric names that map to multiple calculations within a domain."""
    return standardization.find_metric_name_conflicts(load_definitions(spark, data_dir))


def cross_domain_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the calculations that several domains share and that could be defined company-wide."""
    definitions = load_definitions(spark, data_dir)
    return standardization.find_cross_domain_metrics(
        definitions, settings.min_core_dashboards
    )


def suggest_core_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Suggest a similar core metric that could replace each dashboard-specific one."""
    return standardization.suggest_core_metrics(
        load_definitions(spark, data_dir), min_similarity, settings.min_core_dashboards
    )


def summarize_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the saved dashboards, metrics and consolidated metrics per domain."""
    return catalog_checks.summarize_results(*load_saved_catalog(spark, data_dir))


def check_catalog_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dashboards whose saved rows would be silently dropped or duplicated downstream."""
    return catalog_checks.check_catalog_integrity(*load_saved_catalog(spark, data_dir))


def repair_dashboard_ids(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match dashboard IDs mistyped by the model to report IDs at an edit distance of 1."""
    return catalog_checks.repair_dashboard_ids(
        read_table(spark, data_dir, "saved_dashboards"),
        load_views(spark, data_dir, settings),
    )


def dashboards_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the dashboard table to CSV, and read it back as downstream stages would."""
    path = join_path(
        resolve_output_folder(spark, output_dir, "dashboard-export"), "dashboards"
    )
    write_csv(read_table(spark, data_dir, "saved_dashboards"), path)
    return read_dashboards_csv(spark, path)


def _get_or_create_table(rows: DataFrame, path: str, key: list[str]) -> KeyedTable:
    """Return the table at ``path``, initializing it with ``rows`` if it does not exist."""
    table = KeyedTable(rows.sparkSession, path, rows.schema, key)
    if not table.exists():
        table.upsert(rows)
    return table


def upsert_dashboards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly analyzed dashboards into a stored table keyed by ``dashboard_id``."""
    saved = catalog_updates.deduplicate_dashboards(
        read_table(spark, data_dir, "saved_dashboards")
    )
    folder = resolve_output_folder(spark, output_dir, "dashboard-upsert")
    table = _get_or_create_table(
        saved, join_path(folder, "stored_dashboards"), ["dashboard_id"]
    )
    updates = catalog_updates.get_dashboard_updates(
        load_usable(spark, data_dir, IDENTIFICATION)
    )
    return catalog_updates.upsert_dashboards(table, updates)


def merge_metric_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the stored metrics of reanalyzed dashboards, and append to the change log."""
    saved = catalog_updates.build_metric_entries(
        read_table(spark, data_dir, "saved_metrics")
    )
    folder = resolve_output_folder(spark, output_dir, "metric-merge")
    key = catalog_updates.METRIC_ENTRY_KEY
    table = _get_or_create_table(saved, join_path(folder, "stored_metrics"), key)
    latest = catalog_updates.get_latest_listed_metrics(
        load_usable(spark, data_dir, IDENTIFICATION)
    )
    changes = catalog_updates.diff_metric_entries(table.read(), latest)
    partition_dir = datetime.now(UTC).strftime("merged_at=%Y%m%dT%H%M%S%f")
    logged_changes = save_table(
        changes, join_path(folder, "metric_changes", partition_dir)
    )
    catalog_updates.apply_metric_changes(table, logged_changes)
    return logged_changes
