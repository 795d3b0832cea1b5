"""Validate recorded model responses before they are used downstream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metriclode.operators import answer_checks, answers
from metriclode.operators.metrics import identify_metrics
from metriclode.plans.inputs import load_facts, load_predictions, load_usable
from metriclode.settings import DEFAULTS, Settings
from metriclode.sources.tables import read_table
from metriclode.vocabulary import CONSOLIDATION, IDENTIFICATION


def _load_identified_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return answers.explode_identified_metrics(
        load_usable(spark, data_dir, IDENTIFICATION)
    )


def validate_identified_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate dashboard summaries against the allowed values and their own metric lists."""
    return answer_checks.validate_identified_summaries(
        load_usable(spark, data_dir, IDENTIFICATION)
    )


def validate_identified_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each identified metric has IDs, an allowed label and a complete query."""
    return answer_checks.validate_identified_metrics(
        _load_identified_metrics(spark, data_dir)
    )


def ground_model_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect hallucinated metrics and tables by comparing them with the executed SQL."""
    facts = load_facts(spark, data_dir, settings, "metric_items", "sources")
    return answer_checks.check_metric_grounding(
        _load_identified_metrics(spark, data_dir), facts
    )


def overlooked_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find metrics that appear in executed dashboard SQL but not in the model's response."""
    facts = load_facts(spark, data_dir, settings, "metrics")
    sql_metrics = identify_metrics(facts)
    return answer_checks.find_omitted_metrics(
        load_usable(spark, data_dir, IDENTIFICATION), sql_metrics
    )


def check_consolidation_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that the model merged every source metric exactly once and added no unknown ones."""
    consolidated = answers.explode_consolidated_metrics(
        load_usable(spark, data_dir, CONSOLIDATION)
    )
    source_metrics = read_table(spark, data_dir, "saved_metrics")
    return answer_checks.check_consolidation_lineage(consolidated, source_metrics)


def reconcile_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report answered, rejected and missing requests and token usage for each batch."""
    return answer_checks.reconcile_batches(
        read_table(spark, data_dir, "requests"), load_predictions(spark, data_dir)
    )


def response_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types in model responses to detect schema drift."""
    return answer_checks.profile_response_keys(load_usable(spark, data_dir))
