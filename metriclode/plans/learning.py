"""Train a model on existing labels, save it to ``output_dir``, and score every row.

Rows marked ``is_test`` are held out from training, so their labels can be used for evaluation.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from metriclode.learning import (
    base_metric,
    business_domain,
    complexity_score,
    governance_issue,
    job_cost,
    metric_links,
    propagation,
)
from metriclode.learning.models import training_rows
from metriclode.learning.topics import discover_topics
from metriclode.operators.dashboards import COMPLEXITY_FACTS, classify_business_domain
from metriclode.operators.jobs import filter_labelled_jobs
from metriclode.operators.metrics import extract_source_tables
from metriclode.operators.reports import get_report_names
from metriclode.plans.inputs import (
    load_facts,
    load_jobs,
    load_saved_catalog,
    load_views,
)
from metriclode.settings import DEFAULTS, Settings
from metriclode.sources.filesystem import Location, join_path
from metriclode.sources.sizes import materialize_if_large
from metriclode.sources.tables import read_table
from metriclode.sources.workspace import materialize, resolve_output_folder


def _model_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return join_path(
        resolve_output_folder(spark, output_dir, "learning"), f"{name}_model"
    )


def learn_business_domain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier to predict each dashboard's domain from its name and metrics."""
    dashboards, metrics, _ = load_saved_catalog(spark, data_dir)
    examples, words = business_domain.examples(dashboards, metrics)
    path = _model_path(spark, output_dir, "business_domain")
    model = business_domain.fit(training_rows(examples), words, path)
    return business_domain.predict(model, examples, words)


def propagate_business_domains(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Propagate domain labels through shared source tables to dashboards with no keyword match."""
    sources = materialize(
        extract_source_tables(load_facts(spark, data_dir, settings, "sources"))
    )
    classified = classify_business_domain(
        filter_labelled_jobs(load_jobs(spark, data_dir, settings))
        .select("report_id")
        .distinct(),
        get_report_names(load_views(spark, data_dir, settings)),
        sources,
        read_table(spark, data_dir, "domain_keywords"),
    )
    return propagation.propagate_business_domains(classified, sources)


def learn_governance_issue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier to detect hard-coded logic and anti-patterns, and fill missing labels."""
    examples = materialize_if_large(
        governance_issue.examples(read_table(spark, data_dir, "saved_metrics"))
    )
    path = _model_path(spark, output_dir, "governance_issue")
    return governance_issue.predict(
        governance_issue.fit(training_rows(examples), path), examples
    )


def learn_base_metric(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model to predict each variant's base metric, even for auto-generated aliases."""
    examples = materialize_if_large(
        base_metric.build_examples(read_table(spark, data_dir, "saved_metrics"))
    )
    path = _model_path(spark, output_dir, "base_metric")
    return base_metric.predict(base_metric.fit(training_rows(examples), path), examples)


def link_metric_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link each metric to its best match on another dashboard using unsupervised record linkage.

    The fitted probabilities are saved as JSON, with the fields of ``linkage.LinkageModel``.
    """
    records = metric_links.build_metric_records(
        read_table(spark, data_dir, "saved_metrics")
    )
    model = metric_links.fit(records)
    model_file = Location(
        spark, _model_path(spark, output_dir, "metric_link") + ".json"
    )
    model_file.write(json.dumps(asdict(model), indent=2).encode())
    return metric_links.link_records(records, model)


def learn_complexity_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a model to predict a dashboard's LLM-assigned complexity score from its logged SQL."""
    facts = load_facts(spark, data_dir, settings, *COMPLEXITY_FACTS)
    examples = complexity_score.examples(
        facts, read_table(spark, data_dir, "saved_metrics")
    )
    path = _model_path(spark, output_dir, "complexity_score")
    return complexity_score.predict(
        complexity_score.fit(training_rows(examples), path), examples
    )


def learn_job_cost(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a model to predict a query's compute time from its SQL, to flag costly definitions."""
    examples = job_cost.examples(load_jobs(spark, data_dir, settings))
    path = _model_path(spark, output_dir, "job_cost")
    return job_cost.predict(job_cost.fit(training_rows(examples), path), examples)


def discover_dashboard_topics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, topics: int = 30
) -> DataFrame:
    """Cluster dashboards by vocabulary to find topics more granular than business domains."""
    dashboards, metrics, _ = load_saved_catalog(spark, data_dir)
    return discover_topics(dashboards, metrics, topics, settings.seed)
