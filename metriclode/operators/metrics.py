"""Rule-based extraction of metrics and source tables from statement facts.

``facts`` arguments come from :func:`metriclode.operators.statements.with_facts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metriclode.functions import metric_rules, metric_wording
from metriclode.functions.columns import with_columns_once, explode_once
from metriclode.functions.sql_outline import named_metrics, sql_outline
from metriclode.functions.sql_tables import split_table_path
from metriclode.functions.sql_text import string_literals
from metriclode.operators.jobs import filter_labelled_jobs
from metriclode.operators.skew import skew_safe_join
from metriclode.operators.statements import with_well_formed
from metriclode.sources.workspace import materialize

METRIC_KEY = ["report_id", "metric_id", "metric_sql_core"]
METRIC_SQL_FACTS = ["metric_items", "sources", "reads_whole_table"]


def explode_metrics(facts: DataFrame, metrics_column: str = "metrics") -> DataFrame:
    """Explode to one row per statement and metric, adding ``metric_id`` and ``metric_sql_core``."""
    return (
        explode_once(facts, metrics_column, "_metric")
        .select("*", "_metric.*")
        .drop("_metric")
    )


def identify_metrics(facts: DataFrame) -> DataFrame:
    """Return each report's distinct metric aliases and expressions, with their log row counts."""
    return (
        explode_metrics(facts)
        .groupBy(*METRIC_KEY)
        .agg(F.sum("log_rows").alias("log_rows"))
    )


def assign_base_metric(metrics: DataFrame) -> DataFrame:
    """Add ``base_metric_id``, shared by all time-period variants of the same metric."""
    base_id = metric_rules.base_metric_id(F.col("metric_id"), F.col("metric_sql_core"))
    return metrics.withColumn("base_metric_id", base_id)


def with_governance_issue(metrics: DataFrame) -> DataFrame:
    """Add expression-level flags and a ``governance_issue`` label. Requires ``risky_query``."""
    sql_core = F.col("metric_sql_core")
    flagged = metrics.withColumns(
        {
            "has_literal": metric_rules.has_string_literal(sql_core),
            "unguarded_division": metric_rules.has_unguarded_division(sql_core),
        }
    )
    is_anti_pattern = F.col("unguarded_division") | F.col("risky_query")
    issue = metric_rules.governance_issue(F.col("has_literal"), is_anti_pattern)
    return flagged.withColumn("governance_issue", issue)


def flag_governance_issues(facts: DataFrame) -> DataFrame:
    """Classify each metric as hard-coded logic, an anti-pattern or clean, with supporting flags."""
    risky_query = F.bool_or("is_risky").alias("risky_query")
    return with_governance_issue(
        explode_metrics(facts).groupBy(*METRIC_KEY).agg(risky_query)
    ).select(
        *METRIC_KEY,
        "has_literal",
        "unguarded_division",
        "risky_query",
        "governance_issue",
    )


def describe_metrics(metrics: DataFrame) -> DataFrame:
    """Add a readable ``metric_name`` and a one-sentence ``business_description``.

    The description is derived from the SQL expression, as is the name if the alias is
    auto-generated. Many dashboards share expressions, so each distinct one is described only once.
    """
    materialized = materialize(metrics)
    sql_core = F.col("metric_sql_core")
    phrases = (
        materialized.select(sql_core)
        .distinct()
        .withColumn("_phrase", metric_wording.describe_logic(sql_core))
    )
    with_phrases = skew_safe_join(materialized, phrases, "metric_sql_core", "left")
    return with_phrases.select(
        *metrics.columns,
        metric_wording.metric_name(F.col("metric_id"), F.col("_phrase")).alias(
            "metric_name"
        ),
        metric_wording.format_sentence(F.col("_phrase")).alias("business_description"),
    )


def extract_source_tables(facts: DataFrame) -> DataFrame:
    """Count each report's reads of each table, in total and as a statement's first table."""
    table_refs = facts.select(
        "report_id",
        "log_rows",
        F.posexplode_outer("sources").alias("place", "source_table"),
    ).dropna(subset="source_table")
    read_counts = table_refs.groupBy("report_id", "source_table").agg(
        F.sum("log_rows").alias("log_rows"),
        F.sum(F.when(F.col("place") == 0, F.col("log_rows")).otherwise(0)).alias(
            "primary_rows"
        ),
    )
    path_parts = split_table_path(F.col("source_table"))
    return read_counts.withColumns(path_parts).select(
        "report_id", "source_table", *path_parts, "log_rows", "primary_rows"
    )


def with_sql_logic(metrics: DataFrame) -> DataFrame:
    """Add ``sql_logic``, a standalone query for the metric, or null if ``source_table`` is null."""
    query = F.format_string(
        "SELECT %s AS `%s` FROM `%s`", "metric_sql_core", "metric_id", "source_table"
    )
    return metrics.withColumn(
        "sql_logic", F.when(F.col("source_table").isNotNull(), query)
    )


def build_metric_sql(facts: DataFrame) -> DataFrame:
    """Build a standalone query for each metric and primary table.

    ``is_exact`` marks queries that preserve the original semantics: at least one statement computed
    the metric from non-nested columns over the whole table.
    """
    with_source = with_columns_once(facts, source_table=F.get("sources", 0)).dropna(
        subset="source_table"
    )
    variants = (
        explode_metrics(with_source, "metric_items")
        .groupBy(*METRIC_KEY, "source_table")
        .agg(
            F.bool_or(F.col("reads_whole_table") & ~F.col("nested_column")).alias(
                "is_exact"
            )
        )
    )
    return with_sql_logic(variants).select(
        *METRIC_KEY, "source_table", "sql_logic", "is_exact"
    )


def build_hardcoded_value_inventory(metrics: DataFrame) -> DataFrame:
    """List the string literals hard-coded in metric definitions, with their usage counts."""
    literals = explode_once(
        metrics, string_literals(F.col("metric_sql_core")), "literal_text"
    )
    return literals.groupBy("literal_text").agg(
        F.count("*").alias("metric_count"),
        F.count_distinct("report_id").alias("report_count"),
        F.count_distinct("metric_sql_core").alias("definition_count"),
        F.min("metric_sql_core").alias("example_core"),
    )


def compute_mining_coverage(jobs: DataFrame, sample: DataFrame) -> DataFrame:
    """Count each report's log rows by extraction outcome, and its total and sampled metrics.

    Sampled rows are unioned with the log at weight zero, so one pass over the SQL covers both.
    """
    query_text = F.col("query_text")

    def with_weight(df: DataFrame, weight: int) -> DataFrame:
        return df.select("report_id", query_text, F.lit(weight).alias("weight"))

    statements = (
        with_weight(filter_labelled_jobs(jobs), 1)
        .unionByName(with_weight(sample, 0))
        .groupBy("report_id", query_text)
        .agg(
            F.sum("weight").alias("log_rows"),
            (F.min("weight") == 0).alias("is_sampled"),
        )
    )
    metrics = F.when(F.col("well_formed"), named_metrics(sql_outline(query_text)))
    exploded = with_well_formed(statements).select(
        "*", F.posexplode_outer(metrics).alias("no", "item")
    )
    outcomes = {
        "no_sql_rows": query_text.isNull(),
        "ill_formed_rows": query_text.isNotNull() & ~F.col("well_formed"),
        "no_metric_rows": F.col("well_formed") & F.col("no").isNull(),
        "metric_rows": F.col("no") == 0,
    }
    by_metric = exploded.groupBy(
        "report_id", "item.metric_id", "item.metric_sql_core"
    ).agg(
        F.bool_or("is_sampled").alias("is_sampled"),
        *(
            F.sum(F.when(condition, F.col("log_rows")).otherwise(0)).alias(name)
            for name, condition in outcomes.items()
        ),
    )
    sampled_metric_count = F.count_if(
        F.col("is_sampled") & F.col("metric_id").isNotNull()
    )
    return by_metric.groupBy("report_id").agg(
        *(F.sum(name).alias(name) for name in outcomes),
        F.count("metric_id").alias("metric_count"),
        F.when(F.bool_or("is_sampled"), sampled_metric_count).alias(
            "sampled_metric_count"
        ),
    )
