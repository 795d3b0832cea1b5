"""Detect near-duplicate dashboards and group related metrics and reports into families."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metriclode.functions.columns import fingerprint, value_with_max_weight
from metriclode.functions.sql_outline import named_metrics, sql_outline
from metriclode.functions.sql_text import expression_logic, query_shape
from metriclode.operators.graph import find_connected_components
from metriclode.operators.similarity import compute_set_ids, find_similar_pairs
from metriclode.operators.skew import skew_safe_join
from metriclode.operators.statements import with_well_formed
from metriclode.sources.workspace import materialize


def _build_calculation_sets(metric_sql: DataFrame) -> DataFrame:
    return metric_sql.select(
        F.col("report_id").alias("owner"),
        F.unhex(fingerprint("source_table", "metric_sql_core")).alias("element"),
    )


def find_near_duplicate_dashboards(
    metric_sql: DataFrame, min_similarity: float = 0.7, min_shared: int = 2
) -> DataFrame:
    """Return pairs of reports that run nearly the same calculations on the same tables."""
    pairs = find_similar_pairs(
        _build_calculation_sets(metric_sql), min_similarity, min_shared
    )
    return pairs.withColumnsRenamed({"owner_a": "report_a", "owner_b": "report_b"})


def find_redundant_dashboards(metric_sql: DataFrame, directory: DataFrame) -> DataFrame:
    """Return reports whose calculations exactly duplicate those of another report.

    ``keep`` is the report with the most viewers in each group. A template with ``n`` copies yields
    ``n - 1`` rows, whereas pairwise output would grow as ``n * n``.
    """
    calculation_sets = compute_set_ids(
        _build_calculation_sets(metric_sql).distinct()
    ).withColumnRenamed("owner", "report_id")
    viewer_counts = directory.select("report_id", "viewers")
    reports = materialize(
        calculation_sets.join(viewer_counts, "report_id", "left").fillna({"viewers": 0})
    )
    canonical_reports = reports.groupBy("set_id").agg(
        value_with_max_weight("report_id", "viewers").alias("keep"),
        F.count("*").alias("group_size"),
    )
    return (
        skew_safe_join(reports, canonical_reports, "set_id")
        .filter(F.col("report_id") != F.col("keep"))
        .select(
            "report_id",
            "viewers",
            "keep",
            "group_size",
            F.col("size").alias("calculations"),
        )
    )


def _with_family_stats(members: DataFrame, *aggregations: Column) -> DataFrame:
    materialized = materialize(members)
    families = materialized.groupBy("family_id").agg(
        F.count("*").alias("family_size"), *aggregations
    )
    return skew_safe_join(materialized, families, "family_id").select(
        "node", *families.columns
    )


def group_metric_families(metrics: DataFrame) -> DataFrame:
    """Group base ids connected by shared logic, preferring the id used on the most dashboards."""
    metric_nodes = metrics.dropna(subset="base_metric_id").withColumnRenamed(
        "base_metric_id", "node"
    )
    expressions = metric_nodes.select("node", "metric_sql_core").distinct()
    families = find_connected_components(
        expressions.withColumn("link", expression_logic(F.col("metric_sql_core")))
    )
    usage = metric_nodes.groupBy("node").agg(
        F.count_distinct("dashboard_id").alias("dashboards")
    )
    preferred_id = value_with_max_weight("node", "dashboards").alias("preferred_id")
    family_stats = _with_family_stats(families.join(usage, "node"), preferred_id)
    return family_stats.withColumnRenamed("node", "base_metric_id")


def group_report_copies(statements: DataFrame) -> DataFrame:
    """Group reports that are transitively connected by shared chart queries.

    A chart is a query shape that contains a metric. This depends only on the shape, so it is
    checked once per report and shape rather than for every date range the chart was run with.
    """
    report_statements = statements.filter(F.col("report_id") != "")
    shape = F.when(F.col("well_formed"), query_shape(F.col("query_text")))
    shapes = (
        with_well_formed(report_statements)
        .groupBy(
            F.col("report_id").alias("node"), F.unhex(F.sha2(shape, 256)).alias("shape")
        )
        .agg(F.min("query_text").alias("example"))
    )
    is_chart = F.size(named_metrics(sql_outline(F.col("example")))) > 0
    chart_shape = F.when(F.col("shape").isNotNull() & is_chart, F.col("shape"))
    families = find_connected_components(shapes.withColumn("link", chart_shape))
    return _with_family_stats(families).withColumnRenamed("node", "report_id")
