"""Table-level lineage between warehouse tables and dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metriclode.functions.columns import with_columns_once, explode_once
from metriclode.functions.sql_tables import load_target, source_tables
from metriclode.functions.sql_text import is_well_formed
from metriclode.operators.cost import BILLING_COLUMNS, cost_aggregates
from metriclode.operators.graph import compute_shortest_distances, page_rank
from metriclode.operators.jobs import deduplicate_jobs
from metriclode.operators.skew import skew_safe_join
from metriclode.operators.statements import filter_well_formed
from metriclode.sources.workspace import materialize


def extract_table_dependencies(jobs: DataFrame) -> DataFrame:
    """Return the distinct (``reader``, ``is_report``, ``source_table``) dependencies, materialized.

    A reader is a report, or the target table of a logged INSERT INTO or CREATE TABLE statement.
    """
    query_text = F.col("query_text")
    target = F.col("target")
    source = F.col("source_table")
    statements = with_columns_once(
        jobs.select("report_id", query_text).distinct(), target=load_target(query_text)
    )
    relevant = filter_well_formed(
        statements.filter(F.coalesce("report_id", target).isNotNull())
    )

    def build_reader(name: Column, is_report: bool) -> Column:
        return F.struct(name.alias("reader"), F.lit(is_report).alias("is_report"))

    readers = F.array(
        build_reader(F.col("report_id"), True),
        build_reader(F.nullif(target, source), False),
    )
    table_reads = explode_once(relevant, source_tables(query_text), "source_table")
    return materialize(
        table_reads.select(F.inline(readers), source).dropna().distinct()
    )


def trace_upstream_tables(dependencies: DataFrame) -> DataFrame:
    """Return each report's upstream tables, with the minimum number of loads between them.

    ``is_origin`` marks tables that no logged load writes to. ``dependencies`` is the output of
    :func:`extract_table_dependencies`.
    """
    table_edges = _build_edges(dependencies, of_reports=False)
    load_targets = table_edges.select(
        F.col("origin").alias("reaches"), F.lit(False).alias("is_origin")
    )
    upstream = compute_shortest_distances(
        _build_edges(dependencies, of_reports=True), table_edges
    )
    return skew_safe_join(upstream, load_targets.distinct(), "reaches", "left").select(
        F.col("origin").alias("report_id"),
        F.col("reaches").alias("source_table"),
        "depth",
        F.coalesce("is_origin", F.lit(True)).alias("is_origin"),
    )


def _build_edges(dependencies: DataFrame, of_reports: bool) -> DataFrame:
    filtered = dependencies.filter(F.col("is_report") == of_reports)
    return filtered.select(
        F.col("reader").alias("origin"), F.col("source_table").alias("reaches")
    )


def rank_source_tables(dependencies: DataFrame, iterations: int = 20) -> DataFrame:
    """Score each table by PageRank over the lineage graph and count its direct ``dependents``."""
    table_prefix, report_prefix = "table:", "report:"
    reader_prefix = F.when(F.col("is_report"), report_prefix).otherwise(table_prefix)
    edges = dependencies.select(
        F.concat(reader_prefix, "reader").alias("origin"),
        F.concat(F.lit(table_prefix), "source_table").alias("reaches"),
    )
    scores = page_rank(edges, iterations).filter(F.col("node").startswith(table_prefix))
    dependent_counts = dependencies.groupBy("source_table").agg(
        F.count("*").alias("dependents")
    )
    return (
        scores.select(
            F.substr("node", F.lit(len(table_prefix) + 1)).alias("source_table"),
            "score",
        )
        .join(dependent_counts, "source_table", "left")
        .fillna({"dependents": 0})
    )


def find_unused_table_loads(deliveries: DataFrame) -> DataFrame:
    """Return tables that are loaded but are not upstream of any report, with their load costs."""
    query_text = F.col("query_text")
    target = F.col("target")
    with_target = deliveries.withColumn("target", load_target(query_text))
    validated = with_target.withColumn(
        "target", F.when(target.isNotNull() & is_well_formed(query_text), target)
    )
    jobs = deduplicate_jobs(validated, ["target", "start_time", *BILLING_COLUMNS])
    loads = (
        jobs.dropna(subset="target")
        .groupBy(target.alias("source_table"))
        .agg(*cost_aggregates("load_count"), F.max("start_time").alias("last_load_at"))
    )
    dependencies = extract_table_dependencies(deliveries)
    # Use one origin for all reports so the traversal tracks tables instead of report-table pairs.
    start_nodes = _build_edges(dependencies, of_reports=True).withColumn(
        "origin", F.lit("any report")
    )
    used_tables = compute_shortest_distances(
        start_nodes, _build_edges(dependencies, of_reports=False)
    )
    return loads.join(
        used_tables.withColumnRenamed("reaches", "source_table"), "source_table", "anti"
    )
