"""Trace column-level lineage through table loads and renames into dashboard calculations.

A column reference is a struct of ``table`` and ``column``. Schemas are unknown, so a ``*`` expands
to whichever columns are referenced downstream. Those are resolved first; after that all lineage is
represented as plain edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metriclode.functions import sql_columns
from metriclode.functions.columns import with_columns_once, explode_once
from metriclode.functions.sql_outline import sql_outline
from metriclode.functions.sql_tables import load_target, source_tables
from metriclode.operators.graph import compute_shortest_distances
from metriclode.operators.skew import skew_safe_join
from metriclode.operators.statements import filter_well_formed
from metriclode.sources.workspace import materialize


def _make_column_ref(table: Column | str, name: Column | str) -> Column:
    return F.named_struct(F.lit("table"), table, F.lit("column"), name)


def extract_load_outputs(jobs: DataFrame) -> DataFrame:
    """Materialize the distinct outermost SELECT items of all loads, with their ``target`` table.

    The other columns are those of :func:`~metriclode.functions.sql_columns.select_outputs`. A
    wildcard also excludes the names of the other items in its SELECT list.
    """
    query_text = F.col("query_text")
    select = F.col("select")
    tables = F.col("tables")
    with_target = with_columns_once(
        jobs.select(query_text), target=load_target(query_text)
    ).dropna(subset="target")
    loads = with_columns_once(
        filter_well_formed(with_target.distinct()), tables=source_tables(query_text)
    )
    selects = explode_once(
        loads, sql_columns.outer_selects(sql_outline(query_text)), "select"
    )
    with_sources = with_columns_once(
        selects, sources=sql_columns.aliased_sources(select, tables)
    )
    outputs = sql_columns.select_outputs(select, F.col("sources"), F.get(tables, 0))
    excluded_names = F.array_union("left_out", F.array_compact("outputs.name"))
    return materialize(
        with_columns_once(with_sources, outputs=outputs)
        .select("target", "outputs", F.inline("outputs"))
        .withColumn("left_out", F.when(F.col("star_table").isNotNull(), excluded_names))
        .drop("outputs")
        .distinct()
    )


def build_column_edges(outputs: DataFrame, start_columns: DataFrame) -> DataFrame:
    """Materialize the edges from a column, ``origin``, to each direct source column, ``reaches``.

    The edges cover everything upstream of ``start_columns``, which are given as ``origin``.
    """
    explicit_edges = (
        explode_once(outputs.dropna(subset="name"), "feeds", "reaches")
        .filter(F.col("reaches.table").isNotNull())
        .select(_make_column_ref("target", "name").alias("origin"), "reaches")
    )
    wildcards = outputs.filter(F.col("star_table") != F.col("target")).drop(
        "name", "feeds"
    )
    referenced = start_columns.union(explicit_edges.select("reaches")).select(
        "origin.column", "origin.table"
    )
    propagated = compute_shortest_distances(
        referenced.toDF("origin", "reaches"),
        wildcards.select("target", "star_table").distinct().toDF("origin", "reaches"),
    )
    wildcard_edges = (
        skew_safe_join(
            propagated.withColumnRenamed("reaches", "target"), wildcards, "target"
        )
        .filter(~F.array_contains("left_out", F.col("origin")))
        .select(
            _make_column_ref("target", "origin"),
            _make_column_ref("star_table", "origin"),
        )
    )
    return materialize(
        explicit_edges.union(wildcard_edges)
        .filter(F.col("origin") != F.col("reaches"))
        .distinct()
    )


def trace_metric_columns(metric_sql: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return the direct and transitive column dependencies of each report's calculations.

    ``depth`` is the minimum number of loads in between, and ``is_origin`` marks the columns with no
    upstream source. Each column is traced once, however many calculations use it.

    Args:
        metric_sql: Rows of ``report_id``, ``metric_sql_core`` and its ``source_table``.
        outputs: The result of :func:`extract_load_outputs`.
    """
    metric_key = ["report_id", "metric_sql_core"]
    metric_sources = materialize(
        metric_sql.select(*metric_key, "source_table").distinct()
    )
    column_names = sql_columns.column_names(sql_outline(F.col("metric_sql_core")))
    metric_columns = materialize(
        explode_once(
            metric_sources.select("metric_sql_core").distinct(), column_names, "name"
        )
    )
    column_refs = materialize(
        skew_safe_join(metric_sources, metric_columns, "metric_sql_core").select(
            *metric_key, _make_column_ref("source_table", "name").alias("origin")
        )
    )
    start_columns = column_refs.select("origin").distinct()
    edges = build_column_edges(outputs, start_columns)
    upstream = compute_shortest_distances(
        start_columns.withColumn("reaches", F.col("origin")), edges
    )
    derived_columns = edges.select(
        F.col("origin").alias("reaches"), F.lit(True).alias("is_fed")
    ).distinct()
    lineage = materialize(skew_safe_join(upstream, derived_columns, "reaches", "left"))
    return (
        skew_safe_join(column_refs, lineage, "origin")
        .groupBy(
            *metric_key,
            F.col("reaches.table").alias("source_table"),
            F.col("reaches.column").alias("column_name"),
        )
        .agg(F.min("depth").alias("depth"), F.max("is_fed").isNull().alias("is_origin"))
    )
