"""Deduplicate and normalize the SQL statements in a job log, and extract facts from them.

Dashboards run the same queries repeatedly, so texts are counted first and each is parsed only once.
The count uses partial aggregation, which also keeps a hot statement or report from skewing a task.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metriclode.functions import sql_outline
from metriclode.functions.columns import with_columns_once
from metriclode.functions.sql_tables import source_tables
from metriclode.functions.sql_text import canonical_sql, is_well_formed, query_shape
from metriclode.operators.jobs import filter_labelled_jobs
from metriclode.operators.skew import top_n_per_group
from metriclode.settings import DEFAULTS
from metriclode.sources.workspace import materialize

_TEXT_EXTRACTORS = {"sources": source_tables, "query_shape": query_shape}
_OUTLINE_EXTRACTORS = {
    "metric_items": sql_outline.named_metrics,
    "functions": sql_outline.called_functions,
    "joins": partial(sql_outline.keyword_count, keyword="join"),
    "windows": partial(sql_outline.keyword_count, keyword="over"),
    "whens": partial(sql_outline.keyword_count, keyword="when"),
    "date_units": sql_outline.date_units,
    "is_risky": sql_outline.has_risky_pattern,
    "reads_whole_table": sql_outline.reads_whole_table,
}


def count_report_statements(jobs: DataFrame) -> DataFrame:
    """Return one row per report and query text, with its count of ``log_rows``."""
    labelled_jobs = filter_labelled_jobs(jobs)
    return labelled_jobs.groupBy("report_id", "query_text").agg(
        F.count("*").alias("log_rows")
    )


def with_well_formed(statements: DataFrame) -> DataFrame:
    """Add ``well_formed``, which is false for missing or truncated query text."""
    return with_columns_once(
        statements, well_formed=is_well_formed(F.col("query_text"))
    )


def filter_well_formed(statements: DataFrame) -> DataFrame:
    """Keep the rows whose ``query_text`` is well formed."""
    return with_well_formed(statements).filter("well_formed").drop("well_formed")


def with_facts(statements: DataFrame, *fact_names: str) -> DataFrame:
    """Keep the well-formed statements and add a column for each requested fact.

    - ``metrics``: distinct structs of ``metric_id`` and ``metric_sql_core``;
    - ``metric_items``: the same plus ``nested_column``, one per SELECT item;
    - ``sources``: source tables in order of appearance;
    - ``functions``, ``joins``, ``windows`` and ``whens``: complexity indicators;
    - ``date_units``, ``is_risky``, ``reads_whole_table`` and ``query_shape``.
    """
    text = F.col("query_text")
    outline = F.col("_outline")

    def extract_fact(name: str) -> Column:
        return (
            _TEXT_EXTRACTORS[name](text)
            if name in _TEXT_EXTRACTORS
            else _OUTLINE_EXTRACTORS[name](outline)
        )

    extractor_names = [
        "metric_items" if name == "metrics" else name for name in fact_names
    ]
    outlined = filter_well_formed(statements).withColumn(
        "_outline", sql_outline.sql_outline(text)
    )
    facts = outlined.withColumns(
        {name: extract_fact(name) for name in dict.fromkeys(extractor_names)}
    )
    if "metrics" in fact_names:
        metrics = F.transform(
            "metric_items", lambda item: item.dropFields("nested_column")
        )
        facts = facts.withColumn("metrics", F.array_distinct(metrics))
    return facts.select(*statements.columns, *fact_names)


def materialize_facts(statements: DataFrame, *fact_names: str) -> DataFrame:
    """Parse the SQL once and materialize the requested facts, for jobs that reuse them.

    A report's statements with identical facts, such as one chart run for different dates, are
    aggregated into one row.
    """
    facts = with_facts(statements, *fact_names)
    return materialize(
        facts.groupBy("report_id", *fact_names).agg(F.sum("log_rows").alias("log_rows"))
    )


def canonicalize_queries(jobs: DataFrame) -> DataFrame:
    """Return each distinct query text with its canonical formatting and its literal-free shape."""
    text = F.col("query_text")
    query_counts = (
        jobs.filter(text.isNotNull()).groupBy(text).agg(F.count("*").alias("log_rows"))
    )
    return with_well_formed(query_counts).withColumns(
        {
            "canonical_sql": F.when(F.col("well_formed"), canonical_sql(text)),
            "query_shape": F.when(F.col("well_formed"), query_shape(text)),
        }
    )


def sample_query_shapes(
    facts: DataFrame, sample_size: int = DEFAULTS.sample_size
) -> DataFrame:
    """Return each report's most frequent query shapes, with one example of each."""
    shapes = materialize(
        facts.groupBy("report_id", "query_shape").agg(
            F.sum("log_rows").alias("log_rows"),
            F.min("query_text").alias("example_sql"),
        )
    )
    shape_counts = shapes.groupBy("report_id").agg(F.count("*").alias("shape_count"))
    order = [F.desc("log_rows"), "query_shape"]
    return (
        top_n_per_group(shapes, ["report_id"], order, sample_size, "shape_no")
        .join(shape_counts, "report_id")
        .select(
            "report_id",
            "shape_no",
            "query_shape",
            "log_rows",
            "example_sql",
            "shape_count",
        )
    )
