"""Summaries and integrity checks for a saved catalog."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metriclode.functions.columns import matching_labels
from metriclode.operators.skew import skew_safe_join
from metriclode.operators.standardization import get_dashboard_domains
from metriclode.sources.sizes import materialize_if_large
from metriclode.sources.workspace import materialize

_ROW_COUNT_COLUMNS = ["dashboard_rows", "metric_rows", "consolidated_rows"]


def count_catalog_rows(catalog: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows per dashboard or domain in each catalog table."""

    def select_keys(name: str, table: DataFrame) -> DataFrame:
        key = "dashboard_id" if "dashboard_id" in table.columns else "business_domain"
        return table.select(
            F.lit(name).alias("output_table"), F.col(key).alias("request_key")
        )

    keys = reduce(
        DataFrame.unionByName,
        (select_keys(name, table) for name, table in catalog.items()),
    )
    return keys.groupBy("output_table", "request_key").agg(
        F.count("*").alias("row_count")
    )


def _count_rows_per_dashboard(
    dashboards: DataFrame, metrics: DataFrame, consolidated: DataFrame
) -> DataFrame:
    """Count the rows per dashboard id in each of the three tables, and add ``has_domain``."""

    def tag_rows(table: DataFrame, name: str, has_domain: Column) -> DataFrame:
        return table.select(
            "dashboard_id", F.lit(name).alias("table"), has_domain.alias("domain")
        )

    return (
        tag_rows(dashboards, "dashboard_rows", F.col("business_domain").isNotNull())
        .unionByName(tag_rows(metrics, "metric_rows", F.lit(False)))
        .unionByName(tag_rows(consolidated, "consolidated_rows", F.lit(False)))
        .groupBy("dashboard_id")
        .agg(
            F.bool_or("domain").alias("has_domain"),
            *(
                F.count_if(F.col("table") == name).alias(name)
                for name in _ROW_COUNT_COLUMNS
            ),
        )
    )


def summarize_results(
    dashboards: DataFrame, metrics: DataFrame, consolidated: DataFrame
) -> DataFrame:
    """Count dashboards, metrics and consolidated metrics per domain (null if unassigned)."""
    counts = _count_rows_per_dashboard(dashboards, metrics, consolidated).dropna(
        subset="dashboard_id"
    )
    return (
        counts.join(get_dashboard_domains(dashboards), "dashboard_id", "left")
        .groupBy("business_domain")
        .agg(
            F.count("*").alias("dashboard_count"),
            F.sum("metric_rows").alias("metric_count"),
            F.sum("consolidated_rows").alias("consolidated_count"),
        )
    )


def check_catalog_integrity(
    dashboards: DataFrame, metrics: DataFrame, consolidated: DataFrame
) -> DataFrame:
    """Return one row per dashboard id and problem that would drop or duplicate rows downstream."""
    dashboard_rows, metric_rows, consolidated_rows = map(F.col, _ROW_COUNT_COLUMNS)
    failed_checks = matching_labels(
        {
            "not_listed": dashboard_rows == 0,
            "listed_twice": dashboard_rows > 1,
            "no_domain": (dashboard_rows > 0) & ~F.col("has_domain"),
            "not_consolidated": (metric_rows > 0) & (consolidated_rows == 0),
            "no_source_metrics": (consolidated_rows > 0) & (metric_rows == 0),
        }
    )
    problems = F.when(F.col("dashboard_id").isNull(), F.lit(["null_id"])).otherwise(
        failed_checks
    )
    return _count_rows_per_dashboard(dashboards, metrics, consolidated).select(
        "dashboard_id", F.explode(problems).alias("problem"), *_ROW_COUNT_COLUMNS
    )


def _explode_match_keys(ids: DataFrame, id_column: str, *keys: Column) -> DataFrame:
    """Return one row per id, edit position (prefix length ``before``) and join key."""
    positions = ids.withColumn(
        "before", F.explode(F.sequence(F.lit(0), F.length(id_column)))
    )
    return positions.select(id_column, F.explode(F.array(*keys)).alias("key"))


def _hash_around_gap(id_column: str, gap: int) -> Column:
    """Hash the edit position with the prefix and suffix around ``gap`` skipped characters."""
    position = F.col("before")
    return F.xxhash64(
        position, F.left(id_column, position), F.substr(id_column, position + gap + 1)
    )


def _filter_candidates_by_half_match(
    report_ids: DataFrame, unmatched_ids: DataFrame
) -> DataFrame:
    """Keep report ids that share a half with an unmatched id: one edit leaves one half intact."""

    def hash_halves(id_column: str, length: Column) -> list[Column]:
        midpoint = F.shiftright(length, 1)
        return [
            F.xxhash64(length, F.left(id_column, midpoint)),
            F.xxhash64(F.right(id_column, length - midpoint)),
        ]

    lengths = (F.length("dashboard_id") + delta for delta in (-1, 0, 1))
    probe_keys = F.array(
        *(half for length in lengths for half in hash_halves("dashboard_id", length))
    )
    index_keys = F.array(*hash_halves("report_id", F.length("report_id")))
    candidates = skew_safe_join(
        report_ids.withColumn("half", F.explode(index_keys)),
        unmatched_ids.select(F.explode(probe_keys).alias("half")).distinct(),
        "half",
        "left_semi",
    )
    return candidates.select("report_id").distinct()


def repair_dashboard_ids(dashboards: DataFrame, reports: DataFrame) -> DataFrame:
    """Fuzzy-match each dashboard id that has no report to the report ids at edit distance 1.

    A report id is indexed by the text around each of its characters, and by its full text. An
    unmatched id is looked up by the text around each of its characters (substitution), around each
    point between them (deletion), and by itself with one character removed (insertion). Ids that
    share a key differ in one position only, so the alphabet size bounds the number of ids per key.
    """
    dashboard_col = "dashboard_id"
    report_col = "report_id"
    report_ids = materialize_if_large(reports.select(report_col).dropna().distinct())
    dashboard_ids = dashboards.select(dashboard_col).dropna().distinct()
    unmatched_ids = materialize(
        dashboard_ids.join(
            report_ids, F.col(dashboard_col) == F.col(report_col), "left_anti"
        )
    )

    shortened_id = F.overlay(dashboard_col, F.lit(""), F.col("before") + 1, 1)
    full_id_key = F.xxhash64(F.length(shortened_id), shortened_id, F.lit(""))
    probe_keys = _explode_match_keys(
        unmatched_ids,
        dashboard_col,
        _hash_around_gap(dashboard_col, 1),
        _hash_around_gap(dashboard_col, 0),
        full_id_key,
    )
    # Never broadcast the keys: Spark's size estimate ignores that there are dozens per id.
    index_keys = _explode_match_keys(
        _filter_candidates_by_half_match(report_ids, unmatched_ids),
        report_col,
        _hash_around_gap(report_col, 1),
    ).hint("merge")
    candidate = F.when(
        F.levenshtein(dashboard_col, report_col, 1) == 1, F.col(report_col)
    )
    candidate_count = F.count_distinct(candidate)
    return (
        probe_keys.join(index_keys, "key", "left")
        .groupBy(dashboard_col)
        .agg(
            candidate_count.alias("candidate_count"),
            F.when(candidate_count == 1, F.min(candidate)).alias("repaired_id"),
        )
    )
