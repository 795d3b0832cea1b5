"""Merge newer model responses into the stored dashboard and metric tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metriclode.functions.columns import with_columns_once
from metriclode.operators.answers import (
    explode_identified_metrics,
    get_latest_responses,
    listed_metric_count,
    with_dashboard_labels,
)
from metriclode.operators.skew import skew_safe_join, top_n_per_group
from metriclode.sources.keyed_table import KeyedTable
from metriclode.sources.workspace import materialize

METRIC_ENTRY_KEY = ["dashboard_id", "metric_id"]
_LABEL_COLUMNS = ["dashboard_name", "business_domain"]


def get_first_row_per_key(df: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """Return the first row for each non-null key in ascending order, nulls last."""
    nulls_last = [F.asc_nulls_last(name) for name in order_by]
    return top_n_per_group(df.dropna(subset=key), [key], nulls_last, 1).drop("rank")


def deduplicate_dashboards(dashboards: DataFrame) -> DataFrame:
    """Keep one row per dashboard id, so that downstream joins do not duplicate rows."""
    return get_first_row_per_key(dashboards, "dashboard_id", _LABEL_COLUMNS)


def get_dashboard_updates(usable: DataFrame) -> DataFrame:
    """Return the name and domain from each dashboard's latest summary."""
    latest = get_latest_responses(with_dashboard_labels(usable).filter("has_summary"))
    return latest.select(F.col("request_key").alias("dashboard_id"), *_LABEL_COLUMNS)


def upsert_dashboards(table: KeyedTable, updates: DataFrame) -> DataFrame:
    """Upsert dashboards and return all rows with a ``change_kind``. Nulls keep stored values."""
    existing = table.read().select(
        "dashboard_id", F.struct(*_LABEL_COLUMNS).alias("old")
    )
    merged = F.struct(
        *(F.coalesce(name, f"old.{name}").alias(name) for name in _LABEL_COLUMNS)
    )
    change_kind = (
        F.when(F.col("old").isNull(), "inserted")
        .when(merged.eqNullSafe(F.col("old")), "unchanged")
        .otherwise("updated")
    )
    result = materialize(
        existing.join(updates, "dashboard_id", "full")
        .select(
            "dashboard_id", merged.alias("merged"), change_kind.alias("change_kind")
        )
        .select("dashboard_id", "merged.*", "change_kind")
    )
    table.upsert(result.filter(F.col("change_kind") != "unchanged"))
    return result


def build_metric_entries(metrics: DataFrame) -> DataFrame:
    """Return one entry per dashboard and metric id, with its minimum base id."""
    return (
        metrics.dropna(subset=METRIC_ENTRY_KEY)
        .groupBy(*METRIC_ENTRY_KEY)
        .agg(F.min("base_metric_id").alias("base_metric_id"))
    )


def get_latest_listed_metrics(usable: DataFrame) -> DataFrame:
    """Return the metrics from each dashboard's latest response that has at least one."""
    with_metrics = with_columns_once(usable, listed=listed_metric_count()).filter(
        F.col("listed") > 0
    )
    return explode_identified_metrics(get_latest_responses(with_metrics))


def diff_metric_entries(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Diff stored entries against incoming metrics; entries of other dashboards are ``carried``."""
    incoming = materialize(incoming.select(*METRIC_ENTRY_KEY, "base_metric_id"))

    def nest_base_id(entries: DataFrame, name: str) -> DataFrame:
        return entries.select(*METRIC_ENTRY_KEY, F.struct("base_metric_id").alias(name))

    reanalysed = incoming.select(
        "dashboard_id", F.lit(True).alias("reanalysed")
    ).distinct()
    old_entries = skew_safe_join(
        nest_base_id(stored, "old"), reanalysed, "dashboard_id", "left"
    )
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added")
        .when(F.col("reanalysed").isNull(), "carried")
        .when(new.isNull(), "removed")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("regrouped")
    )
    return old_entries.join(
        nest_base_id(build_metric_entries(incoming), "new"), METRIC_ENTRY_KEY, "full"
    ).select(
        *METRIC_ENTRY_KEY,
        old["base_metric_id"].alias("old_base_id"),
        new["base_metric_id"].alias("new_base_id"),
        change_kind.alias("change_kind"),
    )


def apply_metric_changes(table: KeyedTable, changes: DataFrame) -> None:
    """Insert, update and delete the changed entries in one load, leaving all others untouched."""
    change_kind = F.col("change_kind")
    upserts = changes.filter(change_kind.isin("added", "regrouped"))
    table.upsert(
        upserts.withColumnRenamed("new_base_id", "base_metric_id"),
        deleted=changes.filter(change_kind == "removed"),
    )
