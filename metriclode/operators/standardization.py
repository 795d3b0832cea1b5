"""Compare consolidated metrics across dashboards and standardize on one definition per domain.

Metrics are matched by grouping on their normalized SQL, which avoids pairwise comparisons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metriclode.functions.columns import (
    fingerprint,
    value_with_max_weight,
    with_columns_once,
)
from metriclode.functions.metric_meaning import canonicalize_metric_logic
from metriclode.functions.metric_rules import domain_metric_id, metric_type
from metriclode.functions.sql_text import expression_logic, sql_tokens
from metriclode.operators.similarity import find_most_similar
from metriclode.operators.skew import skew_safe_join
from metriclode.settings import DEFAULTS
from metriclode.sources.workspace import materialize
from metriclode.vocabulary import BUSINESS_DOMAINS

DEFINITION_KEY = ["business_domain", "logic"]
_MEMBER_KEY = [*DEFINITION_KEY, "dashboard_id", "consolidated_metric_id"]


def get_dashboard_domains(dashboards: DataFrame) -> DataFrame:
    """Return the distinct (dashboard, domain) pairs. A dashboard may have several domains."""
    return dashboards.select("dashboard_id", "business_domain").dropna().distinct()


def with_logic(df: DataFrame, expression_col: str) -> DataFrame:
    """Add the normalized form of a SQL expression as ``logic``, dropping rows where it is null."""
    return with_columns_once(df, logic=expression_logic(F.col(expression_col))).dropna(
        subset="logic"
    )


def build_domain_definitions(
    consolidated: DataFrame, dashboards: DataFrame
) -> DataFrame:
    """Join consolidated metrics to each domain of their dashboard and add their ``logic``."""
    domains = get_dashboard_domains(dashboards)
    spread_by = ["consolidated_metric_id", "consolidated_sql_core"]
    domain_metrics = skew_safe_join(
        consolidated, domains, "dashboard_id", spread_by=spread_by
    )
    return with_logic(domain_metrics, "consolidated_sql_core")


def count_dashboards(definitions: DataFrame, key: list[str]) -> DataFrame:
    """Count the distinct dashboards for each value of ``key``."""
    return definitions.groupBy(*key).agg(
        F.count_distinct("dashboard_id").alias("dashboard_count")
    )


def match_equivalent_metrics(definitions: DataFrame) -> DataFrame:
    """Return each metric with the number of dashboards in its domain that share its logic."""
    members = materialize(definitions.select(*_MEMBER_KEY).distinct())
    return skew_safe_join(
        members, count_dashboards(members, DEFINITION_KEY), DEFINITION_KEY
    )


def classify_metric_type(
    definitions: DataFrame, min_dashboards: int = DEFAULTS.min_core_dashboards
) -> DataFrame:
    """Count usage per domain and logic, and classify each as core or dashboard-specific."""
    usage = (
        definitions.select(*_MEMBER_KEY)
        .distinct()
        .groupBy(*DEFINITION_KEY)
        .agg(
            F.count_distinct("dashboard_id").alias("dashboard_count"),
            F.count("*").alias("member_count"),
        )
    )
    return usage.withColumn(
        "metric_type", metric_type(F.col("dashboard_count"), min_dashboards)
    )


def get_most_common_wording(definitions: DataFrame) -> DataFrame:
    """Return the most frequently used name and description for each domain and logic."""
    wording_cols = ["metric_name", "business_description"]
    return (
        definitions.groupBy(*DEFINITION_KEY, *wording_cols)
        .agg(F.count("*").alias("uses"))
        .groupBy(*DEFINITION_KEY)
        .agg(
            *(value_with_max_weight(name, "uses").alias(name) for name in wording_cols)
        )
    )


def build_library_entries(
    usage: DataFrame, wording: DataFrame, *count_cols: str
) -> DataFrame:
    """Build one governed definition per domain and logic, with ``count_cols`` appended."""
    logic = F.col("logic")
    return usage.join(wording, DEFINITION_KEY).select(
        "business_domain",
        logic.alias("governed_sql_core"),
        domain_metric_id(F.col("business_domain"), logic).alias("domain_metric_id"),
        "metric_name",
        "metric_type",
        "business_description",
        *count_cols,
    )


def build_governed_library(
    definitions: DataFrame, min_dashboards: int = DEFAULTS.min_core_dashboards
) -> DataFrame:
    """Return one authoritative id, name, type and description per domain and logic."""
    members = materialize(
        definitions.select(*_MEMBER_KEY, "metric_name", "business_description")
    )
    usage = classify_metric_type(members, min_dashboards)
    return build_library_entries(
        usage, get_most_common_wording(members), "dashboard_count", "member_count"
    )


def find_metric_name_conflicts(definitions: DataFrame) -> DataFrame:
    """Find metric names with several definitions in one domain, and the most used definition."""
    name_key = ["business_domain", "name_key"]
    normalized = definitions.withColumn("name_key", F.trim(F.lower("metric_name")))
    name_usage = materialize(
        normalized.filter(F.col("name_key") != "")
        .select(*name_key, "logic", "dashboard_id")
        .distinct()
    )
    conflicts = (
        name_usage.groupBy(*name_key, "logic")
        .agg(F.count("*").alias("dashboards"))
        .groupBy(*name_key)
        .agg(
            F.count("*").alias("definition_count"),
            value_with_max_weight("logic", "dashboards").alias("leading_logic"),
            F.max("dashboards").alias("leading_dashboards"),
        )
        .filter(F.col("definition_count") > 1)
    )
    return conflicts.join(count_dashboards(name_usage, name_key), name_key).select(
        *name_key,
        "definition_count",
        "dashboard_count",
        "leading_logic",
        "leading_dashboards",
    )


def find_cross_domain_metrics(
    definitions: DataFrame, min_dashboards: int = DEFAULTS.min_core_dashboards
) -> DataFrame:
    """Find metric logic shared by multiple dashboards across multiple standard domains."""
    standard_definitions = definitions.filter(
        F.col("business_domain").isin(*BUSINESS_DOMAINS)
    )
    by_dashboard = standard_definitions.groupBy("logic", "dashboard_id").agg(
        F.collect_set("business_domain").alias("domains")
    )
    domains = sorted(BUSINESS_DOMAINS)
    domain_counts = F.array(
        *(F.count_if(F.array_contains("domains", name)) for name in domains)
    )
    by_logic = by_dashboard.groupBy("logic").agg(
        domain_counts.alias("per_domain"), F.count("*").alias("dashboard_count")
    )
    used_domains = F.filter(F.lit(domains), lambda _, i: F.col("per_domain")[i] > 0)
    core_domain_counts = F.filter("per_domain", lambda count: count >= min_dashboards)
    return by_logic.select(
        "logic",
        used_domains.alias("domains"),
        "dashboard_count",
        F.size(core_domain_counts).cast("long").alias("core_domain_count"),
    ).filter((F.size("domains") > 1) & (F.col("dashboard_count") > 1))


def match_metrics_by_meaning(definitions: DataFrame) -> DataFrame:
    """Group each domain's semantically equivalent metrics, regardless of how the SQL is written.

    Each metric gets its group's ``meaning_id`` and canonical form (``meaning``), the number of SQL
    variants and dashboards in the group, and the variant used by the most dashboards as
    ``preferred_logic``.
    """
    members = materialize(definitions.select(*_MEMBER_KEY).distinct())
    variants = members.select("logic").distinct()
    canonical_forms = variants.withColumn(
        "meaning", canonicalize_metric_logic(F.col("logic"))
    )
    group_key = ["business_domain", "meaning"]
    canonicalized = materialize(skew_safe_join(members, canonical_forms, "logic"))
    groups = (
        count_dashboards(canonicalized, [*group_key, "logic"])
        .groupBy(*group_key)
        .agg(
            F.count("*").alias("spelling_count"),
            value_with_max_weight("logic", "dashboard_count").alias("preferred_logic"),
        )
        .join(count_dashboards(canonicalized, group_key), group_key)
    )
    return skew_safe_join(canonicalized, groups, group_key).select(
        "business_domain",
        fingerprint(*group_key).alias("meaning_id"),
        "meaning",
        "dashboard_id",
        "consolidated_metric_id",
        "logic",
        "preferred_logic",
        "spelling_count",
        "dashboard_count",
    )


def suggest_core_metrics(
    definitions: DataFrame,
    min_similarity: float = 0.7,
    min_dashboards: int = DEFAULTS.min_core_dashboards,
) -> DataFrame:
    """Match each dashboard-specific metric to its domain's closest core metric by token Jaccard."""
    items = materialize(
        count_dashboards(definitions, DEFINITION_KEY).select(
            F.col("business_domain").alias("scope"),
            F.col("logic").alias("item"),
            F.array_distinct(sql_tokens(F.col("logic"))).alias("tokens"),
            (F.col("dashboard_count") >= min_dashboards).alias("is_target"),
        )
    )
    return find_most_similar(items, min_similarity).toDF(
        "business_domain", "governed_sql_core", "suggested_sql_core", "similarity"
    )
