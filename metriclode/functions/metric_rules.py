"""Rule-based metric labeling and scoring that requires no model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metriclode.functions.columns import fingerprint, let
from metriclode.functions.sql_text import spaced_tokens
from metriclode.vocabulary import CORE_METRIC, SPECIALIZED_METRIC

# Period abbreviations used in metric aliases, mapped to their full names.
PERIODS = {
    "ytd": "year to date",
    "qtd": "quarter to date",
    "mtd": "month to date",
    "wtd": "week to date",
    "ly": "last year",
    "lq": "last quarter",
    "lm": "last month",
    "lw": "last week",
}


def base_metric_id(alias: Column, core_expr: Column) -> Column:
    """Normalize an alias to a base metric id: sums named ``ytd_revenue`` or ``Revenue_Total`` both
    give ``total_revenue``. An alias that names only a period is just lowercased."""
    tokens = F.filter(
        F.split(F.lower(alias), "[_ ]"), lambda t: ~t.isin("", "total", *PERIODS)
    )
    prefix = F.when(core_expr.startswith("sum ("), "total")
    return let(
        tokens,
        lambda parts: F.when(
            F.size(parts) > 0, F.concat_ws("_", prefix, parts)
        ).otherwise(F.lower(alias)),
    )


def has_string_literal(core_expr: Column) -> Column:
    """Return true if the expression contains a string literal."""
    return spaced_tokens(core_expr).rlike(r"""(?:\A| )['"]""")


def has_unguarded_division(core_expr: Column) -> Column:
    """Return true if any divisor is neither a numeric literal nor a NULLIF call."""
    return spaced_tokens(core_expr).rlike(r"(?i)(?:\A| )/(?! nullif(?!\w)| \d)")


def governance_issue(hardcoded: Column, anti_pattern: Column) -> Column:
    """Return the label of a metric's most severe governance issue."""
    return (
        F.when(hardcoded, "hardcoded_logic")
        .when(anti_pattern, "anti_pattern")
        .otherwise("none")
    )


def complexity_score(
    n_functions: Column, n_joins: Column, n_windows: Column, n_whens: Column
) -> Column:
    """Score from 1 to 10, adding up to 3 points for distinct functions and 2 per other count."""
    points = F.least(F.floor(n_functions / 3), F.lit(3))
    for count in (n_joins, n_windows, n_whens):
        points += F.least(count, F.lit(2))
    return (1 + points).cast("int")


def consolidation_score(n_metrics: Column, n_base_metrics: Column) -> Column:
    """Score from 1 (every metric has a distinct base id) to 10 (all share the same base id)."""
    return (
        1
        + F.floor(
            9 * (n_metrics - n_base_metrics) / F.greatest(n_metrics - 1, F.lit(1))
        )
    ).cast("int")


def attention_priority(
    n_redundant: Column, n_flagged: Column, complexity: Column
) -> Column:
    """Return the number of metrics to fix, weighted by the dashboard's SQL complexity."""
    return (n_redundant + n_flagged) * F.coalesce(complexity, F.lit(1))


def metric_type(n_dashboards: Column, min_dashboards: int) -> Column:
    """Classify a metric as core if at least ``min_dashboards`` use it, otherwise as specialized."""
    return F.when(n_dashboards >= min_dashboards, CORE_METRIC).otherwise(
        SPECIALIZED_METRIC
    )


def domain_metric_id(domain: Column, core_expr: Column) -> Column:
    """Return a deterministic id that stays stable when other metrics are added or removed."""
    return F.concat_ws("_", domain, fingerprint(domain, core_expr))
