"""Predict a metric's base ID by weighted voting over features of its alias and SQL.

There is one base ID per business concept, too many for a classifier with per-class weights. The
model is instead a lookup table from feature to label, and scoring is a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metriclode.functions.columns import value_with_max_weight, with_columns_once
from metriclode.functions.metric_rules import base_metric_id
from metriclode.functions.metric_wording import is_generated_alias
from metriclode.functions.sql_text import expression_logic
from metriclode.learning import models
from metriclode.operators.skew import skew_safe_join
from metriclode.sources.files import save_table

_KEY_COLUMNS = ["dashboard_id", "metric_id", "metric_sql_core"]

# Used to strip an IF or CASE condition, everything after its first result, and non-column text.
_FILTER_CLAUSES = r"\bif \( [^,]*+,|\bcase when .*? then | (?:when|else|over) .*"
_NON_COLUMN_TEXT = r"\b(?:end|null|as \w+|round|coalesce|cast|ifnull)\b|[^a-z_/+]+"


def build_examples(metrics: DataFrame) -> DataFrame:
    """Return each dashboard's distinct aliases and expressions, with ``label`` and ``is_test``."""
    labelled = (
        metrics.dropna(subset=_KEY_COLUMNS)
        .groupBy(*_KEY_COLUMNS)
        .agg(models.unanimous_label("base_metric_id"))
    )
    return labelled.withColumn("is_test", models.is_test("dashboard_id"))


def _explode_features(metrics: DataFrame) -> DataFrame:
    """Return one row per metric and feature (``clue``), or one null-feature row if it has none."""
    alias, logic = F.col("metric_id"), F.col("_logic")
    has_custom_alias = ~is_generated_alias(alias)
    features: dict[str, Column] = {
        "logic": logic,
        "measure": F.regexp_replace(
            F.regexp_replace(logic, _FILTER_CLAUSES, " "), _NON_COLUMN_TEXT, ""
        ),
        "alias": F.when(has_custom_alias, F.lower(alias)),
        "stem": F.when(has_custom_alias, base_metric_id(alias, logic)),
    }
    prefixed = F.array(
        *(F.concat(F.lit(f"{name}: "), value) for name, value in features.items())
    )
    with_logic = with_columns_once(
        metrics, _logic=expression_logic(F.col("metric_sql_core"))
    )
    return with_logic.withColumn(
        "clue", F.explode_outer(F.array_compact(prefixed))
    ).drop("_logic")


def fit(training: DataFrame, path: str) -> DataFrame:
    """Save and return each feature's top label, weighted by its smoothed share in millionths."""
    share = F.floor(1_000_000 * F.max("count") / (F.sum("count") + 1))
    model = (
        _explode_features(training)
        .dropna(subset="clue")
        .groupBy("clue", "label")
        .count()
        .groupBy("clue")
        .agg(
            value_with_max_weight("label", "count").alias("vote"), share.alias("weight")
        )
    )
    return save_table(model, path)


def predict(model: DataFrame, metrics: DataFrame) -> DataFrame:
    """Add ``predicted_base_id`` to distinct rows; it is null if no feature was seen in training."""
    return (
        skew_safe_join(_explode_features(metrics), model, "clue", "left")
        .groupBy(*metrics.columns, "vote")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*metrics.columns)
        .agg(value_with_max_weight("vote", "weight").alias("predicted_base_id"))
    )
