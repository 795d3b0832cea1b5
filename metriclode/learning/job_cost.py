"""Predict a query's slot time from its text and reservation, before it runs.

Cost is roughly a product of table size, date range and query structure, so the model is linear in
log cost. Words in table names (events, daily, snapshot) are a proxy for table size, which
generalizes to tables not seen in training. Each word's effect is stored in a lookup table, and the
regression uses a few aggregates of a query's word effects as features.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metriclode.functions.columns import let
from metriclode.functions.sql_outline import keyword_count, sql_outline
from metriclode.functions.sql_tables import source_tables
from metriclode.learning import models
from metriclode.operators.jobs import get_report_jobs
from metriclode.operators.skew import skew_safe_join
from metriclode.sources.files import save_table
from metriclode.sources.filesystem import join_path
from metriclode.sources.workspace import materialize

# Pseudo-count of zero-effect jobs that shrinks each word's effect toward zero.
_PRIOR_WEIGHT = 5
_EFFECT_AGGREGATES = {
    f"{role}_{agg_func.__name__}": (role, agg_func)
    for role in ("from", "also", "pool")
    for agg_func in (F.sum, F.min, F.max)
}
_CLAUSES = ("select", "join", "over", "when", "distinct", "where")
_NUMERIC_FEATURES = [
    "has_dates",
    "log_days",
    "log_length",
    *(f"log_{clause}" for clause in _CLAUSES),
]
_DATE_LITERAL = r"""['"](\d{4}-\d\d-\d\d)"""
_LOG_MS_RANGE = (0.0, 40.0)


class CostModel(NamedTuple):
    """A table of each ``word`` and its ``effect`` on log cost, and the regression that uses it."""

    effects: DataFrame
    regression: PipelineModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CostModel:
        """Load a model saved by :func:`fit`."""
        effects = spark.read.parquet(join_path(path, "word_effects"))
        return cls(effects, PipelineModel.load(join_path(path, "regression")))


def _table_tokens(text: Column) -> Column:
    def tokenize_table(path: Column, index: Column) -> Column:
        role = F.when(index == 0, "from ").otherwise("also ")
        tokens = F.split(F.lower(F.substring_index(path, ".", -1)), "[_-]")
        return F.transform(tokens, lambda token: F.concat(role, token))

    return F.flatten(F.transform(source_tables(text), tokenize_table))


def with_features(jobs: DataFrame) -> DataFrame:
    """Replace ``query_text`` and ``reservation`` with the model's feature columns."""
    text, days = F.col("query_text"), F.col("_days")
    dates = F.regexp_extract_all(text, F.lit(_DATE_LITERAL), 1).try_cast("array<date>")
    span_days = let(
        dates, lambda values: F.datediff(F.array_max(values), F.array_min(values))
    )
    prepared = jobs.withColumns({"_code": sql_outline(text), "_days": span_days})
    clause_counts = (keyword_count(F.col("_code"), clause) for clause in _CLAUSES)
    numeric_features = [
        days.isNotNull().cast("double"),
        F.log1p(F.coalesce(days, F.lit(0))),
        F.log1p(F.length("_code")),
        *map(F.log1p, clause_counts),
    ]
    words = F.array_append(
        _table_tokens(text), F.concat_ws(" ", F.lit("pool"), "reservation")
    )
    return prepared.withColumns(
        {"words": words, **dict(zip(_NUMERIC_FEATURES, numeric_features))}
    ).drop("_code", "_days", "query_text", "reservation")


def examples(deliveries: DataFrame) -> DataFrame:
    """Return measured report jobs with their features. The holdout split is by report, not job."""
    jobs = get_report_jobs(deliveries, "total_slot_ms", "query_text", "reservation")
    measured = jobs.filter(
        F.col("query_text").isNotNull() & (F.col("total_slot_ms") > 0)
    )
    labelled = measured.drop("first_received_at").withColumns(
        {"is_test": models.is_test("report_id"), "label": F.log("total_slot_ms")}
    )
    return materialize(with_features(labelled))


def _with_effect_aggregates(features: DataFrame, effects: DataFrame) -> DataFrame:
    """Add aggregates of each row's word effects. Word lists are deduplicated before the lookup."""
    exploded = (
        features.select("words").distinct().withColumn("word", F.explode("words"))
    )
    word, effect = F.col("word"), F.col("effect")
    agg_exprs = (
        (agg_func(F.when(word.startswith(role), effect)) / models.MILLION).alias(name)
        for name, (role, agg_func) in _EFFECT_AGGREGATES.items()
    )
    aggregated = materialize(
        skew_safe_join(exploded, effects, "word").groupBy("words").agg(*agg_exprs)
    )
    return skew_safe_join(features, aggregated, "words", "left").fillna(
        0.0, list(_EFFECT_AGGREGATES)
    )


def fit(training: DataFrame, path: str) -> CostModel:
    """Fit and save a model. A word's effect is its smoothed mean residual from a numeric-only fit."""
    baseline = models.fit_regression(training, _NUMERIC_FEATURES, 0.0).transform(
        training
    )
    residual = models.to_fixed_point(F.col("label") - F.col("predicted"))
    effects = (
        baseline.select(
            F.explode(F.array_distinct("words")).alias("word"), residual.alias("rest")
        )
        .groupBy("word")
        .agg(
            F.round(F.sum("rest") / (F.count("*") + _PRIOR_WEIGHT))
            .cast("long")
            .alias("effect")
        )
    )
    effects = save_table(effects, join_path(path, "word_effects"))
    feature_columns = [*_NUMERIC_FEATURES, *_EFFECT_AGGREGATES]
    regression = models.fit_regression(
        _with_effect_aggregates(training, effects), feature_columns, 0.0
    )
    return CostModel(
        effects, models.save_model(regression, join_path(path, "regression"))
    )


def predict(model: CostModel, features: DataFrame) -> DataFrame:
    """Replace the columns added by :func:`with_features` with ``predicted_slot_ms``."""
    min_log_ms, max_log_ms = map(F.lit, _LOG_MS_RANGE)
    # Round to three decimals to hide floating-point noise from the summation order across tasks.
    log_ms = F.round(F.least(F.greatest("predicted", min_log_ms), max_log_ms), 3)
    passthrough_columns = features.drop("label", "words", *_NUMERIC_FEATURES).columns
    scored = model.regression.transform(
        _with_effect_aggregates(features, model.effects)
    )
    return scored.select(*passthrough_columns, F.exp(log_ms).alias("predicted_slot_ms"))
