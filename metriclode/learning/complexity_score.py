"""Predict the 1 to 10 complexity score with a regression trained on earlier LLM scores."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metriclode.learning import models
from metriclode.operators.consolidation import build_governance_report
from metriclode.operators.dashboards import COMPLEXITY_FIGURES, score_complexity
from metriclode.sources.workspace import materialize

_LOG_FEATURES = [f"log_{name}" for name in COMPLEXITY_FIGURES]


def examples(facts: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each report's complexity features, ``is_test``, and its earlier score as ``label``."""
    scores = build_governance_report(metrics).select("dashboard_id", "complexity_score")
    return materialize(
        score_complexity(facts)
        .join(scores.toDF("report_id", "label"), "report_id", "left")
        .select(
            "report_id",
            "label",
            models.is_test("report_id").alias("is_test"),
            *COMPLEXITY_FIGURES,
        )
    )


def _with_log_features(reports: DataFrame) -> DataFrame:
    """Add log-transformed features, since a tenth join adds less complexity than the first."""
    return reports.withColumns(
        dict(zip(_LOG_FEATURES, map(F.log1p, COMPLEXITY_FIGURES)))
    )


def fit(training: DataFrame, path: str) -> PipelineModel:
    """Fit and save a regression model."""
    feature_columns = [*COMPLEXITY_FIGURES, *_LOG_FEATURES]
    return models.save_model(
        models.fit_regression(_with_log_features(training), feature_columns, 1.0), path
    )


def predict(model: PipelineModel, reports: DataFrame) -> DataFrame:
    """Replace the features with ``predicted_score``, clamped to 1-10 and rounded to two decimals."""
    score = F.round(F.least(F.greatest("predicted", F.lit(1.0)), F.lit(10.0)), 2)
    passthrough_columns = reports.drop(*COMPLEXITY_FIGURES).columns
    return model.transform(_with_log_features(reports)).select(
        *passthrough_columns, score.alias("predicted_score")
    )
