"""Detect hard-coded logic and anti-patterns in a metric's SQL with a decision tree."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metriclode.functions.columns import let
from metriclode.functions.sql_text import (
    is_number,
    is_string,
    is_word,
    sql_tokens,
    unqualified_sql,
)
from metriclode.learning import models
from metriclode.sources.workspace import materialize
from metriclode.vocabulary import GOVERNANCE_ISSUES

# Every n-gram is hashed into one of these features, however rare it is.
_NUM_HASH_FEATURES = 1 << 13
_KEYWORDS = (
    "case",
    "when",
    "then",
    "else",
    "end",
    "distinct",
    "like",
    "between",
    "and",
    "or",
)


def examples(metrics: DataFrame) -> DataFrame:
    """Return each dashboard's distinct expressions, with ``label`` and ``is_test``."""
    key_columns = ["dashboard_id", "metric_sql_core"]
    label = models.unanimous_label("governance_issue", GOVERNANCE_ISSUES)
    labelled = metrics.dropna(subset=key_columns).groupBy(*key_columns).agg(label)
    return labelled.withColumn("is_test", models.is_test("dashboard_id"))


def _syntax_ngrams(expression: Column) -> Column:
    """Return the unigrams and bigrams of an expression's token types, with column names masked."""

    def classify_tokens(tokens: Column) -> Column:
        def classify_token(token: Column, index: Column) -> Column:
            is_syntax = token.isin(*_KEYWORDS) | F.get(tokens, index + 1).eqNullSafe(
                "("
            )
            return (
                F.when(is_string(token), "<text>")
                .when(is_number(token) & token.contains("."), "<fraction>")
                .when(is_number(token) & (F.length(token) > 3), "<large>")
                .when(is_word(token) & ~is_syntax, "<name>")
                .otherwise(token)
            )

        return F.transform(tokens, classify_token)

    def add_bigrams(unigrams: Column) -> Column:
        bigrams = F.transform(
            unigrams, lambda token, i: F.concat_ws(" ", token, F.get(unigrams, i + 1))
        )
        return F.sort_array(F.array_union(unigrams, bigrams))

    return let(
        let(sql_tokens(unqualified_sql(expression)), classify_tokens), add_bigrams
    )


def fit(training: DataFrame, path: str) -> PipelineModel:
    """Fit and save a classifier. Rows with the same n-grams and label form one weighted example."""
    weighted_examples = materialize(
        training.groupBy(
            _syntax_ngrams(F.col("metric_sql_core")).alias("words"), "label"
        ).count()
    )
    hasher = HashingTF(
        numFeatures=_NUM_HASH_FEATURES, inputCol="words", outputCol="features"
    )
    classifier = DecisionTreeClassifier(
        weightCol="count", maxDepth=6, minWeightFractionPerNode=0.002, seed=0
    )
    return models.save_model(
        models.fit_classifier(weighted_examples, hasher, classifier, "none"), path
    )


def predict(model: PipelineModel, metrics: DataFrame) -> DataFrame:
    """Add ``predicted_issue``, which depends only on ``metric_sql_core``."""
    scored = model.transform(
        metrics.withColumn("words", _syntax_ngrams(F.col("metric_sql_core")))
    )
    return scored.select(*metrics.columns, F.col("predicted").alias("predicted_issue"))
