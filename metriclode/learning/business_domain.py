"""Classify dashboards into business domains with bag-of-words naive Bayes.

The model is a table with one row per word in the training vocabulary, and scoring is a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metriclode.learning import models
from metriclode.learning.dashboard_words import tokenize_dashboards
from metriclode.operators.skew import skew_safe_join
from metriclode.sources.files import save_table
from metriclode.sources.workspace import materialize
from metriclode.vocabulary import BUSINESS_DOMAINS

_SMOOTHING = 0.3
_FALLBACK_DOMAIN = "other"
# The empty token is added to every dashboard. Its row in the model holds the class priors.
_PRIOR_TOKEN = ""


def examples(dashboards: DataFrame, metrics: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the dashboards in either table with ``label`` and ``is_test``, and their words."""
    labels = dashboards.groupBy("dashboard_id").agg(
        models.unanimous_label("business_domain", BUSINESS_DOMAINS)
    )
    all_dashboards = (
        labels.join(metrics.select("dashboard_id").distinct(), "dashboard_id", "full")
        .dropna(subset="dashboard_id")
        .withColumn("is_test", models.is_test("dashboard_id"))
    )
    text_columns = ["metric_id", "metric_sql_core", "dataset_name", "table_name"]
    return materialize(all_dashboards), tokenize_dashboards(
        dashboards, metrics, text_columns
    )


def fit(training: DataFrame, words: DataFrame, path: str) -> DataFrame:
    """Save each ``word`` with its log-likelihood per domain; an unseen domain has a null prior."""
    domain_counts = [
        F.count_if(F.col("label") == domain).alias(domain)
        for domain in BUSINESS_DOMAINS
    ]
    labelled = skew_safe_join(
        words, training.select("dashboard_id", "label"), "dashboard_id"
    )
    word_counts = materialize(labelled.groupBy("word").agg(*domain_counts))
    vocab_size, *totals = word_counts.agg(
        F.count("*"), *map(F.sum, BUSINESS_DOMAINS)
    ).first()

    def log_likelihood(domain: str, total: int | None) -> Column:
        probability = (F.col(domain) + _SMOOTHING) / (
            (total or 0) + _SMOOTHING * max(vocab_size, 1)
        )
        return models.to_fixed_point(F.log(probability)).alias(domain)

    priors = training.agg(*domain_counts).select(
        F.lit(_PRIOR_TOKEN),
        *(models.to_fixed_point(F.log(domain)) for domain in BUSINESS_DOMAINS),
    )
    likelihoods = word_counts.select(
        "word", *map(log_likelihood, BUSINESS_DOMAINS, totals)
    )
    return save_table(likelihoods.union(priors), path)


def predict(model: DataFrame, dashboards: DataFrame, words: DataFrame) -> DataFrame:
    """Add ``predicted_domain``, falling back to ``other`` if there was no training data."""
    prior_tokens = dashboards.select("dashboard_id", F.lit(_PRIOR_TOKEN).alias("word"))
    word_scores = skew_safe_join(words.unionByName(prior_tokens), model, "word")

    def score_domain(domain: str) -> Column:
        was_seen = F.count(domain) == F.count("*")
        return F.when(
            was_seen,
            F.struct(F.sum(domain).alias("score"), F.lit(domain).alias("domain")),
        )

    best_domain = F.coalesce(
        F.greatest(*map(score_domain, BUSINESS_DOMAINS))["domain"],
        F.lit(_FALLBACK_DOMAIN),
    )
    predictions = word_scores.groupBy("dashboard_id").agg(
        best_domain.alias("predicted_domain")
    )
    return dashboards.join(predictions, "dashboard_id")
