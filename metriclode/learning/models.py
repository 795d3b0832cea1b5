"""Shared training utilities: the holdout split, deterministic sums and MLlib pipeline builders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import IndexToString, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MILLION = 1_000_000

_RIDGE_PENALTY = 0.001


def is_test(key: Column | str) -> Column:
    """Return whether a key is in the holdout set, a deterministic 3/16 hash split of all keys."""
    return F.substring(F.md5(key), 1, 1).isin("0", "1", "2")


def unanimous_label(col_name: str, allowed: Sequence[str] | None = None) -> Column:
    """Aggregate to the value shared by all rows, or null if they disagree or it is not allowed."""
    is_unanimous = (F.count(col_name) == F.count("*")) & (
        F.min(col_name) == F.max(col_name)
    )
    if allowed is not None:
        is_unanimous &= F.min(col_name).isin(*allowed)
    return F.when(is_unanimous, F.min(col_name)).alias("label")


def training_rows(examples: DataFrame) -> DataFrame:
    """Return the labelled examples that are not in the holdout set."""
    return examples.filter(F.col("label").isNotNull() & ~F.col("is_test"))


def to_fixed_point(value: Column) -> Column:
    """Convert a number to a fixed-point integer so that sums do not depend on task order."""
    return F.round(value * MILLION).cast("long")


def _constant_model(sql_expr: str) -> PipelineModel:
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {sql_expr} AS predicted FROM __THIS__")]
    )


def fit_classifier(
    train_df: DataFrame, vectorizer: Transformer, estimator: Estimator, fallback: str
) -> PipelineModel:
    """Fit a classifier for ``label`` on the vectorizer's features.

    Labels must come from a small fixed set. With no training rows, the model predicts ``fallback``.
    """
    labels = sorted(row.label for row in train_df.select("label").distinct().collect())
    if len(labels) < 2:
        return _constant_model(f"'{(labels or [fallback])[0]}'")
    indexed = train_df.withColumn(
        "_class", F.array_position(F.lit(labels), F.col("label")) - 1
    )
    classifier = estimator.setParams(labelCol="_class").fit(
        vectorizer.transform(indexed)
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=labels
    )
    return PipelineModel([vectorizer, classifier, label_decoder])


def fit_regression(
    train_df: DataFrame, feature_cols: Sequence[str], fallback: float
) -> PipelineModel:
    """Fit a single-pass ridge regression for ``label``. With no rows, predict ``fallback``."""
    if train_df.isEmpty():
        return _constant_model(f"CAST({fallback} AS DOUBLE)")
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    estimator = LinearRegression(
        predictionCol="predicted", regParam=_RIDGE_PENALTY, solver="normal"
    )
    return PipelineModel([assembler, estimator.fit(assembler.transform(train_df))])


def save_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save the model to ``path``, overwriting any existing one. Load with ``PipelineModel.load``."""
    model.write().overwrite().save(str(path))
    return model
