"""Helpers for composing column expressions without re-evaluating expensive ones."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns that are evaluated exactly once per row.

    Predicate pushdown through a plain projection duplicates the expression, parsing each text
    again. A generator blocks the pushdown, so the columns are emitted by a single-row generator.
    """
    record = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(record)))


def explode_once(df: DataFrame, array: Column | str, output_col: str) -> DataFrame:
    """Explode an expensive array into one row per non-null element, evaluating it only once.

    With a plain ``explode``, Spark infers a non-empty filter that evaluates the array again.
    """
    return df.withColumn(output_col, F.explode_outer(array)).filter(
        F.col(output_col).isNotNull()
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named key columns using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in on}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true."""
    return F.array_compact(
        F.array(*(F.when(cond, label) for label, cond in conditions.items()))
    )


def is_blank(text: Column) -> Column:
    """Return true if the text is null or empty."""
    return F.coalesce(text, F.lit("")) == ""


def is_one_of(text: Column, allowed: tuple[str, ...]) -> Column:
    """Test membership like ``isin``, but return false for null input."""
    return F.coalesce(text.isin(*allowed), F.lit(False))


def zero_if_null(*names: str) -> list[Column]:
    """Return the named count columns with nulls replaced by 0."""
    return [F.coalesce(name, F.lit(0)).alias(name) for name in names]


def fingerprint(*columns: Column | str) -> Column:
    """Hash string columns to a deterministic hex id, distinguishing nulls and field boundaries."""
    return F.md5(F.to_json(F.array(*columns)))


def value_with_max_weight(value_col: str, weight_col: str) -> Column:
    """Aggregate to the non-null value with the largest weight, breaking ties by smallest value."""
    sort_key = F.struct(-F.col(weight_col), F.col(value_col).alias("value"))
    return F.min(F.when(F.col(value_col).isNotNull(), sort_key))["value"]
