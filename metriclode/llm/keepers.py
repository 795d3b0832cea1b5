"""Select one representative row from each group of duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metriclode.operators.skew import skew_safe_join
from metriclode.sources.workspace import materialize


def doc_id_sort_key() -> Column:
    """Return a sort key that orders by ``doc_id`` ascending, nulls last."""
    return F.struct(F.isnull("doc_id"), "doc_id")


def mark_representatives(
    df: DataFrame, group_key: str, *order_by: Column | str
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, which is true for exactly one row per group.

    The representative is the first row by ``order_by``. Groups are partially aggregated before the
    shuffle and hot keys are salted in the join, so no task has to process a whole large group.
    """
    # Materialize the row ids so that they identify duplicate rows consistently across retries.
    indexed_df = materialize(df.withColumn("row", F.monotonically_increasing_id()))
    representative = F.min(F.struct(*order_by, "doc_id", "row"))
    groups_df = indexed_df.groupBy(group_key).agg(
        F.count("*").alias("group_size"), representative.alias("keeper")
    )
    return (
        skew_safe_join(indexed_df, groups_df, group_key, spread_by=["row"])
        .withColumn("keep_id", F.col("keeper.doc_id"))
        .withColumn("kept", F.col("keeper.row") == F.col("row"))
        .drop("keeper", "row")
    )
