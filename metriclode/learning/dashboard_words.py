"""Tokenize each dashboard's names, metrics and tables into words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metriclode.sources.workspace import materialize


def tokenize_dashboards(
    dashboards: DataFrame, metrics: DataFrame, text_columns: Sequence[str]
) -> DataFrame:
    """Materialize distinct rows of ``dashboard_id`` and a lowercase ``word`` of two or more letters.

    Args:
        text_columns: The columns of ``metrics`` to tokenize, in addition to the dashboard names.
    """

    def select_text(df: DataFrame, *columns: str) -> DataFrame:
        return df.select(
            "dashboard_id", F.lower(F.concat_ws(" ", *columns)).alias("text")
        )

    word = F.explode(F.regexp_extract_all("text", F.lit(r"\p{L}{2,}"), 0)).alias("word")
    return materialize(
        select_text(dashboards, "dashboard_name")
        .unionByName(select_text(metrics, *text_columns))
        .dropna(subset="dashboard_id")
        .select("dashboard_id", word)
        .distinct()
    )
