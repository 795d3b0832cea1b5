"""Test that skew handling preserves results and distributes hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from metriclode.operators.skew import (
    find_hot_keys,
    with_running_total,
    skew_safe_join,
    top_n_per_group,
)
from metriclode.sources.sizes import (
    get_broadcast_threshold,
    estimated_bytes,
    is_broadcastable,
)
from metriclode.sources.workspace import materialize
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    configured,
    get_executed_plan,
)


@pytest.fixture
def lopsided(spark):
    """Yield a skewed DataFrame where a third of the rows have key 0 and a third have a null key.

    Adaptive query execution is disabled so that it cannot mitigate the skew.
    """
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with configured(spark, NO_BROADCAST_CONF | no_aqe_conf):
        yield spark.range(9_000).selectExpr(
            "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END key", "id"
        )


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, lopsided, how):
    lookup_df = spark.range(600).selectExpr("nullif(id % 300, 7) key", "id value")
    assert_same_rows(
        skew_safe_join(lopsided, lookup_df, "key", how),
        lopsided.join(lookup_df, "key", how),
    )


def test_detects_and_distributes_hot_keys(spark, lopsided):
    lookup_df = spark.range(9_000).selectExpr("id key", "id value")
    assert {row.key for row in find_hot_keys(lopsided, ["key"]).collect()} == {0, None}
    assert largest_partition_share(lopsided.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        largest_partition_share(skew_safe_join(lopsided, lookup_df, "key", "left"))
        < 0.2
    )


def test_distributes_duplicate_rows_across_partitions(spark, lopsided):
    duplicates_df = spark.range(0, 9_000, 1, 90).selectExpr("IF(id % 3 = 0, 0, id) key")
    assert (
        largest_partition_share(
            skew_safe_join(
                duplicates_df, lopsided.select(F.col("id").alias("key")), "key"
            )
        )
        < 0.2
    )


def test_small_side_stays_broadcast_after_auto_broadcast_is_disabled(spark):
    joined_df = skew_safe_join(spark.range(1_000), spark.range(10), "id", "left_semi")
    with configured(spark, NO_BROADCAST_CONF):
        assert "BroadcastHashJoin" in get_executed_plan(joined_df)


def test_running_total_matches_window_sum_without_partition_skew(lopsided):
    totals_df = with_running_total(
        lopsided, ["key"], [F.desc("id")], F.col("id") % 5, "total"
    )
    window = Window.partitionBy("key").orderBy(F.desc("id"))
    assert_same_rows(
        totals_df, lopsided.withColumn("total", F.sum(F.col("id") % 5).over(window))
    )
    assert largest_partition_share(totals_df.filter("total >= 0")) < 0.3


def test_large_highly_compressed_table_is_not_broadcast(spark):
    text_df = materialize(
        spark.range(100_000).withColumn("sql", F.repeat(F.lit("SELECT 1 "), 500))
    )
    assert estimated_bytes(text_df) < get_broadcast_threshold(text_df)
    assert "Broadcast" not in get_executed_plan(skew_safe_join(text_df, text_df, "id"))
    assert "Broadcast" not in get_executed_plan(
        skew_safe_join(spark.range(9), text_df, "id", "left")
    )
    assert is_broadcastable(materialize(text_df.limit(100)))


def test_pruning_small_columns_does_not_make_large_table_broadcastable(spark):
    small_columns = {f"flag_{i}": F.lit("") for i in range(30)}
    text_df = spark.range(100_000).withColumn("sql", F.repeat(F.lit("SELECT 1 "), 500))
    assert not is_broadcastable(
        materialize(text_df.withColumns(small_columns)).select("id", "sql")
    )


def test_top_n_with_large_n_avoids_partition_skew(lopsided):
    top_df = top_n_per_group(lopsided, ["key"], ["id"], 2_500)
    rank = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    assert_same_rows(top_df, lopsided.withColumn("rank", rank).filter("rank <= 2500"))
    assert largest_partition_share(top_df) < 0.3
