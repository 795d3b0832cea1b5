"""Test that bucketed joins match regular joins without shuffling the bucketed table."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from metriclode.plans import archive, steps_sql
from metriclode.sources.bucketed_table import BucketedTable
from tests.support import assert_same_rows, configured

NUM_BUCKETS = 12


@pytest.fixture
def table(spark, tmp_path):
    yield BucketedTable(
        "bucketed_test_jobs", str(tmp_path / "it's a"), "report", ["id"], NUM_BUCKETS
    )
    spark.sql("DROP TABLE IF EXISTS bucketed_test_jobs")


def make_jobs_df(spark, start, stop):
    report_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 > 0 THEN string(id % 500) END AS report"
    return spark.range(start, stop).selectExpr("id", report_expr)


def make_listings_df(spark):
    rows = [
        ("hot", "old"),
        ("hot", "new"),
        (None, "none"),
        *((str(i), "x") for i in range(250)),
    ]
    return spark.createDataFrame(rows, "report string, title string")


def get_operators_above_bucketed_scan(df) -> list[str]:
    """Return the physical plan node names from the root down to the bucketed scan."""
    paths = [[df._jdf.queryExecution().executedPlan()]]
    for path in paths:
        if path[-1].nodeName().startswith("Scan parquet") and path[-1].bucketedScan():
            return [node.nodeName() for node in path]
        children = path[-1].children()
        paths += [[*path, children.apply(i)] for i in range(children.size())]
    raise AssertionError("no bucketed scan")


def test_join_avoids_shuffling_bucketed_side_and_splits_skewed_key(spark, table):
    table.replace(make_jobs_df(spark, 0, 6_000))
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = table.join(make_listings_df(spark), "left")
        operators = get_operators_above_bucketed_scan(joined_df)
    assert "SortMergeJoin" in operators and not any(
        "Exchange" in name for name in operators
    )
    assert_same_rows(
        joined_df,
        make_jobs_df(spark, 0, 6_000).join(make_listings_df(spark), "report", "left"),
    )
    partition_sizes = Counter(
        table.join(make_listings_df(spark)).select(F.spark_partition_id()).collect()
    )
    assert (
        len(partition_sizes) == NUM_BUCKETS
        and max(partition_sizes.values()) < partition_sizes.total() / 5
    )


def test_append_and_replace_work_without_metastore_entry(spark, table):
    table.append(make_jobs_df(spark, 0, 900))
    spark.sql(f"DROP TABLE {table.table}")
    table.append(make_jobs_df(spark, 900, 1_200))
    expected = make_jobs_df(spark, 0, 1_200).join(make_listings_df(spark), "report")
    assert_same_rows(table.join(make_listings_df(spark)), expected)
    spark.sql(f"DROP TABLE {table.table}")
    table.replace(make_jobs_df(spark, 1, 3))
    assert sorted(row.id for row in table.join(make_listings_df(spark)).collect()) == [
        1,
        2,
    ]


def test_bucket_report_jobs_returns_sample_candidates_from_bucketed_scan(spark, data):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        candidates_df = archive.bucket_report_jobs(spark, data.dir, buckets=7)
        assert not any(
            "Exchange" in name
            for name in get_operators_above_bucketed_scan(candidates_df)
        )
        assert_same_rows(candidates_df, data.sql(steps_sql.SAMPLE_CANDIDATES))
