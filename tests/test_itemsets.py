"""Tests for closed itemset mining against a brute-force Python reference."""

import math
import random
from collections import defaultdict

import pytest

from metriclode.operators.itemsets import mine_closed_itemsets
from metriclode.plans import governance
from tests.support import assert_same_rows, collect_rows


def reference_closed_itemsets(basket_items, min_support_fn):
    """Yield the frequent closed itemsets by enumerating all basket intersections.

    An itemset is closed if and only if it is the intersection of one or more baskets.
    """
    baskets, closed_itemsets = defaultdict(frozenset), set()
    for basket, item in basket_items:
        if None not in (basket, item):
            baskets[basket] |= {item}
    for items in {*baskets.values()}:
        closed_itemsets |= {items, *(items & itemset for itemset in closed_itemsets)}
    for items in closed_itemsets - {frozenset()}:
        supporting_baskets = [basket for basket in baskets if items <= baskets[basket]]
        if len(supporting_baskets) >= min_support_fn(len(baskets)):
            yield sorted(items), len(supporting_baskets), len(supporting_baskets) / len(
                baskets
            ), min(supporting_baskets)


def test_frequent_metric_bundles_match_brute_force(spark, data):
    dashboard_metrics = data.sql(
        "SELECT dashboard_id, coalesce(base_metric_id, metric_id) FROM saved_metrics"
    )
    basket_items = [tuple(row.values()) for row in dashboard_metrics]
    result_df = governance.frequent_metric_bundles(spark, data.dir)
    itemsets = reference_closed_itemsets(
        basket_items, lambda total: max(3, math.ceil(total / 1_000))
    )
    expected = [(ids, len(ids), *stats) for ids, *stats in itemsets if len(ids) > 1]
    assert expected
    assert_same_rows(result_df, (dict(zip(result_df.columns, row)) for row in expected))


@pytest.mark.parametrize("everywhere", [[], ["d"]])
def test_support_threshold_avoids_float_rounding_error_on_dense_baskets(
    spark, everywhere
):
    rng = random.Random(8)
    baskets = [
        rng.sample("abcefZ😀�", rng.randint(1, 5)) + everywhere for _ in range(100)
    ]
    basket_items = [
        (basket_id, item)
        for basket_id, items in enumerate(baskets)
        for item in items * 2
    ]
    basket_items += [(None, "a"), (500, None)]
    # In floating-point arithmetic, 0.07 * 100 is slightly greater than 7.
    result_df = mine_closed_itemsets(
        spark.createDataFrame(basket_items, "basket int, item string"), 2, 0.07
    )
    expected = [
        dict(zip(result_df.columns, row))
        for row in reference_closed_itemsets(basket_items, lambda _: 7)
    ]
    assert any(row["baskets"] == 7 for row in expected)
    assert_same_rows(result_df, expected)


def test_identical_large_baskets_yield_single_itemset(spark):
    basket_items_df = spark.range(1_000 * 300).selectExpr(
        "id div 300 AS basket", "id % 300 AS item"
    )
    expected = {"items": [*range(300)], "baskets": 1_000, "share": 1.0, "example": 0}
    assert collect_rows(mine_closed_itemsets(basket_items_df, 3, 0.001)) == [expected]
