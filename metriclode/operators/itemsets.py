"""Closed frequent itemset mining by prefix-preserving closure extension (Uno et al., 2004).

An itemset is closed if no other item appears in all of its baskets. Each closed itemset is derived
from exactly one smaller one by adding a later item and taking the closure, which must not add any
earlier item. Non-closed subsets are never generated, so duplicates of a large basket cost one step.
Each iteration extends all itemsets at once with joins and counts, never collecting a whole basket.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metriclode.operators.skew import skew_safe_join
from metriclode.sources.workspace import materialize, release_materialized

_DIGEST_COLUMNS = ("high_digest", "low_digest")


def mine_closed_itemsets(
    basket_items: DataFrame, min_baskets: int, min_support: float
) -> DataFrame:
    """Return the closed itemsets that meet both the ``min_baskets`` and ``min_support`` thresholds.

    ``basket_items`` has ``basket`` and ``item`` columns; duplicates and nulls are ignored. Each
    result row has the sorted ``items``, the exact support count (``baskets``), the support as a
    fraction of all baskets (``share``) and the smallest supporting basket (``example``).
    """
    basket_items = materialize(
        basket_items.select("basket", "item").dropna().distinct()
    )
    num_baskets = basket_items.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * num_baskets))
    frequent_items = (
        basket_items.groupBy("item")
        .count()
        .filter(F.col("count") >= min_count)
        .drop("count")
    )
    frequent_basket_items = materialize(
        skew_safe_join(basket_items, frequent_items, "item", "left_semi")
    )

    # Each itemset is identified by its path, the sequence of extension items that produced it.
    empty_path = F.array_compact(
        F.array(F.lit(None).cast(basket_items.schema["item"].dataType))
    )
    occurrences = _deduplicate_baskets(frequent_basket_items).withColumns(
        {"path": empty_path, "earlier": F.lit(0)}
    )
    levels = []
    while not levels or not occurrences.isEmpty():
        path_items = skew_safe_join(occurrences, frequent_basket_items, "basket")
        levels.append(materialize(_compute_closures(path_items, min_count)))
        extensions = levels[-1].select("path", F.inline("steps"))
        matched = skew_safe_join(
            path_items.drop("earlier"), extensions, ["path", "item"]
        )
        extended = matched.withColumn(
            "path", F.array_append("path", F.col("item"))
        ).drop("item")
        occurrences, previous_occurrences = materialize(extended), occurrences
        release_materialized(previous_occurrences)
    support = (F.col("baskets") / max(num_baskets, 1)).alias("share")
    itemsets = reduce(DataFrame.union, levels).filter(F.size("items") > 0)
    return itemsets.select("items", "baskets", support, "example")


def _set_digest_aggregates(column: str) -> list[Column]:
    """Return aggregates that compute an order-independent 128-bit hash of distinct values."""
    return [
        F.bit_xor(F.xxhash64(F.lit(name), column)).alias(name)
        for name in _DIGEST_COLUMNS
    ]


def _deduplicate_baskets(basket_items: DataFrame) -> DataFrame:
    """Deduplicate identical baskets, keeping the smallest ``basket`` and a ``copies`` count."""
    return materialize(
        basket_items.groupBy("basket")
        .agg(*_set_digest_aggregates("item"))
        .groupBy(*_DIGEST_COLUMNS)
        .agg(F.min("basket").alias("basket"), F.count("*").alias("copies"))
        .select("basket", "copies")
    )


def _compute_closures(path_items: DataFrame, min_count: int) -> DataFrame:
    """Return the closure and candidate extensions (``steps``) of each prefix-preserving path.

    Items that occur in exactly the same baskets of a path form an equivalence class, and only the
    first item of a class can be an extension. The class containing the path's last item occurs in
    all of the path's baskets, so it is the closure. ``earlier`` counts the parent itemset's items
    that sort before the extension item. If the closure changes that count, it belongs to another
    path and is dropped.
    """
    equivalence_classes = (
        path_items.groupBy("path", "earlier", "item")
        .agg(
            F.sum("copies").alias("baskets"),
            F.min("basket").alias("example"),
            *_set_digest_aggregates("basket"),
        )
        .filter(F.col("baskets") >= min_count)
        .groupBy("path", "earlier", "baskets", "example", *_DIGEST_COLUMNS)
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    last_item = F.try_element_at("path", F.lit(-1))
    first_item = F.col("items")[0]
    is_closure = F.coalesce(F.array_contains("items", last_item), F.lit(False))
    closures = equivalence_classes.groupBy("path", "earlier").agg(
        F.flatten(F.collect_list(F.when(is_closure, F.col("items")))).alias("items"),
        F.max("baskets").alias("baskets"),
        F.min("example").alias("example"),
        F.collect_list(
            F.when(last_item.isNull() | (first_item > last_item), first_item)
        ).alias("steps"),
    )

    def count_items_before(item: Column) -> Column:
        return F.size(F.filter("items", lambda x: x < item))

    def build_extension(item: Column) -> Column:
        return F.struct(item.alias("item"), count_items_before(item).alias("earlier"))

    prefix_preserving = closures.filter(
        count_items_before(last_item) == F.col("earlier")
    )
    return prefix_preserving.withColumn("steps", F.transform("steps", build_extension))
