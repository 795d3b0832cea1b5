"""Greedy set cover for many groups in parallel, with the same result as the sequential algorithm.

A choice that outranks every other choice with which it shares an uncovered element will be picked
with its current gain, because the gains of competing choices can only decrease. So in each
iteration every element votes for its best choice, and all choices that get the votes of all their
elements are picked. The pick order is derived afterwards from the gains.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metriclode.operators.skew import (
    with_row_number,
    with_running_total,
    skew_safe_join,
)
from metriclode.sources.shipping import ship_library
from metriclode.sources.workspace import materialize, release_materialized

_CHOICE = ["group", "choice"]
_ELEMENT = ["group", "element"]


def greedy_cover(pairs: DataFrame, max_task_pairs: int = 200_000) -> DataFrame:
    """Cover each ``group`` by repeatedly picking the ``choice`` with the most uncovered elements.

    Ties go to the smallest choice. Each pick has a 1-based ``pick_no``, its ``size``, its ``gain``
    in newly covered elements, the running total ``covered``, and that total's ``share`` of the
    group's elements. Duplicate rows and rows containing a null are ignored.

    Args:
        pairs: Rows of ``group``, ``choice`` and an ``element`` that the choice covers.
        max_task_pairs: A group with at most this many remaining pairs is finished in a single task,
            avoiding further iterations that yield few picks each. Does not affect the result.
    """
    all_pairs = materialize(pairs.select(*_CHOICE, "element").dropna().distinct())
    sizes = _compute_gains(all_pairs)
    ship_library(pairs.sparkSession)
    remaining, picks = all_pairs, []
    while True:
        counts = remaining.groupBy("group").count()
        large_groups = materialize(
            counts.filter(F.col("count") > max_task_pairs).drop("count")
        )
        small_groups = skew_safe_join(
            remaining, large_groups, "group", "left_anti"
        ).groupBy("group")
        picks.append(
            materialize(small_groups.applyInArrow(_run_lazy_greedy, sizes.schema))
        )
        if large_groups.isEmpty():
            break
        local_maxima, uncovered = _pick_local_maxima(
            skew_safe_join(remaining, large_groups, "group", "left_semi")
        )
        if remaining is not all_pairs:
            release_materialized(remaining)
        remaining = uncovered
        picks = [*picks, local_maxima]

    order = [F.desc("gain"), "choice"]
    all_picks = reduce(DataFrame.unionByName, picks)
    sized_picks = materialize(
        all_picks.join(sizes.withColumnRenamed("gain", "size").hint("merge"), _CHOICE)
    )
    ranked = with_row_number(sized_picks, ["group"], order, "pick_no")
    cumulative = with_running_total(ranked, ["group"], order, F.col("gain"), "covered")
    totals = sized_picks.groupBy("group").agg(F.sum("gain").alias("total"))
    return skew_safe_join(cumulative, totals, "group").select(
        "group",
        F.col("pick_no").cast("int"),
        "choice",
        "size",
        "gain",
        "covered",
        (F.col("covered") / F.col("total")).alias("share"),
    )


def _compute_gains(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_CHOICE).agg(F.count("*").alias("gain"))


def _pick_local_maxima(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Run one iteration and return its picks and the pairs whose elements remain uncovered."""
    sort_key = F.struct((-F.col("gain")).alias("loss"), "choice", "gain")
    votes = materialize(
        skew_safe_join(pairs, materialize(_compute_gains(pairs)), _CHOICE)
        .groupBy(*_ELEMENT)
        .agg(F.min(sort_key).alias("best"))
        .select(*_ELEMENT, "best.choice", "best.gain")
    )
    vote_counts = votes.groupBy(*_CHOICE, "gain").count()
    picks = materialize(
        vote_counts.filter(F.col("count") == F.col("gain")).drop("count")
    )
    covered = skew_safe_join(votes, picks.drop("gain"), _CHOICE, "left_semi").select(
        *_ELEMENT
    )
    uncovered = materialize(skew_safe_join(pairs, covered, _ELEMENT, "left_anti"))
    release_materialized(votes)
    return picks, uncovered


def _run_lazy_greedy(pairs: pa.Table) -> pa.Table:
    """Solve one group in memory. Gains never increase, so only the heap's top is re-evaluated."""
    elements = defaultdict(set)
    for choice, element in zip(
        pairs["choice"].to_pylist(), pairs["element"].to_pylist()
    ):
        elements[choice].add(element)
    heap = sorted((-len(items), key) for key, items in elements.items())
    covered = set()
    gains = {}
    while heap:
        neg_gain, choice = heapq.heappop(heap)
        uncovered = elements[choice] = elements[choice] - covered
        if len(uncovered) == -neg_gain:
            gains[choice] = len(uncovered)
            covered |= uncovered
        elif uncovered:
            heapq.heappush(heap, (-len(uncovered), choice))
    choices = pa.array(gains, pairs["choice"].type)
    columns = [pa.repeat(pairs["group"][0], len(gains)), choices, [*gains.values()]]
    return pa.table(columns, [*_CHOICE, "gain"])
