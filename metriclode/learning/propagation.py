"""Label propagation over a bipartite graph of nodes and links, such as dashboards and their tables.

Labels propagate from nodes to links and then to the other nodes on those links, so a link shared by
thousands of nodes costs one row per node instead of one per pair. All sums use integers, so results
do not depend on partitioning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metriclode.functions.columns import value_with_max_weight
from metriclode.learning.models import MILLION, is_test, training_rows
from metriclode.operators.graph import find_connected_components
from metriclode.operators.skew import skew_safe_join
from metriclode.sources.workspace import materialize, release_materialized

# A vote's weight is the link's trust score raised to this power, so that one link with consistent
# labels outweighs many with mixed labels.
_VOTE_EXPONENT = 3
_VOTE_SCALE = 10**9


def propagate_labels(
    memberships: DataFrame, seeds: DataFrame, near_waves: int = 6
) -> DataFrame:
    """Return ``label`` and ``confidence`` for each seed and every ``node`` reachable from a seed.

    In each iteration, a link's trust score for a label is the total confidence of its newly
    labelled nodes with that label, divided by the number of all its newly labelled nodes plus one.
    Its unlabelled nodes take the label with the most votes, with ties going to the smallest label.
    Their confidence is that label's vote share times its highest trust score, so it is 1 only for
    seeds, decays with every iteration and stays above 0.

    Args:
        memberships: Edge list with ``node`` and ``link`` columns.
        seeds: One row of ``node`` and ``label`` for each node with a known label.
        near_waves: Number of per-node iterations. After these, one final iteration labels each
            connected component of the remaining nodes as a unit, so that paths of any length need
            only a few passes.
    """
    seed_confidence = F.lit(MILLION).cast("long").alias("belief")
    frontiers = [materialize(seeds.select("node", "label", seed_confidence))]
    unvisited = materialize(memberships.select("node", "link").dropna().distinct())
    while len(frontiers) <= near_waves + 1 and not frontiers[-1].isEmpty():
        trust = materialize(
            _compute_link_trust(skew_safe_join(unvisited, frontiers[-1], "node"))
        )
        remaining = materialize(
            skew_safe_join(unvisited, frontiers[-1].select("node"), "node", "left_anti")
        )
        vote_fn = _vote if len(frontiers) <= near_waves else _vote_by_family
        frontiers.append(materialize(vote_fn(remaining, trust)))
        release_materialized(unvisited, trust)
        unvisited = remaining
    confidence = (F.col("belief") / MILLION).alias("confidence")
    return reduce(DataFrame.unionByName, frontiers).select("node", "label", confidence)


def _round_to_positive_long(scaled_value: Column) -> Column:
    return F.greatest(F.round(scaled_value).cast("long"), F.lit(1))


def _compute_link_trust(labelled_edges: DataFrame) -> DataFrame:
    label_totals = labelled_edges.groupBy("link", "label").agg(
        F.sum("belief").alias("belief"), F.count("*").alias("nodes")
    )
    node_count = F.sum("nodes").over(Window.partitionBy("link"))
    return label_totals.select(
        "link", "label", (F.col("belief") / MILLION / (node_count + 1)).alias("trust")
    )


def _vote(memberships: DataFrame, trust: DataFrame) -> DataFrame:
    votes = F.sum(
        _round_to_positive_long(F.col("trust") ** _VOTE_EXPONENT * _VOTE_SCALE)
    ).alias("votes")
    winner = F.max(F.struct("votes", "trust"))
    confidence = _round_to_positive_long(
        winner["votes"] / F.sum("votes") * winner["trust"] * MILLION
    )
    return (
        skew_safe_join(memberships, trust, "link")
        .groupBy("node", "label")
        .agg(votes, F.max("trust").alias("trust"))
        .groupBy("node")
        .agg(
            value_with_max_weight("label", "votes").alias("label"),
            confidence.alias("belief"),
        )
    )


def _vote_by_family(memberships: DataFrame, trust: DataFrame) -> DataFrame:
    components = materialize(find_connected_components(memberships))
    component_links = (
        skew_safe_join(memberships, components, "node")
        .select("family_id", "link")
        .distinct()
    )
    component_labels = _vote(
        component_links.toDF("node", "link"), trust
    ).withColumnRenamed("node", "family_id")
    return skew_safe_join(components, materialize(component_labels), "family_id").drop(
        "family_id"
    )


def propagate_business_domains(classified: DataFrame, sources: DataFrame) -> DataFrame:
    """Predict each report's business domain from the reports that share its source tables.

    A report's ``label`` is its keyword-based domain if ``hits`` is positive. Labelled reports are
    used as seeds unless they are in the holdout set (``is_test``). Reports that are not reachable
    from a seed through shared tables get a null domain and a confidence of 0.
    """
    label = F.when(F.col("hits") > 0, F.col("business_domain")).alias("label")
    holdout_flag = is_test("report_id").alias("is_test")
    reports = materialize(classified.select("report_id", label, holdout_flag))
    propagated = propagate_labels(
        sources.select("report_id", "source_table").toDF("node", "link"),
        training_rows(reports).withColumnRenamed("report_id", "node"),
    )
    predictions = propagated.toDF("report_id", "predicted_domain", "confidence")
    return reports.join(predictions, "report_id", "left").fillna({"confidence": 0.0})
