"""Iterative join-based graph algorithms. Each iteration is materialized to avoid recomputation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from metriclode.operators.skew import skew_safe_join
from metriclode.sources.workspace import materialize, release_materialized


def find_connected_components(memberships: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``family_id``, the smallest node in its connected component.

    Nodes that share a non-null ``link`` are connected to the smallest of them instead of pairwise,
    so the number of edges never exceeds the number of memberships.
    """
    memberships = materialize(memberships.select("node", "link").distinct())
    linked = memberships.dropna(subset="link")
    min_nodes = linked.groupBy("link").agg(F.min("node").alias("other"))
    labels = compute_component_labels(skew_safe_join(linked, min_nodes, "link"))
    nodes = memberships.select("node").distinct().withColumn("label", F.col("node"))
    labelled = materialize(relabel(nodes, "label", labels))
    component_ids = labelled.groupBy("label").agg(F.min("node").alias("family_id"))
    return skew_safe_join(labelled, component_ids, "label").select("node", "family_id")


def compute_component_labels(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``node``, ``other``) to a ``label`` node in its component.

    The graph is contracted until no edges remain. Each iteration shrinks it by a constant factor,
    so even a long chain converges in few iterations.
    """
    edges = _deduplicate_edges(pairs)
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        mappings.append(_contract_graph(edges, seed=len(mappings)))
        edges = _deduplicate_edges(
            relabel(relabel(edges, "node", mappings[-1]), "other", mappings[-1])
        )
    if not mappings:
        return edges.toDF("node", "label")
    # Compose the label mappings in reverse order, starting with the last and smallest.
    return reduce(
        lambda acc, mapping: materialize(relabel(mapping, "label", acc)), mappings[::-1]
    )


def relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace nodes in ``column`` with their materialized ``labels``, keeping unmatched nodes.

    Each side of the join has its own shuffle, so adaptive query execution can split the skewed
    partition of a heavily referenced node.
    """
    lookup = labels.select(F.col("node").alias(column), F.col("label").alias("_new"))
    joined = rows.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("_new", column)).select(*rows.columns)


def _deduplicate_edges(pairs: DataFrame) -> DataFrame:
    endpoints = [
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    ]
    return materialize(
        pairs.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()
    )


def _contract_graph(edges: DataFrame, seed: int) -> DataFrame:
    """Run one contraction step, mapping nodes to shared labels within their component.

    Each node points to its neighbour with the lowest random rank. Every pointer chain ends in a
    two-node cycle, so each node is labelled with the lower-ranked of the nodes three and four hops
    away. A star graph of any size contracts in a single step.
    """

    def rank_key(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("rank"), F.col(column).alias("id")
        )

    symmetric_edges = edges.unionByName(edges.toDF("other", "node"))
    min_neighbour = F.min(rank_key("other"))["id"]
    pointers = materialize(
        symmetric_edges.groupBy("node").agg(min_neighbour.alias("label"))
    )
    walks = pointers
    for _ in range(3):
        walks = relabel(walks.withColumn("previous", F.col("label")), "label", pointers)
    representative = F.least(rank_key("previous"), rank_key("label"))["id"]
    return materialize(walks.select("node", representative.alias("label")))


def compute_shortest_distances(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum hop count (``depth``) from each ``origin`` to each node it ``reaches``.

    ``start_nodes`` lists the nodes that each origin reaches at depth 0. ``edges`` are directed from
    ``origin`` to ``reaches``. Only pairs that belong to the result are generated.

    Each iteration expands the frontier of pairs whose distance just improved, until it is empty.
    Pointer jumping doubles the length of each node's shortcut edge per iteration, so long chains
    converge quickly.
    """

    def extend_paths(paths: DataFrame, hops: DataFrame) -> DataFrame:
        prefixes = paths.select("origin", "reaches", "depth").toDF(
            "origin", "via", "so_far"
        )
        joined = skew_safe_join(
            prefixes, hops.withColumnRenamed("origin", "via"), "via"
        )
        return joined.select(
            "origin", "reaches", (F.col("so_far") + F.col("depth")).alias("depth")
        )

    def merge_shortest(known: DataFrame, candidates: DataFrame) -> DataFrame:
        old = known.withColumn("is_new", F.lit(False))
        new = candidates.withColumn("is_new", F.lit(True))
        best = F.min(F.struct("depth", "is_new")).alias("best")
        shortest = old.unionByName(new).groupBy("origin", "reaches").agg(best)
        return materialize(shortest.select("origin", "reaches", "best.*"))

    hops = materialize(edges.select("origin", "reaches", F.lit(1).alias("depth")))
    initial_paths = start_nodes.select("origin", "reaches", F.lit(0).alias("depth"))
    paths = merge_shortest(initial_paths.limit(0), initial_paths)
    shortcuts = hops.groupBy("origin", "depth").agg(F.min("reaches").alias("reaches"))
    shortcut_length, max_length = 1, hops.count()
    while not (frontier := paths.filter("is_new")).isEmpty():
        if (
            shortcut_length := 2 * shortcut_length
        ) <= max_length and not shortcuts.isEmpty():
            shortcuts = materialize(extend_paths(shortcuts, shortcuts))
            hops = hops.unionByName(shortcuts)
        paths, previous_paths = (
            merge_shortest(paths, extend_paths(frontier, hops)),
            paths,
        )
        release_materialized(previous_paths)
    return paths.drop("is_new")


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the PageRank ``score`` of each ``node`` after a fixed number of iterations.

    Edges must be distinct. Scores start uniform, and dangling nodes (those with no outgoing edges)
    distribute their score evenly across all nodes.

    Each iteration adds the same base score to every node, which then propagates along the edges.
    It is therefore enough to propagate one unit from each node for up to ``iterations`` steps and
    take a weighted sum of the steps. Flow stops at dangling nodes, so on a mostly acyclic graph
    later steps are tiny, whereas power iteration would shuffle the whole graph every time.
    """
    out_degrees = edges.groupBy("origin").agg(F.count("*").alias("fan_out"))
    transitions = materialize(skew_safe_join(edges, out_degrees, "origin"))
    nodes = transitions.select(
        F.explode(F.array("origin", "reaches")).alias("node")
    ).distinct()

    flows, totals = [], []
    flow = nodes.withColumn("amount", F.lit(1.0))
    while len(flows) <= iterations and (not totals or totals[-1]):
        observation = Observation()
        flow = materialize(flow.observe(observation, F.sum("amount").alias("total")))
        flows.append(flow)
        totals.append(observation.get["total"] or 0.0)
        flow = (
            skew_safe_join(
                transitions, flow.withColumnRenamed("node", "origin"), "origin"
            )
            .groupBy(F.col("reaches").alias("node"))
            .agg(F.sum(F.col("amount") / F.col("fan_out")).alias("amount"))
        )
    weighted_flows = (
        step_flow.select("node", (F.col("amount") * weight).alias("score"))
        for step_flow, weight in zip(flows, _step_weights(totals, iterations, damping))
    )
    contributions = reduce(DataFrame.unionByName, weighted_flows)
    return contributions.groupBy("node").agg(F.sum("score").alias("score"))


def _step_weights(totals: list[float], iterations: int, damping: float) -> list[float]:
    """Return the weight in the final score of a unit of flow after 0, 1, 2... steps.

    ``totals`` holds the flow remaining after each step, starting with the node count. Each
    iteration's base score is chosen so that all scores sum to 1.
    """
    weights: list[float] = []
    for _ in range(iterations + 1):
        damped_weights = [damping * weight for weight in weights]
        propagated_mass = sum(
            weight * total for weight, total in zip(damped_weights, totals[1:])
        )
        weights = [(1 - propagated_mass) / max(totals[0], 1), *damped_weights]
    return weights
