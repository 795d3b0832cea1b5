"""Exact Jaccard similarity searches that avoid an all-pairs comparison.

Both use prefix filtering (Chaudhuri et al., 2006; Xiao et al., 2008): when every set is sorted
with its rarest elements first, two similar sets must share one of their first few elements. Common
elements come last, so they rarely generate candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metriclode.functions.columns import value_with_max_weight
from metriclode.operators.skew import (
    repartition_small_scan,
    with_row_number,
    skew_safe_join,
)
from metriclode.sources.workspace import materialize

# Filter thresholds are relaxed by this tolerance so floating-point error never drops a true match.
_EPSILON = 1e-9


def _jaccard(overlap: Column, size_a: str, size_b: str) -> Column:
    return overlap / (F.col(size_a) + F.col(size_b) - overlap)


def compute_set_ids(memberships: DataFrame) -> DataFrame:
    """Return each ``owner``'s set size and a 128-bit id that is the same for identical sets."""
    hashes = (F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "element"))) for seed in (0, 1))
    return memberships.groupBy("owner").agg(
        F.concat_ws("-", *hashes).alias("set_id"), F.count("*").alias("size")
    )


def find_similar_pairs(
    memberships: DataFrame, min_similarity: float, min_shared: int = 1
) -> DataFrame:
    """Find all pairs of ``owner`` values whose ``element`` sets meet both thresholds.

    Identical sets are deduplicated for the search and expanded back to their owners in the result.
    Sets are never collected into arrays, so a set of any size stays distributed across the cluster.

    Returns:
        Rows of ``owner_a`` < ``owner_b``, with ``shared_count`` and ``similarity``.
    """
    memberships = materialize(memberships.select("owner", "element").distinct())
    owners = materialize(
        compute_set_ids(memberships).filter(F.col("size") >= min_shared)
    )
    sets = materialize(
        skew_safe_join(memberships, owners, "owner").drop("owner").distinct()
    )

    duplicate_sets = owners.groupBy("set_id", "size").count().filter(F.col("count") > 1)
    matches = _find_similar_sets(sets, min_similarity, min_shared).unionByName(
        duplicate_sets.select(
            F.col("set_id").alias("set_a"),
            F.col("set_id").alias("set_b"),
            F.col("size").alias("shared_count"),
            F.lit(1.0).alias("similarity"),
        )
    )

    def select_owners(side: str) -> DataFrame:
        return owners.select(
            F.col("owner").alias(side), F.col("set_id").alias(f"set_{side}")
        )

    expanded_a = materialize(skew_safe_join(select_owners("a"), matches, "set_a"))
    pairs = skew_safe_join(
        repartition_small_scan(expanded_a), select_owners("b"), "set_b", spread_by=["a"]
    )
    return pairs.filter(
        (F.col("set_a") != F.col("set_b")) | (F.col("a") < F.col("b"))
    ).select(
        F.least("a", "b").alias("owner_a"),
        F.greatest("a", "b").alias("owner_b"),
        "shared_count",
        "similarity",
    )


def _find_similar_sets(
    sets: DataFrame, min_similarity: float, min_shared: int
) -> DataFrame:
    """Find similar pairs of distinct sets, given rows of ``set_id``, ``size`` and ``element``."""
    frequencies = sets.groupBy("element").agg(F.count("*").alias("frequency"))
    shared_elements = skew_safe_join(
        sets, frequencies.filter(F.col("frequency") > 1), "element"
    )
    # "reach" counts an element and all more frequent ones: an upper bound on the overlap from here.
    frequency_desc = [F.desc("frequency"), "element"]
    ranked = materialize(
        with_row_number(shared_elements, ["set_id"], frequency_desc, "reach")
    )

    def select_prefixes(side: str, min_fraction: float) -> DataFrame:
        min_overlap = F.greatest(
            min_fraction * F.col("size") - _EPSILON, F.lit(min_shared)
        )
        return ranked.filter(F.col("reach") >= min_overlap).select(
            "element",
            F.col("set_id").alias(f"set_{side}"),
            F.col("size").alias(f"size_{side}"),
            F.col("reach").alias(f"reach_{side}"),
        )

    # The smaller set of a pair needs a larger fraction of overlap, so its prefix is shorter.
    short_prefixes = select_prefixes("a", 2 * min_similarity / (1 + min_similarity))
    upper_bound = _jaccard(F.least("reach_a", "reach_b"), "size_a", "size_b")
    pair_cols = ["set_a", "set_b", "size_a", "size_b"]
    candidates = materialize(
        skew_safe_join(select_prefixes("b", min_similarity), short_prefixes, "element")
        .filter(F.struct("size_a", "set_a") < F.struct("size_b", "set_b"))
        .filter(upper_bound >= min_similarity)
        .select(*pair_cols)
        .distinct()
    )

    def select_elements(set_col: str) -> DataFrame:
        return ranked.select(F.col("set_id").alias(set_col), "element")

    return (
        skew_safe_join(select_elements("set_a"), candidates, "set_a")
        .join(select_elements("set_b"), ["set_b", "element"], "left_semi")
        .groupBy(*pair_cols)
        .agg(F.count("*").alias("shared_count"))
        .withColumn("similarity", _jaccard(F.col("shared_count"), "size_a", "size_b"))
        .filter(
            (F.col("similarity") >= min_similarity)
            & (F.col("shared_count") >= min_shared)
        )
        .drop("size_a", "size_b")
    )


def find_most_similar(items: DataFrame, min_similarity: float) -> DataFrame:
    """Find each non-target item's most similar target in its scope, subject to ``min_similarity``.

    Two sets overlap only in the suffixes (``tail``) that start at their first shared token. Among
    targets with the same suffix the smallest is the best match, so only that one is kept. Suffixes
    that start at a frequent token contain only more frequent ones, so there are few distinct
    suffixes regardless of the number of targets.

    Args:
        items: Materialized rows of ``scope``, ``item``, its distinct ``tokens`` and ``is_target``.

    Returns:
        ``scope``, ``item``, ``target`` and ``similarity``; the last two are null without a match.
    """
    join_key = ["scope", "token"]
    suffixes = _build_token_suffixes(items, min_similarity)
    # Suffixes are several times larger than the items, so materialize both sides to measure them.
    targets = materialize(
        suffixes.filter("is_target")
        .groupBy(*join_key, F.col("tail").alias("target_tail"))
        .agg(
            F.min_by("item", F.struct("size", "item")).alias("target"),
            F.min("size").alias("target_size"),
        )
    )
    probes = materialize(
        suffixes.filter(~F.col("is_target")).select(*join_key, "item", "size", "tail")
    )
    overlap = F.size(F.array_intersect("tail", "target_tail"))
    best_matches = (
        skew_safe_join(
            repartition_small_scan(probes), targets, join_key, spread_by=["item"]
        )
        .withColumn("similarity", _jaccard(overlap, "size", "target_size"))
        .filter(F.col("similarity") >= min_similarity)
        .groupBy("scope", "item")
        .agg(
            value_with_max_weight("target", "similarity").alias("target"),
            F.max("similarity").alias("similarity"),
        )
    )
    non_targets = items.filter(~F.col("is_target")).select("scope", "item")
    return non_targets.join(best_matches, ["scope", "item"], "left")


def _build_token_suffixes(items: DataFrame, min_similarity: float) -> DataFrame:
    """Sort each item's tokens rarest first and emit the suffix at every ``token`` of its prefix."""
    tokens = items.withColumn("token", F.explode("tokens")).drop("tokens")
    frequencies = tokens.groupBy("scope", "token").agg(F.count("*").alias("frequency"))
    # This collect_list is bounded: it only reassembles the tokens of one input row.
    rarest_first = F.sort_array(F.collect_list(F.struct("frequency", "token")))["token"]
    ordered = materialize(
        skew_safe_join(tokens, frequencies, ["scope", "token"])
        .groupBy("scope", "item", "is_target")
        .agg(rarest_first.alias("tokens"))
    )
    size, position = F.size("tokens"), F.col("place")
    return (
        ordered.select("*", F.posexplode("tokens").alias("place", "token"))
        .filter(size - position >= min_similarity * size - _EPSILON)
        .withColumns({"size": size, "tail": F.slice("tokens", position + 1, size)})
    )
