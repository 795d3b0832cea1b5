"""Probabilistic record linkage (Fellegi and Sunter, 1969), fitted unsupervised over all pairs.

Two records agree on each field up to some level, and their levels across all fields form an
agreement *pattern*. Records that agree at least at those levels form a *block*. The exact pair
count of each pattern can therefore be derived from block sizes, and a record's best match is in its
highest-probability block that has an eligible candidate. Pairs are never materialized, sampled or
skipped.

A record belongs to one block per pattern but is shuffled only once per field, because all blocks
that share a key are built in the same task. Blocks that have only hot keys stay distributed across
the cluster and are aggregated instead.

Each record has a unique, sortable ``record`` id plus ``owner`` and ``form`` columns. A pair is
eligible only if it differs in both. Each field is an array of keys: level ``n`` means that the
first ``n`` keys are equal, and null keys never match.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metriclode.operators.skew import find_hot_keys, skew_safe_join
from metriclode.sources.workspace import materialize

_SMOOTHING, _TOLERANCE = 0.5, 1e-12
# The model assumes independent fields, which never fully holds. Add this to every level's match and
# non-match probability so that no single agreement is conclusive.
_DOUBT = 0.01
# Shuffled records per task, kept low enough to sort all of their blocks in memory.
_RECORDS_PER_TASK = 50_000
_BLOCK_BUCKET_KEY = ["pattern", "block", "lot"]
_ALL_BUCKETS = -1


@dataclass(frozen=True)
class LinkageModel:
    """The match prior and each field's level distribution among matches (m) and non-matches (u)."""

    match_share: float
    among_matches: Mapping[str, list[float]]
    among_others: Mapping[str, list[float]]

    @property
    def levels(self) -> dict[str, int]:
        """The maximum agreement level of each field."""
        return {
            field: len(m_probs) - 1 for field, m_probs in self.among_matches.items()
        }

    def probabilities(self) -> np.ndarray:
        """Return the match probability of every pattern, non-decreasing in each field's level."""
        likelihood_ratios = (
            np.add(self.among_matches[field], _DOUBT)
            / np.add(self.among_others[field], _DOUBT)
            for field in self.levels
        )
        bayes_factors = reduce(
            np.multiply.outer, map(np.maximum.accumulate, likelihood_ratios)
        )
        return 1 / (1 + (1 - self.match_share) / (self.match_share * bayes_factors))


def _assign_blocks(
    records: DataFrame, levels: Mapping[str, int]
) -> tuple[DataFrame, DataFrame]:
    """Assign each record a ``block`` for every ``pattern`` index whose keys are all non-null.

    A block's ``home`` is its first non-hot key. The first DataFrame is partitioned by ``home``, so
    any grouping that includes it avoids a shuffle. The second holds the blocks with no such key.
    """
    field_keys = {
        field: [f"{field}_{i}" for i in range(level)] for field, level in levels.items()
    }
    key_names = [*chain(*field_keys.values())]

    def hash_key(namespace: str | int, parts: list[Column]) -> Column:
        all_non_null = reduce(Column.__and__, map(F.isnotnull, parts), F.lit(True))
        return F.when(all_non_null, F.xxhash64(F.lit(namespace), *parts))

    hashed = records.select(
        "record",
        *(F.xxhash64(col_name).alias(col_name) for col_name in ("owner", "form")),
        *(
            hash_key(name, [F.col(field)[i] for i in range(level)]).alias(name)
            for field in levels
            for level, name in enumerate(field_keys[field], 1)
        ),
    )
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, records.count() * len(levels) // _RECORDS_PER_TASK
    )
    key_occurrences = hashed.select(
        F.explode(F.array(*key_names)).alias("key")
    ).dropna()
    hot_keys = [
        row.key
        for row in find_hot_keys(key_occurrences, ["key"], num_partitions).collect()
    ]
    cold_key_cols = {
        f"cold_{name}": F.when(~F.col(name).isin(hot_keys), F.col(name))
        for name in key_names
    }

    def partition_key(shared_keys: list[str]) -> Column:
        return F.coalesce(
            *(f"cold_{name}" for name in shared_keys), F.lit(None).cast("long")
        )

    def block_id(pattern_idx: int, pattern: tuple[int, ...]) -> Column:
        shared_keys = [
            name
            for field, level in zip(levels, pattern)
            for name in field_keys[field][:level]
        ]
        return F.when(
            partition_key(shared_keys).eqNullSafe(F.col("home")),
            hash_key(pattern_idx, [*map(F.col, shared_keys)]),
        )

    patterns = np.ndindex(*(level + 1 for level in levels.values()))
    exploded_blocks = F.posexplode(
        F.array(*(block_id(*entry) for entry in enumerate(patterns)))
    )

    def explode_blocks(df: DataFrame) -> DataFrame:
        columns = (
            "record",
            "owner",
            "form",
            "home",
            exploded_blocks.alias("pattern", "block"),
        )
        return df.withColumns(cold_key_cols).select(*columns).dropna(subset="block")

    partition_keys = F.explode(F.array(*map(partition_key, field_keys.values()))).alias(
        "home"
    )
    keyed = (
        hashed.withColumns(cold_key_cols)
        .select(*hashed.columns, partition_keys)
        .dropna(subset="home")
    )
    return explode_blocks(keyed.repartition(num_partitions, "home")), explode_blocks(
        hashed.withColumn("home", partition_key([]))
    )


def count_patterns(records: DataFrame, levels: Mapping[str, int]) -> np.ndarray:
    """Count the eligible pairs with each pattern, returning an array with one axis per field.

    Uses inclusion-exclusion per block: all pairs, minus same-owner pairs and same-form pairs, plus
    pairs that share both. Only one count per pattern is collected to the driver.
    """
    signs = {(): 1, ("owner",): -1, ("form",): -1, ("owner", "form"): 1}
    groups = [
        F.struct(
            F.xxhash64(F.lit(i), "block", *group_cols).alias("group"),
            F.lit(sign).alias("sign"),
        )
        for i, (group_cols, sign) in enumerate(signs.items())
    ]
    cold_counts, hot_counts = (
        members.select("home", "pattern", F.inline(F.array(*groups)))
        .groupBy("home", "pattern", "group", "sign")
        .count()
        for members in _assign_blocks(records, levels)
    )
    group_size = F.col("count").cast("decimal(18, 0)")
    ordered_pair_counts = (
        cold_counts.unionByName(hot_counts)
        .filter(F.col("count") > 1)
        .groupBy("pattern")
        .agg(F.sum(group_size * (group_size - 1) * F.col("sign")))
    )
    counts = np.zeros([level + 1 for level in levels.values()], object)
    for pattern, ordered_pairs in ordered_pair_counts.collect():
        counts.flat[pattern] = int(ordered_pairs) // 2
    for axis in range(counts.ndim):
        counts = -np.diff(counts, axis=axis, append=0)
    return counts.astype(float)


def fit_linkage(counts: np.ndarray, fields: list[str]) -> LinkageModel:
    """Fit a mixture of matches and non-matches to the pattern counts by expectation-maximization.

    Initialization assumes that matches are rare and have high agreement. Iterates until the
    penalized log-likelihood converges.
    """

    def marginal_probs(weights: np.ndarray) -> list[np.ndarray]:
        axes = range(weights.ndim)
        marginals = (weights.sum(tuple({*axes} - {axis})) + _SMOOTHING for axis in axes)
        return [level_counts / level_counts.sum() for level_counts in marginals]

    agreement = sum(np.indices(counts.shape)) / max(sum(counts.shape) - counts.ndim, 1)
    posterior, objective = agreement**2, -np.inf
    while True:
        m_probs, u_probs = marginal_probs(counts * posterior), marginal_probs(
            counts * (1 - posterior)
        )
        prior = ((counts * posterior).sum() + _SMOOTHING) / (
            counts.sum() + 2 * _SMOOTHING
        )
        match_joint = prior * reduce(np.multiply.outer, m_probs)
        likelihood = match_joint + (1 - prior) * reduce(np.multiply.outer, u_probs)
        penalty = (
            _SMOOTHING * np.log([prior, 1 - prior, *chain(*m_probs, *u_probs)]).sum()
        )
        posterior = match_joint / likelihood
        prev_objective = objective
        objective = (counts * np.log(likelihood)).sum() + penalty
        if objective - prev_objective <= _TOLERANCE * abs(objective):
            by_field = (
                {f: p.tolist() for f, p in zip(fields, probs)}
                for probs in (m_probs, u_probs)
            )
            return LinkageModel(float(prior), *by_field)


def find_best_matches(
    records: DataFrame, model: LinkageModel, lots: int = 16
) -> DataFrame:
    """Return the eligible ``partner`` with the highest ``match_probability`` for each ``record``.

    Records are hashed into ``lots`` buckets. Ties prefer a partner in the same bucket, then the
    smallest id, so that the records of a large block do not all link to the same one. Records with
    no eligible partner that agrees on any field are omitted.
    """
    bucket = F.explode(
        F.array(F.lit(_ALL_BUCKETS), F.pmod(F.xxhash64("record"), F.lit(lots)))
    )
    cold_members, hot_members = (
        members.filter(F.col("pattern") > 0).withColumn("lot", bucket)
        for members in _assign_blocks(records, model.levels)
    )
    steps = _representative_aggregates()
    block_window = Window.partitionBy("home", *_BLOCK_BUCKET_KEY)
    for step in steps:
        cold_members = cold_members.withColumns(
            {name: agg.over(block_window) for name, agg in step.items()}
        )
    members = cold_members.drop("home").unionByName(
        _join_representatives(hot_members.drop("home"), steps)
    )

    def id_if_eligible(candidate: Column) -> Column:
        is_eligible = (candidate["owner"] != F.col("owner")) & (
            candidate["form"] != F.col("form")
        )
        return F.when(is_eligible, candidate["record"])

    partner = F.least(*(id_if_eligible(F.col(name)) for name in chain(*steps)))
    probability = F.lit(model.probabilities().ravel().tolist())[F.col("pattern")]
    sort_key = F.struct(
        (-probability).alias("doubt"), F.col("lot") == _ALL_BUCKETS, "partner"
    )
    return (
        members.withColumn("partner", partner)
        .dropna(subset="partner")
        .groupBy("record")
        .agg(F.min(sort_key).alias("best"))
        .select(
            "record", "best.partner", (-F.col("best.doubt")).alias("match_probability")
        )
    )


def _representative_aggregates() -> list[dict[str, Column]]:
    """Build aggregates for five block representatives that cover every member's smallest partner.

    One is the block's first record by id. Members that share its owner need two more: the first
    record with a different owner, and the first that also differs from that record in form. The
    last two are the symmetric case for members that share its form. Each step depends on the
    results of earlier steps.
    """
    record_struct = F.struct("record", "owner", "form")

    def first_differing_from(**references: str) -> Column:
        conditions = (
            F.col(col_name) != F.col(ref)[col_name]
            for col_name, ref in references.items()
        )
        return F.min(F.when(reduce(Column.__and__, conditions), record_struct))

    return [
        {"first": F.min(record_struct)},
        {
            "other_owner": first_differing_from(owner="first"),
            "other_form": first_differing_from(form="first"),
        },
        {
            "other_owner_spare": first_differing_from(
                owner="first", form="other_owner"
            ),
            "other_form_spare": first_differing_from(form="first", owner="other_form"),
        },
    ]


def _join_representatives(
    members: DataFrame, steps: list[dict[str, Column]]
) -> DataFrame:
    """Join representatives to the members of blocks that may be too large for a single task."""
    joined = members = materialize(members)
    group_cols = _BLOCK_BUCKET_KEY
    for step in steps:
        representatives = joined.groupBy(*group_cols).agg(
            *(agg.alias(name) for name, agg in step.items())
        )
        joined = skew_safe_join(
            members, materialize(representatives), _BLOCK_BUCKET_KEY
        )
        group_cols = representatives.columns
    return joined
