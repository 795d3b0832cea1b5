"""Temperature sampling: flatten the token distribution across sources and fill per-source budgets.

A source with token share ``p`` gets a weight proportional to ``p ** exponent``: 1 keeps the
natural distribution and 0 makes it uniform. Everything is a Spark expression and the source table
is never collected to the driver, so sources can be as fine-grained as web hosts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metriclode.functions.columns import with_columns_once
from metriclode.llm.columns import PassthroughColumns, text_or_empty, split_words
from metriclode.operators.skew import with_running_total, skew_safe_join
from metriclode.sources.workspace import materialize

_SEARCH_PASSES = 4
_BISECTIONS_PER_PASS = 6
_TOLERANCE = 1e-12
_OUTPUT_COLUMNS = ("n_tokens", "weight", "epoch", "block", "position")


@dataclass(frozen=True)
class MixTarget:
    """Targets and constraints for a source mixture.

    Attributes:
        entropy_bits: Target entropy of the source weights.
        evenness: If ``entropy_bits`` is unset, interpolates the target entropy between that of the
            natural distribution (0) and that of uniform weights (1).
        max_epochs: Maximum epochs per source, enforced even if the target entropy is then missed.
        budget_tokens: Size of the mixture in tokens. Defaults to the corpus size.
        block_tokens: Mean size in tokens of the blocks that are permuted.
        seed: Seed for block assignment and permutation.
    """

    entropy_bits: float | None = None
    evenness: float = 0.75
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    block_tokens: int = 32_768
    seed: int = 0


class _Mixture(NamedTuple):
    """The weights ``tokens ** exponent / scale``, their entropy and the maximum source epochs."""

    exponent: float
    scale: float
    entropy_bits: float
    epochs: float


def mix_sources(
    docs_df: DataFrame,
    target: MixTarget = MixTarget(),
    token_count_col: str | None = None,
) -> DataFrame:
    """Return one row per occurrence of a document (``doc_id``, ``text``, ``source``) in the mix.

    Each source's documents are hashed into blocks, which are permuted again for every epoch. A
    source's budget is filled with full epochs, then whole blocks of the next epoch in order, then
    documents of the next block. The budget is never exceeded, and the shortfall is less than one
    document. The output columns are ``n_tokens``, the source ``weight``, the zero-based ``epoch``,
    the ``block`` and its ``position``. Sorting by ``position`` interleaves all sources evenly.

    Null sources are treated as one source. Documents without tokens are dropped. Duplicate rows all
    count toward the budget and are included or excluded together. Other columns pass through unless
    an output column has the same name, and empty input returns an empty result. Texts are never
    truncated to fit.

    Args:
        token_count_col: Name of a token count column. Defaults to counting the words in ``text``.

    Raises:
        ValueError: If the budget exceeds ``max_epochs`` times the corpus size.
    """
    passthrough = PassthroughColumns(
        docs_df, "doc_id", "text", "source", *filter(None, [token_count_col])
    )
    token_count = (
        F.col(token_count_col)
        if token_count_col
        else F.size(split_words(text_or_empty()))
    )
    keyed_df = with_columns_once(
        passthrough.rows,
        source_key=F.xxhash64("source"),
        doc_key=F.xxhash64(F.lit(target.seed), "doc_id", "text"),
        doc_tokens=token_count.cast("long"),
    ).filter(F.col("doc_tokens") > 0)

    doc_sizes_df = materialize(keyed_df.select("source_key", "doc_key", "doc_tokens"))
    sources_df = materialize(
        doc_sizes_df.groupBy("source_key").agg(F.sum("doc_tokens").alias("tokens"))
    )
    plan_df = _plan_epochs(
        doc_sizes_df, compute_temperature_weights(sources_df, target), target
    )

    partial_epoch_rank = _block_sort_key(F.col("full_epochs"), target)
    is_before_cutoff = F.struct(partial_epoch_rank.alias("rank"), "doc_key") < F.col(
        "cut"
    )
    num_occurrences = F.col("full_epochs") + is_before_cutoff.cast("long")
    position_in_epoch = _block_sort_key(F.col("epoch"), target) / 2.0**64 + 0.5
    mixed_df = (
        skew_safe_join(keyed_df, plan_df, "source_key", spread_by=["doc_key"])
        .withColumn("block", F.pmod("doc_key", "blocks"))
        .filter(num_occurrences > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), num_occurrences - 1)))
        .withColumn("position", (F.col("epoch") + position_in_epoch) / F.col("epochs"))
        .withColumn("n_tokens", F.col("doc_tokens"))
    )
    return passthrough.restore(mixed_df, _OUTPUT_COLUMNS)


def compute_temperature_weights(
    sources_df: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``budget`` to a table of sources with positive ``tokens``.

    The exponent is the smallest value in [0, 1] that exceeds neither the target entropy nor the
    epoch limit. Entropy and epochs both decrease as the exponent grows, so it is found by
    bisection. Each pass over the sources evaluates all possible midpoints for several steps.
    """
    num_sources, total_tokens = sources_df.agg(F.count("*"), F.sum("tokens")).first()
    budget = (
        (total_tokens or 0) if target.budget_tokens is None else target.budget_tokens
    )
    if num_sources and budget > target.max_epochs * total_tokens:
        raise ValueError(
            f"{budget} tokens need over {target.max_epochs} epochs of {total_tokens}"
        )
    mixture = (
        _bisect_exponent(sources_df, num_sources, budget, target)
        if num_sources
        else _Mixture(1.0, 1.0, 0.0, 0.0)
    )
    weight = F.pow("tokens", mixture.exponent) / mixture.scale
    return sources_df.withColumns(
        {
            "exponent": F.lit(mixture.exponent),
            "weight": weight,
            "budget": F.round(weight * budget).cast("long"),
        }
    )


def _bisect_exponent(
    sources_df: DataFrame, num_sources: int, budget: int, target: MixTarget
) -> _Mixture:
    uniform, natural = _evaluate_mixtures(sources_df, [0.0, 1.0], budget)
    target_entropy = target.entropy_bits
    if target_entropy is None:
        target_entropy = natural.entropy_bits + target.evenness * (
            math.log2(num_sources) - natural.entropy_bits
        )

    def exceeds_limits(mixture: _Mixture) -> bool:
        excess = max(
            mixture.entropy_bits - target_entropy, mixture.epochs - target.max_epochs
        )
        return excess > _TOLERANCE

    if not exceeds_limits(uniform):
        return uniform
    low, high, num_steps = uniform, natural, 2**_BISECTIONS_PER_PASS
    for _ in range(_SEARCH_PASSES):
        step = (high.exponent - low.exponent) / num_steps
        midpoints = _evaluate_mixtures(
            sources_df, [low.exponent + step * i for i in range(1, num_steps)], budget
        )
        grid = [low, *midpoints, high]
        while len(grid) > 2:
            mid = len(grid) // 2
            grid = grid[mid:] if exceeds_limits(grid[mid]) else grid[: mid + 1]
        low, high = grid
    return high


def _evaluate_mixtures(
    sources_df: DataFrame, exponents: Sequence[float], budget: int
) -> list[_Mixture]:
    raw_weight = F.pow("tokens", "exponent")
    scale = F.sum(raw_weight)
    entropy = F.log2(scale) - F.sum(raw_weight * F.log2(raw_weight)) / scale
    epochs = F.max(raw_weight / F.col("tokens")) * budget / scale
    candidates_df = sources_df.select(
        "tokens", F.explode(F.lit(list(exponents))).alias("exponent")
    )
    stats = candidates_df.groupBy("exponent").agg(scale, entropy, epochs).collect()
    return sorted(_Mixture(*row) for row in stats)


def _block_sort_key(epoch: Column, target: MixTarget) -> Column:
    """Return a block's sort key in the given epoch's permutation."""
    return F.xxhash64(F.lit(target.seed), "source_key", epoch.cast("long"), "block")


def _plan_epochs(
    doc_sizes_df: DataFrame, weights_df: DataFrame, target: MixTarget
) -> DataFrame:
    """Compute each source's ``full_epochs`` and ``cut``, the first document over its budget."""
    budgets_df = weights_df.select(
        "source_key",
        "weight",
        (F.col("budget") / F.col("tokens")).alias("epochs"),
        F.expr("budget div tokens").alias("full_epochs"),
        (F.col("budget") % F.col("tokens")).alias("rest"),
        F.ceil(F.col("tokens") / target.block_tokens).alias("blocks"),
    )
    ranked_df = (
        skew_safe_join(doc_sizes_df, budgets_df, "source_key")
        .withColumn("block", F.pmod("doc_key", "blocks"))
        .withColumn("rank", _block_sort_key(F.col("full_epochs"), target))
    )
    size = F.col("size")
    running_total = F.col("so_far")
    remaining_budget = F.col("rest")
    crosses_budget = (running_total - size <= remaining_budget) & (
        remaining_budget < running_total
    )
    total_size = F.sum("doc_tokens").alias("size")

    blocks_df = materialize(
        ranked_df.groupBy("source_key", "rank", "rest").agg(total_size)
    )
    cutoff_blocks_df = materialize(
        with_running_total(blocks_df, ["source_key"], ["rank"], size, "so_far")
        .filter(crosses_budget)
        .select(
            "source_key",
            "rank",
            (remaining_budget - running_total + size).alias("rest"),
        )
    )
    cutoff_block_window = Window.partitionBy("source_key").orderBy("doc_key")
    cutoffs_df = (
        ranked_df.drop("rest")
        .join(cutoff_blocks_df, ["source_key", "rank"])
        .groupBy("source_key", "rank", "rest", "doc_key")
        .agg(total_size)
        .withColumn("so_far", F.sum(size).over(cutoff_block_window))
        .filter(crosses_budget)
        .select("source_key", F.struct("rank", "doc_key").alias("cut"))
    )
    return materialize(budgets_df.drop("rest").join(cutoffs_df, "source_key"))
