"""Audit how a set of document filters interact under every possible ordering.

No ordering is actually executed. Each document is reduced to a bitmask of the filters it fails, and
documents are counted per bitmask. The number kept or removed at any step of any ordering is then a
sum over those few bitmasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metriclode.functions.columns import with_columns_once
from metriclode.llm.columns import PassthroughColumns, text_or_empty, split_words
from metriclode.operators.sieve import mark_possible_matches
from metriclode.operators.skew import find_hot_keys, skew_safe_join
from metriclode.sources.workspace import materialize, release_materialized

Rule = Callable[[Column, Column], Column]
"""A predicate on a text and its words that is true if the text fails. Null counts as passing."""

# Seven filters have 5,040 orderings, which already produces 35,280 rows per part.
_MAX_FILTERS = 7


@dataclass(frozen=True)
class FilterSet:
    """The filters to audit, each with a single-character name.

    Attributes:
        rules: The filters that evaluate each text independently.
        copies: The name of the deduplication filter, which removes texts that also occur under a
            smaller ``doc_id``.
    """

    rules: Mapping[str, Rule]
    copies: str

    def __post_init__(self) -> None:
        if self.copies in self.rules or any(len(name) != 1 for name in self.bits):
            raise ValueError("every filter needs a name of its own, one character long")
        if len(self.bits) > _MAX_FILTERS:
            raise ValueError(
                f"more than {_MAX_FILTERS} filters have too many orders to list"
            )

    @property
    def bits(self) -> dict[str, int]:
        """The bit flag for each filter name."""
        return {
            name: 1 << index for index, name in enumerate([*self.rules, self.copies])
        }


def _is_short(text: Column, words: Column) -> Column:
    return F.size(words) < 50


def _is_repetitive(text: Column, words: Column) -> Column:
    return (
        F.size(F.array_distinct(words)).cast("long") * 100
        < F.size(words).cast("long") * 65
    )


def _has_excess_uppercase(text: Column, words: Column) -> Column:
    return (
        F.regexp_count(text, F.lit("[A-Z]")).cast("long") * 100
        > F.length(text).cast("long") * 5
    )


def _has_symbols(text: Column, words: Column) -> Column:
    return text.rlike("[#$%&*|]")


STANDARD_FILTERS = FilterSet(
    {
        "A": _is_short,
        "B": _is_repetitive,
        "C": _has_excess_uppercase,
        "D": _has_symbols,
    },
    copies="E",
)
"""A: under 50 words; B: under 65% distinct words; C: over 5% uppercase; D: symbol; E: duplicate."""


def audit_filters(
    docs: DataFrame, labels: DataFrame, filters: FilterSet = STANDARD_FILTERS
) -> DataFrame:
    """Run :func:`count_failure_combinations` on a corpus, then :func:`compute_order_effects`."""
    return compute_order_effects(
        count_failure_combinations(docs, labels, filters), filters
    )


def count_failure_combinations(
    docs: DataFrame, labels: DataFrame, filters: FilterSet = STANDARD_FILTERS
) -> DataFrame:
    """Count all ``documents``, and ``good`` and ``toxic`` ones, per ``part`` and ``failures`` mask.

    ``docs`` must have ``doc_id``, ``text`` and ``source``, which becomes ``part``. A null text or
    source is treated as an empty string. Texts of any length are evaluated in full. Every row is
    counted, including repeated rows, but rows with the same ``doc_id`` are not duplicates of each
    other, and a null ``doc_id`` is neither smaller nor larger than any other. A document is good or
    toxic if any of its rows in ``labels`` has ``quality`` or ``toxic`` equal to 1, respectively.
    Other columns are ignored. An empty input produces an empty result.
    """
    texts = PassthroughColumns(docs, "doc_id", "text", "source").rows.select(
        "doc_id",
        text_or_empty("source").alias("part"),
        F.xxhash64(text_or_empty()).alias("hash"),
        text_or_empty().alias("text"),
    )
    failure_bits = (
        F.when(rule(F.col("text"), F.col("words")), filters.bits[name]).otherwise(0)
        for name, rule in filters.rules.items()
    )
    key_cols = ["doc_id", "part", "hash"]
    tokenized = with_columns_once(texts, words=split_words(F.col("text")))
    profiles = materialize(
        tokenized.select(*key_cols, sum(failure_bits, F.lit(0)).alias("failures"))
    )
    candidates = materialize(_find_duplicate_candidates(texts, profiles))

    duplicate_bit = F.lit(filters.bits[filters.copies])
    documents = (
        profiles.withColumn("rows", F.lit(1))
        .union(
            _find_later_duplicates(candidates).select(
                *key_cols, duplicate_bit, F.lit(0)
            )
        )
        .groupBy(*key_cols)
        .agg(F.bit_or("failures").alias("failures"), F.sum("rows").alias("rows"))
    )
    labeled = skew_safe_join(
        documents, _aggregate_labels(labels), "doc_id", "left", costly=True
    )
    counts = labeled.groupBy("part", "failures").agg(
        F.sum("rows").alias("documents"),
        _sum_if("rows", F.col("is_good")).alias("good"),
        _sum_if("rows", F.col("is_toxic")).alias("toxic"),
    )
    combinations = materialize(counts)
    release_materialized(profiles, candidates)
    return combinations


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    return (
        PassthroughColumns(labels, "doc_id", "quality", "toxic")
        .rows.groupBy("doc_id")
        .agg(
            F.some(F.col("quality") == 1).alias("is_good"),
            F.some(F.col("toxic") == 1).alias("is_toxic"),
        )
    )


def _find_duplicate_candidates(texts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return texts whose hash may be duplicated, with their group's join salt count in ``salts``.

    All other texts are known to be unique and are never materialized or shuffled.
    """
    duplicate_hashes = materialize(
        profiles.groupBy("hash").count().filter(F.col("count") > 1).drop("count")
    )

    def filter_candidates(df: DataFrame) -> DataFrame:
        return mark_possible_matches(df, duplicate_hashes, "is_suspect").filter(
            "is_suspect"
        )

    hot_keys = F.broadcast(find_hot_keys(filter_candidates(profiles), ["hash"]))
    num_salts = F.coalesce("_salts", F.lit(1)).alias("salts")
    return (
        filter_candidates(texts)
        .join(hot_keys, "hash", "left")
        .select(*texts.columns, num_salts)
    )


def _find_later_duplicates(candidates: DataFrame) -> DataFrame:
    """Return rows that have the same hash and text as a row with a smaller ``doc_id``.

    Comparing against each text's minimum ``doc_id`` is sufficient, and keeps the join linear in the
    group size. Large groups are salted to avoid skew, with their first row replicated per salt.
    """
    salt = F.pmod(F.xxhash64("doc_id", F.spark_partition_id()), F.col("salts"))
    later = candidates.withColumn("salt", salt).alias("later")
    first = (
        candidates.groupBy("hash", "text", "salts")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)))
        .alias("first")
    )
    keys_match = [
        F.col(f"later.{name}") == F.col(f"first.{name}")
        for name in ("hash", "salt", "text")
    ]
    has_smaller_id = F.col("first.doc_id") < F.col("later.doc_id")
    return later.join(first.hint("merge"), [*keys_match, has_smaller_id], "left_semi")


def compute_order_effects(
    combinations: DataFrame, filters: FilterSet = STANDARD_FILTERS
) -> DataFrame:
    """Return document counts per ``part``, ``filter_order`` and ``step``, including zero counts.

    - ``kept`` and ``removed``: documents remaining after the step, and removed by it;
    - ``redundant``: documents that fail the step's filter but were removed earlier;
    - ``unique_fails``: documents that fail only this filter;
    - ``good_lost`` and ``toxic_lost``: removed documents with the respective label;
    - ``shapley``: documents the filter removes, summed over all orderings. If a document fails
      ``k`` filters, each of them comes first in ``1/k`` of the orderings.
    """
    orders, steps, step_bits, earlier_masks = map(
        list, zip(*_iter_filter_steps(filters.bits))
    )
    step_cols = {
        "filter_order": orders,
        "step": steps,
        "own": step_bits,
        "earlier": earlier_masks,
    }
    failures = F.col("failures")
    fails_step = failures.bitwiseAND(F.col("own")) != 0
    reaches_step = failures.bitwiseAND(F.col("earlier")) == 0
    shapley_weight = F.lit(math.factorial(len(filters.bits))) / F.greatest(
        F.bit_count(failures), F.lit(1)
    )
    return (
        combinations.withColumn(
            "credit", F.col("documents") * shapley_weight.cast("long")
        )
        .select(
            "*",
            F.inline(
                F.arrays_zip(
                    *(_constant_array(*column) for column in step_cols.items())
                )
            ),
        )
        .groupBy("part", "filter_order", "step")
        .agg(
            _sum_if("documents", reaches_step & ~fails_step).alias("kept"),
            _sum_if("documents", reaches_step & fails_step).alias("removed"),
            _sum_if("documents", ~reaches_step & fails_step).alias("redundant"),
            _sum_if("documents", failures == F.col("own")).alias("unique_fails"),
            _sum_if("good", reaches_step & fails_step).alias("good_lost"),
            _sum_if("toxic", reaches_step & fails_step).alias("toxic_lost"),
            _sum_if("credit", fails_step).alias("shapley"),
        )
    )


def _iter_filter_steps(bits: Mapping[str, int]) -> Iterator[tuple[str, int, int, int]]:
    """Yield (ordering, step, step's bit, mask of earlier steps) for each step of each ordering."""
    for order in map("".join, permutations(bits)):
        for index, name in enumerate(order):
            yield order, index + 1, bits[name], sum(map(bits.get, order[:index]))


def _constant_array(name: str, values: list[int] | list[str]) -> Column:
    """Build a constant array from a single string literal, to avoid one JVM call per element."""
    element_type = "string" if isinstance(values[0], str) else "int"
    return (
        F.split(F.lit("\n".join(map(str, values))), "\n")
        .cast(f"array<{element_type}>")
        .alias(name)
    )


def _sum_if(name: str, condition: Column) -> Column:
    return F.sum(F.when(condition, F.col(name)).otherwise(0))
