"""Bloom-style pre-filtering of wide rows against a key set of any size, without shuffling them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The bitmap has 2**26 bits, so it is at most 2**20 rows of two integers.
_SLOT_BITS = 26


def mark_possible_matches(df: DataFrame, keys: DataFrame, output_col: str) -> DataFrame:
    """Add a boolean ``output_col`` that flags rows which may match ``keys`` on all its columns.

    The keys are broadcast as a fixed-size bitmap. Hash collisions cause false positives, so an
    exact check must follow; there are no false negatives. Matching is null-safe.
    """
    slot = F.shiftrightunsigned(F.xxhash64(*keys.columns), 64 - _SLOT_BITS)
    word_index = F.shiftright(slot, 6)
    bit_index = (slot % 64).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return (
        df.withColumn("_word", word_index)
        .join(F.broadcast(bitmap), "_word", "left")
        .withColumn(
            output_col, F.coalesce(F.getbit("_bits", bit_index) == 1, F.lit(False))
        )
        .drop("_word", "_bits")
    )


def split_possible_matches(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches (:func:`mark_possible_matches`)."""
    marked = mark_possible_matches(df, keys, "_may_match")
    may_match = F.col("_may_match")
    return marked.filter(may_match).drop(may_match), marked.filter(~may_match).drop(
        may_match
    )
