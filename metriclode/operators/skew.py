"""Joins, rankings and running totals that stay balanced on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metriclode.functions.columns import null_safe_join
from metriclode.sources.sizes import (
    get_broadcast_threshold,
    estimated_bytes,
    is_broadcastable,
)
from metriclode.sources.workspace import materialize

# Salts hash to arbitrary partitions, so several small buckets per partition balance better than
# one large bucket.
_SALTS_PER_PARTITION = 8


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    if len(df.inputFiles()) < cores and estimated_bytes(df) <= cores * split_bytes:
        return df.repartition(cores)
    return df


def find_hot_keys(
    df: DataFrame, key: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Return the keys that fill over half a partition, with the number of ``_salts`` each needs.

    There are fewer than ``2 * num_partitions`` such keys. ``num_partitions`` defaults to
    ``spark.sql.shuffle.partitions``.
    """
    num_partitions = num_partitions or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts = df.groupBy(*key).agg(F.count("*").alias("_rows"))
    partition_load = (
        F.col("_rows") / counts.agg(F.sum("_rows")).scalar() * num_partitions
    )
    num_salts = F.least(F.ceil(partition_load * _SALTS_PER_PARTITION), "_rows")
    return counts.filter(partition_load > 0.5).select(*key, num_salts.alias("_salts"))


def skew_safe_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
    costly: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join in which no key of ``facts`` overloads a task.

    One side is broadcast if its measured size allows. Otherwise the keys of ``facts`` are counted
    first. Each hot key is salted in proportion to its row count, and only the lookup rows of hot
    keys are replicated.

    Args:
        spread_by: Columns hashed into the salt; all by default. The input partition id is hashed
            too, which distributes even large numbers of identical rows. Neither depends on row
            order, so salts are deterministic across task retries.
        costly: Materialize ``facts`` before counting its keys, to avoid computing it twice.
    """
    key = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup):
        return facts.join(F.broadcast(lookup), key, how)
    if is_broadcastable(facts):
        if how == "inner":
            return F.broadcast(facts).join(lookup, key, how)
        return _shuffle_join(facts, lookup, key, how)
    if costly:
        facts = materialize(facts)
    hot_keys = find_hot_keys(facts, key)
    if not (hot_keys_arrow := hot_keys.toArrow()).num_rows:
        return _shuffle_join(facts, lookup, key, how)
    local_hot_keys = facts.sparkSession.createDataFrame(hot_keys_arrow, hot_keys.schema)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        tagged = null_safe_join(df, F.broadcast(local_hot_keys), key, "left")
        return tagged.withColumn("_salt", salt).drop("_salts")

    num_salts = F.coalesce("_salts", F.lit(1))
    row_hash = F.xxhash64(F.spark_partition_id(), *(spread_by or facts.columns))
    salted_facts = with_salt(facts, F.pmod(row_hash, num_salts))
    salted_lookup = with_salt(
        lookup.dropna(subset=key), F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(salted_lookup, [*key, "_salt"], how).drop("_salt")


def _shuffle_join(
    facts: DataFrame, lookup: DataFrame, key: list[str], how: str
) -> DataFrame:
    """Join without letting Spark auto-broadcast a side that is only small when compressed."""
    may_broadcast = min(
        map(estimated_bytes, (facts, lookup))
    ) <= get_broadcast_threshold(facts)
    return facts.join(lookup.hint("merge") if may_broadcast else lookup, key, how)


def top_n_per_group(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark plans this as a window group limit: each task keeps only its local top rows per group
    before the shuffle, so a hot group is never gathered in one task. If ``n`` exceeds Spark's
    threshold for that optimization, a distributed sort is used instead.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = with_row_number(df, key, order, rank_col).filter(F.col(rank_col) <= n)
        return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def with_running_total(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``weight`` within each group, including the current row.

    A window would sort a whole group in one task. Large inputs are range-partitioned instead; each
    partition sums its own rows and adds the totals of the preceding partitions. The partitions are
    materialized because their boundaries come from sampling and must not change on a retry.
    """

    def cumulative_sum(
        value: Column, partition_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    if not is_broadcastable(df):
        # A materialized row id lets even a run of identical rows be split across partitions.
        df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    if is_broadcastable(df):
        return df.drop("_row").withColumn(
            output_col, cumulative_sum(weight, key, order)
        )
    slice_key = [*key, "_slice"]
    range_partitioned = df.repartitionByRange(*key, *order, "_row").drop("_row")
    sliced = materialize(range_partitioned.withColumn("_slice", F.spark_partition_id()))
    total = F.col("_total")
    offsets = (
        sliced.groupBy(*slice_key)
        .agg(F.sum(weight).alias("_total"))
        .select(
            *slice_key,
            (cumulative_sum(total, key, ["_slice"]) - total).alias("_offset"),
        )
    )
    return (
        null_safe_join(sliced, offsets, slice_key)
        .withColumn(
            output_col, F.col("_offset") + cumulative_sum(weight, slice_key, order)
        )
        .drop("_slice", "_offset")
    )


def with_row_number(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, scaling to groups of any size."""
    return with_running_total(df, key, order, F.lit(1), output_col)
