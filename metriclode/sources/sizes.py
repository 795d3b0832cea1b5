"""DataFrame size estimates for choosing between query plans. They never affect results."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from metriclode.sources.workspace import materialize

# Spark compares its broadcast threshold with the compressed size. Cap the uncompressed size at
# this multiple of the threshold.
_MAX_RAW_SIZE_FACTOR = 16
_BYTES_PER_FIELD = 8
_MAX_CACHED_TABLES = 10_000

_compression_ratio_cache: dict[int, float] = {}


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, which is based on the compressed size of the input files."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(rows: DataFrame) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return True if the rows are within both the broadcast threshold and the uncompressed limit.

    Repetitive text can compress by a factor of thousands, so Spark's estimate alone is unreliable
    and is scaled by each source table's compression ratio. Column pruning does not reduce the
    size used here, because the remaining columns may hold nearly all the bytes.
    """
    threshold = get_broadcast_threshold(rows)
    estimate = estimated_bytes(rows)
    if estimate > threshold:
        return False
    raw_limit = threshold * _MAX_RAW_SIZE_FACTOR
    return all(
        disk_bytes <= raw_limit
        and max(estimate, disk_bytes) * _get_compression_ratio(table_df, disk_bytes)
        <= raw_limit
        for table_df, disk_bytes in _find_scanned_tables(rows)
    )


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize the rows for reuse if their estimated size exceeds the broadcast threshold."""
    return (
        rows
        if estimated_bytes(rows) <= get_broadcast_threshold(rows)
        else materialize(rows)
    )


def _find_scanned_tables(rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Yield each file-backed table that the plan scans, with its size on disk."""
    spark = rows.sparkSession
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName() in (
            "LogicalRelation",
            "HiveTableRelation",
            "DataSourceV2Relation",
        ):
            table_df = DataFrame(
                dataset_class.ofRows(spark._jsparkSession, leaf), spark
            )
            yield table_df, estimated_bytes(table_df)


def _get_compression_ratio(table_df: DataFrame, disk_bytes: int) -> float:
    """Return a table's ratio of uncompressed to on-disk size, cached per set of input files."""
    files = sorted(table_df.inputFiles()) or [table_df.semanticHash()]
    cache_key = hash((disk_bytes, table_df.schema.simpleString(), *files))
    if cache_key not in _compression_ratio_cache:
        if len(_compression_ratio_cache) >= _MAX_CACHED_TABLES:
            _compression_ratio_cache.clear()
        row_bytes = sum(
            map(_estimate_field_bytes, table_df.schema), F.lit(0).cast("long")
        )
        _compression_ratio_cache[cache_key] = (
            table_df.agg(F.sum(row_bytes)).first()[0] or 0
        ) / max(disk_bytes, 1)
    return _compression_ratio_cache[cache_key]


def _estimate_field_bytes(field: StructField) -> Column:
    value = F.col(f"`{field.name}`")
    if not isinstance(field.dataType, AtomicType):
        value = value.cast("string")
    elif not isinstance(field.dataType, StringType | BinaryType):
        return F.lit(_BYTES_PER_FIELD)
    return F.coalesce(F.octet_length(value), F.lit(0)) + _BYTES_PER_FIELD
