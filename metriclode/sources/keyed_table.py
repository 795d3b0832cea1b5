"""Incrementally loaded Parquet tables that stay consistent if a writer fails mid-write."""

from __future__ import annotations

import operator
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metriclode.functions.audit import epoch_period_index
from metriclode.functions.columns import null_safe_join
from metriclode.operators.sieve import split_possible_matches
from metriclode.sources.files import write_parquet
from metriclode.sources.filesystem import SUCCESS_MARKER, Location, join_path
from metriclode.sources.sizes import get_broadcast_threshold, estimated_bytes

_FOLDER_NAME = re.compile(r"(\d{10})-(\w+)-[0-9a-f]{32}")
_PARTITION_COLUMN = "table_part"
_SNAPSHOT = "snapshot"
_PARTITIONS_PER_COMPACTION = 4
_MAX_PUSHED_RANGES = 128
_MAX_BROADCAST_HASHES = 500_000
_PARQUET_OPTIONS = {"parquet.page.row.count.limit": "2000", "compression": "zstd"}


class Partitioning(NamedTuple):
    """A partition spec: each row's partition ``number`` is derived from one key ``column``."""

    column: str
    number: Column
    is_hashed: bool


def hash_partitioning(column: str, partitions: int = 16) -> Partitioning:
    """Return a hash partitioning, for a key with no useful ordering."""
    return Partitioning(column, F.pmod(F.xxhash64(column), F.lit(partitions)), True)


def range_partitioning(
    column: str, width: int, value: Column | None = None
) -> Partitioning:
    """Partition into ranges of ``width`` consecutive values, for a key that increases over time.

    Partition numbers wrap around at 1,024 to bound the file count when values are sparse.

    Args:
        value: An integer expression for the column, if it is not already an integer.
    """
    period = epoch_period_index(F.col(column) if value is None else value, width)
    return Partitioning(column, F.pmod(period, F.lit(1_024)), False)


class _Commit(NamedTuple):
    number: int
    tag: str
    folders: dict[int, str]


class AppendTable:
    """An append-only table of numbered commits, each a subfolder with a Spark success marker.

    Files are never overwritten or deleted, so readers always see a consistent table. A commit may
    have a ``tag``, such as a streaming batch ID; a write that repeats the latest tag is a no-op.
    Assumes a single writer.

    Args:
        partitioning: If set, a write reads and compacts only the affected partitions.
        compact_after: Number of commits after which a partition is compacted into a snapshot to
            keep reads fast. Its folders in earlier commits are no longer read and may be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        partitioning: Partitioning | None = None,
        compact_after: int = 100,
    ) -> None:
        self._spark = spark
        self._path = str(path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._key = list(key)
        self._partitioning = partitioning
        self._compact_after = compact_after
        self._complete: dict[str, _Commit] = {}

    def exists(self) -> bool:
        """Return True if the table has at least one completed commit."""
        return bool(self._loads())

    def is_loaded(self, tag: str | None) -> bool:
        """Return True if the latest commit has this tag."""
        return any(commit.tag == tag for commit in self._loads()[-1:])

    def read(
        self, near: DataFrame | None = None, margin: int = 0, before_last: bool = False
    ) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first commit.

        Args:
            near: The partitioning column values to look up. Other partitions are pruned, and rows
                with other values may be filtered out.
            margin: Also include values within this distance of ``near``. Must be at most half the
                range partition width.
            before_last: Read the table as it was before the latest commit.
        """
        history = self._history(before_last)
        if near is None or self._partitioning is None or not history:
            return self._current(history.values(), self._scan)
        column, partition_expr, is_hashed = self._partitioning
        low = high = F.col(column)
        if margin:
            near = near.withColumn(
                column, F.explode(F.array(low - margin, high + margin))
            )
            low, high = low - margin, high + margin
        bounds = (
            near.groupBy(partition_expr)
            .agg(F.min(low), F.max(high), F.count("*"))
            .collect()
        )
        pruned_histories = [
            history[partition] for partition, *_ in bounds if partition in history
        ]
        stored_df = self._scan(
            folder for folders in pruned_histories for folder in folders
        )
        is_large = estimated_bytes(stored_df) > get_broadcast_threshold(stored_df)
        if (
            is_hashed
            and is_large
            and sum(row[-1] for row in bounds) <= _MAX_PUSHED_RANGES
        ):
            # Files are sorted by this column, so one range predicate per value skips other pages.
            bounds = (
                near.groupBy(column)
                .agg(F.min(low), F.max(high), F.count("*"))
                .collect()
            )

        def scan_filtered(folders: Iterable[str]) -> DataFrame:
            df = self._scan(folders)
            if len(bounds) <= _MAX_PUSHED_RANGES:
                predicates = (
                    F.col(column).between(lower, upper) for _, lower, upper, _ in bounds
                )
                df = df.filter(reduce(operator.or_, predicates, F.isnull(column)))
            if (
                is_hashed
                and is_large
                and sum(row[-1] for row in bounds) <= _MAX_BROADCAST_HASHES
            ):
                hashes_df = F.broadcast(
                    near.select(F.xxhash64(column).alias("_wanted"))
                )
                df = df.join(
                    hashes_df, F.xxhash64(column) == F.col("_wanted"), "left_semi"
                )
            elif is_hashed and is_large:
                df, _ = split_possible_matches(df, near.select(self._typed(column)))
            return df

        return self._current(pruned_histories, scan_filtered)

    def last_load(self) -> DataFrame:
        """Return the rows inserted or updated by the latest commit."""
        folders = (
            folder
            for commit in self._loads()[-1:]
            for folder in commit.folders.values()
        )
        return self._visible(self._scan(folders))

    def append(self, rows: DataFrame, tag: str | None = None) -> None:
        """Append rows without deduplicating, shuffling or looking up existing rows.

        Each task writes one file per partition it has rows for, so this works best when the input
        is roughly ordered by the range partitioning column.
        """
        self._load(rows.withColumn("_deleted", F.lit(False)), tag, rebalance=False)

    def insert_new(
        self, rows: DataFrame, tag: str | None = None, near: DataFrame | None = None
    ) -> None:
        """Insert the rows whose key is not yet in the table. ``near`` must cover all ``rows``."""
        if self.exists():
            rows = null_safe_join(
                rows, self.read(near).select(*self._key), self._key, "left_anti"
            )
        self._load(rows.withColumn("_deleted", F.lit(False)), tag)

    def _current(
        self, histories: Iterable[list[str]], scan: Callable[[Iterable[str]], DataFrame]
    ) -> DataFrame:
        return self._visible(
            scan(folder for folders in histories for folder in folders)
        )

    def _load(
        self, changes_df: DataFrame, tag: str | None, rebalance: bool = True
    ) -> None:
        if self.is_loaded(tag):
            return
        candidates = sorted(self._history().values(), key=len)[
            -_PARTITIONS_PER_COMPACTION:
        ]
        if to_compact := [
            folders for folders in candidates if len(folders) >= self._compact_after
        ]:
            snapshot_df = self._current(to_compact, self._scan)
            self._write(snapshot_df.withColumn("_deleted", F.lit(False)), _SNAPSHOT)
        self._write(changes_df, tag or "load", rebalance)

    def _write(self, changes_df: DataFrame, tag: str, rebalance: bool = True) -> None:
        version = max((commit.number for commit in self._loads()), default=0) + 1
        name = f"{version:010d}-{tag}-{uuid.uuid4().hex}"
        if not _FOLDER_NAME.fullmatch(name):
            raise ValueError(
                f"a tag may hold only letters, digits and underscores: {tag!r}"
            )
        version_col = F.lit(version).cast("long").alias("_load")
        df = changes_df.select(*self._schema.names, "_deleted", version_col)
        if self._partitioning:
            df = df.withColumn(_PARTITION_COLUMN, self._partitioning.number)
            df = df.hint("rebalance", _PARTITION_COLUMN) if rebalance else df
            df = df.sortWithinPartitions(_PARTITION_COLUMN, self._partitioning.column)
        write_parquet(
            df,
            join_path(self._path, name),
            self._partitioning and _PARTITION_COLUMN,
            _PARQUET_OPTIONS,
        )

    def _loads(self) -> list[_Commit]:
        """Return the completed commits, oldest first."""
        for name in Location(self._spark, self._path).names():
            if name in self._complete or not (match := _FOLDER_NAME.fullmatch(name)):
                continue
            path = join_path(self._path, name)
            if SUCCESS_MARKER in (entries := Location(self._spark, path).names()):
                subdirs = (
                    entry
                    for entry in entries
                    if entry.startswith(f"{_PARTITION_COLUMN}=")
                )
                folders = {
                    int(subdir.split("=")[1]): join_path(path, subdir)
                    for subdir in subdirs
                }
                is_unpartitioned = any(entry.endswith(".parquet") for entry in entries)
                if is_unpartitioned if self._partitioning else folders:
                    raise ValueError(f"{path} was written with another partitioning")
                folders = folders if self._partitioning else {0: path}
                self._complete[name] = _Commit(int(match[1]), match[2], folders)
        return [self._complete[name] for name in sorted(self._complete)]

    def _history(self, before_last: bool = False) -> dict[int, list[str]]:
        """Return each partition's folders from its latest snapshot onward, oldest first."""
        history = defaultdict(list)
        for commit in self._loads()[: -1 if before_last else None]:
            for partition, folder in commit.folders.items():
                if commit.tag == _SNAPSHOT:
                    history[partition].clear()
                history[partition].append(folder)
        return history

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        schema = (
            StructType(list(self._schema))
            .add("_deleted", "boolean")
            .add("_load", "long")
        )
        return self._spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _typed(self, name: str) -> Column:
        return F.col(name).cast(self._schema[name].dataType).alias(name)

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows.filter(~F.col("_deleted")).select(*self._schema.names)


class AggregateTable(AppendTable):
    """A table of partial aggregates that are merged per key on read and during compaction.

    Between compactions, a write reads no existing data, regardless of batch or table size.

    Args:
        combine: One aliased aggregate expression per non-key column. Each must be able to
            re-aggregate its own output.
    """

    def __init__(self, *args, combine: Sequence[Column], **options) -> None:
        super().__init__(*args, **options)
        self._combine = combine

    def add(self, partials_df: DataFrame, tag: str | None = None) -> None:
        """Append partial aggregates, to be merged with existing ones for the same key."""
        self._load(partials_df.withColumn("_deleted", F.lit(False)), tag)

    def _current(
        self, histories: Iterable[list[str]], scan: Callable[[Iterable[str]], DataFrame]
    ) -> DataFrame:
        combined_df = (
            super()._current(histories, scan).groupBy(*self._key).agg(*self._combine)
        )
        return combined_df.select(*self._schema.names)


class KeyedTable(AppendTable):
    """A merge-on-read table where each key's rows come from the latest commit containing that key.

    A commit writes only the changed keys, so its cost scales with the change, not the table size.
    Keys must not be null.
    """

    def upsert(
        self, rows: DataFrame, deleted: DataFrame | None = None, tag: str | None = None
    ) -> None:
        """Atomically delete the ``deleted`` keys and replace all rows for the keys in ``rows``."""
        changes_df = rows.select(*self._schema.names).withColumn(
            "_deleted", F.lit(False)
        )
        if deleted is not None:
            tombstones_df = deleted.select(*self._key).withColumn(
                "_deleted", F.lit(True)
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._load(changes_df, tag)

    def merge(
        self,
        rows: DataFrame,
        resolve: Callable[[Column, Column], Column],
        tag: str | None = None,
        near: DataFrame | None = None,
    ) -> None:
        """Insert new keys and merge existing ones, writing only the rows that change.

        Args:
            rows: Incoming records, at most one per key.
            resolve: Takes the existing and the incoming record and returns the record to store.
            near: See :meth:`read`. Must cover all ``rows``.
        """
        if self.exists():
            record = F.struct(*self._schema.names)
            stored_df = self.read(near).select(*self._key, record.alias("_old"))
            joined_df = rows.select(*self._key, record.alias("_new")).join(
                stored_df, self._key, "left"
            )
            old, new = F.col("_old"), F.col("_new")
            merged = F.when(old.isNull(), new).otherwise(resolve(old, new))
            rows = (
                joined_df.filter(~merged.eqNullSafe(old))
                .select(merged.alias("_kept"))
                .select("_kept.*")
            )
        self.upsert(rows, tag=tag)

    def _current(
        self, histories: Iterable[list[str]], scan: Callable[[Iterable[str]], DataFrame]
    ) -> DataFrame:
        # A partition's first folder is its base and holds most of the data. Base rows are never
        # ranked, and only those that may have changed are shuffled.
        current_df = scan(folders[0] for folders in histories)
        if delta_folders := [folder for folders in histories for folder in folders[1:]]:
            changes_df = scan(delta_folders)
            rank = F.rank().over(
                Window.partitionBy(*self._key).orderBy(F.desc("_load"))
            )
            latest_df = (
                changes_df.withColumn("_age", rank)
                .filter(F.col("_age") == 1)
                .drop("_age")
            )
            changed_keys_df = changes_df.select(*self._key)
            if estimated_bytes(changed_keys_df) > get_broadcast_threshold(
                changed_keys_df
            ):
                current_df, unchanged_df = split_possible_matches(
                    current_df, changed_keys_df
                )
                latest_df = latest_df.unionByName(unchanged_df)
            current_df = current_df.join(
                changed_keys_df, self._key, "left_anti"
            ).unionByName(latest_df)
        return self._visible(current_df)
