"""Bucketed storage that shuffles a large table once on write, so joins need not reshuffle it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metriclode.functions.columns import null_safe_join
from metriclode.operators.skew import find_hot_keys
from metriclode.sources.files import write_parquet
from metriclode.sources.filesystem import Location, is_complete, join_path

_SALT_COLUMN = "key_slice"


@dataclass(frozen=True)
class BucketedTable:
    """A session catalog ``table``, bucketed and sorted by ``key`` and stored under ``folder``.

    Plain bucketing would permanently assign a hot key to a single bucket. To avoid that skew, keys
    that are hot in the initial load are salted, and rows are bucketed by key and salt. The salt
    counts are stored alongside the data, and cover fewer keys than twice the number of buckets.

    Attributes:
        spread_by: Columns that are hashed to compute a row's salt.
        buckets: Number of buckets. Choose it so that one task can process a bucket. It must not
            change after the initial load.
    """

    table: str
    folder: str
    key: str
    spread_by: Sequence[str]
    buckets: int

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows`` and recompute the salt counts of hot keys."""
        write_parquet(find_hot_keys(rows, [self.key], self.buckets), self._layout_path)
        self._write(rows, "overwrite")

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` without reshuffling the existing data."""
        if is_complete(rows.sparkSession, self._rows_path):
            self._register(rows.sparkSession)
            self._write(rows, "append")
        else:
            self.replace(rows)

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the table to ``lookup_df`` (inner, left, semi or anti), shuffling only the lookup."""
        self._register(lookup_df.sparkSession)
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        replicated_df = (
            self._with_salts(lookup_df)
            .withColumn(_SALT_COLUMN, all_salts)
            .drop("_salts")
        )
        repartitioned_df = replicated_df.repartition(
            self.buckets, self.key, _SALT_COLUMN
        ).hint("merge")
        table_df = lookup_df.sparkSession.table(self.table)
        return table_df.join(repartitioned_df, [self.key, _SALT_COLUMN], how).drop(
            _SALT_COLUMN
        )

    @property
    def _layout_path(self) -> str:
        return join_path(self.folder, f"{self.buckets}_buckets", "hot_keys")

    @property
    def _rows_path(self) -> str:
        return join_path(self.folder, f"{self.buckets}_buckets", "rows")

    def _with_salts(self, rows: DataFrame) -> DataFrame:
        hot_keys_df = F.broadcast(rows.sparkSession.read.parquet(self._layout_path))
        return null_safe_join(rows, hot_keys_df, [self.key], "left").fillna(
            {"_salts": 1}
        )

    def _write(self, rows: DataFrame, mode: str) -> None:
        """Salt and write rows. Hash partitions match the buckets, so each task writes one file."""
        salt = F.pmod(F.xxhash64(*self.spread_by), F.col("_salts"))
        salted_df = self._with_salts(rows).withColumn(_SALT_COLUMN, salt).drop("_salts")
        writer = salted_df.repartition(self.buckets, self.key, _SALT_COLUMN).write
        bucketed_writer = writer.bucketBy(self.buckets, self.key, _SALT_COLUMN).sortBy(
            self.key, _SALT_COLUMN
        )
        location = Location(rows.sparkSession, self._rows_path).uri()
        bucketed_writer.saveAsTable(self.table, "parquet", mode, path=location)

    def _register(self, spark: SparkSession) -> None:
        """Register the existing files as a table if needed, as the catalog may not be persistent."""
        if spark.catalog.tableExists(self.table):
            return
        schema_ddl = spark.read.parquet(self._rows_path).schema.toDDL()
        path = (
            Location(spark, self._rows_path)
            .uri()
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        spark.sql(
            f"""CREATE TABLE IDENTIFIER(:name) ({schema_ddl}) USING parquet
            CLUSTERED BY ({self.key}, {_SALT_COLUMN}) SORTED BY ({self.key}, {_SALT_COLUMN})
            INTO {self.buckets} BUCKETS LOCATION '{path}'""",
            {"name": self.table},
        )
