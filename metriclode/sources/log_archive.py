"""Audit logs stored as date-partitioned tables in the session catalog."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metriclode.functions.audit import utc_date
from metriclode.sources.filesystem import Location

LOG_DATE = "log_date"


@dataclass(frozen=True)
class LogArchive:
    """An audit log's catalog ``table`` and the ``folder`` that stores its data files.

    Attributes:
        time: The timestamp field whose UTC date is the partition value.
        identity: The deduplication key: fields that all match only for duplicate deliveries.
    """

    table: str
    folder: str
    time: str
    identity: Sequence[str]

    def add(self, batch_df: DataFrame) -> None:
        """Append a batch to its date partitions, skipping rows that are already in the table.

        Reads only the deduplication key from the affected partitions. Duplicates within a batch
        are kept. Batches may arrive in any order and can safely be replayed.
        """
        spark = batch_df.sparkSession
        dated_df = batch_df.withColumn(LOG_DATE, utc_date(self.time))
        if not spark.catalog.tableExists(self.table):
            self._register(dated_df)
        dates = [date for (date,) in dated_df.select(LOG_DATE).distinct().collect()]
        target_df = spark.table(self.table)
        dedup_key = F.struct(*self.identity)
        existing_keys_df = target_df.filter(F.col(LOG_DATE).isin(dates)).select(
            dedup_key.alias("_known")
        )
        new_df = dated_df.join(
            existing_keys_df, dedup_key == F.col("_known"), "left_anti"
        )
        new_df.select(*target_df.columns).hint("rebalance", LOG_DATE).write.insertInto(
            self.table
        )

    def _register(self, dated_df: DataFrame) -> None:
        """Create the table and recover any partitions written by an earlier session."""
        spark = dated_df.sparkSession
        location = Location(dated_df.sparkSession, self.folder)
        folder_existed = location.exists()
        path = location.uri().replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""CREATE TABLE IDENTIFIER(:name) ({dated_df.schema.toNullable().toDDL()})
            USING parquet PARTITIONED BY ({LOG_DATE}) LOCATION '{path}'""",
            {"name": self.table},
        )
        if folder_existed:
            spark.catalog.recoverPartitions(self.table)
