"""Recursive file listing on the executors. The driver sees only the count of pending folders."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from metriclode.sources.arrow_files import open_location
from metriclode.sources.filesystem import Location
from metriclode.sources.shipping import ship_library
from metriclode.sources.workspace import materialize

# A null file_bytes marks a folder that has not been listed yet.
_LISTING_SCHEMA = pa.schema({"file_path": pa.string(), "file_bytes": pa.int64()})


def list_files(
    spark: SparkSession, folder: str, folders_per_task: int = 256
) -> DataFrame:
    """Return a materialized listing (``file_path``, ``file_bytes``) of all files under ``folder``.

    Unlike Spark's own listing, it includes names that start with a dot or an underscore.

    Args:
        folders_per_task: Maximum number of folders a task lists in addition to its input folders.
            The rest are repartitioned for the next pass, so a small tree needs only one task and a
            wide one is distributed across the cluster.

    Raises:
        FileNotFoundError: If the folder does not exist.
    """
    if not (root := Location(spark, folder)).exists():
        raise FileNotFoundError(folder)
    ship_library(spark)
    walk = partial(_walk_folders, root.uri(), folders_per_task)
    is_folder = F.isnull("file_bytes")
    pending_df = spark.range(1).select(F.lit("").alias("file_path"))
    num_pending = 1
    listings = []
    while num_pending:
        partitioned_df = pending_df.repartition(
            min(num_pending, 4 * spark.sparkContext.defaultParallelism)
        )
        entries_df = partitioned_df.mapInArrow(walk, from_arrow_schema(_LISTING_SCHEMA))
        observation = Observation()
        listings.append(
            materialize(
                entries_df.observe(observation, F.count_if(is_folder).alias("folders"))
            )
        )
        pending_df = listings[-1].where(is_folder)
        num_pending = observation.get["folders"]
    return reduce(DataFrame.union, listings).where(~is_folder)


def _walk_folders(
    location: str, allowance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_location(location)
    prefix = root.rstrip("/") + "/"
    for batch in batches:
        folders = deque(batch["file_path"].to_pylist())
        for _ in range(len(folders) + allowance):
            if not folders:
                break
            selector = fs.FileSelector(prefix + folders.popleft(), allow_not_found=True)
            entries = {
                entry.path[len(prefix) :]: entry
                for entry in filesystem.get_file_info(selector)
            }
            folders += (
                path for path in entries if entries[path].type == fs.FileType.Directory
            )
            sizes = {
                path: entry.size for path, entry in entries.items() if entry.is_file
            }
            yield pa.record_batch([[*sizes], [*sizes.values()]], schema=_LISTING_SCHEMA)
        yield pa.record_batch(
            [[*folders], [None] * len(folders)], schema=_LISTING_SCHEMA
        )
