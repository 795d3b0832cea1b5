"""Storage for intermediate results and default outputs in the shared checkpoint folder."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from metriclode.sources.files import save_table
from metriclode.sources.filesystem import TemporaryFolder, join_path

_log = logging.getLogger(__name__)

# A plan's shuffle files are no longer needed once its output is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_materialized_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)
_scratch_scope: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


@cache
def _get_local_fallback_dir() -> str:
    return tempfile.mkdtemp(prefix="metriclode-")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Raises:
        RuntimeError: If a cluster names none. Only a local session falls back on a temporary one.
    """
    context = spark.sparkContext
    if (
        folder := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return folder
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_fallback_dir()


def _new_folder_path(spark: SparkSession, prefix: str) -> str:
    return join_path(
        get_shared_folder(spark), "metriclode", f"{prefix}-{uuid.uuid4().hex}"
    )


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a new path for the job in the shared folder."""
    if output_dir is not None:
        return str(output_dir)
    folder = _new_folder_path(spark, job_name)
    _log.info("%s writes to %s", job_name, folder)
    return folder


def create_scratch_folder(spark: SparkSession, scoped: bool = True) -> TemporaryFolder:
    """Create a shared temp folder, deleted on application exit or, if ``scoped``, on scope exit."""
    folder = TemporaryFolder(spark, _new_folder_path(spark, "scratch"))
    if scoped:
        _scratch_scope.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created inside the ``with`` block on exit."""
    scratch_folders: list[TemporaryFolder] = []
    token = _scratch_scope.set(scratch_folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in scratch_folders:
            folder.remove()


@contextmanager
def restoring(spark: SparkSession, *keys: str) -> Iterator[None]:
    """Restore the given session config keys to their original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in keys}
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session config overrides, restoring the original values on exit."""
    with restoring(spark, *settings):
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write the rows to scratch Parquet files with the given ``options`` and read them back.

    The result survives executor loss and truncates the lineage. Unlike a checkpoint, it is columnar
    and has size statistics, which downstream steps use for pruning and join strategy selection.
    """
    folder = create_scratch_folder(rows.sparkSession)
    with configured(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        materialized_df = save_table(rows, folder.path, options=options)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results that will not be read again."""
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.remove()
