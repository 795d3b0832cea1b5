"""Helpers for distributing this library to a cluster's Python workers."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakKeyDictionary, WeakSet

from pyspark import SparkContext, cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource

import metriclode
from metriclode.sources.filesystem import Location, join_path
from metriclode.sources.workspace import create_scratch_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_registered_sources: WeakKeyDictionary[SparkSession, set[type[DataSource]]] = (
    WeakKeyDictionary()
)


def ship_library(spark: SparkSession) -> None:
    """Zip this package and ship it so Python workers can import it without installing it."""
    context = spark.sparkContext
    if context in _shipped_contexts:
        return
    package_dir = Path(__file__).parents[1]
    with zipfile.ZipFile(
        buffer := io.BytesIO(), "w", strict_timestamps=False
    ) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    folder = create_scratch_folder(spark, scoped=False)
    zip_location = Location(
        spark, join_path(folder.path, f"{package_dir.name}-library.zip")
    )
    zip_location.write(buffer.getvalue())
    context.addPyFile(zip_location.uri())
    _shipped_contexts.add(context)


def register_source(spark: SparkSession, source: type[DataSource]) -> None:
    """Register one of this library's Python data sources, at most once per session."""
    if source in _registered_sources.setdefault(spark, set()):
        return
    if source.streamReader is DataSource.streamReader:
        ship_library(spark)
        spark.dataSource.register(source)
    else:
        # The stream planning process does not receive shipped files, so pickle the code by value.
        cloudpickle.register_pickle_by_value(metriclode)
        try:
            spark.dataSource.register(source)
        finally:
            cloudpickle.unregister_pickle_by_value(metriclode)
    _registered_sources[spark].add(source)
