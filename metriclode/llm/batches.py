"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches."""

from __future__ import annotations

import ctypes
import gc
import threading
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from metriclode.llm.columns import PassthroughColumns
from metriclode.sources.shipping import ship_library

BINARY = pa.binary()
DOUBLE = pa.float64()
LONG = pa.int64()

# Executors hold two off-heap copies of each batch sent to Python, and retain those buffers.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

_IDLE_SECONDS = 1.0
_idle_timers: list[threading.Timer] = []


@lru_cache(maxsize=1)
def worker_tool[Tool](make: Callable[[Hashable], Tool], definition: Hashable) -> Tool:
    """Build and cache one expensive object, with its memoized state, while the worker is busy."""
    pa.default_memory_pool().release_unused()
    return make(definition)


def _free_cached_memory() -> None:
    """Evict the object cached by earlier tasks, if any."""
    if worker_tool.cache_info().currsize:
        worker_tool.cache_clear()
        gc.collect()


def _release_memory() -> None:
    _free_cached_memory()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


@contextmanager
def _release_memory_when_idle() -> Iterator[None]:
    """Release memory after an idle timeout, since Python workers outlive their stage."""
    while _idle_timers:
        _idle_timers.pop().cancel()
    try:
        yield
    finally:
        pa.default_memory_pool().release_unused()
        _idle_timers.append(timer := threading.Timer(_IDLE_SECONDS, _release_memory))
        timer.daemon = True
        timer.start()


class BatchSchema:
    """The output schema of a task, defined by column names and Arrow types."""

    def __init__(self, **columns: pa.DataType) -> None:
        self.arrow = pa.schema(columns)
        self.spark = from_arrow_schema(self.arrow)

    def of_columns(self, *columns: Sequence) -> pa.RecordBatch:
        """Build a record batch from columns given in schema order."""
        return pa.record_batch(list(columns), schema=self.arrow)

    def of_rows(self, rows: Iterable[Sequence]) -> pa.RecordBatch:
        """Build a record batch from rows."""
        return self.of_columns(*list(zip(*rows)) or [[]] * len(self.arrow))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: BatchSchema,
) -> DataFrame:
    """Apply ``func`` to each partition's batches, producing batches with the given schema."""

    def apply(batches):
        with _release_memory_when_idle():
            yield from func(batches)

    ship_library(df.sparkSession)
    return df.mapInArrow(apply, schema.spark)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], pa.RecordBatch],
    schema: BatchSchema,
) -> DataFrame:
    """Map each group to one batch. The caller must bound the group size."""

    def apply(group):
        with _release_memory_when_idle():
            _free_cached_memory()
            return pa.table(func(group))

    ship_library(df.sparkSession)
    return df.groupBy(key).applyInArrow(apply, schema.spark)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.RecordBatch],
    schema: BatchSchema,
) -> DataFrame:
    """Cogroup by ``key`` and map each pair of groups to one batch. Both must be bounded in size."""

    def apply(left_group, right_group):
        with _release_memory_when_idle():
            _free_cached_memory()
            return pa.table(func(left_group, right_group))

    ship_library(left.sparkSession)
    return (
        left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(apply, schema.spark)
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting one at a time because rows can be large."""
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()


def bounded_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``limit`` bytes or list elements in ``column``.

    Rows are never split, so a batch exceeds the limit by at most one row.
    """
    pending, remaining = [], limit
    for batch in batches:
        values = batch.column(column)
        is_list = pa.types.is_nested(values.type)
        sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
        end_offsets = np.cumsum(sizes.fill_null(0).to_numpy() + 8, dtype=np.int64)
        start, consumed = 0, 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(end_offsets, consumed + remaining)) + 1, len(batch)
            )
            pending.append(batch.slice(start, stop - start))
            remaining -= end_offsets[stop - 1] - consumed
            start, consumed = stop, end_offsets[stop - 1]
            if remaining <= 0:
                yield pa.concat_batches(pending)
                pending, remaining = [], limit
    if pending:
        yield pa.concat_batches(pending)


def map_column(
    df: DataFrame,
    source: str,
    func: Callable[[pa.Array], Sequence[Sequence]],
    result_ddl: str,
    keep_source: bool = True,
    limit: int = 1 << 21,
) -> DataFrame:
    """Add the columns in ``result_ddl`` by applying ``func`` to batches of column ``source``."""
    ship_library(df.sparkSession)
    passthrough = PassthroughColumns(df, source)
    retained = [
        field
        for field in passthrough.rows.schema
        if keep_source or field.name != source
    ]
    added = StructType.fromDDL(result_ddl)
    schema = StructType([*retained, *added])

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _release_memory_when_idle():
            for batch in bounded_batches(batches, source, limit):
                columns = [
                    *(batch.column(field.name) for field in retained),
                    *func(batch[source]),
                ]
                yield pa.record_batch(columns, schema=to_arrow_schema(schema))

    return passthrough.restore(
        passthrough.rows.mapInArrow(add_columns, schema), added.names
    )


class BoundedCache(dict):
    """A dictionary that computes missing values and evicts all entries when it is full.

    Unlike ``functools.lru_cache``, it does no bookkeeping on a cache hit. Each entry counts
    ``weigher(key)`` towards ``capacity``, or 1 by default.
    """

    def __init__(
        self,
        compute: Callable[[Hashable], object],
        capacity: int,
        weigher: Callable[[Hashable], int] | None = None,
    ) -> None:
        super().__init__()
        self._compute, self._weigh = compute, weigher
        self._capacity = self._room = capacity

    def __missing__(self, key: Hashable) -> object:
        if self._room <= 0:
            self.clear()
            self._room = self._capacity
        self._room -= self._weigh(key) if self._weigh else 1
        value = self[key] = self._compute(key)
        return value
