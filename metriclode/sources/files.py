"""Readers and writers for Parquet, CSV and JSON Lines files."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField, StructType

from metriclode import schemas
from metriclode.functions.prompts import build_request
from metriclode.sources.filesystem import join_path

_log = logging.getLogger(__name__)

# Standard CSV: all values are quoted, quotes are escaped by doubling and whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    options: Mapping[str, str] | None = None,
) -> None:
    """Overwrite the Parquet table at ``path`` and write a ``_SUCCESS`` marker."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.options(**options or {}).parquet(
        str(path), mode="overwrite", partitionBy=partition_by
    )


def save_table(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    write_parquet(rows, path, partition_by, options)
    saved_df = rows.sparkSession.read.schema(rows.schema).parquet(str(path))
    return saved_df.select(*rows.columns) if partition_by else saved_df


def _is_nested(field: StructField) -> bool:
    return not isinstance(field.dataType, AtomicType)


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite the CSV directory at ``path``, serializing nested columns as JSON strings."""
    flat_df = rows.withColumns(
        {f.name: F.to_json(f.name) for f in rows.schema if _is_nested(f)}
    )
    flat_df.write.options(**_CSV_OPTIONS).csv(
        str(path), mode="overwrite", quoteAll=True
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`write_csv`. Nulls and empty strings are both read as null.

    The job fails if the header does not match the schema or a row is malformed.
    """
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    csv_schema = StructType(
        [StructField(f.name, StringType()) if _is_nested(f) else f for f in fields]
    )
    df = spark.read.options(**_CSV_OPTIONS).csv(
        str(path),
        schema=csv_schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return df.withColumns(
        {f.name: F.from_json(f.name, f.dataType) for f in fields if _is_nested(f)}
    )


def read_dashboards_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved dashboard table, which downstream stages use to look up names and domains."""
    return read_csv(spark, path, schemas.TABLES["saved_dashboards"])


def write_tables_concurrently[Outcome](
    tables: Mapping[str, DataFrame],
    output_dir: str,
    write_fn: Callable[[DataFrame, str], Outcome],
) -> dict[str, Outcome]:
    """Write each table to ``output_dir/<name>``, concurrently to improve cluster utilization."""
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(df.sparkSession)(write_fn),
                df,
                join_path(output_dir, name),
            )
            for name, df in tables.items()
        }
    return {name: future.result() for name, future in futures.items()}


def write_stage_outputs(tables: Mapping[str, DataFrame], output_dir: str) -> list[str]:
    """Write each table as CSV to ``output_dir/<name>`` and return the names of the tables written.

    Empty tables are skipped so that a fully failed batch does not overwrite previous results.
    """
    non_empty_tables = {name: df for name, df in tables.items() if not df.isEmpty()}
    for name in tables.keys() - non_empty_tables.keys():
        _log.warning("%s is empty; its earlier output is left as it is", name)
    return list(write_tables_concurrently(non_empty_tables, output_dir, write_csv))


def write_requests_jsonl(requests: DataFrame, path: str) -> None:
    """Overwrite a batch service's input directory with one JSON request per line.

    Each line includes its ``request_key``, so matching responses to requests does not depend on
    the model echoing an ID.
    """
    request = build_request(
        F.col("prompt"), F.col("temperature"), F.col("max_output_tokens")
    )
    key_cols = [
        name for name in ("request_key", "chunk_no") if name in requests.columns
    ]
    requests.select(*key_cols, request.alias("request")).write.json(
        str(path), mode="overwrite"
    )


def read_requests_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_requests_jsonl`. Unchunked requests get ``chunk_no`` 1."""
    schema = f"request_key string, chunk_no int, request {schemas.REQUEST}"
    return spark.read.json(str(path), schema, mode="FAILFAST").fillna({"chunk_no": 1})
