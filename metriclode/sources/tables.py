"""Readers for the input tables, stored in a data folder as one Parquet file or folder per table.

The saved catalogue may instead be stored as the CSV folders that this library writes. The logs may
also be read from another path or from tables in the session catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metriclode import schemas
from metriclode.functions.sql_outline import extract_core_expression
from metriclode.settings import DEFAULTS, Settings
from metriclode.sources.files import read_csv
from metriclode.sources.filesystem import Location, join_path


def get_table_location(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table in the data folder."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in :data:`metriclode.schemas.TABLES` with its declared schema."""
    location = get_table_location(data_dir, name)
    if name in schemas.SAVED_OUTPUTS and not Location(spark, location).exists():
        return _read_saved_output(spark, data_dir, name)
    return spark.read.schema(schemas.TABLES[name]).parquet(location)


def read_view_log(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the BI tool's audit log of report views by user."""
    source = settings.view_log or get_table_location(data_dir, "view_log")
    return _read_log(spark, source, schemas.VIEW_LOG)


def read_job_log(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the warehouse's nested audit log, including any partition columns."""
    source = settings.job_log or get_table_location(data_dir, "job_log")
    return _read_log(spark, source, schemas.job_log_schema(settings.job_paths))


def _read_log(spark: SparkSession, source: str, schema: str) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(source)
        if "/" in source
        else spark.table(source)
    )


def _read_saved_output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a stage's CSV output. Return no rows if only other stages have output."""
    output_name, columns = schemas.SAVED_OUTPUTS[name]
    existing_names = set(Location(spark, folder).names())
    if (
        output_name not in existing_names
        and existing_names & dict(schemas.SAVED_OUTPUTS.values()).keys()
    ):
        return spark.createDataFrame([], schemas.TABLES[name]).limit(0)
    df = read_csv(spark, join_path(folder, output_name), columns)
    if "sql_logic" in df.columns:
        df = df.withColumn(
            "metric_sql_core", extract_core_expression(F.col("sql_logic"))
        )
    target_schema = StructType.fromDDL(schemas.TABLES[name])
    return df.select(
        *(F.col(field.name).cast(field.dataType) for field in target_schema)
    )
