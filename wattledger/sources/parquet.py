"""Read input tables stored as `<folder>/<table name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.catalog import Table


def table_path(folder: str, table: Table) -> str:
    """Return the path of the table's Parquet file or directory within an input folder."""
    return f"{str(folder).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read an input table with its declared schema. A column type mismatch fails the scan."""
    return spark.read.schema(table.schema).parquet(table_path(folder, table))
