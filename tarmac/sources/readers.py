"""Readers for the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarmac.sources.schemas import TABLES


def scan_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet file, folder or glob, under ``schema`` when given.

    Filters and projections applied later are pushed into this scan.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the raw tables (flights, weather, stations, airports, zones)
    from ``data_dir`` under its declared schema."""
    return scan_parquet(spark, table_path(data_dir, name), TABLES.get(name))
