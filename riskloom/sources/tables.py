"""Parquet table readers with declared schemas.

A folder holds one ``<name>.parquet`` per table.  Readers pass the declared
schema so column pruning and predicate pushdown reach the scan and types never
depend on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema, if any."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def purchases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "purchases")


def ip_country_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ip_country_ranges")


def card_payments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_payments")


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_lines")
