"""Ingest jobs: delivered CSV export lines into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources import csv_files, csv_lines, tables


def purchase_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return csv_lines.purchase_rows(tables.export_lines(spark, folder)).drop("line_id")


def card_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return csv_lines.card_rows(tables.export_lines(spark, folder))


def ip_range_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return csv_lines.range_rows(tables.export_lines(spark, folder))


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return csv_lines.purchase_timestamps(tables.export_lines(spark, folder))


def read_deliveries(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Typed purchases, card payments and ranges from a folder of delivered CSV files."""
    lines = csv_files.read_delivered_lines(spark, path)
    return {
        "purchases": csv_lines.purchases_from_lines(lines),
        "card_payments": csv_lines.card_rows(lines),
        "ip_country_ranges": csv_lines.range_rows(lines),
    }
