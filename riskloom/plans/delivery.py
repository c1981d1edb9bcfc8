"""Merge of delivered purchase exports into the purchase history."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numeric import nan_to_null
from riskloom.operators.cleaning import dedup_rows, nan_value_to_null
from riskloom.schemas import PURCHASE_DATA_COLUMNS
from riskloom.session import stored, work_dir
from riskloom.sources import csv_lines, tables

#: A delivery of up to so many distinct records is sent to the history; a larger one is shuffled with it.
BROADCAST_ROWS = 500_000


def merge_delivery(history: DataFrame, lines: DataFrame, out: str) -> DataFrame:
    """Add each new record of a delivery to the history once; return the added records.

    Writes three tables under ``out``: ``purchases`` (the history unchanged, then the added
    records with new row ids), ``added`` and ``quarantine`` (unreadable lines with the reason).
    Records are equal if all data columns are; NULL equals NULL, and a NaN value is missing.
    Merging a delivery again into the written history adds nothing.
    """
    spark = history.sparkSession
    rows = stored(csv_lines.checked_purchase_rows(lines), "delivered-lines")
    rows.where("problem is not null").select("line_id", "file_name", "line_no", "line", "problem").write.parquet(f"{out}/quarantine")
    readable = nan_value_to_null(rows.where("problem is null").select("line_id", *PURCHASE_DATA_COLUMNS))
    new = stored(dedup_rows(readable, "line_id"), "delivered-records")

    # The history is only read for the records of the delivery that it already has.
    same = reduce(and_, (F.col(f"h.{c}").eqNullSafe(F.col(f"n.{c}")) for c in PURCHASE_DATA_COLUMNS))
    asked = F.broadcast(new) if new.count() <= BROADCAST_ROWS else new
    past = history.withColumn("purchase_value", nan_to_null("purchase_value")).select(*PURCHASE_DATA_COLUMNS)
    known = past.alias("h").join(asked.alias("n"), same, "left_semi").distinct()
    new.alias("n").join(known.alias("h"), same, "left_anti").write.parquet(f"{out}/added")
    added = spark.read.schema(new.schema).parquet(f"{out}/added")

    last = history.agg(F.max("row_id")).first()[0] or 0
    first_line = added.agg(F.min("line_id")).first()[0] or 0
    numbered = added.select((F.col("line_id") - first_line + last + 1).alias("row_id"), *PURCHASE_DATA_COLUMNS)
    history.select("row_id", *PURCHASE_DATA_COLUMNS).unionByName(numbered).write.parquet(f"{out}/purchases")
    return added


def purchase_delivery_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivered lines of ``folder`` into its purchases, in a new folder for each run."""
    out = work_dir(spark, "purchase-merge")
    return merge_delivery(tables.purchases(spark, folder), tables.export_lines(spark, folder), out)
