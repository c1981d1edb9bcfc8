"""Cleaning jobs over a folder of input tables.

Each job takes ``(spark, folder)`` and returns a DataFrame.  The SQL constants
state the same results in plain SQL over views named after the tables; the
test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import cleaning
from riskloom.schemas import PURCHASE_DATA_COLUMNS
from riskloom.sources import tables

_DATA = ", ".join(PURCHASE_DATA_COLUMNS)
_FILLED = (
    "user_id, signup_time, purchase_time, purchase_value, device_id, "
    "coalesce(source, 'Unknown') AS source, coalesce(browser, 'Unknown') AS browser, "
    "coalesce(sex, 'Unknown') AS sex, age, ip_address, class"
)
_CLIPPED = (
    "row_id, user_id, signup_time, purchase_time, "
    "CASE WHEN purchase_value < 0 THEN 0.0 ELSE purchase_value END AS purchase_value, "
    "device_id, source, browser, sex, "
    "CAST(CASE WHEN age < 0 THEN 0 WHEN age > 120 THEN 120 ELSE age END AS INTEGER) AS age, "
    "ip_address, class"
)
_NAN_FREE = (
    "SELECT row_id, user_id, signup_time, purchase_time, "
    "CASE WHEN isnan(purchase_value) THEN NULL ELSE purchase_value END AS purchase_value, "
    "device_id, source, browser, sex, age, ip_address, class FROM purchases"
)

# Strict cleaning as SQL: drop missing critical fields, fill, dedup, clip.
CLEAN_TRANSACTIONS_SQL = f"""
SELECT {_CLIPPED} FROM (
  SELECT min(row_id) AS row_id, {_DATA} FROM (
    SELECT {_FILLED} , row_id FROM ({_NAN_FREE}) n
    WHERE user_id IS NOT NULL AND purchase_value IS NOT NULL AND class IS NOT NULL
  ) f GROUP BY {_DATA}
) d
"""

# Lenient cleaning as SQL: no row dropped for missing values.
CLEAN_TRANSACTIONS_LENIENT_SQL = f"""
SELECT {_CLIPPED} FROM (
  SELECT min(row_id) AS row_id, {_DATA} FROM (
    SELECT {_FILLED} , row_id FROM ({_NAN_FREE}) n
  ) f GROUP BY {_DATA}
) d
"""

_CARD_DATA = "Time, " + ", ".join(f"V{i}" for i in range(1, 29)) + ", Amount, Class"

# Card cleaning as SQL: dedup, then negative amounts to 0.
CLEAN_CREDIT_SQL = f"""
SELECT row_id, Time, {", ".join(f"V{i}" for i in range(1, 29))},
  CASE WHEN Amount < 0 THEN 0.0 ELSE Amount END AS Amount, Class
FROM (SELECT min(row_id) AS row_id, {_CARD_DATA} FROM card_payments GROUP BY {_CARD_DATA}) d
"""

DROP_MISSING_CRITICAL_SQL = f"""
SELECT row_id, {_DATA} FROM purchases
WHERE user_id IS NOT NULL AND purchase_value IS NOT NULL AND NOT isnan(purchase_value)
  AND class IS NOT NULL
"""

FILL_UNKNOWN_SQL = f"SELECT row_id, {_FILLED} FROM purchases"

DEDUP_ROWS_SQL = f"SELECT min(row_id) AS row_id, {_DATA} FROM purchases GROUP BY {_DATA}"

CLIP_AGE_SQL = (
    "SELECT row_id, CAST(CASE WHEN age < 0 THEN 0 WHEN age > 120 THEN 120 ELSE age END AS INTEGER) AS age "
    "FROM purchases"
)

CLIP_AMOUNT_SQL = (
    "SELECT row_id, CASE WHEN isnan(purchase_value) THEN NULL WHEN purchase_value < 0 THEN 0.0 "
    "ELSE purchase_value END AS purchase_value FROM purchases"
)

PROJECT_MODEL_COLUMNS_SQL = f"""
SELECT row_id, user_id, purchase_value, device_id, source, browser, sex, age, class
FROM ({CLEAN_TRANSACTIONS_SQL}) c
"""

FILTER_BY_CLASS_SQL = """
SELECT 'purchases' AS table_name, row_id FROM purchases WHERE class = 1
UNION ALL
SELECT 'card_payments' AS table_name, row_id FROM card_payments WHERE Class = 1
"""


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_transactions(tables.purchases(spark, folder))


def clean_transactions_lenient(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_transactions_lenient(tables.purchases(spark, folder))


def clean_credit(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_credit(tables.card_payments(spark, folder))


def drop_missing_critical(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_missing_critical(tables.purchases(spark, folder))


def fill_unknown(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.fill_unknown(tables.purchases(spark, folder))


def dedup_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedup_rows(tables.purchases(spark, folder), data_columns=PURCHASE_DATA_COLUMNS)


def clip_age(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clip_age(tables.purchases(spark, folder).select("row_id", "age"))


def clip_amount(spark: SparkSession, folder: str) -> DataFrame:
    df = tables.purchases(spark, folder).select("row_id", "purchase_value")
    return cleaning.clip_amount(cleaning.nan_value_to_null(df))


def project_model_columns(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.project_model_columns(clean_transactions(spark, folder))


def filter_by_class(spark: SparkSession, folder: str) -> DataFrame:
    frauds = cleaning.filter_by_class(tables.purchases(spark, folder), "class").select(
        F.lit("purchases").alias("table_name"), "row_id"
    )
    cards = cleaning.filter_by_class(tables.card_payments(spark, folder), "Class").select(
        F.lit("card_payments").alias("table_name"), "row_id"
    )
    return frauds.unionByName(cards)
