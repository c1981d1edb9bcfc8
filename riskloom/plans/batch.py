"""The batch preprocessing job and its outputs.

``batch_preprocessing`` reads the three inputs with declared schemas, cleans
purchases and card payments, locates purchases, reports fraud by country,
builds the base features and writes all of them plus a one-row run summary
under one output folder, replacing what was there.  Located purchases are
stored once because four outputs reuse them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import cleaning, features, geo, rates
from riskloom.plans.cleaning import CLEAN_CREDIT_SQL
from riskloom.plans.features import FEATURES_BASE_SQL
from riskloom.schemas import PURCHASES
from riskloom.session import stored, work_dir
from riskloom.sources import tables
from riskloom.sources.csv_files import read_csv_table, write_csv_table

FRAUD_FEATURE_COLUMNS = 24
CREDIT_COLUMNS = 31

RUN_SUMMARY_SQL = f"""
WITH f AS ({FEATURES_BASE_SQL}), c AS ({CLEAN_CREDIT_SQL}),
r AS (SELECT count(*) AS fraud_rows, avg(class) AS fraud_rate,
             CAST(coalesce(sum(class), 0) AS DOUBLE) / count(*) AS sum_rate FROM f),
k AS (SELECT count(*) AS credit_rows, avg(Class) AS credit_fraud_rate FROM c)
SELECT r.fraud_rows, {FRAUD_FEATURE_COLUMNS} AS fraud_columns, k.credit_rows, {CREDIT_COLUMNS} AS credit_columns,
  r.fraud_rate, k.credit_fraud_rate,
  CASE WHEN r.sum_rate < 0.01 THEN 0.2 WHEN r.sum_rate < 0.05 THEN 0.3 ELSE 0.5 END AS sampling_strategy
FROM r, k
"""


def summary(engineered: DataFrame, credit: DataFrame) -> DataFrame:
    """Shapes and fraud rates of both outputs with the recommended ratio.

    Both tables feed one conditional aggregate over their union, so the single
    summary row needs no join.
    """
    labels = engineered.select(F.lit(True).alias("_fraud"), F.col("class").alias("_label")).unionByName(
        credit.select(F.lit(False).alias("_fraud"), F.col("Class").alias("_label"))
    )
    fraud, cards = F.col("_fraud"), ~F.col("_fraud")
    agg = labels.agg(
        F.count(F.when(fraud, 1)).alias("fraud_rows"),
        F.avg(F.when(fraud, F.col("_label"))).alias("fraud_rate"),
        F.coalesce(F.sum(F.when(fraud, F.col("_label"))), F.lit(0)).alias("_fraud_sum"),
        F.count(F.when(cards, 1)).alias("credit_rows"),
        F.avg(F.when(cards, F.col("_label"))).alias("credit_fraud_rate"),
    )
    rate = F.try_divide(F.col("_fraud_sum").cast("double"), F.col("fraud_rows"))
    return agg.select(
        "fraud_rows",
        F.lit(FRAUD_FEATURE_COLUMNS).alias("fraud_columns"),
        "credit_rows",
        F.lit(CREDIT_COLUMNS).alias("credit_columns"),
        "fraud_rate",
        "credit_fraud_rate",
        F.when(rate < 0.01, 0.2).when(rate < 0.05, 0.3).otherwise(0.5).alias("sampling_strategy"),
    )


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The summary without the features: engineered purchases are the cleaned ones, row for row."""
    clean = cleaning.clean_transactions(tables.purchases(spark, folder))
    credit = cleaning.clean_credit(tables.card_payments(spark, folder))
    return summary(clean, credit)


def run_batch(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Run the batch job into ``out`` and return the run summary read back."""
    clean = cleaning.clean_transactions(tables.purchases(spark, folder))
    credit = cleaning.clean_credit(tables.card_payments(spark, folder))
    clean.write.mode("overwrite").parquet(f"{out}/fraud_clean")
    clean = spark.read.schema(clean.schema).parquet(f"{out}/fraud_clean")
    credit.write.mode("overwrite").parquet(f"{out}/creditcard_clean")
    located = stored(geo.ip_country_join(clean, tables.ip_country_ranges(spark, folder)), "located")
    rates.fraud_by_country(located).write.mode("overwrite").parquet(f"{out}/country_fraud_analysis")
    engineered = features.features_base(located)
    engineered.write.mode("overwrite").parquet(f"{out}/fraud_data_engineered")
    written_features = spark.read.parquet(f"{out}/fraud_data_engineered")
    written_credit = spark.read.parquet(f"{out}/creditcard_clean")
    summary(written_features, written_credit).write.mode("overwrite").parquet(f"{out}/run_summary")
    return spark.read.parquet(f"{out}/run_summary")


def batch_preprocessing(spark: SparkSession, folder: str) -> DataFrame:
    return run_batch(spark, folder, work_dir(spark, "batch"))


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the strictly cleaned purchases as CSV and read them back."""
    out = work_dir(spark, "csv-export")
    clean = cleaning.clean_transactions(tables.purchases(spark, folder))
    write_csv_table(clean, out)
    return read_csv_table(spark, out, PURCHASES)
