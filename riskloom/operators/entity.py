"""Entity statistics: per user, per device and per country, attached to rows.

Statistics are computed with ``groupBy`` (partial aggregation on the map side,
so a heavy user or a shared kiosk device is pre-reduced before the shuffle) and
joined back on the key.  The country table is bounded by the range table and is
broadcast after a size check; user and device tables grow with the data and use
a shuffle join, where adaptive execution splits skewed keys.

Statistics cover the whole table, including the
row itself and later rows, and the label means therefore include the row's own
label.  A NULL key gets NULL statistics (a NULL country scores 0).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import checkpoint_root

USER_STAT_COLUMNS = [
    "user_avg_amount",
    "user_std_amount",
    "user_transaction_count",
    "user_total_amount",
    "user_fraud_rate",
]
DEVICE_STAT_COLUMNS = ["users_per_device", "device_fraud_rate"]
SMALL_TABLE_ROW_LIMIT = 2_000_000


def user_stats_table(df: DataFrame, label_col: str = "class") -> DataFrame:
    """One row per non-NULL user: mean, sample std, count, sum of value, mean label.

    Missing statistics (the std of a single value, or a user whose values are
    all missing) become 0.
    """
    return (
        df.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.avg("purchase_value").alias("user_avg_amount"),
            F.stddev_samp("purchase_value").alias("user_std_amount"),
            F.count("purchase_value").alias("user_transaction_count"),
            F.sum("purchase_value").alias("user_total_amount"),
            F.avg(label_col).alias("user_fraud_rate"),
        )
        .select(
            "user_id",
            F.coalesce("user_avg_amount", F.lit(0.0)).alias("user_avg_amount"),
            F.when(F.col("user_std_amount").isNull() | F.isnan("user_std_amount"), F.lit(0.0))
            .when(F.abs("user_std_amount") == float("inf"), F.lit(0.0))
            .otherwise(F.col("user_std_amount"))
            .alias("user_std_amount"),
            "user_transaction_count",
            F.coalesce("user_total_amount", F.lit(0.0)).alias("user_total_amount"),
            F.coalesce("user_fraud_rate", F.lit(0.0)).alias("user_fraud_rate"),
        )
    )


def device_stats_table(df: DataFrame, label_col: str = "class") -> DataFrame:
    """One row per non-NULL device: exact distinct users and mean label."""
    return (
        df.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            F.count_distinct("user_id").alias("users_per_device"),
            F.avg(label_col).alias("device_fraud_rate"),
        )
    )


def country_risk_table(df: DataFrame, label_col: str = "class") -> DataFrame:
    """One row per non-NULL country: its mean label."""
    return (
        df.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.avg(label_col).alias("country_risk_score"))
    )


def _attach(df: DataFrame, table: DataFrame, key: str, broadcast_if_small: bool) -> DataFrame:
    if broadcast_if_small:
        # Aggregate once: the size check and the join then read the stored table
        # instead of each scanning every row again.
        checkpoint_root(table.sparkSession)
        table = table.checkpoint()
        if table.count() <= SMALL_TABLE_ROW_LIMIT:
            table = F.broadcast(table)
    return df.join(table, on=key, how="left")


def add_user_stats(df: DataFrame, fit: DataFrame | None = None, label_col: str = "class", table: DataFrame | None = None) -> DataFrame:
    """Attach the five user statistics, computed over ``fit`` (default: ``df``) unless given as ``table``."""
    table = user_stats_table(df if fit is None else fit, label_col) if table is None else table
    return df.join(table, on="user_id", how="left").select(*df.columns, *USER_STAT_COLUMNS)


def add_device_stats(df: DataFrame, fit: DataFrame | None = None, label_col: str = "class", table: DataFrame | None = None) -> DataFrame:
    table = device_stats_table(df if fit is None else fit, label_col) if table is None else table
    return df.join(table, on="device_id", how="left").select(*df.columns, *DEVICE_STAT_COLUMNS)


def add_country_risk(df: DataFrame, fit: DataFrame | None = None, label_col: str = "class", table: DataFrame | None = None) -> DataFrame:
    """Attach the country's mean label; a NULL or unseen country scores 0."""
    table = country_risk_table(df if fit is None else fit, label_col) if table is None else table
    out = _attach(df, table, "country", broadcast_if_small=True)
    return out.select(
        *df.columns, F.coalesce("country_risk_score", F.lit(0.0)).alias("country_risk_score")
    )


def statistics_tables(df: DataFrame, label_col: str = "class") -> dict[str, DataFrame]:
    """The three statistics tables by key column, to be saved and joined to later rows."""
    return {
        "user_id": user_stats_table(df, label_col),
        "device_id": device_stats_table(df, label_col),
        "country": country_risk_table(df, label_col),
    }


def add_saved_statistics(df: DataFrame, saved: dict[str, DataFrame]) -> DataFrame:
    """Attach saved statistics; a user, device or country without a history scores 0."""
    for key, table in saved.items():
        values = [c for c in table.columns if c != key]
        df = df.join(table, on=key, how="left").select(
            *df.columns, *[F.coalesce(F.col(c), F.lit(0).cast(table.schema[c].dataType)).alias(c) for c in values]
        )
    return df


def user_risk_summary(features: DataFrame) -> DataFrame:
    """One risk profile per user from the engineered features."""
    return (
        features.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("purchase_value").alias("total_amount"),
            F.avg("purchase_value").alias("avg_amount"),
            F.coalesce(F.stddev_samp("purchase_value"), F.lit(0.0)).alias("std_amount"),
            F.avg("class").alias("fraud_rate"),
            F.max("transactions_24h").alias("max_transactions_24h"),
            F.count_distinct("device_id").alias("distinct_devices"),
            F.count_distinct("country").alias("distinct_countries"),
        )
    )


def top_shared_devices(df: DataFrame, k: int = 10) -> DataFrame:
    """The k devices with the most distinct users (then rows, then id)."""
    stats = (
        df.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count(F.lit(1)).alias("transaction_count"),
            F.avg("class").alias("fraud_rate"),
        )
    )
    order = [F.desc("users"), F.desc("transaction_count"), F.asc("device_id")]
    top = stats.orderBy(*order).limit(k)
    from pyspark.sql import Window

    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "device_id",
        "users",
        "transaction_count",
        "fraud_rate",
    )


def approx_users_per_device(df: DataFrame) -> DataFrame:
    """Rows and distinct users per device, exact for every device.

    Rows are first counted per (device, user), combined on the map side, so a
    shared kiosk device spreads over its users and never gathers in one task;
    the second step adds up one partial count per task.
    """
    rows = df.where(F.col("device_id").isNotNull())
    pairs = rows.groupBy("device_id", "user_id").agg(F.count(F.lit(1)).alias("_rows"))
    return pairs.groupBy("device_id").agg(
        F.sum("_rows").alias("transaction_count"), F.count("user_id").alias("users_estimate")
    )


def device_risk_summary(features: DataFrame) -> DataFrame:
    """One risk profile per device: volume, users, amounts, fraud rate, peak
    24-hour velocity of its purchases and countries seen."""
    return (
        features.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.count_distinct("user_id").alias("distinct_users"),
            F.sum("purchase_value").alias("total_amount"),
            F.avg("purchase_value").alias("avg_amount"),
            F.avg("class").alias("fraud_rate"),
            F.max("transactions_24h").alias("max_transactions_24h"),
            F.count_distinct("country").alias("distinct_countries"),
        )
    )
