"""Grouped fraud-rate reports: by country, category, hour, and their top-k views.

Every report is a partial/final hash aggregate over one key.  Ranks are
computed on the aggregated rows, whose number is bounded by the key's
cardinality (countries, browsers, hours), never on the fact rows.  Top-k views
use ``orderBy(...).limit(k)``, which Spark runs as a distributed
take-ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import exact_mean, nan_to_null, round_half_even


def fraud_by_country(located: DataFrame, label_col: str = "class", places: int = 4) -> DataFrame:
    """Per country: labelled rows, mean label and mean value, rounded, highest rate first."""
    agg = (
        located.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.count(label_col).alias("transaction_count"),
            round_half_even(F.avg(label_col), places).alias("fraud_rate"),
            round_half_even(exact_mean(nan_to_null("purchase_value")), places).alias("avg_purchase_value"),
        )
    )
    order = Window.orderBy(F.desc_nulls_last("fraud_rate"), F.asc("country"))
    return agg.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "country",
        "transaction_count",
        "fraud_rate",
        "avg_purchase_value",
    )


def top_countries_by_volume(located: DataFrame, k: int = 10) -> DataFrame:
    counts = located.where(F.col("country").isNotNull()).groupBy("country").agg(
        F.count(F.lit(1)).alias("transaction_count")
    )
    top = counts.orderBy(F.desc("transaction_count"), F.asc("country")).limit(k)
    order = Window.orderBy(F.desc("transaction_count"), F.asc("country"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "country", "transaction_count"
    )


def fraud_rate_by_category(df: DataFrame, columns=("source", "browser"), label_col: str = "class") -> DataFrame:
    """Labelled rows and unrounded mean label per value of each category column."""
    parts = []
    for c in columns:
        agg = (
            df.where(F.col(c).isNotNull())
            .groupBy(F.col(c).alias("category_value"))
            .agg(
                F.count(label_col).alias("transaction_count"),
                F.avg(label_col).alias("fraud_rate"),
            )
            .withColumn("category_column", F.lit(c))
        )
        parts.append(agg)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    order = Window.partitionBy("category_column").orderBy(
        F.desc_nulls_last("fraud_rate"), F.asc("category_value")
    )
    return out.select(
        "category_column",
        "category_value",
        F.row_number().over(order).cast("int").alias("rank"),
        "transaction_count",
        "fraud_rate",
    )


def fraud_rate_by_hour(df: DataFrame, time_col: str = "purchase_time", label_col: str = "class") -> DataFrame:
    """Mean label per hour of day, beside the overall mean label.

    One aggregate per hour (plus one group for rows without a time) carries the
    label sums; the overall rate is a window over those at most 25 rows.
    """
    groups = df.groupBy(F.hour(time_col).cast("int").alias("hour")).agg(
        F.count(label_col).alias("transaction_count"),
        F.sum(label_col).alias("_label_sum"),
    )
    everything = Window.partitionBy(F.lit(0))
    overall = F.try_divide(
        F.sum("_label_sum").over(everything), F.sum("transaction_count").over(everything)
    )
    return (
        groups.withColumn("overall_rate", overall)
        .where(F.col("hour").isNotNull())
        .select(
            "hour",
            "transaction_count",
            F.try_divide(F.col("_label_sum"), F.col("transaction_count")).alias("fraud_rate"),
            "overall_rate",
        )
    )


def extreme_fraud_hours(hourly: DataFrame) -> DataFrame:
    """Hours with the highest and lowest rate; ties go to the earliest hour."""
    rated = hourly.where(F.col("fraud_rate").isNotNull())
    return rated.agg(
        F.min_by("hour", F.struct(-F.col("fraud_rate"), F.col("hour"))).alias("highest_hour"),
        F.max("fraud_rate").alias("highest_rate"),
        F.min_by("hour", F.struct(F.col("fraud_rate"), F.col("hour"))).alias("lowest_hour"),
        F.min("fraud_rate").alias("lowest_rate"),
    )


def top_by_fraud_rate(country_report: DataFrame, category_report: DataFrame, k: int = 10) -> DataFrame:
    """First k rows of the country report and of the browser rates, stacked."""
    countries = country_report.where(F.col("rank") <= k).select(
        F.lit("country").alias("dimension"),
        "rank",
        F.col("country").alias("value"),
        "transaction_count",
        "fraud_rate",
    )
    browsers = category_report.where(
        (F.col("category_column") == "browser") & (F.col("rank") <= k)
    ).select(
        F.lit("browser").alias("dimension"),
        "rank",
        F.col("category_value").alias("value"),
        "transaction_count",
        "fraud_rate",
    )
    return countries.unionByName(browsers)


# Bands of hours from signup to purchase, with their lower bounds (right-open):
# negative, under 1 hour, 1-24 hours, 1-7 days, 7-30 days, 30 days and more.
SIGNUP_GAP_BANDS = [
    ("negative", None),
    ("<1h", 0.0),
    ("1h-24h", 1.0),
    ("1d-7d", 24.0),
    ("7d-30d", 168.0),
    (">=30d", 720.0),
]


def signup_gap_band(hours: F.Column) -> F.Column:
    expr = F.when(hours < 0, SIGNUP_GAP_BANDS[0][0])
    for (label, lo), (_, hi) in zip(SIGNUP_GAP_BANDS[1:], SIGNUP_GAP_BANDS[2:] + [(None, None)]):
        cond = hours >= lo if hi is None else (hours >= lo) & (hours < hi)
        expr = expr.when(cond, label)
    return expr


def fraud_rate_by_signup_gap(features: DataFrame) -> DataFrame:
    """Labelled rows and fraud rate per band of time since signup."""
    banded = features.where(F.col("time_since_signup").isNotNull()).withColumn(
        "signup_gap", signup_gap_band(F.col("time_since_signup"))
    )
    order = F.create_map(*[x for i, (label, _) in enumerate(SIGNUP_GAP_BANDS) for x in (F.lit(label), F.lit(i + 1))])
    return banded.groupBy("signup_gap").agg(
        F.count("class").alias("transaction_count"), F.avg("class").alias("fraud_rate")
    ).select(F.try_element_at(order, F.col("signup_gap")).cast("int").alias("band"), "signup_gap", "transaction_count", "fraud_rate")
