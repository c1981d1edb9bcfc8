"""Behavioural features of located purchases.

``features_base`` appends calendar features, the signup gap, the per-user
sequence features, user, device and country statistics and the age band, then
drops the raw times and the address.  ``features_extended`` adds value per
hour, the common-browser flag and the part of day.

Each feature is a column expression or one of the entity joins; the per-user
sequence features come from ``user_sequence``, which never sorts one user's
whole history in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.time import age_group, day_of_week, hours_between, time_category
from riskloom.operators import entity
from riskloom.operators.sequence import user_sequence
from riskloom.session import stored

COMMON_BROWSERS = ["Chrome", "Safari", "Firefox"]

BASE_FEATURE_COLUMNS = [
    "row_id",
    "user_id",
    "purchase_value",
    "device_id",
    "source",
    "browser",
    "sex",
    "age",
    "class",
    "country",
    "purchase_hour",
    "purchase_day_of_week",
    "purchase_weekend",
    "time_since_signup",
    "hours_since_prev_purchase",
    "transactions_24h",
    *entity.USER_STAT_COLUMNS,
    *entity.DEVICE_STAT_COLUMNS,
    "country_risk_score",
    "age_group",
]
EXTENDED_FEATURE_COLUMNS = BASE_FEATURE_COLUMNS + ["value_per_hour", "is_common_browser", "time_category"]


def calendar_columns(time_col: str = "purchase_time") -> list:
    hour = F.hour(time_col).cast("int")
    dow = day_of_week(time_col).cast("int")
    return [
        hour.alias("purchase_hour"),
        dow.alias("purchase_day_of_week"),
        F.when(dow >= 5, 1).otherwise(0).alias("purchase_weekend"),
    ]


def time_since_signup_column() -> F.Column:
    return hours_between("signup_time", "purchase_time").alias("time_since_signup")


def value_per_hour_column() -> F.Column:
    """Value / (hours since signup + 1); NULL when the divisor is exactly 0."""
    return F.try_divide(
        F.col("purchase_value"), hours_between("signup_time", "purchase_time") + F.lit(1.0)
    ).alias("value_per_hour")


def is_common_browser_column() -> F.Column:
    return F.when(F.col("browser").isin(COMMON_BROWSERS), 1).otherwise(0).alias("is_common_browser")


def time_category_column(time_col: str = "purchase_time") -> F.Column:
    return time_category(F.hour(time_col)).alias("time_category")


def features_base(
    located: DataFrame,
    extended: bool = False,
    fit: DataFrame | None = None,
    saved: dict[str, DataFrame] | None = None,
    own: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Fifteen behavioural features (eighteen with ``extended``).

    ``fit`` optionally names the rows the user, device and country statistics
    are computed on (for example training rows only); by default they are the
    input rows themselves.  ``saved`` has such statistics from an earlier run instead.
    ``own`` has the statistics of the input rows, by key, where they are known already; ``located`` is then a stored table.
    """
    extra = [value_per_hour_column(), is_common_browser_column(), time_category_column()] if extended else []
    # The located rows feed six branches (two window inputs and three entity
    # aggregates); store them once instead of re-running cleaning and the range
    # join in every branch.  Each branch then reads its own columns only.
    located = stored(located, "located") if own is None else located
    rows = located.select(
        "*",
        *calendar_columns(),
        time_since_signup_column(),
        *extra,
    )
    rows = user_sequence(rows, seq_col=None)
    rows = rows.withColumn(
        "hours_since_prev_purchase",
        F.when(F.col("user_id").isNull(), F.lit(-1.0)).otherwise(F.col("hours_since_prev_purchase")),
    ).withColumn(
        "transactions_24h",
        F.when(F.col("user_id").isNotNull(), F.col("transactions_24h")),
    )
    # Statistics come from the located rows themselves (or the given fit rows),
    # not from the windowed rows, so their aggregates share the input's scan.
    fit_rows = located if fit is None else fit
    if saved is not None:
        rows = entity.add_saved_statistics(rows, saved)
    else:
        own = own or {}
        rows = entity.add_user_stats(rows, fit_rows, table=own.get("user_id"))
        rows = entity.add_device_stats(rows, fit_rows, table=own.get("device_id"))
        rows = entity.add_country_risk(rows, fit_rows, table=own.get("country"))
    rows = rows.withColumn("age_group", age_group("age"))
    return rows.select(*(EXTENDED_FEATURE_COLUMNS if extended else BASE_FEATURE_COLUMNS))


def features_extended(
    located: DataFrame, fit: DataFrame | None = None, saved: dict[str, DataFrame] | None = None, own: dict[str, DataFrame] | None = None
) -> DataFrame:
    return features_base(located, extended=True, fit=fit, saved=saved, own=own)
