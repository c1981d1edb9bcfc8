"""Risk history of a purchase's user, device and country before the purchase.

A model trained on these values never sees the label of the purchase itself or
of a later one.  A guest account, a kiosk device or a large country can hold a
large share of all rows, so no window spans a whole history: windows run within
one key and hour, and a table with one row per key and hour adds what came in
earlier hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.time import MICROS_PER_HOUR, epoch_micros
from riskloom.session import stored


def add_earlier_sums(df: DataFrame, events: DataFrame, key: str, sums: dict[str, str]) -> DataFrame:
    """Append, for each name in ``sums``, the sum of its column over earlier rows of the same ``key``.

    Rows at the same instant ``t`` (microseconds) do not count.  ``events`` holds the same rows
    as ``df`` and needs only ``key``, ``t`` and the summed columns.  Rows without a key get 0.
    """
    hour = F.floor(F.col("t") / F.lit(MICROS_PER_HOUR)).alias("_hour")
    hours = events.where(F.col(key).isNotNull()).groupBy(key, hour).agg(*(F.sum(c).alias(f"_{name}") for name, c in sums.items()))
    earlier_hours = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(key, "_hour", *(F.sum(f"_{name}").over(earlier_hours).alias(f"_{name}") for name in sums))
    this_hour = Window.partitionBy(key, "_hour").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    within = df.select("*", hour).select("*", *(F.sum(c).over(this_hour).alias(name) for name, c in sums.items()))
    total = [F.when(F.col(key).isNull(), 0).otherwise(F.coalesce(name, F.lit(0)) + F.coalesce(f"_{name}", F.lit(0))).alias(name) for name in sums]
    return within.join(hours, [key, "_hour"], "left").select(*df.columns, *total)


def historical_risk(located: DataFrame) -> DataFrame:
    """What was known of each purchase's user, device and country just before it.

    ``located`` holds cleaned purchases with a ``country``.  Without earlier rows each
    value is 0.  A row without a purchase time has none and counts for no other row.  A
    missing device gives NULL device values.
    """
    columns = ["row_id", "user_id", "device_id", "country", "purchase_value", "class"]
    rows = stored(located.select(*columns, epoch_micros("purchase_time").alias("t"), F.lit(1).alias("one"), F.lit(0).alias("new_user")), "purchase-history")
    timed = rows.where("t is not null")
    found = add_earlier_sums(timed, timed, "user_id", {"user_rows": "one", "user_amount": "purchase_value", "user_fraud": "class"})
    found = add_earlier_sums(found, timed, "country", {"country_rows": "one", "country_fraud": "class"})
    # Each user's first use of a device joins the device's rows as an event of its own.
    uses = timed.where("device_id is not null").groupBy("device_id", "user_id").agg(F.min("t").alias("t")).select("device_id", "t", F.lit(1).alias("new_user"))
    found = add_earlier_sums(
        found.unionByName(uses, allowMissingColumns=True),
        timed.unionByName(uses, allowMissingColumns=True),
        "device_id",
        {"device_users": "new_user", "device_rows": "one", "device_fraud": "class"},
    ).where("row_id is not null")
    found = found.unionByName(rows.where("t is null"), allowMissingColumns=True)

    def rate(total: str, count: str):
        return F.coalesce(F.try_divide(F.col(total).cast("double"), F.col(count)), F.lit(0.0))

    has_device = F.col("device_id").isNotNull()
    return found.select(
        "row_id",
        F.coalesce("user_rows", F.lit(0)).cast("bigint").alias("user_transaction_count"),
        rate("user_amount", "user_rows").alias("user_avg_amount"),
        rate("user_fraud", "user_rows").alias("user_fraud_rate"),
        F.when(has_device, F.coalesce("device_users", F.lit(0))).cast("bigint").alias("users_per_device"),
        F.when(has_device, rate("device_fraud", "device_rows")).alias("device_fraud_rate"),
        rate("country_fraud", "country_rows").alias("country_risk_score"),
    )
