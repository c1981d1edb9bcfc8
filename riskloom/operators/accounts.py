"""Account reports: rings of accounts that share devices, and velocity alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.graph import components
from riskloom.session import stored


def account_rings(df: DataFrame) -> DataFrame:
    """One row per user who is connected to another user through shared devices.

    Rows are first added up per (user, device).  Every user of a device is then
    linked to the device's lowest user only, so a kiosk shared by n accounts
    gives n links and not all pairs of them.
    """
    rows = df.where("user_id is not null and device_id is not null")
    uses = stored(rows.groupBy("user_id", "device_id").agg(F.count(F.lit(1)).alias("n"), F.sum("class").alias("fraud"), F.count("class").alias("labelled")), "device-uses")
    lowest = uses.groupBy("device_id").agg(F.min("user_id").alias("lowest"))
    links = uses.join(lowest, "device_id").where("user_id <> lowest").select("user_id", "lowest")
    ring = F.coalesce("root", "user_id").alias("ring_id")
    placed = uses.join(components(links).withColumnRenamed("node", "user_id"), "user_id", "left").select("*", ring)
    rings = placed.groupBy("ring_id").agg(
        F.count_distinct("user_id").alias("ring_users"),
        F.count_distinct("device_id").alias("ring_devices"),
        F.sum("n").alias("ring_transactions"),
        F.try_divide(F.sum("fraud"), F.sum("labelled")).alias("ring_fraud_rate"),
    )
    users = placed.select("user_id", "ring_id").distinct()
    return users.join(rings.where("ring_users > 1"), "ring_id").select("user_id", *rings.columns)


def velocity_alerts(counted: DataFrame, threshold: int = 3) -> DataFrame:
    """Users with more than ``threshold`` earlier purchases in the 24 hours before one of theirs.

    ``counted`` has ``row_id``, ``user_id``, ``purchase_time`` and ``transactions_24h``.
    The row returned per user names the first such purchase and the highest count.
    """
    crossing = F.when(F.col("transactions_24h") > threshold, F.struct("purchase_time", "row_id"))
    users = counted.groupBy("user_id").agg(F.min(crossing).alias("first"), F.max("transactions_24h").alias("max_transactions_24h"))
    return users.where("first is not null").select("user_id", "first.row_id", "first.purchase_time", "max_transactions_24h")
