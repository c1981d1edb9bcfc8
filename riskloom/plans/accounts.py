"""Account jobs: device-sharing rings, velocity alerts and the risk history before each purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import accounts, history
from riskloom.operators.sequence import user_sequence
from riskloom.plans.cleaning import CLEAN_TRANSACTIONS_SQL, clean_transactions
from riskloom.plans.features import TRANSACTIONS_24H_SQL
from riskloom.plans.location import IP_COUNTRY_JOIN_SQL, located_purchases

USER_VELOCITY_ALERTS_SQL = f"""
WITH v AS (SELECT n.row_id, n.user_id, c.purchase_time, n.transactions_24h
           FROM ({TRANSACTIONS_24H_SQL}) n JOIN ({CLEAN_TRANSACTIONS_SQL}) c ON n.row_id = c.row_id),
f AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY purchase_time, row_id) AS k FROM v WHERE transactions_24h > 3)
SELECT f.user_id, f.row_id, f.purchase_time, (SELECT max(transactions_24h) FROM v WHERE v.user_id = f.user_id) AS max_transactions_24h
FROM f WHERE k = 1
"""

HISTORICAL_RISK_FEATURES_SQL = f"""
WITH l AS (SELECT *, epoch_us(purchase_time) AS t FROM ({IP_COUNTRY_JOIN_SQL}) j),
f AS (SELECT *, CASE WHEN row_number() OVER (PARTITION BY device_id, user_id ORDER BY t, row_id) = 1 THEN 1 ELSE 0 END AS first_use
      FROM l WHERE t IS NOT NULL),
w AS (SELECT row_id, count(*) OVER u AS n, avg(purchase_value) OVER u AS amount, avg(class) OVER u AS user_rate,
        sum(first_use) OVER d AS users, avg(class) OVER d AS device_rate, avg(class) OVER c AS country_rate
      FROM f WINDOW u AS (PARTITION BY user_id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        d AS (PARTITION BY device_id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        c AS (PARTITION BY country ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT l.row_id, coalesce(n, 0) AS user_transaction_count, coalesce(amount, 0.0) AS user_avg_amount,
  coalesce(user_rate, 0.0) AS user_fraud_rate,
  CASE WHEN device_id IS NOT NULL THEN coalesce(users, 0) END AS users_per_device,
  CASE WHEN device_id IS NOT NULL THEN coalesce(device_rate, 0.0) END AS device_fraud_rate,
  CASE WHEN country IS NOT NULL THEN coalesce(country_rate, 0.0) ELSE 0.0 END AS country_risk_score
FROM l LEFT JOIN w ON l.row_id = w.row_id
"""


def account_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of accounts connected through shared devices, with size and fraud rate."""
    return accounts.account_rings(clean_transactions(spark, folder))


def user_velocity_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Users who bought more than three times in the 24 hours before a purchase, and the first such purchase."""
    rows = clean_transactions(spark, folder).select("row_id", "user_id", "purchase_time")
    return accounts.velocity_alerts(user_sequence(rows, seq_col=None, gap_col=None))


def historical_risk_features(spark: SparkSession, folder: str) -> DataFrame:
    """User, device and country risk as known just before each purchase."""
    return history.historical_risk(located_purchases(spark, folder))
