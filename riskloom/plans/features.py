"""Feature jobs: per-row derivations, per-user sequences, entity statistics and
the assembled base and extended feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.time import age_group
from riskloom.operators import entity, features, geo
from riskloom.operators.sequence import user_sequence
from riskloom.plans.cleaning import (
    CLEAN_TRANSACTIONS_LENIENT_SQL,
    CLEAN_TRANSACTIONS_SQL,
    clean_transactions,
    clean_transactions_lenient,
)
from riskloom.plans.location import IP_COUNTRY_JOIN_SQL, located_purchases, located_sql
from riskloom.sources import tables

_HOURS = "/ 3600000000.0"

CALENDAR_FEATURES_SQL = """
SELECT row_id, CAST(hour(purchase_time) AS INTEGER) AS purchase_hour,
       CAST(isodow(purchase_time) - 1 AS INTEGER) AS purchase_day_of_week,
       CASE WHEN isodow(purchase_time) - 1 >= 5 THEN 1 ELSE 0 END AS purchase_weekend
FROM purchases
"""

TIME_SINCE_SIGNUP_SQL = f"""
SELECT row_id, (epoch_us(purchase_time) - epoch_us(signup_time)) {_HOURS} AS time_since_signup FROM purchases
"""

_AGE_GROUP_CASE = """CASE WHEN age > 0 AND age <= 18 THEN '<18' WHEN age > 18 AND age <= 25 THEN '18-25'
  WHEN age > 25 AND age <= 35 THEN '26-35' WHEN age > 35 AND age <= 50 THEN '36-50'
  WHEN age > 50 AND age <= 65 THEN '51-65' WHEN age > 65 AND age <= 120 THEN '65+' END"""

AGE_GROUP_SQL = f"SELECT row_id, {_AGE_GROUP_CASE} AS age_group FROM ({CLEAN_TRANSACTIONS_SQL}) c"

_TSS = f"((epoch_us(purchase_time) - epoch_us(signup_time)) {_HOURS})"
_VPH_CASE = f"CASE WHEN {_TSS} + 1.0 = 0 THEN NULL ELSE purchase_value / ({_TSS} + 1.0) END"
VALUE_PER_HOUR_SQL = f"SELECT row_id, {_VPH_CASE} AS value_per_hour FROM ({CLEAN_TRANSACTIONS_SQL}) c"

_COMMON_CASE = "CASE WHEN browser IN ('Chrome', 'Safari', 'Firefox') THEN 1 ELSE 0 END"
IS_COMMON_BROWSER_SQL = f"SELECT row_id, {_COMMON_CASE} AS is_common_browser FROM ({CLEAN_TRANSACTIONS_SQL}) c"

_TIME_CAT_CASE = """CASE WHEN hour(purchase_time) < 6 THEN 'night' WHEN hour(purchase_time) < 12 THEN 'morning'
  WHEN hour(purchase_time) < 18 THEN 'afternoon' ELSE 'evening' END"""
TIME_CATEGORY_SQL = f"SELECT row_id, {_TIME_CAT_CASE} AS time_category FROM ({CLEAN_TRANSACTIONS_SQL}) c"

USER_TIMELINE_SQL = f"""
SELECT row_id, user_id, purchase_time,
  CAST(row_number() OVER (PARTITION BY user_id ORDER BY purchase_time NULLS LAST, row_id) AS INTEGER) AS seq
FROM ({CLEAN_TRANSACTIONS_SQL}) c
"""

HOURS_SINCE_PREV_PURCHASE_SQL = f"""
SELECT row_id, user_id,
  CASE WHEN purchase_time IS NULL OR prev IS NULL THEN -1.0
       ELSE (epoch_us(purchase_time) - epoch_us(prev)) {_HOURS} END AS hours_since_prev_purchase
FROM (SELECT row_id, user_id, purchase_time,
        lag(purchase_time) OVER (PARTITION BY user_id ORDER BY purchase_time NULLS LAST, row_id) AS prev
      FROM ({CLEAN_TRANSACTIONS_SQL}) c) o
"""


def _window_count_sql(rows: str) -> str:
    """Brute-force 24-hour count: a self-join over earlier rows of the user."""
    return f"""
SELECT r.row_id, CAST(count(s.row_id) AS BIGINT) AS n24
FROM {rows} r LEFT JOIN {rows} s
  ON s.user_id = r.user_id AND r.purchase_time IS NOT NULL AND s.purchase_time IS NOT NULL
 AND s.purchase_time > r.purchase_time - INTERVAL 24 HOUR
 AND (s.purchase_time < r.purchase_time OR (s.purchase_time = r.purchase_time AND s.row_id < r.row_id))
GROUP BY r.row_id
"""


TRANSACTIONS_24H_SQL = f"""
WITH c AS ({CLEAN_TRANSACTIONS_SQL}), v AS ({_window_count_sql('c')})
SELECT c.row_id, c.user_id, v.n24 AS transactions_24h FROM c JOIN v ON c.row_id = v.row_id
"""

_USER_TABLE = """SELECT user_id,
    coalesce(avg(purchase_value), 0.0) AS user_avg_amount,
    coalesce(stddev_samp(purchase_value), 0.0) AS user_std_amount,
    count(purchase_value) AS user_transaction_count,
    coalesce(sum(purchase_value), 0.0) AS user_total_amount,
    coalesce(avg(class), 0.0) AS user_fraud_rate
  FROM {rows} WHERE user_id IS NOT NULL GROUP BY user_id"""

USER_STATS_SQL = f"""
WITH c AS ({CLEAN_TRANSACTIONS_SQL}), u AS ({_USER_TABLE.format(rows='c')})
SELECT c.row_id, c.user_id, u.user_avg_amount, u.user_std_amount, u.user_transaction_count,
       u.user_total_amount, u.user_fraud_rate
FROM c LEFT JOIN u ON c.user_id = u.user_id
"""

_DEVICE_TABLE = """SELECT device_id, count(DISTINCT user_id) AS users_per_device, avg(class) AS device_fraud_rate
  FROM {rows} WHERE device_id IS NOT NULL GROUP BY device_id"""

DEVICE_STATS_SQL = f"""
WITH c AS ({CLEAN_TRANSACTIONS_SQL}), d AS ({_DEVICE_TABLE.format(rows='c')})
SELECT c.row_id, c.device_id, d.users_per_device, d.device_fraud_rate
FROM c LEFT JOIN d ON c.device_id = d.device_id
"""

COUNTRY_RISK_SQL = f"""
WITH l AS ({IP_COUNTRY_JOIN_SQL}),
k AS (SELECT country, avg(class) AS s FROM l WHERE country IS NOT NULL GROUP BY country)
SELECT l.row_id, l.country, coalesce(k.s, 0.0) AS country_risk_score FROM l LEFT JOIN k ON l.country = k.country
"""


def features_sql(located: str, extended: bool) -> str:
    """The feature table written as one SQL statement over the located rows."""
    extra = ""
    if extended:
        extra = (
            f", {_VPH_CASE.replace('purchase_', 'l.purchase_').replace('signup_time', 'l.signup_time')} AS value_per_hour"
            f", {_COMMON_CASE.replace('browser', 'l.browser')} AS is_common_browser"
            f", {_TIME_CAT_CASE.replace('purchase_time', 'l.purchase_time')} AS time_category"
        )
    return f"""
WITH l AS ({located}),
seq AS (SELECT row_id, lag(purchase_time) OVER (PARTITION BY user_id ORDER BY purchase_time NULLS LAST, row_id) AS prev
        FROM l),
v AS ({_window_count_sql('l')}),
u AS ({_USER_TABLE.format(rows='l')}),
d AS ({_DEVICE_TABLE.format(rows='l')}),
k AS (SELECT country, avg(class) AS s FROM l WHERE country IS NOT NULL GROUP BY country)
SELECT l.row_id, l.user_id, l.purchase_value, l.device_id, l.source, l.browser, l.sex, l.age, l.class, l.country,
  CAST(hour(l.purchase_time) AS INTEGER) AS purchase_hour,
  CAST(isodow(l.purchase_time) - 1 AS INTEGER) AS purchase_day_of_week,
  CASE WHEN isodow(l.purchase_time) - 1 >= 5 THEN 1 ELSE 0 END AS purchase_weekend,
  (epoch_us(l.purchase_time) - epoch_us(l.signup_time)) {_HOURS} AS time_since_signup,
  CASE WHEN l.user_id IS NULL OR l.purchase_time IS NULL OR seq.prev IS NULL THEN -1.0
       ELSE (epoch_us(l.purchase_time) - epoch_us(seq.prev)) {_HOURS} END AS hours_since_prev_purchase,
  CASE WHEN l.user_id IS NULL THEN NULL ELSE v.n24 END AS transactions_24h,
  u.user_avg_amount, u.user_std_amount, u.user_transaction_count, u.user_total_amount, u.user_fraud_rate,
  d.users_per_device, d.device_fraud_rate, coalesce(k.s, 0.0) AS country_risk_score,
  {_AGE_GROUP_CASE.replace('age', 'l.age')} AS age_group {extra}
FROM l JOIN seq ON l.row_id = seq.row_id JOIN v ON l.row_id = v.row_id
LEFT JOIN u ON l.user_id = u.user_id LEFT JOIN d ON l.device_id = d.device_id
LEFT JOIN k ON l.country = k.country
"""


FEATURES_BASE_SQL = features_sql(IP_COUNTRY_JOIN_SQL, extended=False)
FEATURES_EXTENDED_SQL = features_sql(located_sql(CLEAN_TRANSACTIONS_LENIENT_SQL), extended=True)

USER_RISK_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS transaction_count, sum(purchase_value) AS total_amount,
  avg(purchase_value) AS avg_amount, coalesce(stddev_samp(purchase_value), 0.0) AS std_amount,
  avg(class) AS fraud_rate, max(transactions_24h) AS max_transactions_24h,
  count(DISTINCT device_id) AS distinct_devices, count(DISTINCT country) AS distinct_countries
FROM ({FEATURES_BASE_SQL}) f WHERE user_id IS NOT NULL GROUP BY user_id
"""

TOP_SHARED_DEVICES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY users DESC, transaction_count DESC, device_id) AS INTEGER) AS rank,
  device_id, users, transaction_count, fraud_rate
FROM (SELECT device_id, count(DISTINCT user_id) AS users, count(*) AS transaction_count, avg(class) AS fraud_rate
      FROM ({CLEAN_TRANSACTIONS_SQL}) c WHERE device_id IS NOT NULL GROUP BY device_id) a
QUALIFY rank <= 10
"""


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    return tables.purchases(spark, folder).select("row_id", *features.calendar_columns())


def time_since_signup(spark: SparkSession, folder: str) -> DataFrame:
    return tables.purchases(spark, folder).select("row_id", features.time_since_signup_column())


def age_group_query(spark: SparkSession, folder: str) -> DataFrame:
    return clean_transactions(spark, folder).select("row_id", age_group("age").alias("age_group"))


def value_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return clean_transactions(spark, folder).select("row_id", features.value_per_hour_column())


def is_common_browser(spark: SparkSession, folder: str) -> DataFrame:
    return clean_transactions(spark, folder).select("row_id", features.is_common_browser_column())


def time_category(spark: SparkSession, folder: str) -> DataFrame:
    return clean_transactions(spark, folder).select("row_id", features.time_category_column())


def user_timeline(spark: SparkSession, folder: str) -> DataFrame:
    rows = clean_transactions(spark, folder).select("row_id", "user_id", "purchase_time")
    return user_sequence(rows, gap_col=None, count_col=None)


def hours_since_prev_purchase(spark: SparkSession, folder: str) -> DataFrame:
    rows = clean_transactions(spark, folder).select("row_id", "user_id", "purchase_time")
    return user_sequence(rows, seq_col=None, count_col=None).select(
        "row_id", "user_id", "hours_since_prev_purchase"
    )


def transactions_24h(spark: SparkSession, folder: str) -> DataFrame:
    rows = clean_transactions(spark, folder).select("row_id", "user_id", "purchase_time")
    return user_sequence(rows, seq_col=None, gap_col=None).select("row_id", "user_id", "transactions_24h")


def user_stats(spark: SparkSession, folder: str) -> DataFrame:
    rows = clean_transactions(spark, folder).select("row_id", "user_id", "purchase_value", "class")
    return entity.add_user_stats(rows).select("row_id", "user_id", *entity.USER_STAT_COLUMNS)


def device_stats(spark: SparkSession, folder: str) -> DataFrame:
    rows = clean_transactions(spark, folder).select("row_id", "user_id", "device_id", "class")
    return entity.add_device_stats(rows).select("row_id", "device_id", *entity.DEVICE_STAT_COLUMNS)


def country_risk(spark: SparkSession, folder: str) -> DataFrame:
    rows = located_purchases(spark, folder).select("row_id", "country", "class")
    return entity.add_country_risk(rows).select("row_id", "country", "country_risk_score")


def features_base(spark: SparkSession, folder: str) -> DataFrame:
    return features.features_base(located_purchases(spark, folder))


def located_lenient(spark: SparkSession, folder: str) -> DataFrame:
    return geo.ip_country_join(clean_transactions_lenient(spark, folder), tables.ip_country_ranges(spark, folder))


def features_extended(spark: SparkSession, folder: str) -> DataFrame:
    return features.features_extended(located_lenient(spark, folder))


def user_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    return entity.user_risk_summary(features_base(spark, folder))


def top_shared_devices(spark: SparkSession, folder: str) -> DataFrame:
    return entity.top_shared_devices(clean_transactions(spark, folder))


def approx_users_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct users of every device."""
    return entity.approx_users_per_device(clean_transactions(spark, folder))


DEVICE_RISK_SUMMARY_SQL = f"""
SELECT device_id, count(*) AS transaction_count, count(DISTINCT user_id) AS distinct_users,
  sum(purchase_value) AS total_amount, avg(purchase_value) AS avg_amount, avg(class) AS fraud_rate,
  max(transactions_24h) AS max_transactions_24h, count(DISTINCT country) AS distinct_countries
FROM ({FEATURES_BASE_SQL}) f WHERE device_id IS NOT NULL GROUP BY device_id
"""

FRAUD_RATE_BY_SIGNUP_GAP_SQL = f"""
SELECT CAST(CASE signup_gap WHEN 'negative' THEN 1 WHEN '<1h' THEN 2 WHEN '1h-24h' THEN 3 WHEN '1d-7d' THEN 4
            WHEN '7d-30d' THEN 5 ELSE 6 END AS INTEGER) AS band,
  signup_gap, count(class) AS transaction_count, avg(class) AS fraud_rate
FROM (SELECT class, CASE WHEN time_since_signup < 0 THEN 'negative' WHEN time_since_signup < 1 THEN '<1h'
        WHEN time_since_signup < 24 THEN '1h-24h' WHEN time_since_signup < 168 THEN '1d-7d'
        WHEN time_since_signup < 720 THEN '7d-30d' ELSE '>=30d' END AS signup_gap
      FROM ({FEATURES_BASE_SQL}) f WHERE time_since_signup IS NOT NULL) b
GROUP BY signup_gap
"""


def device_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One risk profile per device over the base features."""
    return entity.device_risk_summary(features_base(spark, folder))


def fraud_rate_by_signup_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate by how soon after signup the purchase happened."""
    from riskloom.operators import rates

    cleaned = clean_transactions(spark, folder)
    return rates.fraud_rate_by_signup_gap(cleaned.select("class", features.time_since_signup_column()))
