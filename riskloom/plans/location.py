"""Location jobs: address parsing, range preparation, the range join and
the country reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.ip import IPV4_TEXT_PATTERN
from riskloom.operators import geo, rates
from riskloom.plans.cleaning import CLEAN_TRANSACTIONS_SQL, clean_transactions
from riskloom.sources import tables


def ipv4_sql(column: str) -> str:
    """SQL text of the dotted-IPv4-to-integer rule for ``column``."""
    octet = [f"TRY_CAST(regexp_extract({column}, '{IPV4_TEXT_PATTERN}', {i}) AS BIGINT)" for i in range(1, 5)]
    ok = " AND ".join(f"{o} BETWEEN 0 AND 255" for o in octet)
    value = f"{octet[0]} * 16777216 + {octet[1]} * 65536 + {octet[2]} * 256 + {octet[3]}"
    return f"(CASE WHEN {ok} THEN {value} END)"


IP_NORMALIZE_SQL = f"SELECT row_id, CAST({ipv4_sql('ip_address')} AS BIGINT) AS ip_int FROM purchases"

IP_RANGES_PREPARE_SQL = f"""
SELECT range_id, lower_ip, upper_ip, country FROM (
  SELECT range_id, {ipv4_sql('lower_bound_ip_address')} AS lower_ip,
         {ipv4_sql('upper_bound_ip_address')} AS upper_ip, country
  FROM ip_country_ranges) r
WHERE lower_ip IS NOT NULL AND upper_ip IS NOT NULL
"""


def located_sql(cleaned: str) -> str:
    """The range join in its plain form over a cleaned-rows query: every
    covering usable range is matched and the lowest range_id wins."""
    return f"""
WITH c AS ({cleaned}),
r AS (SELECT * FROM ({IP_RANGES_PREPARE_SQL}) p WHERE lower_ip <= upper_ip),
ci AS (SELECT row_id, {ipv4_sql('ip_address')} AS ip FROM c),
m AS (SELECT ci.row_id, min(r.range_id) AS rid FROM ci JOIN r ON ci.ip BETWEEN r.lower_ip AND r.upper_ip
      GROUP BY ci.row_id)
SELECT c.*, CASE WHEN m.rid IS NULL THEN 'Unknown' ELSE r2.country END AS country
FROM c LEFT JOIN m ON c.row_id = m.row_id LEFT JOIN r r2 ON r2.range_id = m.rid
"""


IP_COUNTRY_JOIN_SQL = located_sql(CLEAN_TRANSACTIONS_SQL)

GEOLOCATION_COVERAGE_SQL = f"""
SELECT count(*) AS total_rows, count({ipv4_sql('ip_address')}) AS valid_addresses,
       count(DISTINCT country) AS distinct_countries
FROM ({IP_COUNTRY_JOIN_SQL}) j
"""

# Rounded half to even at 4 places, then ranked by the rounded rate.
FRAUD_BY_COUNTRY_SQL = f"""
WITH a AS (
  SELECT country, count(class) AS transaction_count,
         round_even(avg(class), 4) AS fraud_rate,
         round_even(CAST(avg(CAST(purchase_value AS DECIMAL(38,10))) AS DOUBLE), 4) AS avg_purchase_value
  FROM ({IP_COUNTRY_JOIN_SQL}) j WHERE country IS NOT NULL GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY fraud_rate DESC, country) AS INTEGER) AS rank,
       country, transaction_count, fraud_rate, avg_purchase_value
FROM a
"""

TOP_COUNTRIES_BY_VOLUME_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY transaction_count DESC, country) AS INTEGER) AS rank,
       country, transaction_count
FROM (SELECT country, count(*) AS transaction_count FROM ({IP_COUNTRY_JOIN_SQL}) j
      WHERE country IS NOT NULL GROUP BY country) a
QUALIFY rank <= 10
"""


def located_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly cleaned purchases with their country."""
    return geo.ip_country_join(clean_transactions(spark, folder), tables.ip_country_ranges(spark, folder))


def ip_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return geo.ip_normalize(tables.purchases(spark, folder))


def ip_ranges_prepare(spark: SparkSession, folder: str) -> DataFrame:
    return geo.ip_ranges_prepare(tables.ip_country_ranges(spark, folder))


def ip_country_join(spark: SparkSession, folder: str) -> DataFrame:
    return located_purchases(spark, folder)


def geolocation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return geo.geolocation_coverage(located_purchases(spark, folder))


def fraud_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship report: fraud rate, volume and mean value per country."""
    return rates.fraud_by_country(located_purchases(spark, folder))


def top_countries_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    return rates.top_countries_by_volume(located_purchases(spark, folder))
