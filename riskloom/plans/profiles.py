"""Profile jobs over raw purchases and raw card payments, and the fraud-rate
reports by category and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import profile, rates, segments
from riskloom.plans.cleaning import clean_transactions
from riskloom.plans.features import FEATURES_BASE_SQL, FEATURES_EXTENDED_SQL, features_extended
from riskloom.plans.location import FRAUD_BY_COUNTRY_SQL, located_purchases
from riskloom.sources import tables

_PV = "(SELECT purchase_value AS v FROM purchases WHERE purchase_value IS NOT NULL AND NOT isnan(purchase_value))"

PURCHASE_VALUE_SUMMARY_SQL = f"""
SELECT count(v) AS n, avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_samp(v) AS std,
       quantile_cont(v, 0.95) AS p95 FROM {_PV} x
"""

AGE_SUMMARY_SQL = """
SELECT count(age) AS n, avg(age) AS mean, quantile_cont(age, 0.5) AS median,
       CAST(min(age) AS INTEGER) AS min, CAST(max(age) AS INTEGER) AS max
FROM purchases WHERE age IS NOT NULL
"""

SUMMARY_BY_CLASS_SQL = """
SELECT class, count(*) AS n,
  avg(CASE WHEN isnan(purchase_value) THEN NULL ELSE purchase_value END) AS value_mean,
  stddev_samp(CASE WHEN isnan(purchase_value) THEN NULL ELSE purchase_value END) AS value_std,
  avg(age) AS age_mean
FROM purchases WHERE class IS NOT NULL GROUP BY class
"""

CARD_AMOUNT_BY_CLASS_SQL = """
SELECT Class, count(*) AS n, avg(Amount) AS amount_mean, quantile_cont(Amount, 0.5) AS amount_median
FROM card_payments WHERE Class IS NOT NULL GROUP BY Class
"""


def _imbalance_sql(table: str, label: str) -> str:
    return f"""
SELECT rows, rows - fraud_count AS legitimate_count, fraud_count,
  fraud_count / rows AS fraud_rate,
  CASE WHEN fraud_count = 0 THEN NULL ELSE (rows - fraud_count) / fraud_count END AS imbalance_ratio
FROM (SELECT count(*) AS rows, CAST(coalesce(sum({label}), 0) AS BIGINT) AS fraud_count FROM {table}) a
"""


CLASS_IMBALANCE_SQL = _imbalance_sql("purchases", "class")
CARD_CLASS_IMBALANCE_SQL = _imbalance_sql("card_payments", "Class")

CLASS_DISTRIBUTION_SQL = """
SELECT table_name, label, count, count / sum(count) OVER (PARTITION BY table_name) AS share FROM (
  SELECT 'purchases' AS table_name, CAST(class AS INTEGER) AS label, count(*) AS count
  FROM purchases WHERE class IS NOT NULL GROUP BY class
  UNION ALL
  SELECT 'card_payments', CAST(Class AS INTEGER), count(*) FROM card_payments WHERE Class IS NOT NULL GROUP BY Class
) c
"""

CREDIT_TIME_SPAN_SQL = """
SELECT min(Time) AS min_time, max(Time) AS max_time, max(Time) / 3600.0 AS span_hours FROM card_payments
"""


def histogram_sql(table: str, series: list[tuple[str, int]], group: str | None, name_col: str | None) -> str:
    """Equal-width histogram in SQL: bin by comparing each value with every edge."""
    selects = []
    for column, k in series:
        g = f"{group}, " if group else ""
        gw = f" AND {group} IS NOT NULL" if group else ""
        selects.append(
            f"SELECT {g}'{column}' AS name, {k} AS k, CAST({column} AS DOUBLE) AS v FROM {table} "
            f"WHERE {column} IS NOT NULL AND NOT isnan(CAST({column} AS DOUBLE)){gw}"
        )
    vals = " UNION ALL ".join(selects)
    gkey = f"{group}, " if group else ""
    gjoin = f"v.{group} = b.{group} AND " if group else ""
    out_name = f"b.name AS {name_col}, " if name_col else ""
    out_group = f"b.{group}, " if group else ""
    return f"""
WITH v AS ({vals}),
s AS (SELECT {gkey} name, any_value(k) AS k, min(v) AS m, max(v) AS mx FROM v GROUP BY {gkey} name),
b AS (SELECT {gkey} name, k, CASE WHEN m = mx THEN m - 0.5 ELSE m END AS lo,
             CASE WHEN m = mx THEN mx + 0.5 ELSE mx END AS hi, i AS bin
      FROM s, generate_series(1, k) t(i)),
e AS (SELECT *, lo + ((bin - 1) * (hi - lo)) / k AS lower,
             CASE WHEN bin = k THEN hi ELSE lo + (bin * (hi - lo)) / k END AS upper FROM b)
SELECT {out_name}{out_group}CAST(b.bin AS INTEGER) AS bin, b.lower, b.upper,
  (SELECT count(*) FROM v WHERE {gjoin}v.name = b.name AND v.v >= b.lower
     AND (v.v < b.upper OR (b.bin = b.k AND v.v <= b.upper))) AS count
FROM e b
"""


HISTOGRAM_SQL = histogram_sql("purchases", [("purchase_value", 50), ("age", 30)], None, "column_name")
HISTOGRAM_BY_CLASS_SQL = histogram_sql("purchases", [("age", 30)], "class", None)
CARD_HISTOGRAM_BY_CLASS_SQL = histogram_sql("card_payments", [("Amount", 50), ("Time", 50)], "Class", "column_name")


def box_sql(table: str, column: str, group: str | None) -> str:
    g = f"{group}, " if group else ""
    gw = f" AND {group} IS NOT NULL" if group else ""
    gj = f"v.{group} = q.{group}" if group else "TRUE"
    gb = f"GROUP BY {group}" if group else ""
    return f"""
WITH v AS (SELECT {g}CAST({column} AS DOUBLE) AS v FROM {table}
           WHERE {column} IS NOT NULL AND NOT isnan(CAST({column} AS DOUBLE)){gw}),
q AS (SELECT {g}count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v {gb}),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT {"q." + group + ", " if group else ""}q.n, q.q1, q.median, q.q3,
  min(CASE WHEN v.v >= q.lf THEN v.v END) AS lower_whisker,
  max(CASE WHEN v.v <= q.uf THEN v.v END) AS upper_whisker,
  CAST(sum(CASE WHEN v.v < q.lf OR v.v > q.uf THEN 1 ELSE 0 END) AS BIGINT) AS outlier_count
FROM f q JOIN v ON {gj}
GROUP BY ALL
"""


BOX_STATS_SQL = f"""
SELECT 'all' AS scope, CAST(NULL AS INTEGER) AS class, * FROM ({box_sql('purchases', 'purchase_value', None)}) a
UNION ALL
SELECT 'class' AS scope, * FROM ({box_sql('purchases', 'purchase_value', 'class')}) b
"""

CARD_AMOUNT_BOX_STATS_SQL = box_sql("card_payments", "Amount", "Class")

_CORR_COLUMNS = ["purchase_value", "age", "class"]


def _corr_sql() -> str:
    parts = []
    for a in _CORR_COLUMNS:
        for b in _CORR_COLUMNS:
            va = f"CASE WHEN isnan(CAST({a} AS DOUBLE)) THEN NULL ELSE CAST({a} AS DOUBLE) END"
            vb = f"CASE WHEN isnan(CAST({b} AS DOUBLE)) THEN NULL ELSE CAST({b} AS DOUBLE) END"
            r = (
                f"CASE WHEN regr_sxx({vb}, {va}) > 0 AND regr_syy({vb}, {va}) > 0 THEN "
                f"greatest(-1.0, least(1.0, regr_sxy({vb}, {va}) / sqrt(regr_sxx({vb}, {va}) * regr_syy({vb}, {va})))) END"
            )
            parts.append(f"SELECT '{a}' AS column_a, '{b}' AS column_b, {r} AS r FROM purchases")
    return " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()

FRAUD_RATE_BY_CATEGORY_SQL = """
SELECT category_column, category_value,
  CAST(row_number() OVER (PARTITION BY category_column ORDER BY fraud_rate DESC NULLS LAST, category_value) AS INTEGER) AS rank,
  transaction_count, fraud_rate
FROM (
  SELECT 'source' AS category_column, source AS category_value, count(class) AS transaction_count,
         avg(class) AS fraud_rate FROM purchases WHERE source IS NOT NULL GROUP BY source
  UNION ALL
  SELECT 'browser', browser, count(class), avg(class) FROM purchases WHERE browser IS NOT NULL GROUP BY browser
) a
"""

FRAUD_RATE_BY_HOUR_SQL = """
SELECT CAST(hour(purchase_time) AS INTEGER) AS hour, count(class) AS transaction_count, avg(class) AS fraud_rate,
  (SELECT avg(class) FROM purchases) AS overall_rate
FROM purchases WHERE purchase_time IS NOT NULL GROUP BY hour(purchase_time)
"""

EXTREME_FRAUD_HOURS_SQL = f"""
WITH h AS ({FRAUD_RATE_BY_HOUR_SQL})
SELECT (SELECT hour FROM h WHERE fraud_rate IS NOT NULL ORDER BY fraud_rate DESC, hour LIMIT 1) AS highest_hour,
       (SELECT max(fraud_rate) FROM h) AS highest_rate,
       (SELECT hour FROM h WHERE fraud_rate IS NOT NULL ORDER BY fraud_rate, hour LIMIT 1) AS lowest_hour,
       (SELECT min(fraud_rate) FROM h) AS lowest_rate
"""

TOP_BY_FRAUD_RATE_SQL = f"""
SELECT 'country' AS dimension, rank, country AS value, transaction_count, fraud_rate
FROM ({FRAUD_BY_COUNTRY_SQL}) c WHERE rank <= 10
UNION ALL
SELECT 'browser', rank, category_value, transaction_count, fraud_rate
FROM ({FRAUD_RATE_BY_CATEGORY_SQL}) b WHERE category_column = 'browser' AND rank <= 10
"""

SAMPLING_RECOMMENDATION_SQL = f"""
SELECT 'SMOTE' AS method, r AS fraud_rate,
  CASE WHEN r < 0.01 THEN 0.2 WHEN r < 0.05 THEN 0.3 ELSE 0.5 END AS sampling_strategy,
  CASE WHEN r < 0.01 THEN 'Very severe imbalance - conservative SMOTE recommended'
       WHEN r < 0.05 THEN 'Moderate imbalance - standard SMOTE recommended'
       ELSE 'Mild imbalance - higher SMOTE ratio possible' END AS justification
FROM (SELECT CAST(coalesce(sum(class), 0) AS DOUBLE) / count(*) AS r FROM ({FEATURES_BASE_SQL}) f) x
"""


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return tables.purchases(spark, folder)


def class_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    return profile.class_imbalance(_raw(spark, folder), "class")


def card_class_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    return profile.class_imbalance(tables.card_payments(spark, folder), "Class")


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profile.class_distribution(_raw(spark, folder), "class", "purchases").unionByName(
        profile.class_distribution(tables.card_payments(spark, folder), "Class", "card_payments")
    )


def purchase_value_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profile.purchase_value_summary(_raw(spark, folder))


def age_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profile.age_summary(_raw(spark, folder))


def summary_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return profile.summary_by_class(_raw(spark, folder))


def card_amount_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return profile.amount_by_class(tables.card_payments(spark, folder))


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profile.histogram(_raw(spark, folder), [("purchase_value", 50), ("age", 30)])


def histogram_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return profile.histogram(_raw(spark, folder), [("age", 30)], group_col="class", name_col=None)


def card_histogram_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return profile.histogram(tables.card_payments(spark, folder), [("Amount", 50), ("Time", 50)], group_col="Class")


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profile.box_stats(_raw(spark, folder), "purchase_value", "class", with_all=True)


def card_amount_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profile.box_stats(tables.card_payments(spark, folder), "Amount", "Class")


def approx_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics per label from mergeable sketches, for very large inputs."""
    return profile.box_stats(_raw(spark, folder), "purchase_value", "class", approximate=True)


def approx_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Exact n and mean, sketched median and 95th percentile, per column."""
    raw = _raw(spark, folder)
    parts = []
    for column in ("purchase_value", "age"):
        values = profile.present(raw, column).select(F.col(column).cast("double").alias("_v"))
        stats = values.agg(
            F.lit(column).alias("column_name"),
            F.count(F.lit(1)).alias("n"),
            F.avg("_v").alias("mean"),
            F.percentile_approx("_v", [0.5, 0.95], 10_000).alias("_q"),
        )
        parts.append(stats.select("column_name", "n", "mean", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p95")))
    return parts[0].unionByName(parts[1])


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return profile.correlation_matrix(_raw(spark, folder), _CORR_COLUMNS)


def credit_time_span(spark: SparkSession, folder: str) -> DataFrame:
    return profile.time_span(tables.card_payments(spark, folder))


def fraud_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return rates.fraud_rate_by_category(_raw(spark, folder))


def fraud_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return rates.fraud_rate_by_hour(_raw(spark, folder))


def extreme_fraud_hours(spark: SparkSession, folder: str) -> DataFrame:
    return rates.extreme_fraud_hours(rates.fraud_rate_by_hour(_raw(spark, folder)))


def top_by_fraud_rate(spark: SparkSession, folder: str) -> DataFrame:
    return rates.top_by_fraud_rate(
        rates.fraud_by_country(located_purchases(spark, folder)),
        rates.fraud_rate_by_category(_raw(spark, folder), columns=("browser",)),
    )


def sampling_recommendation(spark: SparkSession, folder: str) -> DataFrame:
    """Recommended ratio for the engineered purchases; these are the cleaned ones, row for row."""
    return profile.sampling_recommendation(clean_transactions(spark, folder))


def _long(df: DataFrame, section: str, group_col: str | None, value_cols: list[str]) -> DataFrame:
    """Reshape a small report into (section, group, metric, value) rows."""
    group = F.col(group_col).cast("string") if group_col else F.lit(None).cast("string")
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in value_cols])
    )
    return df.select(F.lit(section).alias("section"), group.alias("group"), stacked.alias("_m")).select(
        "section", "group", "_m.metric", "_m.value"
    )


def purchase_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """The raw-purchase profile as one long table: balance, value and age
    statistics, class comparisons, box statistics, category and hourly rates,
    correlations and histogram counts."""
    parts = [
        _long(class_imbalance(spark, folder), "class_balance", None,
              ["rows", "legitimate_count", "fraud_count", "fraud_rate", "imbalance_ratio"]),
        _long(purchase_value_summary(spark, folder), "purchase_value", None, ["n", "mean", "median", "std", "p95"]),
        _long(age_summary(spark, folder), "age", None, ["n", "mean", "median", "min", "max"]),
        _long(summary_by_class(spark, folder), "by_class", "class", ["n", "value_mean", "value_std", "age_mean"]),
        _long(box_stats(spark, folder).withColumn("_g", F.concat_ws(":", "scope", F.col("class").cast("string"))),
              "purchase_value_box", "_g", ["n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outlier_count"]),
        _long(fraud_rate_by_category(spark, folder).withColumn("_g", F.concat_ws(":", "category_column", "category_value")),
              "rate_by_category", "_g", ["transaction_count", "fraud_rate"]),
        _long(fraud_rate_by_hour(spark, folder), "rate_by_hour", "hour", ["transaction_count", "fraud_rate", "overall_rate"]),
        _long(correlation_matrix(spark, folder).withColumn("_g", F.concat_ws(":", "column_a", "column_b")),
              "correlation", "_g", ["r"]),
        _long(histogram(spark, folder).withColumn("_g", F.concat_ws(":", "column_name", F.col("bin").cast("string"))),
              "histogram", "_g", ["lower", "upper", "count"]),
        _long(histogram_by_class(spark, folder).withColumn("_g", F.concat_ws(":", F.col("class").cast("string"), F.col("bin").cast("string"))),
              "age_histogram_by_class", "_g", ["lower", "upper", "count"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def card_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """The raw card-payment profile as one long table: balance, amount
    statistics by class, box statistics, time span and histograms by class."""
    parts = [
        _long(card_class_imbalance(spark, folder), "class_balance", None,
              ["rows", "legitimate_count", "fraud_count", "fraud_rate", "imbalance_ratio"]),
        _long(card_amount_by_class(spark, folder), "amount_by_class", "Class", ["n", "amount_mean", "amount_median"]),
        _long(card_amount_box_stats(spark, folder), "amount_box", "Class",
              ["n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outlier_count"]),
        _long(credit_time_span(spark, folder), "time_span", None, ["min_time", "max_time", "span_hours"]),
        _long(card_histogram_by_class(spark, folder).withColumn(
            "_g", F.concat_ws(":", "column_name", F.col("Class").cast("string"), F.col("bin").cast("string"))),
              "histogram_by_class", "_g", ["lower", "upper", "count"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SEGMENT_COLUMNS = ["source", "browser", "sex", "country", "time_category", "age_group"]
_SEGMENT_BITS = {c: 1 << (len(SEGMENT_COLUMNS) - 1 - i) for i, c in enumerate(SEGMENT_COLUMNS)}

RISKY_SEGMENTS_SQL = f"""
WITH cube AS (
  SELECT {", ".join(SEGMENT_COLUMNS)}, grouping({", ".join(SEGMENT_COLUMNS)}) AS free, count(*) AS n, avg(class) AS rate
  FROM ({FEATURES_EXTENDED_SQL}) f WHERE class IS NOT NULL GROUP BY CUBE ({", ".join(SEGMENT_COLUMNS)})
), s AS (
  SELECT * FROM cube WHERE n >= 100 AND {" AND ".join(f"(free & {bit} <> 0 OR {c} IS NOT NULL)" for c, bit in _SEGMENT_BITS.items())}
)
SELECT {", ".join(f"s.{c}" for c in SEGMENT_COLUMNS)}, s.n AS transaction_count, s.rate AS fraud_rate, max(b.rate) AS broader_fraud_rate
FROM s JOIN s b ON b.free & s.free = s.free AND bit_count(b.free) = bit_count(s.free) + 1
  AND {" AND ".join(f"(b.free & {bit} <> 0 OR b.{c} = s.{c})" for c, bit in _SEGMENT_BITS.items())}
GROUP BY ALL HAVING s.rate > max(b.rate)
"""


def risky_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Combinations of customer and purchase attributes whose fraud rate exceeds that of every broader group."""
    return segments.risky_segments(features_extended(spark, folder), SEGMENT_COLUMNS)
