"""Declared schemas of the input tables.

Spark never infers these types: every reader passes one of the schemas below,
so a changed upstream file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Data columns of a purchase record, in delivery order (row_id is added by us).
PURCHASE_DATA_COLUMNS = [
    "user_id",
    "signup_time",
    "purchase_time",
    "purchase_value",
    "device_id",
    "source",
    "browser",
    "sex",
    "age",
    "ip_address",
    "class",
]

PURCHASE_FIELDS = [
    T.StructField("user_id", T.LongType()),
    T.StructField("signup_time", T.TimestampNTZType()),
    T.StructField("purchase_time", T.TimestampNTZType()),
    T.StructField("purchase_value", T.DoubleType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("browser", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("class", T.IntegerType()),
]

PURCHASES = T.StructType([T.StructField("row_id", T.LongType())] + PURCHASE_FIELDS)

IP_RANGE_DATA_COLUMNS = ["lower_bound_ip_address", "upper_bound_ip_address", "country"]

IP_COUNTRY_RANGES = T.StructType(
    [
        T.StructField("range_id", T.LongType()),
        T.StructField("lower_bound_ip_address", T.StringType()),
        T.StructField("upper_bound_ip_address", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

# Card payment columns: elapsed seconds, 28 anonymised components, amount, label.
CARD_NUMERIC_COLUMNS = ["Time"] + [f"V{i}" for i in range(1, 29)] + ["Amount"]
CARD_DATA_COLUMNS = CARD_NUMERIC_COLUMNS + ["Class"]

CARD_FIELDS = [T.StructField(c, T.DoubleType()) for c in CARD_NUMERIC_COLUMNS] + [
    T.StructField("Class", T.IntegerType())
]

CARD_PAYMENTS = T.StructType([T.StructField("row_id", T.LongType())] + CARD_FIELDS)

EXPORT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "purchases": PURCHASES,
    "ip_country_ranges": IP_COUNTRY_RANGES,
    "card_payments": CARD_PAYMENTS,
    "export_lines": EXPORT_LINES,
}
