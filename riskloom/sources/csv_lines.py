"""Typed rows from the text lines of delivered CSV exports.

Exports arrive as one row per text line (``file_name, line_no, line``).  The
first line of each file is its header.  Fields are split at commas outside
double quotes, a trailing carriage return is dropped, surrounding quotes are
removed and the missing-value tokens below become NULL.  Columns are matched
to the header by name, so files may order columns differently.  Types are
declared, never inferred: a non-missing field that does not convert fails the
job (ANSI casts), and times must match ``YYYY-MM-DD HH:MM:SS[.ffffff]``.

Everything is column expressions over the lines, plus one join with the
per-file header row (one row per file).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.schemas import CARD_NUMERIC_COLUMNS, IP_RANGE_DATA_COLUMNS, PURCHASE_DATA_COLUMNS, PURCHASE_FIELDS

# Field texts read as missing: empty, NA, N/A, NaN, nan, null.
MISSING_TOKENS = ["", "NA", "N/A", "NaN", "nan", "null"]

_SPLIT_OUTSIDE_QUOTES = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

PURCHASE_FILES = "fraud_data_%"
CARD_FILES = "creditcard_%"
RANGE_FILES = "ip_address_to_country_%"


def _fields(line: Column) -> Column:
    text = F.regexp_replace(line, "\r$", "")
    parts = F.split(text, _SPLIT_OUTSIDE_QUOTES, -1)
    return F.transform(parts, lambda p: F.regexp_replace(p, '^"(.*)"$', "$1"))


def _missing_to_null(c: Column) -> Column:
    return F.when(~c.isin(MISSING_TOKENS), c)


def split_lines(lines: DataFrame, file_pattern: str) -> DataFrame:
    """Data lines of matching files with their fields and their file's header.

    Line numbers start at 1 and the first line is the header, so header and
    data lines are told apart on the line itself; that keeps later checks
    that may fail the job from ever seeing a header line.
    """
    own = lines.where(F.col("file_name").like(file_pattern)).withColumn("_fields", _fields(F.col("line")))
    headers = own.where(F.col("line_no") == 1).select("file_name", F.col("_fields").alias("_header"))
    # One header row per delivered file.
    return own.where(F.col("line_no") > 1).join(F.broadcast(headers), on="file_name", how="inner")


def field(name: str, short_lines: bool = False) -> Column:
    """The field under header ``name`` (missing tokens as NULL).

    A line too short to have it fails the job, or gives NULL with ``short_lines``.
    """
    pos = F.array_position(F.col("_header"), name).cast("int")
    raw = F.when(pos > 0, (F.try_element_at if short_lines else F.element_at)(F.col("_fields"), pos))
    return _missing_to_null(raw)


def strict_timestamp(c: Column, name: str) -> Column:
    """Parse a zone-less time; any non-missing text in another form fails the job."""
    return F.when(c.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        c.rlike(TIME_PATTERN), strict_cast(c, "timestamp_ntz", name)
    ).otherwise(F.raise_error(F.concat(F.lit(f"invalid {name}: "), c)).cast("timestamp_ntz"))


def strict_cast(c: Column, to: str, name: str) -> Column:
    """Cast a non-missing field, failing the job when it does not convert.

    The check does not depend on the session's ANSI setting.
    """
    converted = c.try_cast(to)
    return F.when(c.isNotNull() & converted.isNull(), F.raise_error(F.concat(F.lit(f"invalid {name}: "), c)).cast(to)).otherwise(converted)


def purchase_rows(lines: DataFrame) -> DataFrame:
    """Typed purchase rows from ``fraud_data_*.csv`` lines."""
    data = split_lines(lines, PURCHASE_FILES)
    return data.select(
        "file_name",
        "line_no",
        "line_id",
        strict_cast(field("user_id"), "bigint", "user_id").alias("user_id"),
        strict_timestamp(field("signup_time"), "signup_time").alias("signup_time"),
        strict_timestamp(field("purchase_time"), "purchase_time").alias("purchase_time"),
        strict_cast(field("purchase_value"), "double", "purchase_value").alias("purchase_value"),
        field("device_id").alias("device_id"),
        field("source").alias("source"),
        field("browser").alias("browser"),
        field("sex").alias("sex"),
        strict_cast(strict_cast(field("age"), "double", "age"), "int", "age").alias("age"),
        field("ip_address").alias("ip_address"),
        strict_cast(field("class"), "int", "class").alias("class"),
    )


def checked_purchase_rows(lines: DataFrame) -> DataFrame:
    """Purchase rows of all lines, with the reason in ``problem`` where a line cannot be read.

    Such a line has another number of fields than its header, or a field that
    does not convert; fields that do not convert are NULL.
    """
    data = split_lines(lines, PURCHASE_FILES)
    typed, wrong = [], []
    for column in PURCHASE_FIELDS:
        text, kind = field(column.name, short_lines=True), column.dataType.simpleString()
        if kind == "timestamp_ntz":
            value = F.when(text.rlike(TIME_PATTERN), text.try_cast(kind))
        else:
            value = text.try_cast("double").try_cast(kind) if column.name == "age" else text.try_cast(kind)
        typed.append(value.alias(column.name))
        wrong.append(F.when(text.isNotNull() & value.isNull(), F.lit(f"invalid {column.name}")))
    counted = F.when(F.size("_fields") != F.size("_header"), F.format_string("%d fields instead of %d", F.size("_fields"), F.size("_header")))
    return data.select("line_id", "file_name", "line_no", "line", *typed, F.coalesce(counted, *wrong).alias("problem"))


def purchase_timestamps(lines: DataFrame) -> DataFrame:
    """Signup and purchase times of purchase lines: fields 2 and 3 by position."""
    data = split_lines(lines, PURCHASE_FILES)
    second = _missing_to_null(F.element_at("_fields", 2))
    third = _missing_to_null(F.element_at("_fields", 3))
    return data.select(
        "line_id",
        strict_timestamp(second, "signup_time").alias("signup_time"),
        strict_timestamp(third, "purchase_time").alias("purchase_time"),
    )


def card_rows(lines: DataFrame) -> DataFrame:
    """Typed card payment rows from ``creditcard_*.csv`` lines."""
    data = split_lines(lines, CARD_FILES)
    return data.select(
        "file_name",
        "line_no",
        *[strict_cast(field(c), "double", c).alias(c) for c in CARD_NUMERIC_COLUMNS],
        strict_cast(field("Class"), "int", "Class").alias("Class"),
    )


def range_rows(lines: DataFrame) -> DataFrame:
    """Range rows from ``ip_address_to_country_*.csv`` lines, bounds kept as text.

    ``range_id`` numbers data lines across all files in (file_name, line_no)
    order, from 1: per-file line counts (one row per file) give each file's
    offset, and lines are numbered within their file.
    """
    data = split_lines(lines, RANGE_FILES)
    per_file = data.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"))
    per_file = per_file.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    )
    numbered = data.withColumn("_rn", F.row_number().over(Window.partitionBy("file_name").orderBy("line_no")))
    numbered = numbered.join(F.broadcast(per_file.select("file_name", "_offset")), on="file_name")
    return numbered.select(
        "file_name",
        "line_no",
        (F.col("_offset") + F.col("_rn")).cast("bigint").alias("range_id"),
        *[field(c).alias(c) for c in IP_RANGE_DATA_COLUMNS],
    )


def purchases_from_lines(lines: DataFrame) -> DataFrame:
    """Delivered purchase lines as a purchases table keyed by ``line_id``."""
    rows = purchase_rows(lines)
    return rows.select(F.col("line_id").alias("row_id"), *PURCHASE_DATA_COLUMNS)
