"""Cleaning of raw purchases and card payments.

Order matters and follows the batch job: fill missing categories, remove
repeated records, then clip.  Rows that differ only in NULL versus 'Unknown'
therefore merge, while rows with values -1 and -2 both survive as 0.

Repeated-record removal is a ``groupBy`` over every data column with
``min(row_id)``: the hash aggregate combines map-side, so a record replayed
millions of times collapses before the shuffle instead of landing in one task.
Grouping treats NULL as equal to NULL and NaN as equal to NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import clip_lower, clip_range, nan_to_null
from riskloom.schemas import CARD_DATA_COLUMNS, PURCHASE_DATA_COLUMNS

CRITICAL_COLUMNS = ("user_id", "purchase_value", "class")
CATEGORY_COLUMNS = ("source", "browser", "sex")
UNKNOWN = "Unknown"
MODEL_DROPPED_COLUMNS = ("signup_time", "purchase_time", "ip_address")


def nan_value_to_null(df: DataFrame, column: str = "purchase_value") -> DataFrame:
    """A NaN amount is a missing amount."""
    return df.withColumn(column, nan_to_null(column))


def drop_missing_critical(df: DataFrame, columns: Sequence[str] = CRITICAL_COLUMNS) -> DataFrame:
    """Keep rows whose critical columns are all present (NaN counts as missing)."""
    cond = None
    for c in columns:
        present = F.col(c).isNotNull()
        if dict(df.dtypes).get(c) in ("double", "float"):
            present = present & ~F.isnan(c)
        cond = present if cond is None else cond & present
    return df.where(cond)


def fill_unknown(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Missing categories become 'Unknown'; other text is kept exactly."""
    present = [c for c in columns if c in df.columns]
    return df.fillna(UNKNOWN, subset=present) if present else df


def dedup_rows(df: DataFrame, id_col: str = "row_id", data_columns: Sequence[str] | None = None) -> DataFrame:
    """Keep the lowest ``id_col`` of every group of rows equal in all data columns."""
    cols = list(data_columns) if data_columns is not None else [c for c in df.columns if c != id_col]
    out = df.groupBy(*cols).agg(F.min(id_col).alias(id_col))
    return out.select(id_col, *cols)


def clip_age(df: DataFrame, column: str = "age", lower: int = 0, upper: int = 120) -> DataFrame:
    return df.withColumn(column, clip_range(column, lower, upper).cast("int"))


def clip_amount(df: DataFrame, column: str = "purchase_value") -> DataFrame:
    return df.withColumn(column, clip_lower(column, 0.0))


def clean_transactions(df: DataFrame) -> DataFrame:
    """Strict cleaning: drop rows missing user, value or label, fill, dedup, clip."""
    cols = ["row_id"] + PURCHASE_DATA_COLUMNS
    return (
        df.select(*cols)
        .transform(nan_value_to_null)
        .transform(drop_missing_critical)
        .transform(fill_unknown)
        .transform(lambda d: dedup_rows(d, data_columns=PURCHASE_DATA_COLUMNS))
        .transform(clip_age)
        .transform(clip_amount)
        .select(*cols)
    )


def clean_transactions_lenient(df: DataFrame) -> DataFrame:
    """Lenient cleaning: as the strict path but no row is dropped for missing values."""
    cols = ["row_id"] + PURCHASE_DATA_COLUMNS
    return (
        df.select(*cols)
        .transform(nan_value_to_null)
        .transform(fill_unknown)
        .transform(lambda d: dedup_rows(d, data_columns=PURCHASE_DATA_COLUMNS))
        .transform(clip_age)
        .transform(clip_amount)
        .select(*cols)
    )


def clean_credit(df: DataFrame) -> DataFrame:
    """Card payments: drop repeated records, raise negative amounts to 0, keep NULLs."""
    cols = ["row_id"] + CARD_DATA_COLUMNS
    return (
        df.select(*cols)
        .transform(lambda d: dedup_rows(d, data_columns=CARD_DATA_COLUMNS))
        .transform(lambda d: clip_amount(d, "Amount"))
        .select(*cols)
    )


def project_model_columns(df: DataFrame, dropped: Sequence[str] = MODEL_DROPPED_COLUMNS) -> DataFrame:
    """Drop the raw time and address columns; the label stays beside the rest."""
    return df.drop(*[c for c in dropped if c in df.columns])


def filter_by_class(df: DataFrame, label_col: str, value: int = 1) -> DataFrame:
    return df.where(F.col(label_col) == value)
