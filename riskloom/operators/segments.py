"""Segments of rows whose fraud rate stands out from every broader group."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def risky_segments(rows: DataFrame, columns: Sequence[str], least_rows: int = 100, label_col: str = "class") -> DataFrame:
    """Combinations of conditions ``column = value`` with a higher fraud rate than with any one of them left out.

    One row per segment of at least ``least_rows`` labelled rows: ``columns`` with the conditions' values (NULL
    without a condition), ``transaction_count``, ``fraud_rate`` and ``broader_fraud_rate``, the
    highest rate among the segments with one condition less.  Without any condition a segment is all rows.
    A NULL value meets no condition.

    Rows are first counted per combination of values, so the cube over all sets of columns
    works on one row per combination.
    """
    columns = list(columns)
    bits = {c: 1 << (len(columns) - 1 - i) for i, c in enumerate(columns)}
    counts = rows.where(F.col(label_col).isNotNull()).groupBy(*columns).agg(F.count(F.lit(1)).alias("n"), F.sum(label_col).alias("frauds"))
    cube = counts.cube(*columns).agg(F.sum("n").alias("n"), F.sum("frauds").alias("frauds"), F.grouping_id().alias("free"))
    # A column's bit in ``free`` tells that it has no condition, as opposed to a missing value.
    complete = [(F.col("free").bitwiseAND(bit) != 0) | F.col(c).isNotNull() for c, bit in bits.items()]
    segments = cube.where(reduce(and_, complete, F.col("n") >= least_rows)).select(*columns, "free", "n", (F.col("frauds") / F.col("n")).alias("fraud_rate"))

    def without(column: str):
        kept = [F.when(F.lit(c != column), F.col(c)).alias(f"without_{c}") for c in columns]
        return F.when(F.col("free").bitwiseAND(bits[column]) == 0, F.struct(*kept, (F.col("free") + bits[column]).alias("without_free")))

    asked = segments.select("*", F.explode(F.array_compact(F.array(*map(without, columns)))).alias("_one_less")).select("*", "_one_less.*")
    broader = segments.select(*(F.col(c).alias(f"broader_{c}") for c in columns), F.col("free").alias("broader_free"), F.col("fraud_rate").alias("broader_rate"))
    same = [F.col(f"without_{c}").eqNullSafe(F.col(f"broader_{c}")) for c in (*columns, "free")]
    found = asked.join(broader, same).groupBy(*columns, "free", "n", "fraud_rate").agg(F.max("broader_rate").alias("broader_fraud_rate"))
    return found.where("fraud_rate > broader_fraud_rate").select(*columns, F.col("n").alias("transaction_count"), "fraud_rate", "broader_fraud_rate")
