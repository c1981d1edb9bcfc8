"""Per-user purchase order: position, gap to the previous purchase and the
sliding 24-hour count, without ever sorting one user's history in one task.

Semantics.  A user's rows are ordered by purchase time (missing times last),
then by ``row_id``.  For each row:

* ``seq`` is its 1-based position;
* the gap is the hours since the previous row, -1 for the first row and when
  this or the previous time is missing;
* the 24-hour count is the number of earlier rows (by position) whose time is
  strictly after this row's time minus 24 hours; a row without a time gets 0
  and counts for no other row.

Plan.  A single ``Window.partitionBy(user)`` would put a user's whole history
into one task, and one guest account can hold a large share of all rows.  The
rows are instead partitioned by (user, time bucket), with buckets of width
``window / buckets_per_window``:

* within a bucket, windows give the local position and the previous local time;
* rows of the bucket ``buckets_per_window`` earlier are copied in as *shadow*
  rows with their time shifted forward by the window; a running count of
  shadows tells how many of them are still inside this row's window;
* the buckets in between lie wholly inside the window, so their row counts come
  from a small per-(user, bucket) table: running counts give the position
  offset, the count of rows in the intermediate buckets and the last time of the
  previous non-empty bucket.

Rows without a time sort last, by id alone, so they are bucketed by id range
after every time bucket and the same offsets give their positions.

The largest unit of work is one (user, bucket) pair, and the per-bucket table
has one row per non-empty bucket, so a heavy user is spread over many tasks.
Row data is shuffled once (real rows plus one shadow copy of three columns); the
bucket table is joined back on the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.time import MICROS_PER_HOUR, epoch_micros

# Buckets of rows without a time start here, after every real time bucket.
_NO_TIME_BASE = 1 << 62
# Rows without a time are ordered by id alone, so they are cut into id ranges
# of this many ids (a power of two); the bucket table's offsets join the ranges.
NO_TIME_ID_BITS = 20


def user_sequence(
    df: DataFrame,
    user_col: str = "user_id",
    time_col: str = "purchase_time",
    id_col: str = "row_id",
    window_hours: int = 24,
    buckets_per_window: int = 96,
    seq_col: str | None = "seq",
    gap_col: str | None = "hours_since_prev_purchase",
    count_col: str | None = "transactions_24h",
) -> DataFrame:
    """Append position, gap and sliding-window count columns to ``df``.

    Pass ``None`` for an output name to leave that column out.  Rows with a
    NULL user are treated as one user here; callers override them as needed.
    """
    window = window_hours * MICROS_PER_HOUR
    if window % buckets_per_window:
        raise ValueError("the window must split into whole buckets")
    width = window // buckets_per_window
    m = buckets_per_window

    t = epoch_micros(time_col)
    if isinstance(df.schema[id_col].dataType, T.IntegralType):
        no_time_bucket = F.lit(_NO_TIME_BASE) + F.shiftright(F.col(id_col).cast("bigint"), NO_TIME_ID_BITS)
    else:
        no_time_bucket = F.lit(_NO_TIME_BASE)
    # Equality keys without NULLs, so the bucket table joins back on exactly the
    # partitioning the windows already produced.
    filler = F.lit("") if isinstance(df.schema[user_col].dataType, T.StringType) else F.lit(0)
    real = (
        df.withColumn("_uk", F.coalesce(F.col(user_col), filler.cast(df.schema[user_col].dataType)))
        .withColumn("_un", F.col(user_col).isNull())
        .withColumn("_t", t)
        .withColumn(
            "_b",
            F.when(F.col("_t").isNull(), no_time_bucket).otherwise(
                F.expr(f"(_t - pmod(_t, {width})) div {width}")
            ),
        )
        .withColumn("_shadow", F.lit(0))
    )
    shadow = real.where(F.col("_t").isNotNull()).select(
        "_uk",
        "_un",
        (F.col("_b") + F.lit(m)).alias("_b"),
        (F.col("_t") + F.lit(window)).alias("_t"),
        F.lit(1).alias("_shadow"),
        F.col(id_col),
    )
    both = real.unionByName(shadow, allowMissingColumns=True)

    # Shadows sort before real rows at the same time: a row exactly one window
    # older is not inside the window.
    ordered = Window.partitionBy("_uk", "_un", "_b").orderBy(
        F.col("_t").asc_nulls_last(), F.col("_shadow").desc(), F.col(id_col)
    )
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    is_real = F.col("_shadow") == 0
    local = (
        both.withColumn("_rn", F.sum(F.when(is_real, 1).otherwise(0)).over(upto))
        .withColumn("_sh_le", F.sum("_shadow").over(upto))
        .withColumn("_sh_all", F.sum("_shadow").over(whole))
        .withColumn("_prev_local", F.last(F.when(is_real, F.col("_t")), ignorenulls=True).over(before))
        .where(is_real)
    )

    buckets = real.groupBy("_uk", "_un", "_b").agg(
        F.count(F.lit(1)).alias("_cnt"), F.max("_t").alias("_last")
    )
    by_user = Window.partitionBy("_uk", "_un").orderBy("_b")
    buckets = (
        buckets.withColumn(
            "_offset",
            F.coalesce(F.sum("_cnt").over(by_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .withColumn("_prev_last", F.lag("_last").over(by_user))
        .withColumn(
            "_mid",
            F.coalesce(F.sum("_cnt").over(by_user.rangeBetween(-(m - 1), -1)), F.lit(0))
            if m > 1
            else F.lit(0),
        )
        .select("_uk", "_un", "_b", "_offset", "_prev_last", "_mid")
    )

    joined = local.join(buckets, on=["_uk", "_un", "_b"], how="inner")

    out_cols = list(df.columns)
    result = joined
    if seq_col:
        result = result.withColumn(seq_col, (F.col("_offset") + F.col("_rn")).cast("int"))
        out_cols.append(seq_col)
    if gap_col:
        prev = F.coalesce(F.col("_prev_local"), F.col("_prev_last"))
        gap = F.when(F.col("_t").isNull() | prev.isNull(), F.lit(-1.0)).otherwise(
            (F.col("_t") - prev) / F.lit(float(MICROS_PER_HOUR))
        )
        result = result.withColumn(gap_col, gap)
        out_cols.append(gap_col)
    if count_col:
        count = F.when(F.col("_t").isNull(), F.lit(0)).otherwise(
            F.col("_rn") - 1 + F.col("_mid") + F.col("_sh_all") - F.col("_sh_le")
        )
        result = result.withColumn(count_col, count.cast("bigint"))
        out_cols.append(count_col)
    return result.select(*out_cols)
