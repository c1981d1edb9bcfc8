"""IP-to-country location: a first-match range join.

Semantics: both bounds are inclusive, the usable range with the lowest
``range_id`` containing the address wins, an invalid or unmatched address gets
'Unknown', and a winning range with no country gives NULL.  Every input row is
kept exactly once even where ranges overlap.

Spark has no range join, and a plain ``BETWEEN`` join plans as a nested loop
and duplicates rows under overlaps.  Instead the range table (a dimension that
does not grow with the purchases) is flattened once into *disjoint segments*:

1. each usable range is clipped into the fixed-width address buckets it spans
   (``ip >> bucket_bits``);
2. inside a bucket, every range start and every ``end + 1`` is a cut point;
   between two cuts the covering ranges are constant, and the piece goes to
   the lowest ``range_id`` covering it;
3. the pieces are disjoint, so the purchase side does an equi-join on the
   bucket with a ``BETWEEN`` residual and matches at most one segment.

The segment table is broadcast only after its row count is checked against a
limit; above it the join falls back to a shuffle join on the bucket, where
adaptive execution splits skewed buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.ip import ipv4_to_int

UNKNOWN_COUNTRY = "Unknown"
DEFAULT_BUCKET_BITS = 16
DEFAULT_BROADCAST_ROW_LIMIT = 4_000_000


def ip_ranges_prepare(ranges: DataFrame) -> DataFrame:
    """Integer bounds of every range whose two bounds are valid addresses.

    Inverted ranges (lower > upper) are kept here; they never match.
    """
    return (
        ranges.select(
            "range_id",
            ipv4_to_int("lower_bound_ip_address").alias("lower_ip"),
            ipv4_to_int("upper_bound_ip_address").alias("upper_ip"),
            "country",
        )
        .where(F.col("lower_ip").isNotNull() & F.col("upper_ip").isNotNull())
    )


def first_match_segments(prepared: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Disjoint address segments, each labelled with the first range covering it.

    Output: ``bucket, seg_lo, seg_hi, range_id, country``.
    """
    width = 1 << bucket_bits
    # Passed through a generator, the bounds are worked out once per range and not in every expression that uses them.
    columns = ["lower_ip", "upper_ip", "range_id", "country"]
    prepared = prepared.select(F.inline(F.array(F.struct(*columns))))
    usable = prepared.where(F.col("lower_ip") <= F.col("upper_ip"))
    clipped = (
        usable.withColumn(
            "bucket",
            F.explode(
                F.sequence(
                    F.shiftright("lower_ip", bucket_bits), F.shiftright("upper_ip", bucket_bits)
                )
            ),
        )
        .withColumn("b_lo", F.col("bucket") * F.lit(width))
        .withColumn("b_hi", F.col("b_lo") + F.lit(width - 1))
        .select(
            "bucket",
            "range_id",
            "country",
            F.greatest("lower_ip", "b_lo").alias("lo"),
            F.least("upper_ip", "b_hi").alias("hi"),
            "b_hi",
        )
    )
    cuts = (
        clipped.select("bucket", F.col("lo").alias("start"), "b_hi")
        .unionByName(
            clipped.where(F.col("hi") < F.col("b_hi")).select(
                "bucket", (F.col("hi") + 1).alias("start"), "b_hi"
            )
        )
        .distinct()
    )
    in_bucket = Window.partitionBy("bucket").orderBy("start")
    pieces = cuts.withColumn(
        "end", F.coalesce(F.lead("start").over(in_bucket) - 1, F.col("b_hi"))
    ).select("bucket", "start", "end")
    covering = pieces.join(
        clipped.select("bucket", "range_id", "country", "lo", "hi"),
        on=[
            pieces["bucket"] == clipped["bucket"],
            clipped["lo"] <= pieces["start"],
            clipped["hi"] >= pieces["start"],
        ],
        how="inner",
    ).select(pieces["bucket"], "start", "end", "range_id", "country")
    return covering.groupBy("bucket", "start", "end").agg(
        F.min("range_id").alias("range_id"),
        F.min_by("country", "range_id").alias("country"),
    ).select(
        "bucket",
        F.col("start").alias("seg_lo"),
        F.col("end").alias("seg_hi"),
        "range_id",
        "country",
    )


def ip_country_join(
    df: DataFrame,
    ranges: DataFrame,
    ip_col: str = "ip_address",
    country_col: str = "country",
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    broadcast_row_limit: int = DEFAULT_BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Append ``country`` to every row of ``df`` from the raw range table."""
    segments = first_match_segments(ip_ranges_prepare(ranges), bucket_bits).cache()
    return locate_with_segments(df, segments, ip_col, country_col, bucket_bits, broadcast_row_limit)


def locate_with_segments(
    df: DataFrame,
    segments: DataFrame,
    ip_col: str = "ip_address",
    country_col: str = "country",
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    broadcast_row_limit: int | None = DEFAULT_BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join prepared segments to ``df``; ``broadcast_row_limit=None`` skips the size check.

    Skipping the check is for streaming plans, where the segment table was
    already measured when it was built.
    """
    seg = segments.select(
        F.col("bucket").alias("_seg_bucket"),
        F.col("seg_lo").alias("_seg_lo"),
        F.col("seg_hi").alias("_seg_hi"),
        F.col("range_id").alias("_seg_range"),
        F.col("country").alias("_seg_country"),
    )
    if broadcast_row_limit is None or segments.count() <= broadcast_row_limit:
        seg = F.broadcast(seg)
    cols = df.columns
    located = (
        df.withColumn("_ip", ipv4_to_int(ip_col))
        .withColumn("_bucket", F.shiftright("_ip", bucket_bits))
        .join(
            seg,
            on=[
                F.col("_bucket") == F.col("_seg_bucket"),
                F.col("_ip").between(F.col("_seg_lo"), F.col("_seg_hi")),
            ],
            how="left",
        )
    )
    country = F.when(F.col("_seg_range").isNull(), F.lit(UNKNOWN_COUNTRY)).otherwise(
        F.col("_seg_country")
    )
    return located.select(*[F.col(c) for c in cols if c != country_col], country.alias(country_col))


def geolocation_coverage(located: DataFrame, ip_col: str = "ip_address", country_col: str = "country") -> DataFrame:
    """Rows, rows with a parseable address, and distinct non-NULL countries."""
    return located.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(ipv4_to_int(ip_col)).alias("valid_addresses"),
        F.count_distinct(country_col).alias("distinct_countries"),
    )


def ip_normalize(df: DataFrame, ip_col: str = "ip_address", id_col: str = "row_id") -> DataFrame:
    return df.select(id_col, ipv4_to_int(ip_col).alias("ip_int"))
