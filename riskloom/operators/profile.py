"""Exploratory profiles of raw purchases and card payments.

Every profile is an aggregate that returns a small DataFrame: class balance,
summary statistics, equal-width histograms, box-plot statistics and
correlations.  Profiles read raw rows (repeats and impossible values
included).  NaN is treated as missing wherever a statistic is taken.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import nan_to_null
from riskloom.operators.quantiles import approx_quantiles, exact_quantiles


def present(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is neither NULL nor NaN."""
    cond = F.col(column).isNotNull()
    if dict(df.dtypes)[column] in ("double", "float"):
        cond = cond & ~F.isnan(column)
    return df.where(cond)


def class_imbalance(df: DataFrame, label_col: str = "class") -> DataFrame:
    """Rows, legitimate and fraud counts, fraud rate and legitimate:fraud ratio.

    An unlabelled row counts as legitimate; the ratio is NULL without frauds.
    """
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(label_col), F.lit(0)).cast("bigint").alias("fraud_count"),
    )
    return agg.select(
        "rows",
        (F.col("rows") - F.col("fraud_count")).alias("legitimate_count"),
        "fraud_count",
        F.try_divide(F.col("fraud_count").cast("double"), F.col("rows")).alias("fraud_rate"),
        F.try_divide(
            (F.col("rows") - F.col("fraud_count")).cast("double"),
            F.when(F.col("fraud_count") != 0, F.col("fraud_count")),
        ).alias("imbalance_ratio"),
    )


def class_distribution(df: DataFrame, label_col: str, table_name: str) -> DataFrame:
    """Count and share of each non-NULL label value."""
    counts = df.where(F.col(label_col).isNotNull()).groupBy(F.col(label_col).alias("label")).agg(
        F.count(F.lit(1)).alias("count")
    )
    from pyspark.sql import Window

    total = F.sum("count").over(Window.partitionBy(F.lit(0)))
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.col("label").cast("int").alias("label"),
        "count",
        (F.col("count") / total).alias("share"),
    )


def numeric_summary(df: DataFrame, column: str, with_p95: bool = True) -> DataFrame:
    """n, mean, median, sample std, min, max and optionally the 95th percentile."""
    values = present(df, column).select(F.col(column).cast("double").alias("_v"))
    probs = [0.5] + ([0.95] if with_p95 else [])
    names = ["median"] + (["p95"] if with_p95 else [])
    q = exact_quantiles(
        values,
        "_v",
        probs,
        names=names,
        extra_aggs=[F.avg("_v"), F.stddev_samp("_v"), F.min("_v"), F.max("_v")],
    )
    return q.select("n", *names, F.col("_x0").alias("mean"), F.col("_x1").alias("std"),
                    F.col("_x2").alias("min"), F.col("_x3").alias("max"))


def purchase_value_summary(purchases: DataFrame) -> DataFrame:
    s = numeric_summary(purchases, "purchase_value")
    return s.select("n", "mean", "median", "std", "p95")


def age_summary(purchases: DataFrame) -> DataFrame:
    s = numeric_summary(purchases, "age", with_p95=False)
    return s.select("n", "mean", "median", F.col("min").cast("int").alias("min"), F.col("max").cast("int").alias("max"))


def summary_by_class(purchases: DataFrame, label_col: str = "class") -> DataFrame:
    """Per label: rows, value mean and sample std, age mean."""
    value = nan_to_null("purchase_value")
    return (
        purchases.where(F.col(label_col).isNotNull())
        .groupBy(label_col)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(value).alias("value_mean"),
            F.stddev_samp(value).alias("value_std"),
            F.avg("age").alias("age_mean"),
        )
    )


def amount_by_class(cards: DataFrame, label_col: str = "Class", column: str = "Amount") -> DataFrame:
    """Per label: rows, mean and median amount."""
    labelled = cards.where(F.col(label_col).isNotNull())
    counts = labelled.groupBy(label_col).agg(
        F.count(F.lit(1)).alias("n"), F.avg(nan_to_null(column)).alias("amount_mean")
    )
    med = exact_quantiles(present(labelled, column), column, [0.5], [label_col], names=["amount_median"])
    return counts.join(med.drop("n"), on=label_col, how="left").select(
        label_col, "n", "amount_mean", "amount_median"
    )


def histogram(
    df: DataFrame,
    series: Sequence[tuple[str, int]],
    group_col: str | None = None,
    name_col: str | None = "column_name",
) -> DataFrame:
    """Equal-width histograms, one per (column, group), each on its own range.

    Bin i (1..k) holds values in [edge i-1, edge i) with edges
    ``m + i*(M-m)/k``; the last bin also holds M; a constant series spans
    m-0.5..m+0.5; empty bins are listed with count 0.
    """
    parts = []
    for column, k in series:
        sel = [F.col(column).cast("double").alias("_v"), F.lit(column).alias("_name"), F.lit(k).alias("_k")]
        if group_col:
            sel.insert(0, F.col(group_col))
        rows = present(df, column).select(*sel)
        if group_col:
            rows = rows.where(F.col(group_col).isNotNull())
        parts.append(rows)
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    keys = ([group_col] if group_col else []) + ["_name"]
    bounds = values.groupBy(*keys).agg(
        F.first("_k").alias("_k"), F.min("_v").alias("_vmin"), F.max("_v").alias("_vmax")
    )
    bounds = bounds.select(
        *keys,
        "_k",
        F.when(F.col("_vmin") == F.col("_vmax"), F.col("_vmin") - 0.5).otherwise(F.col("_vmin")).alias("_lo"),
        F.when(F.col("_vmin") == F.col("_vmax"), F.col("_vmax") + 0.5).otherwise(F.col("_vmax")).alias("_hi"),
    )

    def edge(i):
        return F.col("_lo") + (i * (F.col("_hi") - F.col("_lo"))) / F.col("_k")

    # Bounds hold one row per series: broadcast them to the values.
    placed = values.join(F.broadcast(bounds.drop("_k")), on=keys, how="inner")
    guess = F.least(
        F.greatest(
            (F.floor((F.col("_v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * F.col("_k")) + 1).cast("int"),
            F.lit(1),
        ),
        F.col("_k"),
    )
    placed = placed.withColumn("_g", guess)
    fixed = (
        F.when((F.col("_g") > 1) & (F.col("_v") < edge(F.col("_g") - 1)), F.col("_g") - 1)
        .when((F.col("_g") < F.col("_k")) & (F.col("_v") >= edge(F.col("_g"))), F.col("_g") + 1)
        .otherwise(F.col("_g"))
    )
    counts = placed.withColumn("bin", fixed).groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select(*keys, "_k", "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("bin"))
    out = grid.join(counts, on=[*keys, "bin"], how="left").select(
        *([F.col("_name").alias(name_col)] if name_col else []),
        *([F.col(group_col)] if group_col else []),
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin") - 1).alias("lower"),
        F.when(F.col("bin") == F.col("_k"), F.col("_hi")).otherwise(edge(F.col("bin"))).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )
    return out


def box_stats(
    df: DataFrame,
    column: str,
    group_col: str | None = None,
    approximate: bool = False,
    with_all: bool = False,
) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier count.

    The quartiles of the (few) groups come to the driver and return as literal
    fences, so the whisker pass is one aggregate over the values.  ``with_all`` adds a row over
    all values, worked out in the same passes, and a column ``scope`` ('all' or 'class').
    """
    rows = present(df, column).select(
        *([F.col(group_col)] if group_col else []), F.col(column).cast("double").alias("_v")
    )
    groups = [group_col] if group_col else []
    if with_all:
        kind = rows.schema[group_col].dataType
        scopes = F.array(
            F.struct(F.lit("all").alias("scope"), F.lit(None).cast(kind).alias(group_col)),
            F.struct(F.lit("class").alias("scope"), F.col(group_col)),
        )
        groups = ["scope", group_col]
        rows = rows.select("_v", F.explode(scopes).alias("_s")).select("_s.*", "_v").where((F.col("scope") == "all") | F.col(group_col).isNotNull())
    elif group_col:
        rows = rows.where(F.col(group_col).isNotNull())
    quant = approx_quantiles if approximate else exact_quantiles
    quartiles = quant(rows, "_v", [0.25, 0.5, 0.75], groups, names=["q1", "median", "q3"]).collect()
    if with_all and not quartiles:  # no values at all: one row that says so
        return box_stats(df, column, approximate=approximate).select(F.lit("all").alias("scope"), F.lit(None).cast(kind).alias(group_col), "*")

    def group_is(r):
        return reduce(and_, (F.col(g).eqNullSafe(F.lit(r[g])) for g in groups), F.lit(True))

    def per_group(value):
        expr = None
        for r in quartiles:
            v = F.lit(value(r))
            expr = F.when(group_is(r), v) if expr is None else expr.when(group_is(r), v)
        return expr if expr is not None else F.lit(None)

    lower_fence = per_group(lambda r: r["q1"] - 1.5 * (r["q3"] - r["q1"]))
    upper_fence = per_group(lambda r: r["q3"] + 1.5 * (r["q3"] - r["q1"]))
    v = F.col("_v")
    grouped = rows.groupBy(*groups) if groups else rows.groupBy()
    out = grouped.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(v >= lower_fence, v)).alias("lower_whisker"),
        F.max(F.when(v <= upper_fence, v)).alias("upper_whisker"),
        F.sum(F.when((v < lower_fence) | (v > upper_fence), 1).otherwise(0)).cast("bigint").alias("outlier_count"),
    )
    return out.select(
        *groups,
        "n",
        per_group(lambda r: r["q1"]).cast("double").alias("q1"),
        per_group(lambda r: r["median"]).cast("double").alias("median"),
        per_group(lambda r: r["q3"]).cast("double").alias("q3"),
        "lower_whisker",
        "upper_whisker",
        "outlier_count",
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair over rows where both values are present."""
    clean = {c: nan_to_null(F.col(c).cast("double")) for c in columns}
    aggs = []
    pairs = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j < i:
                continue
            tag = f"{i}_{j}"
            aggs += [
                F.regr_sxy(clean[b], clean[a]).alias(f"sxy_{tag}"),
                F.regr_sxx(clean[b], clean[a]).alias(f"sxx_{tag}"),
                F.regr_syy(clean[b], clean[a]).alias(f"syy_{tag}"),
            ]
            pairs.append((i, j))
    stats = df.agg(*aggs)
    entries = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            lo, hi = (i, j) if i <= j else (j, i)
            tag = f"{lo}_{hi}"
            sxx, syy, sxy = F.col(f"sxx_{tag}"), F.col(f"syy_{tag}"), F.col(f"sxy_{tag}")
            defined = (sxx > 0) & (syy > 0)
            r = F.when(defined, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy))))
            if i == j:
                r = F.when(defined, F.lit(1.0))
            entries.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), r.alias("r")))
    return stats.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def time_span(cards: DataFrame, column: str = "Time") -> DataFrame:
    """First and last time and the span in hours as max / 3600."""
    return cards.agg(F.min(column).alias("min_time"), F.max(column).alias("max_time")).select(
        "min_time", "max_time", (F.col("max_time") / 3600.0).alias("span_hours")
    )


def sampling_recommendation(df: DataFrame, label_col: str = "class") -> DataFrame:
    """SMOTE ratio from the fraud rate: < 1% gives 0.2, < 5% gives 0.3, else 0.5."""
    rate = df.agg(
        F.try_divide(F.coalesce(F.sum(label_col), F.lit(0)).cast("double"), F.count(F.lit(1))).alias("fraud_rate")
    )
    r = F.col("fraud_rate")
    return rate.select(
        F.lit("SMOTE").alias("method"),
        "fraud_rate",
        F.when(r < 0.01, 0.2).when(r < 0.05, 0.3).otherwise(0.5).alias("sampling_strategy"),
        F.when(r < 0.01, "Very severe imbalance - conservative SMOTE recommended")
        .when(r < 0.05, "Moderate imbalance - standard SMOTE recommended")
        .otherwise("Mild imbalance - higher SMOTE ratio possible")
        .alias("justification"),
    )
