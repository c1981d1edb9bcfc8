"""Exact and approximate quantiles per group, without one-task sorts.

Exact quantiles interpolate linearly between the two order statistics around
position ``q * (n - 1)`` (0-based).  Spark's ``percentile`` is exact but keeps
every distinct value of a group in one aggregation buffer, and a window sort
puts a whole group in one task.  Instead:

1. one aggregate per group gives ``n`` and a mergeable ``percentile_approx``
   sketch evaluated just below and just above each target probability, which
   brackets the target ranks;
2. one aggregate counts, per group and target, the values below the bracket;
3. only the values inside a bracket (a few per ten thousand at the default
   accuracy) are ranked: equal values are counted first, and running totals of
   the counts, offset by step 2, give their ranks.  However many rows tie, the
   ranking sees each distinct value once.

The per-group statistics are a handful of numbers (groups are few: label
values), so they come to the driver and the result is built from them.  A
bracket can miss its target only in a group with fewer rows than the sketch's
accuracy; that target is redone with the whole group as its bracket, so the
result is always exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_ACCURACY = 200_000


def _match(groups: list[str], key: tuple) -> Column:
    cond = F.lit(True)
    for g, v in zip(groups, key):
        cond = cond & F.col(g).eqNullSafe(F.lit(v))
    return cond


def _case(pairs: list[tuple[Column, object]], default=None) -> Column:
    expr = None
    for cond, value in pairs:
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr if expr is not None else F.lit(default)


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
    names: Sequence[str] | None = None,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """One row per group: group columns, ``n``, one column per probability and
    any ``extra_aggs`` (aggregates over the same values).

    ``df`` must hold only the values to rank (no NULL or NaN values).  Without
    groups, an empty ``df`` gives one row with ``n`` 0 and NULL quantiles.
    """
    groups = list(group_cols)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    margin = 3.0 / accuracy
    lows = [max(p - margin, 0.0) for p in probs]
    highs = [min(p + margin, 1.0) for p in probs]
    values = df.select(*groups, F.col(value_col).cast("double").alias("_v"))
    grouped = values.groupBy(*groups) if groups else values.groupBy()
    extra_names = [f"_x{i}" for i in range(len(extra_aggs))]
    sketched = grouped.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.percentile_approx("_v", lows + highs, accuracy).alias("_probe"),
        *[a.alias(n) for a, n in zip(extra_aggs, extra_names)],
    )
    sketch = sketched.collect()

    targets = []
    for s in sketch:
        if not s["n"]:
            continue
        key = tuple(s[g] for g in groups)
        for i, p in enumerate(probs):
            lo = s["_min"] if lows[i] <= 0.0 else s["_probe"][i]
            hi = s["_max"] if highs[i] >= 1.0 else s["_probe"][len(probs) + i]
            pos = p * (s["n"] - 1)
            targets.append(dict(key=key, qi=i, lo=lo, hi=hi, pos=pos, k0=math.floor(pos), k1=math.ceil(pos),
                                vmin=s["_min"], vmax=s["_max"]))
    found = _select_ranks(values, groups, targets)
    missed = [t for t in targets if found.get((t["key"], t["qi"])) is None]
    if missed:
        for t in missed:
            t["lo"], t["hi"] = t["vmin"], t["vmax"]
        found.update(_select_ranks(values, groups, missed))

    kinds = sketched.schema
    schema = T.StructType(
        [kinds[g] for g in groups] + [kinds["n"]] + [T.StructField(name, T.DoubleType()) for name in names] + [kinds[x] for x in extra_names]
    )
    rows = []
    for s in sketch:
        key = tuple(s[g] for g in groups)
        rows.append((*key, s["n"], *[found.get((key, i)) for i in range(len(names))], *[s[x] for x in extra_names]))
    return df.sparkSession.createDataFrame(rows, schema)


def _select_ranks(values: DataFrame, groups: list[str], targets: list[dict]) -> dict:
    """Interpolated quantile of each target, or None where its bracket missed."""
    if not targets:
        return {}
    ids = list(range(len(targets)))
    in_bracket = [
        F.when(_match(groups, t["key"]) & (F.col("_v") >= F.lit(t["lo"])) & (F.col("_v") <= F.lit(t["hi"])), F.lit(j))
        for j, t in zip(ids, targets)
    ]
    below = values.agg(
        *[F.sum(F.when(_match(groups, t["key"]) & (F.col("_v") < F.lit(t["lo"])), 1).otherwise(0)).alias(f"b{j}")
          for j, t in zip(ids, targets)]
    ).collect()[0]
    offsets = {j: (below[f"b{j}"] or 0) for j in ids}
    inside = values.select("_v", F.explode(F.array(*in_bracket)).alias("_t")).where(F.col("_t").isNotNull())
    counted = inside.groupBy("_t", "_v").agg(F.count(F.lit(1)).alias("_n"))
    offset = _case([(F.col("_t") == j, offsets[j]) for j in ids], 0)
    ranked = counted.withColumn("_end", F.sum("_n").over(Window.partitionBy("_t").orderBy("_v")) + offset)
    picks = []
    for name in ("k0", "k1"):
        rank = _case([(F.col("_t") == j, t[name]) for j, t in zip(ids, targets)])
        holds = (rank >= F.col("_end") - F.col("_n")) & (rank < F.col("_end"))
        picks.append(F.max(F.when(holds, F.col("_v"))).alias(name))
    picked = ranked.groupBy("_t").agg(*picks).collect()
    out: dict = {(t["key"], t["qi"]): None for t in targets}
    for r in picked:
        t = targets[r["_t"]]
        if r["k0"] is not None and r["k1"] is not None:
            out[(t["key"], t["qi"])] = r["k0"] + (t["pos"] - t["k0"]) * (r["k1"] - r["k0"])
    return out


def approx_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    accuracy: int = 10_000,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """One mergeable sketch per group; each value is within 1/accuracy in rank."""
    groups = list(group_cols)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    grouped = df.groupBy(*groups) if groups else df.groupBy()
    out = grouped.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value_col).cast("double"), list(probs), accuracy).alias("_qs"),
    )
    return out.select(*groups, "n", *[F.col("_qs")[i].alias(name) for i, name in enumerate(names)])
