"""Numeric helpers that keep NULL semantics explicit.

Spark's ``greatest(NULL, 0)`` is 0, while clipping must keep a missing value
missing, so clipping is written with ``when``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, NULL included, is unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def clip_lower(c: Column | str, lower) -> Column:
    """Raise values below ``lower`` to ``lower``; NULL stays NULL."""
    c = _col(c)
    return F.when(c < lower, F.lit(lower)).otherwise(c)


def clip_range(c: Column | str, lower, upper) -> Column:
    """Clamp into [lower, upper]; NULL stays NULL."""
    c = _col(c)
    return F.when(c < lower, F.lit(lower)).when(c > upper, F.lit(upper)).otherwise(c)


def round_half_even(c: Column | str, places: int = 4) -> Column:
    """Nearest multiple of 10**-places to the double, ties to even.

    Written as ``rint(x * 10**places) / 10**places``: the scaled double is
    rounded half to even, which is what a report rounded "to 4 places" on
    binary doubles gives.
    """
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def exact_mean(c: Column | str, scale: int = 10) -> Column:
    """Mean of a money column summed as a decimal, so the result does not
    depend on summation order; used where a mean is rounded for a report."""
    return F.avg(_col(c).try_cast(f"decimal(38,{scale})")).cast("double")
