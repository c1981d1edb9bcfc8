"""Time arithmetic on zone-less timestamps and the calendar-derived features.

Times are ``timestamp_ntz``: read as written, never shifted by a session time
zone.  Differences are exact to the microsecond via ``timestamp_diff``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), _col(c))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end``; negative when end is earlier."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(float(MICROS_PER_HOUR))


def day_of_week(c: Column | str) -> Column:
    """0 for Monday through 6 for Sunday."""
    return F.weekday(_col(c))


def time_category(hour: Column | str) -> Column:
    """Part of day of an hour 0-23; a missing hour counts as evening."""
    h = _col(hour)
    return (
        F.when(h < 6, "night")
        .when(h < 12, "morning")
        .when(h < 18, "afternoon")
        .otherwise("evening")
    )


# Right-closed age bands and their labels: (0,18] (18,25] (25,35] (35,50] (50,65] (65,120].
AGE_BAND_EDGES = [0, 18, 25, 35, 50, 65, 120]
AGE_BAND_LABELS = ["<18", "18-25", "26-35", "36-50", "51-65", "65+"]


def age_group(age: Column | str) -> Column:
    """Age band label; 0, negative, above 120 or missing gives NULL."""
    a = _col(age)
    expr = None
    for lo, hi, label in zip(AGE_BAND_EDGES[:-1], AGE_BAND_EDGES[1:], AGE_BAND_LABELS):
        cond = (a > lo) & (a <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr
