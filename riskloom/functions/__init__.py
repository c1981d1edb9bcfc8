"""Column expressions shared by the operators (all JVM-side, codegen-friendly)."""

from riskloom.functions.ip import IPV4_TEXT_PATTERN, ipv4_is_valid, ipv4_to_int
from riskloom.functions.numeric import clip_lower, clip_range, nan_to_null, round_half_even
from riskloom.functions.time import (
    age_group,
    day_of_week,
    epoch_micros,
    hours_between,
    time_category,
)

__all__ = [
    "IPV4_TEXT_PATTERN",
    "ipv4_is_valid",
    "ipv4_to_int",
    "clip_lower",
    "clip_range",
    "nan_to_null",
    "round_half_even",
    "age_group",
    "day_of_week",
    "epoch_micros",
    "hours_between",
    "time_category",
]
