"""Column expressions shared by the metric plans.

All of them are Spark built-ins composed into ``Column`` objects, so they stay
inside whole-stage code generation; none is a Python UDF.
"""

from cohortlens.functions.numeric import ratio, round_half_away, sign_int
from cohortlens.functions.text import agent_day_key, digits_to_int, leading_chars, normalize_key, unit_letter
from cohortlens.functions.time import elapsed_seconds, iso_instant, shift_hours, utc_wall_clock, local_wall_clock
from cohortlens.functions.maps import call_id, map_value
from cohortlens.functions.nulls import label_or, present_flag

__all__ = [
    "ratio", "round_half_away", "sign_int",
    "agent_day_key", "digits_to_int", "leading_chars", "normalize_key", "unit_letter",
    "elapsed_seconds", "iso_instant", "shift_hours", "utc_wall_clock", "local_wall_clock",
    "call_id", "map_value", "label_or", "present_flag",
]
