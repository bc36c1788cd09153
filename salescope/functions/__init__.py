"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation; no Python runs per row.
"""

from salescope.functions.numbers import (is_unreadable_number, nan_to_null, number_or_null_text,
                                         read_number,
                                         round_half_even, safe_div, safe_pct, tier)
from salescope.functions.ordered import first_non_null, last_non_null
from salescope.functions.text_time import (duration_text_hours, is_duration_text,
                                           month_text, ntz_micros, parse_timestamp_text,
                                           weekday_name)

__all__ = [
    "duration_text_hours", "first_non_null", "is_duration_text", "is_unreadable_number",
    "last_non_null", "month_text", "nan_to_null", "number_or_null_text", "ntz_micros", "parse_timestamp_text", "read_number",
    "round_half_even", "safe_div", "safe_pct", "tier", "weekday_name",
]
