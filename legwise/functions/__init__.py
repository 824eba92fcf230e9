"""Column-expression helpers shared by the operators (all JVM-side, no UDFs)."""

from legwise.functions.numeric import r2, r4, round_half_even, cents, from_cents, ratio
from legwise.functions.calendar import weekday_no, weekday_name, is_wednesday
from legwise.functions.timeofday import minute_key, seconds_of_day, format_seconds

__all__ = [
    "r2", "r4", "round_half_even", "cents", "from_cents", "ratio",
    "weekday_no", "weekday_name", "is_wednesday",
    "minute_key", "seconds_of_day", "format_seconds",
]
