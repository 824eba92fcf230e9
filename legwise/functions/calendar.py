"""Calendar helpers for trade dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first; index = weekday number (0 = Monday).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_no(d) -> Column:
    """0 = Monday ... 6 = Sunday."""
    return F.weekday(_col(d))


def weekday_name(d) -> Column:
    """Full English day name, weekends included."""
    return F.date_format(_col(d), "EEEE")


def is_wednesday(d) -> Column:
    """Weekly expiry day. The rule is fixed at Wednesday, not per book."""
    return F.weekday(_col(d)) == F.lit(2)
