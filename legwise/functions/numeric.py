"""Rounding and safe arithmetic on double columns.

Money and ratios are doubles throughout, because decimal arithmetic would
change stop prices and rounded values. Rounding is half to even on the
scaled double (``rint(x * 10^n) / 10^n``), which is what NumPy's ``round``
does; Spark's ``round`` rounds half up and ``bround`` rounds the exact
decimal, and both disagree with it on many prices. ``+ 0.0`` turns a
negative zero into zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, places: int) -> Column:
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def r2(c) -> Column:
    return round_half_even(c, 2)


def r4(c) -> Column:
    return round_half_even(c, 4)


def cents(c) -> Column:
    """A two-decimal money value as exact whole cents (bigint).

    Summing cents instead of doubles makes totals independent of the order
    in which partitions are combined.
    """
    return F.rint(_col(c) * F.lit(100.0)).cast("bigint")


def from_cents(c) -> Column:
    return _col(c).cast("double") / F.lit(100.0)


def ratio(num, den) -> Column:
    """num / den, NULL when den is 0 or NULL (ANSI division would raise)."""
    return F.try_divide(_col(num), _col(den))
