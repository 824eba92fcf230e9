"""Time-of-day keys.

Bar times are ``HH:MM:SS`` text stamped at second 59 while spot bars are
stamped at second 00, so bars meet on the ``HH:MM`` minute key. Text order
equals time order for this fixed-width format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_key(hms) -> Column:
    """First five characters of ``HH:MM:SS``."""
    return F.substring(_col(hms), 1, 5)


def minute_of_day(hm) -> Column:
    """``HH:MM``, or a longer time that starts so, as minutes since midnight."""
    c = _col(hm)
    return F.substring(c, 1, 2).try_cast("int") * 60 + F.substring(c, 4, 2).try_cast("int")


def seconds_of_day(hms) -> Column:
    """``HH:MM:SS`` as an int, so time minima aggregate in a hash table."""
    c = _col(hms)
    return (F.substring(c, 1, 2).try_cast("int") * 3600
            + F.substring(c, 4, 2).try_cast("int") * 60
            + F.substring(c, 7, 2).try_cast("int"))


def format_seconds(s) -> Column:
    """Inverse of :func:`seconds_of_day`."""
    c = _col(s)
    return F.format_string("%02d:%02d:%02d", F.floor(c / 3600).cast("int"),
                           (F.floor(c / 60) % 60).cast("int"), (c % 60).cast("int"))
