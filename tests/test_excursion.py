"""Day positions are valued with one shuffle of the held legs' bars."""

import contextlib
import io
import re

from legwise.operators.excursion import intraday_extremes
from legwise.plans.ledger import build_ledger

from .builders import market, option_bars


def test_bars_are_dealt_by_position_only(spark):
    bars = [("2024-01-01", "IDX100CE", "09:20:59", 50.0, 50.0), ("2024-01-01", "IDX100CE", "10:00:59", 60.0, 60.0),
            ("2024-01-01", "IDX90PE", "09:20:59", 49.0, 49.0), ("2024-01-01", "IDX90PE", "11:00:59", 29.0, 29.0)]
    p = build_ledger(market(spark, option_bars(spark, bars)))
    result = intraday_extremes(p.values, p.paths)
    assert [tuple(r)[3:] for r in result.collect()] == [(-150.0, "10:00:59", 150.0, "11:00:59")]
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        result.explain()
    dealt_by = re.findall(r"hashpartitioning\(([^)]*)\)", plan.getvalue())
    assert dealt_by and not [keys for keys in dealt_by if "bar_time" in keys]
