"""Implied volatility: prices at the solution match, and bars without one get NULL."""

import numpy as np

from legwise.operators.bars import clean_option_bars, clean_spot_bars
from legwise.operators.volatility import (
    SMILE_AT, implied_volatility, option_price, solve_volatility, volatility_smile,
)

from .builders import books, option_bars, spot_bars


def test_price_at_the_solution_matches():
    rng = np.random.default_rng(1)
    n = 500
    side, spot = rng.choice([-1.0, 1.0], n), rng.uniform(15_000, 50_000, n)
    strike, years = spot * rng.uniform(0.95, 1.05, n), rng.uniform(0.0001, 0.02, n)
    price = option_price(side, spot, strike, years, rng.uniform(0.05, 2, n))
    found = solve_volatility(side, spot, strike, years, price)
    assert np.nanmax(np.abs(option_price(side, spot, strike, years, found) - price)) < 1e-6
    assert np.isfinite(found).mean() > 0.9


def test_bars_without_a_solution_get_null(spark):
    bars = option_bars(spark, [("2024-01-02", "IDX100CE", "10:00:59", 9.0, c) for c in (3.0,)]
                       + [("2024-01-02", "IDX100PE", "10:00:59", 9.0, None), ("2024-01-02", "IDX50CE", "10:00:59", 60.0, 50.0),
                          ("2024-01-02", "IDX100CE", "10:01:59", 9.0, 3.0)])
    spot = spot_bars(spark, [("2024-01-02 10:00:00", 100.0)])
    rows = {(r.ticker, r.bar_time[3:5]): r for r in implied_volatility(
        clean_option_bars(bars, books(spark)), clean_spot_bars(spot), books(spark)).collect()}
    # 2 January 2024 is a Tuesday, the book's options expire on Wednesdays (2).
    assert abs(rows["IDX100CE", "00"].years * 365 - (1 + (15.5 - 10 - 59 / 3600) / 24)) < 1e-9
    assert rows["IDX100CE", "00"].iv > 0.01
    assert [rows[k].iv for k in (("IDX100PE", "00"), ("IDX50CE", "00"), ("IDX100CE", "01"))] == [None] * 3


def test_smile_equals_a_plain_fit(spark):
    rng = np.random.default_rng(2)
    spot, rows = 20_000.0, []
    for minute, strikes in [("10:00:59", range(19_500, 20_600, 100)), ("10:01:59", [19_700, 19_900, 20_100]),
                            ("10:02:59", [19_900, 20_100]), ("10:03:59", range(20_100, 20_600, 100))]:
        rows += [("CE" if k >= spot else "PE", k, minute, float(rng.uniform(0.1, 0.4))) for k in strikes]
        # In the money or without volatility: left out.
        rows += [("PE", 20_300, minute, 9.0), ("CE", 19_000, minute, 9.0), ("CE", 21_000, minute, None)]
    table = spark.createDataFrame([(1, "2024-01-02", *r, spot) for r in rows], "book_id long, trade_date string, "
                                  "option_type string, strike int, bar_time string, iv double, underlying_close double")
    for row in volatility_smile(table).collect():
        kept = [(np.log(k / spot), iv) for side, k, t, iv in rows
                if t == row.bar_time and iv and (side == "CE") == (k >= spot)]
        x, y = map(np.array, zip(*kept))
        assert row.contracts == len(x)
        for name, at in SMILE_AT.items():
            want = np.polyval(np.polyfit(x, y, 2), at) if len(x) > 2 and x.min() <= at <= x.max() else None
            assert row[name] == want or abs(row[name] - want) < 1e-9
