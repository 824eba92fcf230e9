"""Edge cases of the backtest rules, each on a few hand-built rows."""

import pytest

from legwise.operators import attribution, equity, risk
from legwise.operators.bars import clean_option_bars, clean_spot_bars, quarantine_option_bars
from legwise.operators.benchmark import benchmark_nav
from legwise.plans import performance, sweep
from legwise.plans.ledger import build_ledger

from tests import builders as b

E, X = "09:20:59", "15:20:59"


def ledger_of(spark, bars, spot=None, scen=None):
    return build_ledger(b.market(spark, b.option_bars(spark, bars), spot, scen)).ledger


def test_nearest_premium_ties_take_higher_call_and_lower_put_strike(spark):
    bars = [("2024-01-02", "IDX100CE", E, 49.0, 49.0), ("2024-01-02", "IDX200CE", E, 51.0, 51.0),
            ("2024-01-02", "IDX100PE", E, 49.0, 49.0), ("2024-01-02", "IDX200PE", E, 51.0, 51.0)]
    got = {r["option_type"]: r["strike"] for r in ledger_of(spark, bars).collect()}
    assert got == {"CE": 200, "PE": 100}


def test_null_close_ranks_after_a_priced_contract(spark):
    bars = [("2024-01-02", "IDX100CE", E, 1.0, None), ("2024-01-02", "IDX900CE", E, 500.0, 500.0)]
    assert ledger_of(spark, bars).first()["strike"] == 900


def test_latest_delivered_copy_of_a_bar_wins(spark):
    bars = [("2024-01-02", "IDX100CE", E, 50.0, 50.0, "CE", 5),
            ("2024-01-02", "IDX100CE", X, 10.0, 10.0, "CE", 9),
            ("2024-01-02", "IDX100CE", X, 20.0, 20.0, "CE", 3)]
    leg = ledger_of(spark, bars).first()
    assert leg["exit_price"] == 10.0


def test_stop_compares_the_unrounded_product(spark):
    bars = [("2024-01-02", "IDX100CE", E, 50.0, 50.0), ("2024-01-02", "IDX100CE", "10:00:59", 75.0, 60.0),
            ("2024-01-02", "IDX100PE", E, 49.2, 49.2), ("2024-01-02", "IDX100PE", "10:00:59", 73.8, 60.0)]
    got = {r["option_type"]: r["exit_reason"] for r in ledger_of(spark, bars).collect()}
    assert got == {"CE": "Stop Loss", "PE": None}


def test_entry_bar_cannot_stop_exit_bar_stop_wins_and_gaps_fill_at_stop(spark):
    bars = [
        # breach on the entry bar only: scheduled exit
        ("2024-01-02", "IDX100CE", E, 90.0, 50.0), ("2024-01-02", "IDX100CE", X, 51.0, 40.0),
        # breach on the exit bar: stop wins over the scheduled exit
        ("2024-01-02", "IDX100PE", E, 50.0, 50.0), ("2024-01-02", "IDX100PE", X, 80.0, 79.0),
        # gap through the stop on the next day: filled at the stop price
        ("2024-01-03", "IDX100CE", E, 50.0, 50.0), ("2024-01-03", "IDX100CE", "11:00:59", 200.0, 190.0),
    ]
    got = {(r["trade_date"].isoformat(), r["option_type"]): (r["exit_reason"], r["exit_price"], r["exit_time"])
           for r in ledger_of(spark, bars).collect()}
    assert got[("2024-01-02", "CE")] == ("Scheduled Exit", 40.0, X)
    assert got[("2024-01-02", "PE")] == ("Stop Loss", 75.0, X)
    assert got[("2024-01-03", "CE")] == ("Stop Loss", 75.0, "11:00:59")


def test_open_leg_is_kept_with_null_pnl_and_ends_a_loss_streak(spark):
    bars = [
        ("2024-01-02", "IDX100CE", E, 50.0, 50.0), ("2024-01-02", "IDX100CE", X, 60.0, 60.0),   # loss
        ("2024-01-03", "IDX100CE", E, 50.0, 50.0),                                              # open
        ("2024-01-04", "IDX100CE", E, 50.0, 50.0), ("2024-01-04", "IDX100CE", X, 60.0, 60.0),   # loss
    ]
    scen = b.scenarios(spark, b.scenario(1, costs=True))
    t = b.market(spark, b.option_bars(spark, bars), scen=scen)
    ledger = build_ledger(t).ledger
    open_leg = ledger.where("trade_date = '2024-01-03'").first()
    assert open_leg["exit_reason"] is None and open_leg["net_pnl"] is None and open_leg["brokerage"] == 20.0
    assert open_leg["cumulative_pnl"] is None
    a = performance.analyse(ledger, t.scenarios)
    assert performance.max_loss_streak(a).first()["max_loss_streak"] == 1
    stats = risk.trade_stats(a.legs).first()
    assert stats["win_rate_pct"] == 0.0 and stats["stop_hit_pct"] == 0.0


def test_loss_streak_orders_calls_before_puts(spark):
    bars = [
        ("2024-01-02", "IDX100CE", E, 50.0, 50.0), ("2024-01-02", "IDX100CE", X, 40.0, 40.0),   # win
        ("2024-01-02", "IDX100PE", E, 50.0, 50.0), ("2024-01-02", "IDX100PE", X, 60.0, 60.0),   # loss
        ("2024-01-03", "IDX100CE", E, 50.0, 50.0), ("2024-01-03", "IDX100CE", X, 60.0, 60.0),   # loss
        ("2024-01-03", "IDX100PE", E, 50.0, 50.0), ("2024-01-03", "IDX100PE", X, 40.0, 40.0),   # win
    ]
    t = b.market(spark, b.option_bars(spark, bars), scen=b.scenarios(spark, b.scenario(1, costs=False)))
    a = performance.analyse(build_ledger(t).ledger, t.scenarios)
    assert performance.max_loss_streak(a).first()["max_loss_streak"] == 2


def test_missing_spot_minute_gives_null_moneyness_and_benchmark_falls_back(spark):
    bars = [("2024-01-02", "IDX100CE", E, 50.0, 50.0), ("2024-01-03", "IDX100CE", E, 50.0, 50.0)]
    spot = b.spot_bars(spark, [("2024-01-02 09:20:00", 1000.0), ("2024-01-03 09:25:00", 1100.0)])
    ledger = ledger_of(spark, bars, spot)
    m = {r["trade_date"].isoformat(): r["moneyness"] for r in ledger.collect()}
    assert m["2024-01-02"] is not None and m["2024-01-03"] is None
    # No date has a 09:30 bar: each date's earliest close is used instead.
    scen = b.scenarios(spark, b.scenario(1, entry="09:30:59"))
    nav = benchmark_nav(clean_spot_bars(spot), scen, ["09:30"]).orderBy("trade_date").collect()
    assert [r["bench_nav"] for r in nav] == [100.0, 110.0]


def test_empty_month_rows_under_both_fill_rules(spark):
    bars = [("2024-01-02", "IDX100CE", E, 50.0, 50.0), ("2024-01-02", "IDX100CE", X, 40.0, 40.0),
            ("2024-03-04", "IDX100CE", E, 50.0, 50.0), ("2024-03-04", "IDX100CE", X, 40.0, 40.0)]
    t = b.market(spark, b.option_bars(spark, bars), scen=b.scenarios(spark, b.scenario(1, costs=False)))
    a = performance.analyse(build_ledger(t).ledger, t.scenarios)
    base = equity.monthly_returns(a.series, "base", False, 4).orderBy("month").collect()
    assert [r["month"] for r in base] == ["2024-01", "2024-02", "2024-03"]
    assert base[1]["month_nav"] is None and base[1]["return_pct"] is None and base[2]["return_pct"] is None
    assert base[0]["return_pct"] == 0.15
    carried = equity.monthly_returns(a.series, "first_nav", True, 2).orderBy("month").collect()
    assert carried[1]["month_nav"] == carried[0]["month_nav"] and carried[1]["return_pct"] == 0.0
    assert carried[0]["return_pct"] == 0.0 and carried[2]["return_pct"] == 0.15


@pytest.mark.parametrize("closes,pf,expectancy", [((40.0, 40.0), float("inf"), None), ((60.0, 60.0), 0.0, None)])
def test_only_wins_or_only_losses(spark, closes, pf, expectancy):
    bars = [("2024-01-02", "IDX100CE", E, 50.0, 50.0), ("2024-01-02", "IDX100CE", X, closes[0], closes[0]),
            ("2024-01-03", "IDX100CE", E, 50.0, 50.0), ("2024-01-03", "IDX100CE", X, closes[1], closes[1])]
    t = b.market(spark, b.option_bars(spark, bars), scen=b.scenarios(spark, b.scenario(1, costs=False)))
    a = performance.analyse(build_ledger(t).ledger, t.scenarios)
    assert performance.profit_factor(a).first()["profit_factor"] == pf
    assert performance.expectancy(a).first()["expectancy"] is expectancy
    assert performance.sharpe(a).first()["sharpe"] == 0.0


def test_no_rows_gives_empty_results(spark):
    t = b.market(spark, b.option_bars(spark, []))
    a = performance.analyse(build_ledger(t).ledger, t.scenarios)
    assert a.series.count() == 0 and performance.cagr(a).count() == 0


def test_calls_only_still_get_all_segments(spark):
    bars = [("2024-01-02", "IDX100CE", E, 50.0, 50.0), ("2024-01-02", "IDX100CE", X, 40.0, 40.0)]
    t = b.market(spark, b.option_bars(spark, bars))
    a = performance.analyse(build_ledger(t).ledger, t.scenarios)
    wl = attribution.win_loss(a.legs).collect()
    assert sorted(r["segment"] for r in wl) == ["CE", "Combined", "PE"]
    pe = [r for r in wl if r["segment"] == "PE"][0]
    assert (pe["legs"], pe["win_pct"], pe["avg_pct_pnl"]) == (0, 0.0, 0.0)
    assert attribution.expiry_split(a.legs).count() == 6


def test_bad_tickers_are_quarantined_with_reason(spark):
    bars = b.option_bars(spark, [
        ("2024-01-02", "IDX100CE", E, 1.0, 1.0), ("2024-01-02", "IDX100CE ", E, 1.0, 1.0),
        ("2024-01-02", "IDXFUT", E, 1.0, 1.0), ("2024-01-02", "IDX100ce", E, 1.0, 1.0),
        ("2024-01-02", "OTHER100CE", E, 1.0, 1.0)])
    unknown = b.option_bars(spark, [("2024-01-02", "IDX100CE", E, 1.0, 1.0)], book_id=99)
    raw = bars.unionByName(unknown)
    q = sorted((r["ticker"], r["reason"]) for r in quarantine_option_bars(raw, b.books(spark)).collect())
    assert q == [("IDX100CE", "unknown_book"), ("IDX100CE ", "bad_ticker"), ("IDX100ce", "bad_ticker"),
                 ("IDXFUT", "bad_ticker"), ("OTHER100CE", "bad_ticker")]
    assert clean_option_bars(raw, b.books(spark)).count() == 1


def test_prefix_ending_in_digits_keeps_the_full_strike(spark):
    raw = b.option_bars(spark, [("2024-01-02", "AB12734150PE", E, 1.0, 1.0)])
    clean = clean_option_bars(raw, b.books(spark, prefix="AB127")).first()
    assert (clean["strike"], clean["option_type"]) == (34150, "PE")


def test_rolling_windows_start_on_the_documented_day(spark):
    days = [f"2024-{m:02d}-{dd:02d}" for m in (1, 2) for dd in range(1, 29) if (m, dd) < (2, 2)][:22]
    bars, spot = [], []
    for i, day in enumerate(days):
        close = 40.0 + (i % 3)
        bars += [(day, "IDX100CE", E, 50.0, 50.0), (day, "IDX100CE", X, close, close)]
        spot.append((f"{day} 09:20:00", 1000.0 + 7 * i + (i % 4) * 3))
    t = b.market(spark, b.option_bars(spark, bars), b.spot_bars(spark, spot),
                 b.scenarios(spark, b.scenario(1, costs=False)))
    a = performance.analyse(build_ledger(t).ledger, t.scenarios)
    vol = attribution.spot_volatility(a.legs).orderBy("trade_date").collect()
    first_vol = next(i for i, r in enumerate(vol) if r["vol"] is not None)
    assert first_vol == 5  # the sixth ledger day holds the fifth return
    rs = equity.rolling_sharpe(a.returns).orderBy("trade_date").collect()
    first_rs = next(i for i, r in enumerate(rs) if r["rolling_sharpe"] is not None)
    assert first_rs == 19  # the 21st ledger day is the 20th return row


def test_leg_without_an_entry_price_still_has_its_scheduled_exit(spark):
    bars = b.option_bars(spark, [("2024-01-02", "IDX100CE", "09:20:59", None, None),
                               ("2024-01-02", "IDX100CE", "15:20:59", 45.0, 40.0)])
    leg = build_ledger(b.market(spark, bars)).exits.first()
    assert (leg.entry_price, leg.exit_time, leg.exit_price, leg.exit_reason) == (None, "15:20:59", 40.0, "Scheduled Exit")


def test_sweep_matrix_keeps_premiums_without_a_listed_multiplier(spark):
    scen = b.scenarios(spark, b.scenario(1, premium=50.0, sl=1.5, costs=False), b.scenario(2, premium=55.0, sl=9.0, costs=False))
    t = b.market(spark, b.option_bars(spark, [("2024-01-02", "IDX100CE", "09:20:59", 50.0, 50.0)]), scen=scen)
    a = performance.analyse(build_ledger(t).ledger, scen)
    rows = {r.target_premium: r.sl_1_5 for r in sweep.sweep_matrix(sweep.parameter_sweep(a, scen), scen).collect()}
    assert rows == {50.0: 0.0, 55.0: None}
