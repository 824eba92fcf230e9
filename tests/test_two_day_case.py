"""The two-day case: 10 option bars and 2 spot bars, values worked out by hand from the formulas."""

import pytest

from legwise.operators import attribution, equity, risk
from legwise.operators.bars import clean_spot_bars
from legwise.operators.benchmark import benchmark_metrics, benchmark_nav
from legwise.plans import performance
from legwise.plans.ledger import build_ledger
from legwise.plans.sweep import parameter_sweep

from tests import builders as b

BARS = [
    ("2023-01-02", "IDX44000CE", "09:20:59", 55.0, 50.05),
    ("2023-01-02", "IDX42000PE", "09:20:59", 52.0, 46.80),
    ("2023-01-02", "IDX44000CE", "09:21:59", 60.0, 52.0),
    ("2023-01-02", "IDX44000CE", "09:44:59", 78.0, 76.0),
    ("2023-01-02", "IDX42000PE", "15:20:59", 21.0, 19.35),
    ("2023-01-02", "IDX42000PE", "09:21:59", 48.0, 46.0),
    ("2023-01-03", "IDX44000CE", "09:20:59", 48.0, 45.15),
    ("2023-01-03", "IDX42500PE", "09:20:59", 50.0, 46.50),
    ("2023-01-03", "IDX44000CE", "15:20:59", 45.0, 43.70),
    ("2023-01-03", "IDX42500PE", "15:20:59", 22.0, 20.45),
]
SPOT = [("2023-01-02 09:20:00", 44025.0), ("2023-01-03 09:20:00", 44125.0)]


@pytest.fixture(scope="module")
def case(spark):
    scen = b.scenarios(spark, b.scenario(1, costs=True), b.scenario(2, costs=False),
                       b.scenario(3, costs=False, sl=1.3))
    t = b.market(spark, b.option_bars(spark, BARS), b.spot_bars(spark, SPOT), scen)
    ledger = build_ledger(t).ledger.cache()
    return t, ledger, performance.analyse(ledger, t.scenarios)


def rows(df, *order):
    return [r.asDict() for r in df.orderBy(*order).collect()]


def test_ledger_with_costs(case):
    _, ledger, _ = case
    legs = rows(ledger.where("scenario_id = 1"), "leg_seq")
    got = [(r["trade_date"].isoformat(), r["option_type"], r["strike"], r["entry_price"], r["exit_price"],
            r["exit_time"], r["exit_reason"], r["gross_pnl"], r["slippage_cost"], r["net_pnl"], r["cumulative_pnl"],
            r["available_capital"], r["underlying_close"], r["moneyness"], r["pct_pnl"]) for r in legs]
    assert got == [
        ("2023-01-02", "PE", 42000, 46.80, 19.35, "15:20:59", "Scheduled Exit", 411.75, 0.0, 391.75, 391.75,
         99990.82, 44025.0, -0.0460, 58.65),
        ("2023-01-02", "CE", 44000, 50.05, 75.07, "09:44:59", "Stop Loss", -375.30, 5.63, -400.93, -9.18,
         99990.82, 44025.0, 0.0006, -49.99),
        ("2023-01-03", "PE", 42500, 46.50, 20.45, "15:20:59", "Scheduled Exit", 390.75, 0.0, 370.75, 361.57,
         100363.32, 44125.0, -0.0368, 56.02),
        ("2023-01-03", "CE", 44000, 45.15, 43.70, "15:20:59", "Scheduled Exit", 21.75, 0.0, 1.75, 363.32,
         100363.32, 44125.0, 0.0028, 3.21),
    ]
    assert {r["quantity"] for r in legs} == {15}
    assert {r["brokerage"] for r in legs} == {20.0}
    assert all(r["gross_pnl"] == pytest.approx(r["entry_value"] - r["exit_value"], abs=1e-9) for r in legs)


def test_stop_price_is_the_unrounded_double_product(case):
    _, ledger, _ = case
    ce = ledger.where("scenario_id = 1 AND option_type = 'CE' AND trade_date = '2023-01-02'").first()
    assert ce["exit_price"] == 75.07  # 50.05 * 1.5 = 75.07499999999999 in doubles


def test_nav_and_figures(case, spark):
    t, _, a = case
    navs = {r["scenario_id"]: [] for r in a.series.select("scenario_id").distinct().collect()}
    for r in a.series.orderBy("trade_date").collect():
        navs[r["scenario_id"]].append(r["nav"])
    assert navs[1] == pytest.approx([99.99082, 100.36332], abs=1e-9)
    assert navs[2] == pytest.approx([100.03645, 100.44895], abs=1e-9)
    cagr = {r["scenario_id"]: r["cagr_pct"] for r in performance.cagr(a).collect()}
    assert cagr[1] == 276.08 and cagr[2] == 413.52
    pf = {r["scenario_id"]: r["profit_factor"] for r in performance.profit_factor(a).collect()}
    assert pf[1] == 1.9062 and pf[2] == 2.1962
    ex = {r["scenario_id"]: r["expectancy"] for r in performance.expectancy(a).collect()}
    assert ex[1] == 90.83 and ex[2] == 112.24
    for f in (performance.max_drawdown, performance.sharpe, performance.sortino, performance.calmar):
        vals = [r[1] + 0.0 for r in f(a).select("scenario_id", f(a).columns[-1]).collect()]
        assert vals == [0.0] * len(vals)
    streak = {r["scenario_id"]: r["max_loss_streak"] for r in performance.max_loss_streak(a).collect()}
    assert streak[1] == 1 and streak[2] == 1
    wl = {(r["scenario_id"], r["segment"]): r for r in attribution.win_loss(a.legs).collect()}
    assert (wl[(1, "Combined")]["winners"], wl[(1, "Combined")]["losers"]) == (3, 1)


def test_benchmark(case, spark):
    t, _, a = case
    bench = benchmark_nav(clean_spot_bars(t.spot_bars), t.scenarios, ["09:20"])
    m = {r["scenario_id"]: r for r in benchmark_metrics(a.series, bench, a.extent).collect()}
    assert m[1]["bench_final_nav"] == 100.2271 and m[1]["bench_cagr_pct"] == 129.03
    assert m[1]["beta"] == 0.0 and m[1]["info_ratio"] == 0.0


def test_tighter_stop(case):
    t, ledger, a = case
    ce = ledger.where("scenario_id = 3 AND option_type = 'CE' AND trade_date = '2023-01-02'").first()
    assert ce["exit_price"] == 65.06
    total = {r["scenario_id"]: r["total_pnl"] for r in parameter_sweep(a, t.scenarios).collect()}
    assert total[3] == 599.10 and total[2] == 448.95 and total[1] == 363.32


def test_costs_never_raise_pnl(case):
    _, ledger, _ = case
    assert ledger.where("net_pnl > gross_pnl").count() == 0


def test_regime_table_is_empty_and_all_legs_atm(case):
    _, _, a = case
    vol = attribution.spot_volatility(a.legs)
    assert attribution.vol_regime_attribution(a.legs, vol).count() == 0
    buckets = {r["bucket"] for r in attribution.moneyness_attribution(a.legs).collect()}
    assert buckets == {"ATM (0-1%)"}


def test_daily_pnl_and_equity_curve_rounding(case):
    _, _, a = case
    curve = equity.equity_curve(a.series).where("scenario_id = 1").orderBy("trade_date").collect()
    assert [r["nav"] for r in curve] == [99.9908, 100.3633]
    assert [r["daily_pnl"] for r in curve] == [-9.18, 372.5]
    assert risk.trade_stats(a.legs).where("scenario_id = 1").first()["stop_exits"] == 1
