"""Every statistics and attribution table of a set of runs, from their ledger.

``analyse`` derives the shared intermediate tables once (legs with the P&L
basis, daily P&L, the equity series, returns, run extent); the individual
tables are then cheap aggregates over them. When many tables are published
together, pass a ledger that has been written out (see ``plans.backtest``)
so that the bars are not re-read for each table. The daily series, a row per
run and trading day, is stored once for all tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from legwise.functions.numeric import cents, from_cents, r2, r4
from legwise.operators import attribution, equity, explore, risk
from legwise.operators.benchmark import benchmark_metrics, benchmark_nav
from legwise.session import cut_lineage

RUN_KEY = ["book_id", "scenario_id"]


@dataclass(frozen=True)
class Analysis:
    legs: DataFrame      # ledger legs with run parameters and ``pnl``
    daily: DataFrame     # one row per run and trading day
    series: DataFrame    # daily rows with unrounded nav and drawdown
    returns: DataFrame   # series rows after the first, with ``ret``
    extent: DataFrame    # one row per run: dates, final nav, max drawdown


def analyse(ledger: DataFrame, scenarios: DataFrame, scenarios_small: bool | None = None) -> Analysis:
    legs = equity.with_pnl(ledger, scenarios, scenarios_small)
    series = cut_lineage(equity.equity_series(equity.daily_pnl(legs)))
    daily = series.select(*RUN_KEY, "trade_date", "daily_cents", "daily_pnl", *equity.RUN_PARAMS)
    returns = equity.daily_returns(series)
    return Analysis(legs, daily, series, returns, risk.run_extent(series))


def cagr(a: Analysis) -> DataFrame:
    return risk.cagr(a.extent)


def max_drawdown(a: Analysis) -> DataFrame:
    return risk.max_drawdown(a.extent)


def sharpe(a: Analysis) -> DataFrame:
    m = a.extent.select(*RUN_KEY).join(risk.return_moments(a.returns), RUN_KEY, "left")
    return m.select(*RUN_KEY, risk.sharpe_expr().alias("sharpe"))


def sortino(a: Analysis) -> DataFrame:
    m = a.extent.select(*RUN_KEY).join(risk.return_moments(a.returns), RUN_KEY, "left")
    return m.select(*RUN_KEY, risk.sortino_expr().alias("sortino"))


def calmar(a: Analysis) -> DataFrame:
    c = risk.cagr_expr(F.col("final_nav"), F.col("base_nav"), F.col("first_date"), F.col("last_date"))
    return a.extent.select(*RUN_KEY, risk.calmar_expr(c, F.col("max_dd")).alias("calmar"))


def profit_factor(a: Analysis) -> DataFrame:
    return risk.leg_outcomes(a.legs).select(*RUN_KEY, risk.profit_factor_expr().alias("profit_factor"))


def expectancy(a: Analysis) -> DataFrame:
    return risk.leg_outcomes(a.legs).select(*RUN_KEY, risk.expectancy_expr().alias("expectancy"))


def max_loss_streak(a: Analysis) -> DataFrame:
    return risk.max_loss_streak(a.legs)


def equity_curve(a: Analysis) -> DataFrame:
    return equity.equity_curve(a.series)


def daily_pnl(a: Analysis) -> DataFrame:
    return a.daily.select(*RUN_KEY, "trade_date", "daily_pnl")


def daily_returns(a: Analysis) -> DataFrame:
    return a.returns.select(*RUN_KEY, "trade_date", "ret")


def benchmark(a: Analysis, clean_spot: DataFrame, scenarios: DataFrame, minutes: Sequence[str],
              scenarios_small: bool | None = None) -> DataFrame:
    bench = benchmark_nav(clean_spot, scenarios, minutes, scenarios_small)
    return benchmark_metrics(a.series, bench, a.extent)


def run_summary(a: Analysis, bench_metrics: DataFrame) -> DataFrame:
    """One row of headline figures per run, with the benchmark comparison when it exists."""
    o = risk.leg_outcomes(a.legs)
    costs = a.legs.groupBy(*RUN_KEY).agg(
        F.coalesce(F.sum(cents("gross_pnl")), F.lit(0)).alias("_gross"),
        F.coalesce(F.sum(cents("slippage_cost")), F.lit(0)).alias("_slip"),
        F.coalesce(F.sum(cents("brokerage")), F.lit(0)).alias("_brok"),
        F.first("realism_enabled").alias("realism_enabled"), F.first("starting_capital").alias("starting_capital"))
    m = risk.return_moments(a.returns)
    streak = risk.max_loss_streak(a.legs)
    c = risk.cagr_expr(F.col("final_nav"), F.col("base_nav"), F.col("first_date"), F.col("last_date"))
    on = F.coalesce(F.col("realism_enabled"), F.lit(False))
    bm = bench_metrics.select(*RUN_KEY, "beta", "alpha", "info_ratio", "bench_final_nav", "bench_cagr_pct")
    df = (a.extent.join(o.drop("trading_days"), RUN_KEY).join(costs, RUN_KEY).join(m, RUN_KEY, "left")
          .join(streak, RUN_KEY, "left").join(bm, RUN_KEY, "left"))
    return df.select(
        *RUN_KEY, "starting_capital", "base_nav", r4("final_nav").alias("final_nav"),
        r2(from_cents("pnl_cents")).alias("total_pnl"), r2(c * F.lit(100.0)).alias("cagr_pct"),
        r2("max_dd").alias("max_dd_pct"), risk.sharpe_expr().alias("sharpe"), risk.sortino_expr().alias("sortino"),
        risk.calmar_expr(c, F.col("max_dd")).alias("calmar"), risk.profit_factor_expr().alias("profit_factor"),
        risk.expectancy_expr().alias("expectancy"), "max_loss_streak", "trading_days", "legs", "stop_exits",
        "scheduled_exits", "realism_enabled",
        F.when(on, r2(from_cents("_gross"))).alias("total_gross"),
        F.when(on, r2(from_cents("_slip"))).alias("total_slippage"),
        F.when(on, r2(from_cents("_brok"))).alias("total_brokerage"),
        "beta", "alpha", "info_ratio", "bench_final_nav", "bench_cagr_pct")


# Tables of the performance report and what, besides the run, names a row of each.
REPORT_KEYS = {
    "run_summary": [], "win_loss": ["segment"], "expiry_split": ["segment", "day_type"], "monthly_returns": ["month"],
    "equity_curve": ["trade_date"], "cost_comparison": ["basis"], "benchmark_metrics": [],
    "benchmark_nav": ["trade_date"], "weekday_attribution": ["weekday_no"], "side_contribution": ["trade_date"],
    "vol_regime_attribution": ["regime"], "moneyness_attribution": ["option_type", "bucket"],
}


def performance_report(tables: dict[str, DataFrame], runs: DataFrame) -> DataFrame:
    """All figures of the report's tables for the given runs, one per row."""
    parts = []
    for name, keys in REPORT_KEYS.items():
        df = tables[name]
        figures = [f.name for f in df.schema if f.name not in (*RUN_KEY, *keys) and not isinstance(f.dataType, StringType)]
        long = F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
                                   for c in figures]))
        item = F.concat_ws("|", *[F.col(k).cast("string") for k in keys]) if keys else F.lit("")
        parts.append(df.select(*RUN_KEY, F.lit(name).alias("table_name"), item.alias("item"), long.alias("_f"))
                     .select(*RUN_KEY, "table_name", "item", "_f.metric", "_f.value"))
    return reduce(DataFrame.unionByName, parts).join(runs.select(*RUN_KEY).distinct(), RUN_KEY, "left_semi")


def performance_tables(a: Analysis, clean_spot: DataFrame, scenarios: DataFrame,
                       minutes: Sequence[str], ledger: DataFrame,
                       scenarios_small: bool | None = None) -> dict[str, DataFrame]:
    """Every statistics and attribution table of the runs, keyed by table name."""
    bench_nav = cut_lineage(benchmark_nav(clean_spot, scenarios, minutes, scenarios_small))
    bench = benchmark_metrics(a.series, bench_nav, a.extent)
    vol = attribution.spot_volatility(a.legs)
    return {
        "run_summary": run_summary(a, bench),
        "equity_curve": equity_curve(a),
        "daily_returns": daily_returns(a),
        "monthly_returns": equity.monthly_returns(a.series, anchor="base", carry_forward=False, places=4),
        "win_loss": attribution.win_loss(a.legs),
        "expiry_split": attribution.expiry_split(a.legs),
        "cost_comparison": attribution.cost_comparison(ledger, scenarios, scenarios_small),
        "weekday_attribution": attribution.weekday_attribution(a.legs),
        "side_contribution": attribution.side_contribution(a.legs),
        "vol_regime_attribution": attribution.vol_regime_attribution(a.legs, vol),
        "moneyness_attribution": attribution.moneyness_attribution(a.legs),
        "benchmark_metrics": bench,
        "benchmark_nav": bench_nav,
        "trade_stats": risk.trade_stats(a.legs),
        "daily_risk_summary": risk.daily_risk_summary(a.daily, a.returns, a.legs),
    }
