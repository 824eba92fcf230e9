"""Statistics of stored runs, recomputed from their restored trades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwise.functions.numeric import from_cents, r2, r4
from legwise.operators import equity, risk
from legwise.operators.exits import STOP_LOSS
from legwise.plans.sweep import DEFAULT_PARAMETERS
from legwise.sources.warehouse import restore_trades

RUN = ["run_id"]
COST_SETTINGS = ["realism_enabled", "slippage_pct", "brokerage_per_leg", "base_nav"]


def restored_legs(saved_runs: DataFrame, saved_trades: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Restored trades with ``pnl`` after the costs of their run's scenario, or of the default one if it is gone."""
    settings = scenarios.select("scenario_id", *COST_SETTINGS)
    runs = saved_runs.select("run_id", "book_id", "scenario_id", "starting_capital").join(settings, "scenario_id", "left")
    runs = runs.withColumns({c: F.coalesce(c, F.lit(DEFAULT_PARAMETERS[c])) for c in COST_SETTINGS})
    stopped = F.col("exit_reason") == STOP_LOSS
    slippage = F.when(stopped, r2(F.col("exit_price") * F.col("slippage_pct") * F.col("quantity"))).otherwise(F.lit(0.0))
    net = r2(F.col("gross_pnl") - slippage - F.col("brokerage_per_leg"))
    return (restore_trades(saved_runs, saved_trades).join(runs, "run_id")
            .withColumn("pnl", F.when(F.col("realism_enabled"), net).otherwise(F.col("gross_pnl")))
            .withColumnRenamed("entry_date", "trade_date").withColumn("margin_exceeded", F.lit(False)))


def restored_run_statistics(saved_runs: DataFrame, saved_trades: DataFrame, scenarios: DataFrame) -> DataFrame:
    """One row of headline figures per stored run that has trades."""
    legs = restored_legs(saved_runs, saved_trades, scenarios)
    series = equity.equity_series(equity.daily_pnl(legs, RUN), RUN)
    extent = risk.run_extent(series, RUN).drop("trading_days")
    moments = risk.return_moments(equity.daily_returns(series, RUN), RUN)
    cagr = risk.cagr_expr(F.col("final_nav"), F.col("base_nav"), F.col("first_date"), F.col("last_date"))
    streaks = risk.max_loss_streak(legs, RUN, ["trade_id"])
    return (saved_runs.select("run_id", "book_id", "scenario_id").join(extent, RUN)
            .join(risk.leg_outcomes(legs, RUN), RUN).join(moments, RUN, "left").join(streaks, RUN)
            .select("run_id", "book_id", "scenario_id", "trading_days", "legs",
                    r2(from_cents("pnl_cents")).alias("total_pnl"), r4("final_nav").alias("final_nav"),
                    r2(cagr * F.lit(100.0)).alias("cagr_pct"), r2("max_dd").alias("max_dd_pct"),
                    risk.sharpe_expr().alias("sharpe"), risk.sortino_expr().alias("sortino"),
                    risk.calmar_expr(cagr, F.col("max_dd")).alias("calmar"),
                    risk.profit_factor_expr().alias("profit_factor"), risk.expectancy_expr().alias("expectancy"),
                    "max_loss_streak", "stop_exits", "scheduled_exits"))
