"""Run-level performance and risk figures.

All figures are one row per run (book, scenario) and come from grouped
aggregates over the daily series or the legs; nothing is collected to the
driver. Ratios that divide by zero are guarded explicitly (ANSI division
raises), following these conventions:

* a win is pnl > 0, a loss pnl <= 0, an open leg (NULL pnl) is neither but
  still counts in denominators of rates;
* Sharpe and Sortino are 0 with too few returns or zero deviation;
* profit factor and payoff are +infinity when the loss side is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwise.functions.numeric import cents, from_cents, r2, r4
from legwise.operators.exits import SCHEDULED_EXIT, STOP_LOSS

RUN_KEY = ["book_id", "scenario_id"]
ANNUALISATION_DAYS = 252.0


def _sqrt252() -> Column:
    return F.sqrt(F.lit(ANNUALISATION_DAYS))


def _inf() -> Column:
    return F.lit(float("inf"))


def run_extent(series: DataFrame, keys: Sequence[str] = RUN_KEY) -> DataFrame:
    """Per run: first and last date, last NAV, deepest drawdown, day count."""
    return series.groupBy(*keys, "base_nav").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
        F.max_by("nav", "trade_date").alias("final_nav"),
        F.min("drawdown_pct").alias("max_dd"),
        F.count("*").alias("trading_days"))


def cagr_expr(final_nav: Column, base_nav: Column, first_date: Column, last_date: Column) -> Column:
    """(final / base)^(1 / years) - 1, years = days / 365.25; 0 over zero years; NULL for a final NAV <= 0."""
    years = F.datediff(last_date, first_date) / F.lit(365.25)
    return (F.when(years == 0, F.lit(0.0))
            .when(final_nav <= 0, F.lit(None).cast("double"))
            .otherwise(F.pow(final_nav / base_nav, F.lit(1.0) / years) - F.lit(1.0)))


def cagr(extent: DataFrame, keys: Sequence[str] = RUN_KEY) -> DataFrame:
    c = cagr_expr(F.col("final_nav"), F.col("base_nav"), F.col("first_date"), F.col("last_date"))
    return extent.select(*keys, c.alias("cagr"), r2(c * F.lit(100.0)).alias("cagr_pct"))


def max_drawdown(extent: DataFrame, keys: Sequence[str] = RUN_KEY) -> DataFrame:
    return extent.select(*keys, r2("max_dd").alias("max_dd_pct"))


def calmar_expr(cagr_col: Column, max_dd: Column) -> Column:
    return (F.when(max_dd == 0, F.lit(0.0))
            .when(cagr_col.isNull(), F.lit(None).cast("double"))
            .otherwise(r4(cagr_col / F.abs(max_dd / F.lit(100.0)))))


def return_moments(returns: DataFrame, keys: Sequence[str] = RUN_KEY) -> DataFrame:
    neg = F.when(F.col("ret") < 0, F.col("ret"))
    return returns.groupBy(*keys).agg(
        F.avg("ret").alias("ret_mean"), F.stddev_samp("ret").alias("ret_std"), F.count("ret").alias("ret_n"),
        F.stddev_samp(neg).alias("neg_std"), F.count(neg).alias("neg_n"))


def sharpe_expr() -> Column:
    ok = (F.coalesce(F.col("ret_n"), F.lit(0)) >= 2) & (F.col("ret_std") > 0)
    return F.when(ok, r4(F.col("ret_mean") / F.col("ret_std") * _sqrt252())).otherwise(F.lit(0.0))


def sortino_expr() -> Column:
    ok = (F.coalesce(F.col("neg_n"), F.lit(0)) >= 2) & (F.col("neg_std") > 0)
    return F.when(ok, r4(F.col("ret_mean") / F.col("neg_std") * _sqrt252())).otherwise(F.lit(0.0))


def leg_outcomes(legs: DataFrame, keys: Sequence[str] = RUN_KEY) -> DataFrame:
    """Per run: leg counts and win/loss sums (cents) of the ``pnl`` column."""
    win = F.col("pnl") > 0
    loss = F.col("pnl") <= 0
    return legs.groupBy(*keys).agg(
        F.count("*").alias("legs"),
        F.count_if(win).alias("wins"), F.count_if(loss).alias("losses"),
        F.coalesce(F.sum(F.when(win, cents("pnl"))), F.lit(0)).alias("win_cents"),
        F.coalesce(F.sum(F.when(loss, cents("pnl"))), F.lit(0)).alias("loss_cents"),
        F.coalesce(F.sum(cents("pnl")), F.lit(0)).alias("pnl_cents"),
        F.count_if(F.col("exit_reason") == STOP_LOSS).alias("stop_exits"),
        F.count_if(F.col("exit_reason") == SCHEDULED_EXIT).alias("scheduled_exits"),
        F.count_distinct(F.when(F.col("margin_exceeded"), F.col("trade_date"))).alias("margin_exceeded_days"),
        F.count_distinct("trade_date").alias("trading_days"),
    )


def profit_factor_expr() -> Column:
    losses = F.abs(from_cents("loss_cents"))
    return F.when(losses == 0, _inf()).otherwise(r4(from_cents("win_cents") / losses))


def avg_win() -> Column:
    return F.try_divide(from_cents("win_cents"), F.col("wins"))


def avg_loss() -> Column:
    return F.abs(F.try_divide(from_cents("loss_cents"), F.col("losses")))


def expectancy_expr() -> Column:
    p = F.col("wins") / F.col("legs")
    e = avg_win() * p - avg_loss() * (F.lit(1.0) - p)
    return F.when((F.col("wins") > 0) & (F.col("losses") > 0), r2(e))


def max_loss_streak(legs: DataFrame, keys: Sequence[str] = RUN_KEY, ties: Sequence[str] = ()) -> DataFrame:
    """Longest run of consecutive legs with pnl <= 0, in date order with CE before PE, then by ``ties``.

    Gaps and islands: the running count of non-losing legs labels each
    losing streak; the longest island wins. NULL pnl ends a streak.
    """
    loss = F.coalesce(F.col("pnl") <= 0, F.lit(False))
    w = (Window.partitionBy(*keys).orderBy("trade_date", "option_type", *ties)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    islands = legs.withColumn("_loss", loss).withColumn(
        "_island", F.sum(F.when(F.col("_loss"), F.lit(0)).otherwise(F.lit(1))).over(w))
    runs = islands.groupBy(*keys, "_island").agg(F.count_if("_loss").alias("_run"))
    return runs.groupBy(*keys).agg(F.max("_run").cast("int").alias("max_loss_streak"))


def trade_stats(legs: DataFrame, keys: Sequence[str] = RUN_KEY) -> DataFrame:
    o = leg_outcomes(legs, keys)
    aw = F.coalesce(avg_win(), F.lit(0.0))
    al = F.coalesce(avg_loss(), F.lit(0.0))
    return o.select(
        *keys,
        (F.col("wins") / F.col("legs") * F.lit(100.0)).alias("win_rate_pct"),
        aw.alias("avg_win"), al.alias("avg_loss"),
        F.when(al == 0, _inf()).otherwise(aw / al).alias("payoff"),
        (F.col("stop_exits") / F.col("legs") * F.lit(100.0)).alias("stop_hit_pct"),
        "stop_exits", "scheduled_exits", "margin_exceeded_days")


def daily_risk_summary(daily: DataFrame, returns: DataFrame, legs: DataFrame,
                       keys: Sequence[str] = RUN_KEY) -> DataFrame:
    d = daily.groupBy(*keys).agg(
        F.count("*").alias("_days"), F.sum("daily_cents").alias("_sum"),
        F.max("daily_pnl").alias("best_day_pnl"), F.min("daily_pnl").alias("worst_day_pnl"),
        F.count_if(F.col("daily_pnl") > 0).alias("_pos"))
    r = returns.groupBy(*keys).agg(F.stddev_samp("ret").alias("_std"))
    o = leg_outcomes(legs, keys).select(*keys, "margin_exceeded_days")
    s = max_loss_streak(legs, keys)
    return (d.join(r, list(keys), "left").join(o, list(keys), "left").join(s, list(keys), "left")
            .select(*keys, (F.col("_std") * _sqrt252() * F.lit(100.0)).alias("ann_vol_pct"),
                    (from_cents("_sum") / F.col("_days")).alias("mean_daily_pnl"),
                    "best_day_pnl", "worst_day_pnl",
                    (F.col("_pos") / F.col("_days") * F.lit(100.0)).alias("positive_day_pct"),
                    "max_loss_streak", "margin_exceeded_days"))
