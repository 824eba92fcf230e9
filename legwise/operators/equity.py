"""Daily P&L, NAV, drawdown and returns per run.

A run is one book under one scenario. NAV is additive on starting capital
and never compounded: ``nav = base + cumulative daily P&L / capital * base``,
and the first NAV already includes day 1. Daily sums are exact cents.

Every window here is partitioned by the run key and ordered by date; a run
holds one row per trading day, so partitions stay small at any data volume.
Functions take an optional ``keys`` list so that the same code serves
derived runs (for example gross and net bases side by side).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwise.functions.numeric import cents, from_cents, r4
from legwise.session import broadcast_if_small

RUN_KEY = ["book_id", "scenario_id"]
RUN_PARAMS = ["realism_enabled", "starting_capital", "base_nav", "risk_free_rate"]


def with_run_params(df: DataFrame, scenarios: DataFrame, scenarios_small: bool | None = None) -> DataFrame:
    """Attach the scenario parameters the statistics need (broadcast join when proven small)."""
    p = broadcast_if_small(scenarios.select("scenario_id", *RUN_PARAMS), small=scenarios_small)
    return df.drop(*[c for c in RUN_PARAMS if c in df.columns]).join(p, "scenario_id")


def pnl_basis() -> Column:
    """The P&L the statistics read: net when costs are on, else gross."""
    return F.when(F.coalesce(F.col("realism_enabled"), F.lit(False)), F.col("net_pnl")).otherwise(F.col("gross_pnl"))


def with_pnl(ledger: DataFrame, scenarios: DataFrame, scenarios_small: bool | None = None) -> DataFrame:
    """Ledger legs with run parameters and the ``pnl`` column."""
    return with_run_params(ledger, scenarios, scenarios_small).withColumn("pnl", pnl_basis())


def daily_pnl(legs: DataFrame, keys: Sequence[str] = RUN_KEY, value: str = "pnl") -> DataFrame:
    """Sum of non-null ``value`` per run and trade date, 0 when all are NULL.

    ``legs`` must carry the run parameters; they are kept on the output.
    Output: keys, trade_date, daily_cents (exact), daily_pnl, parameters.
    """
    params = [c for c in RUN_PARAMS if c in legs.columns]
    return (legs.groupBy(*keys, "trade_date", *params)
            .agg(F.coalesce(F.sum(cents(value)), F.lit(0)).alias("daily_cents"))
            .withColumn("daily_pnl", from_cents("daily_cents")))


def run_window(keys: Sequence[str] = RUN_KEY) -> Window:
    return Window.partitionBy(*keys).orderBy("trade_date")


def equity_series(daily: DataFrame, keys: Sequence[str] = RUN_KEY) -> DataFrame:
    """Adds unrounded ``nav``, ``peak_nav``, ``drawdown_pct`` and ``day_no``."""
    w = run_window(keys)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = from_cents(F.sum("daily_cents").over(upto))
    nav = F.col("base_nav") + cum / F.col("starting_capital") * F.col("base_nav")
    df = daily.withColumns({"nav": nav, "day_no": F.row_number().over(w)})
    df = df.withColumn("peak_nav", F.max("nav").over(upto))
    return df.withColumn("drawdown_pct",
                         F.try_divide(F.col("nav") - F.col("peak_nav"), F.col("peak_nav")) * F.lit(100.0))


def equity_curve(series: DataFrame, keys: Sequence[str] = RUN_KEY) -> DataFrame:
    """Published curve: daily P&L, NAV and drawdown rounded to 4 places."""
    return series.select(*keys, "trade_date", "daily_pnl", r4("nav").alias("nav"),
                         r4("drawdown_pct").alias("drawdown_pct"))


# NAVs closer than this are the same.
NAV_TOLERANCE = 1e-9


def drawdown_periods(series: DataFrame, keys: Sequence[str] = RUN_KEY) -> DataFrame:
    """Every unbroken run of days with a NAV below its peak so far: dates of peak, trough and recovery, and depth.

    The running count of days at the peak labels each episode. The peak is
    dated by the last day before it, the recovery by the first day after it
    (NULL while it lasts); the trough is the first day at the lowest NAV.
    """
    w = run_window(keys)
    under = F.col("peak_nav") - F.col("nav") >= NAV_TOLERANCE
    days = series.withColumns({
        "_under": under, "_before": F.lag("trade_date").over(w), "_after": F.lead("trade_date").over(w),
        "_episode": F.count_if(~under).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))})
    episodes = days.where("_under").groupBy(*keys, "_episode").agg(
        F.min("_before").alias("peak_date"), F.max_by("_after", "trade_date").alias("recovery_date"),
        F.min("nav").alias("_low"), F.max("peak_nav").alias("_peak"),
        F.sort_array(F.collect_list(F.struct("trade_date", "nav"))).alias("_days"))
    lowest = F.get(F.filter("_days", lambda d: d["nav"] - F.col("_low") < NAV_TOLERANCE), 0)
    return episodes.select(*keys, "peak_date", lowest["trade_date"].alias("trough_date"), "recovery_date",
                           F.when(F.col("_peak") > 0, (F.col("_low") - F.col("_peak")) / F.col("_peak") * F.lit(100.0))
                           .alias("depth_pct"))


def daily_returns(series: DataFrame, keys: Sequence[str] = RUN_KEY) -> DataFrame:
    """Day-over-day NAV return; the first day has none; NULL after a zero NAV."""
    prev = F.lag("nav").over(run_window(keys))
    return (series.withColumn("ret", F.try_divide(F.col("nav"), prev) - F.lit(1.0))
            .where(F.col("day_no") > 1))


def rolling_return_stats(returns: DataFrame, window_days: int = 20,
                         keys: Sequence[str] = RUN_KEY) -> DataFrame:
    """Mean, sample std and count of the last ``window_days`` return rows."""
    w = run_window(keys).rowsBetween(-(window_days - 1), Window.currentRow)
    return returns.withColumns({"roll_mean": F.avg("ret").over(w), "roll_std": F.stddev_samp("ret").over(w),
                                "roll_n": F.count("ret").over(w)})


def rolling_sharpe(returns: DataFrame, window_days: int = 20) -> DataFrame:
    """mean / std x sqrt(252) over the last 20 returns; NULL until 20 exist or when std is 0."""
    r = rolling_return_stats(returns, window_days)
    ok = (F.col("roll_n") == window_days) & (F.col("roll_std") != 0)
    return r.select(*RUN_KEY, "trade_date", F.when(ok, F.col("roll_mean") / F.col("roll_std") * F.sqrt(F.lit(252.0)))
                    .alias("rolling_sharpe"))


def rolling_volatility(returns: DataFrame, window_days: int = 20) -> DataFrame:
    """std x sqrt(252) x 100 over the last 20 returns; NULL until 20 exist."""
    r = rolling_return_stats(returns, window_days)
    return r.select(*RUN_KEY, "trade_date", F.when(F.col("roll_n") == window_days,
                                                   F.col("roll_std") * F.sqrt(F.lit(252.0)) * F.lit(100.0))
                    .alias("rolling_vol_pct"))


def monthly_returns(series: DataFrame, anchor: str = "base", carry_forward: bool = False,
                    places: int = 4) -> DataFrame:
    """One row per calendar month from the first to the last ledger month.

    ``month_nav`` is the NAV of the month's last ledger day. With
    ``carry_forward`` an empty month repeats the previous month's NAV,
    otherwise it stays NULL (and so do its return and the next month's).
    The first month's return is taken against ``base_nav`` (``anchor='base'``)
    or against the first day's NAV (``anchor='first_nav'``).
    """
    from legwise.functions.numeric import round_half_even

    month = F.trunc("trade_date", "month")
    per_month = (series.groupBy(*RUN_KEY, month.alias("month_start"))
                 .agg(F.max_by("nav", "trade_date").alias("month_nav")))
    bounds = series.groupBy(*RUN_KEY, "base_nav").agg(
        F.min(month).alias("m0"), F.max(month).alias("m1"),
        F.min_by("nav", "trade_date").alias("first_nav"))
    spine = bounds.select(*RUN_KEY, "base_nav", "first_nav",
                          F.explode(F.sequence("m0", "m1", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    df = spine.join(per_month, [*RUN_KEY, "month_start"], "left")
    w = Window.partitionBy(*RUN_KEY).orderBy("month_start")
    if carry_forward:
        df = df.withColumn("month_nav", F.last("month_nav", ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    first_prev = F.col("base_nav") if anchor == "base" else F.col("first_nav")
    prev = F.when(F.row_number().over(w) == 1, first_prev).otherwise(F.lag("month_nav").over(w))
    ret = (F.try_divide(F.col("month_nav"), prev) - F.lit(1.0)) * F.lit(100.0)
    return df.select(*RUN_KEY, F.date_format("month_start", "yyyy-MM").alias("month"), "month_nav",
                     round_half_even(ret, places).alias("return_pct"))
