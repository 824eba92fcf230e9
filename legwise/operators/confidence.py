"""How much of a run's result is luck: its figures over resampled days."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legwise.functions.numeric import from_cents, r2

RUN_KEY = ["book_id", "scenario_id"]
# Days that follow each other stay together in stretches of this length.
BLOCK_DAYS = 5
# With so many resamples a limit is off by half a percentage point once in a thousand runs.
RESAMPLES = 10_000
AT_ONCE = 500
SHARE_BEYOND = 0.025

LIMITS = ["pnl_low", "pnl_high", "dd_low", "dd_high"]


def confidence_limits(cents: np.ndarray, capital: float, base_nav: float) -> list[float | None]:
    """Limits of total P&L in cents and of the worst drawdown in percent, for the daily P&L of a run.

    The draws depend on the number of days alone: reruns agree wherever they run,
    and runs of equal length are compared under the same luck.
    """
    days = len(cents)
    dice = np.random.default_rng(days)
    totals, drawdowns = [], []
    for _ in range(RESAMPLES // AT_ONCE):
        starts = dice.integers(0, days, (AT_ONCE, -(-days // BLOCK_DAYS), 1))
        drawn = cents[(starts + np.arange(BLOCK_DAYS)) % days].reshape(AT_ONCE, -1)[:, :days]
        so_far = drawn.cumsum(axis=1)
        nav = base_nav + so_far / 100 / capital * base_nav
        peak = np.maximum.accumulate(nav, axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            drawdown = np.where(peak != 0, (nav - peak) / peak * 100, np.inf)
        totals.append(so_far[:, -1])
        drawdowns.append(drawdown.min(axis=1))
    limits = []
    for found in map(np.concatenate, (totals, drawdowns)):
        found.sort()
        beyond = int(SHARE_BEYOND * len(found))
        limits += [float(found[beyond - 1]), float(found[-beyond])]
    return [x if np.isfinite(x) else None for x in limits]


@F.arrow_udf(T.StructType([T.StructField(name, T.DoubleType()) for name in LIMITS]))
def _limits(cents: pa.Array, capital: pa.Array, base_nav: pa.Array) -> pa.Array:
    rows = [confidence_limits(np.array(c.as_py(), np.int64), k.as_py(), b.as_py())
            for c, k, b in zip(cents, capital, base_nav)]
    return pa.StructArray.from_arrays([pa.array(c, pa.float64()) for c in zip(*rows)] or [pa.array([], pa.float64())] * 4,
                                      LIMITS)


def run_confidence(series: DataFrame, extent: DataFrame) -> DataFrame:
    """Each run's total P&L and worst drawdown with the limits that 95% of resampled runs keep.

    ``series`` has a row per run and day; a run's days are gathered in one row,
    which the calendar bounds.
    """
    days = series.groupBy(*RUN_KEY, "starting_capital", "base_nav").agg(
        F.sort_array(F.collect_list(F.struct("trade_date", "daily_cents"))).alias("days"))
    runs = days.select(*RUN_KEY, F.size("days").cast("bigint").alias("days"), F.aggregate(
        "days.daily_cents", F.lit(0).cast("bigint"), lambda total, day: total + day).alias("total"),
        _limits("days.daily_cents", "starting_capital", "base_nav").alias("limit"))
    return runs.join(extent.select(*RUN_KEY, "max_dd"), RUN_KEY).select(
        *RUN_KEY, "days", r2(from_cents("total")).alias("total_pnl"), r2(from_cents("limit.pnl_low")).alias("pnl_low"),
        r2(from_cents("limit.pnl_high")).alias("pnl_high"), r2("max_dd").alias("max_dd_pct"),
        r2("limit.dd_low").alias("dd_low"), r2("limit.dd_high").alias("dd_high"))
