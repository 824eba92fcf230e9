"""How far a day's open position moved for and against the seller before it closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwise.functions.numeric import r2
from legwise.operators.exits import price_paths
from legwise.operators.bars import CONTRACT_DAY, OPTION_SIDES

POSITION = ["book_id", "scenario_id", "trade_date"]


def intraday_extremes(values: DataFrame, bars: DataFrame) -> DataFrame:
    """Lowest and highest worth of each day's position, and when it was first reached.

    ``values`` are valued legs, ``bars`` the clean bars of their contracts. A
    position is valued whenever one of its legs has a bar in the session: held
    legs at their latest close, closed ones at their final gross P&L. Costs do
    not count.
    """
    legs = (values.where(F.col("entry_price").isNotNull())
            .select(*POSITION, "option_type", "ticker", "entry_time", "session_exit", "entry_price", "quantity",
                    "exit_time", "gross_pnl"))
    in_session = F.filter("path", lambda b: b["bar_time"].between(F.col("entry_time"), F.col("session_exit")))
    seen = (legs.join(price_paths(bars), CONTRACT_DAY)
            .select(*POSITION, "option_type", F.explode(in_session).alias("bar"))
            .select(*POSITION, "option_type", "bar.bar_time", "bar.close"))
    # A position has one leg a side at most. Dealt by position once, its bars need no further shuffle.
    closes = (seen.repartition(*POSITION).groupBy(*POSITION, "bar_time")
              .agg(*[F.max(F.when(F.col("option_type") == side, F.col("close"))).alias(side) for side in OPTION_SIDES]))
    terms = F.struct("entry_price", "quantity", "exit_time", "gross_pnl")
    sides = legs.groupBy(*POSITION).agg(
        *[F.max(F.when(F.col("option_type") == side, terms)).alias(f"{side}_leg") for side in OPTION_SIDES])
    so_far = (Window.partitionBy(*POSITION).orderBy("bar_time")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))

    def worth(side: str) -> Column:
        leg = F.col(f"{side}_leg")
        held = r2((leg["entry_price"] - F.col(side)) * leg["quantity"])
        closed = (F.col("bar_time") >= leg["exit_time"]) & leg["gross_pnl"].isNotNull()
        return F.when(closed, leg["gross_pnl"]).otherwise(held)

    latest = closes.select(*POSITION, "bar_time",
                           *[F.last(side, ignorenulls=True).over(so_far).alias(side) for side in OPTION_SIDES])
    first, second = (worth(side) for side in OPTION_SIDES)
    # A side without a leg, or without a close so far, is worth nothing; without both there is no worth.
    position = latest.join(sides, POSITION).select(
        *POSITION, "bar_time", r2(F.coalesce(first + second, first, second)).alias("pnl"))
    return (position.groupBy(*POSITION)
            .agg(F.min(F.struct("pnl", "bar_time")).alias("worst"),
                 F.min(F.struct((-F.col("pnl")).alias("loss"), "pnl", "bar_time")).alias("best"))
            .select(*POSITION, F.col("worst.pnl").alias("worst_pnl"), F.col("worst.bar_time").alias("worst_time"),
                    F.col("best.pnl").alias("best_pnl"), F.col("best.bar_time").alias("best_time")))
