"""Judging stops: what a trailing one would have earned, and what holding on would have."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwise.functions.numeric import r2
from legwise.functions.timeofday import minute_of_day
from legwise.operators.equity import pnl_basis
from legwise.operators.exits import SCHEDULED_EXIT, STOP_LOSS, trail_stops
from legwise.operators.spot import latest_spot
from legwise.operators.strikes import LEG_KEY
from legwise.operators.valuation import leg_values

DAY = ["book_id", "trade_date"]


def trailing_stop(exits: DataFrame, bars: DataFrame, books: DataFrame, books_small: bool | None = None) -> DataFrame:
    """Every leg with its exit and P&L under a trailing stop, and its P&L under the fixed one."""
    fixed = leg_values(exits, books, books_small).select(*LEG_KEY, pnl_basis().alias("fixed_pnl"))
    return (leg_values(trail_stops(exits, bars), books, books_small)
            .select(*LEG_KEY, "exit_time", "exit_price", "exit_reason", pnl_basis().alias("pnl")).join(fixed, LEG_KEY))


def stop_review(exits: DataFrame, clean_spot: DataFrame, books: DataFrame,
                books_small: bool | None = None) -> DataFrame:
    """Stopped legs with the P&L of holding them to the scheduled exit, and how far the index had moved.

    The index counts as of the entry and the stop: its latest close up to five
    minutes old. ``saved_pnl`` is positive where the stop helped.
    """
    stopped = exits.where(F.col("exit_reason") == STOP_LOSS)
    held = (leg_values(stopped.withColumns({"exit_price": F.col("session_close"), "exit_reason": F.lit(SCHEDULED_EXIT)}),
                       books, books_small).select(*LEG_KEY, pnl_basis().alias("held_pnl")))
    legs = (leg_values(stopped, books, books_small).withColumns({
        "pnl": pnl_basis(), "entry_minute": minute_of_day("entry_time"), "stop_minute": minute_of_day("stop_time")})
        .join(held, LEG_KEY))
    moments = legs.select(*DAY, F.explode(F.array("entry_minute", "stop_minute")).alias("minute")).distinct()
    spot = latest_spot(moments, clean_spot)
    for point in ("entry", "stop"):
        legs = legs.join(spot.select(*DAY, F.col("minute").alias(f"{point}_minute"), F.col("spot").alias(f"{point}_spot")),
                         [*DAY, f"{point}_minute"])
    entry, stop = F.col("entry_spot"), F.col("stop_spot")
    return legs.select(*LEG_KEY, "stop_time", "pnl", "held_pnl", r2(F.col("pnl") - F.col("held_pnl")).alias("saved_pnl"),
                       "entry_spot", "stop_spot",
                       F.when((entry > 0) & (stop > 0), (stop - entry) / entry * 100).alias("spot_move_pct"))
