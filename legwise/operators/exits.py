"""Exit resolution: stop-loss first, else the scheduled exit bar, else open.

A leg's stop price is entry_price x sl_multiplier in double precision, never
rounded (49.2 x 1.5 is 73.80000000000001, so a high of 73.80 does not stop).
Only bars strictly after the entry time and up to the exit time can stop;
a stop on the exit bar wins over the scheduled exit, and the fill is the
stop price even when the bar gapped through it.

Plan: the bars of a held contract-day become one array in time order, bounded
by the minutes of a day. De-duplication has already partitioned them on the
contract-day, so this and the join of the few legs shuffle no bar again. Each
leg then looks up its stop and its exit bar in the array; a grid of stop
multipliers adds legs, not copies of price paths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwise.operators.bars import CONTRACT_DAY

STOP_LOSS = "Stop Loss"
SCHEDULED_EXIT = "Scheduled Exit"


def with_stop_price(legs: DataFrame) -> DataFrame:
    return legs.withColumn("stop_price", F.col("entry_price") * F.col("sl_multiplier"))


def price_paths(bars: DataFrame, prices: Sequence[str] = ("high", "close")) -> DataFrame:
    """One row per contract-day with ``path``, its clean bars (bar_time and ``prices``) in time order."""
    bar = F.struct("bar_time", *prices)
    return bars.groupBy(*CONTRACT_DAY).agg(F.sort_array(F.collect_list(bar)).alias("path"))


def first_breach(stop_price: Column) -> Column:
    """First bar after the entry and up to the exit time whose high reaches ``stop_price``; NULL prices never do."""
    return F.get(F.filter("path", lambda b: (b["bar_time"] > F.col("entry_time"))
                          & (b["bar_time"] <= F.col("session_exit")) & (b["high"] >= stop_price)), 0)


def resolve_exits(legs: DataFrame, bars: DataFrame) -> DataFrame:
    """Legs with ``exit_time``, ``exit_price``, ``exit_reason``, ``stop_time`` and ``session_close``.

    ``session_close`` is the close at the scheduled exit, also of stopped legs.

    Open legs (no stop and no exit bar) keep NULL exit columns. A scheduled
    exit bar with a NULL close keeps its reason and time with a NULL price. A
    leg without an entry price cannot stop, but still has its scheduled exit.
    """
    out = with_stop_price(legs).join(price_paths(bars), CONTRACT_DAY, "left").withColumns({
        "stop_time": first_breach(F.col("stop_price"))["bar_time"],
        "_exit_bar": F.get(F.filter("path", lambda b: b["bar_time"] == F.col("session_exit")), 0),
    })
    stopped = F.col("stop_time").isNotNull()
    scheduled = F.col("_exit_bar").isNotNull()
    return out.withColumns({
        "exit_time": F.when(stopped, F.col("stop_time")).when(scheduled, F.col("session_exit")),
        "exit_price": F.when(stopped, F.col("stop_price")).when(scheduled, F.col("_exit_bar.close")),
        "exit_reason": F.when(stopped, F.lit(STOP_LOSS)).when(scheduled, F.lit(SCHEDULED_EXIT)),
        "session_close": F.col("_exit_bar.close"),
    }).drop("path", "_exit_bar")


def trail_stops(exits: DataFrame, bars: DataFrame) -> DataFrame:
    """Resolved legs as they exit when the stop follows the premium down.

    The stop at a bar is the multiplier times the lowest of the entry price and
    the lows of the bars before it, so it never lies above the fixed stop, and a
    leg that it doesn't reach keeps its exit. One pass over the price path of
    each leg carries the lowest price so far.
    """
    start = F.struct(F.col("entry_price").alias("lowest"), F.lit(None).cast("string").alias("time"),
                     F.lit(None).cast("double").alias("price"))

    def next_bar(so_far: Column, bar: Column) -> Column:
        stop = so_far["lowest"] * F.col("sl_multiplier")
        hit = so_far["time"].isNull() & (bar["high"] >= stop)
        return F.struct(F.least(so_far["lowest"], bar["low"]).alias("lowest"),
                        F.when(hit, bar["bar_time"]).otherwise(so_far["time"]).alias("time"),
                        F.when(hit, stop).otherwise(so_far["price"]).alias("price"))

    watched = F.filter("path", lambda b: (b["bar_time"] > F.col("entry_time"))
                       & (b["bar_time"] <= F.col("session_exit")) & F.col("entry_price").isNotNull())
    legs = (exits.join(price_paths(bars, ["high", "low"]), CONTRACT_DAY, "left")
            .withColumn("_trail", F.aggregate(watched, start, next_bar)))
    hit = F.col("_trail.time").isNotNull()
    return legs.withColumns({
        "exit_time": F.when(hit, F.col("_trail.time")).otherwise(F.col("exit_time")),
        "exit_price": F.when(hit, F.col("_trail.price")).otherwise(F.col("exit_price")),
        "exit_reason": F.when(hit, F.lit(STOP_LOSS)).otherwise(F.col("exit_reason")),
    }).drop("path", "_trail")
